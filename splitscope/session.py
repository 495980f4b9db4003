"""Session settings and shared-folder helpers.

Jobs in this package are plain DataFrame code; the settings below are what
they are tuned for: adaptive execution (runtime coalescing, skew-join
splitting and size-checked broadcast conversion), UTC session time and no web
UI.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming de-duplication state grows with users: keep it in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Remove reliable-checkpoint files once the checkpointed data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "splitscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the session's own process has it.

    Needed for jobs with Python functions when the package is neither installed
    nor on the workers' path, as in a checkout used in place.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([root, *paths])


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh folder of
    its own; on a cluster the setting is required, because a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="splitscope-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


_work_paths: set[str] = set()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one job run, with the folder's own file system."""
    path = os.path.join(checkpoint_dir(spark), "runs", f"{name}-{uuid.uuid4().hex}")
    _work_paths.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder of ``work_path`` whose data no later step reads. Other folders are refused."""
    if path not in _work_paths:
        raise ValueError(f"not a work folder of this run: {path}")
    _work_paths.remove(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where two passes over the same rows must see identical data (for
    example, the same range-partition slice for every row) even if a task or
    an executor is lost and recomputed in between.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def release_finished(spark: SparkSession) -> None:
    """Let Spark delete the shuffle and checkpoint files of results that nothing refers to any more.

    Spark notices them when its own process collects garbage, which may not happen
    during a job of many short steps. Such jobs call this between their steps.
    """
    spark.sparkContext._jvm.System.gc()
