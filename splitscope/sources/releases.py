"""Publish tables that belong together at one moment.

A release is a new folder of Parquet tables. Only once all of them are complete is one
row appended to the small ``releases`` table beside them, in a single file.
Readers take the folder of the newest row: they see the whole earlier
release or the whole new one, and files they are reading are never replaced.
Earlier releases stay until their owner deletes them.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RELEASES_SCHEMA = "number bigint, folder string, published_at timestamp"


def _releases(root: str) -> str:
    return os.path.join(root, "releases")


def _newest(spark: SparkSession, root: str):
    return spark.read.schema(RELEASES_SCHEMA).parquet(_releases(root)).orderBy(F.desc("number"), F.desc("folder")).first()


def has_release(spark: SparkSession, root: str) -> bool:
    """Whether anything is published under ``root``; prepares the folder for the first release."""
    spark.createDataFrame([], RELEASES_SCHEMA).write.mode("ignore").parquet(_releases(root))
    return _newest(spark, root) is not None


def publish(tables: dict[str, DataFrame], root: str, parallel_writes: int = 4) -> str:
    """Write ``tables`` as ``<name>.parquet`` into a new folder under ``root``, then make it current.

    Returns the folder. If a write fails, the earlier release stays current.
    """
    spark = next(iter(tables.values())).sparkSession
    last = _newest(spark, root)["number"] if has_release(spark, root) else 0
    folder = f"release-{uuid.uuid4().hex}"
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:  # independent writes; a few run at once
        pending = [pool.submit(df.write.parquet, os.path.join(root, folder, f"{name}.parquet")) for name, df in tables.items()]
        for done in pending:
            done.result()
    row = spark.range(1).select(F.lit(last + 1).cast("long").alias("number"),
                                F.lit(folder).alias("folder"), F.current_timestamp().alias("published_at"))
    row.coalesce(1).write.mode("append").parquet(_releases(root))
    return os.path.join(root, folder)


def current_folder(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete release under ``root``."""
    newest = _newest(spark, root)
    if newest is None:
        raise FileNotFoundError(f"nothing is published under {root}")
    return os.path.join(root, newest["folder"])


def read_all(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of all complete releases under ``root``, for tables to which each release only adds."""
    folders = [r["folder"] for r in spark.read.schema(RELEASES_SCHEMA).parquet(_releases(root)).select("folder").collect()]
    return spark.read.parquet(*[os.path.join(root, folder, f"{name}.parquet") for folder in folders])


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the newest complete release under ``root``."""
    return spark.read.parquet(os.path.join(current_folder(spark, root), f"{name}.parquet"))
