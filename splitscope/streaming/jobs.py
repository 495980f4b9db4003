"""Structured Streaming jobs that keep experiment results current as facts arrive.

Every job reads a stored table folder as a file stream, keeps its progress
(offsets and operator state) in a checkpoint folder, and writes through a
``foreachBatch`` sink that is idempotent per micro-batch, so a job stopped at
any point and restarted with the same checkpoint neither loses nor doubles
rows:

- ``ingest_events``: copies of already written events are dropped by an anti
  join against the target on the batch's event_id range;
- ``live_funnel`` / ``live_conversion_ztest``: de-duplication state holds one
  entry per (user, stage) or per converted user - bounded by users, not by
  events - and each batch publishes the small complete result anew;
- ``live_daily_metrics``: each transaction is stored once, in a (month, batch)
  partition, and only the months a batch touches are recomputed.

The ``(spark, base)`` wrappers at the bottom run a job over a folder of stored
tables until the available input is consumed and return the result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitscope.operators import experiment as ex
from splitscope.operators.funnel import STAGES, funnel_members
from splitscope.operators.members import members, named_members
from splitscope.session import reliable_checkpoint, work_path
from splitscope.sources import releases
from splitscope.sources.tables import SCHEMAS, ShopTables, table_path


DAILY_SCHEMA = "experiment_name string, group_name string, day date, orders bigint, buyers bigint, " \
    "revenue decimal(20,2)"
ORDERS_SCHEMA = "transaction_id bigint, user_id bigint, day date, total_amount decimal(10,2), month date, batch_id bigint"
ROWS_PER_FILE = 1_000_000
FUNNEL_SCHEMA = "experiment_name string, group_name string, views bigint, add_to_cart bigint, " \
    "checkout bigint, purchases bigint"


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read a stored table as a stream with the declared schema.

    A table is a folder ``<folder>/<name>.parquet`` of files, as Spark writes it,
    or else one or more files ``<folder>/<name>*.parquet``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return reader.parquet(table_path(folder, name))
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def _ensure_table(spark: SparkSession, path: str, schema) -> None:
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def ingest_events(events: DataFrame, target: str, checkpoint: str) -> None:
    """Append each new event once to the Parquet table ``target``.

    Copies inside a batch are dropped; copies of events already in the target
    (redelivered later, or a batch replayed after a restart) are dropped by an
    anti join restricted to the batch's event_id range, which Parquet min/max
    statistics prune.
    """
    spark = events.sparkSession
    schema = SCHEMAS["site_events"]
    _ensure_table(spark, target, schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["event_id"]).persist()
        bounds = fresh.agg(F.min("event_id").alias("lo"), F.max("event_id").alias("hi")).first()
        if bounds is not None and bounds["lo"] is not None:
            stored = (batch.sparkSession.read.schema(schema).parquet(target).select("event_id")
                      .where(F.col("event_id").between(bounds["lo"], bounds["hi"])))
            fresh.join(stored, "event_id", "left_anti").select(*schema.fieldNames()) \
                .write.mode("append").parquet(target)
        fresh.unpersist()

    _run(events.writeStream.foreachBatch(write_batch), checkpoint)


def live_funnel(events: DataFrame, fmembers: DataFrame, target: str, checkpoint: str) -> None:
    """Maintain the conversion funnel per experiment and group name in ``target``.

    State: one entry per (user, stage), where stage 'any' marks a user with any
    event. Each (user, stage) is emitted once, joined to the static members and
    counted; each batch publishes the complete result (a few rows) as table ``funnel`` of ``target``.
    """
    stage = F.when(F.col("event_type").isin(*STAGES.values()), F.col("event_type"))
    pairs = (events.where(F.col("user_id").isNotNull())
             .select("user_id", F.explode(F.array_compact(F.array(F.lit("any"), stage))).alias("stage"))
             .dropDuplicates(["user_id", "stage"]))
    spark = events.sparkSession
    if not releases.has_release(spark, target):  # a stream without rows has an empty result
        releases.publish({"funnel": spark.createDataFrame([], FUNNEL_SCHEMA)}, target)
    counts = pairs.join(fmembers, "user_id").groupBy("experiment_name", "group_name").agg(
        *[F.count_if(F.col("stage") == t).alias(c) for c, t in STAGES.items()])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        releases.publish({"funnel": batch}, target)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)


def live_conversion_ztest(transactions: DataFrame, metric_members: DataFrame, target: str,
                          checkpoint: str) -> None:
    """Maintain each experiment's conversion z-test in ``target`` over transactions seen so far.

    State: the set of converted user_ids. Converted member rows are counted per
    experiment and arm; each batch the counts are combined with the static arm
    sizes and published as table ``ztest`` of ``target``, one row per experiment.
    """
    converted = transactions.where(F.col("user_id").isNotNull()).select("user_id").dropDuplicates(["user_id"])
    counts = converted.join(metric_members, "user_id").groupBy("experiment_name").agg(
        F.count_if(F.col("group_name") == ex.CONTROL).alias("x_c"),
        F.count_if(F.col("group_name") == ex.TREATMENT).alias("x_t"))
    # Arm sizes come from the static members: one row per experiment, computed once.
    sizes = reliable_checkpoint(metric_members.groupBy("experiment_name").agg(
        F.count_if(F.col("group_name") == ex.CONTROL).alias("n_c"),
        F.count_if(F.col("group_name") == ex.TREATMENT).alias("n_t")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Run the whole micro-batch (every state partition commits) before the join.
        batch = batch.persist()
        batch.count()
        joined = sizes.join(batch, "experiment_name", "left").na.fill(0, ["x_c", "x_t"])
        cols = ex.ztest_columns(F.col("n_c"), F.col("n_t"), F.col("x_c"), F.col("x_t"))
        releases.publish({"ztest": joined.select(
            "experiment_name", F.col("n_c").alias("control_users"), F.col("n_t").alias("treatment_users"),
            *[v.alias(k) for k, v in cols.items()])}, target)
        batch.unpersist()

    _run(counts.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)


def live_daily_metrics(transactions: DataFrame, nmembers: DataFrame, target: str, checkpoint: str,
                       max_delay_days: int = 14) -> None:
    """Maintain daily orders, buyers and revenue per experiment and group name in ``target``.

    Rows arriving more than ``max_delay_days`` after their transaction_date are
    left out; others land on their own day, whatever came before them. Orders are
    stored once under ``target/_facts``, partitioned by (month, batch): copies share
    their month, so an anti join with that month's earlier batches finds them, and a
    replayed batch overwrites its own partitions. The months a batch touches are then
    recomputed and their partitions of ``target/daily`` replaced.
    """
    spark = transactions.sparkSession
    facts_path = os.path.join(target, "_facts")
    daily_path = os.path.join(target, "daily")
    _ensure_table(spark, daily_path, DAILY_SCHEMA + ", month date")
    _ensure_table(spark, facts_path, ORDERS_SCHEMA)
    rows = transactions.where(
        F.col("user_id").isNotNull()
        & (F.col("created_at") <= F.col("transaction_date") + F.make_dt_interval(F.lit(max_delay_days)))).select(
        "transaction_id", "user_id", F.to_date("transaction_date").alias("day"), "total_amount",
        F.trunc("transaction_date", "month").alias("month"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().persist()
        sizes = {r["month"]: r["count"] for r in batch.groupBy("month").count().collect()}
        if sizes:
            stored = batch.sparkSession.read.schema(ORDERS_SCHEMA).parquet(facts_path).where(F.col("month").isin(list(sizes)))
            earlier = stored.where(F.col("batch_id") < batch_id).select("month", "transaction_id")
            # A live stream mostly has one month: its rows are spread over as many files as they need.
            part = F.pmod(F.xxhash64("transaction_id"), F.lit(1 + max(sizes.values()) // ROWS_PER_FILE))
            (batch.join(earlier, ["month", "transaction_id"], "left_anti").withColumn("batch_id", F.lit(batch_id).cast("long"))
             .repartition("month", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month", "batch_id").parquet(facts_path))
            orders = batch.sparkSession.read.schema(ORDERS_SCHEMA).parquet(facts_path).where(F.col("month").isin(list(sizes)))
            # One row per user and day before the join with members: a heavy buyer stays small.
            per_user_day = orders.groupBy("user_id", "month", "day").agg(
                F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
            daily = per_user_day.join(nmembers, "user_id").groupBy("experiment_name", "group_name", "month", "day").agg(
                F.sum("orders").cast("long").alias("orders"), F.count("*").alias("buyers"),
                F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
            (daily.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month").parquet(daily_path))
        batch.unpersist()

    _run(rows.writeStream.foreachBatch(write_batch), checkpoint)


# ---- (spark, base) jobs over a folder of stored tables ---------------------------------------


def stream_events_ingest(spark: SparkSession, base: str, target: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Ingest site_events as a stream into an event table and return the table."""
    target = target or work_path(spark, "events_table")
    checkpoint = checkpoint or work_path(spark, "events_ingest_checkpoint")
    ingest_events(stream_table(spark, base, "site_events"), target, checkpoint)
    return spark.read.schema(SCHEMAS["site_events"]).parquet(target)


def streaming_funnel(spark: SparkSession, base: str, target: str | None = None,
                     checkpoint: str | None = None) -> DataFrame:
    """Keep the conversion funnel current over streamed site_events; return the result table."""
    t = ShopTables(spark, base)
    target = target or work_path(spark, "live_funnel")
    checkpoint = checkpoint or work_path(spark, "live_funnel_checkpoint")
    # Members do not change while the stream runs: materialise them once instead of
    # rebuilding them from the stored tables in every micro-batch.
    fmembers = reliable_checkpoint(funnel_members(t.users, t.assignments, t.groups))
    live_funnel(stream_table(spark, base, "site_events"), fmembers, target, checkpoint)
    return releases.read_current(spark, target, "funnel").select("experiment_name", "group_name", *STAGES)


def streaming_conversion_ztest(spark: SparkSession, base: str, target: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Keep each experiment's conversion z-test current over streamed transactions."""
    t = ShopTables(spark, base)
    target = target or work_path(spark, "live_ztest")
    checkpoint = checkpoint or work_path(spark, "live_ztest_checkpoint")
    metric_members = reliable_checkpoint(
        members(t.assignments, t.users, t.groups).select("experiment_name", "user_id", "group_name"))
    live_conversion_ztest(stream_table(spark, base, "shop_transactions"), metric_members, target, checkpoint)
    return releases.read_current(spark, target, "ztest")


def streaming_daily_metrics(spark: SparkSession, base: str, target: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Daily orders, buyers and revenue per experiment and group over streamed transactions."""
    t = ShopTables(spark, base)
    target = target or work_path(spark, "live_daily")
    checkpoint = checkpoint or work_path(spark, "live_daily_checkpoint")
    nmembers = reliable_checkpoint(
        named_members(t.assignments, t.users, t.groups).select("experiment_name", "user_id", "group_name"))
    live_daily_metrics(stream_table(spark, base, "shop_transactions"), nmembers, target, checkpoint)
    daily = spark.read.parquet(os.path.join(target, "daily"))
    return daily.select("experiment_name", "group_name", F.col("day").cast("date").alias("day"),
                        "orders", "buyers", "revenue")
