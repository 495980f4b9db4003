"""Jobs that publish results: SQL views, dated metric snapshots and JSON exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitscope.operators import cohorts as co
from splitscope.operators import decisions as de
from splitscope.operators import experiment as ex
from splitscope.operators import funnel as fu
from splitscope.operators.members import members, user_transaction_totals
from splitscope.plans.experiments import metrics_of
from splitscope.session import work_path
from splitscope.sources import sinks
from splitscope.sources.tables import ShopTables


def register_views(spark: SparkSession, base: str) -> DataFrame:
    """Register ``cohort_analysis`` and ``conversion_funnel`` temp views and read the funnel by SQL."""
    t = ShopTables(spark, base)
    co.cohort_user_summary(t.users, t.assignments, t.groups, t.transactions) \
        .createOrReplaceTempView("cohort_analysis")
    fu.conversion_funnel(fu.funnel_members(t.users, t.assignments, t.groups), t.events) \
        .createOrReplaceTempView("conversion_funnel")
    return spark.sql("SELECT * FROM conversion_funnel")


def group_metric_rows(t: ShopTables, calculation_date: dt.date) -> DataFrame:
    """Long rows of conversion_rate, avg_order_value and revenue_per_user per experiment and group id."""
    m = members(t.assignments, t.users, t.groups)
    totals = user_transaction_totals(t.transactions).drop("first_purchase_date")
    per_group = m.join(totals, "user_id", "left").groupBy("experiment_name", "group_id").agg(
        F.count("*").alias("user_count"),
        F.count_if(F.col("transaction_count") > 0).alias("_conv"),
        F.coalesce(F.sum("transaction_count"), F.lit(0)).alias("_tx"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(20,2)").alias("_rev"))
    exact = "decimal(38,18)"
    conv = F.col("_conv").cast(exact) * 100 / F.col("user_count")
    aov = F.when(F.col("_tx") == 0, F.lit(None)).otherwise(F.col("_rev").cast(exact) / F.col("_tx"))
    rpu = F.col("_rev").cast(exact) / F.col("user_count")
    metrics = F.explode(F.array(*[F.struct(F.lit(n).alias("metric_name"),
                                           F.round(v, 4).cast("decimal(12,4)").alias("metric_value"))
                                  for n, v in [("conversion_rate", conv), ("avg_order_value", aov),
                                               ("revenue_per_user", rpu)]]))
    rows = per_group.select("experiment_name", "group_id", F.col("user_count").cast("int").alias("user_count"),
                            metrics.alias("_m"))
    day = F.lit(calculation_date).cast("date")
    return rows.select(
        F.xxhash64("experiment_name", "group_id", F.col("_m.metric_name"), day).alias("metric_id"),
        "experiment_name", "group_id", F.col("_m.metric_name").alias("metric_name"),
        F.col("_m.metric_value").alias("metric_value"), "user_count", day.alias("calculation_date"))


def metrics_snapshot(spark: SparkSession, base: str, calculation_date: str = "2026-01-01",
                     target: str | None = None) -> DataFrame:
    """Write dated metric rows partitioned by calculation_date and read the table back.

    A rerun for the same date replaces that date's partition only.
    """
    day = dt.date.fromisoformat(calculation_date)
    rows = group_metric_rows(ShopTables(spark, base), day)
    target = target or work_path(spark, "ab_test_metrics")
    sinks.write_partitions(rows, target, "calculation_date")
    back = spark.read.parquet(target)
    return back.select("metric_id", "experiment_name", "group_id", "metric_name", "metric_value",
                       "user_count", F.col("calculation_date").cast("date").alias("calculation_date"))


def export_results_json(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write test result rows as JSON lines into a folder and read the lines back."""
    m = metrics_of(ShopTables(spark, base))
    results = de.test_results(ex.conversion_ztest(m), ex.revenue_welch_test(m))
    target = target or work_path(spark, "test_results_json")
    sinks.write_json_lines(results, target)
    lines = sinks.read_json_lines(spark, target)
    keys = F.from_json("json", "experiment_name string, metric string")
    return lines.select(keys["experiment_name"].alias("experiment_name"), keys["metric"].alias("metric"), "json")
