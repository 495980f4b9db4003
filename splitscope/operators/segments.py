"""Segment breakdowns of the user table: top countries, per-segment metrics and lift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitscope.operators.experiment import CONTROL, TREATMENT
from splitscope.operators.members import distinct_transactions

SEGMENT_COLUMNS = ("device_type", "country")


def top_segments(metrics: DataFrame, top_n: int = 10, column: str = "country") -> DataFrame:
    """User-table rows of each experiment's ``top_n`` most frequent non-NULL values of ``column``.

    Ties rank by value ascending (code-point order). The ranking window runs
    over one row per (experiment, value); the rows are kept by a semi join.
    """
    counts = metrics.where(F.col(column).isNotNull()).groupBy("experiment_name", column) \
        .agg(F.count("*").alias("_n"))
    rank = F.row_number().over(Window.partitionBy("experiment_name").orderBy(F.desc("_n"), F.asc(column)))
    kept = counts.withColumn("_rank", rank).where(F.col("_rank") <= top_n).select("experiment_name", column)
    return metrics.join(kept, ["experiment_name", column], "left_semi").select(*metrics.columns)


def segment_metrics(metrics: DataFrame, segment: str = "device_type", top_n: int = 10) -> DataFrame:
    """Users, conversions, revenue, conversion fraction and revenue per user per group and segment.

    For ``segment='country'`` only rows of the top countries count. Rows with a
    NULL segment are dropped. Nothing is rounded.
    """
    if segment not in SEGMENT_COLUMNS:
        raise ValueError(f"segment must be one of {SEGMENT_COLUMNS}")
    rows = top_segments(metrics, top_n, "country") if segment == "country" else metrics
    agg = rows.where(F.col(segment).isNotNull()).groupBy(
        "experiment_name", "group_name", F.col(segment).cast("string").alias("segment_value")).agg(
        F.count("*").alias("users"), F.sum("converted").cast("long").alias("conversions"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(30,2)").alias("total_revenue"))
    return agg.select("*", (F.col("conversions") / F.col("users")).alias("conversion_rate"),
                      (F.col("total_revenue").cast("double") / F.col("users")).alias("avg_revenue"))


def segment_lift(seg_metrics: DataFrame) -> DataFrame:
    """Control and treatment conversion and relative lift for segments having both arms."""
    agg = seg_metrics.groupBy("experiment_name", "segment_value").agg(
        F.max(F.when(F.col("group_name") == CONTROL, F.col("conversion_rate"))).alias("control_conversion"),
        F.max(F.when(F.col("group_name") == TREATMENT, F.col("conversion_rate"))).alias("treatment_conversion"),
        F.count_if(F.col("group_name") == CONTROL).alias("_c"),
        F.count_if(F.col("group_name") == TREATMENT).alias("_t"))
    c, t = F.col("control_conversion"), F.col("treatment_conversion")
    return agg.where((F.col("_c") > 0) & (F.col("_t") > 0)).select(
        "experiment_name", "segment_value", "control_conversion", "treatment_conversion",
        F.when(c == 0, F.lit(0.0)).otherwise((t - c) / c * 100.0).alias("lift_pct"))


def revenue_lift_by_category(members: DataFrame, transactions: DataFrame, products: DataFrame, control: str = CONTROL,
                             treatment: str = TREATMENT) -> DataFrame:
    """Revenue per user by product category in both arms; a category's differences add up to the whole effect.

    Orders of unknown products and of products without a category form one
    category, NULL. Revenue is divided by all members of an arm, buyers or not.
    Orders are summed by user and category before they meet the members.
    """
    arms = members.where(F.col("group_name").isin(control, treatment)).select("experiment_name", "user_id", "group_name")
    spent = (distinct_transactions(transactions, "user_id", "product_id", "total_amount").where("user_id IS NOT NULL")
             .join(products.select("product_id", "category"), "product_id", "left")
             .groupBy("user_id", "category").agg(F.sum("total_amount").alias("amount")))
    is_control = F.col("group_name") == control
    sizes = arms.groupBy("experiment_name").agg(F.count_if(is_control).alias("n_c"), F.count_if(~is_control).alias("n_t")).where("n_c > 0 AND n_t > 0")
    sums = arms.join(spent, "user_id").groupBy("experiment_name", "category").agg(
        *[F.coalesce(F.sum(F.when(arm, F.col("amount"))), F.lit(0)).cast("double").alias(name) for name, arm in (("s_c", is_control), ("s_t", ~is_control))])
    c, t = F.col("control_revenue_per_user"), F.col("treatment_revenue_per_user")
    found = sums.join(sizes, "experiment_name").select(
        "experiment_name", "category", (F.col("s_c") / F.col("n_c")).alias("control_revenue_per_user"),
        (F.col("s_t") / F.col("n_t")).alias("treatment_revenue_per_user"))
    return found.withColumn("difference", t - c).withColumn("lift_percentage", F.when(c == 0, 0.0).otherwise(100 * F.col("difference") / c))
