"""Data-quality and segment jobs over the stored tables in ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from splitscope.operators import quality as qu
from splitscope.operators import segments as sg
from splitscope.plans.experiments import user_metrics
from splitscope.session import work_path
from splitscope.sources import sinks
from splitscope.sources.tables import ShopTables


def experiment_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, users, arm sizes, balance and overall conversion per experiment."""
    return qu.experiment_summary(user_metrics(spark, base))


def quality_score(spark: SparkSession, base: str) -> DataFrame:
    """Data-quality score out of 100 per experiment."""
    return qu.quality_score(user_metrics(spark, base))


def missing_values(spark: SparkSession, base: str) -> DataFrame:
    """NULL counts and shares per experiment and user-table column."""
    return qu.missing_values(user_metrics(spark, base))


def revenue_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Revenue outliers beyond the interquartile fences per experiment."""
    return qu.revenue_outliers(user_metrics(spark, base))


def revenue_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Mean, median, deviation and skewness of buyers' revenue per experiment."""
    return qu.revenue_distribution(user_metrics(spark, base))


def approx_revenue_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate revenue quartiles and 99th percentile per experiment."""
    return qu.approx_revenue_quantiles(user_metrics(spark, base))


def top_segments(spark: SparkSession, base: str, top_n: int = 10) -> DataFrame:
    """User-table rows of each experiment's most frequent countries."""
    return sg.top_segments(user_metrics(spark, base), top_n)


def segment_metrics(spark: SparkSession, base: str, segment: str = "device_type") -> DataFrame:
    """Users, conversions and revenue per group and segment."""
    return sg.segment_metrics(user_metrics(spark, base), segment)


def segment_lift(spark: SparkSession, base: str, segment: str = "device_type") -> DataFrame:
    """Control and treatment conversion and lift per segment having both arms."""
    return sg.segment_lift(segment_metrics(spark, base, segment))


def segment_lift_by_country(spark: SparkSession, base: str, top_n: int = 10, target: str | None = None) -> DataFrame:
    """Control and treatment conversion and lift in each experiment's most frequent countries.

    The metrics per group and country behind it are written to ``target``, by
    default a fresh folder under the shared folder.
    """
    target = target or work_path(spark, "country_metrics")
    metrics = sg.segment_metrics(user_metrics(spark, base), "country", top_n)
    sinks.overwrite_table(metrics, target)
    return sg.segment_lift(spark.read.schema(metrics.schema).parquet(target))


def constraint_audit(spark: SparkSession, base: str) -> DataFrame:
    """Key, uniqueness, not-null and foreign-key violations of the stored tables."""
    t = ShopTables(spark, base)
    names = ["users", "experiment_groups", "user_assignments", "products", "shop_transactions", "site_events"]
    return qu.constraint_audit({n: t.read(n) for n in names})
