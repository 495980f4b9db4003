"""Experiment statistics jobs over the stored tables in ``base``.

Each job takes ``(spark, base)``, reads the tables it needs with declared
schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitscope.operators import experiment as ex
from splitscope.sources.tables import ShopTables, read_table


def metrics_of(t: ShopTables) -> DataFrame:
    return ex.user_metrics(t.users, t.assignments, t.groups, t.transactions)


def user_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per experiment member: group, country, device, transaction count, revenue, converted."""
    return metrics_of(ShopTables(spark, base))


def conversion_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Users, conversions and conversion rate (percent) per experiment and group."""
    return ex.conversion_by_group(user_metrics(spark, base))


def revenue_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Users, total revenue, and revenue mean and deviation per buyer per experiment and group."""
    return ex.revenue_by_group(user_metrics(spark, base))


def conversion_ztest(spark: SparkSession, base: str) -> DataFrame:
    """Pooled two-proportion z-test of conversion per experiment."""
    return ex.conversion_ztest(user_metrics(spark, base))


def revenue_welch_test(spark: SparkSession, base: str) -> DataFrame:
    """Welch t-test of zero-filled revenue per user per experiment."""
    return ex.revenue_welch_test(user_metrics(spark, base))


def required_sample_size(spark: SparkSession, base: str, mde: float = 0.02) -> DataFrame:
    """Users needed per group to detect an absolute conversion change ``mde``."""
    return ex.required_sample_size_table(user_metrics(spark, base), mde)


def sample_sufficiency(spark: SparkSession, base: str) -> DataFrame:
    """Whether both arms are large enough to detect a two-point conversion change."""
    return ex.sample_sufficiency(user_metrics(spark, base))


def mde_for_sample_size(spark: SparkSession, base: str) -> DataFrame:
    """Smallest absolute conversion change detectable at the current arm size."""
    return ex.mde_for_sample_size(user_metrics(spark, base))


def sequential_test(spark: SparkSession, base: str, check_interval: int = 100) -> DataFrame:
    """The conversion z-test at growing prefixes of each arm."""
    return ex.sequential_test(user_metrics(spark, base), check_interval)


def power_curve(spark: SparkSession, base: str) -> DataFrame:
    """Power per standard effect size at each experiment's smaller arm size."""
    return ex.power_curve(user_metrics(spark, base))


def segment_conversion_ztest(spark: SparkSession, base: str, segment: str = "device_type") -> DataFrame:
    """The conversion z-test inside each device segment."""
    return ex.segment_conversion_ztest(user_metrics(spark, base), segment)


def scan_experiment(spark: SparkSession, base: str, experiment_name: str = "checkout_redesign") -> DataFrame:
    """Assignment rows of one experiment; the name is bound as a query parameter."""
    assignments = read_table(spark, base, "user_assignments")
    return spark.sql("SELECT * FROM {assignments} WHERE experiment_name = :name",
                     args={"name": experiment_name}, assignments=assignments)


def report_metrics(spark: SparkSession, base: str, experiment_name: str | None) -> DataFrame:
    """The user table of all experiments, or of one, whose name is bound as a parameter before any join."""
    t = ShopTables(spark, base)
    assignments = scan_experiment(spark, base, experiment_name) if experiment_name is not None \
        else t.assignments
    return ex.user_metrics(t.users, assignments, t.groups, t.transactions)


def experiment_report(spark: SparkSession, base: str, experiment_name: str | None = None) -> DataFrame:
    """Group sizes, conversion, both tests and the sample-size warning per experiment, or for one of them."""
    return ex.experiment_report(report_metrics(spark, base, experiment_name))


def experiment_report_by_segment(spark: SparkSession, base: str, segment: str = "device_type",
                                 experiment_name: str | None = None) -> DataFrame:
    """The experiment report inside each segment, from the segment's own baseline; rows without one are left out."""
    metrics = report_metrics(spark, base, experiment_name).where(F.col(segment).isNotNull())
    return ex.experiment_report(metrics.withColumn("segment_value", F.col(segment)), by=("experiment_name", "segment_value"))
