"""Decision and summary jobs over the stored tables in ``base``.

The user table is reduced once per job to one row of moments per experiment,
stored, and read by both tests and all rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from splitscope.operators import cohorts as co
from splitscope.operators import decisions as de
from splitscope.operators import experiment as ex
from splitscope.plans.cohorts import cells_of
from splitscope.plans.experiments import metrics_of
from splitscope.session import reliable_checkpoint
from splitscope.sources.tables import ShopTables


def stored_moments(t: ShopTables) -> DataFrame:
    """Arm sizes, conversions and revenue moments: one row per experiment, computed once."""
    return reliable_checkpoint(ex.group_moments(metrics_of(t)))


def test_results(spark: SparkSession, base: str) -> DataFrame:
    """Both significance tests per experiment in one shape."""
    m = stored_moments(ShopTables(spark, base))
    return de.test_results(ex.ztest_of(m), ex.welch_of(m))


def revenue_impact(spark: SparkSession, base: str) -> DataFrame:
    """Projected revenue impact of the per-buyer revenue gap."""
    m = metrics_of(ShopTables(spark, base))
    return de.revenue_impact(ex.revenue_by_group(m), m)


def rollout_decision(spark: SparkSession, base: str) -> DataFrame:
    """Rollout verdicts under both decision rules, and per-metric verdicts."""
    m = stored_moments(ShopTables(spark, base))
    return de.rollout_decision(ex.ztest_of(m), ex.welch_of(m))


def recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Advice rules that fire per experiment and rule set, in order."""
    t = ShopTables(spark, base)
    m = stored_moments(t)
    return de.recommendations(ex.ztest_of(m), ex.welch_of(m), m, ex.required_sizes_of(m, 0.02),
                              co.overall_retention_lift(cells_of(t)))


def scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Conversion, revenue-per-user and retention summary rows per experiment."""
    t = ShopTables(spark, base)
    m = stored_moments(t)
    return de.scorecard(ex.ztest_of(m), ex.welch_of(m), co.overall_retention_lift(cells_of(t)))
