"""Funnel jobs over the stored tables in ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from splitscope.operators import funnel as fu
from splitscope.sources.tables import ShopTables


def conversion_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Distinct members reaching each funnel stage per experiment and group."""
    t = ShopTables(spark, base)
    return fu.conversion_funnel(fu.funnel_members(t.users, t.assignments, t.groups), t.events)


def funnel_stages(spark: SparkSession, base: str) -> DataFrame:
    """The funnel as one row per stage with its share of the first stage."""
    return fu.funnel_stages(conversion_funnel(spark, base))


def approx_funnel_distinct(spark: SparkSession, base: str) -> DataFrame:
    """The funnel with sketch-based distinct user counts."""
    t = ShopTables(spark, base)
    return fu.approx_conversion_funnel(fu.funnel_members(t.users, t.assignments, t.groups), t.events)
