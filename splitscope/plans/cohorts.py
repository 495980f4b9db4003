"""Cohort analysis jobs over the stored tables in ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from splitscope.operators import cohorts as co
from splitscope.sources.tables import ShopTables


def cells_of(t: ShopTables) -> DataFrame:
    return co.cohort_cells(co.cohort_members(t.users, t.assignments, t.groups), t.transactions)


def cohort_report(spark: SparkSession, base: str) -> DataFrame:
    """Active buyers, size, retention, revenue, ARPU and cumulative revenue per cohort cell."""
    return cells_of(ShopTables(spark, base))


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Active buyers, cohort size and retention rate per cohort cell."""
    return co.cohort_retention(cohort_report(spark, base))


def cohort_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, active buyers, ARPU and cumulative revenue per cohort cell."""
    return co.cohort_revenue(cohort_report(spark, base))


def cohort_rows(spark: SparkSession, base: str) -> DataFrame:
    """Experiment members with each transaction, cohort month and transaction month."""
    t = ShopTables(spark, base)
    return co.cohort_rows(t.users, t.assignments, t.groups, t.transactions)


def cohort_user_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per user and assigned group: cohort month, transactions, revenue, first purchase."""
    t = ShopTables(spark, base)
    return co.cohort_user_summary(t.users, t.assignments, t.groups, t.transactions)


def cohort_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct members per experiment, registration-month cohort and group name."""
    t = ShopTables(spark, base)
    return co.cohort_sizes(co.cohort_members(t.users, t.assignments, t.groups))


def cohort_ltv(spark: SparkSession, base: str) -> DataFrame:
    """Peak cumulative revenue per cohort and group over the cohort size."""
    return co.cohort_ltv(cohort_report(spark, base))


def retention_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Cohort-by-period retention arrays, missing cells as zero."""
    return co.retention_matrix(cohort_report(spark, base))


def retention_lift_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Mean retention per period for both arms and the treatment's lift."""
    return co.retention_lift_by_period(cohort_report(spark, base))


def arpu_lift_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Mean revenue per active buyer per period for both arms and the lift."""
    return co.arpu_lift_by_period(cohort_report(spark, base))


def retention_curve(spark: SparkSession, base: str) -> DataFrame:
    """Mean retention across cohorts per experiment, group and period."""
    return co.retention_curve(cohort_report(spark, base))


def cumulative_revenue_curve(spark: SparkSession, base: str) -> DataFrame:
    """Mean cumulative cohort revenue per experiment, group and period."""
    return co.cumulative_revenue_curve(cohort_report(spark, base))


def retention_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean, deviation, minimum and maximum of cohort retention per group."""
    return co.cell_stats(cohort_report(spark, base), "retention_rate")


def arpu_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean, deviation, minimum and maximum of cohort ARPU per group."""
    return co.cell_stats(cohort_report(spark, base), "arpu")


def overall_retention_lift(spark: SparkSession, base: str) -> DataFrame:
    """Relative gap of mean retention between the arms, with alert flags."""
    return co.overall_retention_lift(cohort_report(spark, base))


def cohort_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Row and cell counts, cohort range and retention range per experiment."""
    t = ShopTables(spark, base)
    return co.cohort_coverage(t.users, t.assignments, t.groups, t.transactions, cells_of(t))


def approx_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Cohort retention cells with sketch-based distinct counts."""
    t = ShopTables(spark, base)
    return co.approx_cohort_cells(co.cohort_members(t.users, t.assignments, t.groups), t.transactions)
