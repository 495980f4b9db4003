"""Jobs that explain experiments beyond their headline tests: over time, by product, by cart, and against each other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitscope.operators import carts, forecast, quality, resampling, segments, starts, validity
from splitscope.operators.members import members, named_members
from splitscope.plans.experiments import metrics_of
from splitscope.session import share_package, work_path
from splitscope.sources import sinks
from splitscope.sources.tables import ShopTables


def experiment_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Members and buyers so far in both groups for every day, with lift and p-value to date."""
    t = ShopTables(spark, base)
    return starts.experiment_timeline(starts.member_starts(t.assignments, t.users, t.groups), t.transactions)


def prior_adjusted_revenue_test(spark: SparkSession, base: str) -> DataFrame:
    """Revenue test per experiment, with the noise removed that earlier spending explains."""
    t = ShopTables(spark, base)
    return starts.prior_adjusted_revenue_test(starts.member_starts(t.assignments, t.users, t.groups), t.transactions)


def time_to_first_purchase(spark: SparkSession, base: str, end: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Share of members who have bought after each number of days since they joined."""
    t = ShopTables(spark, base)
    return starts.time_to_first_purchase(t.assignments, t.users, t.groups, t.transactions, end)


def cart_abandonment(spark: SparkSession, base: str) -> DataFrame:
    """Sessions with a filled cart that end without a purchase, and the value left behind."""
    t = ShopTables(spark, base)
    return carts.cart_abandonment(named_members(t.assignments, t.users, t.groups), t.events, t.products)


def experiment_health_check(spark: SparkSession, base: str, treatment_share: float = 0.5, unusable_path: str | None = None) -> DataFrame:
    """Each experiment's split against its plan, users in several groups, and unusable assignment rows.

    The unusable rows are written with their reason to ``unusable_path``, by default a
    fresh folder under the shared folder.
    """
    t = ShopTables(spark, base)
    checked = validity.checked_assignments(t.assignments, t.users, t.groups)
    sinks.overwrite_table(checked.where(F.col("reason").isNotNull()).drop("group_name"), unusable_path or work_path(spark, "unusable_assignments"))
    return validity.experiment_health_check(checked, treatment_share)


def experiment_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of experiments that share users, and whether one's conversion effect depends on the other's group."""
    return validity.experiment_interactions(metrics_of(ShopTables(spark, base)))


def revenue_lift_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per user by product category in control and treatment."""
    t = ShopTables(spark, base)
    return segments.revenue_lift_by_category(members(t.assignments, t.users, t.groups), t.transactions, t.products)


def purchase_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Orders without a purchase event, and purchase events without an order."""
    t = ShopTables(spark, base)
    return quality.purchase_reconciliation(t.transactions, t.events)


def revenue_lift_interval(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per user of every group against control, with an interval that holds for skewed revenue."""
    share_package(spark)
    return resampling.revenue_lift_interval(metrics_of(ShopTables(spark, base)))


def aa_validation(spark: SparkSession, base: str, splits: int = 1000) -> DataFrame:
    """How often the significance tests see a difference between random halves of control."""
    share_package(spark)
    return resampling.aa_validation(metrics_of(ShopTables(spark, base)), splits)


def customer_value_forecast(spark: SparkSession, base: str, cutoff: dt.datetime = dt.datetime(2025, 10, 1)) -> DataFrame:
    """What each customer will spend in the 90 days after ``cutoff``, beside what they did spend."""
    t = ShopTables(spark, base)
    return forecast.customer_value_forecast(t.users, t.transactions, cutoff)
