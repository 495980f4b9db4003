"""Registration-month cohorts: retention, revenue, lifetime value and their views.

The central result is the *cell* table (experiment, cohort month, group name,
month offset) built by ``cohort_cells``. Transactions are first reduced to one
row per (user, transaction month) - revenue summed map-side - and only then
joined to members, so the join never carries a heavy buyer's raw rows. Every
other cohort view (curves, pivots, lifts, statistics, LTV) reads the cell
table, which is small: cohorts x groups x periods per experiment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitscope.functions.stats import null_double, r2
from splitscope.operators.experiment import CONTROL, TREATMENT
from splitscope.operators.members import (
    distinct_transactions, group_names, members, named_members)

CELL_KEYS = ["experiment_name", "cohort_month", "group_name", "period_number"]


def _month(col: str):
    return F.trunc(F.col(col), "month")


def _period(tx_month: str, cohort_month: str):
    return ((F.year(tx_month) - F.year(cohort_month)) * 12
            + (F.month(tx_month) - F.month(cohort_month))).cast("int")


def cohort_rows(users: DataFrame, assignments: DataFrame, groups: DataFrame,
                transactions: DataFrame) -> DataFrame:
    """Members with registration dates, each with every transaction of theirs (or one empty row)."""
    m = members(assignments, users, groups, user_columns=("user_uuid", "registration_date")) \
        .where(F.col("registration_date").isNotNull())
    tx = distinct_transactions(transactions, "user_id", "transaction_date", "total_amount") \
        .where(F.col("user_id").isNotNull())
    # Inner join plus an anti join instead of one left join: a heavy buyer's
    # transactions then sit on a side that adaptive skew handling may split.
    bought = m.join(tx, "user_id")
    buyers = tx.groupBy("user_id").agg(F.count("*").alias("_n")).select("user_id")
    idle = m.join(buyers, "user_id", "left_anti")
    joined = bought.unionByName(idle, allowMissingColumns=True)
    return joined.select(
        "experiment_name", "user_id", "user_uuid", "registration_date",
        _month("registration_date").alias("cohort_month"), "group_id", "group_name",
        "transaction_id", "transaction_date", "total_amount",
        _month("transaction_date").alias("transaction_month"))


def cohort_user_summary(users: DataFrame, assignments: DataFrame, groups: DataFrame,
                        transactions: DataFrame) -> DataFrame:
    """Per user and distinct assigned group id (NULL if none), over all experiments.

    A user in the same group of two experiments has one row, so revenue is not
    doubled. Transactions of any date count, each transaction_id once.
    """
    assigned = assignments.where(F.col("user_id").isNotNull()).select("user_id", "group_id").distinct()
    tx = distinct_transactions(transactions, "user_id", "total_amount", "transaction_date") \
        .where(F.col("user_id").isNotNull())
    totals = tx.groupBy("user_id").agg(
        F.count("*").alias("transaction_count"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_revenue"),
        F.min("transaction_date").alias("first_purchase_date"))
    base = users.select("user_id", "user_uuid", "registration_date") \
        .join(assigned, "user_id", "left") \
        .join(group_names(groups), "group_id", "left") \
        .join(totals, "user_id", "left")
    return base.select(
        "user_id", "user_uuid", _month("registration_date").alias("cohort_month"), "group_id",
        "group_name", F.coalesce(F.col("transaction_count"), F.lit(0)).cast("long").alias("transaction_count"),
        "total_revenue", "first_purchase_date")


def cohort_members(users: DataFrame, assignments: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct (experiment, user, group name) members with a registration month."""
    return (named_members(assignments, users, groups, user_columns=("registration_date",))
            .where(F.col("registration_date").isNotNull())
            .select("experiment_name", "user_id", "group_name",
                    _month("registration_date").alias("cohort_month")))


def cohort_sizes(cmembers: DataFrame) -> DataFrame:
    """Distinct members per experiment, cohort month and group name, non-buyers included."""
    return cmembers.groupBy("experiment_name", "cohort_month", "group_name") \
        .agg(F.count("*").alias("cohort_size"))


def monthly_user_revenue(transactions: DataFrame) -> DataFrame:
    """One row per (user, transaction month): revenue of that month's distinct transactions."""
    tx = distinct_transactions(transactions, "user_id", "transaction_date", "total_amount") \
        .where(F.col("user_id").isNotNull())
    return (tx.groupBy("user_id", _month("transaction_date").alias("transaction_month"))
            .agg(F.sum("total_amount").alias("revenue")))


def cohort_cells(cmembers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per experiment, cohort, group name and non-negative month offset with a transaction.

    Columns: active_users, cohort_size, retention_rate (percent, 2 decimals),
    revenue, arpu (per active buyer, 2 decimals), cumulative_revenue.
    """
    activity = cmembers.join(monthly_user_revenue(transactions), "user_id") \
        .withColumn("period_number", _period("transaction_month", "cohort_month")) \
        .where(F.col("period_number") >= 0)
    cells = activity.groupBy(*CELL_KEYS).agg(
        F.count("*").alias("active_users"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    sized = cells.join(cohort_sizes(cmembers), ["experiment_name", "cohort_month", "group_name"])
    running = Window.partitionBy("experiment_name", "cohort_month", "group_name") \
        .orderBy("period_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sized.select(
        *CELL_KEYS, "active_users", "cohort_size",
        r2(F.col("active_users") / F.col("cohort_size") * 100.0).alias("retention_rate"),
        "revenue",
        r2(F.col("revenue").cast("double") / F.col("active_users")).alias("arpu"),
        F.sum("revenue").over(running).cast("decimal(20,2)").alias("cumulative_revenue"))


def cohort_retention(cells: DataFrame) -> DataFrame:
    """Retention view of the cells: active buyers, cohort size and retention rate."""
    return cells.select(*CELL_KEYS, "active_users", "cohort_size", "retention_rate")


def cohort_revenue(cells: DataFrame) -> DataFrame:
    """Revenue view of the cells: revenue, active buyers, ARPU and cumulative revenue."""
    return cells.select(*CELL_KEYS, "revenue", "active_users", "arpu", "cumulative_revenue")


def approx_cohort_cells(cmembers: DataFrame, transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Cohort retention cells with HyperLogLog distinct counts of buyers and members.

    The set of cells is exact; active_users and cohort_size are sketch estimates
    with relative standard deviation ``rsd``, so no exact distinct pass over
    the users is needed.
    """
    months = transactions.where(F.col("user_id").isNotNull()) \
        .select("user_id", _month("transaction_date").alias("transaction_month")).distinct()
    activity = cmembers.join(months, "user_id") \
        .withColumn("period_number", _period("transaction_month", "cohort_month")) \
        .where(F.col("period_number") >= 0)
    cells = activity.groupBy(*CELL_KEYS).agg(F.approx_count_distinct("user_id", rsd).alias("active_users"))
    sizes = cmembers.groupBy("experiment_name", "cohort_month", "group_name") \
        .agg(F.approx_count_distinct("user_id", rsd).alias("cohort_size"))
    return cells.join(sizes, ["experiment_name", "cohort_month", "group_name"]).select(
        *CELL_KEYS, "active_users", "cohort_size",
        (F.col("active_users") / F.col("cohort_size") * 100.0).alias("retention_rate"))


def cohort_ltv(cells: DataFrame) -> DataFrame:
    """Peak cumulative revenue per cohort and group divided by the cohort size (2 decimals)."""
    peak = cells.groupBy("experiment_name", "cohort_month", "group_name").agg(
        F.max("cumulative_revenue").alias("cumulative_revenue"), F.max("cohort_size").alias("cohort_size"))
    return peak.withColumn("ltv", r2(F.col("cumulative_revenue").cast("double") / F.col("cohort_size")))


def retention_matrix(cells: DataFrame) -> DataFrame:
    """Per experiment, group and cohort: retention by period 0..P as an array, gaps as 0.

    P is the experiment's largest period over all groups, so every row of an
    experiment has the same length. Each row gathers at most P + 1 cells.
    """
    longest = cells.groupBy("experiment_name").agg(F.max("period_number").alias("_p"))
    rows = cells.groupBy("experiment_name", "group_name", "cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("period_number"), F.col("retention_rate"))))
        .alias("_by_period"))
    rows = rows.join(longest, "experiment_name")
    retention = F.transform(F.sequence(F.lit(0), F.col("_p")),
                            lambda i: F.coalesce(F.element_at(F.col("_by_period"), i), F.lit(0.0)))
    return rows.select("experiment_name", "group_name", "cohort_month", retention.alias("retention"))


def _lift_by_period(cells: DataFrame, metric: str, prefix: str) -> DataFrame:
    c = F.avg(F.when(F.col("group_name") == CONTROL, F.col(metric)))
    t = F.avg(F.when(F.col("group_name") == TREATMENT, F.col(metric)))
    agg = cells.groupBy("experiment_name", "period_number").agg(
        c.alias(f"control_{prefix}"), t.alias(f"treatment_{prefix}"))
    cc, tt = F.col(f"control_{prefix}"), F.col(f"treatment_{prefix}")
    lift = F.when(cc.isNull() | tt.isNull() | (cc == 0), null_double()).otherwise(r2((tt - cc) / cc * 100.0))
    return agg.withColumn("lift", lift)


def retention_lift_by_period(cells: DataFrame) -> DataFrame:
    """Mean rounded retention per period for control and treatment, and the lift (2 decimals)."""
    return _lift_by_period(cells, "retention_rate", "retention")


def arpu_lift_by_period(cells: DataFrame) -> DataFrame:
    """Mean rounded ARPU per period for control and treatment, and the lift (2 decimals)."""
    return _lift_by_period(cells, "arpu", "arpu")


def retention_curve(cells: DataFrame) -> DataFrame:
    """Unweighted mean retention across cohorts per experiment, group and period."""
    return cells.groupBy("experiment_name", "group_name", "period_number").agg(
        F.avg("retention_rate").alias("avg_retention_rate"), F.count("*").alias("cohorts"))


def cumulative_revenue_curve(cells: DataFrame) -> DataFrame:
    """Unweighted mean cumulative revenue across cohorts per experiment, group and period."""
    return cells.groupBy("experiment_name", "group_name", "period_number").agg(
        F.avg(F.col("cumulative_revenue").cast("double")).alias("avg_cumulative_revenue"),
        F.count("*").alias("cohorts"))


def cell_stats(cells: DataFrame, metric: str) -> DataFrame:
    """Mean, sample deviation, minimum and maximum of a cell metric per group (2 decimals)."""
    v = F.col(metric).cast("double")
    return cells.groupBy("experiment_name", "group_name").agg(
        r2(F.avg(v)).alias("mean"), r2(F.stddev_samp(v)).alias("std"),
        r2(F.min(v)).alias("min"), r2(F.max(v)).alias("max"))


def overall_retention_lift(cells: DataFrame, noted_above: float = 5.0,
                           escalated_above: float = 10.0) -> DataFrame:
    """Relative gap of mean cohort retention, treatment against control, with alert flags."""
    agg = cells.groupBy("experiment_name").agg(
        F.avg(F.when(F.col("group_name") == CONTROL, F.col("retention_rate"))).alias("control_avg_retention"),
        F.avg(F.when(F.col("group_name") == TREATMENT, F.col("retention_rate"))).alias("treatment_avg_retention"))
    c, t = F.col("control_avg_retention"), F.col("treatment_avg_retention")
    diff = F.when(c.isNull() | t.isNull() | (c == 0), null_double()).otherwise((t - c) / c * 100.0)
    agg = agg.withColumn("retention_diff", diff)
    return agg.select("*", (F.abs("retention_diff") > noted_above).alias("noted"),
                      (F.abs("retention_diff") > escalated_above).alias("escalated"))


def cohort_coverage(users: DataFrame, assignments: DataFrame, groups: DataFrame, transactions: DataFrame,
                    cells: DataFrame) -> DataFrame:
    """Row and cell counts, cohort date range and retention range per experiment.

    ``cohort_rows`` would have a row per order of a member, or one for a member without
    orders. They are only counted here, from the number of orders per user.
    """
    m = members(assignments, users, groups, user_columns=("registration_date",)) \
        .where(F.col("registration_date").isNotNull())
    orders = distinct_transactions(transactions, "user_id").where(F.col("user_id").isNotNull()) \
        .groupBy("user_id").agg(F.count("*").alias("_orders"))
    r = m.join(orders, "user_id", "left").withColumn("cohort_month", _month("registration_date")) \
        .groupBy("experiment_name").agg(
        F.sum(F.coalesce("_orders", F.lit(1))).alias("cohort_rows"), F.min("cohort_month").alias("first_cohort"),
        F.max("cohort_month").alias("last_cohort"))
    c = cells.groupBy("experiment_name").agg(
        F.count("*").alias("cells"), F.min("retention_rate").alias("min_retention"),
        F.max("retention_rate").alias("max_retention"))
    out = r.join(c, "experiment_name", "left")
    return out.select("experiment_name", "cohort_rows",
                      F.coalesce(F.col("cells"), F.lit(0)).cast("long").alias("cells"),
                      "first_cohort", "last_cohort", "min_retention", "max_retention")


__all__ = [
    "cohort_rows", "cohort_user_summary", "cohort_members", "cohort_sizes", "monthly_user_revenue",
    "cohort_cells", "cohort_retention", "cohort_revenue", "approx_cohort_cells", "cohort_ltv", "retention_matrix",
    "retention_lift_by_period", "arpu_lift_by_period", "retention_curve", "cumulative_revenue_curve",
    "cell_stats", "overall_retention_lift", "cohort_coverage",
]
