"""What members order before and after their experiment starts for them.

A member starts at the earliest assignment to a group of that name. Comparing
every order with its user's starts would send all orders of a heavy buyer to one
task. Orders are therefore summed by user and day first; only those of a day on
which the user starts stay single, since that day has orders on both sides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitscope.operators.experiment import CONTROL, TREATMENT, welch_columns, ztest_columns
from splitscope.operators.members import distinct_transactions

SAME = 1e-6  # adjusted revenues that differ by less are equal
_MEMBER = ("experiment_name", "user_id", "group_name")


def member_starts(assignments: DataFrame, users: DataFrame, groups: DataFrame) -> DataFrame:
    """``experiment_name, user_id, group_name, start``: earliest assignment of known users to known groups."""
    dated = assignments.where("experiment_name IS NOT NULL AND assigned_at IS NOT NULL")
    return (dated.join(groups.select("group_id", "group_name"), "group_id").join(users.select("user_id"), "user_id")
            .groupBy(*_MEMBER).agg(F.min("assigned_at").alias("start")))


def order_pieces(transactions: DataFrame, starts: DataFrame) -> DataFrame:
    """``user_id, at, amount``: orders summed by user and day, but single on days on which the user starts.

    ``at`` is the first order's time, so a piece lies wholly before or wholly after each start.
    """
    orders = distinct_transactions(transactions, "user_id", "transaction_date", "total_amount").withColumn("day", F.to_date("transaction_date"))
    days = starts.select("user_id", F.to_date("start").alias("day")).distinct().withColumn("single", F.lit(True))
    return (orders.where("user_id IS NOT NULL").join(days, ["user_id", "day"], "left")
            .groupBy("user_id", "day", F.when(F.col("single"), F.col("transaction_id")).alias("order"))
            .agg(F.min("transaction_date").alias("at"), F.sum("total_amount").alias("amount")).select("user_id", "at", "amount"))


def first_orders(starts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Members with ``bought``, the time of the user's first order at or after the start, NULL without one."""
    later = starts.join(order_pieces(transactions, starts), "user_id").where("at >= start")
    return starts.join(later.groupBy(*_MEMBER).agg(F.min("at").alias("bought")), list(_MEMBER), "left")


def experiment_timeline(starts: DataFrame, transactions: DataFrame, control: str = CONTROL, treatment: str = TREATMENT,
                        alpha: float = 0.05) -> DataFrame:
    """Members and buyers so far in both arms on each day on which any member starts or buys, with the test to date.

    The test isn't corrected for repeated looks.
    """
    firsts = first_orders(starts.where(F.col("group_name").isin(control, treatment)), transactions)
    moves = firsts.select("experiment_name", "group_name", F.explode(F.array(
        F.struct(F.to_date("start").alias("day"), F.lit(0).alias("buys")), F.struct(F.to_date("bought").alias("day"), F.lit(1).alias("buys")))).alias("m"))
    counts = {f"{arm}_{what}": (F.col("group_name") == name) & (F.col("m.buys") == buys)
              for buys, what in enumerate(("users", "buyers")) for arm, name in (("control", control), ("treatment", treatment))}
    daily = moves.where("m.day IS NOT NULL").groupBy("experiment_name", F.col("m.day").alias("day")).agg(
        *[F.count_if(condition).alias(name) for name, condition in counts.items()])
    so_far = Window.partitionBy("experiment_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select("experiment_name", "day", *[F.sum(name).over(so_far).alias(name) for name in counts])
    test = ztest_columns(*map(F.col, counts), alpha)
    return running.select("*", test["lift_percentage"].alias("lift_percentage"), test["z_statistic"].alias("z_statistic"),
                          test["p_value"].alias("p_value"), test["statistically_significant"].alias("significant"))


def prior_adjusted_revenue_test(starts: DataFrame, transactions: DataFrame, control: str = CONTROL, treatment: str = TREATMENT,
                                alpha: float = 0.05) -> DataFrame:
    """The revenue test on what members spend from their start on, less what their earlier spending predicts.

    One aggregate of means, variances and covariances per experiment gives the slope
    and both arms' adjusted moments. Experiments need two members in each arm.
    """
    arms = starts.where(F.col("group_name").isin(control, treatment))
    before = F.col("at") < F.col("start")
    spent = arms.join(order_pieces(transactions, arms), "user_id").groupBy(*_MEMBER).agg(
        F.sum(F.when(before, F.col("amount"))).alias("x"), F.sum(F.when(~before, F.col("amount"))).alias("y"))
    rows = arms.join(spent, list(_MEMBER), "left").select(
        "experiment_name", "group_name", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in "xy"])
    moments = []
    for suffix, chosen in (("", F.lit(True)), ("_c", F.col("group_name") == control), ("_t", F.col("group_name") == treatment)):
        x, y = (F.when(chosen, F.col(c)) for c in "xy")
        moments += [F.count(x).alias(f"n{suffix}"), F.avg(x).alias(f"mx{suffix}"), F.avg(y).alias(f"my{suffix}"),
                    F.var_samp(x).alias(f"vx{suffix}"), F.var_samp(y).alias(f"vy{suffix}"), F.covar_samp(x, y).alias(f"cov{suffix}")]
    theta = F.when(F.col("vx") == 0, 0.0).otherwise(F.col("cov") / F.col("vx"))
    found = rows.groupBy("experiment_name").agg(*moments).where("n_c > 1 AND n_t > 1").withColumn("theta", theta)

    def variance(suffix: str) -> Column:
        parts = F.col(f"vy{suffix}") + F.col("theta") ** 2 * F.col(f"vx{suffix}")
        value = parts - 2 * F.col("theta") * F.col(f"cov{suffix}")
        return F.when(value <= F.greatest(F.lit(SAME ** 2), 1e-13 * parts), 0.0).otherwise(value)  # what rounding leaves

    means = [F.col(f"my{s}") - F.col("theta") * (F.col(f"mx{s}") - F.col("mx")) for s in ("_c", "_t")]
    found = found.select("*", means[0].alias("m_c"), means[1].alias("m_t"), variance("_c").alias("v_c"), variance("_t").alias("v_t"))
    near = F.when(F.abs(F.col("m_t") - F.col("m_c")) <= SAME, F.col("m_c")).otherwise(F.col("m_t"))
    test = welch_columns(F.col("n_c"), F.col("n_t"), F.col("m_c"), near, F.col("v_c"), F.col("v_t"), alpha)
    reduction = F.when((F.col("vy") == 0) | (F.col("vx") == 0), 0.0).otherwise(F.col("cov") / F.col("vx") * F.col("cov") / F.col("vy"))
    return found.select("experiment_name", "theta", reduction.alias("variance_reduction"), F.col("m_c").alias("control_adjusted_revenue"),
                        F.col("m_t").alias("treatment_adjusted_revenue"), test["t_statistic"].alias("t_statistic"),
                        test["p_value"].alias("p_value"), test["statistically_significant"].alias("significant"))


def time_to_first_purchase(assignments: DataFrame, users: DataFrame, groups: DataFrame, transactions: DataFrame,
                           end: dt.datetime) -> DataFrame:
    """Share of members that have bought after each number of days, by the Kaplan-Meier estimate.

    Members who haven't bought by ``end`` count as long as they were watched, not as
    non-buyers. Assignments and orders from ``end`` on are ignored.
    """
    until = F.lit(end).cast("timestamp_ntz")
    starts = member_starts(assignments.where(F.col("assigned_at") < until), users, groups)
    firsts = first_orders(starts, transactions.where(F.col("transaction_date") < until))
    days = F.extract(F.lit("DAY"), F.coalesce("bought", until) - F.col("start")).cast("int")
    counts = firsts.groupBy("experiment_name", "group_name", days.alias("day")).agg(
        F.count(F.lit(1)).alias("members"), F.count("bought").alias("buyers"))
    by_day = Window.partitionBy("experiment_name", "group_name").orderBy("day")
    counts = counts.withColumn("at_risk", F.sum("members").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    left = F.product(1 - F.col("buyers") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("bought_percentage", 100 * (1 - left)).where("buyers > 0").select(
        "experiment_name", "group_name", "day", "at_risk", "buyers", "bought_percentage")
