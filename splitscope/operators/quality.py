"""Data quality of an experiment's user table, and constraint audits of the stored tables."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope.functions.stats import null_double, r2
from splitscope.operators.experiment import CONTROL, TREATMENT
from splitscope.operators.ranking import exact_quantiles
from splitscope.session import reliable_checkpoint

# Columns of the user table examined for missing values, in report order.
EXAMINED_COLUMNS = ["user_id", "group_id", "group_name", "country", "device_type",
                    "transaction_count", "total_revenue", "converted"]


def _balance(c, t):
    return F.when((c == 0) | (t == 0), F.lit(0.0)).otherwise(
        F.abs(c - t).cast("double") / F.greatest(c, t).cast("double"))


def experiment_summary(metrics: DataFrame) -> DataFrame:
    """Rows, distinct users, arm sizes, balance ratio and overall conversion per experiment."""
    agg = metrics.groupBy("experiment_name").agg(
        F.count("*").alias("total_rows"), F.count_distinct("user_id").alias("total_users"),
        F.count_if(F.col("group_name") == CONTROL).alias("control_users"),
        F.count_if(F.col("group_name") == TREATMENT).alias("treatment_users"),
        F.sum("converted").alias("_conv"))
    return agg.select("experiment_name", "total_rows", "total_users", "control_users", "treatment_users",
                      _balance(F.col("control_users"), F.col("treatment_users")).alias("balance_ratio"),
                      (F.col("_conv") / F.col("total_users")).alias("overall_conversion_rate"))


def quality_score(metrics: DataFrame) -> DataFrame:
    """Score out of 100 lowered for imbalance, missing revenue and small samples.

    Non-buyers have NULL revenue and so count as missing data.
    """
    agg = metrics.groupBy("experiment_name").agg(
        F.count("*").alias("_rows"),
        F.count_if(F.col("group_name") == CONTROL).alias("_c"),
        F.count_if(F.col("group_name") == TREATMENT).alias("_t"),
        F.count_if(F.col("total_revenue").isNull()).alias("_null_rev"))
    balance = _balance(F.col("_c"), F.col("_t"))
    null_share = F.col("_null_rev") / F.col("_rows")
    penalty = F.when(F.col("_rows") < 1000, 20).when(F.col("_rows") < 10000, 10).otherwise(0).cast("int")
    score = F.greatest(F.lit(0.0), F.lit(100.0) - F.least(balance * 100.0, F.lit(20.0))
                       - null_share * 30.0 - penalty)
    return agg.select("experiment_name", balance.alias("balance_ratio"),
                      null_share.alias("null_revenue_share"), penalty.alias("size_penalty"),
                      score.alias("quality_score"))


def missing_values(metrics: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL count and percentage (2 decimals) per experiment and column that has any."""
    cols = columns or EXAMINED_COLUMNS
    agg = metrics.groupBy("experiment_name").agg(
        F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = agg.select("experiment_name", "_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])).alias("_m"))
    return (long.where(F.col("_m.null_count") > 0)
            .select("experiment_name", F.col("_m.column_name").alias("column_name"),
                    F.col("_m.null_count").alias("null_count"),
                    r2(F.col("_m.null_count") / F.col("_rows") * 100.0).alias("null_pct")))


def _revenue(metrics: DataFrame) -> DataFrame:
    return metrics.where(F.col("total_revenue").isNotNull()).select(
        "experiment_name", "user_id", "group_id", F.col("total_revenue").cast("double").alias("revenue"))


_MEMBER_KEY = ["user_id", "group_id"]


def revenue_outliers(metrics: DataFrame) -> DataFrame:
    """Values beyond the 1.5 IQR fences per experiment, with maximum and 99th percentile.

    Quartiles are exact (linear interpolation) and computed by ranking, so no
    experiment's values are held in one task.
    """
    rev = reliable_checkpoint(_revenue(metrics))
    q = exact_quantiles(rev, ["experiment_name"], "revenue", {"q1": 0.25, "q3": 0.75, "p99": 0.99},
                        tiebreak_cols=_MEMBER_KEY)
    fences = q.select("experiment_name", "n", "q1", "q3", "p99",
                      (F.col("q1") - (F.col("q3") - F.col("q1")) * 1.5).alias("_low"),
                      (F.col("q3") + (F.col("q3") - F.col("q1")) * 1.5).alias("_high"))
    counted = rev.join(fences, "experiment_name").groupBy(
        "experiment_name", "n", "q1", "q3", "p99").agg(
        F.count_if((F.col("revenue") < F.col("_low")) | (F.col("revenue") > F.col("_high"))).alias("outlier_count"),
        F.max("revenue").alias("max_value"))
    return counted.select("experiment_name", "q1", "q3", "outlier_count",
                          r2(F.col("outlier_count") / F.col("n") * 100.0).alias("outlier_pct"),
                          "max_value", "p99")


def revenue_distribution(metrics: DataFrame) -> DataFrame:
    """Mean, exact median, sample deviation and bias-corrected skewness of buyers' revenue."""
    rev = reliable_checkpoint(_revenue(metrics))
    med = exact_quantiles(rev, ["experiment_name"], "revenue", {"median": 0.5},
                          tiebreak_cols=_MEMBER_KEY).drop("n")
    mom = rev.groupBy("experiment_name").agg(
        F.count("*").alias("n"), F.avg("revenue").alias("mean"),
        F.stddev_samp("revenue").alias("std"), F.skewness("revenue").alias("_g1"),
        F.min("revenue").alias("_min"), F.max("revenue").alias("_max"))
    n = F.col("n").cast("double")
    skew = (F.when(F.col("n") < 3, null_double())
            .when(F.col("_min") == F.col("_max"), F.lit(0.0))
            .otherwise(F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2)))
    std = F.when(F.col("n") < 2, null_double()).otherwise(F.col("std"))
    return mom.join(med, "experiment_name").select(
        "experiment_name", "n", "mean", "median", std.alias("std"), skew.alias("skewness"))


def approx_revenue_quantiles(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of buyers' revenue per experiment.

    ``percentile_approx`` keeps a bounded sketch per partition and merges them;
    with accuracy 10000 the rank error is at most n / 10000.
    """
    rev = _revenue(metrics)
    levels = [0.25, 0.5, 0.75, 0.99]
    agg = rev.groupBy("experiment_name").agg(
        F.count("*").alias("n"), F.percentile_approx("revenue", levels, accuracy).alias("_q"))
    return agg.select("experiment_name", "n", *[F.col("_q")[i].alias(name) for i, name in
                                               enumerate(["q1", "median", "q3", "p99"])])


#: Keys whose values may occur once, and the columns that may only hold values of a primary key.
PRIMARY_KEYS = {"users": "user_id", "experiment_groups": "group_id", "user_assignments": "assignment_id",
                "products": "product_id", "shop_transactions": "transaction_id", "site_events": "event_id"}
UNIQUE = [("users", "user_uuid"), ("user_assignments", "user_id,experiment_name")]
REQUIRED = [("users", "user_uuid"), ("experiment_groups", "group_name"), ("shop_transactions", "transaction_date"),
            ("site_events", "event_type"), ("site_events", "event_timestamp")]
REFERENCES = {"users": [("user_assignments", "user_id"), ("shop_transactions", "user_id"), ("site_events", "user_id")],
              "experiment_groups": [("user_assignments", "group_id")],
              "products": [("shop_transactions", "product_id"), ("site_events", "product_id")]}


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per table, rule and column of the stored tables' declared constraints.

    ``tables`` maps the names users, experiment_groups, user_assignments,
    products, shop_transactions and site_events to DataFrames. Every rule has a
    row, also with zero violations.

    Each table is read once. A row yields one entry per rule: the key it checks, and the
    role it has there (0 holds the key, the others refer to it). Entries are counted
    by key in one shuffle, hot keys before it, so a key's holders and references meet
    without a join.
    """
    entries: dict[str, list] = {name: [] for name in PRIMARY_KEYS}
    rules = []  # table, rule, column, key space, role

    def add(table: str, rule: str, column: str, space: int, role: int = 0) -> None:
        names = column.split(",")
        filled = reduce(and_, [F.col(c).isNotNull() for c in names])
        texts = [c for c in names if c in ("user_uuid", "experiment_name")]
        numbers = [c for c in names if c not in texts]
        missing = rule == "not_null"
        entries[table].append(F.when(~filled if missing else filled, F.struct(
            F.lit(space).alias("space"), F.lit(role).alias("role"),
            (F.col(numbers[0]).cast("long") if numbers and not missing else F.lit(None).cast("long")).alias("number"),
            (F.col(texts[0]) if texts and not missing else F.lit(None).cast("string")).alias("text"))))
        rules.append((table, rule, column, space, role))

    for space, (table, key) in enumerate(PRIMARY_KEYS.items()):
        add(table, "primary_key", key, space)
        for role, (child, column) in enumerate(REFERENCES.get(table, []), 1):
            add(child, "foreign_key", column, space, role)
    for rule, columns in (("unique", UNIQUE), ("not_null", REQUIRED)):
        for table, column in columns:
            add(table, rule, column, 1 + max(r[3] for r in rules))

    found = reduce(DataFrame.unionAll, [
        tables[name].select(F.explode(F.array_compact(F.array(*made))).alias("e")).select("e.*") for name, made in entries.items()])
    roles = 1 + max(r[4] for r in rules)
    keys = found.groupBy("space", "number", "text").agg(*[F.count_if(F.col("role") == i).alias(f"role_{i}") for i in range(roles)])

    def violations(rule: str, space: int, role: int):
        count = F.col(f"role_{role}")
        if rule == "foreign_key":
            count = F.when(F.col("role_0") == 0, count)
        elif rule != "not_null":
            count = F.when(count > 0, count - 1)
        return F.coalesce(F.sum(F.when(F.col("space") == space, count)), F.lit(0))

    totals = keys.agg(*[violations(rule, space, role).alias(f"rule_{i}") for i, (_, rule, _, space, role) in enumerate(rules)])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                 F.col(f"rule_{i}").alias("violations")) for i, (table, rule, column, _, _) in enumerate(rules)])))


def purchase_reconciliation(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Users, products and times at which the number of orders differs from that of purchase events.

    Conversion is counted from orders and the funnel from events, so both should
    agree. Guests and unknown products take part; repeated rows count once.
    """
    orders = transactions.select("transaction_id", "user_id", "product_id", F.col("transaction_date").alias("purchased_at"))
    bought = events.where(F.col("event_type") == "purchase").select(
        "event_id", "user_id", "product_id", F.col("event_timestamp").alias("purchased_at"))
    keys = ("user_id", "product_id", "purchased_at")
    both = (orders.dropDuplicates(["transaction_id"]).select(*keys, F.lit(1).alias("order"), F.lit(0).alias("event"))
            .unionAll(bought.dropDuplicates(["event_id"]).select(*keys, F.lit(0), F.lit(1))))
    return both.groupBy(*keys).agg(F.sum("order").alias("orders"), F.sum("event").alias("purchase_events")).where("orders <> purchase_events")
