"""Normalising the flat order feed into stored tables, and keyed table updates.

The feed carries one line per order with a buyer handle and no ids. These
operators derive buyers, registration dates, surrogate ids, products,
transaction facts, purchase events and a reproducible group split, all as
set-oriented DataFrame steps (no read-back of inserted rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitscope.operators.members import distinct_transactions
from splitscope.operators.ranking import ordered_positions

BUYER_KEY = ("user_name", "age", "country")
# Unsigned 32-bit bucket threshold of a 50/50 split: 2^31.
HALF_BUCKET = 2147483648


def name_uuid(*cols: Column | str, namespace: str = "") -> Column:
    """A stable UUID-formatted text id from the MD5 of a column tuple.

    The tuple is serialised as JSON, so distinct tuples give distinct inputs
    (NULL included); equal tuples give the same id on every run.
    """
    payload = F.to_json(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]),
                        {"ignoreNullFields": "false"})
    h = F.md5(F.concat(F.lit(namespace), payload))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def distinct_buyers(feed: DataFrame, key: Sequence[str] = BUYER_KEY) -> DataFrame:
    """Distinct buyer keys among lines with a user_name, each with a stable user_uuid."""
    keys = list(key)
    return (feed.where(F.col("user_name").isNotNull()).select(*keys).distinct()
            .withColumn("user_uuid", name_uuid(*keys, namespace="buyer:")))


def first_seen(feed: DataFrame, offset_days: int = 30) -> DataFrame:
    """Per distinct (user_name, age, country): first purchase under the name, and registration.

    The first purchase is over all lines of the user_name, whatever their age or
    country; registration is that moment minus ``offset_days`` days.
    """
    named = feed.where(F.col("user_name").isNotNull())
    first = named.groupBy("user_name").agg(F.min("transaction_date").alias("first_purchase"))
    buyers = named.select(*BUYER_KEY).distinct()
    return buyers.join(first, "user_name").select(
        *BUYER_KEY, "first_purchase",
        (F.col("first_purchase") - F.make_dt_interval(F.lit(offset_days))).alias("registration_date"))


def union_users(buyers: DataFrame, others: DataFrame) -> DataFrame:
    """All rows of both user tables, columns matched by name, nothing de-duplicated."""
    return buyers.unionByName(others.select(*buyers.columns))


def surrogate_keys(df: DataFrame, order_cols: Sequence[str], key_col: str = "surrogate_id",
                   start_id: int = 1) -> DataFrame:
    """Dense consecutive ids in ``order_cols`` order, as a serial column would assign.

    Built on ``ordered_positions``: range slices are numbered locally and offset
    by the counts of earlier slices, so no task sees the whole table.
    """
    return ordered_positions(df, [], list(order_cols), position_col=key_col, start=start_id)


def resolve_keys(probe: DataFrame, lookup: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Map each distinct probe key to the largest id the lookup gives it, NULL when absent."""
    latest = lookup.where(F.col(key_col).isNotNull()).groupBy(key_col).agg(F.max(id_col).alias(id_col))
    return probe.select(key_col).distinct().join(latest, key_col, "left")


def product_name(category: Column, line_id: Column) -> Column:
    """'Product <category> <line id>'; NULL when the category is NULL."""
    return F.concat(F.lit("Product "), category, F.lit(" "), line_id.cast("string"))


def to_cents(amount: Column) -> Column:
    """Amount rounded to cents; NULL if it isn't finite or too large."""
    return F.round(amount, 2).try_cast("decimal(10,2)")


def product_dim(feed: DataFrame) -> DataFrame:
    """Distinct (product_name, category, price) of one product per feed line."""
    return feed.select(product_name(F.col("category"), F.col("transaction_id")).alias("product_name"),
                       "category", to_cents(F.col("total_amount")).alias("price")).distinct()


def transaction_fact(feed: DataFrame) -> DataFrame:
    """Transaction rows per feed line: quantity 1, amount in cents, product name, session id."""
    return feed.select(
        "transaction_id", "user_name",
        product_name(F.col("category"), F.col("transaction_id")).alias("product_name"),
        "transaction_date", F.lit(1).cast("int").alias("quantity"),
        to_cents(F.col("total_amount")).alias("total_amount"),
        name_uuid("transaction_id", namespace="session:").alias("session_id"))


def purchase_events(transactions: DataFrame) -> DataFrame:
    """One 'purchase' event per distinct transaction, at the transaction's time."""
    tx = distinct_transactions(transactions, "user_id", "product_id", "transaction_date", "session_id")
    return tx.select("transaction_id", "user_id", F.lit("purchase").alias("event_type"), "product_id",
                     F.col("transaction_date").alias("event_timestamp"), "session_id")


def non_buyers(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Users whose user_id appears in no transaction (any date or amount)."""
    buyers = transactions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("*").alias("_n")).select("user_id")
    return users.join(buyers, "user_id", "left_anti")


def split_bucket(experiment_name: str, user_id: Column) -> Column:
    """First 8 hex digits of md5('<experiment>:<user_id>') as an unsigned integer."""
    h = F.md5(F.concat(F.lit(f"{experiment_name}:"), user_id.cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("long")


def assign_groups(users: DataFrame, groups: DataFrame, experiment_name: str = "exp_a",
                  assigned_at: str = "2026-01-01 00:00:00",
                  control: str = "control", treatment: str = "treatment") -> DataFrame:
    """Split every user 50/50 into control or treatment of ``experiment_name`` by a salted hash.

    The split depends only on the name and the user id. Each arm takes the
    smallest group_id carrying its name.
    """
    arm_ids = (groups.where(F.col("group_name").isin(control, treatment))
               .groupBy("group_name").agg(F.min("group_id").alias("group_id")))
    arm = F.when(split_bucket(experiment_name, F.col("user_id")) < HALF_BUCKET, control).otherwise(treatment)
    # arm_ids has at most two rows: one per arm name.
    return (users.select("user_id").withColumn("group_name", arm)
            .join(F.broadcast(arm_ids), "group_name", "left")
            .select("user_id", "group_id", "group_name", F.lit(experiment_name).alias("experiment_name"),
                    F.to_timestamp_ntz(F.lit(assigned_at)).alias("assigned_at")))


def adjust_group_amounts(transactions: DataFrame, assignments: DataFrame, groups: DataFrame,
                         experiment_name: str = "rec_widget_v3", group_name: str = "treatment",
                         factor: str = "1.1") -> DataFrame:
    """Multiply the amounts of one experiment arm's transactions by ``factor`` (half-up to cents).

    ``factor`` is a decimal text so that, e.g., 1.1 is exact. All rows are kept,
    repeated rows included; rows of non-members, NULL users or NULL amounts are
    unchanged. Transactions stay on the left of a left join, the side adaptive
    skew handling may split for a heavy buyer.
    """
    arm_ids = groups.where(F.col("group_name") == F.lit(group_name)).select("group_id")
    member_ids = (assignments.where((F.col("experiment_name") == F.lit(experiment_name))
                                    & F.col("user_id").isNotNull())
                  .join(arm_ids, "group_id", "left_semi")
                  .select("user_id").distinct().withColumn("_member", F.lit(True)))
    joined = transactions.join(member_ids, "user_id", "left")
    scaled = F.round(F.col("total_amount") * F.lit(factor).cast("decimal(20,10)"), 2).cast("decimal(10,2)")
    amount = F.when(F.col("_member") & F.col("total_amount").isNotNull(), scaled).otherwise(F.col("total_amount"))
    return joined.select(*[amount.alias(c) if c == "total_amount" else F.col(c) for c in transactions.columns])
