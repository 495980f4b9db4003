"""Experiment membership and per-user fact rollups.

Every analysis starts from the same two building blocks:

- *members*: clean (experiment, user, group) rows from the assignment table,
  restricted to known users and known groups;
- *per-user facts*: transactions (or events) rolled up to one row per user
  before any join, so that a user owning a large share of the fact rows is
  collapsed by map-side partial aggregation instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def group_names(groups: DataFrame) -> DataFrame:
    """(group_id, group_name) of the known arms."""
    return groups.select("group_id", "group_name")


def valid_assignments(assignments: DataFrame) -> DataFrame:
    """Assignment rows that name an experiment, a user and a group."""
    return (assignments
            .where(F.col("experiment_name").isNotNull() & F.col("user_id").isNotNull()
                   & F.col("group_id").isNotNull())
            .select("experiment_name", "user_id", "group_id"))


def members(assignments: DataFrame, users: DataFrame, groups: DataFrame,
            user_columns: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (experiment_name, user_id, group_id) with group_name.

    Only assignments whose user exists in ``users`` and whose group exists in
    ``groups`` count. ``user_columns`` (attributes of the user, unique by
    user_id) are carried over from ``users``. The users join shuffles on
    user_id; the de-duplication reuses that partitioning.
    """
    user_side = users.select("user_id", *user_columns).where(F.col("user_id").isNotNull())
    joined = (valid_assignments(assignments)
              .join(group_names(groups), "group_id")
              .join(user_side, "user_id"))
    # group_name depends on group_id and the user columns on user_id (both keys), so a
    # distinct over all columns is the (experiment, user, group) de-duplication; it is a
    # keys-only hash aggregate that reuses the join's user_id partitioning.
    return joined.select("experiment_name", "user_id", "group_id", "group_name", *user_columns).distinct()


def named_members(assignments: DataFrame, users: DataFrame, groups: DataFrame,
                  user_columns: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (experiment_name, user_id, group_name): arms sharing a name merge."""
    user_side = users.select("user_id", *user_columns).where(F.col("user_id").isNotNull())
    joined = (valid_assignments(assignments)
              .join(group_names(groups), "group_id")
              .join(user_side, "user_id"))
    return joined.select("experiment_name", "user_id", "group_name", *user_columns).distinct()


def distinct_transactions(transactions: DataFrame, *columns: str) -> DataFrame:
    """One row per transaction_id (repeated rows are exact copies)."""
    cols = ["transaction_id", *[c for c in columns if c != "transaction_id"]]
    return transactions.select(*cols).dropDuplicates(["transaction_id"])


def user_transaction_totals(transactions: DataFrame) -> DataFrame:
    """Per buyer: transaction_count, total_revenue (NULL if no amount), first purchase.

    De-duplicates on transaction_id, then aggregates by user_id with partial
    aggregation, so a heavy buyer is reduced map-side.
    """
    tx = distinct_transactions(transactions, "user_id", "total_amount", "transaction_date")
    return (tx.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count("*").alias("transaction_count"),
                 F.sum("total_amount").alias("total_revenue"),
                 F.min("transaction_date").alias("first_purchase_date")))


def stage_flags(events: DataFrame, stages: dict[str, str]) -> DataFrame:
    """Per user with any event: one 0/1 flag per funnel stage.

    ``stages`` maps output column -> exact event_type. Events are reduced to
    one row per user with partial aggregation before any join.
    """
    aggs = [F.max(F.when(F.col("event_type") == F.lit(t), 1).otherwise(0)).alias(c)
            for c, t in stages.items()]
    return (events.where(F.col("user_id").isNotNull())
            .select("user_id", "event_type")
            .groupBy("user_id").agg(*aggs))
