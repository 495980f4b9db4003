"""Feed loading jobs: read the raw order feed and derive the stored tables.

``feed_full_load`` composes the steps into a full refresh: every table is
published in one release under the shared folder and then audited.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitscope.operators import loading as ld
from splitscope.operators import quality as qu
from splitscope.session import work_path
from splitscope.sources import releases, sinks
from splitscope.sources.feed import read_order_feed
from splitscope.sources.tables import SCHEMAS, ShopTables, table_path, write_partitioned


def _feed(spark: SparkSession, base: str, feed_path: str | None, feed_format: str):
    return read_order_feed(spark, feed_path or table_path(base, "order_feed"), fmt=feed_format)


def loaded_feed(spark: SparkSession, base: str, feed_path: str | None = None,
                feed_format: str = "parquet") -> DataFrame:
    """Loadable feed lines of ``<base>/order_feed.parquet`` (or of ``feed_path``, Parquet or CSV)."""
    return _feed(spark, base, feed_path, feed_format)[0]


def read_feed_csv(spark: SparkSession, base: str, feed_path: str | None = None,
                  feed_format: str = "parquet", quarantine_path: str | None = None) -> DataFrame:
    """Loadable, de-duplicated feed lines with parsed dates (unloadable lines are quarantined).

    Lines that can't load are written with their reason to ``quarantine_path``, by default
    a fresh folder under the shared folder.

    The feed is the stored ``order_feed`` table unless ``feed_path`` names another
    file or folder; ``feed_format`` is ``"parquet"`` or ``"csv"`` (with a header row).
    """
    loaded, quarantine = _feed(spark, base, feed_path, feed_format)
    sinks.overwrite_table(quarantine, quarantine_path or work_path(spark, "feed_quarantine"))
    return loaded


def feed_quarantine(spark: SparkSession, base: str, feed_path: str | None = None,
                    feed_format: str = "parquet") -> DataFrame:
    """Feed lines that cannot load, with the reason."""
    return _feed(spark, base, feed_path, feed_format)[1]


def distinct_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct feed buyers by (user_name, age, country) with a stable user_uuid."""
    return ld.distinct_buyers(loaded_feed(spark, base))


def first_seen(spark: SparkSession, base: str, offset_days: int = 30) -> DataFrame:
    """Feed buyers with first purchase and a registration date ``offset_days`` earlier."""
    return ld.first_seen(loaded_feed(spark, base), offset_days)


def product_dim(spark: SparkSession, base: str) -> DataFrame:
    """Products derived from the feed, one per line."""
    return ld.product_dim(loaded_feed(spark, base))


def transaction_fact(spark: SparkSession, base: str) -> DataFrame:
    """Transaction fact rows derived from the feed."""
    return ld.transaction_fact(loaded_feed(spark, base))


def purchase_events(spark: SparkSession, base: str) -> DataFrame:
    """One purchase event per distinct stored transaction."""
    return ld.purchase_events(ShopTables(spark, base).transactions)


def non_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Users without any transaction."""
    t = ShopTables(spark, base)
    return ld.non_buyers(t.users, t.transactions)


def surrogate_keys(spark: SparkSession, base: str, start_id: int = 1) -> DataFrame:
    """Dense serial ids for users in load order (created_at, user_uuid, user_id)."""
    users = ShopTables(spark, base).users
    keyed = ld.surrogate_keys(users.select("user_id", "created_at", "user_uuid"),
                              ["created_at", "user_uuid", "user_id"], "surrogate_id", start_id)
    return keyed.select("user_id", "surrogate_id")


def assign_groups(spark: SparkSession, base: str, experiment_name: str = "exp_a",
                  assigned_at: str = "2026-01-01 00:00:00") -> DataFrame:
    """A reproducible 50/50 control/treatment split of all users."""
    t = ShopTables(spark, base)
    return ld.assign_groups(t.users, t.groups, experiment_name, assigned_at)


def adjust_group_amounts(spark: SparkSession, base: str, experiment_name: str = "rec_widget_v3",
                         group_name: str = "treatment", factor: str = "1.1") -> DataFrame:
    """Transactions with one arm's amounts scaled, written to a new table and read back."""
    t = ShopTables(spark, base)
    updated = ld.adjust_group_amounts(t.transactions, t.assignments, t.groups,
                                      experiment_name, group_name, factor)
    target = work_path(spark, "adjusted_transactions")
    sinks.overwrite_table(updated, target)
    return spark.read.schema(updated.schema).parquet(target)


def build_feed_tables(feed: DataFrame, experiment_name: str = "exp_a", offset_days: int = 30,
                      assigned_at: str = "2026-01-01 00:00:00",
                      groups: DataFrame | None = None) -> dict[str, DataFrame]:
    """Derive users, products, transactions, events, groups and assignments from loaded feed lines.

    Buyers get serial ids in (registration_date, user_uuid) order; a buyer
    handle that maps to several (age, country) keys resolves to the highest id.
    """
    spark = feed.sparkSession
    seen = ld.first_seen(feed, offset_days)
    seen = seen.select(*[F.col(c).alias(f"_{c}" if c in ld.BUYER_KEY else c) for c in seen.columns])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ld.BUYER_KEY])  # age and country may be missing
    buyers = ld.distinct_buyers(feed).join(seen, same).drop(*[f"_{c}" for c in ld.BUYER_KEY])
    keyed = ld.surrogate_keys(buyers, ["registration_date", "user_uuid"], "user_id")
    users = keyed.select("user_id", "user_uuid", "registration_date", "country",
                         F.lit(None).cast("string").alias("device_type"),
                         F.col("registration_date").alias("created_at"))
    handles = keyed.select("user_name", "user_id")
    products = ld.surrogate_keys(ld.product_dim(feed), ["product_name", "category", "price"], "product_id")
    products = products.select("product_id", "product_name", "category", "price",
                               F.current_timestamp().cast("timestamp_ntz").alias("created_at"))
    facts = ld.transaction_fact(feed)
    user_ids = ld.resolve_keys(facts.select("user_name"), handles, "user_name", "user_id")
    # Products without a category have no name and are told apart by price; both may be missing.
    product_ids = products.groupBy(F.col("product_name").alias("_name"), F.col("price").alias("_price")).agg(
        F.max("product_id").alias("product_id"))
    same = F.col("product_name").eqNullSafe(F.col("_name")) & F.col("total_amount").eqNullSafe(F.col("_price"))
    transactions = (facts.join(user_ids, "user_name", "left").join(product_ids, same, "left")
                    .select("transaction_id", "user_id", "product_id", "transaction_date", "quantity",
                            "total_amount", "session_id",
                            F.col("transaction_date").alias("created_at")))
    events = ld.purchase_events(transactions).select(
        F.col("transaction_id").alias("event_id"), "user_id", "event_type", "product_id",
        "event_timestamp", "session_id", F.col("event_timestamp").alias("created_at"))
    if groups is None:
        groups = spark.createDataFrame(
            [(1, "control", "Current experience"), (2, "treatment", "Experience under test")],
            "group_id bigint, group_name string, description string") \
            .withColumn("created_at", F.to_timestamp_ntz(F.lit(assigned_at)))
    split = ld.assign_groups(users, groups, experiment_name, assigned_at)
    assignments = ld.surrogate_keys(split, ["user_id"], "assignment_id").select(
        "assignment_id", "user_id", "group_id", "experiment_name", "assigned_at")
    return {"users": users, "experiment_groups": groups, "user_assignments": assignments,
            "products": products, "shop_transactions": transactions, "site_events": events}


def feed_full_load(spark: SparkSession, base: str, target: str | None = None,
                   parallel_writes: int = 4, feed_path: str | None = None,
                   feed_format: str = "parquet") -> DataFrame:
    """Full refresh from the order feed: write every derived table, then audit constraints.

    All tables are published as one release under ``target`` (a fresh folder under
    the shared folder by default) together with the quarantined feed lines, so
    readers never see new and old tables mixed. The result is the constraint audit
    of the written tables plus one 'row_count' row per table.
    """
    loaded, quarantine = _feed(spark, base, feed_path, feed_format)
    target = target or work_path(spark, "feed_load")
    tables = build_feed_tables(loaded)
    stored = ShopTables(spark, releases.publish(dict(tables, feed_quarantine=quarantine), target, parallel_writes))
    written = {name: stored.read(name) for name in tables}
    audit = qu.constraint_audit(written)
    counts = None
    for name, df in written.items():
        c = df.agg(F.count("*").alias("violations")).select(
            F.lit(name).alias("table_name"), F.lit("row_count").alias("rule"),
            F.lit("*").alias("column_name"), "violations")
        counts = c if counts is None else counts.unionByName(c)
    return audit.unionByName(counts)


def store_partitioned(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Copy the stored tables under ``target`` in the partitioned layout and return row counts.

    The assignment table is partitioned by experiment, so an analysis of one
    experiment prunes to its files; every job reads either layout.
    """
    target = target or work_path(spark, "partitioned_tables")
    names = [n for n in SCHEMAS if n != "order_feed"]
    source = ShopTables(spark, base)
    for name in names:
        write_partitioned(source.read(name), target, name)
    stored = ShopTables(spark, target)
    counts = None
    for name in names:
        part = stored.read(name).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(table_path(target, name)).alias("path"))
        counts = part if counts is None else counts.unionByName(part)
    return counts
