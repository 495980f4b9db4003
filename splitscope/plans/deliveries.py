"""Load deliveries of the order feed one after another into tables that keep growing.

Each delivery is published as one release. Its products, transactions, purchase events
and quarantined lines are only what it adds, so stored rows are never touched; its
``users`` table is complete. A delivery that fails half-way leaves nothing behind
and can be sent again. Deliveries may overlap and come in any order, but only one
may be loaded at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitscope.operators import loading as ld
from splitscope.session import reliable_checkpoint
from splitscope.sources import releases
from splitscope.sources.feed import split_feed


def load_delivery(lines: DataFrame, root: str, offset_days: int = 30) -> str:
    """Add raw feed ``lines`` to the tables under ``root``; returns the folder of what was added.

    Lines whose ``transaction_id`` is stored add nothing. Buyers keep their ``user_id``;
    their registration moves back if an earlier purchase turns up.
    """
    spark = lines.sparkSession
    loaded, quarantine = split_feed(lines)
    new, known = loaded.dropDuplicates(["transaction_id"]), None
    if releases.has_release(spark, root):
        known = releases.read_current(spark, root, "users")
        new = new.join(releases.read_all(spark, root, "shop_transactions").select("transaction_id"), "transaction_id", "left_anti")
    new = reliable_checkpoint(new)
    dates = new.where(F.col("user_name").isNotNull()).groupBy("user_name").agg(
        (F.min("transaction_date") - F.make_dt_interval(F.lit(offset_days))).alias("registration_date"))
    if known is None:
        users = ld.surrogate_keys(dates, ["user_name"], "user_id")
    else:
        last = known.agg(F.max("user_id")).first()[0] or 0
        added = ld.surrogate_keys(dates.join(known, "user_name", "left_anti"), ["user_name"], "user_id", last + 1)
        earlier = dates.withColumnRenamed("registration_date", "other")
        users = known.join(earlier, "user_name", "left").withColumn(
            "registration_date", F.least("registration_date", "other")).drop("other").unionByName(added)
    users = users.select("user_id", "user_name", "registration_date")
    facts = ld.transaction_fact(new).join(users.select("user_id", "user_name"), "user_name", "left")
    transactions = facts.select("transaction_id", "user_id", F.col("transaction_id").alias("product_id"), "transaction_date",
                                "quantity", "total_amount", "session_id")
    products = new.select(  # one product per feed line, numbered like the line
        F.col("transaction_id").alias("product_id"), ld.product_name(F.col("category"), F.col("transaction_id")).alias("product_name"),
        "category", ld.to_cents(F.col("total_amount")).alias("price"))
    return releases.publish({"users": users, "products": products, "shop_transactions": transactions,
                             "site_events": ld.purchase_events(transactions), "feed_quarantine": quarantine}, root)


def buyer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every buyer's registration, number of orders and revenue over all deliveries under ``root``."""
    totals = releases.read_all(spark, root, "shop_transactions").where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("total_amount").alias("revenue"))
    return releases.read_current(spark, root, "users").join(totals, "user_id", "left").select(
        "user_id", "user_name", "registration_date", F.coalesce("transaction_count", F.lit(0)).alias("transaction_count"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("total_revenue"))
