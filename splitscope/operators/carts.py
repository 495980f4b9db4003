"""Sessions whose cart is left without a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADD, REMOVE, PURCHASE = "add_to_cart", "remove_from_cart", "purchase"


def cart_abandonment(members: DataFrame, events: DataFrame, products: DataFrame) -> DataFrame:
    """Cart sessions, abandoned ones and the value left in them, per experiment and group.

    ``members`` hold distinct ``experiment_name, user_id, group_name``. A product is
    left if its last cart event in the session, by time and then id, added it. Events
    are reduced to one row per session and product, then to one per user, before they
    meet the members, so neither a long session nor a busy user fills a task.
    """
    cart = F.col("event_type").isin(ADD, REMOVE) & F.col("product_id").isNotNull()
    items = (events.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull() & (cart | (F.col("event_type") == PURCHASE)))
             .groupBy("user_id", "session_id", "product_id").agg(
                 F.max_by(F.when(cart, F.col("event_type")), F.when(cart, F.struct("event_timestamp", "event_id"))).alias("last"),
                 F.bool_or(cart & (F.col("event_type") == ADD)).alias("added"), F.bool_or(F.col("event_type") == PURCHASE).alias("bought")))
    left = F.coalesce(F.col("last") == ADD, F.lit(False))
    priced = items.withColumn("left", left).join(products.select("product_id", "price"), "product_id", "left")
    sessions = priced.groupBy("user_id", "session_id").agg(
        F.bool_or("added").alias("filled"), (F.bool_or("left") & ~F.bool_or("bought")).alias("abandoned"),
        F.sum(F.when(F.col("left"), F.col("price"))).alias("value"))
    users = sessions.where("filled").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("cart_sessions"), F.count_if("abandoned").alias("abandoned_sessions"),
        F.sum(F.when(F.col("abandoned"), F.col("value"))).alias("value"))
    found = members.join(users, "user_id").groupBy("experiment_name", "group_name").agg(
        F.sum("cart_sessions").alias("cart_sessions"), F.sum("abandoned_sessions").alias("abandoned_sessions"), F.sum("value").alias("value"))
    return found.select("experiment_name", "group_name", "cart_sessions", "abandoned_sessions",
                        (100 * F.col("abandoned_sessions") / F.col("cart_sessions")).alias("abandonment_rate"),
                        F.coalesce("value", F.lit(0)).cast("decimal(20,2)").alias("abandoned_value"))
