"""Forecast what customers will spend, from how customers like them went on before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitscope.operators.members import distinct_transactions

#: Orders of this many days tell how active a customer is.
LOOKBACK = 365
#: A class of customers weighs as much as the average of all once its members made this many orders.
CLASS_WEIGHT = 20
#: A customer's own order value weighs as much as the average one after this many orders.
VALUE_WEIGHT = 5


def customer_value_forecast(users: DataFrame, transactions: DataFrame, cutoff: dt.datetime, days: int = 90) -> DataFrame:
    """Per customer with an order before ``cutoff``: revenue before it, in the ``days`` after it, and its forecast.

    Customers are classed by their orders of the past year and the time since the last
    one. Each class goes on to order as it did in the ``days`` before the cutoff; classes
    with few orders lean on the average of all. Orders are valued by the customer's own
    average, which leans on everybody's. Orders from the cutoff on never enter the forecast.
    """
    date, amount = F.col("transaction_date"), F.col("total_amount")
    now, before, after = (F.lit(cutoff + dt.timedelta(days=d)).cast("timestamp_ntz") for d in (0, -days, days))
    year = F.make_dt_interval(F.lit(LOOKBACK))

    def revenue(chosen: Column) -> Column:
        return F.coalesce(F.sum(F.when(chosen, amount)), F.lit(0)).cast("decimal(20,2)")

    def orders(since: Column, until: Column) -> Column:
        return F.count_if((date >= since) & (date < until))

    def last(until: Column) -> Column:
        return F.max(F.when(date < until, date))

    customers = (distinct_transactions(transactions, "user_id", "transaction_date", "total_amount").groupBy("user_id").agg(
        revenue(date < now).alias("past_revenue"), revenue((date >= now) & (date < after)).alias("next_revenue"),
        F.count_if((date < now) & amount.isNotNull()).alias("paid"), orders(before, now).alias("recent"),
        orders(now - year, now).alias("orders"), last(now).alias("last"),
        orders(before - year, before).alias("earlier_orders"), last(before).alias("earlier_last"))
        .where(F.col("last").isNotNull()).join(users.select("user_id").where("user_id IS NOT NULL").distinct(), "user_id", "left_semi"))

    def kind(count: str, latest: str, at: Column) -> Column:
        months = F.floor(F.extract(F.lit("DAY"), at - F.col(latest)) / 30)
        return F.struct(F.floor(F.log2(F.col(count) + 1)).alias("activity"), F.least(months, F.lit(12)).alias("months"))

    known = customers.where(F.col("earlier_last").isNotNull())
    went_on = [F.sum("recent").alias("went_on"), F.sum(F.col("earlier_orders") + 1).alias("had")]
    classes = known.groupBy(kind("earlier_orders", "earlier_last", before).alias("kind")).agg(*went_on)
    everyone = known.agg(F.try_divide(F.sum("recent"), F.sum(F.col("earlier_orders") + 1)).alias("rate"))
    value = customers.agg(F.coalesce(F.try_divide(F.sum("past_revenue"), F.sum("paid")).cast("double"), F.lit(0.0)).alias("value"))
    rate = (F.coalesce("went_on", F.lit(0)) + CLASS_WEIGHT * F.col("rate")) / (F.coalesce("had", F.lit(0)) + CLASS_WEIGHT)
    expected = F.coalesce(rate * (F.col("orders") + 1), F.col("recent").cast("double"))  # no one was a customer earlier
    own = (F.col("past_revenue").cast("double") + VALUE_WEIGHT * F.col("value")) / (F.col("paid") + VALUE_WEIGHT)
    return (customers.withColumn("kind", kind("orders", "last", now)).join(classes, "kind", "left")
            .crossJoin(F.broadcast(everyone.crossJoin(value)))  # one row
            .select("user_id", "past_revenue", "next_revenue", (expected * F.greatest(own, F.lit(0.0))).alias("forecast_revenue")))
