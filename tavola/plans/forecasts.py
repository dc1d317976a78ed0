"""Forecasts that learn only from the days before their start."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.plans.facts import completed_orders

WEEKS = 8  # weeks before the start that an order forecast learns from
_WEEKDAYS = range(7)


def daily_orders(orders: DataFrame, start: dt.date, days: int = 28) -> DataFrame:
    """Expected orders per location and day for ``days`` days from ``start``, beside the orders that came.

    A location's own weekday means rest on few days each, so they are averaged
    with what its overall level and the whole chain's weekday pattern suggest.
    Days without orders count as zero. A location without an order in the last
    ``WEEKS`` weeks is expected to have none.
    """
    begin = F.lit(start)
    counts = completed_orders(orders).filter(F.col("location_id").isNotNull() & F.col("order_date").isNotNull()).groupBy("location_id", "order_date").agg(
        F.count(F.lit(1)).alias("_orders")
    )
    recent = F.col("order_date") >= F.date_sub(begin, 7 * WEEKS)
    weekdays = [F.sum(F.when(recent & (F.weekday("order_date") == d), F.col("_orders")).otherwise(0)).alias(f"_{d}") for d in _WEEKDAYS]
    own = counts.filter(F.col("order_date") < begin).groupBy("location_id").agg(*weekdays)
    chain = own.agg(F.array(*[F.sum(f"_{d}") for d in _WEEKDAYS]).alias("_chain"))  # a single row

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a + b)

    day = F.weekday("order_date")
    mine, pattern = F.col("_own"), F.try_divide(F.get("_chain", day), total(F.col("_chain")))
    expected = (F.get(mine, day) + total(mine) * F.coalesce(pattern, F.lit(0.0))) / (2 * WEEKS)
    calendar = F.explode(F.sequence(begin, F.date_add(begin, days - 1)))
    coming = own.select("location_id", F.array(*[f"_{d}" for d in _WEEKDAYS]).alias("_own")).crossJoin(chain).withColumn("order_date", calendar)
    came = counts.filter(F.col("order_date") >= begin)
    return coming.join(came, ["location_id", "order_date"], "left").select(
        "location_id", "order_date", F.coalesce("_orders", F.lit(0)).alias("actual_orders"), expected.cast("double").alias("predicted_orders")
    )


PRIOR = 5  # customers' worth of the overall share in each group's share


def returning_customers(orders: DataFrame, customers: DataFrame, start: dt.date, days: int = 90) -> DataFrame:
    """How likely each customer is to order again within ``days`` from ``start``, and whether they did.

    The chance is the share of customers with about as many orders who came back
    in the ``days`` before ``start``, judged from what was known when those
    began. Groups widen with the number of orders; small ones lean towards the
    share of all customers. Without such customers the chance is a half.
    """
    begin, earlier = F.lit(start), F.lit(start - dt.timedelta(days=days))
    date = F.col("order_date")

    def group(count: str) -> Column:
        return F.floor(2 * F.log2(F.col(count))).cast("int")  # NULL without orders

    known = completed_orders(orders).filter(date.isNotNull()).join(customers.select("customer_id"), "customer_id")
    counts = known.groupBy("customer_id").agg(
        F.count_if(date < earlier).alias("_earlier"), F.count_if(date < begin).alias("_before"),
        F.count_if((date >= begin) & (date < F.date_add(begin, days))).alias("_after"),
    ).filter("_before > 0")
    came_back = F.count_if(F.col("_before") > F.col("_earlier"))
    past = counts.filter("_earlier > 0")
    overall = past.agg(F.coalesce(came_back / F.count(F.lit(1)), F.lit(0.5)).alias("_overall"))  # a single row
    groups = past.groupBy(group("_earlier").alias("_group")).agg(came_back.alias("_returned"), F.count(F.lit(1)).alias("_customers"))
    chance = (F.coalesce("_returned", F.lit(0)) + PRIOR * F.col("_overall")) / (F.coalesce("_customers", F.lit(0)) + PRIOR)
    return counts.withColumn("_group", group("_before")).join(F.broadcast(groups), "_group", "left").crossJoin(overall).select(  # at most 128 groups
        "customer_id", (F.col("_after") > 0).alias("returned"), chance.alias("probability")
    )
