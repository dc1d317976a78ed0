"""Reports that look across deliveries, baskets and quality runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.calc import pct, ratio
from tavola.operators.current import latest_per_key
from tavola.plans.enriched import CALORIE_CATEGORIES, PRICE_TIERS, parse_orders
from tavola.plans.facts import COMPLETED

# Accepted values of each checked column.
ACCEPTED_VALUES = {
    "orders": {
        "order_type": ("Dine-In", "Takeout", "Drive-Thru", "Delivery", "Catering"),
        "order_status": ("Completed", "Cancelled", "Refunded", "Pending"),
        "payment_method": ("Credit Card", "Debit Card", "Cash", "Mobile Pay", "Gift Card"),
        "order_period": ("Breakfast", "Lunch", "Afternoon", "Dinner", "Late Night"),
    },
    "customers": {"loyalty_tier": ("Bronze", "Silver", "Gold", "Platinum")},
    "menu_items": {"price_tier": PRICE_TIERS[1], "calorie_category": CALORIE_CATEGORIES[1]},
}


def unaccepted_values(table: DataFrame, name: str, accepted: Mapping[str, Sequence[str]]) -> DataFrame:
    """Every value outside its column's accepted list with its number of rows; compared exactly, NULL passes.

    All columns are checked in one pass: each row becomes one row per column,
    and counts are combined before they are shuffled.
    """
    values = table.select(*accepted).unpivot([], [*accepted], "column_name", "value")
    strange = [(F.col("column_name") == c) & ~F.col("value").isin(*known) for c, known in accepted.items()]
    counts = values.filter(reduce(Column.__or__, strange)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select(F.lit(name).alias("table_name"), "column_name", "value", "row_count")


def restated_days(raw_orders: DataFrame, close_days: int = 2) -> DataFrame:
    """Daily sales per location as first reported beside today's.

    A day closes ``close_days`` after its date began. What was reported then is
    the version of each order that was current at that moment: one loaded before
    the close and not followed by another until after it. So both states come
    from one pass over the versions, each of which is held against its own day.
    """
    typed = parse_orders(raw_orders).select(
        "order_id", "location_id", "order_date", "order_status", "total_amount", F.col("_loaded_at").cast("timestamp_ntz").alias("_at"), "_source_file"
    )
    versions = latest_per_key(typed, ["order_id", "_at"], order=["_source_file"])
    close = F.date_add("order_date", close_days).cast("timestamp_ntz")
    order = Window.partitionBy("order_id").orderBy("_at")
    following, first = F.lead("_at").over(order), F.first("_at").over(order)
    states = versions.select("*", close.alias("_close"), following.alias("_next"), first.alias("_first")).filter(
        (F.col("order_status") == COMPLETED) & F.col("order_date").isNotNull()
    ).withColumns({
        "_reported": F.expr("_at < _close and (_next is null or _next >= _close)"),
        "_final": F.col("_next").isNull(),
    }).filter("_reported or _final")

    def revenue(state: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(state), F.col("total_amount"))), F.lit(0)).cast("decimal(18,2)")

    days = states.groupBy("order_date", "location_id").agg(
        F.count_if("_reported").alias("reported_orders"), revenue("_reported").alias("reported_revenue"),
        F.count_if("_final").alias("final_orders"), revenue("_final").alias("final_revenue"),
        F.count_if(F.expr("_final and _first >= _close")).alias("late_orders"),
    )
    change = (F.col("final_revenue") - F.col("reported_revenue")).cast("decimal(18,2)")
    return days.select(
        "order_date", "location_id", "reported_orders", "reported_revenue", "final_orders", "final_revenue",
        change.alias("revenue_change"), "late_orders",
        ((F.col("final_orders") != F.col("reported_orders")) | (change != 0)).alias("is_restated"),
    )


def item_pairs(lines: DataFrame, items: DataFrame) -> DataFrame:
    """How often two menu items share an order, and how much more often than by chance.

    Each order becomes the sorted list of its distinct items, no longer than the
    menu, and gives one row per pair in it. Lines of unknown items don't count.
    """
    known = lines.filter(F.col("menu_item_key").isNotNull())
    baskets = known.groupBy("order_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    pairs = baskets.select("items", F.posexplode("items").alias("at", "item_a_id")).selectExpr(
        "item_a_id", "explode(slice(items, at + 2, size(items))) as item_b_id"
    ).groupBy("item_a_id", "item_b_id").agg(F.count(F.lit(1)).alias("orders_together"))
    per_item = baskets.select(F.explode("items").alias("_item")).groupBy("_item").agg(F.count(F.lit(1)).alias("_orders"))
    named = per_item.join(items.select(F.col("item_id").alias("_item"), "item_name"), "_item")
    sides = [named.select(F.col("_item").alias(f"item_{s}_id"), F.col("item_name").alias(f"item_{s}_name"), F.col("_orders").alias(f"orders_{s}")) for s in "ab"]
    found = pairs.join(sides[0], "item_a_id").join(sides[1], "item_b_id").crossJoin(baskets.agg(F.count(F.lit(1)).alias("_all")))

    def share(of: str) -> Column:
        return ratio("orders_together", of, 4, out="decimal(10,4)")

    # Whole numbers throughout, so that the quotient is rounded half up from its exact value.
    both, chance = ("{} * {}".format(*(f"cast({c} as decimal(16,0))" for c in pair)) for pair in (("orders_together", "_all"), ("orders_a", "orders_b")))
    lift = F.expr(f"cast((({both}) * 20000 + {chance}) div (({chance}) * 2) * cast(0.0001 as decimal(5,4)) as decimal(18,4))")
    return found.select(
        "item_a_id", "item_b_id", "item_a_name", "item_b_name", "orders_together", "orders_a", "orders_b",
        share("_all").alias("support"), share("orders_a").alias("confidence_a_to_b"), share("orders_b").alias("confidence_b_to_a"), lift.alias("lift"),
    )


def location_contribution(sales: DataFrame, lines: DataFrame, payment_methods: DataFrame) -> DataFrame:
    """What each location earns per month after discounts, food cost and payment fees; undated orders are left out."""
    cost = lines.groupBy("order_id").agg(F.sum("food_cost").alias("_cost"))
    fees = payment_methods.select(F.col("payment_method").alias("_method"), F.col("processing_fee_pct").alias("_fee"))
    orders = sales.filter(F.col("order_date").isNotNull()).join(cost, "order_id", "left").join(
        F.broadcast(fees), F.col("payment_method") == F.col("_method"), "left"  # a handful of fixed rows
    )
    fee = F.coalesce(F.col("total_amount") * F.col("_fee"), F.lit(0))
    months = orders.groupBy("location_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("net_sales").alias("_net"),
        F.coalesce(F.sum("_cost"), F.lit(0)).alias("_food"), F.sum(fee).alias("_fees"),
    ).withColumn("_left", F.col("_net") - F.col("_food") - F.col("_fees"))
    return months.select(
        "location_id", "month", "order_count", F.col("_net").cast("decimal(18,2)").alias("net_sales"),
        *[F.round(c, 4).cast("decimal(18,4)").alias(n) for c, n in (("_food", "food_cost"), ("_fees", "payment_fees"), ("_left", "contribution"))],
        pct("_left", "_net", out="decimal(18,2)").alias("contribution_pct"),
    )


def quality_trend(results: DataFrame) -> DataFrame:
    """Each stored result of a check beside the one before it and the first with a failure rate."""
    keys = ["check_category", "check_name", "layer", "schema_name", "table_name", "column_name"]
    runs = Window.partitionBy(*keys).orderBy("run_timestamp", "run_id", "result_id")
    now = F.col("failure_percentage")
    compared = results.withColumns({
        "previous_percentage": F.lag("failure_percentage").over(runs),
        "_first": F.first("failure_percentage", ignorenulls=True).over(runs),
    }).withColumns({
        "change": (now - F.col("previous_percentage")).cast("decimal(11,4)"),
        "change_since_first": (now - F.col("_first")).cast("decimal(11,4)"),
    })
    change = F.col("change")
    return compared.select(
        "result_id", "run_id", F.col("run_timestamp").cast("timestamp_ntz").alias("run_timestamp"), "check_category", "check_name", "layer",
        "table_name", "column_name", "failure_percentage", "previous_percentage", "change", "change_since_first",
        F.when(change < 0, "improved").when(change > 0, "degraded").when(change == 0, "unchanged").alias("direction"),
    )
