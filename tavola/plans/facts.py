"""Fact tables of the star schema.

Sales facts keep only completed orders (trimmed status exactly
``Completed``). Measures stay decimal; ratios are rounded half up once.

Scale notes:

* Guest orders have no customer. Their NULL join keys are replaced by a
  per-order value no dimension holds (``null_spread_key``), so they spread
  over all join partitions instead of hashing into one.
* Per-customer and per-item work aggregates first (combined map-side) and
  joins afterwards, so a customer or item holding a large share of the rows
  is reduced inside each input task.
* Whole-table scores use ``operators.ranking`` instead of an unpartitioned
  window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.calc import date_key, md5_key, null_spread_key, pct, ratio, time_key
from tavola.operators.materialize import materialize
from tavola.operators.ranking import add_ntiles
from tavola.plans.dimensions import UNKNOWN

COMPLETED = "Completed"


def completed_orders(orders: DataFrame) -> DataFrame:
    """Current orders whose trimmed status is exactly ``Completed``."""
    return orders.filter(F.col("order_status") == COMPLETED)


# --------------------------------------------------------------------------- sales

FCT_SALES_COLUMNS = [
    "order_id", "customer_id", "customer_key", "location_key", "employee_key", "date_key",
    "time_key", "order_type", "payment_method", "order_period", "subtotal", "discount_amount",
    "tax_amount", "tip_amount", "total_amount", "net_sales", "discount_pct", "tip_pct",
    "avg_item_price", "item_count",
]


def sales(orders: DataFrame, customers: DataFrame, locations: DataFrame, employees: DataFrame) -> DataFrame:
    """Completed orders with dimension and calendar keys and money ratios.

    Returns the fact's columns plus ``order_date``, ``location_id`` and
    ``employee_id``, which later facts and reports group by.
    """
    cust = customers.select(F.col("customer_id").alias("_cid"), F.col("customer_key").alias("_ckey"))
    loc = locations.filter(F.col("location_id") != UNKNOWN).select(
        F.col("location_id").alias("_lid"), "location_key"
    )
    emp = employees.filter(F.col("employee_id") != UNKNOWN).select(
        F.col("employee_id").alias("_eid"), "employee_key"
    )
    done = completed_orders(orders)
    joined = (
        done.join(cust, null_spread_key("customer_id", "order_id") == F.col("_cid"), "left")
        .join(F.broadcast(loc), F.col("location_id") == F.col("_lid"), "left")
        .join(emp, null_spread_key("employee_id", "order_id") == F.col("_eid"), "left")
    )
    return joined.select(
        "order_id",
        "customer_id",
        F.coalesce(F.col("_ckey"), md5_key(F.lit(UNKNOWN))).alias("customer_key"),
        "location_key",
        "employee_key",
        date_key("order_date").alias("date_key"),
        time_key("order_time").alias("time_key"),
        "order_type",
        "payment_method",
        "order_period",
        "subtotal",
        "discount_amount",
        "tax_amount",
        "tip_amount",
        "total_amount",
        (F.col("subtotal") - F.col("discount_amount")).cast("decimal(12,2)").alias("net_sales"),
        pct("discount_amount", "subtotal").alias("discount_pct"),
        pct("tip_amount", "subtotal").alias("tip_pct"),
        ratio("subtotal", "item_count").alias("avg_item_price"),
        "item_count",
        "order_date",
        "location_id",
        "employee_id",
    )


def known_customer(sales_df: DataFrame) -> F.Column:
    return sales_df["customer_key"] != md5_key(F.lit(UNKNOWN))


# --------------------------------------------------------------------------- lines

FCT_LINE_COLUMNS = [
    "order_item_id", "order_id", "customer_key", "location_key", "date_key", "time_key",
    "item_id", "menu_item_key", "item_name", "category", "quantity", "unit_price", "line_total",
    "food_cost", "gross_profit", "margin_pct",
]


_LINE_ORDER_COLUMNS = ["order_id", "customer_id", "customer_key", "location_key", "date_key", "time_key", "order_date"]


def sale_keys(orders: DataFrame, customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Keys and date of each completed order, as its lines take them over from the sale.

    Needs neither line counts nor staff, so lines join their orders without a pass over all lines before.
    """
    cust = customers.select(F.col("customer_id").alias("_cid"), F.col("customer_key").alias("_ckey"))
    loc = locations.filter(F.col("location_id") != UNKNOWN).select(F.col("location_id").alias("_lid"), "location_key")
    return (
        completed_orders(orders)
        .join(cust, null_spread_key("customer_id", "order_id") == F.col("_cid"), "left")
        .join(F.broadcast(loc), F.col("location_id") == F.col("_lid"), "left")
        .withColumns(
            {
                "customer_key": F.coalesce(F.col("_ckey"), md5_key(F.lit(UNKNOWN))),
                "date_key": date_key("order_date"),
                "time_key": time_key("order_time"),
            }
        )
        .select(*_LINE_ORDER_COLUMNS)
    )


def _with_profit(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    items = menu_items.select(
        "item_id", "menu_item_key", "item_name", "category", "subcategory", F.col("food_cost").alias("_unit_cost")
    )
    food_cost = (F.coalesce(F.col("_unit_cost"), F.lit(0)) * F.col("quantity")).cast("decimal(18,4)")
    # The menu is a bounded catalogue. Sent to all tasks, it spares dealing out the lines by item, which would
    # put all lines of a best-selling item into one task.
    return (
        lines.join(F.broadcast(items), "item_id", "left")
        .withColumn("food_cost", food_cost)
        .withColumn("gross_profit", (F.col("line_total") - F.col("food_cost")).cast("decimal(18,4)"))
        .withColumn("margin_pct", pct("gross_profit", "line_total"))
    )


def sales_lines(order_items: DataFrame, sales_df: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Lines of completed orders with item attributes, food cost, profit and margin.

    ``sales_df`` is the sales fact or ``sale_keys``. Returns the fact's columns
    plus ``order_date``, ``customer_id`` and ``subcategory``.
    """
    lines = order_items.join(sales_df.select(*_LINE_ORDER_COLUMNS), "order_id", "inner")
    return _with_profit(lines, menu_items).select(*FCT_LINE_COLUMNS, "order_date", "customer_id", "subcategory")


def item_lines(order_items: DataFrame, orders: DataFrame, menu_items: DataFrame) -> DataFrame:
    """``sales_lines`` for questions about items alone: without the columns of customer, place and time of day."""
    dated = completed_orders(orders).select("order_id", date_key("order_date").alias("date_key"), "order_date")
    lines = _with_profit(order_items.join(dated, "order_id", "inner"), menu_items)
    absent = ("customer_key", "location_key", "time_key")
    return lines.select(*[c for c in FCT_LINE_COLUMNS if c not in absent], "order_date", "subcategory")


# --------------------------------------------------------------------------- daily summary

FCT_DAILY_COLUMNS = [
    "date_key", "order_date", "location_id", "total_orders", "total_items", "unique_customers",
    "guest_orders", "gross_sales", "total_discounts", "net_sales", "total_tips", "total_revenue",
    "avg_order_value", "discount_rate", "dine_in_orders", "takeout_orders", "drive_thru_orders",
    "lunch_orders", "dinner_orders", "is_weekend",
]


def daily_summary(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per order date and location over completed orders."""
    units = order_items.groupBy("order_id").agg(F.sum("quantity").alias("_units"))
    done = completed_orders(orders).filter(F.col("order_date").isNotNull()).join(units, "order_id", "left")

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    agg = done.groupBy("order_date", "location_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("total_items"),
        F.countDistinct("customer_id").cast("bigint").alias("unique_customers"),
        count_if(F.col("customer_id").isNull()).alias("guest_orders"),
        F.sum("subtotal").cast("decimal(18,2)").alias("gross_sales"),
        F.sum("discount_amount").cast("decimal(18,2)").alias("total_discounts"),
        F.sum("tip_amount").cast("decimal(18,2)").alias("total_tips"),
        F.sum("total_amount").cast("decimal(18,2)").alias("total_revenue"),
        count_if(F.col("order_type") == "Dine-In").alias("dine_in_orders"),
        count_if(F.col("order_type") == "Takeout").alias("takeout_orders"),
        count_if(F.col("order_type") == "Drive-Thru").alias("drive_thru_orders"),
        count_if(F.col("order_period") == "Lunch").alias("lunch_orders"),
        count_if(F.col("order_period") == "Dinner").alias("dinner_orders"),
    )
    return agg.select(
        date_key("order_date").alias("date_key"),
        "order_date",
        "location_id",
        "total_orders",
        "total_items",
        "unique_customers",
        "guest_orders",
        "gross_sales",
        "total_discounts",
        (F.col("gross_sales") - F.col("total_discounts")).cast("decimal(18,2)").alias("net_sales"),
        "total_tips",
        "total_revenue",
        ratio("total_revenue", "total_orders").alias("avg_order_value"),
        pct("total_discounts", "gross_sales").alias("discount_rate"),
        "dine_in_orders",
        "takeout_orders",
        "drive_thru_orders",
        "lunch_orders",
        "dinner_orders",
        F.dayofweek("order_date").isin(1, 7).alias("is_weekend"),
    )


# --------------------------------------------------------------------------- inventory

FCT_INVENTORY_COLUMNS = [
    "inventory_id", "location_id", "location_key", "ingredient_key", "ingredient_id",
    "snapshot_date", "quantity_on_hand", "quantity_available", "reorder_quantity",
    "inventory_value", "days_of_supply", "days_to_expiry", "expiration_risk", "stock_status",
    "needs_reorder",
]


def inventory_snapshot(inventory: DataFrame, locations: DataFrame, ingredients: DataFrame) -> DataFrame:
    """One row per current stock count with value, days of supply and expiry risk.

    Also returns ``cost_per_unit`` for reports that value stock.
    """
    loc = locations.filter(F.col("location_id") != UNKNOWN).select("location_id", "location_key")
    ing = ingredients.select("ingredient_id", "ingredient_key", "cost_per_unit")
    days = F.datediff("expiration_date", "snapshot_date")
    out = inventory.join(loc, "location_id", "left").join(ing, "ingredient_id", "left")
    return out.select(
        "inventory_id",
        "location_id",
        "location_key",
        "ingredient_key",
        "ingredient_id",
        "snapshot_date",
        "quantity_on_hand",
        "quantity_available",
        "reorder_quantity",
        (F.col("quantity_on_hand") * F.col("cost_per_unit")).cast("decimal(18,2)").alias("inventory_value"),
        F.when(
            F.col("reorder_quantity") > 0, ratio(F.col("quantity_available").cast("bigint") * 7, "reorder_quantity")
        ).alias("days_of_supply"),
        days.cast("int").alias("days_to_expiry"),
        F.when(days < 0, "Expired")
        .when(days <= 3, "Critical")
        .when(days <= 7, "Warning")
        .otherwise("OK")
        .alias("expiration_risk"),
        "stock_status",
        "needs_reorder",
        "cost_per_unit",
    )


# --------------------------------------------------------------------------- customers

FCT_CUSTOMER_COLUMNS = [
    "customer_id", "first_order_date", "last_order_date", "total_orders", "total_items",
    "total_spend", "avg_order_value", "avg_days_between_orders", "favorite_location_id",
    "favorite_item_id", "favorite_order_type", "days_since_last_order", "recency_score",
    "frequency_score", "monetary_score", "rfm_segment",
]


def favourite(df: DataFrame, group: str, value: str, weight: F.Column, name: str) -> DataFrame:
    """Per ``group``, the ``value`` with the greatest total ``weight``; ties to the smallest value.

    Totals are aggregated per (group, value) first, then the winner is taken
    with one more aggregate; a NULL value only wins on a strictly greater total.
    """
    totals = df.groupBy(group, value).agg(F.sum(weight).alias("_w"))
    pick = F.min(
        F.struct(
            (-F.coalesce(F.col("_w"), F.lit(0))).alias("neg"),
            F.col(value).isNull().alias("is_null"),
            F.col(value).alias("v"),
        )
    )
    return totals.groupBy(group).agg(pick.getField("v").alias(name))


def rfm_segment(r, f, m) -> F.Column:
    """Customer segment from recency, frequency and monetary scores, first match wins."""
    r, f, m = F.col(r), F.col(f), F.col(m)
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 3) & (m >= 4), "Loyal Customers")
        .when((r >= 4) & (f <= 2), "New Customers")
        .when((r >= 3) & (f >= 3), "Potential Loyalists")
        .when((r <= 2) & (f >= 4), "At Risk")
        .when((r <= 2) & (f <= 2) & (m <= 2), "Lost")
        .when((r <= 2) & (m >= 3), "Need Attention")
        .otherwise("Other")
    )


def add_rfm_scores(df: DataFrame, recency: str, frequency: str, monetary: str) -> DataFrame:
    """Exact quintile scores (5 best) for three measures over all rows, ties by customer_id.

    The per-customer table is materialised once; the three scores come from
    one distributed ranking pass over it (``operators.ranking.add_ntiles``).
    """
    base = materialize(df)
    return add_ntiles(
        base,
        "customer_id",
        {"recency_score": recency, "frequency_score": frequency, "monetary_score": monetary},
        5,
    )


def customer_sales(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed orders with their customer's key, as far as facts on customers need them.

    Needs no line counts, places or staff, so it takes no pass over the lines and one join.
    """
    cust = customers.select(F.col("customer_id").alias("_cid"), F.col("customer_key").alias("_ckey"))
    return (
        completed_orders(orders)
        .join(cust, null_spread_key("customer_id", "order_id") == F.col("_cid"), "left")
        .withColumn("customer_key", F.coalesce(F.col("_ckey"), md5_key(F.lit(UNKNOWN))))
        .select("order_id", "customer_id", "customer_key", "order_date", "location_id", "order_type", "total_amount")
    )


def customer_activity(sales_df: DataFrame, lines: DataFrame, as_of, columns: Sequence[str] = FCT_CUSTOMER_COLUMNS) -> DataFrame:
    """Lifetime totals, gaps, favourites and RFM scores per known purchasing customer.

    ``sales_df`` is the sales fact or ``customer_sales``. Item counts, each
    favourite and the scores take passes of their own over sales, lines or
    customers, so they are only worked out when ``columns`` names them.
    """
    known = sales_df.filter(known_customer(sales_df))
    as_of_col = F.lit(as_of).cast("date")
    totals = known.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.sum("total_amount").cast("decimal(18,2)").alias("total_spend"),
    )
    known_lines = lines.filter(known_customer(lines))
    further = {
        "total_items": lambda: known_lines.groupBy("customer_id").agg(F.sum("quantity").alias("_items")),
        "favorite_location_id": lambda: favourite(known, "customer_id", "location_id", F.lit(1), "favorite_location_id"),
        "favorite_order_type": lambda: favourite(known, "customer_id", "order_type", F.lit(1), "favorite_order_type"),
        "favorite_item_id": lambda: favourite(known_lines, "customer_id", "item_id", F.col("quantity"), "favorite_item_id"),
    }
    out = totals
    for name, rows in further.items():
        if name in columns:
            out = out.join(rows(), "customer_id", "left")
    if "total_items" in columns:
        out = out.withColumn("total_items", F.coalesce(F.col("_items"), F.lit(0)).cast("bigint"))
    gap_days = F.datediff("last_order_date", "first_order_date")
    out = out.withColumns(
        {
            "avg_order_value": ratio("total_spend", "total_orders"),
            "avg_days_between_orders": F.when(
                F.col("total_orders") == 1, F.lit(0).cast("decimal(12,2)")
            ).otherwise(ratio(gap_days, F.col("total_orders") - 1)),
            "days_since_last_order": F.datediff(as_of_col, "last_order_date").cast("int"),
        }
    )
    scores = ("recency_score", "frequency_score", "monetary_score")
    if {*scores, "rfm_segment"} & {*columns}:
        measures = ("customer_id", "last_order_date", "total_orders", "total_spend")
        out = out.select(*[c for c in out.columns if c in columns or c in measures])
        out = add_rfm_scores(out, "last_order_date", "total_orders", "total_spend").withColumn("rfm_segment", rfm_segment(*scores))
    return out.select(*columns)


FCT_ENGAGEMENT_COLUMNS = [
    "customer_id", "total_orders", "total_spend", "days_since_last_order", "lifespan_days",
    "locations_visited", "avg_tip_pct", "discount_usage_rate", "recency_score", "frequency_score",
    "monetary_score", "segment",
]


def engagement_segment(r, f, m) -> F.Column:
    """Engagement segment from the three scores, first match wins."""
    r, f, m = F.col(r), F.col(f), F.col(m)
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 4) & (f >= 3), "Loyal Customers")
        .when(r >= 4, "Recent Customers")
        .when(f >= 4, "Frequent Buyers")
        .when(m >= 4, "Big Spenders")
        .when((r <= 2) & (f <= 2), "At Risk")
        .when(r <= 2, "Hibernating")
        .otherwise("Average")
    )


def customer_engagement(sales_df: DataFrame) -> DataFrame:
    """RFM measured from the latest sale in the data, with lifespan, reach, tipping and discounts."""
    latest = sales_df.agg(F.max("order_date").alias("_max_date"))
    known = sales_df.filter(known_customer(sales_df))
    per = known.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.sum("total_amount").cast("decimal(18,2)").alias("total_spend"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
        F.countDistinct("location_key").cast("bigint").alias("locations_visited"),
        F.sum("tip_pct").alias("_tip_sum"),
        F.count("tip_pct").alias("_tip_n"),
        F.count(F.when(F.col("discount_amount") > 0, F.lit(1))).alias("_disc"),
    )
    out = per.crossJoin(F.broadcast(latest)).select(
        "customer_id",
        "total_orders",
        "total_spend",
        F.datediff("_max_date", "_last").cast("int").alias("days_since_last_order"),
        F.datediff("_last", "_first").cast("int").alias("lifespan_days"),
        "locations_visited",
        ratio("_tip_sum", "_tip_n").alias("avg_tip_pct"),
        pct("_disc", "total_orders").alias("discount_usage_rate"),
        "_last",
    )
    scored = add_rfm_scores(out, "_last", "total_orders", "total_spend")
    return scored.withColumn(
        "segment", engagement_segment("recency_score", "frequency_score", "monetary_score")
    ).select(*FCT_ENGAGEMENT_COLUMNS)


# --------------------------------------------------------------------------- menu items

FCT_ITEM_COLUMNS = [
    "item_id", "item_name", "category", "total_quantity", "total_orders", "total_revenue",
    "total_food_cost", "total_profit", "avg_daily_quantity", "revenue_per_unit", "margin_pct",
    "revenue_rank", "quantity_rank", "profit_rank",
]


def item_sales(lines: DataFrame) -> DataFrame:
    """Per item_id: quantity, distinct orders, distinct selling dates, revenue, cost and profit.

    Distinct counts are staged (item and order, then item and date, then
    item) instead of expanded, so each shuffle is keyed finely enough that a
    best-selling item spreads over many tasks.
    """
    per_order = lines.groupBy("item_id", "order_id").agg(
        F.first("date_key", ignorenulls=True).alias("date_key"),
        F.sum("quantity").alias("q"),
        F.sum("line_total").alias("rev"),
        F.sum("food_cost").alias("cost"),
        F.sum("gross_profit").alias("profit"),
    )
    per_day = per_order.groupBy("item_id", "date_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("q").alias("q"),
        F.sum("rev").alias("rev"),
        F.sum("cost").alias("cost"),
        F.sum("profit").alias("profit"),
    )
    return per_day.groupBy("item_id").agg(
        F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.count("date_key").cast("bigint").alias("selling_days"),
        F.coalesce(F.sum("rev"), F.lit(0)).cast("decimal(18,2)").alias("total_revenue"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(18,4)").alias("total_food_cost"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast("decimal(18,4)").alias("total_profit"),
    )


def menu_item_performance(menu_items: DataFrame, lines: DataFrame) -> DataFrame:
    """Every current menu item with sales totals, daily rate, margin and ranks; unsold items get zeros.

    Also returns ``base_price``, ``subcategory`` and ``gross_margin`` for reports.
    Menu items are a bounded catalogue, so ranking them in one window is cheap.
    """
    sold = item_sales(lines).withColumn("_sold", F.lit(True))
    out = menu_items.select(
        "item_id", "item_name", "category", "subcategory", "base_price", "gross_margin"
    ).join(sold, "item_id", "left")
    zero = {
        "total_quantity": F.lit(0).cast("bigint"),
        "total_orders": F.lit(0).cast("bigint"),
        "total_revenue": F.lit(0).cast("decimal(18,2)"),
        "total_food_cost": F.lit(0).cast("decimal(18,4)"),
        "total_profit": F.lit(0).cast("decimal(18,4)"),
    }
    out = out.withColumns({c: F.coalesce(F.col(c), v) for c, v in zero.items()})
    out = out.withColumns(
        {
            "avg_daily_quantity": ratio("total_quantity", "selling_days"),
            "revenue_per_unit": ratio("total_revenue", "total_quantity"),
            "margin_pct": pct("total_profit", "total_revenue"),
        }
    )
    sold_flag = F.col("_sold").isNotNull()

    def rank_by(c):
        w = Window.partitionBy(sold_flag).orderBy(F.col(c).desc(), F.col("item_id").asc())
        return F.when(sold_flag, F.row_number().over(w)).cast("int")

    out = out.withColumns(
        {
            "revenue_rank": rank_by("total_revenue"),
            "quantity_rank": rank_by("total_quantity"),
            "profit_rank": rank_by("total_profit"),
        }
    )
    return out.select(*FCT_ITEM_COLUMNS, "base_price", "subcategory", "gross_margin")


FCT_REACH_COLUMNS = [
    "item_id", "item_name", "category", "times_ordered", "distinct_customers", "total_revenue",
    "total_profit", "profit_per_sale", "overall_rank", "category_rank",
]


def menu_item_reach(lines: DataFrame) -> DataFrame:
    """Reach of each sold, known item: orders, distinct known customers, profit per sale, dense ranks."""
    # Name and category depend on the item and the customer on the order. As keys they leave only numbers
    # to aggregate, which Spark does in a hash table instead of sorting the lines anew at each step.
    item = ["item_id", "item_name", "category"]
    known = lines.filter(F.col("menu_item_key").isNotNull())
    customer = F.when(F.col("customer_key") != md5_key(F.lit(UNKNOWN)), F.col("customer_key")).alias("ck")
    per_order = known.groupBy(*item, "order_id", customer).agg(
        F.sum("line_total").alias("rev"), F.sum("gross_profit").alias("profit")
    )
    per_customer = per_order.groupBy(*item, "ck").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("rev").alias("rev"), F.sum("profit").alias("profit")
    )
    per_item = per_customer.groupBy(*item).agg(
        F.sum("orders").cast("bigint").alias("times_ordered"),
        F.count("ck").cast("bigint").alias("distinct_customers"),
        F.sum("rev").cast("decimal(18,2)").alias("total_revenue"),
        F.sum("profit").cast("decimal(18,4)").alias("total_profit"),
    )
    overall = Window.orderBy(F.col("total_revenue").desc_nulls_last())
    in_cat = Window.partitionBy("category").orderBy(F.col("total_revenue").desc_nulls_last())
    return per_item.select(
        "item_id",
        "item_name",
        "category",
        "times_ordered",
        "distinct_customers",
        "total_revenue",
        "total_profit",
        ratio("total_profit", "times_ordered").alias("profit_per_sale"),
        F.dense_rank().over(overall).cast("int").alias("overall_rank"),
        F.dense_rank().over(in_cat).cast("int").alias("category_rank"),
    )


# --------------------------------------------------------------------------- statements for DuckDB
# What the daily summary holds, in DuckDB SQL over views named like the raw
# tables. Ratios are rounded half up (away from zero) on integer cents.


def duck_ratio(num_units: str, den: str, scale: int) -> str:
    """``num_units / den`` in units of ``1 / scale``, rounded half away from zero, NULL when ``den`` is 0."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(sign({num_units}) * sign({den}) * "
        f"((2 * abs({num_units}) + abs({den})) // (2 * abs({den}))) AS DECIMAL(18, 0)) END)"
    )


def _cents(col: str) -> str:
    return f"CAST(({col}) * 100 AS HUGEINT)"


def _daily_sql() -> str:
    from tavola.plans.enriched import INT_ORDERS_SQL, _d_clean, _d_current, _d_number

    lines = _d_current(
        f"SELECT {_d_clean('order_item_id')} AS order_item_id, {_d_clean('order_id')} AS order_id, "
        f"{_d_number('quantity', 'INTEGER', 0)} AS quantity, _loaded_at, _source_file FROM raw_order_items",
        "order_item_id",
    )
    aov = duck_ratio(_cents("sum(total_amount)"), "count(*)", 100)
    rate = duck_ratio(_cents("sum(discount_amount)") + " * 10000", _cents("sum(subtotal)"), 100)
    return f"""
WITH o AS ({INT_ORDERS_SQL}),
lines AS ({lines}),
units AS (SELECT order_id, sum(quantity) AS u FROM lines WHERE order_id IS NOT NULL GROUP BY order_id),
done AS (SELECT o.*, units.u FROM o LEFT JOIN units USING (order_id)
         WHERE order_status = 'Completed' AND order_date IS NOT NULL)
SELECT (year(order_date) * 10000 + month(order_date) * 100 + day(order_date))::INT AS date_key, order_date,
       location_id, count(*)::BIGINT AS total_orders, coalesce(sum(u), 0)::BIGINT AS total_items,
       count(DISTINCT customer_id)::BIGINT AS unique_customers,
       count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS guest_orders,
       CAST(sum(subtotal) AS DECIMAL(18, 2)) AS gross_sales, CAST(sum(discount_amount) AS DECIMAL(18, 2)) AS total_discounts,
       CAST(sum(subtotal) - sum(discount_amount) AS DECIMAL(18, 2)) AS net_sales,
       CAST(sum(tip_amount) AS DECIMAL(18, 2)) AS total_tips, CAST(sum(total_amount) AS DECIMAL(18, 2)) AS total_revenue,
       CAST({aov} * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) AS avg_order_value,
       CAST({rate} * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) AS discount_rate,
       count(*) FILTER (WHERE order_type = 'Dine-In')::BIGINT AS dine_in_orders,
       count(*) FILTER (WHERE order_type = 'Takeout')::BIGINT AS takeout_orders,
       count(*) FILTER (WHERE order_type = 'Drive-Thru')::BIGINT AS drive_thru_orders,
       count(*) FILTER (WHERE order_period = 'Lunch')::BIGINT AS lunch_orders,
       count(*) FILTER (WHERE order_period = 'Dinner')::BIGINT AS dinner_orders,
       dayofweek(order_date) IN (0, 6) AS is_weekend
FROM done
GROUP BY order_date, location_id
"""


DAILY_SUMMARY_SQL = _daily_sql()
