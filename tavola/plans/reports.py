"""Reports over the star schema: sales trends, customers, menu, locations, stock and suppliers.

Each function takes the facts and dimensions it reads and returns one
report DataFrame. Windows are partitioned by location, day, category or
segment, or run over the bounded menu catalogue; rankings over customers use
``operators.ranking`` so no report sorts every customer in one task.
Ratios are NULL when their divisor is 0 and round half up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.calc import mean, pct, ratio
from tavola.operators.current import latest_per_key
from tavola.operators.materialize import materialize
from tavola.operators.ranking import exact_percentiles, rank_desc_lookup
from tavola.plans.dimensions import UNKNOWN


def _known(dim: DataFrame, key: str) -> DataFrame:
    return dim.filter(F.col(key) != UNKNOWN)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def _sum(c, out="decimal(18,2)") -> F.Column:
    return F.sum(c).cast(out)


def _lifetime_days(as_of) -> F.Column:
    return F.datediff(F.lit(as_of).cast("date"), F.col("first_order_date"))


# =========================================================================== daily sales

def daily_sales_summary(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Daily sales per location with the previous row's revenue, the change and seven rows back."""
    names = _known(locations, "location_id").select("location_id", "location_name")
    w = Window.partitionBy("location_id").orderBy("order_date")
    prev = F.lag("total_revenue", 1).over(w)
    return daily.join(names, "location_id", "left").select(
        "order_date",
        "location_id",
        "location_name",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        prev.alias("prev_day_revenue"),
        (F.col("total_revenue") - prev).cast("decimal(18,2)").alias("revenue_change"),
        F.lag("total_revenue", 7).over(w).alias("same_day_last_week_revenue"),
    )


def weekly_sales_summary(daily: DataFrame) -> DataFrame:
    """Weekly sales per location by ISO week (2024-12-30 is week 1 of 2025)."""
    d = F.col("order_date")
    weeks = daily.withColumns(
        {
            "iso_year": F.expr("extract(YEAROFWEEK FROM order_date)").cast("int"),
            "iso_week": F.weekofyear(d).cast("int"),
        }
    )
    agg = weeks.groupBy("iso_year", "iso_week", "location_id").agg(
        F.min("order_date").alias("week_start_date"),
        F.max("order_date").alias("week_end_date"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum("total_items").cast("bigint").alias("total_items"),
        _sum("total_revenue").alias("total_revenue"),
        _sum("total_discounts").alias("total_discounts"),
        _sum("total_tips").alias("total_tips"),
        mean("avg_order_value").alias("avg_daily_order_value"),
        F.count(F.lit(1)).cast("bigint").alias("days_with_sales"),
        F.max("total_revenue").cast("decimal(18,2)").alias("best_day_revenue"),
        F.min("total_revenue").cast("decimal(18,2)").alias("worst_day_revenue"),
    )
    return agg.select(
        "iso_year",
        "iso_week",
        "location_id",
        "week_start_date",
        "week_end_date",
        "total_orders",
        "total_items",
        "total_revenue",
        "total_discounts",
        "total_tips",
        "avg_daily_order_value",
        "days_with_sales",
        ratio("total_revenue", "days_with_sales").alias("revenue_per_day"),
        "best_day_revenue",
        "worst_day_revenue",
        ratio("total_orders", F.lit(7), 1, out="decimal(12,1)").alias("orders_per_day_7"),
    )


def company_daily_totals(daily: DataFrame) -> DataFrame:
    """Company-wide totals per day; customer visits add each location's distinct customers."""
    agg = daily.groupBy("order_date").agg(
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum("total_items").cast("bigint").alias("total_items"),
        _sum("total_revenue").alias("total_revenue"),
        _sum("total_discounts").alias("total_discounts"),
        _sum("total_tips").alias("total_tips"),
        F.count(F.lit(1)).cast("bigint").alias("locations_reporting"),
        F.sum("unique_customers").cast("bigint").alias("customer_visits"),
        F.sum("gross_sales").alias("_gross"),
    )
    return agg.select(
        "order_date",
        "total_orders",
        "total_items",
        "total_revenue",
        "total_discounts",
        "total_tips",
        ratio("total_revenue", "total_orders").alias("avg_order_value"),
        "locations_reporting",
        "customer_visits",
        pct("total_discounts", "_gross").alias("discount_rate"),
    )


def revenue_trend(daily: DataFrame) -> DataFrame:
    """Company revenue per day, month-to-date total and a seven-row moving average.

    The per-day table has one row per selling day, a bounded calendar, so the
    moving window over all days is cheap.
    """
    per_day = daily.groupBy("order_date").agg(_sum("total_revenue").alias("daily_revenue"))
    month = Window.partitionBy(F.year("order_date"), F.month("order_date")).orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    seven = Window.orderBy("order_date").rowsBetween(-6, Window.currentRow)
    return per_day.select(
        "order_date",
        "daily_revenue",
        F.sum("daily_revenue").over(month).cast("decimal(18,2)").alias("month_to_date_revenue"),
        ratio(F.sum("daily_revenue").over(seven), F.count("daily_revenue").over(seven)).alias("moving_avg_7"),
    )


# =========================================================================== customers

def _customer_profile(activity: DataFrame, customers: DataFrame) -> DataFrame:
    dim = _known(customers, "customer_id").select("customer_id", "full_name", "loyalty_tier", "age_group")
    return activity.join(dim, "customer_id", "left")


def customer_overview(
    activity: DataFrame, customers: DataFrame, locations: DataFrame, menu_items: DataFrame
) -> DataFrame:
    """One profile per purchasing customer with the names of favourite location and item."""
    loc = _known(locations, "location_id").select(
        F.col("location_id").alias("favorite_location_id"), F.col("location_name").alias("favorite_location_name")
    )
    item = menu_items.select(F.col("item_id").alias("favorite_item_id"), F.col("item_name").alias("favorite_item_name"))
    return (
        _customer_profile(activity, customers)
        .join(loc, "favorite_location_id", "left")
        .join(item, "favorite_item_id", "left")
        .select(
            "customer_id", "full_name", "loyalty_tier", "age_group", "total_orders", "total_spend",
            "avg_order_value", "first_order_date", "last_order_date", "days_since_last_order",
            "recency_score", "frequency_score", "monetary_score", "rfm_segment",
            "favorite_location_name", "favorite_item_name",
        )
    )


def rfm_segment_summary(activity: DataFrame, as_of) -> DataFrame:
    """Size and value of each RFM segment with shares of all customers and all spend."""
    per = activity.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        _sum("total_spend").alias("total_spend"),
        mean("total_spend").alias("avg_spend"),
        mean("total_orders", 1, out="decimal(12,1)").alias("avg_orders"),
        mean("days_since_last_order", 0, out="decimal(12,0)").alias("avg_recency_days"),
        mean("avg_order_value").alias("avg_order_value"),
        mean(_lifetime_days(as_of), 0, out="decimal(12,0)").alias("avg_lifetime_days"),
    )
    # One row of grand totals, broadcast to every segment.
    totals = activity.agg(F.count(F.lit(1)).alias("_all_n"), F.sum("total_spend").alias("_all_spend"))
    return per.crossJoin(F.broadcast(totals)).select(
        "rfm_segment",
        "customer_count",
        "total_spend",
        pct("customer_count", "_all_n").alias("pct_of_customers"),
        pct("total_spend", "_all_spend").alias("pct_of_revenue"),
        "avg_spend",
        "avg_orders",
        "avg_recency_days",
        "avg_order_value",
        "avg_lifetime_days",
    )


def loyalty_tier_analysis(activity: DataFrame, customers: DataFrame) -> DataFrame:
    """Per loyalty tier: counts, spend, averages, and exact interpolated spend quartiles."""
    rows = _customer_profile(activity, customers)
    per = rows.groupBy("loyalty_tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        _sum("total_spend").alias("total_spend"),
        mean("total_spend").alias("avg_spend"),
        mean("total_orders").alias("avg_orders"),
        mean("avg_order_value").alias("avg_order_value"),
        F.min("total_spend").cast("decimal(18,2)").alias("min_spend"),
        F.max("total_spend").cast("decimal(18,2)").alias("max_spend"),
        mean("recency_score").alias("avg_recency_score"),
        mean("frequency_score").alias("avg_frequency_score"),
        mean("monetary_score").alias("avg_monetary_score"),
    )
    quartiles = exact_percentiles(
        rows, "loyalty_tier", "total_spend", "customer_id", {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )
    q = quartiles.select(
        F.col("loyalty_tier").alias("_tier"),
        *[F.round(F.col(c), 2).cast("decimal(12,2)").alias(n) for c, n in
          (("p25", "p25_spend"), ("p50", "median_spend"), ("p75", "p75_spend"))],
    )
    return per.join(q, per["loyalty_tier"].eqNullSafe(q["_tier"]), "left").select(
        "loyalty_tier", "customer_count", "total_spend", "avg_spend", "avg_orders", "avg_order_value",
        "min_spend", "p25_spend", "median_spend", "p75_spend", "max_spend", "avg_recency_score",
        "avg_frequency_score", "avg_monetary_score",
    )


def top_customers(activity: DataFrame, customers: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the greatest lifetime spend (ties by customer_id), numbered.

    The limit is taken first (a distributed top-k), so the numbering window
    and the name lookup only see ``n`` rows.
    """
    top = activity.orderBy(F.col("total_spend").desc_nulls_last(), F.col("customer_id").asc()).limit(n)
    numbered = top.withColumn(
        "spend_rank",
        F.row_number().over(Window.orderBy(F.col("total_spend").desc_nulls_last(), F.col("customer_id").asc())),
    )
    dim = _known(customers, "customer_id").select("customer_id", "full_name", "loyalty_tier")
    return numbered.join(dim, "customer_id", "left").select(
        F.col("spend_rank").cast("int"), "customer_id", "full_name", "loyalty_tier", "total_orders",
        "total_spend", "avg_order_value", "last_order_date", "rfm_segment",
    )


AT_RISK_SEGMENTS = ("At Risk", "Need Attention", "Lost")


def customers_at_risk(activity: DataFrame, customers: DataFrame, enriched_customers: DataFrame) -> DataFrame:
    """Customers in an at-risk segment, or with low recency and high spend."""
    risky = activity.filter(
        F.col("rfm_segment").isin(*AT_RISK_SEGMENTS)
        | ((F.col("recency_score") <= 2) & (F.col("monetary_score") >= 3))
    )
    email = enriched_customers.select("customer_id", "email")
    return _customer_profile(risky, customers).join(email, "customer_id", "left").select(
        "customer_id", "full_name", "email", "loyalty_tier", "rfm_segment", "recency_score",
        "frequency_score", "monetary_score", "total_orders", "total_spend", "last_order_date",
        "days_since_last_order",
    )


def _with_cohort(activity: DataFrame, enriched_customers: DataFrame) -> DataFrame:
    signup = enriched_customers.select("customer_id", "signup_date").filter(F.col("signup_date").isNotNull())
    return activity.join(signup, "customer_id", "inner").withColumn("cohort_month", F.trunc("signup_date", "month"))


def customer_cohort_analysis(activity: DataFrame, enriched_customers: DataFrame, as_of) -> DataFrame:
    """Purchasing customers by signup month: size, orders, revenue and per-customer value."""
    rows = _with_cohort(activity, enriched_customers)
    return rows.groupBy("cohort_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("cohort_size"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        _sum("total_spend").alias("total_revenue"),
        mean("total_orders").alias("avg_orders_per_customer"),
        mean("total_spend").alias("avg_revenue_per_customer"),
        mean(_lifetime_days(as_of)).alias("avg_lifetime_days"),
    )


def cohort_activity(activity: DataFrame, enriched_customers: DataFrame) -> DataFrame:
    """Per signup-month cohort of purchasers, the share active in the last 30 and 90 days."""
    rows = _with_cohort(activity, enriched_customers)
    agg = rows.groupBy("cohort_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("cohort_size"),
        _count_if(F.col("days_since_last_order") <= 30).alias("active_30d"),
        _count_if(F.col("days_since_last_order") <= 90).alias("active_90d"),
    )
    return agg.select(
        "cohort_month",
        "cohort_size",
        "active_30d",
        "active_90d",
        pct("active_30d", "cohort_size").alias("active_30d_pct"),
        pct("active_90d", "cohort_size").alias("active_90d_pct"),
    )


def cohort_retention(customers: DataFrame, enriched_customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Signup-month cohorts including customers who never bought."""
    members = (
        _known(customers, "customer_id")
        .select("customer_id")
        .join(enriched_customers.select("customer_id", "signup_date"), "customer_id", "inner")
        .filter(F.col("signup_date").isNotNull())
        .withColumn("cohort_month", F.trunc("signup_date", "month"))
    )
    spend = activity.select("customer_id", "total_spend", F.lit(1).alias("_bought"))
    agg = members.join(spend, "customer_id", "left").groupBy("cohort_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("cohort_size"),
        F.count("_bought").cast("bigint").alias("purchasers"),
        F.coalesce(F.sum("total_spend"), F.lit(0)).cast("decimal(18,2)").alias("total_spend"),
    )
    return agg.select(
        "cohort_month",
        "cohort_size",
        "purchasers",
        pct("purchasers", "cohort_size").alias("retention_pct"),
        "total_spend",
        ratio("total_spend", "purchasers").alias("spend_per_purchaser"),
    )


CHURN_LEVELS = ((3, "Critical"), (2, "High"), (1.5, "Medium"))


def churn_risk(activity: DataFrame) -> DataFrame:
    """Repeat customers absent longer than their usual gap, graded by the gaps missed."""
    gap = F.col("avg_days_between_orders")
    days = F.col("days_since_last_order")
    repeat = activity.filter((F.col("total_orders") >= 2) & (gap > 0) & (days > gap))
    level = None
    for times, label in CHURN_LEVELS:
        cond = days > gap * F.lit(times).cast("decimal(4,1)")
        level = F.when(cond, label) if level is None else level.when(cond, label)
    return repeat.select(
        "customer_id",
        "total_orders",
        "avg_days_between_orders",
        "days_since_last_order",
        ratio(days, gap).alias("gap_ratio"),
        level.otherwise("Low").alias("churn_risk"),
        "total_spend",
    )


def customer_percentiles(activity: DataFrame) -> DataFrame:
    """Every purchasing customer's tie-sharing rank by spend and orders, and spend percentile.

    The per-customer rows are materialised once; each rank is a lookup per
    distinct value computed from them independently and joined back.
    """
    base = materialize(activity.select("customer_id", "total_spend", "total_orders"))
    spend_rank = rank_desc_lookup(base, "total_spend", "spend_rank", count="_same")
    orders_rank = rank_desc_lookup(base, "total_orders", "orders_rank")
    n = base.agg(F.count(F.lit(1)).alias("_n"))
    ranked = base.join(spend_rank, "total_spend", "left").join(orders_rank, "total_orders", "left")
    # Customers with a smaller spend: all others minus those with a greater or equal spend.
    below = F.col("_n") - (F.col("spend_rank") - 1) - F.col("_same")
    return ranked.crossJoin(F.broadcast(n)).select(
        "customer_id",
        "total_spend",
        "total_orders",
        "spend_rank",
        "orders_rank",
        F.when(F.col("_n") == 1, F.lit(0).cast("decimal(12,2)"))
        .otherwise(pct(below, F.col("_n") - 1))
        .alias("spend_percentile"),
    )


# =========================================================================== menu

def _sold(perf: DataFrame) -> DataFrame:
    return perf.filter(F.col("total_quantity") > 0)


def top_selling_items(perf: DataFrame) -> DataFrame:
    """Sold items by revenue with share, cumulative revenue and cumulative share (ties share)."""
    sold = _sold(perf)
    everything = Window.partitionBy(F.lit(1))
    down_to_me = Window.orderBy(F.col("total_revenue").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sold.select(
        "item_id",
        "item_name",
        "category",
        "total_quantity",
        "total_revenue",
        "revenue_rank",
        pct("total_revenue", F.sum("total_revenue").over(everything)).alias("revenue_share"),
        F.sum("total_revenue").over(down_to_me).cast("decimal(18,2)").alias("cumulative_revenue"),
        pct(F.sum("total_revenue").over(down_to_me), F.sum("total_revenue").over(everything)).alias(
            "cumulative_share"
        ),
    )


def top_items_by_category(perf: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` items with the greatest revenue in each category, ties by item_id."""
    w = Window.partitionBy("category").orderBy(F.col("total_revenue").desc(), F.col("item_id").asc())
    ranked = _sold(perf).withColumn("category_rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("category_rank") <= n).select(
        "category", "category_rank", "item_id", "item_name", "total_quantity", "total_revenue",
        "total_profit", "margin_pct",
    )


def category_performance(perf: DataFrame, lines: DataFrame) -> DataFrame:
    """Per menu category: items, sales, profit, margins, revenue share and mean price."""
    per_order = (
        lines.filter(F.col("menu_item_key").isNotNull())
        .groupBy("category", "order_id")
        .agg(F.lit(1).alias("_one"))
    )
    orders = per_order.groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("total_orders"))
    per = perf.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("item_count"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        _sum("total_revenue").alias("total_revenue"),
        _sum("total_food_cost", "decimal(18,4)").alias("total_food_cost"),
        _sum("total_profit", "decimal(18,4)").alias("total_profit"),
        mean("margin_pct").alias("avg_margin_pct"),
        mean("base_price").alias("avg_price"),
    )
    everything = Window.partitionBy(F.lit(1))
    o = orders.withColumnRenamed("category", "_cat")
    return per.join(o, per["category"].eqNullSafe(o["_cat"]), "left").select(
        "category",
        "item_count",
        "total_quantity",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        "total_revenue",
        "total_food_cost",
        "total_profit",
        "avg_margin_pct",
        pct("total_profit", "total_revenue").alias("weighted_margin_pct"),
        pct("total_revenue", F.sum("total_revenue").over(everything)).alias("revenue_share"),
        "avg_price",
    )


def _reaches_mean(value: str, means: DataFrame, total: str, count: str) -> F.Column:
    # value >= sum / count, compared exactly as value * count >= sum.
    return (F.col(value) * F.col(count)) >= F.col(total)


def _sold_means(sold: DataFrame, cols: list[str]) -> DataFrame:
    aggs = []
    for c in cols:
        aggs += [F.sum(c).alias(f"_sum_{c}"), F.count(c).alias(f"_n_{c}")]
    return sold.agg(*aggs)


def _quadrant(sold: DataFrame, a: str, b: str, labels: tuple[str, str, str, str]) -> DataFrame:
    means = _sold_means(sold, [a, b])
    both, only_a, only_b, neither = labels
    ra = F.coalesce(_reaches_mean(a, means, f"_sum_{a}", f"_n_{a}"), F.lit(False))
    rb = F.coalesce(_reaches_mean(b, means, f"_sum_{b}", f"_n_{b}"), F.lit(False))
    return sold.crossJoin(F.broadcast(means)).withColumn(
        "_class",
        F.when(ra & rb, both).when(ra, only_a).when(rb, only_b).otherwise(neither),
    )


def menu_item_profitability(perf: DataFrame) -> DataFrame:
    """Menu engineering matrix against the mean quantity and mean margin of sold items."""
    out = _quadrant(_sold(perf), "total_quantity", "margin_pct", ("Stars", "Workhorses", "Puzzles", "Dogs"))
    return out.select(
        "item_id", "item_name", "category", "total_quantity", "total_revenue", "margin_pct",
        F.col("_class").alias("menu_class"),
    )


def menu_quadrant_revenue(perf: DataFrame) -> DataFrame:
    """Menu matrix split at mean revenue and mean margin, with expected and actual unit margin."""
    out = _quadrant(_sold(perf), "total_revenue", "margin_pct", ("Star", "Workhorse", "Opportunity", "Dog"))
    return out.select(
        "item_id",
        "item_name",
        "total_revenue",
        "margin_pct",
        F.col("_class").alias("quadrant"),
        F.col("gross_margin").alias("expected_unit_margin"),
        ratio("total_profit", "total_quantity").alias("actual_unit_profit"),
    )


def menu_quadrant_median(perf: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Menu matrix split at approximate lower medians of quantity and margin.

    ``percentile_approx`` keeps a bounded sketch per partition and merges
    them, so the split values never need the whole column in one place.
    """
    sold = _sold(perf).filter(F.col("margin_pct").isNotNull())
    medians = sold.agg(
        F.percentile_approx("total_quantity", 0.5, accuracy).cast("bigint").alias("median_quantity"),
        F.percentile_approx("margin_pct", 0.5, accuracy).cast("decimal(12,2)").alias("median_margin"),
    )
    q = F.col("total_quantity") >= F.col("median_quantity")
    m = F.col("margin_pct") >= F.col("median_margin")
    return sold.crossJoin(F.broadcast(medians)).select(
        "item_id",
        "total_quantity",
        "margin_pct",
        "median_quantity",
        "median_margin",
        F.when(q & m, "Stars").when(q, "Workhorses").when(m, "Puzzles").otherwise("Dogs").alias("quadrant"),
    )


def category_item_share(perf: DataFrame) -> DataFrame:
    """Every sold item's tie-sharing revenue and quantity rank and revenue share in its category."""
    cat = Window.partitionBy("category")
    by_rev = cat.orderBy(F.col("total_revenue").desc())
    by_qty = cat.orderBy(F.col("total_quantity").desc())
    return _sold(perf).select(
        "item_id",
        "category",
        "total_revenue",
        "total_quantity",
        F.rank().over(by_rev).cast("int").alias("revenue_rank_in_category"),
        F.rank().over(by_qty).cast("int").alias("quantity_rank_in_category"),
        pct("total_revenue", F.sum("total_revenue").over(cat)).alias("revenue_share_in_category"),
    )


def daily_item_sales(lines: DataFrame) -> DataFrame:
    """Per order date and item name, category and subcategory: quantity, revenue, cost, profit, orders."""
    keys = ["order_date", "item_name", "category", "subcategory"]
    per_order = lines.groupBy(*keys, "order_id").agg(
        F.sum("quantity").alias("q"),
        F.sum("line_total").alias("rev"),
        F.sum("food_cost").alias("cost"),
        F.sum("gross_profit").alias("profit"),
    )
    return per_order.groupBy(*keys).agg(
        F.sum("q").cast("bigint").alias("total_quantity"),
        _sum("rev").alias("total_revenue"),
        _sum("cost", "decimal(18,4)").alias("total_food_cost"),
        _sum("profit", "decimal(18,4)").alias("total_profit"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
    )


# =========================================================================== locations

def _per_location(daily: DataFrame) -> DataFrame:
    return daily.groupBy("location_id").agg(
        _sum("total_revenue").alias("total_revenue"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        _sum("total_tips").alias("total_tips"),
        F.sum("unique_customers").cast("bigint").alias("customer_visits"),
    )


def location_performance(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Lifetime performance per location from its daily rows."""
    names = _known(locations, "location_id").select("location_id", "location_name")
    agg = daily.groupBy("location_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("days_with_sales"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        _sum("total_revenue").alias("total_revenue"),
        _sum("total_tips").alias("total_tips"),
        mean("avg_order_value").alias("avg_order_value"),
        mean("discount_rate").alias("avg_discount_rate"),
        F.sum("guest_orders").alias("_guests"),
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("dine_in_orders", "takeout_orders", "drive_thru_orders", "lunch_orders", "dinner_orders")],
    )
    return agg.join(names, "location_id", "left").select(
        "location_id",
        "location_name",
        "days_with_sales",
        "total_orders",
        "total_revenue",
        "total_tips",
        "avg_order_value",
        "avg_discount_rate",
        pct("_guests", "total_orders").alias("guest_order_pct"),
        "dine_in_orders",
        "takeout_orders",
        "drive_thru_orders",
        "lunch_orders",
        "dinner_orders",
        ratio("total_revenue", "days_with_sales", 1, out="decimal(12,1)").alias("revenue_per_day"),
        ratio("total_orders", "days_with_sales", 1, out="decimal(12,1)").alias("orders_per_day"),
    )


def location_ranking(daily: DataFrame) -> DataFrame:
    """Numbers locations by revenue, orders, order value and visits; ties by location_id."""
    per = _per_location(daily).withColumn("avg_order_value", ratio("total_revenue", "total_orders"))

    def number(c):
        w = Window.orderBy(F.col(c).desc_nulls_last(), F.col("location_id").asc_nulls_last())
        return F.row_number().over(w).cast("int")

    return per.select(
        "location_id",
        "total_revenue",
        "total_orders",
        "avg_order_value",
        "customer_visits",
        number("total_revenue").alias("revenue_rank"),
        number("total_orders").alias("orders_rank"),
        number("avg_order_value").alias("aov_rank"),
        number("customer_visits").alias("visits_rank"),
    )


def location_rank_share(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """League table with tie-sharing ranks, revenue and order shares and rank within region."""
    regions = _known(locations, "location_id").select("location_id", "region")
    per = (
        _per_location(daily)
        .join(regions, "location_id", "left")
        .withColumn("region", F.coalesce(F.col("region"), F.lit("Other")))
        .withColumn("avg_order_value", ratio("total_revenue", "total_orders"))
    )
    everything = Window.partitionBy(F.lit(1))

    def rank(c):
        return F.rank().over(Window.orderBy(F.col(c).desc_nulls_last())).cast("int")

    return per.select(
        "location_id",
        "region",
        "total_revenue",
        "total_orders",
        "avg_order_value",
        "total_tips",
        rank("total_revenue").alias("revenue_rank"),
        rank("total_orders").alias("orders_rank"),
        rank("avg_order_value").alias("aov_rank"),
        rank("total_tips").alias("tips_rank"),
        pct("total_revenue", F.sum("total_revenue").over(everything)).alias("revenue_share"),
        pct("total_orders", F.sum("total_orders").over(everything)).alias("orders_share"),
        F.dense_rank()
        .over(Window.partitionBy("region").orderBy(F.col("total_revenue").desc_nulls_last()))
        .cast("int")
        .alias("region_rank"),
    )


def location_daily_comparison(daily: DataFrame) -> DataFrame:
    """Each location-day against the location's mean, its weekday mean and seven rows back."""
    loc = Window.partitionBy("location_id")
    weekday = Window.partitionBy("location_id", F.dayofweek("order_date"))
    ordered = Window.partitionBy("location_id").orderBy("order_date")
    loc_sum, loc_n = F.sum("total_revenue").over(loc), F.count("total_revenue").over(loc)
    return daily.select(
        "order_date",
        "location_id",
        F.date_format("order_date", "EEEE").alias("day_name"),
        "total_revenue",
        ratio(loc_sum, loc_n).alias("location_avg_revenue"),
        ratio(F.sum("total_revenue").over(weekday), F.count("total_revenue").over(weekday)).alias(
            "weekday_avg_revenue"
        ),
        pct(F.col("total_revenue") * loc_n - loc_sum, loc_sum).alias("vs_location_avg_pct"),
        F.lag("total_revenue", 7).over(ordered).alias("revenue_7_rows_back"),
    )


def location_daily_share(daily: DataFrame) -> DataFrame:
    """Each location's revenue rank and share within each day."""
    day = Window.partitionBy("order_date")
    return daily.select(
        "order_date",
        "location_id",
        "total_revenue",
        F.rank().over(day.orderBy(F.col("total_revenue").desc())).cast("int").alias("daily_rank"),
        pct("total_revenue", F.sum("total_revenue").over(day)).alias("daily_share"),
    )


def location_revenue_pivot(daily: DataFrame, locations=("LOC000000", "LOC000001", "LOC000002")) -> DataFrame:
    """One row per selling day, one revenue column per named location and a company total."""
    cols = [
        F.coalesce(F.sum(F.when(F.col("location_id") == loc, F.col("total_revenue"))), F.lit(0))
        .cast("decimal(18,2)")
        .alias(loc)
        for loc in locations
    ]
    return daily.groupBy("order_date").agg(*cols, _sum("total_revenue").alias("total_revenue"))


def location_peak_hours(sales_df: DataFrame) -> DataFrame:
    """Orders and revenue per location and hour of day, with share and rank within the location."""
    timed = sales_df.filter(F.col("time_key").isNotNull()).withColumn(
        "hour", (F.col("time_key") / 100).cast("int")
    )
    per = timed.groupBy("location_id", "hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        _sum("total_amount").alias("total_revenue"),
    )
    loc = Window.partitionBy("location_id")
    return per.select(
        "location_id",
        "hour",
        "order_count",
        "total_revenue",
        ratio("total_revenue", "order_count").alias("avg_order_value"),
        pct("order_count", F.sum("order_count").over(loc)).alias("pct_of_location_orders"),
        F.rank().over(loc.orderBy(F.col("order_count").desc())).cast("int").alias("hour_rank"),
    )


def location_employee_performance(sales_df: DataFrame, employees: DataFrame) -> DataFrame:
    """Employee sales within each location, ticket size against colleagues and rank."""
    staffed = sales_df.filter(F.col("employee_key").isNotNull())
    per = staffed.groupBy("location_id", "employee_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        _sum("total_amount").alias("total_sales"),
        F.sum("item_count").cast("bigint").alias("total_items"),
        _sum("tip_amount").alias("total_tips"),
        F.sum("subtotal").alias("_subtotal"),
    )
    names = _known(employees, "employee_id").select("employee_id", F.col("full_name").alias("employee_name"))
    loc = Window.partitionBy("location_id")
    ticket = F.try_divide(F.col("total_sales").cast("decimal(24,6)"), F.col("order_count").cast("decimal(24,6)"))
    per = per.join(names, "employee_id", "left").withColumn("_ticket", ticket)
    mean_ticket = F.sum("_ticket").over(loc).cast("decimal(30,14)") / F.count("_ticket").over(loc).cast("decimal(10,0)")
    return per.select(
        "location_id",
        "employee_id",
        "employee_name",
        "order_count",
        "total_sales",
        "total_items",
        "total_tips",
        pct("total_tips", "_subtotal").alias("tip_rate"),
        ratio("total_sales", "order_count").alias("avg_ticket"),
        # The inner rounding takes away what the quotients' last digits are off, so that half cents stay half cents.
        F.round(F.round(F.col("_ticket") - mean_ticket, 10), 2).cast("decimal(12,2)").alias("vs_location_avg"),
        ratio("total_items", "order_count").alias("items_per_order"),
        F.rank().over(loc.orderBy(F.col("total_sales").desc())).cast("int").alias("sales_rank"),
    )


def drive_thru_analysis(sales_df: DataFrame, locations: DataFrame) -> DataFrame:
    """Drive-thru use per location, beside dine-in and takeout counts; locations without sales included."""
    dt = F.col("order_type") == "Drive-Thru"
    per = sales_df.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        _count_if(dt).alias("drive_thru_orders"),
        F.sum(F.when(dt, F.col("total_amount"))).alias("_dt_rev"),
        F.countDistinct("order_date").alias("_days"),
        _count_if(F.col("order_type") == "Dine-In").alias("dine_in_orders"),
        _count_if(F.col("order_type") == "Takeout").alias("takeout_orders"),
    )
    loc = _known(locations, "location_id").select("location_id", "has_drive_thru")
    out = loc.join(per, "location_id", "left").withColumns(
        {
            "drive_thru_orders": F.coalesce(F.col("drive_thru_orders"), F.lit(0)).cast("bigint"),
            "drive_thru_revenue": F.coalesce(F.col("_dt_rev"), F.lit(0)).cast("decimal(18,2)"),
            "dine_in_orders": F.coalesce(F.col("dine_in_orders"), F.lit(0)).cast("bigint"),
            "takeout_orders": F.coalesce(F.col("takeout_orders"), F.lit(0)).cast("bigint"),
        }
    )
    return out.select(
        "location_id",
        "has_drive_thru",
        "drive_thru_orders",
        pct("drive_thru_orders", "_orders").alias("drive_thru_share"),
        "drive_thru_revenue",
        ratio("drive_thru_revenue", "drive_thru_orders").alias("drive_thru_aov"),
        ratio("drive_thru_orders", "_days").alias("drive_thru_per_day"),
        "dine_in_orders",
        "takeout_orders",
    )


def location_daypart_mix(sales_df: DataFrame) -> DataFrame:
    """Breakfast, lunch, dinner and other orders per location, their shares and the peak period."""
    p = F.col("order_period")
    per = sales_df.groupBy("location_id").agg(
        _count_if(p == "Breakfast").alias("breakfast_orders"),
        _count_if(p == "Lunch").alias("lunch_orders"),
        _count_if(p == "Dinner").alias("dinner_orders"),
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
    )
    b, l, d = F.col("breakfast_orders"), F.col("lunch_orders"), F.col("dinner_orders")
    return per.select(
        "location_id",
        "breakfast_orders",
        "lunch_orders",
        "dinner_orders",
        (F.col("total_orders") - b - l - d).cast("bigint").alias("other_orders"),
        "total_orders",
        pct(b, "total_orders", 1, out="decimal(12,1)").alias("breakfast_pct"),
        pct(l, "total_orders", 1, out="decimal(12,1)").alias("lunch_pct"),
        pct(d, "total_orders", 1, out="decimal(12,1)").alias("dinner_pct"),
        F.when((b >= l) & (b >= d), "Breakfast").when(l >= d, "Lunch").otherwise("Dinner").alias("peak_period"),
    )


# =========================================================================== inventory

def latest_counts(snapshot: DataFrame) -> DataFrame:
    """Per location and ingredient, the latest count (ties: greatest inventory_id) of matched rows."""
    matched = snapshot.filter(F.col("location_key").isNotNull() & F.col("ingredient_key").isNotNull())
    return latest_per_key(matched, ["location_id", "ingredient_id"], order=["snapshot_date", "inventory_id"])


def inventory_status(latest: DataFrame, locations: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Current stock position per location and ingredient."""
    loc = _known(locations, "location_id").select("location_id", "location_name")
    ing = ingredients.select("ingredient_id", "ingredient_name", "category", "is_allergen", "allergen_type")
    return latest.join(loc, "location_id", "left").join(ing, "ingredient_id", "left").select(
        "location_id", "location_name", "ingredient_id", "ingredient_name", "category", "snapshot_date",
        "quantity_on_hand", "quantity_available", "inventory_value", "days_of_supply", "stock_status",
        "days_to_expiry", "expiration_risk", "is_allergen", "allergen_type",
    )


LOW_STOCK = ("Out of Stock", "Low Stock")
EXPIRY_ALERT = ("Expired", "Critical", "Warning")
AT_RISK = ("Expired", "Critical")


def inventory_alerts(latest: DataFrame) -> DataFrame:
    """Stock alerts from the latest counts with a label and a priority."""
    s, r = F.col("stock_status"), F.col("expiration_risk")
    alerts = latest.filter(F.col("needs_reorder") | s.isin(*LOW_STOCK) | r.isin(*EXPIRY_ALERT))
    kind = (
        F.when(s == "Out of Stock", F.struct(F.lit("CRITICAL: Out of Stock").alias("t"), F.lit(1).alias("p")))
        .when(r == "Expired", F.struct(F.lit("CRITICAL: Expired").alias("t"), F.lit(1).alias("p")))
        .when(r == "Critical", F.struct(F.lit("WARNING: Expiring Soon").alias("t"), F.lit(2).alias("p")))
        .when(F.col("needs_reorder"), F.struct(F.lit("ALERT: Reorder Needed").alias("t"), F.lit(3).alias("p")))
        .when(s == "Low Stock", F.struct(F.lit("INFO: Low Stock").alias("t"), F.lit(4).alias("p")))
        .otherwise(F.struct(F.lit("OK").alias("t"), F.lit(5).alias("p")))
    )
    return alerts.withColumn("_k", kind).select(
        "location_id", "ingredient_id", "snapshot_date", "quantity_on_hand", "stock_status",
        "needs_reorder", "days_to_expiry", "expiration_risk",
        F.col("_k.t").alias("alert_type"), F.col("_k.p").cast("int").alias("alert_priority"),
    )


def inventory_alert_severity(alerts: DataFrame) -> DataFrame:
    """Grade each alert by combining stock level and expiry risk."""
    low = F.col("stock_status").isin(*LOW_STOCK)
    risky = F.col("expiration_risk").isin(*AT_RISK)
    return alerts.select(
        "location_id",
        "ingredient_id",
        "stock_status",
        "expiration_risk",
        "needs_reorder",
        F.when(low & risky, "Critical")
        .when(low | risky, "High")
        .when(F.col("expiration_risk") == "Warning", "Medium")
        .otherwise("Low")
        .alias("severity"),
    )


def inventory_value_by_location(latest: DataFrame, locations: DataFrame) -> DataFrame:
    """Stock value and counts by status, reorder need and expiry risk per location."""
    s = F.col("stock_status")
    agg = latest.groupBy("location_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("ingredient_count"),
        F.sum("quantity_on_hand").cast("bigint").alias("total_units"),
        _sum("inventory_value").alias("total_value"),
        _count_if(s == "Out of Stock").alias("out_of_stock_count"),
        _count_if(s == "Low Stock").alias("low_stock_count"),
        _count_if(s == "Adequate").alias("adequate_count"),
        _count_if(s == "Well Stocked").alias("well_stocked_count"),
        _count_if(F.col("needs_reorder")).alias("reorder_count"),
        _count_if(F.col("expiration_risk").isin(*AT_RISK)).alias("at_risk_count"),
    )
    names = _known(locations, "location_id").select("location_id", "location_name")
    return agg.join(names, "location_id", "left").select(
        "location_id", "location_name", "ingredient_count", "total_units", "total_value",
        "out_of_stock_count", "low_stock_count", "adequate_count", "well_stocked_count",
        "reorder_count", "at_risk_count",
    )


def inventory_value_by_category(latest: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Stock value per location and ingredient category, split by stock status and expiry risk."""
    cat = ingredients.select("ingredient_id", "category")
    rows = latest.join(cat, "ingredient_id", "left")
    s, v = F.col("stock_status"), F.col("inventory_value")

    def value_if(cond):
        return F.coalesce(F.sum(F.when(cond, v)), F.lit(0)).cast("decimal(18,2)")

    return rows.groupBy("location_id", "category").agg(
        F.sum("quantity_on_hand").cast("bigint").alias("total_units"),
        F.coalesce(F.sum(v), F.lit(0)).cast("decimal(18,2)").alias("total_value"),
        value_if(s == "Out of Stock").alias("value_out_of_stock"),
        value_if(s == "Low Stock").alias("value_low_stock"),
        value_if(s == "Adequate").alias("value_adequate"),
        value_if(s == "Well Stocked").alias("value_well_stocked"),
        value_if(F.col("expiration_risk").isin(*AT_RISK)).alias("value_at_risk"),
        _count_if(F.col("needs_reorder")).alias("reorder_count"),
    )


def _sorted_list(c) -> F.Column:
    joined = F.array_join(F.array_sort(F.collect_set(c)), ", ")
    return F.when(joined != "", joined)


def supplier_inventory_value(latest: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Value of stock held per supplier with ingredients, categories, mean unit cost and reorders."""
    ing = ingredients.select("ingredient_id", "supplier_id", "supplier_name", "category", "cost_per_unit")
    rows = latest.drop("cost_per_unit").join(ing, "ingredient_id", "left")
    per_ingredient = rows.groupBy("supplier_id", "ingredient_id").agg(
        F.first("supplier_name", ignorenulls=True).alias("supplier_name"),
        F.first("category", ignorenulls=True).alias("category"),
        F.first("cost_per_unit", ignorenulls=True).alias("cost_per_unit"),
        F.sum("inventory_value").alias("_value"),
        _count_if(F.col("needs_reorder")).alias("_reorders"),
    )
    agg = per_ingredient.groupBy("supplier_id").agg(
        F.first("supplier_name", ignorenulls=True).alias("supplier_name"),
        _sum("_value").alias("stock_value"),
        F.count(F.lit(1)).cast("bigint").alias("ingredients_held"),
        _sorted_list("category").alias("categories"),
        mean("cost_per_unit").alias("avg_unit_cost"),
        F.sum("_reorders").cast("bigint").alias("reorder_count"),
    )
    return agg


# =========================================================================== recipes and suppliers

def ingredient_cost_breakdown(recipes: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Each recipe line's share of its item's non-optional ingredient cost."""
    item_cost = (
        recipes.filter(~F.col("is_optional"))
        .groupBy("item_id")
        .agg(F.sum("ingredient_cost").cast("decimal(18,4)").alias("item_food_cost"))
    )
    names = menu_items.select("item_id", "item_name")
    rows = recipes.join(item_cost, "item_id", "left").join(names, "item_id", "left")
    return rows.select(
        "item_id",
        "item_name",
        "ingredient_id",
        "ingredient_name",
        "is_optional",
        "quantity_required",
        "ingredient_cost",
        "item_food_cost",
        pct("ingredient_cost", "item_food_cost").alias("pct_of_item_cost"),
        F.when(F.col("ingredient_cost") > 1, "High Cost").otherwise("Normal").alias("cost_flag"),
    )


def units_sold(lines: DataFrame, by_date: bool = False) -> DataFrame:
    """Units sold per item_id (and order date), aggregated before any recipe join."""
    keys = ["item_id", "order_date"] if by_date else ["item_id"]
    return lines.groupBy(*keys).agg(F.sum("quantity").alias("units_sold"))


def _usage(units: F.Column, per_unit: F.Column) -> F.Column:
    return units.cast("decimal(20,0)") * per_unit


def estimated_ingredient_usage(lines: DataFrame, recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Ingredient consumption estimated from units sold times non-optional recipe lines."""
    units = units_sold(lines)
    req = recipes.filter(~F.col("is_optional")).select("item_id", "ingredient_id", "quantity_required", "ingredient_cost")
    rows = units.join(req, "item_id", "inner")
    agg = rows.groupBy("ingredient_id").agg(
        F.round(F.sum(_usage(F.col("units_sold"), F.col("quantity_required"))), 4).cast("decimal(18,4)").alias("estimated_usage"),
        F.round(F.sum(_usage(F.col("units_sold"), F.col("ingredient_cost"))), 4).cast("decimal(18,4)").alias("estimated_cost"),
        F.countDistinct("item_id").cast("bigint").alias("menu_items_using"),
    )
    ing = ingredients.select("ingredient_id", "ingredient_name", "unit_of_measure")
    return agg.join(ing, "ingredient_id", "left").select(
        "ingredient_id", "ingredient_name", "unit_of_measure", "estimated_usage", "estimated_cost", "menu_items_using"
    )


def ingredient_usage_by_item(lines: DataFrame, recipes: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Usage and cost for each sold item and each of its non-optional recipe lines."""
    units = units_sold(lines)
    req = recipes.filter(~F.col("is_optional"))
    names = menu_items.select("item_id", "item_name")
    return units.join(req, "item_id", "inner").join(names, "item_id", "left").select(
        "item_id",
        "item_name",
        "ingredient_id",
        "ingredient_name",
        F.col("units_sold").cast("bigint").alias("units_sold"),
        "quantity_required",
        F.round(_usage(F.col("units_sold"), F.col("quantity_required")), 4).cast("decimal(18,4)").alias("estimated_usage"),
        F.round(_usage(F.col("units_sold"), F.col("ingredient_cost")), 4).cast("decimal(18,4)").alias("estimated_cost"),
    )


def ingredient_daily_usage(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Usage with optional lines included, and usage per day on which the ingredient sold."""
    units = units_sold(lines, by_date=True)
    rows = units.join(recipes.select("item_id", "ingredient_id", "ingredient_name", "quantity_required", "ingredient_cost"), "item_id", "inner")
    per_day = rows.groupBy("ingredient_id", "order_date").agg(
        F.first("ingredient_name", ignorenulls=True).alias("ingredient_name"),
        F.sum(_usage(F.col("units_sold"), F.col("quantity_required"))).alias("u"),
        F.sum(_usage(F.col("units_sold"), F.col("ingredient_cost"))).alias("c"),
    )
    agg = per_day.groupBy("ingredient_id").agg(
        F.first("ingredient_name", ignorenulls=True).alias("ingredient_name"),
        F.round(F.sum("u"), 4).cast("decimal(18,4)").alias("total_usage"),
        F.round(F.sum("c"), 4).cast("decimal(18,4)").alias("total_cost"),
        F.count("order_date").cast("bigint").alias("selling_days"),
    )
    return agg.select(
        "ingredient_id",
        "ingredient_name",
        "total_usage",
        "total_cost",
        "selling_days",
        ratio("total_usage", "selling_days", 4, out="decimal(18,4)").alias("usage_per_day"),
    )


def supplier_spend(suppliers: DataFrame, ingredients: DataFrame, recipes: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimated spend per supplier from units sold times non-optional recipe cost."""
    units = units_sold(lines)
    req = recipes.filter(~F.col("is_optional")).select("item_id", "ingredient_id", "ingredient_cost")
    spend_per_ingredient = (
        units.join(req, "item_id", "inner")
        .groupBy("ingredient_id")
        .agg(F.sum(_usage(F.col("units_sold"), F.col("ingredient_cost"))).alias("_spend"))
    )
    ing = ingredients.select("ingredient_id", "supplier_id", "category").filter(F.col("supplier_id").isNotNull())
    per_supplier = ing.join(spend_per_ingredient, "ingredient_id", "left").groupBy("supplier_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("ingredient_count"),
        F.sum("_spend").alias("_spend"),
        _sorted_list("category").alias("ingredient_categories"),
    )
    return suppliers.select("supplier_id", "supplier_name").join(per_supplier, "supplier_id", "left").select(
        "supplier_id",
        "supplier_name",
        F.coalesce(F.col("ingredient_count"), F.lit(0)).cast("bigint").alias("ingredient_count"),
        F.round(F.coalesce(F.col("_spend"), F.lit(0)), 2).cast("decimal(18,2)").alias("estimated_spend"),
        "ingredient_categories",
    )


# --------------------------------------------------------------------------- statements for DuckDB
# What the daily sales report holds, in DuckDB SQL over views named like the raw tables.


def _daily_sales_summary_sql() -> str:
    from tavola.plans.enriched import _d_clean, _d_current
    from tavola.plans.facts import DAILY_SUMMARY_SQL

    locations = _d_current(
        f"SELECT {_d_clean('location_id')} AS location_id, {_d_clean('location_name')} AS location_name, "
        "_loaded_at, _source_file FROM raw_locations",
        "location_id",
    )
    return f"""
WITH d AS ({DAILY_SUMMARY_SQL}), l AS ({locations})
SELECT d.order_date, d.location_id, l.location_name, d.total_orders, d.total_revenue, d.avg_order_value,
       lag(d.total_revenue, 1) OVER w AS prev_day_revenue,
       CAST(d.total_revenue - lag(d.total_revenue, 1) OVER w AS DECIMAL(18, 2)) AS revenue_change,
       lag(d.total_revenue, 7) OVER w AS same_day_last_week_revenue
FROM d LEFT JOIN l ON l.location_id = d.location_id
WINDOW w AS (PARTITION BY d.location_id ORDER BY d.order_date)
"""


DAILY_SALES_SUMMARY_SQL = _daily_sales_summary_sql()


# =========================================================================== order outcomes

ORDER_OUTCOMES = ("Completed", "Cancelled", "Refunded", "Pending")


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Per location and month of the order date: orders by status and the cancelled and refunded shares.

    The sales facts keep only completed orders; this report shows what the
    rest of the orders became. Orders without a date are left out.
    """
    dated = orders.filter(F.col("order_date").isNotNull()).withColumn("month", F.trunc("order_date", "month"))
    s = F.col("order_status")
    per = dated.groupBy("location_id", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        *[_count_if(s == v).alias(f"{v.lower()}_orders") for v in ORDER_OUTCOMES],
        _count_if(s.isNull() | ~s.isin(*ORDER_OUTCOMES)).alias("other_orders"),
    )
    return per.select(
        "location_id", "month", "total_orders", *[f"{v.lower()}_orders" for v in ORDER_OUTCOMES], "other_orders",
        pct("cancelled_orders", "total_orders").alias("cancelled_pct"),
        pct("refunded_orders", "total_orders").alias("refunded_pct"),
    )
