"""Star-schema dimensions.

Entity dimensions carry a hashed key (lower-case hex MD5 of the natural
key), ``effective_date = as_of`` and ``is_current``; most add an unknown
member so facts can point somewhere when a lookup fails. Calendar and clock
dimensions are generated, so their size is fixed by their parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.calc import band, date_key, day_period, md5_key, ratio
from tavola.plans.enriched import DEFAULT_AS_OF

UNKNOWN = "UNKNOWN"
UNKNOWN_EFFECTIVE = dt.date(1900, 1, 1)


def _stamp(df: DataFrame, as_of) -> DataFrame:
    return df.withColumns(
        {"effective_date": F.lit(as_of or DEFAULT_AS_OF).cast("date"), "is_current": F.lit(True)}
    )


def add_unknown_member(dim: DataFrame, key: str, hashed: str, values: dict) -> DataFrame:
    """Append one ``UNKNOWN`` row (effective 1900-01-01) unless ``key`` already holds one.

    ``hashed`` names the hashed-key column; ``values`` gives the member's other
    non-NULL attributes, and remaining columns are NULL.
    """
    row = dict(values)
    row[key] = UNKNOWN
    row["effective_date"] = UNKNOWN_EFFECTIVE
    row["is_current"] = True
    types = dict(dim.dtypes)
    member = dim.sparkSession.range(1).select(
        *[
            (md5_key(F.lit(UNKNOWN)) if c == hashed else F.lit(row.get(c)).cast(types[c])).alias(c)
            for c in dim.columns
        ]
    )
    missing = member.join(dim.filter(F.col(key) == UNKNOWN).select(key), key, "left_anti")
    return dim.unionByName(missing)


# --------------------------------------------------------------------------- calendar

def dim_date(spark: SparkSession, start=dt.date(2020, 1, 1), end=dt.date(2030, 12, 31)) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with ISO week and US holidays."""
    days = spark.range(0, (end - start).days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date")
    )
    d = F.col("full_date")
    fourth_thursday_nov = (F.month(d) == 11) & (F.dayofweek(d) == 5) & F.dayofmonth(d).between(22, 28)
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.weekofyear(d).alias("iso_week"),
        F.expr("extract(YEAROFWEEK FROM full_date)").cast("int").alias("iso_year"),
        F.year(d).alias("fiscal_year"),
        (
            ((F.month(d) == 1) & (F.dayofmonth(d) == 1))
            | ((F.month(d) == 7) & (F.dayofmonth(d) == 4))
            | ((F.month(d) == 12) & (F.dayofmonth(d) == 25))
            | fourth_thursday_nov
        ).alias("is_holiday"),
    )


def orders_outside_calendar(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Current orders whose order_date has no calendar row."""
    dates = calendar.select(F.col("full_date").alias("order_date"))
    return orders.filter(F.col("order_date").isNotNull()).join(F.broadcast(dates), "order_date", "left_anti")


def dim_time(spark: SparkSession) -> DataFrame:
    """One row per minute of the day (1,440 rows) with clock forms, day part and rush flags."""
    minutes = spark.range(0, 1440)
    hour = (F.col("id") / 60).cast("int")
    minute = (F.col("id") % 60).cast("int")
    lunch = hour.between(11, 13)
    dinner = hour.between(17, 19)
    return minutes.select(
        (hour * 100 + minute).cast("int").alias("time_key"),
        hour.alias("hour"),
        minute.alias("minute"),
        F.format_string("%02d:%02d", hour, minute).alias("time_24"),
        F.when(hour % 12 == 0, 12).otherwise(hour % 12).cast("int").alias("hour_12"),
        F.when(hour < 12, "AM").otherwise("PM").alias("am_pm"),
        day_period(hour).alias("day_period"),
        lunch.alias("is_lunch_rush"),
        dinner.alias("is_dinner_rush"),
        (lunch | dinner).alias("is_peak_hour"),
    )


def orders_without_time(orders: DataFrame) -> DataFrame:
    """Current orders whose order time could not be read, so they have no time key."""
    return orders.filter(F.col("order_time").isNull())


# --------------------------------------------------------------------------- entities

# Age group cut points (below the bound) and labels; a NULL age falls in the last.
AGE_GROUPS = ((18, 25, 35, 45, 55, 65), ("Under 18", "18-24", "25-34", "35-44", "45-54", "55-64", "65+"))
# Customer tenure group cut points in days and labels.
TENURE_GROUPS = (
    (90, 365, 730),
    ("New (0-3 mo)", "Growing (3-12 mo)", "Established (1-2 yr)", "Loyal (2+ yr)"),
)

DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "full_name", "loyalty_tier", "age_group", "tenure_months",
    "tenure_group", "effective_date", "is_current",
]


def dim_customer(customers: DataFrame, as_of=None) -> DataFrame:
    """Customer dimension with age and tenure groups and a guest member."""
    dim = _stamp(
        customers.select(
            md5_key("customer_id").alias("customer_key"),
            "customer_id",
            "full_name",
            "loyalty_tier",
            band("age", *AGE_GROUPS).alias("age_group"),
            F.floor(F.col("customer_tenure_days") / 30).cast("int").alias("tenure_months"),
            band("customer_tenure_days", *TENURE_GROUPS).alias("tenure_group"),
        ),
        as_of,
    ).select(*DIM_CUSTOMER_COLUMNS)
    return add_unknown_member(
        dim,
        "customer_id",
        "customer_key",
        {
            "full_name": "Guest Customer",
            "loyalty_tier": "None",
            "age_group": "Unknown",
            "tenure_group": "Unknown",
            "tenure_months": 0,
        },
    )


# Hourly rate band cut points and labels; a NULL rate falls in the last.
RATE_BANDS = ((12, 15, 20), ("Entry Level", "Standard", "Senior", "Management"))

DIM_EMPLOYEE_COLUMNS = [
    "employee_key", "employee_id", "full_name", "job_title", "location_id", "hourly_rate",
    "rate_band", "tenure_months", "is_manager", "effective_date", "is_current",
]


def dim_employee(employees: DataFrame, as_of=None, rate_bands=RATE_BANDS) -> DataFrame:
    """Employee dimension with rate band and tenure, plus an unknown member (bands are a parameter)."""
    dim = _stamp(
        employees.select(
            md5_key("employee_id").alias("employee_key"),
            "employee_id",
            "full_name",
            "job_title",
            "location_id",
            "hourly_rate",
            band("hourly_rate", *rate_bands).alias("rate_band"),
            F.floor(F.col("tenure_days") / 30).cast("int").alias("tenure_months"),
            "is_manager",
        ),
        as_of,
    ).select(*DIM_EMPLOYEE_COLUMNS)
    return add_unknown_member(dim, "employee_id", "employee_key", {"full_name": "Unknown Employee"})


# US states by sales region; any other state is Other.
REGIONS = {
    "West": ("CA", "OR", "WA", "NV", "AZ"),
    "Southwest": ("TX", "OK", "NM", "CO", "UT"),
    "Midwest": ("IL", "OH", "MI", "IN", "WI", "MN"),
    "Northeast": ("NY", "PA", "NJ", "MA", "CT"),
    "Southeast": ("FL", "GA", "NC", "SC", "VA", "TN"),
}
# Seating capacity tier cut points and labels; NULL capacity falls in the last.
CAPACITY_TIERS = ((30, 60, 100), ("Small", "Medium", "Large", "Extra Large"))

DIM_LOCATION_COLUMNS = [
    "location_key", "location_id", "location_name", "city", "state", "region",
    "seating_capacity", "capacity_tier", "has_drive_thru", "effective_date", "is_current",
]


def region_of(state) -> F.Column:
    s = F.col(state) if isinstance(state, str) else state
    expr = None
    for region, states in REGIONS.items():
        cond = s.isin(*states)
        expr = F.when(cond, region) if expr is None else expr.when(cond, region)
    return expr.otherwise("Other")


def dim_location(locations: DataFrame, as_of=None, capacity_tiers=CAPACITY_TIERS) -> DataFrame:
    """Location dimension with region and capacity tier, plus an unknown member (tiers are a parameter)."""
    dim = _stamp(
        locations.select(
            md5_key("location_id").alias("location_key"),
            "location_id",
            "location_name",
            "city",
            "state",
            region_of("state").alias("region"),
            "seating_capacity",
            band("seating_capacity", *capacity_tiers).alias("capacity_tier"),
            "has_drive_thru",
        ),
        as_of,
    ).select(*DIM_LOCATION_COLUMNS)
    return add_unknown_member(dim, "location_id", "location_key", {"location_name": "Unknown Location", "region": "Other"})


DIM_MENU_ITEM_COLUMNS = [
    "menu_item_key", "item_id", "item_name", "category", "subcategory", "base_price", "food_cost",
    "food_cost_pct", "gross_margin", "gross_margin_pct", "price_tier", "is_active",
    "effective_date", "is_current",
]


def dim_menu_item(menu_items: DataFrame, recipes: DataFrame, as_of=None) -> DataFrame:
    """Menu items with recipe food cost (non-optional lines), cost share and margin."""
    food = (
        recipes.filter(~F.col("is_optional"))
        .groupBy("item_id")
        .agg(F.sum("ingredient_cost").alias("food_cost"))
    )
    dim = menu_items.join(food, "item_id", "left").withColumn(
        "food_cost", F.coalesce(F.col("food_cost"), F.lit(0)).cast("decimal(18,4)")
    )
    dim = dim.withColumns(
        {
            "menu_item_key": md5_key("item_id"),
            "gross_margin": (F.col("base_price") - F.col("food_cost")).cast("decimal(18,4)"),
        }
    ).withColumns(
        {
            "food_cost_pct": ratio(F.col("food_cost") * 100, "base_price", 2, out="decimal(10,2)"),
            "gross_margin_pct": ratio(F.col("gross_margin") * 100, "base_price", 2, out="decimal(10,2)"),
        }
    )
    return _stamp(dim, as_of).select(*DIM_MENU_ITEM_COLUMNS)


DIM_INGREDIENT_COLUMNS = [
    "ingredient_key", "ingredient_id", "ingredient_name", "category", "unit_of_measure",
    "cost_per_unit", "cost_tier", "is_allergen", "allergen_type", "supplier_id", "supplier_name",
    "supplier_lead_time_days", "effective_date", "is_current",
]


def dim_ingredient(ingredients: DataFrame, suppliers: DataFrame, as_of=None) -> DataFrame:
    """Ingredients with their supplier's name and lead time."""
    sup = suppliers.select(
        "supplier_id", "supplier_name", F.col("lead_time_days").alias("supplier_lead_time_days")
    )
    dim = ingredients.join(sup, "supplier_id", "left").withColumn("ingredient_key", md5_key("ingredient_id"))
    return _stamp(dim, as_of).select(*DIM_INGREDIENT_COLUMNS)


# Payment methods: name, payment type, digital flag, processing fee as a fraction.
PAYMENT_METHODS = [
    ("Credit Card", "Card", False, "0.0295"),
    ("Debit Card", "Card", False, "0.0150"),
    ("Cash", "Cash", False, "0.0000"),
    ("Mobile Pay", "Digital", True, "0.0250"),
    ("Gift Card", "Gift Card", False, "0.0000"),
]

# Order types: name, served in store, expected service minutes.
ORDER_TYPES = [
    ("Dine-In", True, 5),
    ("Takeout", True, 3),
    ("Drive-Thru", False, 4),
    ("Delivery", False, 30),
    ("Catering", False, 60),
]


def dim_payment_method(spark: SparkSession) -> DataFrame:
    """The five payment methods with type, digital flag and processing fee."""
    rows = spark.createDataFrame(
        PAYMENT_METHODS, "payment_method string, payment_type string, is_digital boolean, fee string"
    )
    return rows.select(
        md5_key("payment_method").alias("payment_method_key"),
        "payment_method",
        "payment_type",
        "is_digital",
        F.col("fee").cast("decimal(5,4)").alias("processing_fee_pct"),
    )


def dim_order_type(spark: SparkSession) -> DataFrame:
    """The five order types with in-store flag and expected service minutes."""
    rows = spark.createDataFrame(ORDER_TYPES, "order_type string, is_in_store boolean, avg_service_minutes int")
    return rows.select(
        md5_key("order_type").alias("order_type_key"), "order_type", "is_in_store", "avg_service_minutes"
    )


def unmatched_values(orders: DataFrame, column: str, dim: DataFrame) -> DataFrame:
    """Current orders whose ``column`` equals no dimension row exactly (NULL matches none).

    ``dim`` is one of the fixed five-row dimensions, so its keys are broadcast.
    """
    keys = dim.select(column)
    return orders.join(F.broadcast(keys), column, "left_anti")


# --------------------------------------------------------------------------- statements for DuckDB
# What the generated dimensions hold, in DuckDB SQL.

_DUCK_PERIOD = (
    "CASE WHEN h BETWEEN 6 AND 10 THEN 'Breakfast' WHEN h BETWEEN 11 AND 14 THEN 'Lunch' "
    "WHEN h BETWEEN 15 AND 17 THEN 'Afternoon' WHEN h BETWEEN 18 AND 21 THEN 'Dinner' ELSE 'Late Night' END"
)

DIM_TIME_SQL = f"""
SELECT (h * 100 + m)::INT AS time_key, h::INT AS hour, m::INT AS minute,
       lpad(h::VARCHAR, 2, '0') || ':' || lpad(m::VARCHAR, 2, '0') AS time_24,
       (CASE WHEN h % 12 = 0 THEN 12 ELSE h % 12 END)::INT AS hour_12,
       CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END AS am_pm,
       {_DUCK_PERIOD} AS day_period,
       h BETWEEN 11 AND 13 AS is_lunch_rush, h BETWEEN 17 AND 19 AS is_dinner_rush,
       (h BETWEEN 11 AND 13 OR h BETWEEN 17 AND 19) AS is_peak_hour
FROM (SELECT i // 60 AS h, i % 60 AS m FROM range(1440) t(i))
"""

DIM_DATE_SQL = """
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_key, d AS full_date, year(d)::INT AS year,
       quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name, day(d)::INT AS day_of_month,
       dayofyear(d)::INT AS day_of_year, dayofweek(d)::INT AS day_of_week, dayname(d) AS day_name,
       dayofweek(d) IN (0, 6) AS is_weekend, week(d)::INT AS iso_week, isoyear(d)::INT AS iso_year,
       year(d)::INT AS fiscal_year,
       (month(d) = 1 AND day(d) = 1) OR (month(d) = 7 AND day(d) = 4) OR (month(d) = 12 AND day(d) = 25)
         OR (month(d) = 11 AND dayofweek(d) = 4 AND day(d) BETWEEN 22 AND 28) AS is_holiday
FROM (SELECT CAST(t.d AS DATE) AS d FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d))
"""

DIM_PAYMENT_METHOD_SQL = """
SELECT md5(m) AS payment_method_key, m AS payment_method, t AS payment_type, dig AS is_digital,
       CAST(fee AS DECIMAL(5, 4)) AS processing_fee_pct
FROM (VALUES ('Credit Card', 'Card', false, '0.0295'), ('Debit Card', 'Card', false, '0.0150'),
             ('Cash', 'Cash', false, '0.0000'), ('Mobile Pay', 'Digital', true, '0.0250'),
             ('Gift Card', 'Gift Card', false, '0.0000')) v(m, t, dig, fee)
"""

DIM_ORDER_TYPE_SQL = """
SELECT md5(o) AS order_type_key, o AS order_type, s AS is_in_store, n::INT AS avg_service_minutes
FROM (VALUES ('Dine-In', true, 5), ('Takeout', true, 3), ('Drive-Thru', false, 4), ('Delivery', false, 30),
             ('Catering', false, 60)) v(o, s, n)
"""
