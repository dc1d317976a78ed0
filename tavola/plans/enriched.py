"""Staging and enrichment: raw text tables to typed, current, enriched tables.

Each ``stage_*`` function keeps the current version of every key (see
``operators.current``), types its columns with ``functions.parsing`` and keeps
the lineage columns. Each ``enrich_*`` function adds the derived attributes
the star schema and reports use. ``as_of`` stands in for "today" so that
reruns give the same answer. The ``parse_*`` functions type rows without
choosing among them, and keep further raw columns that they are given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.calc import band, day_period, days_between, ratio
from tavola.functions.parsing import (
    assemble_timestamp,
    clean_text,
    first_integer,
    initcap_words,
    null_token_to_null,
    to_bool,
    to_clock_time,
    to_date,
    to_decimal,
    to_int,
)
from tavola.operators.current import latest_of_scan

DEFAULT_AS_OF = dt.date(2026, 1, 1)
LINEAGE = ["_loaded_at", "_source_file"]


def _as_of(as_of) -> F.Column:
    return F.lit(as_of or DEFAULT_AS_OF).cast("date")


def _full_name(first: str, last: str) -> F.Column:
    # concat is NULL when either part is NULL, which is the rule for full names.
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def _current(typed: DataFrame, keys, last_column: str | None = None) -> DataFrame:
    """Current rows; with ``last_column`` the columns after it are neither read nor moved.

    Versions with equal lineage are compared column by column, so the values of
    the first columns don't depend on those after them.
    """
    if last_column:
        typed = typed.select(*typed.columns[: typed.columns.index(last_column) + 1], *LINEAGE)
    return latest_of_scan(typed, keys)


# --------------------------------------------------------------------------- customers

def parse_customers(raw: DataFrame, *more: str) -> DataFrame:
    """Typed customer rows, one per raw row (no deduplication)."""
    return raw.select(
        clean_text("customer_id").alias("customer_id"),
        initcap_words("first_name").alias("first_name"),
        initcap_words("last_name").alias("last_name"),
        F.lower(clean_text("email")).alias("email"),
        clean_text("phone").alias("phone"),
        clean_text("address").alias("address"),
        clean_text("city").alias("city"),
        F.upper(clean_text("state")).alias("state"),
        clean_text("zip_code").alias("zip_code"),
        to_date("birth_date").alias("birth_date"),
        to_date("signup_date").alias("signup_date"),
        F.coalesce(clean_text("loyalty_tier"), F.lit("Bronze")).alias("loyalty_tier"),
        to_int("loyalty_points", default=0).alias("loyalty_points"),
        clean_text("preferred_location").alias("preferred_location_id"),
        to_bool("marketing_opt_in").alias("marketing_opt_in"),
        *LINEAGE,
        *more,
    )


def stage_customers(raw: DataFrame, last_column: str | None = None) -> DataFrame:
    """Typed current customers, all columns or those up to one: one row per trimmed non-NULL customer_id."""
    return _current(parse_customers(raw), ["customer_id"], last_column)


INT_CUSTOMERS_COLUMNS = [
    "customer_id", "first_name", "last_name", "full_name", "email", "state", "zip_code",
    "birth_date", "signup_date", "loyalty_tier", "loyalty_tier_rank", "loyalty_points",
    "preferred_location_id", "marketing_opt_in", "age", "customer_tenure_days",
]


def enrich_customers(stg: DataFrame, as_of=None, lineage: bool = False) -> DataFrame:
    """Customers with full name, age in calendar years, tenure and loyalty rank."""
    tier = F.upper(F.col("loyalty_tier"))
    out = stg.withColumns(
        {
            "full_name": _full_name("first_name", "last_name"),
            "loyalty_tier_rank": F.when(tier == "PLATINUM", 4)
            .when(tier == "GOLD", 3)
            .when(tier == "SILVER", 2)
            .when(tier == "BRONZE", 1)
            .otherwise(0)
            .cast("int"),
            "age": (F.year(_as_of(as_of)) - F.year("birth_date")).cast("int"),
            "customer_tenure_days": days_between("signup_date", _as_of(as_of)),
        }
    )
    return out.select(*INT_CUSTOMERS_COLUMNS, *(LINEAGE if lineage else []))


# --------------------------------------------------------------------------- employees

def parse_employees(raw: DataFrame, *more: str) -> DataFrame:
    """Typed employees, one per raw row."""
    return raw.select(
        clean_text("employee_id").alias("employee_id"),
        initcap_words("first_name").alias("first_name"),
        initcap_words("last_name").alias("last_name"),
        F.lower(clean_text("email")).alias("email"),
        clean_text("phone").alias("phone"),
        to_date("hire_date").alias("hire_date"),
        clean_text("job_title").alias("job_title"),
        clean_text("department").alias("department"),
        to_decimal("hourly_rate", 10, 2).alias("hourly_rate"),
        clean_text("location_id").alias("location_id"),
        clean_text("manager_id").alias("manager_id"),
        clean_text("employment_status").alias("employment_status"),
        *LINEAGE,
        *more,
    )


def stage_employees(raw: DataFrame) -> DataFrame:
    """Typed current employees: one row per employee_id."""
    return _current(parse_employees(raw), ["employee_id"])


INT_EMPLOYEES_COLUMNS = [
    "employee_id", "first_name", "last_name", "full_name", "email", "hire_date", "job_title",
    "hourly_rate", "location_id", "manager_id", "employment_status", "is_manager",
    "tenure_days", "tenure_years",
]


def enrich_employees(stg: DataFrame, as_of=None, lineage: bool = False) -> DataFrame:
    """Employees with full name, tenure and a manager flag read from the job title."""
    title = F.lower(F.col("job_title"))
    out = stg.withColumns(
        {
            "full_name": _full_name("first_name", "last_name"),
            "is_manager": F.coalesce(
                title.contains("manager") | title.contains("director") | title.contains("supervisor"),
                F.lit(False),
            ),
            "tenure_days": days_between("hire_date", _as_of(as_of)),
        }
    ).withColumn("tenure_years", ratio("tenure_days", F.lit(365.25), 1, out="decimal(10,1)"))
    return out.select(*INT_EMPLOYEES_COLUMNS, *(LINEAGE if lineage else []))


# --------------------------------------------------------------------------- locations

def parse_locations(raw: DataFrame, *more: str) -> DataFrame:
    """Typed locations, one per raw row."""
    return raw.select(
        clean_text("location_id").alias("location_id"),
        clean_text("location_name").alias("location_name"),
        clean_text("address").alias("address"),
        clean_text("city").alias("city"),
        F.upper(clean_text("state")).alias("state"),
        clean_text("zip_code").alias("zip_code"),
        clean_text("phone").alias("phone"),
        clean_text("manager_employee_id").alias("manager_employee_id"),
        to_date("open_date").alias("open_date"),
        to_int("seating_capacity").alias("seating_capacity"),
        to_bool("has_drive_thru").alias("has_drive_thru"),
        *LINEAGE,
        *more,
    )


def stage_locations(raw: DataFrame) -> DataFrame:
    """Typed current locations: one row per location_id."""
    return _current(parse_locations(raw), ["location_id"])


INT_LOCATIONS_COLUMNS = [
    "location_id", "location_name", "city", "state", "city_state", "zip_code", "open_date",
    "seating_capacity", "has_drive_thru", "manager_employee_id", "manager_name", "days_open",
    "years_in_operation",
]


def enrich_locations(stg: DataFrame, employees: DataFrame, as_of=None, lineage: bool = False) -> DataFrame:
    """Locations with their manager's name, age in days and years in operation."""
    managers = employees.select(
        F.col("employee_id").alias("manager_employee_id"), F.col("full_name").alias("manager_name")
    )
    out = (
        stg.join(managers, "manager_employee_id", "left")
        .withColumns(
            {
                "city_state": F.concat(F.col("city"), F.lit(", "), F.col("state")),
                "days_open": days_between("open_date", _as_of(as_of)),
            }
        )
        .withColumn("years_in_operation", ratio("days_open", F.lit(365.25), 1, out="decimal(10,1)"))
    )
    return out.select(*INT_LOCATIONS_COLUMNS, *(LINEAGE if lineage else []))


# --------------------------------------------------------------------------- menu items

def parse_menu_items(raw: DataFrame, *more: str) -> DataFrame:
    """Typed menu items, one per raw row."""
    return raw.select(
        clean_text("item_id").alias("item_id"),
        clean_text("item_name").alias("item_name"),
        clean_text("category").alias("category"),
        clean_text("subcategory").alias("subcategory"),
        clean_text("description").alias("description"),
        to_decimal("base_price", 10, 2).alias("base_price"),
        to_bool("is_active").alias("is_active"),
        to_bool("is_seasonal").alias("is_seasonal"),
        to_int("calories").alias("calories"),
        to_int("prep_time_minutes").alias("prep_time_minutes"),
        to_date("introduced_date").alias("introduced_date"),
        *LINEAGE,
        *more,
    )


def stage_menu_items(raw: DataFrame) -> DataFrame:
    """Typed current menu items: one row per item_id."""
    return _current(parse_menu_items(raw), ["item_id"])


INT_MENU_ITEMS_COLUMNS = [
    "item_id", "item_name", "category", "subcategory", "description", "base_price", "is_active",
    "is_seasonal", "calories", "prep_time_minutes", "introduced_date", "days_on_menu",
    "price_tier", "calorie_category",
]

# Price tier cut points (first match, below the bound) and labels.
PRICE_TIERS = ((5, 8, 12), ("Budget", "Standard", "Premium", "Gourmet"))
# Calorie category cut points and labels.
CALORIE_CATEGORIES = ((300, 500, 700), ("Light", "Moderate", "Hearty", "Indulgent"))


def enrich_menu_items(
    stg: DataFrame, as_of=None, lineage: bool = False, price_tiers=PRICE_TIERS, calorie_categories=CALORIE_CATEGORIES
) -> DataFrame:
    """Menu items with days on the menu, a price tier and a calorie category (bands are parameters)."""
    out = stg.withColumns(
        {
            "days_on_menu": days_between("introduced_date", _as_of(as_of)),
            "price_tier": band("base_price", *price_tiers),
            "calorie_category": band("calories", *calorie_categories),
        }
    )
    return out.select(*INT_MENU_ITEMS_COLUMNS, *(LINEAGE if lineage else []))


# --------------------------------------------------------------------------- ingredients

def parse_ingredients(raw: DataFrame, *more: str) -> DataFrame:
    """Typed ingredients, one per raw row."""
    return raw.select(
        clean_text("ingredient_id").alias("ingredient_id"),
        clean_text("ingredient_name").alias("ingredient_name"),
        clean_text("category").alias("category"),
        clean_text("unit_of_measure").alias("unit_of_measure"),
        to_decimal("cost_per_unit", 10, 2).alias("cost_per_unit"),
        clean_text("supplier_id").alias("supplier_id"),
        to_bool("is_allergen").alias("is_allergen"),
        clean_text("allergen_type").alias("allergen_type"),
        to_int("shelf_life_days").alias("shelf_life_days"),
        clean_text("storage_type").alias("storage_type"),
        *LINEAGE,
        *more,
    )


def stage_ingredients(raw: DataFrame) -> DataFrame:
    """Typed current ingredients: one row per ingredient_id."""
    return _current(parse_ingredients(raw), ["ingredient_id"])


INT_INGREDIENTS_COLUMNS = [
    "ingredient_id", "ingredient_name", "category", "unit_of_measure", "cost_per_unit",
    "supplier_id", "is_allergen", "allergen_type", "shelf_life_days", "storage_type", "cost_tier",
]

# Ingredient cost tier cut points and labels.
COST_TIERS = ((0.50, 2, 5), ("Low Cost", "Medium Cost", "High Cost", "Premium"))


def enrich_ingredients(stg: DataFrame, lineage: bool = False, cost_tiers=COST_TIERS) -> DataFrame:
    """Ingredients with a cost tier (the bands are a parameter)."""
    out = stg.withColumn("cost_tier", band("cost_per_unit", *cost_tiers))
    return out.select(*INT_INGREDIENTS_COLUMNS, *(LINEAGE if lineage else []))


# --------------------------------------------------------------------------- recipes

def parse_menu_item_ingredients(raw: DataFrame, *more: str) -> DataFrame:
    """Typed recipe lines, one per raw row."""
    return raw.select(
        clean_text("item_id").alias("item_id"),
        clean_text("ingredient_id").alias("ingredient_id"),
        to_decimal("quantity_required", 10, 4).alias("quantity_required"),
        to_bool("is_optional").alias("is_optional"),
        to_decimal("extra_charge", 10, 2, default=0).alias("extra_charge"),
        *LINEAGE,
        *more,
    )


def stage_menu_item_ingredients(raw: DataFrame) -> DataFrame:
    """Typed current recipe lines: one row per item and ingredient."""
    return _current(parse_menu_item_ingredients(raw), ["item_id", "ingredient_id"])


INT_RECIPE_COLUMNS = [
    "item_id", "ingredient_id", "quantity_required", "is_optional", "extra_charge",
    "ingredient_name", "ingredient_category", "cost_per_unit", "ingredient_cost",
]


def enrich_menu_item_ingredients(stg: DataFrame, ingredients: DataFrame, lineage: bool = False) -> DataFrame:
    """Recipe lines costed from their ingredient's unit cost."""
    ing = ingredients.select(
        "ingredient_id",
        "ingredient_name",
        F.col("category").alias("ingredient_category"),
        "cost_per_unit",
    )
    out = stg.join(ing, "ingredient_id", "left").withColumn(
        "ingredient_cost",
        F.round(F.col("quantity_required") * F.col("cost_per_unit"), 4).cast("decimal(18,4)"),
    )
    return out.select(*INT_RECIPE_COLUMNS, *(LINEAGE if lineage else []))


# --------------------------------------------------------------------------- order lines

def parse_order_items(raw: DataFrame, *more: str) -> DataFrame:
    """Typed order lines, one per raw row."""
    return raw.select(
        clean_text("order_item_id").alias("order_item_id"),
        clean_text("order_id").alias("order_id"),
        clean_text("item_id").alias("item_id"),
        to_int("quantity").alias("quantity"),
        to_decimal("unit_price", 10, 2).alias("unit_price"),
        null_token_to_null("customizations").alias("customizations"),
        to_decimal("line_total", 10, 2).alias("line_total"),
        *LINEAGE,
        *more,
    )


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Typed current order lines; a line whose current version has no order is dropped."""
    return _current(parse_order_items(raw), ["order_item_id"]).filter(F.col("order_id").isNotNull())


def stage_order_lines(raw: DataFrame, last_column: str | None = None) -> DataFrame:
    """Current order lines without the free-text customizations, for sales and counts; all columns or those up to one.

    Choosing the current version aggregates whole rows, so leaving the
    free-text column out here keeps it out of the scan and the shuffle of
    every sales job.
    """
    typed = raw.select(
        clean_text("order_item_id").alias("order_item_id"),
        clean_text("order_id").alias("order_id"),
        clean_text("item_id").alias("item_id"),
        to_int("quantity").alias("quantity"),
        to_decimal("unit_price", 10, 2).alias("unit_price"),
        to_decimal("line_total", 10, 2).alias("line_total"),
        *LINEAGE,
    )
    return _current(typed, ["order_item_id"], last_column).filter(F.col("order_id").isNotNull())


INT_ORDER_ITEMS_COLUMNS = [
    "order_item_id", "order_id", "item_id", "quantity", "unit_price", "line_total",
    "customizations", "has_customization",
]


def enrich_order_items(stg: DataFrame, lineage: bool = False) -> DataFrame:
    """Order lines with a customization flag (not NULL and not blank)."""
    out = stg.withColumn(
        "has_customization",
        F.col("customizations").isNotNull() & (F.trim(F.col("customizations")) != ""),
    )
    return out.select(*INT_ORDER_ITEMS_COLUMNS, *(LINEAGE if lineage else []))


# --------------------------------------------------------------------------- orders

MONEY = ["subtotal", "tax_amount", "discount_amount", "tip_amount", "total_amount"]


def parse_orders(raw: DataFrame, *more: str) -> DataFrame:
    """Typed orders, one row per raw row (no deduplication, no filtering)."""
    return raw.select(
        clean_text("order_id").alias("order_id"),
        clean_text("customer_id").alias("customer_id"),
        clean_text("employee_id").alias("employee_id"),
        clean_text("location_id").alias("location_id"),
        to_date("order_date").alias("order_date"),
        to_clock_time("order_time").alias("order_time"),
        clean_text("order_type").alias("order_type"),
        clean_text("order_status").alias("order_status"),
        *[to_decimal(c, 10, 2, default=0).alias(c) for c in MONEY],
        clean_text("payment_method").alias("payment_method"),
        *LINEAGE,
        *more,
    )


def stage_orders(raw: DataFrame, last_column: str | None = None) -> DataFrame:
    """Typed current orders, all columns or those up to one: one row per trimmed non-NULL order_id."""
    return _current(parse_orders(raw), ["order_id"], last_column)


INT_ORDERS_COLUMNS = [
    "order_id", "customer_id", "employee_id", "location_id", "order_date", "order_time",
    "order_timestamp", "order_hour", "day_name", "order_period", "is_weekend", "order_type",
    "order_status", "payment_method", "subtotal", "tax_amount", "discount_amount", "tip_amount",
    "total_amount", "has_discount", "has_tip", "is_guest", "item_count",
]


def order_attributes(df: DataFrame) -> DataFrame:
    """Timestamp, hour, weekday, day part and flags derived from a typed order row."""
    hour = F.substring("order_time", 1, 2).cast("int")
    return df.withColumns(
        {
            "order_timestamp": assemble_timestamp("order_date", "order_time"),
            "order_hour": hour,
            "day_name": F.date_format("order_date", "EEEE"),
            "order_period": day_period(hour),
            "is_weekend": F.dayofweek("order_date").isin(1, 7),
            "has_discount": F.col("discount_amount") > 0,
            "has_tip": F.col("tip_amount") > 0,
            "is_guest": F.col("customer_id").isNull(),
        }
    )


def enrich_orders(stg: DataFrame, order_items: DataFrame, lineage: bool = False) -> DataFrame:
    """Orders with timestamp, day part, flags and the number of current lines.

    Lines are counted per order first (combined map-side) and then joined, so
    the join never multiplies orders by lines.
    """
    counts = order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"))
    out = (
        order_attributes(stg)
        .join(counts, "order_id", "left")
        .withColumn("item_count", F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint"))
    )
    return out.select(*INT_ORDERS_COLUMNS, *(LINEAGE if lineage else []))


# --------------------------------------------------------------------------- suppliers

def parse_suppliers(raw: DataFrame, *more: str) -> DataFrame:
    """Typed suppliers, one per raw row."""
    return raw.select(
        clean_text("supplier_id").alias("supplier_id"),
        clean_text("supplier_name").alias("supplier_name"),
        clean_text("contact_name").alias("contact_name"),
        F.lower(clean_text("email")).alias("email"),
        clean_text("phone").alias("phone"),
        clean_text("address").alias("address"),
        clean_text("city").alias("city"),
        F.upper(clean_text("state")).alias("state"),
        clean_text("zip_code").alias("zip_code"),
        clean_text("payment_terms").alias("payment_terms"),
        to_int("lead_time_days").alias("lead_time_days"),
        to_bool("is_active").alias("is_active"),
        *LINEAGE,
        *more,
    )


def stage_suppliers(raw: DataFrame) -> DataFrame:
    """Typed current suppliers: one row per supplier_id."""
    return _current(parse_suppliers(raw), ["supplier_id"])


INT_SUPPLIERS_COLUMNS = [
    "supplier_id", "supplier_name", "contact_name", "email", "city", "state", "city_state",
    "zip_code", "payment_terms", "payment_days", "lead_time_days", "is_active", "ingredient_count",
]


def enrich_suppliers(stg: DataFrame, ingredients: DataFrame, lineage: bool = False) -> DataFrame:
    """Suppliers with payment days read from their terms and their ingredient count."""
    counts = (
        ingredients.filter(F.col("supplier_id").isNotNull())
        .groupBy("supplier_id")
        .agg(F.count(F.lit(1)).alias("ingredient_count"))
    )
    out = (
        stg.join(counts, "supplier_id", "left")
        .withColumns(
            {
                "city_state": F.concat(F.col("city"), F.lit(", "), F.col("state")),
                "payment_days": first_integer("payment_terms", 30),
                "ingredient_count": F.coalesce(F.col("ingredient_count"), F.lit(0)).cast("bigint"),
            }
        )
    )
    return out.select(*INT_SUPPLIERS_COLUMNS, *(LINEAGE if lineage else []))


# --------------------------------------------------------------------------- inventory

def parse_inventory(raw: DataFrame, *more: str) -> DataFrame:
    """Typed stock counts, one per raw row."""
    return raw.select(
        clean_text("inventory_id").alias("inventory_id"),
        clean_text("location_id").alias("location_id"),
        clean_text("ingredient_id").alias("ingredient_id"),
        to_date("snapshot_date").alias("snapshot_date"),
        to_int("quantity_on_hand", default=0).alias("quantity_on_hand"),
        to_int("quantity_reserved", default=0).alias("quantity_reserved"),
        to_int("reorder_point", default=0).alias("reorder_point"),
        to_int("reorder_quantity", default=0).alias("reorder_quantity"),
        to_date("last_restock_date").alias("last_restock_date"),
        to_date("expiration_date").alias("expiration_date"),
        *LINEAGE,
        *more,
    )


def stage_inventory(raw: DataFrame) -> DataFrame:
    """Typed current stock counts: one row per inventory_id."""
    return _current(parse_inventory(raw), ["inventory_id"])


INT_INVENTORY_COLUMNS = [
    "inventory_id", "location_id", "ingredient_id", "snapshot_date", "quantity_on_hand",
    "quantity_reserved", "reorder_point", "reorder_quantity", "last_restock_date",
    "expiration_date", "quantity_available", "days_until_expiration", "days_since_restock",
    "needs_reorder", "stock_status",
]


def enrich_inventory(stg: DataFrame, as_of=None, lineage: bool = False) -> DataFrame:
    """Stock counts with available quantity, expiry and restock ages, reorder need and status."""
    on_hand, point = F.col("quantity_on_hand"), F.col("reorder_point")
    out = stg.withColumns(
        {
            "quantity_available": (on_hand.cast("bigint") - F.col("quantity_reserved")).try_cast("int"),
            "days_until_expiration": days_between(_as_of(as_of), "expiration_date"),
            "days_since_restock": days_between("last_restock_date", _as_of(as_of)),
            "needs_reorder": on_hand <= point,
            "stock_status": F.when(on_hand == 0, "Out of Stock")
            .when(on_hand <= point, "Low Stock")
            .when(on_hand <= point.cast("bigint") * 2, "Adequate")
            .otherwise("Well Stocked"),
        }
    )
    return out.select(*INT_INVENTORY_COLUMNS, *(LINEAGE if lineage else []))


# --------------------------------------------------------------------------- statements for DuckDB
# What the cleaned customers and orders hold, in DuckDB SQL over views named
# like the raw tables, written out from the same rules as the Spark code.


def _d_clean(c: str) -> str:
    return f"(CASE WHEN trim({c}) IN ('', 'NULL', 'null') THEN NULL ELSE trim({c}) END)"


def _d_initcap(c: str) -> str:
    return f"array_to_string(list_transform(string_split(lower({_d_clean(c)}), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"


def _d_number(c: str, target: str, scale: int) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+([.][0-9]+)?') "
        f"THEN TRY_CAST(round(TRY_CAST(trim({c}) AS DECIMAL(38, 12)), {scale}) AS {target}) END)"
    )


def _d_date(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(trim({c}) AS DATE) END)"


def _d_bool(c: str) -> str:
    return f"coalesce(upper(trim({c})) IN ('TRUE', 'YES', '1'), false)"


def _d_current(typed: str, key: str) -> str:
    return (
        f"SELECT * FROM ({typed}) WHERE {key} IS NOT NULL "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY _loaded_at DESC, _source_file DESC) = 1"
    )


INT_CUSTOMERS_SQL = f"""
WITH cur AS ({_d_current(f'''
  SELECT {_d_clean('customer_id')} AS customer_id, {_d_initcap('first_name')} AS first_name,
         {_d_initcap('last_name')} AS last_name, lower({_d_clean('email')}) AS email,
         upper({_d_clean('state')}) AS state, {_d_clean('zip_code')} AS zip_code,
         {_d_date('birth_date')} AS birth_date, {_d_date('signup_date')} AS signup_date,
         coalesce({_d_clean('loyalty_tier')}, 'Bronze') AS loyalty_tier,
         coalesce({_d_number('loyalty_points', 'INTEGER', 0)}, 0) AS loyalty_points,
         {_d_clean('preferred_location')} AS preferred_location_id,
         {_d_bool('marketing_opt_in')} AS marketing_opt_in, _loaded_at, _source_file
  FROM raw_customers''', 'customer_id')})
SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email, state, zip_code,
       birth_date, signup_date, loyalty_tier,
       (CASE upper(loyalty_tier) WHEN 'PLATINUM' THEN 4 WHEN 'GOLD' THEN 3 WHEN 'SILVER' THEN 2
             WHEN 'BRONZE' THEN 1 ELSE 0 END)::INT AS loyalty_tier_rank,
       loyalty_points, preferred_location_id, marketing_opt_in,
       (2026 - year(birth_date))::INT AS age, (DATE '2026-01-01' - signup_date)::INT AS customer_tenure_days
FROM cur
"""

_D_TIME = "([01][0-9]|2[0-3]):[0-5][0-9]"

INT_ORDERS_SQL = f"""
WITH cur AS ({_d_current(f'''
  SELECT {_d_clean('order_id')} AS order_id, {_d_clean('customer_id')} AS customer_id,
         {_d_clean('employee_id')} AS employee_id, {_d_clean('location_id')} AS location_id,
         {_d_date('order_date')} AS order_date,
         CASE WHEN regexp_full_match(trim(order_time), '{_D_TIME}:[0-5][0-9]') THEN trim(order_time)
              WHEN regexp_full_match(trim(order_time), '{_D_TIME}') THEN trim(order_time) || ':00'
              WHEN regexp_full_match(trim(order_time), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {_D_TIME}:[0-5][0-9]')
              THEN substr(trim(order_time), 12, 8) END AS order_time,
         {_d_clean('order_type')} AS order_type, {_d_clean('order_status')} AS order_status,
         {_d_clean('payment_method')} AS payment_method,
         coalesce({_d_number('subtotal', 'DECIMAL(10, 2)', 2)}, 0) AS subtotal,
         coalesce({_d_number('tax_amount', 'DECIMAL(10, 2)', 2)}, 0) AS tax_amount,
         coalesce({_d_number('discount_amount', 'DECIMAL(10, 2)', 2)}, 0) AS discount_amount,
         coalesce({_d_number('tip_amount', 'DECIMAL(10, 2)', 2)}, 0) AS tip_amount,
         coalesce({_d_number('total_amount', 'DECIMAL(10, 2)', 2)}, 0) AS total_amount,
         _loaded_at, _source_file
  FROM raw_orders''', 'order_id')}),
lines AS ({_d_current(f"SELECT {_d_clean('order_item_id')} AS order_item_id, {_d_clean('order_id')} AS order_id, _loaded_at, _source_file FROM raw_order_items", 'order_item_id')}),
counts AS (SELECT order_id, count(*) AS n FROM lines WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT c.order_id, customer_id, employee_id, location_id, order_date, order_time,
       CASE WHEN order_date IS NOT NULL AND order_time IS NOT NULL
            THEN strptime(strftime(order_date, '%Y-%m-%d') || ' ' || order_time, '%Y-%m-%d %H:%M:%S') END AS order_timestamp,
       substr(order_time, 1, 2)::INT AS order_hour, dayname(order_date) AS day_name,
       CASE WHEN substr(order_time, 1, 2)::INT BETWEEN 6 AND 10 THEN 'Breakfast'
            WHEN substr(order_time, 1, 2)::INT BETWEEN 11 AND 14 THEN 'Lunch'
            WHEN substr(order_time, 1, 2)::INT BETWEEN 15 AND 17 THEN 'Afternoon'
            WHEN substr(order_time, 1, 2)::INT BETWEEN 18 AND 21 THEN 'Dinner' ELSE 'Late Night' END AS order_period,
       dayofweek(order_date) IN (0, 6) AS is_weekend, order_type, order_status, payment_method,
       subtotal, tax_amount, discount_amount, tip_amount, total_amount,
       discount_amount > 0 AS has_discount, tip_amount > 0 AS has_tip, customer_id IS NULL AS is_guest,
       coalesce(n, 0)::BIGINT AS item_count
FROM cur c LEFT JOIN counts USING (order_id)
"""


def _d_ratio1(num: str, den_hundredths: int) -> str:
    """``num / (den_hundredths / 100)`` rounded half up to one place, for non-negative or negative ``num``."""
    return (
        f"CAST(CAST(sign({num}) * ((2 * abs({num}) * 1000 + {den_hundredths}) // (2 * {den_hundredths})) "
        f"AS DECIMAL(18, 1)) * CAST(0.1 AS DECIMAL(2, 1)) AS DECIMAL(10, 1))"
    )


INT_EMPLOYEES_SQL = f"""
WITH cur AS ({_d_current(f'''
  SELECT {_d_clean('employee_id')} AS employee_id, {_d_initcap('first_name')} AS first_name,
         {_d_initcap('last_name')} AS last_name, lower({_d_clean('email')}) AS email,
         {_d_date('hire_date')} AS hire_date, {_d_clean('job_title')} AS job_title,
         {_d_number('hourly_rate', 'DECIMAL(10, 2)', 2)} AS hourly_rate, {_d_clean('location_id')} AS location_id,
         {_d_clean('manager_id')} AS manager_id, {_d_clean('employment_status')} AS employment_status,
         _loaded_at, _source_file
  FROM raw_employees''', 'employee_id')})
SELECT employee_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email, hire_date, job_title,
       hourly_rate, location_id, manager_id, employment_status,
       coalesce(lower(job_title) LIKE '%manager%' OR lower(job_title) LIKE '%director%'
                OR lower(job_title) LIKE '%supervisor%', false) AS is_manager,
       (DATE '2026-01-01' - hire_date)::INT AS tenure_days,
       {_d_ratio1("(DATE '2026-01-01' - hire_date)", 36525)} AS tenure_years
FROM cur
"""

INT_MENU_ITEMS_SQL = f"""
WITH cur AS ({_d_current(f'''
  SELECT {_d_clean('item_id')} AS item_id, {_d_clean('item_name')} AS item_name, {_d_clean('category')} AS category,
         {_d_clean('subcategory')} AS subcategory, {_d_clean('description')} AS description,
         {_d_number('base_price', 'DECIMAL(10, 2)', 2)} AS base_price, {_d_bool('is_active')} AS is_active,
         {_d_bool('is_seasonal')} AS is_seasonal, {_d_number('calories', 'INTEGER', 0)} AS calories,
         {_d_number('prep_time_minutes', 'INTEGER', 0)} AS prep_time_minutes,
         {_d_date('introduced_date')} AS introduced_date, _loaded_at, _source_file
  FROM raw_menu_items''', 'item_id')})
SELECT item_id, item_name, category, subcategory, description, base_price, is_active, is_seasonal, calories,
       prep_time_minutes, introduced_date, (DATE '2026-01-01' - introduced_date)::INT AS days_on_menu,
       CASE WHEN base_price < 5 THEN 'Budget' WHEN base_price < 8 THEN 'Standard' WHEN base_price < 12 THEN 'Premium'
            ELSE 'Gourmet' END AS price_tier,
       CASE WHEN calories < 300 THEN 'Light' WHEN calories < 500 THEN 'Moderate' WHEN calories < 700 THEN 'Hearty'
            ELSE 'Indulgent' END AS calorie_category
FROM cur
"""

INT_INGREDIENTS_SQL = f"""
WITH cur AS ({_d_current(f'''
  SELECT {_d_clean('ingredient_id')} AS ingredient_id, {_d_clean('ingredient_name')} AS ingredient_name,
         {_d_clean('category')} AS category, {_d_clean('unit_of_measure')} AS unit_of_measure,
         {_d_number('cost_per_unit', 'DECIMAL(10, 2)', 2)} AS cost_per_unit, {_d_clean('supplier_id')} AS supplier_id,
         {_d_bool('is_allergen')} AS is_allergen, {_d_clean('allergen_type')} AS allergen_type,
         {_d_number('shelf_life_days', 'INTEGER', 0)} AS shelf_life_days, {_d_clean('storage_type')} AS storage_type,
         _loaded_at, _source_file
  FROM raw_ingredients''', 'ingredient_id')})
SELECT ingredient_id, ingredient_name, category, unit_of_measure, cost_per_unit, supplier_id, is_allergen,
       allergen_type, shelf_life_days, storage_type,
       CASE WHEN cost_per_unit < 0.50 THEN 'Low Cost' WHEN cost_per_unit < 2 THEN 'Medium Cost'
            WHEN cost_per_unit < 5 THEN 'High Cost' ELSE 'Premium' END AS cost_tier
FROM cur
"""

INT_SUPPLIERS_SQL = f"""
WITH cur AS ({_d_current(f'''
  SELECT {_d_clean('supplier_id')} AS supplier_id, {_d_clean('supplier_name')} AS supplier_name,
         {_d_clean('contact_name')} AS contact_name, lower({_d_clean('email')}) AS email, {_d_clean('city')} AS city,
         upper({_d_clean('state')}) AS state, {_d_clean('zip_code')} AS zip_code,
         {_d_clean('payment_terms')} AS payment_terms, {_d_number('lead_time_days', 'INTEGER', 0)} AS lead_time_days,
         {_d_bool('is_active')} AS is_active, _loaded_at, _source_file
  FROM raw_suppliers''', 'supplier_id')}),
ing AS ({_d_current(f"SELECT {_d_clean('ingredient_id')} AS ingredient_id, {_d_clean('supplier_id')} AS supplier_id, _loaded_at, _source_file FROM raw_ingredients", 'ingredient_id')}),
counts AS (SELECT supplier_id, count(*) AS n FROM ing WHERE supplier_id IS NOT NULL GROUP BY supplier_id)
SELECT s.supplier_id, supplier_name, contact_name, email, city, state, city || ', ' || state AS city_state, zip_code,
       payment_terms,
       coalesce(TRY_CAST(nullif(regexp_extract(payment_terms, '([0-9]+)', 1), '') AS INTEGER), 30) AS payment_days,
       lead_time_days, is_active, coalesce(n, 0)::BIGINT AS ingredient_count
FROM cur s LEFT JOIN counts USING (supplier_id)
"""

INT_INVENTORY_SQL = f"""
WITH cur AS ({_d_current(f'''
  SELECT {_d_clean('inventory_id')} AS inventory_id, {_d_clean('location_id')} AS location_id,
         {_d_clean('ingredient_id')} AS ingredient_id, {_d_date('snapshot_date')} AS snapshot_date,
         coalesce({_d_number('quantity_on_hand', 'INTEGER', 0)}, 0) AS quantity_on_hand,
         coalesce({_d_number('quantity_reserved', 'INTEGER', 0)}, 0) AS quantity_reserved,
         coalesce({_d_number('reorder_point', 'INTEGER', 0)}, 0) AS reorder_point,
         coalesce({_d_number('reorder_quantity', 'INTEGER', 0)}, 0) AS reorder_quantity,
         {_d_date('last_restock_date')} AS last_restock_date, {_d_date('expiration_date')} AS expiration_date,
         _loaded_at, _source_file
  FROM raw_inventory''', 'inventory_id')})
SELECT inventory_id, location_id, ingredient_id, snapshot_date, quantity_on_hand, quantity_reserved, reorder_point,
       reorder_quantity, last_restock_date, expiration_date,
       (quantity_on_hand - quantity_reserved)::INT AS quantity_available,
       (expiration_date - DATE '2026-01-01')::INT AS days_until_expiration,
       (DATE '2026-01-01' - last_restock_date)::INT AS days_since_restock,
       quantity_on_hand <= reorder_point AS needs_reorder,
       CASE WHEN quantity_on_hand = 0 THEN 'Out of Stock' WHEN quantity_on_hand <= reorder_point THEN 'Low Stock'
            WHEN quantity_on_hand <= 2 * reorder_point THEN 'Adequate' ELSE 'Well Stocked' END AS stock_status
FROM cur
"""
