"""Quality suites over the warehouse: raw completeness and uniqueness, enriched
references, validity and parity, ready-layer references and reconciliation,
plus the load census, freshness, row expectations and failing-row audits.

Each suite is a union of one-row aggregate checks from ``operators.quality``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tavola.functions.parsing import clean_text, is_missing
from tavola.operators import quality as q
from tavola.plans.dimensions import UNKNOWN
from tavola.plans.enriched import parse_orders
from tavola.plans.warehouse import Warehouse
from tavola.sources.raw import RAW_TABLES

CHECK_COLUMNS = [
    "check_name", "table_name", "column_name", "records_checked", "records_failed",
    "failure_percentage", "status",
]

# Raw tables and the key column checked for completeness.
NULL_KEY_CHECKS = [
    ("raw_orders", "order_id"),
    ("raw_customers", "customer_id"),
    ("raw_locations", "location_id"),
    ("raw_employees", "employee_id"),
    ("raw_menu_items", "item_id"),
]
# Raw tables and the key column checked for uniqueness.
DUPLICATE_KEY_CHECKS = [
    ("raw_orders", "order_id"),
    ("raw_customers", "customer_id"),
    ("raw_locations", "location_id"),
]


def null_key_checks(w: Warehouse) -> DataFrame:
    """Missing keys in the five main raw tables; a rate below 5% warns."""
    return q.union_results(
        [q.null_check(w.raw(t), t, c, is_missing(c), warn_below=0.05) for t, c in NULL_KEY_CHECKS]
    )


def duplicate_key_checks(w: Warehouse) -> DataFrame:
    """Surplus rows per trimmed key in raw orders, customers and locations."""
    return q.union_results(
        [q.duplicate_check(w.raw(t), t, c, clean_text(c)) for t, c in DUPLICATE_KEY_CHECKS]
    )


def referential_checks(w: Warehouse) -> DataFrame:
    """Enriched-layer references; a rate below 1% warns."""
    # The lines' references need no free text, so they are read from the lines that all facts share.
    return q.union_results(
        [
            q.referential_check(w.int_orders, "location_id", w.int_locations, "location_id", "order_location", "orders"),
            q.referential_check(w.int_orders, "employee_id", w.int_employees, "employee_id", "order_employee", "orders"),
            q.referential_check(w.order_lines, "order_id", w.int_orders, "order_id", "line_order", "order_items"),
            q.referential_check(w.order_lines, "item_id", w.int_menu_items, "item_id", "line_item", "order_items"),
            q.referential_check(
                w.int_ingredients, "supplier_id", w.int_suppliers, "supplier_id", "ingredient_supplier", "ingredients"
            ),
        ]
    )


def value_range_checks(w: Warehouse) -> DataFrame:
    """Enriched-layer validity rules on totals, discounts, prices, hourly rates and stock."""
    c = F.col
    return q.union_results(
        [
            q.condition_check(w.int_orders, "total_non_negative", "orders", "total_amount", c("total_amount") < 0),
            q.condition_check(
                w.int_orders, "discount_within_subtotal", "orders", "discount_amount",
                c("discount_amount") > c("subtotal"), warn_below=0.01,
            ),
            q.condition_check(
                w.int_menu_items, "price_positive", "menu_items", "base_price",
                c("base_price").isNull() | (c("base_price") <= 0),
            ),
            q.condition_check(
                w.int_employees, "hourly_rate_range", "employees", "hourly_rate",
                ~c("hourly_rate").between(7.25, 100), warn_below=0.05,
            ),
            q.condition_check(
                w.int_inventory, "on_hand_non_negative", "inventory", "quantity_on_hand", c("quantity_on_hand") < 0
            ),
        ]
    )


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def row_parity_checks(w: Warehouse) -> DataFrame:
    """Raw rows with a key against enriched rows, for orders and customers."""
    raw_orders = w.raw("raw_orders").filter(~is_missing("order_id"))
    raw_customers = w.raw("raw_customers").filter(~is_missing("customer_id"))
    return q.union_results(
        [
            q.parity_check(_count(raw_orders), _count(w.int_orders), "orders_row_parity", "orders"),
            q.parity_check(_count(raw_customers), _count(w.int_customers), "customers_row_parity", "customers"),
        ]
    )


def ready_checks(w: Warehouse) -> DataFrame:
    """Ready-layer references of the sales facts and the daily-summary reconciliation."""
    sales = w.fct_sales
    dated = sales.filter(F.col("date_key").isNotNull())
    return q.union_results(
        [
            q.referential_check(sales, "customer_key", w.dim_customer, "customer_key", "sale_customer", "fct_sales", layer="ready"),
            q.referential_check(
                sales, "location_key", w.dim_location.filter(F.col("location_id") != UNKNOWN), "location_key",
                "sale_location", "fct_sales", layer="ready",
            ),
            q.referential_check(sales, "date_key", w.dim_date, "date_key", "sale_date", "fct_sales", layer="ready"),
            q.referential_check(
                w.fct_sales_line_item, "menu_item_key", w.dim_menu_item, "menu_item_key", "line_menu_item",
                "fct_sales_line_item", layer="ready",
            ),
            q.parity_check(
                _count(dated),
                w.fct_daily_summary.agg(F.coalesce(F.sum("total_orders"), F.lit(0)).alias("n")),
                "daily_orders_match_sales",
                "fct_daily_summary",
                layer="ready",
                column="total_orders",
            ),
        ]
    )


def enriched_null_checks(w: Warehouse) -> DataFrame:
    return q.union_results(
        [
            q.null_check(w.int_orders, "orders", "order_id", F.col("order_id").isNull(), layer="enriched"),
            q.null_check(
                w.int_orders, "orders", "order_date", F.col("order_date").isNull(), warn_below=0.01, layer="enriched"
            ),
        ]
    )


def default_suite(w: Warehouse) -> DataFrame:
    """The 27 default checks across the raw, enriched and ready layers."""
    return q.union_results(
        [
            null_key_checks(w),
            duplicate_key_checks(w),
            enriched_null_checks(w),
            referential_checks(w),
            value_range_checks(w),
            row_parity_checks(w),
            ready_checks(w),
        ]
    )


SCHEMAS = {"raw": "RAW", "enriched": "ENRICHED", "ready": "READY"}


def quality_run(w: Warehouse, thresholds: DataFrame | None = None, run_id: str | None = None,
                run_timestamp: dt.datetime | None = None) -> DataFrame:
    """Run the default suite, grade each check (thresholds table first, defaults otherwise).

    Returns rows in the results-table shape, ready to append to the history.
    """
    run_id = run_id or f"RUN-{uuid.uuid4().hex[:12]}"
    stamp = run_timestamp or dt.datetime.now().replace(microsecond=0)
    identity = F.xxhash64(F.lit(run_id), "check_category", "check_name", "layer", "table_name", "column_name")
    results = default_suite(w).withColumn("result_id", identity)
    if thresholds is not None:
        graded = q.apply_thresholds(results, thresholds).withColumns(
            {
                "warning_threshold": F.col("warning_used"),
                "failure_threshold": F.col("failure_used"),
                "status": F.col("graded_status"),
            }
        )
    else:
        graded = results
    schema = F.create_map(*[F.lit(x) for kv in SCHEMAS.items() for x in kv])
    return graded.select(
        "result_id",
        F.lit(run_id).alias("run_id"),
        F.lit(stamp).cast("timestamp_ntz").alias("run_timestamp"),
        "check_category", "check_name", "layer",
        schema[F.col("layer")].alias("schema_name"),
        "table_name", "column_name", "status", "records_checked", "records_failed",
        "failure_percentage", "warning_threshold", "failure_threshold",
        F.lit(None).cast("string").alias("check_sql"),
        "error_details",
    )


def regrade(results: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Stored results regraded against the most specific active threshold row."""
    graded = q.apply_thresholds(results, thresholds)
    return graded.select(
        "result_id",
        "threshold_matched",
        F.col("warning_used").alias("warning_threshold"),
        F.col("failure_used").alias("failure_threshold"),
        "graded_status",
    )


# --------------------------------------------------------------------------- census and freshness

def layer_census(w: Warehouse, tables=RAW_TABLES) -> DataFrame:
    """Row count of each raw table (every row counts), marked EMPTY or OK."""
    counts = [w.raw(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
              for t in tables]
    out = reduce(DataFrame.unionByName, counts)
    return out.withColumn("status", F.when(F.col("row_count") == 0, "EMPTY").otherwise("OK"))


def freshness(w: Warehouse, as_of: dt.datetime = dt.datetime(2026, 1, 1), warn_hours: int = 24,
              fail_hours: int = 48, tables=RAW_TABLES) -> DataFrame:
    """Hours since each raw table last received data: PASS up to 24, WARN up to 48, else FAIL."""
    latest = [
        w.raw(t).agg(F.max("_loaded_at").cast("timestamp_ntz").alias("last_loaded_at")).select(
            F.lit(t).alias("table_name"), "last_loaded_at"
        )
        for t in tables
    ]
    out = reduce(DataFrame.unionByName, latest)
    age = F.unix_micros(F.lit(as_of).cast("timestamp_ntz").cast("timestamp")) - F.unix_micros(
        F.col("last_loaded_at").cast("timestamp")
    )
    hour = F.lit(3_600_000_000)
    hours = ((age - F.pmod(age, hour)) / hour).cast("bigint")
    return out.select(
        "table_name",
        "last_loaded_at",
        hours.alias("hours_since_load"),
        F.when(hours <= warn_hours, "PASS").when(hours <= fail_hours, "WARN").otherwise("FAIL").alias("status"),
    )


# --------------------------------------------------------------------------- reconciliation

def reconcile_totals(w: Warehouse) -> DataFrame:
    """Totals compared across grains of the star schema, four rows."""
    sales = w.fct_sales
    known = sales.filter(sales["customer_key"] != F.md5(F.lit(UNKNOWN)))

    def total(df: DataFrame, col: Column | str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("decimal(18,2)").alias("v"))

    count = sales.agg(F.count(F.lit(1)).cast("decimal(18,2)").alias("v"))
    pairs = [
        ("daily_orders", total(w.fct_daily_summary, "total_orders"), count),
        ("line_totals", total(w.fct_sales_line_item, "line_total"), total(sales, "subtotal")),
        ("customer_spend", total(w.fct_customer_activity, "total_spend"), total(known, "total_amount")),
        ("item_revenue", total(w.fct_menu_item_performance, "total_revenue"), total(w.fct_sales_line_item, "line_total")),
    ]
    both = [
        left.select(F.lit(name).alias("check_name"), F.col("v").alias("left_value")).crossJoin(right.select(F.col("v").alias("right_value")))
        for name, left, right in pairs
    ]
    return compare_totals(reduce(DataFrame.unionByName, both))


def compare_totals(totals: DataFrame, tolerance: float = 5) -> DataFrame:
    """Add how far ``left_value`` is from ``right_value``.

    A row passes when they differ by no more than ``tolerance`` percent of the
    right one, or when both are 0.
    """
    left, right = F.col("left_value"), F.col("right_value")
    diff = F.round(F.try_divide(F.abs(left - right) * 100, right), 4).cast("decimal(10,4)")
    return totals.select(
        "check_name", "left_value", "right_value", diff.alias("pct_difference"),
        F.when(right == 0, left == 0).otherwise(diff <= tolerance).alias("passed"),
    )


# --------------------------------------------------------------------------- expectations

# Order statuses the expectations accept, exact case.
ORDER_STATUSES = ("Completed", "Cancelled", "Refunded", "Pending")


class ExpectationFailed(RuntimeError):
    """Raised when a row breaks an expectation whose action is ``fail``."""


def order_expectations() -> list[tuple[str, str, Column]]:
    """Named row rules on staged orders: (name, action, rule); a NULL rule result breaks it."""
    c = F.col
    return [
        ("valid_order_id", "drop", c("order_id").isNotNull()),
        ("valid_order_date", "drop", c("order_date").isNotNull()),
        ("non_negative_total", "warn", c("total_amount") >= 0),
        ("known_status", "warn", c("order_status").isin(*ORDER_STATUSES)),
    ]


EXPECTATION_REPORT = "expectation string, action string, rows_checked bigint, rows_failed bigint"


def write_with_expectations(rows: DataFrame, rules, path: str) -> DataFrame:
    """Write ``rows`` to the new table ``path`` under named rules, and report how many broke each.

    Every row is checked and written in one pass, with the names of the rules it
    breaks in ``broken_rules``. Rows that break a ``drop`` rule go to a partition
    of their own, where they can be looked into. When a row breaks a ``fail``
    rule, ``ExpectationFailed`` is raised once all rows are written.
    """
    names = F.array_compact(F.array(*[F.when(~F.coalesce(rule, F.lit(False)), name) for name, _, rule in rules]))
    drops = F.array(*[F.lit(name) for name, action, _ in rules if action == "drop"]).cast("array<string>")
    checked = rows.withColumn("broken_rules", names).withColumn("dropped", F.arrays_overlap("broken_rules", drops))
    seen = Observation()
    broken = [F.count_if(F.array_contains("broken_rules", name)).alias(name) for name, _, _ in rules]
    checked.observe(seen, F.count(F.lit(1)).alias("_checked"), *broken).write.partitionBy("dropped").parquet(path)
    counts = seen.get
    for name, action, _ in rules:
        if action == "fail" and counts[name]:
            raise ExpectationFailed(f"expectation {name} broken by {counts[name]} rows; see {path}")
    report = [(name, action, counts["_checked"], counts[name]) for name, action, _ in rules]
    return rows.sparkSession.createDataFrame(report, EXPECTATION_REPORT)


def kept_rows(table: DataFrame) -> DataFrame:
    """The rows of a table written under rules that none of them dropped."""
    return table.filter(~F.col("dropped")).drop("broken_rules", "dropped")


# --------------------------------------------------------------------------- failing rows

def failing_line_rows(w: Warehouse) -> DataFrame:
    """Order lines behind the two line-level reference checks, one row per line and failed check."""
    lines = w.stg_order_items.select("order_item_id", "order_id", "item_id", "_loaded_at")
    orders = w.int_orders.select("order_id")
    items = w.int_menu_items.select("item_id")
    no_order = lines.join(orders, "order_id", "left_anti").withColumn("check_name", F.lit("line_order"))
    no_item = (
        lines.filter(F.col("item_id").isNotNull())
        .join(items, "item_id", "left_anti")
        .withColumn("check_name", F.lit("line_item"))
    )
    cols = ["check_name", "order_item_id", "order_id", "item_id", F.col("_loaded_at").cast("timestamp_ntz").alias("_loaded_at")]
    return no_order.select(*cols).unionByName(no_item.select(*cols))


# --------------------------------------------------------------------------- statements for DuckDB
# What the census, freshness and raw key checks return, in DuckDB SQL over views
# named like the raw tables. Percentages round half up on integers.


def _duck_clean(col: str) -> str:
    return f"CASE WHEN trim({col}) IN ('', 'NULL', 'null') THEN NULL ELSE trim({col}) END"


def _duck_pct4(failed: str, checked: str) -> str:
    return (
        f"CASE WHEN {checked} = 0 THEN CAST(0 AS DECIMAL(10, 4)) ELSE CAST(CAST((2 * {failed} * 1000000 + {checked}) "
        f"// (2 * {checked}) AS DECIMAL(18, 4)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(10, 4)) END"
    )


LAYER_CENSUS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, "
    f"CASE WHEN count(*) = 0 THEN 'EMPTY' ELSE 'OK' END AS status FROM {t}"
    for t in RAW_TABLES
)

FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, max(_loaded_at) AS last_loaded_at, "
    f"floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(max(_loaded_at))) / 3600000000.0)::BIGINT "
    f"AS hours_since_load, "
    f"CASE WHEN floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(max(_loaded_at))) / 3600000000.0) <= 24 "
    f"THEN 'PASS' WHEN floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(max(_loaded_at))) / 3600000000.0) "
    f"<= 48 THEN 'WARN' ELSE 'FAIL' END AS status FROM {t}"
    for t in RAW_TABLES
)

NULL_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'null_{c}' AS check_name, '{t}' AS table_name, '{c}' AS column_name, n::BIGINT AS records_checked, "
    f"f::BIGINT AS records_failed, {_duck_pct4('f', 'n')} AS failure_percentage, "
    f"CASE WHEN f = 0 THEN 'PASSED' WHEN f * 100 < 5 * n THEN 'WARNING' ELSE 'FAILED' END AS status "
    f"FROM (SELECT count(*) AS n, count(*) FILTER (WHERE {_duck_clean(c)} IS NULL) AS f FROM {t})"
    for t, c in NULL_KEY_CHECKS
)

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'duplicate_{c}' AS check_name, '{t}' AS table_name, '{c}' AS column_name, n::BIGINT AS records_checked, "
    f"f::BIGINT AS records_failed, {_duck_pct4('f', 'n')} AS failure_percentage, "
    f"CASE WHEN f = 0 THEN 'PASSED' ELSE 'FAILED' END AS status "
    f"FROM (SELECT count(k) AS n, count(k) - count(DISTINCT k) AS f FROM (SELECT {_duck_clean(c)} AS k FROM {t}))"
    for t, c in DUPLICATE_KEY_CHECKS
)
