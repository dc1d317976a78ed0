"""One entry point per warehouse query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is the folder holding the raw tables (``raw_*.parquet``) and
the quality history (``dq_*.parquet``). Each job returns a lazy DataFrame;
nothing runs until the caller writes or collects it. Jobs over the same
session and folder share one ``Warehouse``, so the plans of shared facts are
built once and materialised tables (the per-customer scores) are reused.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators import quality as q
from tavola.operators.merges import snapshot_by_check, snapshot_by_time
from tavola.operators.stored_history import StoredHistory
from tavola.plans import dimensions as dims
from tavola.plans import analysis, forecasts, history, planning, staging
from tavola.plans import quality as dq
from tavola.plans.enriched import order_attributes, parse_orders
from tavola.plans.erasure import CustomerTables
from tavola.plans.incremental import StoredWarehouse
from tavola.plans.warehouse import Warehouse
from tavola.session import apply_defaults, checkpoint_dir, fit_shuffles
from tavola.sources.sinks import publish_view, write_table

_OPEN: dict[tuple[int, str, bool], Warehouse] = {}

def warehouse(spark: SparkSession, tables_dir: str, stored: bool = False) -> Warehouse:
    """The shared ``Warehouse`` of this session and folder.

    Single queries use lazy plans, which Catalyst optimises end to end. Runs
    that read many models (the full refresh, the quality run) use a
    warehouse that stores its widely read tables once, so each model reads
    them instead of recomputing staging and joins.
    """
    key = (id(spark), tables_dir, stored)
    if key not in _OPEN:
        fit_shuffles(spark, tables_dir)
        _OPEN[key] = Warehouse(apply_defaults(spark), tables_dir, stored=stored)
    return _OPEN[key]


def close(spark: SparkSession, tables_dir: str | None = None) -> None:
    """Forget the shared warehouses of this session (all folders, or one) and release stored tables."""
    for key in [k for k in _OPEN if k[0] == id(spark) and (tables_dir is None or k[1] == tables_dir)]:
        _OPEN.pop(key)
    spark.catalog.clearCache()


# --------------------------------------------------------------------------- enriched

def int_customers(spark, tables_dir):
    """Current customers, cleaned and enriched."""
    return warehouse(spark, tables_dir).int_customers


def int_employees(spark, tables_dir):
    """Current employees, cleaned and enriched."""
    return warehouse(spark, tables_dir).int_employees


def int_locations(spark, tables_dir):
    """Current locations, cleaned and enriched."""
    return warehouse(spark, tables_dir).int_locations


def int_menu_items(spark, tables_dir):
    """Current menu items, cleaned and enriched."""
    return warehouse(spark, tables_dir).int_menu_items


def int_ingredients(spark, tables_dir):
    """Current ingredients, cleaned and enriched."""
    return warehouse(spark, tables_dir).int_ingredients


def int_menu_item_ingredients(spark, tables_dir):
    """Current menu item ingredients, cleaned and enriched."""
    return warehouse(spark, tables_dir).int_menu_item_ingredients


def int_order_items(spark, tables_dir):
    """Current order items, cleaned and enriched."""
    return warehouse(spark, tables_dir).int_order_items


def int_orders(spark, tables_dir):
    """Current orders, cleaned and enriched."""
    return warehouse(spark, tables_dir).int_orders


def int_suppliers(spark, tables_dir):
    """Current suppliers, cleaned and enriched."""
    return warehouse(spark, tables_dir).int_suppliers


def int_inventory(spark, tables_dir):
    """Current inventory, cleaned and enriched."""
    return warehouse(spark, tables_dir).int_inventory



# --------------------------------------------------------------------------- dimensions

def dim_date(spark, tables_dir):
    """The date dimension."""
    return warehouse(spark, tables_dir).dim_date


def dim_time(spark, tables_dir):
    """The time dimension."""
    return warehouse(spark, tables_dir).dim_time


def dim_customer(spark, tables_dir):
    """The customer dimension."""
    return warehouse(spark, tables_dir).dim_customer


def dim_employee(spark, tables_dir):
    """The employee dimension."""
    return warehouse(spark, tables_dir).dim_employee


def dim_location(spark, tables_dir):
    """The location dimension."""
    return warehouse(spark, tables_dir).dim_location


def dim_menu_item(spark, tables_dir):
    """The menu item dimension."""
    return warehouse(spark, tables_dir).dim_menu_item


def dim_ingredient(spark, tables_dir):
    """The ingredient dimension."""
    return warehouse(spark, tables_dir).dim_ingredient


def dim_payment_method(spark, tables_dir):
    """The payment method dimension."""
    return warehouse(spark, tables_dir).dim_payment_method


def dim_order_type(spark, tables_dir):
    """The order type dimension."""
    return warehouse(spark, tables_dir).dim_order_type


def dim_date_gaps(spark, tables_dir):
    """Current orders whose date falls outside the calendar."""
    w = warehouse(spark, tables_dir)
    return dims.orders_outside_calendar(w.int_orders, w.dim_date)


def dim_time_gaps(spark, tables_dir):
    """Current orders without a readable time."""
    return dims.orders_without_time(warehouse(spark, tables_dir).int_orders)


def dim_payment_method_gaps(spark, tables_dir):
    """Current orders whose payment method has no dimension row."""
    w = warehouse(spark, tables_dir)
    return dims.unmatched_values(w.int_orders, "payment_method", w.dim_payment_method)


def dim_order_type_gaps(spark, tables_dir):
    """Current orders whose order type has no dimension row."""
    w = warehouse(spark, tables_dir)
    return dims.unmatched_values(w.int_orders, "order_type", w.dim_order_type)


# --------------------------------------------------------------------------- facts

def fct_sales(spark, tables_dir):
    """The sales fact."""
    return warehouse(spark, tables_dir).fct_sales


def fct_sales_line_item(spark, tables_dir):
    """The sales line item fact."""
    return warehouse(spark, tables_dir).fct_sales_line_item


def fct_daily_summary(spark, tables_dir):
    """The daily summary fact."""
    return warehouse(spark, tables_dir).fct_daily_summary


def fct_inventory_snapshot(spark, tables_dir):
    """The inventory snapshot fact."""
    return warehouse(spark, tables_dir).fct_inventory_snapshot


def fct_customer_activity(spark, tables_dir):
    """The customer activity fact."""
    return warehouse(spark, tables_dir).fct_customer_activity


def fct_customer_engagement(spark, tables_dir):
    """The customer engagement fact."""
    return warehouse(spark, tables_dir).fct_customer_engagement


def fct_menu_item_performance(spark, tables_dir):
    """The menu item performance fact."""
    return warehouse(spark, tables_dir).fct_menu_item_performance


def fct_menu_item_reach(spark, tables_dir):
    """The menu item reach fact."""
    return warehouse(spark, tables_dir).fct_menu_item_reach



# --------------------------------------------------------------------------- reports

def _report(name):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return warehouse(spark, tables_dir).report(name)

    job.__name__ = name
    job.__doc__ = f"The {name} report over the warehouse built from ``tables_dir``."
    return job


rpt_daily_sales_summary = _report("rpt_daily_sales_summary")
rpt_weekly_sales_summary = _report("rpt_weekly_sales_summary")
rpt_company_daily_totals = _report("rpt_company_daily_totals")
rpt_revenue_trend = _report("rpt_revenue_trend")
rpt_customer_overview = _report("rpt_customer_overview")
rpt_rfm_segment_summary = _report("rpt_rfm_segment_summary")
rpt_loyalty_tier_analysis = _report("rpt_loyalty_tier_analysis")
rpt_top_customers = _report("rpt_top_customers")
rpt_customers_at_risk = _report("rpt_customers_at_risk")
rpt_customer_cohort_analysis = _report("rpt_customer_cohort_analysis")
rpt_cohort_activity = _report("rpt_cohort_activity")
rpt_cohort_retention = _report("rpt_cohort_retention")
rpt_churn_risk = _report("rpt_churn_risk")
rpt_customer_percentiles = _report("rpt_customer_percentiles")
rpt_top_selling_items = _report("rpt_top_selling_items")
rpt_top_items_by_category = _report("rpt_top_items_by_category")
rpt_category_performance = _report("rpt_category_performance")
rpt_menu_item_profitability = _report("rpt_menu_item_profitability")
rpt_menu_quadrant_revenue = _report("rpt_menu_quadrant_revenue")
rpt_menu_quadrant_median = _report("rpt_menu_quadrant_median")
rpt_category_item_share = _report("rpt_category_item_share")
rpt_daily_item_sales = _report("rpt_daily_item_sales")
rpt_location_performance = _report("rpt_location_performance")
rpt_location_ranking = _report("rpt_location_ranking")
rpt_location_rank_share = _report("rpt_location_rank_share")
rpt_location_daily_comparison = _report("rpt_location_daily_comparison")
rpt_location_daily_share = _report("rpt_location_daily_share")
rpt_location_revenue_pivot = _report("rpt_location_revenue_pivot")
rpt_location_peak_hours = _report("rpt_location_peak_hours")
rpt_location_employee_performance = _report("rpt_location_employee_performance")
rpt_drive_thru_analysis = _report("rpt_drive_thru_analysis")
rpt_location_daypart_mix = _report("rpt_location_daypart_mix")
rpt_inventory_status = _report("rpt_inventory_status")
rpt_inventory_alerts = _report("rpt_inventory_alerts")
rpt_inventory_alert_severity = _report("rpt_inventory_alert_severity")
rpt_inventory_value_by_location = _report("rpt_inventory_value_by_location")
rpt_inventory_value_by_category = _report("rpt_inventory_value_by_category")
rpt_supplier_inventory_value = _report("rpt_supplier_inventory_value")
rpt_ingredient_cost_breakdown = _report("rpt_ingredient_cost_breakdown")
rpt_estimated_ingredient_usage = _report("rpt_estimated_ingredient_usage")
rpt_ingredient_usage_by_item = _report("rpt_ingredient_usage_by_item")
rpt_ingredient_daily_usage = _report("rpt_ingredient_daily_usage")
rpt_supplier_spend = _report("rpt_supplier_spend")
rpt_order_status_mix = _report("rpt_order_status_mix")


# --------------------------------------------------------------------------- quality

def dq_null_keys(spark, tables_dir):
    """Raw-layer completeness of the five main keys."""
    return dq.null_key_checks(warehouse(spark, tables_dir)).select(*dq.CHECK_COLUMNS)


def dq_duplicate_keys(spark, tables_dir):
    """Raw-layer uniqueness of order, customer and location keys."""
    return dq.duplicate_key_checks(warehouse(spark, tables_dir)).select(*dq.CHECK_COLUMNS)


def dq_referential(spark, tables_dir):
    """Enriched-layer references with the smallest offending values."""
    return dq.referential_checks(warehouse(spark, tables_dir)).select(*dq.CHECK_COLUMNS, "error_details")


def dq_value_ranges(spark, tables_dir):
    """Enriched-layer validity of totals, discounts, prices, rates and stock."""
    return dq.value_range_checks(warehouse(spark, tables_dir)).select(*dq.CHECK_COLUMNS)


def dq_row_parity(spark, tables_dir):
    """Raw against enriched row counts for orders and customers."""
    return dq.row_parity_checks(warehouse(spark, tables_dir)).select(*dq.CHECK_COLUMNS)


def _results(spark, tables_dir) -> DataFrame:
    return warehouse(spark, tables_dir).raw("dq_results")


def dq_run_summary(spark, tables_dir):
    """Checks and status counts of every stored quality run."""
    return q.run_summary(_results(spark, tables_dir)).select(
        "run_id", "run_timestamp", "total_checks", "checks_passed", "checks_warned", "checks_failed", "overall_status"
    )

def dq_run_history(spark, tables_dir, n: int = 10):
    """The most recent quality runs with pass rate."""
    return q.run_history(_results(spark, tables_dir), n)


def dq_latest_issues(spark, tables_dir):
    """Failed and warning checks of the latest run, worst first."""
    return q.latest_issues(_results(spark, tables_dir))


def dq_pass_rates(spark, tables_dir, by: str = "check_category"):
    """The latest run broken down by check category."""
    return q.pass_rates(_results(spark, tables_dir), by).select(
        by, "total_checks", "passed", "warned", "failed", "pass_rate"
    )

def dq_recurring_issues(spark, tables_dir, as_of=None, days: int = 7):
    """Tables whose checks of a category warned or failed in the last days."""
    return q.recurring_issues(_results(spark, tables_dir), as_of, days)


def dq_regrade(spark, tables_dir):
    """Stored results regraded by the most specific active threshold."""
    w = warehouse(spark, tables_dir)
    return dq.regrade(w.raw("dq_results"), w.raw("dq_thresholds"))


def quality_run(spark, tables_dir):
    """The 27 default checks, graded with the thresholds table and stored."""
    w = warehouse(spark, tables_dir, stored=True)
    return _stored(spark, "quality_results", dq.quality_run(w, w.raw("dq_thresholds")))


def layer_census(spark, tables_dir):
    """Rows per raw table, with empty tables marked."""
    return dq.layer_census(warehouse(spark, tables_dir))


def freshness_check(spark, tables_dir, as_of: dt.datetime = dt.datetime(2026, 1, 1)):
    """Hours since each raw table last received data."""
    return dq.freshness(warehouse(spark, tables_dir), as_of)


def reconcile_totals(spark, tables_dir):
    """Totals reconciled across the grains of the star schema."""
    return dq.reconcile_totals(warehouse(spark, tables_dir, stored=True))


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a job's tables: under the shared checkpoint folder, else a local temporary one."""
    shared = checkpoint_dir(spark)
    return f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}" if shared else tempfile.mkdtemp(prefix=f"{name}-")


def _stored(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as a new table and return them from there."""
    path = f"{new_folder(spark, name)}/{name}"
    write_table(rows, path)
    return spark.read.parquet(path)


def fct_sales_customer_history(spark, tables_dir):
    """Sales with the loyalty tier and points each customer had when ordering."""
    w = warehouse(spark, tables_dir)
    return _stored(spark, "fct_sales_customer_history", history.sales_with_customer_then(w.stg_orders, w.int_customers, w.raw("raw_customers")))


def stage_raw_tables(spark, tables_dir):
    """Write the typed staging tables to a new folder and report what each column lost."""
    return staging.stage_raw_tables(spark, warehouse(spark, tables_dir).raw, new_folder(spark, "staging"))


def refresh_incrementally(spark, tables_dir, cutoff: dt.datetime = dt.datetime(2025, 7, 1)):
    """Build the stored warehouse from the rows loaded before ``cutoff``, carry it forward by the others, report the changes."""
    raw, loaded = warehouse(spark, tables_dir).raw, F.col("_loaded_at").cast("timestamp_ntz")
    stored = StoredWarehouse(spark, new_folder(spark, "warehouse"))
    stored.build(lambda name: raw(name).filter(loaded < F.lit(cutoff).cast("timestamp_ntz")))
    return stored.refresh(lambda name: raw(name).filter(loaded >= F.lit(cutoff).cast("timestamp_ntz")))


def dq_accepted_values(spark, tables_dir):
    """Values outside their column's accepted list in orders, customers and menu items."""
    w = warehouse(spark, tables_dir)
    tables = {"orders": order_attributes(w.stg_orders), "customers": w.int_customers, "menu_items": w.int_menu_items}
    orders, customers, items = (analysis.unaccepted_values(tables[t], t, c) for t, c in analysis.ACCEPTED_VALUES.items())
    return orders.unionByName(customers).unionByName(items)


def rpt_quality_trend(spark, tables_dir):
    """Failure rate per check over the stored runs."""
    return analysis.quality_trend(warehouse(spark, tables_dir).raw("dq_results"))


def rpt_restated_days(spark, tables_dir):
    """Days whose sales have changed since they were first reported."""
    return analysis.restated_days(warehouse(spark, tables_dir).raw("raw_orders"))


def rpt_item_pairs(spark, tables_dir):
    """Menu items bought together."""
    w = warehouse(spark, tables_dir)
    return analysis.item_pairs(w.sales_lines, w.dim_menu_item)


def rpt_location_contribution(spark, tables_dir):
    """What each location earns per month after food cost and fees."""
    w = warehouse(spark, tables_dir)
    return analysis.location_contribution(w.sales, w.sales_lines, w.dim_payment_method)


def plan_replenishment(spark, tables_dir):
    """Write the purchase plan: what each location must order, and why."""
    w = warehouse(spark, tables_dir)
    used = planning.daily_ingredient_use(w.stg_orders, w.order_lines, w.int_menu_item_ingredients)
    return _stored(spark, "purchase_plan", planning.replenishment(w.latest_inventory, used, w.int_ingredients, w.stg_suppliers))


def forecast_daily_orders(spark, tables_dir, start: dt.date = dt.date(2025, 12, 4), days: int = 28):
    """Expected orders per location and day."""
    return forecasts.daily_orders(warehouse(spark, tables_dir).stg_orders, start, days)


def predict_returning_customers(spark, tables_dir, start: dt.date = dt.date(2025, 10, 3), days: int = 90):
    """How likely each customer is to order again."""
    w = warehouse(spark, tables_dir)
    return forecasts.returning_customers(w.stg_orders, w.int_customers, start, days)


def rpt_servable_portions(spark, tables_dir):
    """Portions of each menu item that every location can still serve."""
    w = warehouse(spark, tables_dir)
    return planning.servable_portions(w.latest_inventory, w.int_menu_item_ingredients, w.int_menu_items)


def rpt_supplier_dependency(spark, tables_dir):
    """Revenue at risk per supplier."""
    w = warehouse(spark, tables_dir)
    return planning.supplier_dependency(w.stg_suppliers, w.int_ingredients, w.int_menu_item_ingredients, w.fct_menu_item_performance)


def rpt_menu_allergens(spark, tables_dir):
    """Allergen card of the menu."""
    w = warehouse(spark, tables_dir)
    return planning.menu_allergens(w.int_menu_items, w.stg_menu_item_ingredients, w.int_ingredients, w.raw("raw_menu_item_ingredients"))


def audit_order_amounts(spark, tables_dir):
    """Sales whose amounts don't add up."""
    w = warehouse(spark, tables_dir)
    return planning.amount_discrepancies(w.stg_orders, w.order_lines)


def erase_inactive_customers(spark, tables_dir, cutoff: dt.date = dt.date(2025, 1, 1)):
    """Store the tables that name customers in a new folder and erase those inactive since before ``cutoff``."""
    stored = CustomerTables(spark, new_folder(spark, "customers"))
    stored.create(warehouse(spark, tables_dir))
    return stored.erase_inactive(cutoff)


def _write_staged_orders(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    path = f"{new_folder(spark, 'staged_orders')}/staged_orders"
    rows = parse_orders(warehouse(spark, tables_dir).raw("raw_orders"))
    return path, dq.write_with_expectations(rows, dq.order_expectations(), path)


def staged_with_expectations(spark, tables_dir):
    """Write the raw orders, typed, under the order expectations, and report how many rows broke each."""
    return _write_staged_orders(spark, tables_dir)[1]


def staged_orders(spark, tables_dir):
    """The orders that ``staged_with_expectations`` keeps, read back from the table it writes."""
    return dq.kept_rows(spark.read.parquet(_write_staged_orders(spark, tables_dir)[0]))


def failing_rows(spark, tables_dir):
    """Order lines behind the line-level reference checks, from the audit table they are written to."""
    return _stored(spark, "failing_rows", dq.failing_line_rows(warehouse(spark, tables_dir)))


# --------------------------------------------------------------------------- history

def _stored_history(spark: SparkSession, tables_dir: str, versions) -> DataFrame:
    """Write the customer history and return it; later loads go to the same folder with ``StoredHistory.apply``."""
    kept = StoredHistory(spark, new_folder(spark, "customer_history"), ["customer_id"], history.TRACKED, versions)
    kept.create(history.customer_loads(warehouse(spark, tables_dir).raw("raw_customers")), "_loaded_at")
    return kept.read().select("customer_id", *history.TRACKED, "valid_from", "valid_to", "is_current")


def snapshot_customers_by_time(spark, tables_dir):
    """Customer versions, one per load of the customer."""
    return _stored_history(spark, tables_dir, snapshot_by_time)


def snapshot_customers_by_check(spark, tables_dir):
    """Customer versions opened only by real changes of tier, email or points."""
    return _stored_history(spark, tables_dir, snapshot_by_check)


# --------------------------------------------------------------------------- full run

MODELS = {
    "enriched": [
        "int_customers", "int_employees", "int_locations", "int_menu_items", "int_ingredients",
        "int_menu_item_ingredients", "int_order_items", "int_orders", "int_suppliers", "int_inventory",
    ],
    "dimension": [
        "dim_date", "dim_time", "dim_customer", "dim_employee", "dim_location", "dim_menu_item",
        "dim_ingredient", "dim_payment_method", "dim_order_type",
    ],
    "fact": [
        "fct_sales", "fct_sales_line_item", "fct_daily_summary", "fct_inventory_snapshot",
        "fct_customer_activity", "fct_customer_engagement", "fct_menu_item_performance", "fct_menu_item_reach",
    ],
    "report": list(Warehouse.REPORTS),
}

# Facts stored partitioned by their date column, so date filters prune files.
PARTITIONS = {"fct_sales": "date_key", "fct_sales_line_item": "date_key", "fct_inventory_snapshot": "snapshot_date"}


class QualityGateFailed(RuntimeError):
    """A scheduled run finished with at least one FAILED quality check; its tables are in ``folder``."""

    def __init__(self, message: str, folder: str):
        super().__init__(message)
        self.folder = folder


def model(w: Warehouse, name: str) -> DataFrame:
    return w.report(name) if name.startswith("rpt_") else getattr(w, name)


def refresh_warehouse(spark, tables_dir):
    """The scheduled run into a new folder: all tables, reports and quality results, then an error if a check failed."""
    return run_refresh(spark, tables_dir, new_folder(spark, "refresh"))


def run_refresh(spark, tables_dir: str, target_dir: str, fail_on_failed: bool = True) -> DataFrame:
    """The scheduled run: write every enriched table, dimension, fact and report, then grade quality.

    Tables go to ``<target_dir>/<layer>/<model>`` (reports are also published
    as named views in the session); quality results and the run summary are
    appended to ``<target_dir>/quality``. Raises
    ``QualityGateFailed`` when a check failed and ``fail_on_failed`` is set.
    """
    fit_shuffles(spark, tables_dir)
    w = Warehouse(apply_defaults(spark), tables_dir, stored=True)  # a new one, so that a later run sees new rows
    with ThreadPoolExecutor(8) as pool:  # small tables leave most of a cluster idle, so a layer's tables are written together
        for layer, names in MODELS.items():
            paths = {name: f"{target_dir}/{layer}/{name}" for name in names}
            parts = {name: [PARTITIONS[name]] if name in PARTITIONS else [] for name in names}
            rows = {name: model(w, name) for name in names}
            for written in [pool.submit(write_table, rows[name], paths[name], partition_by=parts[name]) for name in names]:
                written.result()
            if layer == "report":
                for name, path in paths.items():
                    publish_view(spark.read.parquet(path), name)
    run_id = f"RUN-{uuid.uuid4().hex[:12]}"
    results = dq.quality_run(w, w.raw("dq_thresholds"), run_id=run_id)
    stored = f"{target_dir}/quality/results"
    write_table(results, stored, mode="append")
    summary = q.run_summary(spark.read.parquet(stored).filter(F.col("run_id") == run_id))
    write_table(summary, f"{target_dir}/quality/runs", mode="append")
    failed = summary.filter(F.col("overall_status") == "FAILED").limit(1).collect()
    if fail_on_failed and failed:
        raise QualityGateFailed(f"quality run {failed[0]['run_id']} has {failed[0]['checks_failed']} failed checks", target_dir)
    return summary
