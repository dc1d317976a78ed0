"""The Spark jobs against DuckDB statements of the same results, on the smallest tables."""

import math
import os
from decimal import Decimal

import duckdb
import pytest

from tavola import jobs
from tavola.operators import quality as oq
from tavola.plans import dimensions, enriched, facts, reports
from tavola.plans import quality as pq

STATEMENTS = {
    "int_customers": enriched.INT_CUSTOMERS_SQL,
    "int_orders": enriched.INT_ORDERS_SQL,
    "int_employees": enriched.INT_EMPLOYEES_SQL,
    "int_menu_items": enriched.INT_MENU_ITEMS_SQL,
    "int_ingredients": enriched.INT_INGREDIENTS_SQL,
    "int_suppliers": enriched.INT_SUPPLIERS_SQL,
    "int_inventory": enriched.INT_INVENTORY_SQL,
    "dim_time": dimensions.DIM_TIME_SQL,
    "dim_date": dimensions.DIM_DATE_SQL,
    "dim_payment_method": dimensions.DIM_PAYMENT_METHOD_SQL,
    "dim_order_type": dimensions.DIM_ORDER_TYPE_SQL,
    "layer_census": pq.LAYER_CENSUS_SQL,
    "freshness_check": pq.FRESHNESS_SQL,
    "dq_null_keys": pq.NULL_KEYS_SQL,
    "dq_duplicate_keys": pq.DUPLICATE_KEYS_SQL,
    "dq_run_summary": oq.RUN_SUMMARY_SQL,
    "dq_run_history": oq.RUN_HISTORY_SQL,
    "dq_latest_issues": oq.LATEST_ISSUES_SQL,
    "dq_pass_rates": oq.PASS_RATES_SQL,
    "dq_recurring_issues": oq.RECURRING_ISSUES_SQL,
    "dq_regrade": oq.REGRADE_SQL,
    "fct_daily_summary": facts.DAILY_SUMMARY_SQL,
    "rpt_daily_sales_summary": reports.DAILY_SALES_SUMMARY_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_duckdb(spark, data_dir, duck, name):
    got = getattr(jobs, name)(spark, data_dir)
    cur = duck.execute(STATEMENTS[name])
    cols = [d[0] for d in cur.description]
    assert cols == got.columns
    assert _rows(cur.fetchall()) == _rows(got.collect())
