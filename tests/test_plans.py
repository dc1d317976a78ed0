"""Plans stay on JVM built-ins: no Python UDF evaluation in any job's physical plan."""

import contextlib
import io
import re

import pytest

from tavola import jobs
from tavola.plans import facts, quality, warehouse
from tavola.plans.warehouse import Warehouse
from tavola.session import apply_defaults

SAMPLE = [
    "int_orders", "fct_sales", "fct_sales_line_item", "fct_daily_summary", "fct_customer_activity",
    "fct_menu_item_performance", "rpt_customer_percentiles", "rpt_loyalty_tier_analysis",
    "rpt_top_selling_items", "rpt_supplier_spend", "dq_referential", "snapshot_customers_by_check",
]


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", SAMPLE)
def test_no_python_evaluation(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir))
    assert "Scan" in plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, f"{name} evaluates Python: {node}"


def test_lines_are_not_dealt_out_by_item(spark, data_dir):
    """All lines of a best-selling item would be in one task, also where tables are too large to be sent by default."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(Warehouse(spark, data_dir).item_lines)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joins = re.findall(r"\) (\w+Join)[^\n]*\nLeft keys \[1\]: \[item_id#", plan)
    assert joins[-1] == "BroadcastHashJoin", joins


def test_tasks_read_less_than_by_general_defaults_unless_the_session_says_otherwise(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64m")
    apply_defaults(session)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "64m"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") in ("16m", "16777216b")


def test_some_columns_of_the_customer_activity_equal_the_whole_fact(spark, data_dir):
    w = Warehouse(spark, data_dir)
    whole = w.fct_customer_activity.persist()
    for columns in (facts.FCT_CUSTOMER_COLUMNS[:5], ["customer_id", "rfm_segment"], ["customer_id", "favorite_item_id", "total_items"]):
        some = w.customer_activity(*columns)
        assert some.columns == columns
        assert sorted(some.collect(), key=str) == sorted(whole.select(columns).collect(), key=str)
    whole.unpersist()


def test_spending_is_known_without_reading_lines(spark, data_dir):
    plan = plan_of(Warehouse(spark, data_dir).customer_activity("customer_id", "total_spend", "total_orders"))
    assert "raw_orders" in plan and "raw_order_items" not in plan


def test_stored_warehouse_cleans_orders_and_lines_once(spark, data_dir, monkeypatch):
    kept = []
    monkeypatch.setattr(warehouse, "materialize", lambda df: kept.append(df) or df.limit(0))
    w = Warehouse(spark, data_dir, stored=True)
    assert all(df.columns for df in (w.sales, w.fct_daily_summary, w.sales_lines))
    assert [df.columns[0] for df in kept].count("order_item_id") == 2  # cleaned lines and sold lines
    assert any("_source_file" in df.columns and "order_status" in df.columns for df in kept)


def test_reference_checks_of_a_stored_warehouse_do_not_clean_lines_again(spark, data_dir):
    plan = plan_of(quality.referential_checks(Warehouse(spark, data_dir, stored=True)))
    assert "raw_locations" in plan and "raw_order_items" not in plan
