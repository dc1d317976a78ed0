"""Customer versions and sales beside them; all rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tavola.operators.merges import snapshot_by_check, snapshot_by_time
from tavola.operators.stored_history import StoredHistory
from tavola.plans.history import sales_with_customer_then
from tavola.plans.warehouse import Warehouse
from tests.rawdata import LOADED, order, write_raw

SECOND = LOADED + dt.timedelta(days=10)  # 2025-01-12 03:00


def test_sales_take_the_version_of_their_own_moment(spark, tmp_folder):
    customers = [
        {"customer_id": "C1", "loyalty_tier": "Silver", "loyalty_points": "5"},
        {"customer_id": "C1", "loyalty_tier": "Gold", "loyalty_points": "90", "_loaded_at": SECOND},
        {"customer_id": "C2", "loyalty_tier": None, "_loaded_at": SECOND},
    ]
    orders = [
        order("before", date="2024-06-01"), order("first", date="2025-01-12", time="02:59:59"), order("at", date="2025-01-12", time="03:00:00"),
        order("untimed", date="2025-01-12", time="noon"), order("undated", date=None), order("late", date="2025-03-01"),
        order("other", customer="C2", date="2025-01-01"), order("guest", customer=None), order("unknown", customer="C7"),
        order("cancelled", status="Cancelled"),
    ]
    write_raw(spark, tmp_folder, {"raw_customers": customers, "raw_orders": orders})
    w = Warehouse(spark, tmp_folder)
    rows = {r["order_id"]: r for r in sales_with_customer_then(w.stg_orders, w.int_customers, w.raw("raw_customers")).collect()}
    got = {i: (r["tier_then"], r["points_then"], r["version_from"], r["tier_now"], r["tier_changed"]) for i, r in rows.items()}
    silver, gold = ("Silver", 5, LOADED, "Gold", True), ("Gold", 90, SECOND, "Gold", False)
    assert got == {
        "before": silver, "first": silver, "untimed": silver, "at": gold, "late": gold,
        "undated": (None, None, None, "Gold", None), "other": ("Bronze", 0, SECOND, "Bronze", False),
    }


@pytest.mark.parametrize("versions", [snapshot_by_time, snapshot_by_check])
def test_history_written_in_steps_equals_one_made_at_once(spark, tmp_folder, versions):
    rows = [(1, 1, "a"), (2, 1, "b"), (1, 2, "a"), (2, 2, None), (3, 2, "c"), (1, 3, "x"), (2, 3, None), (1, 4, "a")]
    loads = spark.createDataFrame([(k, LOADED + dt.timedelta(days=d), v) for k, d, v in rows], "k int, at timestamp_ntz, v string")
    history = StoredHistory(spark, f"{tmp_folder}/history", ["k"], ["v"], versions)
    days = [loads.filter(F.dayofmonth("at") == LOADED.day + d) for d in range(1, 5)]
    history.create(days[0], "at")
    history.apply(days[1], "at")
    known = sorted(history.read().inputFiles())
    history.apply(days[1], "at")
    history.apply(days[0], "at")
    assert sorted(history.read().inputFiles()) == known
    history.apply(days[2].unionByName(days[3]), "at")  # two loads at once
    expected = versions(loads, ["k"], "at", ["v"])
    got = history.read().select(*expected.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
