import datetime as dt
import os

from pyspark.sql import functions as F

from tavola.plans.warehouse import Warehouse
from tavola.streaming import orders as streams
from tests.rawdata import LOADED, line, order, write_raw


def _deliver(spark, rows_df, folder, name):
    out = os.path.join(folder, "_staging", name)
    rows_df.coalesce(1).write.parquet(out)
    os.makedirs(os.path.join(folder, "in"), exist_ok=True)
    for f in os.listdir(out):
        if f.endswith(".parquet"):
            os.rename(os.path.join(out, f), os.path.join(folder, "in", f"{name}-{f}"))


def test_orders_ingest_survives_restart_and_keeps_latest_versions(spark, tmp_folder):
    later = LOADED + dt.timedelta(days=40)
    # Made-up orders: O1 re-sent with a new status in a later file, O2 re-sent before its first version lands.
    raw = Warehouse(spark, write_raw(spark, os.path.join(tmp_folder, "raw"), {"raw_orders": [
        order("O1", status="Pending", _source_file="orders/a.csv"),
        order("O2", total="9.99", _loaded_at=later, _source_file="orders/c.csv"),
        order("O1", status="Completed", _loaded_at=later, _source_file="orders/c.csv"),
        order("O2", total="1.00", _source_file="orders/a.csv"),
        order(" O3 ", total="abc", _source_file="orders/b.csv"),
    ]})).raw("raw_orders")
    target, ckpt = os.path.join(tmp_folder, "current"), os.path.join(tmp_folder, "ckpt")
    _deliver(spark, raw.filter(F.col("_source_file") == "orders/c.csv"), tmp_folder, "r1")
    streams.start_orders_ingest(spark, os.path.join(tmp_folder, "in"), target, ckpt).awaitTermination()
    _deliver(spark, raw.filter(F.col("_source_file") != "orders/c.csv"), tmp_folder, "r2")
    streams.start_orders_ingest(spark, os.path.join(tmp_folder, "in"), target, ckpt).awaitTermination()
    streams.start_orders_ingest(spark, os.path.join(tmp_folder, "in"), target, ckpt).awaitTermination()
    got = {r["order_id"]: r for r in streams.current_orders(spark, target).collect()}
    assert set(got) == {"O1", "O2", "O3"}
    assert got["O1"]["order_status"] == "Completed" and str(got["O2"]["total_amount"]) == "9.99"
    assert str(got["O3"]["total_amount"]) == "0.00"


def test_daily_sales_stream_matches_batch_summary(spark, data_dir, tmp_folder):
    w = Warehouse(spark, data_dir)
    orders, lines = w.raw("raw_orders"), w.raw("raw_order_items")
    cut = orders.agg(F.expr("percentile_approx(unix_micros(cast(_loaded_at as timestamp)), 0.5)")).collect()[0][0]
    early = F.expr(f"unix_micros(cast(_loaded_at as timestamp)) <= {cut}")
    o_dir, l_dir = os.path.join(tmp_folder, "o"), os.path.join(tmp_folder, "l")
    state, ckpt = os.path.join(tmp_folder, "state"), os.path.join(tmp_folder, "ckpt")
    for i, cond in enumerate((early, ~early)):
        for df, folder in ((orders, o_dir), (lines, l_dir)):
            out = os.path.join(tmp_folder, "_stage", f"{os.path.basename(folder)}{i}")
            df.filter(cond).write.parquet(out)
            os.makedirs(folder, exist_ok=True)
            for f in os.listdir(out):
                if f.endswith(".parquet"):
                    os.rename(os.path.join(out, f), os.path.join(folder, f"{i}-{f}"))
        streams.start_daily_sales(spark, o_dir, l_dir, state, ckpt).awaitTermination()
    got = streams.daily_sales(spark, state)
    want = w.fct_daily_summary.select(*streams.DAILY_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_batch_rebuilds_touched_days_from_one_read_of_each_log(spark, tmp_folder):
    """Made-up orders and lines: re-sent, moved, undated, without ids and repeated."""
    def typed(name, rows):
        folder = write_raw(spark, os.path.join(tmp_folder, f"{name}{len(rows)}"), {name: rows})
        raw = Warehouse(spark, folder).raw(name)
        return streams._typed_orders(raw) if name == "raw_orders" else streams._typed_lines(raw)

    later = {"_loaded_at": LOADED + dt.timedelta(days=40)}
    new_orders = [order("moved", date="2025-01-08", **later), order(None, date="2025-01-20"), order("undated", date=None, **later)]
    new_lines = [line("L1", "other", quantity="5", **later), line(None, "far"), line("L9", None)]
    old_orders = [
        order("moved", date="2025-01-06"), order("left", date="2025-01-07"), order("other", date="2025-01-08", location=None),
        order("other", date="2025-01-08", location=None), order("far", date="2025-01-09"), order("undated", date="2025-01-10"),
    ]
    old_lines = [line("L1", "left", quantity="5"), line("L2", "left", quantity="2"), line("L2", "left", quantity="2"), line("L3", "far")]
    orders, lines = typed("raw_orders", new_orders), typed("raw_order_items", new_lines)
    order_log, line_log = typed("raw_orders", old_orders + new_orders), typed("raw_order_items", old_lines + new_lines)

    days = streams.touched_days(orders, lines, order_log, line_log).persist()
    in_scope = streams.current_orders_of(days, order_log).persist()
    daily = streams.daily_sales_of(days, in_scope, line_log)
    got = {(str(r["order_date"]), r["location_id"]): (r["total_orders"], r["total_items"], r["_empty"]) for r in daily.collect()}
    assert got == {
        ("2025-01-06", None): (None, None, True), ("2025-01-07", "L1"): (1, 2, False), ("2025-01-08", "L1"): (1, 0, False),
        ("2025-01-08", None): (1, 5, False), ("2025-01-10", None): (None, None, True),
    }
    # Files are read for the ids of lines and for their versions; orders and days come from what was kept.
    leaves = daily._jdf.queryExecution().optimizedPlan().collectLeaves()
    read = [leaves.apply(i).nodeName() for i in range(leaves.size())]
    # The query was planned after both were persisted, so cached parts show as one leaf each.
    assert sum(name.startswith("LogicalRelation") for name in read) == 2, read
    in_scope.unpersist()
    days.unpersist()
