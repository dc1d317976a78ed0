import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tavola.operators import merges
from tavola.operators import quality as q
from tavola.sources import csv_exports


def test_grading_at_boundaries(spark):
    # failed / checked: 0, just under 1%, exactly 1%, exactly 5%, over 5%, nothing checked.
    rows = [(0, 1000), (9, 1000), (10, 1000), (50, 1000), (51, 1000), (0, 0)]
    df = spark.createDataFrame(rows, "failed long, checked long")
    w, f = F.lit(Decimal("0.01")).cast("decimal(10,4)"), F.lit(Decimal("0.05")).cast("decimal(10,4)")
    got = [r[0] for r in df.select(q.grade(F.col("failed"), F.col("checked"), w, f)).collect()]
    assert got == ["PASSED", "PASSED", "WARNING", "FAILED", "FAILED", "PASSED"]
    pct = [r[0] for r in df.select(q.failure_percentage(F.col("failed"), F.col("checked"))).collect()]
    assert pct == [Decimal("0.0000"), Decimal("0.9000"), Decimal("1.0000"), Decimal("5.0000"), Decimal("5.1000"), Decimal("0.0000")]


def test_most_specific_active_threshold_wins(spark):
    results = spark.createDataFrame(
        [(1, "completeness", "raw", "raw_orders", "order_id", 100, 3, Decimal("0.5"), Decimal("0.9")),
         (2, "validity", "raw", "raw_orders", "x", 100, 3, Decimal("0.0"), Decimal("0.02")),
         (3, "uniqueness", "raw", "raw_orders", "order_id", 100, 0, None, None)],
        "result_id long, check_category string, layer string, table_name string, column_name string, "
        "records_checked long, records_failed long, warning_threshold decimal(10,4), failure_threshold decimal(10,4)",
    )
    thresholds = spark.createDataFrame(
        [("completeness", None, None, None, Decimal("0.01"), Decimal("0.05"), True),
         ("completeness", "raw", "raw_orders", "order_id", Decimal("0.0"), Decimal("0.02"), True),
         ("completeness", "raw", "raw_orders", "order_id", Decimal("0.0"), Decimal("0.01"), True),
         ("completeness", "raw", "raw_orders", "order_id", Decimal("0.0"), Decimal("0.001"), False)],
        "check_category string, layer string, table_name string, column_name string, "
        "warning_threshold decimal(10,4), failure_threshold decimal(10,4), is_active boolean",
    )
    got = {r["result_id"]: r for r in q.apply_thresholds(results, thresholds).collect()}
    assert got[1]["threshold_matched"] and got[1]["failure_used"] == Decimal("0.0100") and got[1]["graded_status"] == "FAILED"
    assert not got[2]["threshold_matched"] and got[2]["graded_status"] == "FAILED"
    assert got[3]["graded_status"] == "PASSED"


def _customers(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, email string, tier string, signup string")


def test_scd1_merge_updates_inserts_and_replays_unchanged(spark):
    target = spark.createDataFrame(
        [(1, "A", "a@x", "Gold", "2024-01-01", dt.date(2024, 12, 31)), (2, "C", "c@x", "Bronze", "2024-02-01", dt.date(2024, 12, 31))],
        "sk long, customer_id string, email string, tier string, signup string, effective_date date",
    )
    source = _customers(spark, [("A", None, "Platinum", "2099-01-01"), ("B", "b@x", "Silver", "2025-01-03")])
    step = merges.merge_scd1(target, source, "customer_id", ["email", "tier"], "sk", {"effective_date": dt.date(2025, 1, 1)})
    got = {r["customer_id"]: r for r in step.collect()}
    assert got["A"]["email"] is None and got["A"]["tier"] == "Platinum" and got["A"]["signup"] == "2024-01-01"
    assert got["A"]["sk"] == 1 and got["B"]["sk"] == 3 and got["B"]["effective_date"] == dt.date(2025, 1, 1)
    assert got["C"]["tier"] == "Bronze"
    again = merges.merge_scd1(step, source, "customer_id", ["email", "tier"], "sk", {"effective_date": dt.date(2025, 1, 1)})
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, step.collect()))
    with pytest.raises(merges.DuplicateSourceKey):
        merges.merge_scd1(target, source.unionByName(source), "customer_id", ["email"], "sk", {})


def test_upsert_replaces_triples_and_keeps_null_keys(spark):
    schema = "loc string, ing string, day string, qty int"
    target = spark.createDataFrame([("L", "G", "d1", 1), ("L", "G", "d2", 2), (None, "G", "d1", 3)], schema)
    source = spark.createDataFrame([("L", "G", "d2", 20), ("L", "H", "d1", 5), (None, "G", "d1", 30)], schema)
    step = merges.upsert_by_keys(target, source, ["loc", "ing", "day"])
    assert sorted(step.collect(), key=str) == sorted(
        [("L", "G", "d1", 1), ("L", "G", "d2", 20), ("L", "H", "d1", 5), (None, "G", "d1", 3), (None, "G", "d1", 30)], key=str
    )
    assert merges.upsert_by_keys(step.filter(F.col("loc").isNotNull()), source.filter(F.col("loc").isNotNull()),
                                 ["loc", "ing", "day"]).count() == 3
    with pytest.raises(merges.DuplicateSourceKey):
        merges.upsert_by_keys(target, source.unionByName(source), ["loc", "ing", "day"])


def test_delete_insert_and_window_replace(spark):
    schema = "id string, day date, v int"
    d = dt.date
    target = spark.createDataFrame([("a", d(2025, 5, 30), 1), ("b", d(2025, 6, 2), 2), ("c", None, 3)], schema)
    batch = spark.createDataFrame([("b", d(2025, 6, 3), 20), ("d", d(2025, 6, 30), 4)], schema)
    once = merges.delete_insert(target, batch, ["id"])
    assert sorted(r["id"] for r in once.collect()) == ["a", "b", "c", "d"]
    twice = merges.delete_insert(once, batch, ["id"])
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
    replaced = merges.replace_window(target, batch, "day", d(2025, 6, 1), d(2025, 7, 1))
    assert sorted(r["v"] for r in replaced.collect()) == [1, 3, 4, 20]


def test_snapshots_by_time_and_by_check(spark):
    t = [dt.datetime(2025, 1, k) for k in range(1, 5)]
    loads = spark.createDataFrame(
        [("A", "a@x", t[0]), ("A", "a@x", t[1]), ("A", None, t[2]), ("A", None, t[3]), ("B", "b@x", t[1])],
        "customer_id string, email string, at timestamp_ntz",
    )
    by_time = merges.snapshot_by_time(loads, ["customer_id"], "at", ["email"]).collect()
    assert len(by_time) == 5 and sum(r["is_current"] for r in by_time) == 2
    by_check = sorted(merges.snapshot_by_check(loads, ["customer_id"], "at", ["email"]).collect(), key=lambda r: (r[0], r["valid_from"]))
    assert [(r["customer_id"], r["email"], r["valid_from"], r["valid_to"]) for r in by_check] == [
        ("A", "a@x", t[0], t[2]), ("A", None, t[2], None), ("B", "b@x", t[1], None)
    ]


def test_schema_change_policies(spark):
    target = spark.createDataFrame([("1", "5")], "id string, tip string")
    batch = spark.createDataFrame([("2", "app")], "id string, channel string")
    appended = merges.append_with_schema_change(target, batch, "append_new_columns")
    assert appended.columns == ["id", "tip", "channel"] and appended.count() == 2
    assert merges.append_with_schema_change(target, batch, "ignore").columns == ["id", "tip"]
    assert merges.append_with_schema_change(target, batch, "sync_all_columns").columns == ["id", "channel"]
    with pytest.raises(merges.SchemaChangeRejected):
        merges.append_with_schema_change(target, batch, "fail")


def test_csv_landing_quarantines_bad_lines_and_skips_loaded_files(spark, tmp_folder):
    exports = os.path.join(tmp_folder, "exports", "things")
    os.makedirs(exports)
    # Made-up export with a short line, a long line, null tokens, spaces and a quoted comma.
    with open(os.path.join(exports, "things_00.csv"), "w") as fh:
        fh.write('a,b,c\n1,2,3\n4,5\n6,7,8,9\n" x ",NULL,\n"q,uoted",null,z\n')
    target = os.path.join(tmp_folder, "landed")
    stamp = dt.datetime(2026, 1, 1)
    first = csv_exports.ingest_folder_tree(spark, os.path.join(tmp_folder, "exports"), target, {"things": ["a", "b", "c"]}, stamp)
    assert [tuple(r) for r in first.collect()] == [("things", 3, 3, 2)]
    rows = sorted(spark.read.parquet(os.path.join(target, "things")).collect(), key=lambda r: r["a"])
    assert rows[0]["a"] == " x " and rows[0]["b"] is None and rows[2]["a"] == "q,uoted"
    assert rows[0]["_source_file"] == "things_00.csv"
    second = csv_exports.ingest_folder_tree(spark, os.path.join(tmp_folder, "exports"), target, {"things": ["a", "b", "c"]}, stamp)
    assert [tuple(r) for r in second.collect()] == [("things", 0, 0, 0)]
    assert spark.read.parquet(os.path.join(target, "things")).count() == 3


def test_conform_and_append_matches_headers(spark, tmp_folder):
    path = os.path.join(tmp_folder, "export.csv")
    with open(path, "w") as fh:
        fh.write("  B ,A,EXTRA\nNULL,1,z\n, 2 ,y\n")
    out = csv_exports.conform_and_append(spark, path, ["a", "b", "c"], dt.datetime(2026, 1, 1))
    assert out.columns == ["a", "b", "c", "_loaded_at", "_source_file"]
    assert sorted((r["a"], r["b"], r["c"]) for r in out.collect()) == [(" 2 ", None, None), ("1", None, None)]


def test_stored_upsert_and_window_replace_touch_only_their_partitions(spark, tmp_folder):
    from tavola.plans import maintenance

    d = dt.date
    path = os.path.join(tmp_folder, "snap")
    schema = "loc string, ing string, day date, qty int"
    first = spark.createDataFrame([("L", "G", d(2025, 1, 1), 1), ("L", "G", d(2025, 1, 2), 2)], schema)
    maintenance.upsert_partitions(spark, path, first, ["loc", "ing", "day"], "day")
    batch = spark.createDataFrame([("L", "G", d(2025, 1, 2), 20), ("L", "H", d(2025, 1, 3), 3)], schema)
    maintenance.upsert_partitions(spark, path, batch, ["loc", "ing", "day"], "day")
    maintenance.upsert_partitions(spark, path, batch, ["loc", "ing", "day"], "day")
    got = sorted((r["ing"], r["day"], r["qty"]) for r in spark.read.parquet(path).collect())
    assert got == [("G", d(2025, 1, 1), 1), ("G", d(2025, 1, 2), 20), ("H", d(2025, 1, 3), 3)]

    orders = os.path.join(tmp_folder, "orders")
    oschema = "id string, day date, v int"
    base = spark.createDataFrame([("a", d(2025, 5, 30), 1), ("b", d(2025, 6, 2), 2), ("c", d(2025, 6, 20), 3)], oschema)
    maintenance.replace_window_partitions(spark, orders, base, "day", d(2020, 1, 1), d(2030, 1, 1))
    new = spark.createDataFrame([("b", d(2025, 6, 3), 20), ("z", d(2025, 7, 1), 9)], oschema)
    maintenance.replace_window_partitions(spark, orders, new, "day", d(2025, 6, 1), d(2025, 7, 1))
    got = sorted((r["id"], r["v"]) for r in spark.read.parquet(orders).collect())
    assert got == [("a", 1), ("b", 20)]
