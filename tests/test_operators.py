import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from tavola.operators.current import latest_of_scan, latest_per_key
from tavola.operators.ranking import (
    add_ntiles,
    count_below_lookup,
    exact_percentiles,
    rank_desc_lookup,
    with_global_position,
)
from tavola.session import fit_shuffles


def sql_ntile(n, tiles):
    """Plain NTILE: sizes as equal as possible, earlier tiles one larger."""
    q, r = divmod(n, tiles)
    out = []
    for t in range(tiles):
        out += [t + 1] * (q + (1 if t < r else 0))
    return out


def test_latest_per_key_prefers_later_load_then_greater_file(spark):
    rows = [
        ("A", "v1", "2024-01-01 00:00:00", "f1"),
        ("A", "v2", "2024-01-02 00:00:00", "f1"),
        ("B", "v1", "2024-01-01 00:00:00", "f1"),
        ("B", "v2", "2024-01-01 00:00:00", "f2"),
        (None, "v9", "2024-01-09 00:00:00", "f9"),
    ]
    df = spark.createDataFrame(rows, "k string, v string, t string, _source_file string").withColumn(
        "_loaded_at", F.to_timestamp_ntz("t")
    ).drop("t")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"]).collect()}
    assert got == {"A": "v2", "B": "v2"}


def test_global_positions_are_a_permutation_in_order(spark):
    random.seed(7)
    rows = [(i, random.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v int")
    got = with_global_position(df, [F.col("v").asc(), F.col("id").asc()], name="pos").collect()
    expected = {key: pos for pos, key in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {(r["id"], r["v"]): r["pos"] for r in got} == expected


@pytest.mark.parametrize("n", [1, 3, 5, 7, 23, 101])
def test_ntiles_match_sql_ntile_with_heavy_ties(spark, n):
    random.seed(n)
    # A third of the rows share one value, as a hot key would.
    rows = [(f"C{i:04d}", 1 if i % 3 == 0 else random.randint(0, 50), Decimal(random.randint(0, 999)) / 10)
            for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id string, orders int, spend decimal(10,2)")
    got = {r["customer_id"]: (r["f"], r["m"]) for r in add_ntiles(df, "customer_id", {"f": "orders", "m": "spend"}, 5).collect()}
    by_orders = sorted(rows, key=lambda r: (r[1], r[0]))
    by_spend = sorted(rows, key=lambda r: (r[2], r[0]))
    tiles = sql_ntile(n, 5)
    exp_f = {r[0]: t for r, t in zip(by_orders, tiles)}
    exp_m = {r[0]: t for r, t in zip(by_spend, tiles)}
    assert got == {k: (exp_f[k], exp_m[k]) for k in exp_f}


def test_rank_and_count_below_lookups(spark):
    values = [5, 3, 5, 1, None, 3, 3, 9]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    ranks = {r["v"]: r["rank"] for r in rank_desc_lookup(df, "v", "rank").collect()}
    below = {r["v"]: r["below"] for r in count_below_lookup(df, "v", "below").collect()}
    present = [v for v in values if v is not None]
    for v in set(present):
        assert ranks[v] == 1 + sum(1 for x in present if x > v)
        assert below[v] == sum(1 for x in present if x < v)
    assert ranks[None] == len(present) + 1


def test_exact_percentiles_match_linear_interpolation(spark):
    random.seed(3)
    rows = []
    for g, size in (("a", 1), ("b", 2), ("c", 17), (None, 6)):
        rows += [(g, f"k{g}{i}", Decimal(random.randint(0, 100000)) / 100) for i in range(size)]
    df = spark.createDataFrame(rows, "g string, k string, v decimal(18,2)")
    got = {r["g"]: r for r in exact_percentiles(df, "g", "v", "k", {"p25": 0.25, "p50": 0.5}).collect()}
    for g in ("a", "b", "c", None):
        vals = sorted(float(v) for gg, _, v in rows if gg == g)
        for name, p in (("p25", 0.25), ("p50", 0.5)):
            assert float(got[g][name]) == pytest.approx(np.percentile(vals, p * 100), abs=1e-9)


def test_ntiles_sort_nulls_last(spark):
    rows = [(f"C{i}", None if i % 4 == 0 else i % 3) for i in range(13)]
    df = spark.createDataFrame(rows, "customer_id string, v int")
    got = {r["customer_id"]: r["t"] for r in add_ntiles(df, "customer_id", {"t": "v"}, 5).collect()}
    ordered = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    assert got == {r[0]: t for r, t in zip(ordered, sql_ntile(len(rows), 5))}


def test_rows_from_files_are_sorted_only_after_they_are_dealt_out(spark, tmp_folder, capsys):
    rows = [("a", 1, "f1", "old"), ("a", 2, "f1", "new"), (None, 3, "f1", "no key"), ("b", 1, "f2", "only")]
    spark.createDataFrame(rows, "k string, _loaded_at int, _source_file string, v string").write.parquet(f"{tmp_folder}/t")
    latest = latest_of_scan(spark.read.parquet(f"{tmp_folder}/t"), ["k"])
    assert {r["k"]: r["v"] for r in latest.collect()} == {"a": "new", "b": "only"}
    latest.explain()
    plan = capsys.readouterr().out
    assert "Sort" in plan and "Sort" not in plan[plan.rindex("Exchange"):]


def test_shuffles_of_large_tables_start_with_more_partitions(spark, tmp_folder):
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    text = F.sha2(F.col("id").cast("string"), 256)
    spark.range(400_000).select(text.alias("order_id")).write.parquet(f"{tmp_folder}/raw_orders.parquet")
    before = spark.conf.get(key, None)
    try:
        fit_shuffles(spark, tmp_folder)
        assert int(spark.conf.get(key)) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)
