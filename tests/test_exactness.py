"""Values at the edge: large tables, extreme numbers, missing partition values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tavola.functions.calc import ratio
from tavola.operators.ranking import with_global_position
from tavola.plans import maintenance, quality
from tavola.plans.enriched import enrich_inventory


@pytest.mark.parametrize("partitions", ["4", "13"])
def test_positions_of_a_large_table_are_exact(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        df = spark.range(200_000).select("id", F.xxhash64("id").alias("value"), F.repeat(F.lit("x"), 20).alias("extra"))
        placed = with_global_position(df, [F.col("value").asc(), F.col("id").asc()])
        low, high, distinct, count = placed.agg(F.min("_pos"), F.max("_pos"), F.countDistinct("_pos"), F.count("*")).first()
        assert (low, high, distinct, count) == (0, 199_999, 200_000, 200_000)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_upsert_keeps_stored_rows_without_partition_value(spark, tmp_folder):
    schema, path = "id int, day date, n int", f"{tmp_folder}/stock"
    day = dt.date(2025, 1, 1)
    maintenance.upsert_partitions(spark, path, spark.createDataFrame([(1, None, 1), (2, None, 2), (3, day, 3)], schema), ["id"], "day")
    maintenance.upsert_partitions(spark, path, spark.createDataFrame([(2, None, 20), (4, None, 4)], schema), ["id"], "day")
    rows = spark.read.parquet(path).select("id", "n").collect()
    assert sorted(map(tuple, rows)) == [(1, 1), (2, 20), (3, 3), (4, 4)]


def test_a_ratio_that_does_not_fit_is_null(spark):
    df = spark.createDataFrame([(2_000_000_000, 1), (3, 2)], "a int, b int")
    big, small = (r[0] for r in df.select(ratio(F.col("a").cast("bigint") * 1_000_000, "b", out="decimal(12,2)")).collect())
    assert big is None and str(small) == "1500000.00"


def test_stock_counts_near_the_integer_limit(spark):
    schema = (
        "inventory_id string, location_id string, ingredient_id string, snapshot_date date, quantity_on_hand int, quantity_reserved int, "
        "reorder_point int, reorder_quantity int, last_restock_date date, expiration_date date"
    )
    day = dt.date(2025, 1, 1)
    stock = spark.createDataFrame([("a", "l", "i", day, 2_000_000_000, 0, 1_200_000_000, 10, day, day)], schema)
    row = enrich_inventory(stock, as_of="2026-01-01").collect()[0]
    assert row["stock_status"] == "Adequate" and row["quantity_available"] == 2_000_000_000


class _Loads:
    """Raw tables whose only row was loaded at a given time."""

    def __init__(self, spark, loaded_at):
        self.table = spark.createDataFrame([(loaded_at,)], "_loaded_at timestamp_ntz")

    def raw(self, name):
        return self.table


def test_freshness_counts_whole_hours(spark):
    as_of = dt.datetime(2026, 1, 1)
    for age, hours in ((dt.timedelta(hours=1) - dt.timedelta(microseconds=1), 0), (dt.timedelta(hours=1), 1), (dt.timedelta(hours=25), 25)):
        assert quality.freshness(_Loads(spark, as_of - age), as_of, tables=["raw_orders"]).first()["hours_since_load"] == hours
