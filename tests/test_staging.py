"""Stored staging tables and the values lost in them; all rows are made up."""

import pytest
from pyspark.sql import functions as F

from tavola.plans.quality import ExpectationFailed, kept_rows, write_with_expectations


def test_rows_are_checked_while_they_are_written(spark, tmp_folder):
    rows = spark.createDataFrame([(1, 5), (2, -1), (None, 7), (None, None)], "k int, v int")
    rules = [("has_key", "drop", F.col("k").isNotNull()), ("positive", "warn", F.col("v") > 0)]
    report = write_with_expectations(rows, rules, f"{tmp_folder}/checked").collect()
    assert [tuple(r) for r in report] == [("has_key", "drop", 4, 2), ("positive", "warn", 4, 2)]
    stored = spark.read.parquet(f"{tmp_folder}/checked")
    assert sorted(map(tuple, kept_rows(stored).collect())) == [(1, 5), (2, -1)]
    assert {(r["v"], *r["broken_rules"]) for r in stored.filter("size(broken_rules) > 0").collect()} == {
        (-1, "positive"), (7, "has_key"), (None, "has_key", "positive")}
    with pytest.raises(ExpectationFailed, match="positive broken by 2 rows"):
        write_with_expectations(rows, [("positive", "fail", F.col("v") > 0)], f"{tmp_folder}/stopped")
    assert spark.read.parquet(f"{tmp_folder}/stopped").filter("size(broken_rules) > 0").count() == 2
