"""Exports are read by many tasks unless a record may go over several lines; all texts are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tavola.sources import csv_exports

STAMP = dt.datetime(2026, 1, 1)


@pytest.fixture()
def small_reads(spark):
    """A session whose tasks read about a thousand bytes each."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    return session


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def tasks(rows):
    return rows.select(F.spark_partition_id()).distinct().count()


LINES = "a,b\n" + "".join(f'{i},"say ""{i}"", please"\n' for i in range(500))


def test_inferred_types_from_many_tasks(small_reads, tmp_folder):
    write(tmp_folder, "plain.csv", LINES)
    rows = csv_exports.ingest_inferred(small_reads, tmp_folder)
    assert tasks(rows) > 5 and rows.count() == 500 and rows.dtypes == [("a", "int"), ("b", "string")]
    write(tmp_folder, "more.csv", 'a,b\n1,"two\nlines"\n')
    assert csv_exports.ingest_inferred(small_reads, tmp_folder).count() == 501


def test_conformed_export_is_read_by_many_tasks(small_reads, tmp_folder):
    path = write(tmp_folder, "plain.csv", LINES.replace("a,b", " B ,A", 1))
    rows = csv_exports.conform_and_append(small_reads, path, ["a", "b", "c"], STAMP)
    assert tasks(rows) > 5 and rows.count() == 500 and rows.filter("a = 'say \"7\", please' and b = '7' and c is null").count() == 1


@pytest.mark.parametrize("text", ['a,b\n1,"x\ny"\n', 'a,b\n1,5" pipe\n', "a,b\r\n1,2\r\n", "a,b\n1,2\n  \n"])
def test_files_that_need_reading_whole(spark, tmp_folder, text):
    write(tmp_folder, "é 100%.csv", text)
    write(tmp_folder, "plain.csv", 'a,b\n"",""""\n\n"""q""",\n')
    assert [os.path.basename(f) for f in csv_exports.unsplittable_files(spark, tmp_folder)] == ["é 100%.csv"]


def test_landing_counts_lines_while_it_writes_them(spark, tmp_folder):
    exports, target = os.path.join(tmp_folder, "exports"), os.path.join(tmp_folder, "landed")
    os.makedirs(os.path.join(exports, "t"))
    write(os.path.join(exports, "t"), "one.csv", 'a,b\n1,NULL\n1,NULL\n null ,""\n"two\nlines",x\n')
    result = csv_exports.ingest_exports(spark, os.path.join(exports, "t"), "t", ["a", "b"], STAMP)
    before = result.summary().collect()
    csv_exports.land(result, target)
    assert result.summary().collect() == before == [("t", 4, 3, 0)]
    assert "csv" not in result.summary()._jdf.queryExecution().toString().lower()
    assert spark.read.parquet(f"{target}/_quarantine").count() == 0

    write(os.path.join(exports, "t"), "two.csv", "a,b\n1,2,3\n4,5\n6\n")
    again = [csv_exports.ingest_folder_tree(spark, exports, target, {"t": ["a", "b"], "none": ["c"]}, STAMP).collect() for _ in range(2)]
    assert again == [[("t", 1, 0, 2), ("none", 0, 0, 0)], [("t", 0, 0, 0), ("none", 0, 0, 0)]]
    rows = spark.read.parquet(f"{target}/t")
    assert sorted(rows.select("a", "b", "_source_file").collect(), key=str) == sorted(
        [("1", None, "one.csv"), ("1", None, "one.csv"), (" null ", None, "one.csv"), ("two\nlines", "x", "one.csv"), ("4", "5", "two.csv")], key=str
    )
    bad = spark.read.parquet(f"{target}/_quarantine").select("table_name", "source_file", "line", "parsed_fields", "quarantined_at").collect()
    assert sorted(bad) == [("t", "two.csv", "1,2,3", '{"a":"1","b":"2"}', STAMP), ("t", "two.csv", "6", '{"a":"6"}', STAMP)]
