"""Applying maintenance operators to stored, date-partitioned tables.

Only the partitions a batch touches are rewritten. Their next state is
computed from the stored rows of those partitions and the batch, staged
first (a table is never overwritten while it is being read), then written
with dynamic partition overwrite, so every other partition stays as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators import merges
from tavola.operators.materialize import materialize
from tavola.sources.csv_exports import list_files
from tavola.sources.sinks import overwrite_partitions, write_table


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if list_files(spark, path) else None


def upsert_partitions(
    spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str], partition: str
) -> None:
    """Upsert ``source`` by ``keys`` into the table at ``path``, rewriting only the touched partitions."""
    current = _stored(spark, path)
    if current is None:
        merges.reject_duplicate_keys(source, keys)
        write_table(source, path, partition_by=[partition])
        return
    touched = source.select(F.col(partition).alias("_touched")).distinct()
    # NULL-safe: rows without a partition value share a partition, which is rewritten as a whole too.
    affected = current.join(touched, F.col(partition).eqNullSafe(F.col("_touched")), "left_semi")
    nxt = materialize(merges.upsert_by_keys(affected, source.select(*current.columns), keys))
    overwrite_partitions(nxt, path, [partition])


class EmptiedPartition(RuntimeError):
    """A window replacement would leave a stored month with no rows at all."""


def replace_window_partitions(
    spark: SparkSession, path: str, source: DataFrame, column: str, start, end, month: str = "month"
) -> None:
    """Replace the rows with ``start <= column < end`` in a table partitioned by ``month``.

    Every month the window overlaps is rewritten whole: its stored rows
    outside the window plus the source rows inside it. Other months stay.
    """
    stamp = F.date_format(F.trunc(F.col(column), "month"), "yyyy-MM")
    inside = source.filter((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))).withColumn(month, stamp)
    current = _stored(spark, path)
    if current is None:
        write_table(inside, path, partition_by=[month])
        return
    months = F.date_format(F.trunc(F.lit(start).cast("date"), "month"), "yyyy-MM")
    last = F.date_format(F.trunc(F.date_sub(F.lit(end).cast("date"), 1), "month"), "yyyy-MM")
    touched = current.filter((F.col(month) >= months) & (F.col(month) <= last))
    nxt = materialize(merges.replace_window(touched, inside.select(*current.columns), column, start, end))
    stored_months = {r[month] for r in touched.select(month).distinct().collect()}
    kept_months = {r[month] for r in nxt.select(month).distinct().collect()}
    if stored_months - kept_months:
        raise EmptiedPartition(f"months {sorted(stored_months - kept_months)} would be left empty")
    overwrite_partitions(nxt, path, [month])


def append_evolving(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Append a batch whose columns changed; readers merge the schemas (new columns, removed ones NULL)."""
    batch.write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)
