"""Sinks: stored tables and named views.

Tables are Parquet folders. A full refresh replaces the folder; an append
adds files; facts are partitioned by date so date filters prune files and a
rebuilt window overwrites only its own partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to ``path`` as Parquet (``overwrite`` replaces the table, ``append`` adds to it)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; all other partitions of the table stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` queryable by name in this session without storing it."""
    df.createOrReplaceTempView(name)
    return df
