"""A version history that is written in steps, one batch of loads after the other.

Closed versions never change again, so each batch adds a folder of those it
closes. Open versions are a table of their own, of which a batch rewrites only
what it touches. A batch that was applied before changes nothing, and one that
stopped halfway can be repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators.changes import StoredTable, find_changes, rows_of
from tavola.operators.materialize import materialize
from tavola.operators.merges import snapshot_by_time

_PERIOD = "period"


class StoredHistory:
    """The history in ``folder`` of rows told apart by ``keys``.

    ``versions`` turns the loads of a key into versions: ``snapshot_by_time``
    opens one for every load, ``snapshot_by_check`` for those that change a column.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], columns: Sequence[str], versions: Callable = snapshot_by_time):
        self.spark, self.keys, self.columns, self.versions = spark, [*keys], [*columns], versions
        self.open = StoredTable(spark, f"{folder}/open", tuple(keys), _PERIOD)
        self.closed = f"{folder}/closed"

    def create(self, loads: DataFrame, loaded_at: str) -> None:
        """Start the history in its new folder with a first batch."""
        none = loads.select(*self.keys, *self.columns, F.col(loaded_at).alias("valid_from"), F.col(loaded_at).alias("valid_to")).limit(0)
        none.write.parquet(f"{self.closed}/batch=0")
        self.open.create(none.drop("valid_to").withColumn(_PERIOD, F.lit(None).cast("string")))
        self.apply(loads, loaded_at)

    def apply(self, loads: DataFrame, loaded_at: str) -> None:
        """Add loads, one row for each key and load time; those up to a key's open version are taken as known."""
        rows = materialize(loads.select(*self.keys, F.col(loaded_at).alias("valid_from"), *self.columns))
        keys = rows.select(*self.keys)
        current = rows_of(self.open.read(), keys).select(*rows.columns)
        since = current.select(*[F.col(k).alias(f"_{k}") for k in self.keys], F.col("valid_from").alias("_since"))
        newer = rows.join(since, [F.col(k) == F.col(f"_{k}") for k in self.keys], "left").filter("_since is null or valid_from > _since")
        sequence = current.unionByName(newer.select(*rows.columns)).withColumnRenamed("valid_from", "_at")
        found = materialize(self.versions(sequence, self.keys, "_at", self.columns))
        ended = found.filter("not is_current").drop("is_current")
        if not ended.isEmpty():
            # Named for its last load, so that a repeated batch writes the same folder.
            batch = rows.agg(F.date_format(F.max("valid_from"), "yyyyMMddHHmmssSSSSSS")).first()[0]
            ended.write.mode("overwrite").parquet(f"{self.closed}/batch={batch}")
        opened = found.filter("is_current").withColumn(_PERIOD, F.date_format("valid_from", "yyyy-MM"))
        find_changes(self.open, keys, opened).apply()

    def read(self) -> DataFrame:
        """All versions; ``valid_to`` is NULL in open ones."""
        ended = self.spark.read.parquet(self.closed).drop("batch")
        current = self.open.read().drop(_PERIOD).withColumn("valid_to", F.lit(None).cast(ended.schema["valid_to"].dataType))
        return ended.unionByName(current).withColumn("is_current", F.col("valid_to").isNull())
