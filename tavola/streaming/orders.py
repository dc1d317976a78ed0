"""Structured Streaming jobs over the order exports.

Both jobs read export files as they land (a file stream with a checkpoint,
so a stopped job resumes exactly where it left off) and handle each
micro-batch with ``foreachBatch``:

* ``start_orders_ingest`` appends the batch's latest version of each order
  to a versions table, written under the batch id so a replayed batch
  overwrites itself instead of doubling. ``current_orders`` reads the
  current version of every order from it: latest ``_loaded_at``, then
  greatest ``_source_file``, so re-sent orders replace earlier ones whatever
  order the files arrive in.
* ``start_daily_sales`` keeps per-date, per-location sales current. Order
  and line files arrive on one unioned stream; each batch records the new
  versions, works out which order dates they touch (including the date an
  order had before it was re-sent) and rebuilds only those date partitions
  of the daily table from the current versions of the orders and lines that
  can affect them (found by semi-joins on small key sets, so a batch never
  re-aggregates the whole history). Late rows, weeks after their date,
  simply touch an old partition again.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tavola.functions.parsing import clean_text, to_date, to_decimal, to_int
from tavola.operators.current import latest_per_key
from tavola.sources.raw import RAW_COLUMNS
from tavola.sources.sinks import overwrite_partitions


def raw_schema(table: str) -> T.StructType:
    """The landed schema of a raw table: text business columns plus lineage."""
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in RAW_COLUMNS[table]]
        + [T.StructField("_loaded_at", T.TimestampNTZType()), T.StructField("_source_file", T.StringType())]
    )


def file_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(raw_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


# --------------------------------------------------------------------------- current orders

ORDER_VERSION_COLUMNS = ["order_id", "order_date", "order_status", "total_amount", "_loaded_at", "_source_file"]


def order_versions(raw: DataFrame) -> DataFrame:
    """Typed order rows keeping the lineage that decides which version is current."""
    return raw.select(
        clean_text("order_id").alias("order_id"),
        to_date("order_date").alias("order_date"),
        clean_text("order_status").alias("order_status"),
        to_decimal("total_amount", 10, 2, default=0).alias("total_amount"),
        "_loaded_at",
        "_source_file",
    )


def start_orders_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest of order export files into ``target``; returns the running query."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(order_versions(batch), ["order_id"])
        latest.write.mode("overwrite").parquet(os.path.join(target, "versions", f"batch={batch_id}"))

    writer = file_stream(spark, source, "raw_orders", files_per_batch).writeStream.foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_orders(spark: SparkSession, target: str) -> DataFrame:
    """The current version of every ingested order."""
    versions = spark.read.parquet(os.path.join(target, "versions")).select(*ORDER_VERSION_COLUMNS)
    return latest_per_key(versions, ["order_id"]).select(
        "order_id", "order_date", "order_status", "total_amount", "_loaded_at"
    )


# --------------------------------------------------------------------------- daily sales

DAILY_COLUMNS = ["order_date", "location_id", "total_orders", "total_items", "gross_sales", "net_sales", "total_revenue"]


def _typed_orders(raw: DataFrame) -> DataFrame:
    return raw.select(
        clean_text("order_id").alias("order_id"),
        clean_text("location_id").alias("location_id"),
        to_date("order_date").alias("order_date"),
        clean_text("order_status").alias("order_status"),
        to_decimal("subtotal", 10, 2, default=0).alias("subtotal"),
        to_decimal("discount_amount", 10, 2, default=0).alias("discount_amount"),
        to_decimal("total_amount", 10, 2, default=0).alias("total_amount"),
        "_loaded_at",
        "_source_file",
    )


def _typed_lines(raw: DataFrame) -> DataFrame:
    return raw.select(
        clean_text("order_item_id").alias("order_item_id"),
        clean_text("order_id").alias("order_id"),
        to_int("quantity").alias("quantity"),
        "_loaded_at",
        "_source_file",
    )


def tagged_stream(spark: SparkSession, orders_dir: str, lines_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Orders and lines on one stream, so every batch sees both kinds in arrival order."""
    orders = file_stream(spark, orders_dir, "raw_orders", files_per_batch)
    lines = file_stream(spark, lines_dir, "raw_order_items", files_per_batch)
    o = _typed_orders(orders).select(F.struct("*").alias("order"))
    li = _typed_lines(lines).select(F.struct("*").alias("line"))
    return o.unionByName(li, allowMissingColumns=True)


def daily_from_current(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Daily sales per location from current orders and lines (completed orders with a date)."""
    units = lines.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sum("quantity").alias("_units"))
    done = orders.filter((F.col("order_status") == "Completed") & F.col("order_date").isNotNull())
    agg = done.join(units, "order_id", "left").groupBy("order_date", "location_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("total_items"),
        F.sum("subtotal").cast("decimal(18,2)").alias("gross_sales"),
        (F.sum("subtotal") - F.sum("discount_amount")).cast("decimal(18,2)").alias("net_sales"),
        F.sum("total_amount").cast("decimal(18,2)").alias("total_revenue"),
    )
    return agg.select(*DAILY_COLUMNS)


_ORDER_FIELDS = [
    "order_id", "location_id", "order_date", "order_status", "subtotal", "discount_amount", "total_amount",
    "_loaded_at", "_source_file",
]
_LINE_FIELDS = ["order_item_id", "order_id", "quantity", "_loaded_at", "_source_file"]


def touched_days(orders: DataFrame, lines: DataFrame, order_log: DataFrame, line_log: DataFrame) -> DataFrame:
    """Dates whose sales may change with new versions of orders and lines; the logs hold these versions already."""
    # A re-sent line may have moved here from another order, whose day changes as well.
    all_versions = line_log.join(lines.select("order_item_id").distinct(), "order_item_id", "left_semi")
    touched_ids = orders.select("order_id").unionByName(all_versions.select("order_id")).distinct()
    # Every date any version of a touched order carries: the new date and the one it replaces.
    return order_log.join(touched_ids, "order_id", "left_semi").select("order_date").dropna().distinct()


def current_orders_of(days: DataFrame, order_log: DataFrame) -> DataFrame:
    """Current versions of the orders that lie on ``days`` (a bounded calendar)."""
    candidates = order_log.join(F.broadcast(days), "order_date", "left_semi").select("order_id").distinct()
    current = latest_per_key(order_log.join(candidates, "order_id", "left_semi"), ["order_id"])
    return current.join(F.broadcast(days), "order_date", "left_semi")


def daily_sales_of(days: DataFrame, orders: DataFrame, line_log: DataFrame) -> DataFrame:
    """Daily sales of the current ``orders`` on ``days``; a day without completed orders gets one row marked ``_empty``."""
    # Current versions only for lines that ever pointed at one of the orders.
    line_ids = line_log.join(orders.select("order_id"), "order_id", "left_semi").select("order_item_id").distinct()
    lines = latest_per_key(line_log.join(line_ids, "order_item_id", "left_semi"), ["order_item_id"])
    return days.join(daily_from_current(orders, lines), "order_date", "left").withColumn("_empty", F.col("total_orders").isNull())


def start_daily_sales(
    spark: SparkSession,
    orders_dir: str,
    lines_dir: str,
    state: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the job keeping ``<state>/daily`` (partitioned by order_date) current."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        batch.persist(StorageLevel.MEMORY_AND_DISK)  # else each of the two writes reads and types all new files
        orders = batch.filter(F.col("order").isNotNull()).select("order.*")
        lines = batch.filter(F.col("line").isNotNull()).select("line.*")
        try:
            orders.write.mode("overwrite").parquet(os.path.join(state, "order_versions", f"batch={batch_id}"))
            lines.write.mode("overwrite").parquet(os.path.join(state, "line_versions", f"batch={batch_id}"))
        finally:
            batch.unpersist()
        order_log = spark_.read.parquet(os.path.join(state, "order_versions")).select(*_ORDER_FIELDS, "batch")
        line_log = spark_.read.parquet(os.path.join(state, "line_versions")).select(*_LINE_FIELDS, "batch")
        # The batch is read back from the logs, where it is typed already.
        orders, lines = (log.filter(F.col("batch") == batch_id) for log in (order_log, line_log))
        order_log, line_log = order_log.drop("batch"), line_log.drop("batch")
        # Both are read more than once below.
        days = touched_days(orders, lines, order_log, line_log).persist(StorageLevel.MEMORY_AND_DISK)
        in_scope = current_orders_of(days, order_log).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            overwrite_partitions(daily_sales_of(days, in_scope, line_log), os.path.join(state, "daily"), ["order_date"])
        finally:
            in_scope.unpersist()
            days.unpersist()

    writer = tagged_stream(spark, orders_dir, lines_dir, files_per_batch).writeStream.foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_sales(spark: SparkSession, state: str) -> DataFrame:
    """The current daily sales table kept by ``start_daily_sales``."""
    daily = spark.read.parquet(os.path.join(state, "daily"))
    return daily.filter(~F.col("_empty")).select(*DAILY_COLUMNS)
