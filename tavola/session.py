"""Spark session defaults for running the warehouse jobs.

On a cluster the session comes from the platform and these settings are only
applied where the cluster left them unset. Adaptive execution stays on so
Spark can coalesce small shuffles, split skewed join partitions and switch a
join to broadcast once the real size of a side is known.

Raw rows take some thirty times their compressed size once they are typed and
sorted. So tasks are given less to read than Spark's general defaults: a task
then sorts and aggregates in memory, and that memory doesn't grow with the tables.
For the same reason shuffles start with more partitions when the tables are large;
adaptive execution joins those that turn out small.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Set the warehouse's session defaults where the session has no value of its own."""
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_RAW_BYTES_PER_PARTITION = 4 << 20
_MOST_PARTITIONS = 200  # up to here Spark writes shuffled rows straight to their partitions, without sorting them in memory


def fit_shuffles(spark: SparkSession, tables_dir: str) -> None:
    """Let shuffles start with a partition per 4 MB of raw tables, at most 200, unless the session has as many already."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(tables_dir)
    raw = files.filter(F.col("path").rlike(r"/raw_\w+\.parquet(/|$)"))
    size = raw.agg(F.sum("length")).first()[0] or 0  # from the listing; no file is read
    needed = min(size // _RAW_BYTES_PER_PARTITION, _MOST_PARTITIONS)
    if needed > int(spark.conf.get(_FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(_FIRST_PARTITIONS, str(needed))


def local_session(app: str = "tavola", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with the UI switched off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return apply_defaults(spark)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
