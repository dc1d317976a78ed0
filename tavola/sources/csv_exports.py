"""Landing the chain's CSV exports as raw tables.

* ``ingest_exports`` reads a folder of exports with the table's fixed,
  all-text column list: a field exactly ``NULL``, ``null`` or empty becomes
  NULL, other text is kept byte for byte, lines with too many or too few
  fields go to a quarantine table, and lineage columns are added. Files
  already listed in the load manifest are skipped, so a rerun loads nothing
  twice.
* ``ingest_inferred`` reads the same exports with types inferred by the
  reader and ``NULL`` as the null token, replacing the landing tables.
* ``conform_and_append`` lines up an export whose headers differ in case,
  spacing and column set with a table's fixed columns.

The reads are plain Spark CSV scans and the malformed-line test is the reader's
own corrupt-record column. Files are split across tasks, except those in which a
quoted value may hold a line break: each of these is read whole by one task.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.functions.parsing import null_token_to_null
from tavola.sources.raw import LINEAGE_COLUMNS

CORRUPT = "_malformed_line"
_NULL_FIELDS = "_null_fields"


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files under ``folder`` (recursively), as the reader sees them."""
    try:
        files = spark.read.option("recursiveFileLookup", "true").text(folder).inputFiles()
        # The listing gives URIs; readers take paths, so escapes such as %2F are undone.
        return sorted(unquote(f) for f in files)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return []
        raise


def unsplittable_files(spark: SparkSession, paths: str | list[str]) -> set[str]:
    """The CSV files in which a line may not be a record of its own.

    That is so where a quote stays open at the end of a line or stands amid a
    value. Blank lines and carriage returns count too, since Spark treats them
    differently when it reads line by line.
    """
    quotes = F.regexp_replace(F.replace("value", F.lit('""'), F.lit("")), '(?<=^|,)"[^"]*+"(?=,|$)', "")
    open_quote = F.contains("value", F.lit('"')) & F.contains(quotes, F.lit('"'))  # most lines have no quotes at all
    doubtful = open_quote | F.contains("value", F.lit("\r")) | F.rlike("value", F.lit(r"^[\x00-\x20]+$"))
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
    found = lines.filter(doubtful).select(F.col("_metadata.file_path").alias("file")).distinct()
    return {_one_slash(unquote(r["file"])) for r in found.collect()}  # a listing, not table data


def _one_slash(path: str) -> str:
    """``path`` with one slash after its scheme: a listing writes ``file:///``, a row's metadata ``file:/``."""
    return re.sub(r"^(\w+):/+", r"\1:/", path)


def csv_reader(spark: SparkSession, split: bool) -> DataFrameReader:
    """A reader of headed CSV files, whose lines may be dealt out to several tasks with ``split``."""
    reader = spark.read.option("header", True).option("escape", '"')
    return reader.option("lineSep", "\n") if split else reader.option("multiLine", True)


def read_exports(spark: SparkSession, paths: list[str], columns: list[str]) -> DataFrame:
    """Headed CSV files read as text with a fixed column list and a malformed-line column."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns] + [T.StructField(CORRUPT, T.StringType())])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(paths)
        .withColumn("_file", F.col("_metadata.file_path"))
    )


@dataclass
class IngestResult:
    """What one ingest run read for one table: all lines with their lineage and number of NULL fields, malformed ones too."""

    table: str
    parsed: DataFrame
    files: list[str]
    landed: dict[str, int] | None = None  # the line counts, once ``land`` has taken them

    @property
    def columns(self) -> list[str]:
        return [c for c in self.parsed.columns if c not in (CORRUPT, _NULL_FIELDS, *LINEAGE_COLUMNS)]

    @property
    def rows(self) -> DataFrame:
        """The well-formed lines as raw rows."""
        good = self.parsed.filter(F.col(CORRUPT).isNull())
        return good.select(*[null_token_to_null(c).alias(c) for c in self.columns], *LINEAGE_COLUMNS)

    @property
    def quarantine(self) -> DataFrame:
        """The malformed lines with the fields that were read from them."""
        return self.parsed.filter(F.col(CORRUPT).isNotNull()).select(
            F.lit(self.table).alias("table_name"), F.col("_source_file").alias("source_file"), F.col(CORRUPT).alias("line"),
            F.to_json(F.struct(*self.columns)).alias("parsed_fields"), F.col("_loaded_at").alias("quarantined_at"),
        )

    def line_counts(self) -> list[Column]:
        """Aggregates over ``parsed``: lines loaded, NULL business fields among them and lines quarantined."""
        good = F.col(CORRUPT).isNull()
        return [
            F.count(F.when(good, 1)).alias("rows_loaded"),
            F.coalesce(F.sum(F.when(good, F.col(_NULL_FIELDS))), F.lit(0)).cast("bigint").alias("null_fields"),
            F.count(F.when(~good, 1)).alias("quarantined"),
        ]

    def summary(self) -> DataFrame:
        """One row with the line counts; after ``land`` no file is read again for it."""
        if self.landed is None:
            counts = self.parsed.agg(*self.line_counts())
        else:
            schema = "rows_loaded bigint, null_fields bigint, quarantined bigint"
            counts = self.parsed.sparkSession.createDataFrame([self.landed], schema)
        return counts.select(F.lit(self.table).alias("table_name"), "rows_loaded", "null_fields", "quarantined")


def relative_source(root: str) -> Column:
    """The file path below the exports folder ``root``, used as ``_source_file``."""
    marker = "/" + os.path.basename(os.path.normpath(root)) + "/"
    return F.element_at(F.split(F.col("_file"), re.escape(marker), 2), -1)


def ingest_exports(
    spark: SparkSession,
    folder: str,
    table: str,
    columns: list[str],
    loaded_at: dt.datetime,
    already_loaded: set[str] = frozenset(),
) -> IngestResult:
    """Read the not-yet-loaded export files of one table into raw rows and quarantined lines."""
    files = [f for f in list_files(spark, folder) if f not in already_loaded]
    if files:
        parsed = read_exports(spark, files, columns)
    else:
        parsed = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in [*columns, CORRUPT, "_file"]))
    stamp = F.lit(loaded_at).cast("timestamp_ntz")
    nulls = sum((null_token_to_null(c).isNull().cast("long") for c in columns), F.lit(0))
    lineage = stamp.alias("_loaded_at"), relative_source(folder).alias("_source_file")
    return IngestResult(table, parsed.select(*columns, CORRUPT, nulls.alias(_NULL_FIELDS), *lineage), files)


def land(result: IngestResult, target_root: str) -> None:
    """Append loaded rows, quarantined lines and the manifest of loaded files under ``target_root``.

    The lines are counted while the rows are written, so the files are read a
    second time only if some lines are malformed.
    """
    if not result.files:
        return
    spark = result.parsed.sparkSession
    seen = Observation()
    counted = replace(result, parsed=result.parsed.observe(seen, *result.line_counts()))
    counted.rows.write.mode("append").parquet(os.path.join(target_root, result.table))
    result.landed = seen.get
    malformed = result.quarantine if result.landed["quarantined"] else result.quarantine.limit(0)
    malformed.write.mode("append").parquet(os.path.join(target_root, "_quarantine"))
    manifest = spark.createDataFrame([(result.table, f) for f in result.files], "table_name string, file string")
    manifest.write.mode("append").parquet(os.path.join(target_root, "_manifest"))


def loaded_files(spark: SparkSession, target_root: str, table: str) -> set[str]:
    """Files the manifest under ``target_root`` lists as loaded for ``table``."""
    path = os.path.join(target_root, "_manifest")
    if not list_files(spark, path):
        return set()
    rows = spark.read.parquet(path).filter(F.col("table_name") == table).select("file").distinct()
    # The manifest holds one row per loaded file, a listing, not table data.
    return {r["file"] for r in rows.collect()}


def ingest_folder_tree(
    spark: SparkSession, exports_root: str, target_root: str, tables: dict[str, list[str]], loaded_at: dt.datetime
) -> DataFrame:
    """Land every table's export folder once; returns one summary row per table."""
    summaries = []
    for table, columns in tables.items():
        done = loaded_files(spark, target_root, table)
        result = ingest_exports(spark, os.path.join(exports_root, table), table, columns, loaded_at, done)
        land(result, target_root)
        summaries.append(result.summary())
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def ingest_inferred(spark: SparkSession, folder: str, null_value: str = "NULL") -> DataFrame:
    """One table's exports with column types inferred by the reader and one null token."""
    return (
        csv_reader(spark, split=not unsplittable_files(spark, folder))
        .option("inferSchema", True)
        .option("nullValue", null_value)
        .csv(folder)
    )


def conform_and_append(
    spark: SparkSession, path: str, columns: list[str], loaded_at: dt.datetime, target: str | None = None
) -> DataFrame:
    """Rows of one export lined up with a table's fixed columns.

    Headers are matched after trimming and lower-casing; unknown columns are
    dropped, missing ones are NULL, null tokens become NULL, and the lineage
    columns record the file name and the load time. With ``target`` the rows
    are appended there.
    """
    raw = (
        csv_reader(spark, split=not unsplittable_files(spark, path))
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .withColumn("_file", F.col("_metadata.file_name"))
    )
    by_name = {}
    for c in raw.columns:
        if c != "_file":
            by_name.setdefault(c.strip().lower(), c)
    out = raw.select(
        *[
            (null_token_to_null(by_name[c]) if c in by_name else F.lit(None).cast("string")).alias(c)
            for c in columns
        ],
        F.lit(loaded_at).cast("timestamp_ntz").alias("_loaded_at"),
        F.col("_file").alias("_source_file"),
    )
    if target:
        out.write.mode("append").parquet(target)
    return out
