"""Exact whole-table positions, tiles and ranks without a single-partition window.

A window with no ``partitionBy`` sorts every row in one task. Customer
scoring needs exact positions over all customers, so this module computes
them in three distributed steps:

1. range-partition the rows on the ordering columns (plus a unique key, so a
   hot value still splits across partitions) and sort within partitions;
2. number rows inside each partition and count each partition;
3. turn the per-partition counts, one row per partition, into offsets and
   broadcast them back. That table's size is bounded by the partition count.

The position of a row is its partition's offset plus its local number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.operators.materialize import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def with_global_position(
    df: DataFrame, order: Sequence[Column], name: str = "_pos", total: str | None = None
) -> DataFrame:
    """Add the 0-based position of each row in the total order ``order``.

    ``order`` must be a strict order (end it with a unique key). With ``total``
    set, the number of rows is added as well.
    """
    n = _partitions(df)
    # Stored once: range borders are sampled anew whenever the rows are sorted again.
    ordered = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftrightunsigned("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS))
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a small table whose size is bounded by the partition count.
    all_rows = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(all_rows).alias("_total"),
    )
    out = ordered.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_local"))
    if total:
        out = out.withColumnRenamed("_total", total)
    else:
        out = out.drop("_total")
    return out.drop("_mid", "_part", "_local", "_offset")


def ntile_column(pos: Column, total: Column, tiles: int) -> Column:
    """The ``ntile(tiles)`` value of 0-based position ``pos`` among ``total`` rows.

    Tiles are as equal as possible and earlier tiles are one larger, as SQL
    ``NTILE`` does.
    """
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    return (
        F.when(pos < big, F.floor(pos / (q + 1)) + 1)
        .otherwise(r + F.floor((pos - big) / q) + 1)
        .cast("int")
    )


def add_ntile(df: DataFrame, order: Sequence[Column], tiles: int, name: str) -> DataFrame:
    """Add an exact ``ntile(tiles)`` over the whole table in ``order``."""
    with_pos = with_global_position(df, order, name="_tile_pos", total="_tile_n")
    return with_pos.withColumn(name, ntile_column(F.col("_tile_pos"), F.col("_tile_n"), tiles)).drop(
        "_tile_pos", "_tile_n"
    )


def add_ntiles(df: DataFrame, key: str, measures: dict, tiles: int) -> DataFrame:
    """Add one exact ``ntile(tiles)`` column per measure, each over all rows ordered by (measure, key).

    ``measures`` maps an output name to a numeric or date column, ordered
    ascending with NULLs last. The measures are stacked into one narrow
    (measure, value, key) table so a single range-partitioned pass numbers
    all of them; a table with one row per measure gives each measure's start
    and size. ``df`` should be materialised, as it is read once per measure.
    """
    parts = []
    for i, (name, expr) in enumerate(measures.items()):
        value = expr if isinstance(expr, Column) else F.col(expr)
        if dict(df.select(value.alias("_x")).dtypes)["_x"] == "date":
            value = F.unix_date(value)
        parts.append(df.select(F.col(key), F.lit(i).alias("_m"), value.cast("decimal(38,6)").alias("_v")))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    positioned = with_global_position(
        stacked, [F.col("_m").asc(), F.col("_v").asc_nulls_last(), F.col(key).asc()], name="_p"
    )
    bounds = positioned.groupBy("_m").agg(F.min("_p").alias("_start"), F.count(F.lit(1)).alias("_n"))
    # One row per measure.
    tiled = positioned.join(F.broadcast(bounds), "_m").select(
        key, "_m", ntile_column(F.col("_p") - F.col("_start"), F.col("_n"), tiles).alias("_t")
    )
    scores = tiled.groupBy(key).agg(
        *[F.max(F.when(F.col("_m") == i, F.col("_t"))).alias(name) for i, name in enumerate(measures)]
    )
    return df.join(scores, key)


def rank_desc_lookup(df: DataFrame, value: str, name: str, count: str | None = None) -> DataFrame:
    """Per distinct ``value``: ``1 +`` the number of rows with a greater value (NULLs rank last).

    With ``count`` set, the number of rows holding the value is returned too.

    Counts per distinct value are aggregated first (map-side combined, so a
    hot value is cheap), then a running total over the distinct values,
    computed without a global window, gives each value's rank.
    """
    per_value = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    positioned = with_global_position(per_value, [F.col(value).desc_nulls_last()], name="_vpos")
    ranked = _running_before(positioned, "_vpos", "_cnt", "_greater")
    extra = [F.col("_cnt").alias(count)] if count else []
    return ranked.select(F.col(value), (F.col("_greater") + 1).cast("int").alias(name), *extra)


def count_below_lookup(df: DataFrame, value: str, name: str) -> DataFrame:
    """Per distinct non-NULL ``value``: the number of rows with a strictly smaller value."""
    per_value = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    positioned = with_global_position(per_value, [F.col(value).asc()], name="_vpos")
    ranked = _running_before(positioned, "_vpos", "_cnt", "_smaller")
    return ranked.select(F.col(value), F.col("_smaller").alias(name))


def add_rank_desc(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``1 +`` the number of rows with a greater ``value`` (ties share; NULLs rank last)."""
    lookup = rank_desc_lookup(df, value, name).withColumnRenamed(value, "_rv")
    return df.join(lookup, df[value].eqNullSafe(lookup["_rv"]), "left").drop("_rv")


def _running_before(df: DataFrame, pos: str, weight: str, name: str) -> DataFrame:
    """Sum of ``weight`` over rows with a smaller ``pos``, computed without a global window.

    Rows are grouped into blocks of consecutive positions; block totals (a
    table with one row per block) give each block's offset, and a window
    inside each block adds the rest.
    """
    n = _partitions(df)
    counted = df.withColumn("_block", F.floor(F.col(pos) / F.lit(1 << 16)))
    blocks = counted.groupBy("_block").agg(F.sum(weight).alias("_bw"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = blocks.select("_block", F.coalesce(F.sum("_bw").over(before), F.lit(0)).alias("_boff"))
    inner = Window.partitionBy("_block").orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    return (
        counted.repartition(n, "_block")
        .withColumn("_in", F.coalesce(F.sum(weight).over(inner), F.lit(0)))
        .join(F.broadcast(block_offsets), "_block")
        .withColumn(name, F.col("_boff") + F.col("_in"))
        .drop("_block", "_in", "_boff")
    )


def exact_percentiles(
    df: DataFrame, group: str, value: str, key: str, fractions: dict[str, float]
) -> DataFrame:
    """Linear-interpolation percentiles of ``value`` per ``group``, exact in decimals.

    For fraction ``p`` of a group of ``n`` values the result lies at position
    ``h = p * (n - 1)`` of the sorted values, interpolated between the values
    at ``floor(h)`` and ``ceil(h)``. Positions come from ``with_global_position``
    over (group, value, key), so no group's values are ever gathered in one
    task; only the few rows at the needed positions are kept.
    Returns one row per group with one column per entry of ``fractions``.
    """
    rows = df.filter(F.col(value).isNotNull()).select(group, value, key)
    positioned = with_global_position(
        rows, [F.col(group).asc_nulls_first(), F.col(value).asc(), F.col(key).asc()], name="_gpos"
    )
    bounds = positioned.groupBy(group).agg(F.min("_gpos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    wanted = []
    for name, p in fractions.items():
        h = F.lit(p).cast("decimal(10,6)") * (F.col("_n") - 1)
        wanted.append(
            F.struct(
                F.lit(name).alias("name"),
                F.floor(h).alias("lo"),
                F.ceil(h).alias("hi"),
                (h - F.floor(h)).cast("decimal(10,6)").alias("frac"),
            )
        )
    needs = bounds.select(group, "_start", F.explode(F.array(*wanted)).alias("w")).select(
        group, "_start", "w.*"
    )
    lo = needs.select(group, "name", "frac", (F.col("_start") + F.col("lo")).alias("_gpos"), F.lit("lo").alias("side"))
    hi = needs.select(group, "name", "frac", (F.col("_start") + F.col("hi")).alias("_gpos"), F.lit("hi").alias("side"))
    points = lo.unionByName(hi)
    # groups x fractions x 2 rows; Spark broadcasts it when the group count is small.
    picked = positioned.select("_gpos", value).join(points, "_gpos")
    per = picked.groupBy(group, "name", "frac").agg(
        F.max(F.when(F.col("side") == "lo", F.col(value))).alias("_lo"),
        F.max(F.when(F.col("side") == "hi", F.col(value))).alias("_hi"),
    )
    interp = per.select(
        group,
        "name",
        (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("frac")).alias("_v"),
    )
    return interp.groupBy(group).pivot("name", list(fractions)).agg(F.first("_v"))
