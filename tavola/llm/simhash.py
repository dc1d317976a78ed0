"""Near duplicates by SimHash and a Gray-ordered hierarchical index.

Fingerprints within three bits of each other agree on at least two of any five
blocks of bits. The pattern of two blocks forms an upper node of the index;
Spark brings the fingerprints of one node together. A node with too many is
divided again by blocks of its remaining bits. Within a node, fingerprints are
sorted by Gray rank, so that neighbours share most bits: each run of them keeps
the bits it shares as one masked pattern. A query compares itself with the
pattern first, drops the whole run if that differs by too much already, and
else adds the differences in the remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.components import components, local_components
from tavola.operators.materialize import materialize

SEED = 42
_FULL = 1024  # fingerprints in one node, beyond which it is divided
_RUN = 16  # neighbours in Gray order under one masked pattern
_TASK_ROWS = 50_000
_PAIRS = 1 << 21  # comparisons held in memory at once
#: Each byte value's bits, one in each byte of a 64-bit number.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view("<u8")[:, 0]


def simhash(text: str, words_per_shingle: int = 3) -> int:
    """64-bit fingerprint: a bit is set if over half of the shingles' XXH64 hashes have it."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) > words_per_shingle:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-words_per_shingle] + 1]).tolist()
        shingles = map(joined.__getitem__, map(slice, starts, ends[words_per_shingle - 1 :].tolist()))
    else:
        shingles = [joined]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    lanes = _LANES[hashes.astype(">u8").view(np.uint8)].reshape(-1, 8)
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)  # a byte counts to 255
    counts = sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes())


def fingerprint_column(words_per_shingle: int = 3):
    """A pandas UDF from text to its fingerprint as a signed long."""

    @F.pandas_udf("long")
    def fingerprints(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words_per_shingle) for t in text], dtype=np.uint64).astype(np.int64))

    return fingerprints


def _masks(bits: int) -> list[int]:
    """All pairs of five blocks of the set bits; single bits where fewer than five are left."""
    places = [1 << i for i in range(64) if bits >> i & 1]
    blocks = [sum(map(int, block)) for block in np.array_split(np.array(places, dtype=object), 5)]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> np.uint64(shift)
    return codes


def close_pairs(node: np.ndarray, codes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of codes within ``distance`` bits of each other, for codes sorted by node and Gray rank."""
    count = len(codes)
    first = np.concatenate([[0], np.flatnonzero(node[1:] != node[:-1]) + 1])  # where nodes start
    sizes = np.diff(np.append(first, count))
    runs_of = -(-sizes // _RUN)
    run_start = np.repeat(first, runs_of) + (np.arange(runs_of.sum()) - np.repeat(np.cumsum(runs_of) - runs_of, runs_of)) * _RUN
    run_end = np.minimum(run_start + _RUN, np.repeat(first + sizes, runs_of))
    either, every = np.bitwise_or.reduceat(codes, run_start), np.bitwise_and.reduceat(codes, run_start)
    shared = ~(either ^ every)  # bits on which the run agrees
    own_run = np.searchsorted(run_start, np.arange(count), side="right") - 1
    last_run = np.repeat(np.cumsum(runs_of), sizes)
    todo = last_run - own_run  # each code meets its own run and later ones of its node
    bounds = np.concatenate([[0], np.cumsum(todo)])
    at = 0
    while at < count:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _PAIRS // _RUN, side="right")) - 1)
        query = np.repeat(np.arange(at, to), todo[at:to])
        run = np.arange(len(query)) - np.repeat(bounds[at:to] - bounds[at], todo[at:to]) + own_run[query]
        differ = np.bitwise_count((codes[query] ^ every[run]) & shared[run])
        near = differ <= distance
        query, run, differ = query[near], run[near], differ[near]
        wide = run_end[run] - run_start[run]
        other = np.arange(wide.sum()) - np.repeat(np.cumsum(wide) - wide - run_start[run], wide)
        query, run, differ = np.repeat(query, wide), np.repeat(run, wide), np.repeat(differ, wide)
        rest = np.bitwise_count((codes[query] ^ codes[other]) & ~shared[run])
        linked = (differ + rest <= distance) & (other > query)
        yield query[linked], other[linked]
        at = to


def near_links(codes: DataFrame, distance: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``distance`` bits, for distinct ``code`` values.

    Within a node each code is linked to the first one it can reach, so links
    grow with the codes and not with the pairs.
    """
    if distance > 3:
        raise ValueError("the index holds for distances of three bits or fewer")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        value = rows["code"].to_numpy().astype(np.uint64)
        node = rows.groupby(["mask", "pattern"]).ngroup().to_numpy()
        order = np.lexsort((gray_rank(value), node))
        value, node = value[order], node[order]
        pairs = [*close_pairs(node, value, distance)]
        root = local_components(len(value), *(np.concatenate(side) for side in zip(*pairs, strict=True)))
        linked = root != np.arange(len(value))
        return pd.DataFrame({"a": value[linked].astype(np.int64), "b": value[root[linked]].astype(np.int64)})

    spark, found = codes.sparkSession, []
    nodes = codes.select("code", F.explode(F.array(*[F.lit(_signed(m)) for m in _masks((1 << 64) - 1)])).alias("mask"))
    level = {m: (1 << 64) - 1 & ~m for m in _masks((1 << 64) - 1)}  # masks in use and the bits they leave
    while True:
        rows = nodes.select("code", "mask", F.col("code").bitwiseAND(F.col("mask")).alias("pattern"))
        sizes = materialize(rows.groupBy("mask", "pattern").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"))
        fits = (F.col("size") <= _FULL) | F.lit(not any(level.values()))
        total, full = sizes.agg(F.sum(F.when(fits, F.col("size"))), F.count(F.when(~fits, 1))).first()
        tasks = max(1, -(-(total or 0) // _TASK_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))
        small = rows.join(sizes.filter(fits).drop("size"), ["mask", "pattern"])
        spread = F.pmod(F.xxhash64("mask", "pattern"), F.lit(tasks))
        found.append(materialize(small.groupBy(spread.alias("task")).applyInPandas(search, "a long, b long")))
        if not full:
            break
        below = {m: [m | deeper for deeper in _masks(rest)] for m, rest in level.items()}
        children = spark.createDataFrame([(_signed(m), _signed(c)) for m, cs in below.items() for c in set(cs)], "mask long, child long")
        large = rows.join(sizes.filter(~fits).drop("size"), ["mask", "pattern"]).select("code", "mask")
        nodes = large.join(F.broadcast(children), "mask").select("code", F.col("child").alias("mask")).distinct()
        level = {c: (1 << 64) - 1 & ~c for cs in below.values() for c in cs}
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    words_per_shingle: int = 3,
    distance: int = 3,
    carry: tuple[str, ...] = (),
    root: str | None = None,
) -> DataFrame:
    """Fingerprint each document and join those linked by close fingerprints.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (16 hexadecimal
    digits), ``component_id`` (smallest id reachable through links) and the
    ``carry`` columns. NULL texts and texts without words have fingerprint zero
    and are linked like others. A NULL id ranks above all others. An empty table
    gives no rows; repeated rows are linked as equal texts.

    Where ids repeat or are missing, components may share a ``component_id``. A
    column named by ``root`` tells them apart: a fingerprint of each component.
    """
    rows = materialize(
        docs.select(
            F.col(doc_id).alias("_id"),
            F.struct(F.lit(0), *carry).alias("_carry"),
            fingerprint_column(words_per_shingle)(F.coalesce(F.col(text), F.lit(""))).alias("code"),
        )
    )
    codes = materialize(rows.groupBy("code").agg(F.min("_id").alias("_first")))
    roots = components(near_links(codes.select("code"), distance)).withColumnRenamed("node", "code")
    placed = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    first = placed.groupBy("root").agg(F.min("_first").alias("component_id"))
    component = placed.join(first, "root").select("code", "component_id", "root")
    return rows.join(component, "code").select(
        F.col("_id").alias(doc_id),
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        "component_id",
        *[F.col("_carry")[c].alias(c) for c in carry],
        *([F.col("root").alias(root)] if root else []),
    )
