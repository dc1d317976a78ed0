"""Near-duplicate embeddings by an inverted multi-index.

Vectors are scaled to length one and cut in halves. Each half has a codebook of
its own, and a vector lies in the cell of its two nearest codes. A query visits
cells in the order of the summed distances to their codes; how many are visited
is set so that the target share of vectors right at the similarity threshold
is reached. All vectors met are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.components import components, local_components
from tavola.operators.materialize import materialize

SAMPLE = 20_000  # vectors the codebooks are fitted on, at most
_CHUNK = 2048  # queries and members compared in one group
_CELL_ROWS = 32  # vectors per cell the codebooks' size aims at, evenly spread


def _squared(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ codes.T + (codes**2).sum(1), 0)


def _fit(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """k-means, started from points drawn with a fixed seed."""
    codes = points[np.random.default_rng(0).choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = _squared(points, codes).argmin(1)
        counts = np.bincount(nearest, minlength=len(codes))
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, points)
        codes = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], codes)
    return codes


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of the two halves and the number of cells a query visits."""

    left: np.ndarray
    right: np.ndarray
    visits: int

    @classmethod
    def fit(cls, sample: np.ndarray, codes: int, threshold: float, recall: float) -> MultiIndex:
        """Fit on unit vectors; copies turned away to the threshold tell how many visits reach the target recall."""
        half = sample.shape[1] // 2
        index = cls(_fit(sample[:, :half], codes), _fit(sample[:, half:], codes), 0)
        some, random = sample[:2000], np.random.default_rng(1)
        turn = random.normal(size=some.shape)
        turn -= (turn * some).sum(1)[:, None] * some
        turn /= np.maximum(np.linalg.norm(turn, axis=1), 1e-12)[:, None]
        moved = threshold * some + np.sqrt(1 - threshold**2) * turn
        a, b = index.distances(some)
        cell = index.cells(moved)
        own = a[np.arange(len(some)), cell // len(index.right)] + b[np.arange(len(some)), cell % len(index.right)]
        before = np.array([(x[:, None] + y < d).sum() for x, y, d in zip(a, b, own, strict=True)])
        return cls(index.left, index.right, int(np.quantile(before, recall, method="higher")) + 1)

    def distances(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = unit.shape[1] // 2
        return _squared(unit[:, :half], self.left), _squared(unit[:, half:], self.right)

    def cells(self, unit: np.ndarray) -> np.ndarray:
        a, b = self.distances(unit)
        return a.argmin(1) * len(self.right) + b.argmin(1)

    def visited(self, unit: np.ndarray) -> np.ndarray:
        """The nearest cells of each vector.

        The n nearest pairs of codes lie where the product of both ranks is at
        most n, so only these pairs are looked at.
        """
        a, b = self.distances(unit)
        i, j = a.argsort(1, kind="stable"), b.argsort(1, kind="stable")
        pairs = [(x, y) for x in range(i.shape[1]) for y in range(min(j.shape[1], self.visits // (x + 1)))]
        x, y = np.array(pairs).T
        sums = np.take_along_axis(a, i, 1)[:, x] + np.take_along_axis(b, j, 1)[:, y]
        first = np.argsort(sums, axis=1, kind="stable")[:, : self.visits]
        return np.take_along_axis(i, x[first], 1) * len(self.right) + np.take_along_axis(j, y[first], 1)


def _unit(vectors: pd.Series) -> np.ndarray:
    raw = np.stack(vectors.to_numpy()).astype(np.float64)
    return raw / np.linalg.norm(raw, axis=1)[:, None]


def near_duplicates(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    threshold: float = 0.98,
    recall: float = 0.999,
) -> DataFrame:
    """Link vectors of the same label with a cosine of at least ``threshold``.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable) and ``kept`` (the id
    is the smallest). Vectors that are NULL, zero or hold NULL or non-finite
    numbers, and those without a label, have no links. All vectors have the same
    length; copies are compared once and counted as often as they occur.
    """
    rows = vectors.select(F.col(vec_id).alias("_id"), F.col(label).alias("_label"), F.col(embedding).alias("_vector"))
    finite = F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("_vector", lambda x: x != 0)
    usable = rows.filter(F.col("_label").isNotNull() & finite)
    distinct = materialize(usable.groupBy("_label", "_vector").agg(F.min("_id").alias("_id"), F.count(F.lit(1)).alias("_n")).withColumn("_node", F.monotonically_increasing_id()))
    count = distinct.count()
    alone = rows.select(F.col("_id").alias(vec_id), F.lit(0).cast("long").alias("n_links"), F.col("_id").alias("component_id"), F.lit(True).alias("kept"))
    if not count:
        return alone

    sample = distinct.select("_vector").orderBy(F.xxhash64("_vector")).limit(SAMPLE).toPandas()["_vector"]
    index = MultiIndex.fit(_unit(sample), int(np.clip(np.sqrt(count / _CELL_ROWS), 4, 512)), threshold, recall)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            unit = _unit(batch["_vector"])
            for start in range(0, len(batch), 1000):
                part, own = batch.iloc[start : start + 1000], unit[start : start + 1000]
                yield part.assign(cells=[*index.visited(own)], own=index.cells(own))

    placed = materialize(distinct.mapInPandas(place, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in distinct.schema)}, cells array<long>, own long"))
    queries = placed.select("_label", F.explode("cells").alias("cell"), "_node", "_n", "_vector", "own", F.lit(None).cast("array<long>").alias("cells"))
    members = placed.select("_label", F.col("own").alias("cell"), "_node", "_n", "_vector", "own", "cells")
    key = ["_label", "cell"]
    met = members.groupBy(*key).agg(F.count(F.lit(1)).alias("_m")).join(queries.groupBy(*key).agg(F.count(F.lit(1)).alias("_q")), key).filter("_q > 1")
    chunks = materialize(met.select(*key, F.ceil(F.col("_m") / _CHUNK).alias("_ms"), F.ceil(F.col("_q") / _CHUNK).alias("_qs")))

    def dealt(side: DataFrame, own: str, other: str, is_member: bool) -> DataFrame:
        """Each row in its own chunk, once for every chunk of the other side."""
        mine, theirs = F.pmod(F.xxhash64("_node"), F.col(own)), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        spread = side.join(chunks, key).select(*key, mine.alias(own), theirs.alias(other), "_node", "_n", "_vector", "own", "cells", F.lit(is_member).alias("member"))
        return spread.select(*key, "_ms", "_qs", "_node", "_n", "_vector", "own", "cells", "member")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        member = group["member"].to_numpy()
        unit, node, n = _unit(group["_vector"]), group["_node"].to_numpy(), group["_n"].to_numpy()
        linked = unit[~member] @ unit[member].T >= threshold
        linked &= node[~member][:, None] != node[member]
        q, m = np.nonzero(linked)
        # A member's own search counts those whose cell it visits, so it is given the others here.
        sources, visited, given = group["own"].to_numpy()[~member], group["cells"].to_numpy()[member], np.zeros(member.sum(), np.int64)
        for at in np.unique(m):
            near = linked[:, at]
            given[at] = n[~member][near][~np.isin(sources[near], visited[at])].sum()
        names, place = np.unique(node, return_inverse=True)
        root = local_components(len(names), place[~member][q], place[member][m])
        found = pd.DataFrame({"_node": node[~member], "links": linked @ n[member], "root": names[root[place[~member]]]})
        joined = pd.DataFrame({"_node": node[member], "links": given, "root": names[root[place[member]]]})
        return pd.concat([found[found["links"] > 0], joined[(joined["links"] > 0) | (joined["_node"] != joined["root"])]])

    both = dealt(queries, "_qs", "_ms", False).unionByName(dealt(members, "_ms", "_qs", True))
    found = materialize(both.groupBy(*key, "_ms", "_qs").applyInPandas(compare, "_node long, links long, root long"))
    links = found.groupBy("_node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("_node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "_node")
    known = distinct.join(links, "_node", "left").join(roots, "_node", "left").withColumn("root", F.coalesce("root", "_node"))
    known = materialize(known)
    first = known.groupBy("root").agg(F.min("_id").alias("component_id"))
    result = known.join(first, "root").select("_label", "_vector", (F.coalesce("links", F.lit(0)) + F.col("_n") - 1).alias("n_links"), "component_id")
    return rows.join(result, ["_label", "_vector"], "left").select(
        F.col("_id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("_id"), F.lit(True)).alias("kept"),
    )
