"""Connected components of links, in one task's memory and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.operators.materialize import materialize


def local_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest reachable number of each of ``count`` nodes, given links between them."""
    labels = np.arange(count)
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def components(links: DataFrame) -> DataFrame:
    """Per linked node the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b``; nodes without links have no row in
    the result (``node``, ``root``). Each pass links every node's greater
    neighbours, then its smaller ones, to the smallest node around it, until all
    links form stars. Minima are taken before rows are shuffled and joins on a
    much linked node can be split, so a node may have any number of links.
    """
    stars = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("root"))
        up = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("root"))
        down = up.join(least, "a").filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        stars = materialize(down.unionByName(least.select("a", F.col("root").alias("b"))).distinct())
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
