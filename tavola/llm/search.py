"""The best documents for each of a set of queries, from an index in strata of equal length.

A document's score for a term depends on how often the term occurs in it and on
its length, rounded to a whole normaliser. Documents with the same normaliser
form a stratum, in which the score depends on the count alone: postings are
ordered by stratum, term and count, and each score is worked out once for all
documents that share the three. The greatest count of each term bounds the
scores in a stratum. A query visits strata from the highest bound downwards,
until none can reach the documents already found.

Strata are spread over the cluster in the order of their normalisers; a large
one is divided between tasks. Every task returns its best documents for each
query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.words import slices
from tavola.operators.materialize import materialize

QUERIES = 2000  # queries answered in one pass over the documents
_SLICE = 2_000_000  # characters read together
_POSTINGS = 4_000_000  # postings indexed together
_VISIT = 50_000  # postings scored together
# Digits, ASCII letters in lower case and all bytes of other characters; the rest divides terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in their order."""
    return (text or "").encode().translate(_TERM_BYTES).split()


class _Numbers(dict):
    """Numbers of known terms, from 1; 0 for all others."""

    def __missing__(self, term: bytes) -> int:
        return 0


def count_terms(docs: DataFrame, numbers: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """Each document's number of terms, and which of the numbered ones it holds how often."""
    width = len(numbers) + 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Numbers(numbers)
        for batch in batches:
            texts = batch["_text"].to_pylist()
            for part in slices(texts, _SLICE):
                words = [terms_of(text) for text in texts[part]]
                lengths = np.fromiter(map(len, words), np.int64, len(words))
                found = np.concatenate([np.fromiter(map(known.__getitem__, row), np.int64, len(row)) for row in words])
                keys = (np.repeat(np.arange(len(words)), lengths) * width + found)[found > 0]
                keys, counts = np.unique(keys, return_counts=True)
                bounds = pa.array(np.searchsorted(keys, np.arange(len(words) + 1) * width), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(v, pa.int32())) for v in (keys % width, counts)]
                yield pa.record_batch([batch["_id"][part.start : part.stop], pa.array(lengths), *lists], ["_id", "n", "terms", "counts"])

    body = docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    return body.mapInArrow(rows, f"_id {body.schema['_id'].dataType.simpleString()}, n long, terms array<int>, counts array<int>")


class Strata:
    """An index over some documents; ``weights`` holds the weight of each term number."""

    def __init__(self, table: pa.Table, weights: np.ndarray) -> None:
        self.ids = table["_id"].combine_chunks()
        self.place = np.empty(len(self.ids), np.int64)  # in the order of ids, missing ones last
        self.place[pc.sort_indices(self.ids).to_numpy()] = np.arange(len(self.ids))
        normaliser = table["m"].to_numpy()
        self.strata, stratum = np.unique(normaliser, return_inverse=True)
        self.width = len(weights)
        sizes = pc.list_value_length(table["terms"]).to_numpy()
        docs = np.repeat(np.arange(len(sizes)), sizes)
        terms, counts = (pc.list_flatten(table[c]).to_numpy().astype(np.int64) for c in ("terms", "counts"))
        keys = stratum[docs] * self.width + terms
        order = np.lexsort([counts, keys])
        self.docs, keys, counts = docs[order], keys[order], counts[order]
        # One score for all postings with the same stratum, term and count.
        first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (counts[1:] != counts[:-1])))
        count, of = counts[first], self.strata[keys[first] // self.width]
        once = weights[keys[first] % self.width] * ((1_000_000_000 * count) // (1000 * count + 20 * of))
        self.scores = np.repeat(once, np.diff(np.append(first, len(keys))))
        self.keys, self.starts = np.unique(keys, return_index=True)
        self.ends = np.append(self.starts[1:], len(keys))

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents with a score of ``least`` or more, and their scores, best first."""
        wanted = (np.arange(len(self.strata))[:, None] * self.width + terms).ravel()
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        held = self.keys[at] == wanted
        bounds = np.where(held, self.scores[self.ends[at] - 1], 0).reshape(-1, len(terms)).sum(axis=1)
        sizes = np.where(held, self.ends[at] - self.starts[at], 0).reshape(-1, len(terms))
        order = np.argsort(-bounds, kind="stable")
        visits = np.cumsum(sizes.sum(axis=1)[order]) // _VISIT
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for visit in np.unique(visits):
            strata = order[(visits == visit) & (bounds[order] >= least)]
            if not len(strata):
                break
            parts, lengths = at.reshape(-1, len(terms))[strata].ravel(), sizes[strata].ravel()
            postings = np.repeat(self.starts[parts] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            total = np.zeros(len(self.ids), np.int64)
            np.add.at(total, self.docs[postings], self.scores[postings])
            new = np.flatnonzero(total >= least)
            docs, scores = np.append(docs, new), np.append(scores, total[new])
            top = np.lexsort([self.place[docs], -scores])[:k]
            docs, scores = docs[top], scores[top]
            if len(docs) == k:
                least = int(scores[-1])
        return docs, scores


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches until they hold enough postings for an index."""
    held, postings = [], 0
    for batch in batches:
        held.append(batch)
        postings += len(batch["terms"].flatten())
        if postings > _POSTINGS:
            yield pa.Table.from_batches(held)
            held, postings = [], 0
    if postings:
        yield pa.Table.from_batches(held)


def _answer(docs: DataFrame, queries: pa.Table, k: int, doc_id: str, text: str) -> DataFrame:
    """Answer queries that are few enough to be held by every task."""
    asked = [sorted({*terms_of(text)}) for text in queries["_text"].to_pylist()]
    numbers = {term: i for i, term in enumerate(sorted({t for terms in asked for t in terms}), 1)}
    items = [np.array([numbers[t] for t in terms], np.int64) for terms in asked]
    names = queries["_item"].combine_chunks()
    counted = materialize(count_terms(docs, numbers, doc_id, text))
    size, total = counted.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*"))
    weights = np.zeros(len(numbers) + 1, np.int64)
    for term, holders in holding.collect():  # terms of the queries only
        weights[term] = math.floor(1000 * math.log((2 * size + 2) / (2 * holders + 1)))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(items), np.int64)
        for table in _blocks(batches):
            index = Strata(table, weights)
            for item, terms in enumerate(items):
                if len(terms):
                    found, scores = index.best(terms, k, int(least[item]))
                    if len(found) == k:
                        least[item] = scores[-1]
                    number = np.full(len(found), item)
                    columns = [pa.array(number), names.take(pa.array(number)), index.ids.take(pa.array(found)), pa.array(scores)]
                    yield pa.record_batch(columns, ["_number", "_item", "_id", "score"])

    placed = counted.filter("size(terms) > 0").withColumns(
        {"m": F.expr(f"50 + (50 * n * {size}L) div {max(total, 1)}L"), "_row": F.monotonically_increasing_id()}
    )
    spread = placed.repartitionByRange("m", "_row").select("_id", "m", "terms", "counts")
    kinds = [docs.sparkSession.createDataFrame(queries).schema["_item"], counted.schema["_id"]]
    schema = ", ".join(["_number long", *(f"{f.name} {f.dataType.simpleString()}" for f in kinds), "score long"])
    order = Window.partitionBy("_number").orderBy(F.desc("score"), F.asc_nulls_last("_id"))
    return spread.mapInArrow(best, schema).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(
    docs: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``k`` documents that score highest for each row of ``queries``: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Equal scores are ranked by ascending document id, missing ones last; only
    scores above 0 count. A missing text has no terms, so it is never found and
    finds nothing. Rows of ``queries`` with the same id are answered each for
    itself. Queries are taken ``QUERIES`` at a time, with one pass over the
    documents for each block.
    """
    blocks = max(1, -(-queries.count() // QUERIES))
    numbered = queries.select(F.col(item_id).alias("_item"), F.col(item_text).alias("_text"), F.monotonically_increasing_id().alias("_row"))
    stored = materialize(numbered.withColumn("_block", F.col("_row") % blocks))
    answers = [
        _answer(docs, stored.filter(F.col("_block") == block).select("_item", "_text").toArrow(), k, doc_id, text) for block in range(blocks)
    ]
    found = reduce(DataFrame.unionAll, answers)
    return found.select(F.col("_item").alias(item_id), "rank", F.col("_id").alias(doc_id), "score")
