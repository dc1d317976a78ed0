"""Choose training documents by importance resampling.

Two generative models over hashed words and word pairs are counted: one over
trusted texts, one over the whole corpus. A document's importance is the log
ratio of its probabilities under them. Adding Gumbel noise and taking the k
greatest sums draws k documents without replacement, in proportion to their
importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.words import hashed_words, pair_hashes, text_sums
from tavola.operators.materialize import materialize

BUCKETS = 1 << 17  # the first half for words, the second for pairs, which are mostly rare
LENGTH = 1000
MOST_LABELS = 200_000
_BINS = 1024


def _buckets(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Number of n-grams of each text, and their buckets; the pair of a text's first word has an empty left side."""
    lengths, word, hashes = hashed_words(texts)
    first = np.cumsum(lengths)[lengths > 0] - lengths[lengths > 0]
    previous = np.concatenate([[0], word[:-1]])[: len(word)]
    previous[first] = 0
    both = np.stack([hashes[word], pair_hashes(hashes[previous], hashes[word])], axis=1) % np.uint64(BUCKETS // 2)
    return 2 * lengths, (both.astype(np.int64) + [0, BUCKETS // 2]).ravel()


def learn_ratios(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """Log ratio of each bucket's frequency in trusted texts to that in all texts.

    ``trusted`` lists ids; ``MOST_LABELS`` of them at most are used, chosen by a
    hash. All texts count for the corpus. Half an n-gram is added to each bucket.
    """
    # At most MOST_LABELS ids, a few MB, so they can be sent to every task and no text is shuffled.
    ids = trusted.select(F.col(doc_id).alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(MOST_LABELS)
    body = docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    marked = body.join(F.broadcast(ids.withColumn("_trusted", F.lit(True))), "_id", "left").select("_text", F.col("_trusted").isNotNull().alias("_trusted"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            lengths, bucket = _buckets(batch["_text"])
            total[0] += np.bincount(bucket, minlength=BUCKETS)
            total[1] += np.bincount(bucket[np.repeat(batch["_trusted"].to_numpy(bool), lengths)], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "corpus": total[0], "trusted": total[1]})

    counts = marked.mapInPandas(count, "bucket int, corpus long, trusted long").groupBy("bucket").agg(F.sum("corpus"), F.sum("trusted"))
    table = np.zeros((BUCKETS, 2)) + 0.5
    for bucket, corpus, good in counts.collect():  # one row per bucket
        table[bucket] += corpus, good
    corpus, good = np.log(table / table.sum(axis=0)).T
    return good - corpus


def top_k_threshold(rows: DataFrame, key: str, k: int) -> float:
    """The k-th greatest value, found by counting values in ever narrower bins; infinite for k = 0."""
    low, high, count = rows.agg(F.min(key), F.max(key), F.count(key)).first()
    if k <= 0 or not count:
        return float("inf")
    if k >= count:
        return low
    above = 0  # values over the range at hand
    while low < high:
        width = (high - low) / _BINS
        if low + width <= low:
            width = high - low
        at = F.least(F.floor((F.col(key) - low) / width), F.lit(_BINS - 1))
        inside = rows.filter(F.col(key).between(low, high))
        bins = inside.groupBy(at.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).collect()
        for row in sorted(bins, key=lambda r: -r["bin"]):
            if above + row["n"] >= k:
                break
            above += row["n"]
        if (row["low"], row["high"]) == (low, high):  # neighbouring numbers
            return high if rows.filter(F.col(key) >= high).count() >= k else low
        low, high = row["low"], row["high"]
    return low


def resample(docs: DataFrame, ratios: np.ndarray, share: float, doc_id: str = "doc_id", text: str = "text", seed: int = 7) -> DataFrame:
    """Weigh all documents and keep a ``share`` of them.

    Returns one row per row of ``docs``: the id, ``importance``, ``sampling_key``
    (with noise that depends on id, text and seed alone) and ``kept``. Texts
    count as if they had ``LENGTH`` n-grams, so that length alone is no merit. NULL
    texts and those without words have no importance and are never kept. Repeated
    rows have equal keys and share their fate.
    """

    @F.pandas_udf("double")
    def importance(texts: pd.Series) -> pd.Series:
        lengths, bucket = _buckets(texts)
        return pd.Series(np.where(lengths > 0, text_sums(ratios[bucket], lengths) * LENGTH / np.maximum(lengths, 1), np.nan))

    body = F.coalesce(F.col(text), F.lit(""))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, body), 11) + 0.5) / float(1 << 53)
    weighed = docs.select(F.col(doc_id), F.nanvl(importance(body), F.lit(None)).alias("importance"), (-F.log(-F.log(uniform))).alias("noise"))
    rows = materialize(weighed.select(doc_id, "importance", (F.col("importance") + F.col("noise")).alias("sampling_key")))
    least = top_k_threshold(rows, "sampling_key", round(share * rows.count()))
    return rows.withColumn("kept", F.coalesce(F.col("sampling_key") >= least, F.lit(False)))
