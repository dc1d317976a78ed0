"""Language identification by rank-order profiles.

A profile lists the most frequent n-grams (one to three letters, with word
borders) by rank. A document gets the language whose profile has the document's
own n-grams least out of place.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANKS = 300
UNKNOWN = "und"
_BLOCK = 1 << 20  # letters counted at once
_BORDER = 1  # stands for whatever is between words; no letter has this code


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, packed in 63 bits, and their counts; none without a letter."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letters = _is_letter()[codes]
    if not letters.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.where(letters, codes, _BORDER)
    codes = codes[np.concatenate([[True], letters[1:] | letters[:-1]])].astype(np.int64)  # one border between words
    found, counts = [], []
    for start in range(0, len(codes), _BLOCK):
        part = codes[start : start + _BLOCK + 2]
        one, two = part[:_BLOCK], (part[:-1] << 21 | part[1:])[:_BLOCK]
        three = (part[:-2] << 42 | part[1:-1] << 21 | part[2:])[:_BLOCK]
        grams, n = np.unique(np.concatenate([one[one != _BORDER], two, three]), return_counts=True)
        found.append(grams)
        counts.append(n)
    return (found[0], counts[0]) if len(found) == 1 else _added(found, counts)


def _added(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(np.concatenate(grams), return_inverse=True)
    return distinct, np.bincount(place, weights=np.concatenate(counts)).astype(np.int64)


def learn_profiles(docs: DataFrame, lang: str = "lang", text: str = "text", ranks: int = RANKS) -> dict[str, np.ndarray]:
    """The ``ranks`` most frequent n-grams of each language, most frequent first.

    All rows count, but those without a text or language. The result has
    ``ranks`` numbers for each language named in the data.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, held = defaultdict(lambda: ([], [])), 0
            for language, body in zip(batch["_lang"], batch["_text"], strict=True):
                for kept, part in zip(found[language], ngram_counts(body), strict=True):
                    kept.append(part)
                held += len(found[language][0][-1])
                if held > _BLOCK:  # add up what the texts since the last time had
                    for kept in found.values():
                        gram, n = _added(*kept)
                        kept[0][:], kept[1][:] = [gram], [n]
                    held = 0
            for language, (grams, counts) in found.items():
                gram, n = _added(grams, counts)
                yield pd.DataFrame({"_lang": language, "gram": gram, "n": n})

    labelled = docs.select(F.col(lang).alias("_lang"), F.col(text).alias("_text")).dropna()
    counted = labelled.mapInPandas(count, "_lang string, gram long, n long").groupBy("_lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("_lang").orderBy(F.desc("n"), "gram"))
    profiles = defaultdict(list)
    for row in sorted(counted.withColumn("rank", rank).filter(F.col("rank") <= ranks).collect(), key=lambda r: (r["_lang"], r["rank"])):
        profiles[row["_lang"]].append(row["gram"])
    return {language: np.array(grams) for language, grams in profiles.items()}


def nearest(profiles: dict[str, np.ndarray], ranks: int = RANKS) -> Callable[[Column], Column]:
    """A function from a text column to ``lang_pred`` and ``lang_score`` (1: every n-gram in place, 0: none known).

    Texts without a letter get ``und`` and 0, as do all texts when there are no
    profiles. Between equally near languages the first by name wins.
    """
    names = sorted(profiles)
    sorted_grams = [(np.sort(profiles[n]), np.argsort(profiles[n])) for n in names]

    @F.pandas_udf("lang_pred string, lang_score double")
    def find(texts: pd.Series) -> pd.DataFrame:
        out = []
        for body in texts:
            grams, counts = ngram_counts(body)
            top = grams[np.lexsort((grams, -counts))[:ranks]]
            best, least = UNKNOWN, ranks * len(top)
            for name, (known, rank) in zip(names, sorted_grams, strict=True):
                at = np.minimum(np.searchsorted(known, top), len(known) - 1)
                away = np.where(known[at] == top, np.abs(rank[at] - np.arange(len(top))), ranks).sum()
                if away < least or best == UNKNOWN and len(top):
                    best, least = name, away
            out.append((best, 1 - least / (ranks * len(top)) if len(top) else 0.0))
        return pd.DataFrame(out, columns=["lang_pred", "lang_score"])

    return find


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add the results of ``nearest``, in place of columns of the same name; NULL texts count as empty."""
    found = docs.withColumn("_nearest", nearest(profiles)(F.coalesce(F.col(text), F.lit(""))))
    return found.withColumns({name: F.col("_nearest")[name] for name in ("lang_pred", "lang_score")}).drop("_nearest")
