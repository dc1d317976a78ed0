"""Words of many texts as flat arrays of hashes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import xxhash

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def hashed_words(texts: Iterable[str], end: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case A-Z, split at ASCII white space and hash.

    Returns each text's number of words, the place of each word among the
    distinct ones, and these ones' 64-bit hashes. With ``end`` every text closes
    with an end token, whose place is 0; no word equals it.
    """
    places: defaultdict[bytes, int] = defaultdict(count().__next__)
    places[b""]
    closing = [b""] if end else []
    rows = [np.fromiter(map(places.__getitem__, text.encode().lower().split() + closing), np.int64) for text in texts]
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, places), np.uint64, len(places))
    return lengths, np.concatenate(rows) if rows else np.zeros(0, np.int64), hashes


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of word hashes."""
    mixed = (left ^ left >> np.uint64(29)) * _SPREAD + right
    return (mixed ^ mixed >> np.uint64(32)) * _SPREAD


def text_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of consecutive values per text, where texts may have none."""
    return np.bincount(np.repeat(np.arange(len(lengths)), lengths), weights=values, minlength=len(lengths))


def slices(texts: list[str], size: int) -> Iterator[slice]:
    """Cut a list of texts into stretches of about ``size`` characters."""
    start = held = 0
    for end, text in enumerate(texts, 1):
        held += len(text)
        if held > size or end == len(texts):
            yield slice(start, end)
            start, held = end, 0
