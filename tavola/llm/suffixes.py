"""Suffix sorting in two stages, and common prefixes of neighbours.

Only suffixes that are smaller than their successor are sorted directly. All
others follow from them in one scan over buckets by first byte: a suffix that is
larger than its successor has its place behind those found before it. The
scan handles a bucket at a time with whole-array operations.
"""

from __future__ import annotations

import numpy as np


def leading_words(text: np.ndarray, spare: int) -> np.ndarray:
    """The eight bytes from each position on as one number; ``spare`` zero bytes follow the text."""
    words = np.concatenate([text, np.zeros(spare + 8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        words = words[:-width] << np.uint64(8 * width) | words[width:]
    return words


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last one is not."""
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    at = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(at[::-1])[::-1]] > 0  # a run of equal bytes goes by what ends it


def sort_suffixes(text: np.ndarray, words: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes at ``wanted`` positions by their first ``depth`` bytes.

    A wanted suffix that is larger than its successor needs that one wanted too.
    """
    small = smaller_than_next(text)
    direct = np.flatnonzero(wanted & small)
    direct = direct[np.argsort(words[direct], kind="stable")]
    same = words[direct][1:] == words[direct][:-1]
    for skip in range(8, depth, 8):
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
        if not len(tied):
            break
        group = np.cumsum(np.append(True, ~same))[tied]
        key = words[direct[tied] + skip]
        order = np.lexsort((key, group))
        direct[tied] = direct[tied][order]
        group, key = group[order], key[order]
        equal = (group[1:] == group[:-1]) & (key[1:] == key[:-1])
        same = np.zeros_like(same)
        same[tied[:-1][equal]] = True
    induced = np.append(False, wanted & ~small)  # shifted by one, so that position -1 reads as False
    starts = np.searchsorted(text[direct], np.arange(257))
    waiting, out = [[] for _ in range(256)], []
    if len(text) and wanted[-1]:  # only the end of the text follows it, which is smaller than all else
        waiting[text[-1]].append(np.array([len(text) - 1]))
    for byte in range(256):
        level = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        bucket = [level]
        while len(level):
            level = level[induced[level]] - 1
            level = level[text[level] == byte]
            bucket.append(level)
        bucket.append(direct[starts[byte] : starts[byte + 1]])
        whole = np.concatenate(bucket)
        out.append(whole)
        before = whole[induced[whole]] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        for part in np.split(before, np.flatnonzero(np.diff(text[before])) + 1):
            if len(part):
                waiting[text[part[0]]].append(part)
    return np.concatenate(out)


def shares_prefix(words: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix but the first has ``length`` bytes (8 or more) in common with the one before it."""
    same = np.arange(1, len(suffixes))
    for skip in [*range(0, length - 8, 8), length - 8]:
        same = same[words[suffixes[same] + skip] == words[suffixes[same - 1] + skip]]
    out = np.zeros(max(0, len(suffixes) - 1), bool)
    out[same - 1] = True
    return out
