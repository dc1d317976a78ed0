"""Periodic runs of words, and texts in which each run keeps its first period only.

A run is a stretch of words with a smallest period p (words p apart are equal)
that spans at least three periods and 24 words and that no neighbouring word
extends. In a run, p words before its end are equal to those p further on, so
for each p a grid of positions, as far apart as the shortest such stretch is
long, meets every run; the grids of all p together have n log n positions.
Where the words at a grid position and p further on are equal, their longest
common extensions to both sides give the run.

Common extensions are first compared word by word, 31 at most. Longer ones are
read from the samples of a difference cover: from any two positions, equally
many steps lead to a sample on both sides. The suffixes that start at samples
are sorted, and the least common prefix between neighbours in that order, from
a sparse table, is the extension. Only texts with longer ones need the sorting.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.words import slices

LEAST_PERIODS = 3
LEAST_WORDS = 24
# Every difference modulo 31 is that of two of these numbers.
MODULUS, COVER = 31, (1, 5, 11, 24, 25, 27)
_SUBTRAHEND = np.array([next(a for a in COVER if (a + d) % MODULUS in COVER) for d in range(MODULUS)])
_PAIRS = 4_000_000  # pairs of positions extended together
_SLICE = 2_000_000  # characters searched together
_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class SampledSuffixes:
    """The suffixes at given samples, sorted, with a sparse table over the common prefixes of neighbours.

    ``words`` are numbers below 2^32. Each text ends in a number of its own;
    ``samples`` are all positions of some texts that the cover holds, in order.
    """

    def __init__(self, words: np.ndarray, samples: np.ndarray) -> None:
        size = len(samples)
        self.number = np.full(len(words) + MODULUS, size)
        self.number[samples] = np.arange(size)
        padded = np.concatenate([words, np.zeros(MODULUS, words.dtype)]).astype(">u4")  # sorts as bytes
        blocks = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, MODULUS)[samples])
        names = [np.unique(blocks.view(f"S{4 * MODULUS}")[:, 0], return_inverse=True)[1]]
        later = [np.append(self.number[samples + MODULUS], size)]  # the sample right after a block; ``size`` is none
        while names[-1].max(initial=0) + 1 < size:  # name blocks of twice the length by their two halves
            halves = names[-1] * (size + 1) + np.append(names[-1] + 1, 0)[later[-1][:-1]]
            names.append(np.unique(halves, return_inverse=True)[1])
            later.append(later[-1][later[-1]])
        self.rank = names[-1]
        order = np.argsort(self.rank)
        left, right = order[:-1], order[1:]
        shared = np.zeros(len(left), np.int64)
        for level in range(len(names) - 1, -1, -1):  # equal blocks never reach a text's end
            same = names[level][left] == names[level][right]
            shared[same] += MODULUS << level
            left, right = np.where(same, later[level][left], left), np.where(same, later[level][right], right)
        shared += (blocks[left] != blocks[right]).argmax(axis=1)
        self.least = [shared]
        for half in (1 << i for i in range(len(shared).bit_length() - 1)):
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at pairs of different samples, given as positions."""
        ranks = np.sort([self.rank[self.number[left]], self.rank[self.number[right]]], axis=0)
        levels = np.frexp(ranks[1] - ranks[0])[1] - 1
        out = np.zeros(len(left), np.int64)
        for level in np.unique(levels):
            at = levels == level
            out[at] = np.minimum(self.least[level][ranks[0, at]], self.least[level][ranks[1, at] - (1 << int(level))])
        return out


class Extensions:
    """Common prefixes of any two suffixes of texts; ``owner`` numbers the text of each word."""

    def __init__(self, words: np.ndarray, owner: np.ndarray) -> None:
        self.words, self.owner = words, owner
        self.sorted = np.zeros(owner.max(initial=0) + 1, bool)
        self.suffixes: SampledSuffixes | None = None

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        length, live = np.zeros(len(left), np.int64), np.arange(len(left))
        for step in range(MODULUS):
            live = live[self.words[left[live] + step] == self.words[right[live] + step]]
            length[live] = step + 1
        if len(live):
            left, right = left[live], right[live]
            texts = np.unique(self.owner[left])
            if not self.sorted[texts].all():
                self.sorted[texts] = True
                held = np.flatnonzero(self.sorted[self.owner])
                self.suffixes = SampledSuffixes(self.words, held[np.isin(held % MODULUS, COVER)])
            steps = (_SUBTRAHEND[(right - left) % MODULUS] - left) % MODULUS
            length[live] = steps + self.suffixes.common(left + steps, right + steps)
        return length


def find_runs(words: np.ndarray, owner: np.ndarray, longest: int) -> np.ndarray:
    """Rows of start, length and period, by start and period.

    ``words`` begin with a number that occurs once, and so does each text end.
    ``owner`` numbers the text of each word but the first; ``longest`` is the
    number of words of the longest text.
    """
    size = len(words)
    forward = Extensions(words, np.append(owner[:1], owner))
    backward = Extensions(words[::-1], np.append(owner, owner[-1:])[::-1])  # there each text ends where it starts
    found, held, pairs = [np.zeros((0, 3), np.int64)], [], 0
    last = longest // LEAST_PERIODS
    for period in range(1, last + 1):
        step = max(LEAST_WORDS, LEAST_PERIODS * period) - period
        at = np.flatnonzero(words[:-period:step] == words[period::step]) * step
        held.append((at, np.full(len(at), period)))
        pairs += len(at)
        if pairs > _PAIRS or period == last:
            at, periods = map(np.concatenate, zip(*held, strict=True))
            inside = owner[at - 1] == owner[at + periods - 1]
            at, periods = at[inside], periods[inside]
            before = backward.common(size - at, size - at - periods)
            lengths = before + forward.common(at, at + periods) + periods
            long = lengths >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
            found.append(np.unique(np.stack([at - before, lengths, periods], axis=1)[long], axis=0))
            held, pairs = [], 0
    runs = np.unique(np.concatenate(found), axis=0)
    first = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]  # others are multiples of its period
    runs = runs[first]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _search(texts: list[str]) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without their repetitions."""
    numbers: defaultdict[bytes, int] = defaultdict(count(len(texts) + 1).__next__)
    split = [text.encode().split() for text in texts]  # splits bytes at ASCII white space only
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    starts = 1 + np.cumsum(lengths + 1) - lengths - 1
    words = np.zeros(len(texts) + lengths.sum() + 1, np.int64)
    for i, (start, row) in enumerate(zip(starts.tolist(), split, strict=True)):
        words[start : start + len(row)] = np.fromiter(map(numbers.__getitem__, row), np.int64, len(row))
        words[start + len(row)] = i + 1
    owner = np.repeat(np.arange(len(texts)), lengths + 1)
    runs = find_runs(words, owner, int(lengths.max(initial=0)))
    of = owner[runs[:, 0] - 1]
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(dropped) > 0
    for i in np.unique(of).tolist():
        split[i] = [w for w, drop in zip(split[i], dropped[starts[i] :].tolist(), strict=False) if not drop]
    columns = [pa.array(c) for c in (runs[:, 0] - starts[of], runs[:, 1], runs[:, 2])]
    bounds = pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32())
    listed = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
    return listed, pa.array([b" ".join(row).decode() for row in split], pa.string())


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``runs`` of each text, by start and period, and ``collapsed``: its words joined by one space, without repetitions.

    A word goes if any run holds it after that run's first period. A run's
    ``start`` is the number of words before it. A NULL text counts as empty and
    has no run; rows are independent, so ids may repeat or be missing.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["_text"].to_pylist()
            for part in slices(texts, _SLICE):
                yield pa.record_batch([batch["_id"][part.start : part.stop], *_search(texts[part])], ["_id", "runs", "collapsed"])

    body = docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    kind = body.schema["_id"].dataType.simpleString()
    return body.mapInArrow(search, f"_id {kind}, runs {_RUNS}, collapsed string").withColumnRenamed("_id", doc_id)


def strongest(runs: str) -> Column:
    """Of a column of runs the one with most periods, the first and then shortest-period one of several; NULL without runs."""
    whole, part = "r.length div r.period", "(r.length % r.period) / double(r.period)"  # exact where one quotient would round
    best = f"array_max(transform({runs}, r -> struct({whole}, {part}, -r.start as at, -r.period as p, r.length as n)))"
    return F.expr(f"transform(array({best}), b -> if(b is null, null, struct(-b.at as start, b.n as length, -b.p as period)))[0]")
