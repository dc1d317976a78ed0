"""Remove passages that occur earlier in the corpus, by suffix arrays.

A byte goes if a string of ``length`` bytes around it also starts earlier. Equal
strings have equal smallest hashes of the short strings within them, so strings
next to each other with the same smallest hash form one run, and runs meet those
of the same hash in one range of hashes. Only runs whose hash occurs again are
sent, each distinct one once from a block of documents. There a suffix
array over the runs brings equal strings together: neighbours with a common
prefix of ``length`` bytes are the same string, and the earliest of them stays.

A line that many documents have in different surroundings gives as many
different runs of one hash. Runs of such a crowded hash are taken apart: their
strings meet in ranges of their own digests, each once from a block, so that no
range gets more of one string than there are blocks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.ranges import block_count, cut, packed, packed_keys, range_bits, unpacked, unpacked_keys
from tavola.llm.suffixes import leading_words, shares_prefix, smaller_than_next, sort_suffixes

BLOCK_BYTES = 8 << 20
_RANGE_BYTES = 1 << 19  # text for which there is one range of hashes
_CROWD = 8192  # occurrences of a hash beyond which its runs are taken apart; so many have about a megabyte of text
_GRAM = 32  # bytes of the short strings that are hashed
_SLICE = 1 << 20
_FACTORS = np.random.default_rng(5).integers(1 << 62, 1 << 63, 300, dtype=np.uint64) | np.uint64(1)


def _smallest_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of short strings, and for each start of a string of ``length`` bytes the smallest one in it."""
    hashes = _FACTORS[data]
    for i, width in enumerate((1, 2, 4, 8, 16)):
        hashes = hashes[:-width] * _FACTORS[256 + i] + hashes[width:]
    hashes = (hashes ^ hashes >> np.uint64(31)) * _FACTORS[290]
    hashes ^= hashes >> np.uint64(29)
    span, width, least = length - _GRAM + 1, 1, hashes
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return hashes, np.minimum(least[: len(least) - (span - width)], least[span - width :])


class _Block:
    """A block's texts in order, and their runs of strings with the same smallest hash, sorted by hash."""

    def __init__(self, rows: pd.DataFrame, length: int) -> None:
        self.rows, self.length = rows.sort_values(["order", "text_hash"], kind="stable"), length
        texts = [text.encode() for text in self.rows["_text"]]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.data, self.ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes)
        self.begins = self.ends - sizes
        found = [self._runs(start) for start in range(0, len(self.data), _SLICE)]
        none = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
        start, count, times, hashes = (np.concatenate(part) for part in zip(*found, none, strict=True))
        order = np.argsort(hashes, kind="stable")
        self.start, self.count, self.hash = start[order], count[order], hashes[order]
        self.keys, self.key = np.unique(self.hash, return_inverse=True)
        self.times = np.bincount(self.key, weights=times[order], minlength=len(self.keys)).astype(np.int64)

    def _runs(self, begin: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start and number of strings of each run, how often its hash occurs in it (more than once in periodic text), and the hash."""
        part = self.data[begin : begin + _SLICE + self.length - 1]
        if len(part) < self.length:
            return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
        short, hashes = _smallest_hashes(part, self.length)
        at = np.arange(begin, begin + len(hashes))
        text = np.searchsorted(self.ends, at, side="right")
        inside = at + self.length <= self.ends[text]
        breaks = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1]))
        first = np.flatnonzero(breaks)
        count = np.diff(np.append(first, len(at)))
        rest = short[(first + count)[:, None] + np.arange(self.length - _GRAM)] == hashes[first][:, None]
        times = np.add.reduceat((short[: len(hashes)] == hashes).astype(np.int64), first) + rest.sum(axis=1)
        kept = inside[first]
        # Smallest hashes are small numbers; multiplied, they spread over all ranges.
        return at[first[kept]], count[kept], times[kept], hashes[first[kept]] * _FACTORS[291]

    def repeated(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs whose hash occurs elsewhere, and for each the first equal run of the block."""
        runs = np.flatnonzero(totals[self.key] > 1)
        data, seen, first = self.data.tobytes(), {}, np.empty(len(runs), np.int64)
        for i in np.argsort(self.start[runs], kind="stable").tolist():
            a = int(self.start[runs[i]])
            first[i] = seen.setdefault(data[a : a + int(self.count[runs[i]]) + self.length - 1], i)
        return runs, first

    def strings(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and 128-bit digests of all strings in ``runs``, sorted by digest, and which are the first of their digest."""
        at, data = np.sort(_each(self.start[runs], self.count[runs])), self.data.tobytes()
        digests = np.empty((len(at), 2), np.uint64)
        for i in range(0, len(at), _SLICE):
            found = b"".join([hashlib.blake2b(data[a : a + self.length], digest_size=16).digest() for a in at[i : i + _SLICE].tolist()])
            digests[i : i + _SLICE] = np.frombuffer(found, np.uint64).reshape(-1, 2)
        order = np.lexsort((digests[:, 1], digests[:, 0]))
        at, digests = at[order], digests[order]
        first = np.ones(len(at), bool)
        first[1:] = (digests[1:] != digests[:-1]).any(axis=1)
        return at, digests, first

    def places(self, start: np.ndarray) -> np.ndarray:
        """Id order, text hash and place in the text of each start."""
        doc = np.searchsorted(self.ends, start, side="right")
        return np.stack([self.rows["order"].to_numpy()[doc], self.rows["text_hash"].to_numpy()[doc], start - self.begins[doc]], axis=1).astype(np.int64)


def _each(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` numbers from each start on."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def _removed_strings(rows: pd.DataFrame) -> list[bytes]:
    """Which of each row's single strings start earlier in another row, as bits in the order sent."""
    order, text_hash, start = np.concatenate([unpacked(p).reshape(3, -1) for p in rows["places"]], axis=1)
    digests = np.frombuffer(b"".join(rows["data"]), np.uint64).reshape(-1, 2)
    by = np.lexsort((start, text_hash, order, digests[:, 1], digests[:, 0]))
    gone = np.zeros(len(by), bool)
    gone[by[1:]] = (digests[by[1:]] == digests[by[:-1]]).all(axis=1)
    ends = np.cumsum(rows["data"].map(len).to_numpy() // 16)
    return [np.packbits(part).tobytes() for part in np.split(gone, ends[:-1])]


def _removed(rows: pd.DataFrame, length: int) -> list[bytes]:
    """Which strings of each row's runs start earlier in another, as bits in the order sent."""
    counts = np.frombuffer(b"".join(rows["counts"]), np.int64)
    place = np.frombuffer(b"".join(rows["places"]), np.int64).reshape(-1, 3)  # id order, text hash, start
    earlier = np.empty(len(place), np.int64)
    earlier[np.lexsort(place.T[::-1])] = np.arange(len(place))
    text = np.frombuffer(b"".join(rows["data"]), np.uint8)
    sizes = counts + length - 1
    begins = np.cumsum(sizes) - sizes
    run = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[run] + offset
    words = leading_words(text, length + 8)
    # A run's strings are all wanted, and what follows them up to the next suffix that is sorted directly.
    wanted = np.zeros(len(text), bool)
    wanted[at] = True
    small = smaller_than_next(text)
    edge = begins + counts
    while len(edge):
        edge = edge[(edge < len(text))]
        edge = edge[~small[edge - 1] & ~wanted[edge]]
        wanted[edge] = True
        edge = edge + 1
    number = np.full(len(text), -1, np.int64)
    number[at] = np.arange(len(at))
    suffixes = sort_suffixes(text, words, wanted, length)
    suffixes = suffixes[number[suffixes] >= 0]
    groups = np.flatnonzero(np.append(True, ~shares_prefix(words, suffixes, length)))
    string = number[suffixes]
    when = earlier[run[string]] << 32 | offset[string]
    first = np.repeat(np.minimum.reduceat(when, groups), np.diff(np.append(groups, len(when))))
    gone = np.zeros(len(at), bool)
    gone[string] = when > first
    ends = np.cumsum([np.frombuffer(c, np.int64).sum() for c in rows["counts"]])
    return [np.packbits(part).tobytes() for part in np.split(gone, ends[:-1])]


def remove_repeats(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that starts earlier.

    Earlier means in a document with a smaller (integer) id, or further to the
    front in the same one. Texts are taken as UTF-8; strings don't cross
    documents and are judged on the input. Returns one row per row of ``docs``:
    the id, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and
    ``kept`` (the remaining bytes). NULL texts count as empty; a NULL id comes last.
    Rows that repeat an id and text have the same result, as if there were one;
    different texts under one id are ordered by a hash.
    """
    if length < 2 * _GRAM:
        raise ValueError(f"length must be at least {2 * _GRAM}")
    body = docs.select(F.col(doc_id).cast("long").alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    blocks, size = block_count(body, "_text", block_bytes)
    bits = range_bits(max(blocks, size // _RANGE_BYTES))
    crowd, singles = _CROWD, 1 << bits  # ranges of single strings are numbered from ``singles`` on
    keyed = body.withColumn("order", F.coalesce("_id", F.lit((1 << 63) - 1))).withColumn("text_hash", F.xxhash64("_text"))
    dealt = keyed.withColumn("block", F.pmod(F.xxhash64("order", "text_hash"), F.lit(blocks))).drop("_id")

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        block = _Block(rows.drop_duplicates(["order", "text_hash"]), length)
        sent = [(part, packed_keys(block.keys[at]), packed(block.times[at])) for part, at in cut(block.keys, bits)]
        return pd.DataFrame(sent, columns=["part", "keys", "counts"]).assign(block=rows["block"].iloc[0])

    def tell(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = np.concatenate([*map(unpacked_keys, rows["keys"])]), np.concatenate([*map(unpacked, rows["counts"])])
        _, place = np.unique(keys, return_inverse=True)
        total = np.bincount(place, weights=counts)[place]
        many = 1 + (total > 1).astype(np.uint8) + (total > crowd)
        pieces = np.split(many, np.cumsum(rows["keys"].map(len).to_numpy() // 8)[:-1])
        return rows[["block", "part"]].assign(kind=0, answer=[p.tobytes() for p in pieces])

    def totals(answers: pd.DataFrame) -> np.ndarray:
        return np.frombuffer(b"".join(answers[answers["kind"] == 0].sort_values("part")["answer"]), np.uint8)

    def send(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = _Block(rows.drop_duplicates(["order", "text_hash"]), length)
        many = totals(answers)
        runs, first = block.repeated(many)
        runs = runs[first == np.arange(len(runs))]
        crowded = many[block.key[runs]] > 2
        at, digests, once = block.strings(runs[crowded])
        at, digests, runs = at[once], digests[once], runs[~crowded]
        data, sent = block.data.tobytes(), []
        for part, own in cut(digests[:, 0], bits):
            sent.append((singles + part, b"", packed(block.places(at[own]).T.ravel()), digests[own].tobytes()))
        places = block.places(block.start[runs])
        for part, at in cut(block.hash[runs], bits):
            spans = zip(block.start[runs[at]].tolist(), (block.start[runs[at]] + block.count[runs[at]] + length - 1).tolist(), strict=True)
            sent.append((part, block.count[runs[at]].tobytes(), places[at].tobytes(), b"".join([data[a:b] for a, b in spans])))
        return pd.DataFrame(sent, columns=["part", "counts", "places", "data"]).assign(block=rows["block"].iloc[0] if len(rows) else 0)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[["block", "part"]].assign(kind=1, answer=_removed_strings(rows) if rows["part"].iloc[0] >= singles else _removed(rows, length))

    def remove(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        distinct = rows.drop_duplicates(["order", "text_hash"])
        block = _Block(distinct, length)
        many = totals(answers)
        runs, first = block.repeated(many)
        own = first == np.arange(len(runs))
        bits_of = answers[answers["kind"] == 1].set_index("part")["answer"].to_dict()
        crowded = many[block.key[runs]] > 2
        sent = runs[own & ~crowded]
        gone = np.zeros(len(block.data), bool)
        at, digests, once = block.strings(runs[own & crowded])
        gone[at[~once]] = True
        at, digests = at[once], digests[once]
        for part, single in cut(digests[:, 0], bits):
            gone[at[single]] = np.unpackbits(np.frombuffer(bits_of[singles + part], np.uint8), count=single.stop - single.start).astype(bool)
        for part, at in cut(block.hash[sent], bits):
            every = _each(block.start[sent[at]], block.count[sent[at]])
            gone[every] = np.unpackbits(np.frombuffer(bits_of[part], np.uint8), count=len(every)).astype(bool)
        copies = runs[~own]
        gone[_each(block.start[copies], block.count[copies])] = True
        at = np.arange(len(gone))
        covered = at - np.maximum.accumulate(np.where(gone, at, -length)) < length if len(gone) else gone
        out = []
        for a, b in zip(block.begins.tolist(), block.ends.tolist(), strict=True):
            hidden = covered[a:b]
            spans = int((hidden & ~np.append(False, hidden[:-1])).sum()) if b > a else 0
            out.append((b - a, int(hidden.sum()), spans, block.data[a:b][~hidden].tobytes()))
        result = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        result[["order", "text_hash"]] = block.rows[["order", "text_hash"]].to_numpy()
        return rows[["order", "text_hash"]].merge(result, on=["order", "text_hash"]).drop(columns="text_hash")

    answer = "block long, part int, kind int, answer binary"
    asked = dealt.groupBy("block").applyInPandas(ask, "part int, keys binary, counts binary, block long")
    known = asked.groupBy("part").applyInPandas(tell, answer)
    runs = dealt.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(send, "part int, counts binary, places binary, data binary, block long")
    answers = known.unionByName(runs.groupBy("part").applyInPandas(compare, answer))
    kept = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(remove, "order long, n_bytes long, n_removed long, n_spans long, kept binary")
    last = F.lit((1 << 63) - 1)
    return kept.select(F.when(F.col("order") != last, F.col("order")).alias(doc_id), "n_bytes", "n_removed", "n_spans", "kept")
