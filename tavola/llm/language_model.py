"""Score texts with a weighted backoff automaton of word pairs.

A state of the automaton is the last word read. An arc for a word seen after it
in training has the pair's smoothed probability; any other word takes the
failure arc to the state without history, at the weight smoothing left over.
One walk from left to right carries the state and adds up log probabilities.

The automaton grows with the corpus, so no task ever holds all of it. Documents
are dealt into blocks. A block counts its own words and pairs and asks for the
corpus totals of just these; requests meet in ranges of hashes, where counts are
added up, and every block gets back the part of the automaton it can reach. As
a block asks for each pair once, however often it has it, frequent words are no
more work than rare ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.ranges import block_count, cut, packed, packed_keys, range_bits, unpacked, unpacked_keys
from tavola.llm.words import hashed_words, pair_hashes, text_sums

BLOCK_BYTES = 12 << 20
_REPLY = "block long, part int, size int, totals binary"


class _Block:
    """The words and pairs of a block's texts, and how often the training texts among them have each."""

    def __init__(self, texts: pd.Series, train: pd.Series) -> None:
        self.lengths, self.word, hashes = hashed_words(texts, end=True)
        learned = np.repeat(train.to_numpy(bool), self.lengths)
        previous = np.concatenate([[0], self.word[:-1]])  # a text starts in the state its predecessor's end token left
        keys, self.pair = np.unique(pair_hashes(hashes[previous], hashes[self.word]), return_inverse=True)
        order = np.argsort(hashes)
        self.previous, self.place = previous, np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.requests = [
            (hashes[order], np.bincount(self.word[learned], minlength=len(order))[order]),
            (keys, np.bincount(self.pair[learned], minlength=len(keys))),
        ]


def _deal(size: int, keys: np.ndarray, counts: np.ndarray, bits: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    for part, at in cut(keys, bits):
        yield part, size, packed_keys(keys[at]), packed(counts[at].astype(np.int64))


def _totals(requests: pd.DataFrame) -> pd.DataFrame:
    """Corpus totals for each request, in the order of its keys."""
    out = []
    for _, rows in requests.groupby("size"):
        keys = np.concatenate([*map(unpacked_keys, rows["keys"])])
        counts = np.concatenate([*map(unpacked, rows["counts"])])
        _, place = np.unique(keys, return_inverse=True)
        total = np.bincount(place, weights=counts).astype(np.int64)[place]  # exact up to 2**53
        pieces = np.split(total, np.cumsum(rows["keys"].map(len).to_numpy() // 8)[:-1])
        out.append(rows[["block", "part", "size"]].assign(totals=[*map(packed, pieces)]))
    return pd.concat(out)


def score_documents(
    docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text", smoothing: float = 50.0, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Learn from the rows where ``train`` holds and score every row.

    Words are lower-cased (A-Z) and split at ASCII white space; each text closes
    with an end token. Returns the id, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 under
    add-one word frequencies) and ``score`` (log10 under the automaton, whose
    probabilities add up to one over the next token, unknown words counted as
    one token). ``smoothing`` is how many observations the frequencies without
    history are worth. NULL texts count as empty and have the end token alone; a
    NULL condition means held out; without training rows all words are unknown.
    """
    body = docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"), F.coalesce(train, F.lit(False)).alias("_train"))
    blocks, _ = block_count(body, "_text", block_bytes)
    bits = range_bits(blocks)

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            _, word, hashes = hashed_words(batch.loc[batch["_train"], "_text"], end=True)
            order, counts = np.argsort(hashes), np.bincount(word, minlength=len(hashes))
            kept = order[counts[order] > 0]
            yield pd.DataFrame(_deal(1, hashes[kept], counts[kept], bits), columns=["part", "size", "keys", "counts"])

    def distinct(rows: pd.DataFrame) -> pd.DataFrame:
        words = np.unique(np.concatenate([*map(unpacked_keys, rows["keys"])]))
        return pd.DataFrame({"words": [len(words)], "tokens": [sum(int(unpacked(c).sum()) for c in rows["counts"])]})

    counted = body.select("_text", "_train").mapInPandas(count_words, "part int, size int, keys binary, counts binary")
    words, tokens = counted.groupBy("part").applyInPandas(distinct, "words long, tokens long").agg(F.sum("words"), F.sum("tokens")).first()
    words, tokens = words or 0, tokens or 0

    def request(rows: pd.DataFrame) -> pd.DataFrame:
        block = _Block(rows["_text"], rows["_train"])
        dealt = [row for size, (keys, counts) in enumerate(block.requests, 1) for row in _deal(size, keys, counts, bits)]
        return pd.DataFrame(dealt, columns=["part", "size", "keys", "counts"]).assign(block=rows["block"].iloc[0])

    def walk(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        block = _Block(rows["_text"], rows["_train"])
        replies = replies.sort_values(["size", "part"])
        seen, pair_seen = (np.concatenate([*map(unpacked, replies.loc[replies["size"] == size, "totals"])]) for size in (1, 2))
        seen = seen[block.place]
        alone = (seen[block.word] + 1) / (tokens + words + 1)
        state = seen[block.previous]  # a start state is as frequent as the end token
        arc = (pair_seen[block.pair] + smoothing * alone) / (state + smoothing)
        return pd.DataFrame(
            {
                "_id": rows["_id"],
                "held_out": ~rows["_train"],
                "n_tokens": block.lengths,
                "n_known": text_sums(seen[block.word] > 0, block.lengths).astype(np.int64),
                "train_tokens": tokens,
                "base_score": text_sums(np.log10(alone), block.lengths),
                "score": text_sums(np.log10(arc), block.lengths),
            }
        )

    dealt = body.withColumn("block", F.pmod(F.xxhash64("_id", "_text"), F.lit(blocks)))
    requests = dealt.groupBy("block").applyInPandas(request, "part int, size int, keys binary, counts binary, block long")
    replies = requests.groupBy("part").applyInPandas(_totals, _REPLY)
    kind = body.schema["_id"].dataType.simpleString()
    result = f"_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInPandas(walk, result).withColumnRenamed("_id", doc_id)
