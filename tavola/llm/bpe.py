"""Byte-pair encoding by a trie of distinct words, and decoding.

The encoding of a word is fixed by the last token of each of its prefixes: the
last token of a prefix is the one suffix that is a token and may follow the
last token of the prefix before it. Two tokens may follow each other if
merging their joined bytes gives back exactly these two. So the distinct words
of a batch are walked as a trie, depth first: a prefix that words share is
encoded once, and its last tokens are handed down to all words below it.

Vocabulary files are JSON files of the ``tokenizers`` library with byte-level
BPE and no normaliser; their path is an argument.
"""

from __future__ import annotations

import functools
import gc
import json
import math
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CACHED = 400_000  # encoded pieces kept between batches
_SLICE = 2_000_000  # characters encoded together
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^{S}{l}{n}]+|[{S}]+(?![^{S}])|[{S}]+"
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _ranges(kind: str) -> str:
    """Characters of the basic plane in a Unicode category group, as the inside of a pattern's set."""
    codes = [c for c in range(0x10000) if unicodedata.category(chr(c))[0] == kind]
    breaks = [0, *(i for i in range(1, len(codes)) if codes[i] != codes[i - 1] + 1), len(codes)]
    return "".join(f"\\u{codes[a]:04x}-\\u{codes[b - 1]:04x}" for a, b in zip(breaks, breaks[1:], strict=False))


@functools.cache
def _splitters() -> tuple[re.Pattern, regex.Pattern]:
    """For text of the basic plane (compiled to fast sets) and for any other."""
    letters, numbers = _ranges("L"), _ranges("N")
    basic = _PATTERN.replace("{L}", f"[{letters}]").replace("{N}", f"[{numbers}]").replace("{l}", letters).replace("{n}", numbers)
    full = _PATTERN.replace("{L}", r"\p{L}").replace("{N}", r"\p{N}").replace("{l}", r"\p{L}").replace("{n}", r"\p{N}")
    return re.compile(basic.replace("{S}", SPACES)), regex.compile(full.replace("{S}", SPACES))


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]], dict[str, int]]:
    """Tokens with their ids, merges in their order, and special tokens with their ids."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError(f"{path}: not a byte-level BPE vocabulary without normaliser")
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    return vocabulary, [(bytes(letters[c] for c in a), bytes(letters[c] for c in b)) for a, b in pairs], special


_UNSAFE = re.compile(rf"[{SPACES}] (?![^{SPACES}])")


class ByteBpe:
    """Encoder and decoder of one vocabulary.

    Ids are packed as little-endian unsigned 32-bit integers. Encoded pieces of
    text are kept between batches, ``_CACHED`` at most.
    """

    def __init__(self, path: str) -> None:
        vocabulary, pairs, self.special = read_vocabulary(path)
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._made_of = {a + b: (a, b) for a, b in self.ranks}
        if len(self._made_of) < len(self.ranks):
            raise ValueError(f"{path}: a token is made by several merges")
        self._born = {token: self.ranks[pair] for token, pair in self._made_of.items()}
        self.packed = {
            token: i.to_bytes(4, "little")
            for token, i in vocabulary.items()
            if token not in self._made_of or self._stay_apart(*self._made_of[token], self._born[token])
        }
        self.bytes_of = {i: token for token, i in vocabulary.items()} | {i: s.encode() for s, i in self.special.items()}
        self._special = re.compile("|".join(f"({re.escape(s)})" for s in sorted(self.special, key=len, reverse=True)) or "(?!)")
        self._starts = {token[:i] for token in self.packed for i in range(len(token) + 1)}
        self._states: dict[bytes, tuple[dict, tuple]] = {}
        self._follows: dict[int, bool] = {}
        self._spaced: dict[str, bytes] = {}

    def _stay_apart(self, left: bytes, right: bytes, before: float = math.inf) -> bool:
        """Whether no merge of a rank under ``before`` joins the end of one token with the start of the next.

        Goes back in time from the two whole tokens: the part at the border that
        was made last is taken apart first. A merge across the border wins if it
        ranks before the merges that take its two parts away.
        """
        gone_left = gone_right = before
        while True:
            rank = self.ranks.get((left, right), math.inf)
            if rank < gone_left and (rank < gone_right or rank == gone_right < before):
                return False
            made_left, made_right = self._born.get(left, -1), self._born.get(right, -1)
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                left, gone_left = self._made_of[left][1], made_left
            else:
                right, gone_right = self._made_of[right][0], made_right

    def _suffix_tokens(self, state: bytes) -> tuple[dict, tuple]:
        """A state of the walk: the transitions seen so far, and the tokens that end here, longest first."""
        ends = [state[i:] for i in range(len(state)) if state[i:] in self.packed]
        return {}, tuple((len(t), int.from_bytes(self.packed[t], "little"), self.packed[t], t) for t in ends)

    def _step(self, state: bytes) -> bytes:
        """The longest end of ``state`` that some token starts with."""
        while state not in self._starts:
            state = state[1:]
        return state

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct words."""
        if len(self._follows) > _CACHED:
            self._follows.clear()
        out, previous, states, follows = {b"": b""}, b"", self._states, self._follows
        # The path from the trie's root to the word at hand: per prefix its state and last token.
        path = [(b"", *states.setdefault(b"", self._suffix_tokens(b"")))]
        last = [(0, -1, b"", b"")]
        for word in sorted(words):
            shared = 0
            for a, b in zip(previous, word, strict=False):
                if a != b:
                    break
                shared += 1
            del path[shared + 1 :], last[shared + 1 :]
            state, steps, _ = path[-1]
            for end in range(shared + 1, len(word) + 1):
                byte = word[end - 1]
                node = steps.get(byte)
                if node is None:
                    state = self._step(state + word[end - 1 : end])
                    if state not in states:
                        states[state] = self._suffix_tokens(state)
                    node = steps[byte] = (state, *states[state])
                state, steps, tokens = node
                for token_here in tokens:
                    length, number, _, token = token_here
                    _, before, _, left = last[end - length]
                    if before >= 0:
                        pair = before << 32 | number
                        fits = follows.get(pair)
                        if fits is None:
                            fits = follows[pair] = self._stay_apart(left, token)
                        if not fits:
                            continue
                    path.append(node)
                    last.append(token_here)
                    break
            ids, end = [], len(word)
            while end:  # each last token leads to the prefix before it
                length, _, packed, _ = last[end]
                ids.append(packed)
                end -= length
            out[word] = b"".join(reversed(ids))
            previous = word
        return out

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces with at most one space in front; most of them are one word of letters."""
        basic, full = _splitters()
        words = {p: p.encode() for p in pieces if p[1:].isalpha() and (p[0] == " " or p[0].isalpha())}
        others = [p for p in pieces if p not in words]
        cut = [[w.encode() for w in (basic if p.isascii() or max(p, default="") < "\U00010000" else full).findall(p)] for p in others]
        encoded = self.encode_words({*words.values()}.union(*cut))
        ids = {p: b"".join(map(encoded.__getitem__, parts)) for p, parts in zip(others, cut, strict=True)}
        return [encoded[words[p]] if p in words else ids[p] for p in pieces]

    def encode_batch(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text, made slice by slice as they are read; special tokens within a text keep their ids."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size > _SLICE:
                yield from self._encode_slice(held)
                held, size = [], 0
        yield from self._encode_slice(held)

    def _encode_slice(self, texts: list[str]) -> list[bytes]:
        """Encode texts whose words are held in memory together.

        Texts are cut before single spaces, where a word always starts. A space
        amid other white space can lie inside a word; such texts stay whole.
        """
        if len(self._spaced) > _CACHED:
            self._spaced.clear()
        spaced, heads, rows = self._spaced, {}, []
        for text in texts:
            row = []
            for part in self._special.split(text) if any(s in text for s in self.special) else [text]:
                if part in self.special:
                    row.append((self.special[part].to_bytes(4, "little"), None))
                elif part:
                    head, *rest = [part] if _UNSAFE.search(part) else part.split(" ")
                    heads[head] = b""
                    row.append((head, rest))
            rows.append(row)
        new = [*set().union(*(rest for row in rows for _, rest in row if rest)).difference(spaced)]
        spaced.update(zip(new, self._encode_pieces([" " + piece for piece in new]), strict=True))
        heads = dict(zip(heads, self._encode_pieces([*heads]), strict=True))
        return [
            b"".join([head if rest is None else heads[head] + b"".join(map(spaced.__getitem__, rest)) for head, rest in row])
            for row in rows
        ]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


@functools.lru_cache(2)
def load(path: str) -> ByteBpe:
    """The vocabulary at ``path``, read once per Python process."""
    vocabulary = ByteBpe(path)
    gc.freeze()  # its tables stay for good, so garbage collection need not look at them
    return vocabulary


def round_trip(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the packed token ids of each text, and ``decoded``, the text made from them; NULL counts as empty.

    One Python step does both, so that a task holds the vocabulary once. An
    empty table gives no rows.
    """

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        encoder = load(vocabulary)
        ids = [*encoder.encode_batch(texts)]
        return pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(map(encoder.decode, ids), dtype=object)})

    # Spark copies a deterministic function into each expression on its result, which would encode texts anew for each.
    once = both.asNondeterministic()
    made = docs.withColumn("_made", once(F.coalesce(F.col(text), F.lit(""))))
    return made.withColumns({"ids": F.col("_made.ids"), "decoded": F.col("_made.decoded")}).drop("_made")
