"""Token ids of whole texts, for jobs that need the ids and not their derivation.

Vocabulary files are JSON files of the ``tokenizers`` library with byte-level
BPE and no normaliser; their path is an argument. Special tokens within a text
keep their ids.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import tiktoken

from tavola.llm import bpe

_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONG_SPACE = re.compile(rf"[{bpe.SPACES}]{{1000,}}")


class TextEncoder:
    """Encoder of one vocabulary; keeps nothing of the texts."""

    def __init__(self, path: str) -> None:
        vocabulary, merges, self._special = bpe.read_vocabulary(path)
        order = [vocabulary[left + right] for left, right in merges]
        if order != sorted(order):
            raise ValueError(f"{path}: tokens are not numbered in the order of their merges")
        self._words = tiktoken.Encoding("words", pat_str=_WORDS, mergeable_ranks=vocabulary, special_tokens=self._special)
        self._whole = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=vocabulary, special_tokens={})
        self._cuts = re.compile("|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) or "(?!)")
        self.size = max([*vocabulary.values(), *self._special.values()]) + 1

    def ids(self, text: str) -> np.ndarray:
        """Unsigned 32-bit ids of ``text``."""
        try:
            return self._words.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # the word pattern gives up on very long white space
            parts, start = [], 0
            for special in self._cuts.finditer(text):
                parts += [*self._spaced(text[start : special.start()]), [self._special[special.group()]]]
                start = special.end()
            return np.concatenate([np.asarray(p, np.uint32) for p in [*parts, *self._spaced(text[start:])]])

    def _spaced(self, text: str) -> list[list[int]]:
        """Encode long white space apart: it is one word but for its last character, unless it ends the text."""
        parts, start = [], 0
        for space in _LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            parts += [self._words.encode_ordinary(text[start : space.start()]), self._whole.encode_ordinary(text[space.start() : end])]
            start = end
        return [*parts, self._words.encode_ordinary(text[start:])]


@functools.lru_cache(2)
def load(path: str) -> TextEncoder:
    """The encoder of the vocabulary at ``path``, made once per Python process."""
    return TextEncoder(path)
