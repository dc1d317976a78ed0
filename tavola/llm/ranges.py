"""Exchange of packed arrays between blocks of documents and ranges of hashes.

A block asks about many sorted 64-bit keys at once: the keys are cut at the
borders of equal ranges, and each range gets one row with its keys. Answers come
back in the order of the keys, so they need not repeat them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_count(body: DataFrame, text: str, block_bytes: int) -> tuple[int, int]:
    """Blocks of about ``block_bytes`` of text, no fewer than Spark shuffles into, and the size of all text."""
    size = body.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(body.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // block_bytes)), size


def range_bits(count: int) -> int:
    """Bits that number at least ``count`` ranges."""
    return (count - 1).bit_length()


def cut(keys: np.ndarray, bits: int) -> list[tuple[int, slice]]:
    """The ranges that sorted unsigned keys fall in, and where."""
    inner = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)
    bounds = [0, *np.searchsorted(keys, inner).tolist(), len(keys)]
    return [(part, slice(a, b)) for part, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if a < b]


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, first bytes together, then second bytes and so on: small ones compress to almost nothing."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind)[:, 0]


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted unsigned keys as steps from one to the next."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)
