"""Exact duplicates by composable polynomial fingerprints and chunkwise comparison.

A text is a polynomial in its bytes, evaluated at two bases modulo two primes.
Fingerprints of chunks combine by length: ``F(a + b) = F(a) + base**len(a) * F(b)``,
so a huge text is hashed chunk by chunk in bounded memory, many chunks at once.

Texts with equal fingerprint and length are then compared chunk by chunk: all
members of a group agree on a chunk exactly if its smallest and largest value
are the same, which Spark works out inside each input task before it shuffles.
A group of copies of any size thus costs each task one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tavola.operators.materialize import materialize

CHUNK = 4096  # bytes; 255 * prime * CHUNK stays below 2**53, so sums of products are exact in doubles
PRIMES = np.array([2147483647, 2147483629], dtype=np.uint64)
BASES = (911382323, 972663749)
_BLOCK = 256  # chunks hashed at once
_COMPARED = 8192  # bytes of text in one row of the comparison


def _powers(count: int, step: int) -> np.ndarray:
    """base**(step * i) modulo its prime, for i below ``count``; one column per base."""
    out = np.empty((count, 2), dtype=np.uint64)
    for j, (base, prime) in enumerate(zip(BASES, PRIMES.tolist(), strict=True)):
        factor, value = pow(base, step, prime), 1
        for i in range(count):
            out[i, j] = value
            value = value * factor % prime
    return out


_BYTE_POWERS = _powers(CHUNK, 1).astype(np.float64)
_CHUNK_POWERS = _powers(_BLOCK, CHUNK)


def combine(left: np.ndarray, left_length: int, right: np.ndarray) -> np.ndarray:
    """Fingerprint of the concatenation of two texts from their fingerprints."""
    shift = np.array([pow(b, left_length, p) for b, p in zip(BASES, PRIMES.tolist(), strict=True)], dtype=np.uint64)
    return (left + right * shift % PRIMES) % PRIMES


def fingerprint(data: bytes) -> np.ndarray:
    """The two residues of a text; an empty text has zeros."""
    total, view = np.zeros(2, dtype=np.uint64), np.frombuffer(data, dtype=np.uint8)
    for start in range(0, len(view), _BLOCK * CHUNK):
        block = view[start : start + _BLOCK * CHUNK].astype(np.float64)
        whole = len(block) // CHUNK
        parts = block[: whole * CHUNK].reshape(whole, CHUNK) @ _BYTE_POWERS
        if len(block) > whole * CHUNK:
            tail = block[whole * CHUNK :] @ _BYTE_POWERS[: len(block) - whole * CHUNK]
            parts = np.vstack([parts, tail])
        hashed = parts.astype(np.uint64) % PRIMES * _CHUNK_POWERS[: len(parts)] % PRIMES
        total = combine(total, start, hashed.sum(axis=0) % PRIMES)
    return total


@F.pandas_udf(LongType())
def fingerprint_column(text: pd.Series) -> pd.Series:
    """Both residues of each text, packed in one long."""
    pairs = np.array([fingerprint(t.encode()) for t in text], dtype=np.uint64).reshape(-1, 2)
    return pd.Series((pairs[:, 0] << np.uint64(31) | pairs[:, 1]).astype(np.int64))


def exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", carry: Sequence[str] = (), fingerprints=fingerprint_column
) -> DataFrame:
    """Group documents with identical texts and keep the one with the largest id.

    Returns one row per row of ``docs``: the id, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept``, ``text_sha256`` and the ``carry`` columns.
    NULL texts count as empty. Of repeated rows with the same id and text one
    is kept; a NULL id ranks below all others. An empty table gives no rows.
    """
    body = docs.select(
        F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"), F.struct(F.lit(0), *carry).alias("_carry")
    )
    keyed = body.withColumn("_fp", fingerprints("_text")).withColumn("_bytes", F.octet_length("_text").cast("long"))
    rows = materialize(
        keyed.select(
            "_id", "_carry", "_fp", "_bytes", F.unhex(F.sha2("_text", 256)).alias("_sha"), F.monotonically_increasing_id().alias("_row")
        )
    )
    # Stored, so that Spark can split or broadcast the joins with them when a group is large.
    same_print = materialize(rows.groupBy("_fp", "_bytes").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n"))
    raw = F.col("_text").cast("binary")
    chunks = (
        keyed.join(same_print, ["_fp", "_bytes"])
        .select("_fp", "_bytes", raw.alias("_raw"), F.explode(F.expr(f"sequence(0L, _bytes div {_COMPARED})")).alias("_at"))
        .select("_fp", "_bytes", "_at", F.expr(f"substring(_raw, int(_at * {_COMPARED} + 1), {_COMPARED})").alias("_chunk"))
    )
    differing = materialize(
        chunks.groupBy("_fp", "_bytes", "_at")
        .agg(F.min("_chunk").alias("_low"), F.max("_chunk").alias("_high"))
        .filter("_low <> _high")
        .select("_fp", "_bytes")
        .distinct()
    )
    variant = F.lit(None).cast("binary")
    if not differing.isEmpty():  # different texts share a fingerprint: tell them apart by their digests
        rows = rows.join(differing.withColumn("_differs", F.lit(True)), ["_fp", "_bytes"], "left")
        variant = F.when(F.col("_differs"), F.col("_sha"))
    rows = rows.withColumn("_variant", F.coalesce(variant, F.lit(b"")))
    key = ["_fp", "_bytes", "_variant"]
    sizes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct("_id", "_row")).alias("_keep"))
    groups = materialize(sizes.filter("_n > 1"))
    return rows.join(groups, key, "left").select(
        F.col("_id").alias(doc_id),
        F.when(F.col("_n").isNull(), F.col("_id")).otherwise(F.col("_keep._id")).alias("keep_id"),
        F.coalesce("_n", F.lit(1)).alias("group_size"),
        (F.col("_n").isNull() | (F.col("_keep._row") == F.col("_row"))).alias("kept"),
        F.lower(F.hex("_sha")).alias("text_sha256"),
        *[F.col("_carry")[c].alias(c) for c in carry],
    )
