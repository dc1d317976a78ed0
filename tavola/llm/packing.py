"""Pack token sequences by first-fit decreasing in randomised groups.

Documents are encoded and cut at multiples of the capacity. The pieces go to
groups by a hash, each of bounded size, and every group is packed on its own:
longest pieces first, each into the first sequence with room. A tournament
tree over the room left in the sequences finds that one in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tavola.llm import token_ids

GROUP_PIECES = 8192
_HELD = 4_000_000  # bytes of ids returned together


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each text, add the end token and cut it into pieces of at most ``capacity`` tokens.

    Returns one row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``doc_tokens`` and ``ids`` (packed little-endian unsigned
    32-bit integers). A NULL text counts as empty and has the end token alone.
    """
    closing = end_id.to_bytes(4, "little")
    columns = ["_id", "start", "length", "doc_tokens", "ids"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = token_ids.load(vocabulary)
        for batch in batches:
            rows, held = [], 0
            for key, text in zip(batch["_id"], batch["_text"], strict=True):
                ids = encoder.ids(text).tobytes() + closing
                rows += [(key, i // 4, len(part := ids[i : i + 4 * capacity]) // 4, len(ids) // 4, part) for i in range(0, len(ids), 4 * capacity)]
                held += len(ids)
                if held > _HELD:
                    yield pd.DataFrame(rows, columns=columns).astype({"_id": batch["_id"].dtype})
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns).astype({"_id": batch["_id"].dtype})

    body = docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    kind = body.schema["_id"].dataType.simpleString()
    pieces = body.mapInPandas(cut, f"_id {kind}, start long, length long, doc_tokens long, ids binary")
    return pieces.withColumnRenamed("_id", doc_id)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and offset of each length; of equal lengths the earlier goes first."""
    width = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * width)  # the winner of a pair of sequences is the one with more room
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, at = int(lengths[i]), 1
        while at < width:
            at *= 2
            if room[at] < need:
                at += 1
        sequence[i], offset[i] = at - width, capacity - room[at]
        room[at] -= need
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES, doc_id: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a document id, ``start`` and ``length``.

    ``pieces`` is read twice, so store it first. An empty table gives no rows.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    grouped = pieces.withColumn("sequence_id", F.pmod(F.xxhash64(doc_id, "start"), F.lit(groups)))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([(doc_id, "ascending"), ("start", "ascending")])
        sequence, offset = first_fit_decreasing(table["length"].to_numpy(), capacity)
        at = table.schema.get_field_index("sequence_id")
        return table.set_column(at, "sequence_id", pa.array(table["sequence_id"].to_numpy() << 32 | sequence)).append_column("offset", pa.array(offset))

    schema = StructType([*grouped.schema.fields, StructField("offset", LongType())])
    return grouped.groupBy("sequence_id").applyInArrow(place, schema)
