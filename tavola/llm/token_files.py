"""Token ids of a corpus as flat files that training jobs map into memory.

A folder holds shards, each written by one task. Of shard ``000007``:

* ``000007.ids``: the ids of its texts one after the other, each text closed by
  an end id, as little-endian unsigned integers of 16 bits, or of 32 where the
  vocabulary needs them;
* ``000007.starts``: where each text starts among these ids, and where the last
  one ends, as little-endian unsigned 64-bit integers;
* ``000007.docs``: the documents' ids in the same order, as an Arrow file.

The Parquet table ``shards`` lists them with their sizes and, from prefix sums
over these, with how many documents and ids all earlier shards hold. Texts stand
in ascending order of their documents' ids, missing ones first.

Every worker has to reach the folder under the same local path. A task writes
to files of its own and renames them when they are whole, so a task that runs
twice leaves the same shard.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.llm import token_ids

_HELD = 4_000_000  # bytes of ids returned together
_SHARDS = "shard int, id_bytes int, documents long, tokens long"


def local_path(folder: str) -> str:
    """The plain path of a folder given as a path or a ``file:`` address."""
    address = urlparse(folder)
    if address.scheme not in ("", "file"):
        raise ValueError(f"{folder}: token files need a folder that all workers reach under a local path")
    return unquote(address.path)


def _shard_path(folder: str, shard: int, kind: str) -> str:
    return os.path.join(folder, f"{shard:06d}.{kind}")


def write(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts into the new folder ``folder`` and return its table of shards.

    A NULL text counts as empty and has the end id alone. Rows that share an id,
    or have none, are ordered by their texts' hashes and may lie in several
    shards. An empty table gives a folder without shards.
    """
    files = local_path(folder)

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = token_ids.load(vocabulary), TaskContext.get().partitionId()
        kind = np.dtype("<u2" if encoder.size <= 1 << 16 else "<u4")
        own = {k: f"{_shard_path(files, number, k)}.{uuid.uuid4().hex}" for k in ("ids", "starts", "docs")}
        keys, ends, length = [], [np.zeros(1, np.int64)], 0
        for batch in batches:
            if not keys:
                os.makedirs(files, exist_ok=True)
                out = open(own["ids"], "wb")
            sizes = []
            for value in batch["_text"]:
                ids = encoder.ids(value.as_py())
                out.write(ids.astype(kind).tobytes() + end_id.to_bytes(kind.itemsize, "little"))
                sizes.append(len(ids) + 1)
            ends.append(length + np.cumsum(sizes, dtype=np.int64))
            length += sum(sizes)
            keys.append(batch["_id"])
        if keys:
            out.close()
            np.concatenate(ends).astype("<u8").tofile(own["starts"])
            with pa.OSFile(own["docs"], "wb") as sink, pa.ipc.new_file(sink, pa.schema([("doc_id", keys[0].type)])) as writer:
                for column in keys:
                    writer.write(pa.record_batch([column], ["doc_id"]))
            for k, path in own.items():
                os.replace(path, _shard_path(files, number, k))
            row = (number, kind.itemsize, sum(map(len, keys)), length)
            yield pa.record_batch([pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
                                  ["shard", "id_bytes", "documents", "tokens"])

    body = docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    order = ["_id", "_hash", "_row"]  # the last two divide rows that share an id
    keyed = body.withColumns({"_hash": F.xxhash64("_text"), "_row": F.monotonically_increasing_id()})
    written = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("_id", "_text").mapInArrow(shard, _SHARDS)
    table = f"{folder.rstrip('/')}/shards"
    written.write.parquet(f"{table}/sizes")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    sizes = docs.sparkSession.read.parquet(f"{table}/sizes")
    bases = {f"first_{c}": F.coalesce(F.sum(f"{c}s").over(before), F.lit(0)) for c in ("document", "token")}
    sizes.withColumns(bases).write.parquet(f"{table}/placed")
    return shards(docs.sparkSession, folder)


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards in ``folder`` with their sizes, and how many documents and ids stand before each."""
    return spark.read.parquet(f"{folder.rstrip('/')}/shards/placed")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in ``folder``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    Ids come as little-endian unsigned 32-bit integers and close with the end
    id. Every shard is mapped into memory by a task of its own.
    """
    files, table = local_path(folder), shards(spark, folder)
    count = table.count()
    if not count:
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids binary")
    first = table.agg(F.min("shard")).first()[0]
    with pa.memory_map(_shard_path(files, first, "docs")) as source:
        key = pa.ipc.open_file(source).schema.field("doc_id").type

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            path = {k: _shard_path(files, row["shard"], k) for k in ("ids", "starts", "docs")}
            ids = np.memmap(path["ids"], f"<u{row['id_bytes']}", "r")
            starts = np.memmap(path["starts"], "<u8", "r").astype(np.int64)
            with pa.memory_map(path["docs"]) as source:
                keys = pa.ipc.open_file(source).read_all()["doc_id"].combine_chunks()
            at = 0
            while at < len(keys):
                end = max(at + 1, int(np.searchsorted(starts, starts[at] + _HELD // 4, "right")) - 1)
                cut = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[at:end], starts[at + 1 : end + 1], strict=True)]
                sizes = np.diff(starts[at : end + 1])
                columns = [keys[at:end], pa.array(starts[at:end] + row["first_token"]), pa.array(sizes), pa.array(cut, pa.binary())]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                at = end

    kind = spark.createDataFrame(pa.table({"doc_id": pa.array([], key)})).schema["doc_id"].dataType.simpleString()
    spread = table.repartitionByRange(count, "shard")
    return spread.mapInArrow(documents, f"doc_id {kind}, start long, n_tokens long, ids binary")
