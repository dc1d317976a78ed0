"""Cut long lineages before a table is read several times.

Exact whole-table ranking reads its input more than once (a sampling pass
for range boundaries, then the ranking pass). Materialising the input first
keeps those passes from recomputing everything upstream.

The table goes to the shared folder the session names in
``spark.checkpoint.dir`` (a written table survives the loss of any
executor). Without a configured folder the table is persisted instead, and a
lost partition is recomputed from its (deterministic) lineage.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def checkpoint_folder(df: DataFrame) -> str | None:
    spark = df.sparkSession
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Return ``df`` computed once.

    With a checkpoint folder the rows are written there as a Parquet table
    and read back: the lineage is cut, a lost executor costs only a re-read,
    and later readers prune columns. Without one the rows are persisted.
    """
    folder = checkpoint_folder(df)
    if folder:
        path = f"{folder.rstrip('/')}/tables/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
