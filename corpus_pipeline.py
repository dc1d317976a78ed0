"""From raw documents to packed training sequences.

Five stages, each a function of the session, the documents that the stage before
kept, and the folder of the other tables. Stages read documents from Parquet
files: rows are told apart by their place in those files, so that ids may repeat
or be missing. All stages but the last return the columns of the documents.

    python corpus_pipeline.py TABLES_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm import exact_dedup, jobs, language_id, packing, pii, simhash
from tavola.operators.materialize import checkpoint_folder, materialize

LEAST_LIKENESS = 0.15  # texts further from every language profile are in none of them
_PLACE = ("_file", "_row")


def _placed(docs: DataFrame) -> DataFrame:
    """Add where each row stands: a hash of its file's path and its number there."""
    return docs.select("*", F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters or far from all languages labelled in ``docs``; without labels all stay."""
    profiles = language_id.learn_profiles(docs)
    if not profiles:
        return docs
    found = language_id.nearest(profiles)(F.coalesce("text", F.lit("")))
    return docs.filter((found["lang_pred"] != language_id.UNKNOWN) & (found["lang_score"] >= LEAST_LIKENESS))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, that with the largest id."""
    copies = exact_dedup.exact_duplicates(_placed(docs), carry=_PLACE).filter("not kept").select(*_PLACE)
    return _placed(docs).join(copies, [*_PLACE], "left_anti").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of close fingerprints, that with the smallest id."""
    groups = simhash.near_duplicates(_placed(docs), carry=_PLACE, root="_group")  # groups may share their smallest id
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *_PLACE)).alias("first")
    kept = groups.groupBy("_group").agg(first).select(*[F.col("first")[c].alias(c) for c in _PLACE])
    return _placed(docs).join(kept, [*_PLACE], "left_semi").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data in the texts; lengths follow."""
    masked = pii.mask(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all texts, placed in sequences of 2048."""
    pieces = materialize(packing.token_pieces(docs, jobs.default_vocabulary()))
    return packing.pack(pieces, group_pieces=2048)  # groups hold the ids themselves, so they are smaller


STAGES = [
    ("language", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    if not checkpoint_folder(docs):  # a local session without a shared folder
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
