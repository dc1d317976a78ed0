"""The operators applied to whole tables; each job takes the session and the tables' folder.

Tokenizer files are read from the folder in ``TOKENIZER_DIR`` unless a path is given.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm import bpe, embeddings, exact_dedup, importance, language_id, language_model, packing, pii, repeats, runs, search, simhash, token_files
from tavola.operators.materialize import checkpoint_folder, materialize


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def default_vocabulary() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with identical texts, and which of them stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def token_round_trip(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    docs = _table(spark, tables_dir, "documents")
    return bpe.round_trip(docs.select("doc_id", "text"), vocabulary or default_vocabulary()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Place of each piece of each document in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), vocabulary or default_vocabulary())
    stored = materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packing.pack(stored)


def token_file_contents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write the token ids of all documents to flat files, and return each document's place and checksum as read back."""
    docs = _table(spark, tables_dir, "documents")
    folder = f"{checkpoint_folder(docs) or tempfile.mkdtemp(prefix='tokens-')}/token-files-{uuid.uuid4().hex}"
    token_files.write(docs, vocabulary or default_vocabulary(), folder)
    return token_files.read(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The strongest periodic run of each document, and digests of all its runs and of its text without repetitions."""
    found = runs.periodic_runs(docs).withColumn("best", runs.strongest("runs"))
    line = "concat(r.start, ',', r.length, ',', r.period, char(10))"
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(F.expr(f"array_join(transform(runs, r -> {line}), '')"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, from profiles learned on two thirds of them."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", F.expr("crc32(cast(doc_id as string)) % 3 = 1"))
    profiles = language_id.learn_profiles(docs.filter("held_out is distinct from true"))
    found = language_id.identify(docs.select("doc_id", "text", "held_out"), profiles)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a word-pair model of six sevenths of them."""
    train = F.expr("crc32(cast(doc_id as string)) % 7 <> 2")
    return language_model.score_documents(_table(spark, tables_dir, "documents"), train)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = pii.find(_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(of_kind, pii.BASE_KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def chosen_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled good and not toxic, as large a share as these have of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    good = labels.groupBy("doc_id").agg(((F.min("quality") == 1) & (F.max("toxic") == 0)).alias("good"))
    share = good.agg(F.avg(F.coalesce("good", F.lit(False)).cast("int"))).first()[0] or 0.0
    return importance.resample(docs, importance.learn_ratios(docs, good.filter("good")), share)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of each embedding."""
    return embeddings.near_duplicates(_table(spark, tables_dir, "embeddings"))


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages of 100 bytes, and a digest of the rest."""
    kept = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
