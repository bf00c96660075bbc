"""Runnable jobs over stored tables: each takes a session and the tables' folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from . import (alignment, contamination, credentials, licences, neardup, neighbours, quality,
               substrings, suffixes, token_counts, tokens, toxicity)

# Rows whose hashed id falls here are never learned from.
HELD_OUT = "crc32(cast(doc_id AS string)) % 5 = 0"


def read(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def run_licence_scan(spark: SparkSession, location: str) -> DataFrame:
    """Licence phrases, labels and covered template spans of every document."""
    return licences.scan_licences(read(spark, location, "documents"))


def fit_toxicity_model(spark: SparkSession, location: str) -> toxicity.ToxicityModel:
    """The toxicity model of a location, learned without its held-out rows."""
    return toxicity.fit_toxicity(
        read(spark, location, "documents"),
        read(spark, location, "labels").where(~F.expr(HELD_OUT)))


def run_toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """A toxicity score for every document, with the rows held out of learning marked."""
    scores = toxicity.score_toxicity(read(spark, location, "documents"),
                                     fit_toxicity_model(spark, location))
    return scores.select("doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"),
                         "score", "predicted")


def run_token_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    encoded = tokens.encode_texts(read(spark, location, "documents"), tokens.read_tokenizer(),
                                  decoded=True)
    return encoded.select(
        "doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def run_secret_scan(spark: SparkSession, location: str) -> DataFrame:
    """Secrets in every document, scanned through a ledger of this run's own.

    A standing job would keep one ledger between runs and scan only new texts.
    """
    docs = read(spark, location, "documents")
    ledger = credentials.SecretLedger(spark, f"{checkpoint_dir(spark)}/secrets-{uuid.uuid4().hex}")
    ledger.update(docs)
    return credentials.secret_report(docs, ledger)


def run_passage_removal(spark: SparkSession, location: str) -> DataFrame:
    """Every document without passages of 35 words that also stand elsewhere."""
    kept = substrings.remove_repeated_passages(read(spark, location, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def run_byte_removal(spark: SparkSession, location: str) -> DataFrame:
    """Every document without strings of 400 bytes that also stand elsewhere."""
    kept = suffixes.remove_repeated_bytes(read(spark, location, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def run_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share 85 in 100 of their three-word shingles."""
    return neardup.near_duplicates(read(spark, location, "documents"), shingle=3, percent=85)


def run_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Documents that give away benchmark items, with the items."""
    return contamination.find_contamination(read(spark, location, "documents"),
                                            read(spark, location, "benchmark"))


def run_quality_sample(spark: SparkSession, location: str) -> DataFrame:
    """Every document's importance weight and whether the sample keeps it.

    The target is what annotators marked as good; the sample keeps half of all.
    """
    docs, labels = read(spark, location, "documents"), read(spark, location, "labels")
    weights = quality.importance_weights(docs, quality.target_texts(docs, labels))
    return quality.resample(weights)


def run_nearest_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read(spark, location, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def run_token_counts(spark: SparkSession, location: str, limit: int = 512) -> DataFrame:
    """Token counts of every document, and whether they exceed a context of ``limit``."""
    counts = token_counts.count_tokens(read(spark, location, "documents"), tokens.read_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def run_tokenizer_alignment(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment.align_tokenizers(
        read(spark, location, "documents"), tokens.read_tokenizer(), alignment.read_pieces(),
        digest=True).withColumnRenamed("groups", "groups_sha256")
