"""Prepares documents for training: filters, deduplicates, cleans and encodes them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import contamination, credentials, jobs, neardup, tokens, toxicity
from shelfwise.sources.store import stored
from shelfwise.session import checkpoint_dir


def row_key(docs: DataFrame) -> Column:
    """Tells rows apart by id and text, as ids may be missing or repeated."""
    return F.struct(docs["doc_id"], F.md5(docs["text"]))


def _without(docs: DataFrame, key: Column, rejected: DataFrame) -> DataFrame:
    """The documents whose key is not among the rejected ones."""
    return docs.join(rejected.select(F.col("doc_id").alias("_rejected")).distinct(),
                     key == F.col("_rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects.

    Each row is judged by its own text, with or without an id. Documents without text stay.
    """
    model = toxicity.fit_toxicity(docs, jobs.read(spark, location, "labels"))
    keyed = docs.select(row_key(docs).alias("doc_id"), "text")
    return _without(docs, row_key(docs), toxicity.score_toxicity(keyed, model).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Rows that share an id count as one document and stay or go together; rows without an
    id stay, as do documents without words.
    """
    return _without(docs, docs["doc_id"], neardup.near_duplicates(docs).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Leave out documents that give away benchmark items, each row judged by its own text."""
    keyed = docs.select(row_key(docs).alias("doc_id"), "text")
    return _without(docs, row_key(docs), contamination.find_contamination(
        keyed, jobs.read(spark, location, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay."""
    ledger = credentials.SecretLedger(spark, f"{checkpoint_dir(spark)}/secrets-{uuid.uuid4().hex}")
    ledger.update(docs)
    return credentials.hide_secrets(docs, ledger)


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of every text, packed as little-endian unsigned 32-bit integers."""
    encoded = tokens.encode_texts(docs, tokens.read_tokenizer())
    return encoded.withColumn("n_tokens", (F.length("tokens") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before has written.

    An empty table passes through all stages and gives an empty result.
    """
    docs = jobs.read(spark, location, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, location))
    return docs
