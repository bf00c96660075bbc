"""Quality selection by importance resampling over hashed n-grams.

Two generative models, bags of hashed word n-grams, describe the target texts and
all raw texts. The log ratio of their likelihoods is a text's importance weight.
Adding Gumbel noise to the log weights and keeping the largest draws a sample
without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import stored
from .text import (WHITE_SPACE, WORD_BASE, RollingHash, lower_ascii, map_texts, text_pieces,
                   word_bounds, word_hashes)

BUCKETS = 1 << 16
WEIGHT_FIELDS = pa.schema([("n_grams", pa.int64()), ("log_weight", pa.float64())])


def _buckets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashed words and word pairs of whole texts: (first row, rows, row, bucket)."""
    for row, data, offsets in text_pieces(column):
        data = lower_ascii(data)
        starts, ends, first = word_bounds(data, offsets, WHITE_SPACE)
        rolling = RollingHash(word_hashes(data, starts, ends), WORD_BASE)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        at = np.arange(len(starts))
        pairs = at[:-1][owner[:-1] == owner[1:]]
        hashes = np.concatenate([rolling.of(at, at + 1), rolling.of(pairs, pairs + 2)])
        yield (row, len(offsets) - 1, np.concatenate([owner, owner[pairs]]),
               (hashes % np.uint64(BUCKETS)).astype(np.int64))


def gram_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts; summed on Spark, one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for *_, buckets in _buckets(batch.column("text")):
                total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])],
                                         names=["bucket", "n"])

    sums = (texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(BUCKETS, np.int64)
    total[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return total


def target_texts(docs: DataFrame, labels: DataFrame, max_texts: int = 20_000,
                 id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """At most ``max_texts`` documents labelled as good, those with the smallest hashed ids.

    The bound lets their ids reach every task, so that no text is moved.
    """
    good = (labels.where((labels[label_col] == 1) & labels[id_col].isNotNull()).select(id_col)
            .distinct().orderBy(F.xxhash64(id_col), id_col).limit(max_texts))
    return docs.join(F.broadcast(good), id_col, "left_semi")


def importance_weights(docs: DataFrame, target: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The log weight of every text: id, ``n_grams``, ``log_weight`` (mean per n-gram).

    The mean keeps long texts comparable with short ones. Texts without words,
    NULL included, weigh 0, as if both models liked them alike.
    """
    ratio = [np.log((n + 1) / (n.sum() + BUCKETS))
             for n in (gram_counts(target, text_col), gram_counts(docs, text_col))]
    ratio = ratio[0] - ratio[1]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for first, rows, row, buckets in _buckets(batch.column("text")):
                n[first:first + rows] = np.bincount(row, minlength=rows)
                total[first:first + rows] = np.bincount(row, ratio[buckets], rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(total / np.maximum(n, 1))],
                names=["doc_id", *WEIGHT_FIELDS.names])

    return map_texts(docs, id_col, text_col, weigh, WEIGHT_FIELDS)


def resample(weights: DataFrame, fraction: float = 0.5, sharpness: float = 20.0,
             seed: int = 0) -> DataFrame:
    """Draw ``fraction`` of the rows without replacement, by weight: adds ``kept``.

    ``sharpness`` multiplies the mean log weight. The noise is hashed from id and
    seed, so a rerun draws the same rows. The least kept value is found by counting
    rows in ever finer value ranges on Spark, so nothing is sorted in one task; rows
    equal to it are all kept.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = stored(weights.withColumn(
        "draw", sharpness * F.col("log_weight") - F.log(-F.log(uniform))))
    total, low, high = drawn.agg(F.count("*"), F.min("draw"), F.max("draw")).first()
    wanted, above = round(fraction * total), 0
    while total and high > low and above < wanted:
        width = (high - low) / 4096
        step = F.least(F.lit(4095), F.floor((F.col("draw") - low) / width))
        counts = dict(drawn.where(F.col("draw").between(low, high)).groupBy(step).count().collect())
        for k in sorted(counts, reverse=True):
            if above + counts[k] >= wanted:
                break
            above += counts[k]
        if counts[k] == 1 or width <= 1e-12 * max(1.0, abs(low)):
            low += k * width
            break
        low, high = low + k * width, low + (k + 1) * width
    return drawn.withColumn("kept", (F.col("draw") >= low) & F.lit(wanted > 0))
