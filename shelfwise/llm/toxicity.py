"""Toxicity: a character n-gram classifier scaled by naive Bayes log-count ratios.

Every n-gram of a text is a yes-or-no feature, hashed into a fixed number of
buckets. Its value is the log ratio of how often toxic and clean texts hold it,
so that a logistic regression starts from what naive Bayes knows of it. Counting
runs on Spark; only the strongest features and a bounded sample of labelled
texts, reduced to those features, reach the driver to fit the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import RollingHash, lower_ascii, map_texts, text_pieces

NGRAMS = (4, 6)
BUCKET_BITS = 22
_CHAR_BASE = 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the kept buckets (sorted by bucket) and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def table(self) -> np.ndarray:
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[self.buckets] = self.weights
        return table


def _features(column: pa.Array, kept: np.ndarray | None = None
              ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct (row, bucket) pairs of whole texts, for runs of rows.

    Yields (first row, rows, row of each pair, bucket of each pair). With
    ``kept``, a flag for each bucket, other buckets are left out.
    """
    for first, data, offsets in text_pieces(column):
        chars = np.frombuffer(lower_ascii(data).tobytes().decode("utf-8", "replace")
                              .encode("utf-32-le"), np.uint32)
        ends = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        rolling = RollingHash(chars.astype(np.uint64) + np.uint64(1), _CHAR_BASE)
        row_of = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        pairs = []
        for n in NGRAMS:
            starts = np.arange(max(0, len(chars) - n + 1))
            starts = starts[starts + n <= ends[1:][row_of[starts]]]
            buckets = (rolling.of(starts, starts + n) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            rows = row_of[starts]
            if kept is not None:
                chosen = kept[buckets]
                buckets, rows = buckets[chosen], rows[chosen]
            pairs.append((rows << BUCKET_BITS) | buckets)
        pairs = np.unique(np.concatenate(pairs))
        yield first, len(ends) - 1, pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_per_class: int = 6000,
                 max_features: int = 3000, min_texts: int = 2, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from at most ``max_per_class`` labelled texts of each class.

    The texts are those with the smallest hashed ids, so a rerun picks the same
    ones. Where an id is labelled more than once, toxic wins; NULL ids and
    labels are ignored. Without texts of both classes the model knows no
    features and scores every text below one half.
    """
    known = (labels.where(labels[id_col].isNotNull() & labels[label_col].isNotNull())
             .groupBy(labels[id_col].alias("doc_id")).agg(F.max(label_col).alias("label")))
    # Bounded by two classes of max_per_class ids, hence the broadcast.
    chosen = F.broadcast(known.where("label = 1").orderBy(F.xxhash64("doc_id"), "doc_id")
                         .limit(max_per_class)
                         .union(known.where("label = 0").orderBy(F.xxhash64("doc_id"), "doc_id")
                                .limit(max_per_class)))
    texts = (docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
             .join(chosen, "doc_id").select("label", "text"))
    n_texts = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if not n_texts.get(0) or not n_texts.get(1):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), -2.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False)
            for first, _, rows, buckets in _features(batch.column("text")):
                np.add.at(seen, (label[first + rows], buckets), 1)
        used = np.flatnonzero(seen.any(axis=0))
        for part in np.array_split(used, len(used) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (part, seen[0][part], seen[1][part])],
                names=["bucket", "clean", "toxic"])

    rate = lambda k, label: (F.sum(k) + 1) / (n_texts[label] + 2)
    ratios = (texts.mapInArrow(count, "bucket long, clean int, toxic int").groupBy("bucket")
              .agg(F.log(rate("toxic", 1) / rate("clean", 0)).alias("ratio"),
                   (rate("toxic", 1) - rate("clean", 0)).alias("lead"),
                   F.sum(F.col("clean") + F.col("toxic")).alias("texts"))
              .where(F.col("texts") >= min_texts)
              .orderBy(F.abs(F.col("ratio") * F.col("lead")).desc(), "bucket").limit(max_features)
              .select("bucket", "ratio").orderBy("bucket").toArrow())
    buckets = ratios["bucket"].to_numpy()
    ratio = ratios["ratio"].to_numpy()
    kept = np.zeros(1 << BUCKET_BITS, bool)
    kept[buckets] = True

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("label")
            for first, n, rows, found in _features(batch.column("text"), kept):
                ends = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [label.slice(first, n), pa.ListArray.from_arrays(ends, found.astype(np.int32))],
                    names=["label", "found"])

    sample = texts.mapInArrow(reduce, "label int, found array<int>").toArrow()
    found = sample["found"].combine_chunks()
    sizes = np.diff(found.offsets.to_numpy())
    weights, intercept = _logistic(
        np.repeat(np.arange(len(sizes)), sizes),
        np.searchsorted(buckets, found.flatten().to_numpy()),
        sample["label"].to_numpy().astype(np.float64), ratio)
    return ToxicityModel(buckets, weights.astype(np.float32), intercept)


def _logistic(rows: np.ndarray, features: np.ndarray, label: np.ndarray, ratio: np.ndarray,
              steps: int = 300, penalty: float = 1e-2) -> tuple[np.ndarray, float]:
    """Weights of present features and the intercept, both classes counting alike."""
    weight = np.where(label == 1, 0.5 / label.sum(), 0.5 / (1 - label).sum())
    values = ratio[features]
    inner, shift = np.zeros(len(ratio)), 0.0
    speed, shift_speed = np.full(len(ratio), 1e-8), 1e-8
    for _ in range(steps):
        margin = np.bincount(rows, inner[features] * values, len(label)) + shift
        error = weight * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label)
        slope = np.bincount(features, error[rows] * values, len(ratio)) + penalty * inner
        speed += slope ** 2
        shift_speed += error.sum() ** 2
        inner -= 0.1 * slope / np.sqrt(speed)
        shift -= 0.1 * error.sum() / np.sqrt(shift_speed)
    return inner * ratio, float(shift)


SCORE_FIELDS = pa.schema([("score", pa.float64()), ("predicted", pa.int32())])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Score every whole text: one row (id, score 0 to 1, predicted 0 or 1) per input row.

    ``predicted`` is 1 from a score of 0.5. NULL and empty texts hold no feature
    and get the score of the intercept alone. Other columns play no part.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        kept = table != 0
        for batch in batches:
            margin = np.full(batch.num_rows, model.intercept)
            for first, n, rows, found in _features(batch.column("text"), kept):
                margin[first:first + n] += np.bincount(rows, table[found], n)
            scores = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=["doc_id", *SCORE_FIELDS.names])

    return map_texts(docs, id_col, text_col, score, SCORE_FIELDS)
