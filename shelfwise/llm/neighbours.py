"""Approximate nearest neighbours by multiprobe p-stable hashing.

Random projections, shifted and cut into steps, put every vector into one bucket
of each table. A query also visits neighbouring buckets, those first whose borders
it lies closest to, since its neighbours are most likely to have slipped there.
Buckets follow the direction of a vector only, so long and short ones are found alike.
What the tables yield is merged and ranked by the exact inner product. A query for
which they yield too little is compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.store import stored

# Vectors and queries that meet in one row of the bucket join.
_BLOCK = 512
# Vector components that a task compares with a query that meets all vectors.
_PART = 1 << 21


class StableHash:
    """``tables`` hash functions of ``cuts`` projections with steps of ``width``."""

    def __init__(self, dimensions: int, tables: int, cuts: int, width: float, seed: int = 11):
        draw = np.random.default_rng([seed, dimensions])
        self._axes = draw.normal(size=(dimensions, tables, cuts))
        self._shift = draw.uniform(0, 1, (tables, cuts))
        self._width = width
        self._steps = np.array(sorted(product((-1, 0, 1), repeat=cuts),
                                      key=lambda s: (sum(map(abs, s)), s)))

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Bucket numbers (vector, table, probe), the most promising probes first."""
        units = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares stay finite
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        place = np.einsum("nd,dtc->ntc", units, self._axes) / self._width + self._shift
        home = np.floor(place)
        within = place - home
        # The squared way to each border crossed estimates how likely a miss is.
        low, high = within[:, :, None, :] ** 2, (1 - within[:, :, None, :]) ** 2
        cost = np.where(self._steps == -1, low, np.where(self._steps == 1, high, 0)).sum(-1)
        best = np.argsort(cost, axis=-1, kind="stable")[:, :, :probes]
        cells = (home[:, :, None, :] + self._steps[best]).astype(np.int64)
        return (cells * 1_000_003 ** np.arange(cells.shape[-1])).sum(-1)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(vectors[id_col].cast("long").alias("id"),
                          vectors[vector_col].cast("array<double>").alias("vector"))
    return (rows.where("id IS NOT NULL AND vector IS NOT NULL")
            .where(~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0))
            .withColumn("key", F.xxhash64("vector")))


def _blocks(placed: DataFrame, cell: list[str]) -> DataFrame:
    """The vectors of each cell, gathered into bounded blocks."""
    counts = placed.groupBy(*cell).agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    return (placed.join(counts, cell)
            .groupBy(*cell, F.pmod(F.hash("key"), "blocks").alias("block"))
            .agg(F.collect_list(F.struct("key", "id", "vector")).alias("rows")).drop("block"))


def _bucketed(vectors: DataFrame, probes: int, tables: int, cuts: int, width: float) -> DataFrame:
    """A row for each vector, table and visited bucket."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[int, StableHash] = {}
        for batch in batches:
            column = batch.column("vector")
            sizes = np.diff(column.offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                hashing = hashes.setdefault(size, StableHash(size, tables, cuts, width))
                for own in np.array_split(chosen := np.flatnonzero(sizes == size),
                                          len(chosen) // 1000 + 1):
                    rows = pa.array(own)
                    matrix = column.take(rows).flatten().to_numpy().reshape(len(own), size)
                    buckets = hashing.buckets(matrix, probes)
                    n = buckets.shape[2]
                    repeated = pa.array(np.repeat(own, tables * n))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("key").take(repeated), batch.column("id").take(repeated), column.take(repeated),
                         pa.array(np.full(buckets.size, size, np.int32)),
                         pa.array(np.tile(np.repeat(np.arange(tables, dtype=np.int32), n), len(own))),
                         pa.array(buckets.ravel())],
                        names=["key", "id", "vector", "size", "table", "bucket"])

    return vectors.select("key", "id", "vector").mapInArrow(
        place, "key long, id long, vector array<double>, size int, table int, bucket long")


def _parted(vectors: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vectors dealt into parts that each suit a task, and each query once for every part."""
    vectors, queries = (rows.select("key", "id", "vector", F.size("vector").alias("size"))
                        for rows in (vectors, queries))
    parts = F.broadcast(vectors.groupBy("size").agg(F.count("*").alias("n")).select(
        "size", F.ceil(F.col("n") * F.col("size") / _PART).alias("parts")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return (vectors.join(parts, "size").withColumn("part", F.pmod("key", "parts")),
            queries.join(parts, "size").withColumn("part", every))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 4,
                       cuts: int = 4, width: float = 1.5, probes: int = 30,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    ``queries`` are rows like ``vectors``; a query never finds its own id. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller id.
    Rows with a NULL id, or a vector that is NULL, zero or holds NULL or non-finite
    components, take no part; vectors of different dimensions never meet. ``width``
    is relative to vectors scaled to unit length. Equal vectors are searched once,
    with the ``k + 1`` smallest ids that any answer can need. The buckets can miss
    some neighbours, but a query for which they yield too few vectors at an acute
    angle is answered from all vectors, so no answer is shorter than it must be.
    """
    # In blocks, one row stands for many pairs, and a crowded bucket for many blocks.
    usable = _usable(vectors, id_col, vector_col)
    order = Window.partitionBy("key").orderBy("id")
    classes = stored(usable.dropDuplicates(["key", "id"]).withColumn("n", F.row_number().over(order))
                     .where(F.col("n") <= k + 1).groupBy("key")
                     .agg(F.first("vector").alias("vector"), F.min("id").alias("id"), F.collect_list("id").alias("ids")))
    asked = _usable(queries, id_col, vector_col).select("id", "key", "vector").dropDuplicates(["id", "key"])
    wanted = asked.dropDuplicates(["key"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (asked_keys, asked_rows), (keys, rows) = (
                    (own.field("key").to_numpy(),
                     own.field("vector").flatten().to_numpy().reshape(len(own), -1))
                    for own in (batch.column(c)[i].values for c in ("visits", "rows")))
                by_id = np.argsort(batch.column("rows")[i].values.field("id").to_numpy())
                keys, rows = keys[by_id], rows[by_id]  # of equal scores, the smaller id stays
                scores = asked_rows @ rows.T
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k + 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asked_keys, top.shape[1])), pa.array(keys[top].ravel()),
                     pa.array(np.take_along_axis(scores, top, 1).ravel())],
                    names=["query", "key", "score"])

    best = lambda frame, own, n: (
        frame.withColumn("rank", F.row_number().over(
            Window.partitionBy(own).orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= n))

    def search(points: DataFrame, visits: DataFrame, cell: list[str]) -> DataFrame:
        found = (_blocks(points, cell)
                 .join(_blocks(visits, cell).withColumnRenamed("rows", "visits"), cell)
                 .select("rows", "visits").mapInArrow(rank, "query long, key long, score double")
                 .groupBy("query", "key").agg(F.max("score").alias("score")))
        return best(found.join(classes.select("key", "ids"), "key")
                    .select("query", "score", F.explode("ids").alias("vec_id")), "query", k + 1).drop("rank")

    answers = stored(search(_bucketed(classes, 1, tables, cuts, width),
                            _bucketed(wanted, probes, tables, cuts, width), ["size", "table", "bucket"]))
    # Buckets favour small angles: short of k + 1 acute ones, better vectors may be unseen.
    served = answers.where("score > 0").groupBy("query").count().where(F.col("count") > k)
    short = wanted.join(served, wanted["key"] == served["query"], "left_anti")
    if not short.isEmpty():
        answers = (answers.join(served, "query", "left_semi")
                   .unionByName(search(*_parted(classes, short), ["size", "part"])))
    return best(asked.select(F.col("id").alias("query_id"), F.col("key").alias("query"))
                .join(answers, "query").where("vec_id <> query_id"), "query_id", k
                ).select("query_id", "rank", "vec_id", "score")
