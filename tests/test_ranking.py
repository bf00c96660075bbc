"""The distributed exact ntile equals Spark's single-partition ntile."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.functions.ranking import bucket_edges, ntile_scores


@pytest.mark.parametrize("n,buckets", [(1, 5), (4, 5), (7, 5), (40, 3), (41, 10), (200, 5)])
def test_bucket_edges_match_ntile(spark, n, buckets):
    tiles = (spark.range(1, n + 1).select("id", F.ntile(buckets).over(Window.orderBy("id")).alias("b"))
             .groupBy("b").agg(F.max("id").alias("last")).collect())
    assert bucket_edges(n, buckets)[:len(tiles)] == sorted(r["last"] for r in tiles)[:buckets - 1]


@pytest.mark.parametrize("seed,options", [(1, {"num_ranges": 11}), (2, {"num_ranges": 11}),
                                          (3, {"num_ranges": 11}), (4, {}),
                                          (5, {})])
def test_ntile_scores_match_builtin(spark, seed, options):
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        spend = None if rng.random() < 0.05 else Decimal(rng.randint(-50, 40)) / 4
        orders = rng.randint(1, 4)  # heavy ties
        days = None if rng.random() < 0.05 else rng.randint(-3, 30)
        rows.append((i if rng.random() > 0.01 else None, spend, orders, days))
    df = spark.createDataFrame(
        rows, "customer_id long, total_spend decimal(22,2), total_orders long, days int")
    specs = {"m": [("total_spend", False), ("customer_id", True)],
             "f": [("total_orders", False), ("customer_id", True)],
             "r": [("days", True), ("customer_id", True)]}
    got = ntile_scores(df, specs, 5, **options)
    want = df.select(
        "customer_id", "total_spend", "total_orders", "days",
        F.ntile(5).over(Window.orderBy(F.col("total_spend").desc_nulls_first(),
                                       F.col("customer_id").asc_nulls_last())).alias("m"),
        F.ntile(5).over(Window.orderBy(F.col("total_orders").desc_nulls_first(),
                                       F.col("customer_id").asc_nulls_last())).alias("f"),
        F.ntile(5).over(Window.orderBy(F.col("days").asc_nulls_last(),
                                       F.col("customer_id").asc_nulls_last())).alias("r"))
    # Rows are identified by all columns; NULL ids are rare and distinct by position.
    def keyed(d):
        return sorted((tuple(r) for r in d.select("customer_id", "total_spend", "total_orders",
                                                    "days", "m", "f", "r").collect()),
                      key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))
    assert keyed(got) == keyed(want)
