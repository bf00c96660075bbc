"""NULL-spreading left joins, star slices and block merges behave as specified."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from shelfwise.functions.joins import left_join_on_key
from shelfwise.operators import maintenance as mnt
from shelfwise.operators.sales import star_slice
from shelfwise.sources.store import KeyBlockTable


def rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def test_left_join_keeps_every_left_row(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (None, "b"), (3, "c"), (1, "d")],
                                 "k long, v string")
    right = spark.createDataFrame([(1, "one"), (2, "two")], "k long, name string")
    got = left_join_on_key(left, right, "k")
    assert got.columns == ["k", "v", "name"]
    assert rows(got) == rows(spark.createDataFrame(
        [(1, "a", "one"), (None, "b", None), (None, "b", None), (3, "c", None), (1, "d", "one")],
        "k long, v string, name string"))


def test_left_join_with_validity_range(spark):
    facts = spark.createDataFrame([(1, 5), (1, 10), (1, 20), (None, 7), (2, 1)], "k long, t long")
    versions = spark.createDataFrame([(1, 0, 10, "old"), (1, 10, None, "new")],
                                     "k long, start long, stop long, label string")
    got = left_join_on_key(
        facts, versions, "k",
        condition=lambda l, r: (r["start"] <= l["t"]) & (r["stop"].isNull() | (l["t"] < r["stop"])),
        keep=["label"])
    assert rows(got) == rows(spark.createDataFrame(
        [(1, 5, "old"), (1, 10, "new"), (1, 20, "new"), (None, 7, None), (2, 1, None)],
        "k long, t long, label string"))


def test_star_slice_groups_by_dimension_attributes(spark):
    fact = spark.createDataFrame([(1, 10, 5), (2, 10, 7), (None, 20, 1), (9, 20, 2)],
                                 "store_id long, product_id long, units long")
    stores = spark.createDataFrame([(1, "Oslo"), (2, "Oslo")], "store_id long, city string")
    products = spark.createDataFrame([(10, "Toys")], "product_id long, category string")
    got = star_slice(fact, [(stores, "store_id"), (products, "product_id")],
                     ["city", "category"], [F.sum("units").alias("units")])
    assert rows(got) == rows(spark.createDataFrame(
        [("Oslo", "Toys", 12), (None, None, 3)], "city string, category string, units long"))


def test_block_merge_rewrites_only_touched_blocks(spark):
    path = tempfile.mkdtemp(prefix="blocks-") + "/t"
    table = KeyBlockTable(spark, path, "id", block_size=10)
    staging = tempfile.mkdtemp(prefix="staging-")
    first = spark.createDataFrame([(i, 0) for i in range(1, 40)], "id long, ingestion_date long")
    table.merge(first, lambda df: mnt.latest_by_key(df, "id"), {"batches": ["a"]}, staging)
    before = {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path)
              if d.startswith("_block=")}
    later = spark.createDataFrame([(12, 1), (15, 1)], "id long, ingestion_date long")
    table.merge(later, lambda df: mnt.latest_by_key(df, "id"), {"batches": ["a", "b"]}, staging)
    after = {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path)
             if d.startswith("_block=")}
    changed = {d for d in before if before[d] != after[d]}
    assert changed == {"_block=1"}
    merged = {r.id: r.ingestion_date for r in table.read().collect()}
    assert len(merged) == 39 and merged[12] == 1 and merged[15] == 1 and merged[11] == 0
    assert table.note() == {"batches": ["a", "b"]}
