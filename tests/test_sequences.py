"""Range-partitioned neighbours equal lag/lead over a window per key."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.functions.sequences import with_last_known, with_neighbour
from shelfwise.operators import history as hist
from shelfwise.sources.raw import RawTables
from shelfwise.sources.schemas import CUSTOMERS_RAW


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.mark.parametrize("direction", ["previous", "next"])
def test_neighbours_match_window(spark, direction):
    rng = random.Random(11)
    # Made-up rows: key 0 holds most of them, so it spans several ranges.
    rows = [(0 if rng.random() < 0.6 else rng.randint(1, 20), i, rng.choice(["a", "b", None]))
            for i in range(400)]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    got = with_neighbour(df, "k", ["t"], ["v", "t"], direction, "n_", num_ranges=9)
    step = F.lag if direction == "previous" else F.lead
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", "v", step("v").over(w).alias("n_v"), step("t").over(w).alias("n_t"),
                     step(F.lit(1)).over(w).isNotNull().alias("n_exists"))
    assert sorted_rows(got.select(*want.columns)) == sorted_rows(want)


def test_last_known_values_match_a_window(spark):
    rng = random.Random(12)
    # Made-up rows: key 0 spans several ranges, most of them without a value.
    rows = [(0 if rng.random() < 0.7 else rng.randint(1, 9), i or None,
             rng.choice("abc") if rng.random() < 0.03 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    got = with_last_known(df, "k", ["t"], "v", "known", num_ranges=9)
    want = df.withColumn("known", F.last("v", ignorenulls=True).over(Window.partitionBy("k").orderBy("t")))
    assert sorted_rows(got.select(*want.columns)) == sorted_rows(want)


def test_event_history_equals_window_form(spark, data_root):
    customers = RawTables(spark, f"{data_root}/odd").customers_raw
    loaded = customers.filter(F.col("ingestion_date").isNotNull())
    want = hist.apply_captures(loaded, F.col("ingestion_date"))
    got = hist.version_per_event(customers, num_ranges=7)
    assert sorted_rows(got) == sorted_rows(want.select(*got.columns))


def test_event_history_with_a_hot_customer(spark):
    # Made-up captures: customer 1 is re-captured 300 times, changing every 7th time.
    base = datetime(2024, 1, 1)
    rows = [(1, f"name{i // 7}", "x@example.com", "North", base, "CRM_SYSTEM",
             base + timedelta(hours=i)) for i in range(300)]
    rows += [(c, "other", None, "South", base, "CRM_SYSTEM", base) for c in range(2, 40)]
    customers = spark.createDataFrame(rows, CUSTOMERS_RAW)
    got = hist.version_per_event(customers, num_ranges=8)
    hot = got.filter("customer_id = 1").orderBy("valid_from").collect()
    assert len(hot) == 43
    assert all(a.valid_to == b.valid_from for a, b in zip(hot, hot[1:]))
    assert hot[-1].valid_to is None
    assert got.filter("customer_id != 1").count() == 38
