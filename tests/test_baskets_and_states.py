"""Baskets with very large orders, totals of carried states and counts of busy positions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.states import carried_totals
from shelfwise.operators import baskets
from shelfwise.operators import customers as cust
from shelfwise.operators import inventory as inv
from shelfwise.operators import sales
from shelfwise.plans import warehouse as wh
from shelfwise.sources.schemas import INVENTORY_RAW

START = datetime(2024, 1, 1)


def test_pairs_of_small_and_large_orders(spark):
    # Made-up lines: order 0 holds far more products than one block.
    rng = random.Random(3)
    lines = [(0, p) for p in range(150)] + [(rng.randint(1, 60), rng.randint(0, 30)) for _ in range(400)]
    lines += [(None, 1), (None, 2), (5, None), (99, 7)]
    held = defaultdict(set)
    for order, product in lines:
        if order is not None and product is not None:
            held[order].add(product)
    sold = Counter(p for products in held.values() for p in products)
    together = Counter(pair for products in held.values() for pair in combinations(sorted(products), 2))
    got = baskets.products_bought_together(spark.createDataFrame(lines * 2, "order_id long, product_id long"), block=8)
    rows = {(r.product_a, r.product_b): r for r in got.collect()}
    assert {pair: r.orders_together for pair, r in rows.items()} == together
    for (a, b), r in rows.items():
        assert (r.orders_a, r.orders_b) == (sold[a], sold[b])
        assert r.lift == pytest.approx(together[a, b] * len(held) / (sold[a] * sold[b]))


def test_one_order_of_thousands_of_products(spark):
    lines = spark.range(3000).select(F.lit(1).cast("long").alias("order_id"), F.col("id").alias("product_id"))
    pairs = baskets.product_pairs(lines)
    assert pairs.count() == pairs.distinct().count() == 3000 * 2999 // 2


def test_no_lines_no_pairs(spark):
    assert baskets.products_bought_together(
        spark.createDataFrame([], "order_id long, product_id long")).isEmpty()


def test_carried_totals_follow_keys_between_groups(spark):
    rng = random.Random(4)
    states = {(k, p): (rng.choice(["a", "b", None]), rng.choice([None, 1, 2, 30]))
              for k in range(25) for p in rng.sample(range(1, 20, 2), 3)}
    periods = sorted({p for _, p in states})
    expected = {}
    for number, period in enumerate(periods, 1):
        known = {k: states[k, p] for k, p in sorted(states, key=lambda s: s[1]) if p <= period}
        for group in {g for g, _ in known.values()}:
            values = [v for g, v in known.values() if g == group]
            given = [v for v in values if v is not None]
            expected[group, period] = (number, len(values), sum(given) if given else None)
    df = spark.createDataFrame([(*key, *state) for key, state in states.items()],
                               "id long, period int, grp string, v long")
    got = carried_totals(df, ["id"], "period", ["grp"], "v")
    assert {(r.grp, r.period): (r.number, r["keys"], r.total) for r in got.collect()} == expected


def test_laws_of_cohorts(spark, data_root):
    fact = wh.staged(spark, f"{data_root}/odd")["stg_fact_sales"]
    got = cust.cohort_retention(fact).cache()
    first = got.where("months_since = 0")
    buyers = fact.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    assert first.where("retention <> 1").isEmpty()
    assert first.agg(F.sum("cohort_size")).first()[0] == buyers.select("customer_id").distinct().count()
    assert got.exceptAll(cust.cohort_retention(fact.union(fact))).isEmpty()


def test_later_loads_change_no_earlier_figures(spark, data_root):
    fact = wh.stg.stg_fact_sales(wh.RawTables(spark, f"{data_root}/odd").orders_raw, keep_load_time=True)
    full = sales.monthly_sales_revisions(fact).cache()
    until = sales.monthly_sales_revisions(fact.where("ingestion_date < '2024-01-01'")).cache()
    assert until.count() and until.exceptAll(full).isEmpty()
    assert full.where("known_month < '2024-01-01'").exceptAll(until).isEmpty()


def test_counts_of_a_busy_position(spark):
    # Made-up readings and sales, most of them of product 1 in store 1.
    rng = random.Random(8)
    places = [(1, 1)] * 8 + [(1, 2), (2, 1), (None, 1)]
    readings = [(rng.choice([i, None]), *rng.choice(places), START + timedelta(hours=rng.randint(0, 300)),
                 rng.choice([None, *range(40)])) for i in range(500)]
    orders = [(o, rng.choice([1, 1, 1, 2, None]), rng.choice([None, START + timedelta(hours=rng.randint(-20, 330))]))
              for o in range(300)]
    lines = [(rng.randint(0, 320), rng.choice([1, 1, 1, 2, None]), rng.choice([None, 1, 2, 3])) for _ in range(900)]
    stands = {}
    for event, product, store, at, level in readings:
        if product is not None and level is not None:
            rank = (event is not None, event or 0, level)
            stands[product, store, at] = max(stands.get((product, store, at), rank), rank)
    placed = {o: (s, at) for o, s, at in orders}
    expected, before = {}, {}
    for product, store, at in sorted(stands):
        level = stands[product, store, at][2]
        if (product, store) in before:
            since, earlier = before[product, store]
            units = sum(q or 0 for o, p, q in lines if p == product and placed.get(o, (None,))[0] == store
                        and placed[o][1] and since < placed[o][1] <= at)
            expected[product, store, at] = (since, level - earlier, units, level - earlier + units)
        before[product, store] = (at, level)
    inventory = spark.createDataFrame([(*r, "IN", "x", START) for r in readings], INVENTORY_RAW)
    got = inv.stock_shrinkage(
        inventory, spark.createDataFrame(lines, "order_id long, product_id long, quantity int"),
        spark.createDataFrame(orders, "order_id long, store_id long, order_timestamp timestamp_ntz"), num_ranges=7)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == expected
