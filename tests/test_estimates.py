"""Approximate marts stay within their allowed error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import approx
from shelfwise.operators import customers as cust
from shelfwise.operators import staging as stg
from shelfwise.sources.raw import RawTables


@pytest.fixture(scope="module")
def fact(spark, data_root):
    return stg.stg_fact_sales(RawTables(spark, f"{data_root}/sf0.1").orders_raw).cache()


def test_distinct_customers_within_five_percent(fact):
    est = approx.approx_distinct_customers_monthly(fact)
    exact = (fact.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
             .agg(F.countDistinct("customer_id").alias("exact")))
    cond = est["year"].eqNullSafe(exact["year"]) & est["month"].eqNullSafe(exact["month"])
    rows = est.join(exact, cond, "full_outer").collect()
    assert rows
    for r in rows:
        assert abs(r.customers - r.exact) <= 0.05 * r.exact, r


def test_spend_deciles_rank_error(fact):
    lifetime = cust.customer_lifetime(fact)
    values = sorted(r.total_spend for r in lifetime.filter(F.col("total_spend").isNotNull())
                    .select("total_spend").collect())
    n = len(values)
    edges = approx.approx_spend_deciles(lifetime).orderBy("p").collect()
    assert [round(e.p, 1) for e in edges] == [round(0.1 * i, 1) for i in range(1, 10)]
    assert all(a.spend_at <= b.spend_at for a, b in zip(edges, edges[1:]))
    for e in edges:
        rank = sum(1 for v in values if v <= e.spend_at)
        assert math.floor((e.p - 0.01) * n) <= rank <= math.ceil((e.p + 0.01) * n), e


def test_top_products_exact(spark, data_root):
    items = RawTables(spark, f"{data_root}/sf0.1").order_items_raw
    got = [(r.product_id, r.units) for r in approx.top_products_by_units(items).collect()]
    sums = {}
    for r in items.filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull()) \
            .select("product_id", "quantity").collect():
        sums[r.product_id] = sums.get(r.product_id, 0) + r.quantity
    want = sorted(sums.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert got == want


@pytest.mark.parametrize("accuracy,tolerance", [(1_000_000, 0.0), (10_000, 0.001), (100, 0.03)])
def test_approx_rfm_within_allowed_positions(fact, accuracy, tolerance):
    segments = cust.customers_segmentation(fact, "2026-01-01").cache()
    n = segments.count()
    got = {r.customer_id: r for r in approx.approx_customers_rfm(
        segments, accuracy=accuracy).collect()}
    d = math.floor(tolerance * n)
    q, m = divmod(n, 5)

    def bucket(pos):  # ntile(5) bucket of a 1-based position
        return (pos - 1) // (q + 1) + 1 if pos <= m * (q + 1) else m + (pos - m * (q + 1) - 1) // q + 1

    orders = {"recency_score": F.col("days_since_last_order").asc_nulls_last(),
              "frequency_score": F.col("total_orders").desc_nulls_first(),
              "monetary_score": F.col("total_spend").desc_nulls_first()}
    for name, order in orders.items():
        w = Window.orderBy(order, F.col("customer_id").asc_nulls_last())
        for r in segments.select("customer_id", F.row_number().over(w).alias("p")).collect():
            low, high = bucket(max(1, r.p - d)), bucket(min(n, r.p + d))
            assert low <= got[r.customer_id][name] <= high, (name, r)
    for r in got.values():
        assert r.rfm == (r.recency_score + r.frequency_score + r.monetary_score) // 3


def test_approx_rfm_of_few_customers(fact):
    segments = cust.customers_segmentation(fact, "2026-01-01")
    assert approx.approx_customers_rfm(segments.limit(0)).isEmpty()
    assert [r.rfm for r in approx.approx_customers_rfm(segments.limit(1).cache()).collect()] == [1]
