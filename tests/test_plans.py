"""Physical plans keep the properties the jobs are designed around."""

from __future__ import annotations

import pytest

from shelfwise.operators import customers as cust
from shelfwise.operators import inventory as inv
from shelfwise.operators import sales
from shelfwise.operators import staging as stg
from shelfwise.plans import warehouse as wh
from shelfwise.sources.raw import RawTables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return RawTables(spark, f"{data_root}/sf0.01")


@pytest.mark.parametrize("name", ["monthly_sales", "customer_lifetime", "customers_rfm",
                                  "top_products_per_cat", "inventory_health",
                                  "sales_by_category_month", "order_line_mismatch"])
def test_no_python_in_marts(spark, data_root, name):
    text = plan(getattr(wh, f"run_{name}")(spark, f"{data_root}/sf0.01"))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_rfm_ranking_keeps_rows_off_one_partition(spark, raw):
    segments = cust.customers_segmentation(stg.stg_fact_sales(raw.orders_raw), "2026-01-01")
    ranked = cust.customers_rfm(segments, num_ranges=4)
    ranked.count()
    lines = plan(ranked).splitlines()
    singles = [i for i, line in enumerate(lines) if "SinglePartition" in line]
    # Only the per-range size tables (one row per range) meet in one partition.
    for i in singles:
        below = " ".join(lines[i:i + 4])
        assert "_part" in below or "count(1)" in below, below


def test_velocity_filter_reaches_the_scan(raw):
    velocity = inv.sales_velocity(raw.order_items_raw, stg.stg_fact_sales(raw.orders_raw),
                                  "2026-01-01")
    text = velocity._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_timestamp,2025-10-03T00:00)" in text


def test_monthly_sales_reads_three_columns(raw):
    text = plan(sales.monthly_sales(stg.stg_fact_sales(raw.orders_raw)))
    assert ("ReadSchema: struct<order_id:bigint,order_timestamp:timestamp_ntz,"
            "total_order_amount:decimal(12,2)>") in text


def test_lines_are_summed_before_meeting_the_catalogue(raw):
    sold = sales.sold_products(raw.products_raw, raw.order_items_raw)
    text = sold._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.index("Join Inner")
    # The per-product aggregate of the lines sits below the join.
    assert "Aggregate [product_id" in text[join_at:]


def test_null_keys_are_spread_in_star_slices(raw):
    sliced = sales.sales_by_region_month(stg.stg_fact_sales(raw.orders_raw), raw.customers_raw)
    text = sliced._jdf.queryExecution().optimizedPlan().toString()
    assert "_null_key" in text and "xxhash64" in text


def test_star_slices_read_only_the_columns_in_use(raw):
    sliced = sales.sales_by_store_city_month(stg.stg_fact_sales(raw.orders_raw), raw.stores_raw)
    # Spark cuts the printed schema short.
    assert ("ReadSchema: struct<order_id:bigint,store_id:bigint,order_timestamp:timestamp_ntz,"
            "total_order") in plan(sliced)
