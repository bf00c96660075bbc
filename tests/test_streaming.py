"""Streaming jobs: results after restarts and late files equal the batch results."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfwise.plans import streams
from shelfwise.plans.sql import load_expected_sql
from shelfwise.sources.schemas import RAW_SCHEMAS

SQL = load_expected_sql()

JOBS = {
    "stream_monthly_sales": "orders_raw",
    "stream_daily_store_sales": "orders_raw",
    "stream_orders_to_fact_sales": "orders_raw",
    "stream_negative_order_alerts": "orders_raw",
    "stream_latest_stock": "inventory_raw",
    "stream_customer_history": "customers_raw",
}


def land(source: str, table: str, landing: str, years: list[int]) -> None:
    """Copy the rows of ``table`` loaded in ``years`` as one file per year."""
    data = pq.read_table(f"{source}/{table}.parquet")
    loaded = pc.year(data["ingestion_date"])
    for year in years:
        mask = pc.equal(loaded, year)
        pq.write_table(data.filter(mask), f"{landing}/{table}-{year}.parquet")
    if years and years[-1] == 9999:
        pq.write_table(data.filter(pc.is_null(loaded)), f"{landing}/{table}-none.parquet")


@pytest.mark.parametrize("name", ["stream_monthly_sales", "stream_orders_to_fact_sales",
                                  "stream_negative_order_alerts", "stream_daily_store_sales",
                                  "stream_customer_history", "stream_latest_stock"])
def test_replayed_batch_changes_nothing(spark, data_root, name):
    """A crash after a batch's output but before its commit replays the batch."""
    import os

    source = f"{data_root}/sf0.01"
    table = JOBS[name]
    data = pq.read_table(f"{source}/{table}.parquet")
    years = sorted({y for y in pc.year(data["ingestion_date"]).to_pylist() if y is not None})
    landing = tempfile.mkdtemp(prefix="landing-")
    land(source, table, landing, years + [9999])
    run = getattr(streams, f"run_{name}")
    before = sorted_rows(run(spark, landing))
    paths = streams._paths(spark, name.removeprefix("stream_"), landing)
    commits = f"{paths.checkpoint.removeprefix('file:')}/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    after = sorted_rows(run(spark, landing))
    assert after == before
    assert os.path.exists(f"{commits}/{last}")


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def test_inventory_health_publishes_only_changed_positions(spark):
    # Made-up rows: two positions are counted, then one of them sells.
    landing, at = tempfile.mkdtemp(prefix="landing-"), datetime(2025, 12, 1)

    def arrive(table: str, rows: list[tuple], name: str) -> None:
        spark.createDataFrame(rows, RAW_SCHEMAS[table]).write.parquet(f"{landing}/{table}-{name}.parquet")

    spark.createDataFrame([], RAW_SCHEMAS["products_raw"]).write.parquet(f"{landing}/products_raw.parquet")
    arrive("inventory_raw", [(1, 7, 1, at, 50, "IN", "x", at), (2, 8, 1, at, 5, "IN", "x", at)], "a")
    arrive("order_items_raw", [(1, 10, 7, 9, None, None, "x", at)], "a")
    arrive("orders_raw", [(11, 1, 1, at, "", "", "", "", None, "x", at)], "a")
    first = {r.product_id: r.stock_status for r in streams.run_stream_inventory_health(spark, landing).collect()}
    assert first == {7: "Dead Stock", 8: "Dead Stock"}
    arrive("orders_raw", [(10, 1, 1, at, "", "", "", "", None, "x", at)], "b")
    second = {r.product_id: r.units_sold_90d for r in streams.run_stream_inventory_health(spark, landing).collect()}
    assert second == {7: 9, 8: 0}
    paths = streams._paths(spark, "inventory_health_2026-01-01", landing)
    changes = spark.read.parquet(f"{paths.output}/positions")
    newest = changes.agg({"batch_id": "max"}).first()[0]
    assert [r.product_id for r in changes.where(f"batch_id = {newest}").collect()] == [7]
