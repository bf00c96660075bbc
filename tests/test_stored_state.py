"""Stored tables stay readable, keep late rows and are checked as they stand."""

from __future__ import annotations

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import estimates, history, maintenance, models, streams, warehouse
from shelfwise.sources.store import Warehouse


@pytest.fixture()
def landing(tmp_path, data_root):
    """A copy of the order and customer tables that a test may extend."""
    for name in ("orders_raw", "customers_raw"):
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet/part-0.parquet")
    return tmp_path


def test_results_outlive_later_rebuilds(spark, data_root):
    location = f"{data_root}/sf0.001"
    first = [warehouse.run_customers_segmentation(spark, location),
             warehouse.run_fact_inventory(spark, location)]
    before = [df.count() for df in first]
    warehouse.run_build_warehouse(spark, location)
    models.run_rfm_clusters(spark, location)
    estimates.run_approx_customers_rfm(spark, location)
    assert [df.count() for df in first] == before


def test_checks_report_changes_in_stored_tables(spark, data_root):
    location = f"{data_root}/sf0.001"
    fact = warehouse.run_fact_sales(spark, location)
    customers = warehouse.run_dim_customers(spark, location)
    wh = Warehouse(spark)
    wh.publish_table(fact.withColumn("total_order_amount", F.lit(-1).cast("decimal(12,2)")), "fact_sales")
    wh.publish_table(customers.where("customer_id % 2 = 0"), "dim_customers")
    assert warehouse.run_negative_orders(spark, location).count() >= fact.count() - 1
    assert warehouse.run_reconcile_sales_total(spark, location).count() == 1
    assert warehouse.run_reconcile_customer_count(spark, location).count() == 1
    report = {r.test_name: r.status for r in warehouse.run_data_tests(spark, location).collect()}
    assert set(report.values()) == {"fail"}
    warehouse.run_fact_sales(spark, location)
    warehouse.run_dim_customers(spark, location)


def test_late_orders_of_a_known_year_are_merged(spark, landing):
    orders = spark.read.parquet(str(landing / "orders_raw.parquet"))
    known = maintenance.run_upsert_fact_sales(spark, str(landing)).count()
    late = orders.where("order_id IS NOT NULL").limit(50).withColumn("order_id", F.col("order_id") + 10**15)
    expected = late.select("order_id").distinct().count()
    late.coalesce(1).write.mode("append").parquet(str(landing / "orders_raw.parquet"))
    assert maintenance.run_upsert_fact_sales(spark, str(landing)).count() == known + expected


def test_late_customers_enter_the_history(spark, landing):
    customers = spark.read.parquet(str(landing / "customers_raw.parquet"))
    history.run_replay_customer_history(spark, str(landing)).count()
    oldest = customers.where("customer_id IS NOT NULL AND ingestion_date IS NOT NULL").orderBy(
        "ingestion_date").limit(5).withColumn("customer_id", F.col("customer_id") + 10**15)
    oldest.coalesce(1).write.mode("append").parquet(str(landing / "customers_raw.parquet"))
    after = history.run_replay_customer_history(spark, str(landing))
    assert after.where(f"customer_id >= {10**15}").select("customer_id").distinct().count() >= 1
    table = Warehouse(spark).versioned("fresh_history_for_test", "snapshots")
    fresh = history.replay(table, spark.read.parquet(str(landing / "customers_raw.parquet")))
    assert after.exceptAll(fresh).isEmpty() and fresh.exceptAll(after).isEmpty()


def test_second_delivery_at_the_same_path_adds_rows(spark, landing):
    loaded_at = datetime(2026, 1, 1)
    source = str(landing / "orders_raw.parquet")
    first = maintenance.load_raw_batch(spark, "orders_raw", source, loaded_at).count()
    before = maintenance.raw_table(spark, "orders_raw").count()
    maintenance.load_raw_batch(spark, "orders_raw", source, loaded_at)
    assert maintenance.raw_table(spark, "orders_raw").count() == before
    spark.read.parquet(source).limit(7).coalesce(1).write.parquet(f"{landing}/next")
    shutil.rmtree(source)
    shutil.copytree(f"{landing}/next", source)
    maintenance.load_raw_batch(spark, "orders_raw", source, loaded_at)
    assert maintenance.raw_table(spark, "orders_raw").count() == before + 7 and first > 7


def test_streams_read_tables_that_are_folders(spark, landing):
    rows = spark.read.parquet(str(landing / "orders_raw.parquet")).count()
    assert streams.run_stream_orders_to_fact_sales(spark, str(landing)).count() == rows
