"""Streaming jobs over the raw files landed in one folder.

Each job streams the files of its raw table (``<table>*.parquet``) from the
landing folder, keeps its progress under the session's checkpoint directory
and returns its result table once every landed file has been processed.
Running a job again only processes files that arrived since.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..sources.raw import RawTables
from ..streaming import jobs as st
from ..streaming.inventory import stream_inventory_health
from .history import source_tag
from .warehouse import PERIOD_CLOSE


def _paths(spark: SparkSession, job: str, landing: str) -> st.StreamPaths:
    return st.StreamPaths.for_job(spark, job, source_tag(landing))


def run_stream_orders_to_fact_sales(spark: SparkSession, landing: str) -> DataFrame:
    """Append arriving order rows to the stored sales fact, exactly once."""
    orders = st.read_landing(spark, landing, "orders_raw")
    return st.stream_orders_to_fact_sales(
        spark, orders, _paths(spark, "orders_to_fact_sales", landing))


def run_stream_negative_order_alerts(spark: SparkSession, landing: str) -> DataFrame:
    """Alert on each arriving order row with a negative total."""
    orders = st.read_landing(spark, landing, "orders_raw")
    return st.stream_negative_order_alerts(
        spark, orders, _paths(spark, "negative_order_alerts", landing))


def run_stream_monthly_sales(spark: SparkSession, landing: str) -> DataFrame:
    """Keep monthly sales current as order rows arrive."""
    orders = st.read_landing(spark, landing, "orders_raw")
    return st.stream_monthly_sales(spark, orders, _paths(spark, "monthly_sales", landing))


def run_stream_daily_store_sales(spark: SparkSession, landing: str) -> DataFrame:
    """Keep daily sales per store current as order rows arrive."""
    orders = st.read_landing(spark, landing, "orders_raw")
    return st.stream_daily_store_sales(
        spark, orders, _paths(spark, "daily_store_sales", landing))


def run_stream_latest_stock(spark: SparkSession, landing: str) -> DataFrame:
    """Keep the newest stock level per product and store as readings arrive."""
    inventory = st.read_landing(spark, landing, "inventory_raw")
    return st.stream_latest_stock(spark, inventory, _paths(spark, "latest_stock", landing))


def run_stream_customer_history(spark: SparkSession, landing: str) -> DataFrame:
    """Keep customer history per arriving capture row."""
    customers = st.read_landing(spark, landing, "customers_raw")
    return st.stream_customer_history(
        spark, customers, _paths(spark, "customer_history", landing))


def run_stream_inventory_health(spark: SparkSession, landing: str,
                                as_of: date = PERIOD_CLOSE) -> DataFrame:
    """Keep stock status current as order lines, orders and stock readings arrive."""
    lines, orders, readings = (st.read_landing(spark, landing, table) for table in
                               ("order_items_raw", "orders_raw", "inventory_raw"))
    return stream_inventory_health(
        spark, lines, orders, readings, RawTables(spark, landing).products_raw,
        _paths(spark, f"inventory_health_{as_of}", landing), as_of)
