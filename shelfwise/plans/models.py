"""Learned marts: behaviour clusters, churn risk and demand forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..operators import customers as cust
from ..operators import inventory as inv
from ..operators import models
from ..operators import staging as stg
from ..sources.raw import RawTables
from ..sources.store import Warehouse, stored
from .warehouse import DWH, PERIOD_CLOSE


def run_rfm_clusters(spark: SparkSession, location: str,
                     as_of: date = PERIOD_CLOSE) -> DataFrame:
    """K-means clusters of customers on recency, frequency and spend."""
    fact = stg.stg_fact_sales(RawTables(spark, location).orders_raw)
    segments = stored(cust.customers_segmentation(fact, as_of))
    return Warehouse(spark).publish_table(models.rfm_clusters(segments), "rfm_clusters", DWH)


def run_churn_risk(spark: SparkSession, location: str,
                   as_of: date = PERIOD_CLOSE) -> DataFrame:
    """Probability of no order in the next 90 days, per customer."""
    raw = RawTables(spark, location)
    fact = stored(stg.stg_fact_sales(raw.orders_raw))
    return Warehouse(spark).publish_table(
        models.churn_risk(fact, raw.customers_raw, as_of), "churn_risk", DWH)


def run_demand_forecast(spark: SparkSession, location: str,
                        as_of: date = PERIOD_CLOSE) -> DataFrame:
    """Daily unit forecast per product and store for the next 90 days."""
    raw = RawTables(spark, location)
    fact = stg.stg_fact_sales(raw.orders_raw)
    stock = inv.latest_stock(stg.stg_fact_inventory(raw.inventory_raw))
    return Warehouse(spark).publish_table(
        models.demand_forecast(raw.order_items_raw, fact, stock, as_of),
        "demand_forecast", DWH)
