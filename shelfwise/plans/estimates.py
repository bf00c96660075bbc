"""Approximate marts: cheaper answers for very large customer and order tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx
from ..operators import customers as cust
from ..operators import staging as stg
from ..sources.raw import RawTables
from ..sources.store import stored
from .warehouse import PERIOD_CLOSE


def _fact(spark: SparkSession, location: str) -> DataFrame:
    return stg.stg_fact_sales(RawTables(spark, location).orders_raw)


def run_approx_distinct_customers_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return approx.approx_distinct_customers_monthly(_fact(spark, location))


def run_approx_spend_deciles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate decile edges of customer lifetime spend."""
    return approx.approx_spend_deciles(cust.customer_lifetime(_fact(spark, location)))


def run_approx_top_products(spark: SparkSession, location: str) -> DataFrame:
    """The 100 products with the most units sold."""
    items = stg.stg_dim_order_items(RawTables(spark, location).order_items_raw)
    return approx.top_products_by_units(items, 100)


def run_approx_customers_rfm(spark: SparkSession, location: str,
                             as_of: date = PERIOD_CLOSE) -> DataFrame:
    """RFM scores from approximate cut points over the stored segmentation."""
    segments = stored(cust.customers_segmentation(_fact(spark, location), as_of))
    return approx.approx_customers_rfm(segments)
