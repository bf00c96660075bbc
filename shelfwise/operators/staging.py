"""Staging projections of the raw tables and the calendar.

The projections keep every row: nothing is filtered, trimmed, case-folded or
deduplicated. They only fix the column list and its order, drop the load time
(except for customers, whose history needs it) and derive calendar dates. Each is
stated once, as a column list, and serves both DataFrames and catalog views.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

# Staging result -> its raw table and columns.
PROJECTIONS: dict[str, tuple[str, tuple[str, ...]]] = {
    "stg_dim_customers": ("customers_raw", (
        "customer_id", "customer_name", "email", "region", "signup_date", "source_system",
        "ingestion_date")),
    "stg_dim_products": ("products_raw", (
        "product_id", "product_name", "category", "brand", "price", "cost", "is_active",
        "source_system")),
    "stg_dim_stores": ("stores_raw", (
        "store_id", "store_name", "city", "country", "manager_name", "opening_date",
        "source_system")),
    "stg_dim_employees": ("employees_raw", (
        "employee_id", "employee_name", "department", "employment_type", "hire_date", "salary",
        "store_id", "source_system")),
    "stg_dim_order_items": ("order_items_raw", (
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_amount",
        "source_system")),
    "stg_fact_sales": ("orders_raw", (
        "order_id", "customer_id", "CAST(order_timestamp AS DATE) AS order_date",
        "order_timestamp", "order_status", "payment_method", "shipping_city", "store_id",
        "shipping_country", "total_order_amount", "source_system")),
    "stg_fact_inventory": ("inventory_raw", (
        "inventory_event_id", "product_id", "store_id",
        "CAST(inventory_date AS DATE) AS inventory_date",
        "inventory_date AS inventory_timestamp", "stock_level", "inventory_movement",
        "source_system")),
}


def staging_query(name: str, source: str) -> str:
    """The SQL of a staging view over ``source``, a table's name or a quoted path."""
    return f"SELECT {', '.join(PROJECTIONS[name][1])} FROM {source}"


def calendar_query(as_of: date | str, days: int = 5000) -> str:
    """The SQL of the calendar: one row per day for ``days`` days ending on ``as_of``.

    Days are counted by a range, so no source table and no window is needed.
    """
    return f"""SELECT date_id, year(date_id) AS year, quarter(date_id) AS quarter,
        month(date_id) AS month, day(date_id) AS day, date_format(date_id, 'EEEE') AS day_of_week
        FROM (SELECT date_sub(DATE'{as_of}', CAST(id AS INT)) AS date_id FROM range({int(days)}))"""


def _projected(raw: DataFrame, name: str) -> DataFrame:
    return raw.selectExpr(*PROJECTIONS[name][1])


def stg_dim_customers(customers_raw: DataFrame) -> DataFrame:
    return _projected(customers_raw, "stg_dim_customers")


def stg_dim_products(products_raw: DataFrame) -> DataFrame:
    return _projected(products_raw, "stg_dim_products")


def stg_dim_stores(stores_raw: DataFrame) -> DataFrame:
    return _projected(stores_raw, "stg_dim_stores")


def stg_dim_employees(employees_raw: DataFrame) -> DataFrame:
    return _projected(employees_raw, "stg_dim_employees")


def stg_dim_order_items(order_items_raw: DataFrame) -> DataFrame:
    return _projected(order_items_raw, "stg_dim_order_items")


def stg_fact_sales(orders_raw: DataFrame, keep_load_time: bool = False) -> DataFrame:
    """Order rows with the calendar date of the order added.

    ``keep_load_time`` keeps ``ingestion_date`` last, for merges by load time.
    """
    return orders_raw.selectExpr(*PROJECTIONS["stg_fact_sales"][1],
                                 *(["ingestion_date"] if keep_load_time else []))


def stg_fact_inventory(inventory_raw: DataFrame) -> DataFrame:
    """Stock readings with the reading's date and original time side by side."""
    return _projected(inventory_raw, "stg_fact_inventory")


def stg_dim_time(spark: SparkSession, as_of: date | str, days: int = 5000) -> DataFrame:
    """One row per day for ``days`` days ending on ``as_of`` (inclusive)."""
    return spark.sql(calendar_query(as_of, days))
