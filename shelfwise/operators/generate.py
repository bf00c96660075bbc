"""Seeded synthetic raw tables of any size, following the source systems' rules.

Rows come from ``spark.range``, so generation is spread over all tasks. Every
random draw is a hash of (seed, column, row id): the same seed gives the same
tables whatever the partitioning or retries (``rand(seed)`` would change with
the partitioning). Order totals are computed from the generated lines, so
every order's total equals the net of its lines.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import RAW_SCHEMAS
from .sales import order_totals

# Value lists of the source systems, indexed by the row id modulo their length.
REGIONS = ["North", "South", "East", "West"]
PRODUCT_CATEGORIES = ["Electronics", "Clothing", "Home & Kitchen", "Sports"]
BRANDS = ["Nike", "Apple", "Samsung", "Adidas", "Generic"]
STORE_CITIES = ["New York", "Los Angeles", "Chicago", "Houston"]
DEPARTMENTS = ["HR", "Sales", "Operations", "Finance"]
EMPLOYMENT_TYPES = ["Full-time", "Part-time"]
ORDER_STATUSES = ["Completed", "Pending", "Cancelled", "Shipped", "Delivered"]
PAYMENT_METHODS = ["Credit Card", "Cash", "Apple Pay", "PayPal"]
SHIPPING_CITIES = ["New York", "Chicago", "Houston", "Los Angeles"]
MOVEMENTS = ["IN", "OUT", "ADJUSTMENT"]


def uniform(seed: int, name: str, row: Column | str = "n") -> Column:
    """A uniform draw in [0, 1) from the hash of (seed, name, row id)."""
    h = F.xxhash64(F.lit(seed), F.lit(name), F.col(row) if isinstance(row, str) else row)
    return F.pmod(h, F.lit(1 << 32)).cast("double") / float(1 << 32)


def draw_int(seed: int, name: str, low: int, high: int, row: str = "n") -> Column:
    """A uniform integer in [low, high]."""
    return (F.floor(uniform(seed, name, row) * (high - low + 1)) + low).cast("long")


def pick(values: list[str], row: str = "n") -> Column:
    """``values[row mod len(values)]``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (F.pmod(F.col(row), F.lit(len(values))) + 1).cast("int"))


def days_before(as_of: datetime, days: Column) -> Column:
    """``as_of`` minus a whole number of days, keeping the time of day."""
    return F.timestamp_add("DAY", -days.cast("int"), F.lit(as_of).cast("timestamp_ntz"))


def gen_numbers(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """The integers 1..n as column ``n``."""
    return spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "n")


def _typed(df: DataFrame, table: str, as_of: datetime) -> DataFrame:
    schema = RAW_SCHEMAS[table]
    df = df.withColumn("ingestion_date", F.lit(as_of))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def gen_customers(spark: SparkSession, n: int, seed: int, as_of: datetime) -> DataFrame:
    """Customers 1..n in four regions, signed up 0-3649 days before ``as_of``."""
    rows = gen_numbers(spark, n).select(
        F.col("n").alias("customer_id"),
        F.concat(F.lit("Customer_"), F.col("n")).alias("customer_name"),
        F.concat(F.lit("customer_"), F.col("n"), F.lit("@example.com")).alias("email"),
        pick(REGIONS).alias("region"),
        days_before(as_of, draw_int(seed, "signup", 0, 3649)).alias("signup_date"),
        F.lit("CRM_SYSTEM").alias("source_system"))
    return _typed(rows, "customers_raw", as_of)


def gen_products(spark: SparkSession, n: int, seed: int, as_of: datetime) -> DataFrame:
    """Products 1..n; price 5-505, cost 45-70% of the price, all active."""
    base = gen_numbers(spark, n).withColumn(
        "price", F.round(uniform(seed, "price") * 500 + 5, 2).cast("decimal(10,2)"))
    rows = base.select(
        F.col("n").alias("product_id"),
        F.concat(F.lit("Product_"), F.col("n")).alias("product_name"),
        pick(PRODUCT_CATEGORIES).alias("category"), pick(BRANDS).alias("brand"),
        "price",
        F.round(F.col("price") * (F.lit(0.45) + uniform(seed, "cost") * 0.25).cast(
            "decimal(10,8)"), 2).alias("cost"),
        F.lit(True).alias("is_active"), F.lit("ERP_SYSTEM").alias("source_system"))
    return _typed(rows, "products_raw", as_of)


def gen_stores(spark: SparkSession, n: int, seed: int, as_of: datetime) -> DataFrame:
    """Stores 1..n in four cities, opened 0-4999 days before ``as_of``."""
    rows = gen_numbers(spark, n).select(
        F.col("n").alias("store_id"), F.concat(F.lit("Store_"), F.col("n")).alias("store_name"),
        pick(STORE_CITIES).alias("city"), F.lit("USA").alias("country"),
        F.concat(F.lit("Manager_"), F.col("n")).alias("manager_name"),
        days_before(as_of, draw_int(seed, "opening", 0, 4999)).cast("date")
        .alias("opening_date"),
        F.lit("STORE_SYSTEM").alias("source_system"))
    return _typed(rows, "stores_raw", as_of)


def gen_employees(spark: SparkSession, n: int, stores: int, seed: int,
                  as_of: datetime) -> DataFrame:
    """Employees 1..n spread over stores 1..``stores``; salary 3,000-10,000."""
    rows = gen_numbers(spark, n).select(
        F.col("n").alias("employee_id"),
        F.concat(F.lit("Employee_"), F.col("n")).alias("employee_name"),
        pick(DEPARTMENTS).alias("department"), pick(EMPLOYMENT_TYPES).alias("employment_type"),
        days_before(as_of, draw_int(seed, "hire", 0, 3649)).cast("date").alias("hire_date"),
        F.round(uniform(seed, "salary") * 7000 + 3000, 2).alias("salary"),
        draw_int(seed, "store", 1, stores).alias("store_id"),
        F.lit("HR_SYSTEM").alias("source_system"))
    return _typed(rows, "employees_raw", as_of)


def gen_order_items(spark: SparkSession, n: int, orders: int, products: int, seed: int,
                    as_of: datetime) -> DataFrame:
    """Lines 1..n: line k belongs to order k up to ``orders``, later lines to a
    random order; quantity 1-10, unit price 5-505, discount 0-30% of the gross."""
    base = gen_numbers(spark, n).select(
        F.col("n").alias("order_item_id"),
        F.when(F.col("n") <= orders, F.col("n"))
        .otherwise(draw_int(seed, "order", 1, orders)).alias("order_id"),
        draw_int(seed, "product", 1, products).alias("product_id"),
        draw_int(seed, "quantity", 1, 10).cast("int").alias("quantity"),
        F.round(uniform(seed, "unit_price") * 500 + 5, 2).cast("decimal(10,2)")
        .alias("unit_price"),
        (uniform(seed, "discount") * 0.30).cast("decimal(10,8)").alias("_rate"))
    rows = base.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price",
        F.round(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") * F.col("_rate"),
                2).alias("discount_amount"),
        F.lit("ECOMMERCE_PLATFORM").alias("source_system"))
    return _typed(rows, "order_items_raw", as_of)


def gen_orders(items: DataFrame, n: int, customers: int, stores: int, seed: int,
               as_of: datetime) -> DataFrame:
    """Orders 1..n that have lines, each with the total of its lines."""
    spark = items.sparkSession
    totals = order_totals(items).withColumnRenamed("order_id", "n")
    rows = gen_numbers(spark, n).join(totals, "n").select(
        F.col("n").alias("order_id"),
        draw_int(seed, "customer", 1, customers).alias("customer_id"),
        draw_int(seed, "store", 1, stores).alias("store_id"),
        days_before(as_of, draw_int(seed, "placed", 0, 1824)).alias("order_timestamp"),
        pick(ORDER_STATUSES).alias("order_status"),
        pick(PAYMENT_METHODS).alias("payment_method"),
        pick(SHIPPING_CITIES).alias("shipping_city"),
        F.lit("USA").alias("shipping_country"),
        F.col("order_total").alias("total_order_amount"),
        F.lit("ECOMMERCE_PLATFORM").alias("source_system"))
    return _typed(rows, "orders_raw", as_of)


def gen_inventory(spark: SparkSession, n: int, products: int, stores: int, seed: int,
                  as_of: datetime) -> DataFrame:
    """Stock readings 1..n; stock 0-999, read 0-1824 days before ``as_of``."""
    rows = gen_numbers(spark, n).select(
        F.col("n").alias("inventory_event_id"),
        draw_int(seed, "product", 1, products).alias("product_id"),
        draw_int(seed, "store", 1, stores).alias("store_id"),
        days_before(as_of, draw_int(seed, "read", 0, 1824)).alias("inventory_date"),
        draw_int(seed, "stock", 0, 999).cast("int").alias("stock_level"),
        pick(MOVEMENTS).alias("inventory_movement"),
        F.lit("WAREHOUSE_SYSTEM").alias("source_system"))
    return _typed(rows, "inventory_raw", as_of)


# Default row counts of a full-size workload, used when no size is given.
DEFAULT_SIZES = {"customers_raw": 100_000, "products_raw": 500, "stores_raw": 100,
                 "employees_raw": 10_000, "order_items_raw": 1_000_000,
                 "orders_raw": 300_000, "inventory_raw": 500_000}


def generate_raw_tables(spark: SparkSession, sizes: dict[str, int] | None = None,
                        seed: int = 42, as_of: datetime = datetime(2026, 1, 1)
                        ) -> dict[str, DataFrame]:
    """All seven raw tables with the given row counts (lines and orders included)."""
    n = {**DEFAULT_SIZES, **(sizes or {})}
    items = gen_order_items(spark, n["order_items_raw"], n["orders_raw"],
                            n["products_raw"], seed, as_of)
    return {
        "customers_raw": gen_customers(spark, n["customers_raw"], seed, as_of),
        "products_raw": gen_products(spark, n["products_raw"], seed, as_of),
        "stores_raw": gen_stores(spark, n["stores_raw"], seed, as_of),
        "employees_raw": gen_employees(spark, n["employees_raw"], n["stores_raw"], seed, as_of),
        "order_items_raw": items,
        "orders_raw": gen_orders(items, n["orders_raw"], n["customers_raw"],
                                 n["stores_raw"], seed, as_of),
        "inventory_raw": gen_inventory(spark, n["inventory_raw"], n["products_raw"],
                                       n["stores_raw"], seed, as_of),
    }
