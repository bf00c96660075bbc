"""Declared schemas of the seven raw source tables.

No key, foreign key or NOT NULL is enforced: every column is nullable, ids may
repeat and references may dangle. Every table ends with ``source_system`` and
``ingestion_date`` (load time, timestamp without zone).
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

MONEY = DecimalType(10, 2)
TOTAL = DecimalType(12, 2)


def _table(*fields: tuple[str, object]) -> StructType:
    cols = list(fields) + [("source_system", StringType()),
                           ("ingestion_date", TimestampNTZType())]
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


CUSTOMERS_RAW = _table(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("email", StringType()),
    ("region", StringType()),
    ("signup_date", TimestampNTZType()),
)

PRODUCTS_RAW = _table(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("brand", StringType()),
    ("price", MONEY),
    ("cost", MONEY),
    ("is_active", BooleanType()),
)

STORES_RAW = _table(
    ("store_id", LongType()),
    ("store_name", StringType()),
    ("city", StringType()),
    ("country", StringType()),
    ("manager_name", StringType()),
    ("opening_date", DateType()),
)

EMPLOYEES_RAW = _table(
    ("employee_id", LongType()),
    ("employee_name", StringType()),
    ("department", StringType()),
    ("employment_type", StringType()),
    ("hire_date", DateType()),
    ("salary", TOTAL),
    ("store_id", LongType()),
)

ORDER_ITEMS_RAW = _table(
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("discount_amount", MONEY),
)

ORDERS_RAW = _table(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("store_id", LongType()),
    ("order_timestamp", TimestampNTZType()),
    ("order_status", StringType()),
    ("payment_method", StringType()),
    ("shipping_city", StringType()),
    ("shipping_country", StringType()),
    ("total_order_amount", TOTAL),
)

INVENTORY_RAW = _table(
    ("inventory_event_id", LongType()),
    ("product_id", LongType()),
    ("store_id", LongType()),
    ("inventory_date", TimestampNTZType()),
    ("stock_level", IntegerType()),
    ("inventory_movement", StringType()),
)

# Raw tables by logical name, in load order.
RAW_SCHEMAS: dict[str, StructType] = {
    "customers_raw": CUSTOMERS_RAW,
    "products_raw": PRODUCTS_RAW,
    "stores_raw": STORES_RAW,
    "employees_raw": EMPLOYEES_RAW,
    "order_items_raw": ORDER_ITEMS_RAW,
    "orders_raw": ORDERS_RAW,
    "inventory_raw": INVENTORY_RAW,
}

# The id column of each raw table.
RAW_KEYS: dict[str, str] = {
    "customers_raw": "customer_id",
    "products_raw": "product_id",
    "stores_raw": "store_id",
    "employees_raw": "employee_id",
    "orders_raw": "order_id",
    "order_items_raw": "order_item_id",
    "inventory_raw": "inventory_event_id",
}
