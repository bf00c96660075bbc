"""Data checks. Each returns the offending rows; an empty result is a pass.

Checks return lazy DataFrames: the caller counts them or writes them out, and
violations are never collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import RAW_KEYS


def negative_orders(sales: DataFrame) -> DataFrame:
    """Orders whose total is below zero; zero and NULL pass."""
    return (sales.filter(F.col("total_order_amount") < 0)
            .select("order_id", "total_order_amount"))


def _side_by_side(left: DataFrame, right: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Two one-row, one-column results as one row with two columns.

    Both are stacked (a union) and folded by one global aggregate, so no join
    is needed.
    """
    a, b = names
    stacked = (left.select(F.lit(a).alias("_side"), F.col(left.columns[0]).alias("_v"))
               .unionByName(right.select(F.lit(b).alias("_side"),
                                         F.col(right.columns[0]).alias("_v"))))
    return stacked.agg(F.max(F.when(F.col("_side") == a, F.col("_v"))).alias(a),
                       F.max(F.when(F.col("_side") == b, F.col("_v"))).alias(b))


def reconcile_sales_total(fact: DataFrame, raw: DataFrame,
                          column: str = "total_order_amount",
                          null_safe: bool = False) -> DataFrame:
    """One row (fact_amount, raw_amount) when the two sums differ.

    By default a NULL sum (an empty side) never fails, as in a plain ``<>``
    comparison; ``null_safe=True`` treats NULL as a value.
    """
    both = _side_by_side(fact.agg(F.sum(column)), raw.agg(F.sum(column)),
                         ("fact_amount", "raw_amount"))
    a, b = F.col("fact_amount"), F.col("raw_amount")
    return both.filter(~a.eqNullSafe(b) if null_safe else a != b)


def reconcile_customer_count(dim: DataFrame, raw: DataFrame,
                             key: str = "customer_id") -> DataFrame:
    """One row (dim_count, raw_count) when the distinct key counts differ."""
    both = _side_by_side(dim.agg(F.countDistinct(key)), raw.agg(F.countDistinct(key)),
                         ("dim_count", "raw_count"))
    return both.filter(F.col("dim_count") != F.col("raw_count"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each given table."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def order_line_mismatch(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Orders whose stated total differs from the net of their lines.

    Only orders with lines are compared; NULL equals only NULL. The join and
    the distinct share the ``order_id`` partitioning, so there is one shuffle
    per side.
    """
    pairs = (orders.filter(F.col("order_id").isNotNull())
             .select("order_id", "total_order_amount")
             .join(totals.filter(F.col("order_id").isNotNull()), "order_id"))
    return (pairs.filter(~F.col("total_order_amount").eqNullSafe(F.col("order_total")))
            .distinct())


def orphan_order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose order id is NULL or names no order."""
    known = orders.select("order_id").filter(F.col("order_id").isNotNull())
    return (items.select("order_item_id", "order_id")
            .join(known, "order_id", "left_anti")
            .select("order_item_id", "order_id"))


def orders_without_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct order ids that no order line refers to."""
    used = items.select("order_id").filter(F.col("order_id").isNotNull())
    return (orders.select("order_id").filter(F.col("order_id").isNotNull())
            .join(used, "order_id", "left_anti").distinct())


def duplicate_keys(tables: dict[str, DataFrame],
                   keys: dict[str, str] = RAW_KEYS) -> DataFrame:
    """(table_name, id, occurrences) for ids found in two or more rows."""
    parts = [tables[name].filter(F.col(key).isNotNull())
             .groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("occurrences"))
             .filter(F.col("occurrences") > 1)
             .select(F.lit(name).alias("table_name"), "id", "occurrences")
             for name, key in keys.items()]
    return reduce(DataFrame.unionByName, parts)


# Id columns of the raw tables, each checked for NULLs.
ID_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers_raw": ("customer_id",),
    "products_raw": ("product_id",),
    "stores_raw": ("store_id",),
    "employees_raw": ("employee_id", "store_id"),
    "orders_raw": ("order_id", "customer_id", "store_id"),
    "order_items_raw": ("order_item_id", "order_id", "product_id"),
    "inventory_raw": ("inventory_event_id", "product_id", "store_id"),
}


def null_key_counts(tables: dict[str, DataFrame],
                    columns: dict[str, tuple[str, ...]] = ID_COLUMNS) -> DataFrame:
    """(table_name, column_name, nulls, table_rows) per id column, one scan per table."""
    parts = []
    for name, cols in columns.items():
        counts = tables[name].agg(
            F.count(F.lit(1)).alias("table_rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(counts.selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(cols)}, {stacked}) AS (column_name, nulls)",
            "table_rows"))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", F.col("nulls").cast("bigint"), "table_rows")


def unknown_product_refs(items: DataFrame, inventory: DataFrame,
                         products: DataFrame) -> DataFrame:
    """(table_name, product_id, row_count) for product ids the catalogue lacks.

    Each side is counted per product id first (map-side combined, so a hot
    product costs nothing extra); only the per-id counts meet the catalogue.
    """
    known = products.select("product_id").filter(F.col("product_id").isNotNull())

    def unknown(df: DataFrame, name: str) -> DataFrame:
        return (df.filter(F.col("product_id").isNotNull())
                .groupBy("product_id").agg(F.count(F.lit(1)).alias("row_count"))
                .join(known, "product_id", "left_anti")
                .select(F.lit(name).alias("table_name"), "product_id", "row_count"))

    return unknown(items, "order_items_raw").unionByName(unknown(inventory, "inventory_raw"))


def order_rules() -> list[tuple[str, Column]]:
    """Quarantine rules for incoming order rows, checked in order."""
    return [("null_order_id", F.col("order_id").isNull()),
            ("null_order_timestamp", F.col("order_timestamp").isNull()),
            ("negative_total", F.col("total_order_amount") < 0)]


def order_violation(rules: list[tuple[str, Column]] | None = None) -> Column:
    """Name of the first rule an order row breaks, NULL if it breaks none."""
    rules = order_rules() if rules is None else rules
    reason = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        reason = F.when(broken, F.lit(name)).otherwise(reason)
    return reason


def quarantine_orders(orders: DataFrame, rules: list[tuple[str, Column]] | None = None
                      ) -> tuple[DataFrame, DataFrame]:
    """Split order rows into (passed, held); held rows carry the rule they broke."""
    tagged = orders.withColumn("_reason", order_violation(rules))
    passed = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    held = (tagged.filter(F.col("_reason").isNotNull())
            .select("order_id", "ingestion_date", F.col("_reason").alias("reason")))
    return passed, held


def _row_digest(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row; NULL flags keep a value apart from its neighbour's."""
    values = [F.col(c) for c in columns]
    flags = [value.isNull() for value in values]
    return [F.xxhash64(*flags, *values).alias("_h1"),
            F.xxhash64(F.lit(1), *flags, *values).alias("_h2")]


def row_differences(stored: DataFrame, due: DataFrame) -> DataFrame:
    """(id, missing_rows, extra_rows) for ids whose stored rows are not those due.

    ``id`` is the first column. Stored rows count 1 and due rows -1; per distinct row the
    sum is zero where both sides hold it equally often. Only ids and 128-bit digests of
    the rows are shuffled, and a hot or NULL id is spread by its digests.
    """
    columns = due.columns
    signed = [side.select(F.col(columns[0]).alias("id"), *_row_digest(columns), F.lit(sign).alias("_n"))
              for side, sign in ((stored, 1), (due, -1))]
    surplus = (reduce(DataFrame.unionByName, signed).groupBy("id", "_h1", "_h2")
               .agg(F.sum("_n").alias("_n")).where("_n <> 0"))
    return surplus.groupBy("id").agg(
        F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("_n"), F.lit(0))).alias("extra_rows"))
