"""Runnable warehouse jobs.

Each ``run_*`` function takes a session and the location of the raw tables,
runs one job end to end and returns its result as a lazy DataFrame (stored
tables are returned read back from storage). They are what a scheduler calls.

``as_of`` stands for "today" in the marts that measure time; it is resolved
once per run. The default is the first day after the business period the
tables cover, so reruns are reproducible; pass the run date in production.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import baskets
from ..operators import customers as cust
from ..operators import inventory as inv
from ..operators import quality as qa
from ..operators import sales
from ..operators import staging as stg
from ..operators.maintenance import latest_by_key
from ..sources.raw import RawTables, raw_path
from ..sources.store import Warehouse, stored

PERIOD_CLOSE = date(2026, 1, 1)

DWH = "dwh"


def _wh(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse(spark)


def staged(spark: SparkSession, location: str, as_of: date = PERIOD_CLOSE) -> dict[str, DataFrame]:
    """The eight staging results over the files at ``location``."""
    raw = RawTables(spark, location)
    return {
        "stg_dim_customers": stg.stg_dim_customers(raw.customers_raw),
        "stg_dim_products": stg.stg_dim_products(raw.products_raw),
        "stg_dim_stores": stg.stg_dim_stores(raw.stores_raw),
        "stg_dim_employees": stg.stg_dim_employees(raw.employees_raw),
        "stg_dim_order_items": stg.stg_dim_order_items(raw.order_items_raw),
        "stg_fact_sales": stg.stg_fact_sales(raw.orders_raw),
        "stg_fact_inventory": stg.stg_fact_inventory(raw.inventory_raw),
        "stg_dim_time": stg.stg_dim_time(spark, as_of),
    }


def publish_staging(wh: Warehouse, source_of: Callable[[str], str], as_of: date = PERIOD_CLOSE,
                    only: str | None = None) -> dict[str, DataFrame]:
    """Keep the staging results as catalog views ``staging.stg_*`` and return them.

    ``source_of`` gives the SQL name of a raw table: a catalog table or quoted files.
    """
    queries = {name: stg.staging_query(name, source_of(raw))
               for name, (raw, _) in stg.PROJECTIONS.items()}
    queries["stg_dim_time"] = stg.calendar_query(as_of)
    return {name: wh.publish_view(query, name) for name, query in queries.items()
            if only in (None, name)}


def _files(location: str) -> Callable[[str], str]:
    return lambda raw: "parquet.`" + raw_path(location, raw).replace("`", "``") + "`"


def _staging_view(spark: SparkSession, location: str, name: str) -> DataFrame:
    return publish_staging(_wh(spark, None), _files(location), only=name)[name]


def run_stg_dim_customers(spark: SparkSession, location: str) -> DataFrame:
    """Staging view of the customer captures."""
    return _staging_view(spark, location, "stg_dim_customers")


def run_stg_dim_products(spark: SparkSession, location: str) -> DataFrame:
    """Staging view of the product rows."""
    return _staging_view(spark, location, "stg_dim_products")


def run_stg_dim_stores(spark: SparkSession, location: str) -> DataFrame:
    """Staging view of the store rows."""
    return _staging_view(spark, location, "stg_dim_stores")


def run_stg_dim_employees(spark: SparkSession, location: str) -> DataFrame:
    """Staging view of the employee rows."""
    return _staging_view(spark, location, "stg_dim_employees")


def run_stg_dim_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Staging view of the order lines."""
    return _staging_view(spark, location, "stg_dim_order_items")


def run_stg_fact_sales(spark: SparkSession, location: str) -> DataFrame:
    """Staging view of the order rows with their calendar date."""
    return _staging_view(spark, location, "stg_fact_sales")


def run_stg_fact_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Staging view of the stock readings with date and time."""
    return _staging_view(spark, location, "stg_fact_inventory")


def run_stg_dim_time(spark: SparkSession, location: str) -> DataFrame:
    """Staging view of the 5,000-day calendar ending on the default ``as_of``."""
    return _staging_view(spark, location, "stg_dim_time")


# Stored table -> the staging result it stores unchanged.
DIMENSIONS = {
    "dim_customers": "stg_dim_customers",
    "dim_products": "stg_dim_products",
    "dim_stores": "stg_dim_stores",
    "dim_employees": "stg_dim_employees",
    "dim_order_items": "stg_dim_order_items",
    "fact_sales": "stg_fact_sales",
    "fact_inventory": "stg_fact_inventory",
    "dim_time": "stg_dim_time",
}

def _store_dimension(spark, location, name, warehouse=None) -> DataFrame:
    views = staged(spark, location)
    return _wh(spark, warehouse).publish_table(views[DIMENSIONS[name]], name, DWH, source=location)


def _as_it_stands(spark, location, name) -> DataFrame:
    """The stored table with whatever was changed in it; built first if absent."""
    found = _wh(spark, None).as_it_stands(name, location)
    return _store_dimension(spark, location, name) if found is None else found


def run_dim_customers(spark: SparkSession, location: str) -> DataFrame:
    """Store every customer capture, projected to the staging columns."""
    return _store_dimension(spark, location, "dim_customers")


def run_dim_products(spark: SparkSession, location: str) -> DataFrame:
    """Store every product row without its load time."""
    return _store_dimension(spark, location, "dim_products")


def run_dim_stores(spark: SparkSession, location: str) -> DataFrame:
    """Store every store row without its load time."""
    return _store_dimension(spark, location, "dim_stores")


def run_dim_employees(spark: SparkSession, location: str) -> DataFrame:
    """Store every employee row without its load time."""
    return _store_dimension(spark, location, "dim_employees")


def run_dim_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Store every order line without its load time."""
    return _store_dimension(spark, location, "dim_order_items")


def run_fact_sales(spark: SparkSession, location: str) -> DataFrame:
    """Store every order row with its calendar date."""
    return _store_dimension(spark, location, "fact_sales")


def run_fact_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Store every stock reading with its calendar date and original time."""
    return _store_dimension(spark, location, "fact_inventory")


def run_dim_time(spark: SparkSession, location: str, as_of: date = PERIOD_CLOSE) -> DataFrame:
    """Store the 5,000-day calendar ending on ``as_of``."""
    return _wh(spark, None).publish_table(stg.stg_dim_time(spark, as_of), "dim_time", DWH)


def _concurrently(tasks: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent write jobs at the same time; Spark shares the executors.

    Small tables leave most task slots idle when written one after another;
    submitted together, their stages run side by side.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def build_marts(spark: SparkSession, fact_sales: DataFrame, dim_products: DataFrame,
                dim_order_items: DataFrame, fact_inventory: DataFrame,
                as_of: date = PERIOD_CLOSE,
                warehouse: Warehouse | None = None) -> dict[str, DataFrame]:
    """Rebuild the five analytical marts from the given (stored) facts.

    Customer scores read the stored segmentation, so the lifetime aggregate is
    computed once per run. Independent marts are written concurrently.
    """
    wh = _wh(spark, warehouse)

    def customer_marts() -> dict[str, DataFrame]:
        segments = wh.publish_table(cust.customers_segmentation(fact_sales, as_of),
                                    "customers_segmentation", DWH)
        return {"customers_segmentation": segments,
                "customers_rfm": wh.publish_table(cust.customers_rfm(segments),
                                                  "customers_rfm", DWH)}

    done = _concurrently({
        "monthly_sales": lambda: wh.publish_table(sales.monthly_sales(fact_sales),
                                                  "monthly_sales", DWH),
        "customers": customer_marts,
        "top_products_per_cat": lambda: wh.publish_table(
            sales.top_products_per_cat(dim_products, dim_order_items),
            "top_products_per_cat", DWH),
        "inventory_health": lambda: wh.publish_table(
            inv.inventory_health(fact_inventory, dim_order_items, fact_sales, dim_products,
                                 as_of), "inventory_health", DWH),
    })
    customers = done.pop("customers")
    return {"monthly_sales": done["monthly_sales"], **customers,
            "top_products_per_cat": done["top_products_per_cat"],
            "inventory_health": done["inventory_health"]}


def rebuild(wh: Warehouse, views: dict[str, DataFrame], as_of: date,
            source: str) -> dict[str, DataFrame]:
    """Replace the thirteen stored tables by what the staging results now hold."""
    tables = _concurrently({
        name: (lambda name=name, view=view: wh.publish_table(views[view], name, DWH, source=source))
        for name, view in DIMENSIONS.items()})
    return tables | build_marts(wh.spark, tables["fact_sales"], tables["dim_products"],
                                tables["dim_order_items"], tables["fact_inventory"], as_of, wh)


def build_warehouse(spark: SparkSession, location: str, as_of: date = PERIOD_CLOSE,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Full rebuild: stage, store dimensions, facts and calendar, then the marts.

    Every stored table is replaced, never appended to, so a rerun on the same
    inputs gives the same tables. Returns (table_name, row_count) per table.
    """
    wh = _wh(spark, warehouse)
    publish_staging(wh, _files(location), as_of)
    return qa.table_row_counts(rebuild(wh, staged(spark, location, as_of), as_of, location))


def run_build_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the whole warehouse for the default ``as_of``."""
    return build_warehouse(spark, location)


# -- single marts ------------------------------------------------------------

def run_monthly_sales(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the monthly sales mart."""
    fact = staged(spark, location)["stg_fact_sales"]
    return _wh(spark, None).publish_table(sales.monthly_sales(fact), "monthly_sales", DWH)


def run_customer_lifetime(spark: SparkSession, location: str) -> DataFrame:
    """Distinct orders, spend and latest order date per customer."""
    return cust.customer_lifetime(staged(spark, location)["stg_fact_sales"])


def run_customers_segmentation(spark: SparkSession, location: str,
                               as_of: date = PERIOD_CLOSE) -> DataFrame:
    """Rebuild the customer value tier mart."""
    fact = staged(spark, location)["stg_fact_sales"]
    return _wh(spark, None).publish_table(cust.customers_segmentation(fact, as_of),
                                          "customers_segmentation", DWH)


def _segments(spark, location, as_of=PERIOD_CLOSE) -> DataFrame:
    return cust.customers_segmentation(staged(spark, location)["stg_fact_sales"], as_of)


def run_quantile_score(spark: SparkSession, location: str) -> DataFrame:
    """Spend quintile (1 = biggest spenders) of every customer."""
    return (cust.quantile_score(stored(_segments(spark, location)), "total_spend")
            .select("customer_id", "score"))


def run_customers_rfm(spark: SparkSession, location: str,
                      as_of: date = PERIOD_CLOSE) -> DataFrame:
    """Rebuild the RFM mart (1 marks the best customers)."""
    wh = _wh(spark, None)
    segments = stored(_segments(spark, location, as_of))
    return wh.publish_table(cust.customers_rfm(segments), "customers_rfm", DWH)


def run_customers_rfm_best_high(spark: SparkSession, location: str) -> DataFrame:
    """RFM scores where the best customers score 5, with a fractional mean."""
    return cust.customers_rfm(stored(_segments(spark, location)), best_high=True, fractional=True)


def run_segment_summary(spark: SparkSession, location: str) -> DataFrame:
    """Customers and spend per value tier."""
    return cust.segment_summary(_segments(spark, location))


def run_rfm_cell_counts(spark: SparkSession, location: str) -> DataFrame:
    """Customers per RFM score cell."""
    return cust.rfm_cell_counts(cust.customers_rfm(stored(_segments(spark, location))))


def _products_items(spark, location):
    views = staged(spark, location)
    return views["stg_dim_products"], views["stg_dim_order_items"]


def run_top_products_per_cat(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the product ranking mart."""
    products, items = _products_items(spark, location)
    return _wh(spark, None).publish_table(sales.top_products_per_cat(products, items),
                                          "top_products_per_cat", DWH)


def run_top_products_net_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Product ranking reporting net line revenue."""
    products, items = _products_items(spark, location)
    return sales.top_products_per_cat(products, items, amount="net")


def run_top_n_products_per_category(spark: SparkSession, location: str,
                                    n: int = 10) -> DataFrame:
    """The ``n`` best-selling products of every category."""
    products, items = _products_items(spark, location)
    return sales.top_products_per_cat(products, items, top_n=n)


def _inventory_inputs(spark, location):
    v = staged(spark, location)
    return (v["stg_fact_inventory"], v["stg_dim_order_items"], v["stg_fact_sales"],
            v["stg_dim_products"])


def run_latest_stock(spark: SparkSession, location: str) -> DataFrame:
    """Newest stock level per product and store."""
    return inv.latest_stock(staged(spark, location)["stg_fact_inventory"])


def run_sales_velocity(spark: SparkSession, location: str,
                       as_of: date = PERIOD_CLOSE) -> DataFrame:
    """Units per product and store over the trailing 90 days."""
    v = staged(spark, location)
    return inv.sales_velocity(v["stg_dim_order_items"], v["stg_fact_sales"], as_of)


def run_days_of_supply(spark: SparkSession, location: str,
                       as_of: date = PERIOD_CLOSE) -> DataFrame:
    """Current stock, recent sales and days of supply per position."""
    stock, items, fact, products = _inventory_inputs(spark, location)
    return inv.days_of_supply(inv.latest_stock(stock),
                              inv.sales_velocity(items, fact, as_of), products)


def run_inventory_health(spark: SparkSession, location: str,
                         as_of: date = PERIOD_CLOSE) -> DataFrame:
    """Rebuild the inventory health mart."""
    stock, items, fact, products = _inventory_inputs(spark, location)
    return _wh(spark, None).publish_table(
        inv.inventory_health(stock, items, fact, products, as_of), "inventory_health", DWH)


def run_stock_status_by_store(spark: SparkSession, location: str,
                              as_of: date = PERIOD_CLOSE) -> DataFrame:
    """Positions per store and stock status."""
    stock, items, fact, products = _inventory_inputs(spark, location)
    return inv.stock_status_by_store(inv.inventory_health(stock, items, fact, products, as_of))


def run_stock_transfer_plan(spark: SparkSession, location: str,
                            as_of: date = PERIOD_CLOSE) -> DataFrame:
    """Transfers of each product from stores with too much stock to stores about to run out."""
    stock, items, fact, _ = _inventory_inputs(spark, location)
    return inv.stock_transfer_plan(inv.stock_balance(
        inv.latest_stock(stock), inv.sales_velocity(items, fact, as_of)))


def run_product_margin_month(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, cost and margin per product and month, at the cost known at order time."""
    raw = RawTables(spark, location)
    return sales.product_margin_month(raw.order_items_raw, _current_orders(raw), raw.products_raw)


def _current_orders(raw: RawTables) -> DataFrame:
    return latest_by_key(stg.stg_fact_sales(raw.orders_raw, keep_load_time=True), "order_id")


def run_stock_shrinkage(spark: SparkSession, location: str) -> DataFrame:
    """Stock changes between successive counts that sales don't explain."""
    raw = RawTables(spark, location)
    return inv.stock_shrinkage(raw.inventory_raw, raw.order_items_raw, _current_orders(raw))


def run_products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    """How often any two products share an order, against chance."""
    return baskets.products_bought_together(RawTables(spark, location).order_items_raw)


def run_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Share of each first-order month's customers who order in each later month."""
    return cust.cohort_retention(stg.stg_fact_sales(RawTables(spark, location).orders_raw))


def run_monthly_sales_revisions(spark: SparkSession, location: str) -> DataFrame:
    """Monthly sales as known at the end of each month of loading."""
    return sales.monthly_sales_revisions(
        stg.stg_fact_sales(RawTables(spark, location).orders_raw, keep_load_time=True))


def run_sales_and_stock_by_category_city(spark: SparkSession, location: str) -> DataFrame:
    """Monthly sales and closing stock per category and city, from the stored star."""
    return sales.sales_and_stock_by_category_city(
        *[store(spark, location) for store in (run_dim_order_items, run_fact_sales, run_fact_inventory,
                                               run_dim_products, run_dim_stores)])


def run_order_totals(spark: SparkSession, location: str) -> DataFrame:
    """Net amount of every order from its lines."""
    return sales.order_totals(staged(spark, location)["stg_dim_order_items"])


def run_monthly_sales_by_status(spark: SparkSession, location: str) -> DataFrame:
    """Monthly sales per folded order status."""
    return sales.monthly_sales_by_status(staged(spark, location)["stg_fact_sales"])


def run_sales_by_store_city_month(spark: SparkSession, location: str) -> DataFrame:
    """Sales per current store city and month."""
    raw = RawTables(spark, location)
    return sales.sales_by_store_city_month(stg.stg_fact_sales(raw.orders_raw),
                                           raw.stores_raw)


def run_sales_by_region_month(spark: SparkSession, location: str) -> DataFrame:
    """Sales per current customer region and month."""
    raw = RawTables(spark, location)
    return sales.sales_by_region_month(stg.stg_fact_sales(raw.orders_raw),
                                       raw.customers_raw)


def run_sales_by_category_month(spark: SparkSession, location: str) -> DataFrame:
    """Units and net revenue per product category and month."""
    raw = RawTables(spark, location)
    return sales.sales_by_category_month(raw.order_items_raw, raw.orders_raw,
                                         raw.products_raw)


def run_store_staffing(spark: SparkSession, location: str) -> DataFrame:
    """Headcount and payroll per store."""
    raw = RawTables(spark, location)
    return sales.store_staffing(raw.employees_raw, raw.stores_raw)


# -- data checks ---------------------------------------------------------------

def run_negative_orders(spark: SparkSession, location: str) -> DataFrame:
    """Check the stored sales fact for negative order totals."""
    return qa.negative_orders(_as_it_stands(spark, location, "fact_sales"))


def run_reconcile_sales_total(spark: SparkSession, location: str) -> DataFrame:
    """Compare the stored sales fact's total with the raw orders' total."""
    fact = _as_it_stands(spark, location, "fact_sales")
    return qa.reconcile_sales_total(fact, RawTables(spark, location).orders_raw)


def run_reconcile_customer_count(spark: SparkSession, location: str) -> DataFrame:
    """Compare distinct customers in the stored dimension and the raw table."""
    dim = _as_it_stands(spark, location, "dim_customers")
    return qa.reconcile_customer_count(dim, RawTables(spark, location).customers_raw)


def data_tests(fact_sales: DataFrame, dim_customers: DataFrame, orders_raw: DataFrame,
               customers_raw: DataFrame) -> DataFrame:
    """(test_name, failures, status) for the warehouse's three data checks."""
    checks = {
        "negative_orders": qa.negative_orders(fact_sales),
        "reconcile_sales_total": qa.reconcile_sales_total(fact_sales, orders_raw),
        "reconcile_customer_count": qa.reconcile_customer_count(dim_customers,
                                                                customers_raw),
    }
    counts = qa.table_row_counts(checks)
    return counts.select(
        F.col("table_name").alias("test_name"),
        F.col("row_count").alias("failures"),
        F.when(F.col("row_count") == 0, "pass").otherwise("fail").alias("status"))


class DataTestFailure(RuntimeError):
    """Raised by :func:`check_warehouse` when a data check returns rows."""


def check_warehouse(report: DataFrame) -> DataFrame:
    """Raise :class:`DataTestFailure` if any check failed; returns the report.

    The report has one row per check, so collecting it is bounded.
    """
    failed = [r["test_name"] for r in report.filter(F.col("status") == "fail").collect()]
    if failed:
        raise DataTestFailure(f"data checks failed: {', '.join(sorted(failed))}")
    return report


def run_data_tests(spark: SparkSession, location: str,
                   raise_on_failure: bool = False) -> DataFrame:
    """Run the three checks on the stored sales fact and customer dimension.

    Returns (test_name, failures, status). With ``raise_on_failure`` a failed
    check raises :class:`DataTestFailure` once the report is computed, so a
    scheduler sees the run fail.
    """
    raw = RawTables(spark, location)
    report = data_tests(_as_it_stands(spark, location, "fact_sales"),
                        _as_it_stands(spark, location, "dim_customers"),
                        raw.orders_raw, raw.customers_raw)
    return check_warehouse(report) if raise_on_failure else report


def audit_stored_tables(wh: Warehouse, location: str, schema: str = DWH,
                        raise_on_difference: bool = False) -> DataFrame:
    """Compare the stored dimensions and facts, as they stand, with their raw sources.

    Returns (table_name, id, missing_rows, extra_rows) for every id with a difference; a
    changed row is one missing and one extra row. Nothing is rebuilt or repaired. With
    ``raise_on_difference`` any row raises :class:`DataTestFailure`.
    """
    views = staged(wh.spark, location)
    found = [qa.row_differences(wh.table(name, schema), views[view])
             .select(F.lit(name).alias("table_name"), "id", "missing_rows", "extra_rows")
             for name, view in DIMENSIONS.items() if name != "dim_time"]
    report = reduce(DataFrame.unionByName, found)
    if raise_on_difference and not report.isEmpty():
        raise DataTestFailure(f"stored tables of {schema} differ from their raw sources")
    return report


def run_table_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Rows in each of the seven raw tables."""
    raw = RawTables(spark, location)
    order = ["customers_raw", "products_raw", "stores_raw", "employees_raw",
             "order_items_raw", "orders_raw", "inventory_raw"]
    return qa.table_row_counts({name: getattr(raw, name) for name in order})


def run_order_line_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Orders whose stated total differs from the net of their lines."""
    raw = RawTables(spark, location)
    return qa.order_line_mismatch(raw.orders_raw, sales.order_totals(raw.order_items_raw))


def run_orphan_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """Order lines that point at no known order."""
    raw = RawTables(spark, location)
    return qa.orphan_order_lines(raw.order_items_raw, raw.orders_raw)


def run_orders_without_lines(spark: SparkSession, location: str) -> DataFrame:
    """Orders without any order line."""
    raw = RawTables(spark, location)
    return qa.orders_without_lines(raw.orders_raw, raw.order_items_raw)


def run_duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Ids that occur more than once per raw table."""
    return qa.duplicate_keys(RawTables(spark, location).all())


def run_null_key_counts(spark: SparkSession, location: str) -> DataFrame:
    """NULL counts of every id column of the raw tables."""
    return qa.null_key_counts(RawTables(spark, location).all())


def run_unknown_product_refs(spark: SparkSession, location: str) -> DataFrame:
    """Product ids used by lines or readings that the catalogue lacks."""
    raw = RawTables(spark, location)
    return qa.unknown_product_refs(raw.order_items_raw, raw.inventory_raw, raw.products_raw)
