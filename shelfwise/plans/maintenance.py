"""Loading raw batches, merging order batches and correcting stored orders."""

from __future__ import annotations

import hashlib
from functools import reduce
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import maintenance as mnt
from ..operators import quality as qa
from ..operators import staging as stg
from ..sources.raw import RawTables, conform_batch, raw_path
from ..sources.schemas import RAW_SCHEMAS
from ..session import checkpoint_dir
from ..sources.store import KeyBlockTable, Warehouse, file_versions
from .history import source_tag

RAW = "raw_data"
DWH = "dwh"

# Load time stamped on rows that arrive without one, by default.
DEFAULT_LOAD_TIME = datetime(2026, 1, 1)


def batch_id(source: str, loaded_at: datetime) -> str:
    """Identity of one landed batch: its source path and load time."""
    return hashlib.sha1(f"{source}|{loaded_at.isoformat()}".encode()).hexdigest()[:16]


def raw_table(spark: SparkSession, name: str, warehouse: Warehouse | None = None) -> DataFrame:
    """All batches loaded so far into raw table ``name``, typed as declared."""
    wh = warehouse or Warehouse(spark)
    loads = wh.loads(name, RAW)
    if not loads:
        return spark.createDataFrame([], RAW_SCHEMAS[name])
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(
        *[f"{wh.path(RAW, name)}/load={load}" for load in loads])


def load_raw_batch(spark: SparkSession, name: str, source: str, loaded_at: datetime,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Append one landed file (or folder) to raw table ``name``; returns the batch rows.

    The load is named after :func:`batch_id` of its files, so a rerun adds nothing,
    while new files at the same path add to what was loaded before. All loads are
    readable as ``raw_data.<name>``.
    """
    wh = warehouse or Warehouse(spark)
    landed = conform_batch(spark.read.parquet(source), name, loaded_at)
    load = batch_id(f"{source}|{file_versions(spark, source)}", loaded_at)
    wh.append_load(landed, load, name, RAW)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{wh.path(RAW, name)}/load={load}")


def load_raw_tables(spark: SparkSession, landing: str, loaded_at: datetime = DEFAULT_LOAD_TIME,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Load one landed batch per raw table; returns (table_name, rows_loaded)."""
    loaded = {name: load_raw_batch(spark, name, raw_path(landing, name), loaded_at, warehouse)
              for name in RAW_SCHEMAS}
    counts = qa.table_row_counts(loaded)
    return counts.select("table_name", F.col("row_count").alias("rows_loaded"))


def run_load_raw_tables(spark: SparkSession, location: str) -> DataFrame:
    """Load the seven raw tables landed under ``location``."""
    return load_raw_tables(spark, location)


# -- merging order batches into the sales fact ---------------------------------

def upsert(table: KeyBlockTable, batches: list[tuple[str, DataFrame]]) -> DataFrame:
    """Merge batches of order rows into the stored fact by order id.

    Batches already noted in the stored fact are skipped, so a rerun after a
    stop changes nothing. Since the latest row per order does not depend on
    how rows are split into batches, all pending batches are merged in one
    pass; only the blocks of order ids they touch are read and rewritten.
    """
    applied = list(table.note().get("batches", []))
    pending = [(name, df) for name, df in batches if name not in applied]
    if pending:
        rows = fact_with_load_time(reduce(DataFrame.unionByName, [df for _, df in pending]))
        rows = rows.filter(F.col("order_id").isNotNull())
        staging = f"{checkpoint_dir(rows.sparkSession)}/shelfwise/merge"
        table.merge(rows, lambda df: mnt.latest_by_key(df, "order_id"),
                    {"batches": applied + [name for name, _ in pending]}, staging)
    return table.read()


def fact_with_load_time(orders: DataFrame) -> DataFrame:
    """The sales fact's columns plus the load time the merge orders by."""
    return stg.stg_fact_sales(orders, keep_load_time=True)


def run_upsert_fact_sales(spark: SparkSession, location: str) -> DataFrame:
    """Merge the raw orders into the stored sales fact, one batch per load year.

    Rows without a load time form a batch of their own.
    """
    orders = RawTables(spark, location).orders_raw
    table = KeyBlockTable(spark, Warehouse(spark).path(
        DWH, f"fact_sales_current_{source_tag(location)}"), "order_id")
    year = F.year("ingestion_date")
    # What a batch holds is part of its name: rows that arrive later for a known
    # year make a new batch, and merging known rows again changes nothing.
    loads = orders.groupBy(year.alias("y")).agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64(*orders.columns).cast("decimal(38,0)")).alias("h")).collect()
    batches = [(f"load-year-{r['y']}-{r['n']}-{r['h']}", year.eqNullSafe(F.lit(r["y"])))
               for r in sorted(loads, key=lambda r: (r["y"] is None, r["y"]))]
    return upsert(table, [(name, orders.filter(cond)) for name, cond in batches])


# -- in-place corrections --------------------------------------------------------

def run_update_where_orders(spark: SparkSession, location: str) -> DataFrame:
    """Set the total of orders whose id mod 1000 is 1 to -50.00, as a new version."""
    orders = RawTables(spark, location).orders_raw
    corrected = mnt.update_where(orders, F.pmod("order_id", F.lit(1000)) == 1,
                                 {"total_order_amount": F.lit(Decimal("-50.00"))})
    table = Warehouse(spark).versioned(f"orders_corrected_{source_tag(location)}", DWH)
    table.commit(corrected, {"update": "total_order_amount=-50.00 where order_id % 1000 = 1"})
    return table.latest()


def run_quarantine_orders(spark: SparkSession, location: str) -> DataFrame:
    """Send valid order rows to the sales fact and hold back the rest with a reason."""
    wh = Warehouse(spark)
    passed, held = qa.quarantine_orders(RawTables(spark, location).orders_raw)
    wh.publish_table(stg.stg_fact_sales(passed), "fact_sales_validated", DWH)
    return wh.publish_table(held, "orders_quarantine", DWH)
