"""Generate a synthetic copy of the raw tables, sized like a given set of tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import generate as gen
from ..operators import quality as qa
from ..operators import sales
from ..sources.raw import RawTables
from ..sources.store import Warehouse
from .history import source_tag

GENERATED = "generated"


def generated_sizes(spark: SparkSession, location: str) -> dict[str, int]:
    """Row counts of the raw tables under ``location`` (one small aggregate each)."""
    counts = qa.table_row_counts(RawTables(spark, location).all()).collect()
    return {r["table_name"]: r["row_count"] for r in counts}


def run_generate_raw_tables(spark: SparkSession, location: str, seed: int = 42,
                            as_of: datetime = datetime(2026, 1, 1)) -> DataFrame:
    """Generate and store seven raw tables with the row counts found at ``location``.

    Returns (table_name, row_count, mismatched_orders): the stored row counts
    and, for the orders, how many totals differ from the net of their lines
    (always 0 by construction).
    """
    wh = Warehouse(spark)
    tag = source_tag(location)
    tables = gen.generate_raw_tables(spark, generated_sizes(spark, location), seed, as_of)
    stored = {name: wh.publish_table(df, f"{name}_{tag}", GENERATED)
              for name, df in tables.items()}
    counts = qa.table_row_counts(stored)
    mismatched = qa.order_line_mismatch(
        stored["orders_raw"], sales.order_totals(stored["order_items_raw"])
    ).agg(F.count(F.lit(1)).alias("mismatched_orders")).withColumn(
        "table_name", F.lit("orders_raw"))
    return (counts.join(mismatched, "table_name", "left")
            .select("table_name", "row_count", "mismatched_orders"))
