"""Inventory health kept current from three streams: order lines, orders and readings.

Two streaming queries share the work, each with its own saved progress:

1. lines meet recent orders in a stream-stream join. Either side may arrive first, as
   both wait in the join's state, and every pair comes out exactly once. Lines wait
   without limit, since an order may come however late;
2. these sales and the stock readings are folded per position (product and store). The
   state holds one small row per position, and each batch passes on only the positions
   it has changed.

Changed positions are published after each batch, under the batch's number, so a batch
that is repeated after a stop replaces what it wrote before.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import date_literal
from ..operators import inventory as inv
from ..operators import staging as stg
from ..sources.store import VersionedTable
from .jobs import StreamPaths, _read, _run, reading

SALES = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}}
    for n, t in (("product_id", "long"), ("store_id", "long"), ("quantity", "integer"))]})
POSITIONS = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}}
    for n, t in (("product_id", "long"), ("store_id", "long"), ("current_stock", "integer"),
                 ("units_sold_90d", "long"), ("batch_id", "long"))]})


def append_recent_sales(lines: DataFrame, orders: DataFrame, paths: StreamPaths,
                        as_of: date | str, days: int = 90) -> None:
    """Write (product_id, store_id, quantity) of each line once its recent order is known.

    Sales without a product, store or quantity say nothing about a position.
    """
    recent = (stg.stg_fact_sales(orders)
              .where(F.col("order_date") >= F.date_sub(date_literal(as_of), days))
              .where("order_id IS NOT NULL AND store_id IS NOT NULL").select("order_id", "store_id"))
    sold = (lines.where("order_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL")
            .select("order_id", "product_id", "quantity").join(recent, "order_id")
            .select(*SALES.names))
    _run(sold.writeStream.format("parquet").option("path", paths.output).outputMode("append"), paths)


def publish_changed_positions(sales: DataFrame, readings: DataFrame, paths: StreamPaths) -> None:
    """Fold sales and readings per position; write what each batch has changed.

    A position has a newest reading; sales of a product that the store never counted wait
    in the state.
    """
    counted = stg.stg_fact_inventory(readings).select(
        "product_id", "store_id", F.lit(None).cast("int").alias("quantity"), reading().alias("reading"))
    moves = sales.withColumn("reading", F.lit(None).cast(counted.schema["reading"].dataType))
    state = (counted.unionByName(moves).groupBy("product_id", "store_id")
             .agg(F.max("reading").alias("newest"), F.sum("quantity").alias("units_sold_90d"))
             .where("newest IS NOT NULL"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.select("product_id", "store_id", F.col("newest.stock_level").alias("current_stock"),
                      "units_sold_90d")
         .write.mode("overwrite").parquet(f"{paths.output}/batch_id={batch_id}"))

    _run(state.writeStream.outputMode("update").foreachBatch(handle), paths)


def current_positions(spark: SparkSession, changes: str, table: VersionedTable) -> DataFrame:
    """The newest state of every position.

    Changes published since the table's last version are merged into a new one, so the
    feed of changes is never read from its start again.
    """
    merged = (table.note() or {}).get("batch", -1)
    new = _read(spark, changes, POSITIONS).where(F.col("batch_id") > merged)
    last = new.agg(F.max("batch_id")).first()[0]
    known = table.latest()
    if last is not None:
        rows = new if known is None else known.unionByName(new)
        newest = F.max_by(F.struct("current_stock", "units_sold_90d", "batch_id"), "batch_id")
        table.commit(rows.groupBy("product_id", "store_id").agg(newest.alias("newest"))
                     .select("product_id", "store_id", "newest.*"), {"batch": last})
        known = table.latest()
    return spark.createDataFrame([], POSITIONS) if known is None else known


def stream_inventory_health(spark: SparkSession, lines: DataFrame, orders: DataFrame,
                            readings: DataFrame, products: DataFrame, paths: StreamPaths,
                            as_of: date | str) -> DataFrame:
    """Process all rows that have arrived and return the inventory health they give.

    The result is that of :func:`~shelfwise.operators.inventory.inventory_health` over all
    rows so far, in whatever order and batches the three streams brought them. ``products``
    is read whole each time.
    """
    sold, changed = (replace(paths, checkpoint=f"{paths.checkpoint}/{step}",
                             output=f"{paths.output}/{step}") for step in ("sales", "positions"))
    append_recent_sales(lines, orders, sold, as_of)
    sales = spark.readStream.schema(SALES).parquet(sold.output)
    publish_changed_positions(sales, readings, changed)
    positions = current_positions(spark, changed.output, VersionedTable(spark, paths.state))
    return inv.with_status(inv.describe_positions(positions.drop("batch_id"), products))
