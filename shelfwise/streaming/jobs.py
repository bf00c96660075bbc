"""Streaming jobs that keep the sales fact, marts, stock and history current.

Raw rows arrive as Parquet files in a landing folder and are read with
Structured Streaming's file source (one or more files per micro-batch, in
arrival order). Progress lives in a checkpoint folder below the session's
checkpoint directory, so a stopped job resumes where it stopped.

Exactly-once output is obtained in two ways:

* append-only results (the sales fact, negative-order alerts) use the file
  sink, whose commit log makes each micro-batch visible once;
* aggregates that late rows can change use ``foreachBatch``. Each batch first
  writes its own partial aggregate to a folder named after the batch id, so a
  replayed batch overwrites rather than repeats it. Then only the keys the
  batch touched (months, days, customer buckets) are recomputed from the
  partials and written with dynamic partition overwrite. Late rows simply
  touch older keys; nothing is dropped.

The newest stock per (product, store) uses a native streaming aggregation
whose state lives in the checkpoint; its key space is bounded by the
catalogue and the store count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import history as hist
from ..operators import staging as stg
from ..sources.schemas import RAW_SCHEMAS
from ..sources.store import Warehouse, path_exists
from ..session import checkpoint_dir


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its progress, partials and results."""

    checkpoint: str
    state: str
    output: str

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, tag: str) -> "StreamPaths":
        root = Warehouse(spark).path("streams", f"{job}_{tag}")
        return cls(f"{checkpoint_dir(spark)}/shelfwise/{job}_{tag}", f"{root}/state",
                   f"{root}/output")


def read_landing(spark: SparkSession, landing: str, table: str,
                 files_per_batch: int = 1000) -> DataFrame:
    """Stream raw table ``table`` from ``landing``: ``<table>*.parquet``, files or folders."""
    return (spark.readStream.schema(RAW_SCHEMAS[table])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{landing.rstrip('/')}/{table}*.parquet"))


def _run(writer, paths: StreamPaths) -> None:
    query = (writer.option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not path_exists(spark, path):  # the stream brought no rows
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# -- append-only ------------------------------------------------------------------

def stream_orders_to_fact_sales(spark: SparkSession, orders: DataFrame,
                                paths: StreamPaths) -> DataFrame:
    """Append every arriving order row to the stored sales fact, exactly once."""
    fact = stg.stg_fact_sales(orders)
    _run(fact.writeStream.format("parquet").option("path", paths.output)
         .outputMode("append"), paths)
    return _read(spark, paths.output, fact.schema)


def stream_negative_order_alerts(spark: SparkSession, orders: DataFrame,
                                 paths: StreamPaths) -> DataFrame:
    """Append an alert for each arriving order row with a negative total."""
    alerts = orders.filter(F.col("total_order_amount") < 0).select(
        "order_id", "total_order_amount", "ingestion_date")
    _run(alerts.writeStream.format("parquet").option("path", paths.output)
         .outputMode("append"), paths)
    return _read(spark, paths.output, alerts.schema)


# -- aggregates refreshed per touched key ------------------------------------------

def _touched(df: DataFrame, column: str) -> Column:
    """Predicate selecting the values of ``column`` present in ``df``.

    The values are collected: they are calendar periods or bucket numbers, so
    their count is bounded by the calendar or the bucket count, not the data.
    """
    values = [r[0] for r in df.select(column).distinct().collect()]
    hit = F.col(column).isin([v for v in values if v is not None])
    return hit | F.col(column).isNull() if None in values else hit


def _refresh(batch: DataFrame, batch_id: int, paths: StreamPaths, partition_by: str,
             partial, final) -> None:
    """Write the batch's partial aggregate, then recompute the touched partitions.

    Partials are partitioned by ``partition_by`` and batch id, so a replayed
    batch overwrites its own folders and the recomputation reads only the
    touched periods.
    """
    spark = batch.sparkSession
    parts = partial(batch).withColumn("batch_id", F.lit(batch_id).cast("long")).cache()
    (parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by, "batch_id").parquet(paths.state))
    scope = (spark.read.schema(parts.schema).parquet(paths.state)
             .filter(_touched(parts, partition_by)).drop("batch_id"))
    (final(scope).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(paths.output))
    parts.unpersist()


def _sales_totals(parts: DataFrame, keys: list[str]) -> DataFrame:
    return (parts.groupBy(*keys)
            .agg(F.sum("amount").cast("decimal(22,2)").alias("total_sales"),
                 F.countDistinct("order_id").alias("total_transactions")))


MONTHLY_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "total_sales", "type": "decimal(22,2)", "nullable": True, "metadata": {}},
    {"name": "total_transactions", "type": "long", "nullable": True, "metadata": {}},
    {"name": "avg_sales_per_transaction", "type": "decimal(38,4)", "nullable": True,
     "metadata": {}},
    {"name": "year", "type": "integer", "nullable": True, "metadata": {}},
    {"name": "month", "type": "integer", "nullable": True, "metadata": {}}]})


def stream_monthly_sales(spark: SparkSession, orders: DataFrame,
                         paths: StreamPaths) -> DataFrame:
    """Keep monthly sales current; each batch refreshes the years it touched.

    The result is partitioned by year: a late row rewrites its year's twelve
    rows, nothing else.
    """
    keys = ["year", "month"]

    def partial(batch: DataFrame) -> DataFrame:
        fact = stg.stg_fact_sales(batch).withColumns(
            {"year": F.year("order_date"), "month": F.month("order_date")})
        return (fact.groupBy(*keys, "order_id")
                .agg(F.sum("total_order_amount").alias("amount")))

    def final(parts: DataFrame) -> DataFrame:
        totals = _sales_totals(parts, keys)
        return totals.withColumn(
            "avg_sales_per_transaction",
            F.round(F.try_divide(F.col("total_sales"), F.col("total_transactions")), 4)
            .cast("decimal(38,4)"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _refresh(batch, batch_id, paths, "year", partial, final)

    _run(orders.writeStream.foreachBatch(handle), paths)
    return _read(spark, paths.output, MONTHLY_SCHEMA).select(
        "year", "month", "total_sales", "total_transactions", "avg_sales_per_transaction")


DAILY_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "store_id", "type": "long", "nullable": True, "metadata": {}},
    {"name": "order_date", "type": "date", "nullable": True, "metadata": {}},
    {"name": "total_sales", "type": "decimal(22,2)", "nullable": True, "metadata": {}},
    {"name": "total_transactions", "type": "long", "nullable": True, "metadata": {}},
    {"name": "order_month", "type": "date", "nullable": True, "metadata": {}}]})


def stream_daily_store_sales(spark: SparkSession, orders: DataFrame,
                             paths: StreamPaths) -> DataFrame:
    """Keep daily sales per store current; each batch refreshes the months it touched.

    The result is partitioned by month, so the number of folders grows with
    the calendar, not with stores or days.
    """
    keys = ["store_id", "order_date", "order_month"]

    def partial(batch: DataFrame) -> DataFrame:
        fact = stg.stg_fact_sales(batch).withColumn(
            "order_month", F.trunc("order_date", "month"))
        return (fact.groupBy(*keys, "order_id")
                .agg(F.sum("total_order_amount").alias("amount")))

    def final(parts: DataFrame) -> DataFrame:
        return _sales_totals(parts, keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _refresh(batch, batch_id, paths, "order_month", partial, final)

    _run(orders.writeStream.foreachBatch(handle), paths)
    return _read(spark, paths.output, DAILY_SCHEMA).select(
        "store_id", "order_date", "total_sales", "total_transactions")


HISTORY_BUCKETS = 64


def stream_customer_history(spark: SparkSession, customers: DataFrame, paths: StreamPaths,
                            buckets: int = HISTORY_BUCKETS) -> DataFrame:
    """Keep a version per change of each customer, placed by load time.

    Arriving rows are kept, partitioned by customer bucket and batch id; each
    batch recomputes the history of the buckets it touched from all rows kept
    for them, so late rows rewrite the versions they fall between.
    """
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")
    usable = customers.filter(F.col("customer_id").isNotNull()
                              & F.col("ingestion_date").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.select(*hist.CUSTOMER_COLUMNS).withColumn("bucket", bucket)
                .withColumn("batch_id", F.lit(batch_id).cast("long")).cache())
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "batch_id").parquet(paths.state))
        kept = (batch.sparkSession.read.schema(rows.schema).parquet(paths.state)
                .filter(_touched(rows, "bucket")))
        versions = hist.version_per_event(kept.select(*hist.CUSTOMER_COLUMNS)) \
            .withColumn("bucket", bucket)
        (versions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(paths.output))
        rows.unpersist()

    _run(usable.writeStream.foreachBatch(handle), paths)
    schema = StructType([f for f in RAW_SCHEMAS["customers_raw"].fields]
                        + [f for f in _history_tail().fields])
    return _read(spark, paths.output, schema).select(*hist.HISTORY_COLUMNS)


def _history_tail() -> StructType:
    return StructType.fromJson({"type": "struct", "fields": [
        {"name": "valid_from", "type": "timestamp_ntz", "nullable": True, "metadata": {}},
        {"name": "valid_to", "type": "timestamp_ntz", "nullable": True, "metadata": {}}]})


# -- native stateful aggregation -------------------------------------------------------

def reading() -> Column:
    """A stock reading as a struct whose maximum is the newest one, NULL being newest."""
    parts = []
    for name in ("inventory_date", "inventory_timestamp", "inventory_event_id", "stock_level"):
        parts += [F.col(name).isNull().alias(f"{name}_null"), F.col(name)]
    return F.struct(*parts)


def stream_latest_stock(spark: SparkSession, inventory: DataFrame,
                        paths: StreamPaths) -> DataFrame:
    """Keep the newest stock level per (product, store) in streaming state.

    The newest reading is the maximum of (date, time, event id) with NULL as
    the newest value, so the state holds one small struct per pair and a late
    reading replaces it only if it sorts first.
    """
    readings = stg.stg_fact_inventory(inventory)
    state = (readings.groupBy("product_id", "store_id")
             .agg(F.max(reading()).alias("newest"))
             .select("product_id", "store_id", F.col("newest.stock_level").alias("current_stock")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(paths.output)

    _run(state.writeStream.outputMode("complete").foreachBatch(handle), paths)
    return _read(spark, paths.output, StructType.fromJson({"type": "struct", "fields": [
        {"name": "product_id", "type": "long", "nullable": True, "metadata": {}},
        {"name": "store_id", "type": "long", "nullable": True, "metadata": {}},
        {"name": "current_stock", "type": "integer", "nullable": True, "metadata": {}}]}))
