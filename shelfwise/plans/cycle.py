"""The daily cycle under catalog names.

A delivery of raw rows is appended to the layer ``raw_data``; everything else is
built from that layer alone: the views of ``staging``, the stored tables of ``dwh``,
the customer history ``snapshots.dim_customer_snapshot`` and the report of the data
checks, ``checks.data_tests``. All of them are read by name from any session.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import latest_per_key
from ..operators import history as hist
from ..operators import quality as qa
from ..sources.raw import RawTables, conform_batch
from ..sources.schemas import RAW_SCHEMAS
from ..sources.store import Warehouse, stored
from .history import SNAPSHOTS, CaptureRefused
from .maintenance import RAW
from .warehouse import DIMENSIONS, DWH, PERIOD_CLOSE, data_tests, publish_staging, rebuild

HISTORY = "dim_customer_snapshot"
# When the deliveries of a backfill were loaded, oldest first.
BACKFILL = (datetime(2025, 1, 1), datetime(2026, 2, 1))


def capture_customers(wh: Warehouse, customers: DataFrame, at: datetime) -> DataFrame:
    """Record the customers as they stand in the history readable by name.

    The history's last capture is noted with it; that capture and earlier ones are not
    repeated. The new state is written beside the old one before the name moves to it.
    """
    last = wh.built_from(HISTORY, SNAPSHOTS)
    if last and datetime.fromisoformat(last) >= at:
        return wh.table(HISTORY, SNAPSHOTS)
    current = latest_per_key(customers.where("customer_id IS NOT NULL").select(*hist.CUSTOMER_COLUMNS),
                             [hist.KEY], hist.capture_order())
    state = (hist.scd2_apply(wh.table(HISTORY, SNAPSHOTS), current, at) if last
             else hist.scd2_initial(current, at))
    return wh.publish_table(state.select(*hist.HISTORY_COLUMNS), HISTORY, SNAPSHOTS,
                            source=at.isoformat())


def run_delivery(wh: Warehouse, delivered: dict[str, DataFrame], load: str, loaded_at: datetime,
                 as_of: date = PERIOD_CLOSE) -> dict[str, dict[str, DataFrame]]:
    """Load one delivery and bring every layer up to date; returns the layers' tables.

    ``delivered`` holds the new rows of the raw tables and ``load`` names the delivery:
    one that was loaded before adds nothing, so a run that stopped is simply repeated.
    Rows without a load time get ``loaded_at``, which is also when customers are captured.
    A new delivery must be later than the last capture.
    """
    last = wh.built_from(HISTORY, SNAPSHOTS)
    known = all(load in wh.loads(name, RAW) for name in delivered)
    if last and not known and datetime.fromisoformat(last) >= loaded_at:
        raise CaptureRefused(f"delivery of {loaded_at} is not later than the last capture, {last}")
    for name, rows in delivered.items():
        wh.append_load(conform_batch(rows, name, loaded_at), load, name, RAW)
    raw = {name: wh.table(name, RAW) for name in RAW_SCHEMAS}
    staging = publish_staging(wh, lambda name: f"{RAW}.{name}", as_of)
    dwh = rebuild(wh, staging, as_of, RAW)
    history = capture_customers(wh, dwh["dim_customers"], loaded_at)
    report = data_tests(wh.table("fact_sales"), wh.table("dim_customers"), raw["orders_raw"],
                        raw["customers_raw"])
    wh.publish_table(report, "data_tests", "checks")
    return {RAW: raw, "staging": staging, DWH: dwh, SNAPSHOTS: {HISTORY: history}}


def count_objects(layers: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """(layer, object_name, row_count) for every table and view of the layers."""
    counts = qa.table_row_counts({f"{layer}.{name}": table for layer, tables in layers.items()
                                  for name, table in tables.items()})
    parts = F.split("table_name", r"\.")
    return counts.select(parts[0].alias("layer"), parts[1].alias("object_name"), "row_count")


def run_warehouse_cycle(spark: SparkSession, location: str,
                        loads: Sequence[datetime] = BACKFILL) -> DataFrame:
    """Fill empty layers from landed files, one cycle for each time in ``loads``.

    A delivery holds the rows loaded before its time that no earlier one held; the last
    one takes all others, those without a load time too. The layers get a folder of their
    own and the names move to it; what the names meant before stays in its files. Returns
    the number of rows of every table and view.
    """
    wh = Warehouse(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/cycle-{uuid.uuid4().hex}")
    spark.sql(f"DROP TABLE IF EXISTS {SNAPSHOTS}.{HISTORY}")
    raw = RawTables(spark, location).all()
    loaded, layers = F.col("ingestion_date"), {}
    for k, at in enumerate(loads):
        due = F.lit(True) if k == len(loads) - 1 else F.coalesce(loaded < F.lit(at), F.lit(False))
        if k:
            due = due & F.coalesce(loaded >= F.lit(loads[k - 1]), F.lit(True))
        layers = run_delivery(wh, {name: rows.where(due) for name, rows in raw.items()},
                              at.strftime("%Y%m%dT%H%M%S"), at)
    return stored(count_objects(layers))
