"""Customer history jobs: snapshots, replay and point-in-time attribution.

History is stored as a :class:`~shelfwise.sources.store.VersionedTable`: every
capture (or batch of captures) writes a new version, with a note of the
captures it includes. A rerun after a stop finds its captures already applied
and changes nothing; a capture earlier than the last applied one is refused.
State folders are named after the source location, so two sources never
share one history.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import __version__
from ..operators import history as hist
from ..operators import staging as stg
from ..sources.raw import RawTables
from ..session import checkpoint_dir
from ..sources.store import VersionedTable, Warehouse

SNAPSHOTS = "snapshots"

# Yearly captures on the first day of 2019 through 2026.
YEARLY_CAPTURES = tuple(datetime(y, 1, 1) for y in range(2019, 2027))

INITIAL_CAPTURE = datetime(2023, 1, 1)


def source_tag(location: str) -> str:
    """Short, stable name for the state derived from one source location."""
    digest = hashlib.sha1(f"{__version__}|{location.rstrip('/')}".encode()).hexdigest()
    return digest[:12]


def _history_table(spark: SparkSession, name: str, location: str) -> VersionedTable:
    return Warehouse(spark).versioned(f"{name}_{source_tag(location)}", SNAPSHOTS)


class CaptureRefused(ValueError):
    """A capture earlier than the last applied one."""


def snapshot(table: VersionedTable, customers: DataFrame,
             captures: Sequence[datetime]) -> DataFrame:
    """Apply ``captures`` in order to the stored history, one version each.

    Captures already applied are skipped, so rerunning after a stop changes
    nothing; a new capture earlier than the last applied one is refused. All
    pending captures are computed in one pass (cut from its lineage with a
    checkpoint); each capture's state is then committed as a filter of it.
    """
    note = table.note() or {}
    applied = [datetime.fromisoformat(t) for t in note.get("captures", [])]
    pending = sorted(t for t in set(captures) if t not in applied)
    if applied and pending and pending[0] < max(applied):
        raise CaptureRefused(f"capture {pending[0]} is earlier than {max(applied)}")
    if pending:
        checkpoint_dir(customers.sparkSession)
        capture = hist.capture_after(F.col("ingestion_date"), pending)
        final = hist.apply_captures(customers, capture, table.latest(),
                                    max(applied) if applied else None).checkpoint()
        for at in pending:
            applied.append(at)
            table.commit(hist.as_of_capture(final, at),
                         {"captures": [t.isoformat() for t in applied]})
    latest = table.latest()
    if latest is None:
        raise ValueError("no capture applied")
    return latest.select(*hist.HISTORY_COLUMNS)


def run_snapshot_customers(spark: SparkSession, location: str,
                           captures: Sequence[datetime] = YEARLY_CAPTURES) -> DataFrame:
    """Keep the customer history over yearly captures of the raw customers."""
    table = _history_table(spark, "customer_history", location)
    return snapshot(table, RawTables(spark, location).customers_raw, captures)


def run_scd2_initial(spark: SparkSession, location: str,
                     at: datetime = INITIAL_CAPTURE) -> DataFrame:
    """Create the history table from one capture of the raw customers."""
    customers = RawTables(spark, location).customers_raw
    first = hist.scd2_initial(hist.current_state(customers, at), at)
    return Warehouse(spark).publish_table(
        first, f"customer_history_initial_{source_tag(location)}", SNAPSHOTS)


def run_scd2_history(spark: SparkSession, location: str) -> DataFrame:
    """Every version of the customers whose id ends in 001 (id mod 1000 = 1)."""
    history = run_snapshot_customers(spark, location)
    raw = RawTables(spark, location).customers_raw
    chosen = raw.select("customer_id").filter(F.pmod("customer_id", F.lit(1000)) == 1)
    return hist.scd2_history(history, chosen)


def replay(table: VersionedTable, customers: DataFrame) -> DataFrame:
    """Daily captures at the midnight after every load date, in one pass.

    Resumes after the last capture noted in the stored history; everything
    after it is applied together and committed as one version. If rows turned up
    that belong to captures already taken, the history is built anew.
    """
    note = table.note() or {}
    previous = table.latest()
    after = note.get("last_capture")
    capture = hist.next_midnight(F.col("ingestion_date"))
    row = F.xxhash64(*customers.columns).cast("decimal(38,0)")
    included = capture <= F.lit(after).cast(customers.schema["ingestion_date"].dataType)
    last, known, everything = customers.agg(
        F.max(capture), F.sum(F.when(included, row)), F.sum(F.when(capture.isNotNull(), row))).first()
    if last is None:
        if previous is None:
            raise ValueError("no customer rows to capture")
        return previous.select(*hist.HISTORY_COLUMNS)
    if str(known) != note.get("rows"):
        previous = after = None  # rows arrived late: captures already taken would differ
    elif datetime.fromisoformat(after) >= last:
        return previous.select(*hist.HISTORY_COLUMNS)
    state = hist.apply_captures(customers, capture, previous, after)
    table.commit(state, {"last_capture": last.isoformat(), "rows": str(everything)})
    return table.latest().select(*hist.HISTORY_COLUMNS)


def run_replay_customer_history(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the history with one capture per load date."""
    table = _history_table(spark, "customer_history_daily", location)
    return replay(table, RawTables(spark, location).customers_raw)


def run_orders_with_customer_version(spark: SparkSession, location: str) -> DataFrame:
    """Each order with the customer's name, e-mail and region at order time."""
    history = run_replay_customer_history(spark, location)
    fact = stg.stg_fact_sales(RawTables(spark, location).orders_raw).select(
        "order_id", "customer_id", "order_timestamp", "total_order_amount")
    return hist.attach_version(fact, history)


def run_sales_by_region_at_order_time(spark: SparkSession, location: str) -> DataFrame:
    """Monthly sales per customer region as it was when each order was placed."""
    attributed = run_orders_with_customer_version(spark, location)
    day = F.col("order_timestamp").cast("date")
    return (attributed.groupBy("region", F.year(day).alias("year"),
                               F.month(day).alias("month"))
            .agg(F.sum("total_order_amount").alias("total_sales"),
                 F.countDistinct("order_id").alias("total_transactions")))


def run_customer_change_counts(spark: SparkSession, location: str) -> DataFrame:
    """Versions per customer with the first and latest start."""
    return hist.change_counts(run_replay_customer_history(spark, location))
