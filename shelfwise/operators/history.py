"""Type 2 customer history (slowly changing dimension).

A capture at instant ``t`` sees, per non-NULL customer id, the row with the
latest ``ingestion_date`` before ``t`` (ties go to the greatest name, e-mail,
region, source system and sign-up date, NULL lowest). A customer without an
open version gets one opened at ``t``; an open version whose name, e-mail or
region differs from the captured row (NULL equals NULL, case and blanks
matter) is closed at ``t`` and a new one opens at ``t``. Other changes, and
customers missing from the capture, leave the history untouched.

Two ways to apply captures are provided:

* :func:`scd2_apply` applies one capture to a stored history, the way a
  warehouse MERGE would (full outer join of the open versions and the state);
* :func:`apply_captures` applies any number of captures in one pass. Because
  an open version always carries the values of the latest captured state, a
  capture opens a version exactly when its state differs from the previous
  state of the same customer, so the whole sequence is a ``lag`` over each
  customer's states: one shuffle by customer id however many captures.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import differs_null_safe, latest_per_key, timestamp_literal
from ..functions.joins import left_join_on_key
from ..functions.sequences import with_neighbour

KEY = "customer_id"
TRACKED = ("customer_name", "email", "region")
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "email", "region", "signup_date",
                    "source_system", "ingestion_date")
HISTORY_COLUMNS = CUSTOMER_COLUMNS + ("valid_from", "valid_to")
TIE_BREAK = ("customer_name", "email", "region", "source_system", "signup_date")


def capture_order() -> list[Column]:
    """The row a capture keeps sorts first: latest load, then greatest values."""
    return ([F.col("ingestion_date").desc_nulls_last()]
            + [F.col(c).desc_nulls_last() for c in TIE_BREAK])


def current_state(customers: DataFrame, at: datetime | str) -> DataFrame:
    """Per customer, the row a capture at ``at`` sees."""
    seen = customers.filter(F.col(KEY).isNotNull()
                            & (F.col("ingestion_date") < timestamp_literal(at)))
    return latest_per_key(seen.select(*CUSTOMER_COLUMNS), [KEY], capture_order())


def _ntz_null() -> Column:
    return F.lit(None).cast("timestamp_ntz")


def scd2_initial(current: DataFrame, at: datetime | str) -> DataFrame:
    """First capture: one open version per row of ``current``."""
    return current.select("*", timestamp_literal(at).alias("valid_from"),
                          _ntz_null().alias("valid_to"))


def scd2_apply(history: DataFrame, current: DataFrame, at: datetime | str,
               key: str = KEY, check_cols: Sequence[str] = TRACKED) -> DataFrame:
    """Apply one capture (the state ``current`` seen at ``at``) to ``history``.

    ``current`` holds one row per ``key`` with the dimension's columns;
    ``history`` holds the same columns plus ``valid_from``/``valid_to``. An
    open version whose ``check_cols`` differ (NULL equals NULL) is closed at
    ``at`` and the current row opens a new version; new keys open a version;
    keys missing from ``current`` keep their open version. Closed versions
    pass through untouched; only the open versions meet the captured state,
    in a full outer join on the key.
    """
    columns = list(current.columns)
    at_col = timestamp_literal(at)
    closed = history.filter(F.col("valid_to").isNotNull()).select(
        *columns, "valid_from", "valid_to")
    open_ = history.filter(F.col("valid_to").isNull()).select(
        *[F.col(c).alias(f"o_{c}") for c in columns], F.col("valid_from").alias("o_valid_from"),
        F.lit(True).alias("_open"))
    cur = current.select(*[F.col(c).alias(f"c_{c}") for c in columns],
                         F.lit(True).alias("_cur"))
    joined = open_.join(cur, F.col(f"o_{key}") == F.col(f"c_{key}"), "full_outer")
    has_open, has_cur = F.col("_open").isNotNull(), F.col("_cur").isNotNull()
    changed = has_open & has_cur & differs_null_safe(
        [F.col(f"o_{c}") for c in check_cols], [F.col(f"c_{c}") for c in check_cols])
    kept = joined.filter(has_open).select(
        *[F.col(f"o_{c}").alias(c) for c in columns],
        F.col("o_valid_from").alias("valid_from"),
        F.when(changed, at_col).otherwise(_ntz_null()).alias("valid_to"))
    opened = joined.filter(has_cur & (~has_open | changed)).select(
        *[F.col(f"c_{c}").alias(c) for c in columns],
        at_col.alias("valid_from"), _ntz_null().alias("valid_to"))
    return closed.unionByName(kept).unionByName(opened)


def capture_after(ingested: Column, instants: Sequence[datetime]) -> Column:
    """The first of ``instants`` strictly after ``ingested`` (NULL if none).

    A balanced tree of comparisons over the sorted instants, so each row
    makes about log2(len(instants)) comparisons.
    """
    ts = sorted(set(instants))

    def first_after(lo: int, hi: int) -> Column:
        if lo > hi:
            return _ntz_null()
        mid = (lo + hi) // 2
        here = timestamp_literal(ts[mid])
        return (F.when(ingested < here, F.coalesce(first_after(lo, mid - 1), here))
                .otherwise(first_after(mid + 1, hi)))

    return first_after(0, len(ts) - 1)


def next_midnight(ingested: Column) -> Column:
    """The midnight that follows the calendar date of ``ingested``."""
    return (F.date_add(ingested.cast("date"), 1)).cast("timestamp_ntz")


def apply_captures(customers: DataFrame, capture: Column,
                   history: DataFrame | None = None,
                   after: datetime | str | None = None) -> DataFrame:
    """Apply every capture in one pass.

    ``capture`` maps a customer row to the instant of the first capture that
    sees it (NULL for rows no capture sees). Only captures later than
    ``after`` are applied, on top of ``history`` (the result of the captures
    up to ``after``). Per customer and capture the winning row is kept; a
    state that differs from the customer's previous state opens a version;
    each version closes where the customer's next version opens.
    """
    rows = customers.filter(F.col(KEY).isNotNull()).withColumn("_cap", capture)
    rows = rows.filter(F.col("_cap").isNotNull())
    if after is not None:
        rows = rows.filter(F.col("_cap") > timestamp_literal(after))
    states = latest_per_key(rows.select(*CUSTOMER_COLUMNS, "_cap"), [KEY, "_cap"],
                            capture_order()).withColumn("_old", F.lit(False))
    closed = None
    if history is not None:
        closed = history.filter(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS)
        open_ = (history.filter(F.col("valid_to").isNull())
                 .select(*CUSTOMER_COLUMNS, F.col("valid_from").alias("_cap"),
                         F.lit(True).alias("_old")))
        states = open_.unionByName(states)
    by_customer = Window.partitionBy(KEY).orderBy("_cap")
    prev = [F.lag(c).over(by_customer) for c in TRACKED]
    first = F.lag(F.lit(1)).over(by_customer).isNull()
    opens = F.col("_old") | first | differs_null_safe(prev, [F.col(c) for c in TRACKED])
    versions = states.withColumn("_opens", opens).filter(F.col("_opens"))
    versions = versions.select(
        *CUSTOMER_COLUMNS, F.col("_cap").alias("valid_from"),
        F.lead("_cap").over(by_customer).alias("valid_to"))
    return versions if closed is None else closed.unionByName(versions)


def as_of_capture(history: DataFrame, at: datetime | str) -> DataFrame:
    """The history as it stood right after the capture at ``at``.

    Versions opened later are dropped and versions closed later are open
    again, which is exactly the state the captures up to ``at`` produce.
    """
    t = timestamp_literal(at)
    return (history.filter(F.col("valid_from") <= t)
            .withColumn("valid_to", F.when(F.col("valid_to") <= t, F.col("valid_to"))
                        .otherwise(_ntz_null())))


def scd2_history(history: DataFrame, ids: DataFrame) -> DataFrame:
    """Every version of the customers listed in ``ids`` (a ``customer_id`` column).

    A semi join, so the id list may be as large as the customer base.
    """
    return history.join(ids.select(KEY).filter(F.col(KEY).isNotNull()), KEY, "left_semi")


def attach_version(facts: DataFrame, history: DataFrame, ts: str = "order_timestamp",
                   columns: Sequence[str] = ("customer_name", "email", "region",
                                             "valid_from")) -> DataFrame:
    """Attach to each fact row the customer version valid at its ``ts``.

    The version matches when ``valid_from <= ts`` and ``ts < valid_to`` (or the
    version is open), so a fact exactly at a change gets the new version.
    Facts without a match get NULLs. Rows with a NULL customer are spread over
    all tasks instead of meeting in one.
    """
    versions = history.select(KEY, *columns, *([] if "valid_from" in columns
                                                else ["valid_from"]), "valid_to")
    return left_join_on_key(
        facts, versions, KEY,
        condition=lambda lhs, rhs: (rhs["valid_from"] <= lhs[ts])
        & (rhs["valid_to"].isNull() | (lhs[ts] < rhs["valid_to"])),
        keep=list(columns))


def change_counts(history: DataFrame) -> DataFrame:
    """Per customer: number of versions, first and latest ``valid_from``."""
    return (history.groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("valid_from").alias("first_valid_from"),
                 F.max("valid_from").alias("last_valid_from")))


def version_per_event(customers: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """History where every loaded row is its own capture at its ``ingestion_date``.

    Rows loaded at the same instant for one customer collapse to the one that
    sorts first under :func:`capture_order` (that row is the state at that
    instant). Rows with a NULL id or load time are ignored. A customer may
    have any number of load instants, so the previous state and the next
    version are found with range-partitioned neighbours rather than a window
    per customer: a customer holding most of the rows still spreads over many
    tasks.
    """
    loaded = (customers.filter(F.col(KEY).isNotNull() & F.col("ingestion_date").isNotNull())
              .withColumn("_cap", F.col("ingestion_date")))
    states = latest_per_key(loaded.select(*CUSTOMER_COLUMNS, "_cap"), [KEY, "_cap"],
                            capture_order())
    prev = with_neighbour(states, KEY, ["_cap"], list(TRACKED), "previous", "_p_", num_ranges)
    opens = ~F.col("_p_exists") | differs_null_safe(
        [F.col(f"_p_{c}") for c in TRACKED], [F.col(c) for c in TRACKED])
    versions = prev.filter(opens).select(*CUSTOMER_COLUMNS, F.col("_cap").alias("valid_from"))
    nxt = with_neighbour(versions, KEY, ["valid_from"], ["valid_from"], "next", "_n_",
                         num_ranges)
    return nxt.select(*CUSTOMER_COLUMNS, "valid_from",
                      F.col("_n_valid_from").alias("valid_to"))
