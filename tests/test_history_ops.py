"""Customer history: the per-capture merge and the one-pass form agree, and the
history keeps its laws."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import history as hist
from shelfwise.plans.history import CaptureRefused, snapshot
from shelfwise.session import checkpoint_dir
from shelfwise.sources.raw import RawTables
from shelfwise.sources.store import VersionedTable

CAPTURES = [datetime(y, 1, 1) for y in range(2019, 2027)]


def rows(df):
    return sorted((tuple(r) for r in df.select(*hist.HISTORY_COLUMNS).collect()),
                  key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


@pytest.fixture(scope="module")
def customers(spark, data_root):
    return RawTables(spark, f"{data_root}/odd").customers_raw.cache()


def test_iterated_merge_equals_one_pass(spark, customers):
    checkpoint_dir(spark)
    history = None
    for at in CAPTURES:
        state = hist.current_state(customers, at)
        history = (hist.scd2_initial(state, at) if history is None
                   else hist.scd2_apply(history, state, at))
        history = history.checkpoint()
    one_pass = hist.apply_captures(customers, hist.capture_after(F.col("ingestion_date"),
                                                                 CAPTURES))
    assert rows(history) == rows(one_pass)


def test_resuming_equals_one_pass(spark, customers):
    first = hist.apply_captures(customers, hist.capture_after(F.col("ingestion_date"),
                                                              CAPTURES[:3]))
    rest = hist.apply_captures(customers, hist.capture_after(F.col("ingestion_date"), CAPTURES),
                               first, CAPTURES[2])
    whole = hist.apply_captures(customers, hist.capture_after(F.col("ingestion_date"),
                                                              CAPTURES))
    assert rows(rest) == rows(whole)
    assert rows(hist.as_of_capture(whole, CAPTURES[2])) == rows(first)


def test_history_laws(spark, customers):
    h = hist.apply_captures(customers, hist.next_midnight(F.col("ingestion_date")))
    assert h.groupBy("customer_id").agg(F.count_if(F.col("valid_to").isNull()).alias("n")) \
        .filter("n != 1").count() == 0
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    gaps = h.withColumn("next", F.lead("valid_from").over(w)).filter(
        F.col("next").isNotNull() & ~F.col("valid_to").eqNullSafe(F.col("next")))
    assert gaps.count() == 0
    again = hist.scd2_apply(h, hist.current_state(customers, datetime(2026, 2, 1)),
                            datetime(2026, 2, 1))
    assert rows(again) == rows(h)


def test_stored_snapshot_reruns_and_refuses(spark, customers):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="history-") + "/customers")
    first = rows(snapshot(table, customers, CAPTURES[:4]))
    assert table.latest_number() == 4
    assert rows(snapshot(table, customers, CAPTURES[:4])) == first
    assert table.latest_number() == 4
    with pytest.raises(CaptureRefused):
        snapshot(table, customers, [datetime(2020, 6, 1)])
    full = rows(snapshot(table, customers, CAPTURES))
    whole = hist.apply_captures(customers, hist.capture_after(F.col("ingestion_date"),
                                                              CAPTURES))
    assert full == rows(whole) and table.latest_number() == 8


def test_merge_works_for_any_keyed_dimension(spark):
    # Made-up store rows: tracked column is the city.
    day1 = spark.createDataFrame([(1, "Oslo", "A"), (2, "Rome", "B")],
                                 "store_id long, city string, manager string")
    day2 = spark.createDataFrame([(1, "Oslo", "Z"), (2, "Pisa", "B"), (3, "Nice", None)],
                                 "store_id long, city string, manager string")
    h = hist.scd2_initial(day1, datetime(2024, 1, 1))
    h = hist.scd2_apply(h, day2, datetime(2024, 2, 1), key="store_id", check_cols=["city"])
    got = sorted((r.store_id, r.city, r.valid_from.month, r.valid_to.month if r.valid_to else None)
                 for r in h.collect())
    assert got == [(1, "Oslo", 1, None), (2, "Pisa", 2, None), (2, "Rome", 1, 2),
                   (3, "Nice", 2, None)]
