"""Merges, loads and corrections: split independence, reruns, NULL keys."""

from __future__ import annotations

import tempfile
from datetime import datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from shelfwise.operators import maintenance as mnt
from shelfwise.plans import maintenance as jobs
from shelfwise.sources.raw import RawTables
from shelfwise.sources.store import KeyBlockTable, VersionedTable, Warehouse


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_upsert_independent_of_batches_and_rerun(spark, data_root):
    orders = RawTables(spark, f"{data_root}/odd").orders_raw
    by_year = [(f"y{y}", orders.filter(F.year("ingestion_date") == y)) for y in range(2018, 2027)]
    by_year.append(("none", orders.filter(F.col("ingestion_date").isNull())))
    one = KeyBlockTable(spark, tempfile.mkdtemp(prefix="upsert-") + "/a", "order_id",
                        block_size=500)
    for name, batch in reversed(by_year):  # newest batches first
        jobs.upsert(one, [(name, batch)])
    whole = KeyBlockTable(spark, tempfile.mkdtemp(prefix="upsert-") + "/b", "order_id")
    jobs.upsert(whole, [("all", orders)])
    merged = sorted_rows(one.read().select(*whole.read().columns))
    assert merged == sorted_rows(whole.read())
    note = one.note()
    jobs.upsert(one, by_year[:3])
    assert one.note() == note
    assert sorted_rows(one.read().select(*whole.read().columns)) == merged
    assert one.read().filter(F.col("order_id").isNull()).count() == 0
    assert one.read().groupBy("order_id").count().filter("count > 1").count() == 0


def test_load_raw_tables_appends_each_batch_once(spark, data_root):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="raw-"))
    landing = f"{data_root}/sf0.001"
    first = {r.table_name: r.rows_loaded
             for r in jobs.load_raw_tables(spark, landing, warehouse=wh).collect()}
    again = {r.table_name: r.rows_loaded
             for r in jobs.load_raw_tables(spark, landing, warehouse=wh).collect()}
    assert first == again
    assert jobs.raw_table(spark, "orders_raw", wh).count() == first["orders_raw"]
    later = jobs.load_raw_tables(spark, landing, datetime(2026, 2, 1), wh).collect()
    assert jobs.raw_table(spark, "orders_raw", wh).count() == 2 * first["orders_raw"]
    assert len(later) == 7


def test_load_fills_missing_columns_and_load_time(spark):
    # A made-up landed batch: one column missing, one undeclared, no load time.
    landing = tempfile.mkdtemp(prefix="landing-")
    spark.createDataFrame([(1, "North", "x")], "customer_id long, region string, extra string") \
        .write.parquet(f"{landing}/customers_raw.parquet")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="raw-"))
    at = datetime(2026, 3, 1, 8, 30)
    rows = jobs.load_raw_batch(spark, "customers_raw", f"{landing}/customers_raw.parquet",
                               at, wh).collect()
    assert rows[0].customer_id == 1 and rows[0].email is None
    assert rows[0].ingestion_date == at and "extra" not in rows[0].asDict()


def test_update_where_leaves_null_keys_and_others(spark):
    df = spark.createDataFrame([(1, D("5.00")), (1001, D("6.00")), (None, D("7.00")), (2, None)],
                               "order_id long, total_order_amount decimal(12,2)")
    out = mnt.update_where(df, F.pmod("order_id", F.lit(1000)) == 1,
                           {"total_order_amount": F.lit(D("-50.00"))})
    assert out.schema == df.schema
    assert sorted_rows(out) == sorted_rows(spark.createDataFrame(
        [(1, D("-50.00")), (1001, D("-50.00")), (None, D("7.00")), (2, None)], df.schema))
    ids = spark.createDataFrame([(2,), (2,)], "id long")
    by_set = mnt.update_where_in(df, "order_id", ids, {"total_order_amount": F.lit(D("1.00"))})
    assert by_set.count() == 4
    assert by_set.filter(F.col("total_order_amount") == D("1.00")).count() == 1


def test_publish_table_replaces_every_partition(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="publish-"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, part string")
    wh.publish_table(first, "t", "dwh", partition_by=("part",))
    second = spark.createDataFrame([(3, "b")], "id long, part string")
    out = wh.publish_table(second, "t", "dwh", partition_by=("part",))
    assert sorted(r.id for r in out.collect()) == [3]


def test_versioned_table_skips_and_replaces_a_failed_write(spark):
    import os

    root = tempfile.mkdtemp(prefix="versions-")
    table = VersionedTable(spark, f"{root}/t")
    table.commit(spark.createDataFrame([(1,)], "x long"), {"step": 1})
    # A write that stopped before committing: files but no success marker.
    spark.createDataFrame([(99,)], "x long").write.parquet(f"{root}/t/v=000000002")
    os.remove(f"{root}/t/v=000000002/_SUCCESS")
    assert table.latest_number() == 1
    assert [r.x for r in table.latest().collect()] == [1]
    assert table.note() == {"step": 1}
    table.commit(spark.createDataFrame([(2,)], "x long"), {"step": 2})
    assert table.latest_number() == 2
    assert [r.x for r in table.latest().collect()] == [2]
