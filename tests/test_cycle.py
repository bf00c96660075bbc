"""The daily cycle: layers readable by name, deliveries counted once, history in order."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest

from shelfwise.plans import cycle, warehouse
from shelfwise.plans.history import CaptureRefused
from shelfwise.plans.sql import load_expected_sql
from shelfwise.sources.raw import RawTables
from shelfwise.sources.store import Warehouse

from .compare import assert_same


@pytest.fixture()
def layers(spark, tmp_path):
    """A warehouse without any delivery."""
    spark.sql("DROP TABLE IF EXISTS snapshots.dim_customer_snapshot")
    return Warehouse(spark, f"{tmp_path}/{uuid.uuid4().hex}")


def rows(df) -> list:
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_matches_expected_counts(spark, data_root, folder):
    location = f"{data_root}/{folder}"
    assert_same(cycle.run_warehouse_cycle(spark, location),
                load_expected_sql()["run_warehouse_cycle"], location)


def test_layers_are_read_by_name_and_a_repeated_delivery_changes_nothing(spark, data_root, layers):
    raw = RawTables(spark, f"{data_root}/odd").all()
    early = {name: df.where("ingestion_date < '2024-01-01'") for name, df in raw.items()}
    late = {name: df.where("coalesce(ingestion_date >= '2024-01-01', true)") for name, df in raw.items()}
    first, second = datetime(2024, 1, 1), datetime(2026, 2, 1)
    cycle.run_delivery(layers, early, "first", first)
    other = spark.newSession()
    seen = other.table("staging.stg_fact_sales").count()
    assert seen == early["orders_raw"].count()
    cycle.run_delivery(layers, late, "second", second)
    # The other session has read the view before and still sees the new rows.
    assert other.table("staging.stg_fact_sales").count() == raw["orders_raw"].count() > seen
    assert other.table("raw_data.orders_raw").where("ingestion_date IS NULL").isEmpty()
    assert other.table("checks.data_tests").count() == 3
    before = rows(other.table("snapshots.dim_customer_snapshot"))
    for load, delivered, at in (("first", early, first), ("second", late, second)):
        counts = cycle.count_objects(cycle.run_delivery(layers, delivered, load, at))
        assert counts.where("object_name = 'orders_raw'").first().row_count == raw["orders_raw"].count()
        assert rows(other.table("snapshots.dim_customer_snapshot")) == before
    with pytest.raises(CaptureRefused):
        cycle.run_delivery(layers, early, "third", datetime(2025, 1, 1))


def test_a_delivery_that_stopped_is_completed(spark, data_root, layers):
    raw = RawTables(spark, f"{data_root}/odd").all()
    at = datetime(2026, 2, 1)
    layers.append_load(raw["orders_raw"], "only", "orders_raw")
    done = cycle.run_delivery(layers, raw, "only", at)
    assert done["dwh"]["fact_sales"].count() == raw["orders_raw"].count()
    assert done["raw_data"]["stores_raw"].count() == raw["stores_raw"].count()


def test_staging_views_outlast_the_session(spark, data_root):
    location = f"{data_root}/sf0.001"
    made = warehouse.run_stg_fact_inventory(spark, location)
    found = spark.newSession().table("staging.stg_fact_inventory")
    assert found.columns == made.columns and found.count() == made.count()
