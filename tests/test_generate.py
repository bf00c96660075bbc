"""Generated raw tables: value rules, totals equal lines, independent of partitioning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from shelfwise.operators import generate as gen
from shelfwise.operators import quality as qa
from shelfwise.operators import sales
from shelfwise.sources.schemas import RAW_SCHEMAS

AS_OF = datetime(2026, 1, 1)
SIZES = {"customers_raw": 200, "products_raw": 30, "stores_raw": 7, "employees_raw": 50,
         "order_items_raw": 900, "orders_raw": 400, "inventory_raw": 300}


def test_schemas_sizes_and_rules(spark):
    tables = gen.generate_raw_tables(spark, SIZES, seed=5, as_of=AS_OF)
    for name, df in tables.items():
        assert df.schema == RAW_SCHEMAS[name] or [f.name for f in df.schema] == \
            [f.name for f in RAW_SCHEMAS[name]]
        assert [f.dataType for f in df.schema] == [f.dataType for f in RAW_SCHEMAS[name]]
    assert tables["customers_raw"].count() == 200
    assert tables["orders_raw"].count() == 400  # every order 1..400 has line 1..400
    items = tables["order_items_raw"]
    bad = items.filter((F.col("discount_amount") < 0)
                       | (F.col("discount_amount") >
                          F.col("quantity") * F.col("unit_price") * F.lit(0.3) + F.lit(0.01))
                       | ~F.col("quantity").between(1, 10)
                       | ~F.col("unit_price").between(5, 505)
                       | ~F.col("product_id").between(1, 30))
    assert bad.count() == 0
    assert items.filter(F.col("order_id") > 400).count() == 0
    products = tables["products_raw"]
    assert products.filter((F.col("cost") < F.col("price") * 0.45 - 0.01)
                           | (F.col("cost") > F.col("price") * 0.70 + 0.01)).count() == 0
    regions = {r.customer_id: r.region for r in tables["customers_raw"].collect()}
    assert regions[4] == "North" and regions[5] == "South" and regions[7] == "West"


def test_order_totals_equal_lines(spark):
    tables = gen.generate_raw_tables(spark, SIZES, seed=5, as_of=AS_OF)
    totals = sales.order_totals(tables["order_items_raw"])
    assert qa.order_line_mismatch(tables["orders_raw"], totals).count() == 0
    assert qa.orphan_order_lines(tables["order_items_raw"], tables["orders_raw"]).count() == 0


def test_same_seed_same_rows_under_any_partitioning(spark):
    a = gen.gen_order_items(spark, 500, 200, 30, 9, AS_OF)
    b = gen.gen_order_items(spark, 500, 200, 30, 9, AS_OF).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    c = gen.gen_order_items(spark, 500, 200, 30, 10, AS_OF)
    assert sorted(a.collect()) != sorted(c.collect())


def test_generator_job_sizes_follow_the_given_tables(spark, data_root):
    from shelfwise.plans import generate as jobs

    location = f"{data_root}/sf0.001"
    sizes = jobs.generated_sizes(spark, location)
    report = {r.table_name: (r.row_count, r.mismatched_orders)
              for r in jobs.run_generate_raw_tables(spark, location).collect()}
    for name, n in sizes.items():
        if name == "orders_raw":
            assert report[name][0] <= n and report[name][1] == 0
        else:
            assert report[name][0] == n
