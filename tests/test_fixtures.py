"""Edge cases of the marts, on small tables built here (made-up rows)."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from shelfwise.operators import customers as cust
from shelfwise.operators import inventory as inv
from shelfwise.operators import quality as qa
from shelfwise.operators import sales
from shelfwise.operators import staging as stg
from shelfwise.sources.schemas import INVENTORY_RAW, ORDER_ITEMS_RAW, ORDERS_RAW, PRODUCTS_RAW

AS_OF = date(2024, 6, 30)


def orders(spark, rows):
    """Order rows: (order_id, customer_id, store_id, timestamp, status, amount)."""
    full = [(o, c, s, ts, st, "Cash", "Chicago", "USA", amt, "POS_SYSTEM",
             datetime(2024, 7, 1)) for o, c, s, ts, st, amt in rows]
    return spark.createDataFrame(full, ORDERS_RAW)


def items(spark, rows):
    """Line rows: (line_id, order_id, product_id, quantity, unit_price, discount)."""
    return spark.createDataFrame([r + ("ECOMMERCE_PLATFORM", datetime(2024, 7, 1))
                                  for r in rows], ORDER_ITEMS_RAW)


def products(spark, rows):
    """Product rows: (product_id, name, category)."""
    return spark.createDataFrame(
        [(p, n, c, "Generic", D("10.00"), D("6.00"), True, "ERP_SYSTEM", datetime(2024, 1, 1))
         for p, n, c in rows], PRODUCTS_RAW)


def test_segment_boundaries(spark):
    spends = ["-50.00", "2499.99", "2500.00", "9999.00", "9999.01", "9999.99", None, "10000.00"]
    df = spark.createDataFrame([(D(s) if s else None,) for s in spends], "s decimal(22,2)")
    got = [r.seg for r in df.select(cust.segment_label(F.col("s")).alias("seg")).collect()]
    assert got == ["Low-Value", "Low-Value", "Medium-Value", "Medium-Value", "Unknown",
                   "Unknown", "Unknown", "High-Value"]


def test_rfm_scores_on_seven_customers(spark):
    rows = [(1, 1, 9, 900), (2, 5, 7, 300), (3, 10, 7, 800), (4, 20, 7, 100),
            (5, 40, 3, 700), (6, 80, 2, 200), (7, 160, 1, 50)]
    seg = spark.createDataFrame(
        [(c, o, D(s), AS_OF, d, "x") for c, d, o, s in rows],
        "customer_id long, total_orders long, total_spend decimal(22,2), "
        "last_order_date date, days_since_last_order int, customer_segment string")
    got = {r.customer_id: (r.recency_score, r.frequency_score, r.monetary_score, r.rfm)
           for r in cust.customers_rfm(seg).collect()}
    assert got == {1: (1, 1, 1, 1), 2: (1, 1, 2, 1), 3: (2, 2, 1, 1), 4: (2, 2, 4, 2),
                   5: (3, 3, 2, 2), 6: (4, 4, 3, 3), 7: (5, 5, 5, 5)}
    high = {r.customer_id: (r.recency_score, r.rfm)
            for r in cust.customers_rfm(seg, best_high=True, fractional=True).collect()}
    assert high[1] == (5, 5.0) and high[4] == (4, 10 / 3)


def test_stock_status_rules(spark):
    cases = [(100, 0, None, "Dead Stock"), (None, 90, None, "No Recent Sales"),
             (0, 5, "0.0", "Stockout Risk"), (138, 1800, "6.9", "Stockout Risk"),
             (139, 1800, "7.0", "Healthy"), (29, 90, "29.0", "Healthy"),
             (599, 1800, "30.0", "Overstocked"), (30, 90, "30.0", "Overstocked"),
             (-5, 90, "-5.0", "Stockout Risk"), (1, -3, "-30.0", "Stockout Risk")]
    df = spark.createDataFrame([(s, u) for s, u, _, _ in cases], "stock int, units long")
    supply = inv.supply_days(F.col("stock"), F.col("units"))
    got = df.select(supply.alias("d"), inv.stock_status(F.col("units"), supply).alias("s")).collect()
    for row, (_, _, d, status) in zip(got, cases):
        assert row.d == (D(d) if d else None) and row.s == status


def test_rounding_is_exact_half_up(spark):
    # 500 x 90 / 1 = 45000.0; 7 x 90 / 4 = 157.5; 1 x 90 / 12 = 7.5; 1 x 90 / 2400 = 0.0375 -> 0.0
    df = spark.createDataFrame([(500, 1), (7, 4), (1, 12), (1, 2400), (1, 1800)],
                               "stock int, units long")
    got = [r.d for r in df.select(inv.supply_days(F.col("stock"), F.col("units")).alias("d"))
           .collect()]
    assert got == [D("45000.0"), D("157.5"), D("7.5"), D("0.0"), D("0.1")]


def test_monthly_sales_counts_repeated_order_once(spark):
    fact = stg.stg_fact_sales(orders(spark, [
        (1, 9, 1, datetime(2024, 3, 5, 10), "Cancelled", D("10.00")),
        (1, 9, 1, datetime(2024, 3, 5, 10), "Cancelled", D("20.00"))]))
    (row,) = sales.monthly_sales(fact).collect()
    assert (row.total_sales, row.total_transactions, row.avg_sales_per_transaction) == \
        (D("30.00"), 1, D("30.0000"))


def test_monthly_sales_null_ids_give_null_average(spark):
    fact = stg.stg_fact_sales(orders(spark, [
        (None, 9, 1, datetime(2024, 3, 5), "Pending", D("10.00"))]))
    (row,) = sales.monthly_sales(fact).collect()
    assert row.total_transactions == 0 and row.avg_sales_per_transaction is None


def test_top_products_amounts_and_ties(spark):
    prods = products(spark, [(1, "a", "Toys"), (2, "b", "Toys"), (3, "c", "Toys")])
    lines = items(spark, [(1, 10, 1, 2, D("10.00"), D("0.00")), (2, 11, 1, 3, D("20.00"), D("0.00")),
                          (3, 12, 2, 5, D("1.00"), D("0.00"))])
    got = {r.product_id: (r.total_quantity_sold, r.total_amount, r.product_rank)
           for r in sales.top_products_per_cat(prods, lines).collect()}
    assert got == {1: (5, D("30.00"), 1), 2: (5, D("1.00"), 2)}
    net = {r.product_id: r.total_amount
           for r in sales.top_products_per_cat(prods, lines, amount="net").collect()}
    assert net[1] == D("80.00")


def test_a_large_category_is_ranked_in_several_tasks(spark):
    prods = products(spark, [(i, "a", "Toys" if i > 20 else None) for i in range(1, 401)])
    lines = items(spark, [(i, i, i, i % 7, D("1.00"), D("0.00")) for i in range(1, 401)])
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        rows = sales.top_products_per_cat(prods, lines).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(merge)
    for category, ids in ((None, range(1, 21)), ("Toys", range(21, 401))):
        own = sorted((r for r in rows if r.category == category), key=lambda r: r.product_rank)
        assert [(r.product_id, r.product_rank) for r in own] == [
            (i, n) for n, i in enumerate(sorted(ids, key=lambda i: (-(i % 7), i)), 1)]
    assert len({r.task for r in rows if r.category == "Toys"}) > 1


def test_duplicate_product_rows_multiply_pairs(spark):
    prods = products(spark, [(1, "a", "Toys"), (1, "a", "Toys"), (1, "a", "Games")])
    lines = items(spark, [(1, 10, 1, 2, D("10.00"), D("0.00"))])
    got = {r.category: (r.total_quantity_sold, r.total_amount)
           for r in sales.top_products_per_cat(prods, lines).collect()}
    assert got == {"Toys": (4, D("20.00")), "Games": (2, D("10.00"))}


def test_latest_stock_uses_time_within_day(spark):
    inventory = spark.createDataFrame([
        (1, 7, 3, datetime(2024, 6, 1, 9), 5, "IN", "WAREHOUSE_SYSTEM", None),
        (2, 7, 3, datetime(2024, 6, 1, 17), 8, "OUT", "WAREHOUSE_SYSTEM", None),
        (3, 7, 3, datetime(2024, 5, 1, 12), 1, "OUT", "WAREHOUSE_SYSTEM", None)], INVENTORY_RAW)
    (row,) = inv.latest_stock(stg.stg_fact_inventory(inventory)).collect()
    assert row.current_stock == 8


def test_sales_velocity_window_and_missing_orders(spark):
    fact = stg.stg_fact_sales(orders(spark, [
        (1, 9, 4, datetime(2024, 3, 31), "Completed", D("1.00")),
        (2, 9, 4, datetime(2024, 4, 1), "Completed", D("1.00")),
        (3, 9, 4, datetime(2024, 7, 1), "Completed", D("1.00"))]))
    lines = items(spark, [(1, 1, 7, 1, D("1.00"), D("0.00")), (2, 2, 7, 2, D("1.00"), D("0.00")),
                          (3, 3, 7, 4, D("1.00"), D("0.00")), (4, 99, 7, 8, D("1.00"), D("0.00"))])
    (row,) = inv.sales_velocity(lines, fact, AS_OF).collect()
    assert (row.product_id, row.store_id, row.units_sold_90d) == (7, 4, 6)
    assert row.avg_daily_units == D("0.0667")


def test_days_of_supply_keeps_stock_side_only(spark):
    stock = spark.createDataFrame([(7, 4, 10), (8, 4, 3)],
                                  "product_id long, store_id long, current_stock int")
    velocity = spark.createDataFrame([(7, 4, 9, D("0.1000")), (9, 4, 90, D("1.0000"))],
                                     "product_id long, store_id long, units_sold_90d long, "
                                     "avg_daily_units decimal(38,4)")
    prods = stg.stg_dim_products(products(spark, [(7, "seven", "Toys")]))
    got = {r.product_id: (r.product_name, r.units_sold_90d, r.days_of_supply)
           for r in inv.days_of_supply(stock, velocity, prods).collect()}
    assert got == {7: ("seven", 9, D("100.0")), 8: (None, 0, None)}


def test_calendar_defaults(spark):
    cal = stg.stg_dim_time(spark, AS_OF)
    assert cal.count() == 5000
    (sunday,) = cal.filter(F.col("date_id") == F.lit(AS_OF)).collect()
    assert (sunday.day_of_week, sunday.quarter) == ("Sunday", 2)
    assert cal.filter(F.col("date_id") == F.lit(date(2024, 2, 29))).count() == 1


def test_negative_orders_and_reconciliations(spark):
    fact = stg.stg_fact_sales(orders(spark, [
        (1, 9, 1, datetime(2024, 3, 5), "Completed", D("-50.00")),
        (2, 9, 1, datetime(2024, 3, 5), "Completed", D("0.00")),
        (3, 9, 1, datetime(2024, 3, 5), "Completed", None)]))
    assert [r.order_id for r in qa.negative_orders(fact).collect()] == [1]
    other = stg.stg_fact_sales(orders(spark, [
        (1, 9, 1, datetime(2024, 3, 5), "Completed", D("-49.99"))]))
    assert qa.reconcile_sales_total(fact, other).count() == 1
    empty = fact.limit(0)
    assert qa.reconcile_sales_total(empty, other).count() == 0
    assert qa.reconcile_sales_total(empty, other, null_safe=True).count() == 1
    dim = spark.createDataFrame([(1,), (1,), (2,)], "customer_id long")
    raw = spark.createDataFrame([(1,), (2,), (3,)], "customer_id long")
    assert qa.reconcile_customer_count(dim, raw).collect()[0].asDict() == \
        {"dim_count": 2, "raw_count": 3}
    assert qa.reconcile_customer_count(dim, dim.union(dim)).count() == 0


def test_data_tests_report_and_raise(spark, data_root):
    import pytest

    from shelfwise.plans import warehouse as wh

    report = {r.test_name: (r.failures, r.status)
              for r in wh.run_data_tests(spark, f"{data_root}/sf0.01").collect()}
    assert report["reconcile_sales_total"] == (0, "pass")
    assert report["reconcile_customer_count"] == (0, "pass")
    assert report["negative_orders"][1] == ("fail" if report["negative_orders"][0] else "pass")
    if report["negative_orders"][0]:
        with pytest.raises(wh.DataTestFailure):
            wh.run_data_tests(spark, f"{data_root}/sf0.01", raise_on_failure=True)
