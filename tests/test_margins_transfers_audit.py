"""Margins at past costs, stock transfers and the audit of stored tables."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal as D

import pytest

from shelfwise.operators import inventory as inv
from shelfwise.operators import quality as qa
from shelfwise.operators import sales
from shelfwise.plans import warehouse as wh
from shelfwise.sources.schemas import ORDER_ITEMS_RAW, PRODUCTS_RAW
from shelfwise.sources.store import Warehouse

START = datetime(2024, 1, 1)


def test_lines_take_the_cost_known_when_ordered(spark):
    # Made-up rows: product 1 has most lines and a new cost almost daily.
    rng = random.Random(5)
    costs = [(1, START + timedelta(days=rng.randint(0, 60)), rng.choice([D(i) for i in range(1, 9)] + [None]))
             for _ in range(50)] + [(2, None, D(3)), (2, START, None), (3, START + timedelta(days=9), D(7))]
    orders = [(o, rng.choice([None, START + timedelta(hours=rng.randint(-90, 1500))])) for o in range(200)]
    lines = [(i, rng.randint(0, 220), rng.choice([1, 1, 1, 1, 2, 3, 4, None]), rng.choice([1, 2, None]),
              D("9.50"), D("0.25")) for i in range(900)]
    placed, expected = dict(orders), defaultdict(lambda: [None, None, 0])
    for _, order, product, quantity, price, discount in lines:
        at = placed.get(order)
        # NULL load times count as earliest; of equal ones the greatest cost counts.
        known = sorted(((t or datetime.min, c is not None, c or 0) for p, t, c in costs if p == product))
        past = [k for k in known if at and k[0] <= at] or [k for k in known if k[0] == known[0][0]]
        cost = past[-1][2] if past and past[-1][1] else None
        sums = expected[product, at and at.year, at and at.month]
        if quantity is None or cost is None:
            sums[2] += 1
        else:
            sums[0] = (sums[0] or 0) + quantity * price - discount
            sums[1] = (sums[1] or 0) + quantity * cost
    products = spark.createDataFrame(
        [(p, "", "", "", None, c, True, "x", t) for p, t, c in costs], PRODUCTS_RAW)
    items = spark.createDataFrame([(*line, "x", START) for line in lines], ORDER_ITEMS_RAW)
    got = sales.product_margin_month(
        items, spark.createDataFrame(orders, "order_id long, order_timestamp timestamp_ntz"), products,
        num_ranges=7)
    assert {tuple(r)[:3]: [r.revenue, r.cost, r.lines_left_out] for r in got.collect()} == dict(expected)
    assert got.where("margin <> revenue - cost").isEmpty()


def check_plan(balance: list[tuple], plan: list[tuple]) -> None:
    """All that makes a plan right; which store supplies which is open."""
    need = {(p, s): n for p, s, n, _ in balance}
    surplus = {(p, s): n for p, s, _, n in balance}
    given, taken, parties, moves = defaultdict(int), defaultdict(int), defaultdict(set), defaultdict(int)
    for product, giver, taker, units in plan:
        assert units > 0
        given[product, giver] += units
        taken[product, taker] += units
        parties[product] |= {giver, taker}
        moves[product] += 1
    assert len({row[:3] for row in plan}) == len(plan)
    assert all(given[k] <= surplus[k] for k in given) and all(taken[k] <= need[k] for k in taken)
    for product in {p for p, *_ in balance}:
        due = min(sum(n for (p, _), n in side.items() if p == product) for side in (need, surplus))
        assert sum(n for (p, _), n in given.items() if p == product) == due
        assert not due or moves[product] < len(parties[product])


def test_transfers_move_what_can_be_moved(spark):
    # Made-up balances: product 0 is short or in surplus at thousands of stores.
    rng = random.Random(6)
    balance = []
    for product in range(40):
        for store in range(3000 if product == 0 else rng.randint(1, 9)):
            amount, short = rng.randint(0, 9), rng.random() < 0.5
            balance.append((product, store, amount * short, amount * (not short)))
    df = spark.createDataFrame(balance, "product_id long, store_id long, need long, surplus long")
    check_plan(balance, [tuple(r) for r in inv.stock_transfer_plan(df).collect()])


def test_balance_rounds_up_and_ignores_unknown_stock(spark):
    stock = spark.createDataFrame([(1, 1, 0), (1, 2, 34), (1, 3, -5), (1, 4, 8), (None, 1, 9), (2, 1, None)],
                                  "product_id long, store_id long, current_stock int")
    velocity = spark.createDataFrame([(1, 1, 13), (1, 2, 100), (1, 3, 90), (1, 4, -3)],
                                     "product_id long, store_id long, units_sold_90d long")
    got = sorted(map(tuple, inv.stock_balance(stock, velocity).collect()))
    assert got == [(1, 1, 2, 0), (1, 2, 0, 0), (1, 3, 7, 0), (1, 4, 0, 8)]


def test_planned_transfers_over_stored_tables(spark, data_root):
    location = f"{data_root}/odd"
    balance = inv.stock_balance(wh.run_latest_stock(spark, location), wh.run_sales_velocity(spark, location))
    check_plan([tuple(r) for r in balance.collect()],
               [tuple(r) for r in wh.run_stock_transfer_plan(spark, location).collect()])


def test_differences_count_repeats_and_nulls(spark):
    due = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, None, "a"), (3, "x", "y"), (None, "q", "q")],
                                "id long, a string, b string")
    stored = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "x", "y"), (3, "x", "y"), (None, "Q", "q")],
                                   "id long, a string, b string")
    got = {tuple(r) for r in qa.row_differences(stored, due).collect()}
    assert got == {(1, 1, 0), (2, 1, 1), (3, 0, 1), (None, 1, 1)}
    assert qa.row_differences(due.repartition(3), due).isEmpty()


def test_audit_reports_edits_and_can_fail(spark, data_root):
    location, store = f"{data_root}/odd", Warehouse(spark)
    views = wh.staged(spark, location)
    for name, view in wh.DIMENSIONS.items():
        store.publish_table(views[view], name, "audited")
    assert wh.audit_stored_tables(store, location, "audited", raise_on_difference=True).isEmpty()
    stores = store.table("dim_stores", "audited").collect()
    store.publish_table(spark.createDataFrame(stores[1:], views["stg_dim_stores"].schema), "dim_stores", "audited")
    assert [tuple(r) for r in wh.audit_stored_tables(store, location, "audited").collect()] == [
        ("dim_stores", stores[0].store_id, 1, 0)]
    with pytest.raises(wh.DataTestFailure):
        wh.audit_stored_tables(store, location, "audited", raise_on_difference=True)
