"""Learned marts: recovery of planted structure and held-out accuracy."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal as D

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shelfwise.operators import models
from shelfwise.operators import staging as stg
from shelfwise.sources.raw import RawTables
from shelfwise.sources.schemas import ORDER_ITEMS_RAW, ORDERS_RAW

AS_OF = date(2026, 1, 1)


def test_clusters_recover_planted_groups(spark):
    # Three made-up customer groups far apart in recency, frequency and spend.
    rows = []
    for i in range(60):
        group = i % 3
        days, orders, spend = [(3, 50, 50000), (200, 5, 900), (1500, 1, 20)][group]
        rows.append((i, orders + i % 2, D(spend + i), date(2025, 1, 1), days + i % 3, "x"))
    seg = spark.createDataFrame(
        rows, "customer_id long, total_orders long, total_spend decimal(22,2), "
              "last_order_date date, days_since_last_order int, customer_segment string")
    got = {r.customer_id: r.cluster for r in models.rfm_clusters(seg, k=3).collect()}
    for group in range(3):
        assert len({got[i] for i in range(60) if i % 3 == group}) == 1
    # Clusters are numbered by mean spend, highest first.
    assert got[0] == 0 and got[1] == 1 and got[2] == 2


def test_churn_model_ranks_held_out_period(spark, data_root):
    fact = stg.stg_fact_sales(RawTables(spark, f"{data_root}/sf0.01").orders_raw).cache()
    model = models.fit_churn_model(models.churn_training_set(fact, AS_OF - timedelta(90), 90))
    held_out = models.churn_training_set(fact, AS_OF - timedelta(270), 90)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held_out))
    assert auc > 0.7, auc
    fact.unpersist()


def test_demand_forecast_learns_steady_rates(spark):
    # Made-up orders: product p sells p units every day at store 1 for two years.
    start = date(2024, 1, 1)
    orders, lines = [], []
    oid = 0
    for day in range(731):
        d = start + timedelta(days=day)
        for p in (1, 2, 3):
            oid += 1
            orders.append((oid, 1, 1, datetime(d.year, d.month, d.day, 12), "Completed",
                           "Cash", "Chicago", "USA", D("1.00"), "POS_SYSTEM", None))
            lines.append((oid, oid, p, p, D("1.00"), D("0.00"), "POS_SYSTEM", None))
    fact = stg.stg_fact_sales(spark.createDataFrame(orders, ORDERS_RAW))
    items = spark.createDataFrame(lines, ORDER_ITEMS_RAW)
    stock = spark.createDataFrame([(1, 1, 90), (2, 1, 90), (3, 1, 0)],
                                  "product_id long, store_id long, current_stock int")
    got = {r.product_id: r for r in
           models.demand_forecast(items, fact, stock, AS_OF).collect()}
    for p in (1, 2, 3):
        assert abs(got[p].forecast_daily_units - p) < 0.1 * p
    assert abs(got[1].forecast_days_of_supply - 90) < 10


def test_demand_forecast_not_worse_than_trailing_rate(spark, data_root):
    raw = RawTables(spark, f"{data_root}/sf0.01")
    fact = stg.stg_fact_sales(raw.orders_raw)
    daily = models.daily_sales(raw.order_items_raw, fact).cache()
    backtest = AS_OF - timedelta(90)
    stock = daily.select("product_id", "store_id").distinct().withColumn(
        "current_stock", F.lit(0))
    forecast = models.demand_forecast(raw.order_items_raw, fact, stock, backtest)
    actual = models.demand_features(daily, {"a": backtest}, 90).select(
        "product_id", "store_id", (F.col("a_next") / 90).alias("actual"))
    joined = forecast.join(actual, ["product_id", "store_id"])
    errors = joined.agg(
        F.avg(F.abs(F.col("forecast_daily_units") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("trailing_daily_units") - F.col("actual"))).alias("trailing")
    ).collect()[0]
    assert errors.model <= errors.trailing * 1.05, errors
    daily.unpersist()
