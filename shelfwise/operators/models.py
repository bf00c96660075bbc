"""Learned customer and demand models, fitted with Spark ML.

Features are built with one grouped aggregation each (conditional sums over
trailing windows), so the training table has one row per customer or per
(product, store) however many orders there are, and the estimators fit in a
distributed way. Models are trained on a cutoff ``horizon`` days before
``as_of`` (whose outcome is known) and applied at ``as_of``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import date_literal
from .sales import CUSTOMER_TIE_BREAK, current_rows


def signed_log(x: Column) -> Column:
    """log(1 + |x|) with the sign of x; tames long-tailed spend and counts."""
    v = x.cast("double")
    return F.signum(v) * F.log1p(F.abs(v))


# -- behaviour clusters ---------------------------------------------------------

def rfm_clusters(segments: DataFrame, k: int = 4, seed: int = 7,
                 max_iter: int = 40) -> DataFrame:
    """Cluster customers on recency, frequency and spend (k-means).

    Features are the signed logs of days since the last order, distinct
    orders and spend (missing values count as 0), standardised. Clusters are
    numbered 0..k-1 from the highest to the lowest mean spend, so the numbers
    mean the same from run to run.
    """
    feats = segments.select(
        "customer_id", "days_since_last_order", "total_orders", "total_spend",
        signed_log(F.coalesce(F.col("days_since_last_order"), F.lit(0))).alias("f_recency"),
        signed_log(F.col("total_orders")).alias("f_frequency"),
        signed_log(F.coalesce(F.col("total_spend"), F.lit(0))).alias("f_monetary"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["f_recency", "f_frequency", "f_monetary"],
                        outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features",
                       withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
               predictionCol="raw_cluster")])
    model = pipeline.fit(feats)
    scored = model.transform(feats)
    # Relabel by mean spend: a k-row table, so the ordering is computed on the driver.
    means = (scored.groupBy("raw_cluster").agg(F.avg("f_monetary").alias("m"))
             .orderBy(F.col("m").desc(), "raw_cluster").collect())
    relabel = F.create_map(*[x for i, r in enumerate(means)
                             for x in (F.lit(r["raw_cluster"]), F.lit(i))])
    centers = model.stages[-1].clusterCenters()
    centre = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    vec = vector_to_array("features")
    distance = F.sqrt(F.aggregate(
        F.zip_with(vec, F.element_at(centre, F.col("raw_cluster") + 1),
                   lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    return scored.select(
        "customer_id", "days_since_last_order", "total_orders", "total_spend",
        relabel[F.col("raw_cluster")].cast("int").alias("cluster"),
        distance.alias("distance_to_centre"))


# -- churn risk ------------------------------------------------------------------

CHURN_FEATURES = ("recency_days", "orders", "orders_90d", "orders_365d", "log_spend",
                  "log_avg_order", "tenure_days")


def customer_features(sales: DataFrame, cutoff: date) -> DataFrame:
    """Order-history features per customer from orders dated before ``cutoff``.

    Rows are first reduced to one per (customer, order), so the counts of
    recent orders are plain sums instead of several distinct counts (which
    Spark would plan by copying every row once per distinct count).
    """
    c = date_literal(cutoff)
    before = sales.filter(F.col("customer_id").isNotNull() & (F.col("order_date") < c))
    per_order = (before.groupBy("customer_id", "order_id")
                 .agg(F.max("order_date").alias("_date"), F.min("order_date").alias("_from"),
                      F.sum("total_order_amount").alias("_amount")))

    def recent(days: int) -> Column:
        hit = F.col("order_id").isNotNull() & (F.col("_date") >= F.date_sub(c, days))
        return F.when(hit, 1).otherwise(0)

    agg = per_order.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.sum(recent(90)).alias("orders_90d"), F.sum(recent(365)).alias("orders_365d"),
        F.sum("_amount").alias("_spend"), F.max("_date").alias("_last"),
        F.min("_from").alias("_first"))
    return agg.select(
        "customer_id",
        F.datediff(c, F.col("_last")).cast("double").alias("recency_days"),
        F.col("orders").cast("double").alias("orders"),
        F.col("orders_90d").cast("double").alias("orders_90d"),
        F.col("orders_365d").cast("double").alias("orders_365d"),
        signed_log(F.coalesce(F.col("_spend"), F.lit(0))).alias("log_spend"),
        signed_log(F.coalesce(F.try_divide(F.col("_spend"), F.col("orders")), F.lit(0)))
        .alias("log_avg_order"),
        F.datediff(c, F.col("_first")).cast("double").alias("tenure_days"))


def churn_labels(sales: DataFrame, start: date, days: int) -> DataFrame:
    """Customers who ordered in ``[start, start + days)``: label 0 (stayed)."""
    s = date_literal(start)
    window = (F.col("order_date") >= s) & (F.col("order_date") < F.date_add(s, days))
    return (sales.filter(F.col("customer_id").isNotNull() & window)
            .select("customer_id").distinct().withColumn("_active", F.lit(True)))


def churn_training_set(sales: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Features at ``cutoff`` with label 1 when no order followed within ``horizon``."""
    labels = churn_labels(sales, cutoff, horizon)
    return (customer_features(sales, cutoff).join(labels, "customer_id", "left")
            .withColumn("label", F.when(F.col("_active"), 0.0).otherwise(1.0))
            .drop("_active"))


def fit_churn_model(training: DataFrame):
    """Standardised logistic regression on the churn features."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features",
                       withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                           regParam=0.01)]).fit(training)


def churn_risk(sales: DataFrame, customers: DataFrame, as_of: date,
               horizon: int = 90) -> DataFrame:
    """Probability that each customer places no order in the ``horizon`` days after ``as_of``.

    Trained on the customers' state ``horizon`` days earlier, whose outcome is
    known. Customers without an order before ``as_of`` are not scored; the
    current region comes from the latest customer row.
    """
    model = fit_churn_model(churn_training_set(sales, as_of - timedelta(days=horizon),
                                               horizon))
    scored = model.transform(customer_features(sales, as_of))
    prob = vector_to_array("probability")[1]
    region = (current_rows(customers, "customer_id", CUSTOMER_TIE_BREAK)
              .select("customer_id", "region"))
    out = scored.select(
        "customer_id", F.col("recency_days").cast("int").alias("days_since_last_order"),
        F.col("orders").cast("long").alias("total_orders"),
        F.col("orders_365d").cast("long").alias("orders_last_365d"),
        F.round(prob, 4).alias("churn_probability"))
    out = out.withColumn("risk_band", F.when(F.col("churn_probability") >= 0.7, "High")
                         .when(F.col("churn_probability") >= 0.4, "Medium").otherwise("Low"))
    return out.join(region, "customer_id", "left")


# -- demand forecast -----------------------------------------------------------------

DEMAND_WINDOWS = (7, 28, 90, 365)


def daily_sales(items: DataFrame, sales: DataFrame) -> DataFrame:
    """Units per (product, store, order date); lines without an order drop out."""
    orders = sales.select("order_id", "store_id", "order_date").filter(
        F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
    return (items.select("order_id", "product_id", "quantity")
            .join(orders, "order_id")
            .groupBy("product_id", "store_id", "order_date")
            .agg(F.sum("quantity").alias("units")))


def demand_features(daily: DataFrame, cutoffs: dict[str, date], horizon: int) -> DataFrame:
    """Trailing-window unit sums before each cutoff and units in the ``horizon`` after.

    One grouped aggregation computes every window for every cutoff.
    """
    aggs = []
    for tag, cutoff in cutoffs.items():
        c = date_literal(cutoff)
        for w in DEMAND_WINDOWS:
            inside = (F.col("order_date") < c) & (F.col("order_date") >= F.date_sub(c, w))
            aggs.append(F.sum(F.when(inside, F.col("units")).otherwise(0))
                        .cast("double").alias(f"{tag}_u{w}"))
        ahead = (F.col("order_date") >= c) & (F.col("order_date") < F.date_add(c, horizon))
        aggs.append(F.sum(F.when(ahead, F.col("units")).otherwise(0))
                    .cast("double").alias(f"{tag}_next"))
    return daily.groupBy("product_id", "store_id").agg(*aggs)


def _per_day(tag: str) -> list[Column]:
    return [(F.col(f"{tag}_u{w}") / w).alias(f"d{w}") for w in DEMAND_WINDOWS]


def demand_forecast(items: DataFrame, sales: DataFrame, stock: DataFrame, as_of: date,
                    horizon: int = 90) -> DataFrame:
    """Forecast daily units per (product, store) for the ``horizon`` days after ``as_of``.

    A linear model on the trailing 7/28/90/365-day daily rates, trained on
    the cutoff ``horizon`` days earlier (whose next ``horizon`` days are
    known). Forecasts are clipped at zero and set beside the trailing 90-day
    rate and the current stock, giving days of supply at the forecast pace.
    Pairs qualify with any sale in the year before ``as_of``.
    """
    train_at = as_of - timedelta(days=horizon)
    feats = demand_features(daily_sales(items, sales), {"t": train_at, "s": as_of}, horizon)
    rates = [f"d{w}" for w in DEMAND_WINDOWS]
    training = (feats.filter(F.col("t_u365") > 0)
                .select(*_per_day("t"), (F.col("t_next") / horizon).alias("label")))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=rates, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01,
                         elasticNetParam=0.0)]).fit(training)
    current = feats.filter(F.col("s_u365") > 0).select("product_id", "store_id", *_per_day("s"))
    predicted = model.transform(current)
    daily = F.round(F.greatest(F.col("prediction"), F.lit(0.0)), 4)
    out = predicted.select(
        "product_id", "store_id", F.round(F.col("d90"), 4).alias("trailing_daily_units"),
        daily.alias("forecast_daily_units"),
        F.round(daily * horizon, 1).alias("forecast_units"))
    out = out.join(stock, ["product_id", "store_id"], "left")
    supply = F.when(F.col("forecast_daily_units") > 0,
                    F.round(F.col("current_stock") / F.col("forecast_daily_units"), 1))
    return out.select("product_id", "store_id", "current_stock", "trailing_daily_units",
                      "forecast_daily_units", "forecast_units",
                      supply.alias("forecast_days_of_supply"))
