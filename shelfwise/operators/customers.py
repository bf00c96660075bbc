"""Customer marts: lifetime value, value tiers and RFM scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import date_literal
from ..functions.ranking import ntile_score, ntile_scores

SEGMENT_HIGH = "High-Value"
SEGMENT_MEDIUM = "Medium-Value"
SEGMENT_LOW = "Low-Value"
SEGMENT_UNKNOWN = "Unknown"


def customer_lifetime(sales: DataFrame) -> DataFrame:
    """Per customer (guests form one NULL group): distinct orders, spend, last date."""
    return (sales.groupBy("customer_id")
            .agg(F.countDistinct("order_id").alias("total_orders"),
                 F.sum("total_order_amount").alias("total_spend"),
                 F.max("order_date").alias("last_order_date")))


def segment_label(spend: Column, low: float = 2500, medium_max: float | None = 9999,
                  high: float = 10000) -> Column:
    """Value tier of a lifetime spend; the first matching rule wins.

    ``High-Value`` from ``high``; ``Medium-Value`` from ``low`` to
    ``medium_max`` inclusive; ``Low-Value`` below ``low``; otherwise
    ``Unknown``, which covers NULL spend and, with the default bounds, spend
    strictly between 9999 and 10000. ``medium_max=None`` closes that gap.
    """
    medium = spend >= low if medium_max is None else spend.between(low, medium_max)
    return (F.when(spend >= high, SEGMENT_HIGH)
            .when(medium, SEGMENT_MEDIUM)
            .when(spend < low, SEGMENT_LOW)
            .otherwise(SEGMENT_UNKNOWN))


def customers_segmentation(sales: DataFrame, as_of: date | str, low: float = 2500,
                           medium_max: float | None = 9999,
                           high: float = 10000) -> DataFrame:
    """Customer lifetime plus days since the last order and the value tier."""
    return (customer_lifetime(sales)
            .withColumn("days_since_last_order",
                        F.datediff(date_literal(as_of), F.col("last_order_date")))
            .withColumn("customer_segment",
                        segment_label(F.col("total_spend"), low, medium_max, high)))


def quantile_score(df: DataFrame, column: str, key: str = "customer_id",
                   name: str = "score", order: str = "desc", buckets: int = 5,
                   best_high: bool = False, **ranking) -> DataFrame:
    """Equal-count bucket 1..``buckets`` of every row over the whole table.

    ``order="asc"`` sorts the metric ascending with NULL last; anything else
    sorts descending with NULL first. Ties go to the lower key, NULL key last.
    The first bucket holds the rows that sort first, so with the default
    ``best_high=False`` the best rows score 1; ``best_high=True`` flips it.
    Computed with a distributed exact ntile (no single-partition window);
    ``ranking`` tunes it (see :func:`~shelfwise.functions.ranking.global_position`).
    """
    spec = [(column, order == "asc"), (key, True)]
    scored = ntile_score(df, spec, name, buckets, **ranking)
    if best_high:
        scored = scored.withColumn(name, (F.lit(buckets + 1) - F.col(name)).cast("int"))
    return scored


def customers_rfm(segments: DataFrame, buckets: int = 5, best_high: bool = False,
                  fractional: bool = False, **ranking) -> DataFrame:
    """Recency, frequency and monetary scores with their mean.

    Recency sorts days since the last order ascending, frequency and monetary
    sort orders and spend descending, so the most recent, most frequent and
    biggest spenders land in bucket 1. ``rfm`` is the integer mean (truncated)
    unless ``fractional``.
    """
    specs = {"recency_score": [("days_since_last_order", True), ("customer_id", True)],
             "frequency_score": [("total_orders", False), ("customer_id", True)],
             "monetary_score": [("total_spend", False), ("customer_id", True)]}
    scored = ntile_scores(segments, specs, buckets, **ranking)
    if best_high:
        scored = scored.withColumns({name: (F.lit(buckets + 1) - F.col(name)).cast("int")
                                     for name in specs})
    total = F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")
    rfm = (total / F.lit(3.0)) if fractional else F.floor(total / F.lit(3)).cast("int")
    return scored.withColumn("rfm", rfm)


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers and combined spend per value tier."""
    return (segments.groupBy("customer_segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("total_spend").cast("decimal(32,2)").alias("total_spend")))


def rfm_cell_counts(rfm: DataFrame) -> DataFrame:
    """Customers per (recency, frequency, monetary) score cell."""
    return (rfm.groupBy("recency_score", "frequency_score", "monetary_score")
            .agg(F.count(F.lit(1)).alias("customers")))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in each later month.

    One row per cohort and month in which any of its customers ordered. Each customer is
    folded into the set of months with an order, whose size the calendar bounds, so orders
    are combined before they move and no table is joined with itself. Rows without a
    customer or a date are left out.
    """
    months = (sales.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
              .groupBy("customer_id")
              .agg(F.collect_set(F.trunc("order_date", "month")).alias("months")))
    active = (months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count("*").alias("active_customers")))
    since = ((F.year("month") - F.year("cohort_month")) * 12
             + F.month("month") - F.month("cohort_month")).cast("int")
    # All customers of a cohort order in its first month, so no month has more.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", since.alias("months_since"), size.alias("cohort_size"),
                         "active_customers", (F.col("active_customers") / size).alias("retention"))
