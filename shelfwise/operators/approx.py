"""Approximate versions of the customer and product marts.

They trade exactness for plans without a global sort: sketches that merge
map-side (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles and cut points).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import year_month
from ..functions.ranking import bucket_edges, count_cuts_below


def approx_distinct_customers_monthly(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per (year, month) of the order date.

    ``rsd`` is the sketch's relative standard deviation; small groups are
    counted exactly by the sparse sketch. NULL customers are not counted.
    """
    return (sales.groupBy(*year_month("order_date"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers")))


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """(p, value_at) for each probability, from one merged quantile summary.

    The rank error is at most ``1 / accuracy`` of the non-NULL values.
    """
    probs = [float(p) for p in probabilities]
    edges = df.agg(F.percentile_approx(column, probs, accuracy).alias("_edges"))
    return edges.select(F.posexplode("_edges").alias("_i", "value_at")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"),
        "value_at")


def approx_spend_deciles(lifetime: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Decile edges (p = 0.1 .. 0.9) of customer lifetime spend."""
    deciles = [round(0.1 * i, 1) for i in range(1, 10)]
    return (approx_quantiles(lifetime, "total_spend", deciles, accuracy)
            .withColumnRenamed("value_at", "spend_at"))


def top_products_by_units(items: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` products with the most units sold, with their units.

    Per-product sums are combined map-side (one row per product and task
    leaves each task), and the top ``k`` is taken per partition before the
    final merge, so neither a hot product nor the line count reaches one task.
    The units are exact; ties at the cut go to the lower product id.
    """
    per_product = (items.filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
                   .groupBy("product_id").agg(F.sum("quantity").alias("units")))
    return per_product.orderBy(F.col("units").desc(), F.col("product_id").asc()).limit(k)


SCORES = (("recency_score", "days_since_last_order", True),
          ("frequency_score", "total_orders", False),
          ("monetary_score", "total_spend", False))


def _score_keys(key: str) -> dict[str, Column]:
    """Per score, (value, id) in the order of its ranking; NULL ranks as the largest value."""
    last = F.coalesce(F.col(key).cast("bigint"), F.lit(2 ** 63 - 1)).alias("id")
    keys = {}
    for name, column, ascending in SCORES:
        value = F.col(column).cast("double") * (1 if ascending else -1)
        worst = float("inf") if ascending else float("-inf")
        keys[name] = F.struct(F.coalesce(value, F.lit(worst)).alias("value"), last)
    return keys


def _cut_points(ranked: DataFrame, names: Sequence[str], buckets: int, accuracy: int) -> dict[str, list]:
    """Where the buckets end, as (value, id), from summaries that merge before they move.

    Many customers share a value, such as one order. So the value at each edge is found
    first, and then, among the rows with that value, the id at the edge.
    """
    n = ranked.count()
    positions = bucket_edges(n, buckets)
    if not positions:
        return {name: [] for name in names}
    shares = [p / n for p in positions]
    values = ranked.agg(*[F.percentile_approx(f"{name}.value", shares, accuracy).alias(name)
                          for name in names]).first()
    edges = [(name, i, values[name][i]) for name in names for i in range(len(positions))]
    sizes = ranked.agg(*[size for name, _, value in edges for size in (
        F.count_if(F.col(f"{name}.value") < value), F.count_if(F.col(f"{name}.value") == value))]).first()
    within = [min(1.0, max(0.0, (positions[i] - sizes[2 * at]) / sizes[2 * at + 1]))
              for at, (_, i, _) in enumerate(edges)]
    ids = ranked.agg(*[
        F.percentile_approx(F.when(F.col(f"{name}.value") == value, F.col(f"{name}.id")), share, accuracy)
        for (name, _, value), share in zip(edges, within)]).first()
    return {name: sorted((value, ids[at]) for at, (of, _, value) in enumerate(edges) if of == name)
            for name in names}


def approx_customers_rfm(segments: DataFrame, buckets: int = 5, key: str = "customer_id",
                         accuracy: int = 10_000) -> DataFrame:
    """RFM scores (1 = best) from approximate cut points; no global sort or window.

    Recency sorts days ascending (NULL last), frequency and monetary sort descending
    (NULL first), ties by the lower key. Cut points come from quantile summaries of all
    customers, of which only the few edges reach the driver. Each row's score is the number
    of edges it sorts after, plus one: a map over the table with no shuffle. Edges are off by at
    most about ``2 / accuracy`` of all positions, so only rows near one can land one bucket
    off. ``segments`` is read several times, so it should be stored.
    """
    keys = _score_keys(key)
    ranked = segments.select(*[k.alias(name) for name, k in keys.items()])
    cuts = _cut_points(ranked, list(keys), buckets, accuracy)
    scored = segments.withColumns({
        name: (count_cuts_below(k, cuts[name], ranked.schema[name].dataType) + 1).cast("int")
        for name, k in keys.items()})
    total = F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")
    return scored.withColumn("rfm", F.floor(total / F.lit(3)).cast("int"))
