"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import stored


def product_pairs(members: DataFrame, block: int = 200) -> DataFrame:
    """All pairs (product_a < product_b) of each order, one row per order and pair.

    ``members`` holds distinct (order_id, product_id). An order of more than ``block``
    products is parted, and any two of its parts are paired in a group of their own. So
    no task gets more than about two blocks of an order at once, and what is copied for
    that stays far below the pairs themselves.
    """
    large = (members.groupBy("order_id").agg(F.count("*").alias("n")).where(F.col("n") > block)
             .select("order_id", F.ceil(F.col("n") / block).cast("int").alias("parts")))
    placed = (members.join(large, "order_id", "left")
              .withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("part", F.expr("CAST(pmod(xxhash64(product_id), parts) AS INT)"))
              .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    cells = (placed.select("order_id", "product_id", "part", low.alias("low"), high.alias("high"))
             .groupBy("order_id", "low", "high")
             .agg(F.collect_list(F.when(F.col("part") == F.col("low"), F.col("product_id"))).alias("xs"),
                  F.collect_list(F.when(F.col("part") == F.col("high"), F.col("product_id"))).alias("ys")))
    return (cells.where("size(xs) > 1 OR low < high")
            .select("low", "high", "ys", F.explode("xs").alias("x"))
            .select("low", "high", "x", F.explode("ys").alias("y"))
            .where("low < high OR x < y")
            .select(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b")))


def products_bought_together(items: DataFrame, block: int = 200) -> DataFrame:
    """For each two products that share an order: how many orders have both, and the lift.

    ``lift`` is how much more often they meet than if each were bought regardless of the
    other: above 1 they attract each other, below 1 they avoid each other. A product is in
    an order or not, so quantities and repeated lines don't matter. Lines without an order
    or a product are left out.
    """
    members = stored(items.where("order_id IS NOT NULL AND product_id IS NOT NULL")
                     .select("order_id", "product_id").distinct())
    orders = members.agg(F.countDistinct("order_id").alias("n"))
    sold = members.groupBy("product_id").agg(F.count("*").alias("orders"))
    together = (product_pairs(members, block).groupBy("product_a", "product_b")
                .agg(F.count("*").alias("orders_together")))
    for side in ("a", "b"):
        together = together.join(sold.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    n = orders.first().n
    lift = (F.col("orders_together").cast("double") * F.lit(n)
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                           lift.alias("lift"))
