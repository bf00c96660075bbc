"""Inventory marts: latest stock, sales velocity, days of supply and health."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import date_literal, latest_per_key
from ..functions.sequences import with_last_known, with_neighbour

DEAD_STOCK = "Dead Stock"
NO_RECENT_SALES = "No Recent Sales"
STOCKOUT_RISK = "Stockout Risk"
HEALTHY = "Healthy"
OVERSTOCKED = "Overstocked"


def latest_reading_order() -> list[F.Column]:
    """Newest reading first: calendar date, then time, then event id, NULL first.

    Exact repeats are interchangeable; the stock level breaks any remaining
    tie so a recomputed task picks the same reading.
    """
    return [F.col("inventory_date").desc_nulls_first(),
            F.col("inventory_timestamp").desc_nulls_first(),
            F.col("inventory_event_id").desc_nulls_first(),
            F.col("stock_level").desc_nulls_first()]


def latest_stock(inventory: DataFrame) -> DataFrame:
    """Stock level of the newest reading per (product, store); NULLs group too."""
    latest = latest_per_key(
        inventory.select("product_id", "store_id", "inventory_date",
                         "inventory_timestamp", "inventory_event_id", "stock_level"),
        ["product_id", "store_id"], latest_reading_order())
    return latest.select("product_id", "store_id",
                         F.col("stock_level").alias("current_stock"))


def _per_day(units: F.Column, days: int) -> F.Column:
    return F.round(units.cast("decimal(20,0)") / F.lit(days), 4).cast("decimal(38,4)")


def sales_velocity(items: DataFrame, sales: DataFrame, as_of: date | str,
                   days: int = 90) -> DataFrame:
    """Units sold per (product, store) on orders dated ``as_of - days`` or later.

    The window has no upper bound, so orders dated after ``as_of`` count too;
    lines whose order is missing drop out. The date filter is applied to the
    orders before the join and reaches the Parquet scan.
    """
    recent = (sales.filter(F.col("order_date") >= F.date_sub(date_literal(as_of), days))
              .select("order_id", "store_id"))
    units = (items.select("order_id", "product_id", "quantity")
             .join(recent, "order_id")
             .groupBy("product_id", "store_id")
             .agg(F.sum("quantity").alias("units_sold_90d")))
    return units.withColumn("avg_daily_units", _per_day(F.col("units_sold_90d"), days))


def supply_days(stock: F.Column, units: F.Column, days: int = 90) -> F.Column:
    """``stock x days / units`` rounded half up (away from zero) to one decimal.

    Computed in exact integer tenths, NULL when units are 0 or stock is NULL.
    """
    num = F.abs(stock.cast("long")) * F.lit(20 * days)
    den = F.abs(units.cast("long"))
    tenths = F.floor(F.try_divide(num + den, den * 2)).cast("long")
    sign = F.signum(stock) * F.signum(units)
    value = (sign.cast("long") * tenths).cast("decimal(38,0)") / F.lit(10)
    return (F.when((units != 0) & stock.isNotNull(), value)
            .cast("decimal(38,1)"))


def days_of_supply(stock: DataFrame, velocity: DataFrame, products: DataFrame,
                   days: int = 90) -> DataFrame:
    """Current stock against recent sales for every (product, store) with readings.

    Pairs with sales but no reading are absent; a pair without sales gets 0
    units. Every product row with the pair's product id is attached, so a
    product listed twice yields two rows and an unknown product NULL names.
    """
    return describe_positions(stock.join(velocity, ["product_id", "store_id"], "left"),
                              products, days)


def describe_positions(positions: DataFrame, products: DataFrame, days: int = 90) -> DataFrame:
    """Days of supply of positions given by ``current_stock`` and ``units_sold_90d``."""
    units = F.coalesce(F.col("units_sold_90d"), F.lit(0).cast("bigint"))
    named = positions.join(products.select("product_id", "product_name", "category"),
                           "product_id", "left")
    return named.select(
        "product_id", "store_id", "product_name", "category", "current_stock",
        units.alias("units_sold_90d"), _per_day(units, days).alias("avg_daily_units"),
        supply_days(F.col("current_stock"), units, days).alias("days_of_supply"))


def stock_status(units: F.Column, supply: F.Column, risk: float = 7,
                 overstock: float = 30) -> F.Column:
    """Label of a position; the first rule that applies wins."""
    return (F.when(units == 0, DEAD_STOCK)
            .when(supply.isNull(), NO_RECENT_SALES)
            .when(supply < risk, STOCKOUT_RISK)
            .when(supply < overstock, HEALTHY)
            .otherwise(OVERSTOCKED))


def inventory_health(inventory: DataFrame, items: DataFrame, sales: DataFrame,
                     products: DataFrame, as_of: date | str, days: int = 90,
                     risk: float = 7, overstock: float = 30) -> DataFrame:
    """Days-of-supply rows labelled Dead Stock, No Recent Sales, Stockout Risk,
    Healthy or Overstocked, using the rounded days of supply."""
    return with_status(days_of_supply(latest_stock(inventory),
                                      sales_velocity(items, sales, as_of, days), products, days),
                       risk, overstock)


def with_status(supply: DataFrame, risk: float = 7, overstock: float = 30) -> DataFrame:
    """Days-of-supply rows with their stock status."""
    return supply.withColumn("stock_status", stock_status(
        F.col("units_sold_90d"), F.col("days_of_supply"), risk, overstock))


def stock_status_by_store(health: DataFrame) -> DataFrame:
    """Product positions per (store, stock status)."""
    return (health.groupBy("store_id", "stock_status")
            .agg(F.count(F.lit(1)).alias("positions")))


def stock_balance(stock: DataFrame, velocity: DataFrame, days: int = 90, cover: int = 7,
                  reserve: int = 30) -> DataFrame:
    """(product_id, store_id, need, surplus) of every position without NULLs.

    ``need`` is what lacks for ``cover`` days of sales at the pace of the last ``days``,
    ``surplus`` what exceeds ``reserve`` days, both in whole units. As the reserve is no
    shorter than the cover, no position has both.
    """
    if cover > reserve:
        raise ValueError("reserve must be at least cover")
    units = F.greatest(F.coalesce("units_sold_90d", F.lit(0)), F.lit(0))
    held = F.greatest(F.col("current_stock").cast("long"), F.lit(0))

    def sold_in(period: int) -> F.Column:  # rounded up
        return F.floor((units * period + (days - 1)) / F.lit(days)).cast("long")

    return (stock.dropna().join(velocity, ["product_id", "store_id"], "left")
            .select("product_id", "store_id",
                    F.greatest(sold_in(cover) - held, F.lit(0)).alias("need"),
                    F.greatest(held - sold_in(reserve), F.lit(0)).alias("surplus")))


def stock_transfer_plan(balance: DataFrame) -> DataFrame:
    """Move each product's surplus to stores in need: from_store_id, to_store_id, units.

    Per product, surpluses and needs are laid end to end on two lines of units. Where a
    giver's stretch overlaps a taker's, that many units move. Every transfer ends a
    giver's or a taker's stretch, so there are fewer transfers than stores that take part,
    and the smaller of the two totals moves. The windows hold one product each, which has
    at most one position per store.
    """
    line = Window.partitionBy("product_id").orderBy("store_id").rowsBetween(
        Window.unboundedPreceding, -1)
    product = Window.partitionBy("product_id")
    moved = F.least(F.sum("need").over(product), F.sum("surplus").over(product))
    laid = balance.where("need > 0 OR surplus > 0").withColumns({
        "moved": moved, "from_store_id": F.when(F.col("surplus") > 0, F.col("store_id")),
        "to_store_id": F.when(F.col("need") > 0, F.col("store_id")),
        "at": F.coalesce(F.when(F.col("surplus") > 0, F.sum("surplus").over(line))
                         .otherwise(F.sum("need").over(line)), F.lit(0))})
    # Each place where a stretch begins, with the store that gives and takes from there on.
    begun = (laid.where("at < moved").groupBy("product_id", "at", "moved")
             .agg(F.max("from_store_id").alias("giver"), F.max("to_store_id").alias("taker")))
    places = Window.partitionBy("product_id").orderBy("at")
    end = F.coalesce(F.lead("at").over(places), F.col("moved"))
    return begun.select("product_id",
                        F.last("giver", ignorenulls=True).over(places).alias("from_store_id"),
                        F.last("taker", ignorenulls=True).over(places).alias("to_store_id"),
                        (end - F.col("at")).alias("units"))


def stock_shrinkage(inventory: DataFrame, items: DataFrame, orders: DataFrame,
                    num_ranges: int | None = None) -> DataFrame:
    """What sales don't explain of the change between successive counts of a position.

    ``unexplained`` is negative where stock was lost and positive where goods came in.
    ``orders`` holds one row per order id. Each sale is given the last count before it by
    sorting both together, so sales and counts are never compared pairwise and a busy
    position spreads over tasks. Of several counts at one instant that with the greatest event
    id stands. Counts and sales without a product, store or time are left out.
    """
    position = F.struct("product_id", "store_id").alias("position")
    whole = inventory.dropna(subset=["product_id", "store_id", "inventory_date", "stock_level"])
    counts = latest_per_key(
        whole.select(position, F.col("inventory_date").alias("at"), "inventory_event_id", "stock_level"),
        ["position", "at"], [F.col(c).desc_nulls_last() for c in ("inventory_event_id", "stock_level")])
    counts = counts.select("position", "at", F.col("stock_level").cast("bigint").alias("stock"))
    sales = (items.select("order_id", "product_id", "quantity")
             .join(orders.select("order_id", "store_id", F.col("order_timestamp").alias("at")), "order_id")
             .dropna(subset=["product_id", "store_id", "at"])
             .groupBy(position, "at").agg(F.sum("quantity").alias("units")))
    # Sales at the time of a count sort before it, as they belong to the time up to it.
    events = sales.withColumn("is_count", F.lit(False)).unionByName(
        counts.select("position", "at", F.lit(True).alias("is_count"), F.col("at").alias("counted")),
        allowMissingColumns=True)
    sold = (with_last_known(events, "position", ["at", "is_count"], "counted", "prev_at", num_ranges)
            .where("NOT is_count AND prev_at IS NOT NULL")
            .groupBy("position", "prev_at").agg(F.sum("units").alias("units")))
    steps = with_neighbour(counts, "position", ["at"], ["at", "stock"], num_ranges=num_ranges).where("prev_exists")
    change, units = F.col("stock") - F.col("prev_stock"), F.coalesce("units", F.lit(0))
    return (steps.join(sold, ["position", "prev_at"], "left")
            .select("position.*", F.col("at").alias("counted_at"), F.col("prev_at").alias("previous_at"),
                    change.alias("stock_change"), units.alias("units_sold"), (change + units).alias("unexplained")))
