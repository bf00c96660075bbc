"""Totals over the last known states of many keys, period by period.

A state counts from its own period until the next state of its key. Comparing every
period with every key would repeat each state for all periods it lasts. Here a state
is added where it begins and taken off where it ends, so that only changes are summed,
and running totals of these few sums give every period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def carried_totals(states: DataFrame, key: Sequence[str], period: str, by: Sequence[str],
                   value: str) -> DataFrame:
    """Per group ``by`` and period: how many keys are in it, and the sum of their values.

    ``states`` holds at most one row per ``key`` and ``period``; a key may change its group
    from one state to the next. Periods are those of any state, numbered from 1 in
    ``number``. ``total`` is NULL where no key of the group has a value. Groups without
    keys in a period have no row. Periods are broadcast, so they should be calendar
    units such as months, which do not grow with the data.
    """
    until = F.lead(period).over(Window.partitionBy(*key).orderBy(period))
    begins = F.struct(F.col(period).alias("_at"), F.lit(1).alias("_sign"))
    ends = F.struct(F.col("_until").alias("_at"), F.lit(-1).alias("_sign"))
    signed = F.when(F.col("_sign") > 0, F.col(value)).otherwise(-F.col(value))
    changes = (states.withColumn("_until", until)
               .select(*by, value, F.inline(F.array(begins, ends))).where("_at IS NOT NULL")
               .groupBy(*by, "_at")
               .agg(F.sum("_sign").alias("_keys"), F.sum(signed).alias("_total"),
                    F.sum(F.when(F.col(value).isNotNull(), F.col("_sign"))).alias("_known")))
    in_order = Window.partitionBy(*by).orderBy("_at")
    running = changes.select(
        *by, "_at", F.lead("_at").over(in_order).alias("_next"),
        *[F.sum(c).over(in_order).alias(c) for c in ("_keys", "_total", "_known")])
    periods = states.select(period).distinct().withColumn(
        "number", F.row_number().over(Window.orderBy(period)))
    lasting = (F.col(period) >= F.col("_at")) & (F.col("_next").isNull() | (F.col(period) < F.col("_next")))
    return (running.where("_keys > 0").join(F.broadcast(periods), lasting)
            .select(*by, period, "number", F.col("_keys").alias("keys"),
                    F.when(F.col("_known") > 0, F.col("_total")).alias("total")))
