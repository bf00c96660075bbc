"""Previous, next and last known values within a key, without one task per key.

``lag``/``lead`` over ``Window.partitionBy(key)`` send every row of a key to
one task, so a key holding a large share of the rows becomes one long task.
Here the rows are range-partitioned on (key, order) instead, so a hot key is
spread over several ranges. Neighbours are taken within each range, and the
first (or last) row of a key in a range takes its neighbour from the nearest
range holding that key, looked up in a boundary table with one row per
(range, key). The range numbering is materialized once with ``checkpoint()``
so every use, and every retried task, sees the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def _ranged(df: DataFrame, key: str, order: Sequence[str],
            num_ranges: int | None) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    sort = [F.col(key).asc()] + [F.col(c).asc() for c in order]
    ranged = (df.repartitionByRange(num_ranges, *sort) if num_ranges
              else df.repartitionByRange(*sort))
    return ranged.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)


def with_neighbour(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str],
                   direction: str = "previous", prefix: str = "prev_",
                   num_ranges: int | None = None) -> DataFrame:
    """Add ``prefix + c`` for each of ``columns``: its value on the previous
    (``direction="previous"``) or next row of the same ``key`` in ``order``,
    and ``prefix + "exists"``, false for the first (last) row of a key.

    ``key`` must be non-NULL, and ``order`` NULL-free and unique within a key.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    step = F.lag if direction == "previous" else F.lead
    ranged = _ranged(df, key, order, num_ranges)
    within = Window.partitionBy("_range", key).orderBy(*order)
    local = ranged.withColumn("_has", step(F.lit(True)).over(within).isNotNull())
    for c in columns:
        local = local.withColumn(prefix + c, step(c).over(within))
    # Boundary table: the edge row of each (range, key) and the edge of the
    # nearest range before (after) it that holds the same key.
    order_struct = F.struct(*order)
    values = F.struct(*columns)
    edge = F.max_by if direction == "previous" else F.min_by
    edges = ranged.groupBy("_range", key).agg(edge(values, order_struct).alias("_edge"))
    across = Window.partitionBy(key).orderBy("_range")
    edges = edges.select("_range", key, step("_edge").over(across).alias("_from_next_range"))
    patched = local.join(edges, ["_range", key], "left")
    out = patched.withColumn(prefix + "exists",
                             F.col("_has") | F.col("_from_next_range").isNotNull())
    for c in columns:
        out = out.withColumn(prefix + c, F.when(F.col("_has"), F.col(prefix + c))
                             .otherwise(F.col(f"_from_next_range.{c}")))
    return out.drop("_has", "_from_next_range", "_range")


def with_last_known(df: DataFrame, key: str, order: Sequence[str], column: str, name: str,
                    num_ranges: int | None = None) -> DataFrame:
    """Add ``name``: the last non-NULL ``column`` of the same ``key`` up to each row.

    Rows are taken in ascending ``order``, NULL first. In a union of changes and events
    this gives every event the state at its time, however many of either a key has:
    nothing is paired. Ranges that hold no value of a key pass on that of earlier ones.
    ``order`` should be unique within a key, so that a key can be cut anywhere.
    """
    ranged = _ranged(df, key, order, num_ranges)
    so_far = (Window.partitionBy("_range", key).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_here", F.last(column, ignorenulls=True).over(so_far))
    # Rows without a value have a NULL place, which max_by passes over.
    place = F.when(F.col(column).isNotNull(), F.struct(*order))
    edges = ranged.groupBy("_range", key).agg(F.max_by(column, place).alias("_edge"))
    earlier = (Window.partitionBy(key).orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    edges = edges.select("_range", key, F.last("_edge", ignorenulls=True).over(earlier).alias("_before"))
    return (local.join(edges, ["_range", key], "left")
            .withColumn(name, F.coalesce("_here", "_before")).drop("_here", "_before", "_range"))
