"""Join helpers for keys with many NULLs or hot values."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_on_key(left: DataFrame, right: DataFrame, key: str,
                     condition: Callable[[DataFrame, DataFrame], Column] | None = None,
                     keep: Sequence[str] | None = None) -> DataFrame:
    """``left LEFT JOIN right ON key = key [AND condition]`` that spreads NULL keys.

    A shuffled join sends every row with a NULL key to one task, although none
    of them can match (guest orders have no customer, some lines no order). The
    left side joins on ``(key is NULL, coalesce(key, hash of the row))`` and the
    right side on ``(false, key)``, so NULL-key rows are spread over all tasks
    by their hash and still find no partner. Hot non-NULL keys are left to
    adaptive skew-join splitting. When the right side is small enough for
    Spark's size-checked broadcast, the extra key costs one hash per row.

    ``condition(lhs, rhs)`` adds a non-equi condition (e.g. a validity range);
    ``keep`` names the right-hand columns to return (default: all but the key).
    """
    extra = list(keep) if keep is not None else [c for c in right.columns if c != key]
    spread = F.xxhash64(*[F.col(c) for c in left.columns])
    lhs = (left.withColumn("_null_key", F.col(key).isNull())
           .withColumn("_join_key", F.coalesce(F.col(key), spread)))
    rhs = (right.withColumn("_null_key", F.lit(False))
           .withColumnRenamed(key, "_join_key"))
    on = (lhs["_null_key"] == rhs["_null_key"]) & (lhs["_join_key"] == rhs["_join_key"])
    if condition is not None:
        on = on & condition(lhs, rhs)
    joined = lhs.join(rhs, on, "left")
    return joined.select(*[lhs[c] for c in left.columns], *[rhs[c] for c in extra])
