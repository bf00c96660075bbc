"""Column expressions shared by the operators.

All are built-in Catalyst expressions, so they stay inside whole-stage code
generation; none runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_line_amount(quantity: Column | str = "quantity",
                    unit_price: Column | str = "unit_price",
                    discount: Column | str = "discount_amount") -> Column:
    """quantity x unit price - discount, exact in decimals; NULL if any term is."""
    q = col_or_name(quantity).cast("decimal(10,0)")
    return q * col_or_name(unit_price) - col_or_name(discount)


def date_literal(value: date | str) -> Column:
    if isinstance(value, str):
        value = date.fromisoformat(value)
    return F.lit(value).cast("date")


def timestamp_literal(value: datetime | str) -> Column:
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def differs_null_safe(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, NULL counting as equal to NULL only."""
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~a.eqNullSafe(b)
    return cond


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (the current row).

    Expressed as ``row_number() == 1`` so the optimizer plans a group limit:
    each map task keeps only its best row per key before the shuffle, so a key
    holding a large share of the rows does not move all of them to one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def year_month(date_col: Column | str) -> list[Column]:
    d = col_or_name(date_col)
    return [F.year(d).alias("year"), F.month(d).alias("month")]
