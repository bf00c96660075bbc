"""Row-level corrections and merges, expressed as whole-table rewrites.

Plain Parquet has no UPDATE or MERGE, so each operator returns the next state
of a table as a DataFrame; the caller writes it as a new version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import latest_per_key


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on the rows matching ``predicate``; other rows are unchanged.

    A NULL predicate (e.g. from a NULL key) does not match. Column order and
    types are kept, so the result can replace the table it came from.
    """
    cols = []
    for field in df.schema.fields:
        if field.name in assignments:
            new = assignments[field.name].cast(field.dataType)
            cols.append(F.when(predicate, new).otherwise(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def update_where_in(df: DataFrame, key: str, ids: DataFrame,
                    assignments: dict[str, Column]) -> DataFrame:
    """:func:`update_where` for rows whose ``key`` is in ``ids`` (a one-column table).

    The id set is joined rather than inlined, so it may be as large as the
    table; Spark broadcasts it only when its measured size allows.
    """
    flagged = df.join(ids.select(F.col(ids.columns[0]).alias(key)).distinct()
                      .withColumn("_hit", F.lit(True)), key, "left")
    updated = update_where(flagged, F.col("_hit").isNotNull(), assignments)
    return updated.select(*df.columns)


def latest_by_key(df: DataFrame, key: str, order: str = "ingestion_date") -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order`` (NULL lowest).

    Rows tied on ``order`` are told apart by their other columns (greatest
    first, NULL lowest), so the choice is the same on every run and for any
    split of the input.
    """
    rest = [c for c in df.columns if c not in (key, order)]
    return latest_per_key(df.filter(F.col(key).isNotNull()), [key],
                          [F.col(c).desc_nulls_last() for c in [order, *rest]])
