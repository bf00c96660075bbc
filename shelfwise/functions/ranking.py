"""Exact global ranking without a single-partition window.

``ntile(b) OVER (ORDER BY x)`` has no partition key, so Spark moves every row
to one task. The functions here compute the same buckets in a distributed way:

1. Spark's range partitioner splits the sort order into contiguous ranges
   (from a bounded sample per partition) and every range is sorted in its
   own task, where rows are numbered;
2. the numbered rows are materialized once with ``checkpoint()``, so every
   later use, and every retry, sees the same ranges;
3. each range's size is counted, a table with one row per range, and every
   row adds the sizes of the earlier ranges to its number, giving its global
   position ``r`` (the per-range table is broadcast; its size is bounded by
   the number of ranges, not by the data).

Ties on the metric are split by the key, so a metric with few distinct values
still spreads over all ranges.

An ``ntile`` bucket needs no more than the positions at which buckets end: the rows
there are the cut points, and every row is scored by comparing its sort key with them.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from ..session import checkpoint_dir

# A sort component: (column, ascending). Ascending sorts NULL last and
# descending sorts NULL first, i.e. NULL ranks as the largest value.
SortSpec = Sequence[tuple[str, bool]]


def sort_columns(spec: SortSpec) -> list[Column]:
    """Spark sort expressions for ``spec``."""
    return [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_first()
            for c, asc in spec]


def _numeric(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    value = F.col(column)
    if isinstance(dtype, DateType):
        return F.datediff(value, F.lit("1970-01-01").cast("date"))
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(value.cast("timestamp"))
    return value


def sort_key(df: DataFrame, spec: SortSpec) -> Column:
    """A NULL-free struct whose natural order is the order of ``spec``.

    Each component becomes (NULL flag, value), negated for descending
    components, so structs compare field by field like the sort would.
    Components must be numeric, date or timestamp columns.
    """
    fields = []
    for i, (column, ascending) in enumerate(spec):
        value = _numeric(df, column)
        if ascending:
            flag, val = F.col(column).isNull(), F.coalesce(value, F.lit(0))
        else:
            flag, val = F.col(column).isNotNull(), F.coalesce(-value, F.lit(0))
        fields += [flag.alias(f"n{i}"), val.alias(f"v{i}")]
    return F.struct(*fields)


def _literal(value, key_type: StructType) -> Column:
    return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name)
                      for v, f in zip(value, key_type.fields)])


def count_cuts_below(key: Column, cuts: list, key_type: StructType) -> Column:
    """Number of cut points that ``key`` sorts strictly after (0..len(cuts)).

    Built as a balanced tree of comparisons, so each row makes about
    log2(len(cuts)) comparisons. Cut points must be sorted.
    """
    literals = [_literal(c, key_type) for c in cuts]

    def locate(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key > literals[mid], locate(mid + 1, hi)).otherwise(locate(lo, mid))

    return locate(0, len(literals)).cast("int")


_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_positions(df: DataFrame, spec: SortSpec, name: str,
                     num_ranges: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``spec``.

    Spark's range partitioner splits the rows into contiguous ranges of the
    order (from a bounded sample per partition) and each range is sorted in
    its task; rows are numbered within their range. That numbering is
    materialized once with ``checkpoint()`` in the session's checkpoint
    folder (a lineage cut), so the per-range sizes and the rows come from the
    same data, and a retried task never sees different ranges. Spark removes
    the checkpoint files once they are no longer referenced when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on. Each row then adds the sizes
    of all earlier ranges (a broadcast table with one row per range).
    """
    checkpoint_dir(df.sparkSession)
    order = sort_columns(spec)
    ranged = (df.repartitionByRange(num_ranges, *order) if num_ranges
              else df.repartitionByRange(*order))
    numbered = (ranged.sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftrightunsigned("_mid", _LOCAL_BITS)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    local = F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    return (numbered.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_before") + local + 1)
            .drop("_mid", "_part", "_before"))


def bucket_edges(n: int, buckets: int) -> list[int]:
    """1-based positions of the last row of buckets 1..buckets-1 (ntile sizes)."""
    q, m = divmod(n, buckets)
    return [j * q + min(j, m) for j in range(1, buckets) if j * q + min(j, m) > 0]


def ntile_scores(df: DataFrame, specs: dict[str, SortSpec], buckets: int = 5,
                 num_ranges: int | None = None) -> DataFrame:
    """Add, for each ``name -> spec``, the exact ``ntile(buckets)`` over the table.

    Only the columns of a ``spec`` are sorted, in ranges at every size, and only the last
    row of each bucket is read off. All rows are then scored by comparing them with these
    few, without moving them. ``df`` is read once per order, so it should be stored. Each
    ``spec`` should end with a unique key; rows that tie completely share a bucket.
    """
    edges = bucket_edges(df.count(), buckets)

    def cuts(spec: SortSpec) -> list:
        columns = list(dict.fromkeys(column for column, _ in spec))
        placed = global_positions(df.select(*columns), spec, "_place", num_ranges)
        last = placed.where(F.col("_place").isin(edges))
        return [r[0] for r in last.select(sort_key(last, spec), "_place").orderBy("_place").collect()]

    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        found = dict(zip(specs, pool.map(cuts, specs.values())))
    keys = {name: sort_key(df, spec) for name, spec in specs.items()}
    types = df.select(*[key.alias(name) for name, key in keys.items()]).schema
    return df.withColumns({
        name: count_cuts_below(key, found[name], types[name].dataType) + 1
        for name, key in keys.items()})


def ntile_score(df: DataFrame, spec: SortSpec, name: str, buckets: int = 5,
                **ranking) -> DataFrame:
    """Add ``name``: the exact ``ntile(buckets)`` over the whole table."""
    return ntile_scores(df, {name: spec}, buckets, **ranking)
