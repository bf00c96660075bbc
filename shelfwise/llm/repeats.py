"""Windows of a fixed length that stand at more than one place in a corpus.

Shared by substring deduplication over words and over bytes. Sending the hash of
every window through a shuffle would take several times the size of the texts,
so windows travel in cells. Each window is represented by the smallest hashed
gram inside it, its anchor; neighbouring windows with the same anchor form a
cell. Equal windows have equal anchors, hence:

1. A cell whose anchor gram stands nowhere else holds no repeated window.
2. A cell that stands elsewhere as a whole holds only repeated windows.
3. Windows are hashed and counted one by one only for what is left: cells that
   share an anchor but differ, such as those at the border of a shared passage.

Every step counts places, not rows, and sends partial counts, so a cell with any
number of copies is no heavier than others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import stored
from .text import (BYTE_BASE, PIECE_BYTES, WHITE_SPACE, WORD_BASE, RollingHash, text_pieces,
                   word_bounds, word_hashes)

_LOW = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Units:
    """What windows are counted in: words or bytes, window length and gram length."""

    words: bool
    window: int
    gram: int

    @property
    def piece_bytes(self) -> int:
        """Bytes of text handled together; single bytes need many more hashes than words."""
        return PIECE_BYTES if self.words else PIECE_BYTES // 4

    def sequence(self, data: np.ndarray, offsets: np.ndarray
                 ) -> tuple[RollingHash, np.ndarray, tuple[np.ndarray, np.ndarray] | None]:
        """Rolling hash over a piece's units, each row's first unit, and word bounds."""
        if not self.words:
            return RollingHash(data.astype(np.uint64) + np.uint64(1), BYTE_BASE), offsets, None
        starts, ends, first = word_bounds(data, offsets, WHITE_SPACE)
        return RollingHash(word_hashes(data, starts, ends), WORD_BASE), first, (starts, ends)


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    """The minimum of every ``span`` neighbouring values."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = span - width
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def cells_of(rolling: RollingHash, first: np.ndarray, units: Units
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The cells of a piece: (row, first window, windows, anchor hash, digest)."""
    total, window, gram = int(first[-1]), units.window, units.gram
    lengths = np.diff(first)
    if not (lengths >= window).any():
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    at = np.arange(total - gram + 1)
    grams = rolling.of(at, at + gram)
    # The leftmost of the smallest grams: its place decides between equal ones.
    anchors = (_sliding_minimum((grams & ~_LOW) | at.astype(np.uint64), window - gram + 1)
               & _LOW).astype(np.int64)
    counts = np.maximum(0, lengths - window + 1)
    rows = np.repeat(np.arange(len(lengths)), counts)
    windows = np.arange(counts.sum()) + np.repeat(first[:-1] - np.cumsum(counts) + counts, counts)
    anchors = anchors[windows]
    new = np.ones(len(windows), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(windows)))
    start = windows[begin]
    digest = rolling.of(start, start + size - 1 + window) ^ size.astype(np.uint64)
    return rows[begin], start - first[rows[begin]], size, grams[anchors[begin]], digest


def _cells(texts: DataFrame, units: Units) -> DataFrame:
    """The cells of distinct texts (key, text): key, at, n, anchor, digest."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a copy has the same places, so it adds nothing
        for batch in batches:
            keys = batch.column("key").to_numpy()
            fresh = [k not in seen and not seen.add(k) for k in keys.tolist()]
            keys = keys[np.array(fresh, bool)]
            for row, data, offsets in text_pieces(batch.column("text").filter(pa.array(fresh)),
                                                  units.piece_bytes):
                rolling, first, _ = units.sequence(data, offsets)
                rows, at, n, anchor, digest = cells_of(rolling, first, units)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[row + rows]), pa.array(at.astype(np.int32)),
                     pa.array(n.astype(np.int32)), pa.array(anchor.view(np.int64)),
                     pa.array(digest.view(np.int64))], names=["key", "at", "n", "anchor", "digest"])

    return texts.mapInArrow(emit, "key long, at int, n int, anchor long, digest long")


def at_several_places(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows whose values in ``columns`` stand at two or more places."""
    place = F.xxhash64("key", "at")
    several = (rows.groupBy(*columns).agg(F.min(place).alias("least"), F.max(place).alias("most"))
               .where("least < most").select(*columns))
    return rows.join(several, list(columns), "left_semi")


def joined_texts(texts: DataFrame, by_key: DataFrame, how: str = "inner") -> DataFrame:
    """Texts beside what is known of them by key.

    All columns of ``texts`` are passed on, so that every such join of a query
    asks for the same exchange of the texts and Spark moves them only once.
    """
    return texts.join(by_key, "key", how)


def single_windows(texts: DataFrame, cells: DataFrame, units: Units) -> DataFrame:
    """Every window of the given cells (key, at, n): key, at, anchor, digest, n = 1."""
    wanted = cells.groupBy("key").agg(F.collect_set(F.struct("at", "n", "anchor")).alias("cells"))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch.column("key").to_numpy()
            wanted = batch.column("cells")
            for row, data, offsets in text_pieces(batch.column("text"), units.piece_bytes):
                rolling, first, _ = units.sequence(data, offsets)
                for i in range(len(offsets) - 1):
                    key = int(keys[row + i])
                    if key in seen:
                        continue
                    seen.add(key)
                    own = wanted[row + i].values
                    n = own.field("n").to_numpy()
                    at = np.repeat(own.field("at").to_numpy() - np.cumsum(n) + n, n) + np.arange(n.sum())
                    hashes = rolling.of(first[i] + at, first[i] + at + units.window)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), key)), pa.array(at.astype(np.int32)),
                         pa.array(np.repeat(own.field("anchor").to_numpy(), n)),
                         pa.array(hashes.view(np.int64))], names=["key", "at", "anchor", "digest"])

    return (joined_texts(texts, wanted)
            .mapInArrow(emit, "key long, at int, anchor long, digest long")
            .withColumn("n", F.lit(1)))


def repeated_windows(texts: DataFrame, units: Units,
                     compare: Callable[[DataFrame, DataFrame, Units], DataFrame] | None = None
                     ) -> DataFrame:
    """Runs of windows (key, at, n) that also stand at another place.

    ``texts`` has a hash of each text as ``key`` and the text; rows with equal keys
    are copies, whose every window is repeated: these get one run from 0 of the
    greatest length. ``compare`` finds repeated windows among unlike cells that
    share an anchor; by default each window's hash is counted.
    """
    copied = (texts.groupBy("key").count().where("count > 1")
              .select("key", F.lit(0).alias("at"), F.lit(2**31 - 1).alias("n")))
    shared = stored(at_several_places(_cells(texts.select("key", "text"), units), "anchor"))
    whole = at_several_places(shared, "anchor", "digest").select("key", "at", "n")
    variants = shared.groupBy("anchor", "digest").agg(
        *(F.first(c).alias(c) for c in ("key", "at", "n")))
    unlike = (shared.groupBy("anchor").agg(F.min("digest").alias("a"), F.max("digest").alias("b"))
              .where("a < b").select("anchor"))
    unlike = variants.join(unlike, "anchor", "left_semi")
    if compare is None:
        partly = at_several_places(single_windows(texts, unlike, units), "anchor", "digest")
    else:
        partly = compare(texts, unlike, units)
    return copied.union(whole).union(partly.select("key", "at", "n"))


def covered_units(runs: pa.Scalar, length: int, window: int) -> np.ndarray:
    """Flags the units of one text that its runs of repeated windows cover."""
    change = np.zeros(length + 1, np.int64)
    if runs.is_valid:
        at, n = runs.values.field("at").to_numpy(), runs.values.field("n").to_numpy().astype(np.int64)
        usable = at + window <= length
        np.add.at(change, at[usable], 1)
        np.add.at(change, np.minimum(at + n - 1 + window, length)[usable], -1)
    return np.cumsum(change[:-1]) > 0


def with_runs(docs: DataFrame, units: Units, id_col: str, text_col: str, **options) -> DataFrame:
    """Every input row with the runs of repeated windows of its text: doc_id, text, runs."""
    rows = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("text"))
    runs = (repeated_windows(rows, units, **options).groupBy("key")
            .agg(F.collect_set(F.struct("at", "n")).alias("runs")))
    return joined_texts(rows, runs, "left").select("doc_id", "text", "runs")
