"""Suffix-array deduplication over bytes: repeated byte strings are cut out.

Cells that share an anchor but differ (see ``repeats``) are compared through
longest-previous-factor arrays: in suffix order, the nearest neighbours with a
smaller position on either side give the longest earlier match of every
position. A match of the window length marks the later copy and, since all copies
go, the earlier one it was found at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from .repeats import (Units, covered_units, joined_texts, single_windows, at_several_places,
                      with_runs)
from .text import text_pieces

# Cells of one anchor whose suffixes are sorted together; larger groups are
# compared by the hashes of their windows, which spread over all tasks.
GROUP_CELLS = 1024
_PACK_BYTES = 1 << 18


def _order_and_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places by their key, equal keys by place, and the rank of each place's key."""
    bits = len(keys).bit_length()
    if int(keys.max()) < 1 << (63 - bits):
        # Sorting keys and places as one number is many times faster than an indirect sort.
        sorted_ = keys << bits
        sorted_ |= np.arange(len(keys))
        sorted_.sort()
        order = sorted_ & ((1 << bits) - 1)
        sorted_ >>= bits
    else:
        order = np.argsort(keys, kind="stable")
        sorted_ = keys[order]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.append(0, np.cumsum(sorted_[1:] != sorted_[:-1]))
    return order, rank


def _suffix_order(values: np.ndarray, depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of all suffixes by their first ``depth`` values or more, and their ranks.

    The ranks are by the first 1, 2, 4, ... values; they can leave out numbers.
    """
    rank, width = values.astype(np.int64), 1
    ranks = [rank]
    while width < depth:
        if (int(rank.max()) + 2) ** 2 >= 1 << (63 - len(rank).bit_length()):
            rank = _order_and_ranks(rank)[1]  # two of them would be too large to sort fast
        pairs = rank * (int(rank.max()) + 2)
        pairs[:-width] += rank[width:] + 1
        rank = pairs
        ranks.append(rank)
        width *= 2
    return _order_and_ranks(rank)[0], ranks


def _shared_with_previous(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many values each suffix, in suffix order, shares with the one before it."""
    here, there = order[1:].copy(), order[:-1].copy()
    for k in range(len(ranks) - 1, -1, -1):
        # A step of 2**k values matches where the ranks at that depth agree.
        rank = np.append(ranks[k], -1)  # one of the two can be at the end
        step = (rank[here] == rank[there]).astype(np.int64) << k
        here += step
        there += step
    shared = np.zeros(len(order), np.int64)
    shared[1:] = here - order[1:]
    return shared


def _previous_smaller(values: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, the nearest index before it with a smaller value, else -1.

    Also the least of ``shared`` from behind that index up to the value's own.
    """
    before, least = np.arange(len(values)) - 1, shared.copy()
    open_ = np.flatnonzero(before >= 0)
    while len(open_):
        via = before[open_]
        larger = values[via] > values[open_]
        open_, via = open_[larger], via[larger]
        least[open_] = np.minimum(least[open_], least[via])
        before[open_] = before[via]
        open_ = open_[before[open_] >= 0]
    return before, least


def longest_previous_factors(values: np.ndarray, depth: int, least: int = 1
                             ) -> tuple[np.ndarray, np.ndarray]:
    """The length of each position's longest earlier match, and where that match is.

    Lengths are exact below ``depth``; from there on they only say that a match
    is at least that long. Without a match of ``least`` values the length is 0 and
    the place -1.
    """
    order, ranks = _suffix_order(values, depth)
    # Suffixes that share their first values are neighbours; the others have no match.
    rank = ranks[min(least.bit_length(), len(ranks)) - 1][order]
    same = np.concatenate([[False], rank[1:] == rank[:-1], [False]])
    order = order[same[1:] | same[:-1]]
    shared = _shared_with_previous(order, ranks)
    longest, source = np.zeros(len(values), np.int64), np.full(len(values), -1)
    for own, common in ((order, shared), (order[::-1], np.roll(shared[::-1], 1))):
        found, length = _previous_smaller(own, common)
        better = np.flatnonzero((found >= 0) & (length >= least) & (length > longest[own]))
        longest[own[better]], source[own[better]] = length[better], own[found[better]]
    return longest, source


def repeated_starts(contexts: list[bytes], window: int) -> list[np.ndarray]:
    """For each context, the starts of windows that also stand in it or another."""
    sizes = np.array([len(c) for c in contexts])
    first = np.cumsum(sizes + 1) - sizes - 1
    values = np.zeros(int(sizes.sum()) + len(contexts), np.int64)
    for k, (start, context) in enumerate(zip(first.tolist(), contexts)):
        values[start:start + len(context)] = np.frombuffer(context, np.uint8)
        values[start + len(context)] = 256 + k  # no match runs over the end
    longest, source = longest_previous_factors(values, window, least=window)
    later = np.flatnonzero(longest >= window)
    marked = np.zeros(len(values), bool)
    marked[later] = marked[source[later]] = True
    return [np.flatnonzero(marked[a:a + n]) for a, n in zip(first.tolist(), sizes.tolist())]


def _contexts(texts: DataFrame, cells: DataFrame, units: Units) -> DataFrame:
    """The bytes that the windows of each cell span: key, at, anchor, context."""
    wanted = cells.groupBy("key").agg(F.collect_set(F.struct("at", "n", "anchor")).alias("cells"))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch.column("key").to_pylist()
            for row, data, offsets in text_pieces(batch.column("text")):
                raw, out = data.tobytes(), []
                for i, start in enumerate(offsets[:-1].tolist(), row):
                    if keys[i] not in seen:
                        seen.add(keys[i])
                        out += [(keys[i], c["at"], c["anchor"], raw[start + c["at"]:start + c["at"]
                                 + c["n"] - 1 + units.window])
                                for c in batch.column("cells")[i].as_py()]
                columns = list(zip(*out)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(),
                                                              pa.binary()))],
                    names=["key", "at", "anchor", "context"])

    return joined_texts(texts, wanted).mapInArrow(emit, "key long, at int, anchor long, context binary")


def compare_by_suffixes(texts: DataFrame, cells: DataFrame, units: Units) -> DataFrame:
    """Repeated windows (key, at, n) among unlike cells that share an anchor."""
    large = cells.groupBy("anchor").count().where(F.col("count") > GROUP_CELLS).select("anchor")
    counted = at_several_places(
        single_windows(texts, cells.join(large, "anchor", "left_semi"), units), "anchor", "digest")
    contexts = _contexts(texts, cells.join(large, "anchor", "left_anti"), units)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack: list[tuple[int, int, bytes]] = []
        size, last = 0, None

        def found() -> pa.RecordBatch:
            starts = repeated_starts([c for *_, c in pack], units.window)
            n = [len(s) for s in starts]
            at = np.concatenate(starts) + np.repeat([a for _, a, _ in pack], n)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array([k for k, *_ in pack], np.int64), n)),
                 pa.array(at.astype(np.int32)), pa.array(np.ones(len(at), np.int32))],
                names=["key", "at", "n"])

        for batch in batches:
            for key, at, anchor, context in zip(*(batch.column(c).to_pylist() for c in (
                    "key", "at", "anchor", "context"))):
                if anchor != last and size > _PACK_BYTES:
                    yield found()
                    pack, size = [], 0
                pack.append((key, at, context))
                size, last = size + len(context), anchor
        if pack:
            yield found()

    # Groups stay whole: an anchor's rows are in one task and side by side.
    sorted_ = contexts.repartition("anchor").sortWithinPartitions("anchor")
    return (sorted_.mapInArrow(compare, "key long, at int, n int")
            .union(counted.select("key", "at", "n")))


BYTE_FIELDS = pa.schema([
    ("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
    ("n_spans", pa.int64())])


def remove_repeated_bytes(docs: DataFrame, window: int = 400, gram: int = 64,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte in a string of ``window`` bytes that also starts elsewhere.

    Texts are UTF-8 bytes; matches never cross texts, may overlap and are judged on
    the input, and all copies go. Returns the id, ``kept`` (the remaining bytes,
    which can start or end inside a character), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (maximal removed runs), one row per input row. Equal rows count as
    copies, NULL texts as empty; shorter texts stay as they are.
    """
    marked = with_runs(docs, Units(False, window, gram), id_col, text_col,
                       compare=compare_by_suffixes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[bytes, int, int, int]] = []
            for row, data, offsets in text_pieces(batch.column("text")):
                for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist()), row):
                    gone = covered_units(batch.column("runs")[i], b - a, window)
                    spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                    out.append((data[a:b][~gone].tobytes(), b - a, int(gone.sum()), spans))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, f.type) for c, f in zip(columns, BYTE_FIELDS))],
                names=["doc_id", *BYTE_FIELDS.names])

    schema = type(marked.schema)([marked.schema["doc_id"], *from_arrow_schema(BYTE_FIELDS)])
    return marked.mapInArrow(cut, schema)
