"""Periodic runs: stretches of text that repeat a phrase at least four times over.

A run of period q, at least 4q words long, holds a block of 2**k words (q <= 2**k <
2q, or 2 words for q = 1) that starts at a multiple of 2**(k-1) and stands again q
words later. So all such blocks ask for their next occurrence. Suffixes sorted by
prefix doubling keep the occurrences of a block side by side, and a wavelet tree over
their positions finds the next one. As a block is as long as the period, its occurrences
nearby form a progression whose step is the only candidate period; extending the
match both ways gives the run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import (WHITE_SPACE, WORD_BASE, RollingHash, map_texts, mix, text_pieces, with_results,
                   word_bounds, word_hashes)

COPIES, LEAST_WORDS = 4, 6
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUN_FIELDS = pa.schema([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


class WaveletTree:
    """Finds the next greater value within stretches of a sequence, many at a time."""

    def __init__(self, values: np.ndarray):
        self._levels: list[tuple[int, np.ndarray, int]] = []
        for bit in range(int(values.max(initial=0)).bit_length() - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            zeros = np.concatenate([[0], np.cumsum(~ones)])
            self._levels.append((bit, zeros, int(zeros[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def _below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many of ``[low, high)`` are at most ``value``."""
        count = np.zeros(len(value), np.int64)
        for bit, zeros, all_zeros in self._levels:
            one = (value >> bit & 1).astype(bool)
            low_zeros, high_zeros = zeros[low], zeros[high]
            count += np.where(one, high_zeros - low_zeros, 0)
            low = np.where(one, all_zeros + low - low_zeros, low_zeros)
            high = np.where(one, all_zeros + high - high_zeros, high_zeros)
        return count + high - low

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The least element of ``[low, high)`` greater than ``value``, or -1."""
        rank = self._below(low, high, value)
        found = rank < high - low
        low, high, rank = low[found], high[found], rank[found]
        least = np.zeros(len(rank), np.int64)
        for bit, zeros, all_zeros in self._levels:
            low_zeros, high_zeros = zeros[low], zeros[high]
            one = rank >= high_zeros - low_zeros
            rank = np.where(one, rank - (high_zeros - low_zeros), rank)
            least |= one.astype(np.int64) << bit
            low = np.where(one, all_zeros + low - low_zeros, low_zeros)
            high = np.where(one, all_zeros + high - high_zeros, high_zeros)
        out = np.full(len(found), -1)
        out[found] = least
        return out


def repeated_blocks(words: np.ndarray, first: np.ndarray
                    ) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """Positions in suffix order, and the blocks that stand more than once in their text.

    Blocks come as (length, starts, low, high): the block stands at the positions
    ``[low, high)`` of the order. Only suffixes with a repeated beginning are sorted
    further, as no others can hold such blocks.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    _, rank = np.unique(mix(words + mix(text.astype(np.uint64))), return_inverse=True)
    order = np.argsort(rank, kind="stable")
    # A suffix is ranked by where its group begins in the order.
    rank = np.searchsorted(rank[order], rank)
    open_ = np.arange(len(order))
    blocks, size = [], 1
    while 4 * size <= np.diff(first).max(initial=0):
        at = order[open_]
        after = np.where(at + size < len(order), rank[np.minimum(at + size, len(order) - 1)] + 1, 0)
        key = rank[at] * (len(order) + 1) + after
        by_key = np.argsort(key, kind="stable")
        key, at = key[by_key], at[by_key]
        order[open_] = at
        begins = np.concatenate([[True], key[1:] != key[:-1]])
        group = np.cumsum(begins) - 1
        counts = np.bincount(group)
        rank[at] = open_[np.flatnonzero(begins)][group]
        repeated = counts[group] > 1
        open_, at = open_[repeated], at[repeated]
        size *= 2
        if not len(at):
            break
        asks = at[(at - first[text[at]]) % (size // 2) == 0]
        blocks.append((size, asks, rank[asks]))
        # The group ends where the next one begins.
        ends = np.searchsorted(rank[at], rank[asks], "right")
        starts = np.searchsorted(rank[at], rank[asks], "left")
        blocks[-1] += (rank[asks] + ends - starts,)
    return order, blocks


def _common(rolling: RollingHash, a: np.ndarray, b: np.ndarray, limit: np.ndarray, step: int
            ) -> np.ndarray:
    """How far equal words go on from a and b, forwards (step 1) or backwards (-1)."""
    length = np.zeros(len(a), np.int64)
    for k in range(int(limit.max(initial=0)).bit_length() - 1, -1, -1):
        more = length + (1 << k)
        fits = np.flatnonzero(more <= limit)
        x, y = ((p[fits] + step * length[fits], p[fits] + step * more[fits]) for p in (a, b))
        x, y = (x, y) if step > 0 else (x[::-1], y[::-1])
        same = rolling.of(*x) == rolling.of(*y)
        length[fits[same]] = more[fits[same]]
    return length


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs of the texts: rows of (text, start in the text, length, period), sorted.

    ``words`` are the hashes of all words; text i has ``first[i]:first[i + 1]``.
    """
    order, blocks = repeated_blocks(words, first)
    if not blocks:
        return np.zeros((0, 4), np.int64)
    tree = WaveletTree(order)
    at, period = [], []
    for size, starts, low, high in blocks:
        step = tree.successor(low, high, starts) - starts
        near = (step > 0) & (step <= size)
        at.append(starts[near])
        period.append(step[near])
    at, period = np.concatenate(at), np.concatenate(period)
    text = np.searchsorted(first, at, "right") - 1
    rolling = RollingHash(words, WORD_BASE)
    begin = at - _common(rolling, at, at + period, at - first[text], -1)
    end = at + period + _common(rolling, at, at + period, first[text + 1] - at - period, 1)
    long = end - begin >= np.maximum(LEAST_WORDS, COPIES * period)
    found = np.stack([text, begin - first[text], end - begin, period], axis=1)[long]
    found = np.unique(found, axis=0)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every whole text and collapse each to one copy.

    Words are parted by ASCII white space. A run is a stretch of words of smallest
    period q, at least 6 words and 4q long, that no neighbouring word extends. Returns
    the id, ``runs`` (structs of ``start``, a word number from 0, ``length`` and
    ``period``, by start, then period) and ``collapsed``: the words joined by one blank,
    without those that some run holds after its first q words. One row per input row,
    repeated rows included; other columns are left out. Texts that are NULL or have no
    words have no runs and collapse to an empty text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, data, offsets in text_pieces(batch.column("text")):
                starts, ends, first = word_bounds(data, offsets, WHITE_SPACE)
                found = find_runs(word_hashes(data, starts, ends), first)
                change = np.zeros(len(starts) + 1, np.int64)
                begin = first[found[:, 0]] + found[:, 1]
                np.add.at(change, begin + found[:, 3], 1)
                np.add.at(change, begin + found[:, 2], -1)
                kept = np.cumsum(change)[:-1] == 0
                of_text = np.searchsorted(found[:, 0], np.arange(len(first))).tolist()
                runs = [dict(zip(("start", "length", "period"), run)) for run in found[:, 1:].tolist()]
                raw = data.tobytes()
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    own = raw[offsets[i]:offsets[i + 1]].split()
                    if of_text[i] < of_text[i + 1]:
                        own = [own[k] for k in np.flatnonzero(kept[a:b])]
                    rows.append((runs[of_text[i]:of_text[i + 1]], b" ".join(own).decode()))
            yield with_results(batch, rows, RUN_FIELDS)

    return map_texts(docs, id_col, text_col, find, RUN_FIELDS)


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per text: how many runs it has, the one repeated most often, and digests.

    Takes what :func:`periodic_runs` returns. The strongest run has the greatest
    length / period, compared exactly; ties go to the smaller start, then period. Texts
    without runs have NULL there. ``runs_sha256`` covers a line
    ``start,length,period`` for every run, ``collapsed_sha256`` the collapsed text.
    """
    best = F.expr("""array_sort(runs, (x, y) -> CASE
        WHEN x.length * y.period <> y.length * x.period
        THEN sign(y.length * x.period - x.length * y.period)
        WHEN x.start <> y.start THEN sign(x.start - y.start)
        ELSE sign(x.period - y.period) END :: int)[0]""")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.select(
        found.columns[0], F.size("runs").cast("long").alias("n_runs"), lines.alias("lines"),
        F.when(F.size("runs") > 0, best).alias("best"), "collapsed").select(
        found.columns[0], "n_runs", "best.*",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
