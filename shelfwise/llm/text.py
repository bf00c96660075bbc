"""Whole texts as numpy arrays: Arrow batches in, bytes, words and hashes out."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Odd multipliers of the polynomial hashes over bytes and over words.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F
# Texts are handled together up to this many bytes; a longer text alone.
PIECE_BYTES = 1 << 20


def text_pieces(column: pa.Array, limit: int = PIECE_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about ``limit`` bytes.

    Yields (first row, bytes, offsets): row ``first + i`` is
    ``bytes[offsets[i]:offsets[i + 1]]``. NULL counts as an empty text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        own = offsets[first:last + 1]
        yield first, data[own[0]:own[-1]], own - own[0]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RollingHash:
    """Rabin-Karp hashes of any stretches of one sequence, from prefix sums.

    The hash of values v0..vk is ``sum(v_i * base**i)`` modulo 2**64, so it
    depends on the values alone and not on where the stretch stands.
    """

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, values: np.ndarray, base: int):
        powers, self._inverse = self._tables(base, len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:len(values)], out=self._sums[1:])

    @classmethod
    def _tables(cls, base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        known = cls._powers.get(base)
        if known is None or len(known[0]) < size:
            size = max(size, 1 << 16)
            known = tuple(
                np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, b, np.uint64)]),
                           dtype=np.uint64)
                for b in (base, pow(base, -1, 1 << 64)))
            cls._powers[base] = known
        return known

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the stretches ``starts[i]:ends[i]``."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each row's first word.

    ``separators`` marks, for every byte value, whether it parts words. Row i
    has the words ``first[i]:first[i + 1]``; no word crosses two rows.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separators[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[1:] = inside[:-1]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    ends = np.flatnonzero(after & (~inside | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def separator_table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(chars, np.uint8)] = True
    return table


# The ASCII white space that parts words in all word-based operators.
WHITE_SPACE = separator_table(b" \t\n\x0b\x0c\r")


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes.

    Words are taken in runs of about a quarter of ``PIECE_BYTES``, so a very long text
    needs little more memory than others.
    """
    hashes, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + PIECE_BYTES // 4, "right")))
        values = data[begin:ends[last - 1]].astype(np.uint64) + np.uint64(1)
        hashes[first:last] = RollingHash(values, BYTE_BASE).of(
            starts[first:last] - begin, ends[first:last] - begin)
        first = last
    return hashes


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; all others stay."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def map_texts(docs: DataFrame, id_col: str, text_col: str,
              function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              fields: pa.Schema) -> DataFrame:
    """Apply ``function`` to batches of (doc_id, text); it returns doc_id and ``fields``."""
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    schema = type(rows.schema)([rows.schema["doc_id"], *from_arrow_schema(fields)])
    return rows.mapInArrow(function, schema)


def raw_texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The texts of a batch as UTF-8; NULL counts as an empty text."""
    for value in batch.column("text").cast(pa.binary()):
        yield value.as_py() or b""


def with_results(batch: pa.RecordBatch, rows: list[tuple], fields: pa.Schema) -> pa.RecordBatch:
    """One result row for each row of the batch, beside its doc_id."""
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), *(pa.array(c, f.type) for c, f in zip(columns, fields))],
        names=["doc_id", *fields.names])
