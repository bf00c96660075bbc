"""Benchmark decontamination by greedy string tiling.

Word grams that a document shares with a benchmark item are seeds. Around them,
the longest stretches that match are marked first and cannot be used again, and
marking goes on until no stretch of the least length is left. A document is
contaminated by an item when its tiles cover enough of the item, in any order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import (WHITE_SPACE, WORD_BASE, RollingHash, lower_ascii, map_texts, text_pieces,
                   word_bounds, word_hashes)

MATCH_FIELDS = pa.schema([("item_id", pa.int64()), ("n_tiles", pa.int64()), ("covered", pa.float64())])


def tile(item_at: np.ndarray, text_at: np.ndarray, gram: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in item, place in text, words) from places of shared grams.

    Neighbouring seeds on one diagonal belong to one match. The longest match
    goes first, ties to the earliest in the text.
    """
    order = np.lexsort((item_at, text_at - item_at))
    i, j = item_at[order], text_at[order]
    tiles = []
    while len(i):
        new = np.ones(len(i), bool)
        new[1:] = (i[1:] != i[:-1] + 1) | (j[1:] != j[:-1] + 1)
        begin = np.flatnonzero(new)
        words = np.diff(np.append(begin, len(i))) + gram - 1
        best = np.lexsort((j[begin], -words))[0]
        a, b, n = int(i[begin[best]]), int(j[begin[best]]), int(words[best])
        tiles.append((a, b, n))
        free = ((i + gram <= a) | (i >= a + n)) & ((j + gram <= b) | (j >= b + n))
        i, j = i[free], j[free]
    return tiles


class SeedTable:
    """All grams of a block of benchmark items, sorted by hash."""

    def __init__(self, ids: list[int], texts: list[str], gram: int):
        self.gram, self.ids = gram, np.array(ids, np.int64)
        hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        items, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for row, grams, first in _grams(pa.array(texts, pa.string()), gram):
            words = np.diff(first)
            sizes.append(words)
            counts = np.maximum(0, words - gram + 1)
            owner = np.repeat(np.arange(len(words)), counts)
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            hashes.append(grams[first[owner] + at])
            items.append(row + owner)
            places.append(at)
        order = np.argsort(np.concatenate(hashes), kind="stable")
        self.hashes, self.items, self.places = (np.concatenate(x)[order]
                                                for x in (hashes, items, places))
        self.sizes = np.concatenate(sizes)

    def matches(self, column: pa.Array, least: float) -> Iterator[tuple[int, int, int, float]]:
        """(row, item id, tiles, covered part) of every item covered well enough."""
        for row, grams, first in _grams(column, self.gram):
            low = np.searchsorted(self.hashes, grams)
            hit = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == grams)
            owner = np.searchsorted(first, hit, "right") - 1
            inside = hit + self.gram <= first[owner + 1]
            hit, owner = hit[inside], owner[inside]
            n = np.searchsorted(self.hashes, grams[hit], "right") - low[hit]
            seed = np.arange(n.sum()) + np.repeat(low[hit] - np.cumsum(n) + n, n)
            hit, owner = np.repeat(hit, n), np.repeat(owner, n)
            order = np.lexsort((self.items[seed], owner))
            hit, owner, seed = hit[order], owner[order], seed[order]
            item = self.items[seed]
            cut = np.flatnonzero((np.diff(owner) != 0) | (np.diff(item) != 0)) + 1
            for a, b in zip([0, *cut.tolist()], [*cut.tolist(), len(hit)]):
                if a == b:
                    continue
                size = int(self.sizes[item[a]])
                if len(np.unique(self.places[seed[a:b]])) * self.gram < least * size:
                    continue  # too few seeds for any tiles to cover enough
                tiles = tile(self.places[seed[a:b]], hit[a:b], self.gram)
                covered = sum(n for *_, n in tiles) / size
                if covered >= least:
                    yield row + int(owner[a]), int(self.ids[item[a]]), len(tiles), covered


def _grams(column: pa.Array, gram: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Rabin-Karp hashes of all stretches of ``gram`` words: (first row, hashes, first words)."""
    for row, data, offsets in text_pieces(column):
        data = lower_ascii(data)
        starts, ends, first = word_bounds(data, offsets, WHITE_SPACE)
        at = np.arange(max(0, len(starts) - gram + 1))
        yield row, RollingHash(word_hashes(data, starts, ends), WORD_BASE).of(at, at + gram), first


def find_contamination(docs: DataFrame, benchmark: DataFrame, gram: int = 5, least: float = 0.5,
                       block_bytes: int = 16 << 20, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of documents and the benchmark items they give away.

    Returns the document's id, ``item_id``, ``n_tiles`` and ``covered`` (the part
    of the item's words in tiles of at least ``gram`` words), for items covered by
    ``least`` or more. Items of fewer words than a gram are too short to tell and
    never match, nor do NULL texts; an empty benchmark gives no rows. Repeated documents
    and items are each reported. A-Z count as a-z. Other columns play no part. The benchmark is sent to the
    tasks in blocks of at most ``block_bytes`` of text (or one item), each of which
    meets all documents, so its size is bounded whatever the benchmark holds.
    """
    items = benchmark.select(benchmark[item_col].alias("item"), benchmark[item_text_col].alias("text"))
    items = items.where("item IS NOT NULL AND text IS NOT NULL")

    def against(ids: list[int], texts: list[str]) -> DataFrame:
        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seeds = SeedTable(ids, texts, gram)
            for batch in batches if len(seeds.hashes) else ():
                found = list(seeds.matches(batch.column("text"), least))
                rows, *columns = list(zip(*found)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                     *(pa.array(c, f.type) for c, f in zip(columns, MATCH_FIELDS))],
                    names=["doc_id", *MATCH_FIELDS.names])

        return map_texts(docs, id_col, text_col, match, MATCH_FIELDS)

    blocks, ids, texts, size = [], [], [], 0
    for row in items.toLocalIterator():
        length = len(row["text"].encode())
        if ids and size + length > block_bytes:
            blocks.append(against(ids, texts))
            ids, texts, size = [], [], 0
        ids.append(row["item"])
        texts.append(row["text"])
        size += length
    return reduce(DataFrame.union, [*blocks, against(ids, texts)])
