"""How two tokenizers' tokens correspond over a whole corpus.

Tokens of the two that overlap in a text are linked. An inverted index keeps, for
every linked pair of ids, the documents that hold it as compressed bitmaps: one
container for each block of documents, a list of numbers while it is sparse and plain
bits once that is smaller. A pair's documents are the union of its containers, and
their bits its document count. Links can repeat in a document, so a container has
several planes: plane k holds the documents whose number of links has bit k set. Once a
pair's count is known, its postings hand it back to their documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import stored
from .text import map_texts, text_pieces
from .tokens import byte_pair_encoding, token_bytes

# Documents of a block, and the size of their plain bits.
BLOCK_DOCS = 8192
_BITS_BYTES = BLOCK_DOCS // 8
# A block also ends after this many entries, which bounds what a task holds.
_BLOCK_ENTRIES = 3_000_000
# Neither tokenizer joins what stands on the two sides of such a place.
_PARTS = re.compile(r"(?<=[!-~])(?= [A-Za-z])")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_INDEX_FIELDS = pa.schema([
    ("block", pa.int64()), ("slot", pa.int32()), *((name, pa.int64()) for name in _COUNTS),
    ("groups", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()),
    ("held", pa.int64()), ("docs", pa.binary())])


def read_pieces(path: str | None = None) -> bytes:
    """A sentencepiece model; the default is the 32k one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class Aligner:
    """Links the tokens of both tokenizers, part by part, and remembers parts seen before."""

    def __init__(self, tokenizer: str, pieces: bytes, memory: int = 96 << 20):
        from sentencepiece import SentencePieceProcessor

        self._encode_a = byte_pair_encoding(tokenizer)[0].encode_ordinary
        self._processor = SentencePieceProcessor(model_proto=pieces)
        self._pieces_a = token_bytes(tokenizer)
        self.pieces_b = [self._piece_bytes(i) for i in range(self._processor.vocab_size())]
        self._sizes_a, self._sizes_b = (list(map(len, p)) for p in (self._pieces_a, self.pieces_b))
        self._names = list(map(str, range(max(len(self._pieces_a), len(self.pieces_b)))))
        # Texts are parted only where no piece could reach across.
        self._split = ((lambda text: [text]) if any(_PARTS.search(b.decode("utf-8", "ignore"))
                                                    for b in self.pieces_b) else _PARTS.split)
        self._memory = memory
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []
        self._counts, self._links, self._bounds = array("q"), array("q"), array("q", [0])
        self._room = self._memory

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._processor.id_to_piece(i)
        if self._processor.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        return piece.replace("▁", " ").encode()

    def read(self, texts: list[str]) -> tuple[np.ndarray, list[str | None], np.ndarray, np.ndarray]:
        """Counts and groups of each text, and all links: (text, pair of ids).

        Texts begin with a blank or are empty. Without tokens, groups are None.
        """
        if self._room < 0:
            self._forget()
        split = [self._split(text) if text else [] for text in texts]
        new = list({part for own in split for part in own if part not in self.known})
        # The second tokenizer sets the leading blank itself.
        for part, b in zip(new, self._processor.encode([part[1:] for part in new], num_threads=1)):
            self._learn(part, self._encode_a(part), b)
        numbers = [list(map(self.known.__getitem__, own)) for own in split]
        named = [[self.groups[i] for i in own] for own in numbers]
        groups = [None if not own or None in own else ";".join(own) for own in named]
        numbers = [own if kept is not None else [] for own, kept in zip(numbers, groups)]
        text = np.repeat(np.arange(len(texts)), [len(own) for own in numbers])
        part = np.array([i for own in numbers for i in own], np.int64)
        counts = np.zeros((len(texts), len(_COUNTS)), np.int64)
        np.add.at(counts, text, np.frombuffer(self._counts, np.int64).reshape(-1, len(_COUNTS))[part])
        bounds = np.frombuffer(self._bounds, np.int64)
        size = bounds[part + 1] - bounds[part]
        at = np.arange(size.sum()) + np.repeat(bounds[part] - np.cumsum(size) + size, size)
        return counts, groups, np.repeat(text, size), np.frombuffer(self._links, np.int64)[at]

    def _learn(self, part: str, a: list[int], b: list[int]) -> None:
        raw, groups, links = part.encode(), [], []
        same = (b"".join([self._pieces_a[t] for t in a]) == raw
                == b"".join([self.pieces_b[t] for t in b]))
        if same:
            size_a, size_b, names, width = self._sizes_a, self._sizes_b, self._names, len(self.pieces_b)
            rest_a, rest_b, x, y = iter(a), iter(b), -1, -1
            end_a = end_b = 0
            left = right = ""
            # The token that ends first gives way to the next one of its side.
            while end_a < len(raw) or end_b < len(raw):
                if end_a == end_b:
                    x, y = next(rest_a), next(rest_b)
                    end_a, end_b = end_a + size_a[x], end_b + size_b[y]
                    left, right = names[x], names[y]
                elif end_a < end_b:
                    x = next(rest_a)
                    end_a += size_a[x]
                    left += "," + names[x]
                else:
                    y = next(rest_b)
                    end_b += size_b[y]
                    right += "," + names[y]
                links.append(x * width + y)
                if end_a == end_b:
                    groups.append(left + "|" + right)
        self.known[part] = len(self.groups)
        self.groups.append(";".join(groups) if same else None)
        self._counts.extend((len(a), len(b), len(groups), len(links)))
        self._links.extend(links)
        self._bounds.append(len(self._links))
        self._room -= 2 * len(raw) + 20 * len(links) + 300


def pack_planes(entries: np.ndarray, times: np.ndarray) -> Iterator[tuple]:
    """Posting lists of one block: (pairs, plane, documents per pair, their containers).

    ``entries`` are sorted pairs times ``BLOCK_DOCS`` plus the document's number;
    ``times`` says how often each document links the pair.
    """
    pairs, of_pair, held = np.unique(entries // BLOCK_DOCS, return_inverse=True, return_counts=True)
    slots = (entries % BLOCK_DOCS).astype("<u2")
    for plane in range(int(times.max(initial=0)).bit_length()):
        own = np.flatnonzero(times >> plane & 1)
        sizes = np.bincount(of_pair[own], minlength=len(pairs))
        ends = np.cumsum(sizes)
        # The first plane carries each pair's document count, so all pairs are in it.
        chosen = np.flatnonzero(sizes) if plane else np.arange(len(pairs))
        raw = slots[own].tobytes()
        containers = [raw[2 * (end - size):2 * end] for end, size in
                      zip(ends[chosen].tolist(), sizes[chosen].tolist())]
        for k in np.flatnonzero(2 * sizes[chosen] >= _BITS_BYTES).tolist():
            bits = np.zeros(BLOCK_DOCS, bool)
            bits[np.frombuffer(containers[k], "<u2")] = True
            containers[k] = np.packbits(bits).tobytes()
        yield pairs[chosen], plane, held[chosen] * (plane == 0), containers


def unpack(containers: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All documents of the containers: (container, document's number)."""
    raw = containers.to_pylist()
    size = np.array([len(c) for c in raw], np.int64)
    plain = np.flatnonzero(size == _BITS_BYTES)
    listed = np.flatnonzero(size != _BITS_BYTES)
    bits = np.frombuffer(b"".join([raw[k] for k in plain]), np.uint8).reshape(-1, _BITS_BYTES)
    row, slot = np.nonzero(np.unpackbits(bits, axis=1))
    return (np.concatenate([plain[row], np.repeat(listed, size[listed] // 2)]),
            np.concatenate([slot, np.frombuffer(b"".join([raw[k] for k in listed]), "<u2")]))


def build_index(docs: DataFrame, tokenizer: str, pieces: bytes, digest: bool = False,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Aligned documents and the posting lists of their blocks, in one table.

    Rows with a ``slot`` are documents, rows with a ``plane`` are containers. With
    ``digest``, groups are given by their SHA-256.
    """

    def batch_of(columns: dict, rows: int, ids: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [ids, *(pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type)
                    for f in _INDEX_FIELDS)], names=["doc_id", *_INDEX_FIELDS.names])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer, pieces)
        block, filled, entries, times = TaskContext.get().partitionId() << 32, 0, [], []

        def postings(id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
            keys, repeats = np.concatenate(entries), np.concatenate(times)
            order = np.argsort(keys)
            for pairs, plane, held, containers in pack_planes(keys[order], repeats[order]):
                a, b = np.divmod(pairs, len(aligner.pieces_b))
                yield batch_of({"block": np.full(len(a), block), "a": a, "b": b, "held": held,
                                "plane": np.full(len(a), plane), "docs": containers},
                               len(a), pa.nulls(len(a), id_type))

        for batch in (b.slice(k, BLOCK_DOCS // 2) for b in batches
                      for k in range(0, len(b), BLOCK_DOCS // 2)):
            ids = batch.column("doc_id")
            for row, data, offsets in text_pieces(batch.column("text")):
                raw, rows = data.tobytes(), len(offsets) - 1
                if filled + rows > BLOCK_DOCS or sum(map(len, entries)) > _BLOCK_ENTRIES:
                    yield from postings(ids.type)
                    block, filled, entries, times = block + 1, 0, [], []
                counts, groups, text, pair = aligner.read(
                    [" " + raw[a:b].decode() if a < b else "" for a, b in zip(offsets, offsets[1:])])
                keys, repeats = np.unique(pair * BLOCK_DOCS + text + filled, return_counts=True)
                entries.append(keys)
                times.append(repeats)
                if digest:
                    groups = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]
                yield batch_of({"block": np.full(rows, block), "slot": np.arange(filled, filled + rows),
                                "groups": [g or "" for g in groups], **dict(zip(_COUNTS, counts.T))},
                               rows, ids.slice(row, rows))
                filled += rows
        if entries:
            yield from postings(ids.type)

    return map_texts(docs, id_col, text_col, index, _INDEX_FIELDS)


def pair_counts(index: DataFrame) -> DataFrame:
    """In how many documents each linked pair stands: a, b, n_docs, is_best.

    ``is_best`` marks the pairs with the highest count of their first id. An id has at
    most as many partners as the other vocabulary has entries.
    """
    counts = index.where("plane = 0").groupBy("a", "b").agg(F.sum("held").alias("n_docs"))
    return counts.withColumn("is_best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a")))


def align_tokenizers(docs: DataFrame, tokenizer: str, pieces: bytes, digest: bool = False,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) with those of a sentencepiece model (B).

    A blank is set before every text, as B does. Tokens whose bytes overlap are linked;
    places where tokens of both end part them into groups. Returns the id, ``n_a`` and
    ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups`` (``a1,a2|b1;a3|b2,b3``, or its
    SHA-256 with ``digest``), ``n_best`` (links to the partner that most documents link with
    that A token, ties included) and ``count_sum`` (over the links, in how many documents
    each pair is linked), one row per input row. Repeated rows count as documents of
    their own; other columns are left out. Texts that are NULL, empty or changed by a
    tokenizer have no tokens: zeros and ''. Names of special tokens are plain text.
    """
    index = stored(build_index(docs, tokenizer, pieces, digest, id_col, text_col))

    def give_back(postings: pa.Table) -> pa.Table:
        at, slot = unpack(postings["docs"].combine_chunks())
        times = 1 << postings["plane"].to_numpy().astype(np.int64)
        totals = np.zeros((BLOCK_DOCS, 2), np.int64)
        best = postings["is_best"].to_numpy() * times
        np.add.at(totals, slot, np.stack([best, postings["n_docs"].to_numpy() * times], axis=1)[at])
        filled = np.flatnonzero(totals[:, 1])
        return pa.table({"block": np.full(len(filled), postings["block"][0].as_py()),
                         "slot": filled.astype(np.int32), "n_best": totals[filled, 0],
                         "count_sum": totals[filled, 1]})

    scores = (index.where("plane IS NOT NULL").select("block", "a", "b", "plane", "docs")
              .join(pair_counts(index), ["a", "b"]).drop("a", "b").groupBy("block")
              .applyInArrow(give_back, "block long, slot int, n_best long, count_sum long"))
    return (index.where("slot IS NOT NULL").join(scores, ["block", "slot"], "left")
            .select("doc_id", *_COUNTS, "groups", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum")))
