"""Byte-pair encoding and decoding with reuse of chunks that texts share.

A rolling hash over the bytes cuts every text into content-defined chunks, so a
passage that stands in several texts gives the same chunks in each. The inner
part of a chunk is encoded once and looked up afterwards. A cut can fall inside
a word, where separate encodings would differ from that of the whole text; the
stretch around each cut is therefore encoded by itself, from the last place before
it to the next one after it where the tokenizer always parts, which makes the
joined tokens those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import OrderedDict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .text import BYTE_BASE, WHITE_SPACE, RollingHash, map_texts, text_pieces

# How byte-level vocabularies part a text into words before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
_WINDOW = 32
_ENTRY_BYTES = 200  # what a remembered chunk takes besides its text
_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = True


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON; the default is the 50k byte-level one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def _safe_points(data: np.ndarray) -> np.ndarray:
    """Where the tokenizer parts whatever stands on either side.

    A blank after a visible ASCII character and before an ASCII letter always
    begins a new word of the byte-level split pattern.
    """
    visible = ~WHITE_SPACE[data] & (data > 32) & (data < 127)
    return np.flatnonzero(visible[:-2] & (data[1:-1] == 32) & _LETTERS[data[2:]]) + 1


def byte_pair_encoding(tokenizer: str):
    """A fast encoder of a byte-level tokenizer's JSON, and the ids of its special tokens."""
    import tiktoken

    special = {t["content"]: t["id"] for t in json.loads(tokenizer)["added_tokens"]}
    # In a byte-level vocabulary ids follow the order of the merges.
    ranks = {piece: i for i, piece in enumerate(token_bytes(tokenizer))
             if piece and i not in special.values()}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special), special


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers chunks up to ``memory`` bytes of text."""

    def __init__(self, tokenizer: str, chunk_bytes: int = 1024, memory: int = 48 << 20):
        encoding, special = byte_pair_encoding(tokenizer)
        self._plain = encoding.encode_ordinary
        self._with_special = partial(encoding.encode, allowed_special="all")
        self._special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self._mask = np.uint64((1 << (chunk_bytes.bit_length() - 1)) - 1)
        self._known: OrderedDict[bytes, bytes] = OrderedDict()
        self._room = memory

    def encode(self, column: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for _, data, offsets in text_pieces(column):
            segments, first = self._segments(data, offsets)
            encoded = self._encode(segments)
            for start, end in zip(first[:-1], first[1:]):
                yield b"".join(encoded[start:end])

    def _segments(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """Chunk cores and the stretches that join them, in text order.

        Each content-defined cut lies between two safe points of its text. These
        bound the stretch that joins two cores; what lies between stretches is a core.
        """
        safe = _safe_points(data)
        starts = np.arange(max(0, len(data) - _WINDOW + 1))
        hashes = RollingHash(data.astype(np.uint64) + np.uint64(1), BYTE_BASE).of(
            starts, starts + _WINDOW)
        cuts = np.flatnonzero((hashes & self._mask) == 0) + _WINDOW
        at = np.searchsorted(safe, cuts)
        at = at[(at > 0) & (at < len(safe))]
        bounds = np.unique(np.concatenate([safe[at - 1], safe[at], offsets]))
        raw = data.tobytes()
        segments = [raw[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        return segments, np.searchsorted(bounds, offsets)

    def _encode(self, segments: list[bytes]) -> list[bytes]:
        known = self._known
        for segment in dict.fromkeys(segments):
            if segment not in known:
                text = segment.decode()
                encode = self._with_special if self._special.search(text) else self._plain
                known[segment] = array("I", encode(text)).tobytes()
                self._room -= len(segment) + _ENTRY_BYTES
        encoded = [known[s] for s in segments]
        while self._room < 0:
            self._room += len(known.popitem(last=False)[0]) + _ENTRY_BYTES
        return encoded


TOKEN_FIELDS = pa.schema([("tokens", pa.binary())])
DECODED_FIELDS = pa.schema([("text", pa.string())])


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Encode every whole text exactly as the tokenizer encodes it in one piece.

    ``tokenizer`` is the JSON of a byte-level tokenizer. Returns the id and
    ``tokens``, the ids packed as little-endian unsigned 32-bit integers, one row
    per input row. NULL counts as an empty text and gives no tokens; special
    tokens are not added, but their names in a text are encoded as such. With ``decoded``
    the tokens are also turned back into ``text`` in the same pass, to check the round trip.
    """
    fields = pa.schema([*TOKEN_FIELDS, *DECODED_FIELDS]) if decoded else TOKEN_FIELDS

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer)
        pieces = token_bytes(tokenizer) if decoded else []
        # Few rows at a time, as their texts and tokens are held together.
        for batch in (b.slice(k, 1000) for b in batches for k in range(0, len(b), 1000)):
            columns = [pa.array(encoder.encode(batch.column("text")), pa.binary())]
            if decoded:
                columns.append(_texts(columns[0], pieces))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                             names=["doc_id", *fields.names])

    return map_texts(docs, id_col, text_col, encode, fields)


def byte_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    A byte is written as itself where Latin-1 can print it, else as the next free
    character from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(tokenizer: str) -> list[bytes]:
    """The bytes each id stands for."""
    byte_of = byte_symbols()
    described = json.loads(tokenizer)
    names = {i: bytes(map(byte_of.__getitem__, name))
             for name, i in described["model"]["vocab"].items()
             if byte_of.keys() >= set(name)}
    names |= {t["id"]: t["content"].encode() for t in described["added_tokens"]}
    return [names.get(i, b"") for i in range(max(names) + 1)]


def _texts(column: pa.Array, pieces: list[bytes]) -> pa.Array:
    """What packed ids stand for."""
    return pa.array((b"".join(map(pieces.__getitem__, np.frombuffer(t.as_buffer(), "<u4").tolist()))
                     .decode("utf-8", "replace") if t.is_valid else "" for t in column), pa.string())


def decode_tokens(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id",
                  tokens_col: str = "tokens") -> DataFrame:
    """Turn packed ids back into text; special tokens are kept.

    NULL or no tokens give an empty text. Bytes that form no UTF-8 become
    replacement characters.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = token_bytes(tokenizer)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _texts(batch.column("text"), pieces)], names=["doc_id", "text"])

    return map_texts(encoded, id_col, tokens_col, decode, DECODED_FIELDS)
