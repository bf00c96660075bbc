"""Substring deduplication over words: passages that repeat are cut out.

The Rabin-Karp hashes of fixed-length word windows are counted across the corpus
(see ``repeats`` for which windows need counting one by one). Windows that stand
at two or more places merge into maximal intervals, and their words go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from .repeats import Units, covered_units, with_runs
from .text import WHITE_SPACE, text_pieces, word_bounds

WORD_FIELDS = pa.schema([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])


def remove_repeated_passages(docs: DataFrame, window: int = 35, gram: int = 10,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word in a window of words that also starts at another place.

    Words are parted by ASCII white space and compared as they are. All copies
    go, the first one too, and windows are judged on the input. Returns the id,
    ``text`` (the kept words joined by one blank), ``n_words`` and ``n_removed``,
    one row per input row; equal rows count as copies. NULL texts have no words;
    texts shorter than the window stay as they are. ``gram`` is the number of
    words that windows are grouped by and affects only speed.
    """
    units = Units(True, window, gram)
    marked = with_runs(docs, units, id_col, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[str, int, int]] = []
            for row, data, offsets in text_pieces(batch.column("text")):
                starts, ends, first = word_bounds(data, offsets, WHITE_SPACE)
                raw = data.tobytes()
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist()), row):
                    gone = covered_units(batch.column("runs")[i], b - a, window)
                    words = raw[offsets[i - row]:offsets[i - row + 1]].split()
                    if gone.any():
                        words = [words[k] for k in np.flatnonzero(~gone).tolist()]
                    out.append((b" ".join(words).decode("utf-8", "replace"), b - a, int(gone.sum())))
            columns = list(zip(*out)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, f.type) for c, f in zip(columns, WORD_FIELDS))],
                names=["doc_id", *WORD_FIELDS.names])

    schema = type(marked.schema)([marked.schema["doc_id"], *from_arrow_schema(WORD_FIELDS)])
    return marked.mapInArrow(cut, schema)
