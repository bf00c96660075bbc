"""Token counts without token ids, for budgets and length limits.

Every word of a text is merged by itself: its symbols form a linked list, a heap
holds the ranks of all adjacent pairs, and the pair of lowest rank is joined until
none is left. Each merge takes away one symbol, so the count is the number of bytes
less the number of merges. Counts of words seen before are remembered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from .text import map_texts, raw_texts, with_results
from .tokens import SPLIT_PATTERN, byte_symbols

# Characters that all Unicode versions class alike. Texts with others are split by
# the tokenizer itself, which is slower.
_SETTLED = regex.compile(r"[\0-\u0557\u2000-\u206f\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]*+")
# A word always ends here, so long texts can be cut before the blank.
_WORD_END = re.compile(r"[!-~](?= [A-Za-z])")
_RUN = 1 << 20
COUNT_FIELDS = pa.schema([("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


class TokenCounter(dict):
    """Counts tokens as a byte-level tokenizer gives them; maps known words to their counts.

    About ``memory`` bytes of words are remembered.
    """

    def __init__(self, tokenizer: str, memory: int = 64 << 20):
        super().__init__()
        described = json.loads(tokenizer)
        symbols = byte_symbols()
        self._pairs: dict[tuple[int, int], int] = {}
        self._made: list[int] = []
        for rank, merge in enumerate(described["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._pairs.setdefault((symbols[left], symbols[right]), rank)
            self._made.append(symbols.setdefault(left + right, len(symbols)))
        self._special = regex.compile("|".join(
            regex.escape(t["content"]) for t in described["added_tokens"]) or "(?!)")
        self._words = regex.compile(SPLIT_PATTERN).findall
        self._split = Tokenizer.from_str(tokenizer).pre_tokenizer.pre_tokenize_str
        self._memory = self._room = memory

    def __missing__(self, word: str) -> int:
        symbols = word.encode()
        count = self[word] = len(symbols) - self.merges(symbols)
        self._room -= len(symbols) + 150
        return count

    def merges(self, symbols: bytes) -> int:
        """How many merges the byte-pair rules make in one word."""
        pairs, made, live = self._pairs, self._made, list(symbols)
        size = len(live)
        heap = [(rank, i) for i, pair in enumerate(zip(live, live[1:]))
                if (rank := pairs.get(pair)) is not None]
        if not heap:
            return 0
        heapify(heap)
        following, previous = list(range(1, size + 1)), list(range(-1, size - 1))
        merged = 0
        while heap:
            rank, i = heappop(heap)
            j = following[i]
            # A symbol merged away is -1, so pairs that no longer stand are passed over.
            if j == size or pairs.get((live[i], live[j])) != rank:
                continue
            merged += 1
            live[i], live[j] = made[rank], -1
            after, before = following[j], previous[i]
            following[i] = after
            if after < size:
                previous[after] = i
                if (rank := pairs.get((live[i], live[after]))) is not None:
                    heappush(heap, (rank, i))
            if before >= 0 and (rank := pairs.get((live[before], live[i]))) is not None:
                heappush(heap, (rank, before))
        return merged

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's name in it is one token."""
        total = 0
        for k, part in enumerate(self._special.splititer(text)):
            total += k > 0
            start = 0
            while start < len(part):
                end = _WORD_END.search(part, start + _RUN)
                end = end.end() if end else len(part)
                run = part[start:end]
                words = (self._words(run) if _SETTLED.fullmatch(run)
                         else [run[a:b] for _, (a, b) in self._split(run)])
                total += sum(map(self.__getitem__, words))
                start = end
                if self._room < 0:
                    self.clear()
                    self._room = self._memory
        return total


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text as the tokenizer gives them.

    ``tokenizer`` is the JSON of a byte-level tokenizer. Returns the id, ``n_bytes``
    (the text in UTF-8) and ``n_tokens``, one row per input row, repeated rows
    included; other columns are left out. NULL counts as an empty text, which has no
    tokens. No special tokens are added, but their names in a text count as one token
    each. An empty table gives an empty result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer)
        for batch in batches:
            rows = [(len(raw), counter.count(raw.decode("utf-8", "replace")))
                    for raw in raw_texts(batch)]
            yield with_results(batch, rows, COUNT_FIELDS)

    return map_texts(docs, id_col, text_col, count, COUNT_FIELDS)
