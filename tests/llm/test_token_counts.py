"""Token counts against those of the tokenizers library."""

from __future__ import annotations

import random
from collections import Counter

from tokenizers import Tokenizer

from shelfwise.llm import token_counts, tokens


def test_counts_equal_the_tokenizers(docs, texts, nothing):
    source = tokens.read_tokenizer()
    whole = Tokenizer.from_str(source)
    expected = Counter((k, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids))
                       for k, t, _ in texts)
    got = token_counts.count_tokens(docs, source)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens"]
    assert Counter(tuple(r) for r in got.collect()) == expected
    assert token_counts.count_tokens(nothing, source).isEmpty()


def test_counts_of_odd_characters_runs_and_long_words(monkeypatch):
    source = tokens.read_tokenizer()
    whole, counter = Tokenizer.from_str(source), token_counts.TokenCounter(source, memory=10_000)
    draw = random.Random(2)
    parts = ["a", "b c", "  ", "\n", " x", " 12", "'s", "<|endoftext|>", " é", "՘", "꟎", "!", "\t a",
             " The", "日本", "₏", "\U00010940", "."]
    monkeypatch.setattr(token_counts, "_RUN", 50)
    odd = ["".join(draw.choices(parts, k=150)) for _ in range(200)] + ["abc" * 20_000, " " * 3000 + "x"]
    for text in odd:
        assert counter.count(text) == len(whole.encode(text, add_special_tokens=False).ids)
