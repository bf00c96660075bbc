"""Repeated passages and byte strings against plain counting."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import suffixes
from shelfwise.llm.substrings import remove_repeated_passages


def kept_units(rows: list, window: int) -> list[np.ndarray]:
    """Which units stay, by counting every window of every row."""
    seen = Counter(tuple(r[i:i + window]) for r in rows for i in range(len(r) - window + 1))
    out = []
    for r in rows:
        keep = np.ones(len(r), bool)
        for i in range(len(r) - window + 1):
            if seen[tuple(r[i:i + window])] > 1:
                keep[i:i + window] = False
        out.append(keep)
    return out


def test_passages_match_plain_counting(docs, texts, nothing):
    words = [(t or "").encode().split() for _, t, _ in texts]
    expected = Counter((k, len(w), b" ".join(np.array(w, object)[keep]).decode())
                       for (k, *_), w, keep in zip(texts, words, kept_units(words, 12)))
    got = remove_repeated_passages(docs, window=12, gram=4).collect()
    assert Counter((r.doc_id, r.n_words, r.text) for r in got) == expected
    assert remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("group", [1024, 2])
def test_bytes_match_plain_counting(docs, texts, group, monkeypatch):
    monkeypatch.setattr(suffixes, "GROUP_CELLS", group)
    raw = [(t or "").encode() for _, t, _ in texts]
    expected = Counter((k, len(b), bytes(np.frombuffer(b, np.uint8)[keep]))
                       for (k, *_), b, keep in zip(texts, raw, kept_units(raw, 60)))
    got = suffixes.remove_repeated_bytes(docs, window=60, gram=16).collect()
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == expected


def test_longest_previous_factors():
    draw = random.Random(2)
    for _ in range(50):
        values = draw.choices([1, 2], k=draw.randint(1, 30))
        longest, _ = suffixes.longest_previous_factors(np.array(values), 64)
        for i in range(len(values)):
            lengths = [next((n for n in range(len(values) - i) if values[j + n] != values[i + n]),
                            len(values) - i) for j in range(i)]
            assert longest[i] == max(lengths, default=0)


@pytest.mark.parametrize("least", [1, 3, 4])
def test_previous_factors_of_a_least_length(least):
    draw = random.Random(3)
    for _ in range(50):
        values = np.array(draw.choices([1, 2, 2**50], k=draw.randint(1, 40)))
        everything, _ = suffixes.longest_previous_factors(values, 64)
        longest, source = suffixes.longest_previous_factors(values, 64, least=least)
        assert longest.tolist() == [n if n >= least else 0 for n in everything]
        for i, (n, j) in enumerate(zip(longest, source)):
            assert (j == -1) if n == 0 else (j < i and (values[j:j + n] == values[i:i + n]).all())
