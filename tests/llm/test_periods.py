"""Periodic runs against a search over all periods and starts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from fractions import Fraction

from shelfwise.llm import periods

SPACES = " \t\n\x0b\x0c\r"


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                # The smallest period of a stretch is the first one found.
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def expected_row(key, text: str | None) -> tuple:
    words = "".join(" " if c in SPACES else c for c in text or "").split(" ")
    words = [w for w in words if w]
    runs = all_runs(words)
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    return (key, len(runs), *(best or (None,) * 3), best and best[1] * 1000 // best[2],
            digest("".join("%d,%d,%d\n" % r for r in runs)),
            digest(" ".join(w for i, w in enumerate(words) if i not in gone)))


def test_runs_equal_an_exhaustive_search(spark, texts, nothing):
    draw = random.Random(3)
    rows = [r for r in texts if len(r[1] or "") < 20_000]
    for i in range(400):
        words: list[str] = []
        while len(words) < draw.randint(0, 70):
            phrase = draw.choices("abc", k=draw.randint(1, 9))
            words += (phrase * 9)[:draw.randint(1, len(phrase) * 8)] + draw.choices("abcd", k=draw.randint(0, 4))
        rows.append((100 + i, draw.choice(SPACES).join(words), "clashing name"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = periods.summarize_runs(periods.periodic_runs(docs))
    assert Counter(tuple(r) for r in got.collect()) == Counter(expected_row(k, t) for k, t, _ in rows)
    assert periods.periodic_runs(nothing).isEmpty()


def test_a_very_long_text_of_one_period(spark):
    phrase = [f"w{i}" for i in range(30_000)]
    docs = spark.createDataFrame([(1, " ".join(phrase * 5))], "doc_id long, text string")
    row = periods.periodic_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 150_000, 30_000)] and row.collapsed.split() == phrase
