"""Small document tables with odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, tokens string"


def passage(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeéß", k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """Made-up texts: copies, edits, shared passages, odd spaces, NULLs, repeats."""
    shared, base = passage(0, 90), passage(1, 300)
    rows = [(i, f"{passage(100 + i, 60)}\n{shared} {passage(200 + i, 40)}") for i in range(12)]
    rows += [(20 + i, base) for i in range(4)]
    rows += [(30 + i, base.replace(base.split()[i * 9], "changed")) for i in range(6)]
    rows += [(40, None), (41, ""), (42, " \t\n "), (43, "one"), (44, "one two"), (45, "x" * 5000),
             (46, "again and " * 400), (47, passage(5, 30_000)), (48, passage(6, 200)),
             (48, passage(7, 200)), (49, "same row"), (49, "same row"), (None, passage(8, 80))]
    return [(k, t, "clashing name") for k, t in rows]


@pytest.fixture()
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
