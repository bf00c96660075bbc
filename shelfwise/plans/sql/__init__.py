"""DuckDB SQL stating what each warehouse job returns.

Each file is an independent, single-node statement of a job's result over the
raw tables (registered as views under their own names), used by the tests to
check the Spark jobs. They are not used to run the jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_expected_sql() -> dict[str, str]:
    """SQL text by job name, one entry per ``<name>.sql`` file here."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
