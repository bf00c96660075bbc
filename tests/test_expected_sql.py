"""Every job that has expected SQL returns exactly the SQL's rows at sf0.01."""

from __future__ import annotations

import pytest

from shelfwise.plans import warehouse as wh
from shelfwise.plans.sql import load_expected_sql

from .compare import assert_same

SQL = load_expected_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in SQL if hasattr(wh, f"run_{n}")))
def test_job_matches_expected_sql(spark, data_root, name, folder):
    location = f"{data_root}/{folder}"
    result = getattr(wh, f"run_{name}")(spark, location)
    assert_same(result, SQL[name], location)
