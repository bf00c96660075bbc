"""Load, merge and correction jobs return exactly their expected SQL's rows."""

from __future__ import annotations

import pytest

from shelfwise.plans import maintenance as jobs
from shelfwise.plans.sql import load_expected_sql

from .compare import assert_same

SQL = load_expected_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in SQL if hasattr(jobs, f"run_{n}")))
def test_maintenance_job_matches_expected_sql(spark, data_root, name, folder):
    location = f"{data_root}/{folder}"
    result = getattr(jobs, f"run_{name}")(spark, location)
    assert_same(result, SQL[name], location)
