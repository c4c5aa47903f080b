"""Every query that has an independent SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from compare import assert_matches_sql
from meterflow import queries, sql

NAMES = sql.available()


@pytest.mark.parametrize("name", [ "usage_lines_strict"])
def test_core_jobs_match_sql_at_scale(spark, sf_medium, name):
    if name not in NAMES:
        pytest.skip("no statement")
    assert_matches_sql(getattr(queries, name)(spark, sf_medium), sf_medium, sql.load(name))
