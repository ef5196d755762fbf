"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_frame
from venuerec.plans import queries
from venuerec.plans.duckdb_sql import STATEMENTS


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_duckdb(spark, sf001, name):
    got = getattr(queries, name)(spark, sf001)
    want = duckdb_frame(sf001, STATEMENTS[name])
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_duckdb_on_odd_rows(spark, odd_dir, name):
    got = getattr(queries, name)(spark, odd_dir)
    want = duckdb_frame(odd_dir, STATEMENTS[name])
    assert_same_rows(got, want)
