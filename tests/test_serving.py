"""Serving tables against DuckDB statements fed with the same aspect profiles."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_frame
from venuerec.plans import duckdb_sql, queries
from venuerec.sources.tables import load


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_serving_table(spark, folder):
    sf001 = folder
    profiles = queries.aspect_profiles(spark, sf001).toPandas()
    want = duckdb_frame(sf001, duckdb_sql.SERVING_TABLE_GIVEN_PROFILES_SQL, {"profiles": profiles})
    assert_same_rows(queries.serving_table(spark, sf001), want)


def test_serving_table_curated(spark, folder):
    sf001 = folder
    profiles = queries.restaurant_aspect_profiles(spark, sf001).toPandas()
    want = duckdb_frame(sf001, duckdb_sql.SERVING_TABLE_CURATED_GIVEN_PROFILES_SQL, {"profiles": profiles})
    assert_same_rows(queries.serving_table_curated(spark, sf001), want)
