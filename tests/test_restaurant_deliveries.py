"""Review texts are joined with few restaurants where they are read."""

from __future__ import annotations

from tests.compare import normalise_rows
from venuerec.operators import curation
from venuerec.sources.tables import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_few_restaurants_leave_review_texts_in_place(spark, sf001, monkeypatch):
    business, review = load(spark, sf001, "business"), load(spark, sf001, "review")
    monkeypatch.setattr(curation, "LOOKUP_ROWS", 1_000_000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were too large by its size on disk
    try:
        assert "Exchange hashpartitioning" not in _plan(curation.restaurant_deliveries(business, review))
        few = curation.curate_restaurant_reviews(business, review).collect()
        monkeypatch.setattr(curation, "LOOKUP_ROWS", 0)
        shuffled = [curation.curate_restaurant_reviews(business, review, hot_key_rows=n).collect() for n in (None, 50)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [normalise_rows(rows) for rows in shuffled] == [normalise_rows(few)] * 2
