"""Co-occurrence sums each pair of businesses once and returns it in both orders."""

from __future__ import annotations

import re

from venuerec.operators import collaborative as cf


def test_businesses_are_paired_in_one_order(spark):
    ratings = spark.createDataFrame([("u", 1, 1, 5), ("u", 2, 2, 5), ("v", 2, 1, 5)],
                                    "user_id string, business_id long, n long, stars_sum long")
    pairs = cf.item_cooccurrence(ratings, cf.hot_ratings(ratings))
    assert sorted(map(tuple, pairs.collect())) == [(1, 1, 1), (1, 2, 2), (2, 1, 2), (2, 2, 5)]
    assert re.search(r"item_a#\d+L? <= item_b#", pairs._jdf.queryExecution().executedPlan().toString())
