"""Text scoring shuffles scores, not words, and scores a review as its pairs do."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from venuerec.operators import aspects
from venuerec.operators.lexicon import ASPECTS
from venuerec.sources.tables import load, load_lexicon


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_scores_are_shuffled(spark, sf0001):
    plan = _plan(aspects.score_reviews(load(spark, sf0001, "review"), load_lexicon(spark, sf0001)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Generate" not in plan and "Window" not in plan


def test_scores_are_the_means_of_the_pairs(spark):
    rnd = random.Random(3)
    words = [("aspect", a, None) for a in ASPECTS] + [("opinion", "good", 0.75), ("opinion", "odd", None), ("opinion", "bad", 0.125)]
    rows = [(f"r{i}", "b", rnd.randint(1, 5), [(p, *rnd.choice(words)) for p in range(rnd.randint(0, 12))])
            for i in range(1500)]
    symbols = spark.createDataFrame(rows, f"review_id string, business_id string, stars int, symbols {aspects.SYMBOLS_TYPE}")
    paired = defaultdict(list)
    for r in aspects.pair_opinions_from_symbols(symbols).collect():
        paired[r.review_id, r.aspect].append(r.score)
    got = {r.review_id: r for r in aspects.review_aspect_scores_from_symbols(symbols).collect()}
    assert len(got) == len(rows)
    for review_id, _, stars, _ in rows:
        for a in ASPECTS:
            scores = paired[review_id, a]
            assert got[review_id][a] == pytest.approx(stars * sum(scores) / len(scores) if scores else 0.0)
