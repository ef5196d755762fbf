"""Opinions are paired where review texts are read."""

from __future__ import annotations

from tests.compare import normalise_rows
from venuerec.operators import aspects
from venuerec.sources.tables import load, load_lexicon


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_need_no_sorted_word_rows(spark, sf0001):
    review, lexicon = load(spark, sf0001, "review"), load_lexicon(spark, sf0001)
    pairs = aspects.pair_opinions(review.unionByName(review), lexicon)
    plan = _plan(pairs)
    assert "Window" not in plan and plan.count("Exchange hashpartitioning") == 1
    once = aspects.pair_opinions_from_symbols(aspects.review_symbols(review, lexicon))
    assert normalise_rows(pairs.collect()) == normalise_rows(once.collect())
