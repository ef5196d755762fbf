"""The Spark text pipeline against the row-at-a-time statement in ``brute_text``."""

from __future__ import annotations

import pytest

from tests import brute_text
from tests.compare import normalise_rows, spark_rows
from venuerec.plans import queries


@pytest.fixture(scope="module")
def brute(sf001):
    return brute_text.review_scores(sf001)


def test_lemmatize_tokens(spark, sf001, brute):
    lemmas, _, _, _ = brute
    got = normalise_rows(spark_rows(queries.lemmatize_tokens(spark, sf001)))
    want = normalise_rows([(rid, b, s, lem) for rid, (b, s, lem) in lemmas.items()])
    assert got == want


def test_aspect_sequences(spark, sf001, brute):
    _, seqs, _, _ = brute
    got = normalise_rows(spark_rows(queries.aspect_sequences(spark, sf001)))
    want = normalise_rows([(rid, i, sym, kind) for rid, seq in seqs.items() for i, (sym, kind) in enumerate(seq)])
    assert got == want


def test_pair_opinions(spark, sf001, brute):
    _, _, prs, _ = brute
    got = normalise_rows(spark_rows(queries.pair_opinions(spark, sf001)))
    want = normalise_rows([(rid, *p) for rid, pr in prs.items() for p in pr])
    assert len(got) == len(want)
    assert got == want


def test_review_aspect_scores(spark, sf001, brute):
    _, _, _, scores = brute
    got = normalise_rows(spark_rows(queries.review_aspect_scores(spark, sf001)))
    want = normalise_rows([(rid, b, s, *v) for rid, (b, s, v) in scores.items()])
    assert got == want


def test_aspect_profiles(spark, sf001, brute):
    _, _, _, scores = brute
    per_business = {}
    for _, (b, s, v) in scores.items():
        if b is None:
            continue
        per_business.setdefault(b, []).append((s, v))

    def mean(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    want = [(b, mean([s for s, _ in rows]), *[mean([v[i] for _, v in rows]) for i in range(4)])
            for b, rows in per_business.items()]
    got = normalise_rows(spark_rows(queries.aspect_profiles(spark, sf001)))
    assert got == normalise_rows(want)
