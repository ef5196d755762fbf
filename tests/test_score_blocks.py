"""Scores computed in blocks equal the plain sums, whatever the size of the blocks."""

from __future__ import annotations

import random

import pytest

from venuerec.operators import collaborative as cf
from venuerec.operators import score_blocks


@pytest.mark.parametrize("sizes", [(1, 1, 1, 1, 1), (3, 2, 7, 5, 4), (1000, 1000, 1000, 1000, 1000)])
def test_scores_do_not_depend_on_blocks(spark, monkeypatch, sizes):
    users, items, per_task, scores, products = sizes
    monkeypatch.setattr(score_blocks, "FULL_BLOCK", (users, items))
    monkeypatch.setattr(score_blocks, "TOP_BLOCK", (users, items))
    monkeypatch.setattr(score_blocks, "PAIRS_PER_TASK", per_task * 20)
    monkeypatch.setattr(score_blocks, "SCORES_AT_ONCE", scores)
    monkeypatch.setattr(score_blocks, "PRODUCTS_AT_ONCE", products)
    rnd = random.Random(5)
    n = {(f"u{rnd.randrange(9)}", rnd.randrange(12)): (rnd.randint(1, 2), rnd.randint(0, 9)) for _ in range(30)}
    ratings = spark.createDataFrame([(u, b, *v) for (u, b), v in n.items()],
                                    "user_id string, business_id long, n long, stars_sum long")
    co, total = {}, {}
    for (u, a), (na, _) in n.items():
        for (v, b), (nb, _) in n.items():
            if u == v:
                co[a, b] = co.get((a, b), 0) + na * nb
                total[a] = total.get(a, 0) + na * nb
    want = {}
    for (u, b), (_, s) in n.items():
        for (a, other), c in co.items():
            if other == b:
                want[u, a] = want.get((u, a), 0) + c * s
    want = {(u, a): s / total[a] for (u, a), s in want.items()}

    hot = cf.hot_ratings(ratings)
    pairs, totals = cf.item_cooccurrence(ratings, hot), cf.row_totals(ratings, hot)
    got = {(r.user_id, r.business_id): r.score for r in cf.predicted_scores(ratings, pairs, totals).collect()}
    assert got == want

    locations = spark.createDataFrame([(b, "Aville", "AA") for b in range(12)], "business_id long, city string, state string")
    homes = cf.home_location(ratings, locations, hot)
    unseen = {pair: s for pair, s in want.items() if pair not in n}
    got = cf.home_candidate_scores(ratings, pairs, totals, homes, locations, hot)
    assert {(r.user_id, r.business_id): r.score for r in got.collect()} == unseen
    best = cf.top_k_recommendations(cf.home_candidate_scores(ratings, pairs, totals, homes, locations, hot, 2), 2)
    assert ({(r.user_id, r.business_id) for r in best.collect()}
            == {(u, a) for u in {u for u, _ in unseen}
                for _, a in sorted(((s, a) for (v, a), s in unseen.items() if v == u), reverse=True)[:2]})
