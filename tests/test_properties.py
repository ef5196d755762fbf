"""Randomised checks of pairing and collaborative filtering against direct Python statements."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from venuerec.operators import aspects
from venuerec.operators import collaborative as cf
from venuerec.sources.tables import BUSINESS_SCHEMA, REVIEW_SCHEMA


def _greedy(seq):
    """The pairing rule run literally: mentions left to right, nearest unused, ties to the right."""
    mentions = [i for i, (kind, _, _) in enumerate(seq) if kind == "aspect"]
    used, out = set(), []
    for j, m in enumerate(mentions):
        lo = mentions[j - 1] if j else -1
        hi = mentions[j + 1] if j + 1 < len(mentions) else len(seq)
        best = None
        for i in range(lo + 1, hi):
            kind, _, score = seq[i]
            if kind == "opinion" and score is not None and i not in used:
                if best is None or abs(i - m) <= abs(best - m):
                    best = i
        if best is not None:
            used.add(best)
            out.append((m, seq[m][1], best, seq[best][1], seq[best][2]))
    return out


def test_pairing_matches_greedy_rule(spark):
    rnd = random.Random(11)
    reviews = []
    for r in range(3000):
        seq = []
        for _ in range(rnd.randint(0, 14)):
            roll = rnd.random()
            if roll < 0.35:
                seq.append(("aspect", rnd.choice(["food", "service", "price", "environment"]), None))
            elif roll < 0.8:
                seq.append(("opinion", f"w{rnd.randint(0, 5)}", rnd.choice([0.0, 0.25, 0.5, 1.0])))
            else:
                seq.append(("opinion", "x", None))
        reviews.append((f"r{r}", seq))
    rows = [(rid, "b", 4, [(i, kind, sym, score) for i, (kind, sym, score) in enumerate(seq)]) for rid, seq in reviews]
    symbols = spark.createDataFrame(
        rows, "review_id string, business_id string, stars int, "
              "symbols array<struct<tpos:int,kind:string,symbol:string,score:double>>")
    got = sorted(tuple(r) for r in aspects.pair_opinions_from_symbols(symbols).collect())
    want = sorted((rid, *p) for rid, seq in reviews for p in _greedy(seq))
    assert got == want


def _brute_recommend(reviews, places, k):
    rows = {}
    for rid, u, b, s in reviews:
        if u is not None and b is not None and s is not None:
            rows[rid] = (u, b, s)
    n, st = defaultdict(int), defaultdict(int)
    for u, b, s in rows.values():
        n[(u, b)] += 1
        st[(u, b)] += s
    items = defaultdict(dict)
    for (u, b), c in n.items():
        items[u][b] = c
    co = defaultdict(int)
    for u, its in items.items():
        for a, na in its.items():
            for b, nb in its.items():
                co[(a, b)] += na * nb
    total = defaultdict(int)
    for (a, _), c in co.items():
        total[a] += c
    recs = []
    for u, its in items.items():
        votes = defaultdict(int)
        for b, c in its.items():
            if b in places:
                votes[places[b]] += c
        if not votes:
            continue
        home = min(votes, key=lambda cs: (-votes[cs], cs[0] + cs[1], cs[0]))
        scores = {}
        for (a, b), c in co.items():
            if b in its and a not in its and places.get(a) == home:
                scores[a] = scores.get(a, 0) + c * st[(u, b)]
        ranked = sorted(((num / total[a], a) for a, num in scores.items()), reverse=True)[:k]
        recs += [(u, a, score) for score, a in ranked]
    return recs, co, total


@pytest.mark.parametrize("partitions", ["3", "11"])
def test_recommendations_match_brute_force(spark, partitions):
    rnd = random.Random(int(partitions))
    cities = [("Aville", "AA"), ("Bville", "BB"), ("aville", "AA"), ("Cville", None)]
    places = {f"b{i}": rnd.choice(cities) for i in range(18)}
    reviews, n = [], 0
    for u in range(40):
        for _ in range(rnd.randint(1, 9)):
            n += 1
            b = rnd.choice(list(places) + ["ghost"]) if rnd.random() > 0.03 else None
            stars = rnd.choice([0, 1, 2, 3, 4, 5, None])
            reviews.append((f"r{n}", f"u{u}" if rnd.random() > 0.02 else None, b, stars))
    reviews += reviews[:5]
    business = spark.createDataFrame(
        [(b, "n", None, "a", c, s, "p", 0.0, 0.0, 3.0, 1, 1, "Restaurants", None) for b, (c, s) in places.items()],
        BUSINESS_SCHEMA)
    review = spark.createDataFrame([(rid, u, b, s, "2020-01-01", "t", 0, 0, 0) for rid, u, b, s in reviews], REVIEW_SCHEMA)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = sorted((r.user_id, r.business_id, round(r.predicted_stars, 12))
                     for r in cf.recommend_top_k_home(review, business, 3, hot_key_rows=4).collect())
        ratings = cf.rating_matrix(review)
        co_rows = cf.item_cooccurrence(ratings, cf.hot_ratings(ratings, hot_key_rows=4)).collect()
        plain = cf.hot_ratings(ratings, hot_key_rows=None)
        weights = cf.cooccurrence_weights(cf.item_cooccurrence(ratings, plain), cf.row_totals(ratings, plain))
        row_sums = weights.groupBy("item_a").agg(F.sum("weight").alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    clean = [(rid, u, b, s) for rid, u, b, s in reviews]
    want_recs, want_co, _ = _brute_recommend(clean, {b: cs for b, cs in places.items() if cs[1] is not None}, 3)
    assert got == sorted((u, a, round(s, 12)) for u, a, s in want_recs)
    co = {(r.item_a, r.item_b): r.co_count for r in co_rows}
    assert co == dict(want_co)
    assert all(co[(b, a)] == c for (a, b), c in co.items())
    assert all(abs(r.s - 1.0) < 1e-9 for r in row_sums)
