"""Nearest places, aspect preferences and the learned models against brute force or held-out quality."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from venuerec.operators import prediction, preference
from venuerec.operators.lexicon import ASPECTS
from venuerec.operators.places import nearest_places
from venuerec.plans import queries
from venuerec.sources.tables import load, load_lexicon


def _km(a, b):
    (x, y), (u, v) = (map(math.radians, p) for p in (a, b))
    h = math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_nearest_places_equal_brute_force(spark):
    draw = np.random.default_rng(6)
    points = [*(draw.normal((48, 11), 0.05, (60, 2))), *(draw.normal((48.4, 11.5), 0.001, (15, 2))),
              (0, 180), (0, -180), (0.1, -179.9), (0, 179.9), (90, 0), (90, 120), (-90, 5), (-48, -169)] + [(48, 11)] * 14
    rows = [(f"b{i:03}", float(p[0]), float(p[1])) for i, p in enumerate(points)]
    frame = spark.createDataFrame(rows + [("far", 91.0, 0.0), ("nan", float("nan"), 0.0), ("null", None, 0.0)],
                                  "business_id string, latitude double, longitude double")
    got = defaultdict(list)
    for r in nearest_places(frame, 10).orderBy("business_id", "rank").collect():
        got[r.business_id].append((r.rank, r.nearby_id, r.distance_km))
    assert got.keys() == {r[0] for r in rows}
    for name, *at in rows:
        distances = {other: _km(at, p) for other, *p in rows if other != name}
        ranks, nearby, km = zip(*got[name])
        assert ranks == tuple(range(1, 11)) and len(set(nearby)) == 10
        assert np.allclose(km, sorted(distances.values())[:10], atol=1e-6)
        assert np.allclose(km, [distances[n] for n in nearby], atol=1e-6)
        same = [n for n, d in zip(nearby, km) if d == 0]
        assert same == sorted(same)
    assert nearest_places(frame.limit(4), 10).count() == 12


def test_aspect_preference_equals_brute_force(spark, sf001):
    review, business = load(spark, sf001, "review"), load(spark, sf001, "business")
    got = preference.recommend_by_aspects(business, review, load_lexicon(spark, sf001), 8, users_per_task=50).collect()
    mentions = {(r.review_id, r.symbol): r["count"] for r in queries.aspect_sequences(spark, sf001)
                .where("kind = 'aspect'").groupBy("review_id", "symbol").count().collect()}
    weight, seen = defaultdict(Counter), defaultdict(set)
    for r in review.dropDuplicates(["review_id"]).where("user_id is not null and business_id is not null and stars is not null").collect():
        seen[r.user_id].add(r.business_id)
        for aspect in ASPECTS:
            weight[r.user_id][aspect] += mentions.get((r.review_id, aspect), 0)
    restaurants = {r.business_id: (r.city, r.state) for r in business.where("categories like '%Restaurant%'").collect()}
    profiles = [r for r in queries.aspect_profiles(spark, sf001).collect()
                if r.business_id in restaurants and all(r[a] is not None for a in ASPECTS)]
    want = {}
    for home in queries.home_location(spark, sf001).collect():
        shares, total = weight[home.user_id], sum(weight[home.user_id].values())
        if total:
            scored = [(sum(shares[a] / total * p[a] for a in ASPECTS), p.business_id) for p in profiles
                      if restaurants[p.business_id] == (home.city, home.state) and p.business_id not in seen[home.user_id]]
            want |= {(home.user_id, i): pair for i, pair in enumerate(sorted(scored, reverse=True)[:8], 1)}
    assert {(r.user_id, r.rank) for r in got} == want.keys()
    assert all(math.isclose(r.score, want[r.user_id, r.rank][0], rel_tol=1e-9) for r in got)
    assert sum(r.business_id != want[r.user_id, r.rank][1] for r in got) < len(got) / 1000  # ties within rounding


def test_predicted_stars(spark, sf001, scratch_dir):
    review = load(spark, sf001, "review")
    rows = prediction.predict_latest_stars(review, f"{scratch_dir}/a").collect()
    error = spark.read.parquet(f"{scratch_dir}/a/error").first()
    assert error.error <= 1.05 * error.error_of_mean
    assert all(1 <= r.predicted_stars <= 5 for r in rows)
    latest, reviews = {}, Counter()
    for r in review.dropDuplicates(["review_id"]).collect():
        if r.user_id is not None and r.business_id is not None and r.stars and 1 <= r.stars <= 5:
            reviews[r.user_id] += 1
            latest[r.user_id] = max(latest.get(r.user_id, ("", "")), (r.date or "", r.review_id))
    assert {r.review_id for r in rows} == {latest[user][1] for user, n in reviews.items() if n > 1}
    # The held-out stars play no part, and the saved model can serve other pairs.
    held_out = spark.createDataFrame([(r.review_id,) for r in rows], "review_id string").withColumn("held", F.lit(1))
    changed = review.join(held_out, "review_id", "left").withColumn("stars", F.when(F.col("held") == 1, 1).otherwise(F.col("stars")))
    again = {r.review_id: r.predicted_stars for r in prediction.predict_latest_stars(changed, f"{scratch_dir}/b").collect()}
    assert all(math.isclose(again[r.review_id], r.predicted_stars, abs_tol=0.01) for r in rows)
    pairs = spark.createDataFrame([("nobody", "nowhere"), (rows[0].user_id, "nowhere")], "user_id string, business_id string")
    assert prediction.predict_stars(spark, f"{scratch_dir}/a/model", pairs).where("predicted_stars between 1 and 5").count() == 2


def test_recommendations_are_the_same_for_every_cap(spark, sf0001):
    want = sorted(map(tuple, queries.recommend_top_k_home(spark, sf0001).collect()))
    for cap in (1, 40):
        assert sorted(map(tuple, queries.recommend_top_k_capped(spark, sf0001, cap).collect())) == want
