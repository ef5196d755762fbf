"""Recommendations by what a user's reviews talk about, without reviewers in common."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuerec.operators import aspects
from venuerec.operators import collaborative as cf
from venuerec.operators.curation import curate_restaurants
from venuerec.operators.lexicon import ASPECTS
from venuerec.operators.ranking import top_k_per_group
from venuerec.session import materialize

USERS_PER_TASK = 2_000
USERS_AT_ONCE = 64


def aspect_weights(review: DataFrame, symbols: DataFrame) -> DataFrame:
    """Each user's share of food, environment, service and price in all aspects that their reviews mention."""
    counts = [F.size(F.filter("symbols", lambda s: (s["kind"] == "aspect") & (s["symbol"] == aspect))).alias(aspect)
              for aspect in ASPECTS]
    users = cf.rating_inputs(review).select("review_id", "user_id").dropDuplicates(["review_id"])
    totals = (symbols.select("review_id", *counts).join(users, "review_id")
              .groupBy("user_id").agg(*(F.sum(aspect).alias(aspect) for aspect in ASPECTS)))
    mentions = sum((F.col(aspect) for aspect in ASPECTS), F.lit(0))
    return totals.where(mentions > 0).select("user_id", *((F.col(aspect) / mentions).alias(aspect) for aspect in ASPECTS))


def _best_of_city(users: pa.Table, candidates: pa.Table) -> pa.Table:
    """The ``wanted`` best candidates of each user, ties to the larger id."""
    ids = np.array(candidates.column("business_id").to_pylist(), object)
    order = ids.argsort()[::-1]
    scores = [candidates.column(aspect).to_numpy()[order] for aspect in ASPECTS]
    weights, wanted = [users.column(aspect).to_numpy() for aspect in ASPECTS], users.column("wanted").to_numpy()
    who, which, how_much = [], [], []
    for at in range(0, len(users), USERS_AT_ONCE):
        part = slice(at, at + USERS_AT_ONCE)
        for user, row in enumerate(sum(w[part, None] * s for w, s in zip(weights, scores)), at):
            n = min(wanted[user], len(row))
            chosen = np.flatnonzero(row >= np.partition(row, len(row) - n)[len(row) - n]) if n else np.zeros(0, int)
            chosen = chosen[(-row[chosen]).argsort(kind="stable")][:n]
            who.append(np.full(len(chosen), user))
            which.append(order[chosen])
            how_much.append(row[chosen])
    none = np.zeros(0, np.int64)
    return pa.table({"user_id": users.column("user_id").take(pa.array(np.concatenate([none, *who]))),
                     "business_id": pa.array(ids[np.concatenate([none, *which])], pa.string()),
                     "score": np.concatenate([none.astype(float), *how_much])})


def recommend_by_aspects(business: DataFrame, review: DataFrame, lexicon: dict[str, DataFrame], k: int,
                         users_per_task: int = USERS_PER_TASK) -> DataFrame:
    """The ``k`` unseen home-city restaurants whose aspect scores fit each user's interests best.

    Every task scores a block of a city's users against the city's restaurants, so a
    large city takes many tasks.  A block lists as many more restaurants per user as the
    user has reviewed; these are then left out.
    """
    symbols = materialize(aspects.review_symbols(review, lexicon), "review-symbols")
    profiles = aspects.aspect_profiles_from_scores(aspects.review_aspect_scores_from_symbols(symbols))
    candidates = (cf.business_locations(curate_restaurants(business)).join(profiles, "business_id")
                  .select("city", "state", "business_id", *ASPECTS).dropna(subset=list(ASPECTS)))
    ratings = materialize(cf.rating_matrix(review), "rating-matrix")
    homes = cf.home_location(ratings, cf.business_locations(business), cf.hot_ratings(ratings))
    users = materialize(homes.join(aspect_weights(review, symbols), "user_id")
                        .join(ratings.groupBy("user_id").agg((F.count("*") + k).alias("wanted")), "user_id")
                        .select("city", "state", "user_id", "wanted", *ASPECTS), "aspect-weights")
    blocks = users.groupBy("city", "state").agg(F.ceil(F.count("*") / users_per_task).alias("blocks"))
    place = ["city", "state", "block"]
    dealt = users.join(blocks, place[:2]).withColumn("block", F.pmod(F.xxhash64("user_id"), F.col("blocks"))).drop("blocks")
    repeated = (candidates.join(blocks, place[:2])
                .withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).drop("blocks"))
    best = dealt.groupBy(*place).cogroup(repeated.groupBy(*place)).applyInArrow(
        _best_of_city, "user_id string, business_id string, score double")
    unseen = best.join(ratings.select("user_id", "business_id"), ["user_id", "business_id"], "left_anti")
    ranked = top_k_per_group(unseen, ["user_id"], [F.desc("score"), F.desc("business_id")], k, "rank")
    return ranked.select("user_id", "rank", "business_id", "score")
