"""Item-based collaborative filtering over review data.

Notation: ``n(u,i)`` counts user u's distinct reviews of business i and
``s(u,i)`` sums their stars (repeat reviews accumulate).

* co-occurrence   C(a,b) = sum_u n(u,a) * n(u,b)     (diagonal included)
* row total       T(a)   = sum_b C(a,b) = sum_u n(u,a) * N(u),  N(u) = sum_i n(u,i)
* weight          W(a,b) = C(a,b) / T(a)
* score           p(u,a) = sum_b C(a,b) * s(u,b) / T(a)

Scores are computed as an exact integer numerator divided once by T(a), so
ties rank the same on any partitioning.  ``T`` comes from the rating matrix
and the per-user totals, not from the (much larger) pair table.

Personal recommendations keep, for each user, the best unseen businesses in
the user's home city.  The home filter is applied *inside* the scoring join
(ratings are joined to co-occurrence edges on the rated business and on the
candidate's location) so pairs outside the home city are never produced.

Pairs far outnumber the reviews, so batch jobs pair numbers that stand for the
business ids (``Numbered``), and scores are computed in blocks (``score_blocks``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuerec.operators.ranking import dense_row_ids, top_k_per_group
from venuerec.operators.score_blocks import block_scores
from venuerec.operators.skew import DEFAULT_HOT_KEY_ROWS, hot_keys, salted_join
from venuerec.session import lookup_table, materialize


def rating_inputs(review: DataFrame) -> DataFrame:
    """Review rows usable for filtering: non-null user, business and stars."""
    return (review
            .select("review_id", "user_id", "business_id", F.col("stars").cast("int").alias("stars"))
            .where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
                   & F.col("stars").isNotNull()))


def rating_matrix(review: DataFrame) -> DataFrame:
    """The sparse user x business matrix: ``n`` reviews and ``stars_sum`` per pair.

    Copies of a review carry the same user and business, so hashing on
    (user, business) lets the de-duplication and the pair aggregate share a
    single shuffle.  Hashing on both columns also spreads a hot business
    (over its users) and a hot user (over their businesses).
    """
    rows = rating_inputs(review).repartition("user_id", "business_id")
    distinct = rows.dropDuplicates(["user_id", "business_id", "review_id"])
    return (distinct.groupBy("user_id", "business_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").cast("long").alias("stars_sum")))


def interaction_lists(review: DataFrame, by: str) -> DataFrame:
    """Per user (``by="user"``) or per business (``by="business"``) the full review list.

    Entries are (other id, stars) sorted ascending; repeat reviews are kept.
    """
    rows = rating_inputs(review).dropDuplicates(["review_id"])
    if by == "user":
        key, other, name = "user_id", "business_id", "history"
    elif by == "business":
        key, other, name = "business_id", "user_id", "reviewers"
    else:
        raise ValueError("by must be 'user' or 'business'")
    entry = F.struct(F.col(other).alias(other), F.col("stars").alias("stars"))
    return (rows.groupBy(key)
            .agg(F.count(F.lit(1)).alias("reviews"), F.sort_array(F.collect_list(entry)).alias(name)))


@dataclass
class Numbered:
    """A rating matrix whose business_id is a number, and the (business_id, number) table behind it."""

    ratings: DataFrame
    items: DataFrame

    def encode(self, df: DataFrame) -> DataFrame:
        """``df`` with numbers for business ids; rows of businesses without ratings drop."""
        return (df.join(self.items, "business_id")
                .select(*[F.col("number").alias(c) if c == "business_id" else F.col(c) for c in df.columns]))

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """``df`` with business ids for the numbers of ``columns``."""
        for column in columns:
            names = self.items.select(F.col("number").alias(column), F.col("business_id").alias("_id"))
            df = (df.join(names, column)
                  .select(*[F.col("_id").alias(c) if c == column else F.col(c) for c in df.columns]))
        return df


def numbered(ratings: DataFrame) -> Numbered:
    """Replace the business ids of a rating matrix by numbers in the same order, so ties rank the same."""
    items = lookup_table(dense_row_ids(ratings.select("business_id").distinct(), [F.asc("business_id")], "number"),
                         "business-numbers")
    return Numbered(materialize(Numbered(ratings, items).encode(ratings), "numbered-ratings"), items)


@dataclass
class HotRatings:
    """The users and businesses whose joins are split over several tasks (see ``skew.hot_keys``)."""

    users: DataFrame | None
    items: DataFrame | None


def hot_ratings(ratings: DataFrame, hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> HotRatings:
    """Hot keys of a rating matrix: users by the pairs their history makes, businesses by their rows."""
    return HotRatings(hot_keys(ratings, "user_id", hot_key_rows, self_join=True),
                      hot_keys(ratings, "business_id", hot_key_rows))


def user_totals(ratings: DataFrame) -> DataFrame:
    """N(u): all of a user's counted reviews."""
    return ratings.groupBy("user_id").agg(F.sum("n").alias("user_reviews"))


def row_totals(ratings: DataFrame, hot: HotRatings) -> DataFrame:
    """T(a) = sum_u n(u,a) * N(u), which equals the row sum of the co-occurrence matrix.

    Very active users' rows are split over several tasks in the join with the
    per-user totals.
    """
    return (salted_join(ratings, user_totals(ratings), ["user_id"], "user_id", hot.users,
                        salt_from="business_id")
            .groupBy(F.col("business_id").alias("item_a"))
            .agg(F.sum(F.col("n") * F.col("user_reviews")).alias("row_total")))


def item_cooccurrence(ratings: DataFrame, hot: HotRatings) -> DataFrame:
    """C(a,b) for every ordered pair reviewed by a common user, diagonal included.

    C(a,b) = C(b,a), so each pair is made and shuffled in one order only and
    turned round after it has been summed.  Users with very long histories are
    split: their rows on one side are salted by business and the other side
    repeated once per salt, so no task has to produce one user's whole
    quadratic pair set.
    """
    left = ratings.select("user_id", F.col("business_id").alias("item_a"), F.col("n").alias("n_a"))
    right = ratings.select("user_id", F.col("business_id").alias("item_b"), F.col("n").alias("n_b"))
    pairs = salted_join(left, right, ["user_id"], "user_id", hot.users, salt_from="item_a",
                        also=F.col("item_a") <= F.col("item_b"))
    return both_orders(pairs.groupBy("item_a", "item_b").agg(F.sum(F.col("n_a") * F.col("n_b")).alias("co_count")))


def both_orders(pairs: DataFrame) -> DataFrame:
    """Every (item_a, item_b, co_count), and again with the items exchanged where they differ."""
    as_is = F.struct("item_a", "item_b")
    turned = F.struct(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"))
    orders = F.when(F.col("item_a") == F.col("item_b"), F.array(as_is)).otherwise(F.array(as_is, turned))
    return pairs.select(F.explode(orders).alias("p"), "co_count").select("p.item_a", "p.item_b", "co_count")


def cooccurrence_weights(co: DataFrame, totals: DataFrame) -> DataFrame:
    """Row-normalised co-occurrence W(a,b) = C(a,b) / T(a)."""
    return (co.join(lookup_table(totals, "row-totals"), "item_a")
            .withColumn("weight", F.col("co_count").cast("double") / F.col("row_total").cast("double"))
            .select("item_a", "item_b", "co_count", "row_total", "weight"))


def predicted_scores(ratings: DataFrame, co: DataFrame, totals: DataFrame) -> DataFrame:
    """p(u,a) for every user and every business co-occurring with one they rated."""
    def everywhere(count: str) -> Column:  # 0 in every row; a join on a literal would become a nested loop
        return F.least(F.col(count), F.lit(0)).alias("place")

    rated = ratings.select("user_id", F.col("business_id").alias("item_b"), "stars_sum", everywhere("n"))
    edges = (co.join(lookup_table(totals, "row-totals"), "item_a")
             .select("item_a", "item_b", "co_count", "row_total", everywhere("co_count")))
    return block_scores(rated, edges, ratings.select("user_id", everywhere("n")).distinct(),
                        ratings.select("business_id", everywhere("n")).distinct(), ["place"], unseen=False)


def business_locations(business: DataFrame) -> DataFrame:
    """Business id with city and state, as stored; rows missing either are dropped."""
    return (business.select("business_id", "city", "state")
            .where(F.col("business_id").isNotNull() & F.col("city").isNotNull() & F.col("state").isNotNull()))


def home_location(ratings: DataFrame, locations: DataFrame, hot: HotRatings) -> DataFrame:
    """Each user's most-reviewed (city, state), one vote per review.

    Ties go to the smallest ``city || state``, then the smallest city.  The
    per-user choice is a ``min`` over a struct, so it aggregates partially
    before the shuffle.  Very popular businesses are split over
    several tasks in the join with their locations.
    """
    votes = (salted_join(ratings, locations, ["business_id"], "business_id", hot.items, salt_from="user_id")
             .groupBy("user_id", "city", "state").agg(F.sum("n").alias("votes")))
    best = F.min(F.struct((-F.col("votes")).alias("neg_votes"),
                          F.concat("city", "state").alias("key"),
                          F.col("city").alias("city"), F.col("state").alias("state")))
    return (votes.groupBy("user_id").agg(best.alias("b"))
            .select("user_id", "b.city", "b.state", (-F.col("b.neg_votes")).alias("votes")))


def home_candidate_scores(ratings: DataFrame, co: DataFrame, totals: DataFrame, homes: DataFrame,
                          locations: DataFrame, hot: HotRatings, k: int | None = None) -> DataFrame:
    """Scores of unseen businesses in each user's home city; with ``k``, at least each user's ``k`` best.

    Equal to filtering ``predicted_scores`` by home and unseen, but pairs
    outside the home city are never produced, and each edge already carries its
    row total T(a).  "Seen" needs no anti-join: C(a,a) > 0 for every business a
    user reviewed, so a reviewed home-city candidate always meets the user's own
    rating of it (an edge with item_b = item_a).
    """
    rated = (salted_join(ratings, homes.select("user_id", "city", "state"), ["user_id"], "user_id", hot.users,
                         salt_from="business_id")
             .select("user_id", F.col("business_id").alias("item_b"), "stars_sum", "city", "state"))
    candidates = locations.withColumnRenamed("business_id", "item_a").join(totals, "item_a")
    edges = (co.join(lookup_table(candidates, "candidates"), "item_a")
             .select("item_a", "item_b", "co_count", "row_total", "city", "state"))
    return block_scores(rated, edges, homes, locations, ["city", "state"], k)


def recommend_from_matrices(ratings: DataFrame, co: DataFrame, business: DataFrame, k: int,
                            hot: HotRatings | None = None, users: DataFrame | None = None) -> DataFrame:
    """Top-k home-city recommendations from a given rating matrix and co-occurrence matrix.

    Only the users of ``users`` (user_id, without repeats) are scored; all are when it is None.
    """
    hot = hot or hot_ratings(ratings)
    locations = business_locations(business)
    own = ratings if users is None else salted_join(ratings, users, ["user_id"], "user_id", hot.users,
                                                    salt_from="business_id", how="left_semi")
    candidates = home_candidate_scores(own, co, row_totals(ratings, hot), home_location(own, locations, hot),
                                       locations, hot, k)
    return top_k_recommendations(candidates, k)


def cooccurrence_change(before: DataFrame, after: DataFrame, hot: HotRatings) -> DataFrame:
    """C(after) - C(before) for the users present in either matrix, non-zero pairs only.

    ``before`` and ``after`` are rating matrices (user_id, business_id, n)
    restricted to the users whose histories changed, so the work is
    quadratic only in those users' histories.
    """
    def pairs(m: DataFrame, sign: int) -> DataFrame:
        left = m.select("user_id", F.col("business_id").alias("item_a"), F.col("n").alias("n_a"))
        right = m.select("user_id", F.col("business_id").alias("item_b"), F.col("n").alias("n_b"))
        joined = salted_join(left, right, ["user_id"], "user_id", hot.users, salt_from="item_a",
                             also=F.col("item_a") <= F.col("item_b"))
        return joined.select("item_a", "item_b", (F.lit(sign) * F.col("n_a") * F.col("n_b")).alias("d"))
    return both_orders(pairs(after, 1).unionByName(pairs(before, -1))
                       .groupBy("item_a", "item_b").agg(F.sum("d").alias("co_count"))
                       .where(F.col("co_count") != 0))


def top_k_recommendations(candidates: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` highest scores; ties go to the larger business_id."""
    best = top_k_per_group(candidates, ["user_id"], [F.desc("score"), F.desc("business_id")], k)
    return best.select("user_id", "business_id", F.col("score").alias("predicted_stars"))


def recommend_top_k_home(review: DataFrame, business: DataFrame, k: int = 8,
                         hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS, users: DataFrame | None = None) -> DataFrame:
    """The k best unseen businesses in each user's home city, by item-based CF.

    With ``users`` (user_id, without repeats), only these are scored, from everybody's reviews.
    The rating matrix feeds five later steps, so it is written once as a
    table under the checkpoint folder and read back.
    """
    if k <= 0:
        return review.sparkSession.createDataFrame(
            [], "user_id string, business_id string, predicted_stars double")
    return recommend_from_ratings(materialize(rating_matrix(review), "rating-matrix"), business, k, hot_key_rows, users)


def recommend_from_ratings(ratings: DataFrame, business: DataFrame, k: int,
                           hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS, users: DataFrame | None = None) -> DataFrame:
    """``recommend_top_k_home`` from a rating matrix that is written already."""
    known = numbered(ratings)
    hot = hot_ratings(known.ratings, hot_key_rows)
    places = known.encode(business.select("business_id", "city", "state"))
    recs = recommend_from_matrices(known.ratings, item_cooccurrence(known.ratings, hot), places, k, hot, users)
    return known.decode(recs, "business_id")


def similar_items(ratings: DataFrame, items: DataFrame, n: int = 10,
                  hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """For each item of ``items``, the ``n`` other items of ``items`` with the highest weight.

    Only ratings of ``items`` are paired; the row totals that weigh the pairs
    come from all ratings.
    """
    hot = hot_ratings(ratings, hot_key_rows)
    chosen = salted_join(ratings, items.select("business_id").distinct(), ["business_id"], "business_id", hot.items,
                         salt_from="user_id", how="left_semi")
    pairs = cooccurrence_weights(item_cooccurrence(chosen, hot).where("item_a != item_b"), row_totals(ratings, hot))
    ranked = top_k_per_group(pairs, ["item_a"], [F.desc("weight"), F.asc("item_b")], n, rank_col="rank")
    return ranked.select(F.col("item_a").alias("business_id"), F.col("rank").cast("int"),
                         F.col("item_b").alias("similar_id"), "weight", "co_count")


def holdout_quality(review: DataFrame, business: DataFrame, k: int = 8,
                    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Hit rate of home-city recommendations against each user's latest review.

    For every user with at least two usable reviews (non-null user, business,
    stars and date), the latest one (largest date, then review_id) is held
    out; recommendations are computed from all other reviews, and a user is a
    hit when the held-out business is among their ``k`` recommendations.
    Businesses a user knows are never recommended, so a user whose latest review
    is of a business they reviewed before is counted in ``repeat_visits`` only.
    Results are per home city (computed on the training reviews): users
    evaluated, users served with any recommendation, hits and hit rate.  The
    latest review is chosen with ``max_by``, which aggregates partially, so a
    very active user never needs all their rows in one task.
    """
    usable = (review.select("review_id", "user_id", "business_id", F.col("stars").cast("int").alias("stars"), "date")
              .where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
                     & F.col("stars").isNotNull() & F.col("date").isNotNull())
              .dropDuplicates(["review_id"]))
    latest = (usable.groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("reviews"),
                   F.max_by(F.struct("review_id", "business_id"), F.struct("date", "review_id")).alias("h"))
              .where(F.col("reviews") >= 2)
              .select("user_id", F.col("h.review_id").alias("held_review"), F.col("h.business_id").alias("held_business")))
    training = usable.join(latest.select(F.col("held_review").alias("review_id")), "review_id", "left_anti")
    ratings = materialize(rating_matrix(training), "holdout-ratings")
    hot = hot_ratings(ratings, hot_key_rows)
    homes = home_location(ratings, business_locations(business), hot)
    recs = recommend_from_ratings(ratings, business, k, hot_key_rows)
    known = (ratings.select("user_id", F.col("business_id").alias("held_business"))
             .join(latest, ["user_id", "held_business"], "left_semi")
             .select("user_id").withColumn("repeat", F.lit(True)))
    served = recs.select("user_id").distinct().withColumn("served", F.lit(True))
    hits = (recs.select("user_id", F.col("business_id").alias("held_business"))
            .join(latest.select("user_id", "held_business"), ["user_id", "held_business"], "left_semi")
            .select("user_id").distinct().withColumn("hit", F.lit(True)))
    evaluated = (latest.join(homes.select("user_id", "city", "state"), "user_id")
                 .join(known, "user_id", "left").join(served, "user_id", "left").join(hits, "user_id", "left"))
    first_visit = F.col("repeat").isNull()
    return (evaluated.groupBy("city", "state")
            .agg(F.count_if(first_visit).alias("evaluated"),
                 F.count_if(first_visit & F.col("served")).alias("served"),
                 F.count("hit").alias("hits"),
                 F.count("repeat").alias("repeat_visits"))
            .withColumn("hit_rate", F.try_divide("hits", "evaluated")))
