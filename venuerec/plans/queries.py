"""Named queries over a data folder.

Each function takes a session and the folder that holds the input tables
(``<folder>/<table>.parquet``) and returns the result as a DataFrame.  Queries
whose job writes files as part of its work write them under a fresh folder in
the session's checkpoint area and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec.operators import aspects
from venuerec.operators import collaborative as cf
from venuerec.operators import curation
from venuerec.operators import lexicon as lx
from venuerec.operators import history, places, prediction, preference, reach
from venuerec.operators.ranking import dense_row_ids
from venuerec.plans import jobs
from venuerec.session import materialize, new_run_dir
from venuerec.streaming import sessions
from venuerec.sources.tables import load, load_lexicon

RECOMMENDATIONS_PER_USER = 8
HISTORY_ROWS_AT_ONCE = 1_000


def _review(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "review")


def _business(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "business")


# ---------------------------------------------------------------- curation

def curate_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants with every column, written as one JSON-lines file and read back."""
    out = new_run_dir(spark, "restaurants")
    return jobs.curate_restaurants_job(spark, _business(spark, data_dir), out)


def curate_restaurant_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant reviews tagged with the restaurant's city, written as JSON lines and read back."""
    out = new_run_dir(spark, "restaurant-reviews")
    return jobs.curate_restaurant_reviews_job(spark, _business(spark, data_dir), _review(spark, data_dir), out)


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review once; the de-duplicated table is written as Parquet and read back."""
    out = new_run_dir(spark, "reviews-deduped")
    return jobs.dedupe_reviews_job(spark, _review(spark, data_dir), out)


def business_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per business and category item (trimmed, case kept), for cuisine filters."""
    return curation.business_categories(_business(spark, data_dir))


# ------------------------------------------------- collaborative filtering

def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating matrix, written once for the several steps that read it."""
    return materialize(cf.rating_matrix(_review(spark, data_dir)), "rating-matrix")


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and star sum for every (user, business) pair that has usable reviews."""
    return cf.rating_matrix(_review(spark, data_dir))


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's reviewed businesses with stars, sorted, repeat reviews kept."""
    return cf.interaction_lists(_review(spark, data_dir), by="user")


def business_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's reviewers with stars, sorted, repeat reviews kept."""
    return cf.interaction_lists(_review(spark, data_dir), by="business")


def item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two businesses share reviewers, weighted by review counts, diagonal included."""
    known = cf.numbered(_ratings(spark, data_dir))
    return known.decode(cf.item_cooccurrence(known.ratings, cf.hot_ratings(known.ratings)), "item_a", "item_b")


def cooccurrence_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurrence divided by its row total: the weight one business gives another."""
    known = cf.numbered(_ratings(spark, data_dir))
    ratings, hot = known.ratings, cf.hot_ratings(known.ratings)
    return known.decode(cf.cooccurrence_weights(cf.item_cooccurrence(ratings, hot), cf.row_totals(ratings, hot)),
                        "item_a", "item_b")


def predicted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's affinity for every business co-occurring with one they reviewed."""
    known = cf.numbered(_ratings(spark, data_dir))
    ratings, hot = known.ratings, cf.hot_ratings(known.ratings)
    return known.decode(
        cf.predicted_scores(ratings, cf.item_cooccurrence(ratings, hot), cf.row_totals(ratings, hot)), "business_id")


def home_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most-reviewed (city, state), with its vote count."""
    ratings = _ratings(spark, data_dir)
    return cf.home_location(ratings, cf.business_locations(_business(spark, data_dir)), cf.hot_ratings(ratings))


def home_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the unseen businesses in each user's home city, before the top-k cut."""
    known = cf.numbered(_ratings(spark, data_dir))
    ratings, hot = known.ratings, cf.hot_ratings(known.ratings)
    locations = known.encode(cf.business_locations(_business(spark, data_dir)))
    return known.decode(
        cf.home_candidate_scores(ratings, cf.item_cooccurrence(ratings, hot), cf.row_totals(ratings, hot),
                                 cf.home_location(ratings, locations, hot), locations, hot), "business_id")


def recommend_top_k_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 8 home-city recommendations per user, written as headerless CSV and read back."""
    out = new_run_dir(spark, "recommendations")
    return jobs.recommend_job(spark, _review(spark, data_dir), _business(spark, data_dir),
                              RECOMMENDATIONS_PER_USER, out)


def recommend_top_k_capped(spark: SparkSession, data_dir: str, cap: int = HISTORY_ROWS_AT_ONCE) -> DataFrame:
    """The 8-per-user recommendations, with at most about ``cap`` rows of a long history joined in one task.

    What exceeds the cap goes to further tasks, so the result is that of any other cap.
    """
    return cf.recommend_top_k_home(_review(spark, data_dir), _business(spark, data_dir), RECOMMENDATIONS_PER_USER,
                                   hot_key_rows=cap).select("user_id", "business_id", "predicted_stars")


def number_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 8-per-user recommendations numbered 1..N in a fixed order for bulk loading."""
    recs = cf.recommend_top_k_home(_review(spark, data_dir), _business(spark, data_dir),
                                   RECOMMENDATIONS_PER_USER)
    numbered = dense_row_ids(recs, [F.asc("user_id"), F.desc("predicted_stars"), F.desc("business_id")])
    return numbered.select("id", "user_id", "business_id", "predicted_stars")


def similar_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each restaurant, the ten restaurants its reviewers weigh highest ('people also liked')."""
    ratings = _ratings(spark, data_dir)
    return cf.similar_items(ratings, curation.curate_restaurants(_business(spark, data_dir)), 10)


def recommend_restaurants_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate, hand the curated tables on as JSON lines, then recommend 8 per user."""
    out = new_run_dir(spark, "restaurant-recommendations")
    return jobs.restaurant_recommendations_job(spark, _business(spark, data_dir), _review(spark, data_dir),
                                               RECOMMENDATIONS_PER_USER, out)


def recommendation_holdout_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per home city, how often a user's latest review is among 8 recommendations made without it."""
    return cf.holdout_quality(_review(spark, data_dir), _business(spark, data_dir), RECOMMENDATIONS_PER_USER)


def recommendation_csv_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations written as headerless CSV and read back by position."""
    out = new_run_dir(spark, "recommendation-handoff")
    recs = cf.recommend_top_k_home(_review(spark, data_dir), _business(spark, data_dir),
                                   RECOMMENDATIONS_PER_USER)
    return jobs.hand_off_recommendations(spark, recs, out)


def recommend_by_aspect_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, the 8 unseen home-city restaurants that are best at what the user writes about."""
    return preference.recommend_by_aspects(_business(spark, data_dir), _review(spark, data_dir),
                                           _lexicon(spark, data_dir), RECOMMENDATIONS_PER_USER)


def predict_user_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest review with the stars that a model trained without it predicts."""
    return prediction.predict_latest_stars(_review(spark, data_dir), new_run_dir(spark, "star-model"))


def nearest_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each restaurant, the ten nearest others, however their city is spelled."""
    return places.nearest_places(curation.curate_restaurants(_business(spark, data_dir)), 10)


# ------------------------------------------------------------ text, lexicon

def _lexicon(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return load_lexicon(spark, data_dir)


def review_letter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's lower-case runs of a-z, in order."""
    return aspects.review_letter_tokens(_review(spark, data_dir))


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's letter tokens without English stop words."""
    return aspects.review_tokens(_review(spark, data_dir))


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's tokens replaced by lexicon base forms; unknown words dropped."""
    lexicon = {name: load(spark, data_dir, name) for name in ("lex_sense", "lex_exception")}
    return aspects.lemmatize_tokens(_review(spark, data_dir), lexicon)


def word_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lexicon lemma classed as aspect noun, opinion word or other."""
    lex = _lexicon(spark, data_dir)
    return lx.word_classes(lex["lex_sense"], lex["lex_tag"])


def hypernym_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each noun synset's ancestors along last-listed parents, with their head words."""
    lex = _lexicon(spark, data_dir)
    return lx.hypernym_ancestors(lex["lex_sense"], lex["lex_synset"], lex["lex_hypernym"])


def noun_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aspect (food, environment, service, price) of each aspect noun."""
    lex = _lexicon(spark, data_dir)
    return lx.noun_aspects(lex["lex_sense"], lex["lex_tag"], lex["lex_synset"], lex["lex_hypernym"])


def opinion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positive score of each word that can serve as an opinion."""
    lex = _lexicon(spark, data_dir)
    return lx.opinion_scores(lex["lex_sense"], lex["lex_synset"])


def aspect_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review rewritten as its ordered aspect labels and opinion words."""
    symbols = aspects.review_symbols(_review(spark, data_dir), _lexicon(spark, data_dir))
    return aspects.aspect_sequences(symbols).select("review_id", "pos", "symbol", "kind")


def pair_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aspect mention paired with its nearest unused opinion word."""
    return aspects.pair_opinions(_review(spark, data_dir), _lexicon(spark, data_dir))


def review_aspect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review, star-weighted food, environment, service and price scores."""
    return aspects.score_reviews(_review(spark, data_dir), _lexicon(spark, data_dir))


def aspect_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business aspect profiles, written as headerless CSV and read back by position."""
    out = new_run_dir(spark, "aspect-profiles")
    return jobs.aspect_profiles_job(spark, _review(spark, data_dir), _lexicon(spark, data_dir), out)


def restaurant_aspect_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles from curated restaurant reviews only, written as headerless CSV."""
    out = new_run_dir(spark, "restaurant-aspect-profiles")
    reviews = curation.restaurant_deliveries(_business(spark, data_dir), _review(spark, data_dir))
    return jobs.aspect_profiles_job(spark, reviews, _lexicon(spark, data_dir), out)


# --------------------------------------------------------- visitor search

def _searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "visitor_search")


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return aspects.aspect_profiles(_review(spark, data_dir), _lexicon(spark, data_dir))


def visitor_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each visitor search, the k best-rated profiled matches in its city, exported as one CSV file."""
    out = new_run_dir(spark, "visitor-searches")
    return jobs.visitor_searches_job(spark, _business(spark, data_dir), _review(spark, data_dir),
                                     _searches(spark, data_dir), _lexicon(spark, data_dir), out)


# ---------------------------------------------------------------- serving


def serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered serving table, built from CSV hand-offs and exported as one CSV file."""
    out = new_run_dir(spark, "serving-table")
    return jobs.serving_table_job(spark, _business(spark, data_dir), _review(spark, data_dir),
                                  _lexicon(spark, data_dir), RECOMMENDATIONS_PER_USER, out)


def serving_table_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain from raw tables to the serving table, on curated restaurants."""
    out = new_run_dir(spark, "serving-table-curated")
    return jobs.curated_serving_table_job(spark, _business(spark, data_dir), _review(spark, data_dir),
                                          _lexicon(spark, data_dir), RECOMMENDATIONS_PER_USER, out)


# ---------------------------------------------------------------- reports


def _restaurant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of restaurants only: a profile depends only on the business's own reviews."""
    reviews = curation.restaurant_deliveries(_business(spark, data_dir), _review(spark, data_dir))
    return aspects.aspect_profiles(reviews, _lexicon(spark, data_dir))


def reviewer_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviewers per year of every city, state and in total, from daily sketches."""
    out = new_run_dir(spark, "reviewer-sketches")
    reach.add_reviewer_sketches(_review(spark, data_dir), _business(spark, data_dir), out)
    return reach.reviewer_reach(spark, out)


# ------------------------------------------------------------------ feeds


def ingest_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the review feed into the review table; writes quarantine and merged table."""
    out = new_run_dir(spark, "review-ingest")
    return jobs.ingest_review_feed_job(spark, _review(spark, data_dir), load(spark, data_dir, "review_feed"), out)


def ingest_business_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the business feed into the business table; writes quarantine and merged table."""
    out = new_run_dir(spark, "business-ingest")
    return jobs.ingest_business_feed_job(spark, _business(spark, data_dir),
                                         load(spark, data_dir, "business_feed"), out)


def load_review_days_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review feed day by day, leaving out days with a malformed line; what became of each day."""
    return jobs.load_review_days_job(spark, load(spark, data_dir, "review_feed"), new_run_dir(spark, "review-days"))


def business_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each business listing with its period of validity."""
    return history.business_history(_business(spark, data_dir), load(spark, data_dir, "business_feed"))


def reviews_with_listing_of_their_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review beside the business listing that was valid when it was written."""
    return history.reviews_with_listing(_review(spark, data_dir), business_history(spark, data_dir))


def refresh_serving_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the web store must insert, update or delete once both feeds are applied."""
    return jobs.refresh_serving_job(spark, _business(spark, data_dir), _review(spark, data_dir),
                                    load(spark, data_dir, "business_feed"), load(spark, data_dir, "review_feed"),
                                    _lexicon(spark, data_dir), RECOMMENDATIONS_PER_USER, new_run_dir(spark, "refresh"))


# -------------------------------------------------------------- streaming

STREAM_FILES = 4
