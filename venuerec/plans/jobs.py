"""File-to-file jobs: the project's batch chain with its hand-off formats.

* curation writes restaurants and restaurant reviews as JSON lines (one file
  each, never overwriting);
* recommendation writes headerless CSV sorted by user (overwriting);
* aspect profiles are written as headerless CSV (overwriting);
* the serving and visitor tables are exported as one CSV file with a header.

Each job returns the table as it reads back from its output, so the formats
are part of what is checked.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuerec.operators import aspects
from venuerec.operators import collaborative as cf
from venuerec.operators import curation, feeds, search, serving
from venuerec.sources import files
from venuerec.sources.tables import (BUSINESS_SCHEMA, CURATED_REVIEW_SCHEMA, PROFILE_CSV_SCHEMA,
                                     RECOMMENDATION_CSV_SCHEMA, REVIEW_SCHEMA)

FILES_PER_DAY = 4  # at most, so that a busy day takes several tasks

RECOMMENDATION_OUTPUT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("predicted_stars", T.DoubleType()),
])


def curate_restaurants_job(spark: SparkSession, business: DataFrame, out: str,
                           single_file: bool = True) -> DataFrame:
    files.write_json(curation.curate_restaurants(business), out, single_file)
    return spark.read.schema(business.schema).json(out)


def curate_restaurant_reviews_job(spark: SparkSession, business: DataFrame, review: DataFrame,
                                  out: str, single_file: bool = True) -> DataFrame:
    files.write_json(curation.curate_restaurant_reviews(business, review), out, single_file)
    return spark.read.schema(CURATED_REVIEW_SCHEMA).json(out)


def dedupe_reviews_job(spark: SparkSession, review: DataFrame, out: str) -> DataFrame:
    curation.dedupe_reviews(review).write.mode("errorifexists").parquet(out)
    return spark.read.schema(REVIEW_SCHEMA).parquet(out)


def write_recommendations(recs: DataFrame, out: str) -> None:
    """Headerless CSV (user_id, business_id, predicted_stars), sorted by user, replacing ``out``."""
    files.write_csv(recs.select("user_id", "business_id", "predicted_stars")
                    .orderBy("user_id", F.desc("predicted_stars"), F.desc("business_id")), out)


def recommend_job(spark: SparkSession, review: DataFrame, business: DataFrame, k: int,
                  out: str) -> DataFrame:
    write_recommendations(cf.recommend_top_k_home(review, business, k), out)
    return files.read_csv_typed(spark, out, RECOMMENDATION_OUTPUT_SCHEMA)


def hand_off_recommendations(spark: SparkSession, recs: DataFrame, out: str) -> DataFrame:
    """Write recommendations for the next job and read them back by position."""
    write_recommendations(recs, out)
    return files.read_csv_typed(spark, out, RECOMMENDATION_CSV_SCHEMA)


def restaurant_recommendations_job(spark: SparkSession, business: DataFrame, review: DataFrame,
                                   k: int, out: str) -> DataFrame:
    """Curate, then recommend ``k`` restaurants per user from restaurant reviews only."""
    restaurants = curate_restaurants_job(spark, business, f"{out}/restaurants", single_file=False)
    reviews = curate_restaurant_reviews_job(spark, business, review, f"{out}/restaurant_reviews", single_file=False)
    return recommend_job(spark, reviews, restaurants, k, f"{out}/recommendations")


def aspect_profiles_job(spark: SparkSession, review: DataFrame, lexicon: dict[str, DataFrame],
                        out: str) -> DataFrame:
    """Score review text and write business profiles as headerless CSV (overwriting)."""
    files.write_csv(aspects.aspect_profiles(review, lexicon), out)
    return files.read_csv_typed(spark, out, PROFILE_CSV_SCHEMA)


SERVING_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ["address", "businessId", "businessName", "categories", "city",
                                                   "feature1", "feature2", "feature3", "feature4", "postalCode"]]
    + [T.StructField("stars", T.DoubleType()), T.StructField("state", T.StringType()),
       T.StructField("userId", T.StringType())]
    + [T.StructField(f"score{i}", T.DoubleType()) for i in range(1, 5)])

VISITOR_SCHEMA = T.StructType([f for f in SERVING_SCHEMA.fields if f.name not in ("id", "userId")])


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV file written by ``export_csv`` (header, quoted multi-line values)."""
    return (spark.read.schema(schema).option("header", "true").option("escape", '"')
            .option("nullValue", files.CSV_NULL).option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").option("multiLine", "true").csv(path))


def write_profiles(profiles: DataFrame, out: str) -> None:
    files.write_csv(profiles.select("business_id", "ave_stars", "food", "environment", "service", "price"), out)


def serving_table_job(spark: SparkSession, business: DataFrame, review: DataFrame,
                      lexicon: dict[str, DataFrame], k: int, out: str) -> DataFrame:
    """Recommend, profile, hand both over as CSV, then export the numbered serving table.

    The recommendation and profile jobs do not depend on each other, so they
    are submitted together from two threads and Spark schedules their stages
    side by side.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        recs_done = pool.submit(hand_off_recommendations, spark, cf.recommend_top_k_home(review, business, k),
                                f"{out}/recommendations")
        profiles_done = pool.submit(lambda: write_profiles(aspects.aspect_profiles(review, lexicon),
                                                           f"{out}/profiles"))
        recs = recs_done.result()
        profiles_done.result()
    profiles = files.read_csv_typed(spark, f"{out}/profiles", PROFILE_CSV_SCHEMA)
    table = serving.serving_table(business, recs, profiles)
    files.export_csv(table, f"{out}/serving", ["id"])
    return read_export(spark, f"{out}/serving", SERVING_SCHEMA)


def curated_serving_table_job(spark: SparkSession, business: DataFrame, review: DataFrame,
                              lexicon: dict[str, DataFrame], k: int, out: str) -> DataFrame:
    """The whole chain on curated restaurants, writing every intermediate."""
    restaurants = curate_restaurants_job(spark, business, f"{out}/restaurants", single_file=False)
    reviews = curate_restaurant_reviews_job(spark, business, review, f"{out}/restaurant_reviews", single_file=False)
    return serving_table_job(spark, restaurants, reviews, lexicon, k, f"{out}/chain")


def visitor_searches_job(spark: SparkSession, business: DataFrame, review: DataFrame, searches: DataFrame,
                         lexicon: dict[str, DataFrame], out: str) -> DataFrame:
    """Answer a table of visitor searches and export the answers as one CSV file, best-rated first.

    Only the reviews of businesses that can appear in an answer are scored.
    """
    result = search.search_results_scored(business, review, searches, lexicon)
    files.export_csv(result, out, [F.asc("search_id"), F.desc("stars"), F.asc("businessId")])
    return read_export(spark, out, result.schema)


def visitor_search_job(spark: SparkSession, business: DataFrame, review: DataFrame, profiles: DataFrame | None,
                       city: str, state: str, keywords: str, k: int, out: str,
                       lexicon: dict[str, DataFrame] | None = None) -> DataFrame:
    """Answer one visitor search and export it as one CSV file, best-rated first.

    Businesses are filtered to the city first and only their reviews are
    tokenized.  Without a profile table (``profiles`` None) the lexicon is
    used to score only the reviews of businesses that can appear in the
    answer, which for one city and a few keywords is a small share.
    """
    one = search.single_search(spark, city, state, keywords, k)
    business = curation.filter_location(business, city, state)
    review = review.join(business.select("business_id"), "business_id", "left_semi")
    if profiles is None:
        result = search.search_results_scored(business, review, one, lexicon).drop("search_id")
    else:
        result = search.search_results(business, review, one, profiles).drop("search_id")
    files.export_csv(result, out, [F.desc("stars"), F.asc("businessId")])
    return read_export(spark, out, VISITOR_SCHEMA)


def ingest_review_feed_job(spark: SparkSession, review: DataFrame, feed: DataFrame, out: str) -> DataFrame:
    """Quarantine invalid lines and write the merged review table (a pure function of the inputs)."""
    judged = feeds.validate_review_feed(feed)
    feeds.review_quarantine(judged).write.mode("overwrite").parquet(f"{out}/quarantine")
    feeds.merge_reviews(review, feeds.valid_review_lines(judged)).write.mode("overwrite").parquet(f"{out}/review")
    return spark.read.schema(REVIEW_SCHEMA).parquet(f"{out}/review")


def ingest_business_feed_job(spark: SparkSession, business: DataFrame, feed: DataFrame, out: str) -> DataFrame:
    """Quarantine malformed and keyless lines and write the merged business table."""
    parsed = feeds.parse_business_feed(feed)
    feeds.business_quarantine(feed, parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    feeds.merge_businesses(business, feeds.valid_business_lines(parsed)).write.mode("overwrite").parquet(f"{out}/business")
    return spark.read.schema(BUSINESS_SCHEMA).parquet(f"{out}/business")


def load_review_days_job(spark: SparkSession, feed: DataFrame, out: str) -> DataFrame:
    """Load the review feed day by day, all or nothing, and return what became of each day.

    Every line of a day without malformed lines is written to ``<out>/review/day=<day>``.
    The strict reader would fail the job, should a malformed line still come up there.
    """
    feeds.feed_days(feed).write.parquet(f"{out}/days")
    days = spark.read.parquet(f"{out}/days")
    loaded = (feed.withColumn("day", F.to_date("received_at"))
              .join(days.where("loaded").select("day"), "day", "left_semi"))
    (feeds.strict_review_lines(loaded, also=("day",)).repartition("day", F.col("line_no") % FILES_PER_DAY)
     .write.partitionBy("day").parquet(f"{out}/review"))
    return days


def refresh_serving_job(spark: SparkSession, business: DataFrame, review: DataFrame, business_feed: DataFrame,
                        review_feed: DataFrame, lexicon: dict[str, DataFrame], k: int, out: str) -> DataFrame:
    """Apply both feeds, rebuild the serving table and write what the web store must change.

    The merged tables are in ``<out>/merged-*``, with the lines set aside, and the new
    serving table is under ``<out>/after``.
    """
    before = curated_serving_table_job(spark, business, review, lexicon, k, f"{out}/before")
    new_business = ingest_business_feed_job(spark, business, business_feed, f"{out}/merged-business")
    new_review = ingest_review_feed_job(spark, review, review_feed, f"{out}/merged-review")
    after = curated_serving_table_job(spark, new_business, new_review, lexicon, k, f"{out}/after")
    serving.serving_changes(before, after).write.parquet(f"{out}/changes")
    return spark.read.parquet(f"{out}/changes")
