"""Curation: restaurants, their reviews, and de-duplicated reviews.

A business is a restaurant when its ``categories`` text contains the substring
``Restaurant`` (case-sensitive): ``Restaurant Supplies`` matches, a lone
lower-case ``restaurants`` does not, and null categories never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuerec.functions.text import comma_items
from venuerec.operators.skew import DEFAULT_HOT_KEY_ROWS, hot_keys, salted_join
from venuerec.session import LOOKUP_ROWS, materialize
from venuerec.sources.tables import CURATED_REVIEW_COLUMNS

RESTAURANT_NEEDLE = "Restaurant"

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "date", "text",
                  "useful", "funny", "cool"]


def category_text(categories: Column, data_type: T.DataType) -> Column:
    """Categories as one string; array-valued categories are joined with ', '."""
    if isinstance(data_type, T.ArrayType):
        return F.array_join(categories, ", ")
    return categories


def filter_category(business: DataFrame, needle: str = RESTAURANT_NEEDLE) -> DataFrame:
    """Businesses whose categories contain ``needle``; every column is kept."""
    text = category_text(F.col("categories"), business.schema["categories"].dataType)
    return business.where(text.contains(needle))


def filter_location(business: DataFrame, city: str, state: str) -> DataFrame:
    """Businesses in exactly this city and state (case and spaces matter; null never matches)."""
    return business.where((F.col("city") == F.lit(city)) & (F.col("state") == F.lit(state)))


def reviews_with_text(review: DataFrame) -> DataFrame:
    """The (business_id, stars, text) of reviews that have text, as text scoring reads them."""
    return review.select("review_id", "business_id", "stars", "text").where(F.col("text").isNotNull())


def curate_restaurants(business: DataFrame) -> DataFrame:
    """The restaurant table that later jobs read: matching rows, all columns unchanged."""
    return filter_category(business, RESTAURANT_NEEDLE)


def distinct_reviews(review: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``review_id``.

    Rows sharing a review_id are copies of one delivery, so any of them may
    stand for the review.  Columns are pruned before the shuffle.
    """
    cols = columns or review.columns
    if "review_id" not in cols:
        cols = ["review_id"] + list(cols)
    return review.select(*cols).dropDuplicates(["review_id"])


def dedupe_reviews(review: DataFrame) -> DataFrame:
    """Drop repeated deliveries; genuine repeat reviews (new review_id) stay."""
    return distinct_reviews(review, REVIEW_COLUMNS)


def restaurant_deliveries(business: DataFrame, review: DataFrame,
                          hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Reviews of restaurants tagged with the restaurant's city, with a row for each delivery of a review.

    The restaurants are sent to every task while they are few enough, so that
    review texts stay where they are read.  Beyond that the join shuffles reviews by
    business; a business holding a large share of all reviews is then split
    over several tasks by salting on review_id.
    """
    restaurants = materialize(curate_restaurants(business).select("business_id", F.col("city").alias("bus_city")),
                              "restaurant-cities")
    reviews = review.select(*REVIEW_COLUMNS).where(F.col("business_id").isNotNull())
    if restaurants.count() <= LOOKUP_ROWS:
        return reviews.join(F.broadcast(restaurants), "business_id")
    hot = hot_keys(reviews, "business_id", hot_key_rows)
    return salted_join(reviews, restaurants, ["business_id"], "business_id", hot, salt_from="review_id")


def curate_restaurant_reviews(business: DataFrame, review: DataFrame,
                              hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """``restaurant_deliveries`` with each review once.

    The join comes first, so only surviving rows take part in the
    de-duplication shuffle.
    """
    return (restaurant_deliveries(business, review, hot_key_rows).dropDuplicates(["review_id"])
            .select(*CURATED_REVIEW_COLUMNS))


def business_categories(business: DataFrame) -> DataFrame:
    """One row per business and distinct category item (trimmed, case kept)."""
    return (business
            .select("business_id", F.explode(F.array_distinct(comma_items(F.col("categories")))).alias("category"))
            .where(F.col("business_id").isNotNull()))
