"""Versions of business listings over time, and reviews beside the listing of their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from venuerec.operators.curation import distinct_reviews
from venuerec.operators.feeds import BUSINESS_UPDATE_FIELDS, parse_business_feed, valid_business_lines
from venuerec.operators.skew import DEFAULT_HOT_KEY_ROWS, hot_keys, salted_join

_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def review_time(date: Column) -> Column:
    """A review's date text as a time, midnight if it names only a day; null if it names none."""
    parsed = F.coalesce(*(F.try_to_timestamp(date, F.lit(f)) for f in ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")))
    return F.when(date.rlike(_TIME_SHAPE), parsed)


def business_history(business: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of each listing with the time from and until which it holds.

    The stored listing is the first version.  A valid feed line lays its non-null values
    over the stored listing, and opens a version if the result differs from the one before.
    """
    fields = BUSINESS_UPDATE_FIELDS
    stored = business.select("business_id", F.struct(*fields).alias("stored"))
    lines = valid_business_lines(parse_business_feed(feed)).select("business_id", "received_at", "line_no", *fields)
    updated = F.struct(*(F.coalesce(F.col(name), F.col("stored")[name]).alias(name) for name in fields))
    states = (lines.join(stored, "business_id", "left")
              .select("business_id", F.col("received_at").alias("valid_from"), "line_no", updated.alias("listing"))
              .unionByName(stored.select("business_id", F.lit(None).cast("timestamp").alias("valid_from"),
                                         F.lit(None).cast("bigint").alias("line_no"), F.col("stored").alias("listing"))))
    in_order = W.partitionBy("business_id").orderBy(F.col("line_no").isNotNull(), "valid_from", "line_no")
    versions = (states.withColumn("opens", ~F.col("listing").eqNullSafe(F.lag("listing").over(in_order)))
                .where("opens"))
    return versions.select("business_id", F.row_number().over(in_order).alias("version"), "valid_from",
                           F.lead("valid_from").over(in_order).alias("valid_to"), "listing.*")


def reviews_with_listing(review: DataFrame, history: DataFrame,
                         hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Each distinct review with the version of its business's listing that held when it was written.

    The listing is null where none held, or where the review has no time or a business
    without listing.  Businesses with very many reviews are split over several tasks.
    """
    reviews = (distinct_reviews(review, ["review_id", "business_id", "stars", "date"])
               .withColumn("written_at", review_time(F.col("date"))))
    hot = hot_keys(reviews, "business_id", hot_key_rows)
    held = ((F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("written_at")))
            & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("written_at"))) & F.col("written_at").isNotNull())
    joined = salted_join(reviews, history.withColumnRenamed("stars", "listed_stars"), ["business_id"], "business_id", hot,
                         salt_from="review_id", how="left", also=held)
    return joined.select("review_id", "business_id", "stars", "date", "version", "name", "city", "state", "categories",
                         "listed_stars", "review_count", "is_open")
