"""Distinct reviewers by place and year, from small daily sketches that are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec.operators.collaborative import business_locations
from venuerec.operators.skew import DEFAULT_HOT_KEY_ROWS, hot_keys, salted_join

SKETCH_LOG2 = 14  # 16,384 registers: a standard error of about 0.8%


def add_reviewer_sketches(review: DataFrame, business: DataFrame, path: str,
                          hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> None:
    """Add one sketch of reviewers per day and city to the folder, reading these reviews alone.

    A day may be added in parts, or twice: sketches of the same users join without effect.
    """
    day = F.substring("date", 1, 10)
    reviews = (review.select("user_id", "business_id", F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}\z"),
                                                              F.try_to_timestamp(day, F.lit("yyyy-MM-dd"))).cast("date").alias("day"))
               .where("user_id is not null and business_id is not null and day is not null"))
    placed = salted_join(reviews, business_locations(business), ["business_id"], "business_id",
                         hot_keys(reviews, "business_id", hot_key_rows), salt_from="user_id")
    (placed.groupBy("day", "city", "state").agg(F.hll_sketch_agg("user_id", SKETCH_LOG2).alias("reviewers"))
     .write.mode("append").parquet(path))


def reviewer_reach(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct reviewers per year of each city, of each state and in total, from the sketches alone."""
    sketches = spark.read.parquet(path).withColumn("year", F.year("day"))
    year, state, city = (F.col(name) for name in ("year", "state", "city"))
    rolled = (sketches.groupingSets([[year, state, city], [year, state], [year]], year, state, city)
              .agg(F.grouping_id().alias("left_out"), F.hll_union_agg("reviewers").alias("reviewers")))
    level = F.when(F.col("left_out") == 0, "city").when(F.col("left_out") == 1, "state").otherwise("total")
    return rolled.select(level.alias("level"), "state", "city", "year",
                         F.hll_sketch_estimate("reviewers").cast("double").alias("reviewers_est"))
