"""Models learned from reviews: the stars a user would give, and how positive a text reads."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec.functions.text import letter_tokens
from venuerec.operators.curation import distinct_reviews
from venuerec.operators.ranking import dense_row_ids
from venuerec.session import materialize

FACTORS = 8
FACTOR_PENALTY = 0.5
BIAS_REVIEWS = 10  # reviews of average stars that every user and business is taken to have besides its own
SEED = 17

WORD_SLOTS = 1 << 16
WORD_PENALTY = 0.01


def rated_reviews(review: DataFrame) -> DataFrame:
    """Distinct reviews with user, business and 1 to 5 stars."""
    return distinct_reviews(review, ["review_id", "user_id", "business_id", "stars", "date"]).where(
        "user_id is not null and business_id is not null and stars between 1 and 5")


def latest_reviews(rated: DataFrame) -> DataFrame:
    """The latest review of every user with two or more, by date as text and then by review id."""
    latest = (rated.groupBy("user_id").agg(F.max(F.struct("date", "review_id"))["review_id"].alias("review_id"),
                                           F.count("*").alias("reviews")).where("reviews > 1"))
    return rated.join(latest.select("review_id"), "review_id", "left_semi")


def fit_star_model(rated: DataFrame, path: str) -> None:
    """Learn stars as a mean plus what is usual for the business and the user plus their match; save it all.

    The match is the product of two vectors, learned by alternating least squares from
    what the first three parts leave over.
    """
    spark = rated.sparkSession
    mean = rated.agg(F.avg("stars")).first()[0]

    def usual(column: str, left_over, rows: DataFrame) -> DataFrame:
        own = rows.groupBy(column).agg((F.sum(left_over) / (F.count("*") + BIAS_REVIEWS)).alias(f"{column}_usual"))
        return dense_row_ids(own, [F.asc(column)], f"{column}_number")

    spark.createDataFrame([(mean,)], "mean double").write.parquet(f"{path}/mean")
    usual("business_id", F.col("stars") - mean, rated).write.parquet(f"{path}/business_id")
    with_business = rated.join(spark.read.parquet(f"{path}/business_id"), "business_id")
    usual("user_id", F.col("stars") - mean - F.col("business_id_usual"), with_business).write.parquet(f"{path}/user_id")
    left_over = with_business.join(spark.read.parquet(f"{path}/user_id"), "user_id").select(
        F.col("user_id_number").cast("int"), F.col("business_id_number").cast("int"),
        (F.col("stars") - mean - F.col("business_id_usual") - F.col("user_id_usual")).alias("match"))
    ALS(rank=FACTORS, regParam=FACTOR_PENALTY, seed=SEED, userCol="user_id_number", itemCol="business_id_number",
        ratingCol="match").fit(left_over).save(f"{path}/match")


def predict_stars(spark: SparkSession, path: str, pairs: DataFrame) -> DataFrame:
    """The pairs with ``predicted_stars`` from 1 to 5; an unknown user or business counts as an average one."""
    model = ALSModel.load(f"{path}/match").setColdStartStrategy("nan").setPredictionCol("match")
    for column in ("user_id", "business_id"):
        pairs = pairs.join(spark.read.parquet(f"{path}/{column}"), column, "left")
    numbered = pairs.withColumns({f"{c}_number": F.coalesce(F.col(f"{c}_number").cast("int"), F.lit(0))
                                  for c in ("user_id", "business_id")})
    zero = F.lit(0.0)
    stars = (F.lit(spark.read.parquet(f"{path}/mean").first()[0]) + F.coalesce("user_id_usual", zero)
             + F.coalesce("business_id_usual", zero) + F.coalesce(F.nanvl("match", zero), zero))
    return (model.transform(numbered).withColumn("predicted_stars", F.greatest(F.lit(1.0), F.least(F.lit(5.0), stars)))
            .drop("match", *(f"{c}_{part}" for c in ("user_id", "business_id") for part in ("number", "usual"))))


def predict_latest_stars(review: DataFrame, out: str) -> DataFrame:
    """Learn from all but each user's latest review and predict the stars of those.

    The model is saved under ``out``, and its error beside that of always predicting the mean.
    """
    spark = review.sparkSession
    rated = materialize(rated_reviews(review), "rated-reviews")
    held_out = materialize(latest_reviews(rated), "latest-reviews")
    learned = rated.join(held_out.select("review_id"), "review_id", "left_anti")
    fit_star_model(learned, f"{out}/model")
    predicted = predict_stars(spark, f"{out}/model", held_out).select(
        "review_id", "user_id", "business_id", F.col("stars").cast("int").alias("stars"), "predicted_stars")
    predicted.write.parquet(f"{out}/predictions")
    predicted = spark.read.parquet(f"{out}/predictions")
    mean = spark.read.parquet(f"{out}/model/mean").first()[0]
    error = {"error": F.col("stars") - F.col("predicted_stars"), "error_of_mean": F.col("stars") - F.lit(mean)}
    (predicted.agg(*(F.sqrt(F.avg(F.pow(e, 2))).alias(name) for name, e in error.items()))
     .write.parquet(f"{out}/error"))
    return predicted


def _words(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("words", letter_tokens(F.col("text")))


def fit_sentiment(review: DataFrame, path: str) -> None:
    """Learn from distinct reviews with text and 1 to 5 stars what a review of 4 or 5 stars reads like; save the model."""
    rated = (distinct_reviews(review, ["review_id", "stars", "text"]).where("text is not null and stars between 1 and 5")
             .select((F.col("stars") >= 4).cast("double").alias("label"), "text"))
    Pipeline(stages=[HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_SLOTS, binary=True),
                     LogisticRegression(featuresCol="counts", regParam=WORD_PENALTY, maxIter=50)]
             ).fit(_words(rated)).save(path)


def score_sentiment(path: str, rows: DataFrame) -> DataFrame:
    """The rows with ``positive``, the probability that their ``text`` belongs to a positive review."""
    scored = PipelineModel.load(path).transform(_words(rows))
    return scored.select(*rows.columns, vector_to_array("probability")[1].alias("positive"))
