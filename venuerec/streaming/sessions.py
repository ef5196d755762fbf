"""Spells of active use, from sign-ins and reviews as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuerec.operators.history import review_time
from venuerec.sources.tables import REVIEW_SCHEMA
from venuerec.streaming.micro_batches import ChangeLog, file_stream, latest_version_fold, run_to_completion

SESSION_GAP = "720 hours"
COMPACT_EVERY = 8

LOGIN_SCHEMA = T.StructType([
    T.StructField("login_id", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("login_at", T.TimestampType()), T.StructField("cuisines", T.StringType())])
EVENT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("user_id", T.StringType()), T.StructField("at", T.TimestampType())])


def login_events(logins: DataFrame) -> DataFrame:
    return logins.select(F.lit("login").alias("kind"), F.col("login_id").cast("string").alias("id"), "user_id",
                         F.col("login_at").alias("at"))


def review_events(reviews: DataFrame) -> DataFrame:
    return reviews.select(F.lit("review").alias("kind"), F.col("review_id").alias("id"), "user_id",
                          review_time(F.col("date")).alias("at"))


def user_sessions(events: DataFrame) -> DataFrame:
    """Each user's sessions: events of which each follows the one before within less than 30 days.

    Copies of an event count once; events without user or time are left out.
    """
    distinct = events.dropDuplicates(["kind", "id"]).where("user_id is not null and at is not null")
    count = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    return (distinct.groupBy("user_id", F.session_window("at", SESSION_GAP))
            .agg(F.min("at").alias("started_at"), F.max("at").alias("ended_at"),
                 count("login").alias("logins"), count("review").alias("reviews"))
            .select("user_id", "started_at", "ended_at", "logins", "reviews"))


def login_sessions_stream(spark: SparkSession, logins_dir: str, reviews_dir: str, work: str,
                          compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Read what has arrived in both folders since the last run and return all sessions so far.

    A batch adds its events to a log, replacing what an interrupted attempt left there.
    Sessions are read off the log, so an event may come however late and join two of them.
    """
    log = ChangeLog(spark, f"{work}/events", EVENT_SCHEMA, latest_version_fold(["kind", "id"], ["batch_id"]))

    def add(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.dropDuplicates(["kind", "id"]), batch_id)
        if (batch_id + 1) % compact_every == 0:
            log.compact(batch_id)

    arriving = login_events(file_stream(spark, logins_dir, LOGIN_SCHEMA)).unionByName(
        review_events(file_stream(spark, reviews_dir, REVIEW_SCHEMA)))
    run_to_completion(arriving, add, f"{work}/checkpoint")
    return user_sessions(log.read())
