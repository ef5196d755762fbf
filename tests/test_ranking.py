"""Dense numbering and per-group top-k on rows built by the test."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from venuerec.operators.ranking import dense_row_ids, top_k, top_k_per_group


def test_dense_ids_match_a_global_row_number(spark):
    rnd = random.Random(7)
    rows = [(f"u{rnd.randint(0, 40):02d}", rnd.random(), f"b{i:04d}") for i in range(2000)]
    rows += [("u00", None, "bnull")]
    df = spark.createDataFrame(rows, "user string, score double, item string").repartition(13)
    order = [F.asc("user"), F.desc_nulls_last("score"), F.asc("item")]
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "97")
    try:
        got = {(r.user, r.item): r.id for r in dense_row_ids(df, order, partitions=7).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    want = {(r.user, r.item): r.id for r in
            df.withColumn("id", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, len(rows) + 1))


def test_top_k_per_group_with_row_limits(spark):
    df = spark.createDataFrame([("a", 3, 1), ("a", 2, 1), ("a", 1, 1), ("b", 5, 0), ("c", 1, -1)],
                               "g string, v int, k int")
    got = sorted((r.g, r.v, r.rank) for r in
                 top_k_per_group(df, ["g"], [F.desc("v")], F.col("k") + 1, rank_col="rank").collect())
    assert got == [("a", 2, 2), ("a", 3, 1), ("b", 5, 1)]


def test_global_top_k(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(50)], "id int, v double")
    got = [r.id for r in top_k(df, [F.desc("v"), F.asc("id")], 3).collect()]
    assert got == [6, 13, 20]
    assert top_k(df, [F.desc("v")], 0).count() == 0


def test_dense_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "user string, score double")
    out = dense_row_ids(df, [F.asc("user")])
    assert out.columns == ["id", "user", "score"]
    assert out.count() == 0
