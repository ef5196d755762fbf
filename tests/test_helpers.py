"""Hot-key salting and change-log compaction on rows built by the test."""

from __future__ import annotations

import random
from pyspark.sql import types as T

from tests.compare import normalise_rows, spark_rows
from venuerec.operators.skew import hot_keys, salted_join


def test_salted_join_equals_plain_join(spark):
    rnd = random.Random(3)
    big = spark.createDataFrame([(rnd.choice(["hot"] * 8 + ["a", "b", None]), f"u{i}", i) for i in range(400)],
                                "k string, u string, v int")
    other = spark.createDataFrame([("hot", 1), ("a", 2), ("a", 3), ("c", 4)], "k string, w int")
    hot = hot_keys(big, "k", rows_per_task=50)
    assert [(r.hot_key, r.salts >= 2) for r in hot.collect()] == [("hot", True)]
    for how in ("inner", "left_semi"):
        got = normalise_rows(spark_rows(salted_join(big, other, ["k"], "k", hot, salt_from="u", how=how)))
        assert got == normalise_rows(spark_rows(big.join(other, ["k"], how)))


def test_every_hot_key_is_split(spark):
    df = spark.createDataFrame([(f"u{i % 100}", f"b{i}") for i in range(2000)], "user string, item string")
    found = {r.hot_key: r.salts for r in hot_keys(df, "user", rows_per_task=5).collect()}
    assert found == {f"u{i}": 4 for i in range(100)}
    assert hot_keys(df, "user", rows_per_task=20) is None
    assert hot_keys(df, "user", rows_per_task=None) is None


def test_long_histories_are_split_by_the_pairs_they_make(spark):
    df = spark.createDataFrame([("long", i) for i in range(600)] + [("short", i) for i in range(100)], "user string, item int")
    assert hot_keys(df, "user", rows_per_task=1000) is None
    found = hot_keys(df, "user", rows_per_task=1000, self_join=True)
    assert [tuple(r) for r in found.collect()] == [("long", 4)]
    other = df.withColumnRenamed("item", "other")
    pairs = salted_join(df, other, ["user"], "user", found, salt_from="item")
    assert normalise_rows(spark_rows(pairs)) == normalise_rows(spark_rows(df.join(other, "user")))
