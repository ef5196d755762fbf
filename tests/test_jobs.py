"""File-to-file jobs: write modes, hand-off formats and single-search export."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from venuerec.operators import aspects
from venuerec.plans import jobs, queries
from venuerec.session import work_root
from venuerec.sources.tables import load, load_lexicon


def test_curated_restaurants_refuse_existing_folder(spark, sf0001, scratch_dir):
    business = load(spark, sf0001, "business")
    out = f"{scratch_dir}/restaurants"
    first = jobs.curate_restaurants_job(spark, business, out)
    assert first.count() > 0
    assert len([f for f in os.listdir(out) if f.endswith(".json")]) == 1
    with pytest.raises(Exception):
        jobs.curate_restaurants_job(spark, business, out)


def test_recommendation_csv_is_replaced(spark, sf0001, scratch_dir):
    review, business = load(spark, sf0001, "review"), load(spark, sf0001, "business")
    out = f"{scratch_dir}/recs"
    a = jobs.recommend_job(spark, review, business, 8, out).collect()
    b = jobs.recommend_job(spark, review, business, 8, out).collect()
    assert sorted(a) == sorted(b)


def test_single_visitor_search_export(spark, sf001, scratch_dir):
    business, review = load(spark, sf001, "business"), load(spark, sf001, "review")
    profiles = aspects.aspect_profiles(review, load_lexicon(spark, sf001))
    search = load(spark, sf001, "visitor_search").where("k > 0 AND keywords IS NOT NULL AND city IS NOT NULL") \
        .orderBy("search_id").first()
    out = f"{scratch_dir}/visitor"
    got = jobs.visitor_search_job(spark, business, review, profiles, search.city, search.state,
                                  search.keywords, search.k, out)
    want = queries.visitor_search_results(spark, sf001).where(F.col("search_id") == search.search_id) \
        .drop("search_id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    stars = [r.stars for r in got.collect()]
    assert stars == sorted(stars, reverse=True)
    with pytest.raises(Exception):
        jobs.visitor_search_job(spark, business, review, profiles, search.city, search.state,
                                search.keywords, search.k, out)
    scored = jobs.visitor_search_job(spark, business, review, None, search.city, search.state,
                                     search.keywords, search.k, f"{scratch_dir}/visitor-scored",
                                     lexicon=load_lexicon(spark, sf001))
    assert sorted(map(tuple, scored.collect())) == sorted(map(tuple, got.collect()))


def test_csv_hand_off_keeps_line_breaks(spark, scratch_dir):
    rows = [("a\nb", "c\r\nd", 1.0), ("e", None, 2.0), ("", 'q"', 3.0)]
    recs = spark.createDataFrame(rows, "user_id string, business_id string, predicted_stars double")
    back = jobs.hand_off_recommendations(spark, recs, f"{scratch_dir}/recs").collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_a_rewritten_lexicon_gives_a_new_vocabulary(spark, sf0001, scratch_dir):
    path = f"{scratch_dir}/lexicon"
    for name, table in load_lexicon(spark, sf0001).items():
        table.write.parquet(f"{path}/{name}.parquet")
    before = aspects.bounded_vocabulary(load_lexicon(spark, path)).count()
    load(spark, sf0001, "lex_sense").limit(20).write.mode("overwrite").parquet(f"{path}/lex_sense.parquet")
    assert aspects.bounded_vocabulary(load_lexicon(spark, path)).count() < before


def test_working_folder_on_a_cluster_must_be_shared():
    class Settings:
        def __init__(self, **values):
            self.__dict__.update(values)

    def session(master, warehouse):
        folders = []
        context = Settings(master=master, setCheckpointDir=folders.append, getCheckpointDir=lambda: (folders or [None])[-1])
        settings = {"spark.sql.warehouse.dir": warehouse}
        return Settings(sparkContext=context, conf=Settings(get=lambda key, default=None: settings.get(key, default)))

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(session("yarn", "file:/driver/warehouse"))
    assert work_root(session("yarn", "hdfs://store/warehouse")).startswith("hdfs://store/warehouse/")
    assert work_root(session("local[2]", "file:/driver/warehouse")).startswith("file:/driver/warehouse/")
