"""Aspect scoring on a small invented lexicon (not real WordNet data) built to reach each rule."""

from __future__ import annotations

import pytest

from venuerec.operators import aspects
from venuerec.operators import lexicon as lx
from venuerec.sources.tables import REVIEW_SCHEMA

SENSES = [("pizza", "n", 1, "s_pizza"), ("goose", "n", 1, "s_goose"), ("drink", "n", 1, "s_drink"),
          ("patio", "n", 1, "s_patio"), ("environment", "n", 1, "s_env"), ("waiter", "n", 1, "s_waiter"),
          ("staff", "n", 1, "s_staff"), ("service", "n", 1, "s_service"), ("price", "n", 1, "s_price"),
          ("cost", "n", 1, "s_cost"), ("table", "n", 1, "s_table"), ("good", "n", 1, "s_good_n"),
          ("good", "a", 2, "s_good_a"), ("tasty", "a", 1, "s_tasty"), ("friendly", "a", 1, "s_friendly"),
          ("awful", "a", 1, "s_awful"), ("cheap", "a", 1, "s_cheap"), ("vegan", "n", 1, "s_vegan"),
          ("quickly", "r", 1, "s_quickly"), ("walk", "v", 1, "s_walk")]
SCORES = {"s_good_a": 0.75, "s_tasty": 0.625, "s_friendly": 0.25, "s_awful": 0.0, "s_cheap": 0.125}
HEADS = {"s_dish": "dish", "s_food": "food", "s_bird": "bird", "s_animal": "animal", "s_area": "area",
         "s_value": "value", "s_worker": "worker", "s_work": "work", "s_furniture": "furniture"}
EDGES = [("s_pizza", 0, "s_dish"), ("s_dish", 0, "s_food"), ("s_goose", 0, "s_bird"), ("s_bird", 0, "s_animal"),
         ("s_patio", 0, "s_area"), ("s_area", 0, "s_value"), ("s_waiter", 0, "s_worker"),
         ("s_service", 0, "s_work"), ("s_cost", 0, "s_value"), ("s_table", 0, "s_food"),
         ("s_table", 1, "s_furniture")]
TAGS = {"pizza": "NN", "goose": "NN", "drink": "NN", "patio": "NN", "environment": "NN", "waiter": "NN",
        "staff": "NN", "service": "NN", "price": "NN", "cost": "NN", "table": "NN", "good": "JJ", "tasty": "JJ",
        "friendly": "RB", "awful": "JJ", "cheap": "JJ", "vegan": "JJ", "quickly": "RB", "walk": "VB"}
TEXTS = [(4, "Good pizzas, awful waiter."), (2, "The pizzas were not good"),
         (5, "Pizzas good waiter vegan friendly"), (3, "Tastiest geese, drink awful; cheap table cost"),
         (1, "Walked quickly."), (5, "It was not the zzyzx."), (5, None)]


@pytest.fixture()
def lexicon(spark):
    synsets = {sid: lemma for lemma, _, _, sid in SENSES}
    synsets.update(HEADS)
    return {
        "lex_sense": spark.createDataFrame(SENSES, "lemma string, pos string, sense_no int, synset_id string"),
        "lex_synset": spark.createDataFrame([(sid, head, SCORES.get(sid, 0.0), 0.0) for sid, head in synsets.items()],
                                            "synset_id string, head string, pos_score double, neg_score double"),
        "lex_hypernym": spark.createDataFrame(EDGES, "synset_id string, ord int, parent_id string"),
        "lex_exception": spark.createDataFrame([("geese", "n", "goose"), ("tastiest", "a", "tasty")],
                                               "form string, pos string, lemma string"),
        "lex_tag": spark.createDataFrame(list(TAGS.items()), "word string, tag string"),
    }


@pytest.fixture()
def reviews(spark):
    return spark.createDataFrame([(f"r{i}", "u", "biz", stars, "2020-01-01", text, 0, 0, 0)
                                  for i, (stars, text) in enumerate(TEXTS)], REVIEW_SCHEMA)


def test_noun_aspects(lexicon):
    got = dict(lx.noun_aspects(lexicon["lex_sense"], lexicon["lex_tag"], lexicon["lex_synset"],
                               lexicon["lex_hypernym"]).collect())
    assert got == {"pizza": "food", "goose": "food", "drink": "food", "patio": "environment",
                   "environment": "environment", "waiter": "service", "staff": "service", "service": "service",
                   "price": "price", "cost": "price"}


def test_word_classes(lexicon):
    got = {r.lemma: r.word_class for r in lx.word_classes(lexicon["lex_sense"], lexicon["lex_tag"]).collect()}
    assert got["good"] == "opinion" and got["friendly"] == "opinion" and got["vegan"] == "opinion"
    assert got["quickly"] == "other" and got["walk"] == "other" and got["table"] == "noun"


def test_review_scores(reviews, lexicon):
    got = {r.review_id: (r.food, r.environment, r.service, r.price)
           for r in aspects.score_reviews(reviews, lexicon).collect()}
    assert set(got) == {"r0", "r1", "r2", "r3", "r4"}
    assert got["r0"] == (0.0, 0.0, 0.0, 0.0)
    assert got["r1"] == pytest.approx((1.5, 0.0, 0.0, 0.0))
    assert got["r2"] == pytest.approx((3.75, 0.0, 1.25, 0.0))
    assert got["r3"] == pytest.approx((0.9375, 0.0, 0.0, 0.375))
    assert got["r4"] == (0.0, 0.0, 0.0, 0.0)


def test_profile(reviews, lexicon):
    row = aspects.aspect_profiles(reviews, lexicon).collect()
    assert len(row) == 1
    assert (row[0].ave_stars, row[0].food, row[0].environment, row[0].service, row[0].price) == \
        pytest.approx((3.0, 1.2375, 0.0, 0.25, 0.075))


def test_walks_stop_at_cycles_and_follow_deep_chains(spark):
    deep = [(f"d{i}", 0, f"d{i + 1}") for i in range(40)]
    cyc = [("c0", 0, "c1"), ("c1", 0, "c2"), ("c2", 0, "c0"), ("s", 0, "s")]
    edges = spark.createDataFrame(deep + cyc, "synset_id string, ord int, parent_id string")
    starts = spark.createDataFrame([("d0",), ("c0",), ("c1",), ("s",), ("lone",)], "synset_id string")
    got = {r.synset_id: r.path for r in lx.ancestor_walks(starts, edges, steps_per_round=16).collect()}
    assert got["d0"] == [f"d{i}" for i in range(1, 41)]
    assert got["c0"] == ["c1", "c2"] and got["c1"] == ["c2", "c0"]
    assert got["s"] == [] and got["lone"] == []
