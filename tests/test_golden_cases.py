"""Hand-built cases for collaborative filtering, tokenizing, curation and keyword search."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise_rows
from venuerec.functions.text import letter_tokens, whitespace_tokens, without_stop_words
from venuerec.operators import collaborative as cf
from venuerec.operators import curation
from venuerec.sources.tables import BUSINESS_SCHEMA, REVIEW_SCHEMA

# Businesses A-D and F are in Vancouver, BC; E is in Toronto, ON; X has no business row.
PLACES = {"A": ("Vancouver", "BC"), "B": ("Vancouver", "BC"), "C": ("Vancouver", "BC"), "D": ("Vancouver", "BC"),
          "E": ("Toronto", "ON"), "F": ("Vancouver", "BC")}
REVIEWS = {
    "u1": [("A", 5), ("B", 3)],
    "u2": [("A", 4), ("B", 2), ("C", 5), ("D", 5)],
    "u3": [("E", 5), ("B", 4), ("A", 1)],
    "u4": [("A", 2), ("A", 4), ("F", 3)],
    "u5": [("E", 4), ("X", 5), ("F", 2)],
    "u6": [("X", 3)],
}


@pytest.fixture()
def cf_tables(spark):
    business = spark.createDataFrame(
        [(b, f"name {b}", None, "1 Main St", c, s, "V5K", 49.0, -123.0, 4.0, 10, 1, "Restaurants", None)
         for b, (c, s) in PLACES.items()], BUSINESS_SCHEMA)
    rows, n = [], 0
    for user, items in REVIEWS.items():
        for b, stars in items:
            n += 1
            rows.append((f"r{n}", user, b, stars, "2020-01-01", "ok", 0, 0, 0))
    rows.append(("r1", "u1", "A", 5, "2020-01-01", "ok", 0, 0, 0))  # a repeated delivery of r1
    return business, spark.createDataFrame(rows, REVIEW_SCHEMA)


def test_cooccurrence_row_totals(cf_tables):
    _, review = cf_tables
    ratings = cf.rating_matrix(review)
    hot = cf.hot_ratings(ratings)
    totals = {r.item_a: r.row_total for r in cf.row_totals(ratings, hot).collect()}
    assert totals == {"A": 15, "B": 9, "C": 4, "D": 4, "E": 6, "F": 6, "X": 4}
    co = {(r.item_a, r.item_b): r.co_count for r in cf.item_cooccurrence(ratings, hot).collect()}
    assert co[("A", "A")] == 7 and co[("A", "F")] == 2 and ("B", "F") not in co
    assert all(co[(b, a)] == c for (a, b), c in co.items())


@pytest.mark.parametrize("hot_rows", [None, 2])
def test_top_k_home(cf_tables, hot_rows):
    business, review = cf_tables
    got = {(r.user_id, r.business_id): r.predicted_stars
           for r in cf.recommend_top_k_home(review, business, 2, hot_key_rows=hot_rows).collect()}
    assert got == pytest.approx({("u1", "D"): 2.0, ("u1", "C"): 2.0, ("u2", "F"): 8 / 6,
                                 ("u3", "D"): 1.25, ("u3", "C"): 1.25, ("u4", "B"): 2.0, ("u4", "D"): 1.5})


def test_home_location_ties(cf_tables):
    business, review = cf_tables
    ratings = cf.rating_matrix(review)
    homes = {r.user_id: (r.city, r.state, r.votes)
             for r in cf.home_location(ratings, cf.business_locations(business), cf.hot_ratings(ratings)).collect()}
    assert homes["u3"] == ("Vancouver", "BC", 2)
    assert homes["u5"] == ("Toronto", "ON", 1)
    assert "u6" not in homes


def test_k_zero_gives_nothing(cf_tables):
    business, review = cf_tables
    assert cf.recommend_top_k_home(review, business, 0).count() == 0


def test_tokenizers(spark):
    df = spark.createDataFrame([("The café wasn't GREAT!! 5stars",), ("",), (" a\tb ",)], "text string")
    rows = df.select(letter_tokens(F.col("text")).alias("a"), whitespace_tokens(F.col("text")).alias("w"),
                     without_stop_words(letter_tokens(F.col("text"))).alias("s")).collect()
    assert rows[0].a == ["the", "caf", "wasn", "t", "great", "stars"]
    assert rows[0].s == ["caf", "wasn", "great", "stars"]
    assert rows[0].w == ["the", "café", "wasn't", "great!!", "5stars"]
    assert rows[1].a == [] and rows[1].w == [""]
    assert rows[2].w == ["", "a", "b", ""]


def test_restaurant_filter(spark):
    rows = [(b, "n", None, "x", "c", "s", "p", 0.0, 0.0, 4.0, 1, 1, cats, None)
            for b, cats in [("k1", "Restaurant Supplies"), ("k2", "restaurants"), ("k3", None), ("k4", "Food, Restaurants")]]
    business = spark.createDataFrame(rows, BUSINESS_SCHEMA)
    assert sorted(r.business_id for r in curation.curate_restaurants(business).collect()) == ["k1", "k4"]


def test_salted_curation_equals_plain(spark, sf001):
    from venuerec.sources.tables import load
    business, review = load(spark, sf001, "business"), load(spark, sf001, "review")
    plain = curation.curate_restaurant_reviews(business, review, hot_key_rows=None).collect()
    salted = curation.curate_restaurant_reviews(business, review, hot_key_rows=50).collect()
    assert normalise_rows(plain) == normalise_rows(salted)
