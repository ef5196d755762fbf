"""Listing versions, day-wise loading, sessions and reach against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise_rows, spark_rows
from venuerec.operators import reach
from venuerec.operators.history import business_history, reviews_with_listing
from venuerec.plans import jobs, queries
from venuerec.sources.tables import load


def _is_object(line):
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_days_load_whole_or_not_at_all(spark, data_root, scratch_dir, folder):
    feed = load(spark, f"{data_root}/{folder}", "review_feed")
    got = {r.day: tuple(r)[1:] for r in jobs.load_review_days_job(spark, feed, f"{scratch_dir}/days").collect()}
    days = defaultdict(list)
    for r in feed.collect():
        days[r.received_at.date()].append((r.line_no, _is_object(r.line)))
    want = {day: (len(lines), all(ok for _, ok in lines), min((n for n, ok in lines if not ok), default=None))
            for day, lines in days.items()}
    assert got == want
    written = Counter(r.day for r in spark.read.parquet(f"{scratch_dir}/days/review").select("day").collect())
    assert written == {day: n for day, (n, loaded, _) in want.items() if loaded}


def _business(spark, rows):
    columns = ("business_id", "name", "address", "city", "state", "postal_code", "categories", "stars", "review_count", "is_open")
    return spark.createDataFrame([(i, name, *["x"] * 5, 3.0, 1, 1) for i, name in rows],
                                 ", ".join(f"{c} {t}" for c, t in zip(columns, ["string"] * 7 + ["double", "int", "int"])))


# Made-up updates: a redelivered line, one that changes nothing, one that restores the stored name, a new business.
UPDATES = [(1, 5, {"business_id": "a", "name": "A2"}), (2, 5, {"business_id": "a", "name": "A2"}),
           (3, 7, {"business_id": "a", "name": None, "stars": 3.0}), (4, 6, {"business_id": "new", "name": "N"}),
           (5, 9, {"business_id": "a", "stars": 4.5}), (6, 9, {"name": "no id"})]


def _updates(spark):
    return spark.createDataFrame([(n, dt.datetime(2020, 1, day), json.dumps(line)) for n, day, line in UPDATES],
                                 "line_no long, received_at timestamp, line string")


def test_versions_and_the_reviews_of_their_time(spark):
    history = business_history(_business(spark, [("a", "A"), ("b", "B")]), _updates(spark))
    got = sorted((r.business_id, r.version, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day, r.name, r.stars)
                 for r in history.collect())
    assert got == [("a", 1, None, 5, "A", 3.0), ("a", 2, 5, 7, "A2", 3.0), ("a", 3, 7, 9, "A", 3.0),
                   ("a", 4, 9, None, "A", 4.5), ("b", 1, None, None, "B", 3.0), ("new", 1, 6, None, "N", None)]
    reviews = [("1", "a", "2020-01-05"), ("2", "a", "2020-01-04 23:59:59"), ("3", "a", "2020-01-08 10:00:00"),
               ("4", "new", "2020-01-05"), ("5", "new", "2020-01-06 00:00:00"), ("6", None, "2020-01-06"), ("7", "a", None),
               ("8", "a", "2020-02-30"), ("9", "a", "2020-1-5"), ("10", "zzz", "2020-01-06"), ("1", "a", "2020-01-05"),
               ("11", "b", "2020-01-06 25:00:00"), *((f"hot{i}", "a", "2021-01-01") for i in range(40))]
    frame = spark.createDataFrame([(i, b, 5, date) for i, b, date in reviews],
                                  "review_id string, business_id string, stars int, date string")
    want = {"1": 2, "2": 1, "3": 3, "4": None, "5": 1, "6": None, "7": None, "8": None, "9": None, "10": None, "11": None,
            **{f"hot{i}": 4 for i in range(40)}}
    for hot_key_rows in (None, 5):  # the second splits business a over several tasks
        rows = reviews_with_listing(frame, history, hot_key_rows).collect()
        assert len(rows) == len(want) and {r.review_id: r.version for r in rows} == want


def test_reach_is_close_and_grows_by_day(spark, sf001, scratch_dir):
    review, business = load(spark, sf001, "review"), load(spark, sf001, "business")
    early = F.coalesce(F.col("date"), F.lit("")) < "2020"
    reach.add_reviewer_sketches(review.where(early), business, scratch_dir, hot_key_rows=50)
    reach.add_reviewer_sketches(review.where(~early), business, scratch_dir)
    got = {(r.level, r.state, r.city, r.year): r.reviewers_est for r in reach.reviewer_reach(spark, scratch_dir).collect()}
    places = {r.business_id: (r.state, r.city) for r in business.collect() if r.state is not None and r.city is not None}
    users = defaultdict(set)
    for r in review.collect():
        if r.user_id is not None and r.business_id in places and r.date:
            year, (state, city) = dt.date.fromisoformat(r.date[:10]).year, places[r.business_id]
            for key in (("city", state, city, year), ("state", state, None, year), ("total", None, None, year)):
                users[key].add(r.user_id)
    assert got.keys() == users.keys()
    assert all(abs(got[key] - len(found)) <= 0.05 * len(found) for key, found in users.items())


def _sessions(events):
    by_user = defaultdict(list)
    for kind, user, at in events:
        by_user[user].append((at, kind))
    out = []
    for user, found in by_user.items():
        found.sort()
        for i, (at, kind) in enumerate(found):
            if not i or at - found[i - 1][0] >= dt.timedelta(days=30):
                out.append([user, at, at, 0, 0])
            out[-1][2] = at
            out[-1][3 if kind == "login" else 4] += 1
    return sorted(map(tuple, out))


def test_refresh_turns_the_old_table_into_the_new(spark, sf0001, scratch_dir):
    tables = [load(spark, sf0001, name) for name in ("business", "review", "business_feed", "review_feed")]
    lexicon = queries.load_lexicon(spark, sf0001)
    changes = jobs.refresh_serving_job(spark, *tables, lexicon, 8, scratch_dir)
    columns = changes.columns[1:]
    before, after = (jobs.read_export(spark, f"{scratch_dir}/{name}/chain/serving", jobs.SERVING_SCHEMA).select(columns)
                     for name in ("before", "after"))
    assert changes.count() > 0
    kept = before.join(changes, ["userId", "businessId"], "left_anti").select(columns)
    applied = kept.unionByName(changes.where("change != 'delete'").select(columns))
    assert normalise_rows(spark_rows(applied)) == normalise_rows(spark_rows(after))
    merged = [spark.read.parquet(f"{scratch_dir}/merged-{name}/{name}") for name in ("business", "review")]
    assert jobs.refresh_serving_job(spark, *merged, *tables[2:], lexicon, 8, f"{scratch_dir}/again").count() == 0
