"""DuckDB SQL that states what each query returns, used to test the Spark plans.

The statements run over views named after the input tables.  They are
written in the plain, unoptimised form (score everything, then filter) so they
also check the rewrites the Spark plans use.  Shared pieces are CTE fragments
formatted with the names of the review and business relations.
"""

from __future__ import annotations

from venuerec.functions.text import ENGLISH_STOP_WORDS

# Distinct reviews usable for filtering, the rating matrix, co-occurrence,
# row totals and exact home-city scores.
_CF_CTES = """
r AS (SELECT DISTINCT review_id, user_id, business_id, CAST(stars AS INTEGER) AS stars FROM {review}
      WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL),
m AS (SELECT user_id, business_id, count(*) AS n, sum(stars) AS stars_sum FROM r GROUP BY 1, 2),
c AS (SELECT a.business_id AS item_a, b.business_id AS item_b, sum(a.n * b.n) AS co_count
      FROM m a JOIN m b USING (user_id) GROUP BY 1, 2),
t AS (SELECT item_a, sum(co_count) AS row_total FROM c GROUP BY 1),
p AS (SELECT m.user_id, c.item_a AS business_id,
             CAST(sum(c.co_count * m.stars_sum) AS DOUBLE) / any_value(t.row_total) AS score
      FROM m JOIN c ON c.item_b = m.business_id JOIN t ON t.item_a = c.item_a GROUP BY 1, 2),
v AS (SELECT r.user_id, b.city, b.state, count(*) AS votes FROM r JOIN {business} b USING (business_id)
      WHERE b.city IS NOT NULL AND b.state IS NOT NULL GROUP BY 1, 2, 3),
h AS (SELECT user_id, city, state, votes FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, city || state, city) AS rn
        FROM v) WHERE rn = 1),
hc AS (SELECT p.user_id, p.business_id, p.score FROM p
       JOIN h ON h.user_id = p.user_id
       JOIN {business} b ON b.business_id = p.business_id AND b.city = h.city AND b.state = h.state
       WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.user_id = p.user_id AND m.business_id = p.business_id)),
topk AS (SELECT user_id, business_id, score AS predicted_stars FROM (
           SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id DESC) AS rn
           FROM hc) WHERE rn <= 8)
"""

_RESTAURANTS = "(SELECT * FROM business WHERE categories LIKE '%Restaurant%')"
_RESTAURANT_REVIEWS = """(SELECT DISTINCT r.business_id, r.cool, r.date, r.funny, r.review_id, r.stars, r.text,
        r.useful, r.user_id, b.city AS bus_city
 FROM review r JOIN business b ON b.business_id = r.business_id
 WHERE b.categories LIKE '%Restaurant%')"""


def _cf(review: str = "review", business: str = "business") -> str:
    return "WITH " + _CF_CTES.format(review=review, business=business)


CURATE_RESTAURANTS_SQL = f"SELECT * FROM {_RESTAURANTS}"

CURATE_RESTAURANT_REVIEWS_SQL = f"SELECT * FROM {_RESTAURANT_REVIEWS}"

DEDUPE_REVIEWS_SQL = """
SELECT DISTINCT review_id, user_id, business_id, stars, date, text, useful, funny, cool FROM review
"""

BUSINESS_CATEGORIES_SQL = """
SELECT DISTINCT business_id, item AS category FROM (
  SELECT business_id, regexp_replace(unnest(string_split(categories, ',')), '^\\s+|\\s+$', '', 'g') AS item
  FROM business WHERE categories IS NOT NULL) WHERE item <> ''
"""

RATING_MATRIX_SQL = _cf() + "SELECT user_id, business_id, CAST(n AS BIGINT) AS n, CAST(stars_sum AS BIGINT) AS stars_sum FROM m"

USER_HISTORIES_SQL = _cf() + """
SELECT user_id, CAST(count(*) AS BIGINT) AS reviews,
       list({'business_id': business_id, 'stars': stars} ORDER BY business_id, stars) AS history
FROM r GROUP BY 1
"""

BUSINESS_REVIEWERS_SQL = _cf() + """
SELECT business_id, CAST(count(*) AS BIGINT) AS reviews,
       list({'user_id': user_id, 'stars': stars} ORDER BY user_id, stars) AS reviewers
FROM r GROUP BY 1
"""

ITEM_COOCCURRENCE_SQL = _cf() + "SELECT item_a, item_b, CAST(co_count AS BIGINT) AS co_count FROM c"

COOCCURRENCE_WEIGHTS_SQL = _cf() + """
SELECT c.item_a, c.item_b, CAST(c.co_count AS BIGINT) AS co_count, CAST(t.row_total AS BIGINT) AS row_total,
       CAST(c.co_count AS DOUBLE) / t.row_total AS weight
FROM c JOIN t USING (item_a)
"""

PREDICTED_SCORES_SQL = _cf() + "SELECT user_id, business_id, score FROM p"

HOME_LOCATION_SQL = _cf() + "SELECT user_id, city, state, CAST(votes AS BIGINT) AS votes FROM h"

HOME_CANDIDATE_SCORES_SQL = _cf() + "SELECT user_id, business_id, score FROM hc"

RECOMMEND_TOP_K_HOME_SQL = _cf() + "SELECT user_id, business_id, predicted_stars FROM topk"

RECOMMENDATION_CSV_HANDOFF_SQL = _cf() + "SELECT user_id, business_id, predicted_stars AS score FROM topk"

NUMBER_RECOMMENDATIONS_SQL = _cf() + """
SELECT CAST(row_number() OVER (ORDER BY user_id, predicted_stars DESC, business_id DESC) AS BIGINT) AS id,
       user_id, business_id, predicted_stars FROM topk
"""

RECOMMEND_RESTAURANTS_END_TO_END_SQL = _cf(_RESTAURANT_REVIEWS, _RESTAURANTS) + \
    "SELECT user_id, business_id, predicted_stars FROM topk"

SIMILAR_RESTAURANTS_SQL = _cf() + f"""
, rest AS {_RESTAURANTS},
w AS (SELECT c.item_a, c.item_b, c.co_count, CAST(c.co_count AS DOUBLE) / t.row_total AS weight
      FROM c JOIN t USING (item_a)
      WHERE c.item_a <> c.item_b
        AND c.item_a IN (SELECT business_id FROM rest) AND c.item_b IN (SELECT business_id FROM rest))
SELECT item_a AS business_id, CAST(rk AS INTEGER) AS rank, item_b AS similar_id, weight,
       CAST(co_count AS BIGINT) AS co_count
FROM (SELECT *, row_number() OVER (PARTITION BY item_a ORDER BY weight DESC, item_b) AS rk FROM w)
WHERE rk <= 10
"""


_STOP_WORDS_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

_DISTINCT_TEXT = "(SELECT DISTINCT review_id, business_id, stars, text FROM review WHERE text IS NOT NULL)"

REVIEW_LETTER_TOKENS_SQL = f"""
SELECT review_id, business_id, stars, regexp_extract_all(lower(text), '[a-z]+') AS tokens FROM {_DISTINCT_TEXT}
"""

REVIEW_TOKENS_SQL = f"""
SELECT review_id, business_id, stars,
       list_filter(regexp_extract_all(lower(text), '[a-z]+'), lambda t: NOT list_contains({_STOP_WORDS_LIST}, t)) AS tokens
FROM {_DISTINCT_TEXT}
"""

REVIEW_WHITESPACE_TOKENS_SQL = f"""
SELECT review_id, business_id, regexp_split_to_array(lower(text), '[ \\t\\n\\r\\f\\v]+') AS tokens
FROM {_DISTINCT_TEXT}
"""

BUSINESS_REVIEW_TEXT_SQL = f"""
SELECT business_id, lower(string_agg(text, ' ' ORDER BY text COLLATE "binary")) AS text
FROM {_DISTINCT_TEXT} WHERE business_id IS NOT NULL GROUP BY 1
"""

TOP_TERMS_PER_BUSINESS_SQL = f"""
WITH terms AS (
  SELECT business_id, unnest(list_filter(regexp_extract_all(lower(text), '[a-z]+'),
                                         lambda t: NOT list_contains({_STOP_WORDS_LIST}, t))) AS term
  FROM {_DISTINCT_TEXT} WHERE business_id IS NOT NULL),
counts AS (SELECT business_id, term, count(*) AS occurrences FROM terms GROUP BY 1, 2)
SELECT business_id, CAST(rk AS INTEGER) AS rank, term, CAST(occurrences AS BIGINT) AS occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY occurrences DESC, term COLLATE "binary") AS rk
  FROM counts) WHERE rk <= 10
"""

_KEYWORDS = """
s AS (SELECT DISTINCT search_id, city, state, k, keywords FROM visitor_search),
kw AS (SELECT DISTINCT search_id, kw AS keyword FROM (
         SELECT search_id, unnest(string_split(keywords, '-')) AS kw FROM s WHERE keywords IS NOT NULL)
       WHERE kw <> ''),
tok AS (SELECT DISTINCT review_id, business_id, unnest(regexp_split_to_array(lower(text), '[ \\t\\n\\r\\f\\v]+')) AS token
        FROM review WHERE text IS NOT NULL AND business_id IS NOT NULL),
mb AS (SELECT kw.search_id, tok.business_id, count(DISTINCT tok.review_id) AS matches
       FROM tok JOIN kw ON tok.token = kw.keyword GROUP BY 1, 2)
"""

VISITOR_MATCHING_BUSINESSES_SQL = "WITH " + _KEYWORDS + \
    "SELECT search_id, business_id, CAST(matches AS BIGINT) AS matches FROM mb"

VISITOR_KEYWORD_TOP_K_SQL = "WITH " + _KEYWORDS + """,
c AS (SELECT mb.search_id, b.business_id, b.name, b.stars, s.k FROM mb
      JOIN s ON s.search_id = mb.search_id
      JOIN business b ON b.business_id = mb.business_id AND b.city = s.city AND b.state = s.state)
SELECT search_id, CAST(rk AS INTEGER) AS rank, business_id, name, stars FROM (
  SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY stars DESC, business_id) AS rk FROM c)
WHERE rk <= k
"""

CITY_TOP_RATED_SQL = f"""
SELECT city, state, CAST(rk AS INTEGER) AS rank, business_id, name, stars FROM (
  SELECT *, row_number() OVER (PARTITION BY city, state ORDER BY stars DESC, business_id) AS rk
  FROM {_RESTAURANTS} WHERE city IS NOT NULL AND state IS NOT NULL) WHERE rk <= 10
"""

_VALID_DATE = """(date IS NOT NULL AND regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
  AND CASE WHEN length(date) = 10 THEN try_strptime(date, '%Y-%m-%d') IS NOT NULL
           ELSE try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL END)"""

REVIEW_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM review),
pairs AS (SELECT user_id, business_id, count(*) - 1 AS extra FROM d
          WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY 1, 2),
counts AS (
  SELECT 'repeated_row' AS "check", (SELECT count(*) FROM review) - (SELECT count(*) FROM d) AS failures
  UNION ALL SELECT 'repeat_review', (SELECT coalesce(sum(extra), 0) FROM pairs)
  UNION ALL SELECT 'null_user', count(*) FILTER (WHERE user_id IS NULL) FROM d
  UNION ALL SELECT 'null_business', count(*) FILTER (WHERE business_id IS NULL) FROM d
  UNION ALL SELECT 'unknown_business', count(*) FILTER (WHERE business_id IS NOT NULL
                   AND business_id NOT IN (SELECT business_id FROM business)) FROM d
  UNION ALL SELECT 'null_stars', count(*) FILTER (WHERE stars IS NULL) FROM d
  UNION ALL SELECT 'stars_out_of_range', count(*) FILTER (WHERE stars IS NOT NULL AND stars NOT BETWEEN 1 AND 5) FROM d
  UNION ALL SELECT 'null_text', count(*) FILTER (WHERE text IS NULL) FROM d
  UNION ALL SELECT 'blank_text', count(*) FILTER (WHERE text IS NOT NULL AND regexp_matches(text, '^[ \\t\\n\\r\\f\\v]*$')) FROM d
  UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE NOT {_VALID_DATE}) FROM d)
SELECT "check", CAST(failures AS BIGINT) AS failures FROM counts
"""

BUSINESS_QUALITY_REPORT_SQL = """
SELECT "check", CAST(failures AS BIGINT) AS failures FROM (
  SELECT 'null_categories' AS "check", count(*) FILTER (WHERE categories IS NULL) AS failures FROM business
  UNION ALL SELECT 'null_city', count(*) FILTER (WHERE city IS NULL) FROM business
  UNION ALL SELECT 'null_state', count(*) FILTER (WHERE state IS NULL) FROM business
  UNION ALL SELECT 'untrimmed_city', count(*) FILTER (WHERE regexp_matches(city, '^[ \\t\\n\\r\\f\\v]|[ \\t\\n\\r\\f\\v]$')) FROM business
  UNION ALL SELECT 'empty_address', count(*) FILTER (WHERE regexp_matches(address, '^[ \\t\\n\\r\\f\\v]*$')) FROM business
  UNION ALL SELECT 'empty_postal_code', count(*) FILTER (WHERE regexp_matches(postal_code, '^[ \\t\\n\\r\\f\\v]*$')) FROM business
  UNION ALL SELECT 'multiline_address', count(*) FILTER (WHERE regexp_matches(address, '[\\n\\r]')) FROM business
  UNION ALL SELECT 'bad_stars', count(*) FILTER (WHERE stars IS NULL OR stars NOT IN (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) FROM business
  UNION ALL SELECT 'null_attributes', count(*) FILTER (WHERE attributes IS NULL) FROM business)
"""

REVIEWS_OF_UNKNOWN_BUSINESSES_SQL = """
SELECT business_id, CAST(count(DISTINCT review_id) AS BIGINT) AS reviews, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       min(date COLLATE "binary") AS first_date, max(date COLLATE "binary") AS last_date
FROM review WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM business) GROUP BY 1
"""

LOCATION_VARIANTS_REPORT_SQL = """
WITH k AS (SELECT city, state,
                  lower(regexp_replace(regexp_replace(city, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'), '[ \\t\\n\\r\\f\\v]+', ' ', 'g')) AS city_key,
                  lower(regexp_replace(regexp_replace(state, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'), '[ \\t\\n\\r\\f\\v]+', ' ', 'g')) AS state_key
           FROM business WHERE city IS NOT NULL AND state IS NOT NULL)
SELECT city_key, state_key, CAST(count(DISTINCT (city, state)) AS BIGINT) AS variants, CAST(count(*) AS BIGINT) AS businesses
FROM k GROUP BY 1, 2 HAVING count(DISTINCT (city, state)) > 1
"""

CITY_RESTAURANT_SUMMARY_SQL = f"""
WITH rest AS (SELECT * FROM {_RESTAURANTS} WHERE city IS NOT NULL AND state IS NOT NULL),
d AS (SELECT DISTINCT review_id, user_id, business_id, stars FROM review),
rv AS (SELECT rest.city, rest.state, count(*) AS reviews, count(DISTINCT d.user_id) AS reviewers, avg(d.stars) AS mean_review_stars
       FROM d JOIN rest USING (business_id) GROUP BY 1, 2),
ls AS (SELECT city, state, count(*) AS restaurants, avg(stars) AS mean_listed_stars FROM rest GROUP BY 1, 2)
SELECT ls.city, ls.state, CAST(restaurants AS BIGINT) AS restaurants, CAST(coalesce(reviews, 0) AS BIGINT) AS reviews,
       CAST(coalesce(reviewers, 0) AS BIGINT) AS reviewers, mean_listed_stars, mean_review_stars
FROM ls LEFT JOIN rv ON rv.city = ls.city AND rv.state = ls.state
"""

BUSINESS_REVIEW_STATS_SQL = """
WITH d AS (SELECT DISTINCT review_id, user_id, business_id, stars, date FROM review WHERE business_id IS NOT NULL),
st AS (SELECT business_id, count(*) AS reviews, count(DISTINCT user_id) AS reviewers, avg(stars) AS mean_stars,
              min(date COLLATE "binary") AS first_date, max(date COLLATE "binary") AS last_date FROM d GROUP BY 1)
SELECT b.business_id, CAST(coalesce(reviews, 0) AS BIGINT) AS reviews, CAST(coalesce(reviewers, 0) AS BIGINT) AS reviewers,
       mean_stars, first_date, last_date, b.review_count AS listed_count, b.stars AS listed_stars
FROM business b LEFT JOIN st USING (business_id)
"""

USER_ACTIVITY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT review_id, user_id, business_id, date FROM review WHERE user_id IS NOT NULL),
j AS (SELECT d.*, b.city, b.state FROM d LEFT JOIN business b USING (business_id))
SELECT user_id, CAST(count(*) AS BIGINT) AS reviews, CAST(count(DISTINCT business_id) AS BIGINT) AS businesses,
       CAST(count(DISTINCT CASE WHEN city IS NOT NULL AND state IS NOT NULL THEN (city, state) END) AS BIGINT) AS cities,
       CAST(count(business_id) - count(DISTINCT business_id) AS BIGINT) AS repeat_reviews,
       min(date COLLATE "binary") AS first_date, max(date COLLATE "binary") AS last_date
FROM j GROUP BY 1
"""

RECOMMENDATION_COVERAGE_BY_CITY_SQL = _cf() + """,
per_user AS (SELECT user_id, count(*) AS recs FROM topk GROUP BY 1)
SELECT h.city, h.state, CAST(count(*) AS BIGINT) AS users, CAST(count(per_user.recs) AS BIGINT) AS served_users,
       CAST(coalesce(sum(per_user.recs), 0) AS BIGINT) AS recommendations
FROM h LEFT JOIN per_user USING (user_id) GROUP BY 1, 2
"""

WORD_CLASSES_SQL = """
WITH f AS (SELECT lemma, arg_min(pos, sense_no) AS first_pos FROM lex_sense GROUP BY 1)
SELECT f.lemma, f.first_pos, t.tag,
       CASE WHEN f.first_pos = 'n' AND t.tag = 'NN' THEN 'noun'
            WHEN f.first_pos = 'a' OR t.tag IN ('JJ', 'JJS') THEN 'opinion' ELSE 'other' END AS word_class
FROM f LEFT JOIN lex_tag t ON t.word = f.lemma
"""

OPINION_SCORES_SQL = """
WITH a AS (SELECT lemma, arg_min(synset_id, sense_no) AS synset_id FROM lex_sense WHERE pos = 'a' GROUP BY 1)
SELECT a.lemma, s.pos_score AS score FROM a LEFT JOIN lex_synset s USING (synset_id)
"""

HYPERNYM_ANCESTORS_SQL = """
WITH RECURSIVE p AS (SELECT synset_id, arg_max(parent_id, ord) AS parent_id FROM lex_hypernym GROUP BY 1),
starts AS (SELECT DISTINCT synset_id FROM lex_sense WHERE pos = 'n'),
walk(synset_id, depth, ancestor_id, path) AS (
  SELECT s.synset_id, 1, p.parent_id, [s.synset_id, p.parent_id]
  FROM starts s JOIN p ON p.synset_id = s.synset_id WHERE p.parent_id <> s.synset_id
  UNION ALL
  SELECT w.synset_id, w.depth + 1, p.parent_id, list_append(w.path, p.parent_id)
  FROM walk w JOIN p ON p.synset_id = w.ancestor_id WHERE NOT list_contains(w.path, p.parent_id))
SELECT w.synset_id, CAST(w.depth AS INTEGER) AS depth, w.ancestor_id, s.head AS ancestor_head
FROM walk w LEFT JOIN lex_synset s ON s.synset_id = w.ancestor_id
"""

DAILY_REVIEW_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT review_id, business_id, stars, date FROM review
           WHERE business_id IS NOT NULL AND regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL)
SELECT business_id, CAST(strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS reviews, CAST(coalesce(sum(stars), 0) AS BIGINT) AS stars_sum
FROM d GROUP BY 1, 2
"""

RECOMMENDATION_HOLDOUT_QUALITY_SQL = """
WITH u AS (SELECT DISTINCT review_id, user_id, business_id, CAST(stars AS INTEGER) AS stars, date FROM review
           WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND date IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date COLLATE "binary" DESC, review_id COLLATE "binary" DESC) AS rk,
                  count(*) OVER (PARTITION BY user_id) AS reviews FROM u),
latest AS (SELECT user_id, review_id AS held_review, business_id AS held_business FROM ranked WHERE rk = 1 AND reviews >= 2),
training AS (SELECT review_id, user_id, business_id, stars FROM u WHERE review_id NOT IN (SELECT held_review FROM latest)),
""" + _CF_CTES.format(review="training", business="business") + """,
ev AS (SELECT l.user_id, h.city, h.state,
              EXISTS (SELECT 1 FROM topk WHERE topk.user_id = l.user_id) AS served,
              EXISTS (SELECT 1 FROM topk WHERE topk.user_id = l.user_id AND topk.business_id = l.held_business) AS hit,
              EXISTS (SELECT 1 FROM training t WHERE t.user_id = l.user_id AND t.business_id = l.held_business) AS again
       FROM latest l JOIN h ON h.user_id = l.user_id)
SELECT city, state, CAST(count(*) FILTER (WHERE NOT again) AS BIGINT) AS evaluated,
       CAST(count(*) FILTER (WHERE served AND NOT again) AS BIGINT) AS served,
       CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS hits, CAST(count(*) FILTER (WHERE again) AS BIGINT) AS repeat_visits,
       CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / nullif(count(*) FILTER (WHERE NOT again), 0) AS hit_rate
FROM ev GROUP BY 1, 2
"""

# The serving table given the aspect profiles as an extra view named ``profiles``
# (business_id, ave_stars, food, environment, service, price).
_SERVING_ROWS = """,
j AS (SELECT b.address, b.business_id AS businessId, b.name AS businessName, b.categories, b.city,
             'food' AS feature1, 'environment' AS feature2, 'service' AS feature3, 'price' AS feature4,
             b.postal_code AS postalCode, p.ave_stars AS stars, b.state, t.user_id AS userId,
             p.food AS score1, p.environment AS score2, p.service AS score3, p.price AS score4
      FROM topk t JOIN business b ON b.business_id = t.business_id JOIN profiles p ON p.business_id = t.business_id)
SELECT CAST(row_number() OVER (ORDER BY userId, stars DESC NULLS LAST, businessId) AS BIGINT) AS id, * FROM j
"""

SERVING_TABLE_GIVEN_PROFILES_SQL = _cf() + _SERVING_ROWS

# The same on curated restaurants and restaurant reviews (profiles from restaurant reviews).
SERVING_TABLE_CURATED_GIVEN_PROFILES_SQL = _cf(_RESTAURANT_REVIEWS, _RESTAURANTS) + \
    _SERVING_ROWS.replace("JOIN business b", f"JOIN {_RESTAURANTS} b")

# Signed-in users' first 8 serving rows, given the serving table as a view named ``serving``.
USER_LOGIN_RECOMMENDATIONS_GIVEN_SERVING_SQL = _USER_PAGES = """
SELECT userId AS user_id, CAST(rk AS INTEGER) AS rank, businessId AS business_id, businessName AS name, address
FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY id) AS rk FROM serving
      WHERE userId IN (SELECT user_id FROM user_login WHERE user_id IS NOT NULL))
WHERE rk <= 8
"""

# Visitor search answers given the aspect profiles as a view named ``profiles``.
VISITOR_SEARCH_RESULTS_GIVEN_PROFILES_SQL = "WITH " + _KEYWORDS + """,
c AS (SELECT mb.search_id, s.k, b.* FROM mb
      JOIN s ON s.search_id = mb.search_id
      JOIN business b ON b.business_id = mb.business_id AND b.city = s.city AND b.state = s.state
      WHERE b.business_id IN (SELECT business_id FROM profiles))
SELECT c.search_id, c.address, c.business_id AS businessId, c.name AS businessName, c.categories, c.city,
       'food' AS feature1, 'environment' AS feature2, 'service' AS feature3, 'price' AS feature4,
       c.postal_code AS postalCode, c.stars, c.state, p.food AS score1, p.environment AS score2,
       p.service AS score3, p.price AS score4
FROM (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY stars DESC, business_id) AS rk FROM c) c
JOIN profiles p ON p.business_id = c.business_id
WHERE rk <= k
"""

_CATEGORY_ITEMS = """(SELECT DISTINCT business_id, item AS category FROM (
  SELECT business_id, regexp_replace(unnest(string_split(categories, ',')), '^\\s+|\\s+$', '', 'g') AS item
  FROM business WHERE categories IS NOT NULL) WHERE item <> '')"""

# Recommendations narrowed to the cuisines of each login, given ``serving``.
CUISINE_FILTERED_RECOMMENDATIONS_GIVEN_SERVING_SQL = f"""
WITH ur AS ({_USER_PAGES}),
req AS (SELECT DISTINCT login_id, user_id, lower(c) AS cuisine FROM (
          SELECT login_id, user_id,
                 regexp_replace(unnest(string_split(cuisines, ',')), '^\\s+|\\s+$', '', 'g') AS c
          FROM user_login WHERE user_id IS NOT NULL AND cuisines IS NOT NULL) WHERE c <> ''),
cats AS (SELECT DISTINCT business_id, lower(category) AS cuisine FROM {_CATEGORY_ITEMS})
SELECT DISTINCT req.login_id, ur.user_id, ur.rank, ur.business_id, ur.name
FROM req JOIN ur ON ur.user_id = req.user_id
JOIN cats ON cats.business_id = ur.business_id AND cats.cuisine = req.cuisine
"""

# Category averages over profiled restaurants, given ``profiles``.
CUISINE_ASPECT_SUMMARY_GIVEN_PROFILES_SQL = f"""
WITH rp AS (SELECT p.* FROM profiles p JOIN {_RESTAURANTS} r USING (business_id))
SELECT ci.category, CAST(count(DISTINCT rp.business_id) AS BIGINT) AS businesses, avg(rp.food) AS food,
       avg(rp.environment) AS environment, avg(rp.service) AS service, avg(rp.price) AS price
FROM rp JOIN {_CATEGORY_ITEMS} ci USING (business_id) GROUP BY 1
"""

# The best five located restaurants per city and aspect, given ``profiles``.
ASPECT_LEADERS_BY_CITY_GIVEN_PROFILES_SQL = f"""
WITH rp AS (SELECT r.city, r.state, p.* FROM profiles p JOIN {_RESTAURANTS} r USING (business_id)
            WHERE r.city IS NOT NULL AND r.state IS NOT NULL),
x AS (SELECT city, state, 'food' AS aspect, business_id, food AS score FROM rp
      UNION ALL SELECT city, state, 'environment', business_id, environment FROM rp
      UNION ALL SELECT city, state, 'service', business_id, service FROM rp
      UNION ALL SELECT city, state, 'price', business_id, price FROM rp)
SELECT city, state, aspect, CAST(rk AS INTEGER) AS rank, business_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY city, state, aspect ORDER BY score DESC, business_id) AS rk
  FROM x WHERE score IS NOT NULL) WHERE rk <= 5
"""

# Chart rows per profile, given ``profiles``.
ASPECT_HISTOGRAM_GIVEN_PROFILES_SQL = """
SELECT business_id, 1 AS ord, 'food' AS aspect, food AS score FROM profiles
UNION ALL SELECT business_id, 2, 'environment', environment FROM profiles
UNION ALL SELECT business_id, 3, 'service', service FROM profiles
UNION ALL SELECT business_id, 4, 'price', price FROM profiles
"""

STATEMENTS = {
    "curate_restaurants": CURATE_RESTAURANTS_SQL,
    "curate_restaurant_reviews": CURATE_RESTAURANT_REVIEWS_SQL,
    "dedupe_reviews": DEDUPE_REVIEWS_SQL,
    "business_categories": BUSINESS_CATEGORIES_SQL,
    "rating_matrix": RATING_MATRIX_SQL,
    "user_histories": USER_HISTORIES_SQL,
    "business_reviewers": BUSINESS_REVIEWERS_SQL,
    "item_cooccurrence": ITEM_COOCCURRENCE_SQL,
    "cooccurrence_weights": COOCCURRENCE_WEIGHTS_SQL,
    "predicted_scores": PREDICTED_SCORES_SQL,
    "home_location": HOME_LOCATION_SQL,
    "home_candidate_scores": HOME_CANDIDATE_SCORES_SQL,
    "recommend_top_k_home": RECOMMEND_TOP_K_HOME_SQL,
    "recommendation_csv_handoff": RECOMMENDATION_CSV_HANDOFF_SQL,
    "number_recommendations": NUMBER_RECOMMENDATIONS_SQL,
    "recommend_restaurants_end_to_end": RECOMMEND_RESTAURANTS_END_TO_END_SQL,
    "similar_restaurants": SIMILAR_RESTAURANTS_SQL,
    "recommendation_holdout_quality": RECOMMENDATION_HOLDOUT_QUALITY_SQL,
    "review_letter_tokens": REVIEW_LETTER_TOKENS_SQL,
    "review_tokens": REVIEW_TOKENS_SQL,
    "word_classes": WORD_CLASSES_SQL,
    "opinion_scores": OPINION_SCORES_SQL,
    "hypernym_ancestors": HYPERNYM_ANCESTORS_SQL,
}
