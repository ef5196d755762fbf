"""Physical plans stay in the JVM and never pair rows without a key."""

from __future__ import annotations

import pytest

from venuerec.plans import queries

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")

BATCH_QUERIES = [
    "rating_matrix", "user_histories", "item_cooccurrence", "cooccurrence_weights", "predicted_scores",
    "home_location", "home_candidate_scores", "recommend_top_k_home", "number_recommendations",
    "similar_restaurants", "recommendation_holdout_quality", "curate_restaurant_reviews", "dedupe_reviews",
    "review_letter_tokens", "review_tokens", "lemmatize_tokens", "word_classes", "noun_aspects",
    "opinion_scores", "aspect_sequences", "pair_opinions", "review_aspect_scores", "aspect_profiles",
    
    "visitor_search_results", "business_categories", "serving_table",
    
    
    
    
    "ingest_review_feed", "ingest_business_feed",
]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_has_no_python_or_cartesian_nodes(spark, sf0001, name):
    df = getattr(queries, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN if node in plan]
