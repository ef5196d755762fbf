"""Scoring holds the scores that exist, not one for every user and business of a block."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from venuerec.operators import score_blocks


def test_few_links_in_a_large_block_take_little_memory():
    n = 50_000
    edges = pa.table({"item_a": [*range(n), 1], "item_b": [*range(n), 0], "co_count": [1] * (n + 1), "row_total": [2] * n + [0]})
    rated = pa.table({"user_id": [f"u{i}" for i in range(40)], "item_b": [0] * 40, "stars_sum": [4] * 40})
    tracemalloc.start()
    made = pa.concat_tables(score_blocks._multiply(rated, edges, 8, True))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert made.to_pylist() == [{"user_id": f"u{i}", "business_id": 1, "score": 2.0} for i in range(40)]
    assert peak < 20_000_000
