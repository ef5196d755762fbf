"""Operators over whole tables against brute force on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import random
from math import sqrt

import numpy as np
import pytest

import corpus_pipeline
from venuerec.llm import vectors
from venuerec.llm.archives import archive_and_index, merge_sorted
from venuerec.llm.chat import format_reply_trees, parse_turns
from venuerec.llm.components import connected_components
from venuerec.llm.mixing import mix_sources, source_targets
from venuerec.llm.near_duplicates import near_duplicate_groups, shingle_hashes
from venuerec.llm.vectors import near_duplicate_vectors


def _groups(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components(spark):
    links = [(1, 2), (3, 2), (9, 8), (7, 9), (5, 5), (3, 1), *((i, i + 1) for i in range(20, 60))]
    rows = connected_components(spark.createDataFrame([*links, (None, 4)], "a long, b long")).collect()
    want = _groups({i for pair in links for i in pair}, links)
    assert {r.node: r.component for r in rows} == {i: c for i, c in want.items() if i != c}


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(1)
    base = ["w%d" % draw.randrange(400) for _ in range(120)]
    texts = {}
    for i in range(60):  # chains of edits, so that some links exist only through others
        base = list(base)
        for _ in range(draw.choice([0, 1, 4, 9])):
            base[draw.randrange(120)] = "w%d" % draw.randrange(400)
        texts[i] = " ".join(base)
    texts |= {100: None, 101: "", 102: " \n", 103: "One", 104: "one", 105: "two"}
    rows = [(i, t, "x") for i, t in texts.items()] + [(0, texts[0], "again")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, component_id string"), words_per_shingle=2)
    sets = {i: set(shingle_hashes(t, 2).tolist()) for i, t in texts.items()}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _groups(sets, linked)
    out = found.collect()
    assert len(out) == len(rows)
    assert all((r.component_id, r.kept, r.n_shingles) == (want[r.doc_id], want[r.doc_id] == r.doc_id, len(sets[r.doc_id])) for r in out)
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 8))
    points = [(centres[i % 6] + draw.normal(scale=0.25, size=8)).tolist() for i in range(200)]
    rows = [(i, v, i % 2) for i, v in enumerate(points)] + [
        (300, points[0], 0), (301, points[0], None), (302, None, 0), (303, [0.0] * 8, 0), (304, [float("nan")] * 8, 0),
        (305, [1.0, None], 0), (306, [1.0, 0.0], 0), (307, [2.0, 0.0], 0), (308, [], 0)]
    usable = {i: (np.array(v), l) for i, v, l in rows if i not in (301, 302, 303, 304, 305, 308)}
    linked = [(a, b) for a, (v, k) in usable.items() for b, (w, m) in usable.items() if a < b and k == m and len(v) == len(w)
              and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93]
    want = _groups([r[0] for r in rows], linked)
    out = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(out) == len(rows)
    for r in out:
        assert (r.n_links, r.component_id) == (sum(r.vec_id in pair for pair in linked), want[r.vec_id])


@pytest.mark.parametrize("exact", [True, False])
def test_links_across_the_borders_of_many_cells(spark, monkeypatch, exact):
    monkeypatch.setattr(vectors, "CELL_VECTORS", 40)
    monkeypatch.setattr(vectors, "MOST_CENTROIDS", 8)  # so that cells are refined by a second set of centroids
    draw = np.random.default_rng(8)
    points = np.repeat(draw.normal(size=(500, 32)), 4, axis=0) + draw.normal(scale=0.24, size=(2000, 32))
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = units @ units.T >= 0.93
    np.fill_diagonal(linked, False)
    rows = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)], "vec_id long, embedding array<double>, label int")
    out = {r.vec_id: r for r in near_duplicate_vectors(rows, exact=exact).collect()}
    counts = np.array([out[i].n_links for i in range(2000)])
    if exact:
        want = _groups(range(2000), np.argwhere(linked).tolist())
        assert counts.tolist() == linked.sum(axis=1).tolist() and {i: r.component_id for i, r in out.items()} == want
    else:
        assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.98 * linked.sum()
        assert counts.sum() % 2 == 0  # both ends count a link


def test_few_cells_are_visited_however_many_there_are():
    draw = np.random.default_rng(9)
    points = draw.normal(size=(20_000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    for cells in (16, 128, 1024):
        centroids = vectors.fit_cells(points[:5000], cells)
        row, _, home = vectors.cells_to_visit(points, centroids, sqrt(2 - 2 * 0.93) * vectors.BORDER / 8)
        assert home.sum() == 20_000 and len(row) < 20 * 20_000


def test_source_targets_share_by_weight(spark):
    sizes = {"a": 1000, "b": 10, "c": 10, None: 300}
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    # b and c are full at 30 each; the other 1,260 words go to a and the null source, of weight 1 each.
    assert {r.source: round(r.target, 6) for r in rows} == {"a": 630.0, "b": 30.0, "c": 30.0, None: 630.0}


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    draw = random.Random(3)
    rows = [(i, "w " * draw.choice([0, 3, 40, 200]), draw.choice("aaaab") if i % 9 else None) for i in range(600)] + [(-1, None, "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mix_sources(documents).collect()
    assert sorted(out, key=str) == sorted(mix_sources(documents.repartition(5)).collect(), key=str)
    for source in ("a", "b", None):
        own = [r for r in out if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 40
        assert all(r.taken <= 3 * r.size for r in own)
    assert len(out) == len(rows)


def test_one_row_stays_of_copies_with_equal_or_no_ids(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(30)) for w in "ab")
    rows = [(7, text), (7, text), (None, text), (3, text), (None, other), (None, other), (5, None), (None, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    out = corpus_pipeline.keep_one_of_near_duplicates(spark, documents, "").collect()
    assert sorted(map(tuple, out), key=str) == sorted([(3, text), (None, other), (5, None), (None, "")], key=str)


def test_the_mix_keeps_documents_without_an_id(spark):
    rows = [(None if i % 2 else i, "w " * (i + 1), "a") for i in range(6)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = corpus_pipeline.mix_to_weights(spark, documents, "").collect()
    assert sorted((r.doc_id or -1, r.text, r.source, r.copy) for r in out) == sorted((i or -1, t, s, 1) for i, t, s in rows)


def test_stages_keep_columns_with_names_of_their_own(spark):
    rows = [(i, f"{i} " * 3, "a", f"r{i}", f"c{i}", 5.0) for i in range(4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, row string, copy string, size double")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, documents, "")
    assert kept.columns == documents.columns and sorted(map(tuple, kept.collect())) == rows
    mixed = corpus_pipeline.mix_to_weights(spark, documents, "")
    assert sorted(mixed.columns) == sorted(documents.columns)
    assert sorted((r.row, r.copy, r.size) for r in mixed.collect()) == [(f"r{i}", 1, 5.0) for i in range(4)]


def test_archives_read_back_whole_and_in_order(spark, scratch_dir):
    pages = [(1, "http://www.b.org/x", "é<p>\r\n\r\nWARC/1.1\r\n"), (2, "https://a.org/", "same"), (3, None, "same"),
             (4, "http://[bad", None), (5, "http://a.org/?q=1\n", ""), (6, "http://b.org/x", "same")]
    rows = archive_and_index(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/warc").collect()
    rows.sort(key=lambda r: (r.index_part, r.index_row))
    keys = [(r.url_key, r.captured_at, r.capture_id) for r in rows]
    assert keys == sorted(keys) and len(rows) == 6
    first = {}
    for r in sorted(rows, key=lambda r: r.capture_id):
        data = (pages[r.capture_id - 1][2] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        original = first.setdefault(data, r.capture_id)
        assert (r.record_type, r.refers_to) == (("response", None) if original == r.capture_id else ("revisit", original))


def test_loser_tree_merges_any_number_of_runs():
    draw = random.Random(4)
    for count in range(12):
        runs = [sorted((draw.randrange(30),) for _ in range(draw.randrange(8))) for _ in range(count)]
        assert list(merge_sorted(runs, order=lambda row: row)) == sorted(row for run in runs for row in run)


def test_best_path_of_a_reply_tree(spark):
    rows = [("t", 1, None, "user", "q", 0.0), ("t", 2, 1, "assistant", "bad", -1.0), ("t", 3, 1, "assistant", "good", 2.0),
            ("t", 4, 3, "user", None, None), ("t", 4, 3, "user", None, None), ("u", 1, 99, "user", "alone", 0.0),
            ("loop", 1, 2, "user", "a", 0.0), ("loop", 2, 1, "user", "b", 0.0), ("loop", 3, 2, "user", "c", 0.0)]
    messages = spark.createDataFrame(rows, "tree string, message int, parent int, role string, text string, score double")
    found = {r.tree: parse_turns(r.conversation) for r in format_reply_trees(messages).collect()}
    assert found == {"t": [("user", "q"), ("assistant", "good"), ("user", "")], "u": [("user", "alone")]}
    assert format_reply_trees(messages, paths_per_tree=5).where("tree = 't'").count() == 2


MESSAGES = "tree string, message int, parent int, role string, text string, score double"


def test_best_paths_equal_those_of_all_paths(spark):
    draw = random.Random(12)
    rows = [(tree, i, draw.randrange(max(0, i - 6), i) if i else None, "user", f"{tree}{i}", draw.choice([None, 0.0, 1.0, 2.5]))
            for tree in "abcdef" for i in range(draw.choice([1, 2, 9, 60]))]
    found = {(r.tree, r.leaf): ([text for _, text in parse_turns(r.conversation)], round(r.score, 9))
             for r in format_reply_trees(spark.createDataFrame(rows, MESSAGES), paths_per_tree=3).collect()}
    want = {}
    for tree in "abcdef":
        own = {r[1]: r for r in rows if r[0] == tree}
        paths = []
        for leaf in own.keys() - {r[2] for r in own.values()}:
            path = [leaf]
            while own[path[-1]][2] is not None:
                path.append(own[path[-1]][2])
            paths.append((-sum(own[m][5] or 0 for m in path) / len(path), -len(path), leaf, path[::-1]))
        want |= {(tree, leaf): ([f"{tree}{m}" for m in path], round(-score, 9)) for score, _, leaf, path in sorted(paths)[:3]}
    assert found == want


def test_a_long_chain_with_a_reply_to_every_message(spark):
    size = 20_000  # its paths hold 200 million messages together
    chain = spark.range(size).selectExpr("'t' tree", "id message", "if(id = 0, null, id - 1) parent", "0D score")
    replies = spark.range(size).selectExpr("'t' tree", f"id + {size} message", "id parent", "-1D score")
    messages = chain.union(replies).selectExpr("*", "'user' role", "'x' text")
    (row,) = format_reply_trees(messages).collect()
    assert row.leaf == 2 * size - 1 and len(parse_turns(row.conversation)) == size + 1


def test_messages_without_a_tree_form_one(spark):
    rows = [(None, 1, None, "user", "q", 0.0), (None, 2, 1, "assistant", "a", 0.0), ("t", 1, None, "user", "x", 0.0)]
    messages = spark.createDataFrame(rows, "tree string, message int, parent int, role string, text string, score double")
    found = {r.tree: parse_turns(r.conversation) for r in format_reply_trees(messages).collect()}
    assert found == {None: [("user", "q"), ("assistant", "a")], "t": [("user", "x")]}
