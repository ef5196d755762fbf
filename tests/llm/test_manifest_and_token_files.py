"""The Merkle manifest and the token files against plain loops over small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from venuerec.llm.manifest import folded_root, merkle_proofs, row_digest, siblings_digest
from venuerec.llm.queries import byte_level_vocabulary, document_token_ids, received_document_proofs
from venuerec.llm.token_files import pack_planes, read_token_documents, unpack_planes, write_token_blocks
from venuerec.llm.words import ByteLevelWords, WordMemo, split_words


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, fanout):
    """The root and every leaf's siblings, by climbing one run at a time."""
    siblings, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + fanout, len(nodes))) for at in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    siblings[leaf].append("".join(nodes[i] for i in run if i != k))
        nodes, members = ([_sha(*(nodes[i] for i in run)) for run in runs],
                          [[leaf for i in run for leaf in members[i]] for run in runs])
    return nodes[0], siblings


@pytest.mark.parametrize("fanout", [2, 3])
def test_proofs_equal_brute_force(spark, fanout):
    sizes = {None: 1, "a": 4, "": 1, "é": 28, "b": 3, "z": 9}
    rows = [(source, i, _sha(str(source), str(i)), "x") for source, n in sizes.items() for i in range(n)]
    random.Random(3).shuffle(rows)
    frame = spark.createDataFrame(rows, "source string, id long, leaf string, slot_0 string")
    got = merkle_proofs(frame, "source", "id", "leaf", fanout).withColumn("proof", siblings_digest(F.col("steps")))
    got = got.withColumn("folded", folded_root(F.col("leaf"), F.col("steps"))).collect()
    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([_sha(str(s), str(i)) for i in range(sizes[s])], fanout) for s in names}
    root, top = _tree([trees[s][0] for s in names], fanout)
    assert len(got) == len(rows)
    for r in got:
        siblings = trees[r.source][1][r.id] + top[names.index(r.source)]
        assert (r.subroot, r.root, r.proof, r.folded) == (trees[r.source][0], root, _sha(*siblings), root)
        assert r.slot_0 == "x"


def test_changed_rows_are_found(spark):
    rows = [(i, "ab"[i % 2], None, None, text, received) for i, (text, received) in enumerate([
        ("a\nb", "ab"), (None, None), ("", ""), ("same", "same"), ("x", None), (None, ""), ("a" * 100_000, "a" * 99_999)])]
    frame = spark.createDataFrame(rows + rows[3:4], "doc_id long, source string, lang string, n_chars long, "
                                                   "text string, received_text string")
    got = received_document_proofs(frame).collect()
    assert sorted((r.doc_id, r.verified) for r in got) == [
        (0, False), (1, True), (2, True), (3, True), (3, True), (4, False), (5, False), (6, False)]
    assert {r.leaf for r in got if r.doc_id == 1} == {_sha("1:1", "1:b", "-", "-", "-")}
    assert received_document_proofs(frame.limit(0)).collect() == []


def test_row_digest_tells_fields_apart(spark):
    frame = spark.createDataFrame([("é", None), ("é-", ""), ("1:é", "-")], "a string, b string")
    got = [r[0] for r in frame.select(row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [_sha("2:é", "-"), _sha("3:é-", "0:"), _sha("4:1:é", "1:-")]


# White space of many kinds, a special token spelled out, and characters that both vocabularies use as marks.
PARTS = [" ", "  ", "\n", "\t", "\r", "\xa0", "　", "\x1c", "\0", "a", "bc", "'s", "é", "9", "!", "▁", " the",
         "<|endoftext|>", "😀"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(byte_level_vocabulary())


def _odd_texts(n):
    draw = random.Random(5)
    return ["".join(draw.choices(PARTS, k=draw.randrange(12))) for _ in range(n)]


def test_tokens_of_words_are_those_of_the_text(tokenizer):
    with open(byte_level_vocabulary(), encoding="utf-8") as file:
        memo = WordMemo(ByteLevelWords(file.read()), most_bytes=20_000)
    for text in _odd_texts(3000):
        words = split_words(text)
        assert "".join(words) == text
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(b"".join(memo(words)), "<u4").tolist() == want


def test_planes_restore_ids():
    ids = np.random.default_rng(1).integers(0, 2**32, 1000, dtype=np.uint32)
    assert unpack_planes(pack_planes(ids)).tolist() == ids.tolist()
    assert unpack_planes(pack_planes(ids[:0])).tolist() == []


@pytest.mark.parametrize("block_ids", [7, 1 << 16])
def test_documents_are_read_back_from_blocks(spark, tokenizer, scratch_dir, block_ids):
    texts = [*_odd_texts(60), None, "", "word " * 3000]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    random.Random(2).shuffle(rows)
    write_token_blocks(spark.createDataFrame(rows, "doc_id long, text string, planes string").repartition(5),
                       f"{scratch_dir}/blocks", byte_level_vocabulary(), block_ids=block_ids)
    got = {r.id: r for r in read_token_documents(spark, f"{scratch_dir}/blocks").collect()}
    at = 0
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (got[i].start, got[i].n_ids, np.frombuffer(got[i].ids, "<u4").tolist()) == (at, len(want), want)
        at += len(want)
    assert len(got) == len(texts)


def test_repeated_and_missing_ids_and_empty_tables(spark, scratch_dir):
    rows = [(None, "b"), (2, "a"), (2, "a"), (None, "a"), (1, "c")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    write_token_blocks(frame, f"{scratch_dir}/blocks", byte_level_vocabulary())
    got = sorted(read_token_documents(spark, f"{scratch_dir}/blocks").collect(), key=lambda r: r.start)
    assert [(r.id, r.start, r.n_ids) for r in got] == [(None, 0, 2), (None, 2, 2), (1, 4, 2), (2, 6, 2), (2, 8, 2)]
    write_token_blocks(frame.limit(0), f"{scratch_dir}/none", byte_level_vocabulary())
    assert read_token_documents(spark, f"{scratch_dir}/none").collect() == []


def test_checksums_of_whole_documents(spark, data_root):
    got = document_token_ids(spark, f"{data_root}/odd")
    assert got.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    last = got.orderBy(F.desc("start")).first()
    assert last.start + last.n_tokens == got.agg(F.sum("n_tokens")).first()[0]
