"""Alignment of two vocabularies against a plain walk over the tokens of whole made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from venuerec.llm.alignment import COUNTS, align_tokens
from venuerec.llm.perfect_hash import PerfectHash, hash_segment
from venuerec.llm.queries import byte_level_vocabulary, document_token_alignment, piece_model

# White space of many kinds, special tokens spelled out, and the mark that stands for a space in one vocabulary.
PARTS = [" ", "  ", "\n", "\t", "\xa0", "a", "bc", "'s", "é", "9", " the", " Strassenbahn", "<|endoftext|>", "<s>", "😀", "ü"]


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(4).choice(10**9, 5000, replace=False)
    segments = {s: hash_segment(keys[keys % 7 == s]) for s in (0, 2, 6)}
    found = PerfectHash(segments, 7).numbers(keys, keys % 7)
    known = np.isin(keys % 7, list(segments))
    assert sorted(found[known].tolist()) == list(range(known.sum()))
    assert (found[~known] == -1).all()
    assert (PerfectHash(segments, 7).numbers(keys + 7 * 10**9, keys % 7) == -1).all()


def _ends(sizes):
    return np.cumsum(sizes).tolist()


def _walk(text, a_model, b_model):
    """(A ids, B ids, links, groups) of one text, or None where a vocabulary cannot restore it."""
    a = a_model.encode(" " + text, add_special_tokens=False).ids
    b = b_model.encode(text)
    spelled = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()
               for i in b for p in [b_model.id_to_piece(i)]]
    if b"".join(spelled) != (" " + text).encode():
        return None
    a_ends, b_ends = _ends([len(a_model.id_to_token(i)) for i in a]), _ends(list(map(len, spelled)))
    links = [(x, y) for x, s, e in zip(a, [0, *a_ends], a_ends) for y, t, f in zip(b, [0, *b_ends], b_ends) if s < f and t < e]
    cuts = sorted(set(a_ends) & set(b_ends))
    groups = [",".join(str(x) for x, e in zip(a, a_ends) if low < e <= high) + "|"
              + ",".join(str(y) for y, e in zip(b, b_ends) if low < e <= high) for low, high in zip([0, *cuts], cuts)]
    return a, b, links, groups


@pytest.mark.parametrize("pairs_at_once", [100, 8_000_000])
def test_alignment_equals_brute_force(spark, pairs_at_once):
    a_model, b_model = Tokenizer.from_file(byte_level_vocabulary()), SentencePieceProcessor(model_file=piece_model())
    a_model.encode_special_tokens, a_model.decoder = True, decoders.ByteLevel()
    draw = random.Random(8)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(1, 15))) for _ in range(150)]
    texts += [None, "", "a▁b", " ", texts[0], "the tram " * 300]
    got = align_tokens(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string"),
                       byte_level_vocabulary(), piece_model(), pairs_at_once=pairs_at_once)
    assert got.columns == ["doc_id", *COUNTS, "groups"]
    walks = [_walk(text, a_model, b_model) if text else None for text in texts]
    documents = Counter(pair for walk in walks if walk for pair in set(walk[2]))
    best = Counter()
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    rows = {r.doc_id: tuple(r)[1:] for r in got.collect()}
    assert len(rows) == len(texts)
    for i, walk in enumerate(walks):
        want = (0, 0, 0, 0, 0, 0, "")
        if walk:
            a, b, links, groups = walk
            want = (len(a), len(b), len(groups), len(links), sum(documents[p] == best[p[0]] for p in links),
                    sum(documents[p] for p in links), ";".join(groups))
        assert rows[i] == want


def test_empty_table_and_missing_ids(spark):
    frame = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    got = sorted(map(tuple, align_tokens(frame, byte_level_vocabulary(), piece_model()).collect()), key=str)
    assert [r[:3] for r in got] == [(1, 0, 0), (None, 2, 2), (None, 2, 2)] and got[1] == got[2]
    assert align_tokens(frame.limit(0), byte_level_vocabulary(), piece_model()).collect() == []


def test_query_columns(spark, data_root):
    got = document_token_alignment(spark, f"{data_root}/sf0.001")
    assert got.columns == ["doc_id", *COUNTS, "groups_sha256"]
    assert got.where("n_links != n_a + n_b - n_groups or n_best > n_links").count() == 0
