"""Per-text operators against plain statements of what they should return.  All texts are made up."""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from venuerec.llm.chat import escape, format_turns, parse_turns, trained_text, unescape
from venuerec.llm.line_cleaning import clean_lines, cleaned
from venuerec.llm.page_samples import labelled_pages
from venuerec.llm.page_text import leaf_blocks, main_text, train_block_field
from venuerec.llm.personal_data import KINDS, find_spans, masked_text, personal_data, plain_spans
from venuerec.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from venuerec.llm.quality_network import fit_quality_network, held_out, quality_score, train

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
TEXTS = ["", " ", "one", " two  spaces ", "line\n\nbreaks\tand tabs", "a▁b ▁", "naïve café ① \x00 end", "x" * 5000, "the same", "the same"]


def test_pieces_equal_the_library_without_dropout():
    from sentencepiece import SentencePieceProcessor
    library, codec = SentencePieceProcessor(model_file=MODEL), PieceCodec(MODEL, dropout=0)
    texts = [t for t in TEXTS if "▁" not in t]
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(text)


def test_merge_dropout_varies_and_decodes_to_the_same_text(spark):
    rows = spark.createDataFrame([(t,) for t in [*TEXTS, None]], "text string")
    found = {}
    for seed in (1, 2):
        out = rows.select("text", encode_pieces(F.col("text"), MODEL, 0.3, seed).alias("pieces"))
        out = out.withColumn("back", decode_pieces(F.col("pieces"), MODEL)).collect()
        assert all(r.back == r.text for r in out)
        found[seed] = [r.pieces for r in out]
    assert found[1] != found[2] and found[1][-1] is None and found[1][0] == []


def test_words_merged_together_equal_words_merged_alone():
    codec = PieceCodec(MODEL, dropout=0.2, seed=4)
    draw = random.Random(2)
    words = [" " + "".join(draw.choices("aeinrst", k=draw.randint(1, 15))) for _ in range(500)]
    drops = np.array([draw.getrandbits(45) & draw.getrandbits(45) for _ in words])
    ids, steps = codec.merge_together(words, drops)
    assert ids == [codec._piece_ids(w, {i for i in range(45) if d >> i & 1}) for w, d in zip(words, drops.tolist())]
    assert steps.max() < 45


def test_every_occurrence_of_a_word_draws_its_own_dropout(spark):
    rows = spark.range(300).select("id", F.lit("information " * 20 + "x" * 40).alias("text"))
    out = rows.select("text", encode_pieces(F.col("text"), MODEL, key=F.col("id")).alias("pieces"))
    out = out.withColumn("back", decode_pieces(F.col("pieces"), MODEL)).collect()
    assert all(r.back == r.text for r in out) and len({tuple(r.pieces) for r in out}) == 300
    codec = PieceCodec(MODEL)
    found = codec.encode(["information"] * 20_000, range(20_000))
    draw = random.Random(6)
    want = [codec._piece_ids(" information", {i for i in range(33) if draw.random() < 0.1}) for _ in range(20_000)]
    assert len(set(found)) > 20
    assert all(abs(found.count(ids) - want.count(ids)) < 600 for ids in set(want))
    assert codec.encode(["information"], [7]) == found[7:8]  # whatever else is encoded


def _spans_by_pattern(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def test_plain_spans_follow_the_patterns():
    draw = random.Random(3)
    for _ in range(20_000):
        text = "".join(draw.choices("ab@@..19- ", k=draw.randint(0, 24)))
        assert [s for s in plain_spans(text) if s[0] in ("email", "ip")] == _spans_by_pattern(text)


@pytest.mark.parametrize("text, hidden", [
    ("write to joe (at) mail (dot) example (dot) com now", "joe (at) mail (dot) example (dot) com"),
    ("joe at example dot com", "joe at example dot com"),
    ("so jоe@exаmple.com is it", "jоe@exаmple.com"),
    ("a​b@c​.de!", "a​b@c​.de"),
    ("call plus four nine three zero one two three four five six seven ok",
     "plus four nine three zero one two three four five six seven"),
    ("we met at noon dot it was fine", None),
    ("host 192[.]168[.]1[.]1 is down", "192[.]168[.]1[.]1"),
    ("joe at example (dot) com", "joe at example (dot) com"),
    ("see (dot) and look at example.com", None),
    ("call plus 49 30 1234 5678 ok", "plus 49 30 1234 5678"),
    ("so anna at mail dot example dot nl", "anna at mail dot example dot nl"),
    ("so anna (at) example dot es", "anna (at) example dot es"),
    ("so anna (at) example dot it", "anna (at) example dot it"),
    ("host 192 dot 168 dot 1 dot 1 is down", "192 dot 168 dot 1 dot 1"),
])
def test_disguised_data_is_found_at_its_place(text, hidden):
    plain, spans = find_spans(text)
    assert not plain and [text[a:b] for _, a, b in spans] == ([hidden] if hidden else [])


@pytest.mark.parametrize("address", ["john (dot) doe@example.com", "jоhn.doe@example.com"])  # made up; the second has a Cyrillic letter
def test_a_disguised_address_is_found_whole_around_a_plain_one(address):
    plain, spans = find_spans(f"to {address} now")
    assert len(plain) == 1 and plain[0] in spans and ("email", 3, 3 + len(address)) in spans


@pytest.mark.parametrize("part", ["a dot ", "a at b dot ", "one two ", "+1 ((", "x (dot) "])
def test_time_grows_with_the_length_of_odd_texts(part):
    start = time.process_time()
    find_spans(part * 100_000)
    assert time.process_time() - start < 30  # hours if every start were tried against the rest of the text


def test_masking_keeps_the_rest_of_the_text(spark):
    rows = spark.createDataFrame([("mail a@b.de or c@d.org.",), (None,), ("",), ("none",)], "text string")
    out = rows.select(masked_text(F.col("text"), personal_data(F.col("text"))["all"]).alias("t")).collect()
    assert [r.t for r in out] == ["mail <email> or <email>.", None, "", "none"]


def test_line_cleaning_verdicts(spark):
    good = "\n".join(" ".join(f"word{i * j + i}" for j in range(2, 12)) + "." for i in range(1, 10))
    menu = "Home | News | Sport | Weather | Contact | About | Help"
    assert clean_lines(good).kept and clean_lines(f"{menu}\n{good}").text == good
    assert not clean_lines("\n".join([menu] * 3 + [good[:60]])).kept
    assert not clean_lines("word " * 50).kept and not clean_lines("too short").kept
    counted = clean_lines("a# b\na# b\n \n\n c|")
    assert (counted.n_words, counted.word_chars, counted.n_symbols, counted.n_dup_lines) == (5, 8, 3, 1)
    out = spark.createDataFrame([(None,), ("",)], "text string").select(cleaned(F.col("text")).alias("c")).collect()
    assert all(r.c.n_words == 0 and r.c.base_failed and not r.c.kept for r in out)


def test_control_strings_survive_formatting():
    draw = random.Random(5)
    parts = ["<s>", "</s>", "[INST]", "[/INST]", "\\", "<", "[", "s>", " ", "\n", "hi"]
    for _ in range(3_000):
        turns = [(draw.choice(["user", "assistant", ""]), "".join(draw.choices(parts, k=draw.randint(0, 7))))
                 for _ in range(draw.randint(1, 4))]
        text, trained = format_turns(turns)
        assert parse_turns(text) == turns
        assert trained_text(text, trained) == "".join(t for r, t in turns if r == "assistant")
        assert unescape(escape(turns[0][1])) == turns[0][1]


def test_page_text_on_pages_that_training_did_not_see(spark):
    field = train_block_field(labelled_pages(300))
    pairs = [(a, b) for blocks, labels in labelled_pages(100, seed=77) for a, b in zip(field.label(blocks), labels)]
    assert np.mean([a == b for a, b in pairs]) > 0.97
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><article>"
            "<h1>A title</h1><p>First &amp; longest  sentence of\nthe story. It goes on.<p>Second <b>b</b>it of the story.</article>"
            "<div class=comments><p>I liked it. Thanks.</p></div><footer>&copy; us</footer></body></html>")
    out = spark.createDataFrame([(page,), (None,), ("",)], "html string").select(main_text(field, F.col("html")).alias("t"))
    assert [r.t for r in out.collect()] == [
        "A title First & longest sentence of the story. It goes on. Second bit of the story.", "", ""]
    assert [b.text for b in leaf_blocks("<p>a<b>b</b>c<p title='>'>d</div><br>")] == ["abc", "d"]


def test_an_open_head_ends_where_the_page_begins():
    for start in ("<body><p>", "<p>", "<b></b>", "", "</head><body>"):
        blocks = leaf_blocks(f"<html><head><title>T</title><meta name=a>\n{start}Some text<p>and more")
        assert [b.text for b in blocks] == ["Some text", "and more"]


def test_formulas_are_part_of_their_line():
    assert [b.text for b in leaf_blocks("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</p>")] == ["so x=2 holds"]


def test_quality_network_on_held_out_documents(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    network = fit_quality_network(documents, labels)
    rows = (documents.join(labels, "doc_id").where(held_out(F.col("doc_id")))
            .select("doc_id", "quality", quality_score(network, F.col("text")).alias("score")).collect())
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in rows)
    assert np.mean([(r.score >= 0.7) == r.quality for r in rows]) > 0.9
    empty = spark.createDataFrame([(None,), ("",)], "text string").select(quality_score(network, F.col("text")).alias("s"))
    assert len({r.s for r in empty.collect()}) == 1


def test_no_documents_need_no_labels(spark):
    documents, labels = (spark.createDataFrame([], f"doc_id long, {c}") for c in ("text string", "quality int"))
    network = fit_quality_network(documents, labels)
    assert documents.select(quality_score(network, F.col("text"))).collect() == []
    with pytest.raises(ValueError):
        fit_quality_network(spark.createDataFrame([(1, "one")], "doc_id long, text string"), labels)


def test_score_equals_plain_loops():
    texts = ["", "Short.", "A longer text, étendu. " * 40]
    network = train(texts * 4, [0, 1, 1] * 4, epochs=2)
    for text in texts:
        data, maxima = text.encode(), []
        for at in range(0, max(1, len(data) - 6), 250):
            chunk = data[at:at + 256].ljust(256, b"\0")
            maxima.append([max(0, max(sum(network.filters[i, chunk[p + i], f] for i in range(6)) for p in range(251))
                               + network.filter_bias[f]) for f in range(16)])
        hidden = np.maximum(np.mean(maxima, axis=0) @ network.hidden + network.hidden_bias, 0)
        assert abs(network.score(text) - 1 / (1 + np.exp(-(hidden @ network.out + network.out_bias)))) < 1e-5
