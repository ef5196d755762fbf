"""Aspect sentiment: food, environment, service and price scores from review text.

Pipeline per review:

1. tokens: lower-case runs of a-z, stop words removed;
2. lemmas: each token's base form from the lexicon; unknown words drop;
3. sequence: aspect nouns become their aspect label, opinion words stay,
   everything else drops; positions are renumbered 0, 1, 2, ...;
4. pairs: each aspect mention, left to right, takes the nearest unused
   eligible opinion word lying between its neighbouring mentions (a tie goes
   to the right);
5. scores: per aspect the mean opinion score of its pairs (0.0 without any),
   multiplied by the review's stars.

Business profiles average the per-review values.

Execution: tokens are looked up in the vocabulary, a table bounded by the
lexicon, where their text is read, and a review's pairs and scores are computed
from its own row.  Only these are shuffled, to drop repeated deliveries of a
review.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuerec.functions.text import letter_tokens, without_stop_words
from venuerec.operators import lexicon as lx
from venuerec.operators.curation import distinct_reviews, reviews_with_text
from venuerec.session import new_run_dir, path_exists

# The vocabulary is sent to every task only while the lexicon can produce at most
# this many forms; beyond it Spark plans a shuffled join instead.
MAX_BROADCAST_FORMS = 5_000_000


_PREPARED_VOCABULARIES: dict[tuple, tuple[str, bool]] = {}


def _fingerprint(lexicon: dict[str, DataFrame]) -> tuple:
    """Row counts and order-free hashes of the lexicon tables, from one small aggregate each."""
    sums = [table.agg(F.lit(name).alias("name"), F.count(F.lit(1)), F.bit_xor(F.xxhash64(*sorted(table.columns))),
                      F.sum(F.hash(*sorted(table.columns)))) for name, table in sorted(lexicon.items())]
    return tuple(sorted(map(tuple, functools.reduce(DataFrame.union, sums).collect())))


def bounded_vocabulary(lexicon: dict[str, DataFrame],
                       build: Callable[[dict[str, DataFrame]], DataFrame] = lx.vocabulary) -> DataFrame:
    """The vocabulary, materialised once per lexicon and marked for broadcast when small enough.

    ``build`` makes it from the lexicon tables alone, so it is written once
    under the session's working folder and reused by later jobs of the same
    application that pass a lexicon of the same content.
    The number of forms is at most ``FORMS_PER_LEMMA`` per sense row plus one
    per irregular form; the broadcast hint is given only when that bound,
    checked with one small aggregate when the vocabulary is built, is below
    ``MAX_BROADCAST_FORMS``.
    """
    spark = lexicon["lex_sense"].sparkSession
    key = (spark.sparkContext.applicationId, build.__name__, *_fingerprint(lexicon))
    prepared = _PREPARED_VOCABULARIES.get(key)
    if prepared is None or not path_exists(spark, prepared[0]):
        path = new_run_dir(spark, "vocabulary")
        build(lexicon).write.mode("errorifexists").parquet(path)
        sizes = (lexicon["lex_sense"].agg((F.count(F.lit(1)) * lx.FORMS_PER_LEMMA).alias("n"))
                 .unionByName(lexicon["lex_exception"].agg(F.count(F.lit(1)).alias("n"))).collect())
        prepared = (path, sum(r["n"] for r in sizes) <= MAX_BROADCAST_FORMS)
        _PREPARED_VOCABULARIES[key] = prepared
    path, small = prepared
    vocab = spark.read.parquet(path)
    return F.broadcast(vocab) if small else vocab


def review_letter_tokens(review: DataFrame) -> DataFrame:
    """Lower-case a-z runs of each distinct review with text."""
    reviews = distinct_reviews(review, ["review_id", "business_id", "stars", "text"])
    return (reviews.where(F.col("text").isNotNull())
            .select("review_id", "business_id", "stars", letter_tokens(F.col("text")).alias("tokens")))


def review_tokens(review: DataFrame) -> DataFrame:
    """Letter tokens with English stop words removed, order and repeats kept."""
    return review_letter_tokens(review).withColumn("tokens", without_stop_words(F.col("tokens")))


def _token_rows(review: DataFrame) -> DataFrame:
    """(review_id, business_id, stars, tpos, token) for every token of every row with text."""
    return (reviews_with_text(review)
            .select("review_id", "business_id", "stars",
                    F.posexplode(letter_tokens(F.col("text"))).alias("tpos", "token")))


def lemmatize_tokens(review: DataFrame, lexicon: dict[str, DataFrame]) -> DataFrame:
    """Each distinct review's tokens replaced by base forms; unknown words drop.

    Of the lexicon, only ``lex_sense`` and ``lex_exception`` are used.
    """
    forms = bounded_vocabulary({name: lexicon[name] for name in ("lex_sense", "lex_exception")}, lx.lemma_forms)
    rows = (review.where(F.col("text").isNotNull())
            .select("review_id", "business_id", "stars",
                    F.posexplode_outer(letter_tokens(F.col("text"))).alias("tpos", "token")))
    joined = rows.join(forms, rows.token == forms.form, "left")
    entry = F.when(F.col("lemma").isNotNull(), F.struct("tpos", "lemma"))
    per_review = (joined.groupBy("review_id")
                  .agg(F.first("business_id").alias("business_id"), F.first("stars").alias("stars"),
                       F.array_sort(F.collect_set(entry)).alias("entries")))
    return per_review.select("review_id", "business_id", "stars",
                             F.transform("entries", lambda e: e["lemma"]).alias("lemmas"))


SYMBOLS_TYPE = "array<struct<tpos:int,kind:string,symbol:string,score:double>>"


def _look_up(tokens: pa.ListArray, vocabulary: pa.Table) -> tuple[np.ndarray, pa.ListArray]:
    """Whether each list has a word of the vocabulary, and the aspects and opinions among its words."""
    offsets = tokens.offsets.to_numpy()
    words = tokens.values.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    entry = pc.fill_null(pc.index_in(words, value_set=vocabulary["form"]), -1).to_numpy()
    known = np.concatenate([[0], np.cumsum(entry >= 0)])[offsets]
    kept = np.flatnonzero(np.append(vocabulary["kind"].is_valid().to_numpy(), False)[entry])
    place = kept - offsets[np.searchsorted(offsets, kept, "right") - 1]
    found = vocabulary.take(pa.array(entry[kept]))
    symbols = pa.StructArray.from_arrays([pa.array(place, pa.int32()), *(found[c].combine_chunks() for c in
                                                                         ("kind", "symbol", "score"))],
                                         names=["tpos", "kind", "symbol", "score"])
    return np.diff(known) > 0, pa.ListArray.from_arrays(pa.array(np.searchsorted(kept, offsets), pa.int32()), symbols)


def _symbol_rows(review: DataFrame, lexicon: dict[str, DataFrame], vocab: DataFrame | None = None) -> DataFrame:
    """``review_symbols`` with a row for each delivery of a review."""
    vocab = bounded_vocabulary(lexicon) if vocab is None else vocab
    if vocab.count() > MAX_BROADCAST_FORMS:
        return _joined_symbols(review, vocab)
    vocabulary = vocab.select("form", "kind", "symbol", "score").toArrow().combine_chunks()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, symbols = _look_up(batch["tokens"], vocabulary)
            yield batch.set_column(3, "symbols", symbols).filter(pa.array(known))

    rows = reviews_with_text(review).select("review_id", "business_id", "stars", letter_tokens(F.col("text")).alias("tokens"))
    kept = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes[:3])
    return rows.mapInArrow(find, f"{kept}, symbols {SYMBOLS_TYPE}")


def _joined_symbols(review: DataFrame, vocab: DataFrame) -> DataFrame:
    """``review_symbols`` by a join, for a vocabulary too large to be sent to every task."""
    rows = _token_rows(review)
    joined = rows.join(vocab, rows.token == vocab.form, "inner")
    kept = F.when(F.col("kind").isNotNull(), F.struct("tpos", "kind", "symbol", "score"))
    return (joined.groupBy("review_id")
            .agg(F.first("business_id").alias("business_id"), F.first("stars").alias("stars"),
                 F.array_sort(F.collect_set(kept)).alias("symbols")))


def review_symbols(review: DataFrame, lexicon: dict[str, DataFrame], vocab: DataFrame | None = None) -> DataFrame:
    """One row per distinct review with at least one lemma, and its kept symbols.

    ``symbols`` is the ordered array of (tpos, kind, symbol, score) for aspect
    and opinion lemmas; it may be empty.
    """
    return _symbol_rows(review, lexicon, vocab).dropDuplicates(["review_id"])


def aspect_sequences(symbols: DataFrame) -> DataFrame:
    """Each kept symbol with its position after dropping other words."""
    return (symbols.select("review_id", F.posexplode("symbols").alias("pos", "s"))
            .select("review_id", F.col("pos").cast("int"), F.col("s.symbol").alias("symbol"),
                    F.col("s.kind").alias("kind"), F.col("s.score").alias("score")))


def _walk_mentions(symbols: Column, word_fields: dict[str, str], totals: dict[str, Column],
                   add: Callable[[Column, Callable[[str], Column]], list[Column]],
                   result: Callable[[dict[str, Column]], Column]) -> Column:
    """Pass once over a review's symbols and give each aspect mention its nearest unused eligible opinion word.

    ``aspect`` is the mention at ``at`` that has no partner yet, ``left`` the free
    word in the gap before it and ``free`` the last free word since.  A mention is
    settled by the next eligible word, the next mention or the end.  ``totals`` are
    named start values; ``add(state, word)`` gives them anew after each symbol, where
    ``word(field)`` is null unless the mention in ``state`` has found its partner.
    ``result`` makes the value returned from the last totals.
    """
    word = "struct<" + ",".join(f"{name}:{kind}" for name, kind in word_fields.items()) + ">"
    none = F.lit(None)
    start = F.struct(F.lit(0).alias("pos"), none.cast("string").alias("aspect"), F.lit(0).alias("at"),
                     none.cast(word).alias("left"), none.cast(word).alias("free"),
                     *(value.alias(name) for name, value in totals.items()))

    def step(state: Column, s: Column) -> Column:
        pos, at, left = state["pos"], state["at"], state["left"]
        mention, eligible = s["kind"] == "aspect", (s["kind"] == "opinion") & s["score"].isNotNull()
        right = left.isNull() | (pos - at <= at - left["pos"])
        fields = {name: pos if name == "pos" else s[name] for name in word_fields}
        here = F.struct(*(value.alias(name) for name, value in fields.items()))

        def partner(name: str) -> Column:
            return F.when(mention, left[name]).when(eligible, F.when(right, fields[name]).otherwise(left[name]))

        return F.struct(
            (pos + 1).alias("pos"),
            F.when(mention, s["symbol"]).when(~eligible, state["aspect"]).alias("aspect"),
            F.when(mention, pos).otherwise(at).alias("at"),
            F.when(mention, state["free"]).otherwise(left).alias("left"),
            F.when(eligible, F.when(state["aspect"].isNull() | ~right, here)).when(~mention, state["free"]).alias("free"),
            *(value.alias(name) for name, value in zip(totals, add(state, partner))))

    def end(state: Column) -> Column:
        return result(dict(zip(totals, add(state, lambda name: state["left"][name]))))

    return F.aggregate(symbols, start, step, end)


PAIRS_TYPE = "array<struct<mention_pos:int,aspect:string,opinion_pos:int,opinion:string,score:double>>"


def _pairs(symbols: Column) -> Column:
    """The array of a review's aspect mentions that have a partner, each with its opinion word."""
    def add(state: Column, word: Callable[[str], Column]) -> list[Column]:
        pair = F.struct(state["at"].alias("mention_pos"), state["aspect"].alias("aspect"), word("pos").alias("opinion_pos"),
                        word("symbol").alias("opinion"), word("score").alias("score"))
        found = state["aspect"].isNotNull() & word("score").isNotNull()
        return [F.when(found, F.concat(state["pairs"], F.array(pair))).otherwise(state["pairs"]).cast(PAIRS_TYPE)]

    return _walk_mentions(symbols, {"pos": "int", "symbol": "string", "score": "double"},
                          {"pairs": F.array().cast(PAIRS_TYPE)}, add, lambda last: last["pairs"])


def _pair_lists(symbols: DataFrame) -> DataFrame:
    return symbols.select("review_id", _pairs(F.col("symbols")).alias("pairs"))


def pair_opinions_from_symbols(symbols: DataFrame) -> DataFrame:
    """Each aspect mention with its nearest unused eligible opinion word."""
    return _pair_lists(symbols).select("review_id", F.inline("pairs"))


def pair_opinions(review: DataFrame, lexicon: dict[str, DataFrame]) -> DataFrame:
    """``pair_opinions_from_symbols`` of raw reviews; only pairs are shuffled, to drop repeated deliveries."""
    return (_pair_lists(_symbol_rows(review, lexicon)).dropDuplicates(["review_id"])
            .select("review_id", F.inline("pairs")))


def _weighted(raw: Column) -> Column:
    return F.col("stars").cast("double") * raw


def _mean_scores(symbols: Column) -> Column:
    """A struct of each aspect's mean paired score, 0.0 without pairs."""
    start = {**{f"sum_{a}": F.lit(0.0) for a in lx.ASPECTS}, **{f"n_{a}": F.lit(0) for a in lx.ASPECTS}}

    def add(state: Column, word: Callable[[str], Column]) -> list[Column]:
        score = word("score")
        pairs = {a: (state["aspect"] == a) & score.isNotNull() for a in lx.ASPECTS}
        return [*(F.when(p, state[f"sum_{a}"] + score).otherwise(state[f"sum_{a}"]) for a, p in pairs.items()),
                *(F.when(p, state[f"n_{a}"] + 1).otherwise(state[f"n_{a}"]) for a, p in pairs.items())]

    def means(last: dict[str, Column]) -> Column:
        return F.struct(*(F.coalesce(F.try_divide(last[f"sum_{a}"], last[f"n_{a}"]), F.lit(0.0)).alias(a) for a in lx.ASPECTS))

    return _walk_mentions(symbols, {"pos": "int", "score": "double"}, start, add, means)


def review_aspect_scores_from_symbols(symbols: DataFrame) -> DataFrame:
    """Per review, each aspect's mean paired score (0.0 without pairs) times its stars."""
    means = symbols.select("review_id", "business_id", F.col("stars").cast("int").alias("stars"),
                           _mean_scores(F.col("symbols")).alias("mean"))
    return means.select("review_id", "business_id", "stars", *(_weighted(F.col("mean")[a]).alias(a) for a in lx.ASPECTS))


def aspect_profiles_from_scores(scores: DataFrame) -> DataFrame:
    """Per business: mean stars and mean star-weighted aspect scores."""
    return (scores.where(F.col("business_id").isNotNull())
            .groupBy("business_id")
            .agg(F.avg("stars").alias("ave_stars"), *[F.avg(a).alias(a) for a in lx.ASPECTS]))


def score_reviews(review: DataFrame, lexicon: dict[str, DataFrame], vocab: DataFrame | None = None) -> DataFrame:
    """``review_aspect_scores`` computed from raw reviews and the lexicon (or a prepared vocabulary)."""
    return review_aspect_scores_from_symbols(_symbol_rows(review, lexicon, vocab)).dropDuplicates(["review_id"])


def aspect_profiles(review: DataFrame, lexicon: dict[str, DataFrame]) -> DataFrame:
    """Per business, mean review stars and mean food, environment, service and price scores."""
    return aspect_profiles_from_scores(score_reviews(review, lexicon))
