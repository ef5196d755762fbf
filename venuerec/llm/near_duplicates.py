"""Near-duplicate documents by MinHash bands, odd sketches and an exact check.

A document is the set of its distinct word shingles.  Two documents are linked
when their sets' Jaccard similarity reaches a threshold, and linked documents
form groups of which the smallest id is kept.

1. Every text becomes a MinHash sample whose bands are the bucket keys of
   candidate search.  A second, larger sample, the smallest hash in each of many
   bins, is folded into an odd sketch: a parity bitmap whose XOR population count
   with another one estimates a high similarity closely (Mitzenmacher, Pagh and
   Pham, 2014).
2. Documents with equal sets are one representative from here on, so thousands
   of copies cost no more than one.
3. Each member of a bucket is compared with the bucket's smallest member.  That
   joins most of a large group with one comparison per member.
4. Members that are still apart from the bucket's largest group are compared
   with everything in the bucket that is not in their own group, so that no
   chain of links is lost.
5. A pair passes the sketches if its estimate is within a wide margin of the
   threshold, and is then confirmed on the full shingle sets of the whole texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuerec.llm.components import connected_components
from venuerec.llm.scratch import Scratch
from venuerec.llm.worker_memory import keep

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# At similarity 0.8 a pair misses all of 32 bands of 5 samples with probability 3e-6.
BANDS, BAND_ROWS = 32, 5
SKETCH_BINS_LOG2 = 12
SKETCH_WORDS = 32  # 2,048 bits
SKETCH_DEVIATIONS = 4
SEED = 20240229
WORD_CACHE = 400_000

_UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser, over an array of uint64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_word(word: bytes, known: dict[bytes, int]) -> int:
    if len(known) >= WORD_CACHE:
        known.clear()
    value = known[word] = xxhash.xxh3_64_intdigest(word)
    return value


def shingle_hashes(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a whole text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text with fewer words than a shingle is one shingle; without words, none.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_UPPER_TO_LOWER).split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    known = keep(("word hashes",), dict)
    hashes = np.array([known.get(w) or _hash_word(w, known) for w in words], np.uint64)
    width = min(words_per_shingle, len(words))
    count = len(words) - width + 1
    shingles = np.full(count, width, np.uint64)
    for i in range(width):
        shingles = _mix(shingles * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count])
    return np.unique(shingles)


@functools.cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(SEED)
    size = BANDS * BAND_ROWS
    return (draw.integers(0, 2**63, size, np.uint64) * np.uint64(2) + np.uint64(1),
            draw.integers(0, 2**63, size, np.uint64))


def minhash_sample(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of BANDS * BAND_ROWS hash functions."""
    factor, offset = _permutations()
    sample = np.full(len(factor), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        block = factor[:, None] * shingles[None, at:at + 2048]
        block += offset[:, None]
        np.minimum(sample, block.min(axis=1), out=sample)
    return sample


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """SKETCH_WORDS 64-bit words: each bit is the parity of the sample values hashed to it.

    The sample is the smallest of the sorted hashes in each bin, a bin being the
    hashes with equal leading bits.
    """
    bins = shingles >> np.uint64(64 - SKETCH_BINS_LOG2)
    smallest = shingles[np.flatnonzero(np.diff(bins, prepend=np.uint64(1 << SKETCH_BINS_LOG2)))]
    position = _mix(smallest) % np.uint64(64 * SKETCH_WORDS)
    parity = np.bincount(position.astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(parity.astype(np.uint8), bitorder="little").view(np.int64)


def band_keys(sample: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band of the sample; different bands never share a key by design."""
    rows = sample.reshape(BANDS, BAND_ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = _mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return key.view(np.int64)


def largest_sketch_distance(n: Column, m: Column, percent: int) -> Column:
    """XOR population count that sets of n and m shingles at the threshold stay below.

    Of the bins that either set fills, a share equal to the similarity has the
    same smallest hash in both; the bound allows SKETCH_DEVIATIONS standard
    deviations less.  Chance enters only where a bin hides other hashes, so small
    sets, of which the sample holds nearly all, vary little.
    """
    bins, bits, s = float(1 << SKETCH_BINS_LOG2), 64.0 * SKETCH_WORDS, percent / 100
    filled = lambda size: bins * (1 - F.exp(-size / bins))
    union = (n + m) / (1 + s)
    spread = F.sqrt(s * (1 - s) * F.least(filled(union), union - filled(union) + 0.5))
    toggled = filled(n) + filled(m) - 2 * (s * filled(union) - SKETCH_DEVIATIONS * spread)
    expected = bits / 2 * (1 - F.exp(-2 * toggled / bits))
    return F.least(toggled, expected * (1 + 3 / bits ** 0.5)) + 1  # no more bits than toggles can be set


def _signature_udf(words_per_shingle: int):
    kind = "struct<n_shingles:bigint,set_key:binary,bands:array<bigint>,sketch:array<bigint>>"

    @F.arrow_udf(kind)
    def signature(texts: pa.Array) -> pa.Array:
        n, key, bands, sketch = [], [], [], []
        for text in texts:
            shingles = shingle_hashes(text.as_py(), words_per_shingle)
            n.append(len(shingles))
            if len(shingles):
                sample = minhash_sample(shingles)
                key.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                bands.append(band_keys(sample))
                sketch.append(odd_sketch(shingles))
            else:
                key.append(None)
                bands.append(None)
                sketch.append(None)
        longs = pa.list_(pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(key, pa.binary()), pa.array(bands, longs), pa.array(sketch, longs)],
            ["n_shingles", "set_key", "bands", "sketch"])

    return signature


def _shared_udf(words_per_shingle: int):
    @F.arrow_udf("bigint")
    def shared(left: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        # Rows arrive sorted by one end, so that end's set is mostly still at hand.
        kept_text, kept_set = None, None
        for a, b in left:
            out = []
            for x, y in zip(a, b):
                text = y.as_py()
                if text != kept_text:
                    kept_text, kept_set = text, shingle_hashes(text, words_per_shingle)
                out.append(len(np.intersect1d(shingle_hashes(x.as_py(), words_per_shingle), kept_set, True)))
            yield pa.array(out, pa.int64())

    return shared


def _close_sketches(a: str, b: str, percent: int) -> Column:
    """Whether set sizes and sketches of two joined rows allow the threshold similarity."""
    differing = functools.reduce(lambda x, y: x + y, (
        F.bit_count(F.col(f"{a}.k{i}").bitwiseXOR(F.col(f"{b}.k{i}"))) for i in range(SKETCH_WORDS)))
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (differing <= largest_sketch_distance(n, m, percent))


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          words_per_shingle: int = SHINGLE_WORDS,
                          similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(id, n_shingles, component_id, kept): one row per input row, other columns left out.

    ``component_id`` is the smallest id reachable by links, the row's own id
    included, and ``kept`` marks the rows whose id it is.  Null, empty and blank
    texts have no shingles and link with nothing.  Repeated rows give repeated
    result rows; a null id is its own group and kept.  An empty table gives an
    empty result.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    signed = scratch.write(texts.withColumn("s", _signature_udf(words_per_shingle)("text")).select("id", "s.*"))

    # Equal sets share everything but the id, so any row of them may stand for the others.
    sets = scratch.write(signed.where("set_key is not null and id is not null").groupBy("set_key")
                         .agg(F.min("id").alias("rep"), F.first("n_shingles").alias("n_shingles"),
                              F.first("sketch").alias("sketch"), F.first("bands").alias("bands")))
    sketches = sets.select("rep", "n_shingles", *(F.col("sketch")[i].alias(f"k{i}") for i in range(SKETCH_WORDS)))
    buckets = sets.select("rep", F.explode("bands").alias("band"))
    heads = buckets.groupBy("band").agg(F.min("rep").alias("head"), F.count("*").alias("members")).where("members > 1")
    shared_buckets = scratch.write(buckets.join(heads.select("band", "head"), "band"))
    # Only these texts are compared again.  The hint keeps one plan at every size.
    met = shared_buckets.select(F.col("rep").alias("id")).distinct().hint("merge")
    met_texts = scratch.write(texts.join(met, "id", "left_semi").dropDuplicates(["id"])
                              .join(sets.select(F.col("rep").alias("id"), "n_shingles"), "id"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Of (a, b) pairs, those whose full sets reach the threshold."""
        ends = scratch.write(pairs.distinct())
        a = met_texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"), F.col("n_shingles").alias("n_a"))
        b = met_texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"), F.col("n_shingles").alias("n_b"))
        both = ends.join(a, "a").join(b, "b").withColumn("shared", _shared_udf(words_per_shingle)("text_a", "text_b"))
        links = scratch.write(both.where(100 * F.col("shared") >= similarity_percent
                                         * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b"))
        scratch.drop(ends)
        return links

    member, head = sketches.alias("x"), sketches.alias("y")
    with_head = (shared_buckets.where("rep != head").select("rep", "head").distinct()
                 .join(member, "rep").alias("x")
                 .join(head, F.col("x.head") == F.col("y.rep")))
    links = confirmed(with_head.where(_close_sketches("x", "y", similarity_percent))
                      .select(F.col("x.rep").alias("a"), F.col("x.head").alias("b")))

    groups = scratch.write(connected_components(links))
    placed = (shared_buckets.select("band", "rep").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
              .select("band", "rep", F.coalesce("component", "rep").alias("component")))
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("size"))
    mixed = (sizes.groupBy("band").agg(F.max_by("component", F.struct("size", "component")).alias("main"),
                                       F.count("*").alias("groups")).where("groups > 1").select("band", "main"))
    open_rows = scratch.write(placed.join(mixed, "band").join(sketches, "rep").join(sets.select("rep", "bands"), "rep"))
    x, y = open_rows.where("component != main").alias("x"), open_rows.alias("y")
    # A pair outside the main group is met from both sides; one of them is enough.
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.component") < F.col("y.component"))
    rest = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component"))
                  & once & _close_sketches("x", "y", similarity_percent)
                  & (F.array_intersect("x.bands", "y.bands")[0] == F.col("x.band")))  # in their first common bucket
    more = confirmed(rest.select(F.greatest("x.rep", "y.rep").alias("a"), F.least("x.rep", "y.rep").alias("b")))

    final = connected_components(links.union(more)).withColumnRenamed("node", "rep")
    named = sets.select("set_key", "rep").join(final, "rep", "left").select(
        "set_key", F.coalesce("component", "rep").alias("component"))
    component = F.coalesce("component", "id")
    return (signed.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("id")).alias("kept")))
