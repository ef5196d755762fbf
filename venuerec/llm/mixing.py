"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words from its weight.  Where the target is
a multiple of the source's own words, each document is taken that many whole
times for certain.  The rest of the target is a sample without repeats: each
document draws a fixed random number, its odds are divided by the document's
inclusion odds, and the documents with the smallest quotients are taken until
the words are reached (Rosén's Pareto sampling).

The cut is found without sorting a source.  The quotient is turned into a 48-bit
key, and word totals by the key's digits show which digit holds the cut; only
that digit's documents are looked at again, digit by digit.  A source with most
of the corpus costs the same few small aggregates as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from venuerec.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)  # by the sources' order, repeating
MOST_COPIES = 3
PREFERRED_WORDS = 50  # a document of so many words has half the inclusion odds of a long one
DIGIT_BITS, DIGITS = 12, 4
PASSES = 2  # the second one goes on past the document that no longer fits


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """(source, source_size) -> the same with ``target``, in words.

    Sources in code-point order, null last, take the weights in turn and share
    the words of the whole corpus by them.  A target ends at ``most_copies``
    times its source's size; what is over goes to the others by weight.  Sources
    are full in the order of size by weight, so the full ones are found from
    running totals in that order.
    """
    in_order = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.lit(list(weights)), F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1)
    weighed = sizes.withColumn("weight", weight.cast("double"))
    everything = W.partitionBy()
    fullest_first = W.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullest_first.rowsBetween(W.unboundedPreceding, -1)
    from_here = fullest_first.rowsBetween(W.currentRow, W.unboundedFollowing)
    limit = most_copies * F.col("source_size")
    # What a unit of weight gets if all sources before this one are full and this one and the rest are not.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / F.sum("weight").over(from_here))
    open_here = F.when(level * F.col("weight") < limit, F.struct(F.row_number().over(fullest_first).alias("place"),
                                                                 level.alias("level")))
    # The first source that is not full sets the level of all that follow.
    return (weighed.withColumn("open_here", open_here)
            .withColumn("level", F.min("open_here").over(everything)["level"])
            .select("source", "source_size",
                    F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit)
                    .cast("double").alias("target")))


def _pareto_key(ident: Column, share: Column, size: Column, seed: int) -> Column:
    """48-bit key that orders documents by random odds divided by inclusion odds."""
    uniform = (F.shiftrightunsigned(F.xxhash64(ident, F.lit(seed)), 11) + 0.5) / float(2**53)
    odds = share / F.greatest(1 - share, F.lit(1e-12)) * size / (size + PREFERRED_WORDS)
    quotient = uniform / (1 - uniform) / F.greatest(odds, F.lit(1e-300))
    return F.floor(quotient / (1 + quotient) * float(2 ** (DIGIT_BITS * DIGITS) - 1)).cast("bigint")


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: tuple[int, ...] = WEIGHTS,
                most_copies: int = MOST_COPIES, seed: int = 11, carried: tuple[str, ...] = ()) -> DataFrame:
    """(id, source, size, source_size, target, copies, taken, *carried): one row per input row.

    ``copies`` says how often the mix takes the document and ``taken`` the words
    that makes.  The words taken from a source end below its target by less than
    one document, and one last document that fits best closes the gap.  Ids
    decide the draw, so reruns agree, and repeated rows are taken or left
    together.  A null source is a source of its own; a null id draws like any
    other id.  Documents without words are never taken.
    """
    scratch = Scratch(documents.sparkSession, "mixing")
    sized = scratch.write(documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                                           word_count(F.col(text_column)).alias("size"), *carried))
    targets = scratch.write(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                           weights, most_copies))
    whole = F.least(F.floor(F.col("target") / F.col("source_size") + 1e-9), F.lit(most_copies))
    plan = (targets.withColumn("whole", F.when(F.col("source_size") > 0, whole).otherwise(0).cast("bigint"))
            .withColumn("wanted", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))))
    plan = plan.withColumnRenamed("source", "of")
    same_source = F.col("source").eqNullSafe(F.col("of"))
    share = F.col("wanted") / F.greatest("source_size", F.lit(1))
    drawn = scratch.write(sized.join(plan, same_source).drop("of")
                          .withColumn("key", _pareto_key(F.col("id"), share, F.col("size"), seed))
                          .withColumn("sampled", F.lit(False)))

    for _ in range(PASSES):
        fits = ~F.col("sampled") & (F.col("size") > 0) & (F.col("size") <= F.col("wanted"))
        cuts = _cut_keys(drawn.where(fits))
        following = scratch.write(drawn.join(cuts, same_source, "left").withColumns({
            "sampled": F.col("sampled") | F.coalesce(fits & (F.col("key") < F.col("cut")), F.lit(False)),
            "wanted": F.coalesce("gap", "wanted")}).drop("of", "cut", "gap"))
        scratch.drop(drawn)
        drawn = following
    # The document that leaves the smallest gap, if any narrows it.
    miss = F.abs(F.col("wanted") - F.col("size"))
    closing = (drawn.where(~F.col("sampled") & (F.col("size") > 0) & (miss < F.col("wanted")))
               .groupBy("source").agg(F.min(F.struct(miss.alias("miss"), "key", "id")).alias("last"))
               .select(F.col("source").alias("of"), F.col("last.id").alias("last_id"), F.lit(True).alias("closes")))
    is_last = F.coalesce(F.col("closes") & F.col("id").eqNullSafe(F.col("last_id")), F.lit(False))
    copies = F.col("whole") + (F.col("sampled") | is_last).cast("bigint")
    return (drawn.join(closing, same_source, "left")
            .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
            .select(F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size",
                    "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *carried))


def _cut_keys(drawn: DataFrame) -> DataFrame:
    """(of, cut, gap) per source: keys below ``cut`` are taken, and ``gap`` words are then missing."""
    scratch = Scratch(drawn.sparkSession, "mixing-cuts")
    found = drawn.groupBy(F.col("source").alias("of")).agg(F.lit(0).cast("bigint").alias("cut"),
                                                           F.first("wanted").alias("gap"))
    found = scratch.write(found)
    for digit in reversed(range(DIGITS)):
        shift = DIGIT_BITS * digit
        bucket = F.shiftright("key", shift)
        inside = F.shiftright("key", shift + DIGIT_BITS) == F.shiftright("cut", shift + DIGIT_BITS)
        totals = (drawn.select("source", "size", "key").join(found, F.col("source").eqNullSafe(F.col("of")) & inside)
                  .groupBy("of", "cut", "gap", bucket.alias("bucket")).agg(F.sum("size").alias("words")))
        running = F.sum("words").over(W.partitionBy("of").orderBy("bucket"))
        # Whole buckets that fit are taken; the cut lies in the first that does not.
        taken = (totals.withColumn("running", running).where("running <= gap")
                 .groupBy(F.col("of").alias("source")).agg(F.max("running").alias("words"),
                                                           F.max("bucket").alias("bucket")))
        first_open = (totals.withColumn("running", running).where("running > gap")
                      .groupBy(F.col("of").alias("source")).agg(F.min("bucket").alias("next")))
        step = (found.join(taken, F.col("of").eqNullSafe(taken["source"]), "left").drop("source")
                .join(first_open, F.col("of").eqNullSafe(first_open["source"]), "left").drop("source"))
        past_all = F.shiftleft(F.col("bucket") + 1, shift)
        following = scratch.write(step.select(
            "of", F.coalesce(F.shiftleft(F.col("next"), shift), past_all, F.col("cut")).alias("cut"),
            (F.col("gap") - F.coalesce("words", F.lit(0))).alias("gap")))
        scratch.drop(found)
        found = following
    return found
