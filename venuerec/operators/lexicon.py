"""The lexicon as tables: base forms, word classes, noun aspects and opinion scores.

Five small input tables describe the vocabulary:

* ``lex_sense(lemma, pos, sense_no, synset_id)``: senses, numbered per lemma;
* ``lex_synset(synset_id, head, pos_score, neg_score)``: head word and sentiment;
* ``lex_hypernym(synset_id, ord, parent_id)``: is-a edges between noun synsets;
* ``lex_exception(form, pos, lemma)``: irregular forms;
* ``lex_tag(word, tag)``: the part-of-speech tag of a word on its own.

Base forms are resolved once per *form* rather than once per token: the suffix
rules are run backwards from every lemma to list the forms that can reach it,
and each form keeps its best candidate.  The result depends only on the
lexicon, so it is a bounded table that review tokens join against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec.functions.text import ENGLISH_STOP_WORDS
from venuerec.session import new_run_dir

# Parts of speech in the order they are tried.
POS_ORDER = ("n", "v", "a", "r")

# Suffix substitutions (ending, replacement) tried in this order for each part
# of speech; adverbs have none.
SUFFIX_RULES = {
    "n": (("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
          ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y")),
    "v": (("s", ""), ("ies", "y"), ("es", "e"), ("es", ""), ("ed", "e"), ("ed", ""),
          ("ing", "e"), ("ing", "")),
    "a": (("er", ""), ("est", ""), ("er", "e"), ("est", "e")),
    "r": (),
}

# Aspect rules, first match wins: the noun itself is one of the words, or one of
# its ancestors' head words is one of the ancestor words.
ASPECT_RULES = (
    ("food", ("food", "drink"), ("food", "animal", "fruit", "alcohol", "beverage")),
    ("environment", ("environment",), ("location", "situation", "condition", "area")),
    ("service", ("staff",), ("supervisor", "work", "worker", "consumer")),
    ("price", ("price",), ("value",)),
)

ASPECTS = tuple(rule[0] for rule in ASPECT_RULES)

NOUN_TAG = "NN"
OPINION_TAGS = ("JJ", "JJS")

# Upper bound on forms per lemma: the word itself plus one per suffix rule.
FORMS_PER_LEMMA = 1 + max(len(r) for r in SUFFIX_RULES.values())


def _pos_rank(pos: Column) -> Column:
    rank = F.lit(None).cast("int")
    for i, p in reversed(list(enumerate(POS_ORDER))):
        rank = F.when(pos == p, F.lit(i)).otherwise(rank)
    return rank


def suffix_rule_table(spark: SparkSession) -> DataFrame:
    rows = [(pos, i, old, new) for pos, rules in SUFFIX_RULES.items() for i, (old, new) in enumerate(rules)]
    return spark.createDataFrame(rows, "pos string, rule_no int, ending string, replacement string")


def base_forms(lex_sense: DataFrame, lex_exception: DataFrame) -> DataFrame:
    """``form -> lemma``: the base form each surface form resolves to.

    For each part of speech in order n, v, a, r, the candidates of a form are the
    form itself, then its listed irregular lemmas if it has any (otherwise the
    suffix rules, each applied once); the first candidate that is a lemma with
    that part of speech wins.
    """
    spark = lex_sense.sparkSession
    senses = lex_sense.select("lemma", "pos").distinct()
    itself = senses.select(F.col("lemma").alias("form"), "pos", F.lit(0).alias("cand"), "lemma")
    irregular = (lex_exception.select("form", "pos", "lemma").distinct()
                 .join(senses, ["lemma", "pos"], "left_semi")
                 .select("form", "pos", F.lit(1).alias("cand"), "lemma"))
    rules = suffix_rule_table(spark)
    stem = F.expr("substring(lemma, 1, length(lemma) - length(replacement))")
    by_rule = (senses.join(F.broadcast(rules), "pos")
               .where(F.col("lemma").endswith(F.col("replacement")))
               .select(F.concat(stem, F.col("ending")).alias("form"), "pos",
                       (F.col("rule_no") + 2).alias("cand"), "lemma")
               .join(lex_exception.select("form", "pos").distinct(), ["form", "pos"], "left_anti"))
    candidates = itself.unionByName(irregular).unionByName(by_rule)
    best = F.min(F.struct(_pos_rank(F.col("pos")).alias("p"), F.col("cand"), F.col("lemma")))
    return (candidates.groupBy("form").agg(best.alias("b"))
            .select("form", F.col("b.lemma").alias("lemma")))


def lemma_forms(lexicon: dict[str, DataFrame]) -> DataFrame:
    """``base_forms`` without the stop words."""
    return (base_forms(lexicon["lex_sense"], lexicon["lex_exception"])
            .where(~F.col("form").isin(*ENGLISH_STOP_WORDS)))


def word_classes(lex_sense: DataFrame, lex_tag: DataFrame) -> DataFrame:
    """Each lemma as 'noun', 'opinion' or 'other', from its first sense and its tag."""
    first = (lex_sense.groupBy("lemma")
             .agg(F.min(F.struct("sense_no", "pos")).alias("f"))
             .select("lemma", F.col("f.pos").alias("first_pos")))
    tagged = first.join(lex_tag.select(F.col("word").alias("lemma"), "tag"), "lemma", "left")
    word_class = (F.when((F.col("first_pos") == "n") & (F.col("tag") == NOUN_TAG), "noun")
                  .when((F.col("first_pos") == "a") | F.col("tag").isin(*OPINION_TAGS), "opinion")
                  .otherwise("other"))
    return tagged.select("lemma", "first_pos", "tag", word_class.alias("word_class"))


def chosen_parents(lex_hypernym: DataFrame) -> DataFrame:
    """Each synset's last-listed parent (largest ``ord``)."""
    return (lex_hypernym.groupBy("synset_id")
            .agg(F.max_by("parent_id", "ord").alias("parent_id")))


def ancestor_walks(starts: DataFrame, lex_hypernym: DataFrame, steps_per_round: int = 16) -> DataFrame:
    """(synset_id, path): the walk from each start synset along last-listed parents.

    One round appends up to ``steps_per_round`` ancestors with a chain of
    joins against the chosen-parent table, which is bounded by the lexicon
    and broadcast, so a round is a single pipelined stage.  A round's result
    is written under the checkpoint folder to cut lineage, and another round
    runs only while some walk can still continue, so any depth is followed
    exactly.  A walk stops at a synset without parents or before a synset
    already on its path (or the start itself).
    """
    spark = starts.sparkSession
    parents = chosen_parents(lex_hypernym).select(F.col("synset_id").alias("child"), F.col("parent_id").alias("next"))
    walks = starts.select("synset_id", F.array().cast("array<string>").alias("path"), F.lit(True).alias("open"))
    out_dir = new_run_dir(spark, "ancestor-walks")
    round_no = 0
    while True:
        for _ in range(steps_per_round):
            tip = F.coalesce(F.try_element_at("path", F.lit(-1)), F.col("synset_id"))
            joined = walks.join(parents, tip == F.col("child"), "left")
            grows = (F.col("open") & F.col("next").isNotNull() & (F.col("next") != F.col("synset_id"))
                     & ~F.array_contains("path", F.col("next")))
            walks = joined.select("synset_id",
                                  F.when(grows, F.array_append("path", F.col("next"))).otherwise(F.col("path")).alias("path"),
                                  grows.alias("open"))
        path = f"{out_dir}/round={round_no}"
        walks.write.mode("errorifexists").parquet(path)
        walks = spark.read.parquet(path)
        if walks.where("open").limit(1).count() == 0:
            return walks.select("synset_id", "path")
        round_no += 1


def hypernym_ancestors(lex_sense: DataFrame, lex_synset: DataFrame, lex_hypernym: DataFrame) -> DataFrame:
    """Ancestors of every noun synset along last-listed parents, named by head word."""
    starts = lex_sense.where(F.col("pos") == "n").select("synset_id").distinct()
    steps = ancestor_walks(starts, lex_hypernym).select("synset_id", F.posexplode("path").alias("i", "ancestor_id"))
    heads = lex_synset.select(F.col("synset_id").alias("ancestor_id"), F.col("head").alias("ancestor_head"))
    return (steps.join(heads, "ancestor_id", "left")
            .select("synset_id", (F.col("i") + 1).cast("int").alias("depth"), "ancestor_id", "ancestor_head"))


def noun_aspects(lex_sense: DataFrame, lex_tag: DataFrame, lex_synset: DataFrame,
                 lex_hypernym: DataFrame) -> DataFrame:
    """The aspect of each noun lemma, by its own word and its ancestors' heads."""
    nouns = word_classes(lex_sense, lex_tag).where(F.col("word_class") == "noun").select("lemma")
    first_synset = (lex_sense.groupBy("lemma")
                    .agg(F.min(F.struct("sense_no", "synset_id")).alias("f"))
                    .select("lemma", F.col("f.synset_id").alias("synset_id")))
    heads = (hypernym_ancestors(lex_sense, lex_synset, lex_hypernym)
             .groupBy("synset_id").agg(F.collect_set("ancestor_head").alias("heads")))
    noun_heads = (nouns.join(first_synset, "lemma")
                  .join(heads, "synset_id", "left")
                  .select("lemma", F.coalesce("heads", F.array().cast("array<string>")).alias("heads")))
    aspect = F.lit(None).cast("string")
    for name, words, ancestors in reversed(ASPECT_RULES):
        hit = F.col("lemma").isin(*words) | F.arrays_overlap(
            F.col("heads"), F.array(*[F.lit(a) for a in ancestors]))
        aspect = F.when(hit, F.lit(name)).otherwise(aspect)
    return noun_heads.select("lemma", aspect.alias("aspect")).where(F.col("aspect").isNotNull())


def opinion_scores(lex_sense: DataFrame, lex_synset: DataFrame) -> DataFrame:
    """Positive score of each lemma's first adjective sense; only these words can pair."""
    first_adj = (lex_sense.where(F.col("pos") == "a").groupBy("lemma")
                 .agg(F.min(F.struct("sense_no", "synset_id")).alias("f"))
                 .select("lemma", F.col("f.synset_id").alias("synset_id")))
    return (first_adj.join(lex_synset.select("synset_id", "pos_score"), "synset_id", "left")
            .select("lemma", F.col("pos_score").alias("score")))


def vocabulary(lexicon: dict[str, DataFrame]) -> DataFrame:
    """Everything the text pipeline needs per surface form, stop words excluded.

    Columns: form, lemma, kind ('aspect', 'opinion' or null for other lemmas),
    symbol (the aspect label or the opinion lemma) and score (null for an
    opinion word that has no adjective sense and so never pairs).
    """
    sense, tag = lexicon["lex_sense"], lexicon["lex_tag"]
    forms = lemma_forms(lexicon)
    classes = word_classes(sense, tag).select("lemma", "word_class")
    aspects = noun_aspects(sense, tag, lexicon["lex_synset"], lexicon["lex_hypernym"])
    scores = opinion_scores(sense, lexicon["lex_synset"])
    enriched = (forms.join(classes, "lemma", "left")
                .join(aspects, "lemma", "left")
                .join(scores, "lemma", "left"))
    is_aspect = (F.col("word_class") == "noun") & F.col("aspect").isNotNull()
    is_opinion = F.col("word_class") == "opinion"
    kind = F.when(is_aspect, "aspect").when(is_opinion, "opinion")
    symbol = F.when(is_aspect, F.col("aspect")).when(is_opinion, F.col("lemma"))
    score = F.when(is_opinion, F.col("score"))
    return enriched.select("form", "lemma", kind.alias("kind"), symbol.alias("symbol"), score.alias("score"))
