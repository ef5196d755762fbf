"""Prepare a corpus for training: five stages from raw documents to token ids.

Each stage takes the documents that the one before it kept.  ``run`` applies them
in turn and writes every stage's result to the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec.llm.mixing import mix_sources
from venuerec.llm.near_duplicates import near_duplicate_groups
from venuerec.llm.personal_data import masked_text, personal_data
from venuerec.llm.pieces import encode_pieces
from venuerec.llm.quality_network import ACCEPT_SCORE, fit_quality_network, quality_score
from venuerec.llm.queries import piece_model
from venuerec.llm.scratch import Scratch
from venuerec.sources.tables import load


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The same rows with a column of unique numbers, and that column's name.

    Ids can be null or repeat.  The rows are written once so that the numbers stay the same.
    """
    name = "row"
    while name in docs.columns:
        name += "_"
    return Scratch(spark, "numbered").write(docs.withColumn(name, F.monotonically_increasing_id())), name


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network scores below its acceptance score."""
    network = fit_quality_network(docs, load(spark, sf_dir, "labels"))
    return docs.where(quality_score(network, F.col("text")) >= ACCEPT_SCORE)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: one with the smallest id, a null id coming last."""
    numbered, row = _numbered(spark, docs)
    groups = near_duplicate_groups(numbered, id_column=row).select(row, "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row]
    kept = groups.join(numbered.select(row, "doc_id"), row).groupBy("component_id").agg(first.alias(row))
    return numbered.join(kept, row, "left_semi").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of each piece of personal data; ``n_chars`` follows the new text."""
    masked = docs.withColumn("text", masked_text(F.col("text"), personal_data(F.col("text"))["all"]))
    return masked.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words follow their weights.

    ``copy`` numbers the repeats; it takes the place of a column of that name.
    """
    numbered, row = _numbered(spark, docs.drop("copy"))
    mixed = mix_sources(numbered.select(F.col(row).alias("row"), "doc_id", "text", "source"), carried=("row",))
    copies = mixed.where("copies > 0").select(F.col("row").alias(row), F.sequence(F.lit(1), "copies").alias("copy"))
    return numbered.join(copies, row).withColumn("copy", F.explode("copy")).drop(row)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with merge-dropout of its own for each copy."""
    pieces = encode_pieces(F.col("text"), piece_model(), key=F.struct("doc_id", "copy"))
    return docs.select("doc_id", "source", pieces.alias("pieces"))


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_weights),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    scratch = Scratch(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir))
    return docs
