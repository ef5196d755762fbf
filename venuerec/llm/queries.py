"""The corpus operators, each applied to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from venuerec.llm.alignment import COUNTS as ALIGNMENT_COUNTS
from venuerec.llm.alignment import align_tokens
from venuerec.llm.archives import archive_and_index
from venuerec.llm.chat import format_reply_trees, read_back
from venuerec.llm.line_cleaning import COUNTS, cleaned
from venuerec.llm.manifest import folded_root, merkle_proofs, row_digest, siblings_digest
from venuerec.llm.mixing import mix_sources
from venuerec.llm.near_duplicates import near_duplicate_groups
from venuerec.llm.page_samples import labelled_pages
from venuerec.llm.page_text import main_text, train_block_field
from venuerec.llm.personal_data import personal_data
from venuerec.llm.pieces import decode_pieces, encode_pieces
from venuerec.llm.quality_network import ACCEPT_SCORE, fit_quality_network, held_out, quality_score
from venuerec.llm.token_files import read_token_documents, write_token_blocks
from venuerec.llm.vectors import near_duplicate_vectors
from venuerec.session import new_run_dir
from venuerec.sources.tables import load


def piece_model() -> str:
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_level_vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def page_archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and return the archives' merged capture index."""
    index = archive_and_index(load(spark, data_dir, "pages"), new_run_dir(spark, "page-archives"))
    return index.select(F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        "refers_to", "url_key", "captured_at", "archive", "index_part", "index_row")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a network trained on the labels that are not held out."""
    documents = load(spark, data_dir, "documents")
    network = fit_quality_network(documents, load(spark, data_dir, "labels"))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             quality_score(network, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT_SCORE).cast("int")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mix_sources(load(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with merge-dropout and check that decoding restores its text."""
    model = piece_model()
    pieces = encode_pieces(F.col("text"), model, key=F.col("doc_id"))
    encoded = load(spark, data_dir, "documents").select("doc_id", "text", pieces.alias("pieces"))
    return encoded.select("doc_id", "pieces", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"),
                          decode_pieces(F.col("pieces"), model).eqNullSafe(F.col("text")).alias("lossless"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    field = train_block_field(labelled_pages())
    return (load(spark, data_dir, "pages").select("page_id", "url", main_text(field, F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def line_cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether it passes line-first cleaning."""
    documents = load(spark, data_dir, "documents")
    return (documents.select("doc_id", cleaned(F.col("text"), with_text=False).alias("c"))
            .select("doc_id", *(f"c.{name}" for name in (*COUNTS, "base_failed", "kept", "removed_chars"))))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of (conv_id, turn, role, text) rows and return digests of what reads back.

    Each row answers the one before it, so a conversation is a tree of one path.
    """
    in_order = W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    messages = conversations.select(
        F.col("conv_id").alias("tree"), F.row_number().over(in_order).alias("message"), "role", "text",
        F.lit(0.0).alias("score")).withColumn("parent", F.col("message") - 1)
    formatted = format_reply_trees(messages).withColumn("back", read_back(F.col("conversation"), F.col("trained")))
    return formatted.select(
        F.col("tree").alias("conv_id"), "back.n_turns", F.sha2("back.turns", 256).alias("turns_sha256"),
        F.length("back.trained").cast("bigint").alias("loss_chars"), F.sha2("back.trained", 256).alias("loss_sha256"),
        F.length("conversation").cast("bigint").alias("formatted_chars"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of equal label."""
    return near_duplicate_vectors(load(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of two words."""
    return near_duplicate_groups(load(spark, data_dir, "documents"), words_per_shingle=2)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = load(spark, data_dir, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    listed = {part: F.array_join(F.transform(f"found.{part}", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
              for part in ("plain", "all")}
    count = lambda kind: F.size(F.filter("found.plain", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(listed["plain"], 256).alias("base_sha256"), listed["all"].alias("spans"))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to block files and return each one's place, size and checksum there."""
    path = new_run_dir(spark, "token-blocks")
    write_token_blocks(load(spark, data_dir, "documents"), path, byte_level_vocabulary())
    return read_token_documents(spark, path).select(
        F.col("id").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def received_document_proofs(documents: DataFrame) -> DataFrame:
    """Check documents that were sent somewhere against the manifest of the originals.

    ``received_text`` is each document's text as it arrived.  The manifest is built from
    the originals; a received document is verified if its hash, folded with the
    original's siblings, gives the root.
    """
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    hashed = documents.select("doc_id", "source", row_digest(*fields, F.col("text")).alias("leaf"),
                              row_digest(*fields, F.col("received_text")).alias("received_leaf"))
    proofs = merkle_proofs(hashed, group="source", order="doc_id", digest="leaf")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", siblings_digest(F.col("steps")).alias("proof_sha256"),
        folded_root(F.col("received_leaf"), F.col("steps")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, with a digest of their groups."""
    aligned = align_tokens(load(spark, data_dir, "documents"), byte_level_vocabulary(), piece_model())
    return aligned.select("doc_id", *ALIGNMENT_COUNTS,
                          F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
