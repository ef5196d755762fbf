"""Token ids of documents in block-compressed files that can be read from any place.

The ids of all documents, each followed by an end id, form one sequence in the order
of the documents' ids.  It is cut into blocks of a fixed number of ids.  A block is
transposed into byte planes (all lowest bytes, then all second bytes, ...), whose
like values zstandard packs well, each plane by itself.

A block is one row of a Parquet table, which is also the index: beside its planes it
names its place in the sequence and every document that has ids in it.  So a reader
takes any block alone, tasks read blocks in parallel, and a lost task writes its
file again without leaving a part of one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from venuerec.llm.worker_memory import keep
from venuerec.llm.words import ByteLevelWords, WordMemo, text_batches

BLOCK_IDS = 1 << 16
END_ID = 0
BLOCK_FIELDS = ("part int, block int, first bigint, n_ids int, planes array<binary>, "
                "document_ids array<{0}>, document_firsts array<bigint>, document_sizes array<bigint>")


def pack_planes(ids: np.ndarray, level: int = 3) -> list[bytes]:
    """The compressed byte planes of a block of unsigned 32-bit ids, lowest bytes first."""
    import zstandard

    pack = zstandard.ZstdCompressor(level=level).compress
    return [pack(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def unpack_planes(planes: list[bytes]) -> np.ndarray:
    """The ids behind ``pack_planes``."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(unpack(plane), np.uint8) for plane in planes], axis=1).reshape(-1).view("<u4")


class _Blocks:
    """Cuts a growing sequence of ids into blocks, each with the documents in it."""

    def __init__(self, part: int, schema: pa.Schema, size: int):
        self.part, self.schema, self.size = part, schema, size
        self.pending, self.first, self.number = bytearray(), 0, 0
        self.ids, self.firsts, self.sizes = [], [], []

    def add(self, document_id, packed: bytes) -> None:
        self.ids.append(document_id)
        self.firsts.append(self.first + len(self.pending) // 4)
        self.sizes.append(len(packed) // 4)
        self.pending += packed

    def take(self, all_: bool = False) -> Iterator[pa.RecordBatch]:
        """The full blocks, and with ``all_`` also the rest."""
        ids, done = np.frombuffer(bytes(self.pending), "<u4"), 0
        while len(ids) - done >= self.size or (all_ and done < len(ids)):
            block = ids[done:done + self.size]
            first, done = self.first + done, done + len(block)
            inside = bisect_left(self.firsts, first + len(block))
            row = (self.part, self.number, first, len(block), pack_planes(block), self.ids[:inside],
                   self.firsts[:inside], self.sizes[:inside])
            yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, self.schema)],
                                             schema=self.schema)
            goes_on = self.firsts[inside - 1] + self.sizes[inside - 1] > first + len(block)
            for column in (self.ids, self.firsts, self.sizes):
                del column[:inside - goes_on]
            self.number += 1
        del self.pending[:4 * done]
        self.first += done


def write_token_blocks(documents: DataFrame, path: str, vocabulary_file: str, id_column: str = "doc_id",
                       text_column: str = "text", end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Encode every document and write the ids in blocks to a new folder.

    ``vocabulary_file`` is a byte-level BPE vocabulary of the tokenizers library; only
    the driver reads it.  No special tokens are added, but one that a text spells out
    counts as such.  A null text is empty and leaves the end id alone; a null id comes
    first; rows that repeat an id stand next to each other, in an order that their texts
    fix.  Other columns are ignored.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    fields = BLOCK_FIELDS.format(rows.schema["id"].dataType.simpleString())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, blocks = keep(("tokens", vocabulary), lambda: WordMemo(ByteLevelWords(vocabulary))), None
        for batch in batches:
            if blocks is None:
                id_type = batch.schema.field("id").type
                types = (pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.binary()),
                         pa.list_(id_type), pa.list_(pa.int64()), pa.list_(pa.int64()))
                names = [field.split()[0] for field in fields.split(", ")]
                blocks = _Blocks(TaskContext.get().partitionId(), pa.schema(list(zip(names, types))), block_ids)
            ids = iter(batch.column("id").to_pylist())
            for words, ends in text_batches(text.as_py() for text in batch.column("text")):
                packed, at = memo(words), 0
                for stop in ends:
                    blocks.add(next(ids), b"".join(packed[at:stop]) + end)
                    at = stop
                yield from blocks.take()
        if blocks is not None:
            yield from blocks.take(all_=True)

    ordered = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie", "text").drop("tie")
    ordered.mapInArrow(encode, fields).write.parquet(path)


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_ids, ids) of every document, from its blocks.

    ``start`` is its place in the whole sequence, and ``ids`` holds the ids with the end
    id as little-endian unsigned 32-bit integers.  Only the documents that a block's
    edge cuts, at most two for each block, are put together from several rows.
    """
    blocks = spark.read.parquet(path)
    # One row for each file-writing task.
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("ids_of_part"))
             .select("part", F.coalesce(F.sum("ids_of_part").over(before), F.lit(0)).alias("offset")))
    placed = blocks.join(F.broadcast(parts), "part")
    id_type = blocks.schema["document_ids"].dataType.elementType.simpleString()

    def pieces(whole: bool):
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    block = {name: batch.column(name)[row] for name in batch.schema.names}
                    first, offset = block["first"].as_py(), block["offset"].as_py()
                    starts = block["document_firsts"].values.to_numpy()
                    sizes = block["document_sizes"].values.to_numpy()
                    a = np.maximum(starts - first, 0)
                    b = np.minimum(starts + sizes - first, block["n_ids"].as_py())
                    chosen = np.flatnonzero((b - a == sizes) == whole)
                    if not len(chosen):
                        continue
                    packed = unpack_planes(block["planes"].as_py()).tobytes()
                    yield pa.RecordBatch.from_arrays([
                        block["document_ids"].values.take(pa.array(chosen)), pa.array(starts[chosen] + offset),
                        pa.array(sizes[chosen]), pa.array(a[chosen] + first + offset),
                        pa.array([packed[4 * i:4 * j] for i, j in zip(a[chosen].tolist(), b[chosen].tolist())], pa.binary())],
                        names=["id", "start", "n_ids", "place", "ids"])

        return placed.mapInArrow(read, f"id {id_type}, start bigint, n_ids bigint, place bigint, ids binary")

    cut = (pieces(whole=False).groupBy("id", "start", "n_ids")
           .agg(F.array_sort(F.collect_list(F.struct("place", F.hex("ids").alias("ids")))).alias("pieces"))
           .select("id", "start", "n_ids", F.unhex(F.array_join("pieces.ids", "")).alias("ids")))
    return pieces(whole=True).drop("place").unionByName(cut)
