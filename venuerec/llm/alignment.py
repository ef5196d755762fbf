"""Which tokens of one vocabulary stand for which tokens of another, over a whole corpus.

A text is tokenized by a byte-level BPE (A) and by a SentencePiece BPE (B).  Two
tokens are linked where their bytes overlap, and the places where both end cut the
tokens into groups.  How many documents link a pair tells the usual counterpart of a
token from a chance neighbour.

1. A first pass lists the linked pairs and the number of documents that link them.
2. The distinct pairs get numbers from a minimal perfect hash.  Every task adds its
   counts to a dense vector in that order, and a tree of sums joins the vectors.
3. A second pass aligns the documents again and looks the counts up; the stored pairs
   verify each lookup.

No token crosses from a visible character into a space, so texts are aligned word by
word and every word once.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from venuerec.llm.perfect_hash import PerfectHash, hash_segment
from venuerec.llm.scratch import Scratch
from venuerec.llm.worker_memory import keep
from venuerec.llm.words import ByteLevelWords, WordMemo, text_batches

SEGMENTS = 64
PAIRS_AT_ONCE = 8_000_000     # pairs whose counts a worker holds; more are looked up in several passes
PAIRS_PER_BATCH = 2_000_000
VECTOR_BLOCK = 1 << 18
SUMS_AT_ONCE = 8
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _byte_level_bytes(tokenizer) -> list[bytes]:
    """The bytes of each entry: byte-level BPE writes visible Latin-1 bytes as such and others from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(other)}
    return [bytes(map(byte.__getitem__, tokenizer.id_to_token(i))) for i in range(tokenizer.get_vocab_size())]


def _summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct pair, in order, with the sum of its counts."""
    order = pairs.argsort(kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices of many consecutive ranges, one after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class AlignedWords(WordMemo):
    """Numbers words and keeps the alignment of each in columns under its number."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a = ByteLevelWords(vocabulary, special_tokens_are_text=True)
        self.b = SentencePieceProcessor(model_proto=model)
        self.a_bytes = _byte_level_bytes(self.a.tokenizer)
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i in range(self.b.vocab_size()) for piece in [self.b.id_to_piece(i)]]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        # How ids are written before another one of their side, and at the end of a group's side.
        self.written = [f"{i}{mark}".encode() for ids, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;"))
                        for mark in marks for i in range(len(ids))]
        self.table: PairCounts | None = None
        self.forget()
        super().__init__(self.align, size=lambda number: 100)

    def forget(self) -> None:
        super().forget()
        self.columns = {name: array("q") for name in (*COUNTS, "usable", "first_link")}
        self.links, self.groups = array("q"), []

    def use(self, table: PairCounts | None) -> None:
        """Look counts up in this table from now on."""
        if table is not self.table:
            self.table = table
            self.forget()

    def take(self, name: str, numbers: np.ndarray) -> np.ndarray:
        """A column's values for these words."""
        return np.frombuffer(self.columns[name], np.int64)[numbers]

    def _pieces(self, words: list[str]) -> list[list[int]]:
        """Piece ids without the space that the library puts before a text.

        A line break shields the word from that space and is then taken off.
        """
        return [ids[2:] for ids in self.b.encode(["\n" + word for word in words], num_threads=1)]

    def align(self, words: list[str]) -> range:
        """Align new words; those whose tokens do not spell them out are not usable and have no tokens."""
        first = len(self.columns["n_a"])
        a_ids = [np.frombuffer(packed, np.uint32) for packed in self.a(words)]
        b_ids = self._pieces(words)
        n_a, n_b = np.fromiter(map(len, a_ids), np.int64), np.fromiter(map(len, b_ids), np.int64)
        a = np.concatenate([np.zeros(0, np.uint32), *a_ids]).astype(np.int64)
        b = np.fromiter(chain.from_iterable(b_ids), np.int64)
        usable = self._spelled(words, a, n_a, self.a_bytes) & self._spelled(words, b, n_b, self.b_bytes)
        a, b = a[np.repeat(usable, n_a)], b[np.repeat(usable, n_b)]
        n_a, n_b = n_a * usable, n_b * usable

        # All words in one row of bytes: between two ends of tokens lies one link.
        a_ends, b_ends = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum()
        ends = np.union1d(a_ends, b_ends)
        links = a[a_ends.searchsorted(ends)] * len(self.b_bytes) + b[b_ends.searchsorted(ends)]
        a_last, b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        word_a, word_b = n_a.cumsum(), n_b.cumsum()
        word_ends = np.concatenate([[0], a_ends])[word_a]
        link_ends, group_ends = ends.searchsorted(word_ends, "right"), np.concatenate([[0], a_last.cumsum()])[word_a]
        new = {"n_a": n_a, "n_b": n_b, "n_links": np.diff(link_ends, prepend=0), "n_groups": np.diff(group_ends, prepend=0),
               "usable": usable, "first_link": np.concatenate([[0], link_ends[:-1]])[:len(words)] + len(self.links),
               "n_best": np.zeros(len(words)), "count_sum": np.zeros(len(words))}
        if self.table is None:
            self.links.frombytes(links.tobytes())
            self.bytes += links.nbytes
        else:
            counts, best = self.table.look_up(links)
            for name, values in (("count_sum", counts), ("n_best", best)):
                new[name] = np.diff(np.concatenate([[0], values.cumsum()])[link_ends], prepend=0)
            self._write_groups(a, b, a_last, b_last, word_a + word_b)
        for name, values in new.items():
            self.columns[name].frombytes(values.astype(np.int64).tobytes())
        return range(first, first + len(words))

    @staticmethod
    def _spelled(words: list[str], ids: np.ndarray, sizes: np.ndarray, bytes_of: list[bytes]) -> np.ndarray:
        """Whether the tokens of each word, put together, are its bytes."""
        tokens, ends = list(map(bytes_of.__getitem__, ids.tolist())), sizes.cumsum().tolist()
        return np.fromiter((b"".join(tokens[at:end]) == word.encode("utf-8", "surrogatepass")
                            for word, at, end in zip(words, [0, *ends], ends)), bool, len(words))

    def _write_groups(self, a, b, a_last, b_last, word_ends) -> None:
        """Write each word's groups as ``a1,a2|b1;a3|b2,b3;``: within a group, A's ids stand before B's."""
        group_of_a, group_of_b = a_last.cumsum() - a_last, b_last.cumsum() - b_last
        b_before = np.concatenate([[0], np.flatnonzero(b_last) + 1])
        a_through = np.flatnonzero(a_last) + 1
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + b_before[group_of_a]] = a + len(self.a_bytes) * a_last
        codes[np.arange(len(b)) + a_through[group_of_b]] = b + 2 * len(self.a_bytes) + len(self.b_bytes) * b_last
        texts, ends = list(map(self.written.__getitem__, codes.tolist())), word_ends.tolist()
        new = [b"".join(texts[at:end]) for at, end in zip([0, *ends], ends)]
        self.groups += new
        self.bytes += sum(map(len, new))


class PairCounts:
    """How many documents link each pair, for the pairs of some segments."""

    def __init__(self, hash_: PerfectHash, documents: np.ndarray, segments: set[int], b_size: int):
        self.hash, self.documents, self.b_size = hash_, documents, b_size
        self.here = np.isin(np.arange(SEGMENTS), list(segments))
        a = hash_.keys // b_size
        self.best = np.zeros(a.max(initial=0) + 1, np.int64)
        np.maximum.at(self.best, a, documents)

    def look_up(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, whether it is the highest of its A token) of each link; zeros for those of other segments."""
        a = links // self.b_size
        counts, best = np.zeros(len(links), np.int64), np.zeros(len(links), np.int64)
        here = np.flatnonzero(self.here[a % SEGMENTS])
        number = self.hash.numbers(links[here], a[here] % SEGMENTS)
        if (number < 0).any():
            raise ValueError("the second pass met a pair that the first did not")
        counts[here] = self.documents[number]
        best[here] = counts[here] == self.best[a[here]]
        return counts, best


def _spaced(texts: Iterable[pa.Scalar]) -> Iterator[str]:
    """Each text after a space, as both vocabularies see it; null and empty texts stay empty."""
    return (f" {text}" if text else "" for text in (scalar.as_py() for scalar in texts))


def _usable_texts(words: AlignedWords, numbers: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    usable = np.ones(texts, bool)
    usable[text_of[words.take("usable", numbers) == 0]] = False
    return usable


def linked_pairs(texts: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """(pair, documents): in how many texts a pair is linked, as partial sums of a bounded number of pairs each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = keep(("alignment", vocabulary, model), lambda: AlignedWords(vocabulary, model))
        words.use(None)
        span = len(words.a_bytes) * len(words.b_bytes)
        sums, waiting, size = (np.zeros(0, np.int64),) * 2, [], 0

        def merged():
            pairs = np.concatenate([sums[0], *waiting])
            counts = np.ones(len(pairs), np.int64)
            counts[:len(sums[1])] = sums[1]
            return _summed(pairs, counts)

        for batch in batches:
            for said, ends in text_batches(_spaced(batch.column("text"))):
                numbers = np.array(words(said), np.int64)
                text_of = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
                kept = _usable_texts(words, numbers, text_of, len(ends))[text_of]
                text_of, numbers = np.divmod(np.unique(text_of[kept] << 32 | numbers[kept]), 1 << 32)
                sizes = words.take("n_links", numbers)
                links = np.frombuffer(words.links, np.int64)[_ranges(words.take("first_link", numbers), sizes)]
                waiting.append(np.unique(np.repeat(text_of, sizes) * span + links) % span)
                size += len(waiting[-1])
                if size > PAIRS_PER_BATCH:
                    sums, waiting, size = merged(), [], 0
                    if len(sums[0]) > PAIRS_PER_BATCH:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, sums)), names=["pair", "documents"])
                        sums = (np.zeros(0, np.int64),) * 2
        yield pa.RecordBatch.from_arrays(list(map(pa.array, merged())), names=["pair", "documents"])

    return texts.mapInArrow(count, "pair bigint, documents bigint")


def _hashed_segments(pairs: DataFrame) -> DataFrame:
    """(segment, n_pairs, levels, pairs): a perfect hash of the distinct pairs of each segment."""
    def build(table: pa.Table) -> pa.Table:
        levels, ordered = hash_segment(table.column("pair").to_numpy())
        return pa.table({"segment": table.column("segment")[:1], "n_pairs": [len(ordered)],
                         "levels": pa.array([[bits.tobytes() for bits in levels]]), "pairs": [ordered.tobytes()]})

    return pairs.select("segment", "pair").distinct().groupBy("segment").applyInArrow(
        build, "segment int, n_pairs bigint, levels array<binary>, pairs binary")


def _summed_vectors(observed: DataFrame, hash_: PerfectHash, scratch: Scratch) -> np.ndarray:
    """The documents of each pair in the hash's order: one dense vector for each task, summed in a tree."""
    shared = observed.sparkSession.sparkContext.broadcast(hash_)

    def vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.keys), np.int64)
        for batch in batches:
            pairs, segments, documents = (batch.column(name).to_numpy() for name in ("pair", "segment", "documents"))
            np.add.at(total, shared.value.numbers(pairs, segments), documents)
        blocks = {at // VECTOR_BLOCK: total[at:at + VECTOR_BLOCK] for at in range(0, len(total), VECTOR_BLOCK)}
        blocks = {block: values.tobytes() for block, values in blocks.items() if values.any()}
        if blocks:
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(blocks.keys(), pa.int32()), "number": pa.array([TaskContext.get().partitionId()] * len(blocks), pa.int32()),
                "counts": list(blocks.values())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_py(), np.int64) for counts in table.column("counts"))
        return pa.table({"block": table.column("block")[:1], "number": table.column("upper")[:1], "counts": [total.tobytes()]})

    schema = "block int, number int, counts binary"
    vectors = scratch.write(observed.mapInArrow(vector, schema))
    written, left = vectors, (vectors.agg(F.max("number")).first()[0] or 0) + 1
    while left > 1:
        vectors = (vectors.withColumn("upper", F.floor(F.col("number") / SUMS_AT_ONCE).cast("int"))
                   .groupBy("block", "upper").applyInArrow(add, schema))
        left = -(-left // SUMS_AT_ONCE)
    total = np.zeros(len(hash_.keys), np.int64)
    for row in vectors.select("block", "counts").toLocalIterator():
        counts = np.frombuffer(row.counts, np.int64)
        total[row.block * VECTOR_BLOCK:][:len(counts)] = counts
    scratch.drop(written)
    return total


def _with_counts(rows: DataFrame, table: PairCounts, vocabulary: str, model: bytes) -> DataFrame:
    """The rows with their alignment, and with this table's counts added to those they have."""
    shared = rows.sparkSession.sparkContext.broadcast(table)
    carried = [name for name in rows.columns if name not in (*COUNTS, "groups")]
    fields = ", ".join([f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in carried]
                       + [f"{name} bigint" for name in COUNTS] + ["groups string"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = keep(("alignment", vocabulary, model), lambda: AlignedWords(vocabulary, model))
        words.use(shared.value)
        for batch in batches:
            at = 0
            for said, ends in text_batches(_spaced(batch.column("text"))):
                numbers = np.array(words(said), np.int64)
                text_of = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
                usable, part = _usable_texts(words, numbers, text_of, len(ends)), batch.slice(at, len(ends))
                columns = [part.column(name) for name in carried]
                for name in COUNTS:
                    sums = np.diff(np.concatenate([[0], words.take(name, numbers).cumsum()])[ends], prepend=0) * usable
                    if name in ("n_best", "count_sum"):
                        sums += part.column(name).to_numpy()
                    columns.append(pa.array(sums))
                groups = list(map(words.groups.__getitem__, numbers.tolist()))
                columns.append(pa.array([b"".join(groups[a:b])[:-1] if good else b""
                                         for a, b, good in zip([0, *ends], ends, usable)]).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=[*carried, *COUNTS, "groups"])
                at += len(ends)

    return rows.mapInArrow(align, fields)


def align_tokens(documents: DataFrame, vocabulary_file: str, model_file: str, id_column: str = "doc_id",
                 text_column: str = "text", pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """One row per document: its id, the numbers of tokens, groups and links, and the groups themselves.

    ``vocabulary_file`` is a byte-level BPE vocabulary of the tokenizers library (A) and
    ``model_file`` a SentencePiece BPE model (B); only the driver reads them.
    ``n_best`` counts the links whose pair is the most widespread of its A token, and
    ``count_sum`` adds up the links' document counts.  ``groups`` lists the ids, as in
    ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that either vocabulary cannot restore, has no
    tokens: zeros and an empty string.  Rows that repeat an id are documents of their
    own; other columns are ignored.
    """
    with open(vocabulary_file, encoding="utf-8") as vocabulary, open(model_file, "rb") as model:
        vocabulary, model = vocabulary.read(), model.read()
    b_size = SentencePieceProcessor(model_proto=model).vocab_size()
    scratch = Scratch(documents.sparkSession, "alignment")
    rows = documents.select(F.col(id_column), F.col(text_column).alias("text"),
                            *(F.lit(0).cast("bigint").alias(name) for name in ("n_best", "count_sum")))
    observed = scratch.write(linked_pairs(rows.select("text"), vocabulary, model)
                             .withColumn("segment", (F.floor(F.col("pair") / b_size) % SEGMENTS).cast("int")))
    hashed = scratch.write(_hashed_segments(observed))
    sizes = {row.segment: row.n_pairs for row in hashed.select("segment", "n_pairs").collect()}

    tables = [[]]
    for segment, n_pairs in sorted(sizes.items()):
        if tables[-1] and sum(sizes[s] for s in tables[-1]) + n_pairs > pairs_at_once:
            tables.append([])
        tables[-1].append(segment)
    for segments in tables:
        parts = {row.segment: ([np.frombuffer(bits, np.uint64) for bits in row.levels], np.frombuffer(row.pairs, np.int64))
                 for row in hashed.where(F.col("segment").isin(segments)).toLocalIterator()}
        hash_ = PerfectHash(parts, SEGMENTS)
        counts = _summed_vectors(observed.where(F.col("segment").isin(segments)), hash_, scratch)
        rows = _with_counts(rows, PairCounts(hash_, counts, set(segments), b_size), vocabulary, model)
        if segments is not tables[-1]:
            rows = scratch.write(rows.drop("groups"))
    scratch.drop(observed, hashed)
    return rows.drop("text")
