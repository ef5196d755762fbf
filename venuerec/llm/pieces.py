"""SentencePiece segmentation with seeded merge-dropout, and its exact inverse.

A word starts as single characters.  An agenda holds every adjacent pair that
forms a piece of the vocabulary; the best-scored pair is taken first and merged,
which may add new pairs.  With dropout, each of these merges is skipped by chance,
drawn anew for every occurrence of a word from a keyed hash of the text's key and
the word's place.  A frequent word then appears in many segmentations, all
reproducible, and all decode to the very same text.  Without dropout the result is
that of the SentencePiece library.

What a word becomes when given steps of its merging are skipped does not depend on
where it stands, so that is remembered; only the draw is made for each occurrence.

Characters outside the vocabulary become byte pieces.  That includes U+2581, which
the vocabulary uses to write a space, so texts that hold it survive as well.
"""

from __future__ import annotations

import functools
import heapq
import re
from array import array
from collections.abc import Container, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from venuerec.llm.worker_memory import keep

SPACE = "▁"
DROPOUT = 0.1
CACHED_CHARACTERS = 3_000_000  # of the segmentations that a worker remembers; a full cache starts anew
BATCH_CHARACTERS = 500_000
LONGEST_KEPT = 22           # characters of words whose segmentations are remembered: at most 63 steps

_SEGMENT = re.compile(r" *[^ \n]+|\n| +")
_MULTIPLIER = 0x9E3779B97F4A7C15
_NEVER = np.iinfo(np.int32).max
_SLOT_BITS = 20


def _mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser, over an array of uint64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _steps_of(drops: int) -> list[int]:
    return [step for step in range(drops.bit_length()) if drops >> step & 1]


def _piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for; none for control pieces."""
    out = []
    for i in range(model.vocab_size()):
        if model.is_byte(i):
            out.append(bytes([int(model.id_to_piece(i)[3:5], 16)]))
        else:
            special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            out.append(b"" if special else model.id_to_piece(i).replace(SPACE, " ").encode())
    return out


def _decoded(bytes_of: list[bytes], ids) -> str:
    return b"".join(map(bytes_of.__getitem__, ids))[1:].decode("utf-8", "surrogatepass")


class PieceCodec:
    """Encoder and decoder for one BPE vocabulary in SentencePiece's model format."""

    def __init__(self, model_file: str, dropout: float = DROPOUT, seed: int = 0):
        model = SentencePieceProcessor(model_file=model_file)
        self.ids, self.rank, self.bytes_of = {}, {}, _piece_bytes(model)
        byte_ids = [0] * 256
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = piece.replace(SPACE, " ")
                self.ids[piece] = i
                self.rank[piece] = -model.get_score(i)
        if any(" " in piece.lstrip(" ") or "\n" in piece for piece in self.ids):
            raise ValueError("the vocabulary has pieces that cross a space or a line break")
        self.byte_ids, self.seed, self.dropout = byte_ids, seed, dropout
        self.log_kept = np.log1p(-dropout) if dropout < 1 else -np.inf
        self._forget()
        self._index_pairs()

    def _forget(self) -> None:
        """Start an empty cache.  Segmentation 0 stands for words that are merged anew each time."""
        self.cached = 0
        self.undropped: dict[str, int] = {}   # word -> its segmentation without skipped steps
        self.with_drop: dict[int, int] = {}   # 64 * segmentation + one more skipped step -> segmentation
        self.words, self.packed, self.drops, self.steps = [""], [b""], array("q", [0]), array("i", [0])

    def _index_pairs(self) -> None:
        """Arrays for merging many words at once: character ids, and the piece that two pieces form."""
        self.by_rank = np.array(sorted(self.ids.values(), key=lambda i: self.rank[self.bytes_of[i].decode()]), np.int32)
        place = np.empty(len(self.bytes_of), np.int32)
        place[self.by_rank] = np.arange(len(self.by_rank))
        self.character_id = np.zeros(0x110000, np.int32)
        pairs = {}
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.character_id[ord(piece)] = i
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * len(self.bytes_of) + right] = place[i]
        # Two hash tables; the few pairs that find both slots taken are searched for.
        keys, places = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        self.pair_tables = []
        for multiplier in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
            slot = self._slot(keys, multiplier)
            table = np.full(1 << _SLOT_BITS, -1, np.int64), np.full(1 << _SLOT_BITS, _NEVER, np.int32)
            table[0][slot], table[1][slot] = keys, places
            self.pair_tables.append((multiplier, *table))
            left_out = table[0][slot] != keys
            keys, places = keys[left_out], places[left_out]
        self.other_pairs = dict(zip(keys.tolist(), places.tolist()))

    @staticmethod
    def _slot(key: np.ndarray, multiplier: int) -> np.ndarray:
        return (key.view(np.uint64) * np.uint64(multiplier) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)

    def _pair_places(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place in the order of merging of the piece that each two pieces form, or _NEVER."""
        key = left.astype(np.int64) * len(self.bytes_of) + right
        found = np.full(key.shape, _NEVER, np.int32)
        for multiplier, keys, places in self.pair_tables:
            slot = self._slot(key, multiplier)
            found = np.where(keys[slot] == key, places[slot], found)
        for pair, place in self.other_pairs.items():
            found[key == pair] = place
        return found

    def _draw(self, keys: np.ndarray, number: np.ndarray | int) -> np.ndarray:
        """Uniform numbers between 0 and 1, each fixed by its key and number."""
        x = keys + np.asarray(number, np.uint64) * np.uint64(_MULTIPLIER)
        return ((_mix(x) >> np.uint64(11)) + 0.5) / 2.0**53

    def merge(self, word: str, drops: Container[int] = ()) -> list[str]:
        """Pieces of one word: merge by score, skipping the steps whose numbers are in ``drops``."""
        rank, size, step = self.rank, len(word), -1
        end = list(range(1, size + 1))       # end of the symbol that starts at i; 0 once merged away
        before = list(range(-1, size - 1))   # start of the symbol before the one at i
        agenda = [(rank[pair], i, i + 2) for i in range(size - 1) if (pair := word[i:i + 2]) in rank]
        heapq.heapify(agenda)
        while agenda:
            _, left, stop = heapq.heappop(agenda)
            middle = end[left]
            if not middle or middle >= stop or end[middle] != stop:
                continue  # one of the two symbols has changed since
            step += 1
            if step in drops:
                continue
            end[left], end[middle] = stop, 0
            if stop < size:
                before[stop] = left
                if (pair := word[left:end[stop]]) in rank:
                    heapq.heappush(agenda, (rank[pair], left, end[stop]))
            if left and (pair := word[before[left]:stop]) in rank:
                heapq.heappush(agenda, (rank[pair], before[left], stop))
        return [word[i:e] for i, e in enumerate(end) if e]

    def _piece_ids(self, word: str, drops: Container[int] = ()) -> bytes:
        out = array("i")
        for piece in self.merge(word, drops):
            known = self.ids.get(piece)
            if known is None:
                out.extend(self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass"))
            else:
                out.append(known)
        return out.tobytes()

    def merge_together(self, words: list[str], drops: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """(piece ids, number of steps) of many short words, each step merging the best pair of every word.

        The bits of a word's ``drops`` are the steps that it skips.  The words must
        hold no two spaces in a row, whose pieces tie in score, and no zero character.
        """
        rows, size = len(words), max(map(len, words))
        codes = np.array(words, f"<U{size}").view(np.uint32).reshape(rows, size)
        steps, step, any_drops = np.zeros(rows, np.int32), 0, drops.any()
        # Two more columns: one for the end of the word, and a last one that takes writes before its start.
        piece = np.zeros((rows, size + 2), np.int32)
        piece[:, :size] = self.character_id[codes]
        unknown = ((piece[:, :size] == 0) & (codes != 0)).any(axis=1).nonzero()[0].tolist()  # these need byte pieces
        after = np.tile(np.arange(1, size + 3, dtype=np.int32), (rows, 1))
        before = np.tile(np.arange(-1, size + 1, dtype=np.int32), (rows, 1))
        place = np.full((rows, size + 2), _NEVER, np.int32)
        place[:, :size] = self._pair_places(piece[:, :size], piece[:, 1:size + 1])
        at = np.arange(rows)
        while len(at):
            left = place[at].argmin(axis=1)
            best = place[at, left]
            open_ = best != _NEVER
            at, left, best = at[open_], left[open_], best[open_]
            middle = after[at, left]
            stop = after[at, middle]
            place[at, left] = _NEVER
            steps[at] += 1
            row = at
            if any_drops:
                kept = drops[at] >> step & 1 == 0
                row, left, best, middle, stop = at[kept], left[kept], best[kept], middle[kept], stop[kept]
            step += 1
            piece[row, left], piece[row, middle], place[row, middle] = self.by_rank[best], 0, _NEVER
            after[row, left], before[row, stop] = stop, left
            place[row, left] = self._pair_places(piece[row, left], piece[row, stop])
            earlier = before[row, left]
            place[row, earlier] = self._pair_places(piece[row, earlier], piece[row, left])
            place[:, -1] = _NEVER
        alive = piece != 0
        packed, ends = piece[alive].tobytes(), np.cumsum(alive.sum(axis=1) * 4).tolist()
        out = [packed[a:b] for a, b in zip([0, *ends], ends)]
        for i in unknown:
            out[i] = self._piece_ids(words[i], _steps_of(int(drops[i])))
        return out, steps

    def _learn(self, words: list[str], drops: np.ndarray) -> range:
        """Remember what each word becomes without the steps in its ``drops``; the new segmentations' numbers.

        Words of like length should be next to each other.
        """
        first = len(self.words)
        for at in range(0, len(words), 4096):
            ids, steps = self.merge_together(words[at:at + 4096], drops[at:at + 4096])
            self.packed += ids
            self.steps.frombytes(steps.tobytes())
        self.words += words
        self.drops.frombytes(drops.tobytes())
        self.cached += sum(map(len, words))
        return range(first, len(self.words))

    def _undropped(self, words: list[str]) -> np.ndarray:
        """Segmentation of each word without skipped steps, or 0 where it is merged anew each time."""
        known = self.undropped
        found = list(map(known.get, words))
        if None in found:
            new = [i for i, number in enumerate(found) if number is None]
            kept = [w for w in {words[i] for i in new} if len(w) <= LONGEST_KEPT and "  " not in w and "\0" not in w]
            kept.sort(key=len)
            known.update(zip(kept, self._learn(kept, np.zeros(len(kept), np.int64))))
            for i in new:
                found[i] = known.get(words[i], 0)
        return np.array(found, np.int64)

    def _dropped(self, wanted: np.ndarray) -> list[int]:
        """Segmentations that skip one more step than another: 64 times its number, plus the step."""
        known = self.with_drop
        wanted = wanted.tolist()
        found = list(map(known.get, wanted))
        if None in found:
            words = self.words
            new = sorted({w for w, number in zip(wanted, found) if number is None}, key=lambda w: len(words[w >> 6]))
            parent, step = np.divmod(np.array(new, np.int64), 64)
            drops = np.frombuffer(self.drops, np.int64)[parent] | np.int64(1) << step
            known.update(zip(new, self._learn([words[w >> 6] for w in new], drops)))
            found = list(map(known.__getitem__, wanted))
        return found

    def encode(self, texts: Iterable[str], keys: Iterable[int] | None = None) -> list[bytes]:
        """Piece ids of whole texts, each as packed 32-bit integers; an empty text has none.

        With dropout, equal texts of different ``keys`` are segmented independently.
        """
        if self.cached > CACHED_CHARACTERS:
            self._forget()
        words, ends = [], [0]
        for text in texts:
            if text:
                words += _SEGMENT.findall(" " + text)
            ends.append(len(words))
        number = self._undropped(words)
        anew = np.flatnonzero(number == 0).tolist()
        if self.dropout:
            sizes = np.diff(ends)
            keys = np.zeros(len(sizes), np.int64) if keys is None else np.array(keys, np.int64)
            text_key = _mix(keys.view(np.uint64) + np.uint64(self.seed % 2**64) * np.uint64(_MULTIPLIER))
            place = np.arange(len(words)) - np.repeat(ends[:-1], sizes)
            key = _mix(np.repeat(text_key, sizes) + place.astype(np.uint64))
            # The gaps between skipped steps are geometric, so most words need one draw.
            rows, step, draws = np.flatnonzero(number), -1, 0
            while len(rows):
                step = step + 1 + np.floor(np.log(self._draw(key[rows], draws)) / self.log_kept)
                skips = step < np.frombuffer(self.steps, np.int32)[number[rows]]
                rows, step, draws = rows[skips], step[skips].astype(np.int64), draws + 1
                number[rows] = self._dropped(number[rows] * 64 + step)
        packed = list(map(self.packed.__getitem__, number.tolist()))
        for i in anew:
            drops = ()
            if self.dropout:  # each merge makes at most two new pairs, so there are fewer steps than this
                drops = set(np.flatnonzero(self._draw(key[i], np.arange(3 * len(words[i]))) < self.dropout).tolist())
            packed[i] = self._piece_ids(words[i], drops)
        return [b"".join(packed[a:b]) for a, b in zip(ends, ends[1:])]

    def decode(self, ids) -> str:
        """The text that the ids were made from."""
        return _decoded(self.bytes_of, ids)


@functools.cache
def _decoder(model_file: str) -> list[bytes]:
    return _piece_bytes(SentencePieceProcessor(model_file=model_file))


def encode_pieces(text: Column, model_file: str, dropout: float = DROPOUT, seed: int = 0,
                  key: Column | None = None) -> Column:
    """Piece ids of each whole text; null for a null text and an empty list for an empty one.

    ``key`` names the text, such as by its id and copy number: equal texts of
    different keys get merge-dropout of their own.  ``model_file`` must be readable
    on every executor under the same path.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        codec = keep(("pieces", model_file, dropout, seed), lambda: PieceCodec(model_file, dropout, seed))
        packed, batch, first, size = [], [], 0, 0
        keys = keys.to_numpy(zero_copy_only=False)
        for text in texts:
            batch.append(text.as_py() or "")
            size += len(batch[-1])
            if size >= BATCH_CHARACTERS:
                packed += codec.encode(batch, keys[first:first + len(batch)])
                batch, first, size = [], first + len(batch), 0
        packed += codec.encode(batch, keys[first:])
        ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)]).astype(np.int32)
        values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
        return pa.ListArray.from_arrays(pa.array(ends), values, mask=texts.is_null())

    # Spark repeats a deterministic function wherever its result is used, such as in decoding.
    return encode.asNondeterministic()(text, F.xxhash64(F.lit(0) if key is None else key))


def decode_pieces(pieces: Column, model_file: str) -> Column:
    """The text behind each list of piece ids; null for a null list."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        bytes_of = _decoder(model_file)
        return pa.array([_decoded(bytes_of, ids.values.to_pylist()) if ids.is_valid else None for ids in lists], pa.string())

    return decode(pieces)
