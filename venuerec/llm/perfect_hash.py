"""A minimal perfect hash of integer keys, built in segments and looked up in whole arrays.

Each key of a segment hashes to a bit.  A key that is alone on its bit keeps it; the
others try again on the next, smaller level.  A key's number is the count of set bits
before its own, so n keys get the numbers 0 to n - 1 from about four bits each.
"""

from __future__ import annotations

import numpy as np

BITS_PER_KEY = 2
_STEP = 0x9E3779B97F4A7C15


def _hash(keys: np.ndarray, level: int) -> np.ndarray:
    """Well-spread unsigned 64-bit numbers, other ones on each level."""
    x = keys.astype(np.uint64) + np.uint64(_STEP * (level + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_segment(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """(levels, keys in the order of their numbers) of distinct keys; a level is its bits in 64-bit words."""
    levels, ordered, rest = [], [keys[:0]], keys
    while len(rest):
        bits = 64 * -(-BITS_PER_KEY * len(rest) // 64)
        at = (_hash(rest, len(levels)) % np.uint64(bits)).astype(np.int64)
        taken = np.bincount(at, minlength=bits) == 1
        alone = taken[at]
        levels.append(np.packbits(taken, bitorder="little").view("<u8"))
        ordered.append(rest[alone][at[alone].argsort()])
        rest = rest[~alone]
    return levels, np.concatenate(ordered)


class PerfectHash:
    """Numbers the keys of several segments; ``keys[number]`` tells whether a looked-up key is known."""

    def __init__(self, segments: dict[int, tuple[list[np.ndarray], np.ndarray]], all_segments: int):
        depth = max((len(levels) for levels, _ in segments.values()), default=0)
        self.sizes = np.zeros((depth, all_segments), np.uint64)   # in bits; 0 where a segment has no such level
        self.starts = np.zeros((depth, all_segments), np.int64)   # first word
        words, at = [np.zeros(0, np.uint64)], 0
        for segment, (levels, _) in segments.items():
            for level, bits in enumerate(levels):
                self.sizes[level, segment], self.starts[level, segment] = 64 * len(bits), at
                words.append(bits)
                at += len(bits)
        self.words = np.concatenate(words)
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts
        self.keys = np.concatenate([np.zeros(0, np.int64), *(keys for _, keys in segments.values())])

    def numbers(self, keys: np.ndarray, segments: np.ndarray) -> np.ndarray:
        """The number of each key of the given segment, or -1 for a key that is not known."""
        out, rest = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (sizes, starts) in enumerate(zip(self.sizes, self.starts)):
            rest = rest[sizes[segments[rest]] > 0]
            if not len(rest):
                break
            at = _hash(keys[rest], level) % sizes[segments[rest]]
            word = starts[segments[rest]] + (at >> np.uint64(6)).astype(np.int64)
            bits, bit = self.words[word], np.uint64(1) << (at & np.uint64(63))
            here = bits & bit != 0
            out[rest[here]] = self.before[word[here]] + np.bitwise_count(bits[here] & (bit[here] - np.uint64(1)))
            rest = rest[~here]
        known = out >= 0
        known[known] = self.keys[out[known]] == keys[known]
        out[~known] = -1
        return out
