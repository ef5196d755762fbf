"""Tokenizing texts word by word, so that what a word becomes is worked out only once.

No token of a byte-level or SentencePiece BPE vocabulary continues from a visible
character into a space.  Texts are therefore cut there, and the tokens of the words,
put together, are those of the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np

# A word is white space and what follows it.  After other white space, such as a tab, it goes on.
_WORD = re.compile(r"(?:[ \n]*+[^ \n]++(?<=\s))*+(?:[ \n]*+[^ \n]++|[ \n]++)?")
_PLAIN = re.compile(r" ?\S+")
MEMO_BYTES = 256 << 20
ENTRY_BYTES = 200  # of a dictionary entry, besides its word and value
WORDS_AT_ONCE = 1000


def split_words(text: str) -> list[str]:
    """The text's words in order; joined, they are the text."""
    if "  " in text or "\0" in text:
        return _WORD.findall(text)[:-1]  # the last match is the empty one at the end
    return text.replace(" ", "\0 ").split("\0")


class WordMemo:
    """Remembers what ``work`` returns for each word, in about ``most_bytes`` bytes; a full memo starts anew.

    ``work`` takes a list of new words and returns a value for each; ``size`` gives a value's bytes.
    """

    def __init__(self, work: Callable[[list[str]], Iterable], size: Callable[[object], int] = len,
                 most_bytes: int = MEMO_BYTES):
        self.work, self.size, self.most_bytes = work, size, most_bytes
        self.forget()

    def forget(self) -> None:
        self.known, self.bytes = {}, 0

    def __call__(self, words: list[str]) -> list:
        """The value of each word."""
        if self.bytes > self.most_bytes:
            self.forget()
        found = list(map(self.known.get, words))
        missing = [at for at, value in enumerate(found) if value is None]
        if missing:
            new = list({words[at] for at in missing})
            values = list(self.work(new))
            self.known.update(zip(new, values))
            self.bytes += 4 * sum(map(len, new)) + sum(map(self.size, values)) + ENTRY_BYTES * len(new)
            for at in missing:
                found[at] = self.known[words[at]]
        return found


def text_batches(texts: Iterable[str | None], characters: int = 500_000) -> Iterator[tuple[list[str], list[int]]]:
    """(words, ends) of several texts at a time: the words of text i end before ``words[ends[i]]``.

    A null text is an empty one.
    """
    words, ends, size = [], [], 0
    for text in texts:
        words += split_words(text or "")
        ends.append(len(words))
        size += len(text or "")
        if size >= characters:
            yield words, ends
            words, ends, size = [], [], 0
    if ends:
        yield words, ends


class ByteLevelWords:
    """Token ids of words by a byte-level BPE vocabulary of the tokenizers library."""

    def __init__(self, vocabulary: str, special_tokens_are_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one thread
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = special_tokens_are_text
        (self.line_break,) = self.tokenizer.encode("\n", add_special_tokens=False).ids

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, words: list[str]) -> list[bytes]:
        """The ids of each word, packed as unsigned 32-bit integers.

        Words without further white space are encoded many at a time, each on a line of its own.
        """
        plain = [word for word in words if _PLAIN.fullmatch(word)]
        lines = ["\n".join(plain[at:at + WORDS_AT_ONCE]) + "\n" for at in range(0, len(plain), WORDS_AT_ONCE)]
        out = {}
        if lines:
            ids = np.concatenate(self._encode(lines))
            ends = np.flatnonzero(ids == self.line_break)
            packed, ends = ids.tobytes(), (4 * ends).tolist()
            out = dict(zip(plain, (packed[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends))))
        other = [word for word in words if word not in out]
        out.update(zip(other, (ids.tobytes() for ids in self._encode(other))))
        return [out[word] for word in words]
