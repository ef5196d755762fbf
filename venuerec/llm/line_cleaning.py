"""Line-first cleaning of documents.

Each line is judged on its own: lines that are navigation, boilerplate or carry
too much punctuation are removed.  A document that loses too much of its text
this way is rejected, and so is one that is too short or repeats itself.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WINDOW = 8           # words of a repeated passage
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30  # of the words may stand in repeated windows
MOST_REMOVED = 0.40   # share of the characters in words that the line rules may remove
MOST_MARKED = 0.30    # share of a line's words that may carry stray symbols or doubled marks

# Phrases of page furniture; a short line that holds one is boilerplate.
BOILERPLATE = ("all rights reserved", "accept cookies", "cookie policy", "click here", "enable javascript",
               "privacy policy", "read more", "share this", "sign up", "subscribe to", "terms of use",
               "terms of service", "skip to content", "lorem ipsum")
BOILERPLATE_WORDS = 20

_SEPARATORS = frozenset((b"|", b">", b"/", "»".encode(), "›".encode(), "·".encode(), "•".encode()))
_MARKED = re.compile(rb"[#*$%&|<>{}\\^~=_]{2}|[!?]{2}")
_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE)).encode())


@dataclass
class Cleaned:
    """Counts over a whole text, the lines left, and the verdict."""

    n_words: int = 0
    word_chars: int = 0
    n_symbols: int = 0
    n_dup_lines: int = 0
    n_repeat_words: int = 0
    removed_chars: int = 0
    base_failed: bool = True
    kept: bool = False
    text: str = ""
    reasons: Counter = field(default_factory=Counter)


def line_fault(words: list[bytes]) -> str | None:
    """The first rule that a line with words breaks: punctuation, navigation or boilerplate."""
    marked = sum(1 for w in words if _MARKED.search(w))
    if marked > MOST_MARKED * len(words) and marked > 1:
        return "punctuation"
    separators = sum(1 for w in words if w in _SEPARATORS)
    if separators >= 2 and separators * 5 >= len(words):
        return "navigation"
    if len(words) <= BOILERPLATE_WORDS and _BOILERPLATE.search(b" ".join(words).lower()):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a WINDOW-word passage found at least twice in the text."""
    if len(words) < WINDOW + 1:
        return 0
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times, count, covered = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            count += at + WINDOW - max(at, covered)
            covered = at + WINDOW
    return count


def clean_lines(text: str | None) -> Cleaned:
    """Judge a whole text; words are runs of anything but ASCII white space."""
    if not text:
        return Cleaned()
    data = text.encode("utf-8", "surrogatepass")
    words, seen, left, out = data.split(), set(), [], Cleaned()
    characters = lambda some: len(b"".join(some).decode("utf-8", "surrogatepass"))
    out.n_words, out.word_chars = len(words), characters(words)
    out.n_symbols = sum(map(text.count, SYMBOLS))
    out.n_repeat_words = repeated_words(words)
    for line in data.split(b"\n"):
        own = line.split()
        if own:
            out.n_dup_lines += line in seen
            seen.add(line)
            if fault := line_fault(own):
                out.reasons[fault] += 1
                out.removed_chars += characters(own)
                continue
        left.append(line)
    out.text = b"\n".join(left).decode("utf-8", "surrogatepass")
    out.base_failed = out.n_words < LEAST_WORDS or 100 * out.n_repeat_words > MOST_REPEATED_PERCENT * out.n_words
    out.kept = not out.base_failed and out.removed_chars <= MOST_REMOVED * out.word_chars
    return out


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def cleaned(text: Column, with_text: bool = True) -> Column:
    """Counts, ``base_failed``, ``kept``, ``removed_chars`` and the cleaned ``text`` of each whole text, as a struct.

    A null or empty text has no words and fails; its cleaned text is empty.
    ``with_text=False`` leaves the text null where only the verdict is needed.
    """
    kind = ("struct<" + ",".join(f"{c}:bigint" for c in COUNTS)
            + ",base_failed:boolean,kept:boolean,removed_chars:bigint,text:string>")

    @F.arrow_udf(kind)
    def clean(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            row = clean_lines(text.as_py())
            if not with_text:
                row.text = None
            rows.append(row)
        longs, flags = (*COUNTS, "removed_chars"), ("base_failed", "kept")
        names = [*COUNTS, *flags, "removed_chars", "text"]
        kinds = {**dict.fromkeys(longs, pa.int64()), **dict.fromkeys(flags, pa.bool_()), "text": pa.string()}
        return pa.StructArray.from_arrays([pa.array([getattr(r, n) for r in rows], kinds[n]) for n in names], names)

    return clean(text)
