"""Personal data in text, also where it is disguised, at its place in the source.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found by
their patterns.  Then a chain of transducers rewrites a text and keeps, for every
character it puts out, where in the source that came from: look-alike letters and
digits become ASCII, spelled digits become figures, and "name (at) host (dot) com"
becomes an address.  What is found only in the rewritten text is mapped back, so
every span names characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from venuerec.llm.worker_memory import keep

KINDS = ("email", "ip", "card", "phone")
CARD_DIGITS, PHONE_DIGITS = (14, 19), (10, 15)

# Letters of other alphabets that look like ASCII ones, each next to its likeness.
LOOK_ALIKES = ("аa вb еe ѕs іi јj оo рp сc уy хx һh ԁd ԛq ԝw АA ВB ЕE ЅS ІI ЈJ КK МM НH ОO РP СC ТT УY ХX "
               "αa οo νv ρp ιi κk υu ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX")
SPELLED_DIGITS = "zero one two three four five six seven eight nine".split()
LEAST_SPELLED = 7  # digits in a row that make spelled words a number

_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

_LIKE = {ord(pair[0]): pair[1] for pair in LOOK_ALIKES.split()}
_LIKELY = re.compile("[" + "".join(map(chr, _LIKE)) + "​-‍⁠﻿­！-～①-⒛\U0001d400-\U0001d7ff"
                     "٠-٩۰-۹०-९‐-―․﹒﹫]")
_DIGIT_WORD = "|".join((*SPELLED_DIGITS, "oh"))
_SPELLED = re.compile(rf"(?<![A-Za-z])(?:(?:{_DIGIT_WORD}|[0-9])[ ,.-]{{1,2}}){{{LEAST_SPELLED - 1},}}(?:{_DIGIT_WORD}|[0-9])(?![A-Za-z])", re.I)
_ONE_SPELLED = re.compile(rf"{_DIGIT_WORD}", re.I)
_PLUS = re.compile(r"(?<![A-Za-z])plus[ -](?=[0-9])", re.I)
_OPEN, _SHUT = r"[\[({<]", r"[\])}>]"
_BRACKETED_AT = re.compile(rf"\s?{_OPEN}\s?(?:at|@)\s?{_SHUT}\s?", re.I)
_DOT_IN_BRACKETS = rf"\s?{_OPEN}\s?(?:dot|point|\.)\s?{_SHUT}\s?"
_BRACKETED_DOT = re.compile(_DOT_IN_BRACKETS, re.I)
# A bare "at" needs a top domain at the end, and none that is an English word: "at" and "dot" alone are ordinary words.
TOP_DOMAINS = """com org net edu gov mil int info biz aero coop jobs mobi museum tel xxx arpa eu dev app xyz online
ac ad ae af ag ai al ao aq ar au aw ax az ba bb bd bf bg bh bi bj bm bn bo br bs bt bw bz ca cc cd cf cg ch ci ck cl
cm cn co cr cu cv cw cx cy cz de dj dk dm dz ec ee eg er es et fi fj fk fm fo fr ga gb gd ge gf gg gh gi gl gm gn gp gq
gr gs gt gu gw gy hk hm hn hr ht hu id ie il im io iq ir je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr
ls lt lu lv ly ma mc md mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx mz na nc ne nf ng ni nl np nr nu nz om pa pe pf
pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn sr ss st su sv sx sy sz tc td tf
tg th tj tk tl tm tn tr tt tv tw tz ua ug uk uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw"""
_DOT, _NAME, _LABEL = rf"(?: dot |\.|{_DOT_IN_BRACKETS})", "[A-Za-z0-9_%+-]+", "[A-Za-z0-9-]+"
# Names joined by dots, and the host if one follows; names without a host are passed over whole, in linear time.
_SPOKEN = re.compile(rf"(?<![A-Za-z0-9._%+-]){_NAME}+(?:{_DOT}{_NAME}+)*+"
                     rf"((?:@{_LABEL}(?:{_DOT}{_LABEL})*{_DOT}[A-Za-z]{{2,}}"
                     rf"| at {_LABEL}(?:{_DOT}{_LABEL})*{_DOT}(?:{'|'.join(TOP_DOMAINS.split())}))(?![A-Za-z0-9-]))?", re.I)
_SPOKEN_DOT = re.compile(rf" dot |{_DOT_IN_BRACKETS}", re.I)
_SPOKEN_SIGN = re.compile(rf" at | dot |{_DOT_IN_BRACKETS}", re.I)
_DOT_IN_NUMBER = re.compile(r"(?<=[0-9]) dot (?=[0-9])", re.I)

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(d * 2 - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Each '@' with the longest local part before it and a host after it, leftmost first."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            yield "email", start, host.end()
            free = host.end()
        else:
            free = at + 1
        at = text.find("@", free)


def _numbers(text: str) -> Iterator[Span]:
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if CARD_DIGITS[0] <= len(digits) <= CARD_DIGITS[1] and _luhn(digits):
            yield "card", *match.span()
    for match in _PHONE.finditer(text) if "+" in text else ():
        if PHONE_DIGITS[0] <= sum(c.isdigit() for c in match[0]) <= PHONE_DIGITS[1]:
            yield "phone", *match.span()


def plain_spans(text: str) -> list[Span]:
    """Spans of undisguised data, leftmost and without overlap within each kind."""
    return _sorted([*_emails(text), *_numbers(text)])


def _sorted(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


class Rewritten:
    """A text after rewriting, with the source range of every character in it.

    Only the rewritten places are listed: output offset, source offset and the
    lengths on both sides; everything between them is copied.
    """

    def __init__(self, text: str, steps: tuple[list[tuple[int, int, int, int]], ...] = ()):
        self.text, self.steps = text, steps

    def replace(self, changes: list[tuple[int, int, str]]) -> Rewritten:
        """Apply (start, end, new text) changes that are in order and do not overlap."""
        if not changes:
            return self
        parts, places, at, out = [], [], 0, 0
        for start, end, new in changes:
            parts += [self.text[at:start], new]
            out += start - at
            places.append((out, start, len(new), end - start))
            out, at = out + len(new), end
        parts.append(self.text[at:])
        return Rewritten("".join(parts), (*self.steps, places))

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source range behind a range of the rewritten text."""
        for places in reversed(self.steps):
            start, end = self._back(places, start, False), self._back(places, end - 1, True)
        return start, end

    @staticmethod
    def _back(places, at: int, end: bool) -> int:
        i = bisect_right(places, (at, 1 << 62)) - 1
        if i < 0:
            return at + end
        out, source, new, old = places[i]
        if at < out + new:  # within rewritten characters: all of their source
            return source + old if end else source
        return source + old + at - out - new + end


def _ascii(character: str) -> str:
    """The ASCII likeness of a character, '' for an invisible one, or the character itself."""
    if like := _LIKE.get(ord(character)):
        return like
    if unicodedata.category(character) == "Cf":
        return ""
    if unicodedata.category(character) == "Pd":
        return "-"
    if (digit := unicodedata.digit(character, None)) is not None:
        return str(digit)
    plain = unicodedata.normalize("NFKC", character)
    return plain if len(plain) == 1 and plain.isascii() else character


def deobfuscate(text: str) -> Rewritten:
    """Run the transducers over a text, each on the output of the one before."""
    now = Rewritten(text)
    if not text.isascii():
        now = now.replace([(m.start(), m.end(), new) for m in _LIKELY.finditer(now.text)
                           if (new := _ascii(m[0])) != m[0]])
    lower = now.text.lower()
    if any(word in lower for word in (*SPELLED_DIGITS, "oh")):
        now = now.replace([(m.start() + w.start(), m.start() + w.end(), _figure(w[0]))
                           for m in _SPELLED.finditer(now.text) for w in _ONE_SPELLED.finditer(m[0])])
    if "plus" in lower:
        now = now.replace([(m.start(), m.end(), "+") for m in _PLUS.finditer(now.text)])
    now = now.replace([(*m.span(), "@") for m in _BRACKETED_AT.finditer(now.text)])
    if _SPOKEN_DOT.search(now.text):
        # An address without any spoken dot is left alone: "look at example.com".
        now = now.replace([(m.start() + w.start(), m.start() + w.end(), "@" if w[0].lower() == " at " else ".")
                           for m in _SPOKEN.finditer(now.text) if m[1] and _SPOKEN_DOT.search(m[0])
                           for w in _SPOKEN_SIGN.finditer(m[0])])
        for dot in (_BRACKETED_DOT, _DOT_IN_NUMBER):
            now = now.replace([(*m.span(), ".") for m in dot.finditer(now.text)])
    return now


def _figure(word: str) -> str:
    return str(SPELLED_DIGITS.index(word.lower())) if word.lower() != "oh" else "0"


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """(plain spans, all spans) of a whole text, in code points, end exclusive.

    A disguised span is added unless a plain span covers it whole.
    """
    if not text:
        return [], []
    plain = plain_spans(text)
    rewritten = deobfuscate(text)
    if not rewritten.steps:
        return plain, plain
    added = [(kind, *rewritten.source(start, end)) for kind, start, end in plain_spans(rewritten.text)]
    starts, ends = [start for _, start, _ in plain], list(accumulate((end for _, _, end in plain), max))
    more = [s for s in added if not (before := bisect_right(starts, s[1])) or ends[before - 1] < s[2]]
    return plain, _sorted([*plain, *more])


def personal_data(text: Column) -> Column:
    """``plain`` and ``all`` spans of each whole text: arrays of (kind, start, end); empty for a null text."""
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("struct<plain:array<struct<kind:string,start:bigint,end:bigint>>,"
                 "all:array<struct<kind:string,start:bigint,end:bigint>>>")
    def find(texts: pa.Array) -> pa.Array:
        keep(("personal data",), bool)
        found = [find_spans(t.as_py()) for t in texts]
        columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row[i]] for row in found], spans)
                   for i in (0, 1)]
        return pa.StructArray.from_arrays(columns, ["plain", "all"])

    return find(text)


def masked_text(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans are one."""
    @F.arrow_udf("string")
    def mask(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), lists.to_pylist()):
            parts, at = [], 0
            for span in found or () if text else ():
                if span["start"] >= at:
                    parts += [text[at:span["start"]], f"<{span['kind']}>"]
                at = max(at, span["end"])
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pa.array(out, pa.string())

    return mask(text, spans)
