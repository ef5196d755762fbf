"""Main text of web pages by a linear-chain conditional random field.

A page is cut into leaf blocks: runs of text between block-level tags.  Each
block is described by its ancestor tags, the words of their class, id and role
attributes, and traits of its own text.  The field labels the blocks of a page as
article or surroundings all at once, so that a block's neighbours count too, and
Viterbi's algorithm finds the best labelling.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Text inside these is never shown as text.
HIDDEN = "script style noscript template svg iframe object head"
# Tags that run within a line of text; all others end a block.
INLINE = ("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
          "span strike strong sub sup time tt u var wbr "
          "math maction annotation annotation-xml menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded "
          "mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
          "munderover none semantics")
# Tags that can stand in a head; any other one, and any text, ends a head that was left open.
IN_HEAD = "html head title base basefont bgsound link meta noframes noscript script style template"
# Tags that only shape text; the part of the page that a block belongs to is the nearest other ancestor.
SHAPING = "p li h1 h2 h3 h4 h5 h6 blockquote pre dt dd tr td th tbody thead table figure figcaption center"
VOID = "area base br col embed hr img input link meta param source track wbr"

_HIDDEN, _INLINE, _SHAPING, _VOID, _IN_HEAD = (frozenset(x.split()) for x in (HIDDEN, INLINE, SHAPING, VOID, IN_HEAD))
# Quotes enclose a value only after an equals sign; a tag or comment that is never closed takes the rest of the page.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|"""
                    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PART = re.compile(r"[a-z]+")
_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "noscript", "template", "iframe", "svg")}


@dataclass
class Block:
    """A leaf block: its text, the share of it in links, and its ancestors' tags and names.

    ``part`` has those of the nearest ancestor that is more than a paragraph or table cell.
    """

    text: str
    linked: float
    around: tuple[str, ...]
    part: tuple[str, ...]


def leaf_blocks(page: str) -> list[Block]:
    """Blocks with text, in page order; character references decoded, white space made single.

    Unclosed and misplaced tags are read as browsers do in the plain cases: a new
    paragraph or list item ends an open one, what cannot stand in a head ends it,
    and a closing tag without an opening one is ignored.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], tuple[str, ...]]] = []  # open tags, each with what blocks in it get
    parts: list[str] = []
    linked, at, links_open = 0, 0, 0
    closes_itself = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            if stack and stack[-1][0] == "head":
                stack.pop()
            blocks.append(Block(text, min(1.0, linked / len(text)), *(stack[-1][1:] if stack else ((), ()))))
        parts.clear()
        linked = 0

    def take(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            parts.append(text)
            linked += len(text) if links_open else 0

    while match := _TOKEN.search(page, at):
        take(page[at:match.start()])
        at = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if stack and stack[-1][0] == "head" and not closing and tag not in _IN_HEAD:
            stack.pop()
        if tag == "a":
            links_open = 0 if closing else 1
        if tag in _INLINE:
            continue
        if tag == "br" or tag == "hr":
            parts.append(" ")
            continue
        flush()
        if tag in _VOID:
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        if tag in _ENDS and not attributes.endswith("/"):
            end = _ENDS[tag].search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in closes_itself and stack and stack[-1][0] == tag:
            stack.pop()
        names = []
        for quoted, single, bare in _NAMED.findall(attributes) if attributes else ():
            names += ["." + part for part in _NAME_PART.findall((quoted or single or bare).lower())]
        if not attributes.endswith("/"):
            around, part = stack[-1][1:] if stack else ((), ())
            if names or tag not in _SHAPING:
                part = (tag, *names)
            stack.append((tag, (*around, tag, *names), part))
    take(page[at:])
    flush()
    return [block for block in blocks if not _HIDDEN.intersection(block.around)]


def block_features(block: Block) -> set[str]:
    """Names of the features that hold for a block."""
    text = block.text
    words = text.count(" ") + 1
    found = {f"in {name}" for name in block.around}
    found.update(f"part {name}" for name in block.part)
    found.add(f"words {min(words, 64).bit_length()}")
    found.add(f"linked {round(block.linked * 3)}")
    found.add("ends a sentence" if text[-1] in ".!?…\"'”»)" else "open end")
    if block.around:
        found.add(f"tag {next(x for x in reversed(block.around) if x[0] != '.')}")
    if "©" in text:
        found.add("copyright sign")
    return found


@dataclass
class BlockField:
    """The trained field: a pair of weights per feature, and weights for the labels of neighbours."""

    weights: dict[str, tuple[float, float]]
    start: np.ndarray
    step: np.ndarray

    def label(self, blocks: list[Block]) -> list[bool]:
        """Best labelling by Viterbi: True for blocks of the article.

        Features that training never saw have no weight.
        """
        none = (0.0, 0.0)
        (a00, a01), (a10, a11) = self.step.tolist()
        back, other, main = [], *self.start.tolist()
        for i, block in enumerate(blocks):
            pairs = [self.weights.get(name, none) for name in block_features(block)]
            if i:
                from_other, from_main = other + a00 < main + a10, other + a01 < main + a11
                other, main = max(other + a00, main + a10), max(other + a01, main + a11)
                back.append((from_other, from_main))
            other += sum(p[0] for p in pairs)
            main += sum(p[1] for p in pairs)
        labels = [main > other]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1] if blocks else []


def train_block_field(pages: list[tuple[list[Block], list[bool]]], steps: int = 200, rate: float = 0.6,
                      decay: float = 1e-4) -> BlockField:
    """Fit the field to labelled pages by gradient ascent on the likelihood (forward-backward)."""
    names = sorted({name for blocks, _ in pages for b in blocks for name in block_features(b)})
    index = {name: i for i, name in enumerate(names)}
    longest = max(len(blocks) for blocks, _ in pages)
    shape = len(pages), longest
    features, gold, real = np.zeros((*shape, len(names)), np.float32), np.zeros(shape, int), np.zeros(shape, bool)
    for p, (blocks, labels) in enumerate(pages):
        for i, block in enumerate(blocks):
            features[p, i, [index[n] for n in block_features(block)]] = 1
        gold[p, :len(blocks)], real[p, :len(blocks)] = labels, True
    flat = features.reshape(-1, len(names))
    one_hot = np.eye(2)[gold] * real[..., None]
    pairs = real[:, 1:]
    gold_steps = np.einsum("pia,pib->ab", one_hot[:, :-1], one_hot[:, 1:])
    weights, start, step = np.zeros((len(names), 2)), np.zeros(2), np.zeros((2, 2))
    squares = [np.full_like(x, 1e-6) for x in (weights, start, step)]
    for _ in range(steps):
        score = (flat @ weights.astype(np.float32)).reshape(*shape, 2) * real[..., None]
        ahead, behind = np.zeros((*shape, 2)), np.zeros((*shape, 2))
        ahead[:, 0] = start + score[:, 0]
        for i in range(1, longest):
            moved = np.logaddexp.reduce(ahead[:, i - 1, :, None] + step, axis=1) + score[:, i]
            ahead[:, i] = np.where(real[:, i, None], moved, ahead[:, i - 1])
        for i in range(longest - 2, -1, -1):
            moved = np.logaddexp.reduce(step + (score[:, i + 1] + behind[:, i + 1])[:, None, :], axis=2)
            behind[:, i] = np.where(pairs[:, i, None], moved, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.exp(ahead + behind - total[:, None, None]) * real[..., None]
        joint = np.exp(ahead[:, :-1, :, None] + step + (score[:, 1:] + behind[:, 1:])[:, :, None, :]
                       - total[:, None, None, None]) * pairs[..., None, None]
        off = one_hot - chance
        gradients = (flat.T @ off.reshape(-1, 2).astype(np.float32) / len(pages) - decay * weights,
                     off[:, 0].mean(axis=0), (gold_steps - joint.sum(axis=(0, 1))) / len(pages))
        for value, gradient, square in zip((weights, start, step), gradients, squares):
            square += gradient * gradient
            value += rate * gradient / np.sqrt(square)
    return BlockField({n: (float(a), float(b)) for n, (a, b) in zip(names, weights)}, start, step)


def main_text(field: BlockField, page: Column) -> Column:
    """The article text of each whole page: its blocks joined by one space; '' for a null page."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        out = []
        for page in pages:
            blocks = leaf_blocks(page.as_py() or "")
            out.append(" ".join(b.text for b, keep in zip(blocks, field.label(blocks)) if keep))
        return pa.array(out, pa.string())

    return extract(page)
