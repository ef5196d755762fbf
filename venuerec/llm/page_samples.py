"""Labelled pages that the main-text model is trained on.

Pages are put together from parts that web pages commonly have, each known to be
article or surroundings.  Tags, class names, order and texts vary by a seeded
draw, and names are often left out, so that training also learns from the texts.
"""

from __future__ import annotations

import random

from venuerec.llm.page_text import Block, leaf_blocks

# Part of a page: its own tags, the names such parts go by, and the kinds of text inside.
SURROUNDINGS = {
    "menu": ("nav div ul", "nav navbar navigation menu breadcrumb breadcrumbs tabs toc", "links"),
    "header": ("header div", "header masthead banner top logo branding site", "links short"),
    "footer": ("footer div", "footer copyright legal bottom colophon imprint", "copyright links short"),
    "sidebar": ("aside div section", "sidebar aside widget related recommended popular trending more", "links short prose"),
    "notice": ("div section dialog", "notice cookie cookies consent gdpr alert popup modal overlay message warning", "prose short"),
    "advert": ("div aside ins", "ad ads advert advertisement sponsor sponsored promo promotion", "prose short links"),
    "form": ("form div", "form newsletter subscribe signup login search contact", "short fields"),
    "comments": ("section div ol", "comments comment replies reply discussion responses disqus reader", "prose prose short"),
    "sharing": ("div ul", "share social sharing buttons tools follow tags", "links short"),
}
ARTICLE = ("article main div section", "article post content entry story body text main page")
IN_ARTICLE = ("advert", "sharing", "form", "sidebar", "notice")
SYLLABLES = "an be con de er fa go hi in ka lo mi no or pa re sta ti un ver zu é ü ó".split()


class _Writer:
    def __init__(self, seed: int):
        self.draw, self.marks = random.Random(seed), 0

    def words(self, least: int, most: int, end: str = "") -> str:
        count = self.draw.randint(least, most)
        words = ["".join(self.draw.choices(SYLLABLES, k=self.draw.randint(1, 4))) for _ in range(count)]
        return " ".join(words).capitalize() + end

    def prose(self, least: int = 1, most: int = 5) -> str:
        return " ".join(self.words(1, 18, self.draw.choice("...!?")) for _ in range(self.draw.randint(least, most)))

    def tag(self, tags: str, names: str, inside: str, named: float) -> str:
        tag, name = self.draw.choice(tags.split()), ""
        if tag in ("div", "section", "ul", "ol", "ins", "dialog") or self.draw.random() < named:
            picked = self.draw.sample(names.split(), self.draw.randint(1, 2))
            name = f' {self.draw.choice(["class", "class", "id"])}="{self.draw.choice("- _").join(picked)}"'
        return f"<{tag}{name}>{inside}</{tag}>"

    def inside(self, kind: str) -> str:
        draw = self.draw
        if kind == "links":
            item = "<li><a href='/x'>{}</a></li>" if draw.random() < 0.7 else "<a href='/x'>{}</a> "
            return "".join(item.format(self.words(1, 4)) for _ in range(draw.randint(2, 8)))
        if kind == "fields":
            return f"<label>{self.words(1, 3)}</label><input name=q><button>{self.words(1, 2)}</button>"
        if kind == "copyright":
            return f"&copy; {self.words(1, 3)} &middot; {self.prose(1, 2)}"
        text = self.prose() if kind == "prose" else self.words(1, 6, draw.choice(["", "."]))
        return draw.choice(["<p>{}</p>", "{}", "<div>{}</div>", "<h3>{}</h3>" if kind == "short" else "<p>{}</p>"]).format(text)

    def surroundings(self, part: str) -> str:
        tags, names, kinds = SURROUNDINGS[part]
        repeat = self.draw.randint(1, 4) if part in ("comments", "sidebar") else 1
        return self.tag(tags, names, "".join(self.inside(self.draw.choice(kinds.split())) for _ in range(repeat)), 0.4)

    def article(self) -> str:
        draw, parts = self.draw, []
        mark = lambda text: f"\x02{text}"  # known again after parsing
        if draw.random() < 0.8:
            title = f"<h1>{mark(self.words(1, 12, draw.choice(['', '.'])))}</h1>"
            parts.append(f"<header>{title}</header>" if draw.random() < 0.15 else title)
        for _ in range(draw.choice([0, 1, 1, 2, 4, 8, 14])):
            roll = draw.random()
            if roll < 0.08:
                parts.append(f"<h2>{mark(self.words(1, 6))}</h2>")
            elif roll < 0.14:
                parts.append("<ul>" + "".join(f"<li>{mark(self.words(2, 12))}</li>" for _ in range(3)) + "</ul>")
            elif roll < 0.18:
                parts.append(f"<blockquote>{mark(self.prose())}</blockquote>")
            elif roll < 0.26:
                parts.append(self.surroundings(draw.choice(IN_ARTICLE)))
            else:
                text = mark(self.prose() if draw.random() < 0.75 else self.words(1, 30, draw.choice(["", ".", "."])))
                parts.append(draw.choice([f"<p>{text}</p>", f"<p>{text}</p>", f"<p><b>{text}<br>", f"<div>{text}</div>"]))
        if draw.random() < 0.12:  # some pages put the article straight into the body
            return "".join(parts)
        return self.tag(*ARTICLE, "".join(parts), 0.4)

    def page(self) -> str:
        draw = self.draw
        above = [p for p in ("header", "menu", "notice", "advert", "sidebar", "form") if draw.random() < 0.4]
        below = [p for p in ("sharing", "comments", "sidebar", "form", "advert", "notice") if draw.random() < 0.4]
        body = [*map(self.surroundings, above), self.article(), *map(self.surroundings, below)]
        if draw.random() < 0.8:
            body.append(self.surroundings("footer"))
        return f"<html><head><title>{self.words(1, 8)}</title></head><body>{''.join(body)}</body></html>"


def labelled_pages(count: int = 800, seed: int = 1) -> list[tuple[list[Block], list[bool]]]:
    """Leaf blocks of made-up pages, each with its label: True for the article's own text."""
    writer, pages = _Writer(seed), []
    while len(pages) < count:
        blocks = leaf_blocks(writer.page())
        labels = ["\x02" in block.text for block in blocks]
        for block in blocks:
            block.text = block.text.replace("\x02", "") or "-"
        if blocks:
            pages.append((blocks, labels))
    return pages
