"""Tags with odd quotes, as browsers read them."""

from __future__ import annotations

import time

import pytest

from venuerec.llm.page_text import leaf_blocks


@pytest.mark.parametrize("page, texts", [
    ("<p title=it's>First text.</p><p>It's second.</p><p>third</p>", ["First text.", "It's second.", "third"]),
    ('<p class="a"">First text here.</p>', ["First text here."]),
    ('<p title="a > b" id=\'c > d\'>x &gt; y</p>', ["x > y"]),
    ("<p>before</p><p never closed", ["before"]),
])
def test_quotes_in_tags(page, texts):
    assert [block.text for block in leaf_blocks(page)] == texts


def test_unclosed_tags_take_linear_time():
    start = time.process_time()
    for opening in ("<a ", "<!", "<a b='"):
        leaf_blocks(opening * 300_000)
    assert time.process_time() - start < 20
