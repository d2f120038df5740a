"""Odd web pages: deep nesting, class names inside an article, and very long lists of blocks.  All pages are made up."""

from __future__ import annotations

import time

import pytest

from tenantlens.llm.page_text import align, main_text, parse


def test_text_after_deep_nesting_stays():
    deep = "<div>" * 120 + "deep" + "<nav>menu</nav>" + "</div>" * 120
    assert main_text(parse(f"<article><p>one</p>{deep}<p>two</p></article><p>out</p>")) == "one deep two"
    assert main_text(parse("<div>" * 150 + "<article>in<p>side</p></article>" + "</div>" * 150 + "out")) == "in side"
    assert main_text(parse("<span>" * 60_000 + "text" + "</span>" * 60_000)) == "text"


def test_class_names_inside_an_article_say_nothing_else():
    page = ("<div class='site-header'>site</div><article><div class='article-header'><h1>Title</h1></div><p class='share-price'>12 euros</p>"
            "<div class='comment-list'>nice!</div><div class='box ad-slot'>buy</div><div id=comments>me too</div><p>end</p></article>")
    assert main_text(parse(page)) == "Title 12 euros end"


def test_long_lists_of_blocks_are_aligned_in_seconds():
    pages = ["<body>" + "".join(f"<p class='{side if i % 3 else 'same'}'>text {i}</p>" for i in range(20_000)) + f"<hr><h1>{side}" for side in "ab"]
    begin = time.monotonic()
    pairs = align(*map(parse, pages))
    assert time.monotonic() - begin < 20
    assert sum(a.label == "p same" for a, _ in pairs) == 6667


@pytest.mark.parametrize("n", [3, 30, 300])
def test_lists_of_any_length_are_aligned_by_the_most_shared_blocks(n):
    """The heading moved from the front to the end; pairing it would leave all paragraphs between without a partner."""
    items = "".join(f"<p>text {i}</p>" for i in range(n))
    pairs = align(parse(f"<h1>moved</h1>{items}<h3>a</h3>"), parse(f"<h2>new</h2>{items}<h1>moved</h1><h4>b</h4>"))
    assert {(a.own_text(), b.own_text()) for a, b in pairs if a.tag != "html"} == {(f"text {i}", f"text {i}") for i in range(n)}
