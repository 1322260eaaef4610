"""Class names that describe a page's layout don't hide its article."""

from __future__ import annotations

import time

import pytest

from kpiforge.llm.page_text import align, choose_slots, extract, parse, wrapper_of

PAGE = '<html class="no-js"><body class="{body}"><div class="menu">Menu</div><{tag}><h1>Head</h1><p>Text</p></{end}><div class="sidebar">More</div></body></html>'


def _text(page):
    node = parse(page)
    return list(extract(node, choose_slots(wrapper_of(node))))


@pytest.mark.parametrize("body", ["no-sidebar", "has-sidebar", "comments-open", "has-header-image", "hasSidebar nav", "search modal"])
@pytest.mark.parametrize("tag", ["article", "main", 'article class="ad-free"', 'article class="post comments-closed"', 'div class="post"'])
def test_layout_names_hide_nothing(body, tag):
    assert _text(PAGE.format(body=body, tag=tag, end=tag.split()[0])) == ["Head", "Text"]


def test_comments_and_parts_beside_main_stay_out():
    assert _text('<article class="post"><p>Text</p></article><article class="comment"><p>Nice</p></article>') == ["Text"]
    assert _text('<div class="sidebar-wrap"><main><p>Text</p></main><div class="sidebar">More</div></div>') == ["Text"]


def test_an_article_below_many_containers():
    assert _text("<div>" * 150 + "<article><p>In</p></article><p>Out</p>" + "</div>" * 150) == ["In"]


def test_long_pages_of_alternating_blocks_align_fast():
    one, other = (wrapper_of(parse("".join(f"<p>{i}</p><ul><li>{i}</li></ul>" for i in range(n)))) for n in (10_000, 9_000))
    start = time.perf_counter()
    assert len(align(one, other)["parts"]) == 20_000
    assert time.perf_counter() - start < 20
