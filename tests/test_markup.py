"""Tests for the HTML parser, using synthetic and deliberately malformed markup."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postfeed.sources import markup
from tests.support import dom

HTML_FRAGMENTS = [
    "<div>",
    "</div>",
    "<P>",
    "</p >",
    "<b>",
    "</b>",
    "<br>",
    "<span/>",
    "<img alt='a > b' src=x>",
    '<img\nalt="it\'s &quot;" />',
    '<div CLASS = "a b" hidden>',
    "<!-- <div> -->",
    "<script>if (a < b) write('</div><p>')</script>",
    "<style>p > b {}</style>",
    "<!DOCTYPE html>",
    "text ",
    "1 < 2 > 0 ",
    "&amp;&#233;&#x1F600;&nbsp;",
]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_parse_tree_matches_standard_parser(html):
    actual = markup.parse(html)
    expected = dom.parse(html)
    assert markup.text_of(actual) == expected.text()
    for tag in ("div", "p", "b", "span", "img"):
        elements = [
            (element.attrib, markup.text_of(element)) for element in actual.iter(tag)
        ]
        assert elements == [
            (node.attributes, node.text()) for node in expected.below(tag)
        ]


@pytest.mark.parametrize(
    "ending", ["<img", '<img alt="a>b', "<!-- <img>", "<script><img>", "</"]
)
def test_truncated_markup_adds_no_elements(ending):
    page = markup.parse("<div><p>kept</p>" + ending)
    assert [element.tag for element in page.iter()] == ["page", "div", "p"]


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<b>", "<b></i>", "<script>"]
)
def test_pathological_input_parses_in_linear_time(piece):
    start_time = time.process_time()
    markup.text_of(markup.parse(piece * 50_000))
    assert time.process_time() - start_time < 2


def test_unescaped_ampersand_in_href_is_preserved():
    href = "?x=1&region=fr&timestamp=5&copy=2&notit;&amp;y=&#233;&eacute;&lt z"
    [link] = markup.parse(f'<a href="{href}">')
    assert link.get("href") == "?x=1&region=fr&timestamp=5&copy=2&notit;&y=éé< z"
