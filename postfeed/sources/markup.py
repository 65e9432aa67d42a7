"""A forgiving reader of saved HTML, for use inside tasks.

It cuts the page with one pattern, which is several times faster than ``html.parser``. Comments,
scripts and styles hold no elements. An end tag closes everything up to its start tag, a stray one
is ignored, and what is still open ends with the page.
"""

import re
from collections import defaultdict
from html import unescape
from html.entities import html5
from xml.etree.ElementTree import Element, TreeBuilder

# The HTML elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*"[^"]*+"?|=\s*'[^']*+'?|=)*+) (>?)
           | [!?][^>]*+>?
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_REFERENCE = re.compile("&(#?)([A-Za-z0-9]+[;=]?)")


def _decode_in_attribute(reference: re.Match) -> str:
    """Only a whole name counts here, so the ``&reg`` of ``?x=1&region=fr`` stays as it is."""
    return (
        unescape(reference[0])
        if reference[1] or reference[2] in html5
        else reference[0]
    )


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): _REFERENCE.sub(_decode_in_attribute, double or single or bare)
        for name, double, single, bare in _ATTRIBUTE.findall(text)
    }


def parse(html: str) -> Element:
    """The page's elements under one root, with entities decoded."""
    tree = TreeBuilder()
    root = tree.start("page", {})
    open_tags: list[str] = []
    times_open: dict[str, int] = defaultdict(int)
    parts = iter(_MARKUP.split(html))
    tree.data(unescape(next(parts)))
    for _, closing, tag, attributes, finished, text in zip(*[parts] * 6):
        if finished:
            tag = tag.lower()
            if not closing:
                tree.start(tag, _parse_attributes(attributes) if attributes else {})
                if tag in VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
                    tree.end(tag)
                else:
                    open_tags.append(tag)
                    times_open[tag] += 1
            elif times_open[tag]:
                closed = None
                while closed != tag:
                    closed = open_tags.pop()
                    times_open[closed] -= 1
                    tree.end(closed)
        if text:
            tree.data(unescape(text))
    tree.end("page")
    return root


def text_of(element: Element) -> str:
    """All text within an element, untrimmed. Tags add nothing to it."""
    return "".join(element.itertext())
