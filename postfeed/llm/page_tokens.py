"""Tokenize HTML into block-level tags and text, nested the way a browser would nest them.

Inline markup, comments, scripts and styles produce no tokens. The output is the page's structure,
which is determined by the site template, and its text blocks.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

TEXT = "#text"
# Label prefix for elements whose markup identifies them as boilerplate (menus, ads, footers, etc.).
BOILERPLATE = "!"
# Label of the node that wraps a boilerplate caption, such as the heading above comments or ads.
CAPTION = f"{BOILERPLATE}#caption"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that make up body text. All other block elements are containers.
PROSE = HEADINGS | {
    TEXT,
    *"p ul ol li dl dt dd blockquote pre figure figcaption".split(),
}

_BOILERPLATE_TAGS = frozenset(
    """nav menu header footer aside form dialog button select noscript template iframe object svg
    canvas audio video""".split()
)
_CONTAINER_TAGS = """div section article main center address details summary fieldset hgroup table
    caption thead tbody tfoot tr td th"""
_BLOCK_TAGS = PROSE | _BOILERPLATE_TAGS | set(_CONTAINER_TAGS.split())
_CAPTION_TAGS = HEADINGS - {"h1"} | {"div", "section"}
# Void elements, plus the tags that are implicit in every page.
_SKIPPED_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
# Open elements that a start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_TAGS_CLOSED_BY = {
    tag: HEADINGS | {"p", *_IMPLIED_END_TAGS.get(tag, "").split()}
    for tag in _BLOCK_TAGS
}
# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar
    navigation menu breadcrumb breadcrumbs pagination masthead header footer contentinfo sidebar
    complementary widget related share social comment comments replies cookie cookies consent notice
    alert popup modal newsletter subscribe signup login search copyright adsbygoogle""".split()
)
# Captions for comment, ad and related-content sections in English, German, French and Spanish.
_CAPTIONS = re.compile(
    r"""(?:\d+\ )?
        (?: (?:readers?\ |user\ )?comments? | replies | leave\ a\ (?:comment|reply)
          | advert(?:isement)?s? | sponsored(?:\ content|\ links)?
          | related(?:\ articles|\ posts|\ stories)?
          | (?:leser)?kommentare | anzeige | werbung
          | commentaires | publicité
          | comentarios | publicidad
        ) (?:\ ?\(\d+\))? :?""",
    re.IGNORECASE | re.VERBOSE,
)
# Names such as "has-sidebar" or "tag-cookies" describe an element's content, not its role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+) >?
           | [!?/][^>]*+>?
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LETTERS = re.compile("[a-z]+")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z][a-z])")
# No code point has this many digits, and Python refuses to parse integers with thousands of digits.
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,}")
# As in browsers, elements nested deeper than this are flattened. Their text is kept.
_MAX_DEPTH = 64

Shape = tuple[str, list["Shape"]]


class Block(NamedTuple):
    """The text between two block-level tags and the number of its characters inside links."""

    text: str
    link_chars: int


def tag_of(label: str) -> str:
    """Extract the tag name from a label, which combines a tag with its first class or id."""
    return label.removeprefix(BOILERPLATE).partition(".")[0]


def read_page(html: str) -> tuple[Shape, list[Block]]:
    """Parse HTML into a (label, children) tree and one block per text leaf, in document order."""
    parser = _PageParser()
    parts = iter(_MARKUP.split(_OVERSIZED_CHAR_REF.sub("&#0", html)))
    parser.add_text(next(parts))
    for _, closing_slash, tag, raw_attrs, text in zip(*[parts] * 5):
        if tag and closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), raw_attrs)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.path[0], parser.blocks


class _PageParser:
    def __init__(self) -> None:
        self.path: list[Shape] = [("page", [])]
        self.blocks: list[Block] = []
        # Stack of open elements as (tag, is_block, has_node); has_node means it is on self.path.
        self._open: list[tuple[str, bool, bool]] = []
        self._times_open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0

    def add_text(self, raw_text: str) -> None:
        self._texts.append(text := unescape(raw_text))
        if self._times_open["a"]:
            self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                label, children = self.path[-1]
                is_caption = (
                    _CAPTIONS.fullmatch(text) and tag_of(label) in _CAPTION_TAGS
                )
                children.append((CAPTION, [(TEXT, [])]) if is_caption else (TEXT, []))
                self.blocks.append(Block(text, min(self._link_chars, len(text))))
            self._texts, self._link_chars = [], 0

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _SKIPPED_TAGS or raw_attrs[-2:] in ("/", " /", '"/', "'/"):
            if tag in ("br", "hr") or tag in _BLOCK_TAGS:
                self._texts.append(" ")
            return
        label = _label(tag, raw_attrs)
        if tag in _BLOCK_TAGS:
            while (innermost_tag := tag_of(self.path[-1][0])) in _TAGS_CLOSED_BY[tag]:
                self.end(innermost_tag)
        is_boilerplate = label.startswith(BOILERPLATE)
        is_block = is_boilerplate or tag in _BLOCK_TAGS
        has_node = is_block and len(self.path) < _MAX_DEPTH + is_boilerplate
        if is_block:
            self.end_block()
        if has_node:
            self.path[-1][1].append(element := (label, []))
            self.path.append(element)
        self._open.append((tag, is_block, has_node))
        self._times_open[tag] += 1

    def end(self, tag: str) -> None:
        """Close elements up to the matching start tag. An unmatched end tag at most adds a space."""
        if not self._times_open[tag] and (tag in _BLOCK_TAGS or tag == "br"):
            self._texts.append(" ")
        target_count = self._times_open[tag] - 1
        while self._times_open[tag] > target_count >= 0:
            closed_tag, is_block, has_node = self._open.pop()
            self._times_open[closed_tag] -= 1
            if is_block:
                self.end_block()
            if has_node:
                self.path.pop()


def _label(tag: str, raw_attrs: str) -> str:
    if not raw_attrs:
        return BOILERPLATE + tag if tag in _BOILERPLATE_TAGS else tag
    attrs = {
        name.lower(): _CAMEL_CASE_BOUNDARY.sub("-", "".join(value)).lower()
        for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    roles = [name for name in names if not name.startswith(_MODIFIER_PREFIXES)]
    # A heading's id just repeats its text. Names on inline tags are a weak signal, so match exactly.
    roles = [role for role in roles if tag not in HEADINGS or role != attrs.get("id")]
    words = _LETTERS.findall(" ".join(roles)) if tag in _BLOCK_TAGS else roles
    has_boilerplate_word = not _BOILERPLATE_WORDS.isdisjoint(
        [*words, attrs.get("aria-label")]
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or has_boilerplate_word or _is_hidden(tag, attrs)
    )
    # Strip numeric suffixes: multi-digit numbers identify individual pages, not template sections.
    name = re.sub("[0-9]{2,}$|(?<=[-_])[0-9]$", "", names[0][:40]) if names else ""
    include_name = name and (tag not in PROSE or "class" in attrs)
    return BOILERPLATE * is_boilerplate + tag + f".{name}" * bool(include_name)


def _is_hidden(tag: str, attrs: dict[str, str]) -> bool:
    # Inline text that is hidden from screen readers, such as a drop cap, is still visible.
    is_decorative = tag in _BLOCK_TAGS and attrs.get("aria-hidden") == "true"
    style = attrs.get("style", "").replace(" ", "")
    return is_decorative or "hidden" in attrs or "display:none" in style
