"""Parse saved forum pages into rows: post blocks from topic pages and links from listing pages.

Pages are independent, so each is parsed in the task that reads it and no HTML is passed downstream.
"""

import re
import sys
from collections.abc import Callable, Iterable, Iterator
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from postfeed.session import set_default_arrow_batch_size
from postfeed.sources import markup

# Pickle the parsers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML ids and CSS classes that identify the elements of a forum page.
TITLE_ID = "bloc-title-forum"
BLOCK_CLASS = "bloc-message-forum mx-2 mx-lg-0"
TEXT_CLASS = "txt-msg text-enrichi-forum"
DATE_CLASS = "bloc-date-msg"
LINK_CLASS = "topic-date"

FAILURE_SCHEMA = "fetch_id bigint, pos int, url string, reason string, is_last boolean"

_BLOCK_SCHEMA = """
    pos int, is_last boolean, reason string, id bigint, hour string, topic string, auteur string,
    message string, stickers array<string>, quoted array<boolean>"""
_POST_ID = re.compile("[0-9]{1,18}")

# Pages and parsed rows use many times more memory as Python objects than in Arrow.
_PARSE_BYTES = 1 << 20


def read_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per post block of each topic page, with its fetch_id, fetched_at and url.

    ``pos`` is the block's zero-based position and ``is_last`` flags the page's final block.
    ``reason`` is the parse failure reason, or null for a valid post. ``quoted`` indicates whether
    each sticker is inside a quote. A page-level failure produces a single row with pos -1.
    """
    return _parse_pages(pages, _parse_blocks, _BLOCK_SCHEMA)


def select_parse_failures(blocks: DataFrame) -> DataFrame:
    """Filter the output of ``read_blocks`` to the pages and blocks that failed to parse."""
    return blocks.where("reason IS NOT NULL").select(
        "fetch_id", "pos", "url", "reason", "is_last"
    )


def read_titles(pages: DataFrame) -> DataFrame:
    """Return one row per topic page with its ``topic``, null for a timeout or an error page."""
    return _parse_pages(pages, _parse_titles, "topic string")


def read_links(listings: DataFrame) -> DataFrame:
    """Return one row per topic link in each listing: fetch_id, fetched_at, 0-based pos and href."""
    return _parse_pages(listings.drop("url"), _parse_links, "pos int, href string")


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches recursively until each fits in ``_PARSE_BYTES`` or holds a single page."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > _PARSE_BYTES:
            midpoint = batch.num_rows // 2
            yield from _split_batches([batch.slice(0, midpoint), batch.slice(midpoint)])
        else:
            yield batch


def _parse_pages(
    pages: DataFrame, parse: Callable[[str | None], list[dict]], ddl: str
) -> DataFrame:
    """Expand each page into the rows that ``parse`` extracts from ``html``, and drop ``html``."""
    set_default_arrow_batch_size(pages.sparkSession)
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    parsed_schema = StructType.fromDDL(ddl)
    row_type = to_arrow_type(parsed_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            parsed = [parse(html) for html in batch["html"].to_pylist()]
            page_indices = pa.array(
                [i for i, rows in enumerate(parsed) for _ in rows], pa.int32()
            )
            values = pa.array([row for rows in parsed for row in rows], row_type)
            passthrough = batch.drop_columns("html").take(page_indices)
            names = passthrough.schema.names + row_type.names
            yield pa.record_batch(passthrough.columns + values.flatten(), names=names)

    return pages.mapInArrow(
        parse_batches, StructType(passthrough_fields + parsed_schema.fields)
    )


def _find_first(root: Element, tag: str, attribute: str, value: str) -> Element | None:
    return next(
        (element for element in root.iter(tag) if element.get(attribute) == value), None
    )


def _title(page: Element) -> str | None:
    title = _find_first(page, "span", "id", TITLE_ID)
    return None if title is None else markup.text_of(title)


def _parse_titles(html: str | None) -> list[dict]:
    return [{"topic": _title(markup.parse(html or ""))}]


def _parse_blocks(html: str | None) -> list[dict]:
    page = markup.parse(html or "")
    topic = _title(page)
    if topic is None:
        return [
            {
                "pos": -1,
                "is_last": False,
                "reason": "no_html" if html is None else "no_title",
            }
        ]
    blocks = [div for div in page.iter("div") if div.get("class") == BLOCK_CLASS]
    return [
        {
            "pos": pos,
            "is_last": block is blocks[-1],
            "topic": topic,
            **_parse_post(block),
        }
        for pos, block in enumerate(blocks)
    ]


def _parse_post(block: Element) -> dict:
    """Return the post fields parsed from a block, or the first failure reason."""
    if not _POST_ID.fullmatch(block.get("data-id", "")):
        return {"reason": "bad_id"}
    body = _find_first(block, "div", "class", TEXT_CLASS)
    if body is None:
        return {"reason": "no_text"}
    avatar = next(block.iter("img"), None)
    if avatar is None:
        return {"reason": "no_image"}
    date_div = _find_first(block, "div", "class", DATE_CLASS)
    time_element = None if date_div is None else next(date_div.iter("span"), None)
    if time_element is None:
        return {"reason": "no_date"}
    images = list(body.iter("img"))
    stickers = [_extract_sticker_url(image) for image in images]
    if None in stickers:
        return {"reason": "bad_sticker"}
    quoted_images = {
        image for quote in body.iter("blockquote") for image in quote.iter("img")
    }
    return {
        "id": int(block.get("data-id")),
        "hour": markup.text_of(time_element),
        "auteur": avatar.get("alt"),
        "message": "".join(map(markup.text_of, body.findall("p"))),
        "stickers": stickers,
        "quoted": [image in quoted_images for image in images],
    }


def _extract_sticker_url(image: Element) -> str | None:
    """Return a sticker's alt (its full-size URL), or a smiley's src, since its alt is text."""
    alt = image.get("alt")
    return alt if alt is None or alt.startswith("http") else image.get("src")


def _parse_links(html: str | None) -> list[dict]:
    page = markup.parse(html or "")
    cells = (span for span in page.iter("span") if span.get("class") == LINK_CLASS)
    cell_children = {child for cell in cells for child in cell}
    hrefs = [
        a.get("href")
        for a in page.iter("a")
        if a in cell_children and "href" in a.attrib
    ]
    return [{"pos": pos, "href": href} for pos, href in enumerate(hrefs)]
