"""Column expressions for parsing sticker and topic page URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postfeed.functions import ColumnOrName, as_column

FORUM_URL = "https://www.forum.example"
STICKER_PREFIX = "https://image.stickers.example"

_THREAD_AND_PAGE = "/t-([0-9]{1,18})-(?:([0-9]{1,9})-)?"


def is_hosted(sticker: ColumnOrName, prefix: str = STICKER_PREFIX) -> Column:
    """Check whether an image is on the sticker host, which excludes smileys and external images."""
    return as_column(sticker).startswith(prefix)


def hosted(stickers: ColumnOrName, prefix: str = STICKER_PREFIX) -> Column:
    """Filter an array to URLs on the sticker host, preserving order and duplicates."""
    return F.filter(stickers, lambda sticker: is_hosted(sticker, prefix))


def origin(url: ColumnOrName) -> Column:
    """Return the unnormalized scheme and host of an absolute HTTP(S) URL, otherwise ``other``."""
    url_origin = F.regexp_extract(url, r"\Ahttps?://[^/]*", 0)
    return F.when(url_origin == "", "other").otherwise(url_origin)


def thread_number(url: ColumnOrName) -> Column:
    """Extract the thread ID from a topic page URL, or null if absent.

    Unlike the title and slug, the ID is stable across renames.
    """
    return F.regexp_extract(url, _THREAD_AND_PAGE, 1).try_cast("bigint")


def page_number(url: ColumnOrName) -> Column:
    """Extract the page number from a topic page URL, or null if absent."""
    return F.regexp_extract(url, _THREAD_AND_PAGE, 2).try_cast("int")
