"""Message tokenization: words for leaderboards, and terms for search and models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postfeed.functions import ColumnOrName, as_column

MIN_WORD_LENGTH = 5

_SUPPLEMENTARY = r"[\x{10000}-\x{10FFFF}]"
_TERM = r"[\p{L}\p{M}\p{Nd}]+"


def utf16_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF (e.g. emoji) count twice."""
    length = F.length(text)
    # Supplementary characters take four UTF-8 bytes, so nearly all words can skip the regex.
    needs_regex = F.octet_length(text) >= length + 3
    return length + F.when(
        needs_regex, F.regexp_count(text, F.lit(_SUPPLEMENTARY))
    ).otherwise(0)


def pieces(message: ColumnOrName) -> Column:
    """Split on every U+0020 space, preserving tabs, newlines, case and punctuation."""
    return F.split(message, " ")


def is_word(piece: ColumnOrName, min_length: int = MIN_WORD_LENGTH) -> Column:
    """Check whether a token is long enough for the word leaderboard."""
    # UTF-16 length lies between the code point and byte counts, so most tokens short-circuit.
    is_long = (F.length(piece) >= min_length) | (utf16_length(piece) >= min_length)
    return (F.octet_length(piece) >= min_length) & is_long


def tokens(message: ColumnOrName) -> Column:
    """Split on spaces and drop trailing empty tokens. An empty message yields one empty token."""
    message = as_column(message)
    trimmed = F.rtrim(message)
    return F.when((message == "") | (trimmed != ""), pieces(trimmed))


def raw_terms(message: ColumnOrName) -> Column:
    """Extract maximal runs of letters, combining marks and digits, preserving case."""
    return F.regexp_extract_all(message, F.lit(_TERM), 0)
