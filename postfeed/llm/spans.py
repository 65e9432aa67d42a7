"""Text spans and redaction helpers shared by the PII and secret scanners."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postfeed.llm.batches import map_values
from postfeed.llm.columns import IntermediateColumns, text_or_empty

_SPANS_SCHEMA = (
    "array<struct<kind string, start int, end int, score double, is_base boolean>>"
)


class Span(NamedTuple):
    """A code point range ``[start, end)``. ``is_base`` marks spans detected by a fixed rule."""

    kind: str
    start: int
    end: int
    score: float = 1.0
    is_base: bool = True


def with_spans(
    docs: DataFrame, scan: Callable[[str], list[Span]], text: str
) -> DataFrame:
    """Add the ``spans`` detected by ``scan`` and a ``redacted`` copy of the text."""

    def scan_and_redact(value: str) -> tuple[list[Span], str | None]:
        spans = scan(value)
        # Most texts have no matches, so avoid serializing them back to the JVM.
        return spans, redact(value, spans) if spans else None

    intermediates = IntermediateColumns(docs)
    scanned = intermediates.let(
        map_values(
            scan_and_redact,
            text_or_empty(text),
            f"spans {_SPANS_SCHEMA}, redacted string",
        )
    )
    return intermediates.result(
        spans=scanned["spans"], redacted=F.coalesce(scanned["redacted"], F.col(text))
    )


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and use the first's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


class Coverage:
    """A mask of the characters covered by spans. Lookups are linear in the length of the range."""

    def __init__(self, text: str, spans: Iterable[Span] = ()):
        self._taken = bytearray(len(text))
        for span in spans:
            self.add(span.start, span.end)

    def add(self, start: int, end: int) -> None:
        """Mark a range as covered."""
        self._taken[start:end] = b"\1" * (end - start)

    def holds(self, start: int, end: int) -> bool:
        """Check if the entire range is covered."""
        return self._taken.find(0, start, end) < 0

    def touches(self, start: int, end: int) -> bool:
        """Check if any part of the range is covered."""
        return self._taken.find(1, start, end) >= 0
