"""Sessionization: split each key's activity wherever inactivity exceeds a given gap.

The input is activity spans with the columns ``started_at``, ``ended_at`` and a weight ``n``. An
event is a zero-length span, and an existing session is also a span, so a stream can extend its
open sessions by passing them back in.

Spans that start in the same time bucket, one gap wide, always share a session. They are
pre-aggregated to one row per key and bucket, so the window that merges buckets is bounded by the
time range rather than by a key's event volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postfeed.functions.clock import seconds, tick
from postfeed.operators.joins import null_safe_join


def events_to_spans(events: DataFrame, *columns: str) -> DataFrame:
    """Convert events to zero-length spans of weight 1 at ``received_at``, keeping ``columns``."""
    span_exprs = ["received_at AS started_at", "received_at AS ended_at", "1L AS n"]
    return events.selectExpr(*columns, *span_exprs)


def sessionize(spans: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Merge spans into one row per session, with its keys, start, end and total weight."""
    buckets = _sessionize_slots(spans, keys, gap_seconds)
    return buckets.groupBy(*keys, F.expr("session AS started_at")).agg(
        F.expr("max(ended_at) AS ended_at"), F.expr("sum(n) AS n")
    )


def with_session(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, min_weight: int = 1
) -> DataFrame:
    """Set each span's start and end to its session's, dropping sessions below ``min_weight``."""
    session_window = Window.partitionBy(*keys, "session")
    buckets = _sessionize_slots(spans, keys, gap_seconds).select(
        *keys,
        "slot",
        F.expr("session AS started_at"),
        F.max("ended_at").over(session_window).alias("ended_at"),
        F.sum("n").over(session_window).alias("weight"),
    )
    bucketed_spans = spans.withColumn("slot", tick("started_at", gap_seconds))
    eligible_buckets = buckets.filter(f"weight >= {int(min_weight)}").drop("weight")
    return null_safe_join(
        bucketed_spans.drop("started_at", "ended_at"), eligible_buckets, [*keys, "slot"]
    )


def _sessionize_slots(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Aggregate spans by key and time bucket (``slot``), adding the session start as ``session``."""
    if gap_seconds < 1:
        raise ValueError("the gap must be at least one second")
    buckets = spans.groupBy(*keys, tick("started_at", gap_seconds).alias("slot")).agg(
        F.expr("min(started_at) AS started_at"),
        F.expr("max(ended_at) AS ended_at"),
        F.expr("sum(n) AS n"),
    )
    window = Window.partitionBy(*keys).orderBy("slot")
    prev_end = F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_within_gap = F.col("started_at") <= prev_end + seconds(gap_seconds)
    with_starts = buckets.withColumn(
        "session", F.when(is_within_gap, None).otherwise(F.col("started_at"))
    )
    return with_starts.withColumn("session", F.max("session").over(window))
