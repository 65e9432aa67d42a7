"""Streaming jobs with inactivity timeouts: author sessions and expiring word counts.

Spark's ``session_window`` shuffles all rows for a key to one task and does not emit open sessions.
These jobs store activity spans in a ``CompactingTable`` instead. Spans can be merged at any time,
so each batch appends its spans without looking up earlier ones, and the rest are merged on read.
All timing uses the lines' arrival time, never wall-clock time, and batches must come in that order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.functions.clock import DAY, MINUTE, seconds
from postfeed.operators.items import BoardRules, explode_words
from postfeed.operators.sessions import events_to_spans, sessionize, with_session
from postfeed.sources.feed import stream_feed
from postfeed.sources.sinks import AppendTable, CompactingTable
from postfeed.streaming.runner import (
    RunningJob,
    cached,
    job_folder,
    pin_settings,
    start_on_posts,
)

_SPAN_SCHEMA = "started_at timestamp_ntz, ended_at timestamp_ntz"


def _is_expired(timestamps: DataFrame, gap_seconds: int) -> Column:
    """Return whether a span ended more than ``gap_seconds`` before the latest of ``timestamps``."""
    latest_time = timestamps.agg(F.max(*timestamps.columns)).scalar()
    return (F.col("ended_at") + seconds(gap_seconds) < latest_time).eqNullSafe(True)


def _summarize_sessions(topic_sessions: DataFrame) -> DataFrame:
    return topic_sessions.groupBy("auteur", "started_at", "ended_at").agg(
        F.expr("sum(n) AS posts"), F.expr("count(topic) AS topics")
    )


def start_author_sessions(
    lines: DataFrame, folder: str, gap_seconds: int = 30 * MINUTE, live: bool = False
) -> RunningJob:
    """Maintain author sessions, which close after more than ``gap_seconds`` of inactivity.

    The ``open`` table has one row per session and topic, so distinct topics can still be counted.
    On each full compaction of that table, expired sessions move to ``closed``. The job's result
    includes both open and closed sessions.
    """
    spark = lines.sparkSession
    pin_settings(spark, folder, gap_seconds=gap_seconds)
    closed_table = AppendTable(
        spark,
        f"{folder}/closed",
        f"auteur string, {_SPAN_SCHEMA}, posts bigint, topics bigint",
    )
    open_table = CompactingTable(
        spark,
        f"{folder}/open",
        f"auteur string, topic string, {_SPAN_SCHEMA}, n bigint",
    )

    def merge_spans(spans: DataFrame) -> DataFrame:
        return (
            with_session(spans, ["auteur"], gap_seconds)
            .groupBy("auteur", "topic", "started_at", "ended_at")
            .agg(F.expr("sum(n) AS n"))
        )

    def write_batch(posts: DataFrame, batch_id: int) -> None:
        compaction = open_table.intake_of(batch_id)
        new_spans = events_to_spans(
            posts.filter("auteur IS NOT NULL"), "auteur", "topic"
        )
        # Close sessions only on full compaction; a partial one may miss a session's earlier spans.
        is_closed = _is_expired(posts.select("received_at"), gap_seconds) & F.lit(
            compaction.is_all
        )
        spans = merge_spans(new_spans.unionByName(compaction.rows.drop("batch")))
        with cached(spans.withColumn("is_over", is_closed)) as topic_sessions:
            closed_table.append_any(
                _summarize_sessions(topic_sessions.filter("is_over")), batch_id
            )
            open_table.write(
                topic_sessions.filter("NOT is_over").drop("is_over"), compaction
            )

    def read_result() -> DataFrame:
        return closed_table.read().unionByName(
            _summarize_sessions(open_table.read(merge_spans))
        )

    preprocess = BoardRules({"author": 1, "topic": 1}).without_uncounted
    return RunningJob(
        [start_on_posts(lines, write_batch, folder, live, preprocess, in_order=True)],
        read_result,
    )


def stream_author_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    gap_seconds: int = 30 * MINUTE,
    live: bool = False,
) -> DataFrame:
    """Group each author's posts on the live feed into sessions of continuous activity."""
    lines = stream_feed(spark, source, ordered=True)
    return start_author_sessions(
        lines, job_folder(spark, output), gap_seconds, live
    ).wait()


def start_expiring_counts(
    lines: DataFrame, folder: str, idle_seconds: int = DAY, live: bool = False
) -> RunningJob:
    """Maintain word counts that reset when a word is not seen for more than ``idle_seconds``.

    An idle word is evicted when the run containing it is next compacted, so the state size stays
    within a small multiple of the recent vocabulary.
    """
    pin_settings(lines.sparkSession, folder, idle_seconds=idle_seconds)
    table = CompactingTable(
        lines.sparkSession, f"{folder}/counts", f"word string, {_SPAN_SCHEMA}, n bigint"
    )

    def merge_and_expire(spans: DataFrame) -> DataFrame:
        merged = sessionize(spans, ["word"], idle_seconds)
        return merged.filter(
            ~_is_expired(spans.filter("word IS NULL").select("ended_at"), idle_seconds)
        )

    def write_batch(posts: DataFrame, batch_id: int) -> None:
        compaction = table.intake_of(batch_id)
        # Every post also emits a null sentinel word, whose span tracks the latest arrival time.
        sentinel_spans = events_to_spans(posts, "string(NULL) AS word")
        new_spans = events_to_spans(explode_words(posts), "word").unionByName(
            sentinel_spans
        )
        table.write(
            merge_and_expire(new_spans.unionByName(compaction.rows.drop("batch"))),
            compaction,
        )

    def read_result() -> DataFrame:
        words = table.read(merge_and_expire).filter("word IS NOT NULL")
        return words.selectExpr(
            "word", "n", "started_at AS first_at", "ended_at AS last_at"
        )

    preprocess = BoardRules({"word": 1}).without_uncounted
    return RunningJob(
        [start_on_posts(lines, write_batch, folder, live, preprocess, in_order=True)],
        read_result,
    )


def stream_counts_with_expiry(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    idle_seconds: int = DAY,
    live: bool = False,
) -> DataFrame:
    """Maintain running word counts, evicting idle words to keep the state bounded."""
    lines = stream_feed(spark, source, ordered=True)
    return start_expiring_counts(
        lines, job_folder(spark, output), idle_seconds, live
    ).wait()
