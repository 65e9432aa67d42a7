"""Streaming jobs that ingest feed posts, deduplicate them or filter them by author."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.functions.render import plain_text
from postfeed.operators.ranking import first_per_key
from postfeed.plans.archive.search import DEFAULT_NICKNAME
from postfeed.sources.feed import decode_lines, stream_feed
from postfeed.sources.sinks import AppendTable
from postfeed.sources.tables import POST_FIELDS, POST_SCHEMA, read_table
from postfeed.streaming.runner import (
    RunningJob,
    StatefulStep,
    Transform,
    console,
    job_folder,
    pin_settings,
    start_on_posts,
)

MAX_MATCHES_SHOWN = 10

_LINE_ORDER = ("received_at", "line_id")


def start_ingest(lines: DataFrame, folder: str, live: bool = False) -> RunningJob:
    """Store every line once: as a typed post in ``posts``, or with a reason in ``quarantine``."""
    schema = f"line_id bigint, received_at timestamp_ntz, {POST_SCHEMA}"
    table = AppendTable(lines.sparkSession, f"{folder}/posts", schema)
    return RunningJob([start_on_posts(lines, table.append, folder, live)], table.read)


def feed_ingest(
    spark: SparkSession, source: str, output: str | None = None, live: bool = False
) -> DataFrame:
    """Ingest the raw feed: decode and validate each line and store the typed posts."""
    return start_ingest(
        stream_feed(spark, source), job_folder(spark, output), live
    ).wait()


def start_author_search(
    lines: DataFrame, folder: str, nickname: str, live: bool = False
) -> RunningJob:
    """Store an author's posts as plain text, including duplicates, and log a few per batch."""
    pin_settings(lines.sparkSession, folder, nickname=nickname)
    schema = "line_id bigint, id bigint, rendered string"
    table = AppendTable(lines.sparkSession, f"{folder}/matches", schema)

    def write_batch(matches: DataFrame, batch_id: int) -> None:
        table.append_any(
            matches.select("line_id", "id", plain_text().alias("rendered")), batch_id
        )
        if console.isEnabledFor(logging.INFO):
            for match in (
                table.read(batch_id).orderBy("line_id").take(MAX_MATCHES_SHOWN)
            ):
                console.info("%s\n", match.rendered)

    def filter_by_author(decoded: DataFrame) -> DataFrame:
        return decoded.filter(
            F.col("reason").isNotNull() | (F.col("auteur") == nickname)
        )

    return RunningJob(
        [start_on_posts(lines, write_batch, folder, live, filter_by_author)], table.read
    )


def stream_author_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    nickname: str = DEFAULT_NICKNAME,
    live: bool = False,
) -> DataFrame:
    """Filter the raw feed by author nickname and render each matching post as plain text."""
    lines = stream_feed(spark, source)
    return start_author_search(lines, job_folder(spark, output), nickname, live).wait()


def _start_deduplicated_append(
    lines: DataFrame,
    preprocess: Transform,
    columns: Sequence[str],
    folder: str,
    table_name: str,
    live: bool,
) -> RunningJob:
    """Append ``columns`` of the first valid line for each id to ``table_name``.

    ``dropDuplicates`` alone would keep an arbitrary row within a batch and shuffle all duplicates
    of an id to one task, so each batch is first reduced to the earliest row per id.
    """
    schema = (
        preprocess(decode_lines(lines)).select(*columns).schema.toNullable().toDDL()
    )
    table = AppendTable(lines.sparkSession, f"{folder}/{table_name}", schema)

    def deduplicate_stream(posts: DataFrame) -> DataFrame:
        return posts.dropDuplicates(["id"])

    def deduplicate_batch(posts: DataFrame, batch_id: int) -> None:
        step.add(first_per_key(posts, ["id"], _LINE_ORDER).select(*columns), batch_id)

    with StatefulStep(
        lines.sparkSession, folder, schema, deduplicate_stream, table.append_any
    ) as step:
        query = start_on_posts(
            lines, deduplicate_batch, folder, live, preprocess, in_order=True
        )
        return RunningJob([query], table.read, [step.query])


def start_dedup(lines: DataFrame, folder: str, live: bool = False) -> RunningJob:
    """Store each post's first delivery. State never expires, so even late duplicates are dropped."""
    columns = [*POST_FIELDS, "line_id", "received_at"]
    return _start_deduplicated_append(
        lines, lambda decoded: decoded, columns, folder, "posts", live
    )


def stream_dedup_posts(
    spark: SparkSession, source: str, output: str | None = None, live: bool = False
) -> DataFrame:
    """Deduplicate the feed into a table with exactly one row per post."""
    lines = stream_feed(spark, source, ordered=True)
    return start_dedup(lines, job_folder(spark, output), live).wait()


def start_alerts(
    lines: DataFrame, watched_authors: DataFrame, folder: str, live: bool = False
) -> RunningJob:
    """Store one alert per post received since its author was first added to the watchlist.

    Watchlist changes take effect when the job is restarted.
    """
    watch_start_times = watched_authors.groupBy("auteur").agg(
        F.expr("min(added_at) AS watched_since")
    )

    def filter_by_watchlist(decoded: DataFrame) -> DataFrame:
        joined = decoded.join(watch_start_times, "auteur", "left")
        return joined.filter("reason IS NOT NULL OR received_at >= watched_since")

    columns = [
        "id",
        "line_id",
        "received_at",
        "auteur",
        "topic",
        "message",
        "watched_since",
    ]
    return _start_deduplicated_append(
        lines, filter_by_watchlist, columns, folder, "alerts", live
    )


def stream_watchlist_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    watchlist: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Emit one alert per post by any watched author on the live feed."""
    lines = stream_feed(spark, source, ordered=True)
    watched_authors = read_table(spark, watchlist or source, "watched_authors")
    return start_alerts(lines, watched_authors, job_folder(spark, output), live).wait()
