"""Streaming leaderboards.

Running counts are kept in Spark's state store, which emits only the counts updated by a batch.
These updates are merged with the previous leaderboard, so a batch never sorts all counts.
"""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postfeed.functions.text import MIN_WORD_LENGTH
from postfeed.functions.urls import STICKER_PREFIX
from postfeed.operators.items import (
    BOARD_SIZES,
    DEFAULT_RULES,
    BoardRules,
    truncate_boards,
    count_by,
    format_single_board,
    explode_items,
    with_stickers,
)
from postfeed.operators.ranking import update_ranking
from postfeed.sources.feed import stream_feed
from postfeed.sources.sinks import SnapshotTable, SortedTable
from postfeed.sources.tables import stream_table
from postfeed.streaming.backlog import BatchWriter
from postfeed.streaming.runner import (
    RunningJob,
    StatefulStep,
    cached,
    console,
    job_folder,
    pin_settings,
    start_on_posts,
)

# Reprint the leaderboards after this many seconds without a batch, so that outages are visible.
REPRINT_SECONDS = 3


def board_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the leaderboard table of the job in ``folder``, which has one version per batch."""
    return SnapshotTable(
        spark, f"{folder}/boards", "kind string, place int, item string, n bigint"
    )


class _BoardPrinter:
    """Prints the leaderboards after every batch and reprints them periodically while idle."""

    def __init__(self, table: SnapshotTable):
        self._table = table
        self._rows = None
        self._printed_at = time.monotonic()

    def show_new(self, batch_id: int) -> None:
        self._rows = None
        self._show(f"batch {batch_id}")

    def show_if_idle(self) -> None:
        if time.monotonic() - self._printed_at >= REPRINT_SECONDS:
            self._show("idle")

    def _show(self, heading: str) -> None:
        if console.isEnabledFor(logging.INFO):
            self._rows = rows = self._rows or self._table.read().collect()
            self._printed_at = time.monotonic()
            for row in rows:
                console.info("%s %-7s %2d. %r %d", heading, *row)


def start_boards_on(
    spark: SparkSession,
    start_posts_query: Callable[[BatchWriter], StreamingQuery],
    folder: str,
    rules: BoardRules = DEFAULT_RULES,
    saved_counts: DataFrame | None = None,
) -> RunningJob:
    """Maintain leaderboards over the posts that ``start_posts_query`` sends to its batch writer."""
    pin_settings(spark, folder, **vars(rules))
    table = board_table(spark, folder)
    printer = _BoardPrinter(table)

    def sum_counts(counts: DataFrame) -> DataFrame:
        all_counts = (
            counts if saved_counts is None else counts.unionByName(saved_counts)
        )
        return all_counts.groupBy("kind", "item").agg(F.expr("sum(n) AS n"))

    def publish(updated_counts: DataFrame, batch_id: int) -> None:
        previous_df = table.read(before=batch_id)
        ranked_df = update_ranking(
            previous_df, updated_counts, ["kind"], "item", rules.longest
        )
        table.publish(truncate_boards(ranked_df, rules), batch_id)
        printer.show_new(batch_id)

    def count_items(posts: DataFrame, batch_id: int) -> None:
        step.add(count_by(explode_items(posts, rules), "kind", "item"), batch_id)

    with StatefulStep(
        spark, folder, "kind string, item string, n bigint", sum_counts, publish
    ) as step:
        return RunningJob(
            [start_posts_query(count_items)],
            table.read,
            [step.query],
            printer.show_if_idle,
        )


def start_boards(
    lines: DataFrame,
    folder: str,
    rules: BoardRules = DEFAULT_RULES,
    live: bool = False,
    saved_counts: DataFrame | None = None,
) -> RunningJob:
    """Maintain all-time feed item counts and publish the leaderboards in ``rules`` every batch.

    ``saved_counts`` is a stream of earlier counts that seed the totals, e.g. from the archive.
    """

    def start_posts_query(writer: BatchWriter) -> StreamingQuery:
        return start_on_posts(lines, writer, folder, live, rules.without_uncounted)

    return start_boards_on(
        lines.sparkSession, start_posts_query, folder, rules, saved_counts
    )


def _run_boards(
    spark: SparkSession, source: str, output: str | None, rules: BoardRules, live: bool
) -> DataFrame:
    return start_boards(
        stream_feed(spark, source), job_folder(spark, output), rules, live
    ).wait()


def stream_all_boards(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    prefix: str = STICKER_PREFIX,
    min_length: int = MIN_WORD_LENGTH,
    start_from: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Maintain the sticker, author, word and topic leaderboards from a single feed stream."""
    lines = stream_feed(spark, source)
    rules = BoardRules(prefix=prefix, min_length=min_length)
    saved_counts = (
        stream_table(spark, start_from, "saved_counts") if start_from else None
    )
    return start_boards(
        lines, job_folder(spark, output), rules, live, saved_counts
    ).wait()


def stream_top_stickers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    prefix: str = STICKER_PREFIX,
    size: int = BOARD_SIZES["sticker"],
    live: bool = False,
) -> DataFrame:
    """Maintain a live leaderboard of the most posted hosted stickers."""
    rules = BoardRules({"sticker": size}, prefix=prefix)
    return format_single_board(
        _run_boards(spark, source, output, rules, live), "sticker"
    )


def stream_top_authors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    size: int = BOARD_SIZES["author"],
    live: bool = False,
) -> DataFrame:
    """Maintain a live leaderboard of the authors with the most posts."""
    return format_single_board(
        _run_boards(spark, source, output, BoardRules({"author": size}), live), "auteur"
    )


def stream_top_words(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_length: int = MIN_WORD_LENGTH,
    size: int = BOARD_SIZES["word"],
    live: bool = False,
) -> DataFrame:
    """Maintain a live leaderboard of the most frequent long words."""
    rules = BoardRules({"word": size}, min_length=min_length)
    return format_single_board(_run_boards(spark, source, output, rules, live), "word")


def stream_top_topics(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    size: int = BOARD_SIZES["topic"],
    live: bool = False,
) -> DataFrame:
    """Maintain a live leaderboard of the topics with the most posts."""
    return format_single_board(
        _run_boards(spark, source, output, BoardRules({"topic": size}), live), "topic"
    )


def start_sliding_boards(
    lines: DataFrame,
    folder: str,
    window: str = "60 minutes",
    slide: str = "15 minutes",
    prefix: str = STICKER_PREFIX,
    size: int = BOARD_SIZES["sticker"],
    live: bool = False,
) -> RunningJob:
    """Maintain a sticker leaderboard for each sliding window of arrival time.

    There is no watermark, so late data always updates the leaderboards of its windows. Only the
    leaderboards of windows affected by a batch are upserted.
    """
    pin_settings(
        lines.sparkSession, folder, window=window, slide=slide, prefix=prefix, size=size
    )
    schema = "window_start timestamp_ntz, place int, sticker string, n bigint"
    table = SortedTable(
        lines.sparkSession, f"{folder}/boards", schema, ["window_start", "place"]
    )

    def publish(updated_counts: DataFrame, batch_id: int) -> None:
        with cached(updated_counts) as counts:
            previous_df = table.read_for(counts, before=batch_id)
            table.upsert(
                update_ranking(previous_df, counts, ["window_start"], "sticker", size),
                batch_id,
            )

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start", "sticker").agg(F.expr("sum(n) AS n"))

    def count_stickers(posts: DataFrame, batch_id: int) -> None:
        stickers = with_stickers(posts, prefix)
        counts = count_by(stickers, F.window("received_at", window, slide), "sticker")
        step.add(
            counts.selectExpr("window.start AS window_start", "sticker", "n"), batch_id
        )

    counts_schema = "window_start timestamp_ntz, sticker string, n bigint"
    prune_uncounted = BoardRules({"sticker": size}).without_uncounted
    with StatefulStep(
        lines.sparkSession, folder, counts_schema, sum_counts, publish
    ) as step:
        query = start_on_posts(lines, count_stickers, folder, live, prune_uncounted)
        return RunningJob([query], table.read, [step.query])


def stream_sliding_top_stickers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    prefix: str = STICKER_PREFIX,
    live: bool = False,
) -> DataFrame:
    """Publish the top stickers over a one-hour window that slides every 15 minutes."""
    lines = stream_feed(spark, source)
    return start_sliding_boards(
        lines, job_folder(spark, output), prefix=prefix, live=live
    ).wait()
