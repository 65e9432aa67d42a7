"""Streaming scraper that filters incoming polls or pages by bookmark and writes the feed.

Each batch records its output before advancing the bookmarks. On replay, the recorded output is left
unchanged and advancing a bookmark is idempotent, so stopping at any point neither loses nor
duplicates posts. Batches must arrive in time order; row order within a batch does not matter.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postfeed.functions.urls import STICKER_PREFIX
from postfeed.operators.bookmarks import (
    BookmarkStore,
    pages_to_visits,
    polls_to_visits,
    select_sent_entries,
    select_sent_posts,
)
from postfeed.operators.items import DEFAULT_RULES, BoardRules
from postfeed.sources.feed import accepted, decode_lines, encode_line
from postfeed.sources.pages import FAILURE_SCHEMA, select_parse_failures, read_blocks
from postfeed.sources.sinks import AppendTable
from postfeed.sources.tables import POST_SCHEMA, read_table, stream_table
from postfeed.streaming.backlog import BatchWriter
from postfeed.streaming.boards import start_boards_on
from postfeed.streaming.runner import RunningJob, cached, job_folder, start_query


def _open_store(
    spark: SparkSession, source: str, folder: str, store: str | None
) -> BookmarkStore:
    initial_bookmarks = read_table(spark, source, "bookmarks")
    return BookmarkStore(spark, store or f"{folder}/bookmarks", initial_bookmarks)


def start_poll_filter(
    polls: DataFrame, store: BookmarkStore, folder: str, live: bool = False
) -> RunningJob:
    """Append each incoming poll's new entries to ``sent`` and advance the bookmarks."""
    schema = "poll_id bigint, pos int, topic string, id bigint"
    sent_table = AppendTable(polls.sparkSession, f"{folder}/sent", schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as new_polls, cached(store.read_for(new_polls)) as bookmarks:
            sent_table.append(
                select_sent_entries(new_polls, bookmarks).drop("bookmark"), batch_id
            )
            store.advance(polls_to_visits(new_polls), bookmarks)

    return RunningJob(
        [start_query(polls.drop("url"), write_batch, folder, live, "polled_at")],
        sent_table.read,
    )


def stream_posts_since_bookmark(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    store: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Drop already sent posts from a stream of polls, keeping one bookmark per topic."""
    folder = job_folder(spark, output)
    polls = stream_table(spark, source, "topic_polls", ordered=True)
    return start_poll_filter(
        polls, _open_store(spark, source, folder, store), folder, live
    ).wait()


def _select_page_metadata(blocks: DataFrame) -> DataFrame:
    """Select the metadata needed by ``select_parse_failures`` and ``pages_to_visits``.

    The result has about one row per page and no post content.
    """
    last_or_failed_blocks = blocks.filter("is_last OR reason IS NOT NULL")
    return last_or_failed_blocks.drop("hour", "auteur", "message", "stickers", "quoted")


def start_scraper(
    pages: DataFrame,
    store: BookmarkStore,
    folder: str,
    live: bool = False,
    on_posts: BatchWriter | None = None,
) -> RunningJob:
    """Parse incoming pages, write posts past the bookmarks to the feed and advance the bookmarks.

    ``feed`` holds the JSON lines, ``sent`` holds the same posts with their source page, and
    ``failures`` holds the pages and blocks that could not be parsed. ``on_posts`` is called with
    each batch's posts as read back from the feed.
    """
    spark = pages.sparkSession
    sent_table = AppendTable(
        spark, f"{folder}/sent", f"fetch_id bigint, pos int, {POST_SCHEMA}"
    )
    feed_table = AppendTable(spark, f"{folder}/feed", "line string", "text")
    failures_table = AppendTable(spark, f"{folder}/failures", FAILURE_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Cache metadata separately: bookmark filtering takes several passes, and an on-disk cache
        # is always read in full.
        with cached(read_blocks(batch)) as blocks, cached(
            _select_page_metadata(blocks)
        ) as metadata:
            observation = Observation()
            topic_count = F.approx_count_distinct("topic").alias("titles")
            failures_table.append_any(
                select_parse_failures(metadata.observe(observation, topic_count)),
                batch_id,
            )
            visits = pages_to_visits(metadata)
            with cached(store.read_for(visits, observation.get["titles"])) as bookmarks:
                sent_table.append(
                    select_sent_posts(blocks, bookmarks, visits), batch_id
                )
                feed_table.append(
                    sent_table.read(batch_id).select(encode_line()), batch_id
                )
                store.advance(visits, bookmarks)
        if on_posts:
            on_posts(accepted(decode_lines(feed_table.read(batch_id))), batch_id)

    return RunningJob(
        [start_query(pages, write_batch, folder, live, "fetched_at")], sent_table.read
    )


def scrape_to_feed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    store: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Incrementally parse saved topic pages and write new posts to the feed."""
    folder = job_folder(spark, output)
    pages = stream_table(spark, source, "topic_pages", ordered=True)
    return start_scraper(
        pages, _open_store(spark, source, folder, store), folder, live
    ).wait()


def start_pages_to_boards(
    pages: DataFrame,
    store: BookmarkStore,
    folder: str,
    rules: BoardRules = DEFAULT_RULES,
    live: bool = False,
) -> RunningJob:
    """Run the scraper in ``scraper`` and the leaderboards in ``receiver``, connected by the feed.

    The leaderboards count exactly the lines written to the feed, so the two are consistent once a
    stopped job resumes.
    """

    def start_posts_query(on_posts: BatchWriter) -> StreamingQuery:
        return start_scraper(pages, store, f"{folder}/scraper", live, on_posts).queries[
            0
        ]

    return start_boards_on(
        pages.sparkSession, start_posts_query, f"{folder}/receiver", rules
    )


def stream_pages_to_boards(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    store: str | None = None,
    prefix: str = STICKER_PREFIX,
    live: bool = False,
) -> DataFrame:
    """Run the end-to-end pipeline: topic pages, bookmarks, JSON feed and the four leaderboards."""
    folder = job_folder(spark, output)
    pages = stream_table(spark, source, "topic_pages", ordered=True)
    bookmark_store = _open_store(spark, source, folder, store)
    return start_pages_to_boards(
        pages, bookmark_store, folder, BoardRules(prefix=prefix), live
    ).wait()
