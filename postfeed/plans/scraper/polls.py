"""Replay the poll log against the bookmarks to find sent posts, lost posts and crawl yield."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.functions.clock import HOUR, floor_time
from postfeed.operators.bookmarks import (
    POLL_ORDER,
    BookmarkStore,
    polls_to_visits,
    select_sent_entries,
    with_bookmark,
)
from postfeed.operators.joins import null_safe_join
from postfeed.operators.ordered import min_before, lag_value
from postfeed.operators.ranking import first_per_key
from postfeed.sources.scratch import materialize, scratch_path
from postfeed.sources.tables import read_table


def _read_polls_and_bookmarks(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source, "topic_polls"), read_table(
        spark, source, "bookmarks"
    )


def posts_since_bookmark(spark: SparkSession, source: str) -> DataFrame:
    """Replay the poll log against the bookmarks to find which posts each poll sends."""
    return select_sent_entries(*_read_polls_and_bookmarks(spark, source))


def advance_bookmark_store(store: BookmarkStore, polls: DataFrame) -> DataFrame:
    """Apply polls to the store and return every bookmark with its ``previous_id`` and ``change``."""
    current = store.read()
    store.advance(polls_to_visits(polls), current)
    previous = current.withColumnRenamed("last_id", "previous_id")
    change_expr = """
        CASE WHEN previous_id IS NULL THEN 'inserted'
             WHEN last_id > previous_id THEN 'updated'
             ELSE 'kept' END AS change"""
    return store.read().join(previous, "topic", "left").selectExpr("*", change_expr)


def bookmark_upsert(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Upsert bookmarks from the poll log into the persisted bookmark store."""
    polls, bookmarks = _read_polls_and_bookmarks(spark, source)
    path = store or scratch_path(spark, "bookmarks")
    return advance_bookmark_store(BookmarkStore(spark, path, bookmarks), polls)


def find_lost_posts(polls: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Find new posts that appear in a title's polls but are never sent by any poll.

    ``poll_id`` is the first poll to list the post under that title, by which time ``bookmark`` had
    already passed it. ``blocking_poll_id`` is the poll that advanced the bookmark that far, and
    ``other_url`` indicates whether it fetched a different page.
    """
    # The minimum of this struct identifies the first poll to reach the highest final id.
    blocker_key = F.expr(
        "if(final_id IS NULL, NULL, struct(~final_id, polled_at, poll_id, url))"
    )
    window_exprs = {
        "blocker": min_before(blocker_key),
        "ids_before": lag_value("post_ids"),
    }
    entries = with_bookmark(
        polls_to_visits(polls), bookmarks, POLL_ORDER, **window_exprs
    ).selectExpr(
        "topic",
        # Skip ids listed in the previous poll (most of them): this is not their first occurrence.
        "explode(array_except(post_ids, coalesce(ids_before, array()))) AS id",
        *POLL_ORDER,
        "stored_id",
        "bookmark",
        "blocker.poll_id AS blocking_poll_id",
        "blocker.url != url AS other_url",
    )
    new_entries = entries.filter("id > stored_id").drop("stored_id")
    # Bookmarks never decrease, so a post skipped when first listed under a title stays skipped.
    first_seen = materialize(
        first_per_key(new_entries, ["topic", "id"], POLL_ORDER).drop("polled_at")
    )
    sent_ids = first_seen.filter("id > bookmark").select("id").distinct()
    return null_safe_join(
        first_seen.filter("id <= bookmark"), sent_ids, ["id"], "left_anti"
    )


def bookmark_lost_posts(spark: SparkSession, source: str) -> DataFrame:
    """Find the new posts that the bookmark policy drops, e.g. when two threads share a title."""
    return find_lost_posts(*_read_polls_and_bookmarks(spark, source))


def compute_hourly_yield(polls: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Count polls and their total, unparseable (``failed``) and ``sent`` entries per hour.

    An idle poll sends no posts. A stuck poll ends in an unparseable block, so it does not advance
    the bookmark.
    """
    bookmarked_visits = with_bookmark(
        polls_to_visits(polls), bookmarks, POLL_ORDER
    ).selectExpr("*", "size(filter(post_ids, id -> id > bookmark)) AS sent")
    return bookmarked_visits.groupBy(
        floor_time("polled_at", HOUR).alias("hour_start")
    ).agg(
        F.expr("count(*) AS polls"),
        F.expr("count_if(sent = 0) AS idle_polls"),
        F.expr("count_if(size(post_ids) > 0 AND final_id IS NULL) AS stuck_polls"),
        F.expr("sum(size(post_ids)) AS entries"),
        F.expr("sum(size(post_ids) - size(array_compact(post_ids))) AS failed"),
        F.expr("sum(sent) AS sent"),
    )


def crawl_yield(spark: SparkSession, source: str) -> DataFrame:
    """Report the scraper's hourly polling volume and the number of posts it sent."""
    return compute_hourly_yield(*_read_polls_and_bookmarks(spark, source))
