"""Thread analytics from the poll log: post counts, renames, shared titles and deleted posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.functions.urls import thread_number
from postfeed.operators.bookmarks import POLL_ORDER
from postfeed.operators.components import connected_components
from postfeed.operators.items import BOARD_SIZES, count_by
from postfeed.operators.joins import null_safe_join, with_group_totals
from postfeed.operators.ordered import (
    lead_value,
    min_after,
    scan,
    build_version_history,
)
from postfeed.operators.ranking import last_per_key, top_overall
from postfeed.sources.scratch import materialize, write_table
from postfeed.sources.tables import read_table


def _with_thread(polls: DataFrame) -> DataFrame:
    return polls.withColumn("thread", thread_number("url")).filter("thread IS NOT NULL")


def build_title_history(polls: DataFrame) -> DataFrame:
    """Build each thread's title history (SCD Type 2) with poll counts and validity intervals.

    A rename splits the thread's counts and resets its bookmark. Reverting to an earlier title
    creates a new version.
    """
    history = build_version_history(_with_thread(polls), "thread", POLL_ORDER, "topic")
    return history.withColumnRenamed("n", "polls")


def topic_title_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each thread's title history with validity intervals."""
    return write_table(
        build_title_history(read_table(spark, source, "topic_polls")), output
    )


def find_thread_families(polls: DataFrame) -> DataFrame:
    """Find the connected components of threads linked by shared titles.

    ``family`` is the lowest thread number in the component. ``threads``, ``titles`` and ``polls``
    are totals for the whole component.
    """
    thread_titles = count_by(_with_thread(polls), "thread", "topic")
    # Link each title's threads to its lowest thread number to avoid generating all pairs.
    thread_titles = materialize(
        with_group_totals(thread_titles, ["topic"], anchor=F.min("thread"))
    )
    edges = thread_titles.filter("thread != anchor").selectExpr(
        "thread AS a", "anchor AS b"
    )
    joined = null_safe_join(
        thread_titles,
        connected_components(edges).toDF("thread", "root"),
        ["thread"],
        "left",
    )
    threads = joined.groupBy("thread", F.expr("coalesce(root, thread) AS family")).agg(
        F.expr("count_if(thread = anchor) AS anchored"), F.expr("sum(n) AS n")
    )
    return with_group_totals(
        threads,
        ["family"],
        threads=F.count("*"),
        titles=F.sum("anchored"),
        polls=F.sum("n"),
    ).drop("anchored", "n")


def topic_families(spark: SparkSession, source: str) -> DataFrame:
    """Group the threads whose counts and bookmarks collide because of shared titles."""
    return find_thread_families(read_table(spark, source, "topic_polls"))


def detect_deleted_posts(polls: DataFrame) -> DataFrame:
    """Find posts whose last occurrence on a page is followed by a complete poll of that page.

    Only a poll that parsed every block of a non-empty page confirms a deletion.
    """
    is_complete = F.expr("size(post_ids) > 0 AND post_ids = array_compact(post_ids)")
    window_exprs = {
        "gone_at": min_after(F.when(is_complete, F.col("polled_at"))),
        "next_ids": lead_value("post_ids"),
    }
    # Skip ids listed in the next poll (most of them): this is not their last occurrence.
    removed_ids_expr = (
        "explode(array_except(post_ids, coalesce(next_ids, array()))) AS id"
    )
    candidates = scan(polls, ["url"], POLL_ORDER, window_exprs).selectExpr(
        "*", removed_ids_expr
    )
    last_seen = last_per_key(
        candidates.filter("id IS NOT NULL"), ["url", "id"], POLL_ORDER
    )
    deleted = last_seen.filter("gone_at IS NOT NULL")
    return deleted.selectExpr(
        "url", "id", "topic", "polled_at AS last_seen_at", "gone_at"
    )


def vanished_posts(spark: SparkSession, source: str) -> DataFrame:
    """Detect deleted posts: those seen on a page and missing from it later."""
    return detect_deleted_posts(read_table(spark, source, "topic_polls"))


def build_thread_board(polls: DataFrame, size: int = BOARD_SIZES["topic"]) -> DataFrame:
    """Return the top threads by distinct ``posts``, with their latest title and title count."""
    thread_polls = _with_thread(polls)
    thread_posts = thread_polls.selectExpr("thread", "explode(post_ids) AS id").filter(
        "id IS NOT NULL"
    )
    counts = thread_posts.groupBy("thread").agg(F.expr("count(DISTINCT id) AS posts"))
    leaderboard = F.broadcast(top_overall(counts, [F.desc("posts"), "thread"], size))
    return (
        thread_polls.join(leaderboard, "thread")
        .groupBy("place", "thread", "posts")
        .agg(
            F.max_by("topic", F.struct(*POLL_ORDER)).alias("topic"),
            F.count_distinct("topic").alias("titles"),
        )
        .select("place", "thread", "topic", "posts", "titles")
    )


def top_threads(
    spark: SparkSession, source: str, size: int = BOARD_SIZES["topic"]
) -> DataFrame:
    """Rank threads rather than titles, so renames and shared titles do not distort the counts."""
    return build_thread_board(read_table(spark, source, "topic_polls"), size)
