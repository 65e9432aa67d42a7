"""Simulate alternative bookmark policies on the same poll log.

The scraper keeps one bookmark per title and advances it to a page's last post. Under that policy,
shared titles cause lost posts, while renames and unparseable final blocks cause duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.functions.urls import thread_number
from postfeed.operators.bookmarks import POLL_ORDER, polls_to_visits
from postfeed.operators.ordered import max_before, scan
from postfeed.sources.tables import read_table


def compare_policies(polls: DataFrame) -> DataFrame:
    """Replay the polls under six bookmark policies, starting from an empty store.

    Each policy keys bookmarks by title, thread or URL (``kept_per``) and advances them to a page's
    last or highest id (``moves_to``). ``listed`` counts distinct posts and ``lost`` those never
    sent; ``sent`` counts deliveries and ``repeats`` the duplicates among them. A URL without a
    thread number is treated as its own thread.
    """
    thread_key = F.coalesce(thread_number("url").cast("string"), "url")
    visits = polls_to_visits(polls.withColumn("thread", thread_key)).selectExpr(
        "stack(3, 'title', topic, 'thread', thread, 'url', url) AS (kept_per, key)",
        *POLL_ORDER,
        "post_ids",
        "final_id",
    )
    window_exprs = {
        "last": max_before("final_id"),
        "highest": max_before(F.array_max("post_ids")),
    }
    bookmarked_visits = scan(
        visits, ["kept_per", "key"], POLL_ORDER, window_exprs
    ).selectExpr(
        "kept_per",
        "post_ids",
        "stack(2, 'last', last, 'highest', highest) AS (moves_to, bookmark)",
    )
    send_counts = (
        bookmarked_visits.withColumn("id", F.explode("post_ids"))
        .filter("id IS NOT NULL")
        .groupBy("kept_per", "moves_to", "id")
        .agg(F.expr("count_if(id > coalesce(bookmark, 0)) AS n"))
    )
    return send_counts.groupBy("kept_per", "moves_to").agg(
        F.expr("count(*) AS listed"),
        F.expr("count_if(n = 0) AS lost"),
        F.expr("sum(n) AS sent"),
        F.expr("sum(greatest(n - 1, 0)) AS repeats"),
    )


def bookmark_policies(spark: SparkSession, source: str) -> DataFrame:
    """Compare bookmark policies by how many posts each would lose or duplicate."""
    return compare_policies(read_table(spark, source, "topic_polls"))
