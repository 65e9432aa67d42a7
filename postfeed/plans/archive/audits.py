"""Data quality audits for the feed: duplicates, missing posts and latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.functions.clock import MINUTE, posted_time, tick
from postfeed.operators.bookmarks import POLL_ORDER
from postfeed.operators.deliveries import deduplicate_posts, find_duplicate_deliveries
from postfeed.operators.items import count_by
from postfeed.operators.joins import null_safe_join
from postfeed.operators.ordered import running_sum, scan, build_version_history
from postfeed.sources.scratch import materialize
from postfeed.sources.tables import read_archive, read_table


def find_duplicate_posts(archive: DataFrame) -> DataFrame:
    """Return each duplicated post's copy count, distinct value counts and likely ``cause``."""
    duplicates = find_duplicate_deliveries(archive)
    duplicate_stats = duplicates.groupBy("id").agg(
        F.expr("count(*) AS copies"),
        F.expr("count(DISTINCT received_at) AS deliveries"),
        F.expr("min(received_at) AS first_at"),
        F.expr("max(received_at) AS last_at"),
        F.expr("count(DISTINCT topic) AS titles"),
        F.expr("count(DISTINCT message) AS messages"),
    )
    cause_expr = """
        CASE WHEN deliveries = 1 THEN 'stored_twice'
             WHEN titles > 1 THEN 'renamed'
             WHEN messages > 1 THEN 'edited'
             ELSE 'resent' END AS cause"""
    return duplicate_stats.selectExpr("*", cause_expr)


def duplicate_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the posts archived more than once and how their copies differ."""
    return find_duplicate_posts(read_archive(spark, source))


def build_edit_history(archive: DataFrame) -> DataFrame:
    """Return the version history of each post whose message changed between deliveries.

    Deliveries with a null message are ignored, and exact duplicates are counted once.
    """
    messages = archive.filter("message IS NOT NULL").select(
        "id", "received_at", "message"
    )
    duplicates = materialize(find_duplicate_deliveries(messages).distinct())
    history = build_version_history(duplicates, "id", ["received_at"], "message")
    return history.filter("version > 1 OR valid_to IS NOT NULL").withColumnRenamed(
        "n", "deliveries"
    )


def post_edit_history(spark: SparkSession, source: str) -> DataFrame:
    """Build the version history of posts that were edited between deliveries."""
    return build_edit_history(read_archive(spark, source))


def find_missing_posts(polls: DataFrame, archive: DataFrame) -> DataFrame:
    """Return each polled post id missing from the archive, with its first poll and poll count."""
    id_expr = "explode(array_distinct(post_ids)) AS id"
    polled_ids = polls.selectExpr(id_expr, *POLL_ORDER).filter("id IS NOT NULL")
    # Join titles and URLs last to avoid shuffling them with every exploded id.
    missing = (
        null_safe_join(polled_ids, archive.select("id").distinct(), ["id"], "left_anti")
        .groupBy("id")
        .agg(
            F.min_by("poll_id", F.struct(*POLL_ORDER)).alias("poll_id"),
            F.count("*").alias("n"),
        )
    )
    enriched = null_safe_join(missing, polls, ["poll_id"])
    return enriched.selectExpr(
        "id", "topic", "url", "polled_at AS first_seen_at", "n AS polls"
    )


def gap_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the posts seen by a scraper but missing from the archive."""
    return find_missing_posts(
        read_table(spark, source, "topic_polls"), read_archive(spark, source)
    )


def compute_daily_latency(
    archive: DataFrame, late_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Compute exact daily p50, p99 and max latency from posting to first delivery, in seconds.

    Percentiles are derived from a latency histogram to avoid sorting each day's posts.
    """
    posts = deduplicate_posts(archive.withColumn("posted_at", posted_time("hour")))
    lag = (tick("received_at", 1) - tick("posted_at", 1)).alias("lag")
    histogram = materialize(count_by(posts, F.to_date("received_at").alias("day"), lag))
    valid_count = F.expr("if(lag IS NULL, 0, n)")
    ranked = scan(histogram, ["day"], ["lag"], {"rank": running_sum(valid_count)})
    totals = histogram.groupBy("day").agg(F.sum(valid_count).alias("readable"))
    return (
        null_safe_join(ranked, totals, ["day"])
        .groupBy("day")
        .agg(
            F.expr("sum(n) AS posts"),
            F.expr("sum(if(lag IS NULL, n, 0)) AS unreadable"),
            F.expr("sum(if(lag < 0, n, 0)) AS early"),
            F.expr(f"sum(if(lag > {int(late_seconds)}, n, 0)) AS late"),
            F.expr("min(if(2 * rank >= readable, lag, NULL)) AS p50_s"),
            F.expr("min(if(100 * rank >= 99 * readable, lag, NULL)) AS p99_s"),
            F.expr("max(lag) AS max_s"),
        )
    )


def feed_latency(
    spark: SparkSession, source: str, late_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Measure daily delivery latency from the forum to the receiver."""
    return compute_daily_latency(read_archive(spark, source), late_seconds)
