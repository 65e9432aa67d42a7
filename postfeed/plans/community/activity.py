"""Activity by author, topic and time. Posts are deduplicated, keeping the first delivery."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postfeed.functions.clock import MINUTE, week_start
from postfeed.functions.urls import STICKER_PREFIX
from postfeed.operators.deliveries import deduplicate_posts
from postfeed.operators.items import count_by, with_stickers
from postfeed.operators.joins import null_safe_join
from postfeed.operators.ordered import running_sum, scan
from postfeed.operators.sessions import events_to_spans, with_session
from postfeed.sources.scratch import materialize
from postfeed.sources.tables import read_archive


def build_author_profiles(
    archive: DataFrame, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """Compute each author's activity metrics, mean message length and most used hosted sticker."""
    with_length = archive.withColumn("length", F.length("message")).drop(
        "hour", "message"
    )
    posts = materialize(deduplicate_posts(with_length).drop("id"))
    activity = posts.groupBy("auteur").agg(
        F.expr("count(*) AS posts"),
        F.expr("count(DISTINCT topic) AS topics"),
        F.expr("count(DISTINCT to_date(received_at)) AS active_days"),
        F.expr("min(received_at) AS first_at"),
        F.expr("max(received_at) AS last_at"),
        F.expr("avg(length) AS mean_length"),
    )
    sticker_counts = count_by(with_stickers(posts, prefix), "auteur", "sticker")
    sticker_stats = sticker_counts.groupBy("auteur").agg(
        F.expr("sum(n) AS sticker_uses"),
        F.expr("min(struct(-n, sticker)).sticker AS favourite"),
    )
    return null_safe_join(activity, sticker_stats, ["auteur"], "left").fillna(
        {"sticker_uses": 0}
    )


def author_profiles(
    spark: SparkSession, source: str, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """Summarize every author's activity and favourite sticker."""
    return build_author_profiles(read_archive(spark, source), prefix)


def summarize_topics(archive: DataFrame) -> DataFrame:
    """Compute each topic's size, participants, lifetime and peak posts in a 1-hour sliding window.

    Each post emits +1 on arrival and -1 an hour later, so the peak is the maximum of a running sum.
    At equal timestamps, decrements are applied before increments.
    """
    posts = materialize(
        deduplicate_posts(archive).select("id", "topic", "auteur", "received_at")
    )
    topic_stats = posts.groupBy("topic").agg(
        F.expr("count(*) AS posts"),
        F.expr("count(DISTINCT auteur) AS authors"),
        F.expr("min_by(auteur, id) AS first_author"),
        F.expr("max_by(auteur, id) AS last_author"),
        F.expr("min(received_at) AS first_at"),
        F.expr("max(received_at) AS last_at"),
    )
    deltas = posts.selectExpr(
        "topic",
        "id",
        "stack(2, received_at, 1, received_at + INTERVAL 1 HOUR, -1) AS (at, move)",
    )
    window_counts = scan(
        deltas, ["topic"], ["at", "move", "id"], {"n": running_sum("move")}
    )
    peaks = window_counts.groupBy("topic").agg(F.expr("max(n) AS peak_hour_posts"))
    return null_safe_join(topic_stats, peaks, ["topic"])


def topic_summaries(spark: SparkSession, source: str) -> DataFrame:
    """Summarize every topic: size, participants, first and last author, and busiest hour."""
    return summarize_topics(read_archive(spark, source))


def rollup_by_weekday_and_hour(archive: DataFrame) -> DataFrame:
    """Count posts, authors and topics by weekday (1 is Monday) and hour; -1 marks subtotals."""
    posts = deduplicate_posts(
        archive.selectExpr("*", "size(stickers) > 0 AS has_stickers")
    )
    with_time_parts = posts.selectExpr(
        "*", "weekday(received_at) + 1 AS weekday", "hour(received_at) AS hour_of_day"
    )
    cube = with_time_parts.cube("weekday", "hour_of_day").agg(
        F.expr("count(*) AS posts"),
        F.expr("count(DISTINCT auteur) AS authors"),
        F.expr("count(DISTINCT topic) AS topics"),
        F.expr("count_if(has_stickers) AS with_stickers"),
    )
    return cube.fillna({"weekday": -1, "hour_of_day": -1})


def activity_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Count posts, authors and sticker use by weekday and hour of day, with all subtotals."""
    return rollup_by_weekday_and_hour(read_archive(spark, source))


def compute_cohort_retention(archive: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of authors grouped by the week of their first post."""
    posts = deduplicate_posts(archive).filter("auteur IS NOT NULL")
    author_weeks = posts.select(
        "auteur", week_start("received_at").alias("week")
    ).distinct()
    with_cohort = author_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("auteur"))
    )
    active_counts = materialize(count_by(with_cohort, "cohort_week", "week"))
    cohorts = active_counts.filter("week = cohort_week").selectExpr(
        "cohort_week", "n AS cohort_size"
    )
    week_spine = cohorts.withColumn(
        "last_week", active_counts.agg(F.max("week")).scalar()
    ).selectExpr(
        "*", "explode(sequence(cohort_week, last_week, INTERVAL 7 DAYS)) AS week"
    )
    return week_spine.join(active_counts, ["cohort_week", "week"], "left").selectExpr(
        "cohort_week",
        "int(datediff(week, cohort_week) / 7) AS weeks_later",
        "cohort_size",
        "coalesce(n, 0) AS active",
        "active / cohort_size AS retention",
    )


def author_retention(spark: SparkSession, source: str) -> DataFrame:
    """Measure retention for weekly cohorts of new authors."""
    return compute_cohort_retention(read_archive(spark, source))


def detect_floods(
    archive: DataFrame, gap_seconds: int = 10 * MINUTE, min_posts: int = 3
) -> DataFrame:
    """Find runs in which an author repeats a message with no gap longer than ``gap_seconds``.

    Posts are sessionized by author and message hash. The text is joined only for qualifying runs.
    """
    posts = deduplicate_posts(
        archive.selectExpr("*", "unhex(sha2(nullif(message, ''), 256)) AS text")
    )
    posts = posts.filter("auteur IS NOT NULL AND text IS NOT NULL")
    spans = events_to_spans(materialize(posts.drop("hour", "message", "stickers")), "*")
    runs = (
        with_session(spans, ["auteur", "text"], gap_seconds, min_weight=min_posts)
        .groupBy("auteur", "text", "started_at", "ended_at")
        .agg(
            F.expr("min(if(received_at = started_at, id, NULL)) AS first_id"),
            F.expr("count(*) AS posts"),
            F.expr("count(DISTINCT topic) AS topics"),
        )
    )
    messages = archive.selectExpr(
        "id AS first_id", "received_at AS started_at", "message"
    )
    floods = null_safe_join(messages, materialize(runs), ["first_id", "started_at"])
    columns = [
        "first_id",
        "auteur",
        "message",
        "started_at",
        "ended_at",
        "posts",
        "topics",
    ]
    return floods.select(columns).distinct()


def flood_runs(
    spark: SparkSession, source: str, gap_seconds: int = 10 * MINUTE, min_posts: int = 3
) -> DataFrame:
    """Find authors who repeatedly post the same message, which distorts the leaderboards."""
    return detect_floods(read_archive(spark, source), gap_seconds, min_posts)
