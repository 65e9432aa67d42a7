"""Estimates from mergeable sketches. Tasks shuffle fixed-size summaries instead of raw values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postfeed.functions.urls import STICKER_PREFIX
from postfeed.operators.items import (
    BOARD_SIZES,
    BoardRules,
    count_by,
    explode_items,
    with_stickers,
)
from postfeed.sources.scratch import write_table
from postfeed.sources.tables import read_archive

# 2^14 entries per sketch give a standard error below 1%.
_SKETCH_BITS = 14


def build_daily_sketches(archive: DataFrame, prefix: str = STICKER_PREFIX) -> DataFrame:
    """Build one HyperLogLog ``sketch`` (at most 16 kB) of the distinct items per day and kind."""
    posts = archive.withColumn("day", F.to_date("received_at"))
    items = explode_items(posts, BoardRules(prefix=prefix))
    # Hash first: sketches skip nulls and empty strings, but both count as items.
    sketch = F.hll_sketch_agg(F.xxhash64("item"), _SKETCH_BITS)
    return items.groupBy("day", "kind").agg(sketch.alias("sketch"))


def estimate_distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge daily sketches to estimate distinct items per kind over an inclusive date range."""
    in_range = sketches.filter(F.col("day").between(start_date, end_date))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return in_range.groupBy("kind").agg(estimate.alias("estimate"))


def estimate_cumulative_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct item counts per kind from the daily sketches."""
    window = Window.partitionBy("kind").orderBy("day")
    return sketches.select(
        "day",
        "kind",
        F.hll_sketch_estimate("sketch").alias("day_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            "total_estimate"
        ),
    )


def approx_distinct_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    prefix: str = STICKER_PREFIX,
) -> DataFrame:
    """Write daily sketches and estimate distinct item counts, for sizing leaderboard state."""
    return estimate_cumulative_distinct(
        write_table(build_daily_sketches(read_archive(spark, source), prefix), output)
    )


def estimate_length_quantiles(archive: DataFrame) -> DataFrame:
    """Estimate daily p50, p90 and p99 message length, with a rank error of at most 0.05%."""
    lengths = archive.filter("message IS NOT NULL").selectExpr(
        "to_date(received_at) AS day", "length(message) AS length"
    )
    daily_stats = lengths.groupBy("day").agg(
        F.expr("count(*) AS messages"),
        F.expr("approx_percentile(length, array(0.5, 0.9, 0.99), 2000) AS at"),
        F.expr("max(length) AS longest"),
    )
    quantiles = ["at[0] AS p50", "at[1] AS p90", "at[2] AS p99"]
    return daily_stats.selectExpr("day", "messages", *quantiles, "longest")


def approx_message_length_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily message length quantiles for the archive."""
    return estimate_length_quantiles(read_archive(spark, source))


def estimate_audience_overlap(
    archive: DataFrame, size: int = BOARD_SIZES["sticker"], prefix: str = STICKER_PREFIX
) -> DataFrame:
    """Estimate author union and intersection sizes for each pair of the top ``size`` stickers."""
    sticker_uses = with_stickers(archive, prefix)
    top_stickers = (
        count_by(sticker_uses, "sticker").orderBy(F.desc("n"), "sticker").limit(size)
    )
    author_hash = F.when(F.col("auteur").isNotNull(), F.xxhash64("auteur"))
    sketches = (
        sticker_uses.join(F.broadcast(top_stickers), "sticker")
        .groupBy("sticker")
        .agg(F.theta_sketch_agg(author_hash, _SKETCH_BITS).alias("authors"))
    )
    # With one sketch per top sticker, the list and its pairs are bounded regardless of input size.
    board = sketches.agg(
        F.expr("sort_array(collect_list(struct(sticker, authors))) AS board")
    )
    pairs = board.selectExpr("board", "posexplode(board) AS (at, a)").selectExpr(
        "a", "explode(slice(board, at + 2, size(board))) AS b"
    )
    return pairs.selectExpr(
        "a.sticker AS sticker_a",
        "b.sticker AS sticker_b",
        f"theta_sketch_estimate(theta_union(a.authors, b.authors, {_SKETCH_BITS}))"
        " AS either_estimate",
        "least(theta_sketch_estimate(theta_intersection(a.authors, b.authors)), either_estimate)"
        " AS both_estimate",
    )


def approx_audience_overlap(
    spark: SparkSession, source: str, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """Estimate the number of authors shared by each pair of stickers on the leaderboard."""
    return estimate_audience_overlap(read_archive(spark, source), prefix=prefix)
