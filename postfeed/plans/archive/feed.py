"""Batch jobs for the JSON-lines feed: log parsing, export and outage detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.functions.clock import MINUTE, seconds, tick
from postfeed.operators.joins import null_safe_join
from postfeed.operators.ordered import lag_value, scan
from postfeed.sources.feed import (
    accepted,
    decode_lines,
    encode_line,
    select_rejected_lines,
)
from postfeed.sources.scratch import materialize, scratch_path, write_table
from postfeed.sources.tables import POST_FIELDS, read_archive, read_table


def posts_parse(spark: SparkSession, source: str) -> DataFrame:
    """Decode a log of feed lines into typed posts, one per valid line."""
    return accepted(decode_lines(read_table(spark, source, "feed_lines")))


def feed_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write invalid feed lines and their rejection reasons for repair and replay."""
    return write_table(
        select_rejected_lines(decode_lines(read_table(spark, source, "feed_lines"))),
        output,
    )


def write_lines(posts: DataFrame, path: str) -> None:
    """Write posts to a new folder of JSON-lines files in the feed's format."""
    posts.select(encode_line()).write.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_lines`` output as posts with their raw ``line``. All 64-bit ids round-trip."""
    decoded = decode_lines(spark.read.text(path).selectExpr("value AS line"))
    return decoded.select(*POST_FIELDS, "line")


def posts_export_json(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the archive as JSON lines that a receiver can replay, and read them back."""
    path = output or scratch_path(spark, "export")
    write_lines(read_archive(spark, source), path)
    return read_lines(spark, path)


def detect_outages(
    lines: DataFrame, gap_seconds: int = 5 * MINUTE, burst_seconds: int = MINUTE
) -> DataFrame:
    """Find arrival gaps longer than ``gap_seconds`` and count the lines in the burst after each.

    Both valid and invalid lines count as arrivals. Such a gap cannot fit inside a time bucket of
    ``gap_seconds``, so only the first and last arrival of each bucket need to be sorted.
    """
    arrivals = lines.select(
        "received_at", tick("received_at", gap_seconds).alias("slot")
    )
    buckets = arrivals.groupBy("slot").agg(
        F.expr("min(received_at) AS resumed_at"), F.expr("max(received_at) AS last_at")
    )
    lagged = scan(
        materialize(buckets), [], ["slot"], {"silent_from": lag_value("last_at")}
    )
    outages = lagged.filter(
        F.col("resumed_at") > F.col("silent_from") + seconds(gap_seconds)
    )

    burst_end = F.col("resumed_at") + seconds(burst_seconds)
    burst_buckets = F.explode(F.sequence("slot", tick(burst_end, gap_seconds))).alias(
        "slot"
    )
    candidates = null_safe_join(
        arrivals, outages.select("silent_from", "resumed_at", burst_buckets), ["slot"]
    )
    return (
        candidates.filter("received_at >= resumed_at")
        .filter(F.col("received_at") < burst_end)
        .groupBy("silent_from", "resumed_at")
        .agg(
            F.expr("(resumed_at - silent_from) DIV INTERVAL 1 SECOND AS seconds"),
            F.expr("count(*) AS burst"),
        )
    )


def feed_outages(
    spark: SparkSession, source: str, silence_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Detect feed outages and measure the burst of lines received after each."""
    lines = read_table(spark, source, "feed_lines", parsed=False)
    return detect_outages(lines, silence_seconds)
