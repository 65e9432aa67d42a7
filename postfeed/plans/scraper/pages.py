"""Extract and analyse the contents of saved topic pages, before bookmark filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.functions.urls import (
    STICKER_PREFIX,
    is_hosted,
    page_number,
    thread_number,
)
from postfeed.operators.ordered import lead_value, max_before, scan
from postfeed.operators.ranking import first_per_key
from postfeed.sources.pages import select_parse_failures, read_blocks, read_titles
from postfeed.sources.scratch import materialize, write_table
from postfeed.sources.tables import POST_FIELDS, read_table


def extract_posts(pages: DataFrame) -> DataFrame:
    """Extract every parseable post block, without deduplicating posts across fetches."""
    return read_blocks(pages).filter("reason IS NULL")


def extract_first_seen_posts(pages: DataFrame) -> DataFrame:
    """Return the earliest fetched version of each post."""
    return first_per_key(
        extract_posts(pages), ["id"], ["fetched_at", "fetch_id", "pos"]
    )


def pages_to_posts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the posts from the saved topic pages, skipping those that fail to parse."""
    pages = read_table(spark, source, "topic_pages")
    return extract_posts(pages).select("fetch_id", "pos", *POST_FIELDS)


def page_failures(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write unparseable pages and post blocks to a quarantine table with their failure reasons."""
    return write_table(
        select_parse_failures(read_blocks(read_table(spark, source, "topic_pages"))),
        output,
    )


def compute_quoted_shares(pages: DataFrame, prefix: str = STICKER_PREFIX) -> DataFrame:
    """Compute each hosted sticker's ``uses`` in deduplicated posts and the share in quoted text."""
    entries = extract_first_seen_posts(pages).selectExpr(
        "inline(arrays_zip(stickers, quoted))"
    )
    return (
        entries.filter(is_hosted("stickers", prefix))
        .groupBy(F.expr("stickers AS sticker"))
        .agg(F.expr("count(*) AS uses"), F.expr("count_if(quoted) AS quoted"))
        .selectExpr("*", "quoted / uses AS quoted_share")
    )


def quoted_sticker_share(
    spark: SparkSession, source: str, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """Measure the share of each sticker's uses that comes from quoted posts."""
    return compute_quoted_shares(read_table(spark, source, "topic_pages"), prefix)


def find_page_gaps(pages: DataFrame) -> DataFrame:
    """Find the inclusive page ranges in each thread that have no parseable saved copy.

    Ranges extend up to the highest page attempted. A fetch that timed out or returned a page with
    no title counts as missing. ``left_at`` is the last fetch of the page before the range, and
    ``resumed_at`` the first fetch of the page after it; either is null if there is no such page.
    """
    saved_at_expr = "if(topic IS NULL, NULL, fetched_at)"
    attempted_pages = (
        read_titles(pages)
        .groupBy(thread_number("url").alias("thread"), page_number("url").alias("page"))
        .agg(
            F.expr(f"min({saved_at_expr}) AS first_at"),
            F.expr(f"max({saved_at_expr}) AS last_at"),
        )
        .filter("page IS NOT NULL")
    )
    saved_page = F.expr("if(last_at IS NULL, NULL, struct(page, last_at))")
    window_exprs = {"before": max_before(saved_page), "next_page": lead_value("page")}
    with_neighbours = scan(
        materialize(attempted_pages), ["thread"], ["page"], window_exprs
    )
    ranges = with_neighbours.filter(
        "first_at IS NOT NULL OR next_page IS NULL"
    ).selectExpr(
        "thread",
        "coalesce(before.page, 0) + 1 AS from_page",
        "page - int(first_at IS NOT NULL) AS to_page",
        "before.last_at AS left_at",
        "first_at AS resumed_at",
    )
    return ranges.filter("from_page <= to_page")


def skipped_pages(spark: SparkSession, source: str) -> DataFrame:
    """Find the pages to backfill, since a listing links only to a thread's last page."""
    return find_page_gaps(read_table(spark, source, "topic_pages"))
