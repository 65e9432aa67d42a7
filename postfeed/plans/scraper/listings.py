"""Build and analyse the fetch queue from saved snapshots of the forum's front page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.functions.urls import FORUM_URL, thread_number
from postfeed.operators.ordered import lag_value, running_sum, scan
from postfeed.sources.pages import read_links
from postfeed.sources.scratch import materialize, write_table
from postfeed.sources.tables import read_table


def extract_topic_links(listings: DataFrame, base_url: str = FORUM_URL) -> DataFrame:
    """Extract each listing's topic links as absolute URLs. Failed fetches produce no rows."""
    url = F.concat(F.lit(base_url), "href").alias("url")
    return read_links(listings).select("fetch_id", "pos", "fetched_at", url)


def build_fetch_queue(listings: DataFrame, base_url: str = FORUM_URL) -> DataFrame:
    """Return all but each listing's first link (normally the pinned topic), keeping duplicates."""
    return extract_topic_links(listings, base_url).filter("pos > 0")


def page_links(
    spark: SparkSession, source: str, base_url: str = FORUM_URL
) -> DataFrame:
    """List all topic links in each saved listing, including the first, which is never queued."""
    return extract_topic_links(read_table(spark, source, "listing_pages"), base_url)


def listing_to_fetch_queue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    base_url: str = FORUM_URL,
) -> DataFrame:
    """Build and write the fetch queue of topic pages from the saved listings."""
    return write_table(
        build_fetch_queue(read_table(spark, source, "listing_pages"), base_url), output
    )


def deduplicate_links(queue: DataFrame) -> DataFrame:
    """Return one row per URL with its queue count, listing count and first and last listing time."""
    return queue.groupBy("url").agg(
        F.expr("count(*) AS times_queued"),
        F.expr("count(DISTINCT fetch_id) AS listings"),
        F.expr("min(fetched_at) AS first_listed_at"),
        F.expr("max(fetched_at) AS last_listed_at"),
    )


def topic_links_distinct(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the fetch queue by URL."""
    return deduplicate_links(
        build_fetch_queue(read_table(spark, source, "listing_pages"))
    )


def find_listing_runs(queue: DataFrame) -> DataFrame:
    """Find the runs of consecutive listings that link to each thread, numbered from 1 as ``stay``.

    Listings with no queued links are absent from the queue, so a failed fetch does not end a run.
    """
    links = materialize(queue.withColumn("thread", thread_number("url")).drop("url"))
    listings = links.filter("pos = 1").select("fetched_at", "fetch_id")
    numbered = scan(listings, [], listings.columns, {"number": running_sum(F.lit(1))})
    appearances = links.filter("thread IS NOT NULL").groupBy("thread", "fetch_id")
    appearances = materialize(
        appearances.agg(F.expr("min(pos) AS pos")).join(numbered, "fetch_id")
    )
    with_run_ids = scan(
        appearances,
        ["thread"],
        ["number"],
        {"shown_before": lag_value("number")},
        {"stay": running_sum(F.expr("int(NOT shown_before <=> number - 1)"))},
    )
    return with_run_ids.groupBy("thread", F.expr("int(stay) AS stay")).agg(
        F.expr("min(fetched_at) AS first_at"),
        F.expr("max(fetched_at) AS last_at"),
        F.expr("count(*) AS listings"),
        F.expr("min(pos) AS best_pos"),
    )


def front_page_stays(spark: SparkSession, source: str) -> DataFrame:
    """Measure each thread's continuous periods on the front page, where the scraper can see it."""
    return find_listing_runs(
        build_fetch_queue(read_table(spark, source, "listing_pages"))
    )
