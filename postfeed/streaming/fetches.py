"""Streaming jobs that queue links for fetching and match those links to page fetches.

A stream-stream join would pair every link to a hot URL with every fetch of that URL, and would not
emit the unmatched links at the end of the input. Instead, links and fetches are merged into one
sequence per URL, and each link is matched to the next fetch (a forward as-of join). Each stream
must be time-ordered, but they may advance at different rates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.functions.clock import MINUTE, micros_between, seconds
from postfeed.functions.urls import FORUM_URL
from postfeed.operators.ordered import min_after, scan
from postfeed.plans.scraper.listings import build_fetch_queue
from postfeed.sources.sinks import AppendTable, CompactingTable
from postfeed.sources.tables import stream_table
from postfeed.streaming.runner import (
    RunningJob,
    cached,
    job_folder,
    pin_settings,
    start_query,
)

_EVENT_SCHEMA = (
    "is_fetch boolean, url string, fetched_at timestamp_ntz, fetch_id bigint, pos int"
)
_OUTCOME_SCHEMA = (
    "listing_id bigint, pos int, url string, page_fetch_id bigint, wait_us bigint"
)
_OUTCOME_COLUMNS = ("fetch_id AS listing_id", "pos", "url", "page_fetch_id", "wait_us")


def start_fetch_queue(
    listings: DataFrame, folder: str, base_url: str = FORUM_URL, live: bool = False
) -> RunningJob:
    """Append the links from each incoming listing to ``queue`` for a fetcher to consume."""
    pin_settings(listings.sparkSession, folder, base_url=base_url)
    links = build_fetch_queue(listings, base_url)
    queue = AppendTable(listings.sparkSession, f"{folder}/queue", links.schema.toDDL())
    return RunningJob([start_query(links, queue.append, folder, live)], queue.read)


def stream_fetch_queue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    base_url: str = FORUM_URL,
    live: bool = False,
) -> DataFrame:
    """Queue topic pages for fetching as new listings are saved."""
    listings = stream_table(spark, source, "listing_pages")
    return start_fetch_queue(listings, job_folder(spark, output), base_url, live).wait()


def _match_links_to_fetches(events: DataFrame, timeout_seconds: int) -> DataFrame:
    """Match each link to the first fetch within the timeout, if any, and add ``decided_at``."""
    fetch = F.expr("if(is_fetch, struct(fetched_at, fetch_id), NULL)")
    order_by = ["fetched_at", "is_fetch", "fetch_id", "pos"]
    with_next_fetch = scan(events, ["url"], order_by, {"next": min_after(fetch)})
    deadline = F.col("fetched_at") + seconds(timeout_seconds)
    is_on_time = F.col("next.fetched_at") <= deadline
    return with_next_fetch.select(
        *events.columns,
        F.when(is_on_time, F.col("next.fetch_id")).alias("page_fetch_id"),
        F.when(is_on_time, micros_between("fetched_at", "next.fetched_at")).alias(
            "wait_us"
        ),
        F.least("next.fetched_at", deadline).alias("decided_at"),
    )


def _is_finalized(events: DataFrame) -> Column:
    """Return true for links whose outcome is final and fetches that no future link can match."""
    event_time = F.col("fetched_at")
    max_fetch_time = events.filter("is_fetch").agg(F.max(event_time)).scalar()
    max_link_time = events.filter("NOT is_fetch").agg(F.max(event_time)).scalar()
    is_fetch_expired = (event_time < max_fetch_time) & (event_time < max_link_time)
    return F.when(F.col("is_fetch"), is_fetch_expired).otherwise(
        F.col("decided_at") < max_fetch_time
    )


def start_link_match(
    listings: DataFrame,
    pages: DataFrame,
    folder: str,
    timeout_seconds: int = 5 * MINUTE,
    live: bool = False,
) -> RunningJob:
    """Match each queued link to the first successful fetch of its URL within the timeout.

    Links and fetches are buffered in ``waiting``. On each full compaction of that table, links move
    to ``outcomes`` if the page stream has advanced past their ``decided_at``, and fetches that no
    future listing can match are evicted. The job's result includes provisional outcomes for the
    pending links.
    """
    spark = listings.sparkSession
    pin_settings(spark, folder, patience_seconds=timeout_seconds)
    outcomes_table = AppendTable(spark, f"{folder}/outcomes", _OUTCOME_SCHEMA)
    pending_table = CompactingTable(
        spark,
        f"{folder}/waiting",
        f"{_EVENT_SCHEMA}, page_fetch_id bigint, wait_us bigint",
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        compaction = pending_table.intake_of(batch_id)
        links = build_fetch_queue(batch.filter("NOT is_fetch").drop("is_fetch"))
        fetches = batch.filter("is_fetch").drop("html").withColumn("pos", F.lit(0))
        new_events = links.withColumn("is_fetch", F.lit(False)).unionByName(fetches)
        combined = new_events.unionByName(compaction.rows.select(new_events.columns))
        if not compaction.is_all:
            pending_table.write(combined.hint("rebalance"), compaction)
            return
        with cached(combined) as events:
            matched = _match_links_to_fetches(events, timeout_seconds).withColumn(
                "done", _is_finalized(events)
            )
            with cached(matched.drop("decided_at")) as rows:
                finalized_links = rows.filter("done AND NOT is_fetch").selectExpr(
                    *_OUTCOME_COLUMNS
                )
                outcomes_table.append_any(finalized_links, batch_id)
                pending_table.write(
                    rows.filter("done IS NOT TRUE").drop("done"), compaction
                )

    def recompute_matches(rows: DataFrame) -> DataFrame:
        return _match_links_to_fetches(
            rows.drop("page_fetch_id", "wait_us"), timeout_seconds
        )

    def read_result() -> DataFrame:
        pending_links = (
            pending_table.read(recompute_matches)
            .filter("NOT is_fetch")
            .selectExpr(*_OUTCOME_COLUMNS)
        )
        return outcomes_table.read().union(pending_links)

    successful_fetches = (
        pages.filter("html IS NOT NULL")
        .drop("html")
        .withColumn("is_fetch", F.lit(True))
    )
    stream = listings.withColumn("is_fetch", F.lit(False)).unionByName(
        successful_fetches, True
    )
    return RunningJob(
        [start_query(stream, write_batch, folder, live, "fetched_at")], read_result
    )


def stream_link_fetch_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    timeout_seconds: int = 5 * MINUTE,
    live: bool = False,
) -> DataFrame:
    """Match queued links to fetched pages to identify links that were not fetched in time."""
    listings = stream_table(spark, source, "listing_pages", ordered=True)
    pages = stream_table(spark, source, "topic_pages", ordered=True)
    folder = job_folder(spark, output)
    return start_link_match(listings, pages, folder, timeout_seconds, live).wait()
