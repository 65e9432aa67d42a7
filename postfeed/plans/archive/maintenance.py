"""Incremental archive updates. Each job maintains its own copy and writes only changed rows."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postfeed.plans.scraper.pages import extract_first_seen_posts
from postfeed.session import fits_broadcast
from postfeed.sources.feed import (
    QUARANTINE_SCHEMA,
    accepted,
    decode_lines,
    select_rejected_lines,
    clear_valid_raw_lines,
)
from postfeed.sources.scratch import materialize, scratch_path
from postfeed.sources.sinks import AppendTable, UpsertTable
from postfeed.sources.tables import POST_FIELDS, SCHEMAS, read_archive, read_table

_CONTENT_COLUMNS = POST_FIELDS[1:]
_DELIVERY_COLUMNS = (*_CONTENT_COLUMNS, "received_at", "line_id")


class MergedArchive:
    """The current state of every post, with a quarantine table for rejected feed lines.

    The latest delivery of each post is kept. Ties prefer the feed over the archive, then the higher
    line id. ``change`` records the merge outcome for the post: inserted, updated or kept.
    """

    def __init__(self, spark: SparkSession, path: str, archive: DataFrame):
        """Open the table at ``path``, seeding it from ``archive`` if it is new."""
        metadata_ddl = "line_id bigint, first_received_at timestamp_ntz, change string"
        schema = f"{SCHEMAS['forum_posts']}, {metadata_ddl}"
        self._posts = UpsertTable(spark, f"{path}/posts", schema, ["id"])
        self.quarantine = UpsertTable(
            spark, f"{path}/quarantine", QUARANTINE_SCHEMA, ["line_id"]
        )
        latest = _get_latest_deliveries(archive, "received_at")
        self._posts.seed(
            latest.selectExpr("*", "bigint(NULL) AS line_id", "'kept' AS change")
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert the posts from feed ``lines`` in a single batch. The merge is idempotent."""
        observation = Observation()
        start_metric = F.expr("string(min(received_at)) AS start")
        decoded = materialize(
            clear_valid_raw_lines(decode_lines(lines)).observe(
                observation, start_metric
            )
        )
        self.quarantine.upsert(
            select_rejected_lines(decoded), self.quarantine.next_number()
        )

        new = _get_latest_deliveries(accepted(decoded), "received_at", "line_id")
        old = self._posts.read()
        new_ids = new.select("id")
        # A semi join keeps the full archive out of the outer join's shuffle, but only if broadcast.
        if fits_broadcast(new_ids):
            old = old.join(new_ids, "id", "left_semi")
        # Stored content is only needed when the feed has an earlier first delivery. That cannot
        # happen for posts received by the start of the batch, so null it out to shrink the shuffle.
        is_recent = F.col("first_received_at") > F.lit(observation.get["start"]).cast(
            "timestamp_ntz"
        )
        old = old.withColumns(
            {name: F.when(is_recent, F.col(name)) for name in _CONTENT_COLUMNS}
        )

        joined = new.alias("new").join(
            old.alias("old"), F.expr("new.id = old.id"), "left"
        )
        is_later = "(new.received_at, new.line_id) > (old.received_at, old.line_id)"
        is_earlier = "new.first_received_at < old.first_received_at"
        flagged = joined.selectExpr("*", f"old.id IS NULL OR {is_later} AS wins")
        changes = flagged.filter(f"wins OR {is_earlier}").selectExpr(
            "new.id",
            *[
                f"if(wins, new.{name}, old.{name}) AS {name}"
                for name in _DELIVERY_COLUMNS
            ],
            "least(new.first_received_at, old.first_received_at) AS first_received_at",
            """CASE WHEN old.id IS NULL THEN 'inserted'
                    WHEN wins AND change = 'kept' THEN 'updated'
                    ELSE change END AS change""",
        )
        self._posts.upsert(changes, self._posts.next_number())

    def read(self) -> DataFrame:
        """Return the current row for each post."""
        return self._posts.read().drop("line_id")


def _get_latest_deliveries(deliveries: DataFrame, *order_by: str) -> DataFrame:
    # Keep the id outside the struct so Spark can reuse the partitioning in a later join on it.
    value_columns = deliveries.drop("id").columns
    per_post = deliveries.groupBy("id").agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("latest"),
        F.min("received_at").alias("first_received_at"),
    )
    return per_post.select("id", "latest.*", "first_received_at")


def archive_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the feed into a stored copy of the archive, keeping one current row per post."""
    path = output or scratch_path(spark, "archive")
    merged = MergedArchive(spark, path, read_archive(spark, source))
    merged.merge(read_table(spark, source, "feed_lines"))
    return merged.read()


def backfill(archive: DataFrame, pages: DataFrame, path: str) -> DataFrame:
    """Append posts found only in saved pages to the copy of the archive at ``path``.

    Uses the first-seen version of each post, with that page's ``fetch_id`` and fetch time. Existing
    rows are never rewritten, and a rerun inserts nothing. Returns the full table.
    """
    table = AppendTable(
        archive.sparkSession, path, f"{SCHEMAS['forum_posts']}, fetch_id bigint"
    )
    if table.next_number() == 0:
        table.append(archive.selectExpr("*", "bigint(NULL) AS fetch_id"), 0)
    scraped = extract_first_seen_posts(pages).selectExpr(
        *POST_FIELDS, "fetched_at AS received_at", "fetch_id"
    )
    existing_ids = table.read().select("id").distinct()
    table.append(scraped.join(existing_ids, "id", "left_anti"), table.next_number())
    return table.read()


def archive_backfill_from_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Backfill missing posts from saved topic pages and return the backfilled rows."""
    archive = read_archive(spark, source)
    pages = read_table(spark, source, "topic_pages")
    backfilled = backfill(archive, pages, output or scratch_path(spark, "archive"))
    return backfilled.filter("fetch_id IS NOT NULL")
