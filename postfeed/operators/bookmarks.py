"""Bookmarks: high-water marks that prevent a scraper from sending duplicate posts.

Each title has one bookmark, initially 0. A page visit sends the posts whose id exceeds the bookmark
as of the start of the visit. The bookmark then advances to the page's last post if that was sent.
The bookmark before a visit is therefore a running maximum, so visits can be processed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.operators.ordered import WindowScan, max_before, scan
from postfeed.sources.sinks import SortedTable
from postfeed.sources.tables import POST_FIELDS, SCHEMAS

POLL_ORDER = ("polled_at", "poll_id")
FETCH_ORDER = ("fetched_at", "fetch_id")


def with_bookmark(
    visits: DataFrame,
    bookmarks: DataFrame,
    order_by: Sequence[str],
    **extra_scans: WindowScan
) -> DataFrame:
    """Add the title's ``bookmark`` before each visit, and its initial value as ``stored_id``.

    ``visits`` must have ``topic``, the non-null ``order_by`` columns, and ``final_id``, the id of
    the last post or null. ``extra_scans`` are additional window scans over each title's visits.
    """
    # Union the stored bookmarks as visits with a null timestamp. They sort first, avoiding a join.
    stored = bookmarks.selectExpr("topic", "last_id AS _stored")
    scans = {
        "_start": max_before("_stored"),
        "_reached": max_before("final_id"),
        **extra_scans,
    }
    scanned = scan(
        visits.unionByName(stored, allowMissingColumns=True), ["topic"], order_by, scans
    )
    return scanned.filter("_stored IS NULL").selectExpr(
        "* EXCEPT (_stored, _start, _reached)",
        "coalesce(_start, 0) AS stored_id",
        "greatest(stored_id, _reached) AS bookmark",
    )


def polls_to_visits(polls: DataFrame) -> DataFrame:
    """Convert logged polls to visits. ``final_id`` is the last id in page order, not the highest."""
    return polls.selectExpr("*", "try_element_at(post_ids, -1) AS final_id")


def pages_to_visits(blocks: DataFrame) -> DataFrame:
    """Convert parsed pages to visits. A malformed last block does not advance the bookmark."""
    last_blocks = blocks.filter("is_last")
    return last_blocks.selectExpr(
        *FETCH_ORDER, "topic", "if(reason IS NULL, id, NULL) AS final_id"
    )


def select_sent_entries(polls: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Return the entries each logged poll sends: poll_id, pos, topic, id and the poll's bookmark."""
    bookmarked = with_bookmark(polls_to_visits(polls), bookmarks, POLL_ORDER)
    entries = bookmarked.selectExpr("*", "posexplode(post_ids) AS (pos, id)").filter(
        "id > bookmark"
    )
    return entries.select("poll_id", "pos", "topic", "id", "bookmark")


def select_sent_posts(
    blocks: DataFrame, bookmarks: DataFrame, visits: DataFrame | None = None
) -> DataFrame:
    """Return the posts each parsed page sends, keyed by fetch_id and pos.

    Pass ``visits`` to reuse an existing result of ``pages_to_visits(blocks)``.
    """
    visits = pages_to_visits(blocks) if visits is None else visits
    bookmarked = with_bookmark(visits, bookmarks, FETCH_ORDER)
    posts = blocks.filter("reason IS NULL").join(
        bookmarked.select("fetch_id", "bookmark"), "fetch_id"
    )
    return posts.filter("id > bookmark").select("fetch_id", "pos", *POST_FIELDS)


class BookmarkStore:
    """Persistent bookmark storage. Bookmarks only increase, so applying visits is idempotent."""

    def __init__(self, spark: SparkSession, path: str, initial: DataFrame):
        """Open the store at ``path``, seeding it from ``initial`` if it is new."""
        self._table = SortedTable(spark, path, SCHEMAS["bookmarks"], ["topic"])
        self._table.seed(initial)

    def read(self) -> DataFrame:
        """Return all current bookmarks."""
        return self._table.read()

    def read_for(self, visits: DataFrame, expected_titles: int = 0) -> DataFrame:
        """Return the current bookmarks of the visited titles; see ``SortedTable.read_for``."""
        return self._table.read_for(visits, expected_keys=expected_titles)

    def advance(self, visits: DataFrame, current: DataFrame) -> None:
        """Advance the bookmarks past ``visits`` in one upsert, writing only those that change.

        ``current`` is the result of ``read`` or ``read_for``, so a batch reads the store only once.
        """
        max_ids = visits.groupBy("topic").agg(F.expr("max(final_id) AS reached"))
        advanced = max_ids.join(current, "topic", "left").filter(
            "reached > coalesce(last_id, 0)"
        )
        updates = advanced.selectExpr("topic", "reached AS last_id")
        self._table.upsert(updates, self._table.next_number())
