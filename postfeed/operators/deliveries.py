"""Delivery deduplication. A post can be delivered many times, edited or under a new title."""

from pyspark.sql import DataFrame

from postfeed.operators.joins import null_safe_join
from postfeed.operators.ranking import first_per_key


def deduplicate_posts(archive: DataFrame) -> DataFrame:
    """Deduplicate by post id, keeping the earliest received delivery."""
    return first_per_key(archive, ["id"], ["received_at"])


def find_duplicate_deliveries(archive: DataFrame) -> DataFrame:
    """Return all rows with a duplicate id. Detecting the duplicates reads only the id column."""
    duplicate_ids = archive.groupBy("id").count().filter("count > 1").select("id")
    return null_safe_join(archive, duplicate_ids, ["id"], "left_semi")
