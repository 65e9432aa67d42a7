"""Batch and streaming readers for the input tables.

A ``source`` is either a data directory containing ``<table>.parquet`` or, if it ends in
``.parquet``, the table itself. A table is a single Parquet file or a directory of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from postfeed.sources import files

POST_FIELDS = ("id", "hour", "topic", "auteur", "message", "stickers")
POST_SCHEMA = "id bigint, hour string, topic string, auteur string, message string, stickers array<string>"

SCHEMAS = {
    "forum_posts": f"{POST_SCHEMA}, received_at timestamp_ntz",
    "feed_lines": "line_id bigint, received_at timestamp_ntz, line string",
    "topic_polls": (
        "poll_id bigint, polled_at timestamp_ntz, url string, topic string, post_ids array<bigint>"
    ),
    "topic_pages": "fetch_id bigint, fetched_at timestamp_ntz, url string, html string",
    "listing_pages": "fetch_id bigint, fetched_at timestamp_ntz, url string, html string",
    "bookmarks": "topic string, last_id bigint",
    "saved_counts": "kind string, item string, n bigint",
    "watched_authors": "auteur string, added_at timestamp_ntz",
}

# Raw-text tables and their row id columns. Parsing costs far more than reading, so a table that is
# too small to give every core an input split is repartitioned first.
_REPARTITION_KEYS = {
    "feed_lines": "line_id",
    "topic_pages": "fetch_id",
    "listing_pages": "fetch_id",
}
_REPARTITION_BYTES_PER_CORE = 16 << 20
_MIN_BYTES_PER_TASK = 12 << 10

# Maximum input bytes per micro-batch; defaults to 512 MB per core.
BATCH_BYTES_SETTING = "spark.postfeed.stream.batchBytes"
_BATCH_BYTES_PER_CORE = 512 << 20

# Set to "true" to declare that a table's files were written in event-time order.
FILES_IN_ORDER_SETTING = "spark.postfeed.stream.filesInOrder"


def table_path(source: str, name: str) -> str:
    """Return the path of table ``name`` in ``source``."""
    source = str(source).rstrip("/")
    return source if source.endswith(".parquet") else f"{source}/{name}.parquet"


def read_table(
    spark: SparkSession, source: str, name: str, parsed: bool = True
) -> DataFrame:
    """Read an input table with its declared schema. Set ``parsed`` if its text will be parsed."""
    path = table_path(source, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return _repartition_for_parsing(df, path, name) if parsed else df


def read_archive(spark: SparkSession, source: str) -> DataFrame:
    """Read the archive of decoded posts, which has one row per delivery."""
    return read_table(spark, source, "forum_posts")


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch, in bytes."""
    default_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))


def files_are_in_order(spark: SparkSession) -> bool:
    """Return whether the session config declares that files are written in event-time order."""
    return spark.conf.get(FILES_IN_ORDER_SETTING, "false") == "true"


def file_stream(spark: SparkSession, ordered: bool) -> DataStreamReader:
    """Return a reader that processes a file backlog in size-limited batches, oldest first.

    Jobs that depend on event-time order set ``ordered``. Unless the files are declared to be in
    that order, all pending files are then read in one batch; see ``streaming.backlog``.
    """
    if ordered and not files_are_in_order(spark):
        return spark.readStream
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes(spark))


def stream_table(
    spark: SparkSession, source: str, name: str, ordered: bool = False
) -> DataFrame:
    """Read an input table as a stream that also picks up new files; see ``file_stream``."""
    path = table_path(source, name)
    reader = file_stream(spark, ordered).schema(SCHEMAS[name])
    if not files.is_file(spark, path):
        return reader.parquet(path)
    # The file source only accepts directories and globs, so pass a single file as a glob.
    return _repartition_for_parsing(
        reader.parquet(f"{path[:-1]}[{path[-1]}]"), path, name
    )


def _repartition_for_parsing(df: DataFrame, path: str, name: str) -> DataFrame:
    if name not in _REPARTITION_KEYS:
        return df
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = files.size(spark, path)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    should_repartition = (
        num_partitions > 1 and size_bytes < num_cores * _REPARTITION_BYTES_PER_CORE
    )
    return (
        df.repartition(num_partitions, _REPARTITION_KEYS[name])
        if should_repartition
        else df
    )
