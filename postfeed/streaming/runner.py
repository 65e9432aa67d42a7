"""Helpers for starting and awaiting streaming queries that write to multiple tables."""

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postfeed.session import is_local
from postfeed.sources import files
from postfeed.sources.feed import (
    QUARANTINE_SCHEMA,
    accepted,
    decode_lines,
    select_rejected_lines,
    clear_valid_raw_lines,
)
from postfeed.sources.scratch import scratch_path
from postfeed.sources.sinks import AppendTable, BatchQueue, SortedTable
from postfeed.streaming.backlog import BatchWriter, make_time_range_writer

LIVE_INTERVAL = "3 seconds"

# Defaults for streaming queries. Values set on the session take precedence.
_STREAM_DEFAULTS = {
    # State that never expires would outgrow the heap, so store it on disk with RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.pollingDelay": "50ms",
    # Above this threshold, Parquet pushdown prunes only by the min/max range of the IN list.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(SortedTable.KEYS_PER_LIST),
}
# On local disk, Spark's default checkpoint file manager spawns several processes per rename to
# check for symlinks. The file system is set explicitly because Spark may otherwise load Hive's
# implementation, which would prevent a replayed batch from overwriting its state files.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "fs.file.impl": "org.apache.hadoop.fs.LocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

console = logging.getLogger("postfeed.console")

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunningJob:
    """A job's running queries and a function that reads their current result.

    ``followers`` are downstream queries that consume the output of ``queries`` and stop with them.
    ``tick`` is called about once per second while waiting for the job.
    """

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]
    followers: Sequence[StreamingQuery] = ()
    tick: Callable[[], None] = lambda: None

    def wait(self) -> DataFrame:
        """Block until the queries terminate and return the result. Stop all if one fails."""
        try:
            while sum(query.awaitTermination(1) for query in self.queries) < len(
                self.queries
            ):
                if not all(follower.isActive for follower in self.followers):
                    break
                self.tick()
            for follower in self.followers:
                follower.processAllAvailable()
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        """Stop the queries. An interrupted batch is replayed on restart."""
        for query in (*self.queries, *self.followers):
            query.stop()


def job_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, or a new scratch folder for a job that will not be resumed."""
    return str(output or scratch_path(spark, "job"))


def pin_settings(spark: SparkSession, folder: str, **settings: object) -> None:
    """Persist the settings that a job's state depends on, and raise if they differ on resume."""
    settings_json = json.dumps(settings, sort_keys=True)
    if (
        pinned := files.read_or_create_text(
            spark, f"{folder}/settings.json", settings_json
        )
    ) != settings_json:
        raise ValueError(
            f"{folder} holds a job with the settings {pinned}; use a new folder"
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame across a batch's writes. Partitions lost by an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _start(
    stream: DataFrame, write_batch: BatchWriter, checkpoint: str, **trigger
) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    spark = stream.sparkSession
    settings = dict(_STREAM_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and 200 stores on one machine would dominate batch time.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        if files.is_on_local_disk(spark, checkpoint):
            settings |= _LOCAL_DISK_DEFAULTS
    with _temporary_defaults(spark, settings):
        return writer.start(checkpointLocation=checkpoint)


def start_query(
    stream: DataFrame,
    write_batch: BatchWriter,
    folder: str,
    live: bool,
    time_column: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each batch and an increasing batch id.

    Jobs that need time-ordered input must set ``time_column`` and pass the rows as read from the
    source. A large backlog is then processed one time range at a time.
    """
    trigger = {"processingTime": LIVE_INTERVAL} if live else {"availableNow": True}
    if time_column:
        write_batch = make_time_range_writer(
            stream.sparkSession, write_batch, folder, time_column
        )
    return _start(stream, write_batch, f"{folder}/checkpoint", **trigger)


def quarantine_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table of invalid lines quarantined by the job in ``folder``."""
    return AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)


def start_on_posts(
    lines: DataFrame,
    write_batch: BatchWriter,
    folder: str,
    live: bool,
    preprocess: Transform = lambda decoded: decoded,
    in_order: bool = False,
) -> StreamingQuery:
    """Decode each line once, quarantine invalid lines and pass valid posts to ``write_batch``.

    Each decoded batch is cached, so ``preprocess`` should drop any data that is not needed.
    """
    quarantine = quarantine_table(lines.sparkSession, folder)

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(clear_valid_raw_lines(preprocess(decode_lines(batch)))) as rows:
            write_batch(accepted(rows), batch_id)
            quarantine.append_any(select_rejected_lines(rows), batch_id)

    return start_query(
        lines, route_batch, folder, live, "received_at" if in_order else None
    )


class StatefulStep:
    """A downstream query that maintains a job's state in Spark's state store.

    A query has a single sink, so a stateful query that also wrote the quarantine would have to read
    its source twice. Instead, the job pre-aggregates each batch to one row per key, which avoids
    hot-key skew, and enqueues the result. ``transform`` applies the stateful operation to the stream
    of those rows, and ``write_updates`` receives the rows changed by each batch. When used as a
    context manager, the step is stopped if the job fails to start.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        transform: Transform,
        write_updates: BatchWriter,
    ):
        self._handover = BatchQueue(spark, f"{folder}/handover", schema)

        def write_batch(updates: DataFrame, batch_id: int) -> None:
            write_updates(updates, batch_id)
            self._handover.tidy()

        stream = transform(self._handover.stream)
        self.query = _start(
            stream, write_batch, f"{folder}/state", processingTime="0 seconds"
        )

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Enqueue a batch's rows to be applied asynchronously, exactly once.

        Waits for the previous batch first, so batches are processed one at a time and in order.
        """
        self.query.processAllAvailable()
        if not self.query.isActive:
            raise RuntimeError("the query that keeps the state was stopped")
        self._handover.put(rows, batch_id)

    def __enter__(self) -> "StatefulStep":
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        if exc_type:
            self.query.stop()
