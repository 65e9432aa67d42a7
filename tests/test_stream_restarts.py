"""Tests that streaming results are independent of batch boundaries, restarts and replays."""

from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from postfeed.jobs import all_jobs, get_job_options
from postfeed.sources import files
from postfeed.sources.sinks import AppendTable
from postfeed.sources.tables import BATCH_BYTES_SETTING, FILES_IN_ORDER_SETTING
from tests.support.compare import assert_rows, expected_rows, is_exact
from tests.support.tables import read_rows, write_tables

JOBS = all_jobs()
STREAMING_JOBS = [
    name
    for name, job in JOBS.items()
    if "live" in get_job_options(job) and is_exact(job)
]

# Jobs that need ordered input, mapped to their main log. All other jobs receive unordered input.
ORDERED_LOG_BY_JOB = {
    "scrape_to_feed": "topic_pages",
    "stream_author_sessions": "feed_lines",
    "stream_counts_with_expiry": "feed_lines",
    "stream_dedup_posts": "feed_lines",
    "stream_link_fetch_match": "topic_pages",
    "stream_pages_to_boards": "topic_pages",
    "stream_posts_since_bookmark": "topic_polls",
    "stream_watchlist_alerts": "feed_lines",
}
LOG_SORT_KEYS = {
    "feed_lines": ("received_at", "line_id"),
    "topic_polls": ("polled_at", "poll_id"),
    "topic_pages": ("fetched_at", "fetch_id"),
    "listing_pages": ("fetched_at", "fetch_id"),
}
STATIC_TABLES = ("bookmarks", "saved_counts", "watched_authors")


def append_log_slice(
    dataset_dir: str,
    source_dir: Path,
    in_order: bool,
    start: float,
    end: float,
    logs=tuple(LOG_SORT_KEYS),
) -> str:
    """Append a slice of each log to ``source_dir``, splitting ordered logs at timestamp ties."""
    tables = (
        {}
        if source_dir.exists()
        else {name: read_rows(dataset_dir, name) for name in STATIC_TABLES}
    )
    for name in logs:
        rows, get_timestamp = read_rows(dataset_dir, name), itemgetter(
            LOG_SORT_KEYS[name][0]
        )
        split_points = range(len(rows) + 1)
        if in_order:
            rows = sorted(rows, key=itemgetter(*LOG_SORT_KEYS[name]))
            ties = [
                i
                for i in split_points[1:-1]
                if get_timestamp(rows[i]) == get_timestamp(rows[i - 1])
            ]
            split_points = [0, *ties, len(rows)]
        start_idx, end_idx = (
            min(i for i in split_points if i >= fraction * len(rows))
            for fraction in (start, end)
        )
        tables[name] = rows[start_idx:end_idx][::-1]
    return write_tables(source_dir, **tables)


def fail_before_commit(monkeypatch: pytest.MonkeyPatch) -> None:
    """Inject a failure after a batch writes all its tables, so Spark replays it on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("made-up failure")

        return original_foreach_batch(writer, write_and_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


def test_files_declared_in_order_are_processed_one_per_batch(spark, odd_dir, tmp_path):
    session = spark.newSession()
    job = JOBS["stream_dedup_posts"]
    session.conf.set(BATCH_BYTES_SETTING, "1")
    session.conf.set(FILES_IN_ORDER_SETTING, "true")
    for start, end in [(0, 0.3), (0.3, 0.6), (0.6, 1)]:
        source_dir = append_log_slice(odd_dir, tmp_path / "source", True, start, end)
    assert_rows(
        job(session, source_dir, str(tmp_path / "job")), expected_rows(job, odd_dir)
    )
    assert len(list((tmp_path / "job" / "posts").glob("batch=*"))) == 3


def make_shuffled_backlog(spark, dataset_dir: str, backlog_dir: Path, log_name: str):
    """Write out-of-order files and set up a session to read ``log_name`` in about three batches."""
    for start, end in [(0.6, 1), (0, 0.3), (0.3, 0.6)]:
        source_dir = append_log_slice(dataset_dir, backlog_dir, False, start, end)
    session = spark.newSession()
    session.conf.set(
        BATCH_BYTES_SETTING, files.size(spark, f"{source_dir}/{log_name}.parquet") // 3
    )
    return session, source_dir


def test_restart_mid_backlog_resumes_from_last_range(
    spark, odd_dir, tmp_path, monkeypatch
):
    session, source_dir = make_shuffled_backlog(
        spark, odd_dir, tmp_path / "source", "topic_polls"
    )
    job = JOBS["stream_posts_since_bookmark"]
    original_append = AppendTable.append
    batch_ids = []

    def append_and_fail_once(table, df, batch_id):
        batch_ids.append(batch_id)
        original_append(table, df, batch_id)
        if batch_ids == [0, 1]:
            raise OSError("made-up failure")

    monkeypatch.setattr(AppendTable, "append", append_and_fail_once)
    with pytest.raises(StreamingQueryException, match="made-up"):
        job(session, source_dir, str(tmp_path / "job"))
    assert_rows(
        job(spark, source_dir, str(tmp_path / "job")), expected_rows(job, odd_dir)
    )
    assert batch_ids[:4] == [0, 1, 1, 2]


def test_links_and_fetches_match_when_either_stream_lags(
    large_scale_spark, odd_dir, tmp_path
):
    job = JOBS["stream_link_fetch_match"]
    source_dir = tmp_path / "source"
    for log_name, start, end in [
        ("listing_pages", 0, 0.3),
        ("topic_pages", 0, 0.7),
        ("listing_pages", 0.3, 1),
        ("topic_pages", 0.7, 1),
    ]:
        append_log_slice(odd_dir, source_dir, True, start, end, [log_name])
        result_df = job(large_scale_spark, str(source_dir), str(tmp_path / "job"))
    assert_rows(result_df, expected_rows(job, odd_dir))
