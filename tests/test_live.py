"""Tests for streaming output per micro-batch across source types, using synthetic posts."""

import json
import logging
import time
from datetime import timedelta
from threading import Timer

import pytest

from postfeed.jobs import all_jobs
from postfeed.operators.bookmarks import BookmarkStore
from postfeed.plans.archive.feed import feed_quarantine, read_lines
from postfeed.plans.boards.standings import archive_counts
from postfeed.plans.scraper.pages import page_failures
from postfeed.sources.feed import stream_feed
from postfeed.sources.tables import POST_FIELDS, read_table, stream_table
from postfeed.streaming.boards import (
    start_boards,
    stream_all_boards,
    stream_top_authors,
)
from postfeed.streaming.counts import stream_resume_counts
from postfeed.streaming.fetches import stream_fetch_queue
from postfeed.streaming.receiver import (
    feed_ingest,
    stream_author_search,
    stream_dedup_posts,
)
from postfeed.streaming.runner import RunningJob, console, quarantine_table
from postfeed.streaming.scraper import (
    scrape_to_feed,
    start_pages_to_boards,
    stream_pages_to_boards,
)
from postfeed.streaming.sessions import stream_counts_with_expiry
from tests.support.compare import assert_rows, expected_rows, collect_rows
from tests.support.tables import NOON, make_feed_line, read_rows, write_tables


def test_leaderboard_updates_after_each_batch(spark, tmp_path):
    # The third batch returns an author to the leaderboard. The last batch has no valid lines.
    batches = {
        "aabbc": [(1, "a", 2), (2, "b", 2)],
        "ddd": [(1, "d", 3), (2, "a", 2)],
        "ccc": [(1, "c", 4), (2, "d", 3)],
        "": [(1, "c", 4), (2, "d", 3)],
    }
    for batch_id, (authors, expected) in enumerate(batches.items()):
        lines = [
            make_feed_line(10 * batch_id + i, auteur=name)
            for i, name in enumerate(authors)
        ]
        source = write_tables(
            tmp_path, feed_lines=[*lines, make_feed_line(10 * batch_id + 9, id="bad")]
        )
        assert (
            stream_top_authors(spark, source, str(tmp_path / "job"), size=2).collect()
            == expected
        )


def test_leaderboard_rejects_resume_with_changed_config(spark, empty_dir, tmp_path):
    stream_top_authors(spark, empty_dir, str(tmp_path), size=2)
    with pytest.raises(ValueError, match="use a new folder"):
        stream_top_authors(spark, empty_dir, str(tmp_path), size=3)


@pytest.mark.parametrize("job", [stream_author_search, stream_fetch_queue])
def test_search_and_fetch_queue_reject_resume_with_changed_config(
    spark, empty_dir, tmp_path, job
):
    job(spark, empty_dir, str(tmp_path), "ann")
    with pytest.raises(ValueError, match="use a new folder"):
        job(spark, empty_dir, str(tmp_path), "bob")


@pytest.mark.parametrize(
    "name",
    """all_boards top_stickers top_authors top_words top_topics sliding_top_stickers resume_counts
    topics_by_posted_hour approx_heavy_words pages_to_boards dedup_posts
    watchlist_alerts""".split(),
)
def test_source_rows_are_read_once(spark, odd_dir, monkeypatch, name):
    row_counts, original_stop = [], RunningJob.stop

    def spy_stop(job: RunningJob) -> None:
        row_counts.extend(
            batch.numInputRows
            for query in job.queries
            for batch in query.recentProgress
        )
        original_stop(job)

    monkeypatch.setattr(RunningJob, "stop", spy_stop)
    all_jobs()[f"stream_{name}"](spark, odd_dir)
    assert sum(row_counts) == len(
        read_rows(odd_dir, "topic_pages" if "pages" in name else "feed_lines")
    )
    assert not spark.streams.active


def wait_for_rows(job: RunningJob, rows: set[tuple]) -> None:
    deadline = time.monotonic() + 120
    while not rows <= set(job.result().collect()):
        assert time.monotonic() < deadline and all(
            query.isActive for query in job.queries
        )
        time.sleep(0.5)


def test_live_job_picks_up_new_files(spark, tmp_path):
    source = write_tables(tmp_path / "source")
    job = start_boards(stream_feed(spark, source), str(tmp_path / "job"), live=True)
    try:
        for post_count in (1, 2):
            write_tables(source, feed_lines=[make_feed_line(post_count, auteur="ann")])
            wait_for_rows(job, {("author", 1, "ann", post_count)})
    finally:
        job.stop()


def test_leaderboard_is_logged_again_when_idle(spark, tmp_path, caplog):
    source = write_tables(
        tmp_path / "source", feed_lines=[make_feed_line(1, auteur="ann")]
    )
    with caplog.at_level(logging.INFO, console.name):
        job = start_boards(stream_feed(spark, source), str(tmp_path / "job"), live=True)
        wait_for_rows(job, {("author", 1, "ann", 1)})
        Timer(5, job.stop).start()
        job.wait()
    logged = [message for message in caplog.messages if "ann" in message]
    assert (logged[0], logged[-1]) == (
        "batch 0 author   1. 'ann' 1",
        "idle author   1. 'ann' 1",
    )


def test_live_pipeline_starts_before_first_page_arrives(spark, odd_dir, tmp_path):
    (tmp_path / "topic_pages.parquet").mkdir()
    pages = stream_table(spark, str(tmp_path), "topic_pages", ordered=True)
    store = BookmarkStore(
        spark, f"{tmp_path}/store", read_table(spark, odd_dir, "bookmarks")
    )
    job = start_pages_to_boards(pages, store, f"{tmp_path}/job", live=True)
    try:
        write_tables(tmp_path, topic_pages=read_rows(odd_dir, "topic_pages"))
        leaderboards = expected_rows(stream_pages_to_boards, odd_dir)
        wait_for_rows(job, {tuple(row.values()) for row in leaderboards})
    finally:
        job.stop()


def test_text_lines_keep_order_and_unique_ids_across_splits_and_restarts(
    spark, tmp_path
):
    session = spark.newSession()
    source = f"lines:{tmp_path}/feed"
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    (tmp_path / "feed").mkdir()
    for name, messages in {
        "z": ["first", "edited", "edited"],
        "a": ["first", "later"],
    }.items():
        lines = [
            json.dumps({"id": n, "message": text})
            for text in messages
            for n in range(40)
        ]
        (tmp_path / "feed" / name).write_text("\n".join(lines) + "\n" * 1500)
        ingested = feed_ingest(session, source, str(tmp_path / "ingest"))
        deduped = stream_dedup_posts(session, source, str(tmp_path / "dedup"))
        assert sorted(deduped.select("id", "message").collect()) == [
            (n, "first") for n in range(40)
        ]
    quarantined = quarantine_table(session, str(tmp_path / "ingest")).read()
    assert (
        ingested.select("line_id")
        .union(quarantined.select("line_id"))
        .distinct()
        .count()
        == 200 + 2998
    )


def test_author_search_stores_all_matches_and_logs_first_ten(spark, tmp_path, caplog):
    authors = ["ann"] * 12 + ["Ann", "ann ", None]
    lines = [
        make_feed_line(n, auteur=name, message=f"post {n}")
        for n, name in enumerate(authors)
    ]
    source = write_tables(tmp_path, feed_lines=lines)
    with caplog.at_level(logging.INFO, console.name):
        matches = stream_author_search(spark, source, nickname="ann")
    assert matches.count() == 12
    logged = [
        record.getMessage() for record in caplog.records if record.name == console.name
    ]
    assert logged == [f"null\nnull\nann\npost {n}\n" for n in range(10)]


def test_streaming_counts_resume_from_archive_counts(spark, tmp_path):
    archived = {"id": 1, "auteur": "ann", "topic": "old", "received_at": NOON}
    source = write_tables(
        tmp_path, forum_posts=[archived], feed_lines=[make_feed_line(2, auteur="ann")]
    )
    archive_counts(spark, source, f"{tmp_path}/counts.parquet")
    counts = stream_resume_counts(
        spark, source, saved=f"{tmp_path}/counts.parquet"
    ).collect()
    assert set(counts) == {
        ("author", "ann", 1, 2),
        ("topic", "old", 0, 1),
        ("topic", None, 1, 1),
    }
    leaderboards = stream_all_boards(
        spark, source, start_from=f"{tmp_path}/counts.parquet"
    ).collect()
    assert leaderboards == [
        ("author", 1, "ann", 2),
        ("topic", 1, None, 1),
        ("topic", 2, "old", 1),
    ]


def test_word_count_expires_once_idle_timeout_is_exceeded(spark, tmp_path):
    def run_batch(line_id: int, offset_seconds: float, message: str) -> dict:
        line = make_feed_line(
            line_id, NOON + timedelta(seconds=offset_seconds), message=message
        )
        source = write_tables(tmp_path, feed_lines=[line])
        counts = stream_counts_with_expiry(
            spark, source, str(tmp_path / "job"), idle_seconds=60
        )
        return dict(counts.select("word", "n").collect())

    assert run_batch(1, 0, "first first other") == {"first": 2, "other": 1}
    assert run_batch(2, 60, "other") == {"first": 2, "other": 2}
    assert run_batch(3, 60.000001, "") == {"other": 2}
    assert run_batch(4, 61, "first") == {"first": 1, "other": 2}


def test_scraper_writes_feed_and_failures_idempotently(spark, odd_dir, tmp_path):
    scrape_to_feed(spark, odd_dir, str(tmp_path))
    published = scrape_to_feed(spark, odd_dir, str(tmp_path))
    assert_rows(published, expected_rows(scrape_to_feed, odd_dir))
    feed = read_lines(spark, f"{tmp_path}/feed")
    assert_rows(feed.drop("line"), collect_rows(published.select(*POST_FIELDS)))
    failures = spark.read.parquet(f"{tmp_path}/failures").drop("batch")
    assert_rows(failures, expected_rows(page_failures, odd_dir))
