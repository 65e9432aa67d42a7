"""Tests for the output that batch jobs write and how reruns affect it."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from postfeed.plans.archive.feed import feed_quarantine
from postfeed.plans.archive.maintenance import (
    MergedArchive,
    archive_backfill_from_pages,
    archive_merge,
)
from postfeed.plans.archive.repair import quarantine_repair
from postfeed.plans.archive.search import message_search
from postfeed.plans.boards.replay import running_counts_daily
from postfeed.plans.boards.standings import archive_boards
from postfeed.plans.content.words import word_counts
from postfeed.plans.scraper.pages import skipped_pages
from postfeed.plans.scraper.polls import bookmark_upsert, posts_since_bookmark
from postfeed.sources.tables import read_archive, read_table
from tests.support.compare import assert_rows, expected_rows
from tests.support.tables import NOON, read_rows, write_tables


def test_feed_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "feed_lines")
    for predicate in ("line_id % 2 = 0", "true", "line_id % 3 = 0"):
        archive = MergedArchive(spark, str(tmp_path), read_archive(spark, odd_dir))
        archive.merge(lines_df.filter(predicate))
    assert_rows(archive.read(), expected_rows(archive_merge, odd_dir))
    assert_rows(archive.quarantine.read(), expected_rows(feed_quarantine, odd_dir))


def test_backfill_is_idempotent_and_preserves_existing_posts(spark, odd_dir, tmp_path):
    archive_backfill_from_pages(spark, odd_dir, str(tmp_path))
    backfilled_df = archive_backfill_from_pages(spark, odd_dir, str(tmp_path))
    assert_rows(backfilled_df, expected_rows(archive_backfill_from_pages, odd_dir))
    existing_df = (
        spark.read.parquet(str(tmp_path))
        .filter("fetch_id IS NULL")
        .drop("fetch_id", "batch")
    )
    assert_rows(existing_df, read_rows(odd_dir, "forum_posts"))


def test_bookmark_upsert_is_idempotent(spark, odd_dir, tmp_path):
    bookmark_upsert(spark, odd_dir, str(tmp_path))
    unchanged = [
        row | {"previous_id": row["last_id"], "change": "kept"}
        for row in expected_rows(bookmark_upsert, odd_dir)
    ]
    assert_rows(bookmark_upsert(spark, odd_dir, str(tmp_path)), unchanged)


def test_bookmark_tracks_last_post_id_rather_than_max(spark, tmp_path):
    pages = [
        [1, 2, 3],
        [2, 3, 4, 5],
        [4, 5],
        [9, 6],
        [9, 10],
        [11, 11],
        [12, None],
        [],
        [12, 13],
    ]
    polls = [
        {
            "poll_id": poll_id,
            "polled_at": NOON,
            "url": "u",
            "topic": "t",
            "post_ids": ids,
        }
        for poll_id, ids in enumerate(pages)
    ]
    emitted_df = posts_since_bookmark(spark, write_tables(tmp_path, topic_polls=polls))
    ids = [row.id for row in emitted_df.orderBy("poll_id", "pos").collect()]
    assert ids == [1, 2, 3, 4, 5, 9, 6, 9, 10, 11, 11, 12, 12, 13]


def test_word_counts_are_written_in_rank_order(spark, data_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    word_counts(session, str(data_dir / "sf0.001"), str(tmp_path / "words"))
    part_files = sorted((tmp_path / "words").glob("part-*"))
    ranks = [
        rank for path in part_files for rank in pq.read_table(path)["place"].to_pylist()
    ]
    assert len(part_files) > 1 and ranks == list(range(1, len(ranks) + 1))


def test_running_counts_are_partitioned_by_day(spark, odd_dir, tmp_path):
    running_counts_daily(spark, odd_dir, str(tmp_path / "days"))
    partitions = {
        f"day={row['received_at']:%Y-%m-%d}"
        for row in read_rows(odd_dir, "forum_posts")
    }
    assert {path.name for path in (tmp_path / "days").glob("day=*")} == partitions


def test_search_index_is_reused_across_queries(spark, tmp_path):
    messages = {1: "Été, ÉTÉ et hiver", 2: "ete hiver", 3: None}
    posts = [
        {"id": n, "message": text, "received_at": NOON} for n, text in messages.items()
    ]
    duplicate = {"id": 3, "message": "été", "received_at": NOON + timedelta(hours=1)}

    def get_hit_counts(source_dir: str, *terms: str) -> dict:
        matches_df = message_search(spark, source_dir, str(tmp_path / "search"), terms)
        return dict(matches_df.select("id", "hits").collect())

    source_dir = write_tables(tmp_path, forum_posts=[*posts, duplicate])
    assert get_hit_counts(source_dir, "ÉTÉ", "été", "hiver") == {1: 3}
    assert get_hit_counts("no longer needed", "hiver") == {1: 1, 2: 1}
    assert get_hit_counts("no longer needed", "hive") == {}


def test_search_index_ingests_new_files_and_rejects_changed_files(spark, tmp_path):
    def make_post(post_id: int, message: str, hours: int = 0) -> dict:
        return {
            "id": post_id,
            "message": message,
            "received_at": NOON + timedelta(hours=hours),
        }

    def append_and_search(dir_name: str, *posts: dict) -> list[int]:
        source_dir = write_tables(tmp_path / dir_name, forum_posts=list(posts))
        matches_df = message_search(spark, source_dir, str(tmp_path / "search"), ["x"])
        return sorted(row.id for row in matches_df.collect())

    assert append_and_search(
        "an archive", make_post(1, "x"), make_post(2, "x"), make_post(3, "y")
    ) == [1, 2]
    earlier = make_post(2, "y", hours=-1)
    later = make_post(3, "x", hours=1)
    assert append_and_search("an archive", make_post(4, "x"), earlier, later) == [1, 4]
    with pytest.raises(ValueError, match="use a new folder"):
        append_and_search("another", make_post(1, "x"))


def test_repair_recovers_all_complete_posts_from_concatenated_lines(spark, tmp_path):
    # Synthetic, deliberately malformed lines.
    lines = {
        '{"id":"1","message":"{}"}{"id":"2"}': [1, 2],
        '{"id":"3"}{"id":"4","message":"cu': [3],
        '{"id":"5","mess{"topic":"t","id":"6"}': [6],
        'ge":"x"}{ "id":"7","stickers":"u"}': [7],
        'x{"id":"8","quoted":{"id":"9"},"message":"{\\"id\\":10}"}': [8],
        '{"id":"11",': [],
    }
    rows = [
        {"line_id": n, "received_at": NOON, "line": line}
        for n, line in enumerate(lines)
    ]
    repaired_df = quarantine_repair(spark, write_tables(tmp_path, feed_lines=rows))
    expected = [(n, post_id) for n, ids in enumerate(lines.values()) for post_id in ids]
    assert sorted(repaired_df.select("line_id", "id").collect()) == expected


def test_error_pages_and_timeouts_count_as_skipped_pages(spark, tmp_path):
    valid_html = '<span id="bloc-title-forum">t</span>'
    fetches = [
        (1, 1, valid_html),
        (1, 2, "<p>Error"),
        (1, 3, valid_html),
        (1, 5, None),
        (2, 2, None),
    ]
    pages = [
        {
            "fetch_id": n,
            "fetched_at": NOON,
            "url": f"/t-{thread}-{page}-x.htm",
            "html": html,
        }
        for n, (thread, page, html) in enumerate(fetches)
    ]
    gaps = sorted(
        skipped_pages(spark, write_tables(tmp_path, topic_pages=pages)).collect()
    )
    assert gaps == [(1, 2, 2, NOON, NOON), (1, 4, 5, NOON, None), (2, 1, 2, None, None)]


def test_archive_leaderboards_respect_parameters(spark, tmp_path):
    post = {
        "id": 1,
        "message": "b b aa aa c cc",
        "stickers": ["x1", "y", "y"],
        "received_at": NOON,
    }
    source_dir = write_tables(tmp_path, forum_posts=[post, post])
    output_dir = str(tmp_path / "boards")
    archive_boards(spark, source_dir, output_dir, prefix="x", min_length=2, words=1)
    assert sorted(
        spark.read.parquet(output_dir).collect(), key=lambda row: row.kind
    ) == [
        ("author", 1, None, 2, 1),
        ("sticker", 1, "x1", 2, 1),
        ("topic", 1, None, 2, 1),
        ("word", 1, "aa", 4, 2),
    ]
