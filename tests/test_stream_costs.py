"""Tests for how often streaming jobs scan a batch's text. Pages, posts and errors are synthetic."""

from random import Random

import pytest

from postfeed.sources.pages import BLOCK_CLASS, DATE_CLASS, TEXT_CLASS, TITLE_ID
from postfeed.sources.sinks import CompactingTable, SortedTable
from postfeed.streaming.receiver import stream_dedup_posts
from postfeed.streaming.runner import quarantine_table
from postfeed.streaming.scraper import stream_pages_to_boards
from tests.support.compare import assert_rows, expected_rows
from tests.support.costs import measured
from tests.support.tables import NOON, make_feed_line, write_tables

MESSAGES = {post_id: Random(post_id).randbytes(5000).hex() for post_id in range(1, 201)}
TEXT_BYTES = sum(map(len, MESSAGES.values()))


def page(title: str, posts: dict) -> str:
    blocks = (
        f'<div class="{BLOCK_CLASS}" data-id="{post_id}"><img><div class="{DATE_CLASS}">'
        f'<span>noon</span></div><div class="{TEXT_CLASS}"><p>{message}</p></div></div>'
        for post_id, message in posts.items()
    )
    return f'<span id="{TITLE_ID}">{title}</span>{"".join(blocks)}'


@pytest.mark.parametrize("listed_keys", [0, SortedTable.LISTED_KEYS])
def test_bookmark_filter_does_not_scan_messages(
    large_scale_spark, tmp_path, monkeypatch, listed_keys
):
    monkeypatch.setattr(CompactingTable, "SMALL_BYTES", 0)
    monkeypatch.setattr(SortedTable, "LISTED_KEYS", listed_keys)
    seen_pages = [
        page("old", {post_id: message}) for post_id, message in MESSAGES.items()
    ]
    duplicates = [
        page("old", {500: "fresh"}),
        page("", {1: "again", "bad": "unreadable"}),
    ] * 2
    pages = [
        {"fetch_id": fetch_id, "fetched_at": NOON, "url": "u", "html": html}
        for fetch_id, html in enumerate(
            [*seen_pages, *duplicates, page("empty", {}), "<p>no title", None]
        )
    ]
    bookmarks = [{"topic": "old", "last_id": 200}, {"topic": None, "last_id": 1}]
    source_dir = write_tables(tmp_path, topic_pages=pages, bookmarks=bookmarks)
    with measured(large_scale_spark) as metrics:
        leaderboards_df = stream_pages_to_boards(large_scale_spark, source_dir)
    assert_rows(leaderboards_df, expected_rows(stream_pages_to_boards, source_dir))
    assert ("author", 1, None, 3) in leaderboards_df.collect()
    assert metrics["read_bytes"] < 2.5 * TEXT_BYTES


def test_deduplication_and_quarantine_each_scan_input_once(spark, tmp_path):
    lines = [
        make_feed_line(line_id, message=message)
        for line_id, message in MESSAGES.items()
    ]
    edge_cases = [
        make_feed_line(300, id=1, message="resent"),
        make_feed_line(301),
        make_feed_line(302, id=None),
    ]
    source_dir = write_tables(tmp_path, feed_lines=lines + edge_cases)
    output_dir = str(tmp_path / "job")
    with measured(spark) as metrics:
        deduplicated_df = stream_dedup_posts(spark, source_dir, output_dir)
    assert_rows(deduplicated_df, expected_rows(stream_dedup_posts, source_dir))
    assert [
        row.line_id for row in quarantine_table(spark, output_dir).read().collect()
    ] == [302]
    assert metrics["read_bytes"] < 2.5 * TEXT_BYTES


def test_duplicate_only_batch_creates_no_partition(spark, tmp_path):
    for line_id, post_id in enumerate([7, 7, 8]):
        source_dir = write_tables(
            tmp_path, feed_lines=[make_feed_line(line_id, id=post_id)]
        )
        deduplicated_df = stream_dedup_posts(spark, source_dir, str(tmp_path / "job"))
    assert sorted(deduplicated_df.select("id", "line_id").collect()) == [(7, 0), (8, 2)]
    assert {path.name for path in tmp_path.glob("job/posts/*")} == {
        "batch=0",
        "batch=2",
    }
    assert not list(tmp_path.glob("job/quarantine/*"))
