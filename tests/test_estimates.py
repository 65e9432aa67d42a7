"""Compare sketch estimates with exact counts on the largest sample and on edge-case rows."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from postfeed.plans.boards import estimates
from postfeed.streaming.counts import stream_approx_heavy_words
from tests.support import by_hand
from tests.support.compare import collect_rows
from tests.support.tables import make_feed_line, read_rows, write_tables


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_dir, odd_dir) -> str:
    return str(data_dir / "sf0.1") if request.param == "sample" else odd_dir


def test_distinct_counts_are_within_five_percent(spark, folder, tmp_path):
    seen = defaultdict(set)
    for post in read_rows(folder, "forum_posts"):
        for kind, items in by_hand.items(post).items():
            for item in items:
                seen[post["received_at"].date(), kind].add(item)

    def expected_count(kind, start, end):
        daily_items = (
            items
            for (day, k), items in seen.items()
            if k == kind and start <= day <= end
        )
        return pytest.approx(len(set().union(*daily_items)), rel=0.05)

    days = sorted({day for day, _ in seen})
    rows = estimates.approx_distinct_counts(
        spark, folder, str(tmp_path / "sketches")
    ).collect()
    assert sorted((row.day, row.kind) for row in rows) == sorted(seen)
    for day, kind, day_estimate, total_estimate in rows:
        assert day_estimate == expected_count(kind, day, day)
        assert total_estimate == expected_count(kind, days[0], day)

    sketches = spark.read.parquet(str(tmp_path / "sketches"))
    assert max(len(row.sketch) for row in sketches.collect()) < 17_000
    for kind, estimate in estimates.estimate_distinct_between(
        sketches, days[3], days[9]
    ).collect():
        assert estimate == expected_count(kind, days[3], days[9])


def test_length_quantile_rank_error_is_within_half_a_percent(spark, folder):
    lengths_by_day = defaultdict(list)
    for post in read_rows(folder, "forum_posts"):
        if post["message"] is not None:
            lengths_by_day[post["received_at"].date()].append(len(post["message"]))
    rows = estimates.approx_message_length_quantiles(spark, folder).collect()
    assert sorted(row.day for row in rows) == sorted(lengths_by_day)
    for day, message_count, *quantiles, max_length in rows:
        lengths = sorted(lengths_by_day[day])
        assert (message_count, max_length) == (len(lengths), lengths[-1])
        for probability, length in zip((0.5, 0.9, 0.99), quantiles):
            assert length in lengths
            assert (
                bisect_left(lengths, length)
                <= (probability + 0.005) * message_count + 1
            )
            assert (
                bisect_right(lengths, length)
                >= (probability - 0.005) * message_count - 1
            )


def test_audience_overlaps_are_within_five_percent(spark, folder):
    usage_counts = Counter()
    audience = defaultdict(set)
    for post in read_rows(folder, "forum_posts"):
        for sticker in by_hand.hosted(post):
            usage_counts[sticker] += 1
            audience[sticker] |= {post["auteur"]} - {None}
    top_stickers = sorted(
        sticker for sticker, _ in by_hand.top_counts(usage_counts, 15)
    )
    rows = sorted(estimates.approx_audience_overlap(spark, folder).collect())
    assert [row[:2] for row in rows] == list(combinations(top_stickers, 2))
    for a, b, union_estimate, intersection_estimate in rows:
        tolerance = 0.05 * len(audience[a] | audience[b])
        assert abs(union_estimate - len(audience[a] | audience[b])) <= tolerance
        assert abs(intersection_estimate - len(audience[a] & audience[b])) <= tolerance


def test_heavy_hitter_error_bounds_hold_when_vocabulary_exceeds_state_capacity(
    spark, tmp_path
):
    rng, counts = Random(3), Counter()
    for batch in range(3):
        # Most words occur once. The other counts range from far below to far above the threshold.
        words = [f"rare-{batch}-{i}" for i in range(120_000)]
        words += [f"heavy-{i}" for i in range(100) for _ in range(i * (batch + 2))]
        rng.shuffle(words)
        counts.update(words)
        lines = [
            make_feed_line(batch * 500 + i, message=" ".join(words[i::500]))
            for i in range(500)
        ]
        source = write_tables(tmp_path / "source", feed_lines=lines)
        rows = collect_rows(
            stream_approx_heavy_words(spark, source, str(tmp_path / "job"))
        )

        total, reported = counts.total(), {row["word"]: row["estimate"] for row in rows}
        assert {row["total"] for row in rows} == {total} and len(reported) == len(rows)
        assert {
            word for word, n in counts.items() if n >= total / 1000
        } <= reported.keys()
        for word, estimate in reported.items():
            assert counts[word] >= total / 2000 >= abs(estimate - counts[word])
