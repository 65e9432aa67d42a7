"""Tests for model accuracy on holdout days, absence of data leakage, and reuse of saved models."""

from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from itertools import islice
from random import Random

import numpy as np
import pandas as pd
import pytest
import regex

from postfeed.functions.urls import STICKER_PREFIX
from postfeed.models.anomalies import activity_anomalies
from postfeed.models.chances import poll_yield_prediction, topic_takeoff
from postfeed.models.forecast import hourly_volume_forecast
from postfeed.models.recommendations import sticker_recommendations
from postfeed.models.suggestions import sticker_from_text
from postfeed.models.themes import topic_themes
from postfeed.models.word_vectors import find_nearest_words, word_neighbours
from tests.support import by_hand
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import NOON, read_rows, write_tables


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(params=["sample", "odd"])
def folder(request, sample, odd_dir) -> str:
    return sample if request.param == "sample" else odd_dir


def holdout_start(timestamps, days: int = 7) -> datetime:
    return datetime.combine(max(timestamps).date(), time()) - timedelta(days=days - 1)


def split_posts(folder: str) -> tuple[list[dict], list[dict]]:
    posts = by_hand.posts(folder)
    cutoff = holdout_start(post["received_at"] for post in posts)
    train_posts = [post for post in posts if post["received_at"] < cutoff]
    return train_posts, [post for post in posts if post["received_at"] >= cutoff]


def stickers_by_author(posts: list[dict]) -> dict[str, set]:
    stickers = defaultdict(set)
    for post in posts:
        if post["auteur"] is not None and by_hand.hosted(post):
            stickers[post["auteur"]].update(by_hand.hosted(post))
    return stickers


def area_under_roc(rows: list) -> float:
    _, labels, scores = map(pd.Series, zip(*rows))
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_recommendations_are_unseen_and_beat_popularity_baseline(spark, folder, sample):
    train_stickers, test_stickers = map(stickers_by_author, split_posts(folder))
    user_counts = Counter(
        sticker for stickers in train_stickers.values() for sticker in stickers
    )
    popular = [
        sticker for sticker, _ in by_hand.top_counts(user_counts, len(user_counts))
    ]
    rows = collect_rows(sticker_recommendations(spark, folder))
    by_author = by_hand.group_rows(rows, "auteur")
    baseline_hits = 0
    for author, seen in train_stickers.items():
        baseline = list(
            islice((sticker for sticker in popular if sticker not in seen), 5)
        )
        baseline_hits += len(test_stickers[author].intersection(baseline))
        recommendations = by_author.pop(author, [])
        assert sorted(row["place"] for row in recommendations) == list(
            range(1, len(baseline) + 1)
        )
        unseen = {
            row["sticker"] for row in recommendations if row["sticker"] in user_counts
        } - seen
        assert len(unseen) == len(baseline)
        assert all(
            row["hit"] == (row["sticker"] in test_stickers[author])
            for row in recommendations
        )
    assert not by_author
    assert folder != sample or sum(row["hit"] for row in rows) >= 1.2 * baseline_hits


def test_suggestions_beat_popularity_baseline(spark, folder, sample):
    train_posts, test_posts = split_posts(folder)
    post_counts = Counter(
        sticker for post in train_posts for sticker in set(by_hand.hosted(post))
    )
    labels = {
        post["id"]: set(by_hand.hosted(post))
        for post in test_posts
        if by_hand.hosted(post)
    }
    rows = sticker_from_text(spark, folder).collect()
    assert sorted(row.id for row in rows) == sorted(labels)
    for post_id, suggested, hit in rows:
        assert len(suggested) == len(post_counts.keys() & suggested) == 5
        assert hit == bool(labels[post_id].intersection(suggested))
    popular = {sticker for sticker, _ in by_hand.top_counts(post_counts, 5)}
    baseline_hits = sum(bool(stickers & popular) for stickers in labels.values())
    assert folder != sample or sum(row.hit for row in rows) >= 1.2 * baseline_hits


def test_topic_takeoff_labels_and_auc(spark, folder, sample):
    excluded = {post["topic"] for post in split_posts(folder)[0]} | {None}
    sizes = Counter(
        post["topic"] for post in by_hand.posts(folder) if post["topic"] not in excluded
    )
    rows = topic_takeoff(spark, folder).collect()
    expected = [(topic, n >= 20) for topic, n in sizes.items() if n >= 5]
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert all(0 <= row.score <= 1 for row in rows)
    assert folder != sample or area_under_roc(rows) >= 0.62


def test_poll_yield_labels_and_auc(spark, folder, sample):
    polls = sorted(
        read_rows(folder, "topic_polls"), key=lambda p: (p["polled_at"], p["poll_id"])
    )
    cutoff = holdout_start([polls[-1]["polled_at"]], 3)
    high_water_marks = {}
    expected = []
    for poll in polls:
        max_id = max(
            (post_id for post_id in poll["post_ids"] if post_id is not None), default=-1
        )
        if poll["topic"] in high_water_marks and poll["polled_at"] >= cutoff:
            expected.append((poll["poll_id"], max_id > high_water_marks[poll["topic"]]))
        high_water_marks[poll["topic"]] = max(
            max_id, high_water_marks.get(poll["topic"], -1)
        )
    rows = poll_yield_prediction(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert all(0 <= row.score <= 1 for row in rows)
    assert folder != sample or area_under_roc(rows) >= 0.75


def test_forecast_beats_seasonal_naive_baseline(spark, folder, sample):
    timestamps = [post["received_at"] for post in by_hand.posts(folder)]
    counts = Counter(ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps)
    hours = [holdout_start(timestamps) + timedelta(hours=hour) for hour in range(168)]
    rows = sorted(hourly_volume_forecast(spark, folder).collect())
    assert [row[:2] for row in rows] == [(hour, counts[hour]) for hour in hours]
    assert all(0 <= row.forecast < float("inf") for row in rows)
    error = sum(abs(row.forecast - row.actual) for row in rows)
    naive_error = sum(
        abs(counts[hour - timedelta(days=7)] - counts[hour]) for hour in hours
    )
    assert folder != sample or error <= 0.9 * naive_error


def test_intra_theme_similarity_is_at_least_twice_inter_theme(spark, sample):
    term_freqs = defaultdict(Counter)
    for post in by_hand.posts(sample):
        term_freqs[post["topic"]].update(by_hand.words(post))
    term_freqs = {
        t: words
        for t, words in term_freqs.items()
        if t is not None and words.total() >= 50
    }
    doc_freqs = Counter(word for words in term_freqs.values() for word in words)
    rows = topic_themes(spark, sample).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (t, w.total()) for t, w in term_freqs.items()
    )

    word_index = {word: i for i, word in enumerate(doc_freqs)}
    sums = np.zeros((8, len(word_index)))
    sizes = np.zeros(8)
    for topic, _, theme in rows:
        words = term_freqs[topic]
        tfidf = np.array(
            [n * np.log(len(rows) / doc_freqs[word]) for word, n in words.items()]
        )
        sums[theme, [word_index[word] for word in words]] += tfidf / np.linalg.norm(
            tfidf
        )
        sizes[theme] += 1
    assert 0 < sizes.min() and sizes.max() <= len(rows) / 2
    intra_sim = ((sums**2).sum() - len(rows)) / (sizes * (sizes - 1)).sum()
    inter_sim = ((sums.sum(axis=0) ** 2).sum() - (sums**2).sum()) / (
        len(rows) ** 2 - sizes @ sizes
    )
    assert intra_sim >= 2 * inter_sim


def test_themes_are_deterministic_and_apply_to_new_topics(
    spark, large_scale_spark, odd_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    themes = collect_rows(topic_themes(spark, odd_dir, model_path))
    assert_rows(topic_themes(large_scale_spark, odd_dir), themes)

    original_row = themes[-1]
    posts = [
        post
        for post in by_hand.posts(odd_dir)
        if post["topic"] == original_row["topic"]
    ]
    source = write_tables(
        tmp_path, forum_posts=[post | {"topic": "new"} for post in posts]
    )
    assert_rows(
        topic_themes(spark, source, model_path), [original_row | {"topic": "new"}]
    )


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (sticker_recommendations, "hit"),
        (sticker_from_text, "hit"),
        (topic_takeoff, "took_off"),
        (hourly_volume_forecast, "actual"),
    ],
)
def test_extra_holdout_posts_do_not_change_predictions(
    spark, data_dir, tmp_path, job, outcome
):
    folder = str(data_dir / "sf0.01")
    archive = read_rows(folder, "forum_posts")
    latest_ts = max(post["received_at"] for post in archive)
    overrides = {"received_at": latest_ts, "stickers": [f"{STICKER_PREFIX}/new.png"]}
    extra_posts = [
        post | overrides | {"id": post["id"] + 2**50} for post in split_posts(folder)[1]
    ]
    before = job(spark, folder).drop(outcome)
    after = job(spark, write_tables(tmp_path, forum_posts=archive + extra_posts)).drop(
        outcome
    )
    assert_rows(
        after.join(before, before.columns[0], "left_semi"), collect_rows(before)
    )


def test_saved_model_scores_polls_without_label_leakage(spark, odd_dir, tmp_path):
    model_path = tmp_path / "model"
    scores = dict(
        poll_yield_prediction(spark, odd_dir, model_path).drop("fresh").collect()
    )
    mtimes = {path: path.stat().st_mtime_ns for path in model_path.rglob("*")}

    polls = read_rows(odd_dir, "topic_polls")
    scored_polls = (poll for poll in polls if poll["poll_id"] in scores)
    latest_poll = max(
        scored_polls, key=lambda poll: (poll["polled_at"], poll["poll_id"])
    )
    modified = [
        poll | {"post_ids": [2**60]} if poll is latest_poll else poll for poll in polls
    ]
    rescored = poll_yield_prediction(
        spark, write_tables(tmp_path, topic_polls=modified), model_path
    )
    assert {row.poll_id: row.score for row in rescored.collect()} == scores
    assert {path: path.stat().st_mtime_ns for path in model_path.rglob("*")} == mtimes


def test_words_with_similar_contexts_are_neighbours(spark, tmp_path):
    # Synthetic messages, each drawn from one of ten disjoint vocabularies.
    rng = Random(4)
    messages = (
        " ".join(f"group{i % 10}word{rng.randrange(12)}" for _ in range(8))
        for i in range(1500)
    )
    posts = [
        {"id": n, "message": text, "received_at": NOON}
        for n, text in enumerate(messages)
    ]
    rows = word_neighbours(spark, write_tables(tmp_path, forum_posts=posts)).collect()
    assert len(rows) == 10 * 12 * 5
    assert all(
        row.word[:6] == row.neighbour[:6] and row.word != row.neighbour for row in rows
    )


def test_every_word_with_context_has_neighbours(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    messages = [(post["message"] or "").lower() for post in by_hand.posts(folder)]
    tokenized = [regex.findall(r"[\p{L}\p{M}\p{Nd}]+", message) for message in messages]
    words = {
        word
        for terms in tokenized
        if len(terms) > 1
        for word in terms
        if len(word) >= 5
    }
    neighbour_counts = Counter(
        row.word for row in word_neighbours(spark, folder).collect()
    )
    assert neighbour_counts == dict.fromkeys(words, 5)


@pytest.mark.parametrize(
    ("block_rows", "least_recall"), [(2048, 1), (100, 0.9), (11, 0.9)]
)
def test_blocked_nearest_neighbour_search_meets_minimum_recall(
    spark, block_rows, least_recall
):
    rng = np.random.default_rng(5)
    vectors = (
        rng.normal(size=(40, 16)).repeat(25, axis=0) + rng.normal(size=(1000, 16)) / 2
    )
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    top5_threshold = np.sort(vectors @ vectors.T)[:, -6]
    rows = [(str(word), vector) for word, vector in enumerate(vectors.tolist())]
    vectors_df = spark.createDataFrame(rows, "word string, vector array<float>")
    neighbours = find_nearest_words(vectors_df, block_rows=block_rows).collect()
    hits = sum(
        row.similarity >= top5_threshold[int(row.word)] - 2e-5 for row in neighbours
    )
    assert len(neighbours) == 5000 and hits >= least_recall * 5000


@pytest.mark.parametrize(
    ("job", "measure"), [(word_neighbours, "similarity"), (activity_anomalies, "score")]
)
def test_metrics_are_finite_on_edge_cases(large_scale_spark, odd_dir, job, measure):
    values = [row[measure] for row in collect_rows(job(large_scale_spark, odd_dir))]
    assert values and np.isfinite(values).all()


def test_injected_spam_burst_has_highest_anomaly_score(spark, data_dir, tmp_path):
    # Simulate a bot that posts the same message with three stickers for ten minutes.
    archive = read_rows(str(data_dir / "sf0.01"), "forum_posts")
    bot = {
        "auteur": "bot",
        "topic": "raid",
        "message": "spam",
        "stickers": [STICKER_PREFIX] * 3,
    }
    spam = [
        bot | {"id": n, "received_at": NOON + timedelta(seconds=3 * n)}
        for n in range(200)
    ]
    rows = activity_anomalies(
        spark, write_tables(tmp_path, forum_posts=archive + spam)
    ).collect()
    flagged = {(row.item, row.signal) for row in rows if row.hour_start == NOON}
    assert {
        (item, s) for item in ("bot", "raid") for s in ("surge", "repetition")
    } <= flagged
    assert max(rows, key=lambda row: row.score).item in ("bot", "raid")
    assert len(rows) < len(archive) / 100


@pytest.mark.parametrize("hours", [1, 24, 72])
def test_flags_constant_rate_bot_but_not_busy_topic(spark, data_dir, tmp_path, hours):
    # Simulate a bot posting one message 50 times an hour, and an equally busy multi-author topic.
    def make_constant_rate_posts(first_id: int, count: int) -> list[dict]:
        timestamps = (NOON + timedelta(seconds=72 * n) for n in range(count))
        return [
            {"id": n, "received_at": ts} for n, ts in enumerate(timestamps, first_id)
        ]

    bot_posts = [
        post | {"auteur": "bot", "message": "spam"}
        for post in make_constant_rate_posts(0, 50 * hours)
    ]
    busy_topic_posts = [
        post
        | {
            "topic": "busy",
            "auteur": f"fan{post['id'] % 400}",
            "message": f"{post['id']}",
        }
        for post in make_constant_rate_posts(10_000, 50 * 72)
    ]
    archive = (
        read_rows(str(data_dir / "sf0.01"), "forum_posts")
        + bot_posts
        + busy_topic_posts
    )
    rows = activity_anomalies(
        spark, write_tables(tmp_path, forum_posts=archive)
    ).collect()
    assert Counter(row.signal for row in rows if row.item == "bot") == {
        "surge": hours,
        "repetition": hours,
    }
    non_bot_rows = [row for row in rows if row.item != "bot"]
    assert (
        not any(row.item == "busy" for row in non_bot_rows) and len(non_bot_rows) < 60
    )
