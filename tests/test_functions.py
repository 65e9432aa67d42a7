"""Tests for the column expressions, using hand-picked values."""

from datetime import datetime

from pyspark.sql import functions as F

from postfeed.functions.clock import floor_time, micros_between, posted_time
from postfeed.functions.render import labelled_text, plain_text, sticker_text
from postfeed.functions.text import is_word, raw_terms, tokens, utf16_length
from postfeed.functions.urls import origin, thread_number


def assert_maps(spark, column_fn, cases: dict, input_type: str = "string") -> None:
    df = spark.createDataFrame([(value,) for value in cases], f"value {input_type}")
    assert dict(df.select("value", column_fn("value")).collect()) == cases


def test_utf16_length_counts_emoji_as_two_code_units(spark):
    assert_maps(
        spark, utf16_length, {"": 0, "élève": 5, "～～": 2, "a😀😀": 5, None: None}
    )


def test_is_word_requires_at_least_five_code_units(spark):
    short = ["abcd", "éééé", "～～～～", "😀😀", "ab😀"]
    long = ["abcde", "ééééé", "a😀😀", "abc😀"]
    assert_maps(spark, is_word, dict.fromkeys(short, False) | dict.fromkeys(long, True))


def test_only_trailing_empty_tokens_are_dropped(spark):
    cases = {
        " a  b  ": ["", "a", "", "b"],
        "a\tb\n": ["a\tb\n"],
        "": [""],
        "  ": None,
        None: None,
    }
    assert_maps(spark, tokens, cases)


def test_terms_keep_accents_and_digits(spark):
    assert_maps(
        spark, raw_terms, {"L'été_2024😀é!": ["L", "été", "2024", "é"], "?": []}
    )


def test_posted_time_parses_only_complete_valid_timestamps(large_scale_spark):
    valid_cases = {
        "29 février 2024 à 14:03:22": datetime(2024, 2, 29, 14, 3, 22),
        "\n 31 mars 2024 à 02:30:00\xa0": datetime(2024, 3, 31, 2, 30),
        "01 août 2024 à 00:00:00": datetime(2024, 8, 1),
    }
    invalid_inputs = [
        None,
        "14:03:22",
        "29 février 2023 à 14:03:22",
        "05 fevrier 2024 à 14:03:22",
        "5 février 2024 à 14:03:22",
        "05 février 2024 à 24:00:00",
        "05 février 2024 à 14:03:60",
    ]
    assert_maps(
        large_scale_spark, posted_time, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_timestamp_arithmetic_ignores_daylight_saving(large_scale_spark):
    dst_gap_time = datetime(2024, 3, 31, 2, 30, 5, 999999)
    floored = {dst_gap_time: datetime(2024, 3, 31, 2, 30, 3)}
    assert_maps(
        large_scale_spark, lambda ts: floor_time(ts, 3), floored, "timestamp_ntz"
    )
    midnight = F.expr("TIMESTAMP_NTZ '2024-03-31 00:00:00'")
    elapsed = {datetime(2024, 3, 31, 4): 4 * 3600 * 10**6}
    assert_maps(
        large_scale_spark,
        lambda ts: micros_between(midnight, ts),
        elapsed,
        "timestamp_ntz",
    )


def test_url_origin_is_not_normalized(spark):
    cases = {
        "https://Host:80/a/b": "https://Host:80",
        "http://h": "http://h",
        "HTTP://h/": "other",
    }
    assert_maps(spark, origin, cases)


def test_thread_number_uses_first_match(spark):
    assert_maps(
        spark,
        thread_number,
        {"/t-007-1-a/t-8-": 7, f"/t-{'1' * 19}-": None, "/t-5": None},
    )


def test_post_rendering_formats(spark):
    schema = "hour string, topic string, auteur string, message string, stickers array<string>"
    posts = spark.createDataFrame(
        [("h", "t", None, "m", ["a", None]), (None,) * 5], schema
    )
    assert posts.select(plain_text(), labelled_text(), sticker_text()).collect() == [
        (
            "h\nt\nnull\nm\na\nnull",
            "Topic: t\nPseudo: None\nm\n['a', None]\nh",
            "a null ",
        ),
        ("null\nnull\nnull\nnull", "Topic: None\nPseudo: None\nNone\nNone\nNone", ""),
    ]
