"""Tests for the JSON Lines feed format, using synthetic lines that are mostly invalid by design."""

import json
from pathlib import Path

import pytest

from postfeed.plans.archive.feed import posts_export_json
from postfeed.sources.feed import decode_lines
from postfeed.sources.tables import POST_FIELDS
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import NOON, read_rows, write_tables

VALID_LINES = {
    '{"id":"7","hour":"h","topic":"t","auteur":"é","message":"m","stickers":["u"]}': {
        "id": 7,
        "hour": "h",
        "topic": "t",
        "auteur": "é",
        "message": "m",
        "stickers": ["u"],
    },
    ' { "stickers" : [ ] , "id" : 8 }\t\r': {"id": 8, "stickers": []},
    '{"id":"009","auteur":null,"stickers":null}': {"id": 9},
    '{"id":0}': {"id": 0},
    '{"id":999999999999999999}': {"id": 999999999999999999},
    '{"\\u0069d":"\\u0031","message":"\\ud83d\\ude00\\n\\""}': {
        "id": 1,
        "message": '😀\n"',
    },
    '{"id":"x","id":"2","topic":"a","topic":null,"stickers":"x","stickers":[]}': {
        "id": 2,
        "stickers": [],
    },
    '{"id":"3","hour":12,"topic":true,"auteur":["a"],"message":{"k":1}}': {
        "id": 3,
        "hour": "12",
        "topic": "true",
        "auteur": '["a"]',
        "message": '{"k":1}',
    },
    '{"id":"4","stickers":[null,5,false,["u"],{"k":"v"},""]}': {
        "id": 4,
        "stickers": [None, "5", "false", '["u"]', '{"k":"v"}', ""],
    },
    '{"id":"5","ID":"6","Topic":"t","broken":1,"meta":{"id":"0","stickers":1}}': {
        "id": 5
    },
    '{"id":"6","message":"","topic":"null"}': {"id": 6, "message": "", "topic": "null"},
    '{"id":10,"hour":1e2,"topic":-0,"auteur":[ 2.50 ],"message":0.12345678901234567890123}': {
        "id": 10,
        "hour": "1e2",
        "topic": "-0",
        "auteur": "[2.50]",
        "message": "0.12345678901234567890123",
    },
    '{"id":0,"meta":{"id":-0},"stickers":[1.0,[1E+2],{"k":"[v]"},"[u]"]}': {
        "id": 0,
        "stickers": ["1.0", "[1E+2]", '{"k":"[v]"}', "[u]"],
    },
    '{"id":"11","topic":"[a] \\": 1.50, 2]","message":"\\u005bb:"}': {
        "id": 11,
        "topic": '[a] ": 1.50, 2]',
        "message": "[b:",
    },
}
INVALID_LINES = {
    "empty": ["", " ", "\t \t"],
    "malformed": [
        "\r",
        "\xa0",
        "{bad",
        "null",
        "42",
        '"text"',
        '""',
        "[]",
        '[{"id":"1"}]',
        '{"id":"1"',
        '{"id":"1","message":"cut',
        '"id":"1"}',
        '{"id":"1"}{"id":"2"}',
        '{"id":"1"},{"id":"2"}',
        '{"id":"1"},{"id":"end of line"}]}',
        '{"id":"1"}]}',
        '{"id":"1"} x',
        '{"id":"1",}',
        "{'id':'1'}",
        '{id:"1"}',
        '{"id":007}',
        '{"id":"1","page":NaN}',
        '{"id":"1","message":"raw\ttab"}',
        '{"id":"1","other":"bad \\x escape"}',
        '{"id":"1"} // comment',
        '﻿{"id":"1"}',
        '{"id":"1","stickers":"u"}',
        '{"id":"1","stickers":""}',
        '{"id":"1","stickers":"[]"}',
        '{"id":"1","stickers": "\\u005B]"}',
        '{"id":"1","stickers":1.5}',
        '{"id":"1","page":1.5,2:3}',
        '{"id":"1","page":01.5}',
        '{"id":"1","page":1.}',
        '{"id":"1","page":1.5.5}',
        '{"id":"1","page":[1.5 2]}',
        '{"id":"1","stickers":{}}',
        '{"id":"x","stickers":0}',
    ],
    "bad_id": [
        '{"id":-0}',
        "{}",
        '{"id":null}',
        '{"id":""}',
        '{"id":"x12"}',
        '{"id":" 1"}',
        '{"id":"1\\n"}',
        '{"id":"+1"}',
        '{"id":-1}',
        '{"id":1.0}',
        '{"id":1e3}',
        '{"id":true}',
        '{"id":["1"]}',
        '{"id":"١٢"}',
        '{"id":"1234567890123456789"}',
        '{"Id":"1"}',
    ],
}
REJECTION_REASONS = {
    line: reason for reason, lines in INVALID_LINES.items() for line in lines
}


@pytest.fixture(scope="module")
def decoded(spark) -> dict[str, dict]:
    lines = spark.createDataFrame(
        [(line,) for line in [*VALID_LINES, *REJECTION_REASONS]], "line string"
    )
    return {row.pop("line"): row for row in collect_rows(decode_lines(lines))}


@pytest.mark.parametrize("line", VALID_LINES)
def test_valid_line_decodes_to_expected_fields(decoded, line):
    assert decoded[line] == dict.fromkeys([*POST_FIELDS, "reason"]) | VALID_LINES[line]


@pytest.mark.parametrize("line", REJECTION_REASONS)
def test_invalid_line_has_expected_rejection_reason(decoded, line):
    assert decoded[line]["reason"] == REJECTION_REASONS[line]


def test_export_preserves_ids_that_receiver_would_reject(spark, tmp_path):
    ids = [-1, 2**63 - 1]
    source = write_tables(
        tmp_path, forum_posts=[{"id": n, "received_at": NOON} for n in ids]
    )
    assert sorted(row.id for row in posts_export_json(spark, source).collect()) == ids


def test_export_round_trips(spark, odd_dir, tmp_path):
    result = posts_export_json(spark, odd_dir, str(tmp_path / "export"))
    posts = [
        {name: row[name] for name in POST_FIELDS}
        for row in read_rows(odd_dir, "forum_posts")
    ]
    assert_rows(result.drop("line"), posts)

    text = b"".join(
        file.read_bytes() for file in Path(tmp_path / "export").glob("part-*")
    ).decode()
    payloads = [post | {"id": str(post["id"])} for post in posts]
    lines = [
        json.dumps(post, ensure_ascii=False, separators=(",", ":")) for post in payloads
    ]
    assert sorted(text.removesuffix("\n").split("\n")) == sorted(lines)
    assert_rows(result.select("line"), [{"line": line} for line in lines])
