"""Test license detection. The notices in this file are synthetic test data."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postfeed.llm.license_rules import RULES, Rule
from postfeed.llm.licenses import find_licenses
from postfeed.llm.queries import license_statements
from tests.llm.support import assert_same_rows, documents

PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Licensed under the Apache License,\n * Version 2.0": ["apache-2.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0"],
    "https://creativecommons.org/licenses/by-nd/3.0/": ["cc-by-nd-3.0"],
    "a Creative Commons Attribution-NonCommercial-NoDerivatives licence": [
        "cc-by-nc-nd"
    ],
    "Dual: BSD-3-Clause or MPL v2.0": ["bsd-3-clause", "mpl-2.0"],
    "ALL RIGHTS RESERVED": ["all-rights-reserved"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "This is not licensed under the Apache License.": [],
    "This photo is not in the public domain.": [],
    "Sie kam mit dem Zug, and the general public took artistic license.": [],
    "permit licenses, émit license": [],
}


def test_report_positions_match_reference_search(spark, odd_corpus_dir, odd_corpus):
    def build_expected_row(doc: dict) -> tuple:
        text = (doc["text"] or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        matches = {
            start: label
            for label, phrase in PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        bounds = min(matches, default=None), max(matches, default=None)
        return (
            doc["doc_id"],
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted(set(matches.values()))),
        )

    result_df = license_statements(spark, odd_corpus_dir)
    assert_same_rows(
        result_df.drop("labels", "score"), map(build_expected_row, odd_corpus)
    )


def test_most_specific_rule_takes_precedence(spark):
    rows = find_licenses(documents(spark, NOTICES)).collect()
    assert {
        row.text: [match.label for match in row.detections] for row in rows
    } == NOTICES


def test_keeps_base_labels_and_reports_code_point_offsets(spark):
    text = (
        "😀 é: GNU Lesser General-Public\nLicense; not licensed under the mit_license"
    )
    [row] = find_licenses(documents(spark, [text])).collect()
    assert row.labels == ["gpl", "lgpl", "mit"] and row.score == 0.8
    assert [
        (match.word, text[match.start : match.end])
        for match in row.base + row.detections
    ] == [
        (4, "General-Public\nLicense"),
        (11, "mit_license"),
        (2, "GNU Lesser General-Public\nLicense"),
    ]


def test_breaks_ties_by_rule_order_and_skips_rules_without_keyword_match(spark):
    rules = [
        Rule(label, (keyword,), "a b", 1, 1.0) for label, keyword in ("xz", "ya", "zb")
    ]
    assert find_licenses(documents(spark, ["a b"]), rules).first().labels == ["y"]


@pytest.mark.parametrize("rules", [RULES[i::4] for i in range(4)])
def test_every_rule_match_contains_a_rule_keyword(rules):
    assert len(RULES) >= 200
    for rule in rules:

        @settings(
            max_examples=8, deadline=None, suppress_health_check=list(HealthCheck)
        )
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def assert_contains_keyword(match):
            assert set(rule.keywords).intersection(match.split(" "))

        assert_contains_keyword()
