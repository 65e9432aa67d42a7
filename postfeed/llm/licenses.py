"""Detect license statements using prioritized regex rules.

A keyword prefilter selects the candidate rules for each text, so most texts skip all of the several
hundred patterns.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from postfeed.llm.batches import map_values
from postfeed.llm.columns import text_or_empty, with_struct_fields
from postfeed.llm.license_rules import RULES, Rule

# Phrases that are always reported, regardless of context.
BASE_RULES = (
    Rule("mit", ("license",), "mit license", 0, 0.5),
    Rule("apache", ("license",), "apache license", 0, 0.5),
    Rule("gpl", ("license",), "general public license", 0, 0.5),
)

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Equivalent of _WORD for UTF-8 bytes: lowercases A-Z and maps word separators to spaces.
_NORMALIZATION_TABLE = b"".join(
    bytes([code]).lower() if _WORD.match(chr(code)) else b" " for code in range(256)
)

_MATCHES_SCHEMA = (
    "array<struct<label string, word bigint, start int, end int, confidence double>>"
)
_RESULT_SCHEMA = f"n_words long, base {_MATCHES_SCHEMA}, detections {_MATCHES_SCHEMA}, labels array<string>, score double"


class _Match(NamedTuple):
    rule: Rule
    words: range


def find_licenses(
    docs_df: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Scan each full text and add ``n_words``, ``base``, ``detections``, ``labels`` and ``score``.

    ``base`` holds every match of ``BASE_RULES``, and ``detections`` holds the matches of ``rules``
    after overlap resolution. Both are lists of (label, first word index, start, end, confidence) in
    text order. A match is dropped if it overlaps a retained match of higher priority or is contained
    in one of the same priority; ties go to the earlier rule. ``labels`` holds the sorted distinct
    labels of both lists, and ``score`` is the highest confidence. A null or empty text has no words
    or labels and scores 0. No shuffle is required.
    """
    base_matcher = _SignatureMatcher(BASE_RULES)
    rule_matcher = _SignatureMatcher(rules)

    def scan_text(text: str) -> tuple:
        words = text.encode().translate(_NORMALIZATION_TABLE).split()
        match_lists = base_matcher.matches(words), _resolve_overlaps(
            rule_matcher.matches(words)
        )
        locations = [_places(text, matches) for matches in match_lists]
        matched_rules = [match.rule for matches in match_lists for match in matches]
        score = max((rule.confidence for rule in matched_rules), default=0.0)
        return (
            len(words),
            *locations,
            sorted({rule.label for rule in matched_rules}),
            score,
        )

    return with_struct_fields(
        docs_df, map_values(scan_text, text_or_empty(text_col), _RESULT_SCHEMA)
    )


class _SignatureMatcher:
    """Rule matcher backed by a keyword index. Patterns are compiled lazily within each task."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns: dict[int, re.Pattern] = {}
        self._opened_by: dict[bytes, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._opened_by[keyword.encode()].append(rule_id)
        self._keywords = frozenset(self._opened_by)

    def matches(self, words: list[bytes]) -> list[_Match]:
        """Return all matches in rule order."""
        keywords = self._keywords.intersection(words)
        candidates = sorted(
            {rule_id for keyword in keywords for rule_id in self._opened_by[keyword]}
        )
        text = f" {b' '.join(words).decode()} " if candidates else ""
        hits = [
            (rule_id, match)
            for rule_id in candidates
            for match in self._search(rule_id, text)
        ]
        if not hits:
            return []
        offsets = accumulate(
            (len(word) + 1 for word in text[1:-1].split(" ")), initial=0
        )
        word_index_at = {offset: index for index, offset in enumerate(offsets)}
        return [
            _Match(
                self._rules[rule_id],
                range(word_index_at[match.start()], word_index_at[match.end()]),
            )
            for rule_id, match in hits
        ]

    def _search(self, rule_id: int, text: str) -> Iterator[re.Match]:
        if rule_id not in self._patterns:
            self._patterns[rule_id] = re.compile(
                f" (?:{self._rules[rule_id].pattern})(?= )"
            )
        return self._patterns[rule_id].finditer(text)


def _resolve_overlaps(matches: Iterable[_Match]) -> list[_Match]:
    retained, matches_by_word = [], defaultdict(list)
    for match in sorted(
        matches, key=lambda match: (-match.rule.priority, -len(match.words))
    ):
        overlapping = (
            other for word_index in match.words for other in matches_by_word[word_index]
        )
        if not any(_suppresses(other, match) for other in overlapping):
            retained.append(match)
            for word_index in match.words:
                matches_by_word[word_index].append(match)
    return [match for match in retained if match.rule.label]


def _suppresses(other: _Match, match: _Match) -> bool:
    is_contained = match.words[0] in other.words and match.words[-1] in other.words
    return is_contained or other.rule.priority > match.rule.priority


def _places(text: str, matches: list[_Match]) -> list[tuple[str, int, int, int, float]]:
    spans = [word.span() for word in _WORD.finditer(text)] if matches else []
    return [
        (
            rule.label,
            word_range[0],
            spans[word_range[0]][0],
            spans[word_range[-1]][1],
            rule.confidence,
        )
        for rule, word_range in sorted(matches, key=lambda match: match.words[0])
    ]
