"""Test PII detection and redaction. All addresses, numbers and names in this file are synthetic."""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from postfeed.llm.boosting import (
    calibrate_trees,
    fit_trees,
    logistic,
    find_threshold_for_precision,
)
from postfeed.llm.pii import PiiModel, find_pii, train_pii_model
from postfeed.llm.pii_candidates import find_base_spans
from postfeed.llm.pii_examples import made_up_example, generate_synthetic_examples
from postfeed.llm.queries import personal_data
from postfeed.llm.spans import redact
from tests.llm.support import assert_same_rows, documents

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if passes(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark) -> PiiModel:
    return train_pii_model(generate_synthetic_examples(spark))


def test_report_spans_match_reference_patterns(spark, odd_corpus_dir, odd_corpus):
    def build_expected_row(doc: dict) -> tuple:
        spans = reference_spans(doc["text"] or "")
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    assert_same_rows(
        personal_data(spark, odd_corpus_dir).drop("spans"),
        map(build_expected_row, odd_corpus),
    )


TEXT_FRAGMENTS = [
    *"a_@.+- (😀",
    "1",
    "00",
    "256",
    "a@b.c",
    "1.2.3.4",
    "4111111111111111",
    "+1 555",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [span[:3] for span in find_base_spans(text)] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        (
            "Reach me at jo.bloggs [at] example [dot] org today",
            "Reach me at [EMAIL] today",
        ),
        ("Ask jane.doe at example.com today", "Ask [EMAIL] today"),
        ("Ask jane AT example.org today", "Ask [EMAIL] today"),
        ("email: jane at example.com", "email: [EMAIL]"),
        ("écrire à élodie.92@example.com", "écrire à [EMAIL]"),
        ("The office is on (415) 555-0132.", "The office is on [PHONE]."),
        ("Please call 4155550132 after six", "Please call [PHONE] after six"),
        ("Mon numéro : 06 12 34 56 78", "Mon numéro : [PHONE]"),
        ("from 192.0.2.173 4111111111111111 paid", "from [IP] [CARD] paid"),
        ("x +1 (415) 555-0132 4111111111111111 y", "x [PHONE] [CARD] y"),
        ("Their SSN is 123-45-6789.", "Their SSN is [SSN]."),
        ("Pay into GB82 WEST 1234 5698 7654 32 now", "Pay into [IBAN] now"),
        (
            "Sam was born on 14/07/1985 in a village",
            "Sam was born on [BIRTH_DATE] in a village",
        ),
        (
            "They live at 221 Example Street, upstairs",
            "They live at [ADDRESS], upstairs",
        ),
        ("seen at 2001:db8::8a2e:370:7334 twice", "seen at [IP] twice"),
    ],
)
def test_redacts_pii_missed_by_base_rules(model, text, redacted):
    assert redact(text, model.scan(text)) == redacted


@pytest.mark.parametrize(
    "text",
    [
        "Your order 4155550132 has left",
        "The treaty was signed on 14/07/1985 in a village",
        "The maps are hosted at example.com now",
        "Please contact us at example.com today",
        "We meet at 12:30:45 sharp",
        "It ran in 1984 1999 2004 2012 and sold 120000000 units",
        "The constant is 3.14159265358979 or so",
        "Lot 4111111111111112 fails its check",
    ],
)
def test_no_false_positives_on_pii_like_text(model, text):
    assert model.scan(text) == []


def test_precision_and_recall_on_unseen_examples(model):
    true_positives = n_predicted = n_expected = 0
    for text, spans in map(made_up_example, range(10**6, 10**6 + 1500)):
        predicted = model.scan(text)
        true_positives += len({span[:3] for span in predicted}.intersection(spans))
        n_predicted += sum(not span.is_base or span[:3] in spans for span in predicted)
        n_expected += len(spans)
    assert true_positives >= 0.97 * n_predicted and true_positives >= 0.95 * n_expected


def test_finds_no_pii_in_documents_without_numbers_or_addresses(model, corpus):
    clean = [
        doc["text"]
        for doc in corpus
        if not re.search(r"@|\d{3}|\d\.\d+\.\d", doc["text"])
    ]
    assert len(clean) > 800 and not any(map(model.scan, clean))


@pytest.mark.parametrize("unit", ["a", "1", "1.", "+1 ", "a@", "1 "])
def test_scans_long_adversarial_input_in_linear_time(model, unit):
    start_time = time.process_time()
    spans = model.scan("@ " + unit * (100_000 // len(unit)) + "; x@example.com")
    assert (
        any(span.kind == "email" for span in spans)
        and time.process_time() - start_time < 10
    )


def test_redaction_preserves_nulls_and_merges_overlapping_spans(spark, model):
    rows = find_pii(
        documents(spark, [None, "", "a 192.0.2.1@example.com b"]), model
    ).collect()
    assert [row.redacted for row in rows] == [None, "", "a [EMAIL] b"]
    assert [len(row.spans) for row in rows] == [0, 0, 2]


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both personal data and look-alikes"):
        train_pii_model(generate_synthetic_examples(spark, 0))


def test_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 8, (9000, 3))
    true_probs = np.where((features[:, 0] > 3) ^ (features[:, 1] > 5), 0.9, 0.2)
    labels = rng.random(len(features)) < true_probs
    trees = calibrate_trees(
        fit_trees(features[:6000], labels[:6000], 20), features[6000:], labels[6000:]
    )
    assert np.abs(logistic(trees.margins(features)) - true_probs).mean() < 0.05


def test_threshold_increases_to_meet_target_precision():
    probs = np.array([0.2, 0.6, 0.7, 0.8, 0.9])
    labels = np.array([1, 1, 0, 1, 1])
    assert [
        find_threshold_for_precision(target, probs, labels) for target in (0.7, 0.9)
    ] == [0.5, 0.7]
