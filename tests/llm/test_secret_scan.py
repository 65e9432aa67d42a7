"""Tests for secret detection and redaction. All keys and passwords in this file are fake."""

import hashlib
import re
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pyspark.sql
import pytest
from hypothesis import given
from hypothesis import strategies as st

from postfeed.llm.queries import leaked_secrets, read_documents
from postfeed.llm.secret_examples import generate_labelled_tokens
from postfeed.llm.secret_scan import (
    SecretModel,
    find_base_spans,
    find_secrets,
    train_secret_model,
)
from tests.llm.support import assert_same_rows, documents

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]


@pytest.fixture(scope="module")
def model(spark, corpus_dir) -> SecretModel:
    return train_secret_model(
        generate_labelled_tokens(read_documents(spark, corpus_dir))
    )


def flagged_fraction(spark, model: SecretModel, tokens: list[str]) -> float:
    result_df = find_secrets(
        documents(spark, [f"see {token} here" for token in tokens]), model
    )
    return result_df.filter("size(spans) > 0").count() / len(tokens)


def test_report_matches_reference_spans(spark, odd_corpus_dir, odd_corpus):
    def build_expected_row(doc: dict) -> tuple:
        spans = sorted(reference_spans(doc["text"] or ""), key=lambda span: span[1])
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    assert_same_rows(
        leaked_secrets(spark, odd_corpus_dir).drop("spans"),
        map(build_expected_row, odd_corpus),
    )


TEXT_FRAGMENTS = [
    *"=: '\"😀",
    "Token",
    "toKen",
    "API_KEY",
    "AKIA",
    "ABCDEFG1",
    "0123456789ab",
    "x",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_spans(text):
    assert [span[:3] for span in find_base_spans(text)] == reference_spans(text)


@pytest.mark.parametrize("letters", [f"{ascii_letters}+/", ascii_uppercase, "abcdef"])
def test_detects_unseen_random_strings(spark, model, letters):
    random = Random(1)
    keys = [
        "".join(random.choices(letters + digits, k=random.randint(18, 23)))
        for _ in range(500)
    ]
    assert flagged_fraction(spark, model, keys) >= 0.97


@pytest.mark.parametrize("length", [20, 24, 32])
def test_fully_redacts_keys_in_url_paths(spark, model, length):
    templates = [
        "https://example.com/account/password-reset/%s",
        "https://example.com/api/v2/notifications/webhooks/incoming/%s/status",
    ] * 150
    random = Random(length)
    texts = [
        template % "".join(random.choices(ascii_letters + digits, k=length))
        for template in templates
    ]
    rows = find_secrets(documents(spark, texts), model).collect()
    num_correct = sum(
        row.redacted == template % "[RANDOM]" for row, template in zip(rows, templates)
    )
    assert num_correct >= 0.97 * len(templates)


def test_redacts_all_keys_in_long_path_without_false_positives(spark, model):
    key = "Zk8x2QpL9vR4tY7wB1nM6cJ3"
    path = "/account/service/download/document/version/"
    benign_texts = [
        f"com{path}1234567890123456789012",
        f"com{path}2024/05/17/update-the-user-policy",
    ]
    texts = [
        (path + key) * 5000,
        f"{path}accountServiceDownloadDocument{key}",
        *benign_texts,
    ]
    redacted = [
        row.redacted for row in find_secrets(documents(spark, texts), model).collect()
    ]
    assert redacted[0].split("[RANDOM]") == [path] * 5000 + [""]
    assert redacted[1:] == [f"{path}[RANDOM]", *benign_texts]


def test_low_false_positive_rate_on_real_identifiers(spark, model):
    namespaces = (
        pyspark.sql.functions,
        pyspark.sql.DataFrame,
        pyspark.RDD,
        pyspark.errors,
        pyspark,
    )
    names = [
        name for namespace in namespaces for name in dir(namespace) if len(name) >= 16
    ]
    assert len(names) > 100 and flagged_fraction(spark, model, names) <= 0.02


def test_corpus_scan_finds_only_base_spans(spark, model, corpus_dir):
    result_df = find_secrets(read_documents(spark, corpus_dir), model)
    assert result_df.filter("exists(spans, span -> NOT span.is_base)").count() == 0


def test_redacts_secrets_and_preserves_nulls(spark, model):
    texts = ["use Zk8x2QpL9vR4tY7wB1nM6cJ3 or token=hunter22;", None, "x9Qz7" * 100_000]
    rows = find_secrets(documents(spark, texts), model).collect()
    assert [row.redacted for row in rows] == [
        "use [RANDOM] or [ASSIGN];",
        None,
        "[RANDOM]",
    ]


def test_model_without_valid_samples_returns_zero_evidence(spark):
    rows = [(None, True), ("abcd", None)]
    samples_df = spark.createDataFrame(rows, "token string, is_random boolean")
    assert train_secret_model(samples_df).evidence("Zk8x2QpL9vR4tY7w") == 0
