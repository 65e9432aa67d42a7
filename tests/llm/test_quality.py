"""Test quality filters against reference counts, labelled data and synthetic low-quality text."""

import math
import re
from collections import Counter
from random import Random
from string import ascii_lowercase, digits

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postfeed.llm.quality import (
    jensen_shannon_distance,
    evaluate_quality,
    learn_references,
)
from postfeed.llm.queries import quality_verdicts, read_documents
from tests.llm.support import assert_same_rows, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str) -> tuple:
    words = WORD.findall(text)
    lines = list(filter(WORD.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_counts_match_reference_implementation(
    large_scale_spark, odd_corpus_dir, odd_corpus
):
    result_df = quality_verdicts(large_scale_spark, odd_corpus_dir)
    counts_df = result_df.selectExpr(
        *result_df.columns[:7], "kept IS NULL OR kept AND base_failed"
    )
    expected = [
        (doc["doc_id"], *reference_counts(doc["text"] or ""), False)
        for doc in odd_corpus
    ]
    assert [dtype for _, dtype in result_df.dtypes[:8]] == ["bigint"] * 6 + [
        "boolean"
    ] * 2
    assert_same_rows(counts_df, expected)


def test_predictions_match_quality_labels(spark, corpus_dir):
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    predictions = {
        row.doc_id: row for row in quality_verdicts(spark, corpus_dir).collect()
    }
    labelled = [(label["quality"], predictions[label["doc_id"]]) for label in labels]
    confusion = Counter(
        (quality, row.kept) for quality, row in labelled if not row.base_failed
    )
    assert confusion[1, True] >= 100 * confusion[1, False] and confusion[1, True] > 200
    assert confusion[0, False] >= 20 * confusion[0, True] and confusion[0, False] > 20


def test_each_histogram_detects_a_different_quality_issue(spark, corpus_dir, corpus):
    references = learn_references(read_documents(spark, corpus_dir))
    clean, rng = corpus[0]["text"], Random(1)
    keywords = " ".join(
        f"{rng.randrange(1000)}x" + "." * (n % 9 == 8) for n in range(450)
    )
    docs_df = documents(
        spark, [clean, clean.upper(), keywords, "too short"], corpus[0]["lang"]
    )
    unknown_lang_df = documents(spark, [clean.upper()], "no such language")
    rows = evaluate_quality(docs_df.union(unknown_lang_df), references).collect()
    assert [row.kept for row in rows] == [True, False, False, False, True]
    assert (
        rows[1].class_distance > 0.5 and rows[1].word_distance == rows[0].word_distance
    )
    assert rows[2].class_distance < 0.1 and rows[2].word_distance > 0.35
    assert {(row.class_distance, row.word_distance) for row in rows[3:]} == {
        (None, None)
    }


def test_rejects_short_gibberish_and_keeps_clean_text_of_same_length(
    spark, corpus_dir, corpus
):
    references = learn_references(read_documents(spark, corpus_dir))
    clean_words, rng, cases = corpus[0]["text"].split(), Random(1), []
    assert len(clean_words) >= 150
    # The gibberish and the phone number are synthetic test data.
    for length in (50, 60, 150):
        for alphabet in (ascii_lowercase, f"{digits}abcdef", digits):
            gibberish = ["".join(rng.choices(alphabet, k=5)) for _ in range(length)]
            cases.append((" ".join(gibberish), False))
        gibberish[::4] = rng.choices(
            "the of and to in is a that".split(), k=len(gibberish[::4])
        )
        clean = " ".join(clean_words[:length])
        cases += [
            (" ".join(gibberish), False),
            (clean, True),
            (f"{clean} 0044 20 7946 0123", True),
        ]
    docs_df = documents(spark, [text for text, _ in cases], corpus[0]["lang"])
    assert_same_rows(
        evaluate_quality(docs_df, references).select("text", "kept"), cases
    )


def test_common_word_threshold_adapts_to_language(spark):
    rng = Random(1)

    # A synthetic language whose 24 common words make up only a sixth of its text.
    def generate_text(has_common_words: bool) -> str:
        words = ["".join(rng.choices(ascii_lowercase, k=5)) for _ in range(60)]
        if has_common_words:
            words[::6] = [letter * 5 for letter in rng.sample(ascii_lowercase[:24], 10)]
        return " ".join(words)

    docs_df = documents(spark, [generate_text(n > 0) for n in range(40)])
    rejected_df = evaluate_quality(docs_df, learn_references(docs_df)).where("NOT kept")
    assert [row.doc_id for row in rejected_df.collect()] == [0]


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_distributions(
    spark,
):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    result_df = spark.range(1).select(
        *[jensen_shannon_distance(*map(F.lit, pair)) for pair in pairs]
    )
    assert tuple(result_df.first()) == pytest.approx(
        (0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)))
    )


def test_plan_has_no_python_udfs_hash_shuffles_or_redundant_splits(spark, corpus_dir):
    accepted_df = quality_verdicts(spark, corpus_dir).where("kept")
    plan = accepted_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|hashpartitioning", plan)
    assert plan.count("split(") == 4 and plan.count("arrays_zip") == 1
