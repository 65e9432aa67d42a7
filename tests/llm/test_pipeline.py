"""Test the pipeline stages end to end, and the behaviour shared by all corpus jobs."""

import runpy

import pyarrow as pa
import pytest

import corpus_pipeline
from postfeed.jobs import jobs_in
from postfeed.llm import queries
from postfeed.llm.pii_candidates import find_base_spans
from postfeed.sources.scratch import materialize
from tests.llm.support import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA

JOBS = jobs_in(queries).values()


def test_each_stage_takes_effect_and_preserves_clean_documents(
    spark, odd_corpus_dir, corpus
):
    # Synthetic cases derived from clean documents that are not in the edge-case corpus.
    clean = [
        doc
        for doc in corpus[400:]
        if doc["lang"] == "fr" and doc["text"].count(", ") > 40
    ]
    first, second = [doc["text"] for doc in clean if not find_base_spans(doc["text"])][
        :2
    ]
    injected_texts = {
        -10: first,
        -9: first,
        -8: first.replace(" ", "  ").replace("\n", "\t"),
        -7: f"{second} jo@example.com",
        -6: " ".join(f"{word}!!" for word in second.upper().split()),
        -4: " ".join(f"слово{number}" for number in range(100)),
    }
    defaults = dict.fromkeys(CONFLICTING_COLUMNS, "own") | {"lang": "fr", "n_chars": 0}
    rows = [
        defaults | {"doc_id": doc_id, "text": text}
        for doc_id, text in injected_texts.items()
    ]
    rows[-1]["lang"] = None
    docs_df = queries.read_documents(spark, odd_corpus_dir)
    docs_df = docs_df.union(
        spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA))
    )

    retained_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, odd_corpus_dir))
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        assert docs_df.columns == DOCUMENTS_SCHEMA.names
        retained_ids_by_stage.append(sorted(injected_texts.keys() & rows_by_id.keys()))
    assert retained_ids_by_stage == [
        [-10, -9, -8, -7, -6],
        [-10, -9, -8, -7],
        [-10, -7],
        [-10, -7],
    ]
    assert rows_by_id[-10].asDict() == rows[0] | {"source": None}
    assert (rows_by_id[-7].text, rows_by_id[-7].n_chars) == (
        f"{second} [EMAIL]",
        len(second) + 8,
    )
    assert not any(find_base_spans(row.text) for row in rows_by_id.values())

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, odd_corpus_dir)
    assert {row.doc_id for row in packed_df.collect()} == rows_by_id.keys()


def test_pipeline_packs_most_of_corpus(spark, corpus_dir, corpus):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert (
        0.65 * len(corpus)
        < packed_df.select("doc_id").distinct().count()
        < 0.9 * len(corpus)
    )


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_empty_result(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []


def test_job_runs_from_command_line(spark, corpus_dir, corpus, tmp_path, monkeypatch):
    arguments = [
        "license_statements",
        corpus_dir,
        "--save",
        f"{tmp_path}/out",
        "--show",
        "0",
    ]
    monkeypatch.setattr("sys.argv", ["postfeed.llm", *arguments])
    runpy.run_module("postfeed.llm", run_name="__main__")
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(corpus)
