"""Fixtures for the sample corpus and small edge-case tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EMBEDDINGS_SCHEMA,
    PAGES_SCHEMA,
    edge_case_documents,
    edge_case_pages,
    edge_case_vectors,
)


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def odd_corpus(corpus) -> list[dict]:
    """A sample of regular documents followed by edge cases that could break an operator."""
    return corpus[:300] + edge_case_documents(corpus)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory, odd_corpus) -> str:
    return _write(
        tmp_path_factory.mktemp("corpus"),
        odd_corpus,
        edge_case_vectors(),
        edge_case_pages(),
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return _write(tmp_path_factory.mktemp("corpus"), [], [], [])


def _write(folder: Path, *tables: list[dict]) -> str:
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "embeddings": EMBEDDINGS_SCHEMA,
        "pages": PAGES_SCHEMA,
    }
    for (name, schema), rows in zip(schemas.items(), tables):
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
