"""Synthetic data and helpers for the corpus operator tests."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Extra columns whose names collide with output or intermediate columns, or require quoting.
CONFLICTING_COLUMNS = """ids decoded fingerprint component_id node start length offset sequence_id held_out
    lang_pred SCORE accepted spans redacted base kept n_words labels document cell ball host wrapper
    n a.b `""".split()
_EXTRA_FIELDS = dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
_TEXT, _NUMBER = pa.string(), pa.int64()

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": _NUMBER,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _NUMBER,
    }
    | _EXTRA_FIELDS
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": _NUMBER, "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    | _EXTRA_FIELDS
)
PAGES_SCHEMA = pa.schema(
    {"page_id": _NUMBER, "url": _TEXT, "html": _TEXT, "text": _TEXT} | _EXTRA_FIELDS
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "Two  WORDS ",
    "12345 !!!",
    "no break line\x1c\x00null\x85next",
    "İSTANBUL ΟΔΟΣ Straße café ﬁn K 😀😀 漢字かな",
    "it's <|endoftext|> <s> don't!. 3,5. 'S",
    "a b c a b c a b c\na b c\n \n \na b c",
]


def edge_case_documents(corpus: Sequence[dict]) -> list[dict]:
    """Return documents with unusual or long text, nulls in each column, and duplicate rows and ids."""
    english_texts = [doc["text"] for doc in corpus[300:] if doc["lang"] == "en"]
    texts = [*EDGE_CASE_TEXTS, "\n".join(english_texts[:200]), "ab" * 15_000]
    docs = [
        {"doc_id": 10**12 + i, "text": text, "lang": "en"}
        for i, text in enumerate(texts)
    ]
    null_id_doc = corpus[300] | {"doc_id": None}
    null_lang_doc = corpus[301] | {"lang": None}
    duplicate_id_doc = corpus[302] | {"doc_id": corpus[1]["doc_id"]}
    rows = [
        *docs,
        null_id_doc,
        null_lang_doc,
        duplicate_id_doc,
        corpus[0],
        corpus[0],
        {"doc_id": -5},
        {},
    ]
    return [
        dict.fromkeys(DOCUMENTS_SCHEMA.names)
        | dict.fromkeys(CONFLICTING_COLUMNS, "own")
        | row
        for row in rows
    ]


def edge_case_vectors() -> list[dict]:
    """Return three parallel vectors with the same label, plus vectors that must match no others."""
    vectors = [
        [1, 0],
        [1, 0],
        [3e38, 0],
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 0],
    ]
    rows = [
        {"vec_id": i, "embedding": vector, "label": 1}
        for i, vector in enumerate(vectors)
    ]
    return rows + [
        {"vec_id": 20, "embedding": [1, 0], "label": None},
        {"vec_id": 21, "embedding": [1, 0], "label": None},
        {"vec_id": 22, "embedding": [1, 0], "label": 2},
        {"vec_id": 23, "embedding": [1, 0, 0], "label": 1},
        {"vec_id": 24, "embedding": [0, 0], "label": 1},
    ]


def edge_case_pages() -> list[dict]:
    """Return malformed, empty, deeply nested and long pages, with expected text in ``wanted``."""
    long_text = " ".join(f"Line {n}." for n in range(20_000))
    pages = [
        ("http://a.example/1", None, ""),
        ("http://a.example/2", "", ""),
        ("http://a.example/3", "just text", "just text"),
        (None, "<p>no url", "no url"),
        ("not a url", "<p>a<b>b</b> c<br>d</p></div></p><p>e", "ab c d e"),
        ("", "<p>e &lt; f &#233;&nbsp;g", "e < f é g"),
        ("http://b.example/", "<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        (
            "http://c.example/",
            "".join(f"<p><b>Line {n}." for n in range(20_000)),
            long_text,
        ),
        ("http://d.example/", "<p>cut<!-- never closed <p>lost", "cut"),
        (
            "http://e.example/",
            '<p title="a>b">1 < 2<script>"</p>"</script></p><a href="',
            "1 < 2",
        ),
        ("http://f.example/", "<nav>only a menu</nav>", ""),
        ("http://g.example/", "<p>&#" + "1" * 5000 + ";</p>", "�"),
    ]
    rows = [
        dict(zip(("url", "html", "wanted"), page), page_id=i)
        for i, page in enumerate(pages)
    ]
    return [*rows, rows[2], rows[3] | {"page_id": None}]


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "en"
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    rows = [{"doc_id": i, "text": text, "lang": lang} for i, text in enumerate(texts)]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA).select(range(3))
    )


def assert_same_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``result`` has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(map(tuple, result.collect()))
    expected_counts = Counter(expected)
    assert (actual_counts - expected_counts, expected_counts - actual_counts) == (
        Counter(),
        Counter(),
    )


def min_component_ids(
    adjacency: np.ndarray, ids: Sequence[int | None]
) -> list[int | None]:
    """Return the minimum non-null id in each node's connected component of an adjacency matrix."""
    roots = np.arange(len(ids))
    while (
        (next_roots := np.where(adjacency, roots, roots[:, None]).min(1)) != roots
    ).any():
        roots = next_roots[next_roots]
    min_id_by_root = {}
    for root, node_id in zip(roots, ids):
        if node_id is not None:
            min_id_by_root[root] = min(node_id, min_id_by_root.get(root, node_id))
    return [min_id_by_root.get(root) for root in roots]
