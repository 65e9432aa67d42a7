"""Tests for word context features and blockwise nearest-neighbour search, using synthetic data."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from postfeed.models import word_vectors
from tests.support.costs import measured


@pytest.mark.parametrize("bucket", [None, 500])
def test_context_weights_are_computed_without_shuffling_every_pair(
    spark, monkeypatch, bucket
):
    if bucket:
        monkeypatch.setattr(word_vectors, "_PAIRS_PER_BUCKET", bucket)
    rng = Random(3)
    terms = ["le", "common", *(f"word{n}" for n in range(200))]
    texts = [[*rng.choices(terms, k=3), "common"] for _ in range(800)]
    rows = [(None,), ("",), ("alone",), *((" ".join(text),) for text in texts)]
    with measured(spark) as metrics:
        features = word_vectors._build_context_features(
            spark.createDataFrame(rows, ["message"]), 3, 16
        ).collect()

    terms_df = spark.createDataFrame(terms, "string")
    hashes = dict(terms_df.selectExpr("value", "xxhash64(value)").collect())
    cooccurrences = (
        (text[i], text[j])
        for text in texts
        for i in range(4)
        for j in range(4)
        if i != j
    )
    pair_counts = Counter(pair for pair in cooccurrences if pair[0] != "le")
    word_counts, context_counts = (
        Counter(tokens) for tokens in zip(*pair_counts.elements())
    )
    expected, total = Counter(), pair_counts.total()
    for (word, context), n in pair_counts.items():
        ppmi = max(math.log(n / word_counts[word] / context_counts[context] * total), 0)
        expected[word, hashes[context] % 16] += math.copysign(ppmi, hashes[context])
    weights = {
        (word, index): w
        for word, *sparse_vector in features
        for index, w in zip(*sparse_vector)
    }
    assert weights == pytest.approx(dict(expected), abs=1e-5)
    assert bucket or 0 < metrics["shuffled_rows"] < len(pair_counts)


def test_block_search_excludes_neighbours_below_threshold():
    angles = np.array([0, 0.1, 0.3, 0.6, 2])
    vectors = word_vectors._matrix_to_list_array(
        np.column_stack([np.cos(angles), np.sin(angles)])
    )
    thresholds = [-2, 0.99, 0.99, 0.9, 0.9]
    block = pa.table({"word": list("abcde"), "vector": vectors, "floor": thresholds})
    neighbours = word_vectors._find_neighbours_above_threshold(block, 2).to_pylist()
    pairs = {
        row["word"] + row["neighbour"]
        for row in neighbours
        if row["word"] != row["neighbour"]
    }
    assert pairs == {"ab", "ac", "ba", "dc"}
