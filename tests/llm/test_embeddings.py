"""Test embedding deduplication against brute force, and lattice decoding against its definition."""

import numpy as np
import pyarrow as pa

from postfeed.llm import embeddings
from postfeed.llm.embeddings import embedding_groups
from postfeed.llm.lattice import ROOTS, tune_lattice_hash, nearest_points
from postfeed.llm.queries import near_duplicate_embeddings
from tests.llm.support import assert_same_rows, min_component_ids, edge_case_vectors


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = units(noise - (noise * vectors).sum(1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def table(spark, vectors: np.ndarray, labels: np.ndarray):
    columns = {
        "vec_id": np.arange(len(vectors)),
        "embedding": list(vectors),
        "label": labels,
    }
    return spark.createDataFrame(pa.table(columns))


def brute_force_duplicates(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (units(vectors) @ units(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = min_component_ids(adjacency, range(len(vectors)))
    return [
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in enumerate(roots)
    ]


def test_tight_clusters_loose_clusters_and_chain_match_brute_force(large_scale_spark):
    rng = np.random.default_rng(1)
    centers = units(rng.normal(size=(300, 32)))
    chain = [units(rng.normal(size=(1, 32)))]
    for _ in range(30):
        chain.append(vectors_at_cosine(chain[-1], 0.95, rng))
    cluster_cosines = enumerate((1.0, 0.9995, 0.99, 0.965))
    clusters = [
        vectors_at_cosine(centers[[i] * 150], cosine, rng)
        for i, cosine in cluster_cosines
    ]
    vectors = rng.permutation(np.concatenate([centers, *chain, *clusters]))
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    df = table(large_scale_spark, vectors, labels)
    result_df = embedding_groups(df, recall=1 - 1e-7, tile_rows=16)
    assert_same_rows(result_df, brute_force_duplicates(vectors, labels))


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(2)
    anchors = units(rng.normal(size=(2000, 64)))
    above = vectors_at_cosine(anchors[:1500], 0.930001, rng)
    below = vectors_at_cosine(anchors[1500:], 0.929999, rng)
    df = table(spark, np.concatenate([anchors, above, below]), np.zeros(4000, int))
    n_links = np.array(
        [row.n_links for row in embedding_groups(df).orderBy("vec_id").collect()]
    )
    assert n_links[:1500].mean() >= 0.98 and n_links.max() == 1
    assert (n_links[:2000] == n_links[2000:]).all() and not n_links[1500:2000].any()


def test_tight_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(embeddings, "_compare", fail_if_called)
    rng = np.random.default_rng(3)
    cluster = vectors_at_cosine(
        units(rng.normal(size=(1, 64))).repeat(6000, 0), 0.998, rng
    )
    result_df = embedding_groups(table(spark, cluster, np.zeros(6000, int)))
    assert result_df.select("n_links", "component_id").distinct().collect() == [
        (5999, 0)
    ]


def test_edge_case_vectors_form_singleton_components(spark, odd_corpus_dir):
    result_df = near_duplicate_embeddings(spark, odd_corpus_dir)
    singletons = [
        (row["vec_id"], 0, row["vec_id"], True) for row in edge_case_vectors()[3:]
    ]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_same_rows(
        result_df, [(0, 2, 0, True), (1, 2, 0, False), (2, 2, 0, False), *singletons]
    )


def test_duplicate_rows_and_null_ids(spark):
    rows = [(5, [1.0], 1), (5, [1.0], 1), (None, [2.0], 1), (None, [-1.0], 1)]
    df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, label int"
    )
    expected = [
        (5, 2, 5, True),
        (5, 2, 5, True),
        (None, 2, 5, False),
        (None, 0, None, False),
    ]
    assert_same_rows(embedding_groups(df), expected)


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(4).uniform(-5, 5, (2000, 8))
    nearest = nearest_points(points)
    assert len(ROOTS) == 240 and ((ROOTS**2).sum(1) == 2).all()
    assert (nearest % 1 == nearest[:, :1] % 1).all() and (nearest.sum(1) % 2 == 0).all()
    squared_errors = ((points - nearest) ** 2).sum(1)
    assert (
        squared_errors[:, None] <= (((points - nearest)[:, None] - ROOTS) ** 2).sum(2)
    ).all()


def test_larger_datasets_use_finer_cells_at_same_recall():
    rng = np.random.default_rng(5)
    anchors = units(rng.normal(size=(600, 64)))
    neighbours = vectors_at_cosine(anchors, 0.93, rng)
    small, large = (tune_lattice_hash(0.93, 0.95, n_rows) for n_rows in (10**3, 10**8))
    assert small.blocks < large.blocks
    for family in (small, large):
        tables = zip(
            family.cells(anchors, probing=True), family.cells(neighbours, probing=True)
        )
        collisions = [((a == b[:, :1]) | (b == a[:, :1])).any(1) for a, b in tables]
        assert np.any(collisions, 0).mean() >= 0.93
