"""Test SimHash grouping and pigeonhole search against a brute-force all-pairs comparison."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from postfeed.llm.pigeonhole import (
    allocate_thresholds,
    find_close_pairs,
    group_correlated_bits,
    plan_search,
)
from postfeed.llm.queries import near_duplicate_documents, read_documents
from postfeed.llm.simhash import drop_near_duplicates
from tests.llm.support import assert_same_rows, min_component_ids


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def hamming_distances(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count((values[:, None] ^ values).view(np.uint64))


@pytest.fixture(scope="module")
def groups(odd_corpus) -> list[tuple]:
    ids, fingerprints = zip(
        *[(doc["doc_id"], fingerprint(doc["text"])) for doc in odd_corpus]
    )
    components = min_component_ids(
        hamming_distances(np.array(fingerprints, np.uint64)) <= 2, ids
    )
    return list(zip(ids, (f"{value:016x}" for value in fingerprints), components))


def clustered_fingerprints(
    num_clusters: int, cluster_size: int, num_low_bits: int
) -> np.ndarray:
    """Generate unique fingerprints by flipping up to four low bits of random cluster centres."""
    random = np.random.default_rng(1)
    values = random.integers(-(2**63), 2**63, num_clusters).repeat(cluster_size)
    for _ in range(4):
        values ^= 1 << random.integers(0, num_low_bits, len(values))
    return np.unique(values)


def test_groups_match_brute_force(large_scale_spark, odd_corpus_dir, groups):
    assert_same_rows(
        near_duplicate_documents(large_scale_spark, odd_corpus_dir), groups
    )


def test_deduplication_keeps_one_row_per_group(spark, odd_corpus_dir, groups):
    docs_df = read_documents(spark, odd_corpus_dir)
    deduplicated_df = drop_near_duplicates(docs_df)
    fingerprints = np.array([int(value, 16) for _, value, _ in groups], np.uint64)
    first_rows = set(
        min_component_ids(hamming_distances(fingerprints) <= 2, range(len(groups)))
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(groups[row][2],) for row in first_rows]
    )


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(0, 1024), (2, 1024), (2, 40), (3, 100)]
)
def test_finds_all_close_pairs_in_skewed_buckets(spark, distance, bucket_rows):
    values = np.union1d(
        clustered_fingerprints(2, 900, 24), clustered_fingerprints(100, 10, 64)
    )
    df = spark.createDataFrame(pa.table({"fingerprint": values}))
    higher_idx, lower_idx = np.nonzero(
        np.tril(hamming_distances(values) <= distance, -1)
    )
    pairs_df = find_close_pairs(df, distance, bucket_rows).distinct()
    assert_same_rows(
        pairs_df, zip(values[higher_idx].tolist(), values[lower_idx].tolist())
    )


def test_skewed_fingerprints_skip_shared_bit_partition(spark):
    uniform = np.random.default_rng(2).integers(-(2**63), 2**63, 6000)
    skewed = uniform[:3000] >> 21 << 21
    df = spark.createDataFrame(pa.table({"fingerprint": np.r_[uniform, skewed]}))
    plan = plan_search(df, 2)
    shared_idx = next(
        i for i, bits in enumerate(plan.partitions) if set(bits) >= set(range(21))
    )
    assert (plan.thresholds(skewed)[shared_idx] == -1).all()
    assert (plan.thresholds(skewed).sum(0) == 0).all()
    assert (plan.thresholds(uniform) == 0).mean() > 0.99

    near_duplicates = np.r_[
        skewed[:50] ^ 1 << 30 ^ 1 << 50, skewed[:50] ^ 1 << 40 ^ 1 << 41
    ]
    combined_df = df.union(
        spark.createDataFrame(pa.table({"fingerprint": near_duplicates}))
    )
    num_chance_pairs = (np.bitwise_count(uniform[:3000] ^ skewed) <= 2).sum()
    assert (
        find_close_pairs(combined_df, 2).distinct().count()
        == len(near_duplicates) + num_chance_pairs
    )


def test_threshold_allocation_has_minimum_feasible_cost():
    costs = np.random.default_rng(3).exponential(size=(3, 4, 50)).cumsum(1)
    thresholds, min_costs = allocate_thresholds(costs)
    for row in range(50):
        allocation_costs = {
            allocation: sum(
                costs[i, threshold, row]
                for i, threshold in enumerate(allocation)
                if threshold >= 0
            )
            for allocation in product(range(-1, 4), repeat=3)
            if sum(allocation) + 3 == 4
        }
        assert tuple(thresholds[:, row]) == min(
            allocation_costs, key=allocation_costs.get
        )
        assert min_costs[row] == pytest.approx(min(allocation_costs.values()))


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(4).integers(0, 2, (500, 2))[:, np.arange(64) % 2]
    partitions = group_correlated_bits(bits.T @ bits / 500, 2)
    assert sorted(map(sorted, partitions)) == [
        list(range(0, 64, 2)),
        list(range(1, 64, 2)),
    ]
