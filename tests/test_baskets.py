"""Test item co-occurrence and frequent itemsets against brute-force subset counts."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from postfeed.operators.baskets import (
    build_weighted_baskets,
    find_frequent_itemsets,
    split_into_tiles,
    top_cooccurring_items,
)
from tests.support.by_hand import top_counts


def make_baskets(spark, lists):
    df = spark.createDataFrame([(items,) for items in lists], "items array<int>")
    return build_weighted_baskets(df, F.col("items"))


@pytest.fixture(scope="module")
def lists() -> list[list[int]]:
    random = Random(2)
    baskets = [
        random.choices(range(60), k=random.choice([0, 1, 2, 3, 5, 20]))
        for _ in range(50)
    ]
    return baskets + random.choices(baskets, k=10)


@pytest.mark.parametrize("width", [3, 64])
def test_cooccurrence_is_exact_regardless_of_tile_width(spark, lists, width):
    expected = []
    for item in set().union(*lists):
        counts = Counter(
            other
            for basket in lists
            if item in basket
            for other in set(basket) - {item}
        )
        expected += [
            (item, *entry, rank) for rank, entry in enumerate(top_counts(counts, 4), 1)
        ]
    result_df = top_cooccurring_items(make_baskets(spark, lists), 4, width)
    assert result_df.columns == ["item", "companion", "together", "place"]
    assert sorted(result_df.collect()) == sorted(expected)


def test_large_basket_avoids_pair_explosion(spark):
    result_df = top_cooccurring_items(
        make_baskets(spark, [list(range(50_000)), [7, 49_999]]), 2
    )
    assert result_df.count() == 2 * 50_000
    last_item_df = result_df.filter("item = 49999").select(
        "place", "companion", "together"
    )
    assert sorted(last_item_df.collect()) == [(1, 7, 2), (2, 0, 1)]


def test_finds_all_frequent_itemsets(spark, lists):
    subset_counts = Counter()
    for size in (1, 2, 3):
        subset_counts.update(
            subset
            for basket in lists
            for subset in combinations(sorted(set(basket)), size)
        )
    result_df = find_frequent_itemsets(
        make_baskets(spark, lists), min_weight=3, max_size=3
    )
    assert sorted(
        (tuple(items), weight) for items, weight in result_df.collect()
    ) == sorted(entry for entry in subset_counts.items() if entry[1] >= 3)


def test_tiling_splits_wide_row_across_partitions_and_preserves_pairs(spark):
    df = spark.sql(
        "VALUES (sequence(1, 20), sequence(1, 12)), (array(0), array(0)) AS t(a, b)"
    )
    tiles = (
        split_into_tiles(df, "a", "b", width=4)
        .selectExpr("a", "b", "spark_partition_id()")
        .collect()
    )
    pairs = sorted((x, y) for a, b, _ in tiles for x in a for y in b)
    assert pairs == [(0, 0), *((x, y) for x in range(1, 21) for y in range(1, 13))]
    assert max(len(a) * len(b) for a, b, _ in tiles) == 16
    assert len({partition_id for a, _, partition_id in tiles if a != [0]}) == 4
