"""Tests for graph topologies the forum sample lacks: long chains, hubs and isolated components."""

from itertools import combinations, pairwise
from random import Random

import pytest

from postfeed.operators.communities import louvain
from postfeed.operators.components import connected_components, find_forest_roots
from tests.support import by_hand


def test_connected_components_on_long_chain_hub_and_isolated_pairs(spark):
    chain = Random(1).sample(range(1000, 1400), 400)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(300, 600)),
        (1, 2),
        (4, 3),
    ]
    neighbours = by_hand.build_adjacency(edges)
    roots = {
        node: min(by_hand.shortest_path_lengths(node, neighbours))
        for node in neighbours
    }
    # Disable partition coalescing so no task sees enough of the chain to contract it alone.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = connected_components(
        session.createDataFrame(edges, "a int, b int").repartition(8)
    )
    assert dict(result.collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_deep_tree_roots_are_resolved_per_forest(spark):
    deep_tree = [("deep", node, node - 1 if node else None) for node in range(40)]
    rows = [*deep_tree, ("flat", 5, None)]
    parents = spark.createDataFrame(rows, "forest string, node int, parent int")
    result = find_forest_roots(parents, "forest").select(
        "forest", "node", "root", "depth"
    )
    assert sorted(result.collect()) == [
        *(("deep", n, 0, n) for n in range(40)),
        ("flat", 5, 5, 0),
    ]


def test_louvain_detects_each_clique_in_ring_of_cliques(large_scale_spark):
    cliques = [(a, b) for a, b in combinations(range(36), 2) if a // 6 == b // 6]
    bridges = [(first, (first + 7) % 36) for first in range(0, 36, 6)]
    rows = [(a, b, 1) for a, b in cliques + bridges]
    result = louvain(
        large_scale_spark.createDataFrame(rows, "a int, b int, weight bigint")
    )
    assert dict(result.select("node", "community").collect()) == {
        n: n // 6 * 6 for n in range(36)
    }
