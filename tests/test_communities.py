"""Tests for the size of the rows shuffled during community detection."""

from itertools import combinations
from random import Random

from postfeed.operators.communities import louvain
from postfeed.operators.links import Links


def test_edges_between_nodes_exclude_node_names(large_scale_spark, monkeypatch):
    row_sizes, original_run = [], Links.run

    def spy_run(links: Links, *args, **kwargs):
        row_sizes.extend(
            len(str(row)) for row in links.rows.filter("source != target").collect()
        )
        return original_run(links, *args, **kwargs)

    monkeypatch.setattr(Links, "run", spy_run)
    names = sorted(Random(node).randbytes(200).hex() for node in range(3))
    rows = [(a, b, 1) for a, b in combinations(names, 2)]
    result = louvain(
        large_scale_spark.createDataFrame(rows, "a string, b string, weight bigint")
    )
    assert sorted(result.collect()) == [(name, names[0], 2) for name in names]
    assert 0 < max(row_sizes) < 100
