"""Connectivity algorithms for graphs of any diameter, in a logarithmic number of iterations."""

import sys
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postfeed.operators.joins import null_safe_join, with_group_totals
from postfeed.sources.scratch import IterationCheckpointer

# Pickle the executor-side helper by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CONTRACTION = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of undirected edges (a, b) with its ``component``, the lowest reachable node.

    The lowest node of each component is omitted. Each iteration applies the large-star and
    small-star operations until only stars remain (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). Each task first contracts its own edges, like a map-side combiner, which
    reduces both the data volume and the number of iterations.
    """
    checkpointer = IterationCheckpointer()
    links = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS component")
    while True:
        # A retried task may contract differently, so checkpoint the output before any shuffle.
        links = checkpointer.save(
            links.mapInArrow(_contract_edges, links.schema)
        ).distinct()
        if _is_star_forest(links):
            return links
        links = _small_star(checkpointer.save(_large_star(links)))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the lowest node of its neighbourhood."""
    adjacency = links.selectExpr(
        "stack(2, node, component, component, node) AS (centre, neighbour)"
    )
    with_min = with_group_totals(adjacency, ["centre"], lowest=F.min("neighbour"))
    higher = with_min.filter("neighbour > centre")
    return higher.selectExpr(
        "neighbour AS node", "least(lowest, centre) AS component"
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the lowest of them."""
    with_min = with_group_totals(links, ["node"], lowest=F.min("component"))
    node_expr = "if(component = lowest, node, component) AS node"
    return with_min.selectExpr(node_expr, "lowest AS component").distinct()


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.selectExpr(
        "stack(2, node, true, component, false) AS (node, is_leaf)"
    )
    violation_flags = endpoints.groupBy("node").agg(
        F.expr("any(is_leaf) AND count(*) > 1 AS tangled")
    )
    return violation_flags.filter("tangled").isEmpty()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded group of edge batches into stars with the same connectivity."""
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        links = pa.Table.from_batches(batch_group)
        nodes = (
            pa.chunked_array(links["node"].chunks + links["component"].chunks)
            .unique()
            .sort()
        )
        left, right = (
            pc.index_in(column, nodes).to_numpy() for column in links.columns
        )
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            endpoint_roots = root[left], root[right]
            np.minimum.at(
                root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (root[root] != root).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(leaves), nodes.take(root[leaves])], schema=links.schema
        )


def find_forest_roots(parents: DataFrame, forest_col: str) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` by following ``parent`` pointers.

    Node ids are scoped by ``forest_col``, and roots have a null parent. Uses pointer jumping, which
    doubles the distance covered in each iteration. Other columns are preserved.
    """
    checkpointer = IterationCheckpointer()
    initial_exprs = [
        "coalesce(parent, node) AS root",
        "int(parent IS NOT NULL) AS depth",
    ]
    state = checkpointer.save(
        parents.selectExpr("*", *initial_exprs, "parent IS NULL AS arrived")
    )
    while not state.filter("NOT arrived").isEmpty():
        ancestors = state.selectExpr(
            forest_col, "node AS via", "struct(root, depth, arrived) AS above"
        )
        unresolved = state.filter("NOT arrived").withColumnRenamed("root", "via")
        updated = null_safe_join(unresolved, ancestors, [forest_col, "via"]).selectExpr(
            *parents.columns,
            "above.root",
            "depth + above.depth AS depth",
            "above.arrived"
        )
        state = checkpointer.save(state.filter("arrived").unionByName(updated))
    return state.drop("arrived")
