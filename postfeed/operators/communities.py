"""Community detection using the Louvain method (Blondel et al., 2008) with parallel moves.

Weights are integers and every choice is made by value or hash, so the result is deterministic
regardless of partitioning.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postfeed.operators.joins import null_safe_join, with_group_totals
from postfeed.operators.links import Links, map_names_to_node_ids, assign_node_ids
from postfeed.sources.scratch import IterationCheckpointer, materialize

# Each node picks the neighbouring community with the highest modularity gain. Moving all nodes at
# once would make neighbours oscillate, so each sweep skips a third of them. A node's self-loop makes
# its current community a candidate. ``held`` is the node's modularity contribution before the sweep,
# scaled by the total weight and up to a constant. Each message includes the community's size, so
# messages are shuffled only once and aggregated as they stream in.
_SWEEP_SQL = """
    WITH sent AS (
        SELECT /*+ REPARTITION(node) */ target AS node, community, size,
               if(source = target, 0, weight) AS weight,
               if(source = target, strength, NULL) AS own_strength,
               source = target AND pmod(xxhash64(name, :sweep), 3) = 0 AS sits_out
        FROM {links} JOIN {state} ON source <=> node
    ), offers AS (
        SELECT node, community, max(size) AS size, sum(weight) AS pull,
               count(own_strength) > 0 AS is_own, any(sits_out) AS sits_out,
               max(max(own_strength)) OVER (PARTITION BY node) AS strength
        FROM sent
        GROUP BY node, community
    )
    SELECT node, max(strength) AS strength,
           max(if(is_own, pull - strength * (size / :total), NULL)) AS held,
           max(struct(
               sits_out,
               pull - strength * ((size - if(is_own, strength, 0)) / :total),
               is_own,
               community)).community AS community
    FROM offers
    GROUP BY node"""


def louvain(edges: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Compute ``community`` and ``strength`` per ``node`` of materialized undirected (a, b, weight).

    Local moves run until two consecutive sweeps together improve modularity by less than
    ``tolerance``. Communities are then collapsed into single nodes, level by level, until that also
    converges. A final refinement phase runs on the original nodes. Each community is labelled with
    its lowest node; strength is a node's weighted degree.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be above 0")
    names = edges.selectExpr("explode(array(a, b)) AS name").distinct()
    # Ties go to the highest id, so assign ids in hash order to be independent of partitioning.
    nodes = assign_node_ids(names.orderBy(F.xxhash64("name"), "name"))
    symmetrize_expr = "stack(2, a, b, b, a) AS (source, target)"
    directed_edges = map_names_to_node_ids(edges, nodes, "a", "b").selectExpr(
        symmetrize_expr, "weight"
    )
    original_links = links = _build_links(
        materialize(directed_edges.repartition("source")), nodes
    )
    total_weight = original_links.rows.agg(F.sum("weight")).first()[0] or 1
    membership, modularity = None, 0.0
    while True:
        strengths = links.rows.groupBy("source").agg(F.expr("sum(weight) AS strength"))
        singletons = strengths.selectExpr(
            "source AS node", "strength", "source AS community"
        )
        state = _run_local_moves(links, singletons, total_weight, tolerance)
        membership = (
            state
            if membership is None
            else _map_to_communities(membership, state, "community")
        )
        community_edges = _map_to_communities(
            _map_to_communities(links.rows, state, "source"), state, "target"
        )
        weight = F.sum("weight").alias("weight")
        merged_edges = materialize(
            community_edges.groupBy("source", "target").agg(weight)
        )
        prev_modularity = modularity
        modularity = _compute_modularity(merged_edges, total_weight)
        if modularity - prev_modularity < tolerance:
            break
        links = _build_links(merged_edges, nodes)
    refined = _run_local_moves(
        original_links, materialize(membership), total_weight, tolerance
    )
    labelled = with_group_totals(
        refined.join(nodes, "node"), ["community"], lowest=F.min("name")
    )
    return labelled.selectExpr("name AS node", "lowest AS community", "strength")


def _build_links(edges: DataFrame, nodes: DataFrame) -> Links:
    """Materialize symmetric links with one self-loop per node. Only self-loops have a ``name``."""
    loop_weights = edges.groupBy("source").agg(
        F.expr("sum(if(source = target, weight, 0)) AS weight")
    )
    self_loops = loop_weights.join(
        nodes.selectExpr("node AS source", "node AS target", "name"), "source"
    )
    all_edges = edges.filter("source != target").unionByName(
        self_loops, allowMissingColumns=True
    )
    return Links(all_edges, may_broadcast=False)


def _run_local_moves(
    links: Links, state: DataFrame, total_weight: int, tolerance: float
) -> DataFrame:
    checkpointer, scores = IterationCheckpointer(), []
    for sweep in count():
        with_sizes = with_group_totals(state, ["community"], size=F.sum("strength"))
        state = checkpointer.save(
            links.run(_SWEEP_SQL, with_sizes, sweep=sweep, total=total_weight)
        )
        # Sum as decimals so the result does not depend on summation order.
        scores.append(
            state.agg(F.expr("sum(CAST(held AS decimal(28, 6)))")).first()[0] or 0
        )
        if sweep >= 2 and scores[-1] - max(scores[:-2]) < tolerance * total_weight:
            return state


def _map_to_communities(df: DataFrame, state: DataFrame, column: str) -> DataFrame:
    """Replace the node ids in ``column`` with their community ids."""
    mapping = state.selectExpr(f"node AS {column}", "community AS new_name")
    return (
        null_safe_join(df, mapping, [column])
        .withColumn(column, F.col("new_name"))
        .drop("new_name")
    )


def _compute_modularity(merged_edges: DataFrame, total_weight: int) -> float:
    contribution = f"sum(if(source = target, weight, 0)) / {total_weight} - pow(sum(weight) / {total_weight}, 2) AS own"
    return (
        merged_edges.groupBy("source")
        .agg(F.expr(contribution))
        .agg(F.sum("own"))
        .first()[0]
        or 0.0
    )
