"""Group near-duplicate embeddings with E8 lattice LSH, without enumerating pairs in large groups.

1. Deduplicate identical vectors into weighted points.
2. Split each cell of the first hash table into a tight ball around one point and a second ball of
   the remaining points. Most balls are singletons; a large near-duplicate cluster spans only a few.
3. Treat two balls as a candidate pair if, in any hash table, a point in one probes a cell of the
   other. This step shuffles only cell keys and ball IDs.
4. Use the radii and the angle between centres to check whether all or none of the point pairs link.
   If all do, count links by summing weights. Only undecided pairs are compared point by point, in
   small tiles that produce per-point link counts and a spanning forest.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postfeed.llm.batches import map_slices, slice_batches
from postfeed.llm.grouping import with_component_ids
from postfeed.llm.lattice import LatticeHash, tune_lattice_hash
from postfeed.operators.joins import null_safe_join, with_group_totals
from postfeed.sources.scratch import materialize

# Angles near 0 are accurate to about 1e-8. Pairs within this margin of the maximum angle fall back
# to point-by-point comparison.
_ANGLE_MARGIN = 1e-6


def embedding_groups(
    df: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    baseline_similarity: float = 0.0,
    tile_rows: int = 256,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns only ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows with the same label and dimension are linked only if their cosine similarity, computed in
    double precision, is at least ``threshold``. A pair at the threshold is found with probability
    ``recall`` regardless of table size, and more similar pairs with higher probability.
    ``baseline_similarity``, the typical cosine similarity of two rows, only affects performance.
    The component ID is the lowest ID in the component, and the row with that ID is kept.

    A row has no links if its label is null, or its vector is null, zero or has a null or non-finite
    element. Duplicate rows link to each other. A row with a null ID is never kept.
    """
    vectors = df.select(id_column, label, vector).toDF("vec_id", "label", "vector")
    squared_norm = _dot("vector", "vector")
    is_valid = (
        F.col("label").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )
    max_label_count = (
        vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    family = tune_lattice_hash(threshold, recall, max_label_count, baseline_similarity)

    points = _assign_points_to_balls(
        vectors.filter(is_valid), family, math.acos(threshold), tile_rows
    )
    balls = _summarize_balls(points)
    ball_pairs = _prune_ball_pairs(
        _find_candidate_pairs(points, family), balls, math.acos(threshold)
    )
    tiles = _build_tiles(points, ball_pairs.filter("NOT all_link"))
    compare = partial(_compare_tiles, threshold)
    tile_links = tiles.mapInArrow(compare, "node bigint, anchor bigint, n bigint")
    # Each node links to n rows, including itself, and is in the same component as its anchor.
    all_links = tile_links.unionByName(
        _build_bulk_edges(points, ball_pairs.filter("all_link"))
    )
    links = materialize(all_links.groupBy("node", "anchor").agg(F.sum("n").alias("n")))

    nodes = points.select("node", "first_id", _embedding_key())
    edges = links.filter("node != anchor").selectExpr("node AS a", "anchor AS b")
    link_counts = links.groupBy("node").agg((F.sum("n") - 1).alias("n_links"))
    components = with_component_ids(nodes, edges).join(link_counts, "node")
    valid_df = vectors.filter(is_valid).select("vec_id", _embedding_key())
    linked_df = valid_df.join(components, "identity").select(
        "vec_id", "n_links", "component_id"
    )
    invalid_df = vectors.filter(~is_valid.eqNullSafe(True)).selectExpr(
        "vec_id", "0L", "vec_id"
    )
    return linked_df.union(invalid_df).withColumn(
        "kept", F.expr("vec_id = component_id IS TRUE")
    )


def _embedding_key() -> Column:
    """Hash the label and vector into a 128-bit join key, to avoid joining on the full vector."""
    return F.array(F.xxhash64("label", "vector"), F.xxhash64("vector", "label")).alias(
        "identity"
    )


def _dot(first: str, second: str) -> Column:
    products = F.zip_with(
        first, second, lambda x, y: x.cast("double") * y.cast("double")
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _angle(first: str, second: str) -> Column:
    """Compute the angle between two struct columns with ``vector`` and ``norm`` fields."""
    cosine = _dot(f"{first}.vector", f"{second}.vector") / F.expr(
        f"{first}.norm * {second}.norm"
    )
    return F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))


def _assign_points_to_balls(
    df: DataFrame, family: LatticeHash, max_angle: float, tile_rows: int
) -> DataFrame:
    deduped_df = df.groupBy("label", "vector").agg(
        F.count("*").alias("weight"), F.min("vec_id").alias("first_id")
    )
    compute_cells = partial(_compute_primary_cells, family._replace(tables=1))
    point_columns = {
        "node": F.monotonically_increasing_id(),
        "norm": F.sqrt(_dot("vector", "vector")),
        "cell": map_slices(compute_cells, F.col("vector"), "bigint"),
        "size": F.size("vector"),
    }
    # Materialize immediately so that node IDs are stable across retries.
    points = materialize(deduped_df.withColumns(point_columns))
    point = F.struct("node", "vector", "norm")
    cell_aggs = {
        "centre": F.min_by(point, F.xxhash64("vector")),
        "members": F.count("*"),
    }
    with_centres_df = with_group_totals(
        points, ["label", "size", "cell"], **cell_aggs
    ).withColumn("own", point)
    angle = F.when(F.expr("node = centre.node"), 0.0).otherwise(_angle("own", "centre"))
    return materialize(
        with_centres_df.withColumn("angle", angle).selectExpr(
            *["node", "label", "vector", "norm", "weight", "first_id", "angle"],
            f"2 * centre.node + int(angle > {max_angle / 3}) AS ball",
            f"pmod(xxhash64(node), ceil(members / {tile_rows})) AS slice",
        )
    )


def _summarize_balls(points: DataFrame) -> DataFrame:
    ball_stats = points.groupBy("ball").agg(
        F.max("angle").alias("radius"),
        F.sum("weight").alias("weight"),
        F.min("node").alias("head"),
        F.max("slice").alias("last_slice"),
    )
    centres = points.select("node", "label", "vector", "norm")
    return materialize(
        ball_stats.join(centres, F.expr("node = ball DIV 2")).drop("node")
    )


def _find_candidate_pairs(points: DataFrame, family: LatticeHash) -> DataFrame:
    """Return the ball pairs (a <= b) that collide in any hash table, including all self-pairs."""
    inputs = points.select(
        "ball", "vector", F.xxhash64("label", F.size("vector")).alias("scope")
    )
    buckets = inputs.mapInArrow(
        partial(_cells, family, False), "cell bigint, ball bigint"
    ).distinct()
    probes = inputs.mapInArrow(
        partial(_cells, family, True), "cell bigint, ball bigint"
    )
    collisions = probes.join(buckets.withColumnRenamed("ball", "host"), "cell")
    return collisions.selectExpr(
        "least(ball, host) AS a", "greatest(ball, host) AS b"
    ).distinct()


def _prune_ball_pairs(
    candidates: DataFrame, balls: DataFrame, max_angle: float
) -> DataFrame:
    """Use the triangle inequality to drop candidate pairs that cannot contain a link."""
    left, right = (balls.select(F.struct("*").alias(side)) for side in ("one", "other"))
    pairs = candidates.join(left, F.expr("a = one.ball")).join(
        right, F.expr("b = other.ball")
    )
    comparable_df = pairs.filter(
        "one.label = other.label AND size(one.vector) = size(other.vector)"
    )
    distances_df = comparable_df.select(
        "a",
        "b",
        *[
            F.col(side).dropFields("label", "vector").alias(side)
            for side in ("one", "other")
        ],
        F.expr(f"one.radius + other.radius + {_ANGLE_MARGIN} AS slack"),
        F.explode(F.array(_angle("one", "other"))).alias("gap"),
    )
    pruned_df = distances_df.filter(F.col("gap") - F.col("slack") <= max_angle)
    return materialize(
        pruned_df.withColumn("all_link", F.col("gap") + F.col("slack") <= max_angle)
    )


def _build_bulk_edges(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build edges and link counts for ball pairs in which every pair of points is linked."""
    cross_pairs = pairs.filter("a != b")
    link_weights = pairs.selectExpr(
        "a AS ball", "one.head AS anchor", "other.weight"
    ).union(cross_pairs.selectExpr("b", "other.head", "one.weight"))
    link_counts = link_weights.groupBy("ball", "anchor").agg(F.sum("weight").alias("n"))
    member_edges = null_safe_join(
        points.select("node", "ball"), link_counts, ["ball"]
    ).select("node", "anchor", "n")
    return member_edges.union(cross_pairs.selectExpr("one.head", "other.head", "0L"))


def _build_tiles(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cross join the slices of each ball pair so that every point pair is in exactly one tile."""
    # Enumerate tile keys first so that the tiles of two large balls are spread across many tasks.
    tiles = (
        pairs.withColumn("a_slice", F.expr("explode(sequence(0L, one.last_slice))"))
        .selectExpr(
            "a", "a_slice", "b", "explode(sequence(0L, other.last_slice)) AS b_slice"
        )
        .filter("a < b OR a_slice <= b_slice")
    )
    slice_keys = tiles.selectExpr(
        "stack(2, a, a_slice, b, b_slice) AS (ball, slice)"
    ).distinct()
    grouped = points.join(slice_keys, ["ball", "slice"], "left_semi").groupBy(
        "ball", "slice"
    )
    slices = materialize(
        grouped.agg(F.expr("collect_list(struct(node, weight, vector)) members"))
    )
    for ball in "ab":
        side_df = slices.toDF(ball, f"{ball}_slice", f"{ball}_members")
        tiles = tiles.join(side_df, [ball, f"{ball}_slice"])
    return tiles.selectExpr(
        "a_members", "b_members", "a = b AND a_slice = b_slice AS is_own"
    )


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return a matrix of L2-normalized row vectors, zero-padding shorter vectors."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_primary_cells(
    family: LatticeHash, parts: Iterator[pa.ListArray]
) -> Iterator[pa.Array]:
    return (
        pa.array(next(family.cells(_normalize_vectors(part)))[:, 0]) for part in parts
    )


def _cells(
    family: LatticeHash, probing: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        balls = batch["ball"].to_numpy()
        scopes = batch["scope"].to_numpy()
        for keys in family.cells(_normalize_vectors(batch["vector"]), probing):
            cells = {
                "cell": (keys + scopes[:, None]).ravel(),
                "ball": balls.repeat(keys.shape[1]),
            }
            distinct = (
                pa.table(cells).group_by(list(cells), use_threads=False).aggregate([])
            )
            yield from distinct.to_batches()


def _compare_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        links = [
            side
            for left, right, is_diagonal in zip(*batch.columns)
            for side in _compare(left.values, right.values, threshold)[
                : 2 - is_diagonal.as_py()
            ]
        ]
        yield pa.record_batch(list(np.concatenate(links, 1)), ["node", "anchor", "n"])


def _compare(
    left: pa.StructArray, right: pa.StructArray, threshold: float
) -> list[np.ndarray]:
    """For each side, return the node, anchor and total neighbour weight of every linked point."""
    (left_nodes, left_weights), (right_nodes, right_weights) = (
        [side.field(name).to_numpy() for name in ("node", "weight")]
        for side in (left, right)
    )
    similarities = (
        _normalize_vectors(left.field("vector"))
        @ _normalize_vectors(right.field("vector")).T
    )
    adjacency = (similarities >= threshold) | (left_nodes[:, None] == right_nodes)
    left_anchors = left_nodes
    sentinel = np.iinfo(np.int64).max
    while True:
        right_anchors = np.where(adjacency, left_anchors[:, None], sentinel).min(0)
        new_anchors = np.minimum(
            left_anchors, np.where(adjacency, right_anchors, sentinel).min(1)
        )
        if (new_anchors == left_anchors).all():
            break
        left_anchors = new_anchors
    sides = (left_nodes, left_anchors, adjacency @ right_weights), (
        right_nodes,
        right_anchors,
        left_weights @ adjacency,
    )
    return [np.array(side)[:, side[2] > 0] for side in sides]
