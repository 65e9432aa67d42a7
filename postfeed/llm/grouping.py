"""Grouping helpers shared by several operators. None collects an entire group in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postfeed.operators.components import connected_components
from postfeed.operators.joins import with_group_totals
from postfeed.sources.scratch import materialize

_NUM_SHARDS = 64


def top_k_per_group(
    counts: DataFrame, group_col: str, item_col: str, k: int
) -> DataFrame:
    """Return each group's ``k`` items with the highest ``n`` as ``top``, an array of (item, n).

    Ties go to the smaller item. Each group is ranked in shards, and only the top ``k`` items of
    each shard are merged.
    """
    shard = F.pmod(F.xxhash64(item_col), F.lit(_NUM_SHARDS))
    shard_rank = F.row_number().over(
        Window.partitionBy(group_col, shard).orderBy(F.desc("n"), item_col)
    )
    candidates = counts.withColumn("place", shard_rank).filter(F.col("place") <= k)
    ranked = F.sort_array(
        F.collect_list(F.struct((-F.col("n")).alias("rank"), item_col, "n"))
    )
    top_k = F.transform(F.slice(ranked, 1, k), lambda entry: entry.dropFields("rank"))
    return candidates.groupBy(group_col).agg(top_k.alias("top"))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows for model fitting, selected and ordered by hash.

    The sample is independent of partitioning, and only about ``2 * max_rows`` rows are shuffled.
    """
    row_hash = F.xxhash64(*df.columns)
    sampled = df.filter(
        F.pmod(row_hash, F.lit(max(df.count() // (2 * max_rows), 1))) == 0
    )
    return sampled.distinct().orderBy(row_hash).limit(max_rows)


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component.

    Each ``node`` represents a group of exact duplicates, and ``edges`` (a, b) connect nodes.
    ``component`` is the smallest node in the component.
    """
    joined = nodes.join(connected_components(edges), "node", "left")
    assigned = materialize(
        joined.withColumn("component", F.coalesce("component", "node"))
    )
    return with_group_totals(assigned, ["component"], component_id=F.min("first_id"))
