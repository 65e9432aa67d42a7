"""Co-occurrence analysis on baskets: rows of distinct, sorted ``items`` with a ``weight``."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postfeed.operators.joins import null_safe_join
from postfeed.operators.ranking import last_per_key, top_per_group
from postfeed.session import shuffle_partitions
from postfeed.sources.scratch import IterationCheckpointer, materialize

# Maximum fan-out per row when generating item pairs. Wider baskets are processed in slices.
SLICE_WIDTH = 64


def build_weighted_baskets(df: DataFrame, items: Column) -> DataFrame:
    """Materialize the distinct non-empty sets of ``items``, weighted by their row counts.

    Deduplicating keeps the cost of a copy-pasted set constant however often it is repeated.
    """
    itemsets = df.select(F.sort_array(F.array_distinct(items)).alias("items"))
    baskets = (
        itemsets.filter("size(items) > 0")
        .groupBy("items")
        .agg(F.expr("count(*) AS weight"))
    )
    return materialize(baskets.withColumn("basket", F.monotonically_increasing_id()))


def split_into_tiles(
    df: DataFrame, left: str, right: str, width: int = SLICE_WIDTH
) -> DataFrame:
    """Split arrays ``left`` and ``right`` into tiles of up to ``width`` items, preserving all pairs.

    A wider row becomes one row per pair of slices, repartitioned across all tasks.
    The input is scanned twice.
    """
    is_wide = F.greatest(F.size(left), F.size(right)) > width
    tiles = df.filter(is_wide).withColumn("_tile", F.xxhash64(*df.columns))
    for side in (left, right):
        offsets = tiles.withColumn(
            "_start", F.expr(f"explode(sequence(0, size({side}), {width}))")
        )
        tiles = (
            offsets.withColumn(side, F.slice(side, F.col("_start") + 1, width))
            .withColumn("_tile", F.xxhash64("_tile", "_start"))
            .repartition(shuffle_partitions(df.sparkSession), "_tile")
        )
    return df.filter(~is_wide).unionByName(tiles.drop("_tile", "_start"))


def top_cooccurring_items(
    baskets: DataFrame, top_n: int, width: int = SLICE_WIDTH
) -> DataFrame:
    """Return the exact ``top_n`` co-occurring items for each ``item``, ranked by shared weight.

    Returns item, companion, ``together`` and ``place``. Ties are broken by the lowest companion.
    """
    narrow = baskets.filter(f"size(items) <= {width}")
    cooccurrences = narrow.selectExpr(
        "explode(items) AS item", "items AS partners", "weight"
    )
    wide = baskets.filter(f"size(items) > {width}")
    pair_weights = (
        _sum_pair_weights(cooccurrences)
        if wide.isEmpty()
        else _sum_with_wide_baskets(cooccurrences, wide, top_n, width)
    )
    return top_per_group(
        pair_weights, ["item"], [F.desc("together"), "companion"], top_n
    )


def _sum_pair_weights(cooccurrences: DataFrame) -> DataFrame:
    pairs = cooccurrences.withColumn("companion", F.explode("partners")).filter(
        "companion != item"
    )
    return pairs.groupBy("item", "companion").agg(F.expr("sum(weight) AS together"))


def _sum_with_wide_baskets(
    cooccurrences: DataFrame, wide: DataFrame, top_n: int, width: int
) -> DataFrame:
    """Sum pair weights, including wide baskets, without exploding any item's widest basket.

    Partners that occur only in that basket all tie, so only the lowest few can make the top N.
    For partners that also occur elsewhere, a join determines whether that basket adds its weight.
    """
    members = wide.selectExpr(
        "explode(items) AS item",
        "basket",
        "weight",
        "size(items) AS length",
        f"slice(items, 1, {top_n + 1}) AS lowest",
    )
    widest = materialize(last_per_key(members, ["item"], ["length", "basket"]))
    slices = wide.selectExpr(
        "*", f"explode(sequence(1, size(items), {width})) AS start"
    )
    slices = slices.selectExpr(
        "basket", "start", f"slice(items, start, {width}) AS partners"
    )
    remaining = members.join(widest, ["item", "basket"], "left_anti")
    remaining = remaining.selectExpr(
        "*", f"explode(sequence(1, length, {width})) AS start"
    )
    partial_weights = _sum_pair_weights(
        cooccurrences.unionByName(
            remaining.join(slices, ["basket", "start"]).select(cooccurrences.columns)
        ).unionByName(widest.selectExpr("item", "lowest AS partners", "0L AS weight"))
    )
    pairs = null_safe_join(
        partial_weights, widest.select("item", "basket"), ["item"], "left"
    )
    # Salt the join key of items without a wide basket with non-matching values to avoid skew.
    pairs = pairs.withColumn(
        "basket", F.expr("coalesce(basket, -1 - pmod(hash(item), 1000000))")
    )
    basket_weights = members.selectExpr("basket", "item AS companion", "weight")
    return pairs.join(basket_weights, ["basket", "companion"], "left").selectExpr(
        "item", "companion", "together + coalesce(weight, 0) AS together"
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_weight: int, max_size: int
) -> DataFrame:
    """Find all sets of up to ``max_size`` ``items`` with a ``weight`` of at least ``min_weight``.

    Itemsets grow by one item per level. A basket generates candidates only by joining two frequent
    itemsets that it contains and that differ in their last item, so cost scales with the frequent
    itemsets rather than the subsets of the widest basket (Agrawal and Srikant's AprioriTid, 1994).
    """
    checkpointer = IterationCheckpointer()
    levels = []
    candidates = baskets.selectExpr(
        "*", "slice(items, 1, 0) AS prefix", "explode(items) AS last"
    )
    while True:
        support = candidates.groupBy("prefix", "last").agg(
            F.expr("sum(weight) AS weight")
        )
        frequent = materialize(support.filter(f"weight >= {int(min_weight)}"))
        levels.append(frequent)
        if len(levels) == max_size or frequent.isEmpty():
            itemsets = reduce(DataFrame.unionByName, levels)
            return itemsets.selectExpr("array_append(prefix, last) AS items", "weight")
        prefix_groups = checkpointer.save(
            null_safe_join(
                candidates, frequent.drop("weight"), ["prefix", "last"], "left_semi"
            )
            .groupBy("basket", "weight", "prefix")
            .agg(F.expr("sort_array(collect_list(last)) AS lasts"))
            .filter("size(lasts) > 1")
        )
        tiles = split_into_tiles(
            prefix_groups.withColumn("firsts", F.col("lasts")), "firsts", "lasts"
        )
        pairs = tiles.selectExpr(
            "*", "explode(firsts) AS added", "explode(lasts) AS last"
        )
        candidates = pairs.filter("added < last").selectExpr(
            "basket", "weight", "array_append(prefix, added) AS prefix", "last"
        )
