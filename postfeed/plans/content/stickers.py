"""Sticker analytics for the sticker leaderboard: usage, origins, co-occurrence and propagation."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.functions.urls import STICKER_PREFIX, hosted, is_hosted, origin
from postfeed.operators.baskets import (
    build_weighted_baskets,
    find_frequent_itemsets,
    top_cooccurring_items,
)
from postfeed.operators.components import find_forest_roots
from postfeed.operators.deliveries import deduplicate_posts
from postfeed.operators.items import count_by, with_stickers
from postfeed.operators.joins import null_safe_join
from postfeed.operators.ordered import lag_value, scan
from postfeed.operators.ranking import first_per_key, top_by_count
from postfeed.sources.scratch import materialize
from postfeed.sources.tables import read_archive


def posts_with_stickers(spark: SparkSession, source: str) -> DataFrame:
    """Return the archived deliveries with a non-empty ``stickers`` array."""
    return read_archive(spark, source).filter(F.array_size("stickers") > 0)


def explode_images(posts: DataFrame, prefix: str = STICKER_PREFIX) -> DataFrame:
    """Return one row per non-null sticker entry, with its ``pos`` and a ``hosted`` flag."""
    entries = posts.selectExpr(
        "id", "received_at", "topic", "auteur", "posexplode(stickers) AS (pos, sticker)"
    )
    return entries.filter("sticker IS NOT NULL").withColumn(
        "hosted", is_hosted("sticker", prefix)
    )


def sticker_uses(
    spark: SparkSession, source: str, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """Flatten the archive into one row per image use, flagging the hosted stickers."""
    return explode_images(read_archive(spark, source), prefix)


def build_sticker_catalogue(
    archive: DataFrame, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """Aggregate counts, ``share`` and first and last use per hosted sticker over all deliveries."""
    uses = with_stickers(archive, prefix)
    sticker_stats = uses.groupBy("sticker").agg(
        F.expr("count(*) AS n"),
        F.expr("count(DISTINCT id) AS posts"),
        F.expr("count(DISTINCT auteur) AS authors"),
        F.expr("count(DISTINCT topic) AS topics"),
        F.expr("min(received_at) AS first_at"),
        F.expr("max(received_at) AS last_at"),
    )
    return sticker_stats.withColumn(
        "share", F.col("n") / uses.agg(F.count("*")).scalar()
    )


def sticker_counts(
    spark: SparkSession, source: str, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """Build the full catalogue of hosted stickers with their usage statistics."""
    return build_sticker_catalogue(read_archive(spark, source), prefix)


def count_uses_by_origin(archive: DataFrame, prefix: str = STICKER_PREFIX) -> DataFrame:
    """Count image uses per origin in deduplicated posts. ``counted`` covers hosted uses only."""
    uses = explode_images(deduplicate_posts(archive), prefix)
    return uses.groupBy(origin("sticker").alias("origin")).agg(
        F.expr("count(*) AS uses"),
        F.expr("count(DISTINCT sticker) AS images"),
        F.expr("count(DISTINCT id) AS posts"),
        F.expr("count_if(hosted) AS counted"),
    )


def sticker_hosts(
    spark: SparkSession, source: str, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """Break down image uses by origin to show the effect of the leaderboard's prefix filter."""
    return count_uses_by_origin(read_archive(spark, source), prefix)


def build_topic_boards(
    archive: DataFrame, size: int = 3, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """Return each topic's top hosted stickers, with their ``share`` of its hosted sticker uses."""
    uses = with_stickers(deduplicate_posts(archive).filter("topic IS NOT NULL"), prefix)
    counts = count_by(uses, "topic", "sticker")
    totals = counts.groupBy("topic").agg(F.expr("sum(n) AS total"))
    top_stickers = top_by_count(counts, ["topic"], "sticker", size).join(
        totals, "topic"
    )
    return top_stickers.selectExpr(
        "topic", "place", "sticker", "n", "n / total AS share"
    )


def top_stickers_per_topic(
    spark: SparkSession, source: str, size: int = 3, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """Build a sticker leaderboard for each topic."""
    return build_topic_boards(read_archive(spark, source), size, prefix)


def find_cooccurring_stickers(
    archive: DataFrame, size: int = 5, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """Return the top co-occurring stickers for each hosted sticker in deduplicated posts.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    baskets = build_weighted_baskets(
        deduplicate_posts(archive), hosted("stickers", prefix)
    )
    basket_items = baskets.selectExpr("explode(items) AS item", "weight")
    item_counts = basket_items.groupBy("item").agg(
        F.expr("double(sum(weight)) AS posts")
    )
    top_pairs = null_safe_join(
        top_cooccurring_items(baskets, size), item_counts, ["item"]
    )
    top_pairs = null_safe_join(
        top_pairs, item_counts.toDF("companion", "companion_posts"), ["companion"]
    )
    return top_pairs.withColumn(
        "all_posts", baskets.agg(F.sum("weight")).scalar()
    ).selectExpr(
        "item AS sticker",
        "place",
        "companion",
        "together",
        "double(together) * all_posts / (posts * companion_posts) AS lift",
    )


def sticker_companions(
    spark: SparkSession, source: str, size: int = 5, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """For each sticker, find the stickers most often posted together with it."""
    return find_cooccurring_stickers(read_archive(spark, source), size, prefix)


def find_sticker_itemsets(
    archive: DataFrame,
    support_denominator: int = 5000,
    max_size: int = 5,
    prefix: str = STICKER_PREFIX,
) -> DataFrame:
    """Find frequent itemsets of two or more hosted stickers.

    ``support`` is an itemset's share of the deduplicated posts that have a hosted sticker. An
    itemset must occur in at least 2 posts and have support of at least ``1 / support_denominator``.
    """
    baskets = build_weighted_baskets(
        deduplicate_posts(archive), hosted("stickers", prefix)
    )
    total_posts = baskets.agg(F.sum("weight")).first()[0] or 0
    itemsets = find_frequent_itemsets(
        baskets, max(2, math.ceil(total_posts / support_denominator)), max_size
    )
    return itemsets.filter("size(items) > 1").selectExpr(
        "items AS stickers",
        "size(items) AS set_size",
        "weight AS posts",
        f"weight / {total_posts} AS support",
    )


def frequent_sticker_sets(
    spark: SparkSession,
    source: str,
    support_denominator: int = 5000,
    max_size: int = 5,
    prefix: str = STICKER_PREFIX,
) -> DataFrame:
    """Find the combinations of stickers that are often posted together."""
    return find_sticker_itemsets(
        read_archive(spark, source), support_denominator, max_size, prefix
    )


def trace_cascades(archive: DataFrame, prefix: str = STICKER_PREFIX) -> DataFrame:
    """Trace each author's adoption of each hosted sticker back to the root of its cascade.

    ``source`` is the previous author to post the sticker in the topic where this author first used
    it. ``origin`` is the root of the chain of sources, ``depth`` hops away.
    """
    posts = deduplicate_posts(archive).filter("auteur IS NOT NULL")
    uses = with_stickers(
        posts.withColumn("stickers", F.array_distinct("stickers")), prefix
    )
    uses = materialize(uses.select("sticker", "topic", "id", "auteur"))
    with_prev_author = scan(
        uses, ["sticker", "topic"], ["id"], {"seen_from": lag_value("auteur")}
    )
    adoptions = first_per_key(
        with_prev_author, ["sticker", "auteur"], ["id"]
    ).selectExpr(
        "sticker",
        "auteur AS node",
        "id",
        "if(topic IS NULL, NULL, seen_from) AS parent",
    )
    return find_forest_roots(adoptions, "sticker").selectExpr(
        "sticker",
        "node AS auteur",
        "id AS first_id",
        "parent AS source",
        "root AS origin",
        "depth",
    )


def sticker_cascades(
    spark: SparkSession, source: str, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """Trace how each sticker spreads from author to author through topics."""
    return trace_cascades(read_archive(spark, source), prefix)
