"""Recommend stickers that an author has not used yet.

Authors are clustered by the stickers and words they post. Each cluster (``taste``) ranks all
stickers by how many of its authors use them, and each author gets the top ones they have not used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.functions.urls import STICKER_PREFIX
from postfeed.models import clusters
from postfeed.models.holdout import holdout_start, ensure_saved_model
from postfeed.operators.deliveries import deduplicate_posts
from postfeed.operators.items import BoardRules, count_by, explode_items, with_stickers
from postfeed.operators.joins import null_safe_join
from postfeed.operators.ordered import running_sum, scan
from postfeed.operators.ranking import top_per_group
from postfeed.sources.scratch import materialize
from postfeed.sources.tables import read_archive


def _distinct_author_stickers(posts: DataFrame, prefix: str) -> DataFrame:
    return with_stickers(posts, prefix).select("auteur", "sticker").distinct()


def train(
    posts: DataFrame,
    path: str,
    prefix: str = STICKER_PREFIX,
    num_clusters: int = 12,
    slots: int = clusters.NUM_HASH_SLOTS,
) -> None:
    """Write each author's cluster assignment and each cluster's ranking of all stickers."""
    items = explode_items(posts, BoardRules({"sticker": 1, "word": 1}, prefix))
    vectors = materialize(clusters.build_sparse_vectors(items, "auteur", "item", slots))
    assignments = clusters.assign(vectors, clusters.fit(vectors, num_clusters, slots))
    assignments.selectExpr("key AS auteur", "cluster AS taste").write.parquet(
        f"{path}/tastes"
    )

    cluster_counts = F.array(
        *[F.expr(f"count_if(taste = {cluster})") for cluster in range(num_clusters)]
    )
    author_stickers = null_safe_join(
        _distinct_author_stickers(posts, prefix),
        _read_author_clusters(posts.sparkSession, path),
        ["auteur"],
    )
    counts = author_stickers.groupBy("sticker").agg(
        cluster_counts.alias("fans"), F.count("*").alias("n")
    )
    # Negate the counts so that an ascending sort puts the most used stickers first.
    candidates = materialize(counts).selectExpr(
        "sticker", "-n AS overall", "posexplode(fans) AS (taste, fans)"
    )
    order_by = ["fans", "overall", "sticker"]
    rank = {"rank": running_sum(F.lit(1))}
    ranked = scan(
        candidates.withColumn("fans", -F.col("fans")), ["taste"], order_by, rank
    )
    ranked.select("taste", "rank", "sticker").write.parquet(f"{path}/rankings")


def _read_author_clusters(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("auteur string, taste int").parquet(f"{path}/tastes")


def recommend(used_stickers: DataFrame, path: str, size: int = 5) -> DataFrame:
    """Return each author's top ``size`` unused stickers, given distinct (auteur, sticker) pairs.

    For an author who has used u stickers, only their cluster's top u + ``size`` are candidates, so
    cost scales with usage rather than authors times stickers. Unknown authors default to cluster 0.
    """
    spark = used_stickers.sparkSession
    schema = "taste int, rank bigint, sticker string"
    rankings = spark.read.schema(schema).parquet(f"{path}/rankings")
    authors = count_by(used_stickers, "auteur").join(
        _read_author_clusters(spark, path), "auteur", "left"
    )
    candidate_ranks = authors.selectExpr(
        "auteur",
        "coalesce(taste, 0) AS taste",
        f"explode(sequence(1, n + {size})) AS rank",
    )
    unused = null_safe_join(candidate_ranks, rankings, ["taste", "rank"]).join(
        used_stickers, ["auteur", "sticker"], "left_anti"
    )
    return top_per_group(unused, ["auteur"], ["rank"], size).select(
        "auteur", "place", "sticker"
    )


def sticker_recommendations(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    size: int = 5,
    prefix: str = STICKER_PREFIX,
    slots: int = clusters.NUM_HASH_SLOTS,
) -> DataFrame:
    """Recommend unused stickers to each author, and mark those posted in the test week as hits."""
    posts = materialize(
        deduplicate_posts(read_archive(spark, source)).drop("id", "hour", "topic")
    )
    is_test = F.col("received_at") >= holdout_start(posts, "received_at")
    train_posts = posts.filter(~is_test).filter("auteur IS NOT NULL")
    path = ensure_saved_model(
        spark,
        model,
        lambda output_path: train(train_posts, output_path, prefix, slots=slots),
    )
    recommendations = recommend(
        _distinct_author_stickers(train_posts, prefix), path, size
    )
    test_stickers = _distinct_author_stickers(posts.filter(is_test), prefix).withColumn(
        "hit", F.lit(True)
    )
    evaluated = recommendations.join(test_stickers, ["auteur", "sticker"], "left")
    return evaluated.selectExpr("auteur", "place", "sticker", "hit IS TRUE AS hit")
