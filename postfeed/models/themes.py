"""Themes: clusters of topics with a similar vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.models import clusters
from postfeed.models.holdout import ensure_saved_model
from postfeed.operators.deliveries import deduplicate_posts
from postfeed.operators.items import explode_words
from postfeed.sources.scratch import materialize
from postfeed.sources.tables import read_archive


def assign_topic_themes(
    archive: DataFrame,
    model: str | None = None,
    themes: int = 8,
    min_words: int = 50,
    slots: int = clusters.NUM_HASH_SLOTS,
) -> DataFrame:
    """Assign a ``theme`` to each topic with at least ``min_words`` word occurrences.

    A model is trained on these topics unless the ``model`` directory already contains one, so new
    topics can be assigned to the themes of an earlier run. Words are hashed into ``slots``, which
    should be several times the vocabulary size.
    """
    spark = archive.sparkSession
    words = explode_words(deduplicate_posts(archive).filter("topic IS NOT NULL"))
    vectors = clusters.build_sparse_vectors(words, "topic", "word", slots)
    vectors = materialize(vectors.filter(F.col("total") >= min_words))
    cluster_model = None

    def train(path: str) -> None:
        nonlocal cluster_model
        cluster_model = clusters.fit(vectors, themes, slots)
        clusters.save(spark, cluster_model, path)

    model_path = ensure_saved_model(spark, model, train)
    # Reloading a newly trained model would collect more data than all training iterations did. An
    # empty model is free to reload, and doing so gives the same single theme that later runs get.
    if cluster_model is None or not len(cluster_model.slots):
        cluster_model = clusters.load(spark, model_path, slots)
    return clusters.assign(vectors, cluster_model).toDF("topic", "words", "theme")


def topic_themes(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    themes: int = 8,
    slots: int = clusters.NUM_HASH_SLOTS,
) -> DataFrame:
    """Cluster topics into themes by their vocabulary."""
    return assign_topic_themes(read_archive(spark, source), model, themes, slots=slots)
