"""Logistic regression classifiers that predict topic takeoff and whether polls return new posts."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postfeed.functions.clock import micros_between
from postfeed.models.holdout import holdout_start, ensure_saved_model
from postfeed.operators.bookmarks import POLL_ORDER
from postfeed.operators.deliveries import deduplicate_posts
from postfeed.operators.ordered import max_before, lag_value, scan
from postfeed.operators.ranking import top_per_group
from postfeed.sources.scratch import materialize
from postfeed.sources.tables import read_archive, read_table

OPENING_POSTS = 5
TAKEOFF_POSTS = 20
POLL_TEST_DAYS = 3

_OPENING_FEATURES = (
    "ln(1 + span)",
    "mean_log_gap",
    "authors",
    "sin(hour(opened_at) * pi() / 12)",
    "cos(hour(opened_at) * pi() / 12)",
)
_POLL_FEATURES = (
    "ln(1 + since_poll)",
    "1 / sqrt(1 + since_poll)",
    "ln(1 + since_fresh)",
    "double(url = before.url)",
    "double(before.final_id IS NULL)",
    "ln(1 + before.entries)",
)


def _build_features_expr(expressions: tuple[str, ...]) -> str:
    return f"CAST(array({', '.join(expressions)}) AS array<double>) AS features"


def train(examples: DataFrame, num_features: int, path: str) -> None:
    """Fit and save a model on a ``features`` array of ``num_features`` and a boolean ``label``."""
    # Add one synthetic example per class with near-zero weight so fitting works on any history.
    synthetic = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {num_features}) AS features",
        "double(id) AS label",
        "1e-3 AS weight",
    )
    training = synthetic.union(examples.selectExpr("features", "double(label)", "1D"))
    estimator = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-5)
    estimator.fit(training.withColumn("features", array_to_vector("features"))).save(
        path
    )


def score(df: DataFrame, path: str) -> DataFrame:
    """Add ``score``, the saved model's positive-class probability for each row's ``features``."""
    vectors = df.withColumn("features", array_to_vector("features"))
    scored = LogisticRegressionModel.load(path).transform(vectors)
    return scored.withColumn("score", vector_to_array("probability")[1])


def build_opening_features(posts: DataFrame) -> DataFrame:
    """Build ``features`` from each topic's first posts, spanning ``opened_at`` to ``known_at``."""
    order = ["received_at", "id"]
    first_posts = top_per_group(
        posts.filter("topic IS NOT NULL"), ["topic"], order, OPENING_POSTS
    )
    prev_received_at = F.lag("received_at").over(
        Window.partitionBy("topic").orderBy(*order)
    )
    with_gaps = first_posts.withColumn(
        "gap", micros_between(prev_received_at, "received_at") / 1e6
    )
    topic_stats = with_gaps.groupBy("topic").agg(
        F.expr("count(*) AS posts"),
        F.expr("min(received_at) AS opened_at"),
        F.expr("max(received_at) AS known_at"),
        F.expr("sum(gap) AS span"),
        F.expr("avg(ln(1 + gap)) AS mean_log_gap"),
        F.expr("count(DISTINCT auteur) AS authors"),
    )
    complete = topic_stats.filter(f"posts = {OPENING_POSTS}")
    return complete.selectExpr(
        "topic", "opened_at", "known_at", _build_features_expr(_OPENING_FEATURES)
    )


def topic_takeoff(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Predict whether each topic in the test week reaches twenty posts, based on its first five."""
    posts = deduplicate_posts(read_archive(spark, source))
    posts = materialize(posts.select("id", "topic", "auteur", "received_at"))
    test_start = holdout_start(posts, "received_at")
    outcomes = posts.groupBy("topic").agg(
        (F.count("*") >= TAKEOFF_POSTS).alias("took_off"),
        (F.count_if(F.col("received_at") < test_start) >= TAKEOFF_POSTS).alias("label"),
    )
    topics = materialize(build_opening_features(posts).join(outcomes, "topic"))
    training = topics.filter(F.col("known_at") < test_start)
    path = ensure_saved_model(
        spark, model, lambda dest: train(training, len(_OPENING_FEATURES), dest)
    )
    test = topics.filter(F.col("opened_at") >= test_start)
    return score(test, path).select("topic", "took_off", "score")


def build_repeat_poll_features(polls: DataFrame) -> DataFrame:
    """Build the ``fresh`` label and pre-poll ``features`` for each poll after a topic's first.

    A poll is fresh if it returns a post id higher than any in the topic's earlier polls.
    """
    summaries = polls.selectExpr(
        "* EXCEPT (post_ids)",
        "array_max(post_ids) AS highest",
        "size(post_ids) AS entries",
        "try_element_at(post_ids, -1) AS final_id",
    )
    is_fresh = "highest IS NOT NULL AND (highest > known) IS NOT FALSE"
    history = scan(
        summaries,
        ["topic"],
        POLL_ORDER,
        {
            "known": max_before("highest"),
            "before": lag_value(F.struct("polled_at", "url", "entries", "final_id")),
        },
        {
            "fresh_at": max_before(
                F.expr(f"if(before IS NULL OR {is_fresh}, polled_at, NULL)")
            )
        },
    )
    with_gaps = history.filter("before IS NOT NULL").withColumns(
        {
            "since_poll": micros_between("before.polled_at", "polled_at") / 1e6,
            "since_fresh": micros_between("fresh_at", "polled_at") / 1e6,
        }
    )
    return with_gaps.selectExpr(
        *POLL_ORDER, f"{is_fresh} AS fresh", _build_features_expr(_POLL_FEATURES)
    )


def poll_yield_prediction(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Predict whether each poll in the last three days returns new posts."""
    polls = read_table(spark, source, "topic_polls")
    is_test = F.col("polled_at") >= holdout_start(polls, "polled_at", POLL_TEST_DAYS)
    examples = materialize(build_repeat_poll_features(polls))
    training = examples.filter(~is_test).withColumnRenamed("fresh", "label")
    path = ensure_saved_model(
        spark, model, lambda dest: train(training, len(_POLL_FEATURES), dest)
    )
    return score(examples.filter(is_test), path).select("poll_id", "fresh", "score")
