"""Detect hourly topic or author activity that suggests a raid or a bot gaming the leaderboards.

Three signals are counted per hour: ``surge`` (posts), ``repetition`` (duplicate messages within the
hour) and ``sticker_spam`` (hosted stickers).

Each hour is first compared with a global baseline that weights all topics or authors equally. Hours
with far more repetition or stickers per post are marked as suspect, however long the behaviour
lasts. Expected counts are then estimated from the same topic's or author's other non-suspect hours,
with shrinkage towards the global rate when data is sparse. This keeps a consistently active bot
from setting its own baseline, while the baseline still adapts to a topic that is simply busy.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postfeed.functions.clock import HOUR, floor_time
from postfeed.functions.urls import STICKER_PREFIX, hosted
from postfeed.operators.deliveries import deduplicate_posts
from postfeed.sources.scratch import materialize
from postfeed.sources.tables import read_archive

# Weight of the global rate, expressed as a number of the item's own hours or posts.
_PRIOR_EXPOSURE = 5
# Allow this multiple of the global per-post rate to account for individual variation. The allowed
# rate also has a floor, since some short replies are identical by chance.
_PERSONAL_LEEWAY, _LEAST_RATE = 4, 0.1

_DEVIANCE = "2 * (zeroifnull(observed * ln(observed / expected)) - observed + expected) AS deviance"


def hourly_signals(archive: DataFrame, prefix: str = STICKER_PREFIX) -> DataFrame:
    """Compute the ``observed`` count and ``exposure`` per kind, item, active hour and signal."""
    enriched = archive.withColumns(
        {
            "text": F.expr("if(message != '', xxhash64(message), NULL)"),
            "uses": F.zeroifnull(F.array_size(hosted("stickers", prefix))),
        }
    )
    posts = deduplicate_posts(enriched).select(
        F.expr("stack(2, 'topic', topic, 'author', auteur) AS (kind, item)"),
        floor_time("received_at", HOUR).alias("hour_start"),
        "text",
        "uses",
    )
    hourly_counts = (
        posts.filter("item IS NOT NULL")
        .groupBy("kind", "item", "hour_start")
        .agg(
            F.expr("count(*) AS posts"),
            F.expr("count(text) - count(DISTINCT text) AS repeats"),
            F.expr("sum(uses) AS uses"),
        )
    )
    return materialize(hourly_counts).selectExpr(
        "kind",
        "item",
        "hour_start",
        "posts",
        "stack(3, 'surge', posts, 1L, 'repetition', repeats, posts, 'sticker_spam', uses, posts)"
        " AS (signal, observed, exposure)",
    )


def _with_global_baseline(
    df: DataFrame, agg_expr: str, population: DataFrame | None = None
) -> DataFrame:
    # Safe to broadcast: one row per kind and signal, six in total.
    baseline = (
        (df if population is None else population)
        .groupBy("kind", "signal")
        .agg(F.expr(agg_expr))
    )
    return df.join(F.broadcast(baseline), ["kind", "signal"])


def _with_trust_weight(hourly: DataFrame, threshold: float) -> DataFrame:
    """Add ``trust``: 0 for all signals of an item's hour if any of them is suspect, otherwise 1."""
    item_rate = F.expr("sum(observed) / sum(exposure) AS own")
    item_rates = hourly.groupBy("kind", "signal", "item").agg(item_rate)
    residuals = _with_global_baseline(
        hourly, "(sum(own) + 1) / count(*) AS typical", item_rates
    ).selectExpr(
        "*",
        f"exposure * greatest(typical * {_PERSONAL_LEEWAY}, {_LEAST_RATE}) expected",
        _DEVIANCE,
    )
    is_outlier = F.expr("signal != 'surge' AND observed > expected") & (
        F.sqrt("deviance") >= threshold
    )
    is_suspect = F.bool_or(is_outlier).over(
        Window.partitionBy("kind", "item", "hour_start")
    )
    return materialize(
        residuals.select(*hourly.columns, (~is_suspect).cast("int").alias("trust"))
    )


def detect_anomalies(hourly: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return hourly signals that exceed ``expected`` with a ``score`` of at least ``threshold``.

    The score is the Poisson deviance residual, scaled to correct for any overdispersion, so it can
    be interpreted like a z-score.
    """
    weighted = _with_trust_weight(hourly, threshold)
    signals = _with_global_baseline(
        weighted, "(sum(trust * observed) + 1) / (sum(trust * exposure) + 1) rate"
    )
    # One row per hour, so even the busiest item's window partition is bounded by the time range.
    window = Window.partitionBy("kind", "item", "signal")
    trusted = {name: F.col(name) * F.col("trust") for name in ("observed", "exposure")}
    leave_one_out = {
        f"other_{name}": F.sum(value).over(window) - value
        for name, value in trusted.items()
    }
    residuals = signals.withColumns(leave_one_out).selectExpr(
        "*",
        f"exposure * (other_observed + {_PRIOR_EXPOSURE} * rate)"
        f" / (other_exposure + {_PRIOR_EXPOSURE}) AS expected",
        _DEVIANCE,
    )
    # Cap each hour's deviance at the squared threshold to limit outliers' effect on the dispersion.
    dispersion = (
        f"avg(least(deviance, {float(threshold) ** 2})) FILTER (WHERE trust = 1)"
    )
    with_dispersion = _with_global_baseline(
        residuals, f"greatest({dispersion}, 1) AS spread"
    )
    scored = with_dispersion.filter("observed > expected").selectExpr(
        "*", "sqrt(deviance / spread) AS score"
    )
    columns = [
        "kind",
        "item",
        "hour_start",
        "signal",
        "posts",
        "observed",
        "expected",
        "score",
    ]
    return scored.filter(F.col("score").between(threshold, float("inf"))).select(
        columns
    )


def activity_anomalies(
    spark: SparkSession,
    source: str,
    threshold: float = 6.0,
    prefix: str = STICKER_PREFIX,
) -> DataFrame:
    """Flag the hours in which a topic's or author's activity suggests a raid or a bot."""
    return detect_anomalies(
        hourly_signals(read_archive(spark, source), prefix), threshold
    )
