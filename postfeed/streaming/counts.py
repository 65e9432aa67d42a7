"""Streaming count aggregations over the feed. Results do not depend on input order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.functions import with_column_evaluated_once
from postfeed.functions.clock import HOUR, MINUTE, floor_time, posted_time, seconds
from postfeed.functions.urls import STICKER_PREFIX
from postfeed.operators.items import (
    DEFAULT_RULES,
    BoardRules,
    count_by,
    explode_items,
    explode_words,
)
from postfeed.sources.feed import REJECTION_REASONS, decode_lines, stream_feed
from postfeed.sources.sinks import SnapshotTable, UpsertTable
from postfeed.sources.tables import SCHEMAS, stream_table
from postfeed.streaming.runner import (
    RunningJob,
    StatefulStep,
    job_folder,
    pin_settings,
    start_on_posts,
    start_query,
)


def start_resumed_counts(
    lines: DataFrame,
    saved: DataFrame,
    folder: str,
    rules: BoardRules = DEFAULT_RULES,
    live: bool = False,
) -> RunningJob:
    """Maintain each item's feed count (``added``) and its total including ``saved`` counts (``n``).

    ``saved`` is also a stream, so the checkpoint guarantees it is loaded exactly once. The job
    upserts totals rather than increments, which makes batch replays idempotent.
    """
    pin_settings(lines.sparkSession, folder, **vars(rules))
    schema = "kind string, item string, added bigint, n bigint"
    table = UpsertTable(
        lines.sparkSession, f"{folder}/counts", schema, ["kind", "item"]
    )

    def aggregate_totals(counts: DataFrame) -> DataFrame:
        return (
            counts.withColumn("added", F.col("n"))
            .unionByName(saved.selectExpr("kind", "item", "0L AS added", "n"))
            .groupBy("kind", "item")
            .agg(F.expr("sum(added) AS added"), F.expr("sum(n) AS n"))
        )

    def count_batch(posts: DataFrame, batch_id: int) -> None:
        step.add(count_by(explode_items(posts, rules), "kind", "item"), batch_id)

    counts_schema = SCHEMAS["saved_counts"]
    with StatefulStep(
        lines.sparkSession, folder, counts_schema, aggregate_totals, table.upsert
    ) as step:
        query = start_on_posts(
            lines, count_batch, folder, live, rules.without_uncounted
        )
        return RunningJob([query], table.read, [step.query])


def stream_resume_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    saved: str | None = None,
    prefix: str = STICKER_PREFIX,
    live: bool = False,
) -> DataFrame:
    """Resume counting the live feed from a previous run's saved counts."""
    saved_counts = stream_table(spark, saved or source, "saved_counts")
    lines = stream_feed(spark, source)
    rules = BoardRules(prefix=prefix)
    return start_resumed_counts(
        lines, saved_counts, job_folder(spark, output), rules, live
    ).wait()


def start_feed_health(lines: DataFrame, folder: str, live: bool = False) -> RunningJob:
    """Maintain counts of lines, bytes and rejections by reason for each arrival hour."""
    hourly_metrics = (
        decode_lines(lines)
        .groupBy(floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("sum(octet_length(line)) AS n_bytes"),
            F.expr("count_if(reason IS NULL) AS n_valid"),
            *[
                F.expr(f"count_if(reason = '{reason}') AS n_{reason}")
                for reason in REJECTION_REASONS
            ],
        )
        .selectExpr("*", "(n_lines - n_valid) / n_lines AS bad_share")
    )
    schema = hourly_metrics.schema.toDDL()
    table = UpsertTable(lines.sparkSession, f"{folder}/health", schema, ["hour_start"])
    return RunningJob(
        [start_query(hourly_metrics, table.upsert, folder, live)], table.read
    )


def stream_feed_health(
    spark: SparkSession, source: str, output: str | None = None, live: bool = False
) -> DataFrame:
    """Monitor the live feed's hourly volume and rejection rate."""
    return start_feed_health(
        stream_feed(spark, source), job_folder(spark, output), live
    ).wait()


def start_posted_hours(
    lines: DataFrame, folder: str, grace_seconds: int = 10 * MINUTE, live: bool = False
) -> RunningJob:
    """Maintain post counts per topic and posting hour.

    Posts that arrive ``grace_seconds`` or more after their hour ends are counted as ``late``,
    whereas a watermark would drop them. Lines without a parseable posting time are quarantined
    with the reason ``unreadable_time``.
    """
    pin_settings(lines.sparkSession, folder, grace_seconds=grace_seconds)
    schema = "hour_start timestamp_ntz, topic string, on_time bigint, late bigint"
    table = UpsertTable(
        lines.sparkSession, f"{folder}/counts", schema, ["hour_start", "topic"]
    )

    def with_posted_hour(decoded: DataFrame) -> DataFrame:
        with_hour = with_column_evaluated_once(
            decoded, "hour_start", floor_time(posted_time("hour"), HOUR)
        )
        reason = F.expr(
            "coalesce(reason, if(hour_start IS NULL, 'unreadable_time', NULL))"
        )
        return BoardRules({"topic": 1}).without_uncounted(
            with_hour.withColumn("reason", reason)
        )

    def aggregate_totals(counts: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("on_time", "late")]
        return counts.groupBy("hour_start", "topic").agg(*sums)

    def count_batch(posts: DataFrame, batch_id: int) -> None:
        is_late = F.col("received_at") >= F.col("hour_start") + seconds(
            HOUR + grace_seconds
        )
        indicators = {"on_time": (~is_late).cast("long"), "late": is_late.cast("long")}
        step.add(aggregate_totals(posts.withColumns(indicators)), batch_id)

    with StatefulStep(
        lines.sparkSession, folder, schema, aggregate_totals, table.upsert
    ) as step:
        query = start_on_posts(lines, count_batch, folder, live, with_posted_hour)
        return RunningJob([query], table.read, [step.query])


def stream_topics_by_posted_hour(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    grace_seconds: int = 10 * MINUTE,
    live: bool = False,
) -> DataFrame:
    """Count posts per topic and posting hour, tracking late arrivals separately."""
    lines = stream_feed(spark, source)
    return start_posted_hours(
        lines, job_folder(spark, output), grace_seconds, live
    ).wait()


def start_heavy_hitters(
    lines: DataFrame,
    folder: str,
    one_in: int = 1000,
    shards: int = 8,
    live: bool = False,
) -> RunningJob:
    """Publish words with a relative frequency of at least 1 / ``one_in``, using fixed-size state.

    Words are hash-partitioned across ``shards`` frequent-items sketches. The error of a sketch with
    m counters is less than 3.5/m of its total, so 8 * ``one_in`` counters keep it below half the
    threshold. Estimates are upper bounds: no word at the threshold is missed, and no word below
    half the threshold is reported.
    """
    pin_settings(lines.sparkSession, folder, one_in=one_in, shards=shards)
    schema = "word string, estimate bigint, total bigint"
    table = SnapshotTable(lines.sparkSession, f"{folder}/words", schema)

    def build_sketches(posts: DataFrame) -> DataFrame:
        by_shard = explode_words(posts).groupBy(
            F.expr(f"pmod(hash(word), {shards}) AS shard")
        )
        sketch = F.expr(f"approx_top_k_accumulate(word, {8 * one_in}) AS sketch")
        return by_shard.agg(F.expr("count(*) AS n"), sketch)

    sketch_schema = build_sketches(decode_lines(lines)).schema.toNullable().toDDL()
    sketch_table = SnapshotTable(
        lines.sparkSession, f"{folder}/sketches", sketch_schema
    )

    def write_batch(posts: DataFrame, batch_id: int) -> None:
        by_shard = (
            build_sketches(posts)
            .unionByName(sketch_table.read(before=batch_id))
            .groupBy("shard")
        )
        merged_sketch = F.expr(f"approx_top_k_combine(sketch, {8 * one_in}) AS sketch")
        sketch_table.publish(
            by_shard.agg(F.expr("sum(n) AS n"), merged_sketch), batch_id
        )
        sketches = sketch_table.read()
        top_k = F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
        candidates = sketches.select(
            top_k, sketches.agg(F.sum("n")).scalar().alias("total")
        )
        heavy_hitters = candidates.filter(f"count >= total / {one_in}").toDF(
            "word", "estimate", "total"
        )
        table.publish(heavy_hitters, batch_id)

    preprocess = BoardRules({"word": 1}).without_uncounted
    return RunningJob(
        [start_on_posts(lines, write_batch, folder, live, preprocess)], table.read
    )


def stream_approx_heavy_words(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    one_in: int = 1000,
    live: bool = False,
) -> DataFrame:
    """Track the feed's most frequent words, with memory use independent of vocabulary size."""
    lines = stream_feed(spark, source)
    return start_heavy_hitters(
        lines, job_folder(spark, output), one_in, live=live
    ).wait()
