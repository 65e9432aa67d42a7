"""Live leaderboard history, replayed from archived arrival times without deduplication."""

import sys
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postfeed.functions.clock import HOUR, floor_time
from postfeed.functions.urls import STICKER_PREFIX
from postfeed.operators.calendar import (
    with_cumulative_counts,
    forward_fill,
    build_day_index,
)
from postfeed.operators.items import (
    BOARD_SIZES,
    DEFAULT_RULES,
    BoardRules,
    count_by,
    explode_items,
    with_stickers,
    explode_words,
)
from postfeed.operators.joins import with_group_totals
from postfeed.operators.ordered import running_sum, scan
from postfeed.operators.ranking import top_by_count
from postfeed.sources.scratch import materialize, write_table
from postfeed.sources.tables import read_archive

# Pickle this module by value so executors can run the UDF without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_SECONDS = 3


def _with_day(archive: DataFrame) -> DataFrame:
    return archive.withColumn("day", F.to_date("received_at"))


def count_topics_per_batch(archive: DataFrame, batch_seconds: int) -> DataFrame:
    """Return delivery counts ``n`` per batch and topic, with the ``batch_total`` across topics."""
    batched = archive.withColumn(
        "batch_start", floor_time("received_at", batch_seconds)
    )
    counts = count_by(batched, "batch_start", "topic")
    return with_group_totals(counts, ["batch_start"], batch_total=F.sum("n"))


def batch_counts_3s(spark: SparkSession, source: str) -> DataFrame:
    """Count archived deliveries per topic in the 3-second batches the live leaderboards use."""
    return count_topics_per_batch(read_archive(spark, source), BATCH_SECONDS)


def batch_counts_1h(spark: SparkSession, source: str) -> DataFrame:
    """Count archived deliveries per topic in hourly batches."""
    return count_topics_per_batch(read_archive(spark, source), HOUR)


def compute_daily_author_counts(archive: DataFrame) -> DataFrame:
    """Return daily (``added``) and cumulative (``n``) delivery counts per author.

    Each day with data has a row for every author seen up to and including that day.
    """
    posts = _with_day(archive)
    changes = with_cumulative_counts(
        count_by(posts, "day", "auteur"), ["auteur"], "day"
    )
    snapshots = forward_fill(changes, ["auteur"], build_day_index(posts))
    return snapshots.selectExpr("day", "auteur", "if(changed, added, 0) AS added", "n")


def running_counts_daily(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a daily snapshot of every known author's running count, including unchanged counts."""
    return write_table(
        compute_daily_author_counts(read_archive(spark, source)),
        output,
        partition_by="day",
    )


def build_word_changelog(archive: DataFrame) -> DataFrame:
    """Return the occurrences ``added`` and running count ``n`` for each word used in each hour."""
    hourly = archive.withColumn("hour_start", floor_time("received_at", HOUR))
    return with_cumulative_counts(
        count_by(explode_words(hourly), "hour_start", "word"), ["word"], "hour_start"
    )


def running_counts_changelog(spark: SparkSession, source: str) -> DataFrame:
    """Return an hourly changelog of word counts, from which any past state can be rebuilt."""
    return build_word_changelog(read_archive(spark, source))


def _rank_cumulative_by_day(
    counts: DataFrame,
    day_index: DataFrame,
    group_cols: list[str],
    item_col: str,
    size: int,
) -> DataFrame:
    """Rank items by cumulative count at the end of each day, given daily counts.

    An item in a day's top ``size`` must also have been in the top ``size`` of the items updated on
    the day of its last update. Only those candidates are forward-filled, not the whole vocabulary.
    A candidate with a stale count is already outranked by ``size`` others, so it never appears.
    """
    totals = with_cumulative_counts(counts, [*group_cols, item_col], "day")
    candidates = top_by_count(totals, ["day", *group_cols], item_col, size).drop(
        "place"
    )
    filled = forward_fill(candidates, [*group_cols, item_col], day_index)
    return top_by_count(filled, ["day", *group_cols], item_col, size)


def build_daily_boards(
    archive: DataFrame, rules: BoardRules = DEFAULT_RULES
) -> DataFrame:
    """Build end-of-day leaderboards for each day with data, with each item's previous-day rank."""
    posts = _with_day(archive)
    counts = count_by(explode_items(posts, rules), "day", "kind", "item")
    ranked = _rank_cumulative_by_day(
        counts, build_day_index(posts), ["kind"], "item", rules.longest
    )
    window = Window.partitionBy("kind", "item").orderBy("day_number")
    previous_rank = (
        F.max("place").over(window.rangeBetween(-1, -1)).alias("previous_place")
    )
    return ranked.filter(rules.on_board()).select(
        "day", "kind", "place", "item", "n", previous_rank
    )


def running_leaderboard_daily(
    spark: SparkSession, source: str, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """Return end-of-day snapshots of the four cumulative leaderboards."""
    return build_daily_boards(read_archive(spark, source), BoardRules(prefix=prefix))


def build_sticker_board_history(
    archive: DataFrame,
    batch_seconds: int = BATCH_SECONDS,
    size: int = BOARD_SIZES["sticker"],
    prefix: str = STICKER_PREFIX,
) -> DataFrame:
    """Return a full snapshot of the sticker leaderboard after each batch that changed its order.

    Days are replayed in parallel, each starting from the previous day's final leaderboard. A batch
    has at most ``size`` candidates, so a task's input is bounded by the number of batches per day.
    """
    batched = archive.withColumn(
        "batch_start", floor_time("received_at", batch_seconds)
    )
    counts = materialize(
        count_by(with_stickers(batched, prefix), "batch_start", "sticker")
    )
    counts = counts.withColumn("day", F.to_date("batch_start"))

    totals = scan(counts, ["sticker"], ["batch_start"], {"n": running_sum("n")})
    candidates = top_by_count(totals, ["batch_start"], "sticker", size).drop("place")

    day_index = build_day_index(counts)
    daily_counts = counts.groupBy("day", "sticker").agg(F.expr("sum(n) AS n"))
    final_boards = _rank_cumulative_by_day(daily_counts, day_index, [], "sticker", size)
    initial_boards = final_boards.selectExpr(
        "day_number + 1 AS day_number", "sticker", "n"
    )
    initial_boards = initial_boards.join(day_index, "day_number").drop("day_number")

    return (
        candidates.unionByName(initial_boards, allowMissingColumns=True)
        .groupBy("day")
        .applyInArrow(
            lambda table: _replay_day(table, size),
            "batch_start timestamp_ntz, place int, sticker string, n bigint",
        )
    )


def _replay_day(table: pa.Table, size: int) -> pa.Table:
    """Replay a day's batches in order. Rows with a null ``batch_start`` are the initial state."""
    ordered = table.sort_by("batch_start", null_placement="at_start")
    rows = zip(*(ordered[name].to_pylist() for name in ("batch_start", "sticker", "n")))
    board: dict[str, int] = {}
    history = []
    for batch_start, changes in groupby(rows, key=itemgetter(0)):
        merged = board | {sticker: n for _, sticker, n in changes}
        ranked = sorted(merged.items(), key=lambda entry: (-entry[1], entry[0]))[:size]
        if batch_start is not None and [sticker for sticker, _ in ranked] != list(
            board
        ):
            history += [
                (batch_start, rank, *entry) for rank, entry in enumerate(ranked, 1)
            ]
        board = dict(ranked)
    fields = [
        table.field("batch_start"),
        ("place", pa.int32()),
        table.field("sticker"),
        table.field("n"),
    ]
    return pa.Table.from_struct_array(pa.array(history, pa.struct(fields)))


def leaderboard_replay_3s(
    spark: SparkSession, source: str, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """Rebuild the live sticker leaderboard for every 3-second batch that changed its order."""
    return build_sticker_board_history(read_archive(spark, source), prefix=prefix)
