"""Archive leaderboards and full counts. Duplicate deliveries are counted, as in streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.functions.text import MIN_WORD_LENGTH
from postfeed.functions.urls import STICKER_PREFIX
from postfeed.operators.deliveries import deduplicate_posts, find_duplicate_deliveries
from postfeed.operators.items import (
    BOARD_SIZES,
    DEFAULT_RULES,
    BoardRules,
    truncate_boards,
    count_by,
    rank_boards,
    format_single_board,
    explode_items,
)
from postfeed.operators.ranking import top_overall, top_per_group
from postfeed.sources.scratch import materialize, write_table
from postfeed.sources.tables import read_archive


def boards(posts: DataFrame, rules: BoardRules = DEFAULT_RULES) -> DataFrame:
    """Build the leaderboards as (kind, place, item, n) in a single pass over the posts."""
    return rank_boards(count_by(explode_items(posts, rules), "kind", "item"), rules)


def build_single_board(posts: DataFrame, rules: BoardRules, item_col: str) -> DataFrame:
    """Build the single leaderboard defined by ``rules`` as (place, ``item_col``, n).

    Each task contributes only its local top N to the final ranking.
    """
    counts = count_by(explode_items(posts, rules), "item")
    return format_single_board(
        top_overall(counts, [F.desc("n"), "item"], rules.longest), item_col
    )


def build_boards_with_dedup_counts(
    archive: DataFrame, rules: BoardRules = DEFAULT_RULES
) -> DataFrame:
    """Build the leaderboards with ``n_once``, each item's count after deduplicating posts.

    Only duplicated posts are exploded again: all their deliveries are subtracted from ``n_once``,
    and the first delivery of each is added back.
    """
    duplicates = materialize(find_duplicate_deliveries(archive.drop("hour")))
    weighted = (
        archive.drop("hour")
        .selectExpr("*", "1 AS n", "1 AS n_once")
        .unionByName(duplicates.selectExpr("*", "0 AS n", "-1 AS n_once"))
        .unionByName(
            deduplicate_posts(duplicates).selectExpr("*", "0 AS n", "1 AS n_once")
        )
    )
    totals = [F.sum(name).alias(name) for name in ("n", "n_once")]
    return rank_boards(
        explode_items(weighted, rules).groupBy("kind", "item").agg(*totals), rules
    )


def archive_boards(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    prefix: str = STICKER_PREFIX,
    min_length: int = MIN_WORD_LENGTH,
    stickers: int = BOARD_SIZES["sticker"],
    authors: int = BOARD_SIZES["author"],
    words: int = BOARD_SIZES["word"],
    topics: int = BOARD_SIZES["topic"],
) -> DataFrame:
    """Write the four archive leaderboards with both raw and deduplicated counts."""
    sizes = {"sticker": stickers, "author": authors, "word": words, "topic": topics}
    rules = BoardRules(sizes, prefix, min_length)
    return write_table(
        build_boards_with_dedup_counts(read_archive(spark, source), rules), output
    )


def top_stickers(
    spark: SparkSession,
    source: str,
    prefix: str = STICKER_PREFIX,
    size: int = BOARD_SIZES["sticker"],
) -> DataFrame:
    """Return the most frequently posted hosted stickers in the archive."""
    rules = BoardRules({"sticker": size}, prefix=prefix)
    return build_single_board(read_archive(spark, source), rules, "sticker")


def top_authors(
    spark: SparkSession, source: str, size: int = BOARD_SIZES["author"]
) -> DataFrame:
    """Return the authors with the most posts in the archive."""
    return build_single_board(
        read_archive(spark, source), BoardRules({"author": size}), "auteur"
    )


def top_words(
    spark: SparkSession,
    source: str,
    min_length: int = MIN_WORD_LENGTH,
    size: int = BOARD_SIZES["word"],
) -> DataFrame:
    """Return the most frequent words in the archive that meet ``min_length``."""
    rules = BoardRules({"word": size}, min_length=min_length)
    return build_single_board(read_archive(spark, source), rules, "word")


def top_topics(
    spark: SparkSession, source: str, size: int = BOARD_SIZES["topic"]
) -> DataFrame:
    """Return the topics with the most posts in the archive."""
    return build_single_board(
        read_archive(spark, source), BoardRules({"topic": size}), "topic"
    )


def build_reach_boards(archive: DataFrame, prefix: str = STICKER_PREFIX) -> DataFrame:
    """Build sticker, word and topic leaderboards ranked by distinct non-null ``authors``.

    ``n`` counts uses by these authors, and ``top_author_share`` is the top author's share of ``n``.
    """
    rules = BoardRules(
        {kind: BOARD_SIZES[kind] for kind in ("sticker", "word", "topic")}, prefix
    )
    items = explode_items(archive.filter("auteur IS NOT NULL"), rules)
    usage_counts = count_by(items, "kind", "item", "auteur")
    reach = usage_counts.groupBy("kind", "item").agg(
        F.count("*").alias("authors"),
        F.sum("n").alias("n"),
        (F.max("n") / F.sum("n")).alias("top_author_share"),
    )
    ranked = top_per_group(reach, ["kind"], [F.desc("authors"), "item"], rules.longest)
    return truncate_boards(ranked, rules)


def boards_by_authors(
    spark: SparkSession, source: str, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """Rank stickers, words and topics by distinct author count, which flooding cannot inflate."""
    return build_reach_boards(read_archive(spark, source), prefix)


def archive_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    prefix: str = STICKER_PREFIX,
    min_length: int = MIN_WORD_LENGTH,
) -> DataFrame:
    """Write the full counts for all four leaderboards as initial state for a streaming job."""
    rules = BoardRules(prefix=prefix, min_length=min_length)
    items = explode_items(read_archive(spark, source), rules)
    return write_table(count_by(items, "kind", "item"), output)


def author_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return delivery counts per author, the full state behind the author leaderboard."""
    return count_by(read_archive(spark, source), "auteur")


def topic_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return delivery counts per topic, the full state behind the topic leaderboard."""
    return count_by(read_archive(spark, source), "topic")
