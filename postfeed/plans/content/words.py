"""Text analytics for the word leaderboard: tokens, frequencies, keywords and trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postfeed.functions.text import MIN_WORD_LENGTH, tokens, utf16_length
from postfeed.operators.deliveries import deduplicate_posts
from postfeed.operators.items import count_by, explode_words
from postfeed.operators.joins import with_group_totals
from postfeed.operators.ordered import running_sum, scan
from postfeed.operators.ranking import top_per_group
from postfeed.sources.scratch import materialize, write_table
from postfeed.sources.tables import read_archive


def tokenize_with_positions(
    archive: DataFrame, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Return each delivery's tokens with their UTF-16 length, flagging those long enough to count."""
    token = F.posexplode(tokens("message")).alias("pos", "token")
    with_lengths = archive.select("id", "received_at", token).withColumn(
        "units", utf16_length("token")
    )
    return with_lengths.withColumn("counted", F.col("units") >= min_length)


def word_tokens(
    spark: SparkSession, source: str, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Tokenize every archived message using the word leaderboard's rules, keeping positions."""
    return tokenize_with_positions(read_archive(spark, source), min_length)


def rank_vocabulary(archive: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Return every word with its count, rank (``place``) and cumulative share of occurrences."""
    counts = materialize(count_by(explode_words(archive, min_length), "word"))
    ranked = scan(
        counts.selectExpr("*", "-n AS rarity"),
        [],
        ["rarity", "word"],
        {"place": running_sum(F.lit(1)), "covered": running_sum("n")},
    )
    coverage = F.col("covered") / counts.agg(F.sum("n")).scalar()
    return ranked.select("word", "n", "place", coverage.alias("coverage"))


def word_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_length: int = MIN_WORD_LENGTH,
) -> DataFrame:
    """Rank the archive's full vocabulary by frequency and write it in rank order."""
    ranking = rank_vocabulary(read_archive(spark, source), min_length)
    return write_table(ranking.orderBy("place"), output)


def count_words_by_topic(archive: DataFrame) -> DataFrame:
    """Count the occurrences ``n`` of each word per non-null topic in deduplicated posts."""
    posts = deduplicate_posts(archive).filter("topic IS NOT NULL")
    return count_by(explode_words(posts), "topic", "word")


def keywords(archive: DataFrame, size: int = 5) -> DataFrame:
    """Return the top words per topic by TF-IDF, treating each topic as a document."""
    counts = materialize(count_words_by_topic(archive))
    total_topics = counts.agg(F.count_distinct("topic")).scalar()
    scored = with_group_totals(counts, ["word"], topics=F.count("*")).withColumn(
        "score", F.col("n") * F.ln(total_topics / F.col("topics"))
    )
    # Round to six decimals so that floating-point error does not break ties between equal scores.
    top_words = top_per_group(
        scored, ["topic"], [F.rint(F.col("score") * 1e6).desc(), "word"], size
    )
    return top_words.select("topic", "place", "word", "n", "topics", "score")


def topic_keywords(spark: SparkSession, source: str, size: int = 5) -> DataFrame:
    """Find the most distinctive words in each topic."""
    return keywords(read_archive(spark, source), size)


def find_trending_words(
    archive: DataFrame, size: int = 15, lookback_days: int = 7, min_count: int = 3
) -> DataFrame:
    """Return each day's top words by count relative to their mean over the prior ``lookback_days``.

    Add-one smoothing of the count and the daily mean keeps scores finite for unseen words.
    """
    words = explode_words(deduplicate_posts(archive))
    counts = count_by(words, F.to_date("received_at").alias("day"), "word")
    lookback_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    trending = (
        counts.withColumn("n_before", F.zeroifnull(F.sum("n").over(lookback_window)))
        .selectExpr(
            "*", f"{lookback_days} * (n + 1) / (n_before + {lookback_days}) AS score"
        )
        .filter(f"n >= {min_count} AND score > 1")
    )
    top_words = top_per_group(trending, ["day"], [F.desc("score"), "word"], size)
    return top_words.select("day", "place", "word", "n", "n_before", "score")


def trending_words(spark: SparkSession, source: str, size: int = 15) -> DataFrame:
    """Find each day's trending words, which a cumulative leaderboard does not show."""
    return find_trending_words(read_archive(spark, source), size)
