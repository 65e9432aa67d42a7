"""Top-N ranking, per group and overall."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postfeed.functions import ColumnOrName
from postfeed.session import shuffle_partitions


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], top_n: int
) -> DataFrame:
    """Return each group's first ``top_n`` rows by ``order_by``, with a 1-based rank in ``place``.

    A large group is never shuffled whole to one task. Up to ``windowGroupLimitThreshold``, Spark
    applies the limit in each task before the shuffle. Above it, groups are salted and pre-ranked.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: ColumnOrName
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("place", rank).filter(f"place <= {int(top_n)}")

    spark = df.sparkSession
    if top_n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(shuffle_partitions(spark)))
        df = rank_and_limit(df, *keys, salt)
    return rank_and_limit(df, *keys)


def top_overall(
    df: DataFrame, order_by: Sequence[ColumnOrName], top_n: int
) -> DataFrame:
    """Return the global ``top_n`` rows with their ``place``. Only those are ranked in one task."""
    rank = F.row_number().over(Window.orderBy(*order_by)).alias("place")
    return df.orderBy(*order_by).limit(top_n).select(rank, "*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Each task shuffles at most one row per key."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``."""
    return first_per_key(df, keys, [F.desc(name) for name in order_by])


def top_by_count(
    counts: DataFrame, keys: Sequence[str], item_col: str, top_n: int
) -> DataFrame:
    """Rank by count ``n`` descending, breaking ties by item in code point order, nulls first."""
    return top_per_group(counts, keys, [F.desc("n"), item_col], top_n)


def update_ranking(
    ranking: DataFrame,
    updated_counts: DataFrame,
    keys: Sequence[str],
    item_col: str,
    top_n: int,
) -> DataFrame:
    """Incrementally update a ranking from the new totals of the items whose counts changed.

    Counts never decrease, so an unranked, unchanged item cannot enter the ranking. Cost scales with
    the size of the update rather than the total number of items.
    """
    columns = [*keys, item_col, "n"]
    combined = updated_counts.select(columns).unionByName(ranking.select(columns))
    # Each item has at most two rows (old and new), so the top N items are within the top 2N rows.
    candidates = top_by_count(combined, keys, item_col, 2 * top_n)
    latest_counts = candidates.groupBy(*keys, item_col).agg(F.max("n").alias("n"))
    return top_by_count(latest_counts, keys, item_col, top_n)
