"""Many-to-one joins that tolerate heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    input_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``input_df`` to ``lookup_df`` on ``keys`` using null-safe equality.

    No broadcast is forced: Spark chooses one if the lookup table is small enough. Otherwise adaptive
    query execution (AQE) splits skewed partitions across tasks. That requires both sides to come
    directly from a shuffle, which a table aggregated by the same keys does not. Null-safe equality
    changes the partitioning expressions, so such a table is reshuffled and skew handling applies.
    """
    renamed = lookup_df.withColumnsRenamed({key: f"_table_{key}" for key in keys})
    join_condition = F.expr(" AND ".join(f"`{key}` <=> `_table_{key}`" for key in keys))
    return input_df.join(renamed, join_condition, how).drop(
        *[f"_table_{key}" for key in keys]
    )


def with_group_totals(
    input_df: DataFrame, keys: Sequence[str], **agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to each row via a join; a window would move each group to one task."""
    totals = input_df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    return null_safe_join(input_df, totals, keys)
