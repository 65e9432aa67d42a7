"""Cumulative counts by calendar period.

Windows in this module operate on one row per key and period, so partition size is bounded by the
number of periods rather than by a key's event volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Rename the per-period count ``n`` to ``added`` and set ``n`` to each key's running total."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return counts.withColumnRenamed("n", "added").withColumn(
        "n", F.sum("added").over(window)
    )


def build_day_index(df: DataFrame) -> DataFrame:
    """Return one row per distinct ``day`` with its zero-based ``day_number``."""
    days = (
        df.select("day").distinct().agg(F.expr("sort_array(collect_list(day)) AS days"))
    )
    return days.selectExpr("posexplode(days) AS (day_number, day)")


def forward_fill(
    changes: DataFrame, keys: Sequence[str], day_index: DataFrame
) -> DataFrame:
    """Forward-fill each row over the days in ``day_index`` until its key's next row.

    ``day_index`` comes from ``build_day_index``. Adds ``day_number`` and ``changed``, which is
    false for filled rows.
    """
    # Safe to broadcast: at most one row per calendar date.
    calendar = F.broadcast(day_index)
    next_change = F.lead("day_number").over(
        Window.partitionBy(*keys).orderBy("day_number")
    )
    span_end = F.coalesce(next_change, day_index.agg(F.expr("int(count(*))")).scalar())
    spans = changes.join(calendar, "day").withColumn("_until", span_end)
    filled = spans.selectExpr(
        "* EXCEPT (day, day_number, _until)",
        "posexplode(sequence(day_number, _until - 1)) AS (_age, day_number)",
    )
    with_dates = filled.join(calendar, "day_number")
    return with_dates.selectExpr("* EXCEPT (_age)", "_age = 0 AS changed")
