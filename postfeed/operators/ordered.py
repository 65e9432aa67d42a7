"""Skew-tolerant running aggregates and lag/lead over groups of any size.

A window function sorts each group in one task, which fails when one topic holds a third of the
data. ``scan`` produces the same results in three phases:

1. Take a bounded sample to detect oversized groups and choose their chunk boundaries.
2. Apply the window within each chunk, and within each group that was not split.
3. Aggregate each chunk to one summary row, and merge the summaries of the group's other chunks
   into its rows.

Chunk boundaries affect only how the work is distributed, never the results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from postfeed.functions import ColumnOrName, as_column, with_column_evaluated_once
from postfeed.operators.joins import null_safe_join
from postfeed.session import shuffle_partitions

# Grouped input with at most this many rows in total fits in one task and is not chunked.
CHUNK_THRESHOLD_SETTING = "spark.postfeed.scan.uncutRows"
_DEFAULT_CHUNK_THRESHOLD = 100_000

_CHUNKS_PER_PARTITION = 4
_MAX_CHUNKS = 50_000
_SAMPLES_PER_CHUNK = 8
_MICROSECOND_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WindowScan:
    """Specification of a per-row value computed from the group's preceding or following rows."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    """Computes a result from the values that precede a row in a window."""
    summary: Callable[[Column, Column], Column]
    """Aggregates a chunk's values, given their sort keys, into a single summary value."""
    merge: Callable[[Column, Column], Column]
    """Combines the result from the row's own chunk with that from the other chunks."""
    looks_ahead: bool = False


def _aggregate_scan(
    value: ColumnOrName, agg_func: Callable, merge: Callable, ahead=False
) -> WindowScan:
    def aggregate_preceding(column: Column, window: WindowSpec) -> Column:
        return agg_func(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return WindowScan(
        as_column(value),
        aggregate_preceding,
        lambda column, _: agg_func(column),
        merge,
        ahead,
    )


def _offset_scan(value: ColumnOrName, ahead: bool) -> WindowScan:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the chunk.
    return WindowScan(
        F.struct(as_column(value).alias("value")),
        lambda column, window: F.lag(column).over(window),
        F.min_by if ahead else F.max_by,
        lambda local, carry: F.coalesce(local, carry)["value"],
        ahead,
    )


def running_sum(value: ColumnOrName) -> WindowScan:
    """Build a scan for the cumulative sum of a non-null value, including the current row."""
    column = as_column(value)
    return _aggregate_scan(
        column,
        F.sum,
        lambda local, carry: column + F.zeroifnull(local) + F.zeroifnull(carry),
    )


def max_before(value: ColumnOrName) -> WindowScan:
    """Build a scan for the maximum non-null value of the preceding rows."""
    return _aggregate_scan(value, F.max, F.greatest)


def min_before(value: ColumnOrName) -> WindowScan:
    """Build a scan for the minimum non-null value of the preceding rows."""
    return _aggregate_scan(value, F.min, F.least)


def min_after(value: ColumnOrName) -> WindowScan:
    """Build a scan for the minimum non-null value of the following rows."""
    return _aggregate_scan(value, F.min, F.least, ahead=True)


def lag_value(value: ColumnOrName) -> WindowScan:
    """Build a scan for the previous row's value, or null for the first row."""
    return _offset_scan(value, ahead=False)


def lead_value(value: ColumnOrName) -> WindowScan:
    """Build a scan for the next row's value, or null for the last row."""
    return _offset_scan(value, ahead=True)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *steps: Mapping[str, WindowScan],
) -> DataFrame:
    """Add one column per window scan, partitioned by ``keys`` and sorted ascending by ``order_by``.

    Each step maps new column names to scans and may reference columns from earlier steps. Without
    keys, all rows form one group. ``order_by`` must be unique within a group. The input is read
    several times, so pass a materialized table or a cheap view of one.
    """
    row_count = df.count()
    chunk_threshold = int(
        df.sparkSession.conf.get(CHUNK_THRESHOLD_SETTING, str(_DEFAULT_CHUNK_THRESHOLD))
    )
    sort_key = F.struct(
        (F.xxhash64(*keys) if keys else F.lit(0)).alias("_group"), *order_by
    )
    boundaries = (
        []
        if keys and row_count <= chunk_threshold
        else _find_chunk_boundaries(df, sort_key, row_count)
    )
    if not boundaries:
        for scans in steps:
            df = _apply_scans(df, keys, order_by, scans, carried=lambda _: F.lit(None))
        return df

    df = _with_chunk_ids(df, sort_key, boundaries)
    chunk_keys = [*keys, "_chunk"]
    for scans in steps:
        # Safe to broadcast: one row per chunk, bounded by roughly _MAX_CHUNKS.
        carries = F.broadcast(_compute_chunk_carries(df, keys, order_by, scans))
        joined = null_safe_join(df, carries, chunk_keys, "left")
        df = _apply_scans(
            joined, chunk_keys, order_by, scans, carried=F.col("_carry").getField
        ).drop("_carry")
    return df.drop("_chunk")


def _apply_window(
    spec: WindowScan, value: Column, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    direction = F.desc if spec.looks_ahead else F.asc
    return spec.over(
        value, Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    )


def _apply_scans(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, WindowScan],
    carried: Callable[[str], Column],
) -> DataFrame:
    local_results = {
        name: _apply_window(spec, spec.value, keys, order_by)
        for name, spec in scans.items()
    }
    return df.withColumns(
        {name: scans[name].merge(local_results[name], carried(name)) for name in scans}
    )


def _find_chunk_boundaries(
    df: DataFrame, sort_key: Column, row_count: int
) -> list[Row]:
    """Return each chunk boundary's ``_group`` and its sort key as ``json``, in ascending order."""
    num_chunks = min(
        _CHUNKS_PER_PARTITION * shuffle_partitions(df.sparkSession), _MAX_CHUNKS
    )
    sample_size = num_chunks * _SAMPLES_PER_CHUNK
    sample = (
        df.select(sort_key.alias("at"))
        .sample(sample_size / max(row_count, sample_size), seed=0)
        .orderBy("at")
        .limit(2 * sample_size)
        .select("at._group", F.to_json("at", _MICROSECOND_JSON_OPTIONS).alias("json"))
    )
    quantiles = sample.collect()[::_SAMPLES_PER_CHUNK]
    # A group that spans two consecutive quantiles exceeds the target chunk size.
    return [
        curr for prev, curr in pairwise(quantiles) if curr["_group"] == prev["_group"]
    ]


def _with_chunk_ids(
    df: DataFrame, sort_key: Column, boundaries: list[Row]
) -> DataFrame:
    """Add ``_chunk``: the number of boundaries at or before the row, or null for unsplit groups."""
    is_chunked = F.col("_at._group").isin(
        {boundary["_group"] for boundary in boundaries}
    )
    chunked = df.withColumn("_at", sort_key).withColumn("_chunk", F.when(is_chunked, 0))
    array_type = ArrayType(chunked.schema["_at"].dataType)
    chunk_id = F.col("_chunk")
    # Binary search, resolving one bit per step. Each step's candidate boundaries are embedded in
    # the plan as a single JSON literal, which Spark constant-folds.
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots_json = ",".join(
            boundary.json for boundary in boundaries[2**bit - 1 :: 2 ** (bit + 1)]
        )
        pivot = F.get(
            F.from_json(
                F.lit(f"[{pivots_json}]"), array_type, _MICROSECOND_JSON_OPTIONS
            ),
            chunk_id,
        )
        chunked = chunked.withColumn(
            "_chunk", 2 * chunk_id + F.when(pivot <= F.col("_at"), 1).otherwise(0)
        )
    return with_column_evaluated_once(chunked.drop("_at"), "_chunk", chunk_id)


def _compute_chunk_carries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, WindowScan],
) -> DataFrame:
    """Compute each chunk's carry values: what the group's other chunks contribute to each scan."""
    sort_key = F.struct(*order_by)
    summaries = (
        df.filter("_chunk IS NOT NULL")
        .groupBy(*keys, "_chunk")
        .agg(
            *[
                spec.summary(spec.value, sort_key).alias(name)
                for name, spec in scans.items()
            ]
        )
    )
    carry_cols = [
        _apply_window(spec, F.col(name), keys, ["_chunk"]).alias(name)
        for name, spec in scans.items()
    ]
    return summaries.select(*keys, "_chunk", F.struct(*carry_cols).alias("_carry"))


def build_version_history(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Build an SCD Type 2 history from each key's runs of equal values in non-null ``value_col``.

    The first ``order_by`` column is the timestamp. Returns the key, a 1-based ``version``, the value,
    the run length ``n``, ``valid_from``, and ``valid_to``, which is null for the current version.
    """
    time_col = order_by[0]
    versioned = scan(
        df,
        [key],
        order_by,
        {"_before": lag_value(value_col), "_next_time": lead_value(time_col)},
        {"version": running_sum(F.expr(f"int(NOT {value_col} <=> _before)"))},
    )
    return versioned.groupBy(key, F.expr("int(version) AS version"), value_col).agg(
        F.expr("count(*) AS n"),
        F.min(time_col).alias("valid_from"),
        F.expr("if(count(_next_time) = count(*), max(_next_time), NULL) AS valid_to"),
    )
