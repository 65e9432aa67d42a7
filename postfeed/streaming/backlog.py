"""Process a backlog of unordered files in event-time order.

Any pending file may contain the earliest row, so the stream must read them all in one batch. A
large batch is then partitioned by time range, in one pass without a shuffle, and each range is
passed to the job as a separate batch. Every range is committed, so a restart replays at most one.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.functions.clock import micros_between
from postfeed.session import estimated_bytes
from postfeed.sources import files
from postfeed.sources.tables import batch_bytes, files_are_in_order

# The ranges of batch b are numbered from b * MAX_RANGES.
MAX_RANGES = 1000

BatchWriter = Callable[[DataFrame, int], None]


def make_time_range_writer(
    spark: SparkSession, writer: BatchWriter, folder: str, time: str
) -> BatchWriter:
    """Wrap ``writer`` so that it receives each batch in ascending ranges of the ``time`` column."""
    # Persist the range size on the first run so that a replayed batch is split the same way.
    configured_bytes = 0 if files_are_in_order(spark) else batch_bytes(spark)
    range_bytes = int(
        files.read_or_create_text(spark, f"{folder}/range-bytes", str(configured_bytes))
    )

    def write_ranges(batch: DataFrame, batch_id: int) -> None:
        num_ranges = min(
            math.ceil(estimated_bytes(batch) / (range_bytes or math.inf)), MAX_RANGES
        )
        if num_ranges <= 1:
            writer(batch, batch_id * MAX_RANGES)
            return
        batch_dir = f"{folder}/backlog/batch={batch_id}"
        num_committed = sum(
            name.startswith("done-") for name in files.names(spark, batch_dir)
        )
        if num_committed == num_ranges:
            return
        staged = files.write_once(
            spark,
            f"{batch_dir}/rows",
            partial(_stage_time_ranges, batch, time, num_ranges),
        )
        for range_id in range(num_committed, num_ranges):
            if files.exists(spark, path := f"{batch_dir}/rows/range={range_id}"):
                range_df = batch.sparkSession.read.schema(batch.schema).parquet(path)
                writer(range_df, batch_id * MAX_RANGES + range_id)
            files.write_text(spark, f"{batch_dir}/done-{range_id}", "")
        if staged:
            staged.remove()

    return write_ranges


def _stage_time_ranges(batch: DataFrame, time: str, count: int, path: str) -> None:
    """Write the batch as ``count`` similarly sized time ranges. Equal timestamps share a range."""
    epoch_micros = micros_between(F.expr("TIMESTAMP_NTZ '1970-01-01'"), time)
    quantiles = [i / count for i in range(1, count)]
    bounds = batch.agg(
        F.percentile_approx(epoch_micros, quantiles, 100 * count)
    ).scalar()
    range_id = F.zeroifnull(
        F.array_size(F.filter("cuts", lambda bound: bound < epoch_micros))
    )
    bucketed_df = (
        batch.withColumn("cuts", bounds).withColumn("range", range_id).drop("cuts")
    )
    bucketed_df.write.parquet(path, partitionBy="range")
