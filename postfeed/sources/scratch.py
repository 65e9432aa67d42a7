"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives the executor that wrote it, can be read column by column, and tells the
planner its true size, so Spark broadcasts it only if it really is small.
"""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from postfeed.session import is_local
from postfeed.sources.files import OwnedFolder


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postfeed-"))
    return sc.getCheckpointDir()


@cache
def _run_folder(shared: str) -> str:
    folder = OwnedFolder(
        SparkSession.active(), f"{shared.rstrip('/')}/postfeed-{uuid.uuid4().hex}"
    )
    folder.make_temporary()
    return folder.path


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path on shared storage, cleaned up when the application exits."""
    return f"{_run_folder(_shared_folder(spark))}/{label}-{uuid.uuid4().hex[:12]}"


def write_table(
    df: DataFrame, path: str | None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as a new Parquet table, in scratch space by default, and read it back.

    Fails if ``path`` already exists; data is never overwritten.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "table")
    # Rebalance to avoid every task writing a small file into every partition.
    output_df = df.hint("rebalance", partition_by) if partition_by else df
    output_df.write.parquet(path, partitionBy=partition_by)
    stored_df = spark.read.schema(df.schema).parquet(path)
    return stored_df.select(df.columns) if partition_by else stored_df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. Use for results that are read repeatedly."""
    return write_table(df, None)


class IterationCheckpointer:
    """Checkpoints the state of each iteration, retaining only the latest to bound disk usage."""

    def __init__(self) -> None:
        self._latest: OwnedFolder | None = None

    def save(self, state_df: DataFrame) -> DataFrame:
        """Materialize ``state_df``, then delete the previous checkpoint."""
        spark = state_df.sparkSession
        folder = OwnedFolder(spark, scratch_path(spark, "state"))
        stored_df = write_table(state_df, folder.path)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return stored_df
