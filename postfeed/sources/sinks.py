"""Table sinks with atomic, idempotent writes, so jobs can be safely stopped and rerun.

Each write is staged in a hidden directory and committed by renaming it to a numbered one. An
existing number is never rewritten, so using the micro-batch id as the number makes a replayed batch
a no-op. A table supports one writer at a time and, like Spark's streaming checkpoints, requires a
file system with atomic renames.
"""

from collections import deque
from collections.abc import Callable, Container, Sequence
from contextlib import suppress
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postfeed.operators.joins import null_safe_join
from postfeed.session import estimated_bytes
from postfeed.sources import files


class _PartitionFolders:
    """Manages a table's Hive-style partition directories, ``<path>/<label>=<number>``."""

    def __init__(
        self, spark: SparkSession, path: str, label: str, schema: str, file_format: str
    ):
        self._spark = spark
        self._path = path
        self._label = label
        self._schema, self._format = schema, file_format
        self._written_here: dict[int, files.OwnedFolder] = {}

    def folder(self, number: int) -> str:
        return f"{self._path}/{self._label}={number}"

    def numbers(self, before: int | None = None) -> list[int]:
        entries = (name.partition("=") for name in files.names(self._spark, self._path))
        existing = sorted(
            int(number) for label, _, number in entries if label == self._label
        )
        return [number for number in existing if before is None or number < before]

    def write(self, df: DataFrame, number: int, save: Callable | None = None) -> None:
        save = save or df.write.format(self._format).save
        if committed_folder := files.write_once(self._spark, self.folder(number), save):
            self._written_here[number] = committed_folder
        else:
            # A replayed batch must still be computed, or Spark would not commit its state.
            df.write.save(format="noop", mode="append")

    def read(self, numbers: Sequence[int]) -> DataFrame:
        schema = f"{self._schema}, {self._label} bigint"
        if not numbers:
            return self._spark.createDataFrame([], schema).limit(0)
        folders = [self.folder(number) for number in numbers]
        return self._spark.read.load(folders, self._format, schema, basePath=self._path)

    def retire(self, superseded: Container[int]) -> None:
        """Delete superseded partitions, but only those written by this instance."""
        for number in [number for number in self._written_here if number in superseded]:
            self._written_here.pop(number).remove()


class _EmptyWriteError(Exception):
    """Raised to abort an empty write before its staging directory is committed."""


class AppendTable:
    """An append-only table partitioned by batch, readable by any Spark batch or stream reader."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self._spark = spark
        self.path = path
        self._format = file_format
        self._batches = _PartitionFolders(spark, path, "batch", schema, file_format)

    def next_number(self) -> int:
        """Return the next batch number, or 0 for a new table."""
        return max(self._batches.numbers(), default=-1) + 1

    def append(self, df: DataFrame, number: int) -> None:
        """Append ``df`` as batch ``number``, unless that batch already exists."""
        self._batches.write(df, number)

    def append_any(self, df: DataFrame, number: int) -> None:
        """Like ``append``, but skip the commit if ``df`` is empty. Counts rows during the write."""

        def save(folder: str) -> None:
            staging_folder = files.OwnedFolder(self._spark, folder)
            observation = Observation()
            df.observe(observation, F.expr("count(*) AS n")).write.save(
                folder, self._format
            )
            if not observation.get["n"]:
                staging_folder.remove()
                raise _EmptyWriteError

        with suppress(_EmptyWriteError):
            self._batches.write(df, number, save)

    def read(self, number: int | None = None) -> DataFrame:
        """Read the whole table, or only batch ``number`` if given."""
        if number is None:
            return self._batches.read(self._batches.numbers()).drop("batch")
        batch_exists = files.exists(self._spark, self._batches.folder(number))
        return self._batches.read([number] * batch_exists).drop("batch")


class SnapshotTable:
    """A table written as full snapshots. Recent versions are retained for in-flight readers."""

    VERSIONS_KEPT = 20

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._versions = _PartitionFolders(spark, path, "version", schema, "parquet")
        self._published: deque[int] = deque(maxlen=self.VERSIONS_KEPT)

    def publish(self, df: DataFrame, number: int) -> None:
        """Publish ``df`` as version ``number``, unless that version already exists."""
        self._versions.write(df, number)
        self._published.append(number)
        self._versions.retire(range(self._published[0]))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, below ``before`` if given. Returns no rows if there is none."""
        return self._versions.read(self._versions.numbers(before)[-1:]).drop("version")


class BatchQueue:
    """A file-backed queue of batches between streaming queries. The consumer reads ``stream``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._batches = _PartitionFolders(spark, path, "batch", schema, "parquet")
        self.stream = spark.readStream.schema(schema).parquet(f"{path}/batch=*")
        self._taken = 0

    def put(self, df: DataFrame, number: int) -> None:
        """Enqueue batch ``number`` unless it exists. All earlier ones must have been consumed."""
        self._taken = number
        self._batches.write(df, number)

    def tidy(self) -> None:
        """Delete batches that cannot be replayed. Do not call while the consumer lists files."""
        self._batches.retire(range(self._taken))


class PendingCompaction(NamedTuple):
    """The newest runs of a ``CompactingTable``, to be merged by write ``number``."""

    number: int
    runs: list[int]
    rows: DataFrame
    size: int
    is_all: bool


class CompactingTable:
    """An LSM-style table of mergeable state that avoids a full rewrite on each write.

    The table consists of a few runs, oldest first. A write compacts a run only if it is small or
    newer runs total at least half its size. Each row is thus rewritten O(log n) times, and batch
    cost scales with input size rather than state size. Reads expose the run number as ``batch``.
    """

    SMALL_BYTES = 512 << 10

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folders = _PartitionFolders(spark, path, "batch", schema, "parquet")
        self._first_and_size: dict[int, tuple[int, int]] = {}
        self._replaced: deque[list[int]] = deque()

    def next_number(self) -> int:
        """Return the next write number, or 0 for a new table."""
        return max(self._folders.numbers(), default=-1) + 1

    def runs(self, before: int | None = None) -> dict[int, int]:
        """Map each run active just prior to write ``before`` to its size in bytes, newest first."""
        sizes = {}
        for number in reversed(self._folders.numbers()):
            if before is None or number < before:
                before, sizes[number] = self._describe(number)
        return sizes

    def read_runs(self, numbers: Sequence[int]) -> DataFrame:
        """Read the given runs without merging them."""
        return self._folders.read(numbers)

    def read(self, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the table, applying ``merge`` if it has more than one run."""
        runs = list(self.runs())
        df = self.read_runs(runs).drop("batch")
        return merge(df) if len(runs) > 1 else df

    def intake_of(self, number: int) -> PendingCompaction:
        """Select the runs that write ``number`` must compact. A replay selects the same runs."""
        runs = self.runs(number)
        newer_bytes = 0
        num_selected = 0
        selected_bytes = 0
        for depth, run_bytes in enumerate(runs.values(), 1):
            if run_bytes <= 2 * newer_bytes + self.SMALL_BYTES:
                num_selected = depth
                selected_bytes = newer_bytes + run_bytes
            newer_bytes += run_bytes
        selected = list(runs)[:num_selected]
        return PendingCompaction(
            number,
            selected,
            self.read_runs(selected),
            selected_bytes,
            num_selected == len(runs),
        )

    def write(
        self, df: DataFrame, compaction: PendingCompaction, **options: int
    ) -> None:
        """Replace the runs in ``compaction`` with ``df``, unless the write is already committed."""

        def save(folder: str) -> None:
            df.write.options(**options).parquet(folder)
            files.write_text(self._spark, f"{folder}/_first", str(first_write))

        first_write = (
            self._describe(compaction.runs[-1])[0]
            if compaction.runs
            else compaction.number
        )
        self._folders.write(df, compaction.number, save)
        self._replaced.append(compaction.runs)
        if len(self._replaced) > SnapshotTable.VERSIONS_KEPT:
            self._folders.retire(self._replaced.popleft())

    def _describe(self, number: int) -> tuple[int, int]:
        """Return the number of the earliest write in a run, and the run's size in bytes."""
        if number not in self._first_and_size:
            folder = self._folders.folder(number)
            first_write = int(files.read_text(self._spark, f"{folder}/_first"))
            self._first_and_size[number] = first_write, files.size(self._spark, folder)
        return self._first_and_size[number]


class UpsertTable:
    """A merge-on-read table with one row per key. Write cost scales with the changed rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._keys = list(keys)
        self._table = CompactingTable(spark, path, schema)

    def next_number(self) -> int:
        """Return the next write number, or 0 for a new table."""
        return self._table.next_number()

    def seed(self, df: DataFrame) -> None:
        """Initialize a new table with ``df`` as write 0. An existing table is left unchanged."""
        if self.next_number() == 0:
            self._write(df, self._table.intake_of(0), estimated_bytes(df))

    def upsert(self, df: DataFrame, number: int) -> None:
        """Upsert ``df`` (one row per key), unless write ``number`` is already committed."""
        compaction = self._table.intake_of(number)
        if compaction.runs:
            df = self._latest(
                compaction.rows.unionByName(df.withColumn("batch", F.lit(number)))
            )
        self._write(df, compaction, compaction.size)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest row per key, using only writes numbered below ``before`` if given."""
        runs = list(self._table.runs(before))
        base_df = self._table.read_runs(runs[-1:]).drop("batch")
        if len(runs) < 2:
            return base_df
        # The oldest run holds most of the table, and is not shuffled if the newer runs are small.
        updates_df = self._table.read_runs(runs[:-1])
        updates_df = (
            self._latest(updates_df) if len(runs) > 2 else updates_df.drop("batch")
        )
        return updates_df.unionByName(
            null_safe_join(
                base_df, updates_df.select(self._keys), self._keys, "left_anti"
            )
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != "batch"]
        aggs = [
            F.max_by(name, "batch").alias(name)
            for name in columns
            if name not in self._keys
        ]
        return df.groupBy(self._keys).agg(*aggs).select(columns)

    def _write(
        self, df: DataFrame, compaction: PendingCompaction, size_bytes: int
    ) -> None:
        self._table.write(df, compaction)


class SortedTable(UpsertTable):
    """An upsert table with key-sorted runs and small Parquet pages for data skipping on lookups."""

    # Maximum number of keys to push down as a scan filter. With more, few pages could be skipped.
    LISTED_KEYS = 1000
    # Parquet nests one predicate level per key in an IN list, so keys are split into short lists.
    KEYS_PER_LIST = 100
    _PAGES = {"parquet.page.row.count.limit": 1000, "parquet.enable.dictionary": False}

    def read_for(
        self, lookup_df: DataFrame, before: int | None = None, expected_keys: int = 0
    ) -> DataFrame:
        """Like ``read``, but keep rows whose first key matches a non-null key in ``lookup_df``.

        ``expected_keys`` is an estimate used to skip collecting the keys when there are too many.
        """
        runs = self._table.runs(before)
        key = self._keys[0]
        df = self._table.read_runs(list(runs))
        keys_df = lookup_df.select(key).dropna().distinct()
        is_large = sum(runs.values()) > self._table.SMALL_BYTES
        try_pushdown = is_large and expected_keys <= self.LISTED_KEYS
        hex_keys_df = keys_df.selectExpr(f"hex(string({key}))")
        key_rows = hex_keys_df.take(self.LISTED_KEYS + 1) if try_pushdown else []
        if try_pushdown and len(key_rows) <= self.LISTED_KEYS:
            literals = [
                f"CAST(string(X'{hex_key}') AS {keys_df.dtypes[0][1]})"
                for (hex_key,) in key_rows
            ]
            in_lists = map(", ".join, batched(literals, self.KEYS_PER_LIST))
            df = df.filter(
                " OR ".join(f"{key} IN ({in_list})" for in_list in in_lists) or "false"
            )
        else:
            df = df.join(keys_df, key, "left_semi")
        return self._latest(df) if len(runs) > 1 else df.drop("batch")

    def _write(
        self, df: DataFrame, compaction: PendingCompaction, size_bytes: int
    ) -> None:
        if size_bytes > self._table.SMALL_BYTES:
            df = df.repartitionByRange(*self._keys)
        self._table.write(
            df.sortWithinPartitions(self._keys), compaction, **self._PAGES
        )
