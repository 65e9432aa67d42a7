"""Tests for table sinks and scratch storage."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from postfeed.sources.files import OwnedFolder
from postfeed.sources.scratch import IterationCheckpointer, materialize, write_table
from postfeed.sources.sinks import (
    AppendTable,
    CompactingTable,
    SnapshotTable,
    SortedTable,
    UpsertTable,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.costs import measured

SCHEMA = "key string, n bigint"


def counts(spark, *rows: tuple):
    keys, values = zip(*rows)
    return spark.createDataFrame(pa.table({"key": keys, "n": values}), SCHEMA).coalesce(
        1
    )


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().collect() == []
    for batch_id, key in [(0, "a"), (1, "b"), (1, "replayed")]:
        table.append(counts(spark, (key, 1)), batch_id)
    assert sorted(table.read().collect()) == [("a", 1), ("b", 1)]
    assert table.read(1).collect() == [("b", 1)]
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.publish(counts(spark, ("old", 1)), 0)
    key_expr = "if(id < 3, 'new', raise_error('made-up')) AS key"
    failing_df = spark.range(4).selectExpr(key_expr, "id AS n")
    with pytest.raises(PySparkException, match="made-up"):
        table.publish(failing_df, 1)
    assert table.read().collect() == [("old", 1)]


def test_retention_only_removes_versions_from_current_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SnapshotTable, "VERSIONS_KEPT", 2)
    SnapshotTable(spark, str(tmp_path), SCHEMA).publish(counts(spark, ("a", 0)), 0)
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for version in range(1, 5):
        table.publish(counts(spark, ("a", version)), version)
    assert {path.name for path in tmp_path.iterdir()} == {
        "version=0",
        "version=3",
        "version=4",
    }
    assert table.read(before=4).collect() == [("a", 3)]


@pytest.mark.parametrize("small_bytes", [0, CompactingTable.SMALL_BYTES])
def test_upserts_survive_compaction_and_replay(
    spark, tmp_path, monkeypatch, small_bytes
):
    monkeypatch.setattr(CompactingTable, "SMALL_BYTES", small_bytes)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.seed(counts(spark, ("kept", 0), (None, 0)))
    table.seed(counts(spark, ("seeded twice", 0)))
    expected = {"kept": 0, None: 0}
    for batch_id in range(1, 7):
        changes = {
            None: batch_id,
            f"key{batch_id % 3}": None if batch_id == 5 else batch_id,
        }
        table.upsert(counts(spark, *changes.items()), batch_id)
        table.upsert(counts(spark, ("replayed", 0)), batch_id)
        assert dict(table.read(before=batch_id).collect()) == expected
        expected |= changes
        assert_rows(table.read(), [{"key": key, "n": n} for key, n in expected.items()])


def test_single_delta_run_is_read_without_extra_shuffle(
    large_scale_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(CompactingTable, "SMALL_BYTES", 0)
    table = UpsertTable(large_scale_spark, str(tmp_path), SCHEMA, ["key"])
    base = {"a": 0, "b": 0, None: 0}
    changes = {"b": None, "c": 1, None: 1}
    table.seed(counts(large_scale_spark, *base.items()))
    table.upsert(counts(large_scale_spark, *changes.items()), 1)
    with measured(large_scale_spark) as metrics:
        assert_rows(
            table.read(), [{"key": key, "n": n} for key, n in (base | changes).items()]
        )
    assert metrics["shuffled_rows"] == len(base) + len(changes)


def test_append_any_creates_no_partition_for_empty_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append_any(counts(spark, ("a", 1)).filter("n > 1"), 0)
    assert not list(tmp_path.iterdir()) and table.read(0).collect() == []


def test_append_any_evaluates_input_once(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    input_df = materialize(counts(spark, (None, 1), (None, 1), ("a", None)))
    empty_df = (
        input_df.groupBy("key").agg(F.expr("sum(n) AS n")).filter("n > 2").orderBy("n")
    )
    # The last batch is a replay.
    for batch_id, batch_df in [
        (0, empty_df),
        (1, input_df),
        (2, empty_df),
        (1, empty_df),
    ]:
        with measured(spark) as metrics:
            table.append_any(batch_df, batch_id)
        assert metrics["read_rows"] == 3
    assert [path.name for path in tmp_path.iterdir()] == ["batch=1"]
    assert_rows(table.read(), collect_rows(input_df))


def test_sorted_table_io_scales_with_accessed_keys(spark, tmp_path):
    table = SortedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.seed(spark.range(400_000).selectExpr("md5(string(id)) AS key", "id AS n"))
    updates_df = spark.range(5).selectExpr("md5(string(id)) AS key", "-id AS n")
    for batch_id in range(1, 4):
        table.upsert(updates_df.limit(3), batch_id)
        assert spark.read.parquet(f"{tmp_path}/batch={batch_id}").count() == 3

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    result_df = SortedTable(session, str(tmp_path), SCHEMA, ["key"]).read_for(
        updates_df
    )
    assert sorted(row.n for row in result_df.collect()) == [-2, -1, 0, 3, 4]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 10_000
    for count in (0, SortedTable.LISTED_KEYS, SortedTable.LISTED_KEYS + 1):
        assert (
            table.read_for(spark.range(count).selectExpr("md5(string(id)) key")).count()
            == count
        )


def test_lookup_scans_keys_once_when_many_are_expected(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(CompactingTable, "SMALL_BYTES", 0)
    table = SortedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.seed(counts(spark, ("1", 1), ("2", None), ("other", 3), (None, 4)))
    keys_df = materialize(
        spark.range(20_000).selectExpr("string(nullif(id % 5000, 0)) AS key")
    )
    with measured(spark) as metrics:
        actual = table.read_for(keys_df, expected_keys=5000).collect()
    assert (
        sorted(actual)
        == sorted(table.read_for(keys_df).collect())
        == [("1", 1), ("2", None)]
    )
    assert metrics["read_rows"] == 20_000 + 4


def test_compaction_bounds_run_count_and_removes_superseded_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(CompactingTable, "SMALL_BYTES", 0)
    monkeypatch.setattr(SnapshotTable, "VERSIONS_KEPT", 1)
    table = CompactingTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(12):
        compaction = table.intake_of(batch_id)
        new_df = spark.range(1000, numPartitions=1).selectExpr(
            "uuid() AS key", "id AS n"
        )
        table.write(new_df.union(compaction.rows.drop("batch")), compaction)
        assert len(table.runs()) <= 4 and len(list(tmp_path.iterdir())) <= 5
    assert table.read(lambda df: df).count() == 12_000


def test_existing_directory_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.save(spark.range(1, numPartitions=1))
    [file] = first_df.inputFiles()
    assert checkpointer.save(first_df.selectExpr("id + 1 AS id")).collect() == [(1,)]
    assert not Path(file.removeprefix("file:")).exists()
