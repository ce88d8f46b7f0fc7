"""Tests that outputs are published atomically and cleanup only deletes library-created files."""

import itertools
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spindrift.operators.frames import create_literal_df
from spindrift.storage import outputs, scratch
from spindrift.storage.folders import Folder
from spindrift.storage.outputs import (
    AppendTable,
    JobOutput,
    UpsertTable,
    write_report,
    write_table,
)
from tests.support import assert_rows

SCHEMA = "day int, total bigint"


def _sum_by_day(rows):
    return rows.groupBy("day").agg(F.sum("total").alias("total"))


def _upsert(spark, table, version, *rows):
    table.upsert(version, create_literal_df(spark, rows, SCHEMA), _sum_by_day)


def _list_versions(table_dir: Path) -> list[int]:
    return sorted(
        int(entry.name.partition("=")[2]) for entry in table_dir.glob("version=*")
    )


def test_failed_publish_preserves_previous_output(spark, tmp_path):
    output = JobOutput(spark, str(tmp_path))
    with output.publish() as staging_dir:
        write_table(staging_dir, "days", create_literal_df(spark, [(1, 10)], SCHEMA))
        write_report(staging_dir, rows=1)
    with pytest.raises(ZeroDivisionError), output.publish() as staging_dir:
        write_table(staging_dir, "days", create_literal_df(spark, [(2, 20)], SCHEMA))
        write_report(staging_dir, rows=1 / 0)
    assert_rows(output.table("days"), [(1, 10)])
    assert output.report() == {"rows": 1}
    assert len(list(tmp_path.iterdir())) == 1


def test_concurrent_publish_fails_without_overwriting_first_commit(spark, tmp_path):
    output = JobOutput(spark, str(tmp_path))
    with pytest.raises(FileExistsError), output.publish() as slow_writer_dir:
        write_report(slow_writer_dir, writer="slower")
        with output.publish() as fast_writer_dir:
            write_report(fast_writer_dir, writer="faster")
    assert output.report() == {"writer": "faster"}


def test_reading_unpublished_output_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        JobOutput(spark, str(tmp_path)).report()


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"))
    assert table.read(SCHEMA).isEmpty()
    for batch_id in (0, 0, 2):
        table.append(batch_id, create_literal_df(spark, [(batch_id, 5)], SCHEMA))
    assert_rows(table.read(SCHEMA), [(0, 5), (2, 5)])


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, F.col("day"))
    _upsert(spark, table, 0, (1, 10), (2, 20))
    _upsert(spark, table, 1)
    _upsert(spark, table, 2, (2, 1), (3, 30))
    _upsert(spark, table, 2, (2, 1), (3, 30))
    assert_rows(table.read(), [(1, 10), (2, 21), (3, 30)])
    assert table.partitions() == {"1": 0, "2": 2, "3": 2}


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path, monkeypatch):
    clock = itertools.count(step=outputs.RETENTION.total_seconds())
    monkeypatch.setattr(outputs, "time", SimpleNamespace(monotonic=lambda: next(clock)))
    _upsert(spark, UpsertTable(spark, str(tmp_path), SCHEMA, F.col("day")), 0, (2, 1))
    reopened_table = UpsertTable(spark, str(tmp_path), SCHEMA, F.col("day"))
    _upsert(spark, reopened_table, 1, (1, 10))
    for version in (2, 3, 4):
        _upsert(spark, reopened_table, version, (2, 1))
    assert _list_versions(tmp_path) == [0, 1, 3, 4]
    assert_rows(reopened_table.read(), [(1, 10), (2, 4)])


def test_old_snapshot_remains_readable_after_rapid_overwrites(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, F.col("day"))
    snapshot_dfs = []
    for version in range(15):
        table.replace(version, {"1"}, create_literal_df(spark, [(1, version)], SCHEMA))
        snapshot_dfs.append(table.read())
    assert_rows(snapshot_dfs[0], [(1, 0)])


def test_workspace_deletes_intermediate_tables_and_keeps_result(spark):
    with scratch.Workspace(spark) as workspace:
        result_df = workspace.result(
            workspace.stage(create_literal_df(spark, [(1, 10)], SCHEMA))
        )
    assert not workspace.folder.exists()
    assert_rows(result_df, [(1, 10)])


def test_rolling_checkpoint_keeps_only_its_latest_table(spark):
    with scratch.Workspace(spark) as workspace:
        checkpoint = workspace.succession()
        unrelated_df = workspace.succession()(
            create_literal_df(spark, [(2, 5)], SCHEMA)
        )
        state_df = checkpoint(create_literal_df(spark, [(1, 10)], SCHEMA))
        for _ in range(2):
            (previous_file,) = state_df.inputFiles()
            state_df = checkpoint(state_df.withColumn("total", F.col("total") * 2))
            assert not Folder(spark, previous_file).exists()
        assert_rows(state_df.union(unrelated_df), [(1, 40), (2, 5)])


def test_staging_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with scratch.staging(create_literal_df(spark, [(1, 10)], SCHEMA)) as staged_df:
        assert_rows(staged_df, [(1, 10)])
        (staged_file,) = staged_df.inputFiles()
        assert scratch.get_shared_folder(spark).removeprefix("file:") in staged_file
    assert not Folder(spark, staged_file).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)
