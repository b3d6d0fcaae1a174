"""Tests that StoredTable loads are applied exactly once and that the workspace uses shared storage."""

import re
from unittest.mock import Mock

import pytest

from tallyworks import workspace
from tallyworks.sources import files
from tallyworks.sources.stored_table import StoredTable
from tests.support import final_plan

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a [table]"), SCHEMA, ["key"], buckets=1)


def put(table, load_no, **values):
    table.put(load_no, table.spark.createDataFrame(list(values.items()), SCHEMA))


def test_new_table_is_empty(table):
    assert (
        table.last_load(),
        table.rows().columns,
        table.rows_with_change().count(),
    ) == (None, ["key", "value"], 0)


def test_uncommitted_load_is_invisible_and_can_be_retried(table, monkeypatch):
    put(table, 0, a=1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "touch", Mock(side_effect=OSError))
        put(table, 1, a=2, b=2)
    assert table.rows().collect() == [("a", 1)]
    put(table, 1, a=3)
    assert table.rows().collect() == [("a", 3)]


def test_out_of_order_load_is_rejected(table):
    put(table, 2, a=1)
    with pytest.raises(ValueError, match="out of order"):
        put(table, 1, a=2)


def test_table_tracks_changes_and_copy_compacts_to_one_load(table):
    for load_no, values in enumerate(
        [{"a": 0, "b": 0}, {"a": 1}, {"c": 2}, {"d": 3}, {"c": 4, "e": 4}]
    ):
        put(table, load_no, **values)
    put(table, 1, a=99)
    assert sorted(table.rows_with_change().collect()) == [
        ("a", 1, "kept"),
        ("b", 0, "kept"),
        ("c", 4, "updated"),
        ("d", 3, "kept"),
        ("e", 4, "inserted"),
    ]
    assert sorted(row.key for row in table.rows_after(3).collect()) == ["c", "e"]

    table_copy = table.copy_to(f"{table.path} copied", buckets=3)
    assert {path.split("/")[-3] for path in table_copy.rows().inputFiles()} == {
        "load=4"
    }
    put(table_copy, 5, a=5)
    assert dict(table_copy.rows().collect()) == {"a": 5, "b": 0, "c": 4, "d": 3, "e": 4}


def test_uncommitted_load_stays_invisible_after_later_commits(table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "touch", Mock(side_effect=OSError))
        put(table, 1, a=1)
    put(table, 2)
    put(table, 3, b=3)
    assert table.rows().collect() == [("b", 3)]


def test_out_of_order_load_is_rejected_after_multiple_commits(table):
    for load_no in (0, 2, 3, 4):
        put(table, load_no, a=load_no)
    with pytest.raises(ValueError, match="out of order"):
        put(table, 1, b=1)


def test_merge_prunes_unaffected_buckets(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], buckets=8)
    put(table, 0, **dict.fromkeys("abcdefghijklmnopqrstuvwxyz", 0))
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], buckets=5)
    plan = final_plan(table.rows(matching=spark.sql("SELECT 'a' AS key")))
    bucket_id = re.search(
        r"PartitionFilters: \[.*?\(load#\w+ = 0\), \(bucket#\d+ = (\d)\)", plan
    )[1]
    other_files = {
        p: p.read_bytes()
        for p in tmp_path.rglob("*.parquet")
        if p.parent.name != f"bucket={bucket_id}"
    }
    for path in other_files:
        path.write_text("Corrupted on purpose, so that reading it fails.")
    for load_no in (1, 2, 3):
        table.merge(
            load_no, spark.sql(f"SELECT 'a' AS key, {load_no} AS value"), "value"
        )
    for path, content in other_files.items():
        path.write_bytes(content)
    assert (
        len(other_files) > 4 and len(table.rows().inputFiles()) == len(other_files) + 4
    )
    assert dict(table.rows().collect()) == dict.fromkeys(
        "bcdefghijklmnopqrstuvwxyz", 0
    ) | {"a": 3}


def test_copy_compacts_table_without_keys(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "old"), SCHEMA)
    for load_no in range(5):
        put(table, load_no, a=load_no)
    table = table.copy_to(str(tmp_path / "new"))
    assert len(table.rows().inputFiles()) == 1 and sorted(
        row.value for row in table.rows().collect()
    ) == [*range(5)]


def test_checkpoints_and_run_folders_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert workspace.new_run_folder(spark, "job").startswith(checkpoint_dir)
    assert workspace.new_run_folder(spark, "job") != workspace.new_run_folder(
        spark, "job"
    )
    assert workspace.materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_scratch_folder_cleans_up_only_its_own_directory(spark):
    with workspace.scratch_folder(spark, "copy") as outer_dir:
        with workspace.scratch_folder(spark, "copy") as inner_dir:
            files.touch(spark, f"{inner_dir}/file")
        assert files.exists(spark, outer_dir) and not files.exists(spark, inner_dir)


def test_cluster_requires_shared_checkpoint_directory():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_spark)
