"""Tests that batch writes are idempotent, even when publishing is interrupted."""

from pathlib import Path

import pytest

from tests.support import collect_column, list_data_files
from tillwatch.sources import files
from tillwatch.streaming.batches import append_batch_once, read_batches, list_batch_ids


@pytest.fixture
def table(spark, lake):
    return lake.table("gold", "numbers", spark.range(0).schema)


def test_empty_and_replayed_batches_are_noops(spark, table):
    append_batch_once(spark.range(0), table, 0)
    append_batch_once(spark.range(3), table, 1)
    files_before = list_data_files(table)
    append_batch_once(spark.range(5), table, 1)
    assert (list_batch_ids(spark, table), list_data_files(table)) == ([1], files_before)
    assert collect_column(read_batches(spark, table), "id") == [0, 1, 2]


def test_interrupted_publish_resumes_with_same_files(spark, table, monkeypatch):
    def move_one_file_and_fail(_, staging_path, target_path):
        Path(target_path).mkdir()
        first_file = min(Path(staging_path).glob("*.parquet"))
        first_file.rename(Path(target_path, first_file.name))
        raise ConnectionError("store went away")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "publish_folder", move_one_file_and_fail)
        append_batch_once(spark.range(4, numPartitions=4), table, 0)
    file_names = {Path(name).name for name in list_data_files(table)}
    assert collect_column(append_batch_once(spark.range(4), table, 0), "id") == [
        0,
        1,
        2,
        3,
    ]
    assert list_data_files(table) == {f"batchId=0/{name}" for name in file_names}


def test_batch_with_missing_file_is_rewritten(spark, table):
    append_batch_once(spark.range(4, numPartitions=4), table, 0)
    Path(table.path, min(list_data_files(table))).unlink()
    assert collect_column(append_batch_once(spark.range(4), table, 0), "id") == [
        0,
        1,
        2,
        3,
    ]
