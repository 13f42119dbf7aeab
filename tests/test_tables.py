"""Tests for table reads and writes and for temporary storage."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from tests.support import (
    FileStreamSource,
    collect_column,
    list_data_files,
    payment,
    create_df,
    write_archive,
)
from tillwatch.schemas import record
from tillwatch.session import temporary_settings
from tillwatch.sources import files
from tillwatch.sources.archive import ArchiveReader
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import materialize, get_checkpoint_directory
from tillwatch.sources.tables import (
    append_table,
    read_table,
    read_table_or_empty,
    store,
    upsert,
)
from tillwatch.streaming.sinks import append_backlog

ENTRY_SCHEMA = record(key=StringType(), value=IntegerType(), part=IntegerType())


def entries(spark, *rows):
    return create_df(
        spark,
        [dict(zip(ENTRY_SCHEMA.names, row, strict=True)) for row in rows],
        ENTRY_SCHEMA,
    )


def test_lake_table_and_checkpoint_paths():
    lake = Lake("store/")
    assert [
        table.path
        for table in (
            lake.bronze,
            lake.silver,
            lake.alerts,
            lake.aggregates,
            lake.daily_stats,
        )
    ] == [
        "store/bronze/transactions",
        "store/silver/transactions_clean",
        "store/gold/anomaly_alerts",
        "store/gold/aggregates",
        "store/gold/daily_stats",
    ]
    assert lake.silver.checkpoint.path == "store/silver/checkpoints/transactions_clean"


def test_missing_table_reads_as_empty(spark, lake):
    df = read_table_or_empty(spark, lake.table("gold", "entries", ENTRY_SCHEMA))
    assert (df.schema, df.count()) == (ENTRY_SCHEMA, 0)


@pytest.mark.parametrize("format", ["parquet", "orc"])
def test_upsert_inserts_updates_and_deletes_without_rewriting_other_partitions(
    spark, lake, format
):
    table = replace(lake, format=format).table("gold", "entries", ENTRY_SCHEMA, "part")
    before_df = store(
        entries(
            spark,
            ("a", 1, 0),
            (None, 2, 0),
            ("b", 3, 1),
            ("c", 4, 2),
            ("d", 5, 3),
            ("e", 6, 3),
        ),
        table,
    )
    unaffected_files = {path for path in before_df.inputFiles() if "part=2" in path}
    changes_df = entries(
        spark,
        (None, 20, 0),
        ("b", None, 1),
        ("d", None, 3),
        ("f", 7, 4),
        ("never there", None, 5),
    )
    for _ in range(2):
        upsert(changes_df, table, ["key"], keep=F.col("value") > 0)
        after_df = read_table(spark, table)
        assert collect_column(after_df, "value") == [1, 4, 6, 7, 20]
        assert unaffected_files <= set(after_df.inputFiles())


def test_batch_append_to_streaming_table_raises(spark, lake, tmp_path):
    source = FileStreamSource(spark, tmp_path / "feed")
    source.add(payment())
    silver_df = append_backlog(source.stream, lake.silver)
    files_before = list_data_files(lake.silver)
    with pytest.raises(ValueError, match="written by a stream"):
        append_table(silver_df, lake.silver)
    assert list_data_files(lake.silver) == files_before


def test_archive_streams_from_file_or_directory(spark, lake, tmp_path):
    file_archive = ArchiveReader(
        spark,
        write_archive(
            tmp_path / "one, two", silver_transactions=[payment(1), payment(2)]
        ),
    )
    file_archive.silver().repartition(2).write.parquet(
        str(tmp_path / "parts" / "silver_transactions.parquet")
    )
    for name, archive in {
        "file": file_archive,
        "folder": ArchiveReader(spark, str(tmp_path / "parts")),
    }.items():
        assert collect_column(
            append_backlog(archive.silver_stream(), lake.table("silver", name)),
            "amount",
        ) == [1, 2]


def test_materialize_writes_to_checkpoint_directory(spark, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(spark.range(3))
    assert collect_column(materialized_df, "id") == [0, 1, 2]
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_directory(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_directory(session)


def test_temp_directory_and_publish_reject_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.TempDirectory(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        files.publish_folder(spark, str(tmp_path / "staged"), str(tmp_path))
