"""End-to-end tests for the three chained medallion streams and their reports."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    FileStreamSource,
    at,
    collect_column,
    list_data_files,
    delete_last_commit,
    group_rows,
    message,
    payment,
    read_export,
    collect_rows,
)
from tillwatch.plans.layers import (
    Copies,
    Layers,
    run_pipeline_continuously,
    run_pipeline,
)
from tillwatch.queries.layers import stream_health_metrics
from tillwatch.schemas import ENVELOPE_SCHEMA
from tillwatch.session import temporary_settings
from tillwatch.sources.archive import ArchiveReader
from tillwatch.sources.messages import read_message_stream
from tillwatch.sources.tables import read_table
from tillwatch.streaming.batches import list_batch_ids
from tillwatch.streaming.health import HealthLog
from tillwatch.streaming.layers import start_bronze
from tillwatch.streaming.sinks import await_and_stop


@pytest.fixture
def hub(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "messages", ENVELOPE_SCHEMA)


def test_pipeline_resumes_without_data_loss_or_duplicates(spark, lake, hub):
    layers = Layers(lake)
    resent = payment(2500, "10:00")
    hub.add(
        message({**resent, "amount": 1.0}, "10:02"),
        message(resent, "10:01"),
        message(payment(3000, "10:20")),
    )
    run_pipeline(hub.stream, layers)
    initial_alert_files = list_data_files(lake.alerts)
    assert collect_column(read_table(spark, lake.alerts), "maxAmount") == [2500]

    late_duplicate = payment(8, "10:05")
    second_run = [
        late_duplicate,
        payment(9, "10:21", transactionId=late_duplicate["transactionId"]),
        payment(5, "11:00"),
    ]
    hub.add(
        *map(message, second_run),
        message(payment(4, "10:22", transactionId=resent["transactionId"])),
    )
    for _ in range(2):
        run_pipeline(hub.stream, layers)
        assert read_table(spark, lake.bronze).count() == 7
        assert collect_column(read_table(spark, lake.silver), "amount") == [
            5,
            9,
            2500,
            3000,
        ]
        assert collect_column(
            read_table(spark, lake.dashboard("details")), "txCount"
        ) == [1, 2]
        assert collect_column(read_table(spark, lake.daily_stats), "anomalyCount") == [
            2
        ]
    assert initial_alert_files <= list_data_files(lake.alerts)
    assert not spark.streams.active


@pytest.mark.parametrize("copies", [Copies.FIRST_ARRIVAL, Copies.ANY])
def test_silver_batch_replay_is_idempotent_and_preserves_dedup_state(
    spark, lake, hub, copies
):
    layers = Layers(lake, copies=copies)
    second_payment = payment(2, "09:59")
    for row in (payment(1, "10:00"), second_payment):
        hub.add(message(row))
        layers.catch_up(hub.stream)
    delete_last_commit(lake.silver.checkpoint)
    hub.add(message(second_payment), message(payment(3)))
    layers.catch_up(hub.stream)
    assert collect_column(read_table(spark, lake.silver), "amount") == [1, 2, 3]


def test_first_arrival_dedup_requires_broker_metadata(lake, hub):
    bodies = hub.stream.select("body")
    assert Layers(lake).copies_for(hub.stream) is Copies.FIRST_ARRIVAL
    assert Layers(lake).copies_for(bodies) is Copies.ANY
    assert Layers(replace(lake, format="delta")).copies_for(hub.stream) is Copies.ANY
    with pytest.raises(ValueError, match="enqueuedTime"):
        Layers(lake, copies=Copies.FIRST_ARRIVAL).catch_up(bodies)


def test_failure_propagates_and_stops_all_streams(spark, lake, hub):
    hub.add(message(payment()))
    failing_stream = hub.stream.withColumn(
        "body", F.raise_error(F.lit("source is down")).cast("binary")
    )
    with pytest.raises(StreamingQueryException, match="source is down"):
        run_pipeline(failing_stream, Layers(lake))
    assert not spark.streams.active


def test_health_log_records_batches_before_failure(spark, lake, hub, tmp_path):
    hub.add(message(payment(5)))
    hub.add(message(payment(666.25)))
    stream = read_message_stream(
        spark,
        "parquet",
        {"path": str(tmp_path / "messages"), "maxFilesPerTrigger": "1"},
    )
    injected_error = F.when(
        F.col("body").cast("string").contains("666.25"),
        F.raise_error(F.lit("source is down")),
    )
    with pytest.raises(StreamingQueryException, match="source is down"):
        run_pipeline_continuously(
            stream.withColumn("body", injected_error.otherwise(F.col("body"))),
            Layers(lake),
        )
    (batch,) = collect_rows(HealthLog(spark, lake).record({}))
    assert (batch["streamName"], batch["batchId"], batch["inputRows"]) == (
        "bronze",
        0,
        1,
    )


def test_continuous_run_stops_after_duration_and_records_each_batch_once(
    spark, lake, hub
):
    hub.add(message(payment(2500)), message(payment(5, "11:00")))
    run_pipeline_continuously(hub.stream, Layers(lake), duration=timedelta(seconds=1))
    assert not spark.streams.active
    assert collect_column(read_table(spark, lake.daily_stats), "anomalyCount") == [1]
    non_empty_batches = HealthLog(spark, lake).record({}).filter("inputRows > 0")
    assert collect_column(non_empty_batches, "streamName") == [
        "alerts",
        "bronze",
        "silver",
    ]


def test_health_metrics_account_for_every_message(spark, sample_dir, lake, monkeypatch):
    monkeypatch.setattr(ArchiveReader, "temporary_lake", lambda _: lake)
    metrics = collect_rows(stream_health_metrics(spark, sample_dir).orderBy("batchId"))
    streams = group_rows(metrics, lambda row: row["streamName"])
    assert streams.keys() == {"bronze", "silver", "alerts"}
    assert sum(row["inputRows"] for row in streams["bronze"]) == len(
        read_export(sample_dir, "hub_messages")
    )
    state = spark.read.format("statestore").load(lake.silver.checkpoint.path)
    assert streams["silver"][-1]["stateRows"] == state.count()
    assert state.filter("key._lane = 0").count() == sum(
        row["inputRows"] for row in streams["alerts"]
    )
    assert sum(row["lateRowsDropped"] for row in streams["silver"]) > 0
    for batches in streams.values():
        watermarks = [row["watermark"] for row in batches if row["watermark"]]
        assert watermarks == sorted(watermarks)
        assert [row["batchId"] for row in batches] == list(range(len(batches)))


@pytest.mark.parametrize(
    ("copies", "input_bytes"),
    [(Copies.FIRST_ARRIVAL, 1), (Copies.ANY, 1), (Copies.ANY, 10**12)],
)
def test_all_late_duplicates_are_counted_regardless_of_input_size(
    spark, lake, hub, copies, input_bytes
):
    layers = Layers(replace(lake, input_bytes=input_bytes), copies=copies)
    hub.add(message(payment(5, "11:00")))
    layers.catch_up(hub.stream)
    hub.add(*map(message, [payment(5, "10:00")] * 1_000))
    with HealthLog(spark, lake) as health_log:
        (batch,) = collect_rows(
            health_log.record(layers.catch_up(hub.stream)).filter(
                "streamName = 'silver'"
            )
        )
    assert (batch["inputRows"], batch["lateRowsDropped"], batch["watermark"]) == (
        1_000,
        1_000,
        at("10:50"),
    )


def test_health_log_records_batches_evicted_from_recent_progress(
    spark, lake, hub, tmp_path
):
    for _ in range(12):
        hub.add(message(payment()))
    stream = read_message_stream(
        spark,
        "parquet",
        {"path": str(tmp_path / "messages"), "maxFilesPerTrigger": "1"},
    )
    low_retention_conf = {"spark.sql.streaming.numRecentProgressUpdates": "5"}
    with temporary_settings(spark, low_retention_conf), HealthLog(
        spark, lake
    ) as health_log:
        streams = {"bronze": await_and_stop(start_bronze(stream, lake))}
        assert len(streams["bronze"].recentProgress) <= 5
        assert [
            collect_column(health_log.record(streams), "batchId") for _ in range(2)
        ] == [list(range(12))] * 2


def test_first_arrival_dedup_keeps_only_ids_in_state_and_skips_empty_batch_writes(
    spark, lake, hub
):
    resent = payment()
    for _ in range(2):
        hub.add(message(resent))
        Layers(lake).catch_up(hub.stream)
    assert list_batch_ids(spark, lake.silver) == [0]
    (state,) = (
        spark.read.format("statestore").load(lake.silver.checkpoint.path).collect()
    )
    assert [value for value in (*state["key"], *state["value"]) if value] == [
        resent["transactionId"]
    ]
