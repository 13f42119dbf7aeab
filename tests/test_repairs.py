"""Tests that repairs survive later maintenance and streaming runs and are reflected in reports."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    FileStreamSource,
    assert_same_rows,
    at,
    collect_column,
    list_data_files,
    collect_mapping,
    message,
    payment,
    get_physical_plan,
    collect_rows,
    count_rows_read,
    list_scratch_dirs,
    create_df,
)
from tillwatch.functions.times import to_micros
from tillwatch.operators import corrections
from tillwatch.operators.clean import WATERMARK_OFFSET, first_copies
from tillwatch.operators.detect import detect_anomalies
from tillwatch.plans import maintenance
from tillwatch.plans.layers import Copies, Layers, run_pipeline, update_reports
from tillwatch.plans.repairs import (
    RepairJobs,
    SilverSnapshot,
    read_current_alerts,
    read_current_payments,
    read_repaired_span,
)
from tillwatch.schemas import ENVELOPE_SCHEMA
from tillwatch.session import temporary_settings
from tillwatch.sources.tables import read_table, store
from tillwatch.streaming.layers import start_bronze
from tillwatch.streaming.sinks import await_and_stop

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def test_resumed_streams_do_not_lose_or_duplicate_repairs(spark, lake, tmp_path):
    hub = FileStreamSource(spark, tmp_path / "messages", ENVELOPE_SCHEMA)
    streams = Layers(lake, copies=Copies.ANY)
    repairs = RepairJobs(lake)

    def ingest_payments(*payments):
        hub.add(*map(message, payments))
        streams.catch_up(hub.stream)

    def refresh_and_get_tx_counts():
        update_reports(spark, lake)
        return collect_mapping(
            read_table(spark, lake.dashboard("alerts")), "userId", "txCount"
        )

    hub.add(
        *map(
            message,
            [
                payment(2500, "10:00"),
                payment(2500, "10:53", userId="bob"),
                payment(5, "11:02"),
            ],
        )
    )
    run_pipeline(hub.stream, streams)
    in_closed_window = payment(2500, "09:00", userId="cy")
    in_open_window = payment(7, "10:51", userId="bob")
    ingest_payments(in_closed_window, in_open_window)
    assert collect_mapping(repairs.recover(spark), "userId", "change") == {
        "cy": "raised",
        "bob": "updated",
    }
    assert refresh_and_get_tx_counts() == {"ann": 1, "bob": 2, "cy": 1}

    on_time_duplicate = payment(
        9, "11:03", transactionId=in_closed_window["transactionId"]
    )
    ingest_payments(
        on_time_duplicate,
        payment(8, "10:54", userId="bob"),
        payment(2500, "11:30", userId="di"),
        payment(5, "12:00"),
    )
    assert collect_column(read_current_payments(spark, lake), "amount") == [
        5,
        5,
        7,
        8,
        2500,
        2500,
        2500,
        2500,
    ]
    assert refresh_and_get_tx_counts() == {"ann": 1, "bob": 3, "cy": 1, "di": 1}

    ingest_payments(payment(6, "11:31", userId="di"))
    assert collect_mapping(repairs.recover(spark), "userId", "change") == {
        "di": "updated"
    }
    assert_same_rows(
        collect_rows(read_current_alerts(spark, lake)),
        collect_rows(detect_anomalies(read_current_payments(spark, lake))),
    )
    assert refresh_and_get_tx_counts() == {"ann": 1, "bob": 3, "cy": 1, "di": 2}


def test_repair_ahead_of_silver_stream_does_not_mask_streamed_alerts(
    spark, lake, tmp_path
):
    hub = FileStreamSource(spark, tmp_path / "messages", ENVELOPE_SCHEMA)
    hub.add(message(payment(5, "12:00")))
    await_and_stop(start_bronze(hub.stream, lake))
    RepairJobs(lake).recover(spark)
    hub.add(message(payment(2500, "09:00")))
    Layers(lake, copies=Copies.ANY).catch_up(hub.stream)
    assert collect_column(read_current_payments(spark, lake), "amount") == [5, 2500]
    assert collect_column(read_current_alerts(spark, lake), "maxAmount") == [2500]


def test_recovery_compares_full_rows_once_and_only_for_missing_payments(
    spark, lake, monkeypatch
):
    streamed = [payment() for _ in range(50)]
    late = payment(7, "09:00")
    dedup_input_counts = []
    store(create_df(spark, streamed), lake.silver)
    store(
        create_df(
            spark, [*streamed, {**late, "amount": 8.0}, late, {**late, "amount": -1.0}]
        ),
        lake.bronze,
    )

    def first_copies_spy(df, order):
        dedup_input_counts.append(df.count())
        return first_copies(df, order)

    monkeypatch.setattr(corrections, "first_copies", first_copies_spy)
    for _ in range(2):
        RepairJobs(lake).recover(spark)
        assert_same_rows(collect_rows(read_table(spark, lake.recovered)), [late])
    assert dedup_input_counts == [2, 0]


@pytest.mark.parametrize(
    ("job", "step"), [("compact", "compact_by_date"), ("backfill", "backfill_alerts")]
)
def test_large_recovered_table_does_not_shuffle_silver_on_every_read(
    spark, lake, monkeypatch, job, step
):
    streamed, recovered = ([payment() for _ in range(20_000)] for _ in range(2))
    store(create_df(spark, [*streamed, recovered[0]]), lake.silver)
    store(create_df(spark, recovered), lake.recovered)
    original_step = getattr(maintenance, step)
    calls = []

    def step_spy(payments, *args):
        calls.append(
            (payments.count(), "hashpartitioning" in get_physical_plan(payments))
        )
        return original_step(payments, *args)

    monkeypatch.setattr(maintenance, step, step_spy)
    with temporary_settings(spark, {BROADCAST_THRESHOLD_KEY: "4k"}):
        getattr(RepairJobs(lake), job)(spark)
    assert calls == [(40_000, False)]


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_repairs_handle_id_hash_collisions_and_clean_up_intermediate_scratch_dirs(
    spark, lake, limit
):
    ids_df = spark.range(400_000).select(F.md5(F.col("id").cast("string")).alias("id"))
    collisions_df = (
        ids_df.groupBy(F.hash("id"))
        .agg(F.min("id").alias("one"), F.max("id").alias("other"))
        .filter("one < other")
    )
    _, streamed_id, late_id = collisions_df.orderBy("one").first()
    streamed = payment(1, transactionId=streamed_id)
    late = payment(2500, "09:00", transactionId=late_id)
    store(create_df(spark, [streamed]), lake.silver)
    store(create_df(spark, [streamed, late]), lake.bronze)
    dirs_before = list_scratch_dirs(spark)
    repairs = RepairJobs(lake)
    with temporary_settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        changes_df = repairs.recover(spark)
        summary_df = repairs.compact(spark)
        repairs.backfill(spark)
    assert_same_rows(collect_rows(read_table(spark, lake.recovered)), [late])
    assert (
        collect_column(changes_df, "change"),
        collect_column(summary_df, "txCount"),
    ) == (["raised"], [2])
    assert len(list_scratch_dirs(spark) - dirs_before) == 2


def test_backfill_scans_silver_once_for_alerts_and_once_for_repaired_span(spark, lake):
    store(create_df(spark, [payment() for _ in range(1000)]), lake.silver)
    assert count_rows_read(spark, lambda: RepairJobs(lake).backfill(spark)) == 2000


def test_shared_snapshot_avoids_redundant_silver_scans(spark, lake):
    streamed = [payment() for _ in range(1000)]
    late = payment(2500, "09:00", userId=None)
    earlier_duplicate = {**streamed[0], "amount": 3000.0, "eventTime": at("08:00")}
    store(create_df(spark, streamed), lake.silver)
    store(create_df(spark, [earlier_duplicate]), lake.recovered)
    store(
        create_df(
            spark,
            [*streamed, earlier_duplicate, late, late, payment(transactionId=None)],
        ),
        lake.bronze,
    )
    dirs_before = list_scratch_dirs(spark)
    repairs = RepairJobs(lake)
    with SilverSnapshot(spark, lake) as snapshot:
        repairs.recover(spark, snapshot)
        assert (
            count_rows_read(spark, lambda: repairs.compact(spark, silver=snapshot))
            // len(streamed)
            == 3
        )
        assert (
            count_rows_read(spark, lambda: repairs.backfill(spark, snapshot))
            // len(streamed)
            == 1
        )
    compacted_df = read_table(spark, lake.silver_by_date).drop("eventDate")
    assert_same_rows(
        collect_rows(compacted_df), [earlier_duplicate, *streamed[1:], late]
    )
    assert collect_mapping(read_current_alerts(spark, lake), "userId", "maxAmount") == {
        "ann": 3000,
        None: 2500,
    }
    assert len(list_scratch_dirs(spark) - dirs_before) == 2


@pytest.mark.parametrize(
    ("streamed", "recovered", "settled", "end"),
    [
        ({"a": "10:01", "": "12:01"}, {"": "09:00"}, at("11:50"), at("10:05")),
        ({"a": "10:01"}, {"b": "13:00"}, at("09:50"), at("13:05")),
        (
            {"a": at("23:59", "1969-12-31")},
            {},
            at("23:45", "1969-12-31"),
            at("00:00", "1970-01-01"),
        ),
        ({}, {"b": "13:00"}, None, at("13:05")),
    ],
)
def test_repaired_span_is_settled_by_watermark_and_ends_after_latest_current_payment(
    spark, lake, streamed, recovered, settled, end
):
    for times_by_id, table in ((streamed, lake.silver), (recovered, lake.recovered)):
        store(
            create_df(
                spark,
                [
                    payment(time=time, transactionId=tx_id)
                    for tx_id, time in times_by_id.items()
                ],
            ),
            table,
        )
    RepairJobs(lake).backfill(spark)
    span = read_repaired_span(spark, lake)
    epoch = at("00:00", "1970-01-01")
    assert span.settled == (
        to_micros(settled - epoch) if settled else -to_micros(WATERMARK_OFFSET)
    )
    assert span.end == to_micros(end - epoch)


def test_backfill_of_empty_lake_has_no_repaired_span(spark, lake):
    RepairJobs(lake).backfill(spark)
    assert read_repaired_span(spark, lake) is None


def test_first_arrival_deduplication_writes_event_time_statistics_for_data_skipping(
    spark, lake, tmp_path
):
    hub = FileStreamSource(spark, tmp_path / "messages", ENVELOPE_SCHEMA)
    timestamp_type_key = "spark.sql.parquet.outputTimestampType"
    hub.add(message(payment(5, "10:00")))
    with temporary_settings(spark, {timestamp_type_key: "INT96"}):
        spark.conf.unset(timestamp_type_key)
        Layers(lake).catch_up(hub.stream)
        assert spark.conf.get(timestamp_type_key, None) is None
    footers = [
        pq.read_metadata(f"{lake.silver.path}/{name}")
        for name in list_data_files(lake.silver)
    ]
    (footer,) = [footer for footer in footers if footer.num_rows]
    assert footer.row_group(0).column(
        footer.schema.names.index("eventTime")
    ).statistics.max == at("10:00")
