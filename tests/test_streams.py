"""Tests for watermarks, late data and restarts in individual streaming queries."""

from datetime import timedelta
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    FileStreamSource,
    at,
    collect_column,
    group_rows,
    message,
    payment,
    collect_rows,
    run_sql,
    list_scratch_dirs,
    create_df,
    write_archive,
)
from tillwatch.operators import broker, detect, ingest
from tillwatch.queries import common_sql, lateness
from tillwatch.schemas import ENVELOPE_SCHEMA
from tillwatch.settings import Rules
from tillwatch.sources.messages import read_message_stream
from tillwatch.sources.tables import read_table
from tillwatch.streaming.layers import start_aggregates, start_silver
from tillwatch.streaming.preview import preview_stream
from tillwatch.streaming.sinks import append_backlog, await_and_stop, publish_messages

ON_TIME_SQL = f"WITH {common_sql.DELIVERED_CTE} SELECT * FROM delivered WHERE coalesce(eventTime > watermark, true)"


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "payments")


@pytest.fixture
def hub(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "messages", ENVELOPE_SCHEMA)


@pytest.mark.parametrize(
    ("bounded", "expected"), [(False, ["a", "b", "c"]), (True, ["a", "a", "b", "c"])]
)
def test_deduplication_drops_late_rows_and_keeps_state_across_restarts(
    spark, lake, feed, bounded, expected
):
    batches = [
        {"a": "10:00", "b": "11:00"},
        {"late": "10:02", "on the watermark": "10:50", "c": "10:50:01"},
    ]
    for batch in [*batches, {"a": "11:03", "b": "11:04"}, {}]:
        feed.add(
            *[payment(time=time, transactionId=tx_id) for tx_id, time in batch.items()]
        )
        await_and_stop(start_silver(feed.stream, lake, bounded=bounded))
    assert collect_column(read_table(spark, lake.silver), "transactionId") == expected


def test_late_row_is_aggregated_until_its_window_closes(spark, lake, feed):
    for event_times in (["10:00", "10:12"], ["10:01", "10:25"], ["10:02", "10:14"]):
        feed.add(*[payment(time=time) for time in event_times])
        await_and_stop(start_aggregates(feed.stream, lake))
    counts = sorted(
        (row["windowStart"], row["txCount"])
        for row in collect_rows(read_table(spark, lake.aggregates))
    )
    assert counts == [(at("10:00"), 2), (at("10:10"), 1)]


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (detect.detect_anomalies, "txCount", [2]),
        (detect.activity_trend, "txCount", [2]),
        (detect.payment_sessions, "txCount", [2]),
    ],
)
def test_open_window_state_survives_restart_and_is_emitted_once(
    lake, feed, job, column, expected
):
    for batch in (
        [payment(1, "10:00")],
        [payment(2500, "10:03"), payment(50, "11:00", userId="bob")],
        [],
    ):
        feed.add(*batch)
        output_df = append_backlog(job(feed.stream), lake.table("gold", "result"))
    assert collect_column(output_df, column) == expected


def test_streaming_windows_match_batch_for_custom_duration_and_extreme_dates(
    spark, lake, feed
):
    rules = Rules(window=timedelta(minutes=11))
    rows = [
        payment(2500, at("00:00", day))
        for day in ("0001-01-02", "1970-01-01", "2025-03-01")
    ]
    feed.add(*rows, payment())
    streamed_df = append_backlog(
        detect.detect_anomalies(feed.stream, rules), lake.alerts
    )
    batch_df = detect.detect_anomalies(create_df(spark, rows), rules)
    assert collect_column(streamed_df, "windowStart") == collect_column(
        batch_df, "windowStart"
    )


def test_dead_letters_preserve_raw_bytes_and_are_written_once(lake, hub):
    # The first payload is deliberately invalid UTF-8.
    hub.add(message(b"\x1f\x8b\xff"), message(payment()))
    for _ in range(2):
        dead_letters_df = append_backlog(
            broker.dead_letters(hub.stream), lake.table("bronze", "dead_letters")
        )
    assert collect_column(dead_letters_df, "body") == [b"\x1f\x8b\xff"]


def test_published_messages_round_trip_and_are_sent_once(spark, lake, feed, tmp_path):
    sent = payment(userId="line\nbreak")
    outbox_options = {"path": str(tmp_path / "outbox")}
    checkpoint = lake.table("silver", "outbox").checkpoint
    feed.add(sent)
    for _ in range(2):
        await_and_stop(
            publish_messages(
                ingest.encode_messages(feed.stream), "text", outbox_options, checkpoint
            )
        )
    assert collect_rows(
        append_backlog(
            ingest.to_bronze(read_message_stream(spark, "text", outbox_options)),
            lake.bronze,
        )
    ) == [sent]


def test_preview_keeps_latest_payloads_across_batches(spark, hub, tmp_path):
    hub.add(message("newest", "12:09"), message("old", "12:00"))
    hub.add(message("second", "12:05"), message("oldest", "11:00"))
    stream = read_message_stream(
        spark,
        "parquet",
        {"path": str(tmp_path / "messages"), "maxFilesPerTrigger": "1"},
    )
    dirs_before = list_scratch_dirs(spark)
    preview_stream(stream, "tap", size=2)
    assert len(list_scratch_dirs(spark) - dirs_before) == 1
    assert collect_column(spark.table("tap"), "json") == ["newest", "second"]
    assert not spark.streams.active


def test_preview_propagates_source_failure(spark, hub):
    hub.add(message("{}"))
    failing_stream = hub.stream.withColumn(
        "body", F.raise_error(F.lit("source is down")).cast("binary")
    )
    with pytest.raises(StreamingQueryException, match="source is down"):
        preview_stream(failing_stream, "tap")
    assert not spark.streams.active


def test_streaming_deduplication_keeps_one_row_per_id_from_first_on_time_batch(
    spark, any_dir
):
    on_time_by_id = group_rows(
        run_sql(ON_TIME_SQL, any_dir), itemgetter("transactionId")
    )
    deduplicated = collect_rows(lateness.late_rows_dedup_stream(spark, any_dir))
    assert sorted(row["transactionId"] for row in deduplicated) == sorted(on_time_by_id)
    for row in deduplicated:
        candidates = on_time_by_id[row["transactionId"]]
        assert row["deliveryStart"] == min(
            candidate["deliveryStart"] for candidate in candidates
        )
        assert any(row.items() <= candidate.items() for candidate in candidates)


def test_bounded_deduplication_keeps_every_id_from_first_on_time_batch(
    spark, sample_dir
):
    on_time_by_id = group_rows(
        run_sql(ON_TIME_SQL, sample_dir), itemgetter("transactionId")
    )
    result = collect_rows(lateness.bounded_dedup_stream(spark, sample_dir))
    assert sorted(row["transactionId"] for row in result) == sorted(on_time_by_id)
    for row in result:
        batch_starts = {
            candidate["deliveryStart"]
            for candidate in on_time_by_id[row["transactionId"]]
        }
        assert row["firstDelivery"] == min(batch_starts)
        assert 1 <= row["keptCopies"] <= len(batch_starts)


def test_bounded_deduplication_evicts_id_exactly_when_watermark_reaches_expiry(
    spark, tmp_path
):
    first_batch = {
        "forgotten": "05:39",
        "remembered": "05:39:00.001",
        "newest": "05:59",
    }
    messages = [
        message(payment(time=time, transactionId=tx_id), "05:59")
        for tx_id, time in first_batch.items()
    ]
    messages += [
        message(payment(time="06:01", transactionId=tx_id), "06:01")
        for tx_id in first_batch
        for _ in range(2)
    ]
    result = collect_rows(
        lateness.bounded_dedup_stream(
            spark, write_archive(tmp_path, hub_messages=messages)
        )
    )
    assert {row["transactionId"]: row["keptCopies"] for row in result} == {
        "forgotten": 2,
        "remembered": 1,
        "newest": 1,
    }
