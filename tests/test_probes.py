"""Tests for matching probe payments to large payments, in batch and across streaming micro-batches."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    FileStreamSource,
    at,
    collect_column,
    delete_last_commit,
    payment,
    collect_rows,
    create_df,
)
from tillwatch.operators.probes import match_probe_pattern
from tillwatch.session import temporary_settings
from tillwatch.streaming.probes import ProbeMatchSink
from tillwatch.streaming.sinks import await_and_stop


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "payments")


def collect_probe_pairs(df):
    return sorted((row["probeId"], row["largeId"]) for row in collect_rows(df))


@pytest.mark.usefixtures("as_if_large")
def test_hot_user_is_spread_across_partitions_without_losing_matches(spark):
    rng = random.Random(0)
    times = [
        at("10:00") + timedelta(minutes=rng.choice([0, 0, 1, 9, 10, 11]))
        for _ in range(700)
    ]
    rows = [payment(rng.choice([5, 50, 2000, 2500]), time) for time in times]
    expected = [
        (probe["transactionId"], large["transactionId"])
        for probe in rows
        for large in rows
        if (probe["amount"], large["amount"]) == (5, 2500)
        and timedelta(0)
        < large["eventTime"] - probe["eventTime"]
        <= timedelta(minutes=10)
    ]
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matches_df = match_probe_pattern(create_df(spark, rows))
        assert collect_probe_pairs(matches_df) == sorted(expected)
        assert (
            max(
                collect_column(
                    matches_df.groupBy(F.spark_partition_id()).count(), "count"
                )
            )
            < len(expected) / 3
        )


def test_payments_with_same_timestamp_are_not_compared_pairwise(spark):
    tied_payments = [payment(amount) for amount in (1, 2500) for _ in range(16_000)]
    assert (
        match_probe_pattern(
            create_df(spark, [*tied_payments, payment(2500, "10:01")])
        ).count()
        == 16_000
    )


def test_matches_are_written_exactly_once_across_micro_batches(spark, lake, feed):
    sink = ProbeMatchSink(lake)
    first = [
        payment(1, "10:00", transactionId="p1"),
        payment(2500, "10:02", transactionId="l1"),
    ]
    second = [
        payment(2500, "10:03", transactionId="l2"),
        payment(1, "09:55", transactionId="p2"),
        payment(1, "09:52"),
    ]
    for batch in (first, second):
        feed.add(*batch)
        await_and_stop(sink.start(feed.stream))
    delete_last_commit(lake.table("gold", "probe_matches").checkpoint)
    await_and_stop(sink.start(feed.stream))
    assert collect_probe_pairs(sink.read(spark)) == [
        ("p1", "l1"),
        ("p1", "l2"),
        ("p2", "l1"),
        ("p2", "l2"),
    ]


def test_non_matching_payments_trigger_state_eviction(spark, lake, feed):
    sink, state_amounts = ProbeMatchSink(lake), []
    for batch in (
        [payment(1), payment(2500)],
        [payment(50, "10:10")],
        [payment(50, "10:20", userId=None)],
    ):
        feed.add(*batch)
        await_and_stop(sink.start(feed.stream))
        state_amounts.append(collect_column(sink.remembered(spark), "amount"))
    assert state_amounts == [[1, 2500], [1], []]
