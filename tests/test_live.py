"""Tests that incremental streaming sinks resume after a restart and replay batches idempotently."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    FileStreamSource,
    alert,
    at,
    collect_column,
    list_data_files,
    delete_last_commit,
    collect_mapping,
    payment,
    collect_rows,
    create_df,
)
from tillwatch.operators.cooldown import NOTIFICATION_SCHEMA, apply_cooldown
from tillwatch.schemas import ALERT_SCHEMA
from tillwatch.settings import WINDOW_DURATION
from tillwatch.sources.tables import Table
from tillwatch.streaming.baselines import BaselineScorer
from tillwatch.streaming.cooldown import NotificationSink
from tillwatch.streaming.live_alerts import LiveAlertSink
from tillwatch.streaming.profiles import UserProfileSink
from tillwatch.streaming.sinks import await_and_stop


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "payments")


def test_live_alert_is_emitted_immediately_then_retracted_or_finalized(
    spark, lake, feed
):
    sink = LiveAlertSink(lake)

    def process_and_read_alerts(*payments):
        feed.add(*payments)
        await_and_stop(sink.start(feed.stream))
        return {
            row["userId"]: (row["txCount"], row["isFinal"])
            for row in collect_rows(sink.read(spark))
        }

    burst = [payment(amount, userId=None) for amount in [10] * 10 + [1500]]
    assert process_and_read_alerts(*burst, payment(2500)) == {
        None: (11, False),
        "ann": (1, False),
    }
    assert process_and_read_alerts(payment(1500, userId=None), payment(5)) == {
        "ann": (2, False)
    }
    delete_last_commit(lake.table("gold", "live_alerts").checkpoint)
    assert process_and_read_alerts(payment(5, "10:15", userId="bob")) == {
        "ann": (2, True)
    }


def test_cooldown_persists_across_batches_and_restarts_and_is_not_extended(
    spark, lake, tmp_path
):
    feed = FileStreamSource(spark, tmp_path / "alerts", ALERT_SCHEMA)
    sink = NotificationSink(lake)
    batches = [
        [alert("10:05", None), alert("10:00", None)],
        [alert("10:10", "bob")],
        [alert("10:25", None)],
    ]
    for batch in batches:
        feed.add(*batch)
        await_and_stop(sink.start(feed.stream))
    delete_last_commit(lake.table("gold", "notifications").checkpoint)
    feed.add(alert("10:30", None))
    await_and_stop(sink.start(feed.stream))

    notifications = collect_rows(
        sink.read(spark).filter("userId IS NULL").orderBy("windowStart")
    )
    assert [(row["notified"], row["notifiedStart"]) for row in notifications] == [
        (True, at("10:00")),
        (False, at("10:00")),
        (False, at("10:00")),
        (True, at("10:30")),
    ]


@pytest.mark.parametrize("windows_per_pause", [6, 700])
def test_continuous_alerts_notify_user_once_per_cooldown(spark, windows_per_pause):
    starts = [at("00:00") + index * WINDOW_DURATION for index in range(3000)]
    alerts = create_df(spark, map(alert, reversed(starts)), ALERT_SCHEMA)
    prior_notifications = create_df(spark, [], NOTIFICATION_SCHEMA)
    notifications = apply_cooldown(
        alerts, prior_notifications, windows_per_pause * WINDOW_DURATION
    )
    expected = {
        start: starts[index - index % windows_per_pause]
        for index, start in enumerate(starts)
    }
    assert collect_mapping(notifications, "windowStart", "notifiedStart") == expected


@pytest.mark.parametrize("compact_every", [1, 2, 100])
def test_user_profiles_do_not_double_count_payments(spark, lake, feed, compact_every):
    sink = UserProfileSink(lake, compact_every=compact_every)
    for batch in (
        [payment(200, "10:01"), payment(100, "10:00"), payment(7, userId="bob")],
        [payment(30, "10:02")],
    ):
        feed.add(*batch)
        await_and_stop(sink.start(feed.stream))
    delete_last_commit(lake.table("gold", "user_profiles").checkpoint)
    feed.add(payment(10, "10:03", deviceId=None), payment(userId=None))
    await_and_stop(sink.start(feed.stream))

    ann, bob = collect_rows(sink.read(spark).orderBy("userId"))
    assert list(ann.values()) == [
        "ann",
        4,
        85,
        200,
        at("10:03"),
        None,
        pytest.approx(92.8),
    ]
    assert (bob["txCount"], bob["smoothedAmount"]) == (1, pytest.approx(7))


def test_payments_are_flagged_once_against_user_or_global_baseline(spark, lake, feed):
    scorer = BaselineScorer(lake)
    scorer.learn(
        create_df(
            spark,
            [payment(10) for _ in range(10)]
            + [payment(50, userId="bob") for _ in range(9)],
        )
    )
    over_user_limit = payment(11)
    over_global_limit = payment(500, "03:00", userId=None)
    for batch in (
        [over_user_limit, payment(10), payment(60, userId="bob")],
        [over_user_limit, over_global_limit],
    ):
        feed.add(*batch)
        await_and_stop(scorer.start(feed.stream))
    delete_last_commit(lake.table("gold", "flagged_payments").checkpoint)
    await_and_stop(scorer.start(feed.stream))
    flagged = scorer.read(spark)
    assert collect_column(flagged, "amount") == [11, 500]
    assert collect_column(flagged.filter("baseline = 'user'"), "limitAmount") == [10]


@pytest.mark.parametrize("kind", [UserProfileSink, LiveAlertSink])
def test_incremental_batch_does_not_rewrite_history(spark, lake, feed, kind):
    sink, root_table = kind(lake), Table(lake.root)
    feed.add(
        *[payment(2500, "08:00", userId=f"user{index}") for index in range(500)],
        payment(5, "09:00"),
    )
    await_and_stop(sink.start(feed.stream))
    original_files = list_data_files(root_table)
    feed.add(payment(2500, "09:01"))
    await_and_stop(sink.start(feed.stream))
    assert {
        name for name in original_files if "_open" not in name and "_staged" not in name
    } <= list_data_files(root_table)
    assert (
        sum(
            pq.read_metadata(Path(lake.root, name)).num_rows
            for name in list_data_files(root_table) - original_files
        )
        <= 2
    )
    assert sink.read(spark).count() == 501


def test_flagging_prunes_date_partitions_not_in_batch(spark, lake, feed):
    scorer = BaselineScorer(lake)
    flagged_table = lake.table("gold", "flagged_payments")
    scorer.learn(create_df(spark, [payment(10), payment(11)]))
    feed.add(payment(500, at("10:00", "2025-03-01")))
    await_and_stop(scorer.start(feed.stream))
    (old_file,) = list_data_files(flagged_table)
    # Deliberately corrupt the file so that any read of its partition fails.
    Path(flagged_table.path, old_file).write_bytes(b"not Parquet")
    feed.add(payment(600))
    await_and_stop(scorer.start(feed.stream))
    assert len(list_data_files(flagged_table)) == 2
