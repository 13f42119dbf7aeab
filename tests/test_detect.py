"""Tests for the anomaly detection rules on synthetic payment windows."""

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    payment,
    collect_rows,
    create_df,
)
from tillwatch.functions.times import floor_timestamp
from tillwatch.operators import detect
from tillwatch.schemas import ALERT_SCHEMA
from tillwatch.settings import WINDOW_DURATION, Rules
from tillwatch.sources.archive import ArchiveReader


@pytest.mark.parametrize(
    ("amounts", "sigma", "threshold", "combined"),
    [
        ([2000], None, False, None),
        ([2000.01], None, True, True),
        ([10] * 9 + [1500], False, False, False),
        ([10] * 10 + [1500], True, False, True),
        ([10] * 10 + [1500] * 2, False, False, False),
        ([10] * 10 + [2500], True, True, True),
        ([10.7] * 3, False, False, False),
    ],
)
def test_evaluates_sigma_threshold_and_combined_flags(
    spark, amounts, sigma, threshold, combined
):
    silver_df = create_df(spark, map(payment, amounts))
    (row,) = collect_rows(detect.evaluate_rules(silver_df))
    assert (row["sigmaHit"], row["thresholdHit"], row["isAnomaly"]) == (
        sigma,
        threshold,
        combined,
    )
    assert detect.detect_anomalies(silver_df).count() == (1 if combined else 0)


def test_equal_amounts_have_zero_stddev_regardless_of_partitioning(spark):
    silver_df = create_df(
        spark,
        [payment(10.7, userId=str(size)) for size in range(2, 60) for _ in range(size)],
    )
    assert set(
        collect_column(
            detect.compute_user_window_profile(silver_df.repartition(7)), "stdAmount"
        )
    ) == {0.0}


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.floats(0.01, 2000), min_size=1, max_size=10), max_size=20))
def test_up_to_ten_payments_within_amount_limit_never_alert(spark, windows):
    silver_rows = [
        payment(amount, userId=str(user))
        for user, amounts in enumerate(windows)
        for amount in amounts
    ]
    assert detect.detect_anomalies(create_df(spark, silver_rows)).isEmpty()


def test_payment_on_window_boundary_belongs_to_later_window(spark):
    silver_df = create_df(
        spark, [payment(time="10:04:59.999999"), payment(time="10:05")]
    )
    assert collect_column(
        detect.compute_user_window_stats(silver_df), "windowStart"
    ) == [at("10:00"), at("10:05")]


def test_payments_with_null_user_id_are_grouped_together(spark):
    alerts_df = detect.detect_anomalies(
        create_df(spark, [payment(2500, userId=None), payment(5, userId=None)])
    )
    assert alerts_df.columns == ALERT_SCHEMA.names
    assert [(row["userId"], row["txCount"]) for row in collect_rows(alerts_df)] == [
        (None, 2)
    ]


def test_window_sigma_factor_and_amount_limit_are_configurable(spark):
    silver_df = create_df(
        spark,
        [payment(10, "10:00")] * 5
        + [payment(100, "10:50"), payment(600, userId="bob")],
    )
    alerts_df = detect.detect_anomalies(
        silver_df, Rules(timedelta(hours=1), sigma_factor=2, amount_limit=500)
    )
    assert collect_column(alerts_df, "userId") == ["ann", "bob"]
    with pytest.raises(ValueError, match="window"):
        Rules(window=timedelta(0))


def test_extra_rules_are_combined_with_default_rules(spark):
    profiles_df = detect.compute_user_window_profile(
        create_df(spark, [payment()] * 3 + [payment(userId="bob")] * 2)
    )
    flagged_df = detect.flag_anomalies(profiles_df, extra_rules=[F.col("txCount") > 2])
    assert collect_column(detect.filter_anomalies(flagged_df), "userId") == ["ann"]


@pytest.mark.parametrize(
    ("factor", "fewest"), [(0.5, 2), (1, 3), (2, 6), (3, 11), (4, 18)]
)
def test_sigma_rule_requires_minimum_payment_count(spark, factor, fewest):
    rules = Rules(sigma_factor=factor)
    amounts = {size: [10] * (size - 1) + [900] for size in (fewest - 1, fewest)}
    silver_df = create_df(
        spark,
        [
            payment(amount, userId=str(size))
            for size in amounts
            for amount in amounts[size]
        ],
    )
    assert (
        collect_column(detect.detect_anomalies(silver_df, rules), "txCount")
        == [rules.sigma_min_payments]
        == [fewest]
    )


@pytest.mark.usefixtures("as_if_large")
def test_sliding_windows_detect_burst_across_window_boundary(spark):
    silver_df = create_df(
        spark,
        [payment(10, "10:04:30")] * 6
        + [payment(10, "10:05:30")] * 6
        + [payment(900, "10:05")],
    )
    assert detect.detect_anomalies(silver_df).isEmpty()
    assert collect_column(detect.detect_sliding_alerts(silver_df), "windowStart") == [
        at(f"10:0{minute}") for minute in (1, 2, 3, 4)
    ]


def test_aligned_sliding_windows_match_tumbling_windows(spark, sample_dir):
    silver_df = ArchiveReader(spark, sample_dir).silver()
    aligned_df = detect.detect_sliding_alerts(silver_df).filter(
        F.col("windowStart") == floor_timestamp("windowStart", WINDOW_DURATION)
    )
    assert_same_rows(
        collect_rows(aligned_df),
        collect_rows(detect.detect_anomalies(silver_df).drop("isAnomaly")),
    )


def test_gap_of_exactly_ten_minutes_continues_session(spark):
    silver_df = create_df(
        spark,
        [
            payment(time=time_of_day)
            for time_of_day in ("10:00", "10:10", "10:20:00.000001")
        ],
    )
    assert collect_column(detect.payment_sessions(silver_df), "txCount") == [1, 2]
