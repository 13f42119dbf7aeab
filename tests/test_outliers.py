"""Tests for outlier detection beyond fixed windows: exact moments, history, sigma clipping and sequence patterns."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    payment,
    collect_rows,
    create_df,
)
from tillwatch.functions.moments import Moments
from tillwatch.operators import outliers, patterns, probes
from tillwatch.operators.clipping import compute_sigma_clipped_baselines


@pytest.mark.parametrize(
    "amounts",
    [
        [10.7] * 11,
        [9999.98, 9999.99] * 500,
        [0.01, 9999.99, 42.0],
        [100 / 3, 200 / 3, 0.001, 1234.5678901],
    ],
)
def test_moments_stay_exact_after_removing_large_amount(spark, amounts):
    sums = Moments.of(F.col("amount")).named(F.sum)
    moments_df = create_df(spark, map(payment, [*amounts, 9999.99])).agg(
        *[total.alias(name) for name, total in sums.items()]
    )
    remaining = Moments.in_columns().without(Moments.of(F.lit(9999.99)))
    expected = (sum(amounts), statistics.mean(amounts), statistics.stdev(amounts))
    actual = tuple(
        moments_df.select(remaining.total, remaining.mean, remaining.deviation).first()
    )
    assert actual == pytest.approx(expected, rel=1e-9, abs=0)


def test_leave_one_out_flags_outlier_in_small_window_but_not_tied_maxima(spark):
    unique_max = [payment(amount) for amount in (10.7, 10.7, 10.7, 10.7, 10.71)]
    tied_max = [payment(amount, userId="bob") for amount in (10, 10, 10, 900, 900)]
    (row,) = collect_rows(
        outliers.find_leave_one_out_outliers(create_df(spark, unique_max + tied_max))
    )
    assert (row["userId"], row["restAvg"], row["limitAmount"]) == ("ann", 10.7, 10.7)


def test_history_lookback_is_exactly_one_week_and_excludes_current_timestamp(spark):
    start = at("10:00")
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    history = [payment(9999.99, start - microsecond)] + [
        payment(10.7, start) for _ in range(10)
    ]
    candidates = [
        payment(10.71, start + week),
        payment(500, start + week),
        payment(900, start + week + microsecond),
    ]
    flagged = collect_rows(
        outliers.find_history_outliers(create_df(spark, history + candidates))
    )
    assert sorted(
        (row["amount"], row["historyCount"], row["limitAmount"]) for row in flagged
    ) == [
        (10.71, 10, 10.7),
        (500, 10, 10.7),
    ]


def compute_clipped_stats(user, amounts):
    inliers, iterations = amounts, 0
    while len(inliers) > 1 and max(inliers) > (
        limit := statistics.mean(inliers) + 3 * statistics.stdev(inliers) + 1e-6
    ):
        inliers, iterations = [
            amount for amount in inliers if amount <= limit
        ], iterations + 1
    return {
        "userId": user,
        "roundCount": iterations,
        "keptCount": len(inliers),
        "removedCount": len(amounts) - len(inliers),
        "avgAmount": statistics.mean(inliers),
        "stdAmount": statistics.stdev(inliers) if len(inliers) > 1 else None,
        "maxAmount": max(inliers),
    }


@pytest.mark.parametrize("page_size", [100_000, 20])
def test_sigma_clipping_matches_reference_implementation(spark, page_size):
    rng = random.Random(5)
    amounts_by_user = {
        "single": [9000.0],
        "equal": [100 / 3] * 30,
        "": [10.0] * 9 + [5000.0],
        "ladder": [0.01] * 40 + [0.01 * 2**step for step in range(1, 20)],
        **{
            f"user{index}": [min(9999.0, rng.paretovariate(0.7)) for _ in range(200)]
            for index in range(8)
        },
    }
    silver = [
        payment(amount, userId=user)
        for user, amounts in amounts_by_user.items()
        for amount in amounts
    ]
    expected = [
        compute_clipped_stats(user, amounts)
        for user, amounts in amounts_by_user.items()
    ]
    assert max(row["roundCount"] for row in expected) > 10
    result = compute_sigma_clipped_baselines(
        create_df(spark, [*silver, payment(userId=None)]), page_size=page_size
    )
    assert_same_rows(collect_rows(result), expected)


def test_split_payment_is_not_flagged_when_total_equals_limit(spark):
    at_limit = [payment(amount) for amount in (666.7, 666.7, 666.6)]
    over_limit = [payment(amount, merchantId="other") for amount in (2000, 0.01)]
    assert collect_column(
        patterns.detect_split_payments(create_df(spark, at_limit + over_limit)),
        "merchantId",
    ) == ["other"]


def test_country_switches_ignore_online_payments(spark):
    silver = [
        payment(1, "10:00", country="ch"),
        payment(2, "10:10", country="US", channel="ecom"),
        payment(3, "10:30", country="DE", channel=" ATM"),
        payment(4, "11:00:00.000001", country="FR"),
    ]
    (row,) = collect_rows(patterns.country_switches(create_df(spark, silver)))
    assert (row["previousCountry"], row["country"], row["gapMicros"]) == (
        "CH",
        "DE",
        1_800_000_000,
    )


def test_large_payment_must_follow_probe_within_ten_minutes(spark):
    large_payments = [
        payment(2500, event_time)
        for event_time in ("10:05", "10:05:01", "10:15", "10:15:00.000001")
    ]
    pairs = probes.match_probe_pattern(
        create_df(spark, [payment(5, "10:05"), *large_payments])
    )
    assert collect_column(pairs, "largeTime") == [at("10:05:01"), at("10:15")]
