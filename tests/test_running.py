"""Tests that running aggregates match a brute-force computation, with and without hot key splitting."""

import random
import statistics
from datetime import timedelta
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from tests.support import at, group_rows, payment, collect_rows, create_df
from tillwatch.operators import running as ordered
from tillwatch.operators.pieces import sample_range_boundaries
from tillwatch.operators.quantiles import (
    median,
    percentile,
    rank_value_counts,
    count_values,
)

SORT_COLUMNS = ["eventTime", "transactionId"]


@pytest.fixture(scope="module", params=["bunched", "crowded"])
def payments(request):
    """Generate payments skewed to two users (one null), with half the times in one minute or on two timestamps."""
    rng = random.Random(3)
    peak_seconds = range(60) if request.param == "bunched" else [1200, 1205]
    seconds = [
        rng.choice([rng.choice(peak_seconds), rng.randrange(3600)]) for _ in range(900)
    ]
    users = [rng.choice(["hot", None, f"user{rng.randrange(80)}"]) for _ in seconds]
    return [
        payment(
            rng.randrange(1, 200), at("10:00") + timedelta(seconds=second), userId=user
        )
        for second, user in zip(seconds, users, strict=True)
    ]


@pytest.fixture(params=["whole", "cut"])
def silver(request, spark, payments):
    if request.param == "cut":
        request.getfixturevalue("as_if_large")
    df = create_df(spark, payments)
    assert (sample_range_boundaries(df, ["userId"], F.col("eventTime")) is None) == (
        request.param == "whole"
    )
    return df


@pytest.mark.parametrize("keys", [["userId"], []])
def test_running_aggregates_match_brute_force(silver, payments, keys):
    amount = F.col("amount")
    aggregates = {
        "before": ordered.sum_before(amount),
        "soFar": ordered.cumulative_sum(amount),
        "overall": ordered.total_sum(amount),
        "highest": ordered.max_before(amount),
        "lowest": ordered.min_before(amount),
        "last": ordered.previous(amount),
    }
    expected = {}
    for rows in group_rows(
        sorted(payments, key=itemgetter(*SORT_COLUMNS)),
        lambda row: tuple(map(row.get, keys)),
    ).values():
        amounts = [row["amount"] for row in rows]
        for index, row in enumerate(rows):
            preceding = amounts[:index]
            preceding_stats = (
                (max(preceding), min(preceding), preceding[-1])
                if preceding
                else (None, None, None)
            )
            expected[row["transactionId"]] = (
                sum(preceding),
                sum(preceding) + row["amount"],
                sum(amounts),
                *preceding_stats,
            )

    result = ordered.with_running_aggregates(silver, keys, SORT_COLUMNS, **aggregates)
    assert result.columns == [*silver.columns, *aggregates]
    assert {
        row["transactionId"]: itemgetter(*aggregates)(row)
        for row in collect_rows(result)
    } == expected


@pytest.mark.parametrize("include_now", [True, False])
@pytest.mark.parametrize("span", [timedelta(seconds=5), timedelta(minutes=20)])
def test_trailing_sums(silver, payments, span, include_now):
    def is_in_window(row, other):
        age = row["eventTime"] - other["eventTime"]
        return timedelta(0) <= age < span if include_now else timedelta(0) < age <= span

    expected = [
        (
            row["transactionId"],
            sum(other["amount"] for other in rows if is_in_window(row, other)),
        )
        for rows in group_rows(payments, itemgetter("userId")).values()
        for row in rows
    ]
    result = ordered.with_trailing_sums(
        silver, "userId", "eventTime", span, {"total": F.col("amount")}, include_now
    )
    assert sorted(
        (row["transactionId"], row["total"]) for row in collect_rows(result)
    ) == sorted(expected)


def test_exact_quantiles(silver, payments):
    ranked_df = rank_value_counts(
        count_values(silver, ["userId"], "amount"), ["userId"], "amount"
    )
    result = ranked_df.groupBy("userId").agg(
        median("amount").alias("median"), percentile("amount", 95).alias("p95")
    )
    expected = {}
    for user, rows in group_rows(payments, itemgetter("userId")).items():
        amounts = sorted(row["amount"] for row in rows)
        expected[user] = (
            statistics.median(amounts),
            amounts[(95 * len(amounts) + 99) // 100 - 1],
        )
    assert {
        row["userId"]: (row["median"], row["p95"]) for row in collect_rows(result)
    } == expected


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_split_into_even_buckets_despite_skewed_values(spark):
    row_id = F.col("id")
    df = spark.range(90_000).withColumns(
        {"key": F.when(row_id % 3 == 0, -1).otherwise(row_id), "x": row_id**8}
    )
    bucketed_df = sample_range_boundaries(df, ["key"], F.col("x")).numbered(
        df, "piece", F.col("x")
    )
    assert (
        bucketed_df.groupBy("key", "piece").count().agg(F.max("count")).first()[0]
        < 2000
    )


@pytest.mark.usefixtures("as_if_large")
def test_rows_with_same_key_and_sort_value_are_split_by_tie_breaker(spark):
    df = spark.range(90_000).selectExpr(
        "'hot' AS key", "if(id % 3 = 0, 500, id) AS x", "concat('tx', id) AS name"
    )
    boundaries = sample_range_boundaries(df, ["key"], F.col("x"))
    bucketed_df = boundaries.split_crowds(
        boundaries.numbered(df, "piece", F.col("x")), "piece", ["x", "name"]
    )
    assert bucketed_df.groupBy("piece").count().agg(F.max("count")).first()[0] < 2000
