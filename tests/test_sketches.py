"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    alert,
    list_data_files,
    group_rows,
    read_export,
    collect_rows,
    create_df,
)
from tillwatch.operators import sketches
from tillwatch.queries import estimates
from tillwatch.schemas import ALERT_SCHEMA
from tillwatch.sources.tables import store


def approx_distinct_count(rows, column):
    return pytest.approx(len({row[column] for row in rows} - {None}), rel=0.05, abs=2)


def test_daily_activity(spark, any_dir):
    rows_by_day = group_rows(
        read_export(any_dir, "silver_transactions"), lambda row: row["eventTime"].date()
    )
    expected = {
        day: [
            day,
            len(rows),
            *(
                approx_distinct_count(rows, column)
                for column in ("userId", "merchantId", "deviceId")
            ),
        ]
        for day, rows in rows_by_day.items()
    }
    result = collect_rows(estimates.approx_daily_activity(spark, any_dir))
    assert {row["eventDate"]: list(row.values()) for row in result} == expected


def test_rolling_alert_users(spark, any_dir):
    rows_by_day = group_rows(
        read_export(any_dir, "alert_history"), lambda row: row["windowStart"].date()
    )

    def count_rolling_users(end_date, window_days):
        return approx_distinct_count(
            [
                row
                for day in rows_by_day
                if 0 <= (end_date - day).days < window_days
                for row in rows_by_day[day]
            ],
            "userId",
        )

    expected = {
        day: [day, len(rows), count_rolling_users(day, 7), count_rolling_users(day, 30)]
        for day, rows in rows_by_day.items()
    }
    result = collect_rows(estimates.approx_rolling_alert_users(spark, any_dir))
    assert {row["eventDate"]: list(row.values()) for row in result} == expected


@pytest.mark.parametrize(("user", "expected"), [(None, 0), ("", 1)])
def test_user_sketch_counts_empty_string_and_ignores_null(spark, user, expected):
    daily_sketches_df = sketches.daily_user_sketches(
        create_df(spark, [alert("10:00", user)], ALERT_SCHEMA)
    )
    assert (
        sketches.estimate_rolling_users(daily_sketches_df).first()["approxUsers7"]
        == expected
    )


def test_amount_quantiles(spark, any_dir):
    segment_key = itemgetter("country", "channel")
    rows_by_segment = group_rows(
        read_export(any_dir, "silver_transactions"), segment_key
    )
    result = collect_rows(estimates.approx_amount_quantiles(spark, any_dir))
    assert Counter(map(segment_key, result)) == Counter(rows_by_segment.keys())
    for row in result:
        amounts = sorted(
            payment["amount"] for payment in rows_by_segment[segment_key(row)]
        )
        assert (row["txCount"], row["maxAmount"]) == (len(amounts), amounts[-1])
        for percentile in (50, 95, 99):
            value = row[f"p{percentile}Amount"]
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            rank_error = min(
                abs(rank - percentile * len(amounts) / 100) for rank in ranks
            )
            assert rank_error <= 0.002 * len(amounts) + 1


def test_heavy_hitters(spark, any_dir):
    silver_rows = read_export(any_dir, "silver_transactions")
    entities = [
        (entity_type, row[f"{entity_type}Id"])
        for row in silver_rows
        for entity_type in ("user", "merchant", "device")
    ]
    exact_counts = Counter(entity for entity in entities if entity[1] is not None)
    result = collect_rows(estimates.approx_heavy_hitters(spark, any_dir))
    approx_counts = {
        (row["entityType"], row["entityId"]): row["approxCount"] for row in result
    }
    assert {
        entity
        for entity, count in exact_counts.items()
        if count * 500 >= len(silver_rows)
    } <= approx_counts.keys()
    for entity, count in approx_counts.items():
        assert exact_counts[entity] * 1000 >= len(silver_rows)
        assert abs(count - exact_counts[entity]) * 1000 <= len(silver_rows)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    user_id = (
        F.when(row_id % 500 == 0, "on the line")
        .when(row_id % 1001 == 1, "rare")
        .otherwise(row_id.cast("string"))
    )
    entity_columns = {
        "userId": user_id,
        "merchantId": F.lit(None).cast("string"),
        "deviceId": F.lit(""),
    }
    silver_df = spark.range(400_000).withColumns(entity_columns)
    counts = {
        row["entityId"]: row["approxCount"]
        for row in collect_rows(sketches.find_heavy_hitters(silver_df))
    }
    assert counts == {"on the line": pytest.approx(800, abs=400), "": 400_000}


def test_seen_ids(spark, any_dir):
    silver_ids = {
        row["transactionId"] for row in read_export(any_dir, "silver_transactions")
    }
    bronze_counts = Counter(
        row["transactionId"] for row in read_export(any_dir, "bronze_transactions")
    )
    del bronze_counts[None]
    result = collect_rows(estimates.approx_seen_ids(spark, any_dir))
    assert {row["transactionId"]: row["copyCount"] for row in result} == bronze_counts
    maybe_seen_ids = {row["transactionId"] for row in result if row["maybeSeen"]}
    assert silver_ids & bronze_counts.keys() <= maybe_seen_ids
    assert (
        len(maybe_seen_ids - silver_ids)
        <= 0.01 * len(bronze_counts.keys() - silver_ids) + 5
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, lake):
    ids_df = spark.range(400_000).selectExpr(
        "string(id) AS transactionId", "id % 2 = 0 AS held"
    )
    table = lake.table("silver", "id_filter")
    probed_df = sketches.probe_bloom_filter(
        ids_df, store(sketches.build_bloom_filter(ids_df.filter("held")), table)
    )
    positive_rates = dict(
        probed_df.groupBy("held").agg(F.avg(F.col("maybeSeen").cast("int"))).collect()
    )
    assert positive_rates[True] == 1
    assert positive_rates[False] < 0.003
    assert (
        sum(Path(table.path, name).stat().st_size for name in list_data_files(table))
        < 3 * 200_000
    )
