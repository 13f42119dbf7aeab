"""Tests that joins and deduplication salt hot keys without changing the results."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_column,
    collect_mapping,
    payment,
    get_physical_plan,
    collect_rows,
    create_df,
)
from tillwatch.operators.joins import HotKeys, SkewedRows, lookup_join
from tillwatch.operators.skew import dedup_salt
from tillwatch.session import temporary_settings


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have key 0 and another third have a null key."""
    row_id = F.col("id")
    return spark.range(9000).withColumn(
        "key", F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id)
    )


@pytest.fixture
def lookup(spark):
    return spark.range(-1, 3000).select(
        F.nullif("id", F.lit(-1)).alias("key"), (F.col("id") * 2).alias("value")
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    unsalted_df = facts.join(
        lookup.withColumnRenamed("key", "other"),
        F.col("key").eqNullSafe(F.col("other")),
        how,
    )
    assert_same_rows(
        collect_rows(lookup_join(facts, lookup, ["key"], ["id"], how)),
        collect_rows(unsalted_df.drop("other")),
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_keys_are_detected_and_spread_across_partitions(spark, facts, lookup):
    hot_df = facts.filter(SkewedRows(facts, ["key"], ["id"]).lanes > 1)
    assert collect_column(hot_df.select("key").distinct(), "key") == [None, 0]
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(facts, lookup, ["key"], ["id"], "left")
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert (
            max(
                collect_column(
                    joined_df.groupBy(F.spark_partition_id()).count(), "count"
                )
            )
            < 9000 / 6
        )


@pytest.mark.usefixtures("as_if_large")
def test_shared_sample_detects_hot_keys_per_join_key(facts):
    df = facts.withColumn(
        "other", F.when(F.col("id") % 5 == 1, 7).otherwise(F.col("id"))
    )
    shared_hot_keys = HotKeys(df, [["key"], ["other"], ["id"]])
    for join_key, expected in {"key": [None, 0], "other": [7]}.items():
        hot_df = df.filter(
            SkewedRows(df, [join_key], ["id"], shared_hot_keys).lanes > 1
        )
        assert collect_column(hot_df.select(join_key).distinct(), join_key) == expected
    assert SkewedRows(df, ["id"], ["id"], shared_hot_keys).lanes is None


def test_lookup_is_broadcast_only_within_threshold(spark, facts, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(facts, lookup, ["key"], ["id"])
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_physical_plan(
            lookup_join(facts, lookup, ["key"], ["id"])
        )


@pytest.mark.parametrize("keys", [["transactionId"], ["transactionId", "userId"]])
def test_dedup_salts_all_duplicates_except_first_seen_and_latest(spark, keys):
    times_by_amount = {1: "10:05", 2: "10:00", 3: "10:30", 4: "10:10"}
    duplicates = [
        payment(amount, time, transactionId="hot", userId=None)
        for amount, time in times_by_amount.items()
    ]
    salted_df = (
        create_df(spark, [*duplicates, payment(5)])
        .coalesce(1)
        .withColumn("lane", dedup_salt(keys, "eventTime"))
    )
    assert collect_mapping(salted_df, "amount", "lane") == {
        1: 0,
        2: 2,
        3: 0,
        4: 4,
        5: 0,
    }


@pytest.mark.usefixtures("as_if_large")
def test_rows_are_counted_and_sampled_in_one_scan(spark, facts):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    assert (
        SkewedRows(
            facts.mapInArrow(count_scanned_rows, facts.schema), ["key"], ["id"]
        ).lanes
        is not None
    )
    assert rows_scanned.value == 9000
