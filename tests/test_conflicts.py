"""Tests that payments with duplicate IDs are compared exactly, in one shuffle unless a hot key is too large for one task."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    payment,
    get_physical_plan,
    collect_rows,
    run_sql,
    create_df,
    write_archive,
)
from tillwatch.operators import quality
from tillwatch.operators.skew import MIN_RANGE_ROWS_KEY
from tillwatch.queries.quality import DUPLICATE_CONFLICTS_SQL, duplicate_conflicts
from tillwatch.session import temporary_settings


def make_conflicting_duplicates(transaction_id):
    """Build synthetic exact and corrupted duplicates of one payment."""
    original = payment(transactionId=transaction_id, userId=None, deviceId="x")
    overrides = [
        {},
        {"currency": "chf"},
        {"userId": ""},
        {"userId": "x", "deviceId": None},
        {"deviceId": "X"},
    ]
    overrides += [
        {"isInjectedAnomaly": None},
        {"amount": 11.0},
        {"amount": -1.0},
        {"eventTime": None},
    ]
    return [
        original,
        *[original | override for override in overrides],
        payment(5, "10:10:00.000001", transactionId=transaction_id),
        original,
    ]


def test_unskewed_ids_use_one_shuffle_and_no_broadcast(spark, sample_dir):
    plan = get_physical_plan(duplicate_conflicts(spark, sample_dir))
    assert re.findall(r"^\(\d+\) (Scan|\w*Exchange)", plan, re.MULTILINE) == [
        "Scan",
        "Exchange",
    ]


def test_null_empty_and_repeated_values_are_compared_exactly(spark, tmp_path):
    rows = [
        *make_conflicting_duplicates("a"),
        *make_conflicting_duplicates(""),
        *make_conflicting_duplicates(None),
        payment(),
        *[payment(transactionId="A")] * 2,
    ]
    folder = write_archive(tmp_path, bronze_transactions=rows)
    conflicts = collect_rows(duplicate_conflicts(spark, folder))
    counts = {
        row["transactionId"]: (row["copyCount"], row["versionCount"], row["farApart"])
        for row in conflicts
    }
    assert counts == {"a": (10, 7, True), "": (10, 7, True), "A": (2, 1, False)}
    assert_same_rows(conflicts, run_sql(DUPLICATE_CONFLICTS_SQL, folder))


def test_empty_input_has_no_conflicts(spark):
    assert quality.find_duplicate_conflicts(create_df(spark, [])).isEmpty()


def test_hot_keys_bypass_sort(spark, tmp_path, monkeypatch):
    reused_id_rows = [
        payment(amount, transactionId="reused") for amount in range(1, 2000)
    ]
    rows = [
        *make_conflicting_duplicates("resent") * 200,
        *reused_id_rows,
        *make_conflicting_duplicates("rare"),
        *[payment() for _ in range(4000)],
    ]
    folder = write_archive(tmp_path, bronze_transactions=rows)
    original_sort = quality._copies_by_sorting
    sorted_ids = set()

    def spy_on_sort(df):
        sorted_ids.update(row["transactionId"] for row in collect_rows(df))
        return original_sort(df)

    monkeypatch.setattr(quality, "_copies_by_sorting", spy_on_sort)
    with temporary_settings(spark, {MIN_RANGE_ROWS_KEY: "5"}):
        assert_same_rows(
            collect_rows(duplicate_conflicts(spark, folder)),
            run_sql(DUPLICATE_CONFLICTS_SQL, folder),
        )
    assert sorted_ids & {"resent", "reused", "rare"} == {"rare"}
