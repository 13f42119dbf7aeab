"""Tests for table validation and deduplication."""

import pytest
from pyspark.sql.types import StringType

from tests.support import (
    assert_same_rows,
    collect_column,
    is_valid,
    payment,
    read_export,
    collect_rows,
    create_df,
)
from tillwatch.operators.clean import (
    first_copies,
    normalize_amount,
    to_silver,
    validate,
)
from tillwatch.operators.quality import get_rejected_rows
from tillwatch.queries import layers, steps
from tillwatch.schemas import record
from tillwatch.settings import Validation
from tillwatch.sources.archive import ArchiveReader


def test_amount_bounds_are_exclusive(spark):
    amounts = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        -1,
        0,
        0.01,
        9999.99,
        10000,
    ]
    assert collect_column(
        validate(create_df(spark, map(payment, amounts))), "amount"
    ) == [0.01, 9999.99]


def test_currency_is_uppercased_but_not_trimmed(spark):
    bronze_df = create_df(
        spark,
        [payment(currency=code) for code in ("CHF", "chf", " CHF", "EUR", "", None)],
    )
    assert collect_column(validate(bronze_df), "currency") == ["CHF", "CHF"]


def test_transaction_id_and_event_time_are_required_but_user_id_is_nullable(spark):
    rows = [
        payment(transactionId=None),
        payment(time=None),
        payment(transactionId="", userId=None),
    ]
    assert collect_column(validate(create_df(spark, rows)), "transactionId") == [""]


def test_bounds_and_currencies_are_configurable(spark):
    bronze_df = create_df(
        spark,
        [payment(20_000, currency="eur"), payment(5, currency="EUR"), payment(50)],
    )
    assert collect_column(
        validate(bronze_df, Validation(10, 50_000, ("EUR",))), "amount"
    ) == [20_000]
    with pytest.raises(ValueError, match="no amount"):
        Validation(low=5, high=5)


def test_non_numeric_amount_becomes_null(spark):
    df = create_df(
        spark, [{"amount": "12.5"}, {"amount": "twelve"}], record(amount=StringType())
    )
    assert collect_column(normalize_amount(df), "amount") == [None, 12.5]


def test_deduplication_keeps_valid_row_over_invalid_duplicate(spark):
    bronze_df = create_df(
        spark, [payment(-1, transactionId="a"), payment(7, transactionId="a")]
    )
    assert collect_column(to_silver(bronze_df), "amount") == [7]


def test_deduplication_keeps_first_row_intact(spark):
    first_row = payment(9, "10:00", transactionId="a", userId=None, country="US")
    duplicates = [
        payment(1, "10:01", transactionId="a"),
        payment(9, "10:00", transactionId="a"),
        first_row,
    ]
    assert collect_rows(
        first_copies(create_df(spark, duplicates), ["eventTime", "amount", "userId"])
    ) == [first_row]


def test_valid_and_rejected_rows_account_for_all_input(spark, any_dir):
    bronze_df = ArchiveReader(spark, any_dir).bronze()
    assert (
        validate(bronze_df).count() + get_rejected_rows(bronze_df).count()
        == bronze_df.count()
    )
    assert validate(get_rejected_rows(bronze_df)).isEmpty()


@pytest.mark.parametrize("query", [steps.to_silver, layers.silver_clean_stream])
def test_silver_keeps_one_intact_valid_row_per_id_and_is_idempotent(
    spark, any_dir, query
):
    valid_rows_by_id = {}
    for row in filter(is_valid, read_export(any_dir, "bronze_transactions")):
        valid_rows_by_id.setdefault(row["transactionId"], []).append(
            {**row, "currency": "CHF"}
        )
    silver_rows = collect_rows(query(spark, any_dir))
    assert sorted(row["transactionId"] for row in silver_rows) == sorted(
        valid_rows_by_id
    )
    assert all(row in valid_rows_by_id[row["transactionId"]] for row in silver_rows)
    assert_same_rows(
        collect_rows(to_silver(create_df(spark, silver_rows))), silver_rows
    )
