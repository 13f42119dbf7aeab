"""Tests for message body parsing. The malformed bodies are synthetic test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StringType

from tests.awkward import MALFORMED_BODIES
from tests.support import (
    assert_same_rows,
    at,
    message,
    payment,
    read_export,
    collect_rows,
    create_df,
)
from tillwatch.operators.broker import dead_letters, profile_json_fields
from tillwatch.operators.ingest import encode_messages, to_bronze, with_event_time
from tillwatch.queries.layers import republish_messages
from tillwatch.schemas import ENVELOPE_SCHEMA, MESSAGE_SCHEMA, PAYMENT_SCHEMA, record
from tillwatch.session import temporary_settings
from tillwatch.sources.messages import to_envelope

NON_STANDARD_JSON = [
    "{'transactionId': 'single quotes'}",
    '{"transactionId": "a", "amount": NaN}',
    '{"transactionId": "a",}',
    '{"transactionId": "a"},{"transactionId": "b"}',
    '{"amount": 1, "transactionId": "\\q}',
]


def create_messages_df(spark, *bodies):
    return create_df(spark, map(message, bodies), ENVELOPE_SCHEMA)


def drop_null_fields(row):
    return {name: value for name, value in row.items() if value is not None}


def test_malformed_body_parses_to_all_null_row(spark):
    bodies = MALFORMED_BODIES + NON_STANDARD_JSON
    assert collect_rows(to_bronze(create_messages_df(spark, *bodies))) == [
        dict.fromkeys(PAYMENT_SCHEMA.names)
    ] * len(bodies)


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ('{"userId": "u", "amount": "12.5"}', {"userId": "u"}),
        ('{"amount": "NaN", "userId": "u"}', {"userId": "u"}),
        (
            '{"amount": {"userId": "inner"}, "isInjectedAnomaly": 1, "country": " ch"}',
            {"country": " ch"},
        ),
        ('{"amount": 5, "unknown": [1, {"amount": 6}]}', {"amount": 5.0}),
        ('{"merchantId": 42, "userID": "wrong case"}', {"merchantId": "42"}),
        ('\n {\n"userId": "first", "userId": "last"\n}\r\n', {"userId": "last"}),
    ],
)
def test_invalid_field_does_not_affect_other_fields(spark, body, expected):
    (row,) = collect_rows(to_bronze(create_messages_df(spark, body)))
    assert drop_null_fields(row) == expected


@pytest.mark.parametrize(
    ("zone", "ansi"), [("UTC", "true"), ("America/St_Johns", "false")]
)
def test_event_time_parses_iso_8601_regardless_of_session_settings(spark, zone, ansi):
    valid = {
        "2025-03-03T11:00:00.123456+01:00": at("10:00:00.123456"),
        "2025-03-03T10:00:00Z": at("10:00"),
        "2025-03-03 10:00:00.5": at("10:00:00.5"),
        "2025-03-03T05:00:00-0500": at("10:00"),
        "2025-03-03T10:00": at("10:00"),
        "2025-03-03T12:00+02": at("10:00"),
        "2025-03-03T10:00:00.123456789Z": at("10:00:00.123456"),
    }
    malformed = [
        None,
        "",
        "oops",
        "now",
        "2025",
        "2025-03-03",
        "10:00:00",
        "1739781000000",
        "17.02.2025 09:41",
    ]
    out_of_range = [
        "2025-02-30T08:15:00Z",
        "2025-02-11T25:61:00Z",
        "2025-03-03T10:00:00+25:00",
    ]
    expected = valid | dict.fromkeys(malformed + out_of_range)
    raw_df = create_df(
        spark,
        [{"timestamp": text} for text in expected],
        record(timestamp=StringType()),
    )
    with temporary_settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        assert {
            row["timestamp"]: row["eventTime"]
            for row in collect_rows(with_event_time(raw_df))
        } == expected


def test_parses_only_requested_fields(spark):
    bronze = to_bronze(
        create_messages_df(spark, payment(7)), keep=["partitionId"], fields=["amount"]
    )
    assert bronze.columns == ["amount", "timestamp", "eventTime", "partitionId"]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.builds(
            payment,
            amount=st.none() | st.floats(allow_nan=False, allow_infinity=False),
            userId=st.none() | st.text(),
            country=st.none() | st.text(),
            isInjectedAnomaly=st.none() | st.booleans(),
        ),
        max_size=30,
    )
)
def test_encode_parse_round_trip_preserves_payments(spark, payments):
    assert (
        collect_rows(to_bronze(encode_messages(create_df(spark, payments)))) == payments
    )


def test_republished_messages_are_single_line_and_match_silver(spark, any_dir):
    published = collect_rows(republish_messages(spark, any_dir))
    bodies = [row.pop("body") for row in published]
    assert not any("\n" in body or "eventTime" in body for body in bodies)
    silver = read_export(any_dir, "silver_transactions")
    assert_same_rows(
        published,
        [{name: row[name] for name in MESSAGE_SCHEMA.names} for row in silver],
    )


def test_dead_letters_preserve_raw_body_and_report_first_failure_reason(spark):
    expected_reasons = {
        None: "empty",
        b" \t\r\n": "empty",
        b"\xff{}": "not_utf8",
        b'{"amount": 1} {': "not_object",
        b'{"amount": "1", "timestamp": "soon"}': "wrong_type",
        b'{"isInjectedAnomaly": 0}': "wrong_type",
        b'{"timestamp": 1739781000}': "bad_time",
    }
    valid_bodies = [
        b"{}",
        b'{"amount": null, "timestamp": null}',
        b'{"Amount": "1", "currency": "EUR"}',
    ]
    dead_letter_rows = collect_rows(
        dead_letters(create_messages_df(spark, *expected_reasons, *valid_bodies))
    )
    assert {row["body"]: row["reason"] for row in dead_letter_rows} == expected_reasons


def test_field_profile_counts_last_value_of_each_top_level_key(spark):
    bodies = [
        '{"a": 1, "b": {"inner": 1}, "a": "x", "c": null}',
        '{"a": 1e400, "b": [], "A": true}',
        "[1]",
    ]
    field_profile = collect_rows(
        profile_json_fields(create_messages_df(spark, *bodies))
    )
    assert sorted(
        (row["fieldName"], row["valueType"], row["messageCount"])
        for row in field_profile
    ) == [
        ("A", "boolean", 1),
        ("a", "number", 1),
        ("a", "string", 1),
        ("b", "array", 1),
        ("b", "object", 1),
        ("c", "null", 1),
    ]


def test_connector_columns_map_to_envelope_schema(spark):
    columns = [
        "x'7b7d' AS value",
        "'t' AS topic",
        "1 AS partition",
        "9L AS offset",
        "current_timestamp() AS timestamp",
    ]
    assert (
        to_envelope(spark.range(1).selectExpr(*columns)).schema.simpleString()
        == ENVELOPE_SCHEMA.simpleString()
    )
    with pytest.raises(ValueError, match="no column 'body'"):
        to_envelope(spark.range(1))
