"""Parse raw message bodies into typed Bronze rows and serialize them back. Supports batch and streaming."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.functions.payloads import (
    prevent_pushdown,
    parse_iso_timestamp,
    parse_json_object,
    decode_utf8,
)
from tillwatch.schemas import MESSAGE_SCHEMA, select_fields


def decode_body(
    messages: DataFrame, body_col: str = "body", keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns and decode the body into `json`, which is null for invalid UTF-8."""
    return messages.select(*keep, decode_utf8(body_col).alias("json"))


def parse_messages(
    decoded: DataFrame, schema: StructType = MESSAGE_SCHEMA
) -> DataFrame:
    """Replace `json` with its parsed fields. Malformed records are kept, with null in every parsed field."""
    passthrough_cols = [name for name in decoded.columns if name != "json"]
    parsed = decoded.select(
        *passthrough_cols,
        prevent_pushdown(parse_json_object(F.col("json"), schema)).alias("message")
    )
    return parsed.select("message.*", *passthrough_cols)


def with_event_time(df: DataFrame, source_col: str = "timestamp") -> DataFrame:
    """Add `eventTime`, parsed from the ISO-8601 string in `source_col`, or null if it is invalid."""
    return df.withColumn(
        "eventTime", prevent_pushdown(parse_iso_timestamp(F.col(source_col)))
    )


def to_bronze(
    messages: DataFrame, keep: Sequence[str] = (), fields: Collection[str] | None = None
) -> DataFrame:
    """Parse each message into a Bronze row, appending the envelope columns named in `keep`.

    Pass `fields` to skip parsing the ones a job does not need. The timestamp is always parsed.
    """
    schema = (
        MESSAGE_SCHEMA
        if fields is None
        else select_fields(MESSAGE_SCHEMA, [*fields, "timestamp"])
    )
    parsed = with_event_time(parse_messages(decode_body(messages, keep=keep), schema))
    return parsed.select(*schema.names, "eventTime", *keep)


def encode_messages(payments: DataFrame) -> DataFrame:
    """Serialize each payment to a single-line UTF-8 JSON `body` that round-trips losslessly through `to_bronze`."""
    return payments.select(
        F.to_json(F.struct(*MESSAGE_SCHEMA.names)).cast("binary").alias("body")
    )
