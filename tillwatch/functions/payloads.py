"""Message payload parsing. Malformed input yields null and never raises."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from tillwatch.schemas import record

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
_CORRUPT_RECORD_SCHEMA = record(_error=StringType())

# Producers cannot predict this value, so a payload cannot forge the end of its envelope.
_END_SENTINEL = secrets.token_hex(8)

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+")'

# JSON value types by first character, after every string has been prefixed with "s".
_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

_DATE_HOUR_MINUTE_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def decode_utf8(payload: Column | str) -> Column:
    """Decode `payload` to a string, or return null if it is not valid UTF-8."""
    return F.try_validate_utf8(
        (F.col(payload) if isinstance(payload, str) else payload).cast("string")
    )


def parse_json_object(text: Column, schema: DataType) -> Column:
    """Parse `text` as a struct or map; return null unless it is exactly one well-formed JSON object.

    A type mismatch nulls only the affected field. `from_json` ignores trailing content after the
    first object, so the text is wrapped in an envelope that must parse intact. Its error recovery
    can also skip invalid syntax, so the few records that report an error are parsed again.
    """
    envelope_schema = record(
        _CORRUPT_RECORD_SCHEMA, items=ArrayType(schema), frameEnd=StringType()
    )
    prefix = F.lit('{"items":[')
    suffix = F.lit(f'],"frameEnd":"{_END_SENTINEL}"}}')
    envelope = F.from_json(
        F.concat(prefix, text, suffix), envelope_schema, _STRICT_JSON_OPTIONS
    )

    def unwrap_envelope(parsed: Column) -> Column:
        is_well_formed = (
            parsed["_error"].isNull()
            | F.from_json(text, _CORRUPT_RECORD_SCHEMA, _STRICT_JSON_OPTIONS)[
                "_error"
            ].isNull()
        )
        is_intact = (parsed["frameEnd"] == _END_SENTINEL) & (
            F.size(parsed["items"]) == 1
        )
        return F.when(is_intact & is_well_formed, F.get(parsed["items"], 0))

    return F.get(F.transform(F.array(envelope), unwrap_envelope), 0)


def extract_json_fields(text: Column) -> Column:
    """Return an array of each top-level field's name and the first character of its value.

    The result is null unless `text` is exactly one JSON object. The string "1" and the number 1
    are identical when parsed as strings, so every string is first prefixed with "s".
    `describe_json_field` converts an entry to the field's `name` and JSON `type`.
    """
    prefixed_fields = parse_json_object(
        F.regexp_replace(text, _JSON_STRING, '"s$1'),
        MapType(StringType(), StringType()),
    )
    return F.map_entries(
        F.transform_values(prefixed_fields, lambda _, value: F.substring(value, 1, 1))
    )


def describe_json_field(entry: Column) -> Column:
    """Return the `name` and `type` (string, number, boolean, object, array or null) of an `extract_json_fields` entry."""
    json_type = F.when(entry["value"].isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(entry["value"] == first_char, type_name)
    return F.struct(
        F.substr(entry["key"], F.lit(2)).alias("name"),
        json_type.otherwise("number").alias("type"),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Invalid values yield null.

    Spark's cast also accepts a bare year, date or time of day, and defaults to the session
    time zone, so the string is validated and normalized first.
    """
    with_seconds = F.regexp_replace(
        text, rf"({_DATE_HOUR_MINUTE_PATTERN})(?!:)", "$1:00"
    )
    normalized = (
        F.when(
            text.rlike(
                rf"{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?\z"),
            F.concat(with_seconds, F.lit("Z")),
        )
        .when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
            with_seconds,
        )
    )
    return normalized.try_cast("timestamp_ltz")


def prevent_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression for use in a `select` so that later filters are not pushed through it.

    The optimizer inlines a column's expression into every filter on that column, but not across
    a generator. This avoids reparsing the payload for each validation check.
    """
    return F.explode(F.array(expr))
