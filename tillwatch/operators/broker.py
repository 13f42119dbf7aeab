"""Monitoring of the raw message feed: malformed bodies, unknown fields, delays, sequence gaps and idle periods."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillwatch.functions.payloads import (
    prevent_pushdown,
    parse_json_object,
    extract_json_fields,
    describe_json_field,
    decode_utf8,
)
from tillwatch.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    add_duration,
    floor_timestamp,
)
from tillwatch.operators.clean import parse_valid_messages
from tillwatch.operators.ingest import to_bronze
from tillwatch.operators.quantiles import percentile, rank_value_counts, count_values
from tillwatch.operators.running import max_before, previous, with_running_aggregates
from tillwatch.operators.skew import materialize_if_needed
from tillwatch.schemas import ARRIVAL_ORDER_COLUMNS, MESSAGE_SCHEMA, record
from tillwatch.settings import (
    WATERMARK_DELAY,
    DEFAULT_VALIDATION,
    WINDOW_DURATION,
    Validation,
)

CANDIDATE_DELAY_MINUTES = (1, 5, 10, 30, 60, 360)

# Fields that become null if ingest cannot parse them, typed as strings to accept any JSON value.
_TYPE_SENSITIVE_FIELDS = record(
    amount=StringType(), isInjectedAnomaly=StringType(), timestamp=StringType()
)


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the messages (batch or streaming) that ingest cannot fully parse, unchanged and with a `reason`.

    Missing fields, unknown fields and values that only fail validation are not parse errors. Only
    the few messages with a null type-sensitive field after ingest are parsed a second time.
    """
    body, raw_fields = F.col("body"), F.col("sent")

    def is_unparseable(raw_field: str, parsed_column: str) -> Column:
        return raw_fields[raw_field].isNotNull() & F.col(parsed_column).isNull()

    reason = (
        F.when(body.isNull() | decode_utf8(body).rlike(r"^[ \t\r\n]*\z"), "empty")
        .when(decode_utf8(body).isNull(), "not_utf8")
        .when(raw_fields.isNull(), "not_object")
        .when(
            is_unparseable("amount", "amount")
            | is_unparseable("isInjectedAnomaly", "isInjectedAnomaly"),
            "wrong_type",
        )
        .when(is_unparseable("timestamp", "eventTime"), "bad_time")
    )
    return (
        to_bronze(messages, keep=messages.columns, fields=_TYPE_SENSITIVE_FIELDS.names)
        .filter(
            F.col("amount").isNull()
            | F.col("isInjectedAnomaly").isNull()
            | F.col("eventTime").isNull()
        )
        .withColumn(
            "sent",
            prevent_pushdown(
                parse_json_object(decode_utf8(body), _TYPE_SENSITIVE_FIELDS)
            ),
        )
        .select(
            *messages.columns, reason.alias("reason"), _body_bytes().alias("bodyBytes")
        )
        .filter(F.col("reason").isNotNull())
    )


def profile_json_fields(
    messages: DataFrame, declared_schema: StructType = MESSAGE_SCHEMA
) -> DataFrame:
    """Profile top-level JSON fields by name and type, with message counts and first and last seen times.

    If an object has duplicate keys, the last value is used. Most messages share a few field
    layouts, so the layouts are aggregated first and only then exploded.
    """
    aggregates = [
        F.sum("messageCount").alias("messageCount"),
        F.min("firstSeen").alias("firstSeen"),
        F.max("lastSeen").alias("lastSeen"),
    ]
    field = describe_json_field(F.col("element"))
    return (
        messages.withColumn(
            "outline", prevent_pushdown(extract_json_fields(decode_utf8("body")))
        )
        .withColumns(
            {
                "messageCount": F.lit(1),
                "firstSeen": F.col("enqueuedTime"),
                "lastSeen": F.col("enqueuedTime"),
            }
        )
        .groupBy("outline")
        .agg(*aggregates)
        .withColumn("backwards", F.reverse("outline"))
        .select("*", F.posexplode("backwards").alias("index", "element"))
        .filter(
            F.array_position("backwards.key", F.col("element.key"))
            == F.col("index") + 1
        )
        .groupBy(field["name"].alias("fieldName"), field["type"].alias("valueType"))
        .agg(*aggregates)
        .withColumn("isDeclared", F.col("fieldName").isin(declared_schema.names))
    )


def compute_arrival_delays(
    messages: DataFrame, late_threshold: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Compute exact event-to-broker delay percentiles per arrival hour. Clock skew can make delays negative."""
    delay, frequency = F.col("delay"), F.col("copies")
    delays = (
        to_bronze(messages, keep=["enqueuedTime"], fields=[])
        .filter(F.col("eventTime").isNotNull())
        .withColumn("hourStart", floor_timestamp("enqueuedTime", HOUR))
        .withColumn("delay", micros_between("eventTime", "enqueuedTime"))
    )
    return (
        rank_value_counts(
            count_values(delays, ["hourStart"], "delay"), ["hourStart"], "delay"
        )
        .groupBy("hourStart")
        .agg(
            F.sum(frequency).alias("messageCount"),
            F.min(delay).alias("minMicros"),
            *[
                percentile("delay", percent).alias(f"p{percent}Micros")
                for percent in (50, 95, 99)
            ],
            F.max(delay).alias("maxMicros"),
            F.sum(
                F.when(delay > to_micros(late_threshold), frequency).otherwise(0)
            ).alias("lateCount"),
            F.sum(F.when(delay < 0, frequency).otherwise(0)).alias("aheadCount"),
        )
    )


def simulate_watermark_drops(
    messages: DataFrame,
    delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES,
    window: timedelta = WINDOW_DURATION,
    validation: Validation = DEFAULT_VALIDATION,
) -> DataFrame:
    """Count the valid rows each watermark delay would drop if the watermark advanced after every message.

    `lateRows` is what deduplication would drop; `closedWindowRows` is what windowed aggregation would drop.
    """
    valid_messages = parse_valid_messages(
        messages, keep=ARRIVAL_ORDER_COLUMNS, validation=validation
    )
    arrivals = materialize_if_needed(
        valid_messages.select(*ARRIVAL_ORDER_COLUMNS, "eventTime")
    )
    lags = with_running_aggregates(
        arrivals, [], ARRIVAL_ORDER_COLUMNS, newest=max_before(F.col("eventTime"))
    ).select(
        micros_between("eventTime", "newest").alias("rowLag"),
        micros_between(
            add_duration(floor_timestamp("eventTime", window), window), "newest"
        ).alias("windowLag"),
    )
    drop_counts = [
        F.struct(
            F.lit(minutes).alias("delayMinutes"),
            F.count("*").alias("rowCount"),
            F.count_if(F.col("rowLag") >= to_micros(minutes * MINUTE)).alias(
                "lateRows"
            ),
            F.count_if(F.col("windowLag") >= to_micros(minutes * MINUTE)).alias(
                "closedWindowRows"
            ),
        )
        for minutes in delay_minutes
    ]
    return lags.agg(F.array(drop_counts).alias("losses")).select(F.inline("losses"))


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Compute message volume, missing sequence numbers and the longest idle period per broker partition and hour."""
    message_sizes = messages.select(
        *ARRIVAL_ORDER_COLUMNS, _body_bytes().alias("bodyBytes")
    )
    sequence_number = F.col("sequenceNumber")
    enqueued_time = F.col("enqueuedTime")
    return (
        with_running_aggregates(
            message_sizes,
            ["partitionId"],
            ["sequenceNumber"],
            numberBefore=previous(sequence_number),
            timeBefore=previous(enqueued_time),
        )
        .groupBy(
            "partitionId", floor_timestamp("enqueuedTime", HOUR).alias("hourStart")
        )
        .agg(
            F.count("*").alias("messageCount"),
            F.sum("bodyBytes").alias("bodyBytes"),
            F.sum(
                F.coalesce(sequence_number - F.col("numberBefore") - 1, F.lit(0))
            ).alias("missingNumbers"),
            F.max(micros_between("timeBefore", enqueued_time)).alias(
                "longestSilenceMicros"
            ),
        )
    )


def _body_bytes() -> Column:
    return F.coalesce(F.octet_length("body"), F.lit(0)).cast("long")
