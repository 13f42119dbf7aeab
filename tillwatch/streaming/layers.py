"""Streaming jobs that populate the Bronze, Silver and Gold tables, each with its own checkpoint."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.clean import (
    WATERMARK_COLUMN,
    REQUIRED_FIELDS,
    to_silver,
    validate,
    with_watermark,
)
from tillwatch.operators.detect import detect_anomalies, compute_user_window_stats
from tillwatch.operators.ingest import to_bronze
from tillwatch.schemas import ARRIVAL_ORDER_COLUMNS, PAYMENT_SCHEMA
from tillwatch.session import get_unset_defaults, temporary_settings
from tillwatch.settings import (
    WATERMARK_DELAY,
    DEFAULT_RULES,
    DEFAULT_VALIDATION,
    WINDOW_DURATION,
    Rules,
    Validation,
)
from tillwatch.sources import files
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import cached
from tillwatch.streaming.batches import (
    BatchStateStore,
    append_batch_once,
    is_at_or_before_watermark,
    get_max_time_micros,
)
from tillwatch.streaming.health import observe_input_rows
from tillwatch.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_stream,
    for_each_batch,
)

# Repairs and reports query Silver for its latest windows. Spark's default timestamp encoding has no
# column statistics, so each of those queries would also scan all older batches.
_TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


def start_bronze(
    messages_df: DataFrame,
    lake: Lake,
    envelope_columns: Sequence[str] = (),
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Parse every message into Bronze, retaining the given `envelope_columns`."""
    return append_stream(to_bronze(messages_df, envelope_columns), lake.bronze, trigger)


def start_silver(
    bronze_df: DataFrame,
    lake: Lake,
    validation: Validation = DEFAULT_VALIDATION,
    delay: timedelta = WATERMARK_DELAY,
    bounded: bool = False,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append one valid, on-time row per payment to Silver. Within a batch, an arbitrary duplicate is kept."""
    payments_df = to_silver(
        bronze_df.select(PAYMENT_SCHEMA.names), validation, delay, bounded
    )
    return append_stream(payments_df.drop(WATERMARK_COLUMN), lake.silver, trigger)


def start_silver_by_arrival(
    bronze_df: DataFrame,
    lake: Lake,
    validation: Validation = DEFAULT_VALIDATION,
    delay: timedelta = WATERMARK_DELAY,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Like `start_silver`, but keep the duplicate that reached the broker first, so reruns are deterministic.

    `bronze_df` must include the broker position. The streaming state holds only IDs and determines which
    are new; their duplicates are then compared within the batch.
    """
    files.create_directory(bronze_df.sparkSession, lake.silver.path)
    new_ids_df = to_silver(
        bronze_df.select(*REQUIRED_FIELDS, "currency"), validation, delay
    ).select("transactionId")
    valid_df = validate(observe_input_rows(bronze_df), validation)
    event_time_state = BatchStateStore(lake.table("silver", "transactions_clock"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        is_late = is_at_or_before_watermark(
            "eventTime", event_time_state.newest(spark, batch_id - 1), delay
        )
        with cached(_get_first_arrivals(batch_df, is_late)) as first_arrivals_df:
            max_event_time = get_max_time_micros(first_arrivals_df, "newestTime")
            if max_event_time is not None:
                append_batch_once(
                    first_arrivals_df.filter("isNew").select(
                        "transactionId", "first.*"
                    ),
                    lake.silver,
                    batch_id,
                )
        event_time_state.leave(spark, batch_id, max_event_time)

    combined_df = valid_df.unionByName(new_ids_df, allowMissingColumns=True)
    with temporary_settings(
        bronze_df.sparkSession,
        get_unset_defaults(bronze_df.sparkSession, _TIMESTAMP_PUSHDOWN_SETTINGS),
    ):
        return for_each_batch(combined_df, write_batch, lake.silver.checkpoint, trigger)


def start_alerts(
    silver_df: DataFrame,
    lake: Lake,
    rules: Rules = DEFAULT_RULES,
    delay: timedelta = WATERMARK_DELAY,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append each anomalous user window to the alert table once it has closed."""
    return append_stream(
        detect_anomalies(silver_df, rules, delay), lake.alerts, trigger
    )


def start_aggregates(
    silver_df: DataFrame,
    lake: Lake,
    window: timedelta = WINDOW_DURATION,
    delay: timedelta = WATERMARK_DELAY,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append the mean amount and payment count of each user window once it has closed."""
    return append_stream(
        compute_user_window_stats(with_watermark(silver_df, delay), window),
        lake.aggregates,
        trigger,
    )


def _get_first_arrivals(batch_df: DataFrame, is_late: Column) -> DataFrame:
    """Return each ID's `first` on-time record, its maximum event time, and whether an ID-only row marks it as new."""
    payload = F.struct(
        *[name for name in PAYMENT_SCHEMA.names if name != "transactionId"]
    )
    sort_key = F.when(
        F.isnotnull("eventTime"), F.struct(is_late, *ARRIVAL_ORDER_COLUMNS)
    )
    return batch_df.groupBy("transactionId").agg(
        F.min_by(payload, sort_key).alias("first"),
        F.max("eventTime").alias("newestTime"),
        F.bool_or(F.isnull("eventTime")).alias("isNew"),
    )
