"""Measure alert latency until the window closes, and each user's spending during that delay."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.rules import amount_aggregates
from tillwatch.functions.times import micros_between, add_duration, floor_timestamp
from tillwatch.operators.detect import (
    aggregate_windows,
    flag_anomalies,
    filter_anomalies,
)
from tillwatch.operators.joins import join_on_keys, lookup_join
from tillwatch.operators.running import (
    min_before,
    with_running_aggregates,
    cumulative_sum,
)
from tillwatch.operators.skew import materialize_if_needed
from tillwatch.settings import WATERMARK_DELAY, DEFAULT_RULES, Rules
from tillwatch.sources.scratch import materialize

_ALERT_KEYS = ["windowStart", "userId"]
# Use decimals to avoid floating-point error when subtracting running totals.
_EXACT_DECIMAL_TYPE = "decimal(26, 14)"


def compute_alert_latencies(
    payments: DataFrame,
    rules: Rules = DEFAULT_RULES,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Compute the detection latency of each alert. `payments` must include `enqueuedTime` and is scanned several times.

    `closedAt` is the earliest arrival of any payment that advances the watermark past the window. Latency
    runs from the window's largest payment, at `peakTime`, to `closedAt`, and exposure is everything the
    user paid in that interval. `lateCount` counts the window's payments that arrived after `closedAt`.
    The metrics are null while the window is still open.
    """
    peak_time = F.min_by("eventTime", F.struct(-F.col("amount"), "eventTime")).alias(
        "peakTime"
    )
    windows = aggregate_windows(
        payments, rules.window, ["userId"], *amount_aggregates(), peak_time
    )
    alert_windows = materialize(
        filter_anomalies(flag_anomalies(windows, rules)).select(
            *_ALERT_KEYS, "windowEnd", "peakTime"
        )
    )
    close_times = _compute_window_close_times(
        payments, alert_windows, rules.window, delay
    )
    alerts = materialize(
        lookup_join(alert_windows, close_times, ["windowEnd"], ["userId"]).drop(
            "windowEnd"
        )
    )

    windowed_payments = payments.withColumn(
        "windowStart", floor_timestamp("eventTime", rules.window)
    )
    late_payments = lookup_join(
        windowed_payments, alerts, _ALERT_KEYS, ["transactionId"]
    ).filter("enqueuedTime > closedAt")
    late_counts = late_payments.groupBy(_ALERT_KEYS).agg(
        F.count("*").alias("lateCount")
    )
    metrics = join_on_keys(
        join_on_keys(alerts, late_counts, _ALERT_KEYS, "left"),
        _compute_exposure(payments, alerts),
        _ALERT_KEYS,
        "left",
    )

    def metric_if_closed(name: str) -> Column:
        return F.when(F.isnotnull("closedAt"), F.coalesce(name, F.lit(0))).alias(name)

    latency = micros_between("peakTime", "closedAt").alias("latencyMicros")
    return metrics.select(
        *alerts.columns,
        latency,
        *map(metric_if_closed, ("lateCount", "exposedCount", "exposedAmount"))
    )


def _compute_window_close_times(
    payments: DataFrame, alerts: DataFrame, window: timedelta, delay: timedelta
) -> DataFrame:
    """Compute `closedAt` as a running minimum by descending `windowEnd`, since closing a window closes all earlier ones."""
    close_events = payments.select(
        floor_timestamp(add_duration("eventTime", -delay), window).alias("windowEnd"),
        "enqueuedTime",
    )
    by_window_end = close_events.unionByName(
        alerts.select("windowEnd"), allowMissingColumns=True
    ).groupBy("windowEnd")
    arrivals = by_window_end.agg(F.min("enqueuedTime").alias("first")).withColumn(
        "age", -F.unix_micros("windowEnd")
    )
    running_mins = with_running_aggregates(
        materialize_if_needed(arrivals), [], ["age"], later=min_before(F.col("first"))
    )
    return running_mins.select("windowEnd", F.least("first", "later").alias("closedAt"))


def _compute_exposure(payments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute exposure as the difference between the user's running totals at `closedAt` and at `peakTime`."""
    boundaries = alerts.filter("closedAt > peakTime").select(
        *_ALERT_KEYS, F.explode(F.array("peakTime", "closedAt")).alias("at")
    )
    amounts = payments.select(
        "userId",
        F.col("eventTime").alias("at"),
        F.col("amount").cast(_EXACT_DECIMAL_TYPE),
        "transactionId",
    )
    running_totals = with_running_aggregates(
        amounts.unionByName(boundaries, allowMissingColumns=True),
        ["userId"],
        ["at", "windowStart", "transactionId"],
        count=cumulative_sum(F.isnotnull("amount").cast("int")),
        total=cumulative_sum(F.col("amount")),
    )
    exposed_count, exposed_amount = (
        F.max(name) - F.min(name) for name in ("count", "total")
    )
    by_alert = running_totals.filter(F.isnotnull("windowStart")).groupBy(_ALERT_KEYS)
    return by_alert.agg(
        exposed_count.alias("exposedCount"),
        exposed_amount.cast("double").alias("exposedAmount"),
    )
