"""Detect anomalies in Silver payments by aggregating over time windows and applying the rules.

All operators support batch and streaming DataFrames. A stream emits each window once, after the
watermark passes the window end. Every grouping is partially aggregated before the shuffle,
so a high-volume user does not cause skew.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.rules import amount_aggregates, sigma_rule, threshold_rule
from tillwatch.functions.times import (
    MINUTE,
    format_interval,
    add_duration,
    floor_timestamp,
)
from tillwatch.operators.clean import (
    WATERMARK_COLUMN,
    WATERMARK_OFFSET,
    require_fields,
    with_watermark,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.skew import is_small, materialize_if_needed
from tillwatch.settings import WATERMARK_DELAY, DEFAULT_RULES, WINDOW_DURATION, Rules

SESSION_GAP = timedelta(minutes=10)

# Maps each entity type to its ID column.
ENTITY_COLUMNS = {"user": "userId", "merchant": "merchantId", "device": "deviceId"}


def time_window(
    payments: DataFrame,
    duration: timedelta = WINDOW_DURATION,
    slide: timedelta | None = None,
) -> Column:
    """Return the epoch-aligned window `[start, end)` containing a payment, as a struct named `window`.

    Windows are tumbling unless `slide` is set. On a stream from `with_watermark`, the bounds are
    shifted by the watermark column's offset, which `flatten_window` removes.
    """
    time_col, offset = _resolve_time_column(payments)
    slide = slide or duration
    return F.window(
        time_col,
        format_interval(duration),
        format_interval(slide),
        format_interval(offset % slide),
    )


def flatten_window(df: DataFrame, payments: DataFrame | None = None) -> DataFrame:
    """Flatten a `window` struct built over `payments` into `windowStart` and `windowEnd`; a no-op if it is absent."""
    if "window" not in df.columns:
        return df
    start, end = _window_bounds("window", df if payments is None else payments)
    return df.select(
        start.alias("windowStart"), end.alias("windowEnd"), *df.drop("window").columns
    )


def aggregate_windows(
    payments: DataFrame, window: timedelta, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `aggregates` per tumbling window and key. Null keys form their own group."""
    return flatten_window(
        payments.groupBy(time_window(payments, window), *keys).agg(*aggregates),
        payments,
    )


def compute_user_window_stats(
    payments: DataFrame, window: timedelta = WINDOW_DURATION, key: str = "userId"
) -> DataFrame:
    """Compute the mean amount and payment count per window and key."""
    return aggregate_windows(
        payments,
        window,
        [key],
        F.avg("amount").alias("avgAmount"),
        F.count("*").alias("txCount"),
    )


def compute_user_window_profile(
    payments: DataFrame, window: timedelta = WINDOW_DURATION, key: str = "userId"
) -> DataFrame:
    """Compute the payment count and the mean, standard deviation and maximum amount per window and key."""
    return aggregate_windows(payments, window, [key], *amount_aggregates())


def flag_anomalies(
    profiles: DataFrame,
    rules: Rules = DEFAULT_RULES,
    extra_rules: Sequence[Column] = (),
) -> DataFrame:
    """Add `isAnomaly`: true if any rule fires, false if all rules are false, and null otherwise."""
    conditions = [
        sigma_rule(rules.sigma_factor),
        threshold_rule(rules.amount_limit),
        *extra_rules,
    ]
    return profiles.withColumn("isAnomaly", reduce(or_, conditions))


def filter_anomalies(flagged: DataFrame) -> DataFrame:
    """Return the rows where `isAnomaly` is true."""
    return flagged.filter(F.col("isAnomaly"))


def detect_anomalies(
    silver: DataFrame,
    rules: Rules = DEFAULT_RULES,
    delay: timedelta | None = WATERMARK_DELAY,
) -> DataFrame:
    """Return one alert for each user and window that triggers a rule."""
    profiles = compute_user_window_profile(with_watermark(silver, delay), rules.window)
    return filter_anomalies(flag_anomalies(profiles, rules))


def evaluate_rules(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return every user window, anomalous or not, with each rule's result and the combined flag."""
    rule_hits = {
        "sigmaHit": sigma_rule(rules.sigma_factor),
        "thresholdHit": threshold_rule(rules.amount_limit),
    }
    return flag_anomalies(
        compute_user_window_profile(silver, rules.window).withColumns(rule_hits), rules
    )


def detect_sliding_alerts(
    silver: DataFrame, rules: Rules = DEFAULT_RULES, slide: timedelta = MINUTE
) -> DataFrame:
    """Return alerts for sliding windows starting every `slide`, to catch bursts that cross a window boundary."""
    if not silver.isStreaming and not is_small(silver):
        silver = _prefilter_alert_candidates(silver, rules)
    window = time_window(silver, rules.window, slide)
    profiles = flatten_window(
        silver.groupBy(window, "userId").agg(*amount_aggregates()), silver
    )
    return filter_anomalies(flag_anomalies(profiles, rules)).drop("isAnomaly")


def detect_entity_alerts(
    silver: DataFrame,
    entities: Sequence[str] = ("merchant", "device"),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return alerts per merchant or device, to catch anomalies spread across several users."""
    id_cols = [F.col(ENTITY_COLUMNS[entity]).alias(entity) for entity in entities]
    entity_payments = require_fields(
        silver.unpivot(["eventTime", "amount"], id_cols, "entityType", "entityId"),
        ["entityId"],
    )
    profiles = aggregate_windows(
        entity_payments, rules.window, ["entityType", "entityId"], *amount_aggregates()
    )
    alerts = filter_anomalies(flag_anomalies(profiles, rules))
    return alerts.select(
        "entityType",
        "entityId",
        "windowStart",
        "avgAmount",
        "stdAmount",
        "maxAmount",
        "txCount",
    )


def activity_trend(
    silver: DataFrame,
    rules: Rules = DEFAULT_RULES,
    delay: timedelta | None = WATERMARK_DELAY,
) -> DataFrame:
    """Count payments, active users and alerts per window, and compute the share of active users with an alert."""
    payments = with_watermark(silver, delay)
    profiles = payments.groupBy(time_window(payments, rules.window), "userId").agg(
        *amount_aggregates()
    )
    totals = (
        flag_anomalies(profiles, rules)
        .groupBy("window")
        .agg(
            F.sum("txCount").alias("txCount"),
            F.count("*").alias("activeUsers"),
            F.count_if("isAnomaly").alias("anomalyCount"),
        )
    )
    alert_rate = F.col("anomalyCount") / F.col("activeUsers")
    return (
        flatten_window(totals, payments)
        .drop("windowEnd")
        .withColumn("alertRate", alert_rate)
    )


def payment_sessions(
    silver: DataFrame,
    gap: timedelta = SESSION_GAP,
    rules: Rules = DEFAULT_RULES,
    delay: timedelta | None = WATERMARK_DELAY,
) -> DataFrame:
    """Group each user's payments at most `gap` apart into sessions and apply the rules to each session."""
    payments = with_watermark(silver, delay)
    session = F.session_window(_resolve_time_column(payments)[0], format_interval(gap))
    sessions = payments.groupBy("userId", session).agg(
        *amount_aggregates(), F.sum("amount").alias("totalAmount")
    )
    start, end = _window_bounds("session_window", payments)
    return flag_anomalies(sessions, rules).select(
        "userId",
        start.alias("sessionStart"),
        end.alias("sessionEnd"),
        "txCount",
        "totalAmount",
        "maxAmount",
        F.col("isAnomaly").eqNullSafe(True).alias("isAnomaly"),
    )


def _resolve_time_column(payments: DataFrame) -> tuple[str, timedelta]:
    """Return the time column used for windowing and its offset ahead of `eventTime`."""
    return (
        (WATERMARK_COLUMN, WATERMARK_OFFSET)
        if WATERMARK_COLUMN in payments.columns
        else ("eventTime", timedelta(0))
    )


def _window_bounds(window_col: str, payments: DataFrame) -> list[Column]:
    _, offset = _resolve_time_column(payments)
    return [
        add_duration(bound, -offset) if offset else bound
        for bound in (F.col(window_col)["start"], F.col(window_col)["end"])
    ]


def _prefilter_alert_candidates(silver: DataFrame, rules: Rules) -> DataFrame:
    """Keep all payments of sliding windows that could alert, to avoid expanding the rest into overlapping windows.

    A sliding window lies within two adjacent tumbling windows. It can only alert if one of them
    has an amount over the limit, or at least half the payments that the sigma rule requires.
    """
    join_keys = ["windowStart", "userId"]
    has_enough_payments = 2 * F.col("txCount") >= rules.sigma_min_payments
    candidates = compute_user_window_profile(silver, rules.window).filter(
        threshold_rule(rules.amount_limit) | has_enough_payments
    )
    nearby_starts = F.array(
        [add_duration("windowStart", step * rules.window) for step in (-1, 0, 1)]
    )
    nearby_windows = materialize_if_needed(
        candidates.select(F.explode(nearby_starts).alias("windowStart"), "userId")
    )
    payments = silver.withColumn(
        "windowStart", floor_timestamp("eventTime", rules.window)
    )
    return lookup_join(
        payments, nearby_windows, join_keys, ["transactionId"], "left_semi"
    )
