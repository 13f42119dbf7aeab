"""Unsupervised scoring of payments by the rarity of their attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.codes import normalize_channel, normalize_country, is_non_empty
from tillwatch.functions.times import utc_hour
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.skew import materialize_if_needed

_CONTEXT_KEYS = ["band", "place", "route"]
_TIMING_KEYS = ["route", "hour"]
_CONTEXT_HOUR_KEYS = [*_CONTEXT_KEYS, "hour"]
_USER_DEVICE_KEYS = ["userId", "deviceId"]


def compute_rarity_scores(silver: DataFrame) -> DataFrame:
    """Score each payment by its surprisal in bits: -log2 of the relative frequency of its attributes.

    `score` is the sum of three components, which explain why a payment is unusual: `contextBits` for the
    combination of amount band, country and channel, `hourBits` for the hour of day given the channel,
    and `deviceBits` for the device given the user (0 if either is unknown).
    """
    payments = silver.withColumns(
        {
            "band": F.floor(F.log("amount")),
            "place": normalize_country(),
            "route": normalize_channel(),
            "hour": utc_hour("eventTime"),
        }
    )
    context_counts = _count_payments(payments, _CONTEXT_HOUR_KEYS)
    context_scores = _compute_surprisal(
        context_counts, _CONTEXT_KEYS, [], "contextBits"
    )
    hour_scores = _compute_surprisal(
        context_counts, _TIMING_KEYS, ["route"], "hourBits"
    )
    context_hour_scores = lookup_join(
        lookup_join(context_counts, context_scores, _CONTEXT_KEYS, _CONTEXT_HOUR_KEYS),
        hour_scores,
        _TIMING_KEYS,
        _CONTEXT_HOUR_KEYS,
    )
    device_counts = _count_payments(
        payments.filter(is_non_empty("userId") & is_non_empty("deviceId")),
        _USER_DEVICE_KEYS,
    )
    device_scores = _compute_surprisal(
        device_counts, _USER_DEVICE_KEYS, ["userId"], "deviceBits"
    )

    score_columns = ["contextBits", "hourBits", "deviceBits"]
    return (
        payments.transform(
            lookup_join,
            materialize_if_needed(context_hour_scores.drop("payments")),
            _CONTEXT_HOUR_KEYS,
            ["transactionId"],
            "left",
        )
        .transform(
            lookup_join,
            materialize_if_needed(device_scores),
            _USER_DEVICE_KEYS,
            ["transactionId"],
            "left",
        )
        .fillna({"deviceBits": 0.0})
        .select(
            "transactionId",
            "userId",
            "eventTime",
            "amount",
            "country",
            "channel",
            "deviceId",
            *score_columns
        )
        .withColumn("score", sum(map(F.col, score_columns)))
    )


def _count_payments(payments: DataFrame, keys: list[str]) -> DataFrame:
    return materialize_if_needed(
        payments.groupBy(*keys).agg(F.count("*").alias("payments"))
    )


def _compute_surprisal(
    counts: DataFrame, keys: list[str], condition_keys: list[str], output_column: str
) -> DataFrame:
    """Compute -log2 P(`keys` | `condition_keys`) from payment counts, for each distinct value of `keys`."""
    key_counts = counts.groupBy(*keys).agg(F.sum("payments").alias("cases"))
    totals = counts.groupBy(*condition_keys).agg(F.sum("payments").alias("total"))
    with_totals = (
        lookup_join(key_counts, totals, condition_keys, keys)
        if condition_keys
        else key_counts.withColumn("total", totals.scalar())
    )
    return with_totals.select(
        *keys, F.log2(F.col("total") / F.col("cases")).alias(output_column)
    )
