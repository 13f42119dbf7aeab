"""Per-user spending profiles, built from partial aggregates over consecutive time ranges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from tillwatch.operators.clean import require_fields
from tillwatch.operators.patterns import PAYMENT_ORDER
from tillwatch.operators.running import (
    with_running_aggregates,
    total_sum,
    cumulative_sum,
)
from tillwatch.operators.skew import sort_prefix
from tillwatch.schemas import record

# `weighted` is the exponential moving average (EMA) over the summary's time range, seeded with zero.
SUMMARY_SCHEMA = record(
    userId=StringType(),
    payments=LongType(),
    total=DoubleType(),
    largest=DoubleType(),
    firstAmount=DoubleType(),
    lastTime=TimestampType(),
    lastDeviceId=StringType(),
    weighted=DoubleType(),
)

# Weight of the latest payment in the EMA.
SMOOTHING_FACTOR = 0.1


def summarise_payments(
    payments: DataFrame, smoothing: float = SMOOTHING_FACTOR
) -> DataFrame:
    """Return one summary per non-null user. EMA weights depend only on the number of later payments, so a sum suffices."""
    amount = F.col("amount")
    row_number = F.col("place")
    payment_count = F.col("payments")
    user_payments = require_fields(payments, ["userId"]).select(
        "userId", *PAYMENT_ORDER, "amount", "deviceId"
    )
    return (
        with_running_aggregates(
            user_payments,
            ["userId"],
            PAYMENT_ORDER,
            place=cumulative_sum(F.lit(1)),
            payments=total_sum(F.lit(1)),
        )
        .groupBy(sort_prefix(["userId"]), "userId")
        .agg(
            F.count("*").alias("payments"),
            F.sum(amount).alias("total"),
            F.max(amount).alias("largest"),
            F.max(F.when(row_number == 1, amount)).alias("firstAmount"),
            F.max("eventTime").alias("lastTime"),
            F.max(F.when(row_number == payment_count, F.col("deviceId"))).alias(
                "lastDeviceId"
            ),
            F.sum(
                smoothing * F.pow(1 - smoothing, payment_count - row_number) * amount
            ).alias("weighted"),
        )
        .select(SUMMARY_SCHEMA.names)
    )


def merge_summaries(
    summaries: DataFrame, smoothing: float = SMOOTHING_FACTOR
) -> DataFrame:
    """Merge partial summaries into one per user. A user's summaries must not overlap in time."""
    newer_window = (
        Window.partitionBy("userId")
        .orderBy(F.desc("lastTime"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_count = F.col("laterPayments")
    return (
        summaries.withColumn(
            "laterPayments", F.coalesce(F.sum("payments").over(newer_window), F.lit(0))
        )
        .groupBy("userId")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("total").alias("total"),
            F.max("largest").alias("largest"),
            F.max_by("firstAmount", later_count).alias("firstAmount"),
            F.max("lastTime").alias("lastTime"),
            F.min_by("lastDeviceId", later_count).alias("lastDeviceId"),
            F.sum(F.col("weighted") * F.pow(1 - smoothing, later_count)).alias(
                "weighted"
            ),
        )
    )


def build_profiles(
    summaries: DataFrame, smoothing: float = SMOOTHING_FACTOR
) -> DataFrame:
    """Build profiles from one summary per user. `smoothedAmount` is an EMA seeded with the first amount."""
    payment_count = F.col("payments")
    return summaries.select(
        "userId",
        payment_count.alias("txCount"),
        (F.col("total") / payment_count).alias("avgAmount"),
        F.col("largest").alias("maxAmount"),
        "lastTime",
        "lastDeviceId",
        (
            F.col("firstAmount") * F.pow(1 - smoothing, payment_count)
            + F.col("weighted")
        ).alias("smoothedAmount"),
    )
