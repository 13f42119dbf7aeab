"""Detect outlier amounts against more reliable baselines than a payment's own five-minute window."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.moments import Moments
from tillwatch.functions.payloads import prevent_pushdown
from tillwatch.functions.rules import (
    amount_aggregates,
    exceeds_with_tolerance,
    sigma_threshold,
)
from tillwatch.functions.times import WEEK
from tillwatch.operators.detect import aggregate_windows
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.quantiles import median, rank_value_counts, count_values
from tillwatch.operators.running import with_trailing_sums
from tillwatch.operators.skew import materialize_if_needed
from tillwatch.settings import DEFAULT_RULES, Rules

MIN_HISTORY = 10

# Scale factor and conventional cutoff for the modified z-score (Iglewicz and Hoaglin, 1993).
ROBUST_SCALE = 0.6745
ROBUST_CUTOFF = 3.5


def find_leave_one_out_outliers(
    silver: DataFrame, rules: Rules = DEFAULT_RULES, min_payments: int = 5
) -> DataFrame:
    """Return user windows whose maximum amount is an outlier relative to the window's other payments.

    Excluding the maximum from the mean and standard deviation lets the rule fire in small windows.
    """
    amount = F.col("amount")
    max_amount = F.col("maxAmount")
    windows = aggregate_windows(
        silver,
        rules.window,
        ["userId"],
        F.count("*").alias("txCount"),
        F.max(amount).alias("maxAmount"),
        *[total.alias(name) for name, total in Moments.of(amount).named(F.sum).items()],
    )
    baseline = Moments.in_columns().without(Moments.of(max_amount))
    limit = baseline.mean + rules.sigma_factor * baseline.deviation
    return (
        windows.filter(F.col("txCount") >= min_payments)
        .select(
            "windowStart",
            "userId",
            "txCount",
            max_amount,
            baseline.mean.alias("restAvg"),
            limit.alias("limitAmount"),
        )
        .filter(exceeds_with_tolerance(max_amount, F.col("limitAmount")))
    )


def find_history_outliers(
    silver: DataFrame,
    lookback: timedelta = WEEK,
    sigma_factor: float = DEFAULT_RULES.sigma_factor,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Return payments more than `sigma_factor` standard deviations above the user's mean over the preceding `lookback`."""
    amount = F.col("amount")
    payments = silver.filter(F.col("userId").isNotNull()).select(
        "transactionId", "userId", "eventTime", "amount"
    )
    history = Moments.in_columns()
    return (
        with_trailing_sums(
            payments,
            "userId",
            "eventTime",
            lookback,
            Moments.of(amount).named(),
            include_now=False,
        )
        .filter(history.payments >= min_history)
        .select(
            *payments.columns,
            history.payments.alias("historyCount"),
            history.mean.alias("historyAvg"),
            prevent_pushdown(history.mean + sigma_factor * history.deviation).alias(
                "limitAmount"
            ),
        )
        .filter(exceeds_with_tolerance(amount, F.col("limitAmount")))
    )


def find_robust_outliers(
    silver: DataFrame,
    key: str = "merchantId",
    cutoff: float = ROBUST_CUTOFF,
    min_payments: int = MIN_HISTORY,
) -> DataFrame:
    """Return payments whose modified z-score, from their key's median and median absolute deviation (MAD), exceeds `cutoff`.

    Unlike the mean and standard deviation, the median and MAD are robust to other outliers. Both are exact.
    """
    keys = [key]
    amount = F.col("amount")
    median_amount = F.col("medianAmount")
    mad = F.col("medianDeviation")
    payments = silver.filter(F.col(key).isNotNull()).select(
        "transactionId", key, "amount"
    )
    amounts = count_values(payments, keys, "amount")
    medians = (
        rank_value_counts(amounts, keys, "amount")
        .filter(F.col("valueCount") >= min_payments)
        .groupBy(key)
        .agg(median("amount").alias("medianAmount"))
    )
    deviations = lookup_join(
        amounts, materialize_if_needed(medians), keys, ["amount"]
    ).withColumn("distance", F.abs(amount - median_amount))
    baselines = (
        rank_value_counts(
            materialize_if_needed(deviations.drop("amount")), keys, "distance"
        )
        .groupBy(key, median_amount)
        .agg(median("distance").alias("medianDeviation"))
        .filter(mad > 0)
    )
    return (
        lookup_join(payments, materialize_if_needed(baselines), keys, ["transactionId"])
        .withColumn("score", F.try_divide(ROBUST_SCALE * (amount - median_amount), mad))
        .filter(F.col("score") > cutoff)
    )


def spending_limits(
    silver: DataFrame,
    sigma_factor: float = DEFAULT_RULES.sigma_factor,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Compute mean + `sigma_factor` * stddev per user with enough history. The null `userId` row holds the overall limit."""
    has_user_limit = F.col("userId").isNotNull() & (F.col("txCount") >= min_history)
    return (
        silver.rollup("userId")
        .agg(*amount_aggregates(), (F.grouping("userId") == 1).alias("isOverall"))
        .filter(has_user_limit | F.col("isOverall"))
        .select("userId", sigma_threshold(sigma_factor).alias("limitAmount"))
    )


def filter_above_spending_limit(payments: DataFrame, limits: DataFrame) -> DataFrame:
    """Return payments above their user's limit, falling back to the overall limit for users without one."""
    limit = F.col("limitAmount")
    is_overall = F.col("userId").isNull()
    overall_limit = limits.filter(is_overall).select(limit).scalar()
    return (
        lookup_join(
            payments, limits.filter(~is_overall), ["userId"], payments.columns, "left"
        )
        .withColumn("baseline", F.when(limit.isNull(), "overall").otherwise("user"))
        .withColumn("limitAmount", F.coalesce(limit, overall_limit))
        .filter(exceeds_with_tolerance(F.col("amount"), limit))
    )
