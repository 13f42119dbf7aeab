"""Alert rules and the amount aggregates they use."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.settings import DEFAULT_RULES

# A value must exceed a computed threshold by more than this, so floating-point error cannot trigger an alert.
FLOAT_TOLERANCE = 1e-6


def amount_aggregates(amount: Column | str = "amount") -> list[Column]:
    """Return the `avgAmount`, `stdAmount`, `maxAmount` and `txCount` aggregates for a group of payments.

    `stdAmount` is the sample standard deviation and is null for a single payment. It is forced to
    0 for equal amounts, where merging partial aggregates would otherwise leave floating-point error.
    """
    all_equal = (F.count(amount) > 1) & (F.min(amount) == F.max(amount))
    return [
        F.avg(amount).alias("avgAmount"),
        F.when(all_equal, 0.0).otherwise(F.stddev_samp(amount)).alias("stdAmount"),
        F.max(amount).alias("maxAmount"),
        F.count(amount).alias("txCount"),
    ]


def sigma_threshold(factor: Column | float = DEFAULT_RULES.sigma_factor) -> Column:
    """Return the group's mean amount plus `factor` standard deviations."""
    return F.col("avgAmount") + factor * F.col("stdAmount")


def sigma_rule(factor: float = DEFAULT_RULES.sigma_factor) -> Column:
    """Return whether the maximum amount exceeds its group's sigma threshold; null for a single payment."""
    return (F.col("stdAmount") > 0) & (F.col("maxAmount") > sigma_threshold(factor))


def threshold_rule(threshold: Column | float = DEFAULT_RULES.amount_limit) -> Column:
    """Return whether the maximum amount is strictly greater than `threshold`."""
    return F.col("maxAmount") > threshold


def exceeds_with_tolerance(value: Column, threshold: Column | float) -> Column:
    """Return whether `value` exceeds `threshold` by more than `FLOAT_TOLERANCE`."""
    return value > threshold + FLOAT_TOLERANCE


def is_labelled_anomaly() -> Column:
    """Return whether the payment is labelled as an anomaly, treating a null label as false."""
    return F.col("isInjectedAnomaly").eqNullSafe(True)
