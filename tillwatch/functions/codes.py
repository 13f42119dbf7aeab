"""Normalization of free-text codes from producers, and amount bucketing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_country() -> Column:
    """Trim and uppercase `country`."""
    return F.upper(F.trim("country"))


def normalize_channel() -> Column:
    """Trim and lowercase `channel`."""
    return F.lower(F.trim("channel"))


def is_non_empty(column: str) -> Column:
    """Return whether the string column is neither null nor empty."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def amount_bucket(boundaries: Sequence[float]) -> Column:
    """Return the zero-based bucket index of `amount`. Upper bounds are inclusive."""
    return sum((F.col("amount") > boundary).cast("int") for boundary in boundaries)
