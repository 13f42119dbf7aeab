"""Exact medians and percentiles per key, including heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.running import (
    with_running_aggregates,
    total_sum,
    cumulative_sum,
)
from tillwatch.operators.skew import materialize_if_needed


def count_values(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the distinct values per key, with their frequency in `copies`."""
    return materialize_if_needed(
        rows.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    )


def rank_value_counts(
    value_counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each key's cumulative frequency in ascending value order (`lastPosition`) and total count (`valueCount`)."""
    frequency = F.col("copies")
    return with_running_aggregates(
        value_counts,
        keys,
        [value_col],
        lastPosition=cumulative_sum(frequency),
        valueCount=total_sum(frequency),
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate ranked value counts to the smallest value with at least `percent`% of rows at or below it (nearest rank)."""
    return F.min(
        F.when(
            F.col("lastPosition") * 100 >= F.col("valueCount") * percent,
            F.col(value_col),
        )
    )


def median(value_col: str) -> Column:
    """Aggregate ranked value counts to their median, averaging the two middle values for an even count."""
    upper_middle = F.min(
        F.when(F.col("lastPosition") * 2 > F.col("valueCount"), F.col(value_col))
    )
    return (percentile(value_col, 50) + upper_middle) / 2
