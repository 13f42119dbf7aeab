"""Estimate DataFrame sizes from file sizes and optimizer statistics, without running a job."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

# Spark's default size estimate for a source without statistics.
UNKNOWN_BYTES = 2**63 - 1


def get_largest_source_bytes(df: DataFrame) -> int:
    """Return the stored size of the largest source table of `df`, or `UNKNOWN_BYTES` if any size is unknown."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        _size_in_bytes(leaf_nodes.apply(index)) for index in range(leaf_nodes.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` (its file size, if stored) is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _size_in_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def _size_in_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
