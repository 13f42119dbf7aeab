"""Range partitioning of hot keys into similarly sized buckets by a numeric or timestamp column."""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import inf, isfinite, nextafter

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillwatch.operators.skew import (
    MICROSECOND_TIMESTAMP_OPTIONS,
    SAMPLES_PER_RANGE,
    key_hash,
    sample_for_balance,
)

# A (key hash, sort value) pair.
SplitPoint = tuple[int, float]


@dataclass(frozen=True)
class RangeBoundaries:
    """Split points that start each bucket (`places`), and those whose sort value many rows share (`crowded`).

    Split points are embedded in the plan as literals, so bucketing is deterministic across tasks and retries.
    Each hot value in `crowded` gets its own bucket, which may still be too large for one task.
    """

    keys: Sequence[str]
    places: frozenset[SplitPoint]
    crowded: frozenset[SplitPoint]

    @property
    def is_hot(self) -> Column:
        """Whether the row's key is split into buckets."""
        return key_hash(self.keys).isin(sorted({key for key, _ in self.places}))

    def numbered(
        self, rows: DataFrame, bucket_col: str, sort_value: Column
    ) -> DataFrame:
        """Add the ID of the bucket containing `sort_value`. Within a key, IDs are non-decreasing in sort order.

        The value's rank among all boundaries is packed with the upper 32 bits of the key hash into an
        integer that a double represents exactly, so a second search finds the bucket within the key.
        """
        boundaries = self._borders()
        ranked = _bucketize(
            rows, bucket_col, F.when(self.is_hot, sort_value.cast("double")), boundaries
        )
        packed_key = F.shiftright(key_hash(self.keys), 32) * (
            len(boundaries) + 1
        ) + F.col(bucket_col)
        bucket_id = F.coalesce(F.col(bucket_col).cast("long"), F.lit(0))
        return _bucketize(
            ranked, bucket_col, packed_key, self._codes(self.places)
        ).withColumn(bucket_col, bucket_id)

    def split_crowds(
        self, bucketed: DataFrame, bucket_col: str, order_cols: Sequence[str]
    ) -> DataFrame:
        """Subdivide hot-value buckets using all of `order_cols`, and reassign the bucket IDs."""
        if not self.crowded or len(order_cols) == 1:
            return bucketed
        packed_keys = self._codes(self.places)
        is_hot_bucket = F.col(bucket_col).isin(
            [
                bisect_right(packed_keys, packed_key)
                for packed_key in self._codes(self.crowded)
            ]
        )
        sort_key = F.struct(*order_cols)
        with sample_for_balance(
            bucketed.filter(is_hot_bucket).select(sort_key.alias("place"))
        ) as sample:
            if sample is None:
                return bucketed
            boundaries_json, num_boundaries = sample.agg(
                F.to_json(_evenly_spaced_split_points(), MICROSECOND_TIMESTAMP_OPTIONS),
                F.size(_evenly_spaced_split_points()),
            ).first()
        boundaries = F.from_json(
            F.lit(boundaries_json),
            ArrayType(sample.schema["place"].dataType),
            MICROSECOND_TIMESTAMP_OPTIONS,
        )
        sub_bucket = F.when(
            is_hot_bucket, _binary_search(boundaries, num_boundaries, sort_key)
        ).otherwise(0)
        return bucketed.withColumn(
            bucket_col, F.col(bucket_col) * (num_boundaries + 1) + sub_bucket
        )

    def _borders(self) -> list[float]:
        return sorted({boundary for _, boundary in self.places})

    def _codes(self, split_points: Iterable[SplitPoint]) -> list[int]:
        boundaries = self._borders()
        return sorted(
            {
                (key >> 32) * (len(boundaries) + 1) + bisect_right(boundaries, boundary)
                for key, boundary in split_points
            }
        )


def sample_range_boundaries(
    rows: DataFrame, keys: Sequence[str], sort_value: Column
) -> RangeBoundaries | None:
    """Return evenly spaced split points from a sorted sample for keys with more than one, or None if no key qualifies."""
    with sample_for_balance(
        rows.select(F.struct(key_hash(keys), sort_value.cast("double")).alias("place"))
    ) as sample:
        if sample is None:
            return None
        (sampled_points,) = sample.agg(_evenly_spaced_split_points()).first()
    candidates = [
        (key, boundary)
        for key, boundary in sampled_points
        if boundary is not None and isfinite(boundary)
    ]
    splits_per_key = Counter(key for key, _ in candidates)
    point_counts = Counter(
        (key, boundary) for key, boundary in candidates if splits_per_key[key] > 1
    )
    hot_points = frozenset(point for point, count in point_counts.items() if count > 1)
    hot_upper_bounds = {(key, nextafter(boundary, inf)) for key, boundary in hot_points}
    return (
        RangeBoundaries(keys, frozenset(point_counts) | hot_upper_bounds, hot_points)
        if point_counts
        else None
    )


def _evenly_spaced_split_points() -> Column:
    return F.filter(
        F.sort_array(F.collect_list("place")),
        lambda _, index: (index + 1) % SAMPLES_PER_RANGE == 0,
    )


def _bucketize(
    rows: DataFrame, output_col: str, value: Column, boundaries: Sequence[float]
) -> DataFrame:
    """Set `output_col` to the number of ascending `boundaries` at or below `value`, or null if `value` is null."""
    bucketizer = Bucketizer(
        splits=[-inf, *boundaries, inf],
        inputCol="_value",
        outputCol=output_col,
        handleInvalid="keep",
    )
    return bucketizer.transform(rows.withColumn("_value", value).drop(output_col)).drop(
        "_value"
    )


def _binary_search(sorted_boundaries: Column, length: int, value: Column) -> Column:
    """Count the boundaries at or below `value`. Slower than `_bucketize`, but supports any orderable type."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_boundaries, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(
        F.lit([2**power for power in reversed(range(length.bit_length() + 1))]),
        F.lit(0),
        advance,
    )
