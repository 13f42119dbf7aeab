"""Skew-resistant window aggregates per key: running sum, min, max and lag.

A SQL window sends all rows of a key to a single task. Here a hot key is range-partitioned into
buckets. The window is evaluated per bucket, then combined with a one-row summary of the key's
other buckets. The rows are shuffled once, as for a plain window, and the result is the same.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.functions.times import to_micros
from tillwatch.operators.joins import join_on_keys, lookup_join
from tillwatch.operators.pieces import RangeBoundaries, sample_range_boundaries
from tillwatch.operators.skew import sort_prefix
from tillwatch.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how a running aggregate is computed across range buckets.

    `within_piece` evaluates the window within one bucket. `summarise_piece` computes a bucket's
    partial aggregate, given the sort key. `from_other_pieces` derives each bucket's carry-in value
    from the key's partial aggregates, and `combine` merges it with a row's bucket-local result.
    """

    within_piece: Callable[[WindowSpec], Column]
    summarise_piece: Callable[[Column], Column]
    from_other_pieces: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


RunningAggregates = Mapping[str, RunningAggregate]


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over the key's preceding rows; 0 for the first row."""
    return _running_sum(value, _preceding_frame)


def cumulative_sum(value: Column) -> RunningAggregate:
    """Sum `value` over the key's preceding rows and the current row."""
    return _running_sum(
        value,
        lambda window: window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
    )


def total_sum(value: Column) -> RunningAggregate:
    """Sum `value` over all rows of the key."""
    return RunningAggregate(
        lambda window: F.sum(value).over(_unbounded_frame(window)),
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(_unbounded_frame(window)) - summary,
        _add_carry,
    )


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum `value` over the key's preceding rows; null for the first row."""
    return _running_extreme(value, F.max, F.greatest)


def min_before(value: Column) -> RunningAggregate:
    """Take the minimum `value` over the key's preceding rows; null for the first row."""
    return _running_extreme(value, F.min, F.least)


def previous(value: Column) -> RunningAggregate:
    """Lag `value` by one row within the key; null for the first row. `value` must never be null."""
    return RunningAggregate(
        lambda window: F.lag(value).over(window),
        lambda sort_key: F.max_by(value, sort_key),
        lambda summary, window: F.lag(summary).over(window),
        F.coalesce,
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, partitioned by `keys` and sorted ascending by `order_cols`.

    Without keys the whole table is one group. The first of `order_cols` must be numeric or a
    timestamp, and the others should break ties. `rows` is scanned several times, so call
    `materialize_if_needed` first if it is expensive to compute.
    """
    sort_value = F.col(order_cols[0])
    boundaries = sample_range_boundaries(rows, keys, sort_value)
    if boundaries is None:
        return _aggregate_within_groups(rows, keys, order_cols, aggregates)
    bucketed = boundaries.split_crowds(
        boundaries.numbered(rows, "_piece", sort_value), "_piece", order_cols
    )
    return _aggregate_across_ranges(bucketed, boundaries, order_cols, aggregates)


def with_trailing_sums(
    rows: DataFrame,
    key: str,
    time_col: str,
    duration: timedelta,
    values: Mapping[str, Column],
    include_now: bool,
) -> DataFrame:
    """Add per-key sums of `values` over a trailing window of `duration` ending at each row's timestamp `t`.

    The window is `(t - duration, t]` if `include_now`, else `[t - duration, t)`. Each sum is the
    running total of window entries minus that of exits, so the cost is linear regardless of window
    size. A row whose exit falls in a later bucket than its entry is replicated to that bucket.
    """
    timestamped = rows.withColumn("_at", F.unix_micros(time_col))
    boundaries = sample_range_boundaries(timestamped, [key], F.col("_at"))
    if boundaries is None or not boundaries.crowded:
        with_sums = _sum_over_span(
            timestamped, key, boundaries, duration, values, include_now
        )
    else:
        # Rows with the same key and timestamp have identical sums, so compute them once and join back.
        per_timestamp = materialize(
            timestamped.groupBy(key, "_at").agg(
                *[F.sum(values[name]).alias(name) for name in values]
            )
        )
        totals = {name: F.col(name) for name in values}
        trailing_sums = _sum_over_span(
            per_timestamp,
            key,
            sample_range_boundaries(per_timestamp, [key], F.col("_at")),
            duration,
            totals,
            include_now,
        )
        with_sums = lookup_join(timestamped, trailing_sums, [key, "_at"], rows.columns)
    return with_sums.select(*rows.columns, *values)


def _sum_over_span(
    timestamped: DataFrame,
    key: str,
    boundaries: RangeBoundaries | None,
    duration: timedelta,
    values: Mapping[str, Column],
    include_now: bool,
) -> DataFrame:
    aggregates = {
        name: _trailing_sum(value, duration, include_now)
        for name, value in values.items()
    }
    if boundaries is None:
        unbucketed = timestamped.withColumns(
            {"_enters": F.lit(True), "_leaves": F.lit(True)}
        )
        return _aggregate_within_groups(unbucketed, [key], ["_at"], aggregates)
    return _aggregate_across_ranges(
        _explode_entry_exit_events(timestamped, boundaries, duration),
        boundaries,
        ["_at"],
        aggregates,
    ).filter("_enters")


def _trailing_sum(
    value: Column, duration: timedelta, include_now: bool
) -> RunningAggregate:
    is_entry = F.col("_enters")
    is_exit = F.col("_leaves")
    end_offset = 0 if include_now else -1

    def sum_up_to(offset: int, condition: Column, window: WindowSpec) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum(F.when(condition, value)).over(frame), F.lit(0))

    return RunningAggregate(
        lambda window: sum_up_to(end_offset, is_entry, window)
        - sum_up_to(end_offset - to_micros(duration), is_exit, window),
        lambda sort_key: F.sum((is_entry.cast("int") - is_exit.cast("int")) * value),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        _add_carry,
    )


def _explode_entry_exit_events(
    timestamped: DataFrame, boundaries: RangeBoundaries, duration: timedelta
) -> DataFrame:
    """Emit each row in the bucket where it enters the trailing window and, if different, the bucket where it exits."""
    entry_bucket = F.col("_entry")
    exit_bucket = F.col("_departure")
    bucket_id = F.col("_piece")
    bucket_ids = F.when(entry_bucket == exit_bucket, F.array(entry_bucket)).otherwise(
        F.array(entry_bucket, exit_bucket)
    )
    return (
        timestamped.transform(boundaries.numbered, "_entry", F.col("_at"))
        .transform(
            boundaries.numbered, "_departure", F.col("_at") + to_micros(duration)
        )
        .withColumn("_piece", F.explode(bucket_ids))
        .withColumns(
            {"_enters": bucket_id == entry_bucket, "_leaves": bucket_id == exit_bucket}
        )
    )


def _aggregate_within_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    aggregates: RunningAggregates,
) -> DataFrame:
    """Evaluate aggregates per group. Repartitioning by `group_cols`, not the prefix, lets a later groupBy on them reuse the shuffle."""
    window = Window.partitionBy("_prefix", *group_cols).orderBy(*order_cols)
    return (
        (rows.repartition(*group_cols) if group_cols else rows)
        .withColumn("_prefix", sort_prefix(group_cols))
        .withColumns(
            {
                name: aggregate.within_piece(window)
                for name, aggregate in aggregates.items()
            }
        )
        .drop("_prefix")
    )


def _aggregate_across_ranges(
    bucketed: DataFrame,
    boundaries: RangeBoundaries,
    order_cols: Sequence[str],
    aggregates: RunningAggregates,
) -> DataFrame:
    """Combine results across buckets. Summaries are broadcast: there are at most two per boundary, and the boundary count is capped."""
    group_cols = ["_piece", *boundaries.keys]
    sort_key = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    bucket_window = Window.partitionBy(*boundaries.keys).orderBy("_piece")
    summary_exprs = []
    carry_exprs = {}
    combined_exprs = {}
    for name, aggregate in aggregates.items():
        carry_col = f"_carried_{name}"
        summary_exprs.append(aggregate.summarise_piece(sort_key).alias(carry_col))
        carry_exprs[carry_col] = aggregate.from_other_pieces(
            F.col(carry_col), bucket_window
        )
        combined_exprs[name] = aggregate.combine(F.col(name), F.col(carry_col))

    carry_values = (
        bucketed.filter(boundaries.is_hot)
        .groupBy(*group_cols)
        .agg(*summary_exprs)
        .withColumns(carry_exprs)
    )
    local_results = _aggregate_within_groups(
        bucketed, group_cols, order_cols, aggregates
    )
    return (
        join_on_keys(local_results, F.broadcast(carry_values), group_cols, "left")
        .withColumns(combined_exprs)
        .drop("_piece", *carry_exprs)
    )


def _running_sum(
    value: Column, frame_fn: Callable[[WindowSpec], WindowSpec]
) -> RunningAggregate:
    return RunningAggregate(
        lambda window: F.coalesce(F.sum(value).over(frame_fn(window)), F.lit(0)),
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        _add_carry,
    )


def _running_extreme(
    value: Column, agg_fn: Callable[[Column], Column], combine_fn: Callable[..., Column]
) -> RunningAggregate:
    return RunningAggregate(
        lambda window: agg_fn(value).over(_preceding_frame(window)),
        lambda sort_key: agg_fn(value),
        lambda summary, window: agg_fn(summary).over(_preceding_frame(window)),
        combine_fn,
    )


def _add_carry(local: Column, carry: Column) -> Column:
    return F.coalesce(local + carry, local)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
