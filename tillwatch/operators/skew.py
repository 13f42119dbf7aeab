"""Data skew mitigation: keep hot keys, such as a pooled account or a default device, from overloading one task.

Sampling is only used to decide how work is partitioned. Every row is always processed, and
results never depend on the sample.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.session import get_shuffle_parallelism
from tillwatch.sources.scratch import cached, materialize
from tillwatch.sources.sizes import UNKNOWN_BYTES, get_largest_source_bytes

# Session config for the minimum number of rows per range when splitting a group.
MIN_RANGE_ROWS_KEY = "spark.tillwatch.minPieceRows"
_DEFAULT_MIN_RANGE_ROWS = 20_000
_STORED_BYTES_PER_ROW = 24

# Ranges are hash-partitioned across tasks, so balancing the load requires many ranges per task.
_RANGES_PER_TASK = 16
_MAX_RANGES = 20_000
SAMPLES_PER_RANGE = 16
_OVERSAMPLING = 32

_DEDUP_SALT_BUCKETS = 1024

# Preserves microsecond timestamp precision in JSON.
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}


def is_small(df: DataFrame) -> bool:
    """Return whether each source table of `df` is small enough on disk for a single task."""
    max_rows = _RANGES_PER_TASK * _get_min_range_rows(df.sparkSession)
    return get_largest_source_bytes(df) <= max_rows * _STORED_BYTES_PER_ROW


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize `df` for repeated reads, unless it is small enough that recomputing is cheaper."""
    return df if is_small(df) else materialize(df)


@contextmanager
def sample_for_balance(df: DataFrame) -> Iterator[DataFrame | None]:
    """Yield a sample of about `SAMPLES_PER_RANGE` rows per range of `df`, or None if a single task is enough.

    The range count is capped by cluster parallelism, so the sample is bounded regardless of data size.
    A single scan oversamples at a rate derived from the size on disk, which also gives a row count
    estimate. The input is counted up front only if its size is unknown.
    """
    if is_small(df):
        yield None
        return
    spark = df.sparkSession
    source_bytes = get_largest_source_bytes(df)
    max_ranges = min(_RANGES_PER_TASK * get_shuffle_parallelism(spark), _MAX_RANGES)
    estimated_rows = (
        df.count()
        if source_bytes >= UNKNOWN_BYTES
        else source_bytes / _STORED_BYTES_PER_ROW
    )
    sample_rate = min(
        1.0, _OVERSAMPLING * max_ranges * SAMPLES_PER_RANGE / max(estimated_rows, 1)
    )
    with cached(df.sample(fraction=sample_rate, seed=0)) as oversampled:
        sample_size = oversampled.count()
        num_ranges = min(
            int(sample_size / sample_rate) // _get_min_range_rows(spark), max_ranges
        )
        yield (
            oversampled.sample(
                fraction=min(1.0, num_ranges * SAMPLES_PER_RANGE / sample_size), seed=1
            )
            if num_ranges > 1
            else None
        )


def key_hash(keys: Sequence[Column | str]) -> Column:
    """Return a 64-bit hash of the key columns, or a constant if there are none."""
    return F.xxhash64(F.lit(0), *keys)


def sort_prefix(keys: Sequence[Column | str]) -> Column:
    """Return a hash to use as the leading sort key when Spark sorts only to group equal `keys`.

    Sorting is fast when the first eight bytes differ, but ids such as `usr-0000...` all share that prefix.
    """
    return F.hash(F.lit(0), *keys)


def dedup_salt(keys: Sequence[str], time_column: str) -> Column:
    """Return salt 0 for each key's first and latest row in an Arrow batch, and a positive salt for other duplicates.

    The latest duplicate is on time if any is, so deduplicating only the rows with salt 0 loses no keys.
    """

    @F.arrow_udf("int")
    def assign_salt(key_values: pa.Array, timestamps: pa.Array) -> pa.Array:
        key_codes = key_values.dictionary_encode(
            null_encoding="encode"
        ).indices.to_numpy()
        latest_first = np.argsort(
            timestamps.fill_null(np.iinfo(np.int64).min).to_numpy(), kind="stable"
        )[::-1]
        salts = np.arange(len(key_codes), dtype=np.int32) % _DEDUP_SALT_BUCKETS + 1
        salts[np.unique(key_codes, return_index=True)[1]] = 0
        salts[
            latest_first[np.unique(key_codes[latest_first], return_index=True)[1]]
        ] = 0
        return pa.array(salts)

    dedup_key = (
        F.col(keys[0])
        if len(keys) == 1
        else F.to_json(F.struct(*keys), MICROSECOND_TIMESTAMP_OPTIONS)
    )
    return assign_salt.asNondeterministic()(dedup_key, F.unix_micros(time_column))


def _get_min_range_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_RANGE_ROWS_KEY, str(_DEFAULT_MIN_RANGE_ROWS)))
