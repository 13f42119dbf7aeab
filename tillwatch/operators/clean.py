"""Bronze to Silver: validate and deduplicate payments. Supports batch and streaming DataFrames."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import format_interval, add_duration
from tillwatch.operators.ingest import to_bronze
from tillwatch.operators.skew import dedup_salt
from tillwatch.settings import WATERMARK_DELAY, DEFAULT_VALIDATION, Validation

REQUIRED_FIELDS = ("transactionId", "eventTime", "amount")
PAYMENT_KEY = ("transactionId",)

# Spark's watermark starts at the Unix epoch, so events at or before it would always be late. Streams
# are therefore watermarked on a copy of `eventTime` shifted forward by 2,000 Gregorian years.
WATERMARK_COLUMN = "streamClock"
WATERMARK_OFFSET = timedelta(days=730_485)


def normalize_amount(rows: DataFrame) -> DataFrame:
    """Cast `amount` to double; non-numeric values become null."""
    if dict(rows.dtypes)["amount"] == "double":
        return rows
    return rows.withColumn("amount", F.col("amount").try_cast("double"))


def normalize_currency(rows: DataFrame) -> DataFrame:
    """Convert `currency` to upper case. Whitespace is not trimmed, so padded codes still fail validation."""
    return rows.withColumn("currency", F.upper("currency"))


def require_fields(
    rows: DataFrame, columns: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop rows with a null in any of `columns`."""
    return rows.filter(
        reduce(and_, (F.col(name).isNotNull() for name in columns), F.lit(True))
    )


def filter_amount_range(
    rows: DataFrame,
    low: float = DEFAULT_VALIDATION.low,
    high: float = DEFAULT_VALIDATION.high,
) -> DataFrame:
    """Keep amounts strictly between `low` and `high`. NaN compares greater than any bound and is dropped."""
    return rows.filter((F.col("amount") > low) & (F.col("amount") < high))


def filter_currency(
    rows: DataFrame, currencies: Sequence[str] = DEFAULT_VALIDATION.currencies
) -> DataFrame:
    """Keep rows whose currency exactly matches one of `currencies`. No currency conversion is applied."""
    return rows.filter(F.col("currency").isin(*currencies))


def validate(
    bronze: DataFrame, validation: Validation = DEFAULT_VALIDATION
) -> DataFrame:
    """Return the rows that pass every check, with normalised amount and currency. Duplicates are kept."""
    return (
        bronze.transform(normalize_amount)
        .transform(normalize_currency)
        .transform(require_fields)
        .transform(filter_amount_range, validation.low, validation.high)
        .transform(filter_currency, validation.currencies)
    )


def parse_valid_messages(
    messages: DataFrame,
    keep: Sequence[str] = (),
    fields: Sequence[str] = (),
    validation: Validation = DEFAULT_VALIDATION,
) -> DataFrame:
    """Parse and validate in one step, reading only the validated fields, `fields` and the `keep` columns."""
    return validate(
        to_bronze(messages, keep, ["transactionId", "amount", "currency", *fields]),
        validation,
    )


def with_watermark(
    rows: DataFrame, delay: timedelta | None = WATERMARK_DELAY
) -> DataFrame:
    """Set a watermark `delay` behind the latest `eventTime`; batch DataFrames are returned unchanged.

    Adds `WATERMARK_COLUMN`, which is used for windowing and should not be persisted. Pass None
    for a stream that already has a watermark. A single far-future row advances the watermark
    for all users, making subsequent legitimate rows late.
    """
    if delay is None or not rows.isStreaming:
        return rows
    return rows.withColumn(
        WATERMARK_COLUMN, add_duration("eventTime", WATERMARK_OFFSET)
    ).withWatermark(WATERMARK_COLUMN, format_interval(delay))


def deduplicate(
    rows: DataFrame, keys: Sequence[str] = PAYMENT_KEY, bounded: bool = False
) -> DataFrame:
    """Keep one full row per key: deterministic in batch, any row from the key's first micro-batch in streaming.

    A stream also drops rows behind its watermark. State is retained indefinitely unless `bounded`
    is set, which evicts keys once the watermark passes them, so a much later duplicate is emitted.

    Streaming deduplication has no map-side aggregation, so a message resent millions of times
    would land in one task. Excess duplicates are therefore shuffled under a few salt keys: they are
    spread across all tasks, still counted if they are late, and filtered out afterwards.
    """
    if not rows.isStreaming:
        return first_copies(rows, (), keys)
    is_candidate = F.col("_lane") == 0
    dedup_keys = {
        f"_key{index}": F.when(is_candidate, F.col(key))
        for index, key in enumerate(keys)
    }
    salted = rows.withColumn("_lane", dedup_salt(keys, "eventTime")).withColumns(
        dedup_keys
    )
    drop_duplicates = (
        salted.dropDuplicatesWithinWatermark if bounded else salted.dropDuplicates
    )
    # Always true. Without a downstream reference, the watermark column is pruned and deduplication accepts late rows.
    pruning_guard = (
        ~F.unix_micros(WATERMARK_COLUMN).eqNullSafe(-(2**63))
        if WATERMARK_COLUMN in rows.columns
        else F.lit(True)
    )
    return (
        drop_duplicates([*dedup_keys, "_lane"])
        .filter(is_candidate & pruning_guard)
        .select(rows.columns)
    )


def first_copies(
    rows: DataFrame, order_by: Sequence[str], keys: Sequence[str] = PAYMENT_KEY
) -> DataFrame:
    """Deduplicate a batch DataFrame, keeping the first full row per key sorted by `order_by` (nulls first).

    The remaining columns break ties, so the result is deterministic across task retries.
    """
    other_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    first_rows = rows.groupBy(*keys).agg(
        F.min(F.struct(*order_by, *other_columns)).alias("first")
    )
    return first_rows.select(*keys, "first.*").select(rows.columns)


def to_silver(
    bronze: DataFrame,
    validation: Validation = DEFAULT_VALIDATION,
    delay: timedelta | None = WATERMARK_DELAY,
    bounded: bool = False,
) -> DataFrame:
    """Return one valid row per payment. Validation runs first, so an invalid duplicate never displaces a valid row."""
    return deduplicate(
        with_watermark(validate(bronze, validation), delay), bounded=bounded
    )
