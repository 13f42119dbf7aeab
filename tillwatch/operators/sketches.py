"""Approximate aggregations using mergeable sketches: distinct counts, quantiles, heavy hitters and Bloom filters."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import utc_date
from tillwatch.operators.detect import ENTITY_COLUMNS
from tillwatch.operators.reports import with_event_date
from tillwatch.session import get_shuffle_parallelism

# 2^14 registers give HyperLogLog a standard error of 0.8% in about 8 kB.
HLL_PRECISION = 14

# A frequent-items sketch that tracks 6 / e ids overcounts by less than e / 2 of all rows.
_TRACKED_IDS_PER_INVERSE_ERROR = 6

# Each Bloom filter block has four 64-bit words and is sized for 16 ids, each setting two bits per word.
# That is 2.5 bytes per id including the block index, with a false positive rate of about 0.15%.
_WORD_COLUMNS = tuple(f"word{index}" for index in range(4))
_IDS_PER_BLOCK = 16


def estimate_daily_activity(silver: DataFrame) -> DataFrame:
    """Return the exact payment count and approximate distinct users, merchants and devices per UTC date."""
    estimates = [
        F.hll_sketch_estimate(_distinct_sketch(column)).alias(
            f"approx{entity.title()}s"
        )
        for entity, column in ENTITY_COLUMNS.items()
    ]
    return silver.groupBy(utc_date("eventTime").alias("eventDate")).agg(
        F.count("*").alias("txCount"), *estimates
    )


def daily_user_sketches(alerts: DataFrame) -> DataFrame:
    """Return the alert count and a mergeable HyperLogLog sketch of alerted users per UTC date."""
    return (
        with_event_date(alerts)
        .groupBy("eventDate")
        .agg(
            F.count("*").alias("anomalyCount"),
            _distinct_sketch("userId").alias("userSketch"),
        )
    )


def estimate_rolling_users(
    sketches: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Merge daily sketches to estimate distinct users over the rolling windows ending on each date."""
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("userSketch")))
        ).alias(f"approxUsers{days}")
        for days in window_days
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("eventDate", age).alias("eventDate"))
        .agg(
            F.max(F.when(age == 0, F.col("anomalyCount"))).alias("anomalyCount"),
            *estimates,
        )
        .filter(F.col("anomalyCount").isNotNull())
    )


def estimate_amount_quantiles(
    silver: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate amount percentiles per country and channel, with a relative rank error of at most `rank_error`."""
    estimates = F.percentile_approx(
        "amount", [pct / 100 for pct in percentiles], math.ceil(1 / rank_error)
    )
    return silver.groupBy("country", "channel").agg(
        F.count("*").alias("txCount"),
        F.max("amount").alias("maxAmount"),
        *[
            estimates[index].alias(f"p{pct}Amount")
            for index, pct in enumerate(percentiles)
        ],
    )


def find_heavy_hitters(
    silver: DataFrame, share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find every user, merchant and device with at least `share` of all payments, using fixed-size sketches.

    Counts are off by at most `error` times the total payment count, and ids up to `error` below `share` may appear.
    Partial sketches are merged in two stages so that no single task has to read them all.
    """
    if not 0 < error < share:
        raise ValueError(f"error must lie between 0 and share, got {error} and {share}")
    top_k = math.ceil(1 / (share - error))
    max_tracked = F.lit(max(top_k, math.ceil(_TRACKED_IDS_PER_INVERSE_ERROR / error)))
    sketches = [
        F.call_function("approx_top_k_accumulate", F.col(column), max_tracked).alias(
            entity
        )
        for entity, column in ENTITY_COLUMNS.items()
    ]
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("summary"), max_tracked
    )
    return (
        silver.withColumn(
            "lane",
            F.spark_partition_id() % get_shuffle_parallelism(silver.sparkSession),
        )
        .groupBy("lane")
        .agg(F.count("*").alias("payments"), *sketches)
        .unpivot("payments", list(ENTITY_COLUMNS), "entityType", "summary")
        .groupBy("entityType")
        .agg(F.sum("payments").alias("payments"), merged_sketch.alias("summary"))
        .select(
            "*",
            F.inline(
                F.call_function("approx_top_k_estimate", F.col("summary"), F.lit(top_k))
            ),
        )
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= (share - error / 2) * F.col("payments"))
        )
        .select(
            "entityType",
            F.col("item").alias("entityId"),
            F.col("count").alias("approxCount"),
        )
    )


def build_bloom_filter(payments: DataFrame, column: str = "transactionId") -> DataFrame:
    """Build a blocked Bloom filter over `column`, with one row per block so it never has to fit on one machine."""
    ids = payments.filter(F.col(column).isNotNull())
    block_count = F.lit(max(1, math.ceil(ids.count() / _IDS_PER_BLOCK))).cast("long")
    return (
        ids.groupBy(F.pmod(F.xxhash64(column), block_count).alias("block"))
        .agg(
            *[
                F.bit_or(mask).alias(word)
                for word, mask in _bloom_filter_masks(column).items()
            ]
        )
        .withColumn("blockCount", block_count)
    )


def probe_bloom_filter(
    ids: DataFrame, bloom_filter: DataFrame, column: str = "transactionId"
) -> DataFrame:
    """Add a `maybeSeen` membership flag to distinct ids, with rare false positives and no false negatives."""
    first_block = bloom_filter.select("blockCount").first()
    block_index = F.pmod(
        F.xxhash64(column), F.lit(first_block["blockCount"] if first_block else 1)
    )
    all_bits_set = reduce(
        and_,
        (
            F.col(word).bitwiseAND(mask) == mask
            for word, mask in _bloom_filter_masks(column).items()
        ),
    )
    joined = ids.join(bloom_filter, F.col("block") == block_index, "left")
    return joined.select(*ids.columns, all_bits_set.eqNullSafe(True).alias("maybeSeen"))


def _distinct_sketch(column: str) -> Column:
    """Aggregate non-null ids into a HyperLogLog sketch, hashing them first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_PRECISION
    )


def _bloom_filter_masks(column: str) -> dict[str, Column]:
    """Return an id's bitmask for each word: two bit positions, each taken from six bits of a second hash."""
    position_hash = F.xxhash64(F.lit("bits"), column)

    def bit_mask(bit_index: int) -> Column:
        position = (
            F.shiftrightunsigned(position_hash, 6 * bit_index)
            .bitwiseAND(63)
            .cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return {
        word: bit_mask(2 * index).bitwiseOR(bit_mask(2 * index + 1))
        for index, word in enumerate(_WORD_COLUMNS)
    }
