"""Approximate queries for cases where exact results do not justify a large shuffle or unbounded state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import clean, sketches
from tillwatch.sources.archive import ArchiveReader
from tillwatch.sources.tables import store


def approx_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active users, merchants and devices per date."""
    return sketches.estimate_daily_activity(ArchiveReader(spark, data_dir).silver())


def approx_rolling_alert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct alerted users over rolling 7- and 30-day windows from persisted daily sketches."""
    archive = ArchiveReader(spark, data_dir)
    daily_sketches = sketches.daily_user_sketches(archive.alerts())
    return sketches.estimate_rolling_users(
        store(
            daily_sketches,
            archive.temporary_lake().table("gold", "daily_user_sketches"),
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per country and channel."""
    return sketches.estimate_amount_quantiles(ArchiveReader(spark, data_dir).silver())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent users, merchants and devices without maintaining a count for every ID."""
    return sketches.find_heavy_hitters(ArchiveReader(spark, data_dir).silver())


def approx_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a Bloom filter of Silver transaction IDs and test each Bronze ID for membership."""
    archive = ArchiveReader(spark, data_dir)
    bloom_filter = store(
        sketches.build_bloom_filter(archive.silver()),
        archive.temporary_lake().table("silver", "id_filter"),
    )
    bronze_by_id = clean.require_fields(archive.bronze(), ["transactionId"]).groupBy(
        "transactionId"
    )
    return sketches.probe_bloom_filter(
        bronze_by_id.agg(F.count("*").alias("copyCount")), bloom_filter
    )
