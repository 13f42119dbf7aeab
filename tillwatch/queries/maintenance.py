"""Maintenance jobs that repair or reorganise tables, run against copies of the archived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import utc_date
from tillwatch.plans import maintenance
from tillwatch.plans.reporting import update_daily_stats
from tillwatch.plans.star import SURROGATE_KEYS, StarSchemaExport
from tillwatch.queries import common_sql as sql
from tillwatch.sources.archive import ArchiveReader
from tillwatch.sources.tables import flag_added_rows, snapshot_file_list, store
from tillwatch.streaming.replay import bucket_by_equal_width


def alerts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the alert table from all of Silver, e.g. after a rule change, and return it."""
    archive = ArchiveReader(spark, data_dir)
    return maintenance.backfill_alerts(
        archive.silver(), archive.temporary_lake().alerts
    )


ALERTS_BACKFILL_SQL = f"WITH {sql.SILVER_CTE}, {sql.USER_WINDOWS_CTE} SELECT * FROM user_windows WHERE isAnomaly"


def silver_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the Bronze backlog into a copy of Silver and tag each transaction as inserted or already stored."""
    archive = ArchiveReader(spark, data_dir)
    table = archive.temporary_lake().silver
    snapshot = snapshot_file_list(store(archive.silver(), table))
    merged = flag_added_rows(
        snapshot, maintenance.merge_backlog(archive.bronze(), table)
    )
    origin = F.when(F.col("isAdded"), "inserted").otherwise("stored")
    return merged.select(
        "transactionId", "userId", "amount", "eventTime", origin.alias("origin")
    )


_MISSING_CTE = f"""{sql.BRONZE_CTE}, {sql.SILVER_CTE},
missing AS (
    SELECT * FROM bronze WHERE {sql.IS_VALID} AND transactionId NOT IN (SELECT transactionId FROM silver)
    QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY eventTime, amount, userId NULLS FIRST) = 1)"""

SILVER_BACKFILL_MERGE_SQL = f"""
WITH {_MISSING_CTE}
SELECT transactionId, userId, amount, eventTime, 'stored' AS origin FROM silver
UNION ALL SELECT transactionId, userId, amount, eventTime, 'inserted' FROM missing"""


def alerts_late_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts from Silver, apply corrections from the Bronze backlog, and return the changes."""
    archive = ArchiveReader(spark, data_dir)
    lake = archive.temporary_lake()
    maintenance.backfill_alerts(archive.silver(), lake.alerts_by_date)
    changes = maintenance.correct_alerts(archive.bronze(), archive.silver(), lake)
    return changes.select(
        "windowStart",
        "userId",
        "change",
        "addedCount",
        "avgAmount",
        "maxAmount",
        "txCount",
    )


ALERTS_LATE_CORRECTION_SQL = f"""
WITH {_MISSING_CTE}, {sql.USER_WINDOWS_CTE},
afterwards AS (
    SELECT *, coalesce({sql.IS_ANOMALY}, false) AS alerts FROM (
        SELECT {sql.WINDOW_START} AS windowStart, userId, count(*) FILTER (isAdded) AS addedCount, {sql.PROFILE_AGGREGATES}
        FROM (SELECT *, false AS isAdded FROM silver UNION ALL SELECT *, true FROM missing) GROUP BY ALL))
SELECT a.windowStart, a.userId,
    CASE WHEN NOT a.alerts THEN 'withdrawn' WHEN b.isAnomaly THEN 'updated' ELSE 'raised' END AS change,
    a.addedCount, a.avgAmount, a.maxAmount, a.txCount
FROM afterwards a LEFT JOIN user_windows b ON a.windowStart = b.windowStart AND a.userId IS NOT DISTINCT FROM b.userId
WHERE a.addedCount > 0 AND (a.alerts OR b.isAnomaly)"""


def daily_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily statistics for older alerts, upsert for newer ones, and tag each date as kept, updated or inserted."""
    archive = ArchiveReader(spark, data_dir)
    alerts = archive.alerts()
    lake = archive.temporary_lake()
    is_new = bucket_by_equal_width(alerts, "windowStart", 2) == 1
    old_alerts = alerts.filter(~is_new)
    snapshot = snapshot_file_list(update_daily_stats(old_alerts, old_alerts, lake))
    updated_stats = flag_added_rows(
        snapshot, update_daily_stats(alerts, alerts.filter(is_new), lake)
    )
    is_existing_date = (
        F.col("eventDate") <= old_alerts.agg(utc_date(F.max("windowStart"))).scalar()
    )
    status = (
        F.when(~F.col("isAdded"), "kept")
        .when(is_existing_date, "updated")
        .otherwise("inserted")
    )
    return updated_stats.withColumn("status", status).drop("isAdded")


DAILY_STATS_INCREMENTAL_SQL = f"""
WITH {sql.ALERTS_CTE},
aged AS (
    SELECT *, 2 * epoch_us(windowStart) < (SELECT epoch_us(min(windowStart)) + epoch_us(max(windowStart)) FROM alerts)
        AS isOld
    FROM alerts)
SELECT windowStart::DATE AS eventDate, {sql.PERIOD_STATS},
    CASE WHEN bool_and(isOld) THEN 'kept' WHEN bool_or(isOld) THEN 'updated' ELSE 'inserted' END AS status
FROM aged GROUP BY eventDate"""


def silver_compact_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Silver into a few files per date and return a daily summary of the compacted table."""
    archive = ArchiveReader(spark, data_dir)
    return maintenance.compact_by_date(archive.silver(), archive.temporary_lake())


SILVER_COMPACT_BY_DATE_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT eventTime::DATE AS eventDate, count(*) AS txCount, count(DISTINCT userId) AS userCount,
    sum(amount) AS totalAmount, min(eventTime) AS firstTime, max(eventTime) AS lastTime
FROM silver GROUP BY eventDate"""


def bi_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Silver to a star schema in two loads and return the fact rows with their surrogate and natural keys."""
    archive = ArchiveReader(spark, data_dir)
    silver = archive.silver()
    star_export = StarSchemaExport(archive.temporary_lake())
    time_bucket = bucket_by_equal_width(silver, "eventTime", 2)
    for batch_id in (0, 1):
        star_export.load(silver.filter(time_bucket == batch_id), batch_id)
    return star_export.read(spark).select(
        "transactionId",
        "eventTime",
        "amount",
        *SURROGATE_KEYS.values(),
        *SURROGATE_KEYS,
    )


_DIMENSION_CTES = ", ".join(f"""{key}s AS (
    SELECT {column} AS id, CASE WHEN {column} IS NULL THEN 0
        ELSE row_number() OVER (ORDER BY {column} IS NULL, min(eventTime), {column}) END AS {key}
    FROM silver GROUP BY {column})""" for column, key in SURROGATE_KEYS.items())

BI_STAR_EXPORT_SQL = f"""
WITH {sql.SILVER_CTE}, {_DIMENSION_CTES}
SELECT transactionId, eventTime, amount, userKey, merchantKey, deviceKey, userId, merchantId, deviceId
FROM silver JOIN userKeys u ON userId IS NOT DISTINCT FROM u.id
    JOIN merchantKeys m ON merchantId IS NOT DISTINCT FROM m.id
    JOIN deviceKeys d ON deviceId IS NOT DISTINCT FROM d.id"""
