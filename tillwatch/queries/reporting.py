"""Reporting queries over historical alerts."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import reports
from tillwatch.plans.reporting import (
    reconcile_dashboard,
    publish_reports,
    read_reports,
    refresh_daily_stats,
    refresh_dashboard,
)
from tillwatch.queries import common_sql as sql
from tillwatch.sources.archive import ArchiveReader
from tillwatch.sources.scratch import materialize
from tillwatch.streaming.replay import bucket_by_equal_width


def alerts_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per five-minute window, ordered by window start."""
    return reports.alerts_over_time(ArchiveReader(spark, data_dir).alerts())


ALERTS_OVER_TIME_SQL = f"""
WITH {sql.ALERTS_CTE} SELECT windowStart, count(*) AS anomalyCount FROM alerts GROUP BY ALL ORDER BY windowStart"""


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per user, ordered by count descending."""
    return reports.top_users(ArchiveReader(spark, data_dir).alerts())


TOP_USERS_SQL = """
SELECT userId, count(*) AS anomalyCount FROM alert_history
GROUP BY ALL ORDER BY anomalyCount DESC, userId NULLS FIRST"""


def alert_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts with the columns shown in the dashboard's detail table."""
    return reports.alert_details(ArchiveReader(spark, data_dir).alerts())


ALERT_DETAILS_SQL = f"""
WITH {sql.ALERTS_CTE} SELECT userId, avgAmount, maxAmount, txCount, windowStart, windowEnd FROM alerts"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dashboard datasets and return the row and alert counts of each."""
    archive = ArchiveReader(spark, data_dir)
    return reconcile_dashboard(
        refresh_dashboard(archive.alerts(), archive.temporary_lake())
    )


DASHBOARD_REFRESH_SQL = """
SELECT 'alerts' AS dataset, count(*) AS rowCount, count(*) AS alertCount FROM alert_history
UNION ALL SELECT 'trend', count(DISTINCT windowStart), count(*) FROM alert_history
UNION ALL SELECT 'users', count(DISTINCT [userId]), count(*) FROM alert_history
UNION ALL SELECT 'details', count(*), count(*) FROM alert_history"""


def daily_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the daily alert statistics table."""
    archive = ArchiveReader(spark, data_dir)
    return refresh_daily_stats(archive.alerts(), archive.temporary_lake())


DAILY_STATS_REFRESH_SQL = f"""
WITH {sql.ALERTS_CTE} SELECT windowStart::DATE AS eventDate, {sql.PERIOD_STATS} FROM alerts GROUP BY ALL"""


def reports_atomic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a mid-refresh failure and return the report counts visible before it, after it and after a retry."""
    archive = ArchiveReader(spark, data_dir)
    alerts_df = archive.alerts()
    lake = archive.temporary_lake()

    def snapshot_counts(stage: str) -> DataFrame:
        counts_df = reconcile_dashboard(read_reports(spark, lake)).withColumnRenamed(
            "dataset", "report"
        )
        return materialize(counts_df.select(F.lit(stage).alias("stage"), "*"))

    def simulate_outage(_: Mapping[str, DataFrame]) -> None:
        raise InterruptedError("rehearsed outage after the dashboard's datasets")

    publish_reports(
        alerts_df.filter(bucket_by_equal_width(alerts_df, "windowStart", 2) == 0), lake
    )
    initial_df = snapshot_counts("first")
    with suppress(InterruptedError):
        publish_reports(alerts_df, lake, check=simulate_outage)
    after_failure_df = snapshot_counts("failed")
    publish_reports(alerts_df, lake)
    return initial_df.union(after_failure_df).union(snapshot_counts("retried"))


REPORTS_ATOMIC_PUBLISH_SQL = f"""
WITH {sql.ALERTS_CTE},
stages AS (SELECT unnest(['first', 'failed', 'retried']) AS stage),
shown AS (
    SELECT * FROM stages, alerts WHERE stage = 'retried'
        OR 2 * epoch_us(windowStart) < (SELECT epoch_us(min(windowStart)) + epoch_us(max(windowStart)) FROM alerts))
SELECT stage, unnest(['alerts', 'trend', 'users', 'details', 'daily']) AS report,
    unnest([count(windowStart), count(DISTINCT windowStart), count(DISTINCT [userId]) FILTER (windowStart IS NOT NULL),
        count(windowStart), count(DISTINCT windowStart::DATE)]) AS rowCount,
    count(windowStart) AS alertCount
FROM stages LEFT JOIN shown USING (stage) GROUP BY stage"""


def alert_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up alert statistics by local business day, week and month, with a grand total."""
    return reports.build_calendar_rollup(ArchiveReader(spark, data_dir).alerts())


ALERT_CALENDAR_ROLLUP_SQL = f"""
WITH dated AS (SELECT *, timezone('Europe/Zurich', windowStart)::DATE AS day FROM alert_history),
periods AS (
    SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain,
        unnest([day, date_trunc('week', day)::DATE, date_trunc('month', day)::DATE, NULL]) AS periodStart
    FROM dated)
SELECT grain, periodStart, {sql.PERIOD_STATS} FROM periods GROUP BY ALL"""


def alert_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily alerts by the rule that triggered them."""
    return reports.build_rule_breakdown(ArchiveReader(spark, data_dir).alerts())


ALERT_RULE_BREAKDOWN_SQL = f"""
WITH {sql.ALERTS_CTE},
causes AS (
    SELECT *, windowStart::DATE AS eventDate,
        CASE WHEN {sql.THRESHOLD_HIT} AND {sql.SIGMA_HIT} THEN 'both' WHEN {sql.THRESHOLD_HIT} THEN 'threshold'
            WHEN {sql.SIGMA_HIT} THEN 'sigma' ELSE 'neither' END AS cause
    FROM alerts)
SELECT eventDate, cause, count(*) AS anomalyCount, sum(txCount)::BIGINT AS txCount, avg(maxAmount) AS avgAnomalyAmount,
    count(*) / sum(count(*)) OVER (PARTITION BY eventDate) AS dayShare
FROM causes GROUP BY eventDate, cause"""


def alert_trend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled alert trend, flagging spikes relative to the preceding 24 hours."""
    return reports.detect_trend_spikes(ArchiveReader(spark, data_dir).alerts())


ALERT_TREND_SPIKES_SQL = f"""
WITH {sql.ALERTS_CTE},
spans AS (
    SELECT day + to_minutes(5 * unnest(range(288))) AS span
    FROM (SELECT DISTINCT windowStart::DATE AS day FROM alerts)),
counts AS (
    SELECT span AS windowStart,
        (SELECT count(*) FROM alerts a WHERE a.windowStart = span) AS anomalyCount,
        (SELECT count(*) FROM alerts a WHERE a.windowStart >= span - INTERVAL 24 HOUR AND a.windowStart < span)
            AS priorDayCount
    FROM spans)
SELECT *, anomalyCount >= 3 AND 288 * anomalyCount > 5 * priorDayCount AS isSpike FROM counts"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's consecutive alert windows into episodes."""
    return reports.group_alert_episodes(ArchiveReader(spark, data_dir).alerts())


ALERT_EPISODES_SQL = f"""
WITH {sql.ALERTS_CTE},
gaps AS (SELECT *, windowStart <> lag(windowEnd) OVER (PARTITION BY userId ORDER BY windowStart) AS opens FROM alerts),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userId ORDER BY windowStart) AS number FROM gaps)
SELECT userId, min(windowStart) AS episodeStart, max(windowEnd) AS episodeEnd, count(*) AS anomalyCount,
    sum(txCount)::BIGINT AS txCount, max(maxAmount) AS maxAmount, sum(avgAmount * txCount) AS totalAmount
FROM numbered GROUP BY userId, number"""


def daily_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by alert count for each date, with their prior alert counts."""
    return reports.rank_daily_top_users(ArchiveReader(spark, data_dir).alerts())


DAILY_TOP_USERS_SQL = f"""
WITH {sql.ALERTS_CTE},
days AS (
    SELECT windowStart::DATE AS eventDate, userId, count(*) AS anomalyCount, max(maxAmount) AS maxAmount
    FROM alerts WHERE userId IS NOT NULL GROUP BY ALL)
SELECT eventDate,
    (row_number() OVER (PARTITION BY eventDate ORDER BY anomalyCount DESC, maxAmount DESC, userId))::INTEGER
        AS userRank,
    userId, anomalyCount, maxAmount,
    (SELECT count(*) FROM alerts a WHERE a.userId = days.userId AND a.windowStart::DATE < eventDate) AS earlierAlerts
FROM days QUALIFY userRank <= 10"""
