"""Streaming queries that process transactions and alerts as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import detect
from tillwatch.queries import common_sql as sql
from tillwatch.sources.archive import ArchiveReader
from tillwatch.streaming.baselines import BaselineScorer
from tillwatch.streaming.cooldown import NotificationSink
from tillwatch.streaming.live_alerts import LiveAlertSink
from tillwatch.streaming.probes import ProbeMatchSink
from tillwatch.streaming.profiles import UserProfileSink
from tillwatch.streaming.replay import (
    IMMEDIATE_TRIGGER,
    StreamReplay,
    bucket_by_equal_width,
)
from tillwatch.streaming.sinks import append_backlog, await_and_stop

# Number of micro-batches used to replay the history into streams that keep state across batches.
NUM_BATCHES = 3


def early_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay Silver and return the live alert table, including open windows and excluding retracted alerts."""
    archive = ArchiveReader(spark, data_dir)
    transactions = archive.silver().select("userId", "eventTime", "amount")
    sink = LiveAlertSink(archive.temporary_lake())
    with _replay_in_time_order(transactions, "eventTime") as replay:
        replay.play(sink.start(replay.stream(), IMMEDIATE_TRIGGER))
    return sink.read(spark).select(
        "windowStart", "userId", "avgAmount", "maxAmount", "txCount", "isFinal"
    )


EARLY_ALERTS_STREAM_SQL = f"""
WITH {sql.SILVER_CTE}, {sql.USER_WINDOWS_CTE}
SELECT windowStart, userId, avgAmount, maxAmount, txCount, {sql.IS_CLOSED} AS isFinal
FROM user_windows WHERE isAnomaly"""


def alert_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions, active users and alerts per closed window directly from the Silver stream."""
    archive = ArchiveReader(spark, data_dir)
    trend = detect.activity_trend(archive.silver_stream())
    return append_backlog(
        trend, archive.temporary_lake().table("gold", "activity_trend")
    )


ALERT_TREND_STREAM_SQL = f"""
WITH {sql.SILVER_CTE}, {sql.USER_WINDOWS_CTE}
SELECT windowStart, sum(txCount)::BIGINT AS txCount, count(*) AS activeUsers,
    count(*) FILTER (isAnomaly) AS anomalyCount, count(*) FILTER (isAnomaly) / count(*) AS alertRate
FROM user_windows WHERE {sql.IS_CLOSED} GROUP BY windowStart"""


def alert_cooldown_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay alerts and mark each as notified or suppressed, applying a 30-minute cooldown per user."""
    archive = ArchiveReader(spark, data_dir)
    alerts = archive.alerts().select("userId", "windowStart", "maxAmount")
    sink = NotificationSink(archive.temporary_lake())
    with _replay_in_time_order(alerts, "windowStart") as replay:
        replay.play(sink.start(replay.stream(), IMMEDIATE_TRIGGER))
    return sink.read(spark)


ALERT_COOLDOWN_STREAM_SQL = f"""
WITH RECURSIVE {sql.ALERTS_CTE},
notifications AS (
    SELECT userId, min(windowStart) AS notifiedStart FROM alerts GROUP BY userId
    UNION ALL
    SELECT a.userId, min(a.windowStart)
    FROM notifications n JOIN alerts a
        ON a.userId IS NOT DISTINCT FROM n.userId AND a.windowStart >= n.notifiedStart + INTERVAL 30 MINUTE
    GROUP BY a.userId)
SELECT a.userId, windowStart, maxAmount, max(notifiedStart) = windowStart AS notified,
    max(notifiedStart) AS notifiedStart
FROM alerts a JOIN notifications n ON a.userId IS NOT DISTINCT FROM n.userId AND notifiedStart <= windowStart
GROUP BY a.userId, windowStart, maxAmount"""


def user_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay Silver into the profile table and return each user's spending profile."""
    archive = ArchiveReader(spark, data_dir)
    transactions = archive.silver().select(
        "transactionId", "userId", "deviceId", "eventTime", "amount"
    )
    sink = UserProfileSink(archive.temporary_lake())
    with _replay_in_time_order(transactions, "eventTime") as replay:
        replay.play(sink.start(replay.stream(), IMMEDIATE_TRIGGER))
    return sink.read(spark)


USER_PROFILE_STREAM_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT userId, count(*) AS txCount, avg(amount) AS avgAmount, max(amount) AS maxAmount, max(eventTime) AS lastTime,
    list(deviceId ORDER BY eventTime, transactionId)[-1] AS lastDeviceId,
    list_reduce(list(amount ORDER BY eventTime, transactionId), lambda old, new: 0.9 * old + 0.1 * new)
        AS smoothedAmount
FROM silver WHERE userId IS NOT NULL GROUP BY userId"""


def baseline_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit baselines on Silver and return the Bronze stream transactions that exceed their user's threshold."""
    archive = ArchiveReader(spark, data_dir)
    scorer = BaselineScorer(archive.temporary_lake())
    scorer.learn(archive.silver())
    await_and_stop(scorer.start(archive.bronze_stream()))
    return scorer.read(spark)


BASELINE_SCORING_STREAM_SQL = f"""
WITH {sql.SILVER_CTE}, {sql.BRONZE_CTE},
own AS (SELECT userId, avg(amount) + 3 * stddev_samp(amount) AS own FROM silver GROUP BY userId HAVING count(*) >= 10)
SELECT DISTINCT transactionId, userId, eventTime, amount,
    coalesce(own, (SELECT avg(amount) + 3 * stddev_samp(amount) FROM silver)) AS limitAmount,
    CASE WHEN own IS NULL THEN 'overall' ELSE 'user' END AS baseline
FROM bronze LEFT JOIN own USING (userId) WHERE {sql.IS_VALID} AND amount > limitAmount + 0.000001"""


def payment_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's closed session windows, with the alert rules evaluated per session."""
    archive = ArchiveReader(spark, data_dir)
    sessions = detect.payment_sessions(archive.silver_stream())
    return append_backlog(
        sessions, archive.temporary_lake().table("gold", "payment_sessions")
    )


PAYMENT_SESSIONS_STREAM_SQL = f"""
WITH {sql.SILVER_CTE},
gaps AS (
    SELECT *, eventTime > lag(eventTime) OVER (PARTITION BY userId ORDER BY eventTime) + INTERVAL 10 MINUTE AS opens
    FROM silver),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userId ORDER BY eventTime) AS number FROM gaps),
sessions AS (
    SELECT userId, min(eventTime) AS sessionStart, max(eventTime) + INTERVAL 10 MINUTE AS sessionEnd,
        sum(amount) AS totalAmount, {sql.PROFILE_AGGREGATES}
    FROM numbered GROUP BY userId, number)
SELECT userId, sessionStart, sessionEnd, txCount, totalAmount, maxAmount, coalesce({sql.IS_ANOMALY}, false) AS isAnomaly
FROM sessions WHERE sessionEnd <= (SELECT date_trunc('millisecond', max(eventTime)) FROM silver) - INTERVAL 10 MINUTE"""


def probe_then_large_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect card testing: a small transaction followed by a large one from the same user within ten minutes."""
    archive = ArchiveReader(spark, data_dir)
    sink = ProbeMatchSink(archive.temporary_lake())
    await_and_stop(sink.start(archive.silver_stream()))
    return sink.read(spark)


PROBE_THEN_LARGE_STREAM_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT p.transactionId AS probeId, l.transactionId AS largeId, p.userId, p.eventTime AS probeTime,
    l.eventTime AS largeTime, p.amount AS probeAmount, l.amount AS largeAmount
FROM silver p JOIN silver l
    ON p.userId = l.userId AND l.eventTime > p.eventTime AND l.eventTime <= p.eventTime + INTERVAL 10 MINUTE
WHERE p.amount <= 5 AND l.amount > 2000"""


def _replay_in_time_order(df: DataFrame, time_column: str) -> StreamReplay:
    return StreamReplay(df, bucket_by_equal_width(df, time_column, NUM_BATCHES))
