"""Queries that measure the impact of late and duplicate messages on a stream and help tune the watermark delay."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import floor_timestamp
from tillwatch.operators import broker, clean, detect, latency
from tillwatch.queries import common_sql as sql
from tillwatch.schemas import ARRIVAL_ORDER_COLUMNS
from tillwatch.sources.archive import ArchiveReader
from tillwatch.sources.scratch import materialize
from tillwatch.streaming.replay import StreamReplay, bucket_by_interval

# Span of broker enqueue time covered by each replayed micro-batch.
DELIVERY_INTERVAL = timedelta(hours=6)


def late_rows_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions left after dropping late rows and deduplicating the stream with unbounded state."""
    return _deduplicate_deliveries(ArchiveReader(spark, data_dir), bounded=False)


def bounded_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows emitted per transaction when deduplication state is evicted as the watermark advances."""
    return (
        _deduplicate_deliveries(ArchiveReader(spark, data_dir), bounded=True)
        .groupBy("transactionId")
        .agg(
            F.min("deliveryStart").alias("firstDelivery"),
            F.count("*").alias("keptCopies"),
        )
    )


def late_rows_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user windows emitted by the stream, counting late rows only if their window is still open."""
    archive = ArchiveReader(spark, data_dir)
    with _replay_by_arrival_time(archive) as replay:
        transactions = clean.with_watermark(
            clean.parse_valid_messages(replay.stream(), fields=["userId"])
        )
        windows = detect.compute_user_window_profile(transactions).drop("stdAmount")
        return replay.play_into(
            windows, archive.temporary_lake().table("gold", "closed_windows")
        )


LATE_ROWS_WINDOWS_STREAM_SQL = f"""
WITH {sql.DELIVERED_CTE},
silver AS (SELECT * FROM delivered WHERE coalesce({sql.WINDOW_START} + INTERVAL 5 MINUTE > watermark, true)),
{sql.USER_WINDOWS_CTE}
SELECT windowStart, windowEnd, userId, avgAmount, maxAmount, txCount FROM user_windows WHERE {sql.IS_CLOSED}"""


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly event-to-enqueue delay statistics and the number of future-dated messages."""
    return broker.compute_arrival_delays(ArchiveReader(spark, data_dir).messages())


ARRIVAL_DELAY_REPORT_SQL = f"""
WITH {sql.PARSED_CTE},
delays AS (
    SELECT date_trunc('hour', enqueuedTime) AS hourStart, epoch_us(enqueuedTime) - epoch_us(eventTime) AS delay
    FROM parsed WHERE eventTime IS NOT NULL)
SELECT hourStart, count(*) AS messageCount, min(delay) AS minMicros,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50Micros,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95Micros,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99Micros,
    max(delay) AS maxMicros, count(*) FILTER (delay > 600000000) AS lateCount, count(*) FILTER (delay < 0) AS aheadCount
FROM delays GROUP BY hourStart"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worst-case number of dropped rows for each candidate watermark delay."""
    return broker.simulate_watermark_drops(ArchiveReader(spark, data_dir).messages())


WATERMARK_DELAY_SWEEP_SQL = f"""
WITH {sql.PARSED_CTE},
arrivals AS (
    SELECT eventTime, {sql.WINDOW_START} + INTERVAL 5 MINUTE AS windowEnd,
        max(eventTime) OVER (ORDER BY {sql.ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM parsed WHERE {sql.IS_VALID})
SELECT delayMinutes,
    (SELECT count(*) FROM arrivals) AS rowCount,
    (SELECT count(*) FROM arrivals WHERE eventTime <= newest - to_minutes(delayMinutes)) AS lateRows,
    (SELECT count(*) FROM arrivals WHERE windowEnd <= newest - to_minutes(delayMinutes)) AS closedWindowRows
FROM (SELECT unnest([1, 5, 10, 30, 60, 360]) AS delayMinutes)"""


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each alert's latency from peak transaction to window close, and the user's spend in that interval."""
    valid_messages = clean.parse_valid_messages(
        ArchiveReader(spark, data_dir).messages(),
        keep=ARRIVAL_ORDER_COLUMNS,
        fields=["userId"],
    )
    transactions = valid_messages.select(
        "transactionId", "userId", "eventTime", "amount", *ARRIVAL_ORDER_COLUMNS
    )
    return latency.compute_alert_latencies(
        materialize(clean.first_copies(transactions, ARRIVAL_ORDER_COLUMNS))
    )


ALERT_LATENCY_SQL = f"""
WITH {sql.FIRST_ARRIVALS_CTE}, {sql.USER_WINDOWS_CTE},
alerts AS (
    SELECT windowStart, windowEnd, userId,
        (SELECT min(eventTime) FROM silver s WHERE s.userId IS NOT DISTINCT FROM w.userId
            AND {sql.WINDOW_START} = windowStart AND amount = maxAmount) AS peakTime,
        (SELECT min(enqueuedTime) FROM silver WHERE eventTime >= windowEnd + INTERVAL 10 MINUTE) AS closedAt
    FROM user_windows w WHERE isAnomaly),
pairs AS (
    SELECT a.*, amount, {sql.WINDOW_START} = windowStart AND enqueuedTime > closedAt AS isLate,
        eventTime > peakTime AND eventTime <= closedAt AS isExposed
    FROM alerts a JOIN silver s ON s.userId IS NOT DISTINCT FROM a.userId)
SELECT windowStart, userId, peakTime, closedAt, epoch_us(closedAt) - epoch_us(peakTime) AS latencyMicros,
    CASE WHEN closedAt IS NOT NULL THEN count(*) FILTER (isLate) END AS lateCount,
    CASE WHEN closedAt IS NOT NULL THEN count(*) FILTER (isExposed) END AS exposedCount,
    CASE WHEN closedAt IS NOT NULL THEN coalesce(sum(amount) FILTER (isExposed), 0) END AS exposedAmount
FROM pairs GROUP BY windowStart, userId, peakTime, closedAt"""


def _replay_by_arrival_time(archive: ArchiveReader) -> StreamReplay:
    return StreamReplay(
        archive.messages().select("enqueuedTime", "body"),
        bucket_by_interval("enqueuedTime", DELIVERY_INTERVAL),
    )


def _deduplicate_deliveries(archive: ArchiveReader, bounded: bool) -> DataFrame:
    with _replay_by_arrival_time(archive) as replay:
        transactions = clean.parse_valid_messages(
            replay.stream(), keep=["enqueuedTime"]
        ).select(
            "transactionId",
            floor_timestamp("enqueuedTime", DELIVERY_INTERVAL).alias("deliveryStart"),
            "eventTime",
            "amount",
        )
        deduplicated = clean.deduplicate(
            clean.with_watermark(transactions), bounded=bounded
        ).drop(clean.WATERMARK_COLUMN)
        return replay.play_into(
            deduplicated, archive.temporary_lake().table("silver", "accepted_payments")
        )
