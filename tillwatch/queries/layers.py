"""Per-layer and end-to-end queries for the medallion pipeline: raw messages, Bronze, Silver and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import DAY, utc_date
from tillwatch.operators import clean, detect, ingest, reports
from tillwatch.plans.layers import Copies, Layers, refresh_reports, run_pipeline
from tillwatch.plans.repairs import RepairJobs, SilverSnapshot
from tillwatch.queries import common_sql as sql
from tillwatch.queries.lateness import DELIVERY_INTERVAL
from tillwatch.schemas import ARRIVAL_ORDER_COLUMNS
from tillwatch.sources.archive import ArchiveReader
from tillwatch.sources.tables import (
    flag_added_rows,
    snapshot_file_list,
    read_table,
    read_table_or_empty,
)
from tillwatch.streaming.health import HealthLog
from tillwatch.streaming.layers import (
    start_aggregates,
    start_alerts,
    start_bronze,
    start_silver,
)
from tillwatch.streaming.preview import preview_stream
from tillwatch.streaming.replay import (
    IMMEDIATE_TRIGGER,
    StreamReplay,
    bucket_by_interval,
    bucket_by_equal_width,
)
from tillwatch.streaming.sinks import await_and_stop, publish_messages


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw messages into Bronze, one typed row per message, and return the table."""
    archive = ArchiveReader(spark, data_dir)
    lake = archive.temporary_lake()
    await_and_stop(start_bronze(archive.message_stream(), lake))
    return read_table(spark, lake.bronze)


BRONZE_INGEST_STREAM_SQL = (
    f"WITH {sql.PARSED_CTE} SELECT {sql.MESSAGE_COLUMNS}, eventTime FROM parsed"
)


def silver_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream validated, deduplicated transactions from Bronze into Silver and return the table."""
    archive = ArchiveReader(spark, data_dir)
    lake = archive.temporary_lake()
    await_and_stop(start_silver(archive.bronze_stream(), lake))
    return read_table(spark, lake.silver)


def gold_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Silver into the alert table and return it. Windows still open at the end are not emitted."""
    archive = ArchiveReader(spark, data_dir)
    lake = archive.temporary_lake()
    await_and_stop(start_alerts(archive.silver_stream(), lake))
    return read_table(spark, lake.alerts)


GOLD_ALERTS_STREAM_SQL = f"""
WITH {sql.SILVER_CTE}, {sql.USER_WINDOWS_CTE} SELECT * FROM user_windows WHERE isAnomaly AND {sql.IS_CLOSED}"""


def user_window_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the Silver stream into a table of mean amount and transaction count per closed user window."""
    archive = ArchiveReader(spark, data_dir)
    lake = archive.temporary_lake()
    await_and_stop(start_aggregates(archive.silver_stream(), lake))
    return read_table(spark, lake.aggregates)


USER_WINDOW_STATS_STREAM_SQL = f"""
WITH {sql.SILVER_CTE}, {sql.USER_WINDOWS_CTE}
SELECT windowStart, windowEnd, userId, avgAmount, txCount FROM user_windows WHERE {sql.IS_CLOSED}"""


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw messages to reports and return the daily statistics."""
    archive = ArchiveReader(spark, data_dir)
    lake = archive.temporary_lake()
    run_pipeline(archive.message_stream(), Layers(lake))
    return read_table(spark, lake.daily_stats)


END_TO_END_RUN_SQL = f"""
WITH {sql.FIRST_ARRIVALS_CTE}, {sql.USER_WINDOWS_CTE}
SELECT windowStart::DATE AS eventDate, {sql.PERIOD_STATS}
FROM user_windows WHERE isAnomaly AND {sql.IS_CLOSED} GROUP BY ALL"""


def end_to_end_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an outage by restarting all streams halfway, and tag each alert with the run that emitted it."""
    archive = ArchiveReader(spark, data_dir)
    messages = archive.messages()
    pipeline = Layers(archive.temporary_lake())
    with StreamReplay(
        messages, bucket_by_equal_width(messages, "enqueuedTime", 2)
    ) as replay:

        def run_batch_and_read_alerts(batch_id: int) -> DataFrame:
            replay.deliver(batch_id)
            pipeline.catch_up(replay.stream())
            return read_table(spark, pipeline.lake.alerts)

        alerts = flag_added_rows(
            snapshot_file_list(run_batch_and_read_alerts(0)),
            run_batch_and_read_alerts(1),
        )
    return alerts.withColumn(
        "emittedInRun", F.when(F.col("isAdded"), 2).otherwise(1)
    ).drop("isAnomaly", "isAdded")


END_TO_END_RESTART_SQL = f"""
WITH {sql.PARSED_CTE},
valid AS (
    SELECT *, 2 * epoch_us(enqueuedTime) < (SELECT epoch_us(min(enqueuedTime)) + epoch_us(max(enqueuedTime)) FROM hub)
        AS beforeStop
    FROM parsed WHERE {sql.IS_VALID}),
silver AS (
    SELECT * FROM valid
    WHERE beforeStop OR coalesce(eventTime > (
        SELECT date_trunc('millisecond', max(eventTime)) - INTERVAL 10 MINUTE FROM valid WHERE beforeStop), true)
    QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY {sql.ARRIVAL}) = 1),
{sql.USER_WINDOWS_CTE}
SELECT * EXCLUDE (isAnomaly),
    CASE WHEN windowEnd <= (SELECT max(eventTime) FROM silver WHERE beforeStop) - INTERVAL 10 MINUTE
        THEN 1 ELSE 2 END AS emittedInRun
FROM user_windows WHERE isAnomaly AND {sql.IS_CLOSED}"""


def end_to_end_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streams, recover the rows dropped as late, and summarise the repaired tables by date."""
    archive = ArchiveReader(spark, data_dir)
    lake = archive.temporary_lake()
    with (
        StreamReplay(
            archive.messages(), bucket_by_interval("enqueuedTime", DELIVERY_INTERVAL)
        ) as replay,
        Layers(lake).following(replay.stream(), IMMEDIATE_TRIGGER) as queries,
    ):
        replay.play(*queries.values())
    repairs = RepairJobs(lake)
    # Maintenance runs on a schedule, so it must be idempotent: the second pass should change nothing.
    for _ in range(2):
        with SilverSnapshot(spark, lake) as silver:
            repairs.recover(spark, silver)
            daily_counts = repairs.compact(spark, silver=silver).select(
                "eventDate", "txCount"
            )
            repairs.backfill(spark, silver)
        refresh_reports(spark, lake)
    recovered_by_date = read_table_or_empty(spark, lake.recovered).groupBy(
        utc_date("eventTime").alias("eventDate")
    )
    return (
        daily_counts.join(
            recovered_by_date.agg(F.count("*").alias("recoveredCount")),
            "eventDate",
            "left",
        )
        .join(read_table(spark, lake.daily_stats), "eventDate", "left")
        .fillna(0, ["recoveredCount", "anomalyCount", "usersWithAnomalies"])
    )


END_TO_END_REPAIR_SQL = f"""
WITH {sql.DELIVERED_CTE},
judged AS (SELECT *, coalesce(eventTime <= watermark, false) AS isLate FROM delivered),
silver AS (
    SELECT * FROM judged WHERE NOT isLate
    QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY {sql.ARRIVAL}) = 1
    UNION ALL
    SELECT * FROM judged
    QUALIFY bool_and(isLate) OVER (PARTITION BY transactionId)
        AND row_number() OVER (PARTITION BY transactionId ORDER BY eventTime, amount, userId NULLS FIRST) = 1),
{sql.USER_WINDOWS_CTE},
payments AS (
    SELECT eventTime::DATE AS eventDate, count(*) AS txCount, count(*) FILTER (isLate) AS recoveredCount
    FROM silver GROUP BY ALL),
stats AS (SELECT windowStart::DATE AS eventDate, {sql.PERIOD_STATS} FROM user_windows WHERE isAnomaly GROUP BY ALL)
SELECT * REPLACE (coalesce(anomalyCount, 0) AS anomalyCount, coalesce(usersWithAnomalies, 0) AS usersWithAnomalies)
FROM payments LEFT JOIN stats USING (eventDate)"""


def replay_messages_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all anomalous user windows from archived messages in one batch, without writing any tables."""
    valid_messages = clean.parse_valid_messages(
        ArchiveReader(spark, data_dir).messages(),
        keep=ARRIVAL_ORDER_COLUMNS,
        fields=["userId"],
    )
    transactions = valid_messages.select(
        "transactionId", "userId", "eventTime", "amount", *ARRIVAL_ORDER_COLUMNS
    )
    return reports.alert_details(
        detect.detect_anomalies(clean.first_copies(transactions, ARRIVAL_ORDER_COLUMNS))
    )


REPLAY_MESSAGES_TO_ALERTS_SQL = f"""
WITH {sql.FIRST_ARRIVALS_CTE}, {sql.USER_WINDOWS_CTE}
SELECT userId, avgAmount, maxAmount, txCount, windowStart, windowEnd FROM user_windows WHERE isAnomaly"""


def message_preview_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's latest 100 payloads as text and expose them in the `message_preview` view."""
    preview = preview_stream(
        ArchiveReader(spark, data_dir).message_stream(), "message_preview"
    )
    return preview.select("partitionId", "sequenceNumber", "enqueuedTime", "json")


MESSAGE_PREVIEW_STREAM_SQL = f"""
WITH {sql.HUB_CTE}
SELECT partitionId, sequenceNumber, enqueuedTime, try(decode(body)) AS json
FROM hub ORDER BY enqueuedTime DESC, partitionId DESC, sequenceNumber DESC LIMIT 100"""


def republish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver as JSON Lines and return each message body with the fields parsed from it on ingestion."""
    archive = ArchiveReader(spark, data_dir)
    outbox = archive.temporary_lake().table("silver", "outbox")
    payloads = ingest.encode_messages(archive.silver_stream())
    await_and_stop(
        publish_messages(payloads, "text", {"path": outbox.path}, outbox.checkpoint)
    )
    published = spark.read.text(outbox.path).withColumnRenamed("value", "body")
    return ingest.parse_messages(ingest.decode_body(published, keep=["body"]))


def stream_health_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages through the three streams in 12-hour batches and return the metrics for each micro-batch."""
    archive = ArchiveReader(spark, data_dir)
    pipeline = Layers(archive.temporary_lake(), copies=Copies.ANY)
    with (
        HealthLog(spark, pipeline.lake) as health_log,
        StreamReplay(
            archive.messages().select("enqueuedTime", "body"),
            bucket_by_interval("enqueuedTime", DAY / 2),
        ) as replay,
        pipeline.following(replay.stream(), IMMEDIATE_TRIGGER) as queries,
    ):
        replay.play(*queries.values())
        return health_log.record(queries)
