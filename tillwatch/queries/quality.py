"""Data quality queries for records dropped before Silver and for drift in accepted data."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import broker, ingest, quality
from tillwatch.plans.maintenance import quarantine_rejected
from tillwatch.queries import common_sql as sql
from tillwatch.schemas import MESSAGE_SCHEMA, PAYMENT_SCHEMA, select_fields
from tillwatch.sources.archive import ArchiveReader
from tillwatch.streaming.sinks import append_backlog

_CHECKED_CTE = f"""{sql.BRONZE_CTE},
checked AS (
    SELECT *, CASE
        WHEN transactionId IS NULL THEN 'missing_id'
        WHEN eventTime IS NULL THEN 'bad_time'
        WHEN amount IS NULL THEN 'missing_amount'
        WHEN amount <= 0 THEN 'amount_too_low'
        WHEN amount >= 10000 OR isnan(amount) THEN 'amount_too_high'
        WHEN upper(currency) IS DISTINCT FROM 'CHF' THEN 'bad_currency' END AS reason
    FROM bronze)"""


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine Bronze rows that fail validation and return them with their rejection reasons."""
    archive = ArchiveReader(spark, data_dir)
    return quarantine_rejected(archive.bronze(), archive.temporary_lake())


REJECTED_ROWS_QUARANTINE_SQL = (
    f"WITH {_CHECKED_CTE} SELECT * FROM checked WHERE reason IS NOT NULL"
)


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream malformed messages and their raw bodies to a dead-letter table, and return their metadata."""
    archive = ArchiveReader(spark, data_dir)
    dead_letter_stream = broker.dead_letters(archive.message_stream())
    stored_df = append_backlog(
        dead_letter_stream, archive.temporary_lake().table("bronze", "dead_letters")
    )
    return stored_df.select(
        "partitionId", "sequenceNumber", "enqueuedTime", "reason", "bodyBytes"
    )


DEAD_LETTER_MESSAGES_SQL = rf"""
WITH {sql.PARSED_CTE}
SELECT partitionId, sequenceNumber, enqueuedTime, CASE
        WHEN body IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
        WHEN text IS NULL THEN 'not_utf8'
        WHEN object IS NULL THEN 'not_object'
        WHEN amount IS NULL AND (object ->> 'amount') IS NOT NULL THEN 'wrong_type'
        WHEN isInjectedAnomaly IS NULL AND (object ->> 'isInjectedAnomaly') IS NOT NULL THEN 'wrong_type'
        WHEN eventTime IS NULL AND "timestamp" IS NOT NULL THEN 'bad_time' END AS reason,
    coalesce(octet_length(body), 0) AS bodyBytes
FROM parsed WHERE reason IS NOT NULL"""


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types that producers send, including fields not declared in the schema."""
    return broker.profile_json_fields(ArchiveReader(spark, data_dir).messages())


MESSAGE_SCHEMA_DRIFT_SQL = f"""
WITH {sql.PARSED_CTE},
names AS (SELECT enqueuedTime, object, unnest(list_distinct(json_keys(object))) AS fieldName FROM parsed),
kinds AS (SELECT *, json_type(object, '$."' || fieldName || '"') AS kind FROM names)
SELECT fieldName,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(kind) END AS valueType,
    count(*) AS messageCount, min(enqueuedTime) AS firstSeen, max(enqueuedTime) AS lastSeen,
    list_contains({MESSAGE_SCHEMA.names}, fieldName) AS isDeclared
FROM kinds GROUP BY fieldName, valueType"""


def hub_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly throughput, missing sequence numbers and longest idle time per broker partition."""
    return broker.compute_partition_health(ArchiveReader(spark, data_dir).messages())


HUB_PARTITION_HEALTH_SQL = f"""
WITH {sql.HUB_CTE},
steps AS (
    SELECT *, sequenceNumber - lag(sequenceNumber) OVER w - 1 AS missing,
        epoch_us(enqueuedTime) - lag(epoch_us(enqueuedTime)) OVER w AS silence
    FROM hub WINDOW w AS (PARTITION BY partitionId ORDER BY sequenceNumber))
SELECT partitionId, date_trunc('hour', enqueuedTime) AS hourStart, count(*) AS messageCount,
    coalesce(sum(octet_length(body)), 0)::BIGINT AS bodyBytes, coalesce(sum(missing), 0)::BIGINT AS missingNumbers,
    max(silence) AS longestSilenceMicros
FROM steps GROUP BY ALL"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile transaction IDs and amounts across the broker, Bronze and Silver."""
    archive = ArchiveReader(spark, data_dir)
    pruned_schema = select_fields(MESSAGE_SCHEMA, ["transactionId", "amount"])
    parsed_df = ingest.parse_messages(
        ingest.decode_body(archive.messages()), pruned_schema
    )
    return quality.reconcile_layers(parsed_df, archive.bronze(), archive.silver())


LAYER_RECONCILIATION_SQL = f"""
WITH {sql.PARSED_CTE},
ids AS (
    SELECT count(*) FILTER (layer = 'hub') AS hub, count(*) FILTER (layer = 'bronze') AS bronze,
        count(*) FILTER (layer = 'silver') AS silver, count(DISTINCT amount) AS amounts
    FROM (SELECT transactionId, amount, 'hub' AS layer FROM parsed
        UNION ALL SELECT transactionId, amount, 'bronze' FROM bronze_transactions
        UNION ALL SELECT transactionId, amount, 'silver' FROM silver_transactions)
    WHERE transactionId IS NOT NULL GROUP BY transactionId)
SELECT hub > 0 AS inHub, bronze > 0 AS inBronze, silver > 0 AS inSilver, count(*) AS idCount,
    sum(hub)::BIGINT AS hubRows, sum(bronze)::BIGINT AS bronzeRows, count(*) FILTER (amounts > 1) AS amountConflicts
FROM ids GROUP BY ALL"""


def validation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze rows per date that fail each validation check, are dropped as duplicates, or are retained."""
    return quality.build_validation_funnel(ArchiveReader(spark, data_dir).bronze())


VALIDATION_FUNNEL_SQL = f"""
WITH {_CHECKED_CTE},
fates AS (
    SELECT eventTime, coalesce(reason,
        CASE row_number() OVER (PARTITION BY transactionId, reason ORDER BY eventTime)
            WHEN 1 THEN 'kept' ELSE 'repeat' END) AS fate
    FROM checked)
SELECT eventTime::DATE AS eventDate, count(*) AS rowCount, count(*) FILTER (fate = 'missing_id') AS missingId,
    count(*) FILTER (fate = 'bad_time') AS badTime, count(*) FILTER (fate LIKE '%amount%') AS badAmount,
    count(*) FILTER (fate = 'bad_currency') AS badCurrency, count(*) FILTER (fate = 'repeat') AS repeatCount,
    count(*) FILTER (fate = 'kept') AS keptCount
FROM fates GROUP BY ALL"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs and report whether their rows conflict or are far apart in event time."""
    return quality.find_duplicate_conflicts(ArchiveReader(spark, data_dir).bronze())


DUPLICATE_CONFLICTS_SQL = f"""
WITH {sql.BRONZE_CTE}
SELECT transactionId, count(*) AS copyCount,
    count(DISTINCT (userId, merchantId, amount, country, channel, "timestamp", deviceId, isInjectedAnomaly, eventTime))
        AS versionCount,
    min(eventTime) AS firstTime, max(eventTime) AS lastTime, min(amount) AS minAmount, max(amount) AS maxAmount,
    max(eventTime) > min(eventTime) + INTERVAL 10 MINUTE AS farApart
FROM bronze WHERE {sql.IS_VALID} GROUP BY transactionId HAVING count(*) > 1"""


def unscreened_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize large payments that bypass detection because they fail amount or currency validation."""
    return quality.find_unscreened_payments(ArchiveReader(spark, data_dir).bronze())


UNSCREENED_PAYMENTS_SQL = f"""
WITH {sql.BRONZE_CTE}
SELECT userId, upper(currency) AS currency, count(DISTINCT transactionId) AS paymentCount, max(amount) AS maxAmount,
    max(eventTime) AS lastTime
FROM bronze
WHERE transactionId IS NOT NULL AND eventTime IS NOT NULL AND isfinite(amount) AND amount > 2000
    AND transactionId NOT IN (SELECT transactionId FROM bronze WHERE {sql.IS_VALID})
GROUP BY ALL"""


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each Bronze column: null count, distinct count, most frequent value and maximum string length."""
    return quality.profile_columns(ArchiveReader(spark, data_dir).bronze())


BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS columnName, coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS nullCount,
        count(cell) AS distinctCount, coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS topCount,
        first(text ORDER BY copies DESC, text) FILTER (text IS NOT NULL) AS topValue, max(length(text)) AS maxLength
    FROM (
        SELECT "{name}" AS cell, CASE WHEN typeof("{name}") = 'VARCHAR' THEN "{name}"::VARCHAR END AS text,
            count(*) AS copies
        FROM bronze_transactions GROUP BY "{name}")""" for name in PAYMENT_SCHEMA.names)


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in each channel's amount distribution, which can signal stale thresholds."""
    return quality.compute_amount_drift(ArchiveReader(spark, data_dir).silver())


AMOUNT_DRIFT_SQL = f"""
WITH {sql.SILVER_CTE},
weeks AS (
    SELECT channel, date_trunc('week', eventTime)::DATE AS weekStart, count(*) AS txCount,
        list(len([cut FOR cut IN [5, 10, 20, 50, 100, 250, 800, 2000] IF amount > cut])) AS bands
    FROM silver GROUP BY ALL),
shares AS (
    SELECT channel, weekStart, txCount, band, (len([b FOR b IN bands IF b = band]) + 0.5) / (txCount + 4.5) AS share
    FROM (SELECT *, unnest(range(9)) AS band FROM weeks))
SELECT p.channel, p.weekStart, p.txCount, q.txCount AS previousCount,
    sum((p.share - q.share) * ln(p.share / q.share)) AS drift
FROM shares p JOIN shares q
    ON p.channel IS NOT DISTINCT FROM q.channel AND p.band = q.band AND p.weekStart = q.weekStart + 7
GROUP BY ALL"""
