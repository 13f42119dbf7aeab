"""Batch queries for inspecting the output of each step in the main pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tillwatch.functions import rules
from tillwatch.operators import clean, detect, ingest, reports
from tillwatch.queries import common_sql as sql
from tillwatch.schemas import record
from tillwatch.sources.archive import ArchiveReader

_POSITION_COLUMNS = ("partitionId", "sequenceNumber")


def decode_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message body to a string."""
    return ingest.decode_body(
        ArchiveReader(spark, data_dir).messages(), keep=_POSITION_COLUMNS
    )


DECODE_BODY_SQL = (
    "SELECT partitionId, sequenceNumber, try(decode(body)) AS json FROM hub_messages"
)


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the declared fields of each message, preserving its broker position."""
    return ingest.parse_messages(decode_body(spark, data_dir))


PARSE_MESSAGES_SQL = f"WITH {sql.PARSED_CTE} SELECT {sql.MESSAGE_COLUMNS}, partitionId, sequenceNumber FROM parsed"


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw Bronze timestamp alongside its parsed event time."""
    return ingest.with_event_time(
        ArchiveReader(spark, data_dir).bronze().select("transactionId", "timestamp")
    )


WITH_EVENT_TIME_SQL = f'SELECT transactionId, "timestamp", {sql.EVENT_TIME} AS eventTime FROM bronze_transactions'


def to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw message to a Bronze row."""
    return ingest.to_bronze(ArchiveReader(spark, data_dir).messages())


TO_BRONZE_SQL = (
    f"WITH {sql.PARSED_CTE} SELECT {sql.MESSAGE_COLUMNS}, eventTime FROM parsed"
)


def normalize_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each amount as a string and cast it to double, which also recovers quoted amounts."""
    string_amounts_df = ingest.parse_messages(
        decode_body(spark, data_dir), record(amount=StringType())
    )
    return clean.normalize_amount(string_amounts_df)


NORMALIZE_AMOUNT_SQL = f"""
WITH {sql.PARSED_CTE} SELECT try_cast(object ->> 'amount' AS DOUBLE) AS amount, partitionId, sequenceNumber FROM parsed"""


def normalize_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze rows with uppercase currency codes."""
    return clean.normalize_currency(ArchiveReader(spark, data_dir).bronze())


NORMALIZE_CURRENCY_SQL = (
    f"WITH {sql.BRONZE_CTE} SELECT * REPLACE (upper(currency) AS currency) FROM bronze"
)


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze rows with a non-null transaction ID, event time and amount."""
    return clean.require_fields(ArchiveReader(spark, data_dir).bronze())


REQUIRE_FIELDS_SQL = f"""
WITH {sql.BRONZE_CTE}
SELECT * FROM bronze WHERE transactionId IS NOT NULL AND eventTime IS NOT NULL AND amount IS NOT NULL"""


def filter_amount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze rows with an amount in the valid range."""
    return clean.filter_amount_range(ArchiveReader(spark, data_dir).bronze())


FILTER_AMOUNT_RANGE_SQL = (
    f"WITH {sql.BRONZE_CTE} SELECT * FROM bronze WHERE amount > 0 AND amount < 10000"
)


def filter_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze rows in the accepted currency, matched case-insensitively."""
    return clean.filter_currency(normalize_currency(spark, data_dir))


FILTER_CURRENCY_SQL = f"SELECT * FROM ({NORMALIZE_CURRENCY_SQL}) WHERE currency = 'CHF'"


def to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate Bronze to one row per payment."""
    return clean.to_silver(ArchiveReader(spark, data_dir).bronze())


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each payment to its five-minute tumbling window."""
    payments_df = ArchiveReader(spark, data_dir).silver()
    return detect.flatten_window(
        payments_df.select(
            detect.time_window(payments_df), "transactionId", "eventTime"
        )
    )


TUMBLING_WINDOW_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT {sql.WINDOW_START} AS windowStart, {sql.WINDOW_START} + INTERVAL 5 MINUTE AS windowEnd, transactionId, eventTime
FROM silver"""


def user_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean amount and payment count per user and window."""
    return detect.compute_user_window_stats(ArchiveReader(spark, data_dir).silver())


USER_WINDOW_STATS_SQL = f"""
WITH {sql.SILVER_CTE}, {sql.USER_WINDOWS_CTE} SELECT windowStart, windowEnd, userId, avgAmount, txCount FROM user_windows"""


def user_window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the aggregates used by the anomaly rules, per user and window."""
    return detect.compute_user_window_profile(ArchiveReader(spark, data_dir).silver())


USER_WINDOW_PROFILE_SQL = f"WITH {sql.SILVER_CTE}, {sql.USER_WINDOWS_CTE} SELECT * EXCLUDE (isAnomaly) FROM user_windows"


def sigma_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user windows that trigger the standard deviation rule."""
    return user_window_profile(spark, data_dir).filter(rules.sigma_rule())


SIGMA_RULE_SQL = f"{USER_WINDOW_PROFILE_SQL} WHERE {sql.SIGMA_HIT}"


def threshold_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user windows that trigger the fixed threshold rule."""
    return user_window_profile(spark, data_dir).filter(rules.threshold_rule())


THRESHOLD_RULE_SQL = f"{USER_WINDOW_PROFILE_SQL} WHERE {sql.THRESHOLD_HIT}"


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the combined anomaly flag to each user window. The flag is null for a single payment within the limit."""
    return detect.flag_anomalies(user_window_profile(spark, data_dir))


FLAG_ANOMALIES_SQL = (
    f"WITH {sql.SILVER_CTE}, {sql.USER_WINDOWS_CTE} SELECT * FROM user_windows"
)


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user windows that trigger either anomaly rule."""
    return detect.detect_anomalies(ArchiveReader(spark, data_dir).silver())


DETECT_ANOMALIES_SQL = f"WITH {sql.SILVER_CTE}, {sql.USER_WINDOWS_CTE} SELECT * FROM user_windows WHERE isAnomaly"


def with_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the reporting date to each alert."""
    return reports.with_event_date(ArchiveReader(spark, data_dir).alerts())


WITH_EVENT_DATE_SQL = (
    f"WITH {sql.ALERTS_CTE} SELECT *, windowStart::DATE AS eventDate FROM alerts"
)


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily alert statistics, ordered by date, without writing them to a table."""
    return reports.daily_stats(ArchiveReader(spark, data_dir).alerts())


DAILY_STATS_SQL = f"""
WITH {sql.ALERTS_CTE} SELECT windowStart::DATE AS eventDate, {sql.PERIOD_STATS} FROM alerts GROUP BY ALL ORDER BY ALL"""
