"""Alert rule evaluation over alternative groupings of Silver, alert drill-downs, and backtests."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import detect, evaluation
from tillwatch.queries import common_sql as sql
from tillwatch.sources.archive import ArchiveReader

_WINDOWED_CTE = f"""{sql.SILVER_CTE},
windowed AS (
    SELECT *, {sql.WINDOW_START} AS windowStart, avg(amount) OVER w AS avgAmount, max(amount) OVER w AS maxAmount,
        CASE WHEN min(amount) OVER w < max(amount) OVER w THEN stddev_samp(amount) OVER w END AS stdAmount,
        count(*) OVER w AS txCount, sum(amount) OVER w AS totalAmount
    FROM silver WINDOW w AS (PARTITION BY userId, {sql.WINDOW_START}))"""


def user_window_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user windows, including non-anomalous ones, with a flag for each rule."""
    return detect.evaluate_rules(ArchiveReader(spark, data_dir).silver())


USER_WINDOW_FLAGS_SQL = f"""
WITH {sql.SILVER_CTE}, {sql.USER_WINDOWS_CTE}
SELECT * EXCLUDE (isAnomaly), {sql.SIGMA_HIT} AS sigmaHit, {sql.THRESHOLD_HIT} AS thresholdHit, isAnomaly
FROM user_windows"""


def sliding_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect alerts in five-minute windows with a one-minute slide, to catch bursts that span a window boundary."""
    return detect.detect_sliding_alerts(ArchiveReader(spark, data_dir).silver())


SLIDING_WINDOW_ALERTS_SQL = f"""
WITH {sql.SILVER_CTE},
spread AS (SELECT *, date_trunc('minute', eventTime) - to_minutes(unnest(range(5))) AS windowStart FROM silver)
SELECT * FROM (
    SELECT windowStart, windowStart + INTERVAL 5 MINUTE AS windowEnd, userId, {sql.PROFILE_AGGREGATES} FROM spread GROUP BY ALL)
WHERE {sql.IS_ANOMALY}"""


def merchant_device_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the alert rules per merchant and per device instead of per user."""
    return detect.detect_entity_alerts(ArchiveReader(spark, data_dir).silver())


MERCHANT_DEVICE_ALERTS_SQL = f"""
WITH {sql.SILVER_CTE},
parties AS (
    SELECT *, unnest(['merchant', 'device']) AS entityType, unnest([merchantId, deviceId]) AS entityId FROM silver)
SELECT * FROM (
    SELECT entityType, entityId, {sql.WINDOW_START} AS windowStart, {sql.PROFILE_AGGREGATES}
    FROM parties WHERE entityId IS NOT NULL GROUP BY ALL)
WHERE {sql.IS_ANOMALY}"""


def alert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions in each alert window for investigation, flagging the largest."""
    return evaluation.get_alert_transactions(ArchiveReader(spark, data_dir).silver())


ALERT_TRANSACTIONS_SQL = f"""
WITH {_WINDOWED_CTE}
SELECT transactionId, userId, merchantId, eventTime, amount, windowStart, txCount, amount / totalAmount AS amountShare,
    amount = maxAmount AS isPeak
FROM windowed WHERE {sql.IS_ANOMALY}"""


def segment_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and rate of alert-triggering transactions by country and channel, with subtotals."""
    return evaluation.compute_segment_alert_rates(
        ArchiveReader(spark, data_dir).silver()
    )


SEGMENT_ALERT_RATES_SQL = f"""
WITH {_WINDOWED_CTE},
segments AS (
    SELECT nullif(upper(trim(country, ' ')), '') AS country, nullif(lower(trim(channel, ' ')), '') AS channel, amount,
        {sql.IS_ANOMALY} AND amount = maxAmount AS triggers
    FROM windowed)
SELECT ['both', 'country', 'channel', 'all'][grouping(country, channel) + 1] AS grain, country, channel,
    count(*) AS txCount, sum(amount) AS totalAmount, count(*) FILTER (triggers) AS triggerCount,
    count(*) FILTER (triggers) / nullif(count(*), 0) AS triggerRate
FROM segments GROUP BY CUBE (country, channel)"""


def detector_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall against the labels."""
    return evaluation.build_scorecard(ArchiveReader(spark, data_dir).silver())


DETECTOR_SCORECARD_SQL = f"""
WITH {sql.SILVER_CTE},
windows AS (
    SELECT {sql.PROFILE_AGGREGATES}, coalesce(bool_or(isInjectedAnomaly), false) AS positive
    FROM silver GROUP BY userId, {sql.WINDOW_START}),
verdicts AS (
    SELECT positive, unnest(['threshold', 'sigma', 'either']) AS ruleName,
        coalesce(unnest([{sql.THRESHOLD_HIT}, {sql.SIGMA_HIT}, {sql.IS_ANOMALY}]), false) AS fired
    FROM windows)
SELECT ruleName, count(*) FILTER (fired AND positive) AS truePositives,
    count(*) FILTER (fired AND NOT positive) AS falsePositives,
    count(*) FILTER (NOT fired AND positive) AS falseNegatives,
    count(*) FILTER (NOT fired AND NOT positive) AS trueNegatives,
    avg(positive::INTEGER) FILTER (fired) AS precisionRate, avg(fired::INTEGER) FILTER (positive) AS recallRate
FROM (SELECT unnest(['threshold', 'sigma', 'either']) AS ruleName) LEFT JOIN verdicts USING (ruleName)
GROUP BY ruleName"""


def rule_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the detector over a grid of window durations, sigma factors and amount thresholds."""
    return evaluation.sweep_parameters(ArchiveReader(spark, data_dir).silver())


RULE_PARAMETER_SWEEP_SQL = f"""
WITH {sql.SILVER_CTE},
windows AS (
    SELECT windowMinutes, {sql.PROFILE_AGGREGATES}, count(*) FILTER (isInjectedAnomaly) AS anomalies
    FROM (SELECT *, unnest([1, 5, 15]) AS windowMinutes FROM silver)
    GROUP BY windowMinutes, userId, time_bucket(to_minutes(windowMinutes), eventTime)),
grid AS (
    SELECT *, unnest([800, 2000, 5000]) AS amountLimit FROM (
        SELECT *, unnest([2, 3, 4]) AS sigmaFactor FROM (SELECT unnest([1, 5, 15]) AS windowMinutes))),
verdicts AS (
    SELECT *, coalesce(maxAmount > amountLimit OR maxAmount > avgAmount + sigmaFactor * stdAmount + 0.000001, false)
        AS alerts
    FROM grid LEFT JOIN windows USING (windowMinutes))
SELECT windowMinutes, sigmaFactor, amountLimit, count(txCount) AS windowCount, count(*) FILTER (alerts) AS alertCount,
    count(*) FILTER (alerts AND anomalies > 0) AS trueAlerts,
    coalesce(sum(anomalies) FILTER (alerts), 0)::BIGINT AS caughtPayments,
    coalesce(sum(anomalies) FILTER (NOT alerts), 0)::BIGINT AS missedPayments
FROM verdicts GROUP BY ALL"""
