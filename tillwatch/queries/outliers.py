"""Additional outlier detection queries based on user history, peer comparison and payment timing."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import clipping, outliers, patterns
from tillwatch.queries import common_sql as sql
from tillwatch.sources.archive import ArchiveReader


def leave_one_out_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows whose maximum is a leave-one-out outlier, including windows too small for the standard rule."""
    return outliers.find_leave_one_out_outliers(ArchiveReader(spark, data_dir).silver())


LEAVE_ONE_OUT_OUTLIERS_SQL = f"""
WITH {sql.SILVER_CTE},
windows AS (
    SELECT {sql.WINDOW_START} AS windowStart, userId, count(*) AS txCount, max(amount) AS maxAmount,
        list(amount ORDER BY amount DESC)[2:] AS rest
    FROM silver GROUP BY windowStart, userId HAVING count(*) >= 5)
SELECT * EXCLUDE (rest), list_avg(rest) AS restAvg, list_avg(rest) + 3 * list_stddev_samp(rest) AS limitAmount
FROM windows WHERE maxAmount > limitAmount + 0.000001"""


def user_history_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments far above the user's trailing seven-day baseline."""
    return outliers.find_history_outliers(ArchiveReader(spark, data_dir).silver())


USER_HISTORY_OUTLIERS_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT transactionId, userId, eventTime, amount, count(*) OVER w AS historyCount, avg(amount) OVER w AS historyAvg,
    avg(amount) OVER w + 3 * stddev_samp(amount) OVER w AS limitAmount
FROM silver WHERE userId IS NOT NULL
WINDOW w AS (
    PARTITION BY userId ORDER BY eventTime
    RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY historyCount >= 10 AND amount > limitAmount + 0.000001"""


def robust_merchant_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments far above the merchant's median using the modified z-score, which resists outlier masking."""
    return outliers.find_robust_outliers(ArchiveReader(spark, data_dir).silver())


ROBUST_MERCHANT_OUTLIERS_SQL = """
WITH centred AS (
    SELECT transactionId, merchantId, amount, median(amount) OVER (PARTITION BY merchantId) AS medianAmount
    FROM silver_transactions WHERE merchantId IS NOT NULL QUALIFY count(*) OVER (PARTITION BY merchantId) >= 10),
scaled AS (SELECT *, median(abs(amount - medianAmount)) OVER (PARTITION BY merchantId) AS medianDeviation FROM centred)
SELECT *, 0.6745 * (amount - medianAmount) / nullif(medianDeviation, 0) AS score FROM scaled WHERE score > 3.5"""


def sigma_clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's spending baseline by sigma clipping until no outliers remain."""
    return clipping.compute_sigma_clipped_baselines(
        ArchiveReader(spark, data_dir).silver()
    )


SIGMA_CLIPPED_BASELINES_SQL = """
WITH RECURSIVE passes AS (
    SELECT userId, 0 AS pass, count(*) AS txCount, list(amount) AS kept
    FROM silver_transactions WHERE userId IS NOT NULL GROUP BY userId
    UNION ALL
    SELECT userId, pass + 1, txCount, [amount FOR amount IN kept IF amount <= cutoff]
    FROM (SELECT *, list_avg(kept) + 3 * list_stddev_samp(kept) + 0.000001 AS cutoff FROM passes)
    WHERE list_max(kept) > cutoff)
SELECT userId, pass AS roundCount, len(kept) AS keptCount, txCount - len(kept) AS removedCount,
    list_avg(kept) AS avgAmount, list_stddev_samp(kept) AS stdAmount, list_max(kept) AS maxAmount
FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY userId)"""


def velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that bring a user's trailing one-minute payment count to ten or more."""
    return patterns.velocity_bursts(ArchiveReader(spark, data_dir).silver())


VELOCITY_BURSTS_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT transactionId, userId, eventTime, count(*) OVER w AS recentCount, sum(amount) OVER w AS recentAmount
FROM silver WHERE userId IS NOT NULL
WINDOW w AS (PARTITION BY userId ORDER BY epoch_us(eventTime) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW)
QUALIFY recentCount >= 10"""


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where a user's payments to one merchant exceed the limit in total but not individually."""
    return patterns.detect_split_payments(ArchiveReader(spark, data_dir).silver())


SPLIT_PAYMENTS_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT {sql.WINDOW_START} AS windowStart, userId, merchantId, count(*) AS txCount, sum(amount) AS totalAmount,
    max(amount) AS maxAmount
FROM silver WHERE userId IS NOT NULL AND merchantId IS NOT NULL
GROUP BY ALL HAVING max(amount) <= 2000 AND sum(amount) > 2000.000001"""


def country_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect impossible travel: in-person payments by one user in two countries within 30 minutes."""
    return patterns.country_switches(ArchiveReader(spark, data_dir).silver())


COUNTRY_SWITCHES_SQL = f"""
WITH {sql.SILVER_CTE},
in_person AS (
    SELECT transactionId, userId, eventTime, upper(trim(country, ' ')) AS country FROM silver
    WHERE userId IS NOT NULL AND lower(trim(channel, ' ')) IN ('pos', 'atm') AND trim(country, ' ') <> '')
SELECT *, lag(transactionId) OVER w AS previousId, lag(country) OVER w AS previousCountry,
    epoch_us(eventTime) - lag(epoch_us(eventTime)) OVER w AS gapMicros
FROM in_person WINDOW w AS (PARTITION BY userId ORDER BY eventTime, transactionId)
QUALIFY country <> previousCountry AND gapMicros <= 1800000000"""


def new_device_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an established user's first payment from each previously unseen device."""
    return patterns.detect_new_device_payments(ArchiveReader(spark, data_dir).silver())


NEW_DEVICE_PAYMENTS_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT transactionId, userId, deviceId, eventTime, amount, count(*) OVER earlier AS earlierPayments,
    count(DISTINCT deviceId) OVER earlier AS knownDevices
FROM silver WHERE userId <> '' AND deviceId <> ''
WINDOW earlier AS (
    PARTITION BY userId ORDER BY eventTime, transactionId ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY userId, deviceId ORDER BY eventTime, transactionId) = 1
    AND eventTime >= min(eventTime) OVER earlier + INTERVAL 168 HOUR"""
