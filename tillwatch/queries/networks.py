"""Graph queries over users linked by shared devices and merchants."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import leaks, networks
from tillwatch.queries import common_sql as sql
from tillwatch.sources.archive import ArchiveReader


def device_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ring (connected component in the shared-device graph) with its labelled anomalies."""
    return networks.find_device_rings(ArchiveReader(spark, data_dir).silver())


def alert_proximity_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's shared-device hop distance to a user with an alert in the last week of the history."""
    archive = ArchiveReader(spark, data_dir)
    return networks.compute_device_hops(
        archive.silver(), networks.get_recently_alerted_users(archive.alerts())
    )


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user and merchant by propagating risk from users with labelled anomalies."""
    return networks.propagate_risk(ArchiveReader(spark, data_dir).silver())


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each merchant's customers who had a labelled anomaly elsewhere within three days after a purchase."""
    return leaks.find_compromised_merchants(ArchiveReader(spark, data_dir).silver())


COMPROMISED_MERCHANTS_SQL = f"""
WITH {sql.SILVER_CTE},
purchases AS (
    SELECT *, EXISTS (
        SELECT 1 FROM silver a
        WHERE a.isInjectedAnomaly AND a.userId = p.userId AND a.merchantId IS DISTINCT FROM p.merchantId
            AND a.eventTime > p.eventTime AND a.eventTime <= p.eventTime + INTERVAL 72 HOUR) AS isFollowed
    FROM silver p WHERE userId <> '' AND merchantId IS NOT NULL AND isInjectedAnomaly IS NOT TRUE),
merchants AS (
    SELECT merchantId, count(DISTINCT userId) AS customerCount,
        count(DISTINCT userId) FILTER (isFollowed) AS victimCount,
        min(eventTime) FILTER (isFollowed) AS firstExposure, max(eventTime) FILTER (isFollowed) AS lastExposure
    FROM purchases GROUP BY merchantId)
SELECT *, victimCount / customerCount / nullif(sum(victimCount) OVER () / sum(customerCount) OVER (), 0) AS lift
FROM merchants"""
