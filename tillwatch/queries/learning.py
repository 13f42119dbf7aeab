"""Models trained on archived transactions and alerts."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.forecast import forecast_alert_volume
from tillwatch.models.limits import learn_amount_limits
from tillwatch.models.peer_groups import find_peer_groups
from tillwatch.models.rarity import compute_rarity_scores
from tillwatch.plans.scoring import ModelScorer
from tillwatch.sources.archive import ArchiveReader
from tillwatch.sources.tables import overwrite_table
from tillwatch.streaming.sinks import append_backlog


def anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an anomaly classifier, then score the most recent week as a holdout set."""
    archive = ArchiveReader(spark, data_dir)
    return ModelScorer(archive.temporary_lake()).backtest(archive.silver())


def model_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on Silver, save it, and use it to score every valid message in the stream."""
    archive = ArchiveReader(spark, data_dir)
    lake = archive.temporary_lake()
    scorer = ModelScorer(lake)
    scorer.learn(archive.silver())
    return append_backlog(
        scorer.score(archive.message_stream()), lake.table("gold", "payment_scores")
    )


def learned_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the amount threshold with the best F1 score per channel and compare it with the fixed threshold."""
    return learn_amount_limits(ArchiveReader(spark, data_dir).silver())


LEARNED_AMOUNT_LIMITS_SQL = """
WITH labelled AS (
    SELECT lower(trim(channel, ' ')) AS channel, amount, isInjectedAnomaly AS positive
    FROM silver_transactions WHERE isInjectedAnomaly IS NOT NULL),
channels AS (
    SELECT channel, count(*) AS txCount, count(*) FILTER (positive) AS positiveCount,
        count(*) FILTER (amount > 2000) AS fixedFlagged, count(*) FILTER (amount > 2000 AND positive) AS fixedCaught
    FROM labelled GROUP BY channel HAVING bool_or(positive)),
candidates AS (
    SELECT channel, amount AS bestLimit, count(positive) OVER higher AS flaggedCount,
        count(*) FILTER (positive) OVER higher AS caught
    FROM (SELECT * FROM labelled UNION ALL SELECT channel, 0, NULL FROM channels)
    WINDOW higher AS (
        PARTITION BY channel ORDER BY amount RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING EXCLUDE GROUP))
SELECT c.channel, txCount, positiveCount, bestLimit, flaggedCount,
    2 * caught / (flaggedCount + positiveCount) AS bestQuality,
    2 * fixedCaught / (fixedFlagged + positiveCount) AS fixedQuality
FROM channels c JOIN candidates k ON c.channel IS NOT DISTINCT FROM k.channel
QUALIFY row_number() OVER (PARTITION BY c.channel ORDER BY bestQuality DESC, bestLimit DESC) = 1"""


def user_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five peer groups by spending behaviour and save the centroids."""
    archive = ArchiveReader(spark, data_dir)
    peer_groups = find_peer_groups(archive.silver())
    overwrite_table(
        peer_groups.centres, archive.temporary_lake().table("models", "peer_groups")
    )
    return peer_groups.members


def alert_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly alert counts for the last week of the alert history."""
    return forecast_alert_volume(ArchiveReader(spark, data_dir).alerts())


def unsupervised_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised rarity score from each transaction's amount, country, channel, hour and device."""
    return compute_rarity_scores(ArchiveReader(spark, data_dir).silver())
