"""Labelled synthetic data for testing detection without waiting for real fraud."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import synthetic
from tillwatch.sources.archive import ArchiveReader


def inject_test_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of Silver with one in twenty payments replaced by a labelled anomaly."""
    payments_df = ArchiveReader(spark, data_dir).silver()
    return synthetic.inject_anomalies(
        payments_df.select(
            "transactionId",
            "userId",
            "eventTime",
            "amount",
            "country",
            "channel",
            "isInjectedAnomaly",
        )
    )
