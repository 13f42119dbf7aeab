"""Common point of purchase analysis: trace labelled anomalies to merchants where card data may have leaked."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.codes import is_non_empty
from tillwatch.functions.rules import is_labelled_anomaly
from tillwatch.operators.running import with_trailing_sums
from tillwatch.operators.skew import materialize_if_needed
from tillwatch.sources.scratch import materialize

ATTRIBUTION_WINDOW = timedelta(hours=72)


def find_compromised_merchants(
    silver: DataFrame, attribution_window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Compute each merchant's customer count, victim count, exposure period and `lift` over the overall victim rate.

    A victim had a labelled anomaly elsewhere at most `attribution_window` after a purchase. Subsequent
    anomalies are counted per user, and per user and merchant; if the first count is greater, at least
    one occurred elsewhere. This avoids joining purchases to anomalies.
    """
    payments = silver.filter(is_non_empty("userId")).select(
        "transactionId",
        "userId",
        "merchantId",
        "eventTime",
        is_labelled_anomaly().alias("isAnomaly"),
        F.timestamp_micros(-F.unix_micros("eventTime")).alias("mirroredTime"),
    )
    is_purchase = ~F.col("isAnomaly") & F.isnotnull("merchantId")

    def count_later_anomalies(df: DataFrame, key: str, output_col: str) -> DataFrame:
        anomalies = {output_col: F.col("isAnomaly").cast("int")}
        return with_trailing_sums(
            df, key, "mirroredTime", attribution_window, anomalies, include_now=False
        )

    candidates = materialize_if_needed(
        count_later_anomalies(payments, "userId", "anywhere").filter(
            "isAnomaly OR anywhere > 0"
        )
    )
    anomaly_counts = count_later_anomalies(
        candidates.withColumn("account", F.struct("userId", "merchantId")),
        "account",
        "here",
    )
    exposures = anomaly_counts.filter(is_purchase & (F.col("anywhere") > F.col("here")))
    purchases = payments.filter(is_purchase).select("merchantId", "userId")
    merchants = materialize(
        purchases.unionByName(
            exposures.select("merchantId", "userId", "eventTime"),
            allowMissingColumns=True,
        )
        .groupBy("merchantId", "userId")
        .agg(F.min("eventTime").alias("first"), F.max("eventTime").alias("last"))
        .groupBy("merchantId")
        .agg(
            F.count("*").alias("customerCount"),
            F.count("first").alias("victimCount"),
            F.min("first").alias("firstExposure"),
            F.max("last").alias("lastExposure"),
        )
    )
    overall_rate = merchants.agg(
        F.try_divide(F.sum("victimCount"), F.sum("customerCount"))
    ).scalar()
    return merchants.withColumn(
        "lift",
        F.try_divide(F.col("victimCount") / F.col("customerCount"), overall_rate),
    )
