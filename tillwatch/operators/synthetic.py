"""Inject labelled anomalies into a copy of real batch or streaming data. Output is deterministic for a given seed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.draws import KeyedRandom

# Distribution of injected anomalies: rate, country and channel weights, and uniform amount range.
ANOMALY_RATE = 0.05
ANOMALY_COUNTRY_WEIGHTS = {"US": 1, "GB": 1}
ANOMALY_CHANNEL_WEIGHTS = {"ecom": 1, "atm": 1}
ANOMALY_AMOUNT_RANGE = (800.0, 5000.0)


def inject_anomalies(
    payments: DataFrame, rate: float = ANOMALY_RATE, seed: int = 0
) -> DataFrame:
    """Turn a fraction of the payments into labelled anomalies, flagging them in the `planted` column.

    Row selection and replacement values depend only on `transactionId` and `seed`.
    """
    rng = KeyedRandom(F.col("transactionId"), seed)
    anomaly_values = {
        "amount": F.round(rng.uniform("anomaly amount", *ANOMALY_AMOUNT_RANGE), 2),
        "country": rng.choice("anomaly country", ANOMALY_COUNTRY_WEIGHTS),
        "channel": rng.choice("anomaly channel", ANOMALY_CHANNEL_WEIGHTS),
        "isInjectedAnomaly": F.lit(True),
    }
    return payments.withColumn("planted", rng.uniform("planted") < rate).withColumns(
        {
            name: F.when(F.col("planted"), value).otherwise(F.col(name))
            for name, value in anomaly_values.items()
        }
    )
