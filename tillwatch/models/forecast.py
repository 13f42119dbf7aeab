"""A seasonal forecast of alerts per hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.times import (
    HOUR,
    floor_timestamp,
    day_window_starts,
    utc_date,
    utc_hour,
)
from tillwatch.operators.skew import materialize_if_needed

# Training counts are capped at this many Poisson standard deviations above their hour-of-day mean.
_SPIKE_DEVIATIONS = 4


def count_hourly_alerts(alerts: DataFrame, test_days: int) -> DataFrame:
    """Count alerts for every hour from the first to the last alert date; `isTest` marks the final `test_days`."""
    hour = floor_timestamp("windowStart", HOUR).alias("hourStart")
    counts = materialize_if_needed(
        alerts.groupBy(hour).agg(F.count("*").alias("actualCount"))
    )
    first_date = utc_date(F.min("hourStart"))
    last_date = utc_date(F.max("hourStart"))
    test_start = F.date_sub(last_date, test_days - 1)
    hour_spine = (
        counts.agg(
            test_start.alias("testStart"),
            F.sequence(F.least(first_date, test_start), last_date).alias("dates"),
        )
        .withColumn("date", F.explode("dates"))
        .withColumn("hourStart", F.explode(day_window_starts("date", HOUR)))
        .select("hourStart", (F.col("date") >= F.col("testStart")).alias("isTest"))
    )
    return hour_spine.join(counts, "hourStart", "left").fillna({"actualCount": 0})


def forecast_alert_volume(alerts: DataFrame, test_days: int = 7) -> DataFrame:
    """Return forecast and actual hourly counts for the last `test_days`, training on the earlier hours.

    The forecast is the hour-of-day mean times a weekday factor, equivalent to a Poisson regression
    on those two features. One-off spikes are capped first, so they are not forecast to recur.
    Each window partition holds at most one row per date or per hour of history.
    """
    hour = utc_hour("hourStart")
    weekday = F.weekday(utc_date("hourStart"))
    train_count = F.when(~F.col("isTest"), F.col("actualCount"))
    baseline = _mean_by(train_count, hour)
    capped_count = F.when(
        train_count.isNotNull(),
        F.least(train_count, baseline + _SPIKE_DEVIATIONS * F.sqrt(baseline) + 1),
    )
    weekday_factor = F.try_divide(
        F.col("weekdayMean"), _mean_by(F.col("hourMean"), weekday)
    )
    return (
        count_hourly_alerts(alerts, test_days)
        .withColumn("damped", capped_count)
        .withColumn("hourMean", _mean_by(F.col("damped"), hour))
        .withColumn("weekdayMean", _mean_by(F.col("damped"), weekday))
        .withColumn(
            "forecastCount",
            F.coalesce(F.col("hourMean") * weekday_factor, "hourMean", F.lit(0.0)),
        )
        .filter("isTest")
        .select("hourStart", "actualCount", "forecastCount")
    )


def _mean_by(value: Column, partition_key: Column) -> Column:
    return F.avg(value).over(Window.partitionBy(partition_key))
