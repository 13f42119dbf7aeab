"""Batch reports over the alert table. They count alerts, not the underlying payments."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.rules import sigma_rule, threshold_rule
from tillwatch.functions.times import (
    DAY,
    local_date,
    to_micros,
    micros_between,
    floor_timestamp,
    day_window_starts,
    utc_date,
)
from tillwatch.operators.detect import flatten_window
from tillwatch.operators.running import with_running_aggregates, sum_before
from tillwatch.operators.skew import materialize_if_needed
from tillwatch.settings import DEFAULT_RULES, WINDOW_DURATION, Rules

BUSINESS_ZONE = "Europe/Zurich"


def alert_details(alerts: DataFrame) -> DataFrame:
    """Select the alert columns shown in the dashboard's detail table."""
    return flatten_window(alerts).select(
        "userId", "avgAmount", "maxAmount", "txCount", "windowStart", "windowEnd"
    )


def with_event_date(alerts: DataFrame) -> DataFrame:
    """Add `eventDate`, the UTC date on which the window starts."""
    return flatten_window(alerts).withColumn("eventDate", utc_date("windowStart"))


def alerts_over_time(alerts: DataFrame) -> DataFrame:
    """Count alerts per window start, in chronological order. Windows without alerts are omitted."""
    return sort_for_dashboard(
        "trend", _count_alerts(flatten_window(alerts), "windowStart")
    )


def top_users(alerts: DataFrame, n: int | None = None) -> DataFrame:
    """Return users by descending alert count, breaking ties by ID. Limit to the top `n` if given."""
    ranked = sort_for_dashboard("users", _count_alerts(alerts, "userId"))
    return ranked if n is None else ranked.limit(n)


def build_dashboard_tables(alerts: DataFrame) -> dict[str, DataFrame]:
    """Return the four dashboard datasets, keyed by name."""
    return {
        "alerts": alerts,
        "trend": alerts_over_time(alerts),
        "users": top_users(alerts),
        "details": alert_details(alerts),
    }


def sort_for_dashboard(dataset: str, rows: DataFrame) -> DataFrame:
    """Sort a dashboard dataset into its display order, if it has one."""
    order_cols = {
        "trend": ["windowStart"],
        "users": [F.desc("anomalyCount"), "userId"],
    }.get(dataset)
    return rows if order_cols is None else rows.orderBy(*order_cols)


def daily_stats(alerts: DataFrame) -> DataFrame:
    """Compute the alert count, distinct non-null user count, and mean and maximum `maxAmount` per UTC date."""
    per_user = _aggregate_by_user(with_event_date(alerts), "eventDate")
    return _aggregate_by_period(per_user, ["eventDate"]).orderBy("eventDate")


def build_calendar_rollup(
    alerts: DataFrame, timezone: str = BUSINESS_ZONE
) -> DataFrame:
    """Roll up the daily statistics by local day, week (starting Monday), month and overall.

    Distinct user counts are exact at each grain: a user with alerts on two days counts once in the week.
    """
    day = F.col("day")
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("periodStart"))
        for grain, start in period_starts.items()
    ]
    per_user = (
        _aggregate_by_user(alerts, local_date("windowStart", timezone).alias("day"))
        .select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "periodStart", "userId")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.sum("peaks").alias("peaks"),
            F.max("peak").alias("peak"),
        )
    )
    return _aggregate_by_period(per_user, ["grain", "periodStart"])


def build_rule_breakdown(alerts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate alerts by date and the rules their stored metrics trigger, with each cause's daily share."""
    exceeds_threshold = threshold_rule(rules.amount_limit)
    exceeds_sigma = sigma_rule(rules.sigma_factor)
    cause = (
        F.when(exceeds_threshold & exceeds_sigma, "both")
        .when(exceeds_threshold, "threshold")
        .when(exceeds_sigma, "sigma")
        .otherwise("neither")
    )
    per_cause = (
        with_event_date(alerts)
        .groupBy("eventDate", cause.alias("cause"))
        .agg(
            F.count("*").alias("anomalyCount"),
            F.sum("txCount").alias("txCount"),
            F.avg("maxAmount").alias("avgAnomalyAmount"),
        )
    )
    daily_total = F.sum("anomalyCount").over(Window.partitionBy("eventDate"))
    return per_cause.withColumn("dayShare", F.col("anomalyCount") / daily_total)


def detect_trend_spikes(
    alerts: DataFrame,
    window_duration: timedelta = WINDOW_DURATION,
    spike_factor: int = 5,
    min_alerts: int = 3,
) -> DataFrame:
    """Flag spikes in the alert trend, zero-filling empty windows on every date that has an alert.

    A window is a spike if its count is at least `min_alerts` and exceeds `spike_factor` times the mean of the
    preceding 24 hours. Each date is computed independently from its own and the previous date's counts.
    """
    window_starts = alerts.select(
        floor_timestamp("windowStart", window_duration).alias("windowStart")
    )
    counts = with_event_date(
        materialize_if_needed(_count_alerts(window_starts, "windowStart"))
    )
    date = F.col("eventDate")
    time_spine = (
        counts.select(date)
        .distinct()
        .withColumn("windowStart", F.explode(day_window_starts(date, window_duration)))
    )
    filled_counts = time_spine.join(
        counts, ["eventDate", "windowStart"], "left"
    ).fillna({"anomalyCount": 0})
    lookback_counts = counts.withColumn("eventDate", F.date_add(date, 1))
    lookback_window = (
        Window.partitionBy(date)
        .orderBy(F.unix_micros("windowStart"))
        .rangeBetween(-to_micros(DAY), -1)
    )
    alert_count = F.col("anomalyCount")
    prior_count = F.col("priorDayCount")
    return (
        filled_counts.unionByName(lookback_counts)
        .withColumn(
            "priorDayCount",
            F.coalesce(F.sum(alert_count).over(lookback_window), F.lit(0)),
        )
        .filter(date == utc_date("windowStart"))
        .withColumn(
            "isSpike",
            (alert_count >= min_alerts)
            & ((DAY // window_duration) * alert_count > spike_factor * prior_count),
        )
        .drop("eventDate")
    )


def group_alert_episodes(alerts: DataFrame) -> DataFrame:
    """Merge each user's contiguous alert windows into episodes, so each incident is reviewed once.

    Uses gaps and islands: the window start minus the total duration of the user's earlier alerts is
    constant within an episode and increases at every gap, so it serves as the episode key.
    """
    with_prior_duration = with_running_aggregates(
        alerts,
        ["userId"],
        ["windowStart"],
        alertedBefore=sum_before(micros_between("windowStart", "windowEnd")),
    )
    return (
        with_prior_duration.groupBy(
            "userId",
            (F.unix_micros("windowStart") - F.col("alertedBefore")).alias("episode"),
        )
        .agg(
            F.min("windowStart").alias("episodeStart"),
            F.max("windowEnd").alias("episodeEnd"),
            F.count("*").alias("anomalyCount"),
            F.sum("txCount").alias("txCount"),
            F.max("maxAmount").alias("maxAmount"),
            F.sum(F.col("avgAmount") * F.col("txCount")).alias("totalAmount"),
        )
        .drop("episode")
    )


def rank_daily_top_users(alerts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` users by alert count per date, with their total alerts on earlier dates.

    Each user's window partition has one row per date, and Spark keeps only the top `n` per date
    in each task before the ranking shuffle.
    """
    per_user = _aggregate_by_user(
        with_event_date(alerts).filter(F.col("userId").isNotNull()), "eventDate"
    )
    history_window = (
        Window.partitionBy("userId")
        .orderBy("eventDate")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_window = Window.partitionBy("eventDate").orderBy(
        F.desc("alerts"), F.desc("peak"), "userId"
    )
    return (
        per_user.withColumn(
            "earlierAlerts", F.coalesce(F.sum("alerts").over(history_window), F.lit(0))
        )
        .withColumn("userRank", F.row_number().over(rank_window))
        .filter(F.col("userRank") <= n)
        .withColumnsRenamed({"alerts": "anomalyCount", "peak": "maxAmount"})
        .select(
            "eventDate",
            "userRank",
            "userId",
            "anomalyCount",
            "maxAmount",
            "earlierAlerts",
        )
    )


def _count_alerts(alerts: DataFrame, key: str) -> DataFrame:
    return alerts.groupBy(key).agg(F.count("*").alias("anomalyCount"))


def _aggregate_by_user(alerts: DataFrame, period: Column | str) -> DataFrame:
    """Compute the alert count and the sum and maximum of `maxAmount` per period and user."""
    return alerts.groupBy(period, "userId").agg(
        F.count("*").alias("alerts"),
        F.sum("maxAmount").alias("peaks"),
        F.max("maxAmount").alias("peak"),
    )


def _aggregate_by_period(per_user: DataFrame, period_cols: Sequence[str]) -> DataFrame:
    return per_user.groupBy(*period_cols).agg(
        F.sum("alerts").alias("anomalyCount"),
        F.count("userId").alias("usersWithAnomalies"),
        (F.sum("peaks") / F.sum("alerts")).alias("avgAnomalyAmount"),
        F.max("peak").alias("maxAnomalyAmount"),
    )
