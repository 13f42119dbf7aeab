"""Trace alerts to their underlying payments and evaluate the rules against labelled anomalies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.codes import normalize_channel, normalize_country
from tillwatch.functions.rules import (
    amount_aggregates,
    exceeds_with_tolerance,
    is_labelled_anomaly,
    sigma_threshold,
    sigma_rule,
    threshold_rule,
)
from tillwatch.functions.times import MINUTE, floor_timestamp
from tillwatch.operators.detect import (
    aggregate_windows,
    flag_anomalies,
    filter_anomalies,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.skew import materialize_if_needed
from tillwatch.settings import DEFAULT_RULES, Rules
from tillwatch.sources.literals import create_single_column_df


def get_alert_transactions(
    silver: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the payments in each alerting window with their share of its total; `isPeak` marks the largest."""
    return _join_alerts(silver, rules, "inner").select(
        "transactionId",
        "userId",
        "merchantId",
        "eventTime",
        "amount",
        "windowStart",
        "txCount",
        (F.col("amount") / F.col("totalAmount")).alias("amountShare"),
        (F.col("amount") == F.col("maxAmount")).alias("isPeak"),
    )


def compute_segment_alert_rates(
    silver: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the share of payments that are the largest in an alerting window, by country and channel with subtotals."""
    country = F.nullif(normalize_country(), F.lit(""))
    channel = F.nullif(normalize_channel(), F.lit(""))
    null_col = F.lit(None)
    grains = {
        "both": (country, channel),
        "country": (country, null_col),
        "channel": (null_col, channel),
        "all": (null_col, null_col),
    }
    stack_args = [
        expr for grain, keys in grains.items() for expr in (F.lit(grain), *keys)
    ]
    return (
        _join_alerts(silver, rules, "left")
        .groupBy("country", "channel")
        .agg(
            F.count("*").alias("payments"),
            F.sum("amount").alias("total"),
            F.count_if(F.col("amount") == F.col("maxAmount")).alias("peaks"),
        )
        .select(
            F.stack(F.lit(len(grains)), *stack_args).alias(
                "grain", "country", "channel"
            ),
            "payments",
            "total",
            "peaks",
        )
        .unionByName(
            create_single_column_df(silver.sparkSession, "grain", ["all"]),
            allowMissingColumns=True,
        )
        .groupBy("grain", "country", "channel")
        .agg(
            _sum_or_zero("payments").alias("txCount"),
            F.sum("total").alias("totalAmount"),
            _sum_or_zero("peaks").alias("triggerCount"),
        )
        .withColumn("triggerRate", F.try_divide("triggerCount", "txCount"))
    )


def build_scorecard(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall. A window is positive if it has a labelled anomaly."""
    threshold_hit = threshold_rule(rules.amount_limit)
    sigma_hit = sigma_rule(rules.sigma_factor).eqNullSafe(True)
    is_positive = F.col("anomalies") > 0
    confusion_matrices = [
        F.struct(
            F.lit(name).alias("ruleName"),
            F.count_if(fired & is_positive).alias("truePositives"),
            F.count_if(fired & ~is_positive).alias("falsePositives"),
            F.count_if(~fired & is_positive).alias("falseNegatives"),
            F.count_if(~fired & ~is_positive).alias("trueNegatives"),
        )
        for name, fired in {
            "threshold": threshold_hit,
            "sigma": sigma_hit,
            "either": threshold_hit | sigma_hit,
        }.items()
    ]
    true_positives = F.col("truePositives")
    return (
        aggregate_windows(silver, rules.window, ["userId"], *_labelled_profile())
        .agg(F.array(confusion_matrices).alias("cards"))
        .select(F.inline("cards"))
        .withColumn(
            "precisionRate",
            F.try_divide(true_positives, true_positives + F.col("falsePositives")),
        )
        .withColumn(
            "recallRate",
            F.try_divide(true_positives, true_positives + F.col("falseNegatives")),
        )
    )


def sweep_parameters(
    silver: DataFrame,
    window_minutes: Sequence[int] = (1, 5, 15),
    sigma_factors: Sequence[float] = (2, 3, 4),
    amount_limits: Sequence[float] = (800, 2000, 5000),
) -> DataFrame:
    """Backtest the detector on every combination of window length, sigma factor and amount limit.

    Windows are first bucketed by the highest factor and the highest limit they exceed. The grid is
    evaluated on those few buckets, so a finer grid of factors and limits adds negligible cost.
    """
    window_starts = [
        floor_timestamp("eventTime", minutes * MINUTE).alias(str(minutes))
        for minutes in window_minutes
    ]
    factors = [
        F.when(
            exceeds_with_tolerance(F.col("maxAmount"), sigma_threshold(factor)), factor
        )
        for factor in sigma_factors
    ]
    limits = [F.when(threshold_rule(limit), limit) for limit in amount_limits]
    buckets = (
        silver.unpivot(
            ["userId", "amount", "isInjectedAnomaly"],
            window_starts,
            "minutes",
            "windowStart",
        )
        .groupBy(
            F.col("minutes").cast("int").alias("windowMinutes"), "windowStart", "userId"
        )
        .agg(*_labelled_profile())
        .groupBy(
            "windowMinutes",
            _greatest_or_null(factors).alias("brokenFactor"),
            _greatest_or_null(limits).alias("brokenLimit"),
        )
        .agg(
            F.count("*").alias("windows"),
            F.count_if(F.col("anomalies") > 0).alias("positives"),
            F.sum("anomalies").alias("anomalies"),
        )
    )
    any_rule_hit = (F.col("brokenFactor") >= F.col("sigmaFactor")) | (
        F.col("brokenLimit") >= F.col("amountLimit")
    )
    is_alert = any_rule_hit.eqNullSafe(True)
    return (
        buckets.unionByName(
            create_single_column_df(
                silver.sparkSession, "windowMinutes", window_minutes
            ),
            allowMissingColumns=True,
        )
        .withColumn("sigmaFactor", F.explode(F.lit(list(sigma_factors))))
        .withColumn("amountLimit", F.explode(F.lit(list(amount_limits))))
        .groupBy("windowMinutes", "sigmaFactor", "amountLimit")
        .agg(
            _sum_or_zero("windows").alias("windowCount"),
            _sum_or_zero("windows", is_alert).alias("alertCount"),
            _sum_or_zero("positives", is_alert).alias("trueAlerts"),
            _sum_or_zero("anomalies", is_alert).alias("caughtPayments"),
            _sum_or_zero("anomalies", ~is_alert).alias("missedPayments"),
        )
    )


def _join_alerts(silver: DataFrame, rules: Rules, how: str) -> DataFrame:
    """Join payments to the `txCount`, `totalAmount` and `maxAmount` of their window, if it has an alert."""
    join_keys = ["windowStart", "userId"]
    total_amount = F.sum("amount").alias("totalAmount")
    profiles = aggregate_windows(
        silver, rules.window, ["userId"], *amount_aggregates(), total_amount
    )
    alerts = filter_anomalies(flag_anomalies(profiles, rules)).select(
        *join_keys, "txCount", "totalAmount", "maxAmount"
    )
    payments = silver.withColumn(
        "windowStart", floor_timestamp("eventTime", rules.window)
    )
    return lookup_join(
        payments, materialize_if_needed(alerts), join_keys, ["transactionId"], how
    )


def _labelled_profile() -> list[Column]:
    return [*amount_aggregates(), F.count_if(is_labelled_anomaly()).alias("anomalies")]


def _greatest_or_null(values: Sequence[Column]) -> Column:
    return F.greatest(*values, F.lit(None))


def _sum_or_zero(column: str, condition: Column | None = None) -> Column:
    return F.coalesce(
        F.sum(column if condition is None else F.when(condition, F.col(column))),
        F.lit(0),
    )
