"""Amount limits learned from the anomaly labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.codes import normalize_channel
from tillwatch.operators.running import (
    with_running_aggregates,
    total_sum,
    cumulative_sum,
)
from tillwatch.operators.skew import materialize_if_needed
from tillwatch.settings import DEFAULT_RULES


def learn_amount_limits(
    silver: DataFrame, fixed_limit: float = DEFAULT_RULES.amount_limit
) -> DataFrame:
    """Find the limit with the best F1 score per channel, and report the F1 of `fixed_limit` for comparison.

    Every distinct amount in the channel, plus 0, is evaluated in one sorted pass; ties go to the higher limit.
    """
    amount = F.col("amount")
    tx_count = F.col("txCount")
    positives = F.col("positiveCount")
    amount_counts = (
        silver.filter(F.col("isInjectedAnomaly").isNotNull())
        .groupBy(normalize_channel().alias("channel"), "amount")
        .agg(
            F.count("*").alias("payments"),
            F.count_if("isInjectedAnomaly").alias("anomalies"),
        )
    )
    candidates = with_running_aggregates(
        materialize_if_needed(amount_counts),
        ["channel"],
        ["amount"],
        txCount=total_sum(F.col("payments")),
        positiveCount=total_sum(F.col("anomalies")),
        passed=cumulative_sum(F.col("payments")),
        missed=cumulative_sum(F.col("anomalies")),
    )

    def evaluate_limit(
        limit: Column, flagged_count: Column, true_positives: Column
    ) -> Column:
        f1_score = 2 * true_positives / (flagged_count + positives)
        return F.struct(
            f1_score.alias("quality"),
            limit.alias("limit"),
            flagged_count.alias("flagged"),
        )

    def sum_above_fixed_limit(column: str) -> Column:
        return F.sum(F.when(amount > fixed_limit, F.col(column)).otherwise(0))

    best_candidate = F.max(
        evaluate_limit(amount, tx_count - F.col("passed"), positives - F.col("missed"))
    )
    best_result = F.greatest(
        best_candidate, evaluate_limit(F.lit(0.0), tx_count, positives)
    )
    fixed_result = evaluate_limit(
        F.lit(fixed_limit),
        sum_above_fixed_limit("payments"),
        sum_above_fixed_limit("anomalies"),
    )
    return (
        candidates.filter(positives > 0)
        .groupBy("channel", tx_count, positives)
        .agg(
            best_result["limit"].alias("bestLimit"),
            best_result["flagged"].alias("flaggedCount"),
            best_result["quality"].alias("bestQuality"),
            fixed_result["quality"].alias("fixedQuality"),
        )
    )
