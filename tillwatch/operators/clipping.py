"""Per-user spending baselines from iterative sigma clipping, repeated until no outliers remain.

Only the largest amounts are removed, so the retained amounts are always a prefix of the user's sorted
amounts. Running sums give the threshold of every prefix at once. A prefix is converged ("settled") if
its largest amount is within its own threshold. Removing outliers only lowers the threshold, so clipping
never skips a converged prefix: it stops at the longest one. The data is therefore scanned once, however
many passes a user needs; only counting those passes requires iterating over the removed amounts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.moments import Moments
from tillwatch.functions.rules import exceeds_with_tolerance, sigma_threshold
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.quantiles import count_values
from tillwatch.operators.running import with_running_aggregates, cumulative_sum
from tillwatch.operators.skew import sort_prefix
from tillwatch.settings import DEFAULT_RULES
from tillwatch.sources.scratch import materialize

# Maximum number of a user's prefixes per page, which bounds the row size.
PAGE_SIZE = 100_000


def compute_sigma_clipped_baselines(
    silver: DataFrame,
    sigma_factor: float = DEFAULT_RULES.sigma_factor,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Compute per-user statistics of the retained amounts, with the number of amounts removed and passes needed."""
    if sigma_factor < 1:
        raise ValueError(f"clipping needs a factor of at least 1, got {sigma_factor}")
    amount_counts = count_values(
        silver.filter(F.col("userId").isNotNull()), ["userId"], "amount"
    )
    pages = materialize(
        _paginate_prefixes(
            _compute_prefix_stats(amount_counts, sigma_factor), page_size
        )
    )
    baselines = materialize(
        pages.groupBy("userId").agg(
            F.max("kept").alias("kept"), F.max("txCount").alias("txCount")
        )
    )

    outlier_pages = lookup_join(
        pages, baselines.select("userId", "kept.maxAmount"), ["userId"], ["page"]
    ).select(
        "userId",
        "page",
        F.filter(
            "unsettled", lambda prefix: prefix["amount"] > F.col("maxAmount")
        ).alias("unsettled"),
    )
    return baselines.join(_count_passes(outlier_pages), "userId", "left").select(
        "userId",
        F.coalesce("passes", F.lit(0)).cast("int").alias("roundCount"),
        "kept.keptCount",
        (F.col("txCount") - F.col("kept.keptCount")).alias("removedCount"),
        "kept.avgAmount",
        "kept.stdAmount",
        "kept.maxAmount",
    )


def _compute_prefix_stats(amount_counts: DataFrame, sigma_factor: float) -> DataFrame:
    """Compute each user's cumulative statistics and clipping threshold at every distinct amount."""
    frequency = F.col("copies")
    moments = Moments.in_columns()
    running_sums = {
        name: cumulative_sum(term * frequency)
        for name, term in Moments.of(F.col("amount")).named().items()
    }
    stddev = F.when((moments.payments == frequency) & (frequency > 1), 0.0).otherwise(
        moments.deviation
    )
    return (
        with_running_aggregates(amount_counts, ["userId"], ["amount"], **running_sums)
        .withColumns(
            {
                "keptCount": moments.payments,
                "avgAmount": moments.mean,
                "stdAmount": stddev,
            }
        )
        .withColumn("limit", sigma_threshold(sigma_factor))
    )


def _paginate_prefixes(prefixes: DataFrame, page_size: int) -> DataFrame:
    """Group prefixes into pages, each with its longest converged prefix and its unconverged ones in descending order."""
    has_outlier = exceeds_with_tolerance(F.col("amount"), F.col("limit")).eqNullSafe(
        True
    )
    prefix_stats = F.struct(
        "keptCount", "avgAmount", "stdAmount", F.col("amount").alias("maxAmount")
    )
    page = F.floor(F.col("keptCount") / page_size)
    return prefixes.groupBy(
        sort_prefix(["userId", page]).alias("prefix"), "userId", page.alias("page")
    ).agg(
        F.max(F.when(~has_outlier, prefix_stats)).alias("kept"),
        F.max("keptCount").alias("txCount"),
        F.sort_array(
            F.collect_list(F.when(has_outlier, F.struct("amount", "limit"))), asc=False
        ).alias("unsettled"),
    )


def _count_passes(pages: DataFrame) -> DataFrame:
    """Count passes from each user's highest page down, resuming below the last threshold. Most users have one page."""
    partial_counts = []
    pages = pages.filter(F.size("unsettled") > 0)
    while True:
        top_page_passes = materialize(
            pages.groupBy("userId")
            .agg(
                F.max_by(_run_clipping_passes(F.col("unsettled")), "page").alias(
                    "walk"
                ),
                F.count("*").alias("pages"),
            )
            .select("userId", "pages", "walk.*")
        )
        partial_counts.append(top_page_passes)
        pending_users = top_page_passes.filter(F.col("pages") > 1).select(
            "userId", "limit"
        )
        if pending_users.isEmpty():
            return (
                reduce(DataFrame.unionByName, partial_counts)
                .groupBy("userId")
                .agg(F.sum("passes").alias("passes"))
            )
        remaining = F.filter(
            "unsettled",
            lambda prefix: ~exceeds_with_tolerance(prefix["amount"], F.col("limit")),
        )
        pages = materialize(
            lookup_join(pages, pending_users, ["userId"], ["page"])
            .select("userId", "page", remaining.alias("unsettled"))
            .filter(F.size("unsettled") > 0)
        )


def _run_clipping_passes(prefixes_desc: Column) -> Column:
    """Return the final threshold and pass count. Each pass uses the threshold of the longest remaining prefix."""

    def apply_prefix(acc: Column, prefix: Column) -> Column:
        next_pass = F.struct(
            prefix["limit"].alias("limit"), (acc["passes"] + 1).alias("passes")
        )
        return F.when(
            exceeds_with_tolerance(prefix["amount"], acc["limit"]), acc
        ).otherwise(next_pass)

    return F.aggregate(
        prefixes_desc,
        F.struct(F.lit(float("inf")).alias("limit"), F.lit(0).alias("passes")),
        apply_prefix,
    )
