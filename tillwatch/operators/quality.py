"""Data quality reports: rejected rows, duplicates, column profiles, layer reconciliation and drift."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillwatch.functions.codes import amount_bucket
from tillwatch.functions.times import to_micros, micros_between, utc_date
from tillwatch.functions.validity import rejection_reason
from tillwatch.operators.clean import (
    PAYMENT_KEY,
    normalize_currency,
    require_fields,
    validate,
)
from tillwatch.operators.joins import HotKeys
from tillwatch.operators.skew import key_hash, sort_prefix
from tillwatch.settings import (
    WATERMARK_DELAY,
    DEFAULT_RULES,
    DEFAULT_VALIDATION,
    Validation,
)
from tillwatch.sources.literals import create_single_column_df

# Amount bucket boundaries for comparing weekly distributions.
DRIFT_CUTS = (5, 10, 20, 50, 100, 250, 800, 2000)

# Maps each funnel column for rejected rows to the rejection reasons it counts.
_FUNNEL_REASONS = {
    "missingId": ["missing_id"],
    "badTime": ["bad_time"],
    "badAmount": ["missing_amount", "amount_too_low", "amount_too_high"],
    "badCurrency": ["bad_currency"],
}


def get_rejected_rows(
    bronze: DataFrame, validation: Validation = DEFAULT_VALIDATION
) -> DataFrame:
    """Return the rows that fail validation, with their original values and the first applicable `reason`."""
    return bronze.withColumn("reason", rejection_reason(validation)).filter(
        F.col("reason").isNotNull()
    )


def build_validation_funnel(
    bronze: DataFrame, validation: Validation = DEFAULT_VALIDATION
) -> DataFrame:
    """Count Bronze rows per UTC date by outcome: rejected by a check, dropped as a duplicate, or kept.

    A payment counts as kept on the date of its earliest valid row. Rows without an event time have a null date.
    """
    reason = F.col("reason")
    checked = bronze.select(
        "eventTime",
        rejection_reason(validation).alias("reason"),
        F.lit(True).alias("isRow"),
    )
    payments = (
        validate(bronze, validation)
        .groupBy("transactionId")
        .agg(F.min("eventTime").alias("eventTime"))
    )
    deduplicated = payments.select("eventTime", F.lit(False).alias("isRow"))
    kept_count = F.count_if(~F.col("isRow"))
    return (
        checked.unionByName(deduplicated, allowMissingColumns=True)
        .groupBy(utc_date("eventTime").alias("eventDate"))
        .agg(
            F.count_if("isRow").alias("rowCount"),
            *[
                F.count_if(reason.isin(reasons)).alias(name)
                for name, reasons in _FUNNEL_REASONS.items()
            ],
            (F.count_if(F.col("isRow") & reason.isNull()) - kept_count).alias(
                "repeatCount"
            ),
            kept_count.alias("keptCount"),
        )
    )


def find_duplicate_conflicts(
    bronze: DataFrame,
    validation: Validation = DEFAULT_VALIDATION,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Return transaction IDs with multiple valid rows, with their version counts and time and amount ranges.

    `farApart` flags duplicates that deduplication with a watermark of `delay` might miss.

    Most IDs have one row, so map-side aggregation saves nothing and they are shuffled just once.
    Only hot IDs, with too many rows for one task, use two-stage aggregation.
    """
    valid = validate(bronze, validation).drop("currency")
    hot_ids = HotKeys(require_fields(bronze, PAYMENT_KEY), [PAYMENT_KEY]).of(
        PAYMENT_KEY
    )
    is_hot = key_hash(PAYMENT_KEY).isin([key for key, _ in hot_ids])
    duplicates = _copies_by_sorting(valid.filter(~is_hot)).unionByName(
        _count_duplicates_by_grouping(valid.filter(is_hot))
    )
    return duplicates.withColumn(
        "farApart", micros_between("firstTime", "lastTime") > to_micros(delay)
    )


def find_unscreened_payments(
    bronze: DataFrame,
    validation: Validation = DEFAULT_VALIDATION,
    amount_limit: float = DEFAULT_RULES.amount_limit,
) -> DataFrame:
    """Summarise, per user and currency, payments over `amount_limit` that have no valid row and so bypass detection."""
    amount = F.col("amount")
    rejected = get_rejected_rows(
        require_fields(bronze).filter(
            (amount > amount_limit) & (amount < float("inf"))
        ),
        validation,
    )
    payments = (
        normalize_currency(rejected)
        .groupBy("transactionId", "userId", "currency")
        .agg(F.max("amount").alias("amount"), F.max("eventTime").alias("eventTime"))
    )
    screened_ids = validate(bronze, validation).select("transactionId").distinct()
    return (
        payments.join(screened_ids, "transactionId", "left_anti")
        .groupBy("userId", "currency")
        .agg(
            F.count("*").alias("paymentCount"),
            F.max("amount").alias("maxAmount"),
            F.max("eventTime").alias("lastTime"),
        )
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and top frequency, plus mode and max length for strings.

    All columns are profiled in one pass. Values are unpivoted into one column per data type,
    which avoids casting numbers and timestamps to strings.
    """
    dtypes = list(
        dict.fromkeys([StringType(), *(field.dataType for field in rows.schema)])
    )
    value_cols = [f"slot{index}" for index in range(len(dtypes))]
    stack_args = []
    for field in rows.schema:
        values = [
            F.col(field.name) if dtype == field.dataType else F.lit(None).cast(dtype)
            for dtype in dtypes
        ]
        stack_args += [F.lit(field.name), F.col(field.name).isNotNull(), *values]
    value_counts = (
        rows.select(
            F.stack(F.lit(len(rows.columns)), *stack_args).alias(
                "columnName", "filled", *value_cols
            )
        )
        .groupBy("columnName", "filled", *value_cols)
        .agg(F.count("*").alias("copies"))
    )
    string_value = F.col(value_cols[0])
    frequency = F.col("copies")
    is_not_null = F.col("filled")
    return (
        value_counts.unionByName(
            create_single_column_df(rows.sparkSession, "columnName", rows.columns),
            allowMissingColumns=True,
        )
        .groupBy("columnName")
        .agg(
            F.sum(F.when(~is_not_null, frequency).otherwise(0)).alias("nullCount"),
            F.count_if(is_not_null).alias("distinctCount"),
            F.max(F.when(is_not_null, frequency).otherwise(0)).alias("topCount"),
            F.min(
                F.when(
                    string_value.isNotNull(),
                    F.struct(-frequency, string_value.alias("text")),
                )
            )["text"].alias("topValue"),
            F.max(F.length(string_value)).cast("long").alias("maxLength"),
        )
    )


def reconcile_layers(hub: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count transaction IDs by the layers they appear in, and the IDs with conflicting amounts within or across layers."""
    layers = {"hub": hub, "bronze": bronze, "silver": silver}
    tagged = [
        rows.select("transactionId", "amount", F.lit(name).alias("layer"))
        for name, rows in layers.items()
    ]
    per_id = (
        reduce(DataFrame.unionByName, tagged)
        .filter(F.col("transactionId").isNotNull())
        .groupBy("transactionId")
        .agg(
            *[F.count_if(F.col("layer") == name).alias(name) for name in layers],
            (F.min("amount") != F.max("amount")).alias("disagrees"),
        )
    )
    return per_id.groupBy(
        *[(F.col(name) > 0).alias(f"in{name.title()}") for name in layers]
    ).agg(
        F.count("*").alias("idCount"),
        F.sum("hub").alias("hubRows"),
        F.sum("bronze").alias("bronzeRows"),
        F.count_if("disagrees").alias("amountConflicts"),
    )


def compute_amount_drift(
    silver: DataFrame, boundaries: Sequence[float] = DRIFT_CUTS
) -> DataFrame:
    """Compute the week-over-week population stability index (PSI) of amounts per channel and UTC week.

    Additive smoothing of 0.5 per bucket keeps the index finite when a bucket is empty.
    """
    buckets = range(len(boundaries) + 1)
    shares = [
        (F.count_if(F.col("band") == bucket) + 0.5) / (F.count("*") + len(buckets) / 2)
        for bucket in buckets
    ]
    weekly_stats = (
        silver.withColumn("band", amount_bucket(boundaries))
        .groupBy("channel", F.trunc(utc_date("eventTime"), "week").alias("weekStart"))
        .agg(F.count("*").alias("txCount"), F.array(shares).alias("shares"))
    )
    previous_week = F.lag(F.struct("weekStart", "txCount", "shares")).over(
        Window.partitionBy("channel").orderBy("weekStart")
    )
    psi_terms = F.zip_with(
        "shares", "before.shares", lambda curr, prev: (curr - prev) * F.log(curr / prev)
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    return (
        weekly_stats.withColumn("before", previous_week)
        .filter(F.date_diff("weekStart", "before.weekStart") == 7)
        .select(
            "channel",
            "weekStart",
            "txCount",
            F.col("before.txCount").alias("previousCount"),
            psi.alias("drift"),
        )
    )


def _copies_by_sorting(rows: DataFrame) -> DataFrame:
    """Compute statistics per duplicated ID in one shuffle. Identical rows sort together; the last row has the totals."""
    version_window = Window.partitionBy("_prefix", "transactionId").orderBy(
        *rows.drop("transactionId").columns
    )
    unbounded_frame = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_frame = version_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rows.repartition("transactionId")
        .withColumn("_prefix", sort_prefix(PAYMENT_KEY))
        .withColumn("copyCount", F.count("*").over(unbounded_frame))
        .filter(F.col("copyCount") > 1)
        .select(
            "transactionId",
            "copyCount",
            F.dense_rank().over(version_window).cast("long").alias("versionCount"),
            *[
                aggregate.over(cumulative_frame).alias(name)
                for name, aggregate in _min_max_aggregates().items()
            ],
            F.row_number().over(version_window).alias("_copy"),
        )
        .filter(F.col("_copy") == F.col("copyCount"))
        .drop("_copy")
    )


def _count_duplicates_by_grouping(rows: DataFrame) -> DataFrame:
    """Compute the same statistics as `_copies_by_sorting` in two shuffles, distributing an ID's versions across tasks."""
    versions = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    per_id = versions.groupBy("transactionId").agg(
        F.sum("copies").alias("copyCount"),
        F.count("*").alias("versionCount"),
        *[aggregate.alias(name) for name, aggregate in _min_max_aggregates().items()],
    )
    return per_id.filter(F.col("copyCount") > 1)


def _min_max_aggregates() -> dict[str, Column]:
    return {
        "firstTime": F.min("eventTime"),
        "lastTime": F.max("eventTime"),
        "minAmount": F.min("amount"),
        "maxAmount": F.max("amount"),
    }
