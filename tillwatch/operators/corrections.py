"""Reconcile late-arriving payments with Silver and compute the resulting alert changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.rules import amount_aggregates
from tillwatch.functions.times import floor_timestamp
from tillwatch.operators.clean import first_copies, validate
from tillwatch.operators.detect import aggregate_windows, flag_anomalies
from tillwatch.operators.joins import join_on_keys
from tillwatch.schemas import USER_WINDOW_SCHEMA
from tillwatch.settings import DEFAULT_RULES, DEFAULT_VALIDATION, Rules, Validation
from tillwatch.sources.scratch import materialize
from tillwatch.sources.sizes import fits_broadcast

# Sort order for deduplicating a backlog; the first row per payment is kept.
BACKLOG_ORDER = ("eventTime", "amount", "userId")


def find_missing_payments(
    bronze: DataFrame, silver: DataFrame, validation: Validation = DEFAULT_VALIDATION
) -> DataFrame:
    """Return one valid row for each payment in `bronze` that is missing from `silver`, regardless of age."""
    payments = first_copies(validate(bronze, validation), BACKLOG_ORDER)
    return payments.join(silver, "transactionId", "left_anti")


def find_dropped_payments(
    bronze: DataFrame, silver: DataFrame, validation: Validation = DEFAULT_VALIDATION
) -> DataFrame:
    """Run `find_missing_payments` for a `silver` derived from `bronze`, where few payments should be missing.

    The tables are compared by id first, to avoid shuffling the full rows of payments present in both.
    """
    valid_ids = validate(bronze, validation).select("transactionId").distinct()
    missing_hashes = materialize(
        _id_hashes(valid_ids.join(silver, "transactionId", "left_anti"))
    )
    return find_missing_payments(
        _prefilter_by_id_hash(bronze, missing_hashes),
        _prefilter_by_id_hash(silver, missing_hashes),
        validation,
    )


def find_overlapping_ids(silver: DataFrame, new_payments: DataFrame) -> DataFrame:
    """Return the ids in `silver` that also appear in `new_payments`, which is expected to be much smaller."""
    return _prefilter_by_id_hash(
        silver.select("transactionId"), _id_hashes(new_payments)
    ).join(new_payments, "transactionId", "left_semi")


def compute_alert_changes(
    silver: DataFrame, new_payments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the alerts raised, updated or withdrawn by `new_payments`, with their updated aggregates.

    `isAnomaly` is false for a withdrawn alert. For a small backlog, Silver is filtered to the affected
    windows before the shuffle; for a large one, that would cost more than aggregating all windows.
    """
    join_keys = ["windowStart", "userId"]
    amount = F.col("amount")
    columns = [
        floor_timestamp("eventTime", rules.window).alias("windowStart"),
        "userId",
        "eventTime",
        "amount",
    ]
    new_rows = materialize(new_payments.select(*columns, F.lit(True).alias("isAdded")))
    existing_rows = silver.select(*columns, F.lit(False).alias("isAdded"))
    if fits_broadcast(affected_keys := new_rows.select(join_keys)):
        existing_rows = join_on_keys(
            existing_rows, F.broadcast(affected_keys), join_keys, "left_semi"
        )
    windows = aggregate_windows(
        new_rows.unionByName(existing_rows),
        rules.window,
        ["userId"],
        F.count_if("isAdded").alias("addedCount"),
        F.struct(*amount_aggregates(F.when(~F.col("isAdded"), amount))).alias("before"),
        F.struct(*amount_aggregates()).alias("after"),
    ).filter(F.col("addedCount") > 0)
    is_anomaly = F.col("isAnomaly").eqNullSafe(True)
    before = flag_anomalies(windows.select("*", "before.*"), rules)
    after = flag_anomalies(
        before.select(
            *USER_WINDOW_SCHEMA.names,
            "addedCount",
            is_anomaly.alias("alerted"),
            "after.*",
        ),
        rules,
    )
    change_type = (
        F.when(F.col("alerted") & is_anomaly, "updated")
        .when(is_anomaly, "raised")
        .otherwise("withdrawn")
    )
    return (
        after.filter(F.col("alerted") | is_anomaly)
        .withColumn("change", change_type)
        .drop("alerted")
    )


def _id_hashes(payments: DataFrame) -> DataFrame:
    return payments.select(F.hash("transactionId").alias("_idHash"))


def _prefilter_by_id_hash(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """Keep rows whose id hash is in `hashes`, or all rows if it is too large to broadcast. Hashes can collide."""
    if not fits_broadcast(hashes):
        return rows
    return rows.join(
        F.broadcast(hashes), F.hash("transactionId") == F.col("_idHash"), "left_semi"
    )
