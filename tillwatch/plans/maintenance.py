"""Table maintenance: backfills, late-data corrections and compaction."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import is_on_dates, utc_date
from tillwatch.operators.corrections import compute_alert_changes, find_missing_payments
from tillwatch.operators.detect import detect_anomalies
from tillwatch.operators.quality import get_rejected_rows
from tillwatch.operators.reports import with_event_date
from tillwatch.schemas import PAYMENT_SCHEMA
from tillwatch.settings import DEFAULT_RULES, DEFAULT_VALIDATION, Rules, Validation
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import (
    Table,
    append_table,
    read_table,
    read_table_or_empty,
    replace_partitions,
    store,
    upsert,
)


def backfill_alerts(
    silver: DataFrame, table: Table, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite an unpartitioned or date-partitioned table with all alerts computed from `silver`, and return it."""
    alerts = detect_anomalies(silver, rules)
    return store(
        alerts if table.partition_by is None else with_event_date(alerts), table
    )


def quarantine_rejected(
    bronze: DataFrame, lake: Lake, validation: Validation = DEFAULT_VALIDATION
) -> DataFrame:
    """Overwrite the quarantine table with the `bronze` rows that fail validation, and return it."""
    return store(
        get_rejected_rows(bronze, validation), lake.table("silver", "quarantine")
    )


def merge_backlog(
    bronze: DataFrame, silver: Table, validation: Validation = DEFAULT_VALIDATION
) -> DataFrame:
    """Append missing `bronze` payments to an unpartitioned or date-partitioned Silver table, and return the table.

    The merge is insert-only and idempotent: existing rows are never rewritten, and a rerun or
    a retry after a failure skips the rows that were already inserted.
    """
    spark = bronze.sparkSession
    missing_payments = find_missing_payments(
        bronze.select(PAYMENT_SCHEMA.names),
        read_table_or_empty(spark, silver),
        validation,
    )
    append_table(
        (
            missing_payments
            if silver.partition_by is None
            else _with_event_date(missing_payments)
        ),
        silver,
    )
    return read_table(spark, silver)


def correct_alerts(
    bronze: DataFrame,
    silver: DataFrame,
    lake: Lake,
    validation: Validation = DEFAULT_VALIDATION,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Correct the date-partitioned alerts for `bronze` payments missing from `silver`, and return the changes.

    Only affected partitions are rewritten. Run this before merging the backlog into Silver.
    """
    backlog = bronze.select(
        "transactionId", "userId", "amount", "currency", "eventTime"
    )
    return correct_alerts_for_missing(
        find_missing_payments(backlog, silver, validation), silver, lake, rules
    )


def correct_alerts_for_missing(
    missing_payments: DataFrame,
    silver: DataFrame,
    lake: Lake,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Correct alerts as in `correct_alerts`, given the payments already known to be missing from `silver`."""
    changes = materialize(compute_alert_changes(silver, missing_payments, rules))
    upsert(
        with_event_date(changes),
        lake.alerts_by_date,
        ["windowStart", "userId"],
        keep=F.col("isAnomaly"),
    )
    return changes


def compact_by_date(
    silver: DataFrame, lake: Lake, dates: Sequence[date] | None = None
) -> DataFrame:
    """Compact all of Silver, or only `dates`, into a few files per date, and return statistics for those partitions.

    Raises RuntimeError if any written partition's row count differs from the source.
    """
    source = _with_event_date(
        silver if dates is None else silver.filter(is_on_dates("eventTime", dates))
    )
    replace_partitions(source, lake.silver_by_date)

    expected_counts = dict(source.groupBy("eventDate").count().collect())
    target = read_table_or_empty(silver.sparkSession, lake.silver_by_date)
    compacted = target.filter(
        F.col("eventDate").cast("string").isin([str(day) for day in expected_counts])
    )
    partition_stats = materialize(
        compacted.groupBy("eventDate").agg(
            F.count("*").alias("txCount"),
            F.count_distinct("userId").alias("userCount"),
            F.sum("amount").alias("totalAmount"),
            F.min("eventTime").alias("firstTime"),
            F.max("eventTime").alias("lastTime"),
        )
    )
    actual_counts = dict(partition_stats.select("eventDate", "txCount").collect())
    if actual_counts != expected_counts:
        mismatched_dates = sorted(
            str(day)
            for day in expected_counts
            if actual_counts.get(day) != expected_counts[day]
        )
        raise RuntimeError(
            f"compaction lost or repeated rows on {', '.join(mismatched_dates)}"
        )
    return partition_stats


def _with_event_date(payments: DataFrame) -> DataFrame:
    return payments.withColumn("eventDate", utc_date("eventTime"))
