"""Publish the dashboard datasets and daily statistics."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import timestamp_literal, is_on_dates, utc_date
from tillwatch.operators.reports import (
    daily_stats,
    build_dashboard_tables,
    sort_for_dashboard,
)
from tillwatch.sources.editions import ManifestTransaction
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import cached
from tillwatch.sources.tables import read_table, read_table_or_empty, replace_partitions

DATASETS = ("alerts", "trend", "users", "details")


def publish_reports(
    alerts: DataFrame,
    lake: Lake,
    check: Callable[[Mapping[str, DataFrame]], None] | None = None,
) -> None:
    """Atomically replace the dashboard datasets and daily statistics from a single snapshot of `alerts`.

    Readers see the previous version until all five tables are written, or if anything fails. `check` is called
    with the staged datasets before the statistics are computed, and can abort the refresh by raising.
    """
    with ManifestTransaction(alerts.sparkSession, lake.report_manifest) as txn:
        datasets = _write_dashboard(alerts, lake, txn)
        if check is not None:
            check(datasets)
        txn.replace(daily_stats(datasets["alerts"]), lake.daily_stats)


def extend_reports(alerts: DataFrame, lake: Lake, last_reported: int) -> None:
    """Atomically add alerts whose window starts after `last_reported` (in microseconds) to the published reports.

    Alerts, details and trend rows are appended, user counts are summed, and only the affected dates are recomputed.
    """
    spark = alerts.sparkSession
    with cached(
        alerts.filter(F.col("windowStart") > timestamp_literal(last_reported))
    ) as new_alerts:
        if not (dates := _collect_alert_dates(new_alerts)):
            return
        existing = read_reports(spark, lake)
        increments = build_dashboard_tables(new_alerts)
        user_counts = existing["users"].union(increments.pop("users"))
        user_totals = user_counts.groupBy("userId").agg(
            F.sum("anomalyCount").alias("anomalyCount")
        )
        updated_stats = daily_stats(alerts.filter(is_on_dates("windowStart", dates)))
        with ManifestTransaction(spark, lake.report_manifest) as txn:
            for name, df in increments.items():
                txn.extend(df, lake.dashboard(name))
            txn.replace(
                sort_for_dashboard("users", user_totals), lake.dashboard("users")
            )
            txn.replace(
                existing["daily"]
                .join(updated_stats, "eventDate", "left_anti")
                .union(updated_stats),
                lake.daily_stats,
            )


def get_last_reported_window(spark: SparkSession, lake: Lake) -> int | None:
    """Return the latest window start in the published reports, in microseconds."""
    return (
        read_table(spark, lake.dashboard("trend"))
        .agg(F.unix_micros(F.max("windowStart")))
        .first()[0]
    )


def read_reports(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Return the dashboard datasets and `daily` statistics by name, all from the same manifest version."""
    tables = {name: lake.dashboard(name) for name in DATASETS} | {
        "daily": lake.daily_stats
    }
    txn = ManifestTransaction(spark, lake.report_manifest)
    return {
        name: sort_for_dashboard(name, txn.read(table))
        for name, table in tables.items()
    }


def refresh_dashboard(alerts: DataFrame, lake: Lake) -> dict[str, DataFrame]:
    """Atomically replace the four dashboard datasets, and return the stored tables by name."""
    with ManifestTransaction(alerts.sparkSession, lake.report_manifest) as txn:
        return _write_dashboard(alerts, lake, txn)


def reconcile_dashboard(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dataset's row count and alert count. The alert counts should match across all datasets."""
    summaries = []
    for name, df in datasets.items():
        alert_count = (
            F.coalesce(F.sum("anomalyCount"), F.lit(0))
            if "anomalyCount" in df.columns
            else F.count("*")
        )
        metrics = [F.count("*").alias("rowCount"), alert_count.alias("alertCount")]
        summaries.append(df.agg(F.lit(name).alias("dataset"), *metrics))
    return reduce(DataFrame.unionByName, summaries)


def refresh_daily_stats(alerts: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild the daily statistics from `alerts`, and return the stored table."""
    with ManifestTransaction(alerts.sparkSession, lake.report_manifest) as txn:
        return txn.replace(daily_stats(alerts), lake.daily_stats)


def update_daily_stats(
    alerts: DataFrame, new_alerts: DataFrame, lake: Lake
) -> DataFrame:
    """Overwrite only the daily statistics partitions affected by `new_alerts`, and return the stored table.

    `alerts` is the full alert table, including the new alerts. Distinct user counts are not additive,
    so the affected dates are recomputed in full.
    """
    dates = _collect_alert_dates(new_alerts)
    replace_partitions(
        daily_stats(alerts.filter(is_on_dates("windowStart", dates))),
        lake.daily_stats_by_date,
    )
    return read_table_or_empty(alerts.sparkSession, lake.daily_stats_by_date)


def _write_dashboard(
    alerts: DataFrame, lake: Lake, txn: ManifestTransaction
) -> dict[str, DataFrame]:
    """Write an alert snapshot and derive the other datasets from it, so all stay consistent if the source changes."""
    snapshot = txn.replace(alerts, lake.dashboard("alerts"))
    return {
        name: (
            snapshot
            if df is snapshot
            else sort_for_dashboard(name, txn.replace(df, lake.dashboard(name)))
        )
        for name, df in build_dashboard_tables(snapshot).items()
    }


def _collect_alert_dates(alerts: DataFrame) -> list[date]:
    return [
        day for (day,) in alerts.select(utc_date("windowStart")).distinct().collect()
    ]
