"""Tests for reports built from the alert table."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    alert,
    assert_same_rows,
    at,
    collect_column,
    list_data_files,
    collect_rows,
    create_df,
)
from tillwatch.operators import reports
from tillwatch.plans.reporting import (
    reconcile_dashboard,
    extend_reports,
    get_last_reported_window,
    publish_reports,
    read_reports,
    refresh_daily_stats,
    refresh_dashboard,
    update_daily_stats,
)
from tillwatch.schemas import ALERT_SCHEMA
from tillwatch.sources import files
from tillwatch.sources.tables import read_table


def test_daily_stats_group_by_window_start_and_exclude_null_from_user_count(spark):
    alerts_df = create_df(
        spark,
        [alert("23:55", None, 3000.0, txCount=7), alert("10:00"), alert("10:05")],
        ALERT_SCHEMA,
    )
    expected = {
        "eventDate": date(2025, 3, 3),
        "anomalyCount": 3,
        "usersWithAnomalies": 1,
    }
    expected |= {"avgAnomalyAmount": 8000 / 3, "maxAnomalyAmount": 3000}
    assert collect_rows(reports.daily_stats(alerts_df)) == [expected]


def test_top_users_breaks_ties_by_id_and_applies_limit(spark):
    rows = [
        alert("10:00", "cy"),
        alert("10:05", "cy"),
        alert("10:00", "bob"),
        alert("10:00", "ann"),
    ]
    assert [
        row["userId"]
        for row in collect_rows(
            reports.top_users(create_df(spark, rows, ALERT_SCHEMA), 2)
        )
    ] == ["cy", "ann"]


def test_reports_match_for_flat_and_struct_window_columns(spark):
    flat_df = create_df(spark, [alert("10:00"), alert("10:05", "bob")], ALERT_SCHEMA)
    window = F.struct(
        F.col("windowStart").alias("start"), F.col("windowEnd").alias("end")
    )
    nested_df = flat_df.withColumn("window", window).drop("windowStart", "windowEnd")
    for report in (
        reports.alert_details,
        reports.alerts_over_time,
        reports.top_users,
        reports.daily_stats,
    ):
        assert_same_rows(collect_rows(report(nested_df)), collect_rows(report(flat_df)))


def test_calendar_rollup_handles_daylight_saving_time(spark):
    alerts_df = create_df(
        spark,
        [alert(at("22:30", "2024-10-26")), alert(at("22:30", "2024-10-27"))],
        ALERT_SCHEMA,
    )
    (day,) = collect_rows(
        reports.build_calendar_rollup(alerts_df).filter("grain = 'day'")
    )
    assert (day["periodStart"], day["anomalyCount"], day["usersWithAnomalies"]) == (
        date(2024, 10, 27),
        2,
        1,
    )


def test_dashboard_datasets_are_sorted(spark, lake):
    alerts_df = create_df(
        spark,
        [alert("10:10", "bob"), alert("10:05"), alert("10:00", "bob")],
        ALERT_SCHEMA,
    )
    datasets = refresh_dashboard(alerts_df, lake)
    assert [row["windowStart"] for row in collect_rows(datasets["trend"])] == [
        at("10:00"),
        at("10:05"),
        at("10:10"),
    ]
    assert [row["userId"] for row in collect_rows(datasets["users"])] == ["bob", "ann"]


def test_dashboard_counts_are_zero_without_alerts(spark, lake):
    refresh_dashboard(create_df(spark, [alert("10:00")], ALERT_SCHEMA), lake)
    reconciliation = collect_rows(
        reconcile_dashboard(refresh_dashboard(create_df(spark, [], ALERT_SCHEMA), lake))
    )
    assert [(row["rowCount"], row["alertCount"]) for row in reconciliation] == [
        (0, 0)
    ] * 4


def test_full_refresh_overwrites_existing_rows(spark, lake):
    refresh_daily_stats(
        create_df(spark, [alert(at("10:00", "2025-01-01"))], ALERT_SCHEMA), lake
    )
    stats_df = refresh_daily_stats(
        create_df(spark, [alert(at("10:00", "2025-01-02"))], ALERT_SCHEMA), lake
    )
    assert collect_column(stats_df, "eventDate") == [date(2025, 1, 2)]


def test_incremental_update_overwrites_only_affected_partitions_and_is_idempotent(
    spark, lake
):
    old_df = create_df(
        spark,
        [alert(at("10:00", "2025-01-01")), alert(at("10:00", "2025-01-02"))],
        ALERT_SCHEMA,
    )
    new_df = create_df(
        spark,
        [alert(at("11:00", "2025-01-02")), alert(at("10:00", "2025-01-03"))],
        ALERT_SCHEMA,
    )
    update_daily_stats(old_df, old_df, lake)
    (unaffected_file,) = [
        name
        for name in list_data_files(lake.daily_stats_by_date)
        if "2025-01-01" in name
    ]
    for _ in range(2):
        stats_df = update_daily_stats(old_df.union(new_df), new_df, lake)
        assert_same_rows(
            collect_rows(stats_df),
            collect_rows(reports.daily_stats(old_df.union(new_df))),
        )
        assert unaffected_file in list_data_files(lake.daily_stats_by_date)


def test_reports_are_published_atomically(spark, lake):
    def create_alerts(count):
        return create_df(
            spark, [alert("10:00", f"user{i}") for i in range(count)], ALERT_SCHEMA
        )

    def get_alert_counts(datasets):
        return collect_column(reconcile_dashboard(datasets), "alertCount")

    def check_old_reports_then_fail(_):
        assert get_alert_counts(read_reports(spark, lake)) == [1] * 5
        raise ConnectionError("store went away")

    publish_reports(create_alerts(1), lake)
    old_snapshot = read_reports(spark, lake)
    with pytest.raises(ConnectionError):
        publish_reports(create_alerts(2), lake, check_old_reports_then_fail)
    assert get_alert_counts(read_reports(spark, lake)) == [1] * 5
    publish_reports(create_alerts(3), lake)
    assert (
        get_alert_counts(old_snapshot),
        get_alert_counts(read_reports(spark, lake)),
    ) == ([1] * 5, [3] * 5)


def test_version_retention_is_bounded_and_truncated_manifest_is_ignored(spark, lake):
    for amount in range(2001, 2006):
        refresh_daily_stats(
            create_df(spark, [alert("10:00", amount=float(amount))], ALERT_SCHEMA), lake
        )
    assert len(files.list_directory(spark, lake.daily_stats.path)) == 3
    # Write a truncated manifest to simulate a crash while committing the sixth version.
    files.write_file(spark, f"{lake.report_manifest}/0.json", b'{"turns": {"daily')
    assert collect_column(read_table(spark, lake.daily_stats), "maxAnomalyAmount") == [
        2005
    ]


def test_incremental_reports_match_full_rebuild_and_preserve_existing_files(
    spark, lake
):
    rows = [alert(at("10:00", "2025-03-02")), alert("10:00", None)]
    publish_reports(create_df(spark, rows, ALERT_SCHEMA), lake)
    existing_files = list_data_files(lake.dashboard("alerts"))
    for batch in (
        [alert("10:05"), alert("10:05", None)],
        [],
        [alert(at("10:00", "2025-03-04"), "bob")],
    ):
        rows += batch
        extend_reports(
            create_df(spark, rows, ALERT_SCHEMA),
            lake,
            get_last_reported_window(spark, lake),
        )
    assert existing_files <= list_data_files(lake.dashboard("alerts"))
    alerts_df = create_df(spark, rows, ALERT_SCHEMA)
    rebuilt = reports.build_dashboard_tables(alerts_df) | {
        "daily": reports.daily_stats(alerts_df)
    }
    for name, published_df in read_reports(spark, lake).items():
        assert_same_rows(collect_rows(published_df), collect_rows(rebuilt[name]))
