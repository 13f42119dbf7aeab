"""Tests that physical plans have the properties needed to scale."""

import re

import pytest

from tests.support import get_physical_plan
from tillwatch.operators import clean, detect, reports
from tillwatch.queries import catalogue
from tillwatch.sources.archive import ArchiveReader


@pytest.fixture
def archive(spark, sample_dir):
    return ArchiveReader(spark, sample_dir)


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_detection_prunes_columns_and_partially_aggregates_before_single_shuffle(
    archive,
):
    plan = get_physical_plan(detect.detect_anomalies(archive.silver()))
    assert "ReadSchema: struct<userId:string,amount:double,eventTime:timestamp>" in plan
    expensive_ops = [
        name
        for name in parse_plan_operators(plan)
        if name in ("HashAggregate", "Exchange", "Sort")
    ]
    assert expensive_ops == ["HashAggregate", "Exchange", "HashAggregate"]


def test_validation_filters_are_pushed_down(archive):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[(.*)\]", get_physical_plan(clean.validate(archive.bronze()))
    )
    assert (
        "IsNotNull(transactionId)" in pushed_filters
        and "IsNotNull(eventTime)" in pushed_filters
    )
    assert (
        "GreaterThan(amount,0.0)" in pushed_filters
        and "LessThan(amount,10000.0)" in pushed_filters
    )


def test_message_body_is_parsed_once_across_validation_checks(archive):
    plan = get_physical_plan(
        detect.detect_anomalies(
            clean.parse_valid_messages(archive.messages(), fields=["userId"])
        )
    )
    assert plan.count('"frameEnd":') == 1
    assert plan.count("try_cast(CASE WHEN RLIKE") == 1


def test_top_n_reports_apply_limit_before_shuffle(archive):
    assert "TakeOrderedAndProject" in parse_plan_operators(
        get_physical_plan(reports.top_users(archive.alerts(), 10))
    )
    assert (
        parse_plan_operators(
            get_physical_plan(reports.rank_daily_top_users(archive.alerts()))
        ).count("WindowGroupLimit")
        == 2
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "alert_episodes",
        "country_switches",
        "hub_partition_health",
        "learned_amount_limits",
        "user_history_outliers",
        "velocity_bursts",
        "watermark_delay_sweep",
    ],
)
def test_window_queries_split_hot_keys_without_python_udfs_or_cross_joins(
    spark, awkward_dir, name
):
    plan = get_physical_plan(catalogue()[name](spark, awkward_dir))
    assert not [
        op
        for op in parse_plan_operators(plan)
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", op)
    ]
    window_specs = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert window_specs
    assert all("_piece" in spec for spec in window_specs)
