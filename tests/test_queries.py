"""Tests that every query with reference SQL returns the same results as that SQL."""

import pytest

from tests.support import assert_same_rows, collect_rows, run_sql
from tillwatch.queries import catalogue, get_reference_sql
from tillwatch.session import temporary_settings

WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in catalogue().items()
    if get_reference_sql(query)
]


@pytest.mark.parametrize("query", WITH_SQL)
def test_matches_reference_sql_on_sample_data(spark, sample_dir, query):
    expected = run_sql(get_reference_sql(query), sample_dir)
    assert expected
    assert_same_rows(collect_rows(query(spark, sample_dir)), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", WITH_SQL)
def test_matches_reference_sql_on_edge_cases_with_split_hot_keys_in_non_utc_session(
    spark, awkward_dir, query
):
    expected = run_sql(get_reference_sql(query), awkward_dir)
    assert expected
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
        assert_same_rows(collect_rows(query(spark, awkward_dir)), expected)


@pytest.mark.parametrize("name", ["alerts_over_time", "top_users", "daily_stats"])
def test_report_sort_order_matches_reference_sql(spark, sample_dir, name):
    query = catalogue()[name]
    first_column = query(spark, sample_dir).columns[0]
    actual = [row[first_column] for row in collect_rows(query(spark, sample_dir))]
    assert actual == [
        row[first_column] for row in run_sql(get_reference_sql(query), sample_dir)
    ]
