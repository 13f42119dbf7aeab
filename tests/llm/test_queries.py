"""Tests that corpus queries match their reference SQL, where one exists."""

import pytest

from tests.support import assert_same_rows, collect_rows, run_sql
from tillwatch.llm import queries
from tillwatch.queries import get_reference_sql


@pytest.mark.parametrize(
    "query", [queries.exact_dedup, queries.line_dedup, queries.substring_dedup]
)
def test_matches_reference_sql_on_sample_data(spark, sample_dir, query):
    assert_same_rows(
        collect_rows(query(spark, sample_dir)),
        run_sql(get_reference_sql(query), sample_dir),
    )
