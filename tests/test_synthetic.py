"""Tests that injected anomalies follow the documented distribution and are reproducible."""

import math
import re
from collections import Counter

import pytest

from tests.support import (
    assert_same_rows,
    payment,
    read_export,
    collect_rows,
    create_df,
)
from tillwatch.operators.synthetic import inject_anomalies
from tillwatch.queries import rehearsal


def test_anomalies_depend_on_seed_but_not_on_partitioning(spark):
    payments_df = create_df(spark, [payment() for _ in range(300)])

    def inject_and_collect(num_partitions, seed):
        return collect_rows(
            inject_anomalies(
                payments_df.repartition(num_partitions), seed=seed
            ).orderBy("transactionId")
        )

    assert (
        inject_and_collect(1, seed=7)
        == inject_and_collect(5, seed=7)
        != inject_and_collect(5, seed=8)
    )


def test_injected_anomalies_match_expected_distribution_and_other_rows_are_unchanged(
    spark, any_dir
):
    silver_by_id = {
        row["transactionId"]: row for row in read_export(any_dir, "silver_transactions")
    }
    rows = collect_rows(rehearsal.inject_test_anomalies(spark, any_dir))
    injected = [row for row in rows if row["planted"]]
    assert sorted(row["transactionId"] for row in rows) == sorted(silver_by_id)
    assert len(injected) == pytest.approx(0.05 * len(rows), abs=math.sqrt(len(rows)))
    assert all(
        800 <= row["amount"] <= 5000 and re.fullmatch(r"\d+\.\d\d?", str(row["amount"]))
        for row in injected
    )
    assert all(row["isInjectedAnomaly"] for row in injected)

    approx_half = pytest.approx(len(injected) / 2, abs=2 * math.sqrt(len(injected)))
    assert Counter(row["country"] for row in injected) == {
        "US": approx_half,
        "GB": approx_half,
    }
    assert Counter(row["channel"] for row in injected) == {
        "ecom": approx_half,
        "atm": approx_half,
    }
    assert sum(row["amount"] < 2900 for row in injected) == approx_half

    unchanged = [row for row in rows if not row.pop("planted")]
    assert_same_rows(
        unchanged,
        [
            {column: silver_by_id[row["transactionId"]][column] for column in row}
            for row in unchanged
        ],
    )
