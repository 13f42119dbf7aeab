"""Tests that evaluate the ML models on held-out data."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    FileStreamSource,
    alert,
    assert_same_rows,
    at,
    collect_column,
    is_valid,
    collect_mapping,
    message,
    payment,
    read_export,
    collect_rows,
    run_sql,
    create_df,
)
from tillwatch.models import classifier
from tillwatch.models.forecast import forecast_alert_volume
from tillwatch.models.peer_groups import FEATURES, find_peer_groups
from tillwatch.models.rarity import compute_rarity_scores
from tillwatch.plans.scoring import ModelScorer
from tillwatch.queries import common_sql, learning
from tillwatch.schemas import ALERT_SCHEMA, ENVELOPE_SCHEMA
from tillwatch.sources.archive import ArchiveReader
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import read_table
from tillwatch.streaming.sinks import append_backlog


def compute_roc_auc(rows, column):
    positives = np.array(
        [row[column] for row in rows if row["isInjectedAnomaly"] is True]
    )
    negatives = np.array(
        [row[column] for row in rows if row["isInjectedAnomaly"] is False]
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@pytest.fixture(scope="module")
def backtest(spark, sample_dir, tmp_path_factory):
    scorer = ModelScorer(Lake(str(tmp_path_factory.mktemp("lake"))))
    return scorer, collect_rows(
        scorer.backtest(ArchiveReader(spark, sample_dir).silver())
    )


def test_classifier_beats_amount_baseline_on_holdout_and_is_calibrated(
    spark, sample_dir, backtest
):
    scorer, scores = backtest
    silver = read_export(sample_dir, "silver_transactions")
    cutoff = max(row["eventTime"] for row in silver) - timedelta(days=7)
    holdout_ids = [row["transactionId"] for row in silver if row["eventTime"] > cutoff]
    assert sorted(row["transactionId"] for row in scores) == sorted(holdout_ids)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scores
    )

    auc_by_column = {
        column: compute_roc_auc(scores, column) for column in ("score", "amount")
    }
    assert auc_by_column["score"] > max(0.95, auc_by_column["amount"])
    assert collect_mapping(
        read_table(spark, scorer.quality), "measure", "areaUnderRoc"
    ) == pytest.approx(auc_by_column)
    errors = [
        row["score"] - row["isInjectedAnomaly"]
        for row in scores
        if row["isInjectedAnomaly"] is not None
    ]
    assert abs(np.mean(errors)) < 0.01


def test_holdout_labels_do_not_leak_into_model(spark, sample_dir, backtest, lake):
    train_df, test_df = classifier.split_by_time(
        ArchiveReader(spark, sample_dir).silver()
    )
    flipped_df = train_df.unionByName(
        test_df.withColumn("isInjectedAnomaly", ~F.col("isInjectedAnomaly"))
    )
    scores = collect_mapping(
        ModelScorer(lake).backtest(flipped_df), "transactionId", "score"
    )
    assert scores == pytest.approx(
        {row["transactionId"]: row["score"] for row in backtest[1]}, abs=1e-6
    )


def test_saved_model_scores_each_message_once_despite_missing_features(
    spark, backtest, lake, tmp_path
):
    feed = FileStreamSource(spark, tmp_path / "feed", ENVELOPE_SCHEMA)
    table = lake.table("gold", "scores")
    incomplete_payment = payment(
        3000, country="ZZ\U0001f600", channel=None, userId=None
    )
    feed.add(message(incomplete_payment), message(payment(currency="EUR")))
    append_backlog(backtest[0].score(feed.stream), table)
    feed.add(message({**incomplete_payment, "isInjectedAnomaly": True}))
    first_score, second_score = collect_column(
        append_backlog(backtest[0].score(feed.stream), table), "score"
    )
    assert 0 < first_score == second_score < 1


def test_streaming_scores_beat_amount_baseline(spark, sample_dir):
    parsed = run_sql(f"WITH {common_sql.PARSED_CTE} SELECT * FROM parsed", sample_dir)
    valid = {
        (row["partitionId"], row["sequenceNumber"]): row
        for row in parsed
        if is_valid(row)
    }
    streamed = collect_rows(learning.model_scoring_stream(spark, sample_dir))
    scores = [
        valid.pop((row["partitionId"], row["sequenceNumber"])) | row for row in streamed
    ]
    assert not valid
    assert compute_roc_auc(scores, "score") > compute_roc_auc(scores, "amount")


@pytest.mark.parametrize("label", [False, None])
def test_training_succeeds_without_positive_labels(spark, label):
    silver = create_df(
        spark, [payment(amount, isInjectedAnomaly=label) for amount in range(1, 50)]
    )
    scores = collect_column(
        classifier.score_payments(silver, classifier.train_classifier(silver)), "score"
    )
    assert 0 <= scores[0] <= scores[-1] <= 0.5 + 1e-9


def test_peer_groups_are_compact_and_report_distance_to_centroid(spark, sample_dir):
    members = collect_rows(learning.user_behaviour_clusters(spark, sample_dir))
    features = run_sql(
        """SELECT userId, avg(ln(1 + amount)) AS meanLogAmount,
            count(*) FILTER (channel = 'ecom') / count(*) AS ecomShare,
            count(*) FILTER (channel = 'atm') / count(*) AS atmShare
        FROM silver_transactions WHERE userId IS NOT NULL GROUP BY userId HAVING count(*) >= 5""",
        sample_dir,
    )
    assert_same_rows(
        [{name: row[name] for name in ("userId", *FEATURES)} for row in members],
        features,
    )

    points = np.array([[row[name] for name in FEATURES] for row in members])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = np.array([row["clusterId"] for row in members])
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(members)), clusters]
    assert [row["distance"] for row in members] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize("users", [0, 1, 3])
def test_identical_users_form_one_peer_group(spark, users):
    groups = find_peer_groups(
        create_df(
            spark,
            [payment(userId=str(user)) for user in range(users) for _ in range(5)],
        )
    )
    assert collect_column(groups.members, "distance") == [0] * users
    assert groups.centres.count() == min(users, 1)


def test_forecast_beats_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    hourly_rows = collect_rows(learning.alert_volume_forecast(spark, data_dir))
    starts = [row["windowStart"] for row in read_export(data_dir, "alert_history")]
    test_start = min(row["hourStart"] for row in hourly_rows)
    actual, forecast = (
        np.array([row[name] for row in hourly_rows])
        for name in ("actualCount", "forecastCount")
    )
    assert (len(hourly_rows), test_start.date()) == (
        168,
        max(starts).date() - timedelta(days=6),
    )
    assert actual.sum() == sum(start >= test_start for start in starts)
    train_mean = (len(starts) - actual.sum()) / (
        24 * (test_start.date() - min(starts).date()).days
    )
    assert ((forecast - actual) ** 2).mean() < 0.5 * ((train_mean - actual) ** 2).mean()


def test_holdout_week_does_not_leak_into_forecast(spark):
    rng = random.Random(4)
    history = [
        alert(at("00:00") + timedelta(hours=rng.randrange(24 * 21)), str(user))
        for user in range(400)
    ]
    spike = [alert(at("12:00", "2025-03-20"), f"wave{user}") for user in range(300)]
    baseline_forecast, spike_forecast = (
        forecast_alert_volume(create_df(spark, rows, ALERT_SCHEMA))
        for rows in (history, history + spike)
    )
    assert_same_rows(
        collect_rows(baseline_forecast.drop("actualCount")),
        collect_rows(spike_forecast.drop("actualCount")),
    )


def test_forecast_is_zero_with_less_than_one_week_of_history(spark):
    assert (
        collect_column(
            forecast_alert_volume(create_df(spark, [alert("10:00")], ALERT_SCHEMA)),
            "forecastCount",
        )
        == [0] * 168
    )


def test_rarity_score_detects_anomalies_without_using_labels(spark, sample_dir):
    silver = ArchiveReader(spark, sample_dir).silver()
    labels = silver.select("transactionId", "isInjectedAnomaly")
    scores = collect_rows(
        compute_rarity_scores(silver.drop("isInjectedAnomaly")).join(
            labels, "transactionId"
        )
    )
    assert compute_roc_auc(scores, "score") > max(
        0.9, compute_roc_auc(scores, "amount")
    )


@pytest.mark.usefixtures("as_if_large")
def test_rarity_score_equals_surprisal_in_bits(spark):
    typical = [payment(country=None) for _ in range(6)]
    outlier = payment(3000, "03:00", country="US", deviceId="new")
    anonymous = payment(country=None, userId=None)
    scores = collect_mapping(
        compute_rarity_scores(create_df(spark, [*typical, outlier, anonymous])),
        "transactionId",
        "score",
    )
    assert len(scores) == 8
    assert scores[outlier["transactionId"]] == pytest.approx(np.log2(8 * 8 * 7))
    assert scores[anonymous["transactionId"]] == pytest.approx(2 * np.log2(8 / 7))


def test_classifier_learns_rare_country_despite_high_cardinality(spark):
    rows = [
        payment(amount, country=f"C{code}")
        for code in range(320)
        for amount in [10, 100] * 40
    ]
    rows += [payment(10, country="ZZ", isInjectedAnomaly=True) for _ in range(60)]
    model = classifier.train_classifier(create_df(spark, rows))
    scored = classifier.score_payments(
        create_df(spark, [payment(country="ZZ"), payment(country="C7")]), model
    )
    scores = collect_mapping(scored, "country", "score")
    assert scores["ZZ"] > 0.5 > 10 * scores["C7"]


@pytest.mark.parametrize("fit", [classifier.train_classifier, find_peer_groups])
def test_fit_warns_when_not_converged(spark, sample_dir, fit):
    with pytest.warns(UserWarning, match="not converged"):
        fit(ArchiveReader(spark, sample_dir).silver(), max_iterations=1)
