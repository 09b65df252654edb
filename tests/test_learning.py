"""Laws of the election models: valid orders, whole counts, and models found again."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from quartet.jobs import learning, telemetry, voting

CANDIDATES = list(range(1, 8))


@pytest.fixture(scope="module")
def training(spark, sf_mid):
    return {r.election_id: r for r in voting.build_election_training_set(spark, sf_mid).collect()}


def test_predicted_orders(spark, sf_mid, training):
    orders = {}
    for row in learning.predict_election_order(spark, sf_mid).collect():
        orders.setdefault(row.election_id, {})[row.rank] = row.candidate
    assert set(orders) == set(training)
    hits = [orders[e][k + 1] == row.orders[k] for e, row in training.items() for k in range(7)]
    assert sum(hits) / len(hits) > 1 / 7
    assert all(sorted(order.values()) == CANDIDATES and sorted(order) == CANDIDATES for order in orders.values())


def test_settings_are_ranked(spark, sf_mid):
    rows = sorted(learning.tune_logistic_order(spark, sf_mid).collect(), key=lambda r: r["rank"])
    assert len({(r.penalty, r.c, r.fit_intercept, r.balanced) for r in rows}) == len(rows) == 132
    scores = [(r.valid_score, r.train_score) for r in rows]
    assert scores == sorted(scores, reverse=True) and all(0 <= s <= 100 for pair in scores for s in pair)


def test_accuracy_by_winner(spark, sf_mid, training):
    rows = learning.order_model_position_accuracy_by_candidate(spark, sf_mid).collect()
    assert {r.winner for r in rows} == {r.target for r in training.values()}
    for row in rows:
        assert row.elections == sum(r.target == row.winner for r in training.values())
        assert abs(row.test_elections - 0.2 * row.elections) < 1
        if row.test_elections:
            assert row.order_accuracy == pytest.approx(sum(row.position_accuracy) / 7)
        else:
            assert row.order_accuracy is row.position_accuracy is None


def test_confusion_agrees_with_compared_models(spark, sf_mid, training):
    accuracy = {r.model: r.test_accuracy for r in learning.compare_winner_models(spark, sf_mid).collect()}
    counts = learning.winner_model_confusion(spark, sf_mid).collect()
    winners = {r.target for r in training.values()}
    assert len(accuracy) == 5 and len(counts) == 5 * len(winners) ** 2
    split = learning.stratified_split(spark, sf_mid).where("split = 'test'").groupBy("target").count().collect()
    tests = {r.target: r["count"] for r in split}
    for model, expected in accuracy.items():
        own = [r for r in counts if r.model == model]
        for winner in winners:
            assert sum(r.elections for r in own if r.truth == winner) == tests.get(winner, 0)
        right = sum(r.elections for r in own if r.truth == r.predicted)
        assert right / sum(r.elections for r in own) == pytest.approx(expected)


def test_usage_forecast_beats_the_bar(spark, sf_mid):
    found = telemetry.capacity_forecast(spark, sf_mid)
    rows = telemetry.impute_measurements(spark, sf_mid).where("date < '2025-10-01' AND date >= '2024-01-01'")
    level = rows.groupBy("region").agg((F.sum("data_usage_gb") / 21).alias("mean"))
    joined = found.join(level, "region").collect()
    assert len(joined) == found.count() == 3 * level.count()
    assert all(r.forecast_usage_gb >= 0 for r in joined)
    error = sum(abs(r.actual_usage_gb - r.forecast_usage_gb) for r in joined)
    assert error <= 1.25 * sum(abs(r.actual_usage_gb - r.mean) for r in joined)
