"""Tests for the outputs of the modelling jobs and their reuse."""

from __future__ import annotations

import pytest

from mealclock.models.boosting import Booster
from mealclock.operators.clusters import with_segments
from mealclock.operators.encoding import feature_name
from mealclock.operators.evaluation import regression_errors
from mealclock.plans import ensemble
from mealclock.plans.ensemble_matrix import build_ensemble_matrix
from mealclock.plans.features import build_features
from mealclock.plans.top_stores import fit_top_store_models
from mealclock.sources.tables import read_deliveries
from tests.made_up import make_df, make_typical_orders

SMALL_BOOSTER = Booster(n_trees=5, learning_rate=0.4)


@pytest.fixture(scope="module")
def history(spark, made_up_dir):
    return read_deliveries(spark, made_up_dir)


@pytest.fixture(scope="module")
def table(history):
    return build_features(history)


@pytest.fixture(scope="module")
def matrix(table):
    return table.matrix()


def test_wide_ensemble_matrix_has_three_active_dummies_per_order(history):
    matrix, _ = build_ensemble_matrix(history)
    wide = matrix.wide().toArrow().to_pandas().rename(columns=feature_name)
    assert wide.columns.is_unique
    assert set(wide[list(matrix.feature_names[10:])].sum(axis=1)) == {3}


def test_empty_history_returns_empty_results_or_raises(spark, tmp_path):
    empty_df = make_df(spark, [])
    assert fit_top_store_models(empty_df, str(tmp_path)).isEmpty()
    matrix, _ = build_ensemble_matrix(empty_df)
    assert with_segments(matrix.train).isEmpty()
    with pytest.raises(ValueError, match="no examples"):
        ensemble.fit_booster(matrix)


def test_ensemble_falls_back_to_model_without_clusters(spark):
    matrix, encoder = build_ensemble_matrix(
        make_df(spark, make_typical_orders(range(12), seed=0))
    )
    centroids = ensemble.non_noise_centroids(ensemble.cluster_orders(matrix, encoder))
    booster = ensemble.OrderBooster.of(encoder, SMALL_BOOSTER.fit(matrix.examples()))
    rows = (
        ensemble.ClusterEnsemble.of(booster, centroids).predict(matrix.rows).collect()
    )
    assert len(rows) == 12
    for row in rows:
        assert (row.route, row.cluster_id, row.distance) == ("model", None, None)
        assert row.prediction == row.model_prediction
