"""Check that models fitted with shared preprocessing match models fitted independently."""

from __future__ import annotations

from dataclasses import replace

import pytest

from mealclock.plans import ensemble
from mealclock.plans.ensemble_matrix import build_ensemble_matrix
from mealclock.sources.tables import read_deliveries, read_new_orders
from tests.compare import assert_same_rows, counting_jobs


@pytest.fixture(autouse=True)
def brief_boosters(monkeypatch):
    for name in ("FIXED_BOOSTER", "EARLY_STOPPING_BOOSTER"):
        monkeypatch.setattr(ensemble, name, replace(getattr(ensemble, name), n_trees=5))


def with_read_counter(history):
    rows_read = history.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return history.mapInArrow(count_rows, history.schema), rows_read


def test_boosters_share_passes_and_match_independent_fits(spark, made_up_dir):
    matrix, _ = build_ensemble_matrix(read_deliveries(spark, made_up_dir))
    with counting_jobs(spark) as n_jobs:
        shared_fits = ensemble.fit_both_boosters(matrix)
        n_shared_jobs = n_jobs()
        assert shared_fits == [
            ensemble.fit_booster(matrix, early_stopping)
            for early_stopping in (False, True)
        ]
        assert n_shared_jobs < 0.6 * (n_jobs() - n_shared_jobs)


def test_ensemble_scans_history_twice_and_matches_pipeline_routing(spark, made_up_dir):
    history = read_deliveries(spark, made_up_dir)
    settings = ensemble.EnsembleSettings()
    instrumented_df, rows_read = with_read_counter(history)
    model = ensemble.ClusterEnsemble.fit(instrumented_df, settings)
    assert rows_read.value == 2 * history.count()
    reference = ensemble.ClusterEnsemble(
        ensemble.ensemble_pipeline(settings).fit(history), settings
    )
    new_orders = read_new_orders(spark, made_up_dir)
    assert_same_rows(
        model.route(new_orders).toArrow(), reference.route(new_orders).toArrow()
    )


def test_booster_scans_history_twice_and_matches_pipeline_predictions(
    spark, made_up_dir
):
    history = read_deliveries(spark, made_up_dir)
    new_orders = read_new_orders(spark, made_up_dir)
    instrumented_df, rows_read = with_read_counter(history)
    model = ensemble.OrderBooster.fit(instrumented_df)
    assert rows_read.value == 2 * history.count()
    reference = ensemble.OrderBooster(ensemble.booster_pipeline().fit(history))
    assert_same_rows(
        model.estimate(new_orders).toArrow(), reference.estimate(new_orders).toArrow()
    )
