"""Tests for model accuracy, determinism and data leakage on the sample orders."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from mealclock.functions.splits import holdout_split
from mealclock.queries import clustering, clustering_sql, features_sql, models
from mealclock.queries.shared_sql import HISTORY
from tests.compare import assert_same_rows, rmse, run_sql, running

# Maximum test MAE for each query, as a fraction of the MAE of a mean-prediction baseline.
MAE_BOUNDS = {
    models.boosted_trees: 0.92,
    models.gamma_boosted_trees: 0.9,
    models.auto_regression: 0.9,
}
DETERMINISTIC_QUERIES = (
    models.decision_tree,
    models.boosted_trees,
    models.tree_nodes,
    clustering.kmeans_segments,
)


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    search_queries = (
        clustering.backtest_weekly_retraining,
        models.search_custom_learners,
        clustering.compare_all_models,
        models.auto_classification,
    )
    queries = dict.fromkeys(
        [
            *search_queries,
            *MAE_BOUNDS,
            models.boosted_early_stopping,
            *DETERMINISTIC_QUERIES,
        ]
    )
    with running(spark, sample_dir, queries) as futures:
        yield futures


@parametrize_queries(MAE_BOUNDS)
def test_regressors_beat_mean_baseline_on_test_set(results, query):
    (_, test), (_, train) = results[query].result().to_pandas().groupby("split")
    baseline_mae = (test["duration"] - train["duration"].mean()).abs().mean()
    assert (test["duration"] - test["prediction"]).abs().mean() <= MAE_BOUNDS[
        query
    ] * baseline_mae
    assert (train["duration"] / train["prediction"]).mean() == pytest.approx(
        1, abs=0.05
    )


def test_early_stopping_rmse_is_below_test_label_stddev(results):
    curve = results[models.boosted_early_stopping].result().to_pandas()
    test = results[models.boosted_trees].result().to_pandas().query("split == 'test'")
    assert curve[curve["is_best"]]["test_rmse"].item() <= 0.95 * test["duration"].std(
        ddof=0
    )


def test_classifier_meets_minimum_auc_on_test_set(results):
    test = (
        results[models.auto_classification]
        .result()
        .to_pandas()
        .query("split == 'test'")
    )
    (_, on_time_probs), (_, late_probs) = test.groupby("is_late")["probability"]
    assert np.mean(late_probs.to_numpy()[:, None] > on_time_probs.to_numpy()) >= 0.7


def test_linear_learner_is_unbiased_and_asymmetric_loss_overpredicts(results):
    predictions = results[models.search_custom_learners].result().to_pandas()
    train, test, validation = (split for _, split in predictions.groupby("part"))
    assert (train["duration"] / train["linear_prediction"]).mean() == pytest.approx(
        1, abs=0.05
    )
    assert train["cautious_prediction"].mean() > train["duration"].mean()
    baseline_error = (
        (test["duration"] - pd.concat([train, validation])["duration"].mean())
        .abs()
        .median()
    )
    errors = test.filter(like="prediction").sub(test["duration"], axis=0).abs()
    assert np.isfinite(errors).all(axis=None)
    assert errors.drop(columns="cautious_prediction").median().max() < baseline_error


def test_weekly_models_beat_historical_mean_baseline(results, sample_dir):
    predictions = results[clustering.backtest_weekly_retraining].result().to_pandas()
    history_sql = (
        f"FROM {HISTORY} SEMI JOIN ({clustering_sql.ENSEMBLE_MATRIX}) USING (order_id)"
    )
    history = run_sql(sample_dir, history_sql).to_pandas()
    available_date = history[["created_at", "actual_delivery_time"]].max(axis=1).dt.date
    means = {
        week: history["duration"][available_date < week].mean()
        for week in set(predictions["week_start"])
    }
    scored = predictions.query("route != 'unscored' and duration < 86400")
    baseline_mae = (scored["duration"] - scored["week_start"].map(means)).abs().mean()
    assert len(means) == 7
    assert (
        scored["duration"] - scored["model_prediction"]
    ).abs().mean() <= 0.92 * baseline_mae


def test_all_models_are_evaluated_on_same_orders(results, sample_dir):
    result = results[clustering.compare_all_models].result().to_pandas()
    routed = run_sql(sample_dir, clustering_sql.ENSEMBLE_WITH_BASELINE).to_pandas()
    leak_free_ids = run_sql(sample_dir, features_sql.LEAK_FREE_FEATURE_TABLE)[
        "order_id"
    ].to_numpy()
    routed = routed[routed["order_id"].isin(leak_free_ids)]
    near = routed[routed["route"] == "cluster"]
    far = routed[routed["route"] != "cluster"]
    sizes = {"all": len(routed), "near": len(near), "far": len(far)}
    assert len(result) == 18 and result["n_orders"].equals(
        result["order_group"].map(sizes)
    )
    errors = result.pivot(index="model_name", columns="order_group", values="rmse")
    sse = errors**2 * pd.Series(sizes)
    np.testing.assert_allclose(sse["near"] + sse["far"], sse["all"])
    assert errors["far"]["store_mean"] == pytest.approx(
        rmse(far["duration"], far["prediction"])
    )
    for variant, booster in (
        ("fixed_rounds", "trees"),
        ("early_stopping", "early_stopping"),
    ):
        expected = (
            rmse(near["duration"], near["prediction"]),
            errors["far"][f"boosted_{booster}"],
        )
        actual = errors.loc[f"cluster_ensemble_{variant}", ["near", "far"]]
        assert actual.tolist() == pytest.approx(expected)
    model_rmses = errors["all"][["boosted_trees", "boosted_early_stopping", "search"]]
    assert model_rmses.max() < routed["duration"].std(ddof=0)


def test_models_are_deterministic_across_spark_configs(
    spark, sample_dir, results, monkeypatch
):
    expected = {query: results[query].result() for query in DETERMINISTIC_QUERIES}
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "7")
    other_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "999")
    other_session.conf.set("spark.mealclock.rowsPerTask", "1000")
    with running(other_session, sample_dir, DETERMINISTIC_QUERIES) as futures:
        for query, rows in expected.items():
            assert_same_rows(futures[query].result(), rows)


def test_holdout_labels_do_not_leak_into_predictions(
    spark, sample_dir, results, tmp_path
):
    fitted = results[models.boosted_trees].result()
    is_short = F.expr("actual_delivery_time < created_at + INTERVAL 10 HOURS")
    delayed_time = F.expr("actual_delivery_time + INTERVAL 1 HOUR")
    delayed_test_time = F.when((holdout_split() == "test") & is_short, delayed_time)
    orders_df = spark.read.parquet(f"{sample_dir}/deliveries.parquet")
    perturbed_df = orders_df.withColumn(
        "actual_delivery_time", F.coalesce(delayed_test_time, "actual_delivery_time")
    )
    perturbed_df.write.parquet(f"{tmp_path}/deliveries.parquet")
    refitted = models.boosted_trees(spark, str(tmp_path)).toArrow()
    assert refitted["duration"].to_numpy().sum() > fitted["duration"].to_numpy().sum()
    assert_same_rows(refitted.drop_columns("duration"), fitted.drop_columns("duration"))
