"""Queries that evaluate the store baseline and the models in the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealclock.functions.splits import holdout_split
from mealclock.operators import baseline
from mealclock.plans import prediction_log
from mealclock.sources.tables import read_deliveries, read_prediction_log


def store_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each order's duration as its store's trimmed mean, and add the residual."""
    durations = baseline.store_durations(read_deliveries(spark, data_dir))
    predictions = baseline.fit_baseline(durations).attach(durations)
    return predictions.selectExpr(
        *durations.columns, "baseline AS prediction", "duration - baseline AS residual"
    )


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the store baseline's in-sample MAE and RMSE on the full history."""
    return baseline.in_sample_errors(
        baseline.store_durations(read_deliveries(spark, data_dir))
    )


def cross_validate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store baseline's RMSE on each of five held-out folds of the training orders."""
    train = read_deliveries(spark, data_dir).where(holdout_split() == "train")
    return baseline.cross_validated_errors(baseline.store_durations(train))


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MSE, RMSE, MAE, R squared and RMSE / label stddev per logged model and split."""
    return prediction_log.regression_scores(read_prediction_log(spark, data_dir)).drop(
        "label_std"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and exact ROC AUC per logged lateness classifier and split."""
    return prediction_log.lateness_scores(read_prediction_log(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC to within 0.003 per logged lateness classifier and split."""
    return prediction_log.lateness_scores(
        read_prediction_log(spark, data_dir), approximate=True
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold and mean scores of every logged cross-validation run."""
    return prediction_log.fold_scores(read_prediction_log(spark, data_dir))


def unscale_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged standardised predictions back to seconds and compute their RMSE."""
    return prediction_log.unscaled_predictions(read_prediction_log(spark, data_dir))


def models_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged model with the store baseline on its test examples, per market."""
    store_baseline = baseline.fit_baseline(
        baseline.store_durations(read_deliveries(spark, data_dir))
    )
    return prediction_log.compare_with_baseline(
        read_prediction_log(spark, data_dir), store_baseline
    )
