"""Supervised model queries: training, tuning, validation, explainability and scoring."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealclock.functions.aggregates import DECISION_THRESHOLD
from mealclock.models import explain
from mealclock.models.deep_tree import DeepTree
from mealclock.models.learners import EstimatorGrid
from mealclock.models.linear import LinearModel
from mealclock.models.losses import Loss
from mealclock.models.matrix import FeatureMatrix
from mealclock.models.search import REGRESSION_FAMILIES, SEARCH_BOOSTER, Search
from mealclock.operators.evaluation import regression_errors
from mealclock.plans import model_selection, top_stores
from mealclock.plans.ensemble import OrderBooster, fit_booster
from mealclock.plans.ensemble_matrix import build_ensemble_matrix
from mealclock.plans.estimates import (
    DeliveryModel,
    estimates_side_by_side,
    write_estimates,
)
from mealclock.plans.experiments import Experiment, run_experiments
from mealclock.plans.features import build_features
from mealclock.runtime import (
    collect_records,
    run_concurrently,
    scratch_folder,
    create_small_dataframe,
)
from mealclock.sources.feature_files import FeatureFiles, write_feature_files
from mealclock.sources.stored_table import write_table
from mealclock.sources.tables import read_deliveries, read_new_orders
from mealclock.sources.versions import write_report

GAMMA_BOOSTER = replace(REGRESSION_FAMILIES["gamma"], n_trees=50)

EXPERIMENTS = (
    Experiment(
        "duration",
        metric="mae",
        learners=("gamma", "squared_limited"),
        test_share=0.33,
        n_folds=3,
    ),
    Experiment("lateness", task="classification", metric="roc_auc"),
)

# Regularisation grid for the linear learner, and the weight of an underestimate relative to an
# equal overestimate in the asymmetric ("cautious") loss.
LINEAR_PENALTIES = (0.001, 0.1, 0.01)
UNDERESTIMATE_WEIGHT = 3.0

_PREDICTIONS = ("order_id", "split", "duration", "prediction")


def top_store_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-split errors of a linear model and a deep tree on the ten busiest stores."""
    orders = read_deliveries(spark, data_dir)
    return top_stores.fit_top_store_models(orders, scratch_folder(spark, "top-stores"))


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares coefficients for delivery duration at the ten busiest stores."""
    train = top_stores.top_store_matrix(read_deliveries(spark, data_dir)).train
    model = LinearModel.fit(train, top_stores.FEATURES, "duration")
    terms = model.terms if model else {}
    return create_small_dataframe(
        spark, terms.items(), "term string, coefficient double"
    )


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict order durations at the ten busiest stores with an unpruned regression tree."""
    matrix = top_stores.top_store_matrix(read_deliveries(spark, data_dir)).stored()
    df = matrix.rows.drop(*top_stores.FEATURES)
    return DeepTree.fit(matrix.train).transform(df).select(*_PREDICTIONS)


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the complete orders with 100 boosted trees and write error metrics to the report."""
    matrix, _ = build_ensemble_matrix(read_deliveries(spark, data_dir))
    df = matrix.rows.select("order_id", "split", "duration", "features")
    predictions = model_selection.predict(df, fit_booster(matrix))
    errors = collect_records(regression_errors(predictions, ["split"]))
    write_report(spark, scratch_folder(spark, "boosted-trees"), errors=errors)
    return predictions


def boosted_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boost with early stopping (patience 10), save the best model, return the learning curve."""
    matrix, encoder = build_ensemble_matrix(read_deliveries(spark, data_dir))
    model = fit_booster(matrix, early_stopping=True)
    OrderBooster.of(encoder, model).save(spark, scratch_folder(spark, "booster"))
    return explain.learning_curve(model, matrix.test)


def split_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's split count, gain and cover across the 100 boosted trees."""
    matrix, _ = build_ensemble_matrix(read_deliveries(spark, data_dir))
    return explain.split_statistics(spark, fit_booster(matrix), matrix.feature_names)


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the first of the 100 boosted trees, with their training order counts."""
    matrix, _ = build_ensemble_matrix(read_deliveries(spark, data_dir))
    return explain.tree_table(
        fit_booster(matrix).trees[0], matrix.train, matrix.feature_names
    )


def gamma_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature table with boosted trees trained with gamma loss."""
    matrix = _feature_matrix(spark, data_dir)
    prediction = GAMMA_BOOSTER.fit(matrix.examples()).prediction()
    return (
        matrix.rows.where("duration > 0")
        .withColumn("prediction", prediction)
        .drop("features")
    )


def auto_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature table with the best model from a search over boosted learners."""
    matrix = _feature_matrix(spark, data_dir)
    result = model_selection.train_regressor(
        matrix, scratch_folder(spark, "regression")
    )
    return result.predictions.withColumn("learner", F.lit(result.search.learner))


def auto_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best classifier and predict each order's probability of taking over an hour."""
    matrix = _feature_matrix(spark, data_dir)
    result = model_selection.train_classifier(
        matrix, scratch_folder(spark, "classification")
    )
    return result.predictions.select(
        "order_id",
        "split",
        "is_late",
        F.col("prediction").alias("probability"),
        (F.col("prediction") > DECISION_THRESHOLD).alias("predicted_late"),
    )


def search_custom_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score orders with each candidate learner and with the best one.

    The candidates are the built-in boosters, a gamma GLM and a booster with an asymmetric loss.
    """

    def asymmetric_derivatives(
        label: np.ndarray, prediction: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weight = np.where(label > prediction, UNDERESTIMATE_WEIGHT, 1.0)
        return weight * (label - prediction), weight

    glm = GeneralizedLinearRegression(family="gamma", link="log", tol=1e-4)
    param_grid = ParamGridBuilder().addGrid(glm.regParam, LINEAR_PENALTIES).build()
    search = Search(validation_fold=0).adding(
        linear=EstimatorGrid(glm, param_grid),
        cautious=replace(SEARCH_BOOSTER, loss=Loss("cautious", asymmetric_derivatives)),
    )
    table = build_features(read_deliveries(spark, data_dir))
    filtered_matrix = table.matrix().mapped(lambda df: df.where("duration > 0"))
    folder = scratch_folder(spark, "learners")
    return model_selection.compare_learners(
        filtered_matrix, folder, search, table.state
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by importance in the best model; write both splits with the top 97."""
    matrix = _feature_matrix(spark, data_dir)
    return model_selection.select_features(
        matrix, scratch_folder(spark, "selected-features")
    )


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the best model for each feature set (PCA, all, top 97) with the store baseline."""
    orders = read_deliveries(spark, data_dir)
    folder = scratch_folder(spark, "model-selection")
    table = build_features(orders)
    write_feature_files(table.wide_text(), f"{folder}/features")
    matrix = FeatureFiles.read(spark, f"{folder}/features").matrix()
    models_dir = f"{folder}/models"
    return model_selection.compare_feature_sets(
        matrix, orders, models_dir, state=table.state
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best regression family's RMSE on five held-out folds, retuning for each fold."""
    scores = model_selection.cross_validate(_feature_matrix(spark, data_dir))
    return scores.withColumnsRenamed({"score": "rmse", "mean_score": "mean_rmse"})


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lateness classifier's accuracy on five held-out folds, retuning for each fold."""
    matrix = model_selection.with_lateness(_feature_matrix(spark, data_dir))
    scores = model_selection.cross_validate(
        matrix, model_selection.LATENESS_SEARCH, "is_late"
    )
    renamed = scores.withColumnsRenamed(
        {"score": "accuracy", "mean_score": "mean_accuracy"}
    )
    return renamed.drop("label_std")


def profile_leakage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how target leakage from store profiles built before the split biases test error."""
    return model_selection.leakage_gap(read_deliveries(spark, data_dir)).selectExpr(
        "variant", "split", "n_examples AS n_orders", "label_std", "rmse", "mae"
    )


def score_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the best model with its feature state, reload it and score the new orders."""
    folder = scratch_folder(spark, "estimates")
    DeliveryModel.fit(read_deliveries(spark, data_dir)).save(spark, f"{folder}/model")
    new_orders = read_new_orders(spark, data_dir)
    return write_estimates(new_orders, f"{folder}/model", f"{folder}/estimates").read()


def score_with_all_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the classifier and each feature set's best regressor; score new orders."""
    table = build_features(read_deliveries(spark, data_dir))
    matrix = table.matrix()
    folder = scratch_folder(spark, "winners")
    run_concurrently(
        spark,
        lambda: model_selection.train_feature_sets(matrix, folder, state=table.state),
        lambda: model_selection.train_classifier(
            matrix, f"{folder}/late", state=table.state
        ),
    )
    model_paths = {
        f"{name}_prediction": f"{folder}/{name}/model" for name in ("pca", "all", "top")
    }
    model_paths["late_probability"] = f"{folder}/late/model"
    predictions = estimates_side_by_side(read_new_orders(spark, data_dir), model_paths)
    is_late = (F.col("late_probability") > DECISION_THRESHOLD).alias("predicted_late")
    return write_table(predictions.select("*", is_late), f"{folder}/estimates").read()


def run_model_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the duration and lateness experiments and return their scores per split and fold."""
    orders = read_deliveries(spark, data_dir)
    return run_experiments(orders, EXPERIMENTS, scratch_folder(spark, "experiments"))


def _feature_matrix(spark: SparkSession, data_dir: str) -> FeatureMatrix:
    return build_features(read_deliveries(spark, data_dir)).matrix()
