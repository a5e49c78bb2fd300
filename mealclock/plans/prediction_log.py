"""Evaluate earlier models from their logged predictions.

Duplicate log entries are counted once. Each report filters rows and prunes columns before
deduplicating, to keep its only row-level shuffle as small as possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealclock.functions.aggregates import (
    accuracy,
    mae,
    mean,
    population_deviation,
    rmse,
)
from mealclock.functions.numbers import all_not_null
from mealclock.functions.orders import is_late
from mealclock.operators import evaluation
from mealclock.operators.lookup import Lookup
from mealclock.operators.scaling import unscale
from mealclock.runtime import materialize

RUN_KEYS = ("model_name", "data_split")


def regression_scores(log: DataFrame) -> DataFrame:
    """Compute regression metrics per split for each model that predicts seconds."""
    examples = _distinct_complete_examples(
        log, *RUN_KEYS, "actual_seconds", "predicted_seconds"
    )
    return evaluation.regression_errors(
        examples, RUN_KEYS, "actual_seconds", "predicted_seconds"
    )


def lateness_scores(log: DataFrame, approximate: bool = False) -> DataFrame:
    """Compute classification metrics per lateness classifier and split."""
    examples = _distinct_complete_examples(
        log, *RUN_KEYS, "actual_seconds", "late_probability"
    )
    score_fn = (
        evaluation.approximate_auc if approximate else evaluation.classifier_scores
    )
    labelled = examples.withColumn("late", is_late("actual_seconds"))
    scores = score_fn(labelled, RUN_KEYS, "late", "late_probability")
    return scores.withColumnRenamed("n_positive", "n_late")


def fold_scores(log: DataFrame) -> DataFrame:
    """Compute RMSE or accuracy per cross-validation fold, and the unweighted mean across folds."""
    examples = _distinct_complete_examples(
        log.where("data_split = 'cv'"),
        "model_name",
        "cv_fold",
        "actual_seconds",
        optional=("predicted_seconds", "late_probability"),
    )
    metrics = (
        ("rmse", "predicted_seconds", rmse("actual_seconds", "predicted_seconds")),
        ("accuracy", "late_probability", accuracy("late", "late_probability")),
    )
    metric_structs = (
        F.struct(
            F.lit(name).alias("metric"),
            F.count(pred_col).alias("n_examples"),
            score.alias("score"),
        )
        for name, pred_col, score in metrics
    )
    metric_window = Window.partitionBy("model_name", "metric")
    return (
        examples.withColumn("late", is_late("actual_seconds"))
        .groupBy("model_name", "cv_fold")
        .agg(F.array(*metric_structs).alias("results"))
        .select("model_name", "cv_fold", F.inline("results"))
        .where("n_examples > 0")
        .select(
            "model_name",
            "metric",
            "cv_fold",
            "n_examples",
            "score",
            F.count("*").over(metric_window).alias("n_folds"),
            F.avg("score").over(metric_window).alias("mean_score"),
        )
    )


def unscaled_predictions(log: DataFrame) -> DataFrame:
    """Convert standardised predictions back to seconds and add the RMSE per model and split.

    Each model is unscaled using the mean and population standard deviation of its training labels.
    """
    scaled_models = (
        log.where("predicted_scaled IS NOT NULL").select("model_name").distinct()
    )
    scaled_model_log = Lookup(scaled_models, ["model_name"]).attach(
        log, "left_semi", spread_by="prediction_id"
    )
    entries = materialize(
        _distinct_complete_examples(
            scaled_model_log, *RUN_KEYS, optional=("actual_seconds", "predicted_scaled")
        )
    )
    label_stats = (
        entries.where("data_split = 'train' AND actual_seconds IS NOT NULL")
        .groupBy("model_name")
        .agg(
            mean("actual_seconds").alias("mean"),
            population_deviation("actual_seconds").alias("deviation"),
        )
    )
    unscaled = (
        Lookup(label_stats, ["model_name"])
        .attach(
            entries.where("predicted_scaled IS NOT NULL"), spread_by="prediction_id"
        )
        .withColumn(
            "unscaled_seconds", unscale("predicted_scaled", "mean", "deviation")
        )
    )
    errors = unscaled.groupBy(*RUN_KEYS).agg(
        rmse("actual_seconds", "unscaled_seconds").alias("split_rmse")
    )
    return (
        Lookup(errors, RUN_KEYS)
        .attach(unscaled, spread_by="prediction_id")
        .select("prediction_id", *RUN_KEYS, "unscaled_seconds", "split_rmse")
    )


def compare_with_baseline(log: DataFrame, baseline: Lookup) -> DataFrame:
    """Compare each model with the store baseline on the same test examples, per market."""
    examples = _distinct_complete_examples(
        log.where("data_split = 'test'"),
        "model_name",
        "market_id",
        "store_id",
        "actual_seconds",
        "predicted_seconds",
    )
    return (
        baseline.attach(examples, spread_by="prediction_id")
        .groupBy("model_name", "market_id")
        .agg(
            F.count("*").alias("n_examples"),
            rmse("actual_seconds", "predicted_seconds").alias("model_rmse"),
            mae("actual_seconds", "predicted_seconds").alias("model_mae"),
            rmse("actual_seconds", "baseline").alias("baseline_rmse"),
            mae("actual_seconds", "baseline").alias("baseline_mae"),
        )
        .withColumn("beats_baseline", F.col("model_rmse") < F.col("baseline_rmse"))
    )


def _distinct_complete_examples(
    log: DataFrame, *required: str, optional: tuple[str, ...] = ()
) -> DataFrame:
    """Return deduplicated log entries with no nulls in the ``required`` columns."""
    return (
        log.where(all_not_null(required))
        .select("prediction_id", *required, *optional)
        .distinct()
    )
