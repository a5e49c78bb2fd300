"""Regression and classification metrics, computed for many models at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealclock.functions import aggregates
from mealclock.functions.numbers import double_array
from mealclock.runtime import materialize

# Each class is approximated by 500 quantiles with a rank error of 1 / 2000. This bounds the error
# in each class's CDF by 1 / 1000 + 1 / 2000, and therefore the AUC error by 0.003.
_AUC_QUANTILES = 500
_AUC_ACCURACY = 2000


def regression_errors(
    rows: DataFrame,
    keys: Sequence[str],
    actual: str = "duration",
    predicted: str = "prediction",
) -> DataFrame:
    """Compute ``n_examples``, MSE, RMSE, MAE, R squared and RMSE / label stddev per group."""
    rmse = aggregates.rmse(actual, predicted)
    label_std = aggregates.population_deviation(actual)
    return (
        rows.dropna(subset=[actual, predicted])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_examples"),
            aggregates.mse(actual, predicted).alias("mse"),
            rmse.alias("rmse"),
            aggregates.mae(actual, predicted).alias("mae"),
            aggregates.r_squared(actual, predicted).alias("r2"),
            label_std.alias("label_std"),
            F.try_divide(rmse, label_std).alias("rmse_to_std"),
        )
    )


def classifier_scores(
    rows: DataFrame, keys: Sequence[str], is_positive: str, probability: str
) -> DataFrame:
    """Compute ``n_examples``, ``n_positive``, ``accuracy`` and the exact ``roc_auc`` per group.

    AUC is the fraction of (positive, negative) pairs that are concordant, with ties counting half.
    To avoid sorting a whole group in one task, distinct probabilities are range-partitioned.
    Pairs are counted within each partition, then across partitions using the partition totals.
    """
    score_counts = rows.groupBy(*keys, F.col(probability).alias("score")).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~F.col(is_positive)).alias("negatives"),
    )
    partitioned_df = materialize(
        score_counts.repartitionByRange(*keys, "score").withColumn(
            "range", F.spark_partition_id()
        )
    )
    predicted_positive = F.col("score") > aggregates.DECISION_THRESHOLD
    n_correct = F.when(predicted_positive, F.col("positives")).otherwise(
        F.col("negatives")
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("positives", "negatives", "right", "wins")
    ]
    partition_totals = (
        partitioned_df.withColumns(
            {
                "right": n_correct,
                "wins": _concordant_pairs([*keys, "range"], "score", 0.5),
            }
        )
        .groupBy(*keys, "range")
        .agg(*sum_exprs)
    )
    return (
        partition_totals.withColumn(
            "wins", F.col("wins") + _concordant_pairs(keys, "range", 0.0)
        )
        .groupBy(*keys)
        .agg(*sum_exprs)
        .selectExpr(
            *keys,
            "positives + negatives AS n_examples",
            "positives AS n_positive",
            "right / (positives + negatives) AS accuracy",
            "try_divide(wins, double(positives) * negatives) AS roc_auc",
        )
    )


def approximate_auc(
    rows: DataFrame, keys: Sequence[str], is_positive: str, probability: str
) -> DataFrame:
    """Compute ``approx_auc`` (within 0.003) and exact ``n_examples`` and ``n_positive`` per group.

    One aggregation builds a quantile sketch of each class's probabilities, and pairs are counted
    between the quantiles. Unlike fixed bins, quantiles adapt to tightly clustered probabilities.
    """
    percentiles = double_array(
        (i + 0.5) / _AUC_QUANTILES for i in range(_AUC_QUANTILES)
    )
    label = F.col(is_positive)
    class_quantiles = rows.groupBy(*keys, is_positive).agg(
        F.count("*").alias("n"),
        F.percentile_approx(probability, percentiles, _AUC_ACCURACY).alias("quantiles"),
    )
    class_size = F.when(F.col("step") == 0, F.col("n")).otherwise(0)
    score_counts = (
        class_quantiles.select(
            *keys, label, "n", F.posexplode("quantiles").alias("step", "score")
        )
        .groupBy(*keys, "score")
        .agg(
            F.count_if(label).alias("positives"),
            F.count_if(~label).alias("negatives"),
            F.sum(class_size).alias("n_examples"),
            F.sum(class_size * label.cast("int")).alias("n_positive"),
        )
    )
    n_pairs = F.sum("positives") * F.sum("negatives")
    return (
        score_counts.withColumn("wins", _concordant_pairs(keys, "score", 0.5))
        .groupBy(*keys)
        .agg(
            F.sum("n_examples").alias("n_examples"),
            F.sum("n_positive").alias("n_positive"),
            F.try_divide(F.sum("wins"), n_pairs).alias("approx_auc"),
        )
    )


def _concordant_pairs(keys: Sequence[str], order_col: str, tie_weight: float) -> Column:
    """Count pairs of a row's positives with lower-ranked negatives, plus weighted same-row ties."""
    negatives = F.col("negatives")
    n_preceding = (
        F.sum(negatives).over(Window.partitionBy(*keys).orderBy(order_col)) - negatives
    )
    return F.col("positives") * (n_preceding + tie_weight * negatives)
