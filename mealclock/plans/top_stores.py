"""Train two simple models on the top stores by order count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealclock.functions.aggregates import mae, mse, r_squared, rmse
from mealclock.functions.numbers import all_not_null
from mealclock.functions.orders import duration
from mealclock.functions.splits import holdout_split
from mealclock.models.deep_tree import DeepTree
from mealclock.models.linear import LinearModel
from mealclock.models.matrix import FeatureMatrix
from mealclock.operators.stores import N_TOP_STORES, orders_of_busiest_stores
from mealclock.runtime import collect_records, run_concurrently, materialize
from mealclock.sources.stored_table import write_table
from mealclock.sources.versions import write_report

# order_protocol is categorical, but these models treat it as numeric.
FEATURES = (
    "order_protocol",
    "total_items",
    "subtotal",
    "num_distinct_items",
    "total_outstanding_orders",
)
TEST_SHARE = 0.3


def top_store_matrix(orders: DataFrame, n_stores: int = N_TOP_STORES) -> FeatureMatrix:
    """Build the top stores' matrix from orders with all features and a duration (outliers kept)."""
    rows = orders_of_busiest_stores(orders, n_stores).select(
        "order_id",
        holdout_split(TEST_SHARE).alias("split"),
        duration().alias("duration"),
        *(F.col(name).cast("double") for name in FEATURES),
    )
    complete_rows = rows.where(all_not_null(["duration", *FEATURES]))
    return FeatureMatrix(
        complete_rows.withColumn("features", F.array(*FEATURES)), FEATURES
    )


def fit_top_store_models(orders: DataFrame, output_dir: str) -> DataFrame:
    """Fit a linear model and a deep decision tree, and return their metrics per split.

    Writes both models' test predictions and a report with the linear formula to ``output_dir``.
    """
    spark = orders.sparkSession
    matrix = top_store_matrix(orders).stored()
    linear_model, tree_model = run_concurrently(
        spark,
        lambda: LinearModel.fit(matrix.train, FEATURES, "duration"),
        lambda: DeepTree.fit(matrix.train),
    )
    linear_prediction = (
        linear_model.prediction() if linear_model else F.lit(None).cast("double")
    )
    predictions = materialize(
        tree_model.transform(matrix.rows).select(
            "order_id",
            "split",
            "duration",
            linear_prediction.alias("linear_prediction"),
            F.col("prediction").alias("tree_prediction"),
        )
    )
    metrics = predictions.groupBy("split").agg(
        F.count("*").alias("n_orders"),
        r_squared("duration", "linear_prediction").alias("linear_r2"),
        rmse("duration", "linear_prediction").alias("linear_rmse"),
        mse("duration", "tree_prediction").alias("tree_mse"),
        rmse("duration", "tree_prediction").alias("tree_rmse"),
        mae("duration", "tree_prediction").alias("tree_mae"),
    )
    write_table(
        predictions.where("split = 'test'").drop("split"), f"{output_dir}/predictions"
    )
    formula = linear_model.terms if linear_model else None
    write_report(
        spark, output_dir, linear_formula=formula, errors=collect_records(metrics)
    )
    return metrics
