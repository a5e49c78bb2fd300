"""Queries for order clustering and cluster-based ensembles."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealclock.functions.vectors import euclidean_distance, euclidean_length
from mealclock.operators import clusters
from mealclock.operators.dbscan import APPROXIMATE_DBSCAN, Dbscan
from mealclock.operators.encoding import dummy_name
from mealclock.operators.lookup import Lookup
from mealclock.plans import ensemble
from mealclock.plans.backtest import backtest_weekly
from mealclock.plans.comparison import compare_models
from mealclock.plans.ensemble_matrix import build_ensemble_matrix
from mealclock.plans.ensemble_tuning import DISTANCES, RADII, tune_ensemble
from mealclock.runtime import materialize, scratch_folder
from mealclock.schema import CATEGORY, NUMERICS
from mealclock.sources.stored_table import write_table
from mealclock.sources.tables import read_deliveries, read_new_orders
from mealclock.stages.base import publish_pipeline

_ENSEMBLE_COLUMNS = (
    "order_id",
    "duration",
    "cluster_id",
    "distance",
    "cluster_mean",
    "route",
    "model_prediction",
    "prediction",
)


def ensemble_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete orders with scaled numerics and active dummies, and save the encoder."""
    matrix, encoder = build_ensemble_matrix(read_deliveries(spark, data_dir))
    publish_pipeline(
        spark, PipelineModel(list(encoder)), scratch_folder(spark, "encoder")
    )
    return matrix.rows.select(
        "order_id",
        "split",
        "duration",
        *NUMERICS,
        dummy_name("market_id").alias("market_dummy"),
        dummy_name(CATEGORY).alias("category_dummy"),
        dummy_name("order_protocol").alias("protocol_dummy"),
        F.lit(len(matrix.feature_names)).alias("n_features"),
    )


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training order's k-means segment (k = 5) and the size of that segment."""
    matrix, _ = build_ensemble_matrix(read_deliveries(spark, data_dir))
    segmented = materialize(
        clusters.with_segments(matrix.train).select("order_id", "segment")
    )
    with_sizes = segmented.join(
        F.broadcast(clusters.segment_sizes(segmented)), "segment"
    )
    return with_sizes.select("order_id", "segment", "segment_size")


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training order's exact DBSCAN cluster (-1 for noise) and role."""
    return _load_clustered_orders(spark, data_dir).select(
        "order_id", "cluster_id", "role"
    )


def approx_dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate DBSCAN in linear time by searching only each order's own and nearest tiles."""
    return _load_clustered_orders(spark, data_dir, APPROXIMATE_DBSCAN).select(
        "order_id", "cluster_id"
    )


def dbscan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with order, cluster and noise counts and the cluster-mean prediction RMSE."""
    summary = clusters.summarise_clusters(_load_clustered_orders(spark, data_dir))
    return summary.select("n_orders", "n_clusters", "n_noise", "rmse")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size, mean duration and centroid, and write the full centroids."""
    centroids = clusters.cluster_centroids(_load_clustered_orders(spark, data_dir))
    saved_centroids = write_table(centroids, scratch_folder(spark, "centroids")).read()
    return saved_centroids.select(
        "cluster_id",
        "n_orders",
        "mean_duration",
        *(F.col("centroid")[index].alias(name) for index, name in enumerate(NUMERICS)),
        euclidean_length("centroid").alias("centroid_norm"),
    )


def attach_cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training order with its cluster's mean duration and its centroid distance."""
    matrix, encoder = build_ensemble_matrix(read_deliveries(spark, data_dir))
    clustered = ensemble.cluster_orders(matrix, encoder)
    centroids = clusters.cluster_centroids(*encoder.dummies.coded(clustered))
    return (
        Lookup(centroids, ["cluster_id"])
        .attach(clustered)
        .select(
            "order_id",
            "duration",
            "cluster_id",
            F.col("mean_duration").alias("cluster_mean"),
            euclidean_distance("features", "centroid").alias("distance"),
        )
    )


def dbscan_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster counts, role counts and cluster-mean RMSE for each of four radii."""
    return ensemble.radius_sweep(read_deliveries(spark, data_dir), RADII).selectExpr(
        "int(round(radius * 10)) AS radius_tenths",
        *("n_clusters", "n_core", "n_border", "n_noise", "rmse"),
    )


def dbscan_with_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN with the k-means segment as an extra feature, and add the cluster means."""
    matrix, encoder = build_ensemble_matrix(read_deliveries(spark, data_dir))
    segmented = materialize(clusters.with_segments(matrix.train).drop("features"))
    clustered = Dbscan().cluster(encoder.points(segmented, ["segment"]))
    return clusters.with_cluster_means(clustered).select(
        "order_id", "duration", "segment", "cluster_id", "role", "cluster_mean"
    )


def ensemble_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test orders from a nearby cluster, falling back to the store, then global, mean."""
    routed = ensemble.choose_route(_baseline_options(spark, data_dir))
    return routed.select(
        "order_id", "duration", "cluster_id", "distance", "route", "prediction"
    )


def ensemble_distance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test errors and the count of cluster-routed orders per distance threshold."""
    candidates = _baseline_options(spark, data_dir)
    return ensemble.distance_sweep(candidates, DISTANCES)


def cluster_ensemble_fixed_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test orders from a nearby cluster's mean, falling back to 100 boosted trees."""
    orders = read_deliveries(spark, data_dir)
    _, predictions = ensemble.train_ensemble(orders, scratch_folder(spark, "ensemble"))
    return predictions.select(*_ENSEMBLE_COLUMNS)


def cluster_ensemble_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test orders from a nearby cluster's mean, falling back to early-stopped boosting."""
    orders = read_deliveries(spark, data_dir)
    folder = scratch_folder(spark, "ensemble")
    settings = ensemble.EnsembleSettings(early_stopping=True)
    fitted_ensemble, predictions = ensemble.train_ensemble(orders, folder, settings)
    n_trees = F.lit(len(fitted_ensemble.booster.model.trees))
    return predictions.select(*_ENSEMBLE_COLUMNS, n_trees.alias("best_round"))


def route_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the ensemble, then score the new orders."""
    folder = scratch_folder(spark, "ensemble")
    ensemble.ClusterEnsemble.fit(read_deliveries(spark, data_dir)).save(spark, folder)
    return ensemble.ClusterEnsemble.load(spark, folder).route(
        read_new_orders(spark, data_dir)
    )


def tune_cluster_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation errors by radius, min points and max distance; save the best ensemble."""
    trials = tune_ensemble(
        read_deliveries(spark, data_dir), scratch_folder(spark, "ensemble")
    )
    return trials.withColumns(
        {
            "radius": F.expr("int(round(radius * 10))"),
            "max_distance": F.expr("int(max_distance)"),
        }
    ).withColumnRenamed("radius", "radius_tenths")


def compare_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both ensembles with their boosters, a tuned model and the store baseline."""
    return compare_models(read_deliveries(spark, data_dir))


def backtest_weekly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each week's orders with an ensemble fitted on earlier weeks, saved and reloaded."""
    return backtest_weekly(
        read_deliveries(spark, data_dir), scratch_folder(spark, "backtest")
    )


def _baseline_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensemble.baseline_options(
        *build_ensemble_matrix(read_deliveries(spark, data_dir))
    )


def _load_clustered_orders(
    spark: SparkSession, data_dir: str, dbscan: Dbscan = Dbscan()
) -> DataFrame:
    return ensemble.cluster_orders(
        *build_ensemble_matrix(read_deliveries(spark, data_dir)), dbscan
    )
