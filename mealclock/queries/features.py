"""Queries that build, inspect and scale the feature table and reduce its dimensionality."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealclock.functions.splits import holdout_split
from mealclock.functions.vectors import sum_of_squares
from mealclock.models.pca import PrincipalComponents
from mealclock.operators import inspection
from mealclock.plans.features import (
    NUMERIC_FEATURES,
    FeatureState,
    build_features,
    count_drop_reasons,
    training_durations,
)
from mealclock.plans.model_selection import choose_components
from mealclock.runtime import scratch_folder
from mealclock.sources.feature_files import FeatureFiles, write_feature_files
from mealclock.sources.tables import read_deliveries, read_new_orders
from mealclock.sources.versions import write_report
from mealclock.stages.base import publish_pipeline, read_pipeline
from mealclock.stages.preparation import GroupMode, SparseOneHot


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide training table as CSV, and return it with active dummies listed by name."""
    table = build_features(read_deliveries(spark, data_dir))
    write_feature_files(
        table.wide_text(), scratch_folder(spark, "features"), compressed=True
    )
    return table.with_active_dummies()


def category_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with the five optional category profile features."""
    table = build_features(read_deliveries(spark, data_dir), category_profiles=True)
    return table.with_active_dummies()


def leak_free_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for both splits, fitting statistics and dummies on training orders only."""
    rows = build_features(
        read_deliveries(spark, data_dir), leak_free=True
    ).with_active_dummies()
    return rows.select("order_id", holdout_split().alias("split"), *rows.columns[1:])


def new_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for undelivered orders, using state fitted on the order history."""
    state = FeatureState.fit(read_deliveries(spark, data_dir))
    return state.transform(read_new_orders(spark, data_dir)).with_active_dummies()


def reload_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature files, read them back, and report each column's role and value range."""
    path = scratch_folder(spark, "features")
    table = build_features(read_deliveries(spark, data_dir))
    write_feature_files(table.wide_text(), path, compressed=True)
    return FeatureFiles.read(spark, path).describe()


def feature_row_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders dropped by each filter in the feature job, and the orders retained."""
    return count_drop_reasons(read_deliveries(spark, data_dir))


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature table's dummy columns and the number of rows where each is active."""
    table = build_features(read_deliveries(spark, data_dir))
    return table.state.vocabulary.usage(table.rows)


def sparse_order_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode market, category, protocol and store as a sparse vector, using a saved encoder."""
    orders = read_deliveries(spark, data_dir)
    folder = scratch_folder(spark, "sparse-encoder")
    pipeline = Pipeline(stages=[GroupMode(), SparseOneHot(namesCol="active_dummies")])
    publish_pipeline(spark, pipeline.fit(orders), folder)
    encoded = read_pipeline(spark, folder)[0].transform(orders)
    vector = F.unwrap_udt("features")
    vector_cols = (
        vector["size"].alias("vector_size"),
        vector["indices"].alias("positions"),
    )
    return encoded.select("order_id", *vector_cols, "active_dummies")


def duration_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration z-score of each order in the feature table."""
    durations = training_durations(read_deliveries(spark, data_dir))
    return inspection.with_overall_z_scores(durations, "duration")


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the feature table's duration z-scores with 25 equal-width bins."""
    durations = training_durations(read_deliveries(spark, data_dir))
    return inspection.z_score_histogram(durations, "duration")


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all features using training statistics, and write the statistics to the report.

    The number of dummies depends on the data, so ``dummy_squares`` holds their sum of squares.
    """
    scaled, scaler = (
        build_features(read_deliveries(spark, data_dir)).matrix().standardized()
    )
    write_report(spark, scratch_folder(spark, "scaling"), scaler=asdict(scaler))
    dummies = F.slice("features", len(NUMERIC_FEATURES) + 1, len(scaled.feature_names))
    return scaled.rows.withColumn("dummy_squares", sum_of_squares(dummies)).selectExpr(
        "order_id",
        "split",
        *(
            f"features[{index}] AS {name}"
            for index, name in enumerate(NUMERIC_FEATURES)
        ),
        "dummy_squares",
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance by number of principal components, and the number retained."""
    matrix = build_features(read_deliveries(spark, data_dir)).matrix()
    return PrincipalComponents.fit(matrix).variance_curve(spark)


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each order onto the principal components that explain up to 90% of the variance."""
    matrix = build_features(read_deliveries(spark, data_dir)).matrix()
    components = choose_components(matrix, scratch_folder(spark, "components"))
    return matrix.rows.withColumn("coordinates", components.coordinates()).select(
        "order_id",
        "split",
        F.lit(components.n_kept).alias("n_components"),
        "coordinates.*",
    )
