"""Cluster ensemble: predict the cluster mean for orders near a dense cluster of past orders.

All other orders are routed to a fallback, either a boosted model or the store baseline. The
ensemble selects one prediction per order; it never blends them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealclock.functions.aggregates import mae, mse, rmse
from mealclock.functions.splits import TEST_FRACTION, is_validation
from mealclock.models.boosting import BoostedTrees, Booster, fit_boosters
from mealclock.models.explain import split_statistics, tree_table
from mealclock.models.matrix import FeatureMatrix
from mealclock.operators import clusters
from mealclock.operators.baseline import fit_baseline
from mealclock.operators.clusters import non_noise_centroids
from mealclock.operators.dbscan import Dbscan
from mealclock.operators.lookup import Lookup
from mealclock.plans.ensemble_matrix import (
    IS_TRAIN,
    OrderEncoder,
    build_ensemble_matrix,
    encoding_stages,
)
from mealclock.runtime import collect_records, run_concurrently, materialize
from mealclock.sources.stored_table import write_table
from mealclock.sources.versions import write_report
from mealclock.stages.base import publish_pipeline, read_pipeline
from mealclock.stages.prediction import (
    MAX_DISTANCE,
    BoostedTreesModel,
    BoostedTreesRegressor,
    ClusterRouter,
    DensityClusters,
    DensityClustersModel,
)

FIXED_BOOSTER = Booster(
    n_trees=100,
    max_depth=4,
    learning_rate=0.1,
    row_sample=0.9,
    feature_sample=0.5,
    l2_penalty=10.0,
    min_split_gain=0.25,
)
EARLY_STOPPING_BOOSTER = Booster(
    n_trees=100, max_depth=5, max_leaves=31, learning_rate=0.1
)
PATIENCE = 10

_FALLBACK = "model_prediction"


@dataclass(frozen=True)
class EnsembleSettings:
    """Settings for clustering, the routing distance threshold, the booster and the holdout.

    ``n_segments`` is the number of k-means segments in the report.
    """

    radius: float = Dbscan.radius
    min_points: int = Dbscan.min_points
    max_distance: float = MAX_DISTANCE
    n_segments: int = clusters.N_SEGMENTS
    test_share: float = TEST_FRACTION
    early_stopping: bool = False

    @property
    def dbscan(self) -> Dbscan:
        """DBSCAN configured with these settings."""
        return Dbscan(self.radius, self.min_points)


def fit_booster(matrix: FeatureMatrix, early_stopping: bool = False) -> BoostedTrees:
    """Fit the fallback model with 100 trees, or with early stopping on a validation split."""
    if early_stopping:
        return EARLY_STOPPING_BOOSTER.fit(matrix.examples(), is_validation(), PATIENCE)
    return FIXED_BOOSTER.fit(matrix.examples())


def fit_both_boosters(matrix: FeatureMatrix) -> list[BoostedTrees]:
    """Fit the fixed and early-stopping :func:`fit_booster` variants on one binned dataset."""
    boosters = [(FIXED_BOOSTER, None), (EARLY_STOPPING_BOOSTER, PATIENCE)]
    return fit_boosters(matrix.examples(), is_validation(), boosters)


def cluster_orders(
    matrix: FeatureMatrix, encoder: OrderEncoder, dbscan: Dbscan = Dbscan()
) -> DataFrame:
    """Cluster the training rows, adding ``cluster_id`` and ``role``.

    Cluster labels are joined while the rows are still narrow; ``features`` is added afterwards.
    """
    return encoder.dummies.transform(dbscan.cluster(encoder.points(matrix.train)))


def booster_pipeline(settings: EnsembleSettings = EnsembleSettings()) -> Pipeline:
    """Build the pipeline from raw orders to the fallback model's ``model_prediction``."""
    booster, patience = FIXED_BOOSTER, None
    if settings.early_stopping:
        booster = EARLY_STOPPING_BOOSTER
        patience = PATIENCE
    regressor = BoostedTreesRegressor.of(
        booster, patience=patience, predictionCol=_FALLBACK, fitWhere=IS_TRAIN
    )
    return Pipeline(stages=[*encoding_stages(settings.test_share), regressor])


def ensemble_pipeline(settings: EnsembleSettings = EnsembleSettings()) -> Pipeline:
    """Build the full pipeline from raw orders to each order's ``route`` and ``prediction``."""
    clusterer = DensityClusters(
        radius=settings.radius, minPoints=settings.min_points, fitWhere=IS_TRAIN
    )
    router = ClusterRouter(maxDistance=settings.max_distance, fallbackCol=_FALLBACK)
    return Pipeline(stages=[*booster_pipeline(settings).getStages(), clusterer, router])


@dataclass(frozen=True)
class OrderBooster:
    """A fitted :func:`booster_pipeline`, which can score orders independently of the ensemble."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, history: DataFrame) -> OrderBooster:
        """Fit the booster with a fixed number of trees on the training split of ``history``."""
        return cls(_fit_chain(booster_pipeline(), history, TEST_FRACTION))

    @classmethod
    def of(cls, encoder: OrderEncoder, model: BoostedTrees) -> OrderBooster:
        """Assemble the pipeline from an already fitted encoder and model."""
        return cls(
            PipelineModel(
                [*encoder, BoostedTreesModel.of(model, predictionCol=_FALLBACK)]
            )
        )

    @property
    def model(self) -> BoostedTrees:
        """The fitted trees."""
        return self.pipeline.stages[-1].trees

    def estimate(self, new_orders: DataFrame) -> DataFrame:
        """Score each row. Incomplete orders get ``scored`` = false and a NULL ``prediction``."""
        return self.pipeline.transform(new_orders).selectExpr(
            "order_id",
            f"{_FALLBACK} IS NOT NULL AS scored",
            f"{_FALLBACK} AS prediction",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish all pipeline stages to ``path``."""
        publish_pipeline(spark, self.pipeline, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OrderBooster:
        """Load the latest booster saved in ``path``, standalone or as part of an ensemble."""
        return cls.within(read_pipeline(spark, path)[0])

    @classmethod
    def within(cls, pipeline: PipelineModel) -> OrderBooster:
        """Extract a fitted pipeline's stages up to and including its boosted trees."""
        n_stages = [type(stage) for stage in pipeline.stages].index(
            BoostedTreesModel
        ) + 1
        return cls(PipelineModel(pipeline.stages[:n_stages]))


@dataclass(frozen=True)
class ClusterEnsemble:
    """A fitted :func:`ensemble_pipeline` and the settings used to train it."""

    pipeline: PipelineModel
    settings: EnsembleSettings

    @classmethod
    def fit(
        cls, history: DataFrame, settings: EnsembleSettings = EnsembleSettings()
    ) -> ClusterEnsemble:
        """Fit on the training split of ``history``, without the :func:`train_ensemble` reports."""
        return cls(
            _fit_chain(ensemble_pipeline(settings), history, settings.test_share),
            settings,
        )

    @classmethod
    def of(
        cls,
        booster: OrderBooster,
        centroids: Lookup,
        settings: EnsembleSettings = EnsembleSettings(),
    ) -> ClusterEnsemble:
        """Assemble the ensemble from an already fitted booster and centroids."""
        router = ensemble_pipeline(settings).getStages()[-1]
        stages = [*booster.pipeline.stages, DensityClustersModel.of(centroids), router]
        return cls(PipelineModel(stages), settings)

    @property
    def booster(self) -> OrderBooster:
        """The fallback model."""
        return OrderBooster.within(self.pipeline)

    def predict(self, encoded_orders: DataFrame) -> DataFrame:
        """Score orders that already have ``features``, skipping the encoder stages."""
        return PipelineModel(
            self.pipeline.stages[len(OrderEncoder._fields) :]
        ).transform(encoded_orders)

    def route(self, new_orders: DataFrame) -> DataFrame:
        """Deduplicate and score orders. Incomplete ones get the route ``unscored`` and NULLs."""
        routed = self.pipeline.transform(new_orders.dropDuplicates(["order_id"]))
        return routed.select(
            "order_id", "route", "cluster_id", "distance", "cluster_mean", "prediction"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the store categories, scaler, dummy vocabulary, centroids, model and settings."""
        publish_pipeline(spark, self.pipeline, path, settings=asdict(self.settings))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterEnsemble:
        """Load the latest ensemble saved in ``path``."""
        pipeline, metadata = read_pipeline(spark, path)
        if "settings" not in metadata:
            raise ValueError(
                f"Expected a saved ensemble; the model in {path} is of another kind"
            )
        return cls(pipeline, EnsembleSettings(**metadata["settings"]))


def train_ensemble(
    orders: DataFrame, output_dir: str, settings: EnsembleSettings = EnsembleSettings()
) -> tuple[ClusterEnsemble, DataFrame]:
    """Fit the ensemble on raw orders and return it with its test set predictions.

    Writes the ``model``, the ``predictions`` and a ``report`` on segments, clusters and the
    booster to ``output_dir``.
    """
    spark = orders.sparkSession
    matrix, encoder = build_ensemble_matrix(orders, settings.test_share)

    def fit_clusters() -> tuple[Lookup, dict]:
        clustered = cluster_orders(matrix, encoder, settings.dbscan)
        centroids = non_noise_centroids(*encoder.dummies.coded(clustered))
        return centroids, collect_records(clusters.summarise_clusters(clustered))[0]

    def compute_segment_sizes() -> list[dict]:
        segmented = clusters.with_segments(matrix.train, settings.n_segments)
        return collect_records(clusters.segment_sizes(segmented))

    model, (centroids, summary), segments = run_concurrently(
        spark,
        lambda: fit_booster(matrix, settings.early_stopping),
        fit_clusters,
        compute_segment_sizes,
    )
    ensemble = ClusterEnsemble.of(OrderBooster.of(encoder, model), centroids, settings)
    test_orders = matrix.test.select("order_id", "duration", "features")
    predictions, _ = run_concurrently(
        spark,
        lambda: materialize(ensemble.predict(test_orders).drop("features")),
        lambda: ensemble.save(spark, f"{output_dir}/model"),
    )

    def write_training_report() -> None:
        metrics = predictions.agg(
            mse("duration", "model_prediction").alias("model_mse"),
            rmse("duration", "model_prediction").alias("model_rmse"),
            rmse("duration", "prediction").alias("ensemble_rmse"),
        )
        write_report(
            spark,
            output_dir,
            settings=asdict(settings),
            segments=segments,
            clusters=summary,
            n_trees=len(model.trees),
            test_errors=collect_records(metrics)[0],
            split_importances=collect_records(
                split_statistics(spark, model, matrix.feature_names)
            ),
            first_tree=collect_records(
                tree_table(model.trees[0], matrix.train, matrix.feature_names)
            ),
        )

    run_concurrently(
        spark,
        lambda: write_table(predictions, f"{output_dir}/predictions"),
        write_training_report,
    )
    return ensemble, predictions


def baseline_options(
    matrix: FeatureMatrix, encoder: OrderEncoder, dbscan: Dbscan = Dbscan()
) -> DataFrame:
    """Return each test order with its nearest cluster and a fallback that needs no boosted model.

    ``fallback`` is the store baseline from the training orders, defaulting to their overall mean.
    """
    durations = matrix.train.select("order_id", "store_id", "duration")
    centroids, baseline, overall_mean = run_concurrently(
        durations.sparkSession,
        lambda: non_noise_centroids(
            *encoder.dummies.coded(cluster_orders(matrix, encoder, dbscan))
        ),
        lambda: fit_baseline(durations),
        lambda: durations.agg(F.avg("duration")).first()[0],
    )
    test_orders = matrix.test.select("order_id", "store_id", "duration", "features")
    with_cluster = clusters.with_nearest_cluster(test_orders, centroids)
    return baseline.attach(with_cluster, "left").withColumns(
        {
            "fallback_route": F.when(F.isnull("baseline"), "overall").otherwise(
                "store"
            ),
            "fallback": F.coalesce("baseline", F.lit(overall_mean)),
        }
    )


def choose_route(options: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Add ``route`` and ``prediction`` to the output of :func:`baseline_options`."""
    route = F.when(F.col("distance") < max_distance, "cluster").otherwise(
        F.col("fallback_route")
    )
    return options.withColumns(
        {"route": route, "prediction": _routed_prediction(max_distance)}
    )


def distance_sweep(options: DataFrame, max_distances: Sequence[float]) -> DataFrame:
    """Compute cluster-routed order counts and error metrics per distance threshold in one scan."""
    thresholds = {
        f"prediction_{index}": threshold
        for index, threshold in enumerate(max_distances)
    }
    metric_structs = (
        F.struct(
            F.lit(threshold).alias("max_distance"),
            F.count("*").alias("n_orders"),
            F.count_if(F.col("distance") < threshold).alias("n_by_cluster"),
            rmse("duration", name).alias("rmse"),
            mae("duration", name).alias("mae"),
        )
        for name, threshold in thresholds.items()
    )
    predictions = options.withColumns(
        {name: _routed_prediction(threshold) for name, threshold in thresholds.items()}
    )
    return predictions.agg(F.array(*metric_structs).alias("settings")).select(
        F.inline("settings")
    )


def radius_sweep(orders: DataFrame, radii: Sequence[float]) -> DataFrame:
    """Summarise an exact clustering for each ``radius``, reusing the same prepared points."""
    matrix, encoder = build_ensemble_matrix(orders)
    points = encoder.points(matrix.train)

    def summarise(radius: float) -> DataFrame:
        summary = clusters.summarise_clusters(Dbscan(radius).cluster(points))
        return summary.withColumn("radius", F.lit(radius))

    summaries = run_concurrently(
        orders.sparkSession, *(partial(summarise, radius) for radius in radii)
    )
    return reduce(DataFrame.union, summaries)


def near_cluster_mean(max_distance: float) -> Column:
    """Return the nearest cluster's mean duration if closer than ``max_distance``, else NULL."""
    return F.when(F.col("distance") < max_distance, F.col("cluster_mean"))


def _fit_chain(
    pipeline: Pipeline, history: DataFrame, test_share: float
) -> PipelineModel:
    """Fit a pipeline whose estimators after the encoder depend only on the encoded orders.

    ``Pipeline.fit`` would revalidate the raw orders on every scan and fit the stages sequentially.
    """
    matrix, encoder = build_ensemble_matrix(history, test_share)
    fit_tasks = (
        partial(stage.fit, matrix.rows) if isinstance(stage, Estimator) else stage.copy
        for stage in pipeline.getStages()[len(encoder) :]
    )
    return PipelineModel(
        [*encoder, *run_concurrently(history.sparkSession, *fit_tasks)]
    )


def _routed_prediction(max_distance: float) -> Column:
    return F.coalesce(near_cluster_mean(max_distance), "fallback")
