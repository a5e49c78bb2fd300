"""The feature job as a pipeline stage, so that any model can be saved with its feature state."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealclock.plans.features import FeatureState, FeatureTable
from mealclock.runtime import prevent_filter_pushdown
from mealclock.schema import NEW_ORDERS, require_columns
from mealclock.sources.versions import Bundle
from mealclock.stages.base import ModelStage, EstimatorStage, StageParam, Stage


class _OrderFeaturesParams(Stage):
    outputCol = StageParam("column for the features", "features")
    asVector = StageParam(
        "whether the features are an MLlib vector rather than an array", False
    )


class OrderFeaturesModel(_OrderFeaturesParams, ModelStage):
    """Adds the training table's features to each order, or NULL if any feature is missing."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, NEW_ORDERS.names, "The table of orders")
        state = FeatureState.from_bundle(self.state)
        # Pack the input columns into a struct to avoid name collisions with feature columns.
        orders = dataset.select(*NEW_ORDERS.names, F.struct("*").alias("_given"))
        enriched = prevent_filter_pushdown(
            state.statistics.enrich(orders, "left", are_new=True)
        )
        feature_table = FeatureTable(enriched, state)
        feature_array = feature_table.features().cast("array<float>")
        features = array_to_vector(feature_array) if self["asVector"] else feature_array
        output_col = F.when(feature_table.is_complete(), features).alias(
            self["outputCol"]
        )
        return enriched.select("_given.*", output_col)


class OrderFeatures(_OrderFeaturesParams, EstimatorStage):
    """Fits load statistics, store profiles and one-hot vocabularies.

    Profiles are derived from durations. Inside a pipeline, MLlib's tuning tools refit them on
    each fold, which prevents held-out durations from leaking into the features.
    """

    model_class = OrderFeaturesModel

    categoryProfiles = StageParam(
        "whether to add five features per food category", False
    )

    def _learn(self, df: DataFrame) -> Bundle:
        return FeatureState.fit(df, self["categoryProfiles"]).to_bundle()
