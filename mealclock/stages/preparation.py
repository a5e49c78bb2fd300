"""Preprocessing stages that turn raw orders into features."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealclock.functions.numbers import all_not_null
from mealclock.functions.orders import ONE_DAY_SECONDS, duration
from mealclock.functions.splits import TEST_FRACTION, holdout_split
from mealclock.models.coding import IndexEncodedRows
from mealclock.operators.encoding import Vocabulary
from mealclock.operators.lookup import Lookup
from mealclock.operators.scaling import Scaler
from mealclock.operators.sparse_encoding import SparseVocabulary
from mealclock.runtime import materialize, unique_column_name
from mealclock.schema import (
    CATEGORY,
    NEW_ORDERS,
    NUMERICS,
    ORDER_FIELDS,
    require_columns,
)
from mealclock.sources.versions import Bundle
from mealclock.stages.base import ModelStage, EstimatorStage, StageParam, Stage

CATEGORIES = ("market_id", CATEGORY, "order_protocol")


class _GroupModeParams(Stage):
    keyCol = StageParam("column that names a row's group", "store_id")
    inputCol = StageParam("column whose most frequent value is taken", CATEGORY)
    outputCol = StageParam(
        "column for the group's value; by default the input's own", kind=str
    )


class GroupModeModel(_GroupModeParams, ModelStage):
    """Assigns each row its group's mode, overwriting any existing value. Unseen groups get NULL."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        key = self["keyCol"]
        mode_col = unique_column_name(dataset, "_mode")
        require_columns(dataset, [key], "The table of orders")
        modes = Lookup(
            self.state.table("modes").toDF(key, mode_col), [key], stored=True
        )
        joined = modes.attach(dataset, "left").select(
            *(f"`{c}`" for c in dataset.columns), mode_col
        )
        return joined.withColumn(
            self["outputCol"] or self["inputCol"], F.col(mode_col)
        ).drop(mode_col)


class GroupMode(_GroupModeParams, EstimatorStage):
    """Computes the mode per group, such as a store's category. Ties go to the lowest value."""

    model_class = GroupModeModel

    def _learn(self, df: DataFrame) -> Bundle:
        pairs = (
            df.select(self["keyCol"], self["inputCol"]).toDF("key", "value").dropna()
        )
        counts = pairs.groupBy("key", "value").count()
        mode = F.min_by("value", F.struct(-F.col("count"), "value")).alias("value")
        return Bundle({}, {"modes": materialize(counts.groupBy("key").agg(mode))})


class OrderSplitter(Stage, Transformer):
    """Adds each order's ``duration`` and ``split`` (``train`` or ``test``).

    ``split`` is NULL if an order has a missing field or took a day or longer. No rows are dropped,
    so the same pipeline handles both historical and undelivered orders.
    """

    testShare = StageParam("share of the orders that is held out", TEST_FRACTION)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, NEW_ORDERS.names, "The table of orders")
        if "actual_delivery_time" not in dataset.columns:
            dtypes = {"duration": "double", "split": "string"}
            return dataset.withColumns(
                {c: F.lit(None).cast(dtype) for c, dtype in dtypes.items()}
            )
        is_valid = (duration() < ONE_DAY_SECONDS) & all_not_null(ORDER_FIELDS.names)
        split = F.when(is_valid, holdout_split(self["testShare"]))
        return dataset.withColumns({"duration": duration(), "split": split})


class _PopulationScalerParams(Stage):
    inputCols = StageParam("numeric columns to scale", NUMERICS)
    outputCols = StageParam(
        "columns for the scaled values; by default the inputs' own", kind=tuple
    )


class PopulationScalerModel(_PopulationScalerParams, ModelStage):
    """Standardises columns. Zero-variance columns are only centred, and NULLs are preserved."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_cols = self["outputCols"] or self["inputCols"]
        column_map = dict(zip(output_cols, map(F.col, self["inputCols"]), strict=True))
        scaler = Scaler(**{**self.state.values, "names": output_cols})
        return scaler.scale_columns(dataset.withColumns(column_map))


class PopulationScaler(_PopulationScalerParams, EstimatorStage):
    """Computes means and population standard deviations over rows with no NULL inputs.

    MLlib's ``StandardScaler`` uses the sample standard deviation and only accepts vectors.
    """

    model_class = PopulationScalerModel

    def _learn(self, df: DataFrame) -> Bundle:
        cols = self["inputCols"]
        values = F.array(*cols).cast("array<double>")
        return Bundle(
            asdict(Scaler.fit(df.where(all_not_null(cols)), values, cols)), {}
        )


class _DummyAssemblerParams(Stage):
    numericCols = StageParam("columns that are features as they are", NUMERICS)
    categoryCols = StageParam(
        "integer and text columns that get a dummy per value", CATEGORIES
    )
    outputCol = StageParam("column for the features", "features")
    asVector = StageParam(
        "whether the features are an MLlib vector rather than an array", False
    )


class DummyAssemblerModel(_DummyAssemblerParams, ModelStage):
    """Assembles numeric columns and dummy variables into a single feature column.

    The output is NULL if any input is NULL. Unseen categories are encoded as all zeros.
    """

    @property
    def vocabulary(self) -> Vocabulary:
        """The category values that have a dummy variable."""
        return Vocabulary(self.state.values)

    @property
    def feature_names(self) -> tuple[str, ...]:
        """The numeric column names, followed by the dummy variable names."""
        return (*self["numericCols"], *self.vocabulary.dummy_names)

    def coded(self, df: DataFrame) -> IndexEncodedRows:
        """Index-encode the ``features`` of rows that have no missing values."""
        return self.vocabulary.coded(df, self["numericCols"], "double")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numeric_features = F.array(*self["numericCols"]).cast("array<double>")
        feature_array = F.concat(numeric_features, self.vocabulary.indicators("double"))
        is_complete = all_not_null([*self["numericCols"], *self.vocabulary.values])
        features = array_to_vector(feature_array) if self["asVector"] else feature_array
        return dataset.withColumn(self["outputCol"], F.when(is_complete, features))


class DummyAssembler(_DummyAssemblerParams, EstimatorStage):
    """Fits the vocabulary of category values to encode as dummy variables."""

    model_class = DummyAssemblerModel

    def _learn(self, df: DataFrame) -> Bundle:
        return Bundle(Vocabulary.fit(df, self["categoryCols"]).values, {})


class _SparseOneHotParams(Stage):
    inputCols = StageParam(
        "integer and text columns to encode", (*CATEGORIES, "store_id")
    )
    outputCol = StageParam("column for the sparse vector", "features")
    namesCol = StageParam(
        "column for the names of the dummies that are set, if wanted", kind=str
    )


class SparseOneHotModel(_SparseOneHotParams, ModelStage):
    """One-hot encodes each row as a sparse vector. NULL and unseen values encode as all zeros."""

    @property
    def vocabulary(self) -> SparseVocabulary:
        """The mapping from category values to vector indices."""
        return SparseVocabulary.from_bundle(self.state)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.vocabulary.encode(dataset, self["outputCol"], self["namesCol"])


class SparseOneHot(_SparseOneHotParams, EstimatorStage):
    """Assigns a vector index to every category value, regardless of cardinality.

    Unlike ``StringIndexer`` and ``OneHotEncoder``, it stores them in a table, not in the schema.
    """

    model_class = SparseOneHotModel

    def _learn(self, df: DataFrame) -> Bundle:
        return SparseVocabulary.fit(df, self["inputCols"]).to_bundle()
