"""Base classes for pipeline stages, providing params with defaults and MLlib persistence."""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from typing import Any, Self

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, MLReadable, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealclock.runtime import create_small_dataframe
from mealclock.sources.versions import Bundle, VersionedFolder

_CONVERTERS = {
    bool: TypeConverters.toBoolean,
    int: TypeConverters.toInt,
    float: TypeConverters.toFloat,
    str: TypeConverters.toString,
    tuple: TypeConverters.toListString,
}


class StageParam(Param):
    """A param that takes its name from its class attribute and infers its type from ``default``.

    A param without a default is optional and must specify its type through ``kind``.
    """

    def __init__(self, doc: str, default: Any = None, kind: type | None = None) -> None:
        super().__init__(Params._dummy(), "", doc, _CONVERTERS[kind or type(default)])
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, MLReadable, MLWritable):
    """A stage whose :class:`StageParam` attributes can be set through keyword arguments."""

    def __init__(self, **settings: Any) -> None:
        super().__init__()
        self._setDefault(
            **{p.name: p.default for p in self.params if p.default is not None}
        )
        self.setParams(**settings)

    def __getitem__(self, name: str) -> Any:
        """Return the value of a param, or ``None`` if it is optional and unset."""
        return self.getOrDefault(name) if self.isDefined(name) else None

    def setParams(self, **settings: Any) -> Self:
        """Set params by name, ignoring ``None`` values."""
        return self._set(
            **{name: value for name, value in settings.items() if value is not None}
        )

    def write(self) -> MLWriter:
        """Return a writer that saves this stage in MLlib's format."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for stages saved with :meth:`write`."""
        return _StageReader(cls)


class ModelStage(Stage, Model):
    """Base class for models. The fitted ``state`` holds small values and tables of any size."""

    def __init__(self, state: Bundle | None = None, **settings: Any) -> None:
        super().__init__(**settings)
        self.state = state


class EstimatorStage(Stage, Estimator):
    """Base class for estimators. Fits on rows matching ``fitWhere``; the model transforms all."""

    fitWhere = StageParam("SQL condition on the rows to learn from", "true")

    model_class: Callable[[Bundle], ModelStage]

    def _fit(self, dataset: DataFrame) -> ModelStage:
        return self._copyValues(
            self.model_class(self._learn(dataset.where(self["fitWhere"])))
        )

    def _learn(self, df: DataFrame) -> Bundle:
        raise NotImplementedError


def as_array(df: DataFrame, column: str) -> Column:
    """Return a feature column as an array, converting it from an MLlib vector if needed."""
    is_vector = isinstance(df.schema[column].dataType, VectorUDT)
    return vector_to_array(F.col(column)) if is_vector else F.col(column)


def publish_pipeline(
    spark: SparkSession, model: PipelineModel, path: str, **metadata: Any
) -> None:
    """Publish a fitted pipeline and optional ``metadata`` as the next version at ``path``."""
    folder = VersionedFolder(spark, path)
    part = folder.new_part("pipeline")
    model.save(folder.locate(part))
    folder.publish({"pipeline": part, **metadata})


def read_pipeline(
    spark: SparkSession, path: str
) -> tuple[PipelineModel, dict[str, Any]]:
    """Load the latest pipeline published at ``path``, along with its metadata."""
    folder = VersionedFolder(spark, path)
    manifest = folder.manifest()
    if "pipeline" not in manifest:
        raise ValueError(
            f"Expected a saved pipeline; the model in {path} is of another kind"
        )
    return PipelineModel.load(folder.locate(manifest.pop("pipeline"))), manifest


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage) -> None:
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        stage, spark = self._stage, self.sparkSession
        metadata = {
            "class": f"{type(stage).__module__}.{type(stage).__name__}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": stage.uid,
            "paramMap": {p.name: stage[p.name] for p in stage.params if stage.isSet(p)},
            "defaultParamMap": {
                p.name: value for p, value in stage._defaultParamMap.items()
            },
        }
        # MLlib's default writer would launch one Python task per core to write this single row.
        metadata_df = create_small_dataframe(
            spark, [[json.dumps(metadata)]], "value string"
        )
        metadata_df.coalesce(1).write.text(f"{path}/metadata")
        if isinstance(stage, ModelStage):
            stage.state.save(spark, f"{path}/state")


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> Stage:
        stage = super().load(path)
        if isinstance(stage, ModelStage):
            stage.state = Bundle.load(self.sparkSession, f"{path}/state")
        return stage
