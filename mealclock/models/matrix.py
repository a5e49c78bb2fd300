"""Model input formats: feature matrices and binned training examples."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealclock.functions.splits import TEST_FRACTION, holdout_split, is_train
from mealclock.models.bins import RANK_ERROR, Bins
from mealclock.models.coding import IndexEncodedRows
from mealclock.models.quantiles import summarise_features
from mealclock.operators.encoding import column_name
from mealclock.operators.scaling import Scaler
from mealclock.runtime import materialize
from mealclock.schema import MissingColumnsError

# Use up to the usual number of partitions, subject to a minimum row count per partition. Use more
# only to keep each partition within the limits on rows and feature values.
_MIN_PARTITION_ROWS, _USUAL_PARTITIONS = 12_500, 8
_MAX_PARTITION_ROWS = 200_000
_MAX_PARTITION_VALUES = 32_000_000


class NoExamplesError(ValueError):
    """Raised when the training set is empty."""

    def __init__(self) -> None:
        super().__init__("There are no examples to fit a model to")


@dataclass(frozen=True)
class FeatureMatrix:
    """Orders with ``order_id``, ``split``, the label ``duration`` and a ``features`` array.

    Using one array instead of hundreds of columns keeps query plans small and within codegen
    limits. ``coded`` optionally holds the same rows index-encoded; copies with new rows drop it.
    """

    rows: DataFrame
    feature_names: tuple[str, ...]
    coded: IndexEncodedRows | None = field(
        default=None, init=False, compare=False, repr=False
    )

    @classmethod
    def of(
        cls, table: DataFrame, label: str, features: Column, names: Iterable[str]
    ) -> FeatureMatrix:
        """Build a matrix from a table's label and features, and assign the train/test split."""
        rows = table.select(
            "order_id",
            holdout_split().alias("split"),
            F.col(label).cast("double").alias("duration"),
            features.alias("features"),
        )
        return cls(rows, tuple(names))

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.where(is_train())

    @property
    def test(self) -> DataFrame:
        """The held-out test rows."""
        return self.rows.where(~is_train())

    def coded_as(self, encoded: IndexEncodedRows | None) -> FeatureMatrix:
        """Return a copy with index-encoded rows attached, which are faster to bin."""
        matrix = replace(self)
        object.__setattr__(matrix, "coded", encoded)
        return matrix

    def mapped(self, transform: Callable[[DataFrame], DataFrame]) -> FeatureMatrix:
        """Apply ``transform`` to the rows. It must not read or modify ``features``."""
        encoded = self.coded and self.coded._replace(rows=transform(self.coded.rows))
        return replace(self, rows=transform(self.rows)).coded_as(encoded)

    def holding_out(self, test_share: float = TEST_FRACTION) -> FeatureMatrix:
        """Reassign the split, holding out about ``test_share`` of the orders for testing."""
        return self.mapped(
            lambda rows: rows.withColumn("split", holdout_split(test_share))
        )

    def examples(self, label: str = "duration") -> Examples:
        """Prepare the training rows for reuse across fits."""
        train = self.mapped(lambda rows: rows.where(is_train()))
        return Examples.of(train.rows, label, train.coded)

    def stored(self) -> FeatureMatrix:
        """Materialize the matrix for jobs that scan it many times."""
        return FeatureMatrix(materialize(self.rows), self.feature_names)

    def with_features(self, features: Column, names: Iterable[str]) -> FeatureMatrix:
        """Return a matrix of the same orders with the features replaced."""
        return FeatureMatrix(self.rows.withColumn("features", features), tuple(names))

    def select(self, names: Sequence[str]) -> FeatureMatrix:
        """Select the features in ``names``, in that order, for both splits."""
        if tuple(names) == self.feature_names:
            return self
        if missing := set(names) - set(self.feature_names):
            raise MissingColumnsError(
                f"The matrix lacks features: {', '.join(sorted(missing))}"
            )
        elements = ", ".join(
            f"features[{self.feature_names.index(name)}]" for name in names
        )
        return self.with_features(F.expr(f"array({elements})"), names)

    def standardized(self) -> tuple[FeatureMatrix, Scaler]:
        """Scale both splits using training set statistics, and return the matrix and scaler."""
        scaler = Scaler.fit(self.train, F.col("features"), self.feature_names)
        return (
            self.with_features(
                scaler.scale_array(F.col("features")), self.feature_names
            ),
            scaler,
        )

    def wide(self) -> DataFrame:
        """Return the rows in wide format, with one column per feature."""
        feature_columns = {"features", *self.feature_names}
        other_columns = [
            name for name in self.rows.columns if name not in feature_columns
        ]
        feature_exprs = (
            f"features[{index}] AS `{column_name(name)}`"
            for index, name in enumerate(self.feature_names)
        )
        return self.rows.selectExpr(*other_columns, *feature_exprs)


@dataclass(frozen=True)
class Examples:
    """Training rows (``order_id``, ``label``, ``features``) and a materialized, binned copy."""

    rows: DataFrame
    binned: DataFrame
    bins: Bins

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        label: str = "duration",
        encoded: IndexEncodedRows | None = None,
    ) -> Examples:
        """Build examples from rows with a unique ``order_id``, a ``features`` array and ``label``.

        If an ``encoded`` copy of the same rows is given, the bins are computed from it.
        """
        columns = ("order_id", F.col(label).cast("double").alias("label"), "features")
        source, family_sizes = encoded or IndexEncodedRows(rows)
        rows = rows.select(*columns)
        source = source.select(*columns)
        summaries = summarise_features(source, RANK_ERROR, family_sizes)
        if not summaries:
            raise NoExamplesError
        bins = Bins.at_quantiles(summaries)
        n_rows = int(summaries[0].counts.sum())
        binned = source.withColumn("bins", bins.of_features(family_sizes)).drop(
            "features"
        )
        return cls(rows, laid_out(binned, n_rows, len(summaries)), bins)

    def where(self, condition: Column) -> Examples:
        """Filter the examples by a condition on ``order_id``."""
        return replace(
            self, rows=self.rows.where(condition), binned=self.binned.where(condition)
        )


def get_matrix_shape(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and the length of the ``features`` array."""
    n_rows = rows.count()
    return n_rows, n_rows and rows.select(F.size("features")).first()[0]


def laid_out(rows: DataFrame, n_rows: int, n_features: int) -> DataFrame:
    """Deterministically repartition and sort the rows by ``order_id``, then materialize them.

    Random sampling and floating-point rounding depend on row position. With this layout, the same
    orders produce the same model regardless of input order or the number of cores.
    """
    rows_per_partition = min(_MAX_PARTITION_ROWS, _MAX_PARTITION_VALUES // n_features)
    n_partitions = max(
        math.ceil(n_rows / rows_per_partition),
        min(_USUAL_PARTITIONS, n_rows // _MIN_PARTITION_ROWS),
    )
    return materialize(
        rows.repartition(n_partitions, "order_id").sortWithinPartitions("order_id")
    )
