"""Standard scaling by population standard deviation. Fitted statistics can be saved and reused."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealclock.functions.numbers import double_array


@dataclass(frozen=True)
class Scaler:
    """The mean and standard deviation of each feature. Constant features are only centred."""

    names: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Column, names: Sequence[str]) -> Scaler:
        """Fit in one scan of the array column ``features``, whose elements match ``names``.

        Empty input produces an identity scaler.
        """
        metrics = Summarizer.metrics("count", "min", "max", "mean", "variance")
        # Group by a constant, because an ungrouped summary raises an error on empty input.
        summary = (
            df.groupBy(F.lit(True))
            .agg(metrics.summary(array_to_vector(features)))
            .first()
        )
        if summary is None:
            return cls(list(names), [0.0] * len(names), [1.0] * len(names))
        count, mins, maxs, means, variances = map(np.array, summary[1])
        has_variance = mins < maxs
        stddevs = np.sqrt(variances * (count - 1) / count)
        return cls(
            list(names),
            np.where(has_variance, means, mins).tolist(),
            np.where(has_variance, stddevs, 1.0).tolist(),
        )

    def scale_array(self, features: Column) -> Column:
        """Standardise an array column that holds all features in order."""
        means = double_array(self.means)
        stddevs = double_array(self.deviations)
        return F.transform(
            features, lambda value, index: (value - means[index]) / stddevs[index]
        )

    def scale_columns(self, df: DataFrame) -> DataFrame:
        """Replace each feature column with its standardised values."""
        statistics = zip(self.names, self.means, self.deviations, strict=True)
        return df.withColumns(
            {name: (F.col(name) - mean) / stddev for name, mean, stddev in statistics}
        )


def unscale(scaled_col: str, mean_col: str, stddev_col: str) -> Column:
    """Invert standard scaling. A standard deviation of 0 means the values were only centred."""
    factor = F.when(F.col(stddev_col) == 0, 1.0).otherwise(F.col(stddev_col))
    return F.col(scaled_col) * factor + F.col(mean_col)
