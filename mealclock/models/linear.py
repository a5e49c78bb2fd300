"""Ordinary least squares with an intercept, fitted from a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealclock.functions.aggregates import mean, population_deviation

# A linear combination of standardised features with variance below this is treated as constant.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one coefficient per feature column and an intercept."""

    slopes: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label: str
    ) -> LinearModel | None:
        """Return the minimum-norm least squares fit, or ``None`` if there are no rows.

        With collinear features, MLlib falls back to an iterative solver that returns an arbitrary
        solution. The covariance matrix is small, so the system is solved on the driver instead.
        """
        columns = [*features, label]
        upper = np.triu_indices(len(columns))
        means, stddevs, upper_covariances = df.agg(
            F.array(*map(mean, columns)),
            F.array(*map(population_deviation, features)),
            F.array(
                *(
                    F.covar_pop(columns[i], columns[j])
                    for i, j in zip(*upper, strict=True)
                )
            ),
        ).first()
        if means[-1] is None:
            return None
        covariance = np.zeros((len(columns), len(columns)))
        covariance[upper] = covariance.T[upper] = upper_covariances

        non_constant = np.flatnonzero(stddevs)
        coefficients = np.zeros(len(features))
        coefficients[non_constant] = _solve_min_norm(
            covariance[np.ix_(non_constant, non_constant)], covariance[non_constant, -1]
        )
        intercept = float(means[-1] - coefficients @ means[:-1])
        return cls(dict(zip(features, coefficients.tolist(), strict=True)), intercept)

    @property
    def terms(self) -> dict[str, float]:
        """The fitted coefficients by feature name, plus ``intercept``."""
        return {**self.slopes, "intercept": self.intercept}

    def prediction(self) -> Column:
        """Build the prediction expression over the feature columns."""
        terms = (
            F.col(feature) * coefficient for feature, coefficient in self.slopes.items()
        )
        return sum(terms, F.lit(self.intercept))


def _solve_min_norm(covariance: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the minimum-norm solution, using correlations so collinearity checks ignore scale."""
    scale = np.sqrt(np.diag(covariance))
    eigvals, eigvecs = np.linalg.eigh(covariance / np.outer(scale, scale))
    eigvecs /= scale[:, None]
    is_nonzero = eigvals > _RANK_TOLERANCE
    solution = eigvecs[:, is_nonzero] @ (
        target @ eigvecs[:, is_nonzero] / eigvals[is_nonzero]
    )
    null_space = eigvecs[:, ~is_nonzero]
    return solution - null_space @ np.linalg.lstsq(null_space, solution)[0]
