"""Summary statistics and evaluation metrics, usable in any ``agg`` call.

Depending on partitioning, floating-point error can give a constant column a slightly positive
variance and a mean that differs slightly from its value. These statistics are exact in that
case, because downstream logic checks whether a group has zero variance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5


def mean(value: str) -> Column:
    """Return the mean, clamped to the range of the values."""
    return F.greatest(F.min(value), F.least(F.max(value), F.avg(value)))


def sample_stddev(value: str) -> Column:
    """Return the sample standard deviation: NULL for a single value, 0 for constant values."""
    return F.when(F.count(value) > 1, _zero_if_constant(value, F.stddev_samp(value)))


def population_deviation(value: str) -> Column:
    """Return the population standard deviation: 0 for constant values."""
    return _zero_if_constant(value, F.stddev_pop(value))


def mse(actual: str, predicted: str) -> Column:
    """Return the mean squared error, ignoring rows where either value is NULL."""
    error = F.col(actual) - F.col(predicted)
    return F.avg(error * error)


def rmse(actual: str, predicted: str) -> Column:
    """Return the root mean squared error, ignoring rows where either value is NULL."""
    return F.sqrt(mse(actual, predicted))


def mae(actual: str, predicted: str) -> Column:
    """Return the mean absolute error, ignoring rows where either value is NULL."""
    return F.avg(F.abs(F.col(actual) - F.col(predicted)))


def r_squared(actual: str, predicted: str) -> Column:
    """Return the coefficient of determination, or NULL if the label is constant."""
    return 1 - F.try_divide(
        mse(actual, predicted), _zero_if_constant(actual, F.var_pop(actual))
    )


def accuracy(label: str, probability: str) -> Column:
    """Return classification accuracy, treating a probability above 0.5 as a positive prediction."""
    return F.avg(
        ((F.col(probability) > DECISION_THRESHOLD) == F.col(label)).cast("double")
    )


def _zero_if_constant(value: str, dispersion: Column) -> Column:
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(dispersion)
