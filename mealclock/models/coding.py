"""Compact feature encoding: numeric values followed by one index per categorical feature.

Most features are one-hot dummies, and nearly all of those are 0. Spark builds and copies arrays
element by element, so rows are sent to Python index-encoded and expanded there in batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mealclock.runtime import pickle_module_by_value

pickle_module_by_value(__name__)


class IndexEncodedRows(NamedTuple):
    """Rows whose ``features`` end with a 1-based index per one-hot group (0 if no dummy is set)."""

    rows: DataFrame
    family_sizes: tuple[int, ...] = ()


def spelt_out(features: pa.Array, category_sizes: Sequence[int] = ()) -> np.ndarray:
    """Expand a non-empty batch of features into a dense matrix with one column per dummy."""
    values = features.flatten().to_numpy().reshape(len(features), -1)
    if not category_sizes:
        return values
    n_numeric = values.shape[1] - len(category_sizes)
    *offsets, n_columns = np.cumsum([n_numeric, *category_sizes])
    matrix = np.zeros((len(values), n_columns), values.dtype)
    matrix[:, :n_numeric] = values[:, :n_numeric]
    for offset, indices in zip(
        offsets, values[:, n_numeric:].T.astype(np.intp), strict=True
    ):
        rows = np.flatnonzero(indices)
        matrix[rows, offset + indices[rows] - 1] = 1
    return matrix
