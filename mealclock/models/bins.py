"""Discretize features into a few ordered bins, computed once and reused by all trees."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from mealclock.models.coding import spelt_out
from mealclock.models.quantiles import QuantileSummary
from mealclock.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_BINS = 32
# Number of distinct values in a byte.
N_CODES = 256
# Bound on a threshold's quantile rank error, as a fraction of the rows: half a bin.
RANK_ERROR = 0.5 / MAX_BINS


@dataclass(frozen=True)
class Bins:
    """Ascending ``thresholds`` per feature. A value's bin is the number of thresholds below it."""

    thresholds: tuple[tuple[float, ...], ...]

    @classmethod
    def at_quantiles(cls, summaries: Iterable[QuantileSummary]) -> Bins:
        """Build roughly equal-frequency bins. Every non-constant feature gets a threshold."""
        return cls(tuple(map(_compute_thresholds, summaries)))

    def of_features(self, category_sizes: Sequence[int] = ()) -> Column:
        """Bin the ``features`` array column into one byte per feature.

        Pass ``category_sizes`` if the array is index-encoded.
        """

        @F.arrow_udf("binary")
        def bin_features(features: pa.Array) -> pa.Array:
            values = spelt_out(features, category_sizes)
            # A single comparison handles all two-bin features. NaN goes into the upper bin.
            lowest = np.array(
                [min(thresholds, default=np.nan) for thresholds in self.thresholds]
            )
            bins = (~(values <= lowest) & ~np.isnan(lowest)).view(np.uint8)
            for feature, thresholds in enumerate(self.thresholds):
                if len(thresholds) > 1:
                    bins[:, feature] = np.searchsorted(thresholds, values[:, feature])
            buffers = [None, pa.py_buffer(bins)]
            return pa.Array.from_buffers(
                pa.binary(len(lowest)), len(bins), buffers
            ).cast("binary")

        return bin_features("features")


@dataclass(frozen=True)
class BinColumns:
    """Binned rows stored as byte ``columns``. ``place`` maps each feature to its column index.

    Mutually exclusive two-bin features, such as the dummies of a categorical feature, share a
    column (exclusive feature bundling; Ke et al., NeurIPS 2017). It holds the ``code`` of the
    active feature, or 0 if none is set. A feature with code 0 has its own unbundled column.
    """

    columns: np.ndarray
    place: np.ndarray
    code: np.ndarray

    @classmethod
    def of(cls, bins: np.ndarray) -> BinColumns:
        """Losslessly bundle adjacent, mutually exclusive features of ``bins[feature, row]``."""
        columns, column_indices, codes = [], [], []
        for feature_bins in bins:
            is_binary = feature_bins.max() <= 1
            last_code = codes[-1] if codes else 0
            if (
                is_binary
                and 0 < last_code < N_CODES - 1
                and not (columns[-1] * feature_bins).any()
            ):
                columns[-1] = columns[-1] + feature_bins * (last_code + 1)
                codes.append(last_code + 1)
            else:
                columns.append(feature_bins)
                codes.append(int(is_binary))
            column_indices.append(len(columns) - 1)
        return cls(
            np.array(columns, np.uint8),
            np.array(column_indices),
            np.array(codes, np.uint8),
        )

    @property
    def n_codes(self) -> np.ndarray:
        """The number of codes in each bundled column, including 0."""
        return np.bincount(self.place) + 1

    def __getitem__(self, feature: int) -> np.ndarray:
        """Return the feature's bin index for each row."""
        column = self.columns[self.place[feature]]
        code = self.code[feature]
        return (column == code).view(np.uint8) if code else column

    def above(self, feature: int, cut: int) -> np.ndarray:
        """Return a bitmap of the rows whose bin for ``feature`` is greater than ``cut``.

        Many trees evaluate the same split, so the bitmap is cached while a task uses these columns.
        """
        if (feature, cut) not in self._bitmaps:
            self._bitmaps[feature, cut] = np.packbits(self[feature] > cut)
        return self._bitmaps[feature, cut]

    def __reduce__(self) -> tuple:
        """Exclude the bitmap cache when pickling."""
        return type(self), (self.columns, self.place, self.code)

    @cached_property
    def _bitmaps(self) -> dict[tuple[int, int], np.ndarray]:
        return {}


def _compute_thresholds(summary: QuantileSummary) -> tuple[float, ...]:
    """Compute bin thresholds as midpoints between adjacent values, rounded to float32.

    An unrounded midpoint could fall exactly on a third value, whose bin would then depend on
    floating-point error from scaling. If rounding moves a midpoint out of its interval, the lower
    value is used instead.
    """
    gaps = np.arange(len(summary.counts) - 1)
    if len(gaps) >= MAX_BINS:
        weights = np.minimum(summary.counts, _compute_two_bin_weight(summary.counts))
        ranks = np.arange(1, MAX_BINS) * weights.sum() / MAX_BINS
        nearest = (weights.cumsum() - weights / 2).searchsorted(ranks) - 1
        gaps = np.unique(nearest.clip(0, gaps[-1]))
    lower = summary.highs[gaps]
    upper = summary.lows[gaps + 1]
    with np.errstate(over="ignore", invalid="ignore"):
        midpoints = np.float32(lower / 2 + upper / 2)
    return tuple(
        np.where((lower <= midpoints) & (midpoints < upper), midpoints, lower).tolist()
    )


def _compute_two_bin_weight(counts: np.ndarray) -> float:
    """Compute the cap on value counts that equals the weight of two bins after capping.

    This gives a frequent value a threshold on each side and leaves the remaining thresholds for
    the other values.
    """
    top_counts = np.sort(counts)[: -MAX_BINS // 2 : -1]
    remaining = counts.sum() - np.append(0, top_counts.cumsum())
    return np.min(remaining / (MAX_BINS / 2 - np.arange(len(remaining))))
