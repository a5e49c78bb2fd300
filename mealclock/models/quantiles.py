"""Mergeable quantile summaries of each feature's distribution.

A summary is exact while a feature has few distinct values. Beyond that, values are binned by
dropping as few low-order bits of their floating-point representation as necessary. This rule is
independent of merge order, so unlike a randomised or greedy sketch, the result is deterministic
regardless of partitioning. Every value is counted, however rare.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealclock.models.coding import spelt_out
from mealclock.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_CELLS = 4096

_SUMMARY_SCHEMA = "number long, cells binary"
# Each feature's summaries are merged by one task per this many cores.
_CORES_PER_MERGE_TASK = 64
# Approximate number of values a task buffers before sorting them.
_VALUES_PER_BATCH = 4_000_000


class QuantileSummary(NamedTuple):
    """Sorted, non-overlapping bins, each with its minimum, maximum and row count."""

    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> QuantileSummary:
        """Build a summary of ``values``, which must not contain NaN."""
        distinct, counts = np.unique(values, return_counts=True)
        # Adding zero normalises -0.0 to 0.0.
        distinct = distinct.astype(np.float64) + 0.0
        return cls(distinct, distinct, counts)._coarsened()

    def merged(self, other: QuantileSummary) -> QuantileSummary:
        """Merge with ``other``, giving the same result as summarising both inputs together."""
        bins = np.hstack([self, other])
        return QuantileSummary(*bins[:, bins[0].argsort(kind="stable")])._coarsened()

    def crowded(self, max_share: float) -> Iterator[tuple[float, float]]:
        """Return the bounds of multi-value bins that hold more than ``max_share`` of the rows."""
        is_oversized = (self.lows < self.highs) & (
            self.counts > max_share * self.counts.sum()
        )
        return zip(self.lows[is_oversized], self.highs[is_oversized], strict=True)

    def refined(self, sub_bins: QuantileSummary) -> QuantileSummary:
        """Return a copy with one bin replaced by ``sub_bins``, a finer summary of its values."""
        bins = np.array(self)
        index = self.lows.searchsorted(sub_bins.lows[0])
        return QuantileSummary(
            *np.hstack([bins[:, :index], sub_bins, bins[:, index + 1 :]])
        )

    def _coarsened(self) -> QuantileSummary:
        """Merge sorted bins, dropping the fewest bits that fit ``MAX_CELLS`` and split no bin."""
        if not len(self.lows):
            return self
        low_bits, high_bits = (
            np.ascontiguousarray(bounds).view(np.uint64) for bounds in self[:2]
        )
        diffs = low_bits[:-1] ^ low_bits[1:]
        cutoff = (
            np.partition(diffs, -MAX_CELLS)[-MAX_CELLS]
            if len(diffs) >= MAX_CELLS
            else 0
        )
        n_dropped_bits = int(max(cutoff, (low_bits ^ high_bits).max())).bit_length()
        starts = np.flatnonzero(np.append(True, diffs >> n_dropped_bits != 0))
        return QuantileSummary(
            self.lows[starts],
            np.maximum.reduceat(self.highs, starts),
            np.add.reduceat(self.counts, starts),
        )


def summarise_features(
    rows: DataFrame, max_share: float, family_sizes: Sequence[int] = ()
) -> list[QuantileSummary]:
    """Return one summary per element of the ``features`` array, or an empty list for no rows.

    No multi-value bin holds more than ``max_share`` of the rows, which bounds the rank error of
    any quantile. One scan is almost always enough. If values are concentrated in a tiny part of
    their range, additional scans refine the oversized bins. NaN is treated as infinity.
    If ``family_sizes`` is given, category codes are one-hot encoded and each dummy is summarised.
    """
    summaries = _summarise(rows, (), family_sizes)
    while ranges := [
        (feature, low, high)
        for feature, summary in enumerate(summaries)
        for low, high in summary.crowded(max_share)
    ]:
        for (feature, _, _), sub_bins in zip(
            ranges, _summarise(rows, ranges), strict=True
        ):
            summaries[feature] = summaries[feature].refined(sub_bins)
    return summaries


def _summarise(
    rows: DataFrame,
    ranges: Sequence[tuple[int, float, float]],
    family_sizes: Sequence[int] = (),
) -> list[QuantileSummary]:
    """Summarise each ``(feature, low, high)`` range in one scan, or each feature if none given."""

    def scan(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, QuantileSummary]]:
        matrices = (spelt_out(batch["features"], family_sizes) for batch in batches)
        return (
            _summarise_ranges(matrices, ranges)
            if ranges
            else _summarise_columns(matrices)
        )

    def decode(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, QuantileSummary]]:
        for batch in batches:
            for index, bins in zip(*batch.columns, strict=True):
                yield index.as_py(), QuantileSummary(
                    *np.frombuffer(bins.as_py()).reshape(3, -1)
                )

    def merge_by(df: DataFrame, *keys: Column | str) -> DataFrame:
        return df.repartition(*keys).mapInArrow(
            lambda batches: _merge(decode(batches)), _SUMMARY_SCHEMA
        )

    if ranges:
        rows = rows.select(
            F.array(*(F.col("features")[n] for n, _, _ in ranges)).alias("features")
        )
    partials = rows.select("features").mapInArrow(
        lambda batches: _merge(scan(batches)), _SUMMARY_SCHEMA
    )
    n_merge_tasks = math.ceil(
        rows.sparkSession.sparkContext.defaultParallelism / _CORES_PER_MERGE_TASK
    )
    if n_merge_tasks > 1:
        partials = merge_by(partials, "number", F.spark_partition_id() % n_merge_tasks)
    merged = merge_by(partials, "number").toArrow().sort_by("number")
    return [summary for _, summary in decode(merged.to_batches())]


def _summarise_columns(
    matrices: Iterable[np.ndarray],
) -> Iterator[tuple[int, QuantileSummary]]:
    """Yield ``(column index, partial summary)`` pairs that together cover every column.

    Binary columns, such as dummies, are only counted. Other columns are buffered and sorted in
    large batches, because merging two summaries costs as much as sorting thousands of values.
    """
    buffers = defaultdict(list)
    n_buffered = 0
    binary_counts = 0

    def flush_buffers() -> Iterator[tuple[int, QuantileSummary]]:
        while buffers:
            index, chunks = buffers.popitem()
            yield index, QuantileSummary.of(np.fmin(np.concatenate(chunks), np.inf))

    for matrix in matrices:
        counts = np.array(
            [(matrix == value).sum(axis=0, dtype=np.uint32) for value in (0, 1)], int
        )
        is_binary = counts.sum(axis=0) == len(matrix)
        binary_counts += counts * is_binary
        for index in np.flatnonzero(~is_binary).tolist():
            buffers[index].append(matrix[:, index].copy())
            n_buffered += len(matrix)
        if n_buffered >= _VALUES_PER_BATCH:
            yield from flush_buffers()
            n_buffered = 0
    yield from flush_buffers()
    for value, index in np.argwhere(binary_counts).tolist():
        yield index, QuantileSummary(
            *np.array([[value], [value], [binary_counts[value, index]]], np.float64)
        )


def _summarise_ranges(
    matrices: Iterable[np.ndarray], ranges: Sequence[tuple[int, float, float]]
) -> Iterator[tuple[int, QuantileSummary]]:
    """Yield ``(range index, partial summary)`` pairs. Each matrix has one column per range."""
    for matrix in matrices:
        for index, (_, low, high) in enumerate(ranges):
            values = np.fmin(matrix[:, index], np.inf)
            yield index, QuantileSummary.of(values[(low <= values) & (values <= high)])


def _merge(partials: Iterable[tuple[int, QuantileSummary]]) -> Iterator[pa.RecordBatch]:
    """Merge partial summaries by index and serialise each result as one row."""
    merged: dict[int, QuantileSummary] = {}
    for index, summary in partials:
        merged[index] = merged[index].merged(summary) if index in merged else summary
    if merged:
        serialised = [
            np.array(summary, np.float64).tobytes() for summary in merged.values()
        ]
        yield pa.record_batch({"number": list(merged), "cells": serialised})
