"""Tests for neighbour search on tiles containing a dense cluster and outliers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from mealclock.operators import neighbours


def test_outlier_search_prunes_dense_cluster_and_finds_all_neighbours(monkeypatch):
    rng = np.random.default_rng(0)
    original_near = neighbours._LazyAdjacency._near
    comparison_counts = []
    dense_cluster = rng.normal(0, 0.3, (6000, 3))
    outliers = rng.uniform(-9, 9, (2000, 3))
    points = rng.permutation(np.vstack([dense_cluster, outliers]))
    axes = ("x", "y", "z")
    tile = pa.table(
        dict(zip(axes, points.T, strict=True)) | {"reach": np.ones(len(points))}
    )

    def spy_near(*args):
        comparison_counts.append((result := original_near(*args)).size)
        return result

    monkeypatch.setattr(neighbours._LazyAdjacency, "_near", spy_near)
    adjacency = neighbours._LazyAdjacency(
        neighbours.Neighbourhood(axes, (), 1.0, 5), tile, tile
    )
    is_core, point_indices, neighbour_indices = adjacency.sparse_neighbours(
        np.arange(len(points))
    )

    neighbour_lists = [
        np.flatnonzero(np.square(points - point).sum(axis=1) <= 1)[:5]
        for point in points
    ]
    assert is_core.tolist() == [len(indices) == 5 for indices in neighbour_lists]
    expected = [
        (i, j)
        for i, indices in enumerate(neighbour_lists)
        if len(indices) < 5
        for j in indices
    ]
    assert sorted(zip(point_indices, neighbour_indices, strict=True)) == expected
    assert sum(comparison_counts) < 0.5 * np.sum(~is_core) * len(points)
