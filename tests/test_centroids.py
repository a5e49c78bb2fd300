"""Tests for centroid computation over many clusters against a NumPy reference."""

from __future__ import annotations

import numpy as np
import pytest

from mealclock.operators.clusters import cluster_centroids
from mealclock.runtime import create_small_dataframe


def test_centroids_are_aggregated_per_batch_before_vector_conversion(spark):
    rng = np.random.default_rng(0)
    cluster_ids = rng.integers(-1, 200, 3000)
    points = rng.normal(size=(3000, 4))
    durations = [
        None if cluster_id == 7 or i % 5 == 0 else float(i)
        for i, cluster_id in enumerate(cluster_ids)
    ]
    rows = zip(cluster_ids.tolist(), durations, points.tolist(), strict=True)
    df = create_small_dataframe(
        spark, rows, "cluster_id long, duration double, features array<double>"
    )
    centroids_df = cluster_centroids(df.repartition(3))
    actual = centroids_df.collect()
    assert sorted(row.cluster_id for row in actual) == np.unique(cluster_ids).tolist()
    for cluster_id, n_orders, mean_duration, centroid in actual:
        non_null_durations = [
            durations[i]
            for i in np.flatnonzero(cluster_ids == cluster_id)
            if durations[i] is not None
        ]
        assert n_orders == np.sum(cluster_ids == cluster_id)
        assert mean_duration == (
            pytest.approx(np.mean(non_null_durations)) if non_null_durations else None
        )
        assert centroid == pytest.approx(points[cluster_ids == cluster_id].mean(axis=0))
    assert (
        "UDF(features"
        not in centroids_df._jdf.queryExecution().optimizedPlan().toString()
    )
