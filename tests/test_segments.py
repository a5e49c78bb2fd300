"""Tests for k-means segmentation on mostly one-hot encoded features."""

from __future__ import annotations

from pyspark.ml.linalg import SparseVector

from mealclock.operators import clusters
from mealclock.runtime import create_small_dataframe


def test_one_hot_features_are_stored_as_sparse_vectors(spark, monkeypatch):
    original_laid_out, vectors = clusters.laid_out, []

    def spy_laid_out(points, *args):
        vectors.extend(vector for _, vector in points.collect())
        return original_laid_out(points, *args)

    monkeypatch.setattr(clusters, "laid_out", spy_laid_out)
    rows = [
        (n, [100.0 * (n % 2), *(float(n % 40 == k) for k in range(40))])
        for n in range(200)
    ]
    df = create_small_dataframe(spark, rows, "order_id long, features array<double>")
    segmented_df = clusters.with_segments(df, n_segments=2)
    assert segmented_df.columns == [*df.columns, "segment"]
    assignments = {(row.order_id % 2, row.segment) for row in segmented_df.collect()}
    assert assignments in ({(0, 0), (1, 1)}, {(0, 1), (1, 0)})
    assert len(vectors) == 200 and all(
        isinstance(vector, SparseVector) for vector in vectors
    )


def test_segment_assignment_does_not_recompress_vectors(spark):
    rows = [(n, [100.0 * (n % 2), 0.0, 0.0]) for n in range(20)]
    df = create_small_dataframe(spark, rows, "order_id long, features array<double>")
    segmented_df = clusters.with_segments(df, n_segments=2)
    assert "_dense" not in segmented_df._jdf.queryExecution().analyzed().toString()
    assert len({(row.order_id % 2, row.segment) for row in segmented_df.collect()}) == 2
