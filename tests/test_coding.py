"""Tests that index-encoded features give the same results as one-hot encoded features."""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
import pytest

from mealclock.models import matrix as matrices
from mealclock.models.coding import spelt_out
from mealclock.operators.clusters import cluster_centroids
from mealclock.plans.ensemble_matrix import build_ensemble_matrix
from mealclock.sources.tables import read_deliveries
from tests.compare import physical_plan


def assert_same_binning(matrix, label_col, encoded_width, monkeypatch):
    original_summarise = matrices.summarise_features
    widths = []

    def summarise_spy(df, *args):
        widths.append(len(df.first().features))
        return original_summarise(df, *args)

    monkeypatch.setattr(matrices, "summarise_features", summarise_spy)
    actual = matrix.examples(label_col)
    expected = matrices.Examples.of(matrix.train, label_col)
    assert widths == [encoded_width, len(matrix.feature_names)]
    assert (
        actual.bins == expected.bins
        and actual.binned.collect() == expected.binned.collect()
    )


def test_category_index_expands_to_one_hot_or_all_zeros():
    encoded = pa.array([[7.5, 2, 0, 1], [-1, 0, 0, 3]])
    assert spelt_out(encoded, (2, 0, 3)).tolist() == [
        [7.5, 0, 1, 1, 0, 0],
        [-1, 0, 0, 0, 0, 1],
    ]


def test_index_encoded_centroids_match_one_hot_centroids(spark, made_up_dir):
    matrix, encoder = build_ensemble_matrix(read_deliveries(spark, made_up_dir))
    clustered_df = matrix.rows.selectExpr("*", "order_id % 7 AS cluster_id")
    actual_df = cluster_centroids(*encoder.dummies.coded(clustered_df))
    expected_df = cluster_centroids(clustered_df)
    assert "slice(" in physical_plan(expected_df) and "slice(" not in physical_plan(
        actual_df
    )
    for actual, expected in zip(
        sorted(actual_df.collect()), sorted(expected_df.collect()), strict=True
    ):
        assert [*actual[:3], *actual.centroid] == pytest.approx(
            [*expected[:3], *expected.centroid]
        )


def test_ensemble_matrix_is_binned_from_index_encoded_features(
    spark, made_up_dir, monkeypatch
):
    matrix, _ = build_ensemble_matrix(read_deliveries(spark, made_up_dir))
    assert_same_binning(matrix, "duration", 10 + 3, monkeypatch)
