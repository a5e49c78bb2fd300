"""Tests for least squares, the deep tree and evaluation metrics against NumPy references."""

from __future__ import annotations

import numpy as np
import pytest

from mealclock.models.deep_tree import DeepTree
from mealclock.models.linear import LinearModel
from mealclock.operators.evaluation import (
    approximate_auc,
    classifier_scores,
    regression_errors,
)
from mealclock.runtime import create_small_dataframe
from tests.made_up import make_matrix


def fit_line(spark, x, y):
    feature_cols = [f"x{index}" for index in range(x.shape[1])]
    schema = ", ".join(f"{name} double" for name in (*feature_cols, "y"))
    return LinearModel.fit(
        create_small_dataframe(spark, np.column_stack([x, y]), schema),
        feature_cols,
        "y",
    )


@pytest.mark.parametrize(
    "shape", ["full", "collinear", "constant", "two rows", "one row"]
)
def test_least_squares_returns_minimum_norm_solution(spark, shape):
    rng = np.random.default_rng(0)
    x = rng.normal(size=({"two rows": 2, "one row": 1}.get(shape, 60), 3)) * [
        1,
        1000,
        5,
    ]
    if shape == "collinear":
        x[:, 2] = 4 * x[:, 0] + 7
    if shape == "constant":
        x[:, 0] = 0.1
    y = x @ [3, -0.02, 1] + 50 + rng.normal(size=len(x))
    coefficients = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-10)[0]
    expected = [*coefficients, y.mean() - coefficients @ x.mean(axis=0)]
    assert list(fit_line(spark, x, y).terms.values()) == pytest.approx(
        expected, abs=1e-8
    )


def test_linear_fit_returns_none_for_empty_input(spark):
    assert fit_line(spark, np.empty((0, 2)), np.empty(0)) is None


@pytest.mark.parametrize("session_name", ["spark", "cramped"])
def test_deep_tree_predicts_mean_label_per_distinct_point(request, session_name):
    rng = np.random.default_rng(1)
    x = rng.integers(12, size=(1800, 3)).astype(float)
    x[::3] = 5
    matrix = make_matrix(
        request.getfixturevalue(session_name), x, 100 * x[:, 0] + rng.random(1800)
    )
    tree = DeepTree.fit(matrix.train, region_points=250)
    assert tree.branches.select("region").distinct().count() > 1

    predictions = tree.transform(matrix.rows).toArrow().to_pandas()
    train = predictions[predictions["split"] == "train"]
    test = predictions[predictions["split"] == "test"]
    point_means = train.groupby(train["features"].map(tuple))["duration"].transform(
        "mean"
    )
    assert len(predictions) == 1800
    np.testing.assert_allclose(train["prediction"], point_means)
    assert set(test["prediction"]) <= set(train["prediction"])
    assert (test["prediction"] - test["duration"]).abs().max() < 1


def test_subtrees_choose_best_split_at_every_node(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 2)).round(1)
    y = rng.normal(size=400).round()
    matrix = make_matrix(spark, x, y)
    tree = DeepTree.fit(matrix.rows, region_points=250)
    regions = np.ravel(
        tree.with_region(matrix.rows).orderBy("order_id").select("region").collect()
    )

    def compute_sse(mask, feature, threshold):
        goes_left = x[:, feature] <= threshold
        child_labels = (y[mask & goes_left], y[mask & ~goes_left])
        return sum(len(labels) * labels.var() for labels in child_labels if len(labels))

    node_masks = {(region, 0): regions == region for region in regions}
    for region, node, feature, threshold, left, value in sorted(
        tree.branches.collect()
    ):
        mask = node_masks.pop((region, node))
        assert value == pytest.approx(y[mask].mean())
        if left:
            candidate_errors = (
                compute_sse(mask, axis, cutoff)
                for axis in (0, 1)
                for cutoff in x[mask, axis]
            )
            assert compute_sse(mask, feature, threshold) == pytest.approx(
                min(candidate_errors)
            )
            node_masks[region, left] = mask & (x[:, feature] <= threshold)
            node_masks[region, left + 1] = mask & (x[:, feature] > threshold)
    assert not node_masks


def test_regions_respect_size_limit_when_all_splits_have_zero_gain(spark):
    x = np.random.default_rng(5).normal(size=(600, 2))
    matrix = make_matrix(spark, x, np.full(600, 0.1))
    tree = DeepTree.fit(matrix.rows, region_points=100)
    sizes = [
        size
        for _, size in tree.with_region(matrix.rows).groupBy("region").count().collect()
    ]
    assert max(sizes) <= 100 and sum(sizes) == 600 and len(tree.crown) == 3


def test_regression_errors(spark):
    pairs = [(1.0, 1.0), (2.0, 3.0), (3.0, 3.0), (4.0, 2.0), (9.0, None)]
    errors_df = regression_errors(
        create_small_dataframe(spark, pairs, "duration double, prediction double"), []
    )
    assert errors_df.first() == pytest.approx(
        (4, 1.25, 1.25**0.5, 0.75, 0, 1.25**0.5, 1)
    )


def test_auc_counts_tied_probabilities_as_half(spark):
    pairs = [(False, 0.1), (False, 0.4), (True, 0.4), (True, 0.9)]
    df = create_small_dataframe(spark, pairs, "late boolean, chance double")
    assert classifier_scores(df, [], "late", "chance").first() == (4, 2, 0.75, 0.875)


def test_exact_and_approximate_auc_match_pairwise_reference(cramped):
    rng = np.random.default_rng(3)
    is_late = rng.random(6000) < 0.3
    signal = is_late + rng.normal(size=6000)
    scores = {"smooth": signal, "tied": signal.round(), "narrow": 0.5 + signal * 1e-9}
    rows = [
        (name, *pair)
        for name in scores
        for pair in zip(is_late, scores[name], strict=True)
    ]
    rows.append(("one class", True, 0.5))
    df = create_small_dataframe(
        cramped, rows, "model string, late boolean, chance double"
    )

    expected = {
        name: (np.sign(values[is_late][:, None] - values[~is_late]).mean() + 1) / 2
        for name, values in scores.items()
    } | {"one class": None}
    exact_df = classifier_scores(df, ["model"], "late", "chance").select(
        "model", "roc_auc"
    )
    approx_df = approximate_auc(df, ["model"], "late", "chance").select(
        "model", "approx_auc"
    )
    assert dict(exact_df.collect()) == pytest.approx(expected, abs=1e-12)
    assert dict(approx_df.collect()) == pytest.approx(expected, abs=0.003)
