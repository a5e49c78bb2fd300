"""Tests for gradient boosting and split finding against a NumPy reference implementation."""

from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from mealclock.functions.splits import is_validation
from mealclock.models import histograms, passes
from mealclock.models import matrix as matrices
from mealclock.models.boosting import BoostedTrees, Booster
from mealclock.models.losses import LOSSES
from mealclock.models.matrix import Examples
from tests.made_up import make_matrix

RNG = np.random.default_rng(0)
X = np.column_stack([RNG.integers(20, size=(800, 3)), np.zeros(800)])
Y = (100 + 30 * X[:, 0] + 200 * (X[:, 1] > 12)) * RNG.gamma(40, 1 / 40, 800)

SMALL_BOOSTER = Booster(n_trees=4, max_depth=2, learning_rate=0.4)
FAMILIES = {"fair": SMALL_BOOSTER, "timid": replace(SMALL_BOOSTER, learning_rate=0.001)}


@pytest.fixture(scope="module")
def matrix(spark):
    return make_matrix(spark, X, Y)


@pytest.fixture(scope="module")
def examples(matrix):
    return Examples.of(matrix.rows)


def get_leaf_nodes(tree):
    nodes = np.ones(len(X), dtype=int)
    for node, split in sorted(tree.splits.items()):
        nodes = np.where(
            nodes == node, 2 * node + (X[:, split.feature] > split.threshold), nodes
        )
    return nodes


def sigmoid(score):
    return 1 / (1 + np.exp(-score))


def predictions(matrix, model):
    return np.ravel(
        matrix.rows.orderBy("order_id").select(model.prediction()).collect()
    )


@pytest.mark.parametrize(
    ("loss", "trees_per_stage", "respond"),
    [("squared", 4, np.copy), ("gamma", 1, np.exp), ("logistic", 1, sigmoid)],
)
def test_leaf_values_match_sequential_regularised_newton_steps(
    spark, loss, trees_per_stage, respond
):
    y = (Y > 500).astype(float) if loss == "logistic" else Y
    feature_matrix = make_matrix(spark, X, y)
    booster = Booster(
        loss,
        trees_per_stage + 2,
        3,
        None,
        0.3,
        row_sample=1.0,
        trees_per_stage=trees_per_stage,
    )
    model = booster.fit(Examples.of(feature_matrix.rows))

    score = np.full(len(y), model.base_score)
    assert respond(score) == pytest.approx(y.mean(), rel=1e-5)
    assert len(model.trees) == booster.n_trees
    for tree in model.trees:
        y_pred = respond(score)
        leaves = get_leaf_nodes(tree)
        neg_gradient, hessian = {
            "squared": (y - y_pred, np.ones(len(y))),
            "gamma": (y / y_pred - 1, y / y_pred),
            "logistic": (y - y_pred, y_pred * (1 - y_pred)),
        }[loss]
        for leaf, value in tree.leaves.items():
            in_leaf = leaves == leaf
            assert value == pytest.approx(
                0.3 * neg_gradient[in_leaf].sum() / (hessian[in_leaf].sum() + 10)
            )
            score[in_leaf] += value
    np.testing.assert_allclose(predictions(feature_matrix, model), respond(score))


def test_split_sums_aggregate_rows_above_each_threshold():
    rng = np.random.default_rng(3)
    n_cuts = np.array([1, 5, 1, 31])
    bins = rng.integers(n_cuts[:, None] + 1, size=(4, len(Y))).astype(np.uint8)
    bins[2] = 0
    progress = {"fit": passes.FitProgress(np.zeros(len(Y)), None)}
    all_rows_mask = np.ones((1, 800), bool)
    sampling_keys = np.arange(len(Y), dtype=np.uint32)
    validation_mask = rng.random(len(Y)) < 0.2
    block = passes.Block(
        bins, Y, sampling_keys, validation_mask, all_rows_mask, progress
    )
    feature_mask = np.array([[True, True, True, False], [True, False, False, True]])
    root_features = np.array([[1], [3]])
    root_cuts = np.array([[2], [9]])
    objective = histograms.Objective("fit", LOSSES["gamma"], validated=True)
    root_stage = histograms.Stage(
        objective, 1.0, np.uint32([1, 3]), n_cuts, feature_mask
    )
    stage = root_stage.deepened(
        root_features, root_cuts, smaller=np.array([[True], [False]])
    )
    sums = stage.with_siblings(root_stage.split_sums(block), stage.split_sums(block))
    sums = sums[..., stage.n_trees :]
    for index, (tree, feature, cut) in enumerate(zip(*stage.candidates(), strict=True)):
        for leaf in (0, 1):
            in_leaf = (bins[root_features[tree, 0]] > root_cuts[tree, 0]) == leaf
            y_right = Y[in_leaf & (bins[feature] > cut) & ~block.validates]
            assert sums[:, leaf, index] == pytest.approx(
                [len(y_right), sum(y_right - 1), sum(y_right)]
            )


def test_multi_partition_fit_matches_single_partition_fit(
    matrix, examples, monkeypatch
):
    monkeypatch.setattr(matrices, "_MAX_PARTITION_ROWS", 170)
    monkeypatch.setattr(passes, "_FAN_IN", 3)
    partitioned_examples = Examples.of(matrix.rows)
    assert partitioned_examples.binned.rdd.getNumPartitions() == 5
    models = (SMALL_BOOSTER.fit(partitioned_examples), SMALL_BOOSTER.fit(examples))
    np.testing.assert_allclose(*(predictions(matrix, model) for model in models))


def test_gamma_predictions_are_positive_unbiased_and_accurate_on_test_set(matrix):
    model = Booster("gamma", 30, 3, learning_rate=0.25).fit(matrix.examples())
    y_pred = predictions(matrix, model)
    test_mask = (
        np.ravel(matrix.rows.orderBy("order_id").select("split").collect()) == "test"
    )
    assert y_pred.min() > 0
    assert (Y / y_pred)[~test_mask].mean() == pytest.approx(1, abs=0.02)
    assert (
        np.abs(Y - y_pred)[test_mask].mean()
        < 0.5 * np.abs(Y - Y.mean())[test_mask].mean()
    )


def test_max_leaves_keeps_highest_gain_splits(examples):
    # Disable L2 regularisation so that only the leaf limit stops tree growth early.
    booster = Booster(n_trees=3, max_depth=4, max_leaves=5, l2_penalty=0.0)
    limited_model = booster.fit(examples)
    unlimited_model = replace(booster, max_leaves=None).fit(examples)
    assert [len(tree.leaves) for tree in limited_model.trees] == [5, 5, 5]
    pruned_tree = limited_model.trees[0]
    full_tree = unlimited_model.trees[0]
    assert pruned_tree.splits.items() < full_tree.splits.items()
    skipped_gains = [
        full_tree.splits[leaf].gain
        for leaf in pruned_tree.leaves
        if leaf in full_tree.splits
    ]
    assert min(skipped_gains) < min(split.gain for split in pruned_tree.splits.values())


def test_rows_are_subsampled_per_tree(examples):
    covers = {
        tree.splits[1].cover
        for tree in replace(SMALL_BOOSTER, row_sample=0.5).fit(examples).trees
    }
    assert len(covers) > 1 and all(340 < cover < 460 for cover in covers)


def test_splits_below_min_gain_are_pruned(examples):
    model = Booster(n_trees=3, min_split_gain=1e6).fit(examples)
    gains = [split.gain for tree in model.trees for split in tree.splits.values()]
    assert 0 < len(gains) < 15 and min(gains) > 1e6


def test_constant_label_gives_constant_predictions(spark):
    constant_matrix = make_matrix(spark, X, np.full(len(X), 7.0))
    assert set(
        predictions(constant_matrix, SMALL_BOOSTER.fit(constant_matrix.examples()))
    ) == {7}


def test_early_stopping_respects_patience_and_keeps_best_iteration(spark):
    noise_matrix = make_matrix(spark, X, np.random.default_rng(1).normal(size=len(X)))
    model = Booster(learning_rate=0.5).fit(
        Examples.of(noise_matrix.rows), is_validation(), patience=4
    )
    best_iteration = int(np.argmin(model.validation_rmse)) + 1
    assert (len(model.trees), len(model.validation_rmse)) == (
        best_iteration,
        best_iteration + 4,
    )
    recomputed_rmse = model.rmse_by_tree(noise_matrix.rows.where(is_validation()))
    assert recomputed_rmse == pytest.approx(model.validation_rmse)


def test_fit_ignores_row_order_and_validation_labels(matrix, examples):
    corrupted_label = F.when(is_validation(), 1e6).otherwise(F.col("duration"))
    shuffled = Examples.of(
        matrix.rows.repartition(5).withColumn("duration", corrupted_label)
    )
    assert (
        SMALL_BOOSTER.fit(shuffled, is_validation()).trees
        == SMALL_BOOSTER.fit(examples, is_validation()).trees
    )


def test_json_round_trip_preserves_model_and_predictions(matrix, examples):
    model = SMALL_BOOSTER.fit(examples)
    reloaded = BoostedTrees.from_json(json.loads(json.dumps(model.to_json())))
    assert reloaded == model
    np.testing.assert_array_equal(
        predictions(matrix, reloaded), predictions(matrix, model)
    )


@pytest.mark.parametrize(
    "settings", [{"loss": "hinge"}, {"max_depth": 12}, {"feature_sample": 0}]
)
def test_invalid_hyperparameters_are_rejected(settings):
    with pytest.raises(ValueError):
        Booster(**settings)


@pytest.mark.parametrize("loss", ["squared", "gamma"])
def test_exclusive_feature_bundling_preserves_per_feature_sums(loss):
    rng = np.random.default_rng(4)
    one_hot_groups = [
        rng.integers(n, size=len(Y)) == np.arange(n)[:, None] for n in (300, 7)
    ]
    bins = np.vstack([*one_hot_groups, rng.random((2, len(Y))) < 0.5]).astype(np.uint8)
    progress = {"fit": passes.FitProgress(np.zeros(len(Y)), None)}
    all_rows_mask = np.ones((1, 800), bool)
    block = passes.Block(
        bins, Y, np.zeros(len(Y), np.uint32), ~all_rows_mask[0], all_rows_mask, progress
    )
    assert len(block.bins.columns) == 5
    assert np.array_equal([block.bins[feature] for feature in range(len(bins))], bins)

    objective = histograms.Objective("fit", LOSSES[loss])
    feature_mask = np.ones((1, len(bins)), bool)
    stage = histograms.Stage(
        objective, 1.0, np.uint32([1]), np.ones(len(bins), int), feature_mask
    )
    weights = np.broadcast_arrays(1.0, *objective.derivatives(block))
    np.testing.assert_allclose(
        stage.split_sums(block)[:, 0, 1:], np.array(weights) @ bins.T
    )


@pytest.mark.parametrize("loss", ["squared", "gamma"])
def test_joint_histograms_limit_scans_and_preserve_sums_on_large_blocks(
    loss, monkeypatch
):
    rng = np.random.default_rng(6)
    n_rows = 60_000
    n_cuts = np.array([31] * 6 + [4] + [1] * 9)
    numeric_bins = rng.integers(n_cuts[:7, None] + 1, size=(7, n_rows))
    bins = np.vstack(
        [numeric_bins, rng.integers(9, size=n_rows) == np.arange(9)[:, None]]
    )
    block = passes.Block(
        bins.astype(np.uint8),
        rng.gamma(5, 1, n_rows),
        rng.integers(2**32, size=n_rows, dtype=np.uint32),
        rng.random(n_rows) < 0.2,
        np.ones((1, n_rows), bool),
        {"fit": passes.FitProgress(np.zeros(n_rows), None)},
    )
    objective = histograms.Objective("fit", LOSSES[loss], validated=True)
    root_stage = histograms.Stage(
        objective, 0.9, np.uint32([1, 3, 5]), n_cuts, np.ones((3, 16), bool)
    )
    stage = root_stage.deepened(
        np.array([[0], [1], [2]]), np.full((3, 1), 15), np.ones((3, 1), bool)
    )
    aggregators = (root_stage.split_sums, stage.split_sums, stage.leaf_sums)
    original_tally = histograms._GradientPairs.tally
    scans = []
    monkeypatch.setattr(
        histograms._GradientPairs,
        "tally",
        lambda *args: scans.append(1) or original_tally(*args),
    )

    joint_sums = [aggregate(block) for aggregate in aggregators]
    assert len(scans) <= 33
    monkeypatch.setattr(histograms, "_MIN_JOINT_ROWS", n_rows)
    for aggregate, sums in zip(aggregators, joint_sums, strict=True):
        np.testing.assert_allclose(sums, aggregate(block))
