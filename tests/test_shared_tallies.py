"""Tests for per-block computation shared by the trees in a training pass."""

from __future__ import annotations

import pickle

import numpy as np
import pytest

from mealclock.models import histograms, passes
from mealclock.models.losses import LOSSES

N_ROWS = 30_003
N_TREES = 10
N_CUTS = np.array([31] * 4 + [1] * 5)


def make_block_and_root_stage(loss):
    rng = np.random.default_rng(0)
    dummies = rng.integers(5, size=N_ROWS) == np.arange(5)[:, None]
    block = passes.Block(
        np.vstack([rng.integers(32, size=(4, N_ROWS)), dummies]).astype(np.uint8),
        rng.gamma(5, 1, N_ROWS),
        rng.integers(2**32, size=N_ROWS, dtype=np.uint32),
        rng.random(N_ROWS) < 0.2,
        np.ones((1, N_ROWS), bool),
        {"fit": passes.FitProgress(np.zeros(N_ROWS), None)},
    )
    objective = histograms.Objective("fit", LOSSES[loss], validated=True)
    seeds = rng.integers(2**32, size=N_TREES, dtype=np.uint32) | 1
    return block, histograms.Stage(
        objective, 0.9, seeds, N_CUTS, np.ones((N_TREES, 9), bool)
    )


@pytest.mark.parametrize("loss", ["squared", "gamma"])
def test_root_histograms_share_aggregation_and_match_per_tree_sample_sums(
    loss, monkeypatch
):
    (block, roots), original_tally, row_counts = (
        make_block_and_root_stage(loss),
        histograms._GradientPairs.tally,
        [],
    )

    def spy_tally(gradient_pairs, bin_indices, n_bins):
        row_counts.append(len(bin_indices))
        return original_tally(gradient_pairs, bin_indices, n_bins)

    monkeypatch.setattr(histograms._GradientPairs, "tally", spy_tally)
    sums = roots.split_sums(block)[:, 0]
    assert sum(row_counts) < N_TREES * N_ROWS

    sample_masks = [
        ~block.validates & (block.lots * seed < 0.9 * 2**32) for seed in roots.draws
    ]
    right_masks = [
        sample_masks[tree] & (block.bins[feature] > threshold)
        for tree, feature, threshold in zip(*roots.candidates())
    ]
    weights = np.array(np.broadcast_arrays(1.0, *roots.objective.derivatives(block)))
    np.testing.assert_allclose(sums, weights @ np.array(sample_masks + right_masks).T)


def test_shared_split_is_evaluated_once_and_its_bitmap_is_not_pickled(monkeypatch):
    (block, roots), original_getitem, columns_read = (
        make_block_and_root_stage("squared"),
        passes.BinColumns.__getitem__,
        [],
    )
    n_bytes = len(pickle.dumps(block))
    ones = np.ones((N_TREES, 1), int)
    stage = roots.deepened(ones * [2], ones * [9], ones > 0)
    stage = stage.deepened(ones * [6, 0], ones * [0, histograms.NO_CUT], ones > [0, 0])
    expected = np.where(block.bins[2] > 9, 2, block.bins[6])
    monkeypatch.setattr(
        passes.BinColumns,
        "__getitem__",
        lambda bins, i: columns_read.append(i) or original_getitem(bins, i),
    )
    scores = stage.advanced(ones * np.arange(4.0), block).scores
    np.testing.assert_array_equal(scores, N_TREES * expected)
    assert sorted(columns_read) == [0, 2, 6] and len(pickle.dumps(block)) == n_bytes
