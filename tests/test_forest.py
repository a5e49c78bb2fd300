"""Tests for vectorized forest scoring."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from mealclock.models.trees import ROOT, Forest, Split, Tree


def traverse_tree(tree, row):
    node = ROOT
    while split := tree.splits.get(node):
        node = 2 * node + (not row[split.feature] <= split.threshold)
    return tree.leaves[node]


def test_scoring_is_vectorized_across_trees_and_matches_per_tree_traversal():
    rng, take_calls = np.random.default_rng(0), []
    shapes = [((), (1,)), ((1,), (2, 3)), ((1, 3, 6), (2, 7, 12, 13))] * 30
    trees = [
        Tree(
            {node: Split(rng.integers(4), rng.normal()) for node in internal_nodes},
            {node: rng.normal() for node in leaves},
        )
        for internal_nodes, leaves in shapes
    ]
    x = np.where(rng.random((400, 4)) < 0.1, np.nan, rng.normal(size=(400, 4)))

    class SpyArray(np.ndarray):
        def take(self, indices):
            take_calls.append(1)
            return np.asarray(self).take(indices)

    forest = Forest.of(trees)
    rows = pa.array(x.tolist())[7:]
    actual = list(forest._replace(features=forest.features.view(SpyArray)).values(rows))
    np.testing.assert_array_equal(
        actual, [[traverse_tree(tree, row) for row in x[7:]] for tree in trees]
    )
    assert len(take_calls) < len(trees)


def test_scores_empty_forest_and_single_leaf_trees():
    rows = pa.array([[1.0], [2.0]])
    assert list(Forest.of([]).values(rows)) == []
    leaf_only_forest = Forest.of([Tree({}, {ROOT: 3.0}), Tree({}, {ROOT: 4.0})])
    np.testing.assert_array_equal(list(leaf_only_forest.values(rows)), [[3, 3], [4, 4]])
