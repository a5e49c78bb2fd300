"""Gradient histograms over a block of binned rows, used to grow boosted trees."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Hashable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from mealclock.functions.aggregates import DECISION_THRESHOLD
from mealclock.models.bins import BinColumns
from mealclock.models.losses import Loss
from mealclock.models.passes import Block, FitProgress
from mealclock.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Sentinel cut for a node that does not split. No bin exceeds it, so all rows go left.
NO_CUT = 255

# Sums computed over the validation rows after each tree, named after the metrics they average to.
VALIDATION_SUMS = ("mse", "mae", "accuracy")

# Columns share a scan only if there are many rows, and the joint histogram has far fewer cells
# than rows and fits in the CPU cache.
_MIN_JOINT_ROWS = 12_000
_ROWS_PER_JOINT_CELL = 4
_MAX_JOINT_CELLS = 17_000
# If less than this fraction of a block is selected, filter the rows before combining columns.
_FEW_ROWS = 0.2


@dataclass(frozen=True)
class Objective:
    """The loss of the fit ``key`` on a row subset, excluding validation rows if ``validated``."""

    key: str
    loss: Loss
    subset: int = 0
    validated: bool = False

    def learning(self, block: Block) -> np.ndarray:
        """Return a boolean mask of the training rows."""
        is_usable = block.subsets[self.subset] & (block.labels > self.loss.labels_above)
        return is_usable & ~block.validates if self.validated else is_usable

    def validating(self, block: Block) -> np.ndarray:
        """Return a boolean mask of the validation rows."""
        is_labelled = block.subsets[self.subset] & ~np.isnan(block.labels)
        return is_labelled & block.validates & self.validated

    def census(self, block: Block) -> np.ndarray:
        """Return the validation row count, training row count and sum of training labels."""
        labels = block.labels[self.learning(block)]
        return np.array([self.validating(block).sum(), len(labels), labels.sum()])

    def started(self, score: float, block: Block) -> FitProgress:
        """Return the initial progress, with every row at the base ``score``."""
        return FitProgress(
            np.full(len(block.labels), score), np.zeros((0, len(VALIDATION_SUMS)))
        )

    def errors(self, block: Block) -> np.ndarray:
        """Return the ``VALIDATION_SUMS`` after each tree of the last stage."""
        return block.progress[self.key].errors

    def derivatives(self, block: Block) -> tuple[np.ndarray, np.ndarray | float]:
        """Return each row's negative gradient and Hessian at its current score."""
        predictions = self.loss.predict(block.progress[self.key].scores)
        return self.loss.derivatives(block.labels, predictions)


@dataclass(frozen=True)
class Stage:
    """A batch of trees whose structures are grown together, one level per pass.

    Tree ``t`` may split on the features where ``offered[t]`` is true. It trains on the fraction
    ``row_sample`` of the rows whose hashes, multiplied by the odd number ``draws[t]``, are lowest.
    ``features[level]`` and ``cuts[level]`` give the split for each tree and node; bins up to the
    cut go left. For each node in the last of these levels, histograms are built only for the child
    indicated by ``smaller``; its sibling's are derived by subtraction from the parent's.
    """

    objective: Objective
    row_sample: float
    draws: np.ndarray
    n_cuts: np.ndarray
    offered: np.ndarray
    features: tuple[np.ndarray, ...] = ()
    cuts: tuple[np.ndarray, ...] = ()
    smaller: np.ndarray | None = None

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return len(self.offered)

    @property
    def n_leaves(self) -> int:
        """The number of leaves per tree, including unreachable ones."""
        return 2 ** len(self.cuts)

    def deepened(
        self, features: np.ndarray, cuts: np.ndarray, smaller: np.ndarray
    ) -> Stage:
        """Return a copy one level deeper. ``smaller`` is true where the right child is smaller."""
        levels = {"features": (*self.features, features), "cuts": (*self.cuts, cuts)}
        return replace(self, smaller=smaller, **levels)

    def candidates(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each candidate split's tree, feature and cut, in :meth:`split_sums` order."""
        by_tree = [
            np.concatenate(self._features_of(tree)) for tree in range(self.n_trees)
        ]
        feature = np.concatenate(by_tree)
        tree = np.repeat(range(self.n_trees), list(map(len, by_tree)))
        sizes = self.n_cuts[feature]
        cut = np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)
        return np.repeat(tree, sizes), np.repeat(feature, sizes), cut

    def split_sums(self, block: Block) -> np.ndarray:
        """Sum row counts, negative gradients and Hessians for the root or each smaller child.

        The totals for each tree come first, then the sums to the right of each candidate split.
        """
        gradients = _GradientPairs.of(*self.objective.derivatives(block))
        bins = block.bins
        train_mask = self.objective.learning(block)
        n_nodes = max(1, self.n_leaves // 2)
        node_totals = []
        right_sums = []
        tree_columns = [self._columns_of(tree, bins) for tree in range(self.n_trees)]
        full_hists = self._overall(tree_columns, gradients, train_mask)
        for tree, columns in enumerate(tree_columns):
            row_mask = (
                ~self._sampled(block, tree)
                if full_hists
                else self._sampled(block, tree)
            )
            rows, nodes = self._tallied(block, tree, train_mask & row_mask)
            aggregate = gradients.take(rows).tally
            hists = _build_histograms(
                aggregate, columns.values(), rows, nodes, n_nodes, bool(full_hists)
            )
            if full_hists:
                hists = [full_hists[name] - sums for name, sums in zip(columns, hists)]
            node_total, *hists = hists
            node_totals.append(node_total)

            multi_bin, binary = self._features_of(tree)
            right_sums += (
                sums[:, :0:-1].cumsum(axis=1)[:, ::-1]
                for sums in hists[: len(multi_bin)]
            )
            if bundle_hists := hists[len(multi_bin) :]:
                _, bundle = np.unique(bins.place[binary], return_inverse=True)
                offsets = np.cumsum([0, *(sums.shape[1] for sums in bundle_hists)])
                right_sums.append(
                    np.concatenate(bundle_hists, axis=1)[
                        :, offsets[bundle] + bins.code[binary]
                    ]
                )
        return np.concatenate(node_totals + right_sums, axis=1).swapaxes(1, 2).copy()

    def with_siblings(
        self, parent_sums: np.ndarray, child_sums: np.ndarray
    ) -> np.ndarray:
        """Derive the :meth:`split_sums` of all leaves from the parents' and smaller children's."""
        tree_ids = np.append(range(self.n_trees), self.candidates()[0])
        right = np.where(self.smaller[tree_ids].T, child_sums, parent_sums - child_sums)
        return np.stack([parent_sums - right, right], axis=2).reshape(
            3, self.n_leaves, -1
        )

    def leaf_sums(self, block: Block) -> np.ndarray:
        """Sum row counts, negative gradients and Hessians by leaf, for each tree in order.

        Each tree's sums are followed by the Hessian sums shared with each leaf of earlier trees.
        """
        rows = np.flatnonzero(self.objective.learning(block))
        n = self.n_leaves
        gradients = _GradientPairs.of(*self.objective.derivatives(block)).take(rows)
        prev_leaves = []
        sums = []
        for tree in range(self.n_trees):
            leaves = _take_unchecked(self._leaves(block, tree), rows)
            # An extra bucket collects the rows outside this tree's sample.
            is_out_of_bag = ~_take_unchecked(self._sampled(block, tree), rows)
            buckets = np.maximum(leaves, is_out_of_bag * leaves.dtype.type(n))
            sums.append(gradients.tally(buckets, n + 1))
            cross_hessians = _build_histograms(
                gradients.curvatures, prev_leaves, None, buckets, n + 1
            )
            sums += (hessian for (hessian,) in cross_hessians)
            prev_leaves.append(_BoundedIntColumn(leaves, n))
        return np.concatenate(sums)[:, :n]

    def advanced(self, leaf_values: np.ndarray, block: Block) -> FitProgress:
        """Return the fit's progress after adding each tree's ``leaf_values`` to the scores."""
        scores = block.progress[self.objective.key].scores.copy()
        rows = np.flatnonzero(self.objective.validating(block))
        errors = []
        labels = block.labels[rows]
        for tree, values in enumerate(leaf_values):
            scores += values.take(self._leaves(block, tree))
            predictions = self.objective.loss.predict(scores[rows])
            abs_errors = np.abs(predictions - labels)
            n_correct = np.count_nonzero(
                (predictions > DECISION_THRESHOLD) == (labels > 0)
            )
            errors.append([np.sum(abs_errors**2), abs_errors.sum(), n_correct])
        return FitProgress(scores, np.array(errors))

    def _features_of(self, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the multi-bin features and the binary features that the tree may split on."""
        features = np.flatnonzero(self.offered[tree])
        return features[self.n_cuts[features] > 1], features[self.n_cuts[features] == 1]

    def _columns_of(
        self, tree: int, bins: BinColumns
    ) -> dict[Hashable, _BoundedIntColumn]:
        """Return the tree's histogram columns by name: a constant, multi-bin, then binary features.

        Binary features that are bundled into one column share a single histogram.
        """
        (multi_bin, binary), n_codes = self._features_of(tree), bins.n_codes.tolist()
        bundles = np.unique(bins.place[binary]).tolist()
        return {
            "whole": _BoundedIntColumn(np.zeros(bins.columns.shape[1], np.uint8), 1),
            **{
                ("graded", i): _BoundedIntColumn(bins[i], int(self.n_cuts[i]) + 1)
                for i in multi_bin.tolist()
            },
            **{
                ("shared", i): _BoundedIntColumn(bins.columns[i], n_codes[i])
                for i in bundles
            },
        }

    def _overall(
        self,
        tree_columns: Sequence[dict[Hashable, _BoundedIntColumn]],
        gradients: _GradientPairs,
        train_mask: np.ndarray,
    ) -> dict[Hashable, np.ndarray]:
        """Return each column's histogram over all training rows, or ``{}`` if that saves no work.

        Root nodes differ only in their row samples. Given these histograms, each root only needs
        to subtract its few out-of-bag rows.
        """
        if self.cuts or len(rows := np.flatnonzero(train_mask)) < _MIN_JOINT_ROWS:
            return {}
        columns = {
            name: column for by_name in tree_columns for name, column in by_name.items()
        }
        if len(columns) >= (2 * self.row_sample - 1) * sum(map(len, tree_columns)):
            return {}
        roots = np.zeros(len(rows), np.uint8)
        hists = _build_histograms(
            gradients.take(rows).tally, columns.values(), rows, roots, 1
        )
        return dict(zip(columns, hists, strict=True))

    def _tallied(
        self, block: Block, tree: int, row_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the selected rows in the root or smaller children, and their parent node ids."""
        right_masks, leaf_masks = self._routes(block, tree)
        if self.cuts:
            smaller_masks = leaf_masks[
                2 * np.arange(self.n_leaves // 2) + self.smaller[tree]
            ]
            in_smaller = np.unpackbits(
                np.bitwise_or.reduce(smaller_masks), count=len(row_mask)
            )
            row_mask = row_mask & in_smaller.view(bool)
        rows = np.flatnonzero(row_mask)
        return rows, _take_unchecked(
            self._places(right_masks[:-1], len(row_mask)), rows
        )

    def _leaves(self, block: Block, tree: int) -> np.ndarray:
        """Return each row's leaf index in the tree."""
        return self._places(self._routes(block, tree)[0], len(block.labels))

    def _routes(self, block: Block, tree: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return bitmaps of the rows that go right at each level and of the rows in each leaf.

        Combining whole bitmaps once per node is faster than a lookup per row and level.
        """
        right_masks = []
        node_masks = ~block.bins.above(0, NO_CUT)[None]
        for features, cuts in zip(self.features, self.cuts, strict=True):
            parents = node_masks
            node_masks = np.empty((2 * len(node_masks), node_masks.shape[1]), np.uint8)
            left_children = node_masks[::2]
            right_children = node_masks[1::2]
            for node, split in enumerate(
                zip(features[tree].tolist(), cuts[tree].tolist())
            ):
                np.bitwise_and(
                    parents[node], block.bins.above(*split), out=right_children[node]
                )
            np.bitwise_xor(parents, right_children, out=left_children)
            right_masks.append(np.bitwise_or.reduce(right_children))
        return right_masks, node_masks

    def _places(self, right_masks: Sequence[np.ndarray], n_rows: int) -> np.ndarray:
        """Decode the per-level split decisions into a node index for each row."""
        nodes = np.zeros(n_rows, np.min_scalar_type(self.n_leaves))
        for goes_right in right_masks:
            nodes += nodes
            nodes += np.unpackbits(goes_right, count=n_rows)
        return nodes

    def _sampled(self, block: Block, tree: int) -> np.ndarray:
        return block.lots * self.draws[tree] <= int(self.row_sample * (2**32 - 1))


class _BoundedIntColumn(NamedTuple):
    """An integer column whose values are all less than ``width``."""

    values: np.ndarray
    width: int


@dataclass(frozen=True)
class _GradientPairs:
    """Each row's negative gradient and Hessian packed as a complex number, to sum both in one scan.

    If the Hessian is constant, it is stored in ``curvature`` and the imaginary part is 1 instead,
    so that it sums to the row count.
    """

    pairs: np.ndarray
    curvature: float | None

    @classmethod
    def of(
        cls, neg_gradient: np.ndarray, hessian: np.ndarray | float
    ) -> _GradientPairs:
        pairs = np.empty(len(neg_gradient), complex)
        is_per_row = np.ndim(hessian) > 0
        pairs.real, pairs.imag = neg_gradient, hessian if is_per_row else 1
        return cls(pairs, None if is_per_row else hessian)

    def take(self, rows: np.ndarray) -> _GradientPairs:
        return replace(self, pairs=_take_unchecked(self.pairs, rows))

    def tally(self, cells: np.ndarray, n_cells: int) -> np.ndarray:
        """Sum row counts, negative gradients and Hessians by histogram cell."""
        sums = np.zeros(n_cells, complex)
        cells = cells.astype(np.intp)
        np.add.at(sums, cells, self.pairs)
        if self.curvature is None:
            return np.array([np.bincount(cells, None, n_cells), sums.real, sums.imag])
        return np.array([sums.imag, sums.real, self.curvature * sums.imag])

    def curvatures(self, cells: np.ndarray, n_cells: int) -> np.ndarray:
        """Compute only the Hessian sums, the last row of :meth:`tally`."""
        if self.curvature is None:
            return np.bincount(cells, self._varying_curvature, n_cells)[None]
        return self.curvature * np.bincount(cells, None, n_cells)[None]

    @cached_property
    def _varying_curvature(self) -> np.ndarray:
        return self.pairs.imag.copy()


def _build_histograms(
    aggregate: Callable[[np.ndarray, int], np.ndarray],
    columns: Collection[_BoundedIntColumn],
    rows: np.ndarray | None,
    nodes: np.ndarray,
    n_nodes: int,
    ignore_min_rows: bool = False,
) -> list[np.ndarray]:
    """Build a histogram by value and node for each column, over ``rows`` (all rows if ``None``).

    A scan costs the same regardless of the number of cells, so several columns share one, using a
    joint histogram with a cell for each combination of their values. ``ignore_min_rows`` allows
    this even with fewer than ``_MIN_JOINT_ROWS`` rows.
    """
    values, widths, hists = (
        [col.values for col in columns],
        [col.width for col in columns],
        {},
    )
    if rows is not None and len(rows) < _FEW_ROWS * len(values[0]):
        values, rows = [_take_unchecked(col, rows) for col in values], None
    max_cells = min(_MAX_JOINT_CELLS, len(nodes) // _ROWS_PER_JOINT_CELL) // n_nodes
    use_joint_scan = ignore_min_rows or len(nodes) >= _MIN_JOINT_ROWS
    for group in _group_columns_for_scan(widths, max_cells if use_joint_scan else 0):
        n_values = math.prod(widths[index] for index in group)
        cells = values[group[0]].astype(np.min_scalar_type(n_values * n_nodes))
        for index in group[1:]:
            if widths[index] > 1:
                cells *= widths[index]
                cells += values[index]
        cells = cells if rows is None else _take_unchecked(cells, rows)
        if n_nodes > 1:
            cells *= n_nodes
            cells += nodes
        sums = aggregate(cells, n_values * n_nodes)
        for index in group[:-1]:
            sums = sums.reshape(len(sums), widths[index], -1, n_nodes)
            hists[index], sums = np.einsum("svrn->svn", sums), sums.sum(axis=1)
        hists[group[-1]] = sums.reshape(len(sums), -1, n_nodes)
    return [hists[index] for index in range(len(columns))]


def _take_unchecked(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the values at ``rows``, skipping bounds checks for speed. Indices must be in range."""
    return values.take(rows, mode="wrap")


def _group_columns_for_scan(widths: Sequence[int], max_cells: int) -> list[list[int]]:
    """Group columns so that each group has one column or at most ``max_cells`` combinations."""
    groups, sizes = [], []
    for column_index in sorted(
        range(len(widths)), key=widths.__getitem__, reverse=True
    ):
        for group_index, size in enumerate(sizes):
            if size * widths[column_index] <= max_cells:
                groups[group_index].append(column_index)
                sizes[group_index] *= widths[column_index]
                break
        else:
            groups.append([column_index])
            sizes.append(widths[column_index])
    return groups
