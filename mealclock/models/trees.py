"""Shallow decision trees, as plain data and as arrays for vectorised scoring.

Nodes use binary heap numbering: the root is 1, and node ``n`` routes a row to ``2n`` if its
feature is at most the threshold, otherwise to ``2n + 1``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from mealclock.functions.numbers import double_sql
from mealclock.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

ROOT = 1

# Score rows against all trees in small chunks, so their features stay in the CPU cache.
_CELLS_PER_CHUNK = 16_384


class Split(NamedTuple):
    """A split on one feature, with its loss reduction (gain) and training row count (cover)."""

    feature: int
    threshold: float
    gain: float = 0.0
    cover: float = 0.0


@dataclass(frozen=True)
class Tree:
    """A decision tree's splits and leaf values, both keyed by node id."""

    splits: dict[int, Split]
    leaves: dict[int, float]

    def leaf_sql(self, node: int = ROOT) -> str:
        """Build SQL that maps the ``features`` array to a leaf id, starting from ``node``."""
        if node in self.leaves:
            return str(node)
        split = self.splits[node]
        return (
            f"CASE WHEN features[{split.feature}] <= {double_sql(split.threshold)} "
            f"THEN {self.leaf_sql(2 * node)} ELSE {self.leaf_sql(2 * node + 1)} END"
        )

    def value_at(self, node: int) -> float:
        """Return the value of the leaf that is ``node`` or one of its ancestors."""
        return next(
            self.leaves[ancestor]
            for ancestor in path_to_root(node)
            if ancestor in self.leaves
        )

    def to_json(self) -> dict[str, Any]:
        """Convert the tree to a JSON-serialisable dict."""
        return {
            "splits": list(self.splits.items()),
            "leaves": list(self.leaves.items()),
        }

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> Tree:
        """Deserialise a tree from the output of :meth:`to_json`."""
        return cls(
            {node: Split(*split) for node, split in data["splits"]},
            dict(data["leaves"]),
        )


class Forest(NamedTuple):
    """Trees padded to equal depth, as arrays of split features, thresholds and leaf values.

    Planning one SQL expression for hundreds of trees takes longer than scoring with these arrays.
    """

    features: np.ndarray
    thresholds: np.ndarray
    lowest_values: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[Tree]) -> Forest:
        """Build a forest, padding shallow leaves so that all their descendants share their value."""
        width = 2 ** max(
            (max(tree.leaves).bit_length() - 1 for tree in trees), default=0
        )
        features, thresholds, values = np.zeros((3, len(trees), width))
        for index, tree in enumerate(trees):
            values[index] = [tree.value_at(node) for node in range(width, 2 * width)]
            for node, split in tree.splits.items():
                features[index, node], thresholds[index, node] = (
                    split.feature,
                    split.threshold,
                )
        return cls(features.astype(np.intp), thresholds, values)

    def values(self, rows: pa.ListArray) -> Iterator[np.ndarray]:
        """Score the feature rows, returning one array of leaf values per tree."""
        flat_values = rows.flatten().to_numpy()
        width = self.features.shape[1]
        row_offsets = (
            rows.offsets.to_numpy()[:-1].astype(np.intp) - rows.offsets[0].as_py()
        )
        # Index nodes globally, so that one vectorised step advances every tree.
        tree_offsets = width * np.arange(len(self.features))[:, None]
        right_children = tree_offsets + 2 * np.arange(width) % width + 1
        predictions = np.empty((len(tree_offsets), len(rows)))
        chunk_size = max(1, _CELLS_PER_CHUNK // max(1, len(tree_offsets)))
        for start in range(0, len(rows), chunk_size):
            offsets = row_offsets[start : start + chunk_size]
            nodes = tree_offsets + ROOT % width
            for _ in range(width.bit_length() - 1):
                feature_values = flat_values.take(offsets + self.features.take(nodes))
                nodes = right_children.take(nodes) - (
                    feature_values <= self.thresholds.take(nodes)
                )
            predictions[:, start : start + chunk_size] = self.lowest_values.take(nodes)
        return iter(predictions)


def path_to_root(node: int) -> list[int]:
    """Return ``node`` followed by its ancestors up to the root."""
    return [node >> steps for steps in range(node.bit_length())]
