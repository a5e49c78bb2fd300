"""Histogram-based, regularized second-order gradient boosting (Chen and Guestrin, KDD 2016).

MLlib's booster lacks gamma loss, leaf regularization, a leaf limit and early stopping patience. It
also does not shrink its first tree, and scans the data once per level of every tree. This
implementation bins features once and trains in *stages* of a few trees:

1. One pass per level aggregates gradients and Hessians per bin for all trees in the stage. Each
   node takes its best split.
2. One more pass aggregates them per leaf and per pair of leaves.
3. These sums are used to prune each tree in turn and compute its regularized, shrunken leaf values,
   accounting for the corrections made by earlier trees.

With ``trees_per_stage=1``, every tree structure is fitted to up-to-date residuals. The default of 5
needs a fifth of the passes, but chooses structures from residuals that are up to four trees stale.
The model depends only on the data and settings, not on cluster size or on which other fits share
its passes (see :mod:`mealclock.models.passes`).
"""

from __future__ import annotations

import math
import random
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealclock.functions.splits import SEED
from mealclock.models.bins import Bins
from mealclock.models.histograms import NO_CUT, VALIDATION_SUMS, Objective, Stage
from mealclock.models.losses import LOSSES, Loss
from mealclock.models.matrix import Examples, NoExamplesError
from mealclock.models.passes import FitSteps, shared_blocks
from mealclock.models.trees import ROOT, Forest, Split, Tree

# Maximum number of leaf pairs whose sums a stage may collect to the driver.
MAX_LEAF_PAIRS = 2_000_000


@dataclass(frozen=True)
class Booster:
    """Hyperparameters for a gradient-boosted model.

    ``loss`` is the name of a built-in loss or a custom ``Loss``. ``row_sample`` and
    ``feature_sample`` are the fractions resampled for each tree. ``l2_penalty`` shrinks the values
    of small leaves towards zero. A split is kept only if it reduces the regularized loss by more
    than ``min_split_gain``; when ``max_leaves`` limits the tree, the best splits are kept.
    """

    loss: str | Loss = "squared"
    n_trees: int = 100
    max_depth: int = 4
    max_leaves: int | None = None
    learning_rate: float = 0.1
    row_sample: float = 0.9
    feature_sample: float = 0.5
    l2_penalty: float = 10.0
    min_split_gain: float = 0.0
    min_leaf_rows: int = 20
    trees_per_stage: int = 5
    seed: int = SEED

    def __post_init__(self) -> None:
        if isinstance(self.loss, str) and self.loss not in LOSSES:
            raise ValueError(
                f"Unknown loss {self.loss!r}; choose from {', '.join(LOSSES)}"
            )
        if not (0 < self.row_sample <= 1 and 0 < self.feature_sample <= 1):
            raise ValueError(
                "row_sample and feature_sample must be above 0 and at most 1"
            )
        if self.trees_per_stage**2 * 4**self.max_depth > MAX_LEAF_PAIRS:
            raise ValueError("Trees this deep need a lower trees_per_stage")

    @property
    def loss_function(self) -> Loss:
        """The ``Loss`` instance, resolved by name if necessary."""
        return LOSSES[self.loss] if isinstance(self.loss, str) else self.loss

    @property
    def classifies(self) -> bool:
        """Whether predictions are probabilities."""
        return self.loss_function.link == "logit"

    def describe(self) -> dict[str, Any]:
        """Return the settings as a JSON-serializable dict."""
        if isinstance(self.loss, str):
            return dict(vars(self))
        return vars(self) | {"loss": {"name": self.loss.name, "link": self.loss.link}}

    def variation(self, trial: int, rng: random.Random) -> Booster:
        """Return these settings for a search's first trial, and a random perturbation otherwise."""
        if trial == 0:
            return self
        depth_limit = int(math.log(MAX_LEAF_PAIRS / self.trees_per_stage**2, 4))
        return replace(
            self,
            max_depth=min(max(1, self.max_depth + rng.choice((-1, 0, 1))), depth_limit),
            learning_rate=round(self.learning_rate * 2 ** rng.uniform(-1, 1), 3),
            feature_sample=round(
                min(1.0, self.feature_sample * 2 ** rng.uniform(-1, 0.5)), 2
            ),
            l2_penalty=round(self.l2_penalty * 10 ** rng.uniform(-1, 1), 1),
        )

    def fit(
        self,
        examples: Examples,
        validation: Column | None = None,
        patience: int | None = None,
    ) -> BoostedTrees:
        """Train a boosted model on the examples.

        Rows matching ``validation``, a predicate on ``order_id``, are held out and only used to
        record the RMSE after each tree. If ``patience`` is set, training stops after that many
        consecutive trees without improvement, and the model is truncated to its best iteration.
        """
        fit = BoosterFit(
            self, examples.bins, validated=validation is not None, patience=patience
        )
        is_held_out = F.lit(False) if validation is None else validation
        with shared_blocks(examples.binned, is_held_out, [F.lit(True)]) as blocks:
            return next(blocks.run([fit])).model()


class BoosterFit:
    """Training state for a booster fitted on one ``subset`` of the shared blocks."""

    def __init__(
        self,
        settings: Booster,
        bins: Bins,
        subset: int = 0,
        validated: bool = False,
        patience: int | None = None,
    ) -> None:
        if settings.loss_function.derivatives is None:
            raise ValueError(
                f"The loss {settings.loss_function.name} lacks its derivatives"
            )
        self.key = uuid.uuid4().hex
        self.is_finished = False
        self._settings = settings
        self._bins = bins
        self._patience = patience
        self._objective = Objective(self.key, settings.loss_function, subset, validated)
        self._n_cuts = np.array([len(thresholds) for thresholds in bins.thresholds])
        self._trees: list[Tree] = []
        self._scores: list[dict[str, float]] = []

    @property
    def n_sums(self) -> int:
        """Estimated peak number of sums requested per block, for splits or for leaf pairs."""
        n_leaves = self._settings.trees_per_stage * 2**self._settings.max_depth
        n_candidates = self._settings.feature_sample * self._n_cuts.sum()
        return int(n_leaves * max(3 * n_candidates / 4, n_leaves / 2))

    def prepare(self) -> FitSteps:
        """Initialize every row's score from the mean label."""
        self._n_validating, n_train, label_sum = yield self._objective.census
        if n_train == 0:
            raise NoExamplesError
        self._base_score = self._objective.loss.score(label_sum / n_train)
        self.update = partial(self._objective.started, self._base_score)

    def next_stage(self) -> list[FitSteps]:
        """Return steps that evaluate the last stage and start growing the next in the same pass."""
        is_complete = len(self._trees) == self._settings.n_trees
        return [self._judge()] if is_complete else [self._judge(), self._grow()]

    def model(self) -> BoostedTrees:
        """Return the fitted model once training has finished."""
        curve, n_best = self._curve(), len(self._trees)
        if self._patience is not None and curve:
            n_best = int(np.argmin(curve)) + 1
        best_trees = self._trees[:n_best]
        discarded = self._trees[n_best:]
        metrics = (
            self._scores[n_best - 1] | {"rmse": curve[n_best - 1]} if curve else {}
        )
        return BoostedTrees(
            self._settings, self._base_score, best_trees, curve, discarded, metrics
        )

    def _curve(self) -> list[float]:
        return [math.sqrt(metrics["mse"]) for metrics in self._scores]

    def _judge(self) -> FitSteps:
        error_sums = yield self._objective.errors
        if self._n_validating:
            means = (error_sums / self._n_validating).tolist()
            self._scores += [
                dict(zip(VALIDATION_SUMS, row, strict=True)) for row in means
            ]
        stop_round = self._patience is not None and _find_early_stopping_round(
            self._curve(), self._patience
        )
        self.is_finished = (
            bool(stop_round) or len(self._trees) == self._settings.n_trees
        )
        if stop_round:
            del self._scores[stop_round:], self._trees[stop_round:]

    def _grow(self) -> FitSteps:
        """Grow the next stage's trees level by level, then fit their leaf values."""
        stage = self._drawn_stage()
        sums = yield stage.split_sums
        if self.is_finished:
            return
        while expanded_stage := self._deepened(stage, sums):
            stage = expanded_stage
            if len(stage.cuts) == self._settings.max_depth:
                break
            sums = stage.with_siblings(sums, (yield stage.split_sums))
        leaf_values = self._fit_stage(stage, (yield stage.leaf_sums))
        self.update = partial(stage.advanced, leaf_values)
        self.is_finished = (
            len(self._trees) == self._settings.n_trees and not self._n_validating
        )

    def _drawn_stage(self) -> Stage:
        """Initialize the next stage, sampling the rows and features for each tree."""
        settings = self._settings
        n_grown = len(self._trees)
        n_trees = min(settings.trees_per_stage, settings.n_trees - n_grown)
        rng = np.random.default_rng([settings.seed, n_grown, 1])
        usable = np.flatnonzero(self._n_cuts)
        masks = np.zeros((n_trees, len(self._n_cuts)), bool)
        for mask in masks:
            mask[
                rng.permutation(usable)[
                    : math.ceil(settings.feature_sample * len(usable))
                ]
            ] = True
        row_seeds = rng.integers(2**32, size=n_trees, dtype=np.uint32) | 1
        return Stage(
            self._objective, settings.row_sample, row_seeds, self._n_cuts, masks
        )

    def _deepened(self, stage: Stage, sums: np.ndarray) -> Stage | None:
        """Add a level using each leaf's best split. Return None if no split has positive gain."""
        tree_ids, features, cuts = stage.candidates()
        parent = sums[..., tree_ids]
        right = sums[..., stage.n_trees :]
        left = parent - right
        has_min_rows = np.minimum(left[0], right[0]) >= max(
            1, self._settings.min_leaf_rows
        )
        gains = self._gain(left, right) * has_min_rows
        if not (self._settings.max_depth and np.any(gains > 0)):
            return None
        indices_by_tree = (
            np.flatnonzero(tree_ids == tree_id) for tree_id in range(stage.n_trees)
        )
        best = np.array(
            [indices[gains[:, indices].argmax(axis=1)] for indices in indices_by_tree]
        )
        selected = np.arange(stage.n_leaves), best
        is_split = gains[selected] > 0
        right_smaller = ~is_split | (right[0][selected] < left[0][selected])
        return stage.deepened(
            features[best], np.where(is_split, cuts[best], NO_CUT), right_smaller
        )

    def _fit_stage(self, stage: Stage, leaf_sums: np.ndarray) -> np.ndarray:
        """Fit and append the stage's trees. Return score deltas by tree and last-level position."""
        deltas = np.zeros((stage.n_trees, stage.n_leaves))
        thresholds = self._bins.thresholds
        for index in range(stage.n_trees):
            candidates = {
                2**level + position: Split(int(feature), thresholds[feature][cut])
                for level, (features, cuts) in enumerate(
                    zip(stage.features, stage.cuts)
                )
                for position, (feature, cut) in enumerate(
                    zip(features[index], cuts[index])
                )
                if cut != NO_CUT
            }
            tree_sums, pair_sums, leaf_sums = np.split(
                leaf_sums, [3, 3 + index * stage.n_leaves]
            )
            n_rows, neg_grad, hessian = tree_sums
            correction = np.sum(pair_sums * deltas[:index].reshape(-1, 1), axis=0)
            tree = self._fit_leaves(
                candidates, np.array([n_rows, neg_grad - correction, hessian])
            )
            deltas[index] = [
                tree.value_at(stage.n_leaves + n) for n in range(stage.n_leaves)
            ]
            self._trees.append(tree)
        return deltas

    def _fit_leaves(self, candidates: dict[int, Split], leaf_sums: np.ndarray) -> Tree:
        """Select candidate splits with sufficient gain, best first, and compute the leaf values."""
        sums = np.hstack([np.zeros_like(leaf_sums), leaf_sums])
        for node in range(leaf_sums.shape[1] - 1, 0, -1):
            sums[:, node] = sums[:, 2 * node] + sums[:, 2 * node + 1]
        gains = self._gain(sums[:, ::2], sums[:, 1::2]).tolist()

        splits, leaves = {}, {ROOT}
        while len(leaves) != self._settings.max_leaves:
            best = max(
                sorted(leaves & candidates.keys()), key=gains.__getitem__, default=None
            )
            if best is None or gains[best] <= self._settings.min_split_gain:
                break
            splits[best] = candidates[best]._replace(
                gain=gains[best], cover=float(sums[0, best])
            )
            leaves = (leaves - {best}) | {2 * best, 2 * best + 1}
        values = (self._settings.learning_rate * self._step(sums)).tolist()
        return Tree(splits, {leaf: values[leaf] for leaf in sorted(leaves)})

    def _step(self, sums: np.ndarray) -> np.ndarray:
        """Compute the regularized Newton step from each node's sums, or 0 for an empty node."""
        n_rows, neg_grad, hessian = sums
        return neg_grad / np.where(
            n_rows > 0, hessian + self._settings.l2_penalty, np.inf
        )

    def _gain(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the split gain: the children's loss reduction minus their parent's."""
        reductions = [
            sums[1] * self._step(sums) / 2 for sums in (left, right, left + right)
        ]
        return reductions[0] + reductions[1] - reductions[2]


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model that scores batch or streaming DataFrames in Arrow batches.

    Three training artifacts are not persisted: the ``validation_rmse`` after each trained tree,
    the trees ``discarded`` by early stopping, and the ``validation_scores``.
    """

    settings: Booster
    base_score: float
    trees: list[Tree]
    validation_rmse: list[float] = field(default_factory=list)
    discarded: list[Tree] = field(default_factory=list)
    validation_scores: dict[str, float] = field(default_factory=dict)

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Return ``df`` with :meth:`prediction` added as ``output_col``."""
        return df.withColumn(output_col, self.prediction())

    def importances(self) -> dict[int, float]:
        """Return the total split gain per feature."""
        gains = Counter()
        for tree in self.trees:
            for split in tree.splits.values():
                gains[split.feature] += split.gain
        return gains

    def prediction(self, features: Column | str = "features") -> Column:
        """Build a column that scores ``features``: seconds, or a probability for classifiers."""
        forest = Forest.of(self.trees)
        loss = self.settings.loss_function
        base_score = self.base_score

        @F.arrow_udf("double")
        def predict_batch(batch: pa.Array) -> pa.Array:
            is_valid = np.asarray(batch.is_valid())
            scores = np.full(len(batch), base_score)
            scores[is_valid] = sum(forest.values(batch.drop_null()), scores[is_valid])
            return pa.array(loss.predict(scores), mask=~is_valid)

        return predict_batch(features)

    def rmse_by_tree(self, df: DataFrame, label_col: str = "duration") -> list[float]:
        """Compute the RMSE on ``df`` after each tree, including discarded trees, in one scan."""
        forest = Forest.of(self.trees + self.discarded)
        loss = self.settings.loss_function
        base_score = self.base_score

        def sum_squared_errors(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for features, labels in (batch.columns for batch in batches):
                scores = base_score + np.cumsum(list(forest.values(features)), axis=0)
                sse = np.sum((loss.predict(scores) - labels.to_numpy()) ** 2, axis=1)
                yield pa.record_batch({"n": [len(labels)], "squares": [sse]})

        rmse_df = (
            df.select("features", label_col)
            .dropna()
            .mapInArrow(sum_squared_errors, "n long, squares array<double>")
            .selectExpr("n", "posexplode(squares) AS (step, squares)")
            .groupBy("step")
            .agg(F.sqrt(F.sum("squares") / F.sum("n")))
        )
        return [rmse for _, rmse in sorted(rmse_df.collect())]

    def to_json(self, folder: str | None = None) -> dict[str, Any]:
        """Return the model as a JSON-serializable dict. Nothing is written to ``folder``."""
        return {
            "settings": self.settings.describe(),
            "base_score": self.base_score,
            "trees": [tree.to_json() for tree in self.trees],
        }

    @classmethod
    def from_json(cls, data: dict[str, Any], folder: str | None = None) -> BoostedTrees:
        """Deserialize a model from the output of :meth:`to_json`."""
        trees = [Tree.from_json(tree) for tree in data["trees"]]
        settings = data["settings"]
        if not isinstance(settings["loss"], str):
            settings = settings | {"loss": Loss(**settings["loss"])}
        return cls(Booster(**settings), data["base_score"], trees)


def fit_boosters(
    examples: Examples,
    validation: Column,
    boosters: Sequence[tuple[Booster, int | None]],
) -> list[BoostedTrees]:
    """Fit ``(settings, patience)`` pairs like :meth:`Booster.fit`, sharing the cache and passes.

    Only boosters with ``patience`` set hold out the ``validation`` rows.
    """
    fits = [
        BoosterFit(
            settings, examples.bins, validated=patience is not None, patience=patience
        )
        for settings, patience in boosters
    ]
    with shared_blocks(examples.binned, validation, [F.lit(True)]) as blocks:
        models = {fit: fit.model() for fit in blocks.run(fits, len(fits))}
    return [models[fit] for fit in fits]


def _find_early_stopping_round(errors: Sequence[float], patience: int) -> int | None:
    """Return the first tree count with no improvement in the last ``patience`` trees, or None."""
    best_index = 0
    for index, error in enumerate(errors):
        if error < errors[best_index]:
            best_index = index
        if index - best_index >= patience:
            return index + 1
    return None
