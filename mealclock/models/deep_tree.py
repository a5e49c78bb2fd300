"""An unpruned regression tree, which has about as many nodes as there are training rows.

The model is too large for a single machine, so it is trained and stored in two parts (Panda,
Herbach, Basu and Bayardo, VLDB 2009). Distributed aggregations grow the top levels, one at a time,
until every region fits in a task. Tasks then grow one subtree per region. Both parts are stored as
DataFrames and depend only on the input rows, not on the size of the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealclock.operators.lookup import Lookup, salted_cogroup
from mealclock.runtime import materialize, rows_per_task, pickle_module_by_value

pickle_module_by_value(__name__)

# Nodes with more distinct points than this use binned thresholds instead of an exact split search.
REGION_POINTS = 50_000

_TOP_LEVEL_BINS = 256
# Where possible, top-level splits leave at least this fraction of points per side, to limit depth.
_MIN_FRACTION = 0.1

# An internal node's children are ``left`` and ``left + 1``; a leaf's ``left`` is 0.
_SUBTREE_SCHEMA = (
    "region long, node long, feature long, threshold double, left long, value double"
)


@dataclass(frozen=True)
class DeepTree:
    """A squared-error tree whose leaves predict the mean label of their training rows.

    ``crown`` holds the top levels, each a lookup from region to split feature and threshold.
    ``branches`` holds the nodes of each region's subtree.
    """

    crown: list[Lookup]
    branches: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, label: str = "duration", region_points: int = REGION_POINTS
    ) -> DeepTree:
        """Fit ``label`` on ``features``, merging duplicate feature vectors into weighted points."""
        points = materialize(
            df.groupBy("features")
            .agg(F.count("*").alias("weight"), F.avg(label).alias("label"))
            .withColumn("region", F.lit(0).cast("long"))
        )
        top_levels = []
        while (oversized := _find_oversized_regions(points, region_points)).n_rows:
            splits = _find_region_splits(
                oversized.attach(points, "left_semi", spread_by="features")
            )
            top_levels.append(Lookup(splits, ["region"]))
            points = materialize(
                _route_to_child_regions(points, top_levels[-1], spread_by="features")
            )
        subtrees = points.groupBy("region").applyInArrow(_grow_subtree, _SUBTREE_SCHEMA)
        return cls(top_levels, materialize(subtrees))

    def with_region(self, df: DataFrame) -> DataFrame:
        """Add a ``region`` column to rows with ``order_id`` and ``features``."""
        df = df.withColumn("region", F.lit(0).cast("long"))
        for level in self.crown:
            df = _route_to_child_regions(df, level, spread_by="order_id")
        return df

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with ``order_id`` and ``features``; NULL for an empty tree."""
        if self.branches.isEmpty():
            return df.withColumn("prediction", F.lit(None).cast("double"))
        columns = df.columns

        def predict(rows: pa.Table, subtree: pa.Table) -> pa.Table:
            return rows.select(columns).append_column(
                "prediction", _predict_subtree(rows, subtree)
            )

        return salted_cogroup(
            self.with_region(df),
            self.branches,
            ["region"],
            predict,
            f"{df.schema.toDDL()}, prediction double",
            shift_size=rows_per_task(df.sparkSession),
        )


def _find_oversized_regions(points: DataFrame, region_points: int) -> Lookup:
    sizes = points.groupBy("region").count()
    return Lookup(sizes.where(F.col("count") > region_points), ["region"])


def _find_region_splits(points: DataFrame) -> DataFrame:
    """Find each region's best split on equal-width bins, or the most balanced if none has gain.

    Points are distinct, so a split always exists. Labels are summed as decimals so that the result
    does not depend on summation order.
    """
    keys = ["region", "feature"]
    exploded = points.selectExpr(
        "region",
        "weight",
        "weight * CAST(label AS decimal(24, 6)) AS total",
        "hash(features) AS point",
        "posexplode(features) AS (feature, value)",
    )
    ranges = exploded.groupBy(keys).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    aggs = {"n": F.count("*"), "weight": F.sum("weight"), "total": F.sum("total")}
    feature_window = Window.partitionBy(keys)
    running_window = feature_window.orderBy("top")
    candidates = (
        Lookup(ranges.where("low < high"), keys)
        .attach(exploded, spread_by="point")
        .groupBy(*keys, F.width_bucket("value", "low", "high", _TOP_LEVEL_BINS))
        .agg(
            F.max("value").alias("top"),
            *(agg.alias(name) for name, agg in aggs.items()),
        )
        .select(
            *keys,
            "top",
            *(
                F.sum(name).over(feature_window).cast("double").alias(name)
                for name in aggs
            ),
            *(
                F.sum(name).over(running_window).cast("double").alias(f"left_{name}")
                for name in aggs
            ),
        )
        .where("left_n < n")
    )
    balance = F.expr("least(left_n, n - left_n) / n")
    gain = F.expr("pow(left_total - left_weight * total / weight, 2)")
    gain /= F.expr("left_weight * (weight - left_weight)")
    sort_key = F.struct(
        F.when(balance >= _MIN_FRACTION, F.round(gain, 9)), balance, "feature", "top"
    )
    best_split = F.max_by(
        F.struct("feature", F.col("top").alias("threshold")), sort_key
    )
    return candidates.groupBy("region").agg(best_split.alias("_split"))


def _route_to_child_regions(df: DataFrame, splits: Lookup, spread_by: str) -> DataFrame:
    goes_right = F.expr("features[_split.feature] > _split.threshold")
    child_region = F.when(F.isnotnull("_split"), F.xxhash64("region", goes_right))
    joined = splits.attach(df, "left", spread_by=spread_by)
    return joined.withColumn("region", F.coalesce(child_region, "region")).select(
        df.columns
    )


def _grow_subtree(points: pa.Table) -> pa.Table:
    """Split the distinct points of one region, level by level, until each leaf has one label."""
    x, y, weights = (
        _to_feature_matrix(points),
        points["label"].to_numpy(),
        points["weight"].to_numpy(),
    )
    # Sort so that tie-breaking and rounding do not depend on input order.
    order = np.lexsort(x.T)
    x, y, weights = x[order], y[order], weights[order]
    ranks = x.argsort(axis=0, stable=True).argsort(axis=0)
    # Each point's node index within the current level.
    node = np.zeros(len(x), dtype=int)
    levels, n_nodes = [], 0
    while len(node):
        value = np.bincount(node, weights * y) / np.bincount(node, weights)
        reference_label = np.empty(len(value))
        reference_label[node] = y
        should_split = np.bincount(node, y != reference_label[node]) > 0
        feature, threshold = _find_best_splits(x, ranks, y - value[node], weights, node)
        left_child = 2 * (should_split.cumsum() - 1)
        n_nodes += len(value)
        levels.append(
            (feature, threshold, np.where(should_split, n_nodes + left_child, 0), value)
        )

        child = left_child[node] + (
            x[np.arange(len(x)), feature[node]] > threshold[node]
        )
        is_active = should_split[node]
        node, x, ranks, y, weights = (
            array[is_active] for array in (child, x, ranks, y, weights)
        )
    region = np.full(n_nodes, points["region"][0].as_py())
    columns = [
        region,
        np.arange(n_nodes),
        *map(np.concatenate, zip(*levels, strict=True)),
    ]
    return pa.table(
        columns, names=["region", "node", "feature", "threshold", "left", "value"]
    )


def _find_best_splits(
    x: np.ndarray,
    ranks: np.ndarray,
    residuals: np.ndarray,
    weights: np.ndarray,
    node: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold that most reduce the squared error of each node.

    Each column is sorted by node and then by value, so one cumulative sum evaluates all thresholds.
    """
    order = (node[:, None] * (ranks.max() + 1) + ranks).argsort(axis=0)
    sorted_nodes = node[order[:, 0]]
    node_weights = np.bincount(node, weights)
    sorted_x = np.take_along_axis(x, order, axis=0)
    next_x = np.roll(sorted_x, -1, axis=0)
    w_right = node_weights.cumsum()[sorted_nodes, None] - weights[order].cumsum(axis=0)
    w_left = node_weights[sorted_nodes, None] - w_right
    # A node's weighted residuals sum to zero, so the cumulative sum resets at each node boundary.
    left_sum = (residuals * weights)[order].cumsum(axis=0)
    gains = np.where(
        (sorted_x < next_x) & (w_right > 0),
        left_sum**2 / (w_left * w_right.clip(min=1)),
        -1,
    )

    row_gains = gains.max(axis=1)
    node_ids = np.arange(len(node_weights))
    best_gains = np.maximum.reduceat(row_gains, sorted_nodes.searchsorted(node_ids))
    best_rows = np.flatnonzero(row_gains == best_gains[sorted_nodes])
    row = best_rows[sorted_nodes[best_rows].searchsorted(node_ids)]
    feature = gains[row].argmax(axis=1)
    low = sorted_x[row, feature]
    high = next_x[row, feature]
    midpoint = low / 2 + high / 2
    return feature, np.where(midpoint < high, midpoint, low)


def _predict_subtree(rows: pa.Table, subtree: pa.Table) -> pa.Array:
    subtree = subtree.sort_by("node")
    feature, threshold, left, value = (
        subtree[name].to_numpy() for name in ("feature", "threshold", "left", "value")
    )
    x = _to_feature_matrix(rows)
    node = np.zeros(rows.num_rows, dtype=int)
    while (active_rows := np.flatnonzero(left[node])).size:
        current = node[active_rows]
        node[active_rows] = left[current] + (
            x[active_rows, feature[current]] > threshold[current]
        )
    return pa.array(value[node])


def _to_feature_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["features"].combine_chunks().flatten().to_numpy()
    return values.reshape(rows.num_rows, -1) if rows.num_rows else values
