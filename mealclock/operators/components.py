"""Connected components of a graph given as an edge list.

The graph is contracted until it fits in one task. Each iteration merges every node into the leader
of its neighbourhood. With random leaders, the expected number of iterations is logarithmic for any
graph, including long chains (Bögeholz, Brand and Todor, ICDE 2020).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealclock.operators.lookup import Lookup
from mealclock.runtime import (
    materialize_with_metrics,
    packed,
    rows_per_task,
    pickle_module_by_value,
    store_columns,
)

pickle_module_by_value(__name__)

# An edge is only two numbers, so this many fit in the memory of one order row.
_EDGES_PER_ROW = 5


def connected_components(edges: DataFrame, *, python_workers: bool = True) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the smallest node id in its ``component``.

    If ``python_workers`` is false, skip the final in-memory step and contract until no edge remains.
    """
    max_edges = (
        _EDGES_PER_ROW * rows_per_task(edges.sparkSession) if python_workers else 0
    )
    edges, (n_edges,) = materialize_with_metrics(edges.select("a", "b"), "count(*)")
    contractions: list[Lookup] = []
    while n_edges > max_edges:
        edges = packed(edges, n_edges)
        contractions.append(Lookup(_select_leaders(edges, len(contractions)), ["node"]))
        edges, (n_edges,) = materialize_with_metrics(
            _contract_edges(edges, contractions[-1]), "count(*)"
        )

    labels = packed(edges, n_edges).toDF("node", "component")
    if python_workers:
        labels = edges.groupBy().applyInArrow(
            _components_in_memory, "node long, component long"
        )
    for leaders in reversed(contractions):
        leader_labels = Lookup(labels.withColumnRenamed("node", "leader"), ["leader"])
        members = packed(leaders.table, leaders.n_rows)
        labels = leader_labels.attach(members, "left", spread_by="node").select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return _relabel_by_min_node(labels) if len(contractions) > 1 else labels


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Select a leader for each node from the node itself and its neighbours.

    The first iteration picks the smallest id, which contracts star graphs in one pass and preserves
    each component's smallest node. Later iterations pick pseudo-randomly.
    """
    pairs = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)")
    priority = (
        F.xxhash64("candidate", F.lit(iteration)) if iteration else F.col("candidate")
    )
    return pairs.groupBy("node").agg(F.min_by("candidate", priority).alias("leader"))


def _contract_edges(edges: DataFrame, leaders: Lookup) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""

    def relabel_endpoint(df: DataFrame, endpoint_col: str, other_col: str) -> DataFrame:
        joined = leaders.attach(
            df.withColumnRenamed(endpoint_col, "node"), spread_by=other_col
        )
        return joined.select(F.col("leader").alias(endpoint_col), other_col)

    partly_contracted = store_columns(
        relabel_endpoint(edges, "a", "b").distinct(), "edges"
    )
    contracted = relabel_endpoint(partly_contracted, "b", "a").where("a != b")
    return contracted.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    labels = store_columns(labels, "components")
    min_ids = Lookup(
        labels.groupBy("component").agg(F.min("node").alias("smallest")), ["component"]
    )
    return min_ids.attach(labels, spread_by="node").selectExpr(
        "node", "smallest AS component"
    )


def _components_in_memory(edges: pa.Table) -> pa.Table:
    """Run union-find, repeatedly linking roots to their smallest neighbour and compressing paths."""
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while np.any(root[endpoints[0]] != root[endpoints[1]]):
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while np.any(root != root[root]):
            root = root[root]
    return pa.table({"node": nodes, "component": nodes[root]})
