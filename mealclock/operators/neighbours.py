"""The task-local step of density-based clustering: neighbour search in a tile of bounded size.

Results are edges ``(site, other, weight, delegate)`` rather than all neighbouring pairs. A point
with fewer than ``min_points`` neighbours emits an edge to each, with that neighbour's weight and
representative (``delegate``). Any other point must be a core point: it emits one edge per adjacent
component of core points, with the weight ``min_points``. Core points connected in their first tile
share a ``root`` as their representative. Dense regions, where the number of pairs is quadratic,
therefore produce few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa

from mealclock.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

EDGE_SCHEMA = "site long, other long, weight long, delegate long"

# Squared distance added by a category mismatch: two one-hot columns each differ by 1.
MISMATCH_PENALTY = 2.0

N_PIVOTS = 64

# Distances are computed in chunks that fit in the CPU cache.
_CHUNK_CELLS = 1 << 17
# Number of candidates a point is compared with in the first round; doubles every round.
_INITIAL_COMPARISONS = 64
# Each chunk gathers its columns again, so it needs this many rows to amortise the cost.
_MIN_CHUNK_ROWS = 32
# Relative tolerance for distances, well above floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9

_add_counts = partial(np.add, dtype=np.uint16)


@dataclass(frozen=True)
class Neighbourhood:
    """Neighbour search within the squared distance ``reach`` over ``axes`` and ``codes``.

    A tile's own ``reach`` column may narrow the search to the pairs that no other block covers.
    """

    axes: tuple[str, ...]
    codes: tuple[str, ...]
    reach: float
    min_points: int

    def with_roots(self, tile: pa.Table) -> pa.Table:
        """Add ``root`` (lowest connected core ID) for core points and ``contacts`` for the rest."""
        tile = tile.sort_by("site")
        point_ids = tile["site"].to_numpy()
        weights = tile["weight"].to_numpy()
        adjacency = _LazyAdjacency(self, tile, tile)
        is_core, src, dst = adjacency.sparse_neighbours(np.arange(len(point_ids)))
        roots = adjacency.linked(point_ids, is_core)
        edges = pa.StructArray.from_arrays(
            [point_ids[dst], weights[dst], roots[dst]], ["other", "weight", "delegate"]
        )
        offsets = src.searchsorted(np.arange(len(point_ids) + 1)).astype(np.int32)
        labelled_tile = tile.append_column("root", pa.array(roots, mask=~is_core))
        return labelled_tile.append_column(
            "contacts", pa.ListArray.from_arrays(offsets, edges)
        )

    def contacts_of(self, tile: pa.Table) -> pa.Table:
        """Return the edges from :meth:`with_roots`, plus a self-loop marking each root as core."""
        edge_lists = tile["contacts"].combine_chunks()
        roots = np.unique(tile["root"].drop_null())
        src_ids = tile["site"].take(edge_lists.value_parent_indices())
        edges = tuple(
            column.to_numpy() for column in (src_ids, *edge_lists.flatten().flatten())
        )
        return _build_edge_table(
            [edges, (roots, roots, np.full(len(roots), self.min_points), roots)]
        )

    def within_tile(self, tile: pa.Table) -> pa.Table:
        """Return the edges within one tile, where known core points have a non-null ``root``."""
        tile = tile.sort_by("site")
        point_ids = tile["site"].to_numpy()
        weights = tile["weight"].to_numpy()
        adjacency = _LazyAdjacency(self, tile, tile)
        representatives = get_representatives(tile)
        is_core, src, dst = adjacency.sparse_neighbours(
            np.flatnonzero(tile["root"].is_null())
        )
        core_ids, first_idx = np.unique(representatives[is_core], return_index=True)
        roots = adjacency.linked(representatives, is_core)[is_core][first_idx]
        return _build_edge_table(
            [
                (point_ids[src], point_ids[dst], weights[dst], representatives[dst]),
                (core_ids, roots, np.full(len(core_ids), self.min_points), roots),
            ]
        )

    def across_tiles(self, queries: pa.Table, targets: pa.Table) -> pa.Table:
        """Return the edges from ``queries`` to ``targets``, which are labelled by ``component``."""
        if not (queries.num_rows and targets.num_rows):
            return _build_edge_table([])
        query_ids = get_representatives(queries)
        is_core = np.asarray(queries["root"].is_valid())
        target_ids, weights, components = (
            targets[n].to_numpy() for n in ("site", "weight", "component")
        )
        _, first_idx, component_idx = np.unique(
            components, return_index=True, return_inverse=True
        )
        adjacency = _LazyAdjacency(self, queries, targets)
        n_targets = targets.num_rows
        edges = []
        for query_idx, target_idx, adjacent in adjacency.slabs(
            np.arange(len(query_ids)), slice(None)
        ):
            rows, columns = np.divmod(np.flatnonzero(adjacent), len(target_idx))
            dst = target_idx[columns]
            is_dense = is_core[query_idx] | (
                np.bincount(rows, minlength=len(adjacent)) >= self.min_points
            )
            collapsed_dst = np.where(is_dense[rows], first_idx[component_idx[dst]], dst)
            rows, dst = np.divmod(
                np.unique(rows * n_targets + collapsed_dst), n_targets
            )
            dst_ids = np.where(is_dense[rows], components[dst], target_ids[dst])
            edge_weights = np.where(is_dense[rows], self.min_points, weights[dst])
            edges.append(
                (query_ids[query_idx[rows]], dst_ids, edge_weights, components[dst])
            )
        return _build_edge_table(edges)

    def cells(self, points: pa.Table) -> pa.Table:
        """Cover the points with a few cells, each a ball around a pivot clipped to a bounding box.

        Pivots are chosen by farthest-first traversal (Gonzalez, 1985). Outliers, which stretch a
        tile's bounding box over mostly empty space, therefore get their own cells.
        """
        names = (*self.axes, *self.codes)
        coords = np.array(
            [column.to_numpy() for column in points.sort_by("site").select(names)]
        )
        x = coords[: len(self.axes)]
        min_sq_dist = np.full(x.shape[1], np.inf)
        cell_ids = np.zeros(x.shape[1], int)
        pivots = []
        pivot = np.square(x - x.mean(axis=1, keepdims=True)).sum(axis=0).argmin()
        while len(pivots) < N_PIVOTS and min_sq_dist[pivot] > 0:
            sq_dist = np.square(x - x[:, pivot, None]).sum(axis=0)
            cell_ids[sq_dist < min_sq_dist], min_sq_dist = len(pivots), np.minimum(
                min_sq_dist, sq_dist
            )
            pivots.append(pivot)
            pivot = min_sq_dist.argmax()
        order = cell_ids.argsort()
        offsets = cell_ids[order].searchsorted(range(len(pivots)))
        lows, highs = (
            f.reduceat(coords[:, order], offsets, 1) for f in (np.minimum, np.maximum)
        )
        radii = np.sqrt(np.maximum.reduceat(min_sq_dist[order], offsets))
        return pa.table([radii, *x[:, pivots], *lows, *highs], self.cell_columns)

    @property
    def cell_columns(self) -> list[str]:
        """The output column names of :meth:`cells`. All columns are doubles."""
        bounds = (
            f"{bound}_{n}"
            for bound in ("low", "high")
            for n in (*self.axes, *self.codes)
        )
        return ["radius", *(f"pivot_{axis}" for axis in self.axes), *bounds]


class _LazyAdjacency:
    """Adjacency matrix between ``left`` and ``right`` points, computed on demand."""

    def __init__(self, space: Neighbourhood, left: pa.Table, right: pa.Table) -> None:
        x, y = (
            np.array([side[axis].to_numpy() for axis in space.axes])
            for side in (left, right)
        )
        # Append the squared norms so that one matrix product gives the squared distances.
        self._rows = np.vstack(
            [-2 * x, (x * x).sum(axis=0), np.ones(x.shape[1])]
        ).T.copy()
        self._columns = np.vstack(
            [y, np.ones(y.shape[1]), (y * y).sum(axis=0)]
        ).T.copy()
        self._points = y
        centroid = y.mean(axis=1, keepdims=True)
        self._row_radii, self._column_radii = (
            np.linalg.norm(z - centroid, axis=0) for z in (x, y)
        )
        codes = [
            (left[code].to_numpy(), right[code].to_numpy()) for code in space.codes
        ]
        spans = [
            int(max(map(np.max, pair))) - int(min(map(np.min, pair))) for pair in codes
        ]
        # Codes stay distinct in any dtype that holds their span, and narrow dtypes compare faster.
        self._codes = [
            [side.astype(np.min_scalar_type(span)) for side in pair]
            for pair, span in zip(codes, spans, strict=True)
            if span
        ]
        self._space = space
        self._reach = right["reach"][0].as_py()

    def slabs(
        self, rows: np.ndarray, column_slice: slice
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row indices, candidate columns and adjacency mask for each chunk of ``rows``.

        By the triangle inequality, neighbours are a similar distance from the tile's centroid.
        This lets outliers, which take longest to search, skip the dense region around it.
        """
        radius = np.sqrt(self._reach)
        columns = np.arange(len(self._columns))[column_slice]
        columns = columns[self._column_radii[column_slice].argsort()]
        radii = self._column_radii[columns]
        chunk_size = _CHUNK_CELLS // len(columns)
        rows = rows[self._row_radii[rows].argsort()]
        chunk_size = max(_MIN_CHUNK_ROWS, chunk_size)
        for start in range(0, len(rows), chunk_size):
            chunk = rows[start : start + chunk_size]
            min_radius = self._row_radii[chunk[0]]
            max_radius = self._row_radii[chunk[-1]]
            first = radii.searchsorted(
                min_radius * (1 - _ROUNDING_TOLERANCE) - radius, "left"
            )
            last = radii.searchsorted(
                (max_radius + radius) * (1 + _ROUNDING_TOLERANCE), "right"
            )
            if first < last:
                yield chunk, columns[first:last], self._near(chunk, columns[first:last])

    def sparse_neighbours(
        self, pending: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a tile's core mask and its (non-core point, neighbour) indices, sorted by point.

        Only ``pending`` points are searched, and each search stops at ``min_points`` neighbours.
        """
        is_core = np.ones(len(self._rows), bool)
        counts = np.zeros(len(self._rows), np.intp)
        start = 0
        pair_chunks = [np.empty((2, 0), np.intp)]
        while len(pending) and start < len(is_core):
            end = 2 * start + _INITIAL_COMPARISONS
            for rows, candidates, adjacent in self.slabs(pending, slice(start, end)):
                counts[rows] += np.bitwise_count(np.packbits(adjacent, axis=1)).sum(
                    1, np.intp
                )
                is_pending = counts[rows] < self._space.min_points
                row, column = np.divmod(
                    np.flatnonzero(adjacent[is_pending]), adjacent.shape[1]
                )
                pair_chunks.append((rows[is_pending][row], candidates[column]))
            pending = pending[counts[pending] < self._space.min_points]
            start = end
        is_core[pending] = False
        pairs = np.concatenate(pair_chunks, axis=1)
        pairs = pairs[:, ~is_core[pairs[0]]]
        return is_core, *pairs[:, pairs[0].argsort(kind="stable")]

    def linked(self, ids: np.ndarray, is_core: np.ndarray) -> np.ndarray:
        """Label each core point in a tile with the lowest ID in its connected component.

        Non-core points keep their own ID. Core points that share an ID are already connected, and
        each core point is compared only with unvisited ones.
        """
        unique_ids, groups = np.unique(ids, return_inverse=True)
        roots = np.arange(len(unique_ids))
        unvisited = np.flatnonzero(is_core)
        while len(unvisited):
            root = groups[unvisited].min()
            while (is_reached := roots[groups[unvisited]] == root).any():
                frontier = unvisited[is_reached]
                unvisited = unvisited[~is_reached]
                candidates = self._around(frontier, unvisited)
                while len(frontier) and len(candidates):
                    chunk_size = max(
                        _INITIAL_COMPARISONS, _CHUNK_CELLS // len(candidates)
                    )
                    is_neighbour = self._near(frontier[:chunk_size], candidates).any(
                        axis=0
                    )
                    roots[groups[candidates[is_neighbour]]] = root
                    frontier = frontier[chunk_size:]
                    candidates = candidates[roots[groups[candidates]] != root]
        return unique_ids[roots[groups]]

    def _around(self, frontier: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Prune ``candidates`` by distance to the bounding box of ``frontier``, if it is large."""
        if len(frontier) < _INITIAL_COMPARISONS:
            return candidates
        box, x = (
            self._points.take(indices, axis=1) for indices in (frontier, candidates)
        )
        deltas = x - x.clip(
            box.min(axis=1, keepdims=True), box.max(axis=1, keepdims=True)
        )
        return candidates[np.square(deltas).sum(axis=0) <= self._reach]

    def _near(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        sq_dist = self._rows.take(rows, axis=0) @ self._columns.take(columns, axis=0).T
        adjacent = sq_dist <= self._reach
        for n_mismatches in range(1, len(self._codes) + 1):
            if (
                threshold := self._space.reach - MISMATCH_PENALTY * n_mismatches
            ) < self._reach:
                differing = (
                    left[rows, None] != right[columns] for left, right in self._codes
                )
                n_differing = reduce(
                    _add_counts, (mask.view(np.uint8) for mask in differing)
                )
                adjacent &= (n_differing < n_mismatches) | (sq_dist <= threshold)
        return adjacent


def get_representatives(points: pa.Table) -> np.ndarray:
    """Return each point's ``root``, falling back to its own ID."""
    return points["root"].fill_null(points["site"]).to_numpy()


def _build_edge_table(chunks: list[tuple[np.ndarray, ...]]) -> pa.Table:
    columns = np.concatenate([np.empty((4, 0), np.int64), *chunks], axis=1)
    return pa.table(list(columns), names=["site", "other", "weight", "delegate"])
