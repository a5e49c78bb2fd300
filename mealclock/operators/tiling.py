"""Partition points into tiles of bounded size, and find the tiles within a point's search range.

A tile is identified by its path, ``<block>/<child>/<child>...``. Blocks are defined by categorical
blocking keys; children come from splitting an oversized tile at the mean of its highest-variance
axes. As in range partitioning, the split boundaries are learned from a sample and then sent to
every task, so a point is assigned to its tile in one pass regardless of the tile's depth.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from mealclock.operators.lookup import Lookup
from mealclock.operators.neighbours import MISMATCH_PENALTY, Neighbourhood
from mealclock.operators.parcels import (
    pack_points,
    decompress_table,
    iter_point_batches,
    unpack_points,
)
from mealclock.runtime import break_codegen_stage, pickle_module_by_value, store_columns

pickle_module_by_value(__name__)

PARCELS = "tile string, is_piece boolean, sites binary"

# A tile is split on at most this many axes at once, so it has at most 16 children.
_MAX_CUTS = 4
_N_CHILDREN = 2**_MAX_CUTS
# Minimum sampled points per full tile, enough to estimate its size to within about 6 percent.
_SAMPLED_PER_TILE = 256
# Expected size of an overview (a sample of a split tile), as a fraction of the tile size.
_OVERVIEW_SHARE = 0.25
# Relative tolerance for distances, well above any floating-point rounding error.
_ROUNDING = 1e-12


class _TileSegments(NamedTuple):
    """Row indices grouped into one segment per tile, with each segment's start offset and tile."""

    rows: np.ndarray
    starts: np.ndarray
    tiles: np.ndarray | pa.Array

    @classmethod
    def of(cls, rows: np.ndarray, tiles: np.ndarray) -> _TileSegments:
        order = tiles.argsort()
        starts = np.flatnonzero(np.diff(tiles[order], prepend=-1))
        return cls(rows[order], starts, tiles[order[starts]])

    def parcels(self, sites: np.ndarray, is_piece: pa.Array) -> pa.RecordBatch:
        packed_points = pack_points(sites.take(self.rows), self.starts)
        return pa.record_batch(
            {"tile": self.tiles, "is_piece": is_piece, "sites": packed_points}
        )


class TileSplits:
    """Split boundaries for each oversized tile. Tiles within the size limit have no entry."""

    def __init__(
        self, space: Neighbourhood, tile_size: int, oversized: Sequence[Row] = ()
    ) -> None:
        self.space = space
        self._names = pa.array([row.tile for row in oversized], pa.string())
        self.depth = max((row.tile.count("/") + 1 for row in oversized), default=0)
        sizes = np.array([row.size for row in oversized])
        self._overview_shares = tile_size * _OVERVIEW_SHARE / sizes
        self._axes = np.zeros((len(sizes), _MAX_CUTS), np.intp)
        self._means = np.full((len(sizes), _MAX_CUTS), np.inf)
        self._children = np.full((len(sizes), _N_CHILDREN), -1, np.int32)
        self._is_stuck = np.zeros(len(sizes), bool)
        node_by_tile = {row.tile: node for node, row in enumerate(oversized)}
        for node, row in enumerate(oversized):
            self._axes[node, : len(row.axes)] = row.axes
            self._means[node, : len(row.means)] = row.means
            parent, _, child = row.tile.rpartition("/")
            if parent:
                self._children[node_by_tile[parent], int(child)] = node
                self._is_stuck[node] = row.size == sizes[node_by_tile[parent]]

    def tiles(
        self, sites: np.ndarray, key_set_index: int
    ) -> tuple[_TileSegments, _TileSegments]:
        """Group points by tile and by overview for one of the :func:`blocking_key_sets`.

        An overview is a sample of a split tile. Edges found in it connect the tile's subtiles.
        """
        tile_ids, blocks = _assign_blocks(sites, self.space, key_set_index)
        coords = np.column_stack([sites[axis] for axis in self.space.axes])
        nodes = (
            pc.index_in(blocks, self._names)
            .fill_null(-1)
            .to_numpy()
            .astype(np.intp)[tile_ids]
        )
        rows = np.arange(len(sites))
        samples = [np.empty((2, 0), np.intp)]
        for level in range(self.depth):
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
            uniforms = _hash_to_uniform(sites["site"][rows], level)
            is_sampled = uniforms < self._overview_shares[nodes]
            samples.append((rows[is_sampled], nodes[is_sampled]))
            flat_indices = (
                self._axes.take(nodes, axis=0) + rows[:, None] * coords.shape[1]
            )
            is_above_mean = coords.take(flat_indices) > self._means.take(nodes, axis=0)
            split_child = is_above_mean.view(np.uint8) @ (
                1 << np.arange(_MAX_CUTS, dtype=np.uint8)
            )
            # Fall back to hash partitioning for points that no split can separate.
            child = np.where(
                self._is_stuck[nodes],
                (uniforms * _N_CHILDREN).astype(np.intp),
                split_child,
            )
            tile_ids[rows] = len(blocks) + nodes * _N_CHILDREN + child
            nodes = self._children[nodes, child].astype(np.intp)
        leaves = _TileSegments.of(np.arange(len(sites)), tile_ids)
        overviews = _TileSegments.of(*np.hstack(samples))
        is_unsplit = leaves.tiles < len(blocks)
        parents, child = np.divmod(leaves.tiles[~is_unsplit] - len(blocks), _N_CHILDREN)
        subtiles = pc.binary_join_element_wise(
            self._names.take(parents), _to_string_array(child), "/"
        )
        return (
            leaves._replace(
                tiles=pa.concat_arrays(
                    [blocks.take(leaves.tiles[is_unsplit]), subtiles]
                )
            ),
            overviews._replace(tiles=self._names.take(overviews.tiles)),
        )


@dataclass(frozen=True)
class Tiling:
    """Points and the splits that assign them to a tile in each block they belong to.

    Both ``to_*_tiles`` methods return the ``PARCELS`` schema. ``is_piece`` is true for subtiles
    and false for unsplit blocks and overviews.
    """

    sites: DataFrame
    cuts: TileSplits

    @property
    def pieces(self) -> DataFrame:
        """Each ``site`` whose first block was split, with its ``tile`` in that block."""
        space = self.cuts.space

        def unpack_site_ids(packed_points: pa.Table) -> pa.Table:
            site_ids = unpack_points(packed_points["sites"], space)["site"]
            return pa.table(
                {
                    "tile": pa.repeat(packed_points["tile"][0], len(site_ids)),
                    "site": site_ids,
                }
            )

        by_tile = self.to_first_tiles().where("is_piece").groupBy("tile")
        return by_tile.applyInArrow(unpack_site_ids, "tile string, site long")

    def to_first_tiles(self) -> DataFrame:
        """Assign each point to a tile in its first block and pack the points by tile."""
        splits = self.cuts

        def assign_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for points in iter_point_batches(batches, splits.space):
                leaves, _ = splits.tiles(points, 0)
                yield leaves.parcels(points, pc.match_substring(leaves.tiles, "/"))

        return self.sites.mapInArrow(assign_tiles, PARCELS)

    def to_later_tiles(self, first_tiles: DataFrame) -> DataFrame:
        """Assign the first tiles' compressed ``sites`` to their remaining tiles and overviews."""
        splits = self.cuts

        def assign_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = (
                decompress_table(compressed)
                for batch in batches
                for compressed in batch["sites"]
            )
            for points in iter_point_batches(tables, splits.space):
                for key_set_index in range(len(blocking_key_sets(splits.space))):
                    leaves, overviews = splits.tiles(points, key_set_index)
                    yield overviews.parcels(
                        points, pa.repeat(False, len(overviews.tiles))
                    )
                    if key_set_index:
                        yield leaves.parcels(
                            points, pc.match_substring(leaves.tiles, "/")
                        )

        return first_tiles.select("sites").mapInArrow(assign_tiles, PARCELS)


def partition_into_tiles(
    sites: DataFrame, space: Neighbourhood, tile_size: int
) -> Tiling:
    """Split blocks, one level per pass, until no tile has more than about ``tile_size`` points.

    The passes read a sample, but only to choose the splits. Every point is assigned to a tile.
    """
    stride = max(1, tile_size // _SAMPLED_PER_TILE)
    sample = sites
    oversized = []
    if stride > 1:
        sample = store_columns(
            sites.where(F.pmod(F.hash("site"), stride) == 0), "sample"
        )
    while new_oversized := _find_oversized_tiles(
        sample, stride, TileSplits(space, tile_size, oversized), tile_size
    ):
        oversized += new_oversized
    return Tiling(sites, TileSplits(space, tile_size, oversized))


def unpack_tile_points(packed_points: pa.Table, space: Neighbourhood) -> pa.Table:
    """Unpack one tile's points and add ``reach``, the squared search radius for that tile.

    Neighbours that match on every category share the first block, so the other blocks can use a
    smaller radius.
    """
    is_first_block = packed_points["tile"][0].as_py().startswith("0")
    points = unpack_points(packed_points["sites"], space)
    reach = space.reach - (0.0 if is_first_block else MISMATCH_PENALTY)
    return points.append_column("reach", pa.repeat(reach, points.num_rows))


def replicate_to_nearby_tiles(
    visitors: DataFrame,
    hosts: DataFrame,
    space: Neighbourhood,
    depth: int,
    max_tiles: int | None,
) -> DataFrame:
    """Replicate each query point to other tiles that may hold neighbours in its ``tier``.

    Candidate tiles come from :func:`join_nearby_bounding_boxes`. If ``max_tiles`` is None, they
    are also filtered by pivot distance, as bounding boxes alone prune little in high dimensions.
    """
    visitors = join_nearby_bounding_boxes(visitors, hosts, space, depth, max_tiles)
    return _near_a_pivot(visitors, hosts, space) if max_tiles is None else visitors


def join_nearby_bounding_boxes(
    visitors: DataFrame,
    hosts: DataFrame,
    space: Neighbourhood,
    depth: int,
    max_tiles: int | None,
) -> DataFrame:
    """Replicate each query point to other tiles whose bounding box for its ``tier`` is in range.

    ``visitors`` holds the query points. ``hosts`` has one row per tile and tier, with its bounding
    box and compressed ``sites``. The tile tree is traversed top-down, pruning children whose
    bounding box is out of range. Each level is an equi-join with at most 16 matches per row. If
    ``max_tiles`` is set, each query point keeps only that many of the nearest boxes per level.
    """
    lows, highs = (
        [f"{side}_{axis}" for axis in space.axes] for side in ("low", "high")
    )
    bbox_aggs = [
        *(F.min(low).alias(low) for low in lows),
        *(F.max(high).alias(high) for high in highs),
    ]
    squared_distance = _squared_distance_to_box(space)
    distance_window = Window.partitionBy("site", "tile", "tier").orderBy(
        squared_distance, "child"
    )

    columns = visitors.columns
    if max_tiles is not None:
        # Repartition before replicating so all copies of a point stay colocated at every level.
        visitors = visitors.repartition("site", "tile", "tier")
    visitors = visitors.withColumn("region", ancestor_tile(0))
    for level in range(depth):
        child_boxes = hosts.groupBy(
            ancestor_tile(level).alias("region"),
            ancestor_tile(level + 1).alias("child"),
            "tier",
        ).agg(*bbox_aggs)
        candidates = Lookup(child_boxes, ["region", "tier"]).attach(
            visitors, spread_by="site"
        )
        candidates = candidates.where(squared_distance <= F.col("reach")).where(
            "child != tile"
        )
        if max_tiles is not None:
            ranked = candidates.withColumn("rank", F.row_number().over(distance_window))
            candidates = ranked.where(F.col("rank") <= max_tiles)
        visitors = candidates.select(*columns, F.col("child").alias("region"))
        # A window already ends the codegen stage, and a coalesce would make the next one shuffle.
        if max_tiles is None:
            visitors = break_codegen_stage(visitors)
    return visitors.drop("tile").withColumnRenamed("region", "tile")


def blocking_key_sets(space: Neighbourhood) -> list[tuple[str, ...]]:
    """Return sets of category columns such that any two neighbours match on at least one set."""
    n_shared = max(0, len(space.codes) - int(space.reach // MISMATCH_PENALTY))
    return list(combinations(space.codes, n_shared))


def ancestor_tile(level: int) -> Column:
    """Return the ancestor of the row's tile at ``level``; level 0 is the block."""
    return F.substring_index("tile", "/", level + 1)


def _squared_distance_to_box(space: Neighbourhood) -> Column:
    """Return the squared distance from a point to the bounding box in the same row."""
    axis_distances = (
        f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0D)"
        for axis in space.axes
    )
    return F.expr(" + ".join(f"pow({distance}, 2)" for distance in axis_distances))


def _near_a_pivot(
    visitors: DataFrame, hosts: DataFrame, space: Neighbourhood
) -> DataFrame:
    """Keep the query points that may have a neighbour in one of their target tile's cells.

    By the triangle inequality, the distance to a cell's pivot minus the cell's radius is a lower
    bound on the distance to any point in that cell.
    """

    def build_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *key, compressed in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            cells = space.cells(decompress_table(compressed))
            tile, tier = (pa.repeat(value, cells.num_rows) for value in key)
            yield from cells.append_column("tile", tile).append_column(
                "tier", tier
            ).to_batches()

    schema = (
        "".join(f"{name} double, " for name in space.cell_columns)
        + "tile string, tier int"
    )
    tile_cells = hosts.select("tile", "tier", "sites").mapInArrow(build_cells, schema)
    cell_lookup = Lookup(tile_cells, ["tile", "tier"])
    squared_pivot_distance = F.expr(
        " + ".join(f"pow({axis} - pivot_{axis}, 2)" for axis in space.axes)
    )
    ball_distance = F.greatest(
        F.sqrt(squared_pivot_distance) * (1 - _ROUNDING) - F.col("radius"), F.lit(0.0)
    )
    lower_bound = F.greatest(
        ball_distance * ball_distance, _squared_distance_to_box(space)
    )
    mismatches = (F.expr(f"int({c} < low_{c} OR {c} > high_{c})") for c in space.codes)
    reach = F.least("reach", space.reach - MISMATCH_PENALTY * sum(mismatches, F.lit(0)))
    candidates = cell_lookup.attach(visitors, spread_by="site").where(
        lower_bound <= reach
    )
    return candidates.select(visitors.columns).distinct()


def _assign_blocks(
    sites: np.ndarray, space: Neighbourhood, key_set_index: int
) -> tuple[np.ndarray, pa.Array]:
    """Return each point's block index and the block names for one set of blocking keys.

    Neighbours can differ in only a limited number of categories, so they share at least one block.
    """
    blocking_keys = blocking_key_sets(space)[key_set_index]
    block_ids = np.zeros(len(sites), np.intp)
    for key in blocking_keys:
        block_ids = _dictionary_encode(
            block_ids * len(sites) + _dictionary_encode(sites[key])
        )
    representatives = np.empty(block_ids.max() + 1, np.intp)
    representatives[block_ids] = np.arange(len(sites))
    name_parts = (
        np.full(len(representatives), key_set_index),
        *(sites[key][representatives] for key in blocking_keys),
    )
    return block_ids, pc.binary_join_element_wise(
        *map(_to_string_array, name_parts), ":"
    )


def _find_oversized_tiles(
    sample: DataFrame, stride: int, cuts: TileSplits, tile_size: int
) -> list[Row]:
    """Return the tiles that are still too large, with their estimated ``size`` and next splits."""
    axes = cuts.space.axes
    moments = [f"{kind}_{axis}" for kind in ("sum", "squares") for axis in axes]

    def compute_partial_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for points in iter_point_batches(batches, cuts.space):
            for key_set_index in range(len(blocking_key_sets(cuts.space))):
                (rows, starts, tiles), _ = cuts.tiles(points, key_set_index)
                columns = [points[axis][rows] for axis in axes]
                sums = (
                    np.add.reduceat(x**power, starts)
                    for power in (1, 2)
                    for x in columns
                )
                counts = np.diff(starts, append=len(rows))
                yield pa.record_batch([tiles, counts, *sums], ["tile", "n", *moments])

    candidate_splits = ", ".join(
        f"struct(float(squares_{axis} / n - pow(sum_{axis} / n, 2)) AS spread, {index} AS axis, "
        f"sum_{axis} / n AS mean)"
        for index, axis in enumerate(axes)
    )
    n_splits = f"int(least(ceil(log2(size / {tile_size})) + 1, {_MAX_CUTS}))"
    top_splits = f"slice(sort_array(array({candidate_splits}), false), 1, {n_splits})"
    schema = "tile string, n long" + "".join(f", {name} double" for name in moments)
    return (
        sample.mapInArrow(compute_partial_moments, schema)
        .groupBy("tile")
        .agg(*(F.sum(name).alias(name) for name in ("n", *moments)))
        .withColumn("size", F.col("n") * stride)
        .where(F.col("size") > tile_size)
        .selectExpr(
            "tile", "size", f"{top_splits}.axis AS axes", f"{top_splits}.mean AS means"
        )
        .collect()
    )


def _hash_to_uniform(names: np.ndarray, seed: int) -> np.ndarray:
    """Hash each ID to a uniform value in [0, 1) using SplitMix64 with the given seed."""
    hashes = names.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> shift)) * np.uint64(factor)
    return (hashes >> 11) / 2**53


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.intp)


def _to_string_array(numbers: np.ndarray) -> pa.Array:
    return pa.array(numbers).cast(pa.string())
