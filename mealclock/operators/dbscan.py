"""Exact DBSCAN (Ester, Kriegel, Sander and Xu, KDD 1996) without enumerating all neighbour pairs.

The number of neighbour pairs grows quadratically with the data, but few affect the result:

1. Identical points are deduplicated into one weighted *site*, and sites are partitioned into
   tiles of bounded size.
2. Each tile is searched independently. The first pass identifies most sites as core points and
   assigns connected ones a common *root*. After that, only *representatives* (roots and sites
   without a root) are compared, counted and linked.
3. Only unresolved sites probe the few nearest tiles: sites not yet known to be core points, and
   core points that could join a larger component. The denser the data, the smaller this fraction.
4. Linked components are merged and no longer compared. The few sites that remain unresolved probe
   every tile within the radius.

Step 3 only reduces the cost of step 4, and is skipped if that is already cheap. Omitting step 4
gives a linear-time approximation. It may miss core points and edges between distant tiles, but
never produces false ones.

Sites are shuffled and stored in per-tile batches (see :mod:`mealclock.operators.parcels`). Only
representatives and probes are individual rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealclock.operators.components import connected_components
from mealclock.operators.lookup import Lookup, salted_cogroup
from mealclock.operators.neighbours import (
    EDGE_SCHEMA,
    Neighbourhood,
    get_representatives,
)
from mealclock.operators.parcels import compress_table, decompress_table, explode_points
from mealclock.operators.tiling import (
    Tiling,
    ancestor_tile,
    partition_into_tiles,
    join_nearby_bounding_boxes,
    replicate_to_nearby_tiles,
    unpack_tile_points,
)
from mealclock.runtime import materialize, pickle_module_by_value, store_columns

pickle_module_by_value(__name__)

NOISE = -1
# Maximum number of tiles a site probes per tier in the first cross-tile pass.
NEAREST_TILES = 6

# Treat points exactly one radius apart as neighbours despite floating-point rounding.
_RADIUS_TOLERANCE = 1e-11
# A block's largest components each get their own tier; the rest share the last tier.
_LAST_TIER = 8
# Sample one in this many sites to estimate the probe count. Affects the strategy, not the result.
_SITES_PER_SAMPLE = 16
# Shuffling one probe row costs about as much as shuffling this many sites in a per-tile batch.
_HOSTS_PER_VISIT = 4

_SEARCH_RESULT_SCHEMA = (
    "tile string, is_piece boolean, sites binary, "
    "delegates array<struct<site: long, n_sites: long>>, "
    "contacts array<struct<site: long, other: long, weight: long, delegate: long>>"
)


class PointSet:
    """Orders as deduplicated points, prepared once and reusable across clustering runs.

    Distance is Euclidean over ``coordinates`` and the one-hot encoded ``categories``. Categories
    are given as integer codes, and each mismatch adds 2 to the squared distance. Neither
    coordinates nor categories may be NULL.
    """

    def __init__(
        self,
        rows: DataFrame,
        coordinates: Sequence[str],
        categories: Sequence[Column] = (),
    ) -> None:
        axes = {
            f"_x{index}": F.col(name).cast("double")
            for index, name in enumerate(coordinates)
        }
        codes = {f"_c{index}": code for index, code in enumerate(categories)}
        self.axes, self.codes = tuple(axes), tuple(codes)
        key_cols = [*axes, *codes]
        points = rows.withColumns(axes | codes)
        site_id = F.min("order_id").alias("site")
        weight = F.count("*").alias("weight")
        self.sites = store_columns(
            points.groupBy(key_cols).agg(site_id, weight), "sites"
        )
        duplicates = Lookup(
            self.sites.where("weight > 1").drop("weight"), key_cols, stored=True
        )
        self.rows = duplicates.attach_to_few(points, "left").select(
            *rows.columns, F.coalesce("site", "order_id").alias("site")
        )


@dataclass(frozen=True)
class Dbscan:
    """DBSCAN, where a core point has at least ``min_points`` within ``radius``, counting itself."""

    radius: float = 1.7
    min_points: int = 5
    exact: bool = True
    tile_size: int = 16_384

    def cluster(self, points: PointSet) -> DataFrame:
        """Return the input rows with ``cluster_id`` and ``role`` (core, border or noise).

        A cluster's id is the smallest ``order_id`` among its core points, and noise gets -1. A
        border point takes the smallest cluster id among its core neighbours.
        """
        squared_radius = self.radius**2 * (1 + _RADIUS_TOLERANCE)
        space = Neighbourhood(
            points.axes, points.codes, squared_radius, self.min_points
        )
        tiling = partition_into_tiles(points.sites, space, self.tile_size)
        first_pass, second_pass = _search_tiles(tiling, space)
        tiles = first_pass.union(second_pass)
        depth = tiling.cuts.depth
        edges = self._tally(tiles.select(F.inline("contacts")))
        cores = _find_core_components(edges)
        probe_limits = (NEAREST_TILES, None) if self.exact else (NEAREST_TILES,)
        for max_tiles in probe_limits if depth else ():
            targets = _group_into_tiers(tiles.where("is_piece"), cores, space)
            probes, is_exhaustive = self._visitors(targets, depth, space, max_tiles)
            non_core_edges = edges.where("NOT is_core").drop("is_core")
            core_edges = self._links(cores.table, "component")
            new_edges = self._contacts_across_tiles(
                store_columns(probes, "visits"), targets, space
            )
            edges = self._tally(non_core_edges.union(core_edges).union(new_edges))
            cores = _find_core_components(edges)
            if is_exhaustive:
                break
        return _assign_cluster_labels(points, first_pass, edges, cores)

    def _links(self, cores: DataFrame, leader_col: str) -> DataFrame:
        """Build edges that link each site to ``leader_col``, weighted to mark it as a core point."""
        return cores.select(
            "site",
            leader_col,
            F.lit(self.min_points),
            F.col(leader_col).alias("delegate"),
        )

    def _tally(self, edges: DataFrame) -> DataFrame:
        """Deduplicate edges found in multiple tiles and add the ``is_core`` flag."""
        n_neighbours = F.sum("weight").over(Window.partitionBy("site"))
        return materialize(
            edges.groupBy("site", "other")
            .agg(F.max("weight").alias("weight"), F.min("delegate").alias("delegate"))
            .withColumn("is_core", n_neighbours >= self.min_points)
        )

    def _visitors(
        self,
        targets: DataFrame,
        depth: int,
        space: Neighbourhood,
        max_tiles: int | None,
    ) -> tuple[DataFrame, bool]:
        """Return sites paired with the tiles to probe, and whether every tile in range is covered.

        Each site probes the tiers ranked above its own; the last tier also probes itself. The
        ``max_tiles`` limit and pivot pruning are skipped if running all probes costs less than
        reshuffling the targets.
        """
        fields = (
            "tile string, tier int, reach double, site long, root long",
            *(f"{axis} double" for axis in space.axes),
            *(f"{code} long" for code in space.codes),
        )
        target_tier = F.expr(
            f"explode(sequence(0, if(tier = {_LAST_TIER}, tier, tier - 1)))"
        )
        source_tiers = targets.where("tier > 0").select("tile", "tier", "sites")
        queries = explode_points(source_tiers, ", ".join(fields)).withColumn(
            "tier", target_tier
        )
        if self.exact:
            all_probes = join_nearby_bounding_boxes(
                queries, targets, space, depth, None
            )
            sample = all_probes.where(F.xxhash64("site") % _SITES_PER_SAMPLE == 0)
            n_target_sites = targets.agg(F.sum("n_sites")).first()[0]
            if sample.count() * _SITES_PER_SAMPLE * _HOSTS_PER_VISIT <= n_target_sites:
                return all_probes, True
        return (
            replicate_to_nearby_tiles(queries, targets, space, depth, max_tiles),
            max_tiles is None,
        )

    def _contacts_across_tiles(
        self, probes: DataFrame, targets: DataFrame, space: Neighbourhood
    ) -> DataFrame:
        def find_edges(probe_group: pa.Table, target_group: pa.Table) -> pa.Table:
            return space.across_tiles(
                probe_group, decompress_table(target_group["sites"][0])
            )

        return salted_cogroup(
            probes,
            targets.select("tile", "tier", "sites"),
            ["tile", "tier"],
            find_edges,
            EDGE_SCHEMA,
            shift_size=self.tile_size,
            spread_by="site",
        )


# Use small tiles, because the search cost per site is proportional to the tile size.
APPROXIMATE_DBSCAN = Dbscan(exact=False, tile_size=2048)


def _search_tiles(tiling: Tiling, space: Neighbourhood) -> tuple[DataFrame, DataFrame]:
    """Search each site's first tile to assign roots, then search the remaining tiles.

    Each tile yields one row with its edges in ``contacts``. Tiles needed later also keep their
    compressed ``sites`` and their representatives (roots and sites without one) in ``delegates``.
    """

    def find_roots(batches: pa.Table) -> pa.Table:
        rooted = space.with_roots(
            unpack_tile_points(batches, space).drop_columns("root")
        )
        return _build_search_result(
            batches, rooted.drop_columns("contacts"), space.contacts_of(rooted)
        )

    def search_tile(batches: pa.Table) -> pa.Table:
        sites = unpack_tile_points(batches, space)
        is_piece = batches["is_piece"][0].as_py()
        return _build_search_result(
            batches, sites if is_piece else sites[:0], space.within_tile(sites)
        )

    grouped = tiling.to_first_tiles().groupBy("tile")
    first_pass = store_columns(
        grouped.applyInArrow(find_roots, _SEARCH_RESULT_SCHEMA), "roots"
    )
    grouped = tiling.to_later_tiles(first_pass).groupBy("tile")
    return first_pass, store_columns(
        grouped.applyInArrow(search_tile, _SEARCH_RESULT_SCHEMA), "tiles"
    )


def _build_search_result(
    batches: pa.Table, sites: pa.Table, edges: pa.Table
) -> pa.Table:
    def to_struct_list(table: pa.Table) -> pa.Array:
        columns = [column.combine_chunks() for column in table.columns]
        entries = pa.StructArray.from_arrays(columns, table.column_names)
        return pa.ListArray.from_arrays([0, table.num_rows], entries)

    representatives, counts = np.unique(get_representatives(sites), return_counts=True)
    return pa.table(
        {
            "tile": batches["tile"][:1],
            "is_piece": batches["is_piece"][:1],
            "sites": pa.array(
                [compress_table(sites) if sites.num_rows else None], pa.binary()
            ),
            "delegates": to_struct_list(
                pa.table({"site": representatives, "n_sites": counts})
            ),
            "contacts": to_struct_list(edges),
        }
    )


def _find_core_components(edges: DataFrame) -> Lookup:
    """Map each core ``site`` to its ``component``, the smallest core site id connected to it."""
    # Every non-core site has a self-edge, so this selects each of them once.
    non_core_sites = edges.where("NOT is_core AND site = other").select("delegate")
    core_edges = Lookup(non_core_sites, ["delegate"]).attach(
        edges.where("is_core"), "left_anti", spread_by="site"
    )
    components = connected_components(
        core_edges.selectExpr("site AS a", "delegate AS b")
    )
    return Lookup(components.withColumnRenamed("node", "site"), ["site"])


def _group_into_tiers(
    tiles: DataFrame, cores: Lookup, space: Neighbourhood
) -> DataFrame:
    """Return one row per ``tile`` and ``tier``, with its bounding box and compressed ``sites``.

    Each site is labelled with its ``component``, and its tier is that component's zero-based rank
    by size within the block. Sites not known to be core points are singleton components in the
    last tier.
    """
    representatives = tiles.select(
        "tile", ancestor_tile(0).alias("block"), F.inline("delegates")
    )
    members = cores.attach(representatives, "left", spread_by=None)
    size_window = Window.partitionBy("block").orderBy(F.desc("size"), "component")
    largest = (
        members.where("component IS NOT NULL")
        .groupBy("block", "component")
        .agg(F.sum("n_sites").alias("size"))
        .select("block", "component", F.row_number().over(size_window).alias("rank"))
        .where(F.col("rank") <= _LAST_TIER)
    )
    ranked = Lookup(largest, ["block", "component"]).attach(
        members, "left", spread_by="site"
    )
    tier = F.coalesce(F.col("rank") - 1, F.lit(_LAST_TIER)).alias("tier")
    label = F.struct("site", F.coalesce("component", "site").alias("component"), tier)
    tile_labels = Lookup(
        ranked.groupBy("tile").agg(F.collect_list(label).alias("own")), ["tile"]
    )
    bound_cols = [f"{bound}_{axis}" for bound in ("low", "high") for axis in space.axes]

    def split_tile(
        tile: pa.Scalar, compressed: pa.Scalar, labels: pa.Scalar
    ) -> Iterator[tuple]:
        sites = decompress_table(compressed)
        matched = labels.values.take(
            pc.index_in(get_representatives(sites), labels.values.field("site"))
        )
        _, components, tiers = matched.flatten()
        sites = sites.append_column("component", components)
        for tier_id in tiers.unique():
            tier_sites = sites.filter(pc.equal(tiers, tier_id))
            points = np.array([tier_sites[axis].to_numpy() for axis in space.axes])
            bounds = (*np.fmin.reduce(points, axis=1), *np.fmax.reduce(points, axis=1))
            yield tile, tier_id, tier_sites.num_rows, compress_table(
                tier_sites
            ), *bounds

    def split_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                row
                for record in zip(*batch.columns, strict=True)
                for row in split_tile(*record)
            )
            if columns := [pa.array(column) for column in zip(*rows, strict=True)]:
                yield pa.record_batch(
                    columns, ["tile", "tier", "n_sites", "sites", *bound_cols]
                )

    schema = "tile string, tier int, n_sites long, sites binary"
    schema += "".join(f", {name} double" for name in bound_cols)
    labelled_tiles = tile_labels.attach(tiles, spread_by=None).select(
        "tile", "sites", "own"
    )
    return store_columns(labelled_tiles.mapInArrow(split_tiles, schema), "hosts")


def _assign_cluster_labels(
    points: PointSet, first_pass: DataFrame, edges: DataFrame, cores: Lookup
) -> DataFrame:
    """Return the input rows with ``site`` replaced by ``cluster_id`` and ``role``.

    The most frequent label is left out of the lookup table and filled in as the default.
    """
    non_core_edges = edges.where("NOT is_core").selectExpr(
        "site AS border", "delegate AS site"
    )
    borders = (
        cores.attach(non_core_edges, spread_by="border")
        .groupBy("border")
        .min("component")
    )
    roles = cores.table.withColumn("role", F.lit("core"))
    roles = roles.union(borders.withColumn("role", F.lit("border")))
    representatives = materialize(
        first_pass.select(F.inline("delegates"))
        .join(roles.withColumnRenamed("component", "cluster_id"), "site", "left")
        .fillna({"cluster_id": NOISE, "role": "noise"})
    )
    label_counts = representatives.groupBy("cluster_id", "role").agg(
        F.sum("n_sites").alias("size")
    )
    default_id, default_role, _ = label_counts.orderBy(F.desc("size")).first() or (
        NOISE,
        "noise",
        0,
    )
    overrides = representatives.where(
        (F.col("cluster_id") != default_id) | (F.col("role") != default_role)
    )
    override_lookup = Lookup(
        overrides.selectExpr("site AS delegate", "cluster_id", "role"), ["delegate"]
    )
    sites = explode_points(first_pass.select("sites"), "site long, root long")
    site_mapping = sites.selectExpr("site", "coalesce(root, site) AS delegate")
    labels = Lookup(
        override_lookup.attach(site_mapping, spread_by=None).drop("delegate"), ["site"]
    )
    duplicate_counts = points.sites.where("weight > 1").selectExpr(
        "site", "weight AS count"
    )
    labelled = (
        labels.hashed()
        .attach(points.rows, "left", counts=duplicate_counts)
        .drop("site")
    )
    defaults = {"cluster_id": F.lit(default_id), "role": F.lit(default_role)}
    return labelled.withColumns(
        {column: F.coalesce(column, defaults[column]) for column in defaults}
    )
