"""Tests for sample-based tile partitioning and per-tile serialization and shuffling of points."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from mealclock.operators import parcels
from mealclock.operators.dbscan import Dbscan
from mealclock.operators.neighbours import Neighbourhood
from mealclock.operators.tiling import partition_into_tiles
from tests.compare import physical_plan
from tests.test_clustering import (
    make_blobs,
    brute_force_clusters,
    labels,
    make_empty_codes,
    make_point_set,
)


def test_sampled_splits_assign_every_point_and_shuffle_few_rows(spark):
    coordinates = np.random.default_rng(0).lognormal(size=(20_000, 3))
    points = make_point_set(spark, coordinates, make_empty_codes(coordinates))
    tiled = partition_into_tiles(
        points.sites, Neighbourhood(points.axes, (), 1.0, 5), 1024
    )
    assignments = tiled.pieces.toArrow()
    assert tiled.cuts.depth > 1 and sorted(assignments["site"].to_pylist()) == list(
        range(20_000)
    )
    assert np.unique(assignments["tile"], return_counts=True)[1].max() < 1.25 * 1024
    assert tiled.to_first_tiles().count() < 0.05 * len(coordinates)


def test_point_packing_and_table_compression_round_trip():
    space = Neighbourhood(("x",), ("c",), 1.0, 5)
    point_ids = [-(2**63), 0, 2**63 - 1]
    features = {"x": [0.1, -1e300, 7.0], "c": [0, -4, 2**40]}
    points = pa.table(
        {
            "site": point_ids,
            "weight": [1, 2, 3],
            **features,
            "root": [None, 0, point_ids[2]],
        }
    )
    (records,) = parcels.iter_point_batches([points[:1], points[1:]], space)
    packed = pa.chunked_array([parcels.pack_points(records, np.array([0, 2]))])
    assert parcels.unpack_points(packed, space) == points
    assert parcels.decompress_table(pa.scalar(parcels.compress_table(points))) == points


def test_negative_and_far_apart_codes_stay_distinct(spark):
    coordinates = make_blobs(6, 600, 3, 3, 4)
    rng = np.random.default_rng(7)
    codes = np.column_stack(
        [rng.choice(values, 600) for values in ([-3, 10], [-1, 255, 65_535])]
    )
    expected = brute_force_clusters(coordinates, codes, 1.7, 5)
    assert labels(spark, coordinates, codes, Dbscan(1.7, 5, tile_size=100)) == expected


def test_routing_points_to_nearest_tiles_uses_one_shuffle_at_any_depth(
    spark, monkeypatch
):
    coordinates = make_blobs(2, 1200, 2, 6, 20)
    original_method = Dbscan._visitors
    plans = {}

    def capture_plan(dbscan, target_tiles, depth, *args):
        routed_df, is_complete = original_method(dbscan, target_tiles, depth, *args)
        plans[depth] = physical_plan(routed_df)
        return routed_df, is_complete

    monkeypatch.setattr(Dbscan, "_visitors", capture_plan)
    labels(spark, coordinates, make_empty_codes(coordinates), Dbscan(0.9, 5, False, 60))
    ((depth, plan),) = plans.items()
    assert depth > 2 and len(re.findall(r"\bExchange \(", plan)) == 1
