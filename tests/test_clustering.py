"""Tests for connected components, DBSCAN and nearest centroids against brute-force results."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mealclock.operators import neighbours, tiling
from mealclock.operators.clusters import summarise_clusters, with_nearest_cluster
from mealclock.operators.components import connected_components
from mealclock.operators.dbscan import Dbscan, PointSet
from mealclock.operators.lookup import Lookup
from mealclock.operators.neighbours import Neighbourhood
from mealclock.operators.tiling import partition_into_tiles
from mealclock.plans.ensemble_matrix import build_ensemble_matrix
from mealclock.runtime import create_small_dataframe
from mealclock.sources.tables import read_deliveries
from tests.compare import brute_force_dbscan

CENTROIDS_SCHEMA = "cluster_id long, mean_duration double, centroid array<double>"


def brute_force_clusters(coordinates, codes, radius, min_points):
    one_hot = (column[:, None] == np.unique(column) for column in codes.T)
    return brute_force_dbscan(np.hstack([coordinates, *one_hot]), radius, min_points)


def make_point_set(session, coordinates, codes):
    numeric_cols = [f"axis{index}" for index in range(coordinates.shape[1])]
    categorical_cols = [f"kind{index}" for index in range(codes.shape[1])]
    schema = [
        "order_id long",
        *(f"{c} double" for c in numeric_cols),
        *(f"{c} int" for c in categorical_cols),
    ]
    rows = ((i, *coordinates[i], *codes[i]) for i in range(len(coordinates)))
    df = create_small_dataframe(session, rows, ", ".join(schema)).repartition(3)
    return PointSet(df, numeric_cols, [F.col(c) for c in categorical_cols])


def labels(session, coordinates, codes, dbscan):
    clustered_df = dbscan.cluster(make_point_set(session, coordinates, codes))
    return clustered_df.orderBy("order_id").select("cluster_id", "role").collect()


def make_empty_codes(coordinates):
    return np.empty((len(coordinates), 0), dtype=int)


def make_blobs(seed, n_points, n_dims, n_blobs, centre_bound):
    rng = np.random.default_rng(seed)
    centres = rng.uniform(-centre_bound, centre_bound, (n_blobs, n_dims))
    return centres[rng.integers(n_blobs, size=n_points)] + rng.normal(
        size=(n_points, n_dims)
    )


def test_long_chain_and_large_star_each_form_one_component(cramped):
    chain = np.random.default_rng(0).permutation(3000).tolist()
    edges = [*pairwise(chain), *((9999, n) for n in range(5000, 6000)), (7000, 7000)]
    actual = dict(
        connected_components(
            create_small_dataframe(cramped, edges, "a long, b long")
        ).collect()
    )
    star = dict.fromkeys([9999, *range(5000, 6000)], 5000)
    assert actual == dict.fromkeys(chain, 0) | star | {7000: 7000}


def test_dbscan_labels_core_border_and_noise_in_one_dimension(spark):
    coordinates = np.array([[0.0], [1], [2], [10], [11], [12], [50]])
    assert labels(spark, coordinates, make_empty_codes(coordinates), Dbscan(1, 3)) == [
        *((1, role) for role in ("border", "core", "border")),
        *((4, role) for role in ("border", "core", "border")),
        (-1, "noise"),
    ]


def test_shared_border_point_gets_lower_id_without_merging_clusters(spark):
    coordinates = np.array([[3.0], [3], [2], [1], [0], [-1], [-1]])
    actual = labels(spark, coordinates, make_empty_codes(coordinates), Dbscan(1, 4))
    assert actual[2:5] == [(2, "core"), (2, "border"), (4, "core")]


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(1.3, 1000), (1.7, 1000), (1.7, 24), (2.1, 60)]
)
def test_dbscan_handles_mixed_features_and_duplicate_points(spark, radius, tile_size):
    coordinates = make_blobs(1, 900, 4, 4, 5)
    codes = np.random.default_rng(2).integers([2, 3, 2], size=(900, 3))
    coordinates[::3], codes[::3] = coordinates[1], codes[1]
    coordinates[5::30], codes[5::30] = coordinates[4::30], codes[4::30]
    expected = brute_force_clusters(coordinates, codes, radius, 5)
    assert {role for _, role in expected} == {"core", "border", "noise"}
    assert (
        labels(spark, coordinates, codes, Dbscan(radius, 5, tile_size=tile_size))
        == expected
    )


def test_dbscan_handles_many_clusters_and_tiles_without_broadcast(cramped):
    grid = np.round(make_blobs(3, 1500, 2, 30, 25) * 3)
    expected = brute_force_clusters(grid, make_empty_codes(grid), 2, 5)
    assert len({cluster_id for cluster_id, _ in expected}) > 20
    assert (
        labels(cramped, grid, make_empty_codes(grid), Dbscan(2, 5, tile_size=40))
        == expected
    )


def test_tile_size_is_bounded_when_coordinates_are_identical(spark):
    points = make_point_set(spark, np.zeros((200, 2)), np.arange(200)[:, None])
    tiled = partition_into_tiles(
        points.sites, Neighbourhood(points.axes, points.codes, 2.5, 5), 30
    )
    sizes = [size for _, size in tiled.pieces.groupBy("tile").count().collect()]
    assert max(sizes) <= 30 and sum(sizes) == 200


def test_approximate_dbscan_is_close_to_exact_and_never_clusters_noise(spark):
    coordinates = make_blobs(4, 2500, 3, 3, 12)
    exact = brute_force_clusters(coordinates, make_empty_codes(coordinates), 0.9, 5)
    approx = labels(
        spark, coordinates, make_empty_codes(coordinates), Dbscan(0.9, 5, False, 600)
    )
    id_pairs = [
        (approx_row[0], exact_row[0])
        for approx_row, exact_row in zip(approx, exact, strict=True)
    ]
    assert all(approx_id == -1 for approx_id, exact_id in id_pairs if exact_id == -1)
    assert (
        np.mean(
            [(approx_id == -1) == (exact_id == -1) for approx_id, exact_id in id_pairs]
        )
        >= 0.95
    )
    n_preserved_pairs = sum(
        comb(n, 2) for (approx_id, _), n in Counter(id_pairs).items() if approx_id != -1
    )
    sizes = Counter(cluster_id for cluster_id, _ in exact if cluster_id != -1)
    assert n_preserved_pairs >= 0.9 * sum(comb(n, 2) for n in sizes.values())


@pytest.mark.parametrize("tile_size", [128, 32])
def test_approximate_dbscan_meets_accuracy_bounds_on_sample_orders(
    spark, sample_dir, tile_size
):
    matrix, encoder = build_ensemble_matrix(read_deliveries(spark, sample_dir))
    points = encoder.points(matrix.train)
    exact, approx = (
        np.ravel(
            dbscan.cluster(points).orderBy("order_id").select("cluster_id").collect()
        )
        for dbscan in (Dbscan(), Dbscan(exact=False, tile_size=tile_size))
    )

    def count_same_cluster_pairs(*labellings):
        return sum(
            comb(n, 2)
            for cluster_ids, n in Counter(zip(*labellings)).items()
            if -1 not in cluster_ids
        )

    assert np.mean((exact == -1) == (approx == -1)) >= 0.95
    assert count_same_cluster_pairs(exact, approx) >= 0.9 * max(
        count_same_cluster_pairs(exact), count_same_cluster_pairs(approx)
    )


def test_large_interleaved_clusters_are_not_merged(spark):
    angles = np.sqrt(np.linspace(1, 400, 1200))
    arm = angles[:, None] * np.column_stack([np.cos(angles), np.sin(angles)])
    spirals = np.vstack([arm, -arm]) + np.random.default_rng(5).normal(
        0, 0.1, (2400, 2)
    )
    expected = brute_force_clusters(spirals, make_empty_codes(spirals), 1.2, 5)
    assert len({cluster_id for cluster_id, _ in expected}) == 2
    assert (
        labels(spark, spirals, make_empty_codes(spirals), Dbscan(1.2, 5, tile_size=60))
        == expected
    )


def test_pivots_prune_most_candidates_in_ten_dimensions_without_changing_labels(
    spark, monkeypatch
):
    rng = np.random.default_rng(8)
    original_filter = tiling._near_a_pivot
    candidate_counts = []
    coordinates = 0.5 * rng.standard_t(4, (2500, 10))
    codes = rng.integers(2, size=(2500, 1))

    def filter_spy(candidates_df, *args):
        filtered_df = original_filter(candidates_df, *args)
        candidate_counts.extend([candidates_df.count(), filtered_df.count()])
        return filtered_df

    monkeypatch.setattr(tiling, "_near_a_pivot", filter_spy)
    expected = brute_force_clusters(coordinates, codes, 1.7, 5)
    assert labels(spark, coordinates, codes, Dbscan(1.7, 5, tile_size=400)) == expected
    n_after_box_filter, n_after_pivot_filter = candidate_counts
    assert 0 < n_after_pivot_filter < 0.3 * n_after_box_filter


def test_dense_tile_skips_most_pairwise_comparisons(monkeypatch):
    original_near = neighbours._LazyAdjacency._near
    comparison_counts = []

    def near_spy(*args):
        comparison_counts.append((adjacency := original_near(*args)).size)
        return adjacency

    monkeypatch.setattr(neighbours._LazyAdjacency, "_near", near_spy)
    site_ids = np.arange(4000)
    x, y = np.random.default_rng(9).random((2, len(site_ids))) + 5 * (site_ids % 2)
    ones = np.ones(len(site_ids), int)
    tile = pa.table(
        {"site": site_ids, "weight": ones, "x": x, "y": y, "reach": 0.25 * ones}
    )
    tile_with_roots = Neighbourhood(("x", "y"), (), 0.25, 5).with_roots(tile)
    assert np.array_equal(tile_with_roots["root"], site_ids % 2)
    assert sum(comparison_counts) < 0.1 * len(site_ids) ** 2


def test_dense_points_need_few_neighbour_rows_and_one_cross_tile_pass(
    spark, monkeypatch
):
    rng = np.random.default_rng(10)
    original_tally = Dbscan._tally
    row_counts = []
    coordinates = rng.standard_t(5, (3000, 3))
    codes = rng.integers(2, size=(3000, 2))

    def tally_spy(dbscan, neighbours_df):
        row_counts.append(
            (aggregated_df := original_tally(dbscan, neighbours_df)).count()
        )
        return aggregated_df

    monkeypatch.setattr(Dbscan, "_tally", tally_spy)
    expected = brute_force_clusters(coordinates, codes, 1.7, 5)
    assert labels(spark, coordinates, codes, Dbscan(1.7, 5, tile_size=1000)) == expected
    assert len(row_counts) == 2 and max(row_counts) < 0.3 * len(coordinates)


def test_dbscan_handles_empty_input(spark):
    coordinates = np.empty((0, 2))
    clustered_df = Dbscan().cluster(
        make_point_set(spark, coordinates, make_empty_codes(coordinates))
    )
    summary_df = summarise_clusters(clustered_df.withColumn("duration", F.lit(0.0)))
    assert summary_df.collect() == [(0, 0, 0, 0, 0, None)]


@pytest.mark.parametrize("session_name", ["spark", "cramped"])
def test_assigns_nearest_centroid_and_breaks_ties_by_lowest_id(request, session_name):
    session = request.getfixturevalue(session_name)
    centroids = [(9, 90.0, [1.0, 0.0]), (3, 30.0, [11.0, 0.0]), (5, 50.0, [0.0, 40.0])]
    points = [(0, [4.0, 4.0]), (1, [6.0, 0.0]), (2, [0.0, 38.0])]
    assigned_df = with_nearest_cluster(
        create_small_dataframe(
            session, points, "order_id long, features array<double>"
        ),
        Lookup(
            create_small_dataframe(session, centroids, CENTROIDS_SCHEMA), ["cluster_id"]
        ),
    )
    actual_df = assigned_df.orderBy("order_id").select(
        "cluster_id", "distance", "cluster_mean"
    )
    assert actual_df.collect() == [(9, 5, 90), (3, 5, 30), (5, 2, 50)]


@pytest.mark.parametrize("session_name", ["spark", "cramped"])
def test_rounding_error_does_not_affect_tie_breaking(request, session_name):
    session = request.getfixturevalue(session_name)
    rng = np.random.default_rng(6)
    # Both centroids have the same numeric features. Each order matches the market of one
    # and the protocol of the other, so the distances tie.
    numeric_features = rng.normal(size=10).tolist()
    centroids = [
        (7, 70.0, [*numeric_features, 1, 0, 1, 0]),
        (4, 40.0, [*numeric_features, 0, 1, 0, 1]),
    ]
    one_hot = [[1, 0, 0, 1], [0, 1, 1, 0]] * 1000
    points = zip(np.hstack([rng.normal(size=(2000, 10)), one_hot]).tolist())
    assigned_df = with_nearest_cluster(
        create_small_dataframe(session, [*points, (None,)], "features array<double>"),
        Lookup(
            create_small_dataframe(session, centroids, CENTROIDS_SCHEMA), ["cluster_id"]
        ),
    )
    assert dict(assigned_df.groupBy("cluster_id").count().collect()) == {
        4: 2000,
        None: 1,
    }


def test_nearest_cluster_is_null_without_centroids(spark):
    points_df = create_small_dataframe(spark, [([1.0],)], "features array<double>")
    empty_lookup = Lookup(
        create_small_dataframe(spark, [], CENTROIDS_SCHEMA), ["cluster_id"]
    )
    assert with_nearest_cluster(points_df, empty_lookup).drop("features").collect() == [
        (None, None, None)
    ]
