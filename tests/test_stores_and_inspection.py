"""Tests for store categories, store rankings, column profiles and histograms."""

from __future__ import annotations

import math

import pytest

from mealclock.operators import inspection, stores
from mealclock.runtime import create_small_dataframe
from mealclock.schema import BUSY, CLEAN_CATEGORY
from tests.made_up import make_df, order


@pytest.mark.parametrize(
    ("entered", "expected"),
    [
        (["b", "a", "b", "a", None], "a"),
        ([None, None, None, "z"], "z"),
        ([None, None], None),
        (["a", "B"], "B"),
        (["\U0001f95f", "\uff50"], "\uff50"),
    ],
)
def test_every_order_gets_the_most_frequent_category(spark, entered, expected):
    orders = make_df(
        spark, (order(n, store_primary_category=name) for n, name in enumerate(entered))
    )
    cleaned_df = stores.with_clean_category(orders).select(CLEAN_CATEGORY)
    assert cleaned_df.collect() == [(expected,)] * len(entered)


@pytest.mark.parametrize(
    "rank", [stores.busiest_stores, stores.approximate_busiest_stores]
)
def test_ranking_breaks_ties_by_lowest_store_id(spark, rank):
    store_ids = [9, 9, 9, 7, 7, 5, 5, 3, None, None, None, None]
    orders = make_df(
        spark, (order(n, store_id=store) for n, store in enumerate(store_ids))
    )
    assert sorted(rank(orders, 2).collect()) == [(5, 2, 2), (9, 3, 1)]
    assert rank(orders, 10).count() == 4
    assert rank(orders.where("store_id IS NULL")).isEmpty()


def test_approximate_ranking_is_within_tolerance_when_stores_exceed_sketch_capacity(
    spark,
):
    orders = spark.range(200_000).selectExpr("if(id % 2 = 0, id % 20, id) AS store_id")
    top_stores = stores.approximate_busiest_stores(orders).collect()
    assert {row.store_id for row in top_stores} == set(range(0, 20, 2))
    assert all(abs(row.store_orders - 10_000) <= 200 for row in top_stores)


def test_approximate_ranking_returns_full_top_n_without_heavy_hitters(spark):
    orders = spark.range(100_000).selectExpr("id AS store_id")
    assert stores.approximate_busiest_stores(orders).count() == 10


def test_approximate_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    orders = spark.range(300_000).selectExpr(
        "nullif(id % 3, 2) AS market_id", "id AS store_id"
    )
    baseline_counts = stores.approximate_store_counts(orders).drop("n_orders").collect()
    duplicated_df = orders.union(orders.where("store_id % 5 = 0")).repartition(5)
    counts_with_duplicates = (
        stores.approximate_store_counts(duplicated_df).drop("n_orders").collect()
    )
    assert sorted(counts_with_duplicates) == sorted(baseline_counts)
    assert [row[1:] for row in baseline_counts] == [
        pytest.approx((100_000, 300_000), rel=0.05)
    ] * 2


def test_column_profile_counts_missing_and_distinct_values(spark):
    busy = [0.0, -0.0, 1.0, math.nan, math.inf, None]
    orders = [
        order(n, store_primary_category="", **{BUSY: value})
        for n, value in enumerate(busy)
    ]
    profile = {
        row[0]: row[1:]
        for row in inspection.column_profile(make_df(spark, orders)).collect()
    }
    assert len(profile) == 17
    assert profile[BUSY] == ("double", 6, 3, 2)
    assert profile["store_primary_category"] == ("string", 6, 0, 1)


def test_column_profile_of_an_empty_table(spark):
    profile = inspection.column_profile(make_df(spark, [])).collect()
    assert [row[2:] for row in profile] == [(0, 0, 0)] * 17


def test_histogram_includes_upper_bound_in_last_bin_and_keeps_empty_bins(spark):
    values = create_small_dataframe(
        spark, [(0.0,), (0.0,), (4.0,), (4.0,)], "value double"
    )
    bins = sorted(inspection.z_score_histogram(values, "value", n_bins=4).collect())
    assert bins == [(1, -1, -0.5, 2), (2, -0.5, 0, 0), (3, 0, 0.5, 0), (4, 0.5, 1, 2)]


@pytest.mark.parametrize("n_rows", [0, 3])
def test_constant_column_has_empty_histogram_and_null_z_scores(spark, n_rows):
    values = create_small_dataframe(spark, [(0.1,)] * n_rows, "value double")
    assert inspection.z_score_histogram(values, "value").isEmpty()
    assert (
        inspection.with_overall_z_scores(values, "value").collect()
        == [(0.1, None)] * n_rows
    )
