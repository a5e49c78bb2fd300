"""Tests for outlier trimming, exact medians and store profiles."""

from __future__ import annotations

import statistics

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from mealclock.operators.group_stats import GroupedValues, distributed_medians
from mealclock.operators.profiles import store_profiles, store_weekday_profiles
from mealclock.runtime import create_small_dataframe
from tests.made_up import make_df, order


def make_orders_with_prep_times(spark, prep_times):
    return make_df(
        spark,
        (
            order(order_id, 600 + prep_time)
            for order_id, prep_time in enumerate(prep_times)
        ),
    )


def test_trims_outlier_beyond_three_stddevs(spark):
    profile = store_profiles(
        make_orders_with_prep_times(spark, [100] * 10 + [1000])
    ).first()
    assert profile[1:] == (10, 100, 100, 100, 100, 0)


def test_keeps_outlier_within_three_stddevs(spark):
    profile = store_profiles(
        make_orders_with_prep_times(spark, [100] * 9 + [1000])
    ).first()
    assert profile[1:] == pytest.approx((10, 100, 1000, 100, 190, 284.605), abs=1e-3)


def test_keeps_values_at_exactly_three_stddevs(spark):
    assert (
        store_profiles(make_orders_with_prep_times(spark, [700, 1300] + [1000] * 17))
        .first()
        .n_orders
        == 19
    )


@pytest.mark.parametrize("preps", [[], [100], [100.1] * 7, [0, -5, 100]])
def test_store_without_variance_has_no_profile(spark, preps):
    assert store_profiles(
        make_orders_with_prep_times(spark, preps).repartition(3)
    ).isEmpty()


def test_store_profile_ignores_orders_with_zero_items(spark):
    orders_df = make_orders_with_prep_times(spark, [100, 200]).union(
        make_df(spark, [order(9, total_items=0)])
    )
    assert store_profiles(orders_df).first()[1:6] == (2, 100, 200, 150, 150)


def test_weekday_profile_has_null_stddev_for_single_order(spark):
    assert store_weekday_profiles(make_orders_with_prep_times(spark, [100])).first()[
        2:
    ] == (1, *[100] * 4, None)


def test_constant_groups_have_exact_mean_and_zero_stddev(cramped):
    df = cramped.range(0, 724, numPartitions=7)
    values_df = df.selectExpr("id AS order_id", "id < 21 AS is_small", "0.1D AS value")
    groups = GroupedValues.of(values_df, ["is_small"], "value")
    assert (
        groups.describe().select("median", "mean", "std").collect()
        == [(0.1, 0.1, 0)] * 2
    )
    assert groups.trimmed().describe().isEmpty()


def test_only_groups_that_fit_in_one_task_are_colocated(cramped):
    values_df = cramped.range(3000).selectExpr(
        "id AS order_id", "if(id < 1000, 0, id % 50) AS key"
    )
    groups = GroupedValues.of(values_df, ["key"], "order_id")
    assert max(size for _, size in groups.small.groupBy("key").count().collect()) == 40
    assert groups.large.groupBy("key").sum("count").collect() == [(0, 1040)]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(-50, 10**6).map(lambda n: n / 7), min_size=1), min_size=1
    )
)
@example(
    [
        [5.0],
        [1.0, 2.0],
        [3.0] * 50 + [4.0] * 50,
        [1.0, 1.0 + 2e-16, 1.0 + 4e-16, 1e9, -1e9],
    ]
)
def test_distributed_medians_are_exact(spark, groups):
    rows = [(key, value, 1) for key, values in enumerate(groups) for value in values]
    counts_df = create_small_dataframe(spark, rows, "key int, value double, count long")
    medians_df = distributed_medians(counts_df, ["key"])
    assert dict(medians_df.collect()) == dict(enumerate(map(statistics.median, groups)))
