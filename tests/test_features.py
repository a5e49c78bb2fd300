"""Tests for the feature table: one-hot encoding, scaling, persistence and data leakage."""

from __future__ import annotations

import csv
import gzip
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mealclock.functions.splits import holdout_split
from mealclock.operators.encoding import Vocabulary, column_name, feature_name
from mealclock.operators.scaling import Scaler
from mealclock.plans.features import (
    NUMERIC_FEATURES,
    FeatureState,
    build_features,
    count_drop_reasons,
)
from mealclock.runtime import materialize, create_small_dataframe
from mealclock.schema import LABEL, MissingColumnsError
from mealclock.sources.tables import read_deliveries, read_new_orders
from mealclock.sources.versions import Bundle
from tests.compare import assert_same_rows
from tests.made_up import make_df, order


@pytest.fixture(scope="module")
def history(spark, made_up_dir):
    return read_deliveries(spark, made_up_dir)


@pytest.fixture(scope="module")
def table(history):
    return build_features(history)


@settings(database=None)
@given(st.text())
def test_feature_name_round_trips_through_column_name(name):
    assert feature_name(column_name(name)) == name
    assert column_name(name) == column_name(name).lower()


def test_vocabulary_sorts_categories_and_encodes_unseen_values_as_zeros(spark):
    schema = "code long, kind string"
    train_df = create_small_dataframe(
        spark, [(10, "b"), (2, "B"), (-1, None), (2, "it's")], schema
    )
    vocabulary = Vocabulary.fit(train_df, ["code", "kind"])
    assert vocabulary.values == {"code": [-1, 2, 10], "kind": ["B", "b", "it's"]}

    df = create_small_dataframe(spark, [(10, "it's"), (-1, "new"), (None, "B")], schema)
    assert vocabulary.encode(df).collect() == [
        (0, 0, 1, 0, 0, 1),
        (1, 0, 0, 0, 0, 0),
        (0, 0, 0, 1, 0, 0),
    ]
    assert [names for (names,) in df.select(vocabulary.active_dummies()).collect()] == [
        ["code__10", "kind__it's"],
        ["code__-1"],
        ["kind__B"],
    ]


def test_vocabulary_raises_when_max_dummies_is_exceeded(spark):
    with pytest.raises(ValueError, match="over 5 dummy columns"):
        Vocabulary.fit(spark.range(6), ["id"], max_dummies=5)


@pytest.mark.parametrize("n_values", [0, 100, 101, 150, 5000])
def test_fit_while_storing_collects_all_categories_or_raises(spark, n_values):
    df = spark.range(0, 3 * n_values + 1, 1, 4)
    sources = {"kind": F.expr(f"if(id < {3 * n_values}, string(id DIV 3), NULL)")}

    def materialize_subset(observed_df):
        return materialize(observed_df.where("id < 2"))

    if n_values > 100:
        with pytest.raises(ValueError, match="over 100"):
            Vocabulary.fit_while_storing(
                df, sources, materialize_subset, max_dummies=100
            )
    else:
        _, vocabulary = Vocabulary.fit_while_storing(
            df, sources, materialize_subset, max_dummies=100
        )
        assert vocabulary.values == {"kind": sorted(map(str, range(n_values)))}


def test_scaler_uses_population_stddev_and_only_centres_constant_columns(spark):
    df = create_small_dataframe(
        spark, [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "a double, b double"
    )
    scaler = Scaler.fit(df, F.array("a", "b"), ["a", "b"])
    expected = [[-(1.5**0.5), 0], [0, 0], [1.5**0.5, 0]]
    np.testing.assert_allclose(scaler.scale_columns(df).collect(), expected)
    scaled = df.select(scaler.scale_array(F.array("a", "b"))).collect()
    np.testing.assert_allclose([values for (values,) in scaled], expected)
    assert (scaler.means[1], scaler.deviations[1]) == (0.1, 1)


def test_build_features_raises_on_missing_required_column(history):
    with pytest.raises(MissingColumnsError, match="total_items"):
        build_features(history.drop("total_items"))


def test_leak_free_training_features_are_independent_of_test_orders(history):
    is_train = holdout_split() == "train"
    train_table = build_features(history.where(is_train))
    full_table = build_features(history, leak_free=True)
    assert full_table.feature_names == train_table.feature_names
    assert_same_rows(
        full_table.wide().where(is_train).toArrow(), train_table.wide().toArrow()
    )
    assert not full_table.rows.where(~is_train).isEmpty()


def test_reloaded_state_produces_training_columns_for_new_orders(
    spark, table, made_up_dir, tmp_path
):
    table.state.to_bundle().save(spark, str(tmp_path))
    reloaded = FeatureState.from_bundle(Bundle.load(spark, str(tmp_path)))
    new_orders_df = read_new_orders(spark, made_up_dir)
    wide_df = reloaded.transform(new_orders_df).wide()
    assert wide_df.columns == table.wide().drop(LABEL).columns
    assert_same_rows(
        wide_df.toArrow(), table.state.transform(new_orders_df).wide().toArrow()
    )


def test_wide_output_contains_standardized_dummy_columns(table):
    scaled, _ = table.matrix().standardized()
    train = scaled.wide().where("split = 'train'").toArrow().to_pandas()
    dummies = train[
        [column_name(name) for name in table.feature_names[len(NUMERIC_FEATURES) :]]
    ]
    np.testing.assert_allclose(dummies.mean(), 0, atol=1e-12)
    assert set(dummies.std(ddof=0).round(9)) == {0, 1}


def test_feature_table_is_empty_when_no_store_has_a_profile(spark):
    single_order_df = make_df(spark, [order(0)])
    empty_table = build_features(single_order_df)
    assert empty_table.feature_names == NUMERIC_FEATURES
    assert (
        empty_table.wide().isEmpty()
        and empty_table.matrix().standardized()[0].rows.isEmpty()
    )
    assert count_drop_reasons(single_order_df).where("n_orders > 0").collect() == [
        ("no_store_profile", 1)
    ]
