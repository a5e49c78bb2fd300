"""Tests for per-order column expressions against hand-computed values."""

from __future__ import annotations

import hashlib
import math
from datetime import datetime

import pytest

from mealclock.functions import orders as formulas
from mealclock.functions.splits import uniform_hash, fold, holdout_split
from mealclock.functions.supply import SUPPLY_COLUMNS, RatioFillValues, supply_columns
from mealclock.operators.cleaning import filter_plausible_orders
from mealclock.operators.load import ratio_fill
from mealclock.schema import BUSY, ONSHIFT, ORDERS, OUTSTANDING, MissingColumnsError
from mealclock.sources.tables import conform_to_schema
from tests.made_up import make_df, order


def test_duration_and_calendar_columns(spark):
    late_night_order = order(
        0, 1800, created_at=datetime(2024, 1, 1, 23, 50), total_items=3
    )
    result_df = make_df(spark, [late_night_order]).select(
        formulas.duration(),
        formulas.estimated_non_prep_seconds(),
        formulas.prep_seconds_per_item(),
        *formulas.calendar_columns().values(),
    )
    assert result_df.first() == (1800, 600, 400, 23, 0)


def test_duration_preserves_fractional_seconds_and_ignores_dst(cramped):
    dst_gap_order = order(0, 2400.25, created_at=datetime(2024, 3, 10, 2, 30))
    result_df = make_df(cramped, [dst_gap_order]).select(
        formulas.duration(), *formulas.calendar_columns().values()
    )
    assert result_df.first() == (2400.25, 2, 6)


def test_prep_is_null_without_items_or_finite_estimates(spark):
    orders = [
        order(0, total_items=0),
        order(1, estimated_order_place_duration=math.nan),
        order(2, estimated_order_place_duration=-math.inf),
        order(3, None),
    ]
    assert (
        make_df(spark, orders).select(formulas.prep_seconds_per_item()).collect()
        == [(None,)] * 4
    )


def test_plausible_duration_bounds_are_exclusive(spark):
    orders = [
        order(n, seconds) for n, seconds in enumerate((600, 601, 86399, 86400, None))
    ]
    valid_df = filter_plausible_orders(make_df(spark, orders)).select(
        formulas.duration()
    )
    assert sorted(valid_df.collect()) == [(601,), (86399,)]


def test_division_by_zero_is_handled_per_ratio(spark):
    loads = [(4, 8, 2), (10, 4, 5), (3, 0, 0), (0, 0, 0), (None, None, None)]
    orders = make_df(
        spark,
        (
            order(
                order_id, **dict(zip((ONSHIFT, BUSY, OUTSTANDING), load, strict=True))
            )
            for order_id, load in reversed(list(enumerate(loads)))
        ),
    )
    supply_df = orders.withColumns(supply_columns(ratio_fill(orders))).orderBy(
        "order_id"
    )
    assert supply_df.select(*SUPPLY_COLUMNS).collect() == [
        (-4, -2, -2, 0.5, 4, 2),
        (6, -5, 1.2, 2.5, 0.8, 2),
        (3, -3, 6, 10, 0, 0),
        (0, 0, None, None, 0, None),
        (None, None, None, None, 0, None),
    ]


def test_ratios_never_overflow(spark):
    orders = make_df(
        spark, [order(0, **{ONSHIFT: 1.5e308, BUSY: -1.5e308, OUTSTANDING: 1e-300})]
    )
    assert ratio_fill(orders) == RatioFillValues()
    row = (
        orders.withColumns(supply_columns(RatioFillValues()))
        .select(*SUPPLY_COLUMNS)
        .first()
    )
    assert all(value is None or math.isfinite(value) for value in row)


def test_splits_and_folds_depend_only_on_order_id(spark):
    def expected_hash(text):
        return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32

    ids_df = spark.range(200).withColumnRenamed("id", "order_id")
    assignments_df = ids_df.select(
        "order_id", uniform_hash("42"), holdout_split(), fold()
    )
    for order_id, hash_value, split, fold_id in assignments_df.collect():
        assert hash_value == expected_hash(f"{order_id}:42")
        assert split == ("test" if hash_value < 0.2 else "train")
        assert fold_id == int(5 * expected_hash(f"{order_id}:fold:42"))


def test_schema_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="store_id, subtotal"):
        conform_to_schema(make_df(spark, []).drop("subtotal", "store_id"), ORDERS)
