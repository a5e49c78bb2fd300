"""Tests that Bloom-filtered joins match regular joins and shuffle few rows."""

from __future__ import annotations

import pytest

from mealclock.operators.bloom import BLOCK_BYTES, BloomFilter
from mealclock.operators.lookup import Lookup
from mealclock.runtime import FILTER_BYTES


def make_sparse_keys_df(session, n_rows):
    return session.range(0, 10 * n_rows, 10).selectExpr(
        "id AS key", "string(id) AS name"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_filtered_join_matches_regular_join(cramped, how):
    # Skewed join key: a third of the rows have key 0, and a third have a null key.
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    df = cramped.range(6000).selectExpr(
        "id AS order_id", key_expr, "1 AS _bloom_hash", "2 AS `a.b`"
    )
    lookup = Lookup(make_sparse_keys_df(cramped, 500), ["key"])
    expected_df = df.join(lookup.table, "key", how).orderBy("order_id")
    actual_df = lookup.attach_to_few(df, how).orderBy("order_id")
    assert (
        actual_df.columns == expected_df.columns
        and actual_df.collect() == expected_df.collect()
    )


def test_join_handles_mismatched_key_types_and_empty_lookup(cramped):
    df = cramped.range(100).selectExpr("int(id) AS key")
    lookup = Lookup(make_sparse_keys_df(cramped, 5), ["key"])
    assert lookup.attach_to_few(df, spread_by=None).count() == 5
    empty_lookup = Lookup(df.where("key < 0"), ["key"])
    assert empty_lookup.attach_to_few(df, "left_anti", spread_by=None).count() == 100


@pytest.mark.parametrize(
    ("n_blocks", "false_share"), [(1000, 0.003), (100, 0.04), (50, 0.35)]
)
def test_filter_respects_size_limit_without_false_negatives(
    spark, n_blocks, false_share
):
    session = spark.newSession()
    session.conf.set(FILTER_BYTES, str(n_blocks * BLOCK_BYTES))
    bloom = BloomFilter.of(make_sparse_keys_df(session, 6400), ["key"], 6400)
    candidates_df, _ = bloom.split(session.range(64_000).toDF("key"))
    true_positives, false_positives = candidates_df.selectExpr(
        *(f"count_if(key % 10 {op} 0)" for op in "=>")
    ).first()
    assert bloom.blocks.count() <= n_blocks
    assert true_positives == 6400 and false_positives < false_share * 57_600


def test_filter_is_skipped_for_too_many_keys(spark):
    assert BloomFilter.of(make_sparse_keys_df(spark, 1), ["key"], n_rows=10**9) is None
