"""Tests that lookups match a plain join regardless of join strategy."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mealclock.operators.lookup import Lookup, salted_cogroup
from mealclock.runtime import short_lived_results
from tests.compare import counting_jobs, physical_plan


def make_skewed_df(spark):
    """Build a skewed DataFrame where a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 101 END"
    return spark.range(9000).selectExpr("id AS order_id", f"{key_expr} AS key")


def make_even_key_lookup(spark):
    return Lookup(
        spark.range(0, 100, 2).selectExpr("id AS key", "string(id) AS name"), ["key"]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(cramped, how):
    df = make_skewed_df(cramped)
    lookup = make_even_key_lookup(cramped)
    expected = df.join(lookup.table, "key", how).orderBy("order_id").collect()
    assert lookup.attach(df, how).orderBy("order_id").collect() == expected


def test_hot_keys_are_spread_across_partitions(cramped):
    joined_df = make_even_key_lookup(cramped).attach(make_skewed_df(cramped), "left")
    grouped_by_key = joined_df.withColumn("task", F.spark_partition_id()).groupBy("key")
    partitions_per_key = dict(grouped_by_key.agg(F.count_distinct("task")).collect())
    assert partitions_per_key.pop(0) > 1 and partitions_per_key.pop(None) > 1
    assert set(partitions_per_key.values()) == {1}


def test_broadcasts_only_tables_within_size_threshold(spark, cramped):
    assert "SortMergeJoin" not in physical_plan(
        make_even_key_lookup(spark).attach(make_skewed_df(spark))
    )
    assert "SortMergeJoin" in physical_plan(
        make_even_key_lookup(cramped).attach(make_skewed_df(cramped))
    )


@pytest.mark.parametrize(
    "payload", ["repeat('x', 1000000)", "array_repeat(0D, 200000)"]
)
def test_size_estimate_accounts_for_long_strings_and_arrays(spark, payload):
    assert not Lookup(
        spark.range(40).selectExpr("id", f"{payload} AS payload"), ["id"]
    ).is_small


@pytest.mark.parametrize("n_rows", [0, 50])
def test_table_is_materialized_and_measured_in_one_job(cramped, n_rows):
    df = (
        cramped.range(99)
        .where(f"id < {n_rows}")
        .selectExpr("id", "repeat('é', id) AS text")
    )
    with counting_jobs(cramped) as n_jobs:
        written = Lookup(df, ["id"])
        assert n_jobs() == 1
        with short_lived_results():
            cached = Lookup(df, ["id"])
        assert n_jobs() == 2
    for lookup in (written, cached, Lookup(df, ["id"], stored=True)):
        assert (lookup.n_rows, lookup.n_bytes) == (
            n_rows,
            sum(40 + 2 * n for n in range(n_rows)),
        )


def test_salted_cogroup_bounds_left_batches_and_replicates_right_rows(spark):
    def count_rows(left, right):
        return pa.table({"n_visitors": [left.num_rows], "n_hosts": [right.num_rows]})

    left_df = spark.range(3000).selectExpr("id AS order_id", "0L AS key")
    right_df = spark.range(14).selectExpr("id", "id % 2 AS key")
    schema = "n_visitors long, n_hosts long"
    batches = salted_cogroup(
        left_df, right_df, ["key"], count_rows, schema, shift_size=500
    ).collect()
    assert sum(batch.n_visitors for batch in batches) == 3000
    assert all(batch.n_visitors < 600 and batch.n_hosts == 7 for batch in batches)
