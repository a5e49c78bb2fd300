"""Tests for physical plan properties that determine performance on large tables."""

from __future__ import annotations

import re

import pytest

from mealclock.operators.lookup import Lookup
from mealclock.plans.features import HistoryStatistics, build_features
from mealclock.queries import evaluation, features, ingest, load, orders, profiles
from mealclock.sources.tables import read_deliveries
from tests.compare import counting_jobs, physical_plan


@pytest.mark.parametrize(
    "query",
    [
        orders.order_durations,
        orders.remove_outliers,
        orders.train_test_split,
        orders.lookup_orders,
        orders.complete_orders,
        load.supply_ratios,
        load.relative_abundances,
        profiles.store_prep_zscores,
        profiles.total_prep_estimates,
        evaluation.store_mean_baseline,
    ],
)
def test_orders_are_not_shuffled_when_lookups_are_small(spark, made_up_dir, query):
    plan = physical_plan(query(spark, made_up_dir))
    assert not re.search(r"\bExchange|Window|Python|Cartesian|NestedLoop", plan)


def test_lookup_filters_are_pushed_down(spark, made_up_dir):
    plan = physical_plan(orders.lookup_orders(spark, made_up_dir))
    assert re.search(
        r"PushedFilters: \[Or\(EqualTo\(store_id,5477\),And\(EqualTo\(market_id", plan
    )


def test_scans_prune_unused_columns(spark, made_up_dir):
    plan = physical_plan(orders.train_test_split(spark, made_up_dir))
    assert "ReadSchema: struct<order_id:bigint>" in plan


def test_each_export_line_is_split_once(spark, made_up_dir):
    plan = physical_plan(ingest.validate_order_export(spark, made_up_dir))
    assert plan.count("regexp_extract_all") == 1


def test_null_filter_does_not_recompute_features(spark, made_up_dir):
    plan = physical_plan(features.new_order_features(spark, made_up_dir))
    (null_filter,) = re.findall(r"atleastnnonnulls\(.*", plan)
    assert "CASE" not in null_filter and "cast" not in null_filter


def test_build_features_runs_no_extra_jobs_for_sizes_or_vocabularies(
    spark, made_up_dir
):
    # Disable adaptive query execution, which would run every shuffle as a separate job.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    history = read_deliveries(session, made_up_dir)
    with counting_jobs(session) as n_jobs:
        build_features(history)
        # Four history scans, one job for the store profiles, and three broadcasts.
        assert n_jobs() == 8


def test_build_features_scans_history_four_times(cramped, made_up_dir, monkeypatch):
    # Simulate a large history: shuffle store-level lookups and broadcast market-level ones.
    monkeypatch.setattr(
        Lookup, "is_small", property(lambda lookup: "store_id" not in lookup.keys)
    )
    history = read_deliveries(cramped, made_up_dir)
    rows_read = cramped.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    table = build_features(history.mapInArrow(count_rows, history.schema))
    assert table.rows.count() > 0 and rows_read.value == 4 * history.count()
    assert "Scan parquet" in physical_plan(table.rows)


def test_feature_codegen_stays_within_jit_method_size_limit(spark, made_up_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    history = read_deliveries(session, made_up_dir)
    labelled_df = HistoryStatistics.fit(history).labelled_rows(history)
    stages = labelled_df._jdf.queryExecution().debug().codegenToSeq()
    assert (
        max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size()))
        <= 8000
    )
