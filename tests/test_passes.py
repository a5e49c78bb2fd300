"""Tests for task counts, shuffles and summation order in aggregation passes over many blocks."""

from __future__ import annotations

import threading

import numpy as np
from pyspark import RDD
from pyspark.sql import functions as F

from mealclock.models import matrix as matrices
from mealclock.models import passes
from mealclock.models.boosting import Booster, fit_boosters
from mealclock.models.matrix import Examples
from tests.made_up import make_matrix


def test_small_aggregates_over_many_blocks_use_few_tasks_and_no_shuffle(
    spark, monkeypatch
):
    x = np.random.default_rng(0).normal(size=(800, 3))
    monkeypatch.setattr(matrices, "_MAX_PARTITION_ROWS", 40)
    examples = Examples.of(make_matrix(spark, x, 50 + x[:, 0] * x[:, 1]).rows)
    assert examples.binned.rdd.getNumPartitions() == 20
    original_collect = RDD.collect
    task_counts = set()
    booster = Booster(n_trees=2, max_depth=2)

    def spy_collect(rdd):
        task_counts.add(rdd.getNumPartitions())
        return original_collect(rdd)

    monkeypatch.setattr(RDD, "collect", spy_collect)
    unshuffled_model = booster.fit(examples)
    assert task_counts == {2 * spark.sparkContext.defaultParallelism}

    task_counts.clear()
    monkeypatch.setattr(passes, "_MAX_UNSHUFFLED", 0)
    assert booster.fit(examples) == unshuffled_model and task_counts == {2}


def test_fits_run_in_concurrent_groups_and_produce_identical_models(spark, monkeypatch):
    x = np.random.default_rng(1).normal(size=(800, 3))
    monkeypatch.setattr(matrices, "_MAX_PARTITION_ROWS", 400)
    examples = Examples.of(make_matrix(spark, x, 50 + x.sum(axis=1)).rows)
    boosters = [(Booster(n_trees=2, max_depth=2, seed=seed), None) for seed in range(6)]
    original_totals = passes.totals
    barrier = threading.Barrier(2, timeout=120)
    batch_sizes = []

    def spy_totals(blocks, aggregators, *limits):
        batch_sizes.append(len(aggregators))
        if len(aggregators) == 3:
            barrier.wait()
        return original_totals(blocks, aggregators, *limits)

    monkeypatch.setattr(passes, "totals", spy_totals)
    concurrent_models = fit_boosters(examples, F.lit(False), boosters)
    assert batch_sizes == [6, 12, 3, 3, 3, 3]
    monkeypatch.setattr(passes, "_FITS_PER_LANE", len(boosters))
    assert fit_boosters(examples, F.lit(False), boosters) == concurrent_models


def test_tasks_preaggregate_blocks_and_rounding_is_independent_of_partitioning(
    spark, monkeypatch
):
    values = np.random.default_rng(2).lognormal(0, 9, (125, 30))
    blocks = list(enumerate(values))
    original_collect = RDD.collect
    collected_counts = []

    def spy_collect(rdd):
        collected_counts.append(len(partial_sums := original_collect(rdd)))
        return partial_sums

    def sum_blocks(indexed_blocks, n_tasks, limit):
        blocks_rdd = spark.sparkContext.parallelize(indexed_blocks, n_tasks)
        return passes.totals(blocks_rdd, [np.copy], len(blocks), limit)[0].tolist()

    monkeypatch.setattr(RDD, "collect", spy_collect)
    total = sum_blocks(blocks, 1, 200)
    assert collected_counts == [16]
    assert (
        total
        == sum_blocks(blocks, 3, 200)
        == sum_blocks(blocks[::2] + blocks[1::2], 2, 16)
    )
    np.testing.assert_allclose(total, values.sum(axis=0))
    assert sum_blocks(blocks[3:], 1, 200) == sum_blocks(blocks[3:], 3, 16)
    np.testing.assert_allclose(sum_blocks(blocks[3:], 2, 16), values[3:].sum(axis=0))


def test_task_with_full_block_range_emits_one_partial_sum(spark, monkeypatch):
    blocks = spark.sparkContext.parallelize([(n, np.ones(1)) for n in range(35)], 35)
    original_collect, partial_sums = RDD.collect, []
    monkeypatch.setattr(passes, "_FAN_IN", 5)
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: partial_sums.extend(original_collect(rdd)) or partial_sums,
    )

    def check_block_count():
        assert (yield np.copy) == 35

    passes.SharedBlocks(spark, blocks, lambda state: state)._side_by_side(
        [check_block_count()], 1
    )
    assert [span for span, _ in partial_sums] == [
        (start, 8) for start in range(0, 35, 8)
    ]
