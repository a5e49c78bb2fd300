"""Tests for checkpointing, intermediate storage and concurrent step execution."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from mealclock.runtime import (
    CHECKPOINT_DIR,
    run_concurrently,
    iterations,
    run_in_steps,
    scratch_folder,
    shared_folder,
    ensure_min_parallelism,
    store_columns,
)


def first_file(table):
    return Path(urlparse(table.inputFiles()[0]).path)


def make_stub_session(master, conf):
    """Stub a session for checkpoint directory tests; a real one cannot change its master."""
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {CHECKPOINT_DIR: "hdfs:///shared/"})
    assert shared_folder(session) == "hdfs:///shared"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(make_stub_session(master, {}))


def test_local_session_reuses_default_checkpoint_dir():
    session = make_stub_session("local[4]", {})
    assert shared_folder(session) == shared_folder(session)


def test_concurrent_steps_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "kitchen")
    results = run_concurrently(spark, lambda: 1, lambda: sc.getLocalProperty("team"))
    assert results == [1, "kitchen"]


def test_concurrent_step_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_iterations_recover_from_cache_loss_and_unpersist_on_exit(spark):
    states = [spark.sparkContext.range(10)]
    with iterations(spark, checkpoint_every=3) as persist_state:
        for step in range(1, 7):
            states.append(persist_state(states[-1].map(lambda x: x + 1)))
            assert states[-1].min() == step
            assert sum(state.is_cached for state in states) <= 2
            if step == 2:
                states[-1].unpersist(blocking=True)
    assert not any(state.is_cached for state in states)
    assert b"ParallelCollectionRDD" not in states[-1].toDebugString()


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    many_partitions_df = spark.range(100, numPartitions=50)
    assert ensure_min_parallelism(many_partitions_df, "id") is many_partitions_df
    repartitioned_df = ensure_min_parallelism(spark.range(100, numPartitions=1), "id")
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )


def test_steps_delete_intermediate_files_but_keep_input_and_final_result(spark):
    input_df = store_columns(spark.range(5), "given")
    files = []

    def add_one(df):
        assert [file for file in files[1:] if file.exists()] == []
        staged_df, _ = run_concurrently(
            spark, lambda: store_columns(df, "aside"), lambda: None
        )
        files.extend(map(first_file, (df, staged_df)))
        return staged_df.selectExpr("id + 1 AS id")

    result_df = run_in_steps(
        input_df, [(name, add_one) for name in ("one", "two", "three")]
    )
    assert sorted(row.id for row in result_df.collect()) == [3, 4, 5, 6, 7]
    assert [file.exists() for file in files] == [True] + [False] * 5


def test_scratch_root_is_restored_after_step_failure(spark):
    with pytest.raises(ZeroDivisionError):
        run_in_steps(spark.range(1), [("failing", lambda df: 1 / 0)])
    assert scratch_folder(spark, "later").rpartition("/")[0] == shared_folder(spark)


def test_iteration_state_is_not_serialised_twice_and_can_spill_to_disk(spark):
    with iterations(spark) as persist_state:
        storage_level = persist_state(spark.sparkContext.range(10)).getStorageLevel()
    assert storage_level.deserialized and storage_level.useDisk
