"""Test hard-negative mining against brute-force scoring with arbitrary-precision integers."""

from __future__ import annotations

import math
from dataclasses import replace
from operator import mul

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mealclock.llm.hard_negatives import HardNegativeMiner
from mealclock.llm.length_buckets import (
    NormBucket,
    find_top_k_per_band,
    build_norm_buckets,
)
from mealclock.runtime import create_small_dataframe
from tests.compare import physical_plan
from tests.llm.corpus import sort_rows, collect_sorted

SMALL_SHARD_MINER = HardNegativeMiner(shard_values=400)


def make_embeddings_df(spark, rows, label_type="int"):
    df = create_small_dataframe(
        spark, rows, f"vec_id long, label {label_type}, embedding array<double>"
    )
    conflicting_names = (
        "vector",
        "row",
        "shard",
        "piece",
        "n_pieces",
        "score",
        "rank",
        "is_anchor",
        "a.b",
    )
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in conflicting_names)
    ).repartition(3)


def brute_force_hard_negatives(rows, miner, every):
    valid_rows = sorted(
        (vec_id, label, [math.floor(miner.scale * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector, *(vector or ()))
        and all(map(math.isfinite, vector))
    )
    by_id = {vec_id: row for vec_id, *row in reversed(valid_rows)}
    for anchor in (vec_id for vec_id in by_id if vec_id % every == 0):
        label, vector = by_id[anchor]
        scores = {
            n: sum(map(mul, vector, other))
            for n, (_, other) in by_id.items()
            if n != anchor
        }
        ranked = sorted(scores, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked if by_id[n][0] == label][
            : miner.n_positives
        ]:
            low, high = (
                miner.min_percent * scores[positive],
                miner.max_percent * scores[positive],
            )
            negatives = [
                n
                for n in ranked
                if by_id[n][0] != label and low <= 100 * scores[n] <= high
            ]
            for rank, negative in enumerate(negatives[: miner.n_negatives], start=1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def assert_equals_brute_force(spark, rows, miner, every, label_type="int"):
    result_df = miner.mine(
        make_embeddings_df(spark, rows, label_type), F.col("vec_id") % every == 0
    )
    expected = sort_rows(brute_force_hard_negatives(rows, miner, every))
    assert expected and collect_sorted(result_df) == expected
    return result_df


def everything(queries, rows):
    return np.ones((len(queries), len(rows)), bool)


def test_handles_edge_cases_skewed_labels_and_duplicates_across_shards(cramped):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(450, 6)) * rng.lognormal(size=(450, 1))
    vectors[rng.random(450) < 1 / 3] = vectors[0]
    labels = np.where(rng.random(450) < 1 / 3, 0, rng.integers(60, size=450))
    rows = [*zip(range(-50, 400), labels.tolist(), vectors.tolist(), strict=True)]
    edge_cases = (
        None,
        [],
        [0.0] * 6,
        [1.0, -2.0],
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf, 1.0],
    )
    rows += [(400 + 4 * n, 0, vector) for n, vector in enumerate(edge_cases)]
    rows += [
        (None, 0, [9.0] * 6),
        (500, None, [9.0] * 6),
        (504, 99, [1.0]),
        (8, -1, [2.0] * 6),
    ]
    result_df = assert_equals_brute_force(
        cramped, rows + rows[:20], SMALL_SHARD_MINER, every=4
    )
    assert "Cartesian" not in physical_plan(
        result_df
    ) and "NestedLoop" not in physical_plan(result_df)


def test_handles_ties_and_scores_on_band_boundaries(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (300, 3)) + 0.5
    labels = rng.choice(list("abc"), 300)
    rows = [*zip(range(300), labels.tolist(), vectors.tolist(), strict=True)]
    miner = HardNegativeMiner(2, 40, min_percent=50, max_percent=100, scale=1)
    assert_equals_brute_force(spark, rows, miner, every=3, label_type="string")


def test_scores_beyond_double_precision_are_exact(spark):
    vectors = np.random.default_rng(2).integers(2**27, 2**29, (120, 4)).astype(float)
    rows = [(n, n % 3, vector) for n, vector in enumerate(vectors.tolist())]
    assert_equals_brute_force(spark, rows, replace(SMALL_SHARD_MINER, scale=1), every=5)
    with pytest.raises(ValueError, match="64 bits"):
        SMALL_SHARD_MINER.mine(make_embeddings_df(spark, rows), F.lit(True))


@pytest.mark.parametrize("rows", [[], [(1, 0, [1.0])], [(0, 0, [1.0]), (1, 1, [0.7])]])
def test_returns_no_triplets_without_rows_anchors_or_positives(spark, rows):
    assert SMALL_SHARD_MINER.mine(
        make_embeddings_df(spark, rows), F.col("vec_id") == 0
    ).isEmpty()


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 7),
    st.sampled_from([1, 3, 1000]),
    st.integers(1, 4),
)
def test_pruning_preserves_all_matches(seed, n_dims, max_abs, k):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        rng.integers(-max_abs, max_abs + 1, (n, n_dims)) for n in (200, 10)
    )
    scores = queries @ vectors.T
    lows, highs = (
        np.take_along_axis(scores, rng.integers(200, size=(10, 3)), 1) for _ in "lh"
    )
    actual = find_top_k_per_band(
        list(build_norm_buckets(vectors)), queries, lows, highs, k, everything
    )
    expected = [
        (query, band, row, scores[query, row])
        for (query, band), low in np.ndenumerate(lows)
        for row in [
            row
            for row in np.argsort(-scores[query], kind="stable")
            if low <= scores[query, row] <= highs[query, band]
        ][:k]
    ]
    assert list(zip(*actual, strict=True)) == expected


@pytest.mark.parametrize(("length_spread", "share"), [(0, 0.25), (1, 0.005)])
def test_coordinate_and_norm_pruning_skips_scoring_most_pairs(
    monkeypatch, length_spread, share
):
    rng = np.random.default_rng(3)
    n_scored = []
    verify = NormBucket.verify
    directions = rng.normal(size=(20_000, 8)) ** 3
    norms = 1000 * rng.lognormal(0, length_spread, (20_000, 1))
    vectors = (directions / np.linalg.norm(directions, axis=1)[:, None] * norms).astype(
        np.int64
    )

    def count_and_verify(bucket, queries, candidates, needed):
        n_scored.append(candidates.sum())
        return verify(bucket, queries, candidates, needed)

    monkeypatch.setattr(NormBucket, "verify", count_and_verify)
    queries = vectors[:100]
    limit = np.full((100, 1), 2**62)
    *_, scores = find_top_k_per_band(
        list(build_norm_buckets(vectors)), queries, -limit, limit, 5, everything
    )
    assert scores.tolist() == np.sort(queries @ vectors.T)[:, :-6:-1].ravel().tolist()
    assert sum(n_scored) < share * len(queries) * len(vectors)


@pytest.mark.parametrize("wrong", [{"n_negatives": 0}, {"min_percent": 96}])
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        HardNegativeMiner(**wrong)
