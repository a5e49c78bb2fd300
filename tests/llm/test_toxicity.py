"""Tests for the toxicity classifier against the published FTRL update rule and held-out labels."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from mealclock.llm import feature_counts, queries
from mealclock.llm.texts import Texts
from mealclock.llm.toxicity import Ftrl, HashedFeatures, train
from mealclock.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_sorted,
    sample,
    add_conflicting_columns,
)

# Synthetic skip-gram: two benign words that are toxic only in this order, with one word between.
EXAMPLES = [
    (
        f"{random_text(n, 8)} {first} {random_text(-n, 1)} {second} {random_text(n + 999, 8)}",
        int(first == "zork"),
    )
    for n in range(1, 400)
    for first, second in [("zork", "quux") if n % 4 == 0 else ("quux", "zork")]
]
SHARDED_FTRL = Ftrl(shard_bytes=12_000, shard_rows=200)


def examples(spark, rows, n_partitions=2):
    df = create_small_dataframe(spark, rows, "text string, toxic int").repartition(
        n_partitions
    )
    return add_conflicting_columns(df)


@pytest.fixture(scope="module")
def model(spark):
    return train(
        examples(spark, [*EXAMPLES, (None, 0), ("zork", None)]), learner=SHARDED_FTRL
    )


@pytest.mark.parametrize(
    "values", [[1.0] * 8, [0.0, 0.2, 0.5, 1.0, 1.5, 2.0, 3.0, 5.0]]
)
def test_ftrl_matches_per_coordinate_update_rule(values):
    learner = Ftrl(alpha=0.5, l1=0.7, l1_growth=0.0, l2=0.3, epochs=2)
    rng = random.Random(0)
    rows = [(sorted(rng.sample(range(8), 3)), rng.random() < 0.4) for _ in range(60)]
    z, n, x = [0.0] * 9, [0.0] * 9, [*values, 1.0]

    def compute_weight(i: int) -> float:
        l1 = learner.l1 if i < 8 else 0
        denominator = (learner.beta + math.sqrt(n[i])) / learner.alpha + learner.l2
        return (
            0.0 if abs(z[i]) <= l1 else -(z[i] - math.copysign(l1, z[i])) / denominator
        )

    for active_features, label in rows * 2:
        weights = {i: compute_weight(i) for i in [*active_features, 8]}
        error = 1 / (1 + math.exp(-sum(w * x[i] for i, w in weights.items()))) - label
        for i, w in weights.items():
            gradient = error * x[i]
            z[i] += (
                gradient
                - w * (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / learner.alpha
            )
            n[i] += gradient**2
    actual = learner.learn(
        [(np.int32(active_features), label) for active_features, label in rows],
        np.array(values),
    )
    np.testing.assert_allclose(
        actual, [x[i] * compute_weight(i) for i in range(9)], atol=1e-12
    )


def test_feature_values_are_squared_log_count_ratios():
    counts = np.array([[90, 0, 0, 0], [10, 10, 3, 0]])
    n_texts = np.array([90, 10])
    values = Ftrl(smoothing=10).feature_values(counts, n_texts)
    always_present, frequent_toxic, rare_toxic, unseen = values
    assert always_present == unseen == 0
    assert (frequent_toxic, rare_toxic) == pytest.approx(
        (math.log(11) ** 2, math.log(4) ** 2)
    )


def test_features_are_extracted_and_deduplicated_per_text():
    features = HashedFeatures(stems=())
    # Unigrams, bigrams, and skip-grams with gaps of one and two words.
    text_indices, _ = features.once_per_text(Texts.of(["a b c d", "e"]))
    assert np.bincount(text_indices).tolist() == [4 + 3 + 2 + 1, 1]
    _, hashes = features.once_per_text(Texts.of(["a a a", "A, b"]))
    assert sorted(Counter(hashes.tolist()).values()) == [1, 1, 1, 1, 2]


def extract_features(text: str | None) -> list[int]:
    return HashedFeatures().once_per_text(Texts.of([text or ""]))[1].tolist()


@pytest.mark.parametrize("batch_bytes", [2_000, 10**7])
def test_feature_counts_are_exact_for_any_batch_size(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(feature_counts, "_TALLIES_AT_ONCE", 10)
    rows = [*EXAMPLES, ("", 0), (None, 1)]
    expected = Counter(
        (feature, label) for text, label in rows for feature in extract_features(text)
    )
    actual = feature_counts.summarise_counts(
        create_small_dataframe(spark, rows, "text string, label int").repartition(3),
        HashedFeatures().once_per_text,
        lambda hashes, counts: [hashes, *counts],
        "feature long, harmless long, toxic long",
        batch_bytes,
    )
    assert set(collect_sorted(actual)) == {
        (feature, expected[feature, 0], expected[feature, 1]) for feature, _ in expected
    }


def test_training_matches_reference_implementation(spark, model):
    df = create_small_dataframe(spark, [*EXAMPLES, ("", 0)], "text string, label int")
    hashed_rows = sorted(
        collect_sorted(df.select(F.xxhash64("text", "label"), "text", "label"))
    )
    n_texts = Counter(label for *_, label in hashed_rows)
    shards = ([], [])
    counts = Counter(
        (feature, label)
        for _, text, label in hashed_rows
        for feature in extract_features(text)
    )
    base_rate = n_texts[1] / len(hashed_rows)
    prior = SHARDED_FTRL.smoothing / len(hashed_rows)
    values = {}
    for feature in sorted({feature for feature, _ in counts}):
        n_harmless = counts[feature, 0]
        n_toxic = counts[feature, 1]
        value = (
            math.log((n_toxic / n_texts[1] + prior) / (n_harmless / n_texts[0] + prior))
            ** 2
        )
        gradients = [base_rate * value] * n_harmless + [
            (base_rate - 1) * value
        ] * n_toxic
        penalty = SHARDED_FTRL.l1 + SHARDED_FTRL.l1_growth * math.hypot(*gradients)
        if len(gradients) >= SHARDED_FTRL.min_texts and abs(sum(gradients)) > penalty:
            values[feature] = value
    hashes = list(values)
    weights = Counter()
    intercept = 0.0
    for row_hash, text, label in hashed_rows:
        shards[row_hash % 2].append(
            (np.flatnonzero(np.isin(hashes, extract_features(text))), label)
        )
    for shard in shards:
        shard_weights = SHARDED_FTRL.learn(shard, np.array(list(values.values())))
        intercept += shard_weights[-1] / 2
        for i in np.concatenate([active_features for active_features, _ in shard]):
            weights[hashes[i]] += shard_weights[i] / (
                counts[hashes[i], 0] + counts[hashes[i], 1]
            )
    expected = {feature: weight for feature, weight in weights.items() if weight}
    assert dict(zip(model.hashes.tolist(), model.weights)) == pytest.approx(
        expected, abs=1e-8
    )
    assert model.intercept == pytest.approx(intercept, abs=1e-8)


@pytest.mark.parametrize("n_shards", [1, 32])
def test_learns_rare_insults_regardless_of_shard_count(spark, n_shards):
    # 60 synthetic insults, each appearing in 12 texts.
    insults = [f"q{n:02}x" for n in range(60)]
    rows = [
        (f"{random_text(n, 12)} {insult}", 1) for n, insult in enumerate(insults * 12)
    ]
    rows += [(random_text(n, 13), 0) for n in range(1000, 7480)]
    n_bytes = sum(len(text) for text, _ in rows)
    learner = Ftrl(shard_bytes=n_bytes // n_shards, shard_rows=len(rows) // n_shards)
    model = train(examples(spark, rows), learner=learner)
    unseen_texts = [random_text(n, 12) for n in range(9000, 9060)]
    assert (model.probabilities(Texts.of(unseen_texts)) < 0.5).all()
    toxic_texts = [f"{insult} {text}" for insult, text in zip(insults, unseen_texts)]
    assert (model.probabilities(Texts.of(toxic_texts)) >= 0.5).all()


def test_learns_skip_gram_across_shards_with_sparse_weights(spark, model):
    texts = [
        "Well, ZORK you, quux!",
        "quux you zork",
        random_text(5, 100_000) + " zork it quux",
    ]
    scores = dict(collect_sorted(model.score(documents(spark, enumerate(texts)))))
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[2] > 0.5
    assert len(model.weights) < 30


def test_model_is_independent_of_partitioning_and_duplicate_rows(spark, model):
    rows = [*EXAMPLES[::-1], *EXAMPLES[:50], ("", 0)]
    retrained = train(examples(spark, rows, 5), learner=SHARDED_FTRL)
    np.testing.assert_array_equal(retrained.hashes, model.hashes)
    np.testing.assert_allclose(retrained.weights, model.weights, atol=1e-8)


def test_increases_l1_with_warning_to_respect_max_weights(spark):
    # Synthetic insults in order of increasing frequency.
    insults = [f"q{n:02}x" for n in range(10)]
    rows = [
        (f"{word} {word}{n}", 1)
        for rank, word in enumerate(insults)
        for n in range(9 + rank)
    ]
    rows += [(f"fine{n}", 0) for n in range(900)]
    learner = Ftrl(features=HashedFeatures(stems=()), max_weights=7)
    with pytest.warns(UserWarning, match="Raised l1"):
        model = train(examples(spark, rows), learner=learner)
    assert len(model.weights) == 7
    matched_features = model.features.among(Texts.of(insults), model.hashes)
    assert list(map(len, matched_features)) == [0] * 3 + [1] * 7


def test_scores_all_edge_case_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "x")]
    scored = collect_sorted(model.score(documents(spark, rows), ["text", "score"]))
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score in scored)
    base_rate = pytest.approx(1 / (1 + math.exp(-model.intercept)))
    assert dict(scored)[None] == dict(scored)[""] == base_rate


def test_handles_empty_and_single_class_input(spark, model):
    docs = documents(spark, [(1, "anything")])
    assert model.score(docs.limit(0)).count() == 0
    assert train(examples(spark, [])).score(docs).first().score == 0.5
    assert train(examples(spark, [("fine", 0)])).score(docs).first().score < 0.5
    assert train(examples(spark, [("zork", 2)])).score(docs).first().score > 0.5


def test_conflicting_labels_produce_no_weights(spark):
    rows = [(f"zork {n}", label) for n in range(9) for label in (0, 1, 1)]
    assert len(train(examples(spark, rows)).weights) == 0


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {row["doc_id"]: row["toxic"] for row in sample(sample_dir, "labels")}
    scored = collect_sorted(queries.toxicity(spark, sample_dir))
    held_out = [
        (true_labels[row[0]], row[3])
        for row in scored
        if row[1] and row[0] in true_labels
    ]
    assert np.mean([predicted for toxic, predicted in held_out if toxic]) >= 0.5
    assert np.mean([predicted for toxic, predicted in held_out if not toxic]) <= 0.03

    is_held_out = F.col("doc_id").isin([row[0] for row in scored if row[1]])
    flipped = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = queries.read(spark, sample_dir, "labels").withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted(queries.toxicity(spark, str(tmp_path))) == scored


def test_recall_and_false_positive_rate_on_larger_sample(spark, sample_dir):
    large_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    predictions = queries.toxicity(spark, large_sample_dir).join(
        queries.read(spark, large_sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        collect_sorted(predictions.where("held_out").groupBy("toxic").avg("predicted"))
    )
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.005
