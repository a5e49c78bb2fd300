"""Test the n-gram backoff automaton against the recursive smoothing formula."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mealclock.llm import queries
from mealclock.llm.count_exchange import CountExchange
from mealclock.llm.language_model import NGramModel
from tests.compare import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_text,
    collect_sorted,
    sample,
)

END = None


def brute_force_ngram_scores(rows: list[tuple], model: NGramModel) -> list[tuple]:
    """Compute expected scores for ``(doc_id, is_train, text)`` rows from in-memory n-gram counts."""

    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = [END, *(text or "").encode().lower().split(), END]
        return [
            tuple(tokens[max(0, i - model.order) : i])
            for i in range(2, len(tokens) + 1)
        ]

    train_ngrams = [
        ngram
        for _, is_train, text in rows
        if is_train
        for ngram in extract_ngrams(text)
    ]
    ngram_counts = Counter(
        ngram[i:] for ngram in train_ngrams for i in range(len(ngram))
    )
    context_counts = Counter(
        ngram[i:-1] for ngram in train_ngrams for i in range(len(ngram))
    )
    vocab_size = len({ngram[-1] for ngram in train_ngrams})

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 1) / (len(train_ngrams) + vocab_size + 1)
        backoff_prob = probability(ngram[1:])
        smoothed = (ngram_counts[ngram] + model.prior * backoff_prob) / (
            context_counts[ngram[:-1]] + model.prior
        )
        return (1 - model.reserve) * smoothed + model.reserve * backoff_prob

    return [
        (
            doc_id,
            is_train,
            len(doc_ngrams := extract_ngrams(text)),
            sum(ngram_counts[ngram[-1:]] > 0 for ngram in doc_ngrams),
            len(train_ngrams),
            sum(math.log10(probability(ngram[-1:])) for ngram in doc_ngrams),
            sum(math.log10(probability(ngram)) for ngram in doc_ngrams),
        )
        for doc_id, is_train, text in rows
    ]


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, sort_rows(expected), strict=True):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


@pytest.mark.parametrize(
    ("order", "fan_out"), [(1, 4096), (2, 4096), (3, 4096), (5, 4096), (3, 3), (3, 2)]
)
def test_scores_match_brute_force_across_blocks(spark, order, fan_out):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n % 25, n * 7, "ab") for n in range(40)),
        random_text(1, 20_000, "abc"),
    ]
    rows = [*enumerate(texts), (None, "a b"), (13, texts[13]), (13, "b a b")]
    model = NGramModel(order=order, block_bytes=20_000, fan_out=fan_out)
    scored_df = model.score(documents(spark, rows), F.col("doc_id") % 3 > 0)
    flagged_rows = [
        (doc_id, bool(doc_id and doc_id % 3), text) for doc_id, text in rows
    ]
    assert_close(
        collect_sorted(scored_df), brute_force_ngram_scores(flagged_rows, model)
    )


@pytest.mark.parametrize(
    ("n_bytes", "n_hops"), [(10**9, 1), (10**11, 2), (10**12, 2), (10**14, 2)]
)
def test_messages_per_block_are_bounded_by_fan_out(n_bytes, n_hops):
    model = NGramModel()
    n_blocks = math.ceil(n_bytes / model.block_bytes)
    exchange = CountExchange.among(n_blocks, model.fan_out)
    hashes = np.sort(
        np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    )
    messages = [
        *exchange.requests(1, n_blocks - 1, hashes, np.ones(len(hashes), np.int64))
    ]
    assert exchange.n_hops == n_hops and n_blocks <= exchange.n_owners < 1.05 * n_blocks
    assert len(messages) <= math.ceil(n_blocks ** (1 / n_hops)) <= model.fan_out


def test_text_probabilities_sum_to_one(spark):
    # With one known word and one out-of-vocabulary class, short texts hold nearly all the mass.
    train_texts = [""] * 400 + ["a"] * 60 + ["a a"] * 5
    eval_texts = [
        " ".join("az"[int(bit)] for bit in f"{n:b}"[1:]) for n in range(1, 2**10)
    ]
    docs_df = documents(spark, enumerate([*eval_texts, *train_texts]))
    scored_df = (
        NGramModel()
        .score(docs_df, F.col("doc_id") >= len(eval_texts))
        .where("NOT trains")
    )
    assert scored_df.selectExpr("sum(pow(10, score))").first()[0] == pytest.approx(
        1, abs=1e-6
    )


def test_handles_empty_training_set_and_empty_input(cramped):
    docs_df = documents(cramped, [(1, "some words"), (2, None)])
    untrained = collect_sorted(NGramModel().score(docs_df, F.lit(False)))
    assert untrained == [(1, False, 3, 0, 0, 0.0, 0.0), (2, False, 1, 0, 0, 0.0, 0.0)]
    assert (
        NGramModel().score(docs_df.where("doc_id = 2"), F.lit(True)).first().n_known
        == 1
    )
    assert NGramModel().score(docs_df.limit(0), F.lit(True)).count() == 0


def test_scores_sample_with_single_text_shuffle(spark, sample_dir):
    rows = [
        (row["doc_id"], zlib.crc32(str(row["doc_id"]).encode()) % 7 != 2, row["text"])
        for row in sample(sample_dir, "documents")
    ]
    scored_df = queries.language_model_scores(spark, sample_dir)
    actual = sort_rows(
        (row.doc_id, not row.held_out, *row[2:]) for row in scored_df.collect()
    )
    assert_close(actual, brute_force_ngram_scores(rows, NGramModel()))
    assert "ReusedExchange" in physical_plan(scored_df)
    unigram_score, model_score = (
        sum(row[column] for row in actual if not row[1]) for column in (5, 6)
    )
    assert model_score > unigram_score
