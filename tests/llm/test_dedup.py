"""Test exact and near deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from mealclock.llm import exact_dedup, near_dedup
from mealclock.llm.exact_dedup import drop_copies, find_exact_duplicates
from mealclock.llm.minhash import MinHash, _ParitySketches, parity_sketch
from mealclock.llm.near_dedup import drop_near_copies, find_near_duplicates
from mealclock.llm.texts import Texts
from mealclock.runtime import store_columns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    sort_rows,
    random_text,
    collect_sorted,
)

TRIGRAM_MINHASH = MinHash(shingle_words=3, similarity=0.85)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + size]
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def perturb_words(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def spy_on(monkeypatch, module, name: str) -> list[tuple]:
    """Record the arguments and return value of every call to a module's function."""
    calls, original = [], getattr(module, name)

    def record_call(*args):
        calls.append((*args, original(*args)))
        return calls[-1][-1]

    monkeypatch.setattr(module, name, record_call)
    return calls


@pytest.mark.parametrize(
    ("session", "false_suspect_rate"), [("spark", 0.001), ("cramped", 20.0)]
)
def test_exact_duplicate_groups_are_unaffected_by_fingerprint_collisions(
    request, session, false_suspect_rate
):
    long_text = random_text(0, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "x ",
        " x",
        "X",
        "Two \n WORDS",
        long_text,
        f"{long_text}.",
        long_text,
    ]
    texts += [
        *(random_text(n % 150, 5) for n in range(200)),
        *["hot\tcopy", "hot copy"] * 300,
    ]
    rows = [*zip(range(900, 0, -1), texts), (900, None)]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    result_df = find_exact_duplicates(
        documents(request.getfixturevalue(session), rows), false_suspect_rate, 100
    )
    assert collect_sorted(result_df.drop("row_key")) == sort_rows(expected)


def test_only_duplicates_become_candidates(spark, monkeypatch):
    calls = spy_on(monkeypatch, exact_dedup, "store_columns")
    rows = [*((n, f"text {n}") for n in range(500)), (500, "text 7")]
    find_exact_duplicates(
        store_columns(documents(spark, rows), "corpus"), false_suspect_rate=1e-6
    )
    assert collect_sorted(calls[0][-1].where("suspect IS NOT NULL"), "doc_id") == [
        (500,),
        (7,),
    ]


@pytest.mark.parametrize("size", [1, 3, 5])
def test_hashed_shingles_preserve_set_overlap(size):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "b a",
        "a b a",
        *(random_text(n, 4 * n, "a") for n in range(12)),
    ]
    hashed = MinHash(size).shingle_sets(Texts.of(texts))
    for (a, hashes_a), (b, hashes_b) in combinations(zip(texts, hashed), 2):
        assert len(np.union1d(hashes_a, hashes_b)) == len(
            shingles(a, size) | shingles(b, size)
        )


def test_signature_match_counts_have_binomial_mean_and_variance():
    word_lists = [
        (random_text(n, 185, "abcdefghijklmnopqrstuvwxyz").split()) for n in range(400)
    ]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:170], words[15:])
    ]
    signatures = TRIGRAM_MINHASH.signatures(
        TRIGRAM_MINHASH.shingle_sets(Texts.of(texts))
    )
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    jaccard = 153 / 183
    assert matches.mean() == pytest.approx(128 * jaccard, abs=1)
    assert matches.var() == pytest.approx(128 * jaccard * (1 - jaccard), rel=0.25)
    assert matches.min() >= TRIGRAM_MINHASH.min_matches


@pytest.mark.parametrize("size", [1, 15, 250, 4000])
def test_parity_sketch_distance_is_lower_bound_on_symmetric_difference(size):
    hashes = np.random.default_rng(size).integers(2**64, size=3 * size, dtype=np.uint64)
    sets = [hashes[:size], hashes[size // 20 : size + size // 8], hashes, hashes[:1]]
    sketches = _ParitySketches(
        pa.chunked_array([[parity_sketch(hash_set) for hash_set in sets]])
    )
    for i, j in combinations(range(len(sets)), 2):
        n_different = len(np.setxor1d(sets[i], sets[j]))
        (lower_bound,) = sketches.distances(i, np.array([j]))
        assert (0.8 * n_different if j == 1 else 0) <= lower_bound <= n_different


@pytest.mark.parametrize(
    ("session", "tile_sets"), [("spark", 256), ("spark", 2), ("cramped", 9)]
)
def test_near_duplicate_groups_match_connected_components(request, session, tile_sets):
    rng = random.Random(0)
    base = random_text(1, 120)
    chain = random_text(2, 400).split()
    unique_words = [f"w{n}" for n in range(22)]
    texts = [
        *EDGE_CASE_TEXTS,
        *("", "X", "two words", base.upper(), *[base] * 300),
        *(perturb_words(rng, base, rng.randint(1, 6)) for _ in range(60)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 6)),
        # A Jaccard similarity of 17/20 is exactly at the threshold, and 14/17 is below it.
        *(" ".join(unique_words[:n_words]) for n_words in (22, 19, 16)),
        *(
            random_text(3, 40_000),
            random_text(3, 38_000),
            random_text(3, 20_000) + random_text(4, 20_000),
        ),
    ]
    rows = list(zip(rng.sample(range(9999), len(texts)), texts))
    sets = {doc_id: shingles(text, 3) for doc_id, text in rows}
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    edges = [
        (a, b)
        for a, b, n in pairs
        if n and 100 * n >= 85 * (len(sets[a]) + len(sets[b]) - n)
    ]
    groups = brute_force_components(sets, edges)
    expected = [(n, len(sets[n]), min(groups[n]), n == min(groups[n])) for n in sets]
    result_df = find_near_duplicates(
        documents(request.getfixturevalue(session), rows), TRIGRAM_MINHASH, tile_sets
    )
    assert collect_sorted(result_df.drop("row_key")) == sort_rows(expected)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_large_group_needs_at_most_one_comparison_per_tile(
    request, session, monkeypatch
):
    spark = request.getfixturevalue(session)
    calls = spy_on(monkeypatch, near_dedup, "_meet")
    rng = random.Random(0)
    rows = [(n, perturb_words(rng, random_text(1, 200), 1)) for n in range(600)]
    result_df = find_near_duplicates(
        documents(spark, rows), TRIGRAM_MINHASH, tile_sets=20
    )
    assert collect_sorted(result_df.select("component_id").distinct()) == [(0,)]
    assert sum(comparisons_df.count() for _, comparisons_df, *_ in calls) <= 600 / 20


def test_similar_non_duplicate_texts_are_rarely_reshuffled(spark, monkeypatch):
    gather_calls = spy_on(monkeypatch, near_dedup, "_gathered")
    compare_calls = spy_on(monkeypatch, near_dedup, "_links")
    rng = random.Random(0)
    template = random_text(1, 300, "abcdefghijklmnopqrstuvwxyz")
    rows = [(n, perturb_words(rng, template, 22)) for n in range(400)]
    result_df = find_near_duplicates(
        documents(spark, rows), TRIGRAM_MINHASH, tile_sets=20
    )
    assert result_df.where("kept").count() == len(rows)
    assert (
        gather_calls[1][-1].count() > 10 * len(rows)
        and "text" not in gather_calls[1][-1].columns
    )
    assert compare_calls[1][0].count() < len(rows) / 4


def test_templated_texts_just_below_threshold_are_rarely_reshuffled(spark, monkeypatch):
    compare_calls = spy_on(monkeypatch, near_dedup, "_links")
    rng = random.Random(0)
    template = random_text(1, 300, "abcdefghijklmnopqrstuvwxyz")
    rows = [(n, perturb_words(rng, template, 8 if n % 50 else 4)) for n in range(400)]
    sets = {doc_id: shingles(text, 3) for doc_id, text in rows}
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    edges = [
        (a, b) for a, b, n in pairs if 100 * n >= 85 * (len(sets[a]) + len(sets[b]) - n)
    ]
    groups = brute_force_components(sets, edges)
    result_df = find_near_duplicates(
        documents(spark, rows), TRIGRAM_MINHASH, tile_sets=20
    )
    assert collect_sorted(result_df, "doc_id", "component_id") == sort_rows(
        (n, min(groups[n])) for n in sets
    )
    assert edges and compare_calls[1][0].count() < len(rows) / 4


@pytest.mark.parametrize("drop", [drop_copies, drop_near_copies])
def test_keeps_one_row_per_group_with_tied_and_null_ids(spark, drop):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "a  b"),
        (2, "a b"),
        (None, "a b"),
        (1, "other"),
    ]
    rows += [(None, "no id"), (None, "no id"), (3, None), (3, None)]
    docs_df = documents(spark, rows)
    deduped_df = drop(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    actual = [
        (row.doc_id, row.text and row.text.split(), row.row_key)
        for row in deduped_df.collect()
    ]
    assert sort_rows(actual) == [
        (1, ["a", "b"], "mine"),
        (1, ["other"], "mine"),
        (3, None, "mine"),
        (None, ["no", "id"], "mine"),
    ]
    assert drop(docs_df.limit(0)).count() == 0
