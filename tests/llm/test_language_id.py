"""Test language identification against a reference implementation and on held-out data."""

from __future__ import annotations

import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mealclock.llm import language_id, queries
from mealclock.llm.language_id import LanguageIdentifier, ProfileEncoder
from mealclock.llm.texts import Texts
from mealclock.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_sorted,
    sample,
)

# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"el": "αβγδεζηθ", "xa": "abcdefgh", "xb": "efghijkl"}
EXAMPLES = [
    (random_text(n, 200, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for n in range(3)
]


def fit(spark, examples, n_partitions=2):
    df = create_small_dataframe(spark, examples, "text string, lang string")
    return LanguageIdentifier.fit(df.repartition(n_partitions))


@pytest.fixture(scope="module")
def identifier(spark):
    return fit(spark, [*EXAMPLES, (None, "xa"), ("unlabelled", None)])


@pytest.mark.parametrize("n", [1, 3, 4])
def test_profile_sums_products_of_rotated_letter_vectors(n):
    encoder = ProfileEncoder(dimensions=128, n=n)
    texts = [*EDGE_CASE_TEXTS, random_text(0, 900)]

    def encode_letter(letter: str) -> np.ndarray:
        return 1 - 2 * encoder.letter_bits(np.array([ord(letter)]))[0].astype(int)

    def build_profile(text: str) -> np.ndarray:
        letters = [
            c if c.isalpha() else "\0" for c in f"{' ' * n}{text.lower()}{' ' * n}"
        ]
        starts = (
            index - n // 2 for index, letter in enumerate(letters) if letter != "\0"
        )
        total = np.zeros(128)
        for ngram, count in Counter(tuple(letters[i : i + n]) for i in starts).items():
            rotated = [
                np.roll(encode_letter(letter), n - 1 - i)
                for i, letter in enumerate(ngram)
            ]
            total += count.bit_length() * np.prod(rotated, axis=0)
        return total

    profiles = encoder.bundle(Texts.of(texts), np.arange(len(texts)))
    np.testing.assert_array_equal(
        profiles, [build_profile(text or "") for text in texts]
    )


def test_edge_case_texts_get_a_language_iff_they_contain_a_letter(spark, identifier):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "abc"), (3, "x")]
    predicted = collect_sorted(
        identifier.predict(documents(spark, rows), ["text", "score"])
    )
    assert len(predicted) == len(rows)
    for text, lang, score in predicted:
        if any(map(str.isalpha, text or "")):
            assert lang in ALPHABETS and 0 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_long_text_is_not_truncated(spark, identifier):
    text = "1234 " * 500_000 + random_text(9, 30, ALPHABETS["el"])
    assert identifier.predict(documents(spark, [(1, text)])).first().lang_pred == "el"


def test_prototypes_do_not_depend_on_partitioning(spark, identifier):
    np.testing.assert_array_equal(
        fit(spark, EXAMPLES, 5).prototypes, identifier.prototypes
    )


def test_breaks_ties_by_alphabetical_language_order(spark):
    tied_identifier = fit(spark, [("same words", "zz"), ("same words", "aa")])
    assert collect_sorted(
        tied_identifier.predict(documents(spark, [(1, "Same, words!")]))
    ) == [(1, "aa", 1.0)]


def test_filter_keeps_requested_languages_and_preserves_columns(spark, identifier):
    texts = [
        *(random_text(7, 40, alphabet) for alphabet in ALPHABETS.values()),
        random_text(7, 40, "жзиклмн"),
        "4 2",
    ]
    docs_df = documents(spark, enumerate(texts))
    assert collect_sorted(identifier.filter(docs_df)) == collect_sorted(
        docs_df.where("doc_id < 3")
    )
    assert collect_sorted(identifier.filter(docs_df, ["xb"]), "doc_id") == [(2,)]


def test_handles_empty_inputs(spark, identifier):
    assert identifier.predict(documents(spark, [])).count() == 0
    assert collect_sorted(fit(spark, []).predict(documents(spark, [(1, "abc")]))) == [
        (1, "und", 0.0)
    ]


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit(spark, EXAMPLES)


def test_query_matches_cosine_similarity_to_reference_prototypes(spark, tmp_path):
    encoder = ProfileEncoder()
    rows = [(n, *example) for n, example in enumerate(EXAMPLES * 2)]
    df = create_small_dataframe(spark, rows, "doc_id long, text string, lang string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    letters = "\0" + "".join(ALPHABETS.values())
    signs = dict(
        zip(letters, 1 - 2.0 * encoder.letter_bits(np.array(list(map(ord, letters)))))
    )

    def build_profile(text: str) -> np.ndarray:
        padded = f" {text} ".replace(" ", "\0")
        return sum(
            count.bit_length() * np.roll(signs[a], 2) * np.roll(signs[b], 1) * signs[c]
            for (a, b, c), count in Counter(zip(padded, padded[1:], padded[2:])).items()
            if b != "\0"
        )

    profiles = np.array([build_profile(text) for _, text, _ in rows])
    held_out = np.array([zlib.crc32(str(n).encode()) % 4 == 2 for n, _, _ in rows])
    train_mask = (
        np.array([[lang == name for *_, lang in rows] for name in ALPHABETS])
        & ~held_out
    )
    matrices = profiles, train_mask @ profiles
    unit_profiles, prototypes = (
        matrix / np.linalg.norm(matrix, axis=1)[:, None] for matrix in matrices
    )
    assert sorted(queries.language_id(spark, str(tmp_path)).collect()) == [
        (
            n,
            held_out[n],
            list(ALPHABETS)[cosines.argmax()],
            pytest.approx(cosines.max()),
        )
        for n, cosines in enumerate(unit_profiles @ prototypes.T)
    ]


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = {row["doc_id"]: row["lang"] for row in sample(sample_dir, "documents")}
    predicted = collect_sorted(queries.language_id(spark, sample_dir))
    correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in predicted if held_out
    ]
    assert (
        len(predicted) == len(labels) and len(correct) > 200 and np.mean(correct) > 0.98
    )

    is_held_out = F.col("doc_id").isin(
        [doc_id for doc_id, held_out, *_ in predicted if held_out]
    )
    docs_df = queries.read(spark, sample_dir, "documents")
    relabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted(queries.language_id(spark, str(tmp_path))) == predicted


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_profiles_do_not_depend_on_chunk_boundaries(monkeypatch, n):
    encoder = ProfileEncoder(dimensions=128, n=n)
    texts = Texts.of(
        ["", "ΟΔΟΣ, İstanbul 🙂 straße", "1234567890" * 3, "a", "to be or not " * 20]
    )
    unchunked = encoder.bundle(texts, np.arange(len(texts)))
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 7)
    np.testing.assert_array_equal(
        encoder.bundle(texts, np.arange(len(texts))), unchunked
    )


def test_peak_memory_is_small_multiple_of_long_text_size():
    texts = Texts.of(["to be or not" * 2_000_000])
    tracemalloc.start()
    try:
        assert ProfileEncoder().bundle(texts, np.arange(1)).any()
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 150e6
