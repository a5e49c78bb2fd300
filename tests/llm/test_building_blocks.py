"""Test the executor-side helpers against plain Python equivalents."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mealclock.llm import golomb, planes
from mealclock.llm.automata import UNKNOWN_WORD, SuffixAutomaton
from mealclock.llm.documents import slice_batches
from mealclock.llm.exact_dedup import collapse_whitespace
from mealclock.llm.texts import Texts

TEXTS = st.lists(st.none() | st.text("aAé\x00 \t\n", max_size=50), max_size=6)
no_deadline = settings(deadline=None)


@no_deadline
@given(TEXTS)
def test_words_are_split_within_each_text(texts):
    words = Texts.of(texts).words()
    tokens = words.to_arrow().to_pylist()
    by_text = [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]
    assert by_text == [(text or "").encode().split() for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_word_hash_depends_on_every_byte():
    words = [
        "a" * n_before + "b" + "a" * n_after
        for n_before in range(45)
        for n_after in range(45)
    ]
    assert len(set(Texts.of([" ".join(words)]).words().hashes())) == len(words)


@no_deadline
@given(TEXTS)
def test_collapses_whitespace_within_each_text(texts):
    expected = [re.sub(r"[ \t-\r]+", " ", text or "") for text in texts]
    assert collapse_whitespace(Texts.of(texts)).decoded() == expected


def test_slice_batches_respects_limits_and_preserves_rows():
    texts = ["abc", None, "x" * 50, "de", "", "f", "g", "hijk"]
    batches = slice_batches([pa.record_batch({"text": texts})], max_bytes=5, max_rows=3)
    actual = [batch["text"].to_pylist() for batch in batches]
    assert actual == [["abc", None], ["x" * 50], ["de", "", "f"], ["g", "hijk"]]


@no_deadline
@given(st.lists(st.integers(0, 2**62) | st.integers(0, 9)))
def test_golomb_coding_is_lossless(values):
    assert golomb.decode(golomb.encode(np.sort(np.int64(values)))).tolist() == sorted(
        values
    )


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 * 2**12, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 12 + 1.7


@pytest.mark.parametrize("kind", planes.PLANE_KINDS)
@no_deadline
@given(st.lists(st.integers(0, 2**17 - 1)))
def test_plane_transposition_is_lossless(kind, values):
    transposed = planes.to_planes(np.uint32(values), 17, kind)
    assert len(transposed) == {"bit": 17, "byte": 3}[kind]
    assert planes.from_planes(transposed, len(values), kind).tolist() == values


@no_deadline
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_packing_is_lossless(values):
    assert planes.unpack(planes.pack(np.uint64(values))).tolist() == values


@no_deadline
@given(
    st.lists(st.text("abc", max_size=12), max_size=4),
    st.text("abcd", max_size=40),
    st.integers(1, 8),
)
def test_suffix_automaton_finds_longest_matches(items, pattern, limit):
    text = pattern * 8
    automaton = SuffixAutomaton.of(item.encode() for item in items)
    word_ids = [
        ord(letter) if letter in "".join(items) else UNKNOWN_WORD for letter in text
    ]
    _, lengths = automaton.match(np.int32(word_ids), limit)

    def longest_match_length(end: int) -> int:
        match_lengths = (
            n
            for n in range(min(end, limit) + 1)
            if text[end - n : end] in " ".join(items)
        )
        return max(match_lengths)

    assert lengths.tolist() == [
        longest_match_length(end + 1) for end in range(len(text))
    ]
    assert len(automaton.links) <= 2 * sum(map(len, items)) + 1
