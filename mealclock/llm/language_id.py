"""Language identification by hyperdimensional profiles (Joshi, Halseth and Kanerva, QI 2016).

Each letter has a random bipolar (+1/-1) vector. An n-gram's vector *binds* its letter vectors: each
is rotated by its distance from the end, and they are multiplied. A text's profile *bundles* (sums)
its n-gram vectors, and a language's prototype bundles the profiles of its texts.

Training and prediction take one scan each. Only prototypes are sent over the network.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealclock.llm.documents import ID_ONLY, annotate, slice_batches
from mealclock.llm.texts import Texts, sizes_to_bounds, extend_hashes, bounds_to_run_ids
from mealclock.runtime import unique_column_name

UNDETERMINED = "und"
# Limits the size of the prototypes sent to every task. Exceeding it raises an error.
MAX_LANGUAGES = 512
# At the default dimensionality, unrelated vectors have a cosine within about 0.016 of zero.
MIN_SCORE = 0.05

_NO_LETTER = 0
_N_CODE_POINTS = 0x110001
_TEXTS_AT_ONCE = 512
_NGRAMS_AT_ONCE = 1024
_CHARACTERS_AT_ONCE = 2**20


@dataclass(frozen=True)
class ProfileEncoder:
    """Encodes texts as integer-valued vectors of size ``dimensions``, using character n-grams.

    Text is lowercased and non-letters are treated as spaces. Each n-gram is weighted by the base-2
    logarithm of its count in the text, so that a repeated phrase cannot dominate the profile.
    """

    dimensions: int = 4096
    n: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions <= 0 or self.dimensions % 64 or self.n < 1:
            raise ValueError(
                "dimensions must be a positive multiple of 64, and n at least 1"
            )

    def bundle(self, texts: Texts, group_ids: np.ndarray) -> np.ndarray:
        """Sum text profiles into a matrix, adding text ``i`` to row ``group_ids[i]``."""
        ngrams, ngram_idx, text_idx, counts = self._count_ngrams(texts)
        n_rows, (_, log_counts) = group_ids.max() + 1, np.frexp(counts)
        total = np.zeros((n_rows, self.dimensions), np.float32)
        for offset in range(0, len(ngrams), _NGRAMS_AT_ONCE):
            vectors = self.bind(ngrams[offset : offset + _NGRAMS_AT_ONCE])
            chunk = slice(*ngram_idx.searchsorted([offset, offset + len(vectors)]))
            flat_idx = (
                group_ids[text_idx[chunk]] * len(vectors) + ngram_idx[chunk] - offset
            )
            weights = np.bincount(flat_idx, log_counts[chunk], n_rows * len(vectors))
            total += weights.astype(np.float32).reshape(n_rows, -1) @ vectors
        return total

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each row of code points as a vector, multiplying signs by XOR of the sign bits."""
        letters, inverse = np.unique(ngrams, return_inverse=True)
        letter_bits = self.letter_bits(letters)
        bits = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for pos in range(self.n):
            rotated = np.roll(letter_bits, self.n - 1 - pos, axis=1)
            bits ^= np.packbits(rotated, axis=1)[inverse[:, pos]]
        return (1 - 2 * np.unpackbits(bits, axis=1).view(np.int8)).astype(np.float32)

    def letter_bits(self, code_points: np.ndarray) -> np.ndarray:
        """Derive pseudorandom sign bits (1 means negative) from each code point and the seed."""
        states = extend_hashes(code_points.astype(np.uint64), self.seed)[:, None]
        words = extend_hashes(
            states, np.arange(1, self.dimensions // 64 + 1, dtype=np.uint64)
        )
        return np.unpackbits(words.astype("<u8").view(np.uint8), axis=1)

    def _count_ngrams(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Count the n-grams centred on a letter in each text.

        Returns the distinct n-grams, then parallel arrays of n-gram index, text index and count,
        sorted by n-gram index.
        """
        padding = " " * self.n
        padded = [padding + text.lower() + padding for text in texts.decoded()]
        joined = "".join(padded)
        bounds = sizes_to_bounds([len(text) for text in padded])
        ngrams, keys, counts = np.zeros((0, self.n), np.uint32), *np.zeros(
            (2, 0), np.int64
        )
        for offset in range(0, len(joined) - self.n, _CHARACTERS_AT_ONCE):
            letters = _letter_code_points(
                joined[offset : offset + _CHARACTERS_AT_ONCE + self.n - 1]
            )
            windows = sliding_window_view(letters, self.n)
            starts = np.flatnonzero(windows[:, self.n // 2] != _NO_LETTER)
            ngrams, ngram_idx = _index_ngrams(ngrams, windows, starts)
            text_idx = bounds_to_run_ids(starts.searchsorted(bounds - offset))
            new_keys, new_counts = np.unique(
                ngram_idx * len(texts) + text_idx, return_counts=True
            )
            keys, inverse = np.unique(np.append(keys, new_keys), return_inverse=True)
            counts = np.bincount(inverse, np.append(counts, new_counts))
        return ngrams, *divmod(keys, len(texts)), counts


@dataclass(frozen=True)
class LanguageIdentifier:
    """Nearest-prototype classifier with one prototype per language, in alphabetical order."""

    encoder: ProfileEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, encoder: ProfileEncoder = ProfileEncoder()
    ) -> LanguageIdentifier:
        """Fit prototypes on the ``text`` of rows with a non-NULL ``lang``, including duplicates.

        The sums are integers, so the result does not depend on how rows are partitioned.
        """

        def sum_profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = defaultdict(int)
            for batch in slice_batches(batches):
                langs = batch["lang"].dictionary_encode()
                bundles = encoder.bundle(
                    Texts.of(batch["text"]), langs.indices.to_numpy()
                )
                for lang, bundle in zip(
                    langs.dictionary.to_pylist(), bundles, strict=True
                ):
                    sums[lang] += bundle.astype(np.int64)
            for lang, total in sums.items():
                yield pa.record_batch({"lang": [lang], "total": [total]})

        totals = (
            docs.where("lang IS NOT NULL")
            .select("lang", "text")
            .mapInArrow(sum_profiles, "lang string, total array<long>")
            .selectExpr("lang", "posexplode(total) AS (dimension, value)")
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
            .limit(MAX_LANGUAGES * encoder.dimensions + 1)
            .toArrow()
            .sort_by([("lang", "ascending"), ("dimension", "ascending")])
        )
        if totals.num_rows > MAX_LANGUAGES * encoder.dimensions:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
        languages = tuple(totals["lang"].unique().to_pylist())
        return cls(
            encoder,
            languages,
            totals["value"].to_numpy().reshape(-1, encoder.dimensions),
        )

    def predict(self, docs: DataFrame, keep: Sequence[str] = ID_ONLY) -> DataFrame:
        """Return each row's ``keep`` columns, predicted language ``lang_pred`` and ``score``.

        The score is the cosine similarity, clipped at 0. Texts are never truncated, and ties go
        to the first language. The result is ``und`` with score 0 if the text is NULL or has no
        letters, or if the model has no languages. Duplicate rows are each scored, empty input
        produces empty output, and the two result columns replace kept columns of the same name.
        Very long texts are processed in chunks, using a few times the text's size in memory.
        """
        output_ddl = "lang_pred string, score double"
        return annotate(docs, self._nearest, output_ddl, keep, max_rows=_TEXTS_AT_ONCE)

    def filter(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = MIN_SCORE,
    ) -> DataFrame:
        """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``."""
        allowed_langs = list(self.languages if languages is None else languages)
        flag = unique_column_name(docs, "accepted")

        def is_match(texts: Texts) -> list[np.ndarray]:
            lang, score = self._nearest(texts)
            return [np.isin(lang, allowed_langs) & (score >= min_score)]

        flagged = annotate(
            docs, is_match, f"{flag} boolean", docs.columns, max_rows=_TEXTS_AT_ONCE
        )
        return flagged.where(flag).drop(flag)

    def _nearest(self, texts: Texts) -> list[np.ndarray]:
        if not self.languages:
            return [np.full(len(texts), UNDETERMINED), np.zeros(len(texts))]
        profiles = self.encoder.bundle(texts, np.arange(len(texts)))
        cosines = _normalise_rows(profiles) @ _normalise_rows(self.prototypes).T
        # Round off floating-point noise, which varies with the other texts in the batch.
        cosines = cosines.round(12)
        nearest = np.array(self.languages)[cosines.argmax(axis=1)]
        has_letter = profiles.any(axis=1)
        return [
            np.where(has_letter, nearest, UNDETERMINED),
            cosines.max(axis=1).clip(0, 1),
        ]


def _letter_code_points(text: str) -> np.ndarray:
    """Return the text's code points, with non-letters replaced by ``_NO_LETTER``."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    lookup = np.full(code_points.max() + 1, _NO_LETTER, np.uint32)
    alphabet = [
        code for code in np.flatnonzero(np.bincount(code_points)) if chr(code).isalpha()
    ]
    lookup[alphabet] = alphabet
    return lookup.take(code_points)


def _index_ngrams(
    vocab: np.ndarray, windows: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``vocab`` extended with new n-grams in ``windows[starts]``, and each window's index."""
    keys = np.zeros(len(vocab) + len(starts), np.uint64)
    for pos in range(vocab.shape[1]):
        keys = keys * _N_CODE_POINTS + np.append(
            vocab[:, pos], windows[:, pos].take(starts)
        )
    encoded = pa.array(keys).dictionary_encode()
    ngram_idx = encoded.indices.to_numpy()[len(vocab) :].astype(np.int64)
    start_by_ngram = np.zeros(len(encoded.dictionary), np.int64)
    start_by_ngram[ngram_idx] = starts
    return np.concatenate([vocab, windows[start_by_ngram[len(vocab) :]]]), ngram_idx


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise integer-valued row vectors, leaving zero vectors unchanged."""
    vectors = vectors.astype(np.float64)
    return vectors / np.sqrt(np.vecdot(vectors, vectors)).clip(min=1)[:, None]
