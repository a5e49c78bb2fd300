"""Shingling, MinHash signatures, and an in-memory similarity join over a few hundred sets."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from mealclock.llm.texts import (
    Texts,
    sizes_to_bounds,
    extend_hashes,
    distinct,
    bounds_to_run_ids,
)

# Above this many bits per shingle, a parity sketch detects over 90% of a near match's differences.
_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class MinHash:
    """Links texts whose sets of ``shingle_words``-word shingles reach a Jaccard ``similarity``.

    Two signatures agree in each of their ``n_coordinates`` with probability equal to the sets'
    similarity. Pairs that agree in at least ``min_matches`` are verified exactly, so there are no
    false positives. A pair at the threshold is missed with probability at most ``miss_rate``, and
    more similar pairs far less often.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    n_coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingle_words must be positive, and similarity above 0 and at most 1"
            )
        if self.min_matches < 1:
            raise ValueError("A similarity this low needs more coordinates")

    @property
    def min_matches(self) -> int:
        """Largest number of matching coordinates that can be required within ``miss_rate``."""
        n, p = self.n_coordinates, self.similarity
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    @property
    def prefix_matches(self) -> int:
        """Minimum prefix overlap of a matching pair (Wang, Li and Feng, SIGMOD 2012).

        A prefix is a signature without its ``min_matches - prefix_matches`` most frequent values.
        """
        return min(8, self.min_matches)

    def shingle_sets(self, texts: Texts) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles.

        Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
        yields a single shingle of all its words, and a text with no words yields none.
        """
        words = texts.lower().words()
        # Pad each text so that short texts still form a complete shingle.
        n_padding = self.shingle_words - 1
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], n_padding), 0)
        shingles = padded[: len(padded) - n_padding]
        for offset in range(1, self.shingle_words):
            shingles = extend_hashes(shingles, padded[offset:][: len(shingles)])
        n_words = np.diff(words.bounds)
        starts = words.bounds[:-1] + n_padding * np.arange(len(texts))
        ends = starts + np.maximum(n_words - n_padding, n_words.clip(max=1))
        return [
            distinct(shingles[span])
            for span in map(slice, starts.tolist(), ends.tolist())
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute signatures of non-empty sets. Each entry hashes a coordinate with its minimum.

        Shingle hashes are already random, so multiplying by an odd number permutes them well.
        """
        coordinates = np.arange(self.n_coordinates, dtype=np.uint64)
        minima = np.zeros((len(sets), self.n_coordinates), np.uint64)
        if sets:
            shingles = np.concatenate(sets)
            starts = sizes_to_bounds([len(s) for s in sets])[:-1]
            for coordinate, factor in enumerate(extend_hashes(coordinates, 1) | 1):
                minima[:, coordinate] = np.minimum.reduceat(shingles * factor, starts)
        return extend_hashes(minima, coordinates).view(np.int64)

    def link(self, members: pa.Table) -> pa.Table:
        """Return enough links ``(a, b)`` between ``set_id`` values to connect all similar members.

        Each member also has a ``text``, ``signature``, ``prefix`` and its currently known
        ``component``.
        """
        set_ids = members["set_id"].to_numpy()
        component = members["component"].to_numpy().copy()
        bitmaps = _OverlapBitmaps(self.shingle_sets(Texts.of(members["text"])))
        threshold = Fraction(str(self.similarity))
        links = []
        for member, candidates in self._matches(members, component):
            candidates = candidates[bitmaps.reach(threshold, member, candidates)]
            if candidates.size:
                to_merge, first_idx = np.unique(
                    component[candidates], return_index=True
                )
                links += [
                    (set_ids[member], set_ids[other]) for other in candidates[first_idx]
                ]
                component[np.isin(component, to_merge)] = component[member]
        return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"])

    def suspects(self, members: pa.Table) -> pa.Table:
        """Return members with a candidate in another component, whose text :meth:`link` may need.

        Instead of text, members have ``n_shingles`` and the ``parities`` from
        :func:`parity_sketch`. These prune candidates that fall just below the similarity threshold.
        """
        sizes = members["n_shingles"].to_numpy()
        sketches = _ParitySketches(members["parities"])
        threshold = Fraction(str(self.similarity))
        has_match = np.zeros(members.num_rows, bool)
        for member, candidates in self._matches(
            members, members["component"].to_numpy()
        ):
            size_sums = sizes[candidates] + sizes[member]
            max_overlap = (size_sums - sketches.distances(member, candidates)) // 2
            if (
                candidates := candidates[_is_similar(max_overlap, size_sums, threshold)]
            ).size:
                has_match[member] = has_match[candidates] = True
        return members.filter(has_match)

    def _matches(
        self, members: pa.Table, component: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each member that has candidates, together with those candidates.

        Candidates are earlier members of other components that agree in at least ``min_matches``
        coordinates. Each member merges the posting lists of its prefix, skipping members it is
        already connected to. Long lists are not merged but probed through the signature for the
        remaining candidates (Li, Lu and Lu, ICDE 2008).
        """
        signatures = members["signature"].combine_chunks().flatten().to_numpy()
        signatures = signatures.reshape(-1, self.n_coordinates)
        list_ids_by_member, n_lists = _index_shared_values(members["prefix"].to_numpy())
        postings = np.zeros((n_lists, members.num_rows), bool)
        min_matches = self.min_matches
        prefix_matches = self.prefix_matches
        for member, list_ids in enumerate(list_ids_by_member):
            candidates = np.flatnonzero(component[:member] != component[member])
            candidates = candidates[
                postings[list_ids][:, candidates].sum(axis=0) >= prefix_matches
            ]
            candidates = candidates[
                (signatures[candidates] == signatures[member]).sum(axis=1)
                >= min_matches
            ]
            if candidates.size:
                yield member, candidates
            postings[list_ids, member] = True


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips a bit (Sandes, Teodoro and Melo, Inf. Syst. 2020).

    Shared shingles cancel out, so the Hamming distance between two sketches is a lower bound on the
    size of the sets' symmetric difference. The bit count is a power of two that grows with the set.
    """
    n_bits = max(64, 1 << (_BITS_PER_SHINGLE * len(shingles)).bit_length())
    bits = np.zeros(n_bits, np.uint8)
    np.bitwise_xor.at(bits, ((shingles >> 32) % n_bits).astype(np.intp), np.uint8(1))
    return np.packbits(bits).tobytes()


class _ParitySketches:
    """Parity sketches of varying widths. XOR-folding a sketch yields its narrower equivalent."""

    def __init__(self, sketches: pa.ChunkedArray) -> None:
        self._sketches = [
            np.frombuffer(sketch, np.uint64) for sketch in sketches.to_pylist()
        ]
        self._widths = np.array([len(sketch) for sketch in self._sketches])
        self._folded = cache(self._fold)

    def distances(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Return a lower bound on how many shingles differ between ``member`` and each candidate."""
        rows, bitmaps = self._folded(
            self._widths[candidates].min(initial=self._widths[member])
        )
        diff_bits = (
            bitmaps[rows.searchsorted(candidates)] ^ bitmaps[rows.searchsorted(member)]
        )
        return np.bitwise_count(diff_bits).sum(1, np.int64)

    def _fold(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.flatnonzero(self._widths >= width)
        reshaped = (self._sketches[row].reshape(-1, width) for row in rows)
        return rows, np.array([np.bitwise_xor.reduce(chunks) for chunks in reshaped])


class _OverlapBitmaps:
    """Sets encoded as bitmaps over the elements that occur in at least two of them."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        elements_by_set, n_elements = _index_shared_values(sets)
        self._sizes = np.array([len(s) for s in sets])
        self._bitmaps = np.zeros((len(sets), n_elements // 64 + 1), np.uint64)
        for bitmap, elements in zip(self._bitmaps, elements_by_set, strict=True):
            bits = np.zeros(64 * len(bitmap), bool)
            bits[elements] = True
            bitmap[:] = np.packbits(bits).view(np.uint64)

    def reach(
        self, threshold: Fraction, member: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return whether each candidate's Jaccard similarity to ``member`` meets ``threshold``."""
        overlap = np.bitwise_count(
            self._bitmaps[candidates] & self._bitmaps[member]
        ).sum(1, np.int64)
        return _is_similar(
            overlap, self._sizes[candidates] + self._sizes[member], threshold
        )


def _is_similar(
    overlap: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether each pair of sets meets the Jaccard threshold, using exact arithmetic."""
    return (
        overlap * threshold.denominator >= (size_sums - overlap) * threshold.numerator
    )


def _index_shared_values(
    sets: list[np.ndarray] | np.ndarray,
) -> tuple[list[np.ndarray], int]:
    """Assign IDs to values that occur in multiple sets. Return each set's IDs and the ID count."""
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    value_ids = np.cumsum(counts > 1) - 1
    is_shared = (counts > 1)[inverse]
    set_idx = bounds_to_run_ids(sizes_to_bounds([len(s) for s in sets]))[is_shared]
    shared_ids = value_ids[inverse[is_shared]]
    bounds = set_idx.searchsorted(np.arange(len(sets) + 1))
    return [shared_ids[start:end] for start, end in pairwise(bounds)], value_ids[-1] + 1
