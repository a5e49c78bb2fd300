"""Exact maximum inner product search within one shard of integer vectors.

Implements LEMP with coordinate pruning (Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015). Vectors are
bucketed by norm, so a query's score threshold becomes a cosine threshold within each bucket. This
bounds each coordinate of a matching unit vector to a feasible range. A query looks up the ranges of
its *focus* (largest-magnitude) coordinates in the bucket's sorted lists, and only vectors within
all ranges are scored. Buckets are scanned in descending norm order as the score threshold rises.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

N_FOCUS_COORDINATES = 4

# A bucket ends when norms drop below this fraction of its largest norm, subject to the row limits.
_LENGTH_SHARE = 0.9
_MIN_ROWS = 32
_MAX_ROWS = 1024
# Well above the rounding error of a cosine or an angle, so true matches are never pruned.
_TOLERANCE = 1e-6
# Coordinates lie in [-1, 1], so offsetting each list by this gap yields a single sorted array.
_LIST_GAP = 4
# At or above this candidate density, one matrix multiplication beats per-pair dot products.
_DENSE_FRACTION = 0.02
_EXACT_DOUBLE_LIMIT = 2**52


@dataclass(frozen=True)
class NormBucket:
    """A bucket of ``vectors`` and their shard indices (``rows``), sorted by descending norm.

    ``lengths`` holds the norms, ``lists`` the sorted values of each coordinate of the unit vectors,
    and ``places[coordinate, vector]`` a vector's position in that coordinate's list.
    """

    rows: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    lists: np.ndarray
    places: np.ndarray

    def least_cosines(
        self, min_scores: np.ndarray, query_norms: np.ndarray
    ) -> np.ndarray:
        """Return the minimum cosine needed to reach each score. Values above 1 are unreachable."""
        scale = query_norms * np.where(
            min_scores > 0, self.lengths[0], self.lengths[-1]
        )
        return np.divide(
            min_scores,
            scale,
            out=np.where(min_scores > 0, np.inf, -1.0),
            where=scale > 0,
        )

    def candidates(
        self, focus: np.ndarray, angles: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        """Return a (query, vector) mask of vectors in the feasible range of every focus coordinate.

        ``angles`` holds the angles between each query and its ``focus`` axes. A match's angle to an
        axis differs from the query's by at most the angle between the match and the query.
        """
        max_angles = np.arccos(cosines.clip(-1, 1))[:, None] + _TOLERANCE
        lows = np.cos((angles + max_angles).clip(max=np.pi)) - _TOLERANCE
        highs = np.cos((angles - max_angles).clip(min=0)) + _TOLERANCE
        starts, ends = (
            self.lists.searchsorted(bound + _LIST_GAP * focus) - len(self.rows) * focus
            for bound in (lows, highs)
        )
        feasible = np.ones((len(focus), len(self.rows)), bool)
        for axis, start, end in zip(focus.T, starts.T, ends.T, strict=True):
            narrowed = np.flatnonzero(end - start < len(self.rows))
            ranks = self.places[axis[narrowed]]
            feasible[narrowed] &= (ranks >= start[narrowed, None]) & (
                ranks < end[narrowed, None]
            )
        return feasible

    def verify(
        self, queries: np.ndarray, candidates: np.ndarray, min_scores: np.ndarray
    ) -> np.ndarray:
        """Return the query index, vector index and exact score of candidates meeting the threshold."""
        if np.count_nonzero(candidates) < _DENSE_FRACTION * candidates.size:
            query_idx, vector_idx = np.nonzero(candidates)
            scores = np.vecdot(queries[query_idx], self.vectors[vector_idx])
            return np.array([query_idx, vector_idx, scores])[
                :, scores >= min_scores[query_idx]
            ]
        score_bound = np.linalg.norm(queries, axis=1).max() * self.lengths[0]
        dtype = np.float64 if score_bound < _EXACT_DOUBLE_LIMIT else np.int64
        scores = queries.astype(dtype) @ self.vectors.astype(dtype).T
        query_idx, vector_idx = np.nonzero(
            candidates & (scores >= min_scores.astype(dtype)[:, None])
        )
        return np.array(
            [query_idx, vector_idx, scores[query_idx, vector_idx].astype(np.int64)]
        )


def build_norm_buckets(vectors: np.ndarray) -> Iterator[NormBucket]:
    """Partition the rows of an int64 matrix into buckets, in descending norm order."""
    norms, directions = _norms_and_directions(vectors)
    remaining = np.argsort(-norms, kind="stable")
    while len(remaining):
        top_norms = norms[remaining[:_MAX_ROWS]]
        size = max(
            _MIN_ROWS, np.count_nonzero(top_norms >= _LENGTH_SHARE * top_norms[0])
        )
        rows = remaining[:size]
        remaining = remaining[size:]
        coordinates = (
            directions[rows].T + _LIST_GAP * np.arange(vectors.shape[1])[:, None]
        )
        order = coordinates.argsort(axis=1)
        ranks = np.empty(order.shape, np.int16)
        np.put_along_axis(ranks, order, np.arange(len(rows)), axis=1)
        sorted_lists = np.take_along_axis(coordinates, order, axis=1).ravel()
        yield NormBucket(rows, vectors[rows], norms[rows], sorted_lists, ranks)


def find_top_k_per_band(
    buckets: Sequence[NormBucket],
    queries: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    k: int,
    pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, ...]:
    """Return the query, band, row and score of the top ``k`` rows in each score band.

    A band spans ``lows[query, band]`` to ``highs[query, band]``, inclusive. Ties go to the lower
    row index. ``pair_filter(query_indices, rows)`` returns a mask of the eligible pairs.
    """
    norms, directions = _norms_and_directions(queries)
    focus = np.argsort(-np.abs(directions), axis=1)[:, :N_FOCUS_COORDINATES]
    angles = np.arccos(np.take_along_axis(directions, focus, axis=1).clip(-1, 1))
    lows, n_bands, top_k = lows.copy(), lows.shape[1], np.zeros((3, 0), np.int64)
    for bucket in buckets:
        min_scores = lows.min(
            axis=1, where=lows <= highs, initial=np.iinfo(np.int64).max
        )
        cosines = bucket.least_cosines(min_scores, norms)
        if not len(active := np.flatnonzero(cosines <= 1 + _TOLERANCE)):
            break
        candidates = bucket.candidates(focus[active], angles[active], cosines[active])
        candidates &= pair_filter(active, bucket.rows)
        query_idx, vector_idx, score = bucket.verify(
            queries[active], candidates, min_scores[active]
        )
        query_idx = active[query_idx]
        pair, band = np.nonzero(
            (lows[query_idx] <= score[:, None]) & (score[:, None] <= highs[query_idx])
        )
        slot = query_idx[pair] * n_bands + band
        row = bucket.rows[vector_idx[pair]]
        merged = np.hstack([top_k, [slot, row, score[pair]]])
        merged = merged[:, np.lexsort((merged[1], -merged[2], merged[0]))]
        ranks = np.arange(merged.shape[1]) - merged[0].searchsorted(merged[0])
        top_k, (full_slots, _, kth_score) = (
            merged[:, ranks < k],
            merged[:, ranks == k - 1],
        )
        lows.flat[full_slots] = kth_score
    return *np.divmod(top_k[0], n_bands), top_k[1], top_k[2]


def _norms_and_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return norms and unit vectors. An integer vector with norm below 1 is zero and stays zero."""
    norms = np.linalg.norm(vectors, axis=1)
    return norms, vectors / norms.clip(min=1)[:, None]
