"""Array-backed automata over word ids, vectorized to process many text chunks at once."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

ROOT = 0
UNKNOWN_WORD = -1

_LANE_WORDS = 128


def to_lanes(words: np.ndarray, overlap: int, pad_id: int) -> np.ndarray:
    """Split a word stream into lanes, one per column, each with ``overlap`` words of left context.

    An automaton that needs no more context than that can process all lanes at once, row by row.
    Both ends of the stream are padded with ``pad_id``.
    """
    n_lanes = max(1, -(-len(words) // _LANE_WORDS))
    padded = np.pad(
        words, (overlap, n_lanes * _LANE_WORDS - len(words)), constant_values=pad_id
    )
    return padded[
        np.arange(overlap + _LANE_WORDS)[:, None] + _LANE_WORDS * np.arange(n_lanes)
    ]


def from_lanes(rows: Sequence[np.ndarray], n_words: int) -> np.ndarray:
    """Flatten per-row results for :func:`to_lanes` into stream order, minus overlap and padding."""
    return np.stack(rows[-_LANE_WORDS:], axis=1).ravel()[:n_words]


def encode_arc_keys(states: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Pack each (state, word id) pair into a single int64 key."""
    return states.astype(np.int64) << 32 | words


@dataclass(frozen=True)
class BackoffAutomaton:
    """A weighted automaton with failure arcs (Allauzen, Mohri and Roark, ACL 2003).

    Arcs are sorted by their :func:`encode_arc_keys` key. A state with no arc for a word follows
    its failure arc and retries; the root has an arc for every word. Weights are in log space.
    """

    arcs: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    failures: np.ndarray
    failure_weights: np.ndarray

    def traverse(self, words: np.ndarray, context_size: int, end: int) -> np.ndarray:
        """Return the weight of each word in a stream of texts, each terminated by ``end``."""
        rows = to_lanes(words, context_size, end)
        states = np.full(rows.shape[1], ROOT)
        return from_lanes([self._read(states, row) for row in rows], len(words))

    def _read(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one word each, and return the summed arc weights."""
        totals = np.zeros(len(words))
        pending = np.arange(len(words))
        while pending.size:
            current = states[pending]
            arc, found = _find_arcs(self.arcs, current, words[pending])
            totals[pending] += np.where(
                found, self.weights[arc], self.failure_weights[current]
            )
            states[pending] = np.where(found, self.targets[arc], self.failures[current])
            pending = pending[~found]
        return totals


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts every substring of a set of word sequences (Blumer et al., JACM 1987).

    A state represents substrings with the same end positions. The longest has ``lengths[state]``
    words, and the suffix link ``links[state]`` points to the state of the next shorter suffixes.
    """

    arcs: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, sequences: Iterable[Sequence[int]]) -> SuffixAutomaton:
        """Build the automaton incrementally, in time and space linear in the total word count."""
        builder = _SuffixAutomatonBuilder()
        for sequence in sequences:
            state = ROOT
            for word in sequence:
                state = builder.extend(state, word)
        table = builder.arcs
        sources = np.repeat(np.arange(len(table)), [len(arcs) for arcs in table])
        keys = encode_arc_keys(
            sources, np.fromiter((word for arcs in table for word in arcs), int)
        )
        targets = np.fromiter(
            (target for arcs in table for target in arcs.values()), np.int32
        )
        order = keys.argsort()
        return cls(
            keys[order],
            targets[order],
            np.int32(builder.links),
            np.int32(builder.lengths),
        )

    def match(self, words: np.ndarray, max_len: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word.

        Matches are capped at ``max_len`` words. Words that appear in none of the indexed sequences
        must be passed as ``UNKNOWN_WORD``.
        """
        rows = to_lanes(words, max_len - 1, UNKNOWN_WORD)
        state, length = np.zeros((2, rows.shape[1]), np.int32)
        states, lengths = [], []
        for row in rows:
            is_known = row != UNKNOWN_WORD
            state = state * is_known
            length = length * is_known
            pending = np.flatnonzero(is_known)
            while pending.size:
                arc, found = _find_arcs(self.arcs, state[pending], row[pending])
                suffix_link = self.links[state[pending]]
                state[pending] = np.where(found, self.targets[arc], suffix_link)
                length[pending] = np.where(
                    found, length[pending] + 1, self.lengths[suffix_link]
                )
                pending = pending[~found]
            too_long = np.flatnonzero(length > max_len)
            state[too_long], length[too_long] = (
                self.shortened(state[too_long], max_len),
                max_len,
            )
            states.append(state)
            lengths.append(length)
        return from_lanes(states, len(words)), from_lanes(lengths, len(words))

    def shortened(self, states: np.ndarray, length: int) -> np.ndarray:
        """Return the state of each match's ``length``-word suffix.

        Every match must have at least ``length`` words.
        """
        while (follow_link := self.lengths[self.links[states]] >= length).any():
            states = np.where(follow_link, self.links[states], states)
        return states


class _SuffixAutomatonBuilder:
    """Builds a suffix automaton incrementally. The root's suffix link points to itself."""

    def __init__(self) -> None:
        self.arcs: list[dict[int, int]] = [{}]
        self.links = [ROOT]
        self.lengths = [0]

    def extend(self, last: int, word: int) -> int:
        """Append ``word`` to the sequence whose state is ``last``, and return its new state."""
        if word in self.arcs[last]:
            return self._exact_target(last, word)
        new_state = self._add({}, ROOT, self.lengths[last] + 1)
        state = last
        while word not in self.arcs[state]:
            self.arcs[state][word] = new_state
            state = self.links[state]
        if self.arcs[state][word] != new_state:
            self.links[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the arc's target, cloning it first if it also represents longer substrings."""
        target = self.arcs[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            self.arcs[target].copy(), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while self.arcs[state].get(word) == target:
            self.arcs[state][word] = clone
            state = self.links[state]
        return clone

    def _add(self, arcs: dict[int, int], link: int, length: int) -> int:
        self.arcs.append(arcs)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.arcs) - 1


def _find_arcs(
    arcs: np.ndarray, states: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the arc index for each (state, word) pair and a mask of which arcs exist."""
    keys = encode_arc_keys(states, words)
    indices = np.minimum(arcs.searchsorted(keys), len(arcs) - 1)
    return indices, arcs[indices] == keys
