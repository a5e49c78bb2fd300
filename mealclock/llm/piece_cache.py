"""Cache token ids for each distinct piece of text, since most words in a corpus are repeats."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from mealclock.llm.texts import Texts, sizes_to_bounds, extend_hashes

# Each slot is 48 bytes, so a cache uses 48 MB regardless of input size.
N_SLOTS = 2**20
# Bytes of text tokenised per batch. Splitting it into pieces takes over 30x as much memory.
TOKENISED_BYTES = 1024 * 1024

# Slot layout, in 32-bit words: cache key, token count, token ids. Pieces that do not fit are
# rare and are not cached.
_KEY_WORDS, _MAX_IDS = 4, 7


def to_id_lists(ids: np.ndarray | list[int], bounds: np.ndarray) -> pa.LargeListArray:
    """Build an Arrow list array from flat ``ids``, using ``bounds`` as the offsets."""
    return pa.LargeListArray.from_arrays(bounds, pa.array(ids, pa.uint32()))


class PieceCache:
    """Direct-mapped cache of the :func:`to_id_lists` results returned by ``tokenise``.

    Pieces are compared byte for byte. Each hashes to one slot, and a collision evicts the entry.
    """

    def __init__(self, tokenise: Callable[[pa.Array], pa.LargeListArray]) -> None:
        self._tokenise = tokenise

    def encode(
        self, pieces: pa.Array, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and ``bounds`` converted from piece to token offsets."""
        dict_encoded = pieces.dictionary_encode()
        id_lists = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[bounds]

    @cached_property
    def _slots(self) -> np.ndarray:
        """The slot table, allocated lazily so that it is not serialised with the task."""
        return np.zeros((N_SLOTS, _KEY_WORDS + 1 + _MAX_IDS), np.uint32)

    def _ids_of(self, pieces: pa.Array) -> pa.LargeListArray:
        keys, key_fits = _build_cache_keys(Texts.of(pieces))
        slot_indices = (extend_hashes(*keys.view(np.uint64).T) % N_SLOTS).astype(
            np.intp
        )
        slots = self._slots.take(slot_indices, axis=0)
        is_miss = ~key_fits | np.any(slots[:, :_KEY_WORDS] != keys, axis=1)
        n_ids = np.where(is_miss, 0, slots[:, _KEY_WORDS])
        misses = np.flatnonzero(is_miss)
        id_mask = np.arange(_MAX_IDS, dtype=np.uint32) < n_ids[:, None]
        cached = to_id_lists(slots[:, -_MAX_IDS:][id_mask], sizes_to_bounds(n_ids))
        if not len(misses):
            return cached

        computed = self._tokenise(pieces.take(misses))
        offsets = computed.offsets.to_numpy()
        ids = np.pad(computed.values, (0, _MAX_IDS))
        entries = [
            keys[misses],
            np.diff(offsets),
            sliding_window_view(ids, _MAX_IDS)[offsets[:-1]],
        ]
        is_cacheable = key_fits[misses] & (np.diff(offsets) <= _MAX_IDS)
        self._slots[slot_indices[misses[is_cacheable]]] = np.column_stack(entries)[
            is_cacheable
        ]
        take_indices = np.arange(len(pieces))
        take_indices[misses] = len(pieces) + np.arange(len(misses))
        return pa.concat_arrays([cached, computed]).take(take_indices)


def _build_cache_keys(pieces: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's key (its bytes, a 0x01 terminator, zero padding) and whether it fits."""
    key_bytes = 4 * _KEY_WORDS
    lengths = np.diff(pieces.offsets).clip(max=key_bytes).astype(np.uint8)[:, None]
    windows = sliding_window_view(
        np.frombuffer(pieces.data + bytes(key_bytes), np.uint8), key_bytes
    )
    positions = np.arange(key_bytes, dtype=np.uint8)
    keys = windows[pieces.offsets[:-1]] * (positions < lengths) + (positions == lengths)
    return keys.view(np.uint32), lengths.ravel() < key_bytes
