"""NumPy-backed text batches for vectorised word splitting and hashing without Python loops."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = b" \t\n\x0b\x0c\r"
# All non-alphanumeric ASCII bytes. Non-ASCII bytes are treated as word characters.
WHITESPACE_AND_PUNCTUATION = bytes(
    byte for byte in range(128) if not chr(byte).isalnum()
)

# Longer words are rare and are hashed individually.
_SHORT_WORD_BYTES = 32
_BYTE_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], dtype=np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in one contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray | list[bytes] | list[str]) -> Texts:
        """Build a batch from a column, treating NULL as an empty string."""
        if isinstance(column, list):
            column = pa.array(column, pa.large_binary())
        array = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def decoded(self) -> list[str]:
        """Decode the texts to strings, replacing invalid UTF-8 with U+FFFD."""
        return [text.decode(errors="replace") for text in self]

    def lower(self) -> Texts:
        """Lowercase ASCII letters, leaving other characters and all offsets unchanged."""
        return Texts(self.data.lower(), self.offsets)

    def words(self, separators: bytes = WHITESPACE) -> Words:
        """Split each text into words, defined as maximal runs of bytes not in ``separators``."""
        word_byte_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(self.data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(
            self.data, separators, starts, ends, starts.searchsorted(self.offsets)
        )


@dataclass(frozen=True)
class Words:
    """Word spans in ``data``. Text ``i`` contains the words at ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    separators: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        packed = self.data.translate(None, self.separators)
        return binary_array(packed, sizes_to_bounds(self.ends - self.starts))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a platform-independent 64-bit hash of each word, or of its first ``max_bytes``."""
        lengths = (self.ends - self.starts).clip(0, max_bytes)
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_block(
            state: np.ndarray, starts: np.ndarray, n_remaining: np.ndarray
        ) -> np.ndarray:
            return extend_hashes(
                state, uint64_view[starts] & _BYTE_PREFIX_MASKS[n_remaining.clip(max=8)]
            )

        hashes = hash_block(lengths.astype(np.uint64), self.starts, lengths)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            pending = np.flatnonzero(lengths > offset)
            hashes[pending] = hash_block(
                hashes[pending],
                self.starts[pending] + offset,
                lengths[pending] - offset,
            )
        for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            start = self.starts[i]
            hashes[i] = xxhash.xxh3_64_intdigest(self.data[start : start + lengths[i]])
        return hashes


def extend_hashes(state: np.ndarray, value: np.ndarray | int) -> np.ndarray:
    """Mix ``value`` into each running 64-bit hash in ``state`` and return the new hashes."""
    mixed = state * _GOLDEN + value
    mixed ^= mixed >> 30
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the run index of each element in the runs delimited by ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. For hashes, sorting is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array over ``data``, split at the given byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
