"""Transpose integers into byte or bit planes, which compress far better than the raw values.

Plane ``i`` holds byte or bit ``i`` of every value, counting from the least significant.
"""

from __future__ import annotations

import numpy as np
import zstandard

PLANE_KINDS = ("byte", "bit")


def to_planes(values: np.ndarray, n_bits: int, kind: str = "byte") -> np.ndarray:
    """Split unsigned ``values`` below ``2 ** n_bits`` into planes, one row of bytes per plane."""
    if kind == "bit":
        return np.stack([np.packbits(values >> bit & 1) for bit in range(n_bits)])
    return np.stack([(values >> bit).astype(np.uint8) for bit in range(0, n_bits, 8)])


def from_planes(planes: np.ndarray, count: int, kind: str = "byte") -> np.ndarray:
    """Reconstruct ``count`` integers from the output of :func:`to_planes`."""
    values = np.zeros(count, np.uint64)
    for plane in planes[::-1]:
        values <<= 1 if kind == "bit" else 8
        values |= np.unpackbits(plane, count=count) if kind == "bit" else plane
    return values


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers into a one-byte plane count followed by a zstandard frame."""
    planes = to_planes(values, max(1, int(values.max(initial=0)).bit_length()))
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    chunks = [bytes([len(planes)])]
    for plane in planes:
        # Flush the block so that each plane gets its own entropy coding.
        chunks += [
            compressor.compress(plane),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, compressor.flush()])


def unpack(message: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack` into the original integers."""
    data = np.frombuffer(zstandard.decompress(message[1:]), np.uint8)
    count = len(data) // message[0]
    return from_planes(data.reshape(message[0], count), count)
