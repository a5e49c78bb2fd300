"""Golomb-Rice coding of sorted integers (Golomb, 1966), near optimal for random hashes.

Each delta between consecutive values is divided by a power of two near the mean delta. A message
holds the count, the exponent, all remainders in binary, and then all quotients in unary.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode ascending, non-negative int64 values in about ``log2(mean delta) + 1.5`` bits each."""
    deltas = np.diff(values, prepend=0)
    width = max(0, (int(deltas.sum()) // max(1, len(deltas))).bit_length() - 1)
    remainders = [(deltas >> bit & 1).astype(bool) for bit in range(width)]
    unary_ends = np.cumsum((deltas >> width) + 1)
    quotients = np.zeros(unary_ends.max(initial=0), bool)
    quotients[unary_ends - 1] = True
    bits = np.packbits(np.concatenate([*remainders, quotients]))
    return struct.pack(_HEADER_FORMAT, len(values), width) + bits.tobytes()


def decode(message: bytes) -> np.ndarray:
    """Decode a message produced by :func:`encode` into the original integers."""
    count, width = struct.unpack_from(_HEADER_FORMAT, message)
    bits = np.unpackbits(
        np.frombuffer(message, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    deltas = (np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1) << width
    for bit, plane in enumerate(bits[: count * width].reshape(width, count)):
        deltas |= plane.astype(np.int64) << bit
    return deltas.cumsum()
