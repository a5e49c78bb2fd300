"""An indexed file format that stores token ids as compressed planes and is readable without Spark.

The token ids of a shard's documents are concatenated and split into fixed-size blocks::

    frames     one zstandard frame per plane, in block order
    footer     an Arrow stream of ``doc_id`` and ``n_tokens``, one row per document, whose
               metadata holds the layout and the chunk index (the byte offset of each frame)
    trailer    the footer offset (8 bytes, little-endian), followed by the 8-byte ``MAGIC``
"""

from __future__ import annotations

import json
import struct
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from mealclock.llm.planes import PLANE_KINDS, from_planes, to_planes
from mealclock.llm.texts import sizes_to_bounds

MAGIC = b"IDPLANE1"

_TRAILER_FORMAT = "<Q8s"


@dataclass(frozen=True)
class ShardLayout:
    """A shard's encoding: token id bit width, ``byte`` or ``bit`` planes, and ids per block."""

    id_bits: int
    planes: str = "byte"
    block_ids: int = 65_536

    def __post_init__(self) -> None:
        if (
            self.planes not in PLANE_KINDS
            or not 0 < self.id_bits <= 32
            or self.block_ids < 1
        ):
            raise ValueError(f"{self} is no valid layout")

    @property
    def n_planes(self) -> int:
        """The number of planes, and therefore frames, per block."""
        return self.id_bits if self.planes == "bit" else -(-self.id_bits // 8)


class ShardWriter:
    """Appends documents to a stream, buffering only the last partial block of token ids."""

    def __init__(self, stream: pa.NativeFile, layout: ShardLayout) -> None:
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor()
        self._waiting = np.zeros(0, np.uint32)
        self._frame_starts = [0]
        self._documents: list[pa.RecordBatch] = []

    def append(self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Append documents, where document ``i`` has tokens ``ids[bounds[i]:bounds[i + 1]]``."""
        if int(ids.max(initial=0)) >> self._layout.id_bits:
            raise ValueError(f"An id does not fit {self._layout.id_bits} bits")
        self._documents.append(
            pa.record_batch({"doc_id": doc_ids, "n_tokens": np.diff(bounds)})
        )
        pending = np.concatenate([self._waiting, ids])
        block_size = self._layout.block_ids
        *blocks, self._waiting = np.split(
            pending, range(block_size, len(pending) + 1, block_size)
        )
        for block in blocks:
            self._write_block(block)

    def finish(self) -> pa.Table:
        """Flush the last block, write the index, and return each ``doc_id`` and ``n_tokens``."""
        if len(self._waiting):
            self._write_block(self._waiting)
        index = {"layout": vars(self._layout), "frame_starts": self._frame_starts}
        documents = pa.Table.from_batches(self._documents).combine_chunks()
        footer = documents.replace_schema_metadata({"index": json.dumps(index)})
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, footer.schema) as writer:
            writer.write_table(footer)
        self._stream.write(buffer.getvalue())
        self._stream.write(struct.pack(_TRAILER_FORMAT, self._frame_starts[-1], MAGIC))
        return documents

    def _write_block(self, ids: np.ndarray) -> None:
        for plane in to_planes(ids, self._layout.id_bits, self._layout.planes):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._frame_starts.append(self._frame_starts[-1] + len(frame))


class ShardReader:
    """Random-access shard reader. Document ``doc_ids[i]`` spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_end = max(0, file.size() - struct.calcsize(_TRAILER_FORMAT))
        trailer = file.read_at(file.size() - footer_end, footer_end)
        if not footer_end or not trailer.endswith(MAGIC):
            raise ValueError("This is no token shard, or it is cut short")
        offset, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        footer = pa.ipc.open_stream(
            file.read_at(footer_end - offset, offset)
        ).read_all()
        index = json.loads(footer.schema.metadata[b"index"])
        self.layout = ShardLayout(**index["layout"])
        self.doc_ids = footer["doc_id"].combine_chunks()
        self.bounds = sizes_to_bounds(footer["n_tokens"].to_numpy())
        self._file = file
        self._frame_starts = index["frame_starts"]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(f"The shard has no ids from {start} to {stop}")
        first_block, offset = divmod(start, self.layout.block_ids)
        blocks = map(self._block, range(first_block, -(-stop // self.layout.block_ids)))
        return np.concatenate([np.zeros(0, "<u4"), *blocks])[
            offset : offset + stop - start
        ]

    def _block(self, block_idx: int) -> np.ndarray:
        block_size = self.layout.block_ids
        n_planes = self.layout.n_planes
        offsets = self._frame_starts[
            block_idx * n_planes : (block_idx + 1) * n_planes + 1
        ]
        data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = (
            data[start - offsets[0] : end - offsets[0]]
            for start, end in pairwise(offsets)
        )
        planes = [
            np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames
        ]
        n_tokens = min(block_size, self.bounds[-1] - block_idx * block_size)
        return from_planes(np.stack(planes), n_tokens, self.layout.planes).astype("<u4")
