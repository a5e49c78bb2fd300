"""Serialise points into binary blobs, so that Spark shuffles them per tile instead of per point.

Points being routed to a tile are fixed-width records, which can be sliced into blobs of any size at
no cost. A complete tile is stored in a compressed columnar format.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from mealclock.operators.neighbours import Neighbourhood
from mealclock.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Approximate number of points that a task partitions at a time.
_POINTS_PER_BATCH = 250_000


def iter_point_batches(
    tables: Iterable[pa.Table | pa.RecordBatch], space: Neighbourhood
) -> Iterator[np.ndarray]:
    """Yield the points in ``tables`` as structured arrays, in large batches of bounded size."""
    buffered, n_buffered = [], 0
    for table in tables:
        records = np.zeros(table.num_rows, _layout(space))
        for name in ("site", "weight", *space.axes, *space.codes):
            records[name] = table[name].to_numpy()
        if "root" in table.column_names:
            records["root"] = table["root"].fill_null(0).to_numpy()
            records["has_root"] = np.asarray(table["root"].is_valid())
        buffered.append(records.view(np.uint8))
        n_buffered += len(records)
        if n_buffered >= _POINTS_PER_BATCH:
            batch = np.concatenate(buffered)
            buffered = []
            n_buffered = 0
            yield batch.view(_layout(space))
    if n_buffered:
        yield np.concatenate(buffered).view(_layout(space))


def pack_points(records: np.ndarray, start_indices: np.ndarray) -> pa.Array:
    """Split ``records`` at ``start_indices`` and return one binary blob per slice."""
    offsets = np.append(start_indices, len(records)).astype(np.int64) * records.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(start_indices), buffers).cast(
        pa.binary()
    )


def unpack_points(blobs: pa.ChunkedArray, space: Neighbourhood) -> pa.Table:
    """Deserialise ``blobs`` into one table of points. ``root`` is NULL for points without one."""
    records = np.frombuffer(b"".join(blobs.to_numpy()), _layout(space))
    columns = {
        name: records[name] for name in ("site", "weight", *space.axes, *space.codes)
    }
    return pa.table(
        columns | {"root": pa.array(records["root"], mask=records["has_root"] == 0)}
    )


def compress_table(table: pa.Table) -> bytes:
    """Serialise the table as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(use_threads=False)
    options.compression = "zstd"
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def decompress_table(blob: pa.BinaryScalar) -> pa.Table:
    """Deserialise a table written by :func:`compress_table`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(blob.as_py(), options=options).read_all()


def explode_points(tiles: DataFrame, schema: str) -> DataFrame:
    """Explode compressed ``sites`` into one row per point, taking missing columns from its tile."""
    names = StructType.fromDDL(schema).names

    def explode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                points = decompress_table(batch["sites"][row])
                for name in set(names) - set(points.column_names):
                    points = points.append_column(
                        name, pa.repeat(batch[name][row], points.num_rows)
                    )
                yield from points.select(names).to_batches()

    return tiles.mapInArrow(explode_batches, schema)


def _layout(space: Neighbourhood) -> np.dtype:
    int_fields = ("site", "weight", "root", "has_root", *space.codes)
    return np.dtype(
        [
            *((name, "<i8") for name in int_fields),
            *((axis, "<f8") for axis in space.axes),
        ]
    )
