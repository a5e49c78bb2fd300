"""Exact per-label document frequencies of hashed features across a corpus.

Most features occur once, so one row per feature would shuffle many times the corpus size. Instead,
each task pre-aggregates a batch of texts and sends one compressed message to the *owner* (reducer)
of each hash range. The ranges are fixed, which bounds both messages per batch and memory per owner.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from mealclock.llm.documents import arrow_schema, slice_batches
from mealclock.llm.texts import Texts

# Each owner handles the 32-bit hashes that differ only in this many low bits.
_RANGE_BITS = 22
# A packed count (tally) is one integer: a hash's low bits, a label bit, then this many count bits.
_COUNT_BITS = 40
_TALLIES_AT_ONCE = 2**20
_MESSAGES = "owner int, label int, counts binary"


def summarise_counts(
    labelled: DataFrame,
    extract_features: Callable[[Texts], tuple[np.ndarray, np.ndarray]],
    summarise: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
    output_ddl: str,
    batch_bytes: int,
) -> DataFrame:
    """Apply ``summarise(hashes, counts)`` per hash range, returning the schema ``output_ddl``.

    ``labelled`` has a ``text`` and a ``label`` of 0 or 1. ``extract_features`` returns the distinct
    (text index, 32-bit hash) pairs. ``counts[label, i]`` is the total number of texts with that
    label that contain ``hashes[i]``. Counts do not depend on the batch size, ``batch_bytes``.
    """
    message_schema = arrow_schema(_MESSAGES)
    summary_schema = arrow_schema(output_ddl)

    def emit_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers, n_bytes = ([], []), 0
        for batch in slice_batches(batches, min(batch_bytes, 2**20)):
            text_idx, hashes = extract_features(Texts.of(batch["text"]))
            labels = batch["label"].to_numpy()[text_idx]
            for label, chunks in enumerate(buffers):
                chunks.append(hashes[labels == label])
            n_bytes += batch.nbytes
            if n_bytes >= batch_bytes:
                yield pa.RecordBatch.from_pylist(
                    list(_messages(buffers)), message_schema
                )
                buffers, n_bytes = ([], []), 0
        if n_bytes:
            yield pa.RecordBatch.from_pylist(list(_messages(buffers)), message_schema)

    def summarise_range(
        key: tuple[pa.Scalar, ...], messages: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        packed_keys, totals = divmod(_aggregate_messages(messages), 2**_COUNT_BITS)
        is_new_hash = np.diff(packed_keys >> 1, prepend=-1) > 0
        counts = np.zeros((2, is_new_hash.sum()), np.int64)
        counts[packed_keys & 1, is_new_hash.cumsum() - 1] = totals
        hashes = key[0].as_py() << _RANGE_BITS | packed_keys[is_new_hash] >> 1
        yield pa.record_batch(list(summarise(hashes, counts)), summary_schema)

    partial_counts = labelled.select("text", "label").mapInArrow(
        emit_messages, _MESSAGES
    )
    return partial_counts.groupBy("owner").applyInArrow(summarise_range, output_ddl)


def _messages(hashes_by_label: Sequence[list[np.ndarray]]) -> Iterator[dict]:
    """Yield delta-encoded hashes and counts per label and owner, compressed as byte planes."""
    compressor = zstandard.ZstdCompressor(level=1)
    range_starts = np.arange(0, 2**32, 2**_RANGE_BITS).astype(np.uint32)
    for label, chunks in enumerate(hashes_by_label):
        hashes = np.concatenate(chunks)
        hashes.sort()
        for owner, bucket in enumerate(
            np.split(hashes, hashes.searchsorted(range_starts[1:]))
        ):
            if len(bucket):
                unique, counts = np.unique(bucket, return_counts=True)
                payload = np.array(
                    [np.diff(unique, prepend=range_starts[owner]), counts], "<u4"
                )
                planes = payload.view(np.uint8).reshape(-1, 4).T.tobytes()
                yield {
                    "owner": owner,
                    "label": label,
                    "counts": compressor.compress(planes),
                }


def _aggregate_messages(messages: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Merge one owner's messages into sorted packed counts, incrementally to limit memory use."""
    decompressor = zstandard.ZstdDecompressor()
    chunks, n_pending = [np.zeros(0, np.int64)], 0
    for batch in messages:
        for label, compressed in zip(
            batch["label"].to_pylist(), batch["counts"], strict=True
        ):
            planes = np.frombuffer(
                decompressor.decompress(compressed.as_py()), np.uint8
            )
            deltas, counts = planes.reshape(4, -1).T.copy().view("<u4").reshape(2, -1)
            chunks.append(
                (deltas.cumsum(dtype=np.int64) << 1 | label) << _COUNT_BITS | counts
            )
            n_pending += len(deltas)
            if n_pending >= _TALLIES_AT_ONCE:
                chunks, n_pending = [_merge_counts(chunks)], 0
    return _merge_counts(chunks)


def _merge_counts(chunks: Sequence[np.ndarray]) -> np.ndarray:
    packed_counts = np.concatenate(chunks)
    packed_counts.sort()
    packed_keys = packed_counts >> _COUNT_BITS
    starts = np.flatnonzero(np.diff(packed_keys, prepend=-1))
    packed_counts &= 2**_COUNT_BITS - 1
    return packed_keys[starts] << _COUNT_BITS | np.add.reduceat(packed_counts, starts)
