"""Exact deduplication by exchanging fingerprints (Sanders, Schlag and Müller, BigData 2013).

1. Each input partition sorts short fingerprints of its texts and sends them, Golomb-coded, to the
   *owner* (reducer) of each fingerprint range.
2. Each owner replies to every message with a bitmap marking the duplicated fingerprints.
   The replies are written to a shared scratch directory, partitioned by sender.
3. A second scan of each partition reads its replies. Texts with a unique fingerprint need no
   further work. Only the duplicate candidates (*suspects*) are shuffled and compared byte for byte.

Replies are only used to rule out candidates. If the second scan is partitioned differently, or two
fingerprints collide, there are more candidates but the result is the same.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealclock.llm import golomb
from mealclock.llm.documents import (
    arrow_schema,
    resolve_file_system,
    min_row_sort_key,
    filter_by_verdicts,
    row_key,
    slice_batches,
)
from mealclock.llm.texts import WHITESPACE, Texts, sizes_to_bounds
from mealclock.operators.lookup import Lookup
from mealclock.runtime import scratch_folder, store_columns

FALSE_SUSPECT_RATE = 2**-10
FINGERPRINTS_PER_OWNER = 2_000_000

_BLANKS = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
_MESSAGES = "sender int, owner int, fingerprints binary, repeated binary"
_SCREENED = "doc_id long, row_key binary, text_sha256 string, suspect binary"


def find_exact_duplicates(
    docs: DataFrame,
    false_suspect_rate: float = FALSE_SUSPECT_RATE,
    fingerprints_per_owner: int = FINGERPRINTS_PER_OWNER,
) -> DataFrame:
    """Group documents whose full texts are identical after collapsing ASCII whitespace.

    Returns each row's ``doc_id``, ``keep_id`` (the id of its group's canonical row),
    ``group_size``, ``kept`` flag, ``text_sha256`` (of the normalised text) and ``row_key``. The
    two tuning parameters only affect shuffle size and partitioning.

    NULL text is treated as empty. The canonical row has the smallest id, with NULL ids last and
    ties broken by the lowest ``row_key``. Rows with the same id and text are each counted and get
    the same result. Empty input produces empty output. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    n_rows = max(1, docs.count())
    n_owners = max(
        spark.sparkContext.defaultParallelism, -(-n_rows // fingerprints_per_owner)
    )
    exchange = _FingerprintExchange(
        n_owners,
        math.ceil(min(n_rows / false_suspect_rate, 2**62) / n_owners),
        scratch_folder(spark, "fingerprint-mail"),
    )
    rows = docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text")
    exchange.deliver(rows)
    screened = store_columns(exchange.screen(rows), "copy-suspects")

    candidates = screened.where("suspect IS NOT NULL")
    groups = candidates.groupBy("suspect").agg(
        min_row_sort_key().alias("first"), F.count("*").alias("size")
    )
    verified = Lookup(groups, ["suspect"]).attach(candidates, spread_by="row_key")

    def select_output(rows: DataFrame, keep_id: str, size: str, kept: str) -> DataFrame:
        exprs = (f"{keep_id} AS keep_id", f"{size} AS group_size", f"{kept} AS kept")
        return rows.selectExpr("doc_id", *exprs, "text_sha256", "row_key")

    unique = select_output(screened.where("suspect IS NULL"), "doc_id", "1L", "true")
    return unique.union(
        select_output(verified, "first.doc_id", "size", "row_key = first.row_key")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per :func:`find_exact_duplicates` group, with all columns unchanged."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs))


def collapse_whitespace(texts: Texts) -> Texts:
    """Replace each run of ASCII whitespace, including leading and trailing runs, with one space."""
    data = np.frombuffer(texts.data.translate(_BLANKS), np.uint8)
    drop_mask = np.zeros(len(data) + 1, bool)
    drop_mask[1:-1] = (data[1:] == ord(" ")) & (data[:-1] == ord(" "))
    drop_mask[texts.offsets] = False
    n_dropped = np.flatnonzero(drop_mask).searchsorted(texts.offsets)
    return Texts(data[~drop_mask[:-1]].tobytes(), texts.offsets - n_dropped)


@dataclass(frozen=True)
class _FingerprintExchange:
    """Range-partitioned exchange: owner ``i`` handles ``width`` fingerprints from ``i * width``."""

    n_owners: int
    width: int
    mail_dir: str

    def deliver(self, rows: DataFrame) -> None:
        """Shuffle fingerprints to their owners and write the replies, partitioned by sender."""
        schema = arrow_schema(_MESSAGES)

        def emit_messages(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = [self._digest(batch)[2] for batch in slice_batches(batches)]
            if chunks:
                yield pa.record_batch(self._messages(np.concatenate(chunks)), schema)

        messages = rows.select("text").mapInArrow(emit_messages, _MESSAGES)
        replies = messages.groupBy("owner").applyInArrow(_build_replies, _MESSAGES)
        replies.repartition("sender").write.partitionBy("sender").parquet(self.mail_dir)

    def screen(self, rows: DataFrame) -> DataFrame:
        """Return each row's digest, with ``suspect`` set to the normalised text for candidates."""
        schema = arrow_schema(_SCREENED)

        def flag_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            unique = self._cleared(TaskContext.get().partitionId())
            for batch in slice_batches(batches):
                texts, digests, hashes = self._digest(batch)
                is_unique = unique.searchsorted(hashes) < unique.searchsorted(
                    hashes, "right"
                )
                candidates = pa.array(texts, pa.binary(), mask=is_unique)
                hex_digests = [digest.hex() for digest in digests]
                yield pa.record_batch(
                    [batch["doc_id"], batch["row_key"], hex_digests, candidates], schema
                )

        return rows.mapInArrow(flag_candidates, _SCREENED)

    def _digest(
        self, rows: pa.RecordBatch
    ) -> tuple[list[bytes], list[bytes], np.ndarray]:
        """Return the normalised texts, their SHA-256 digests and their fingerprints."""
        texts = list(collapse_whitespace(Texts.of(rows["text"])))
        digests = [hashlib.sha256(text).digest() for text in texts]
        prefixes = np.frombuffer(b"".join(digests), "<u8")[::4]
        return (
            texts,
            digests,
            (prefixes % (self.n_owners * self.width)).astype(np.int64),
        )

    def _messages(self, fingerprints: np.ndarray) -> list:
        """Encode distinct fingerprints per owner, flagging duplicates within this partition."""
        values, counts = np.unique(fingerprints, return_counts=True)
        owners, starts = np.unique(values // self.width, return_index=True)
        return [
            [TaskContext.get().partitionId()] * len(owners),
            owners,
            [
                golomb.encode(chunk)
                for chunk in np.split(values % self.width, starts[1:])
            ],
            [
                np.packbits(chunk).tobytes()
                for chunk in np.split(counts > 1, starts[1:])
            ],
        ]

    def _cleared(self, sender: int) -> np.ndarray:
        """Read a partition's replies and return its globally unique fingerprints, sorted."""
        filesystem, reply_path = resolve_file_system(f"{self.mail_dir}/sender={sender}")
        if filesystem.get_file_info(reply_path).type == fs.FileType.NotFound:
            return np.zeros(0, np.int64)
        replies = pq.read_table(reply_path, filesystem=filesystem).sort_by("owner")
        values, is_duplicate, bounds = _decode_messages(replies)
        range_starts = replies["owner"].to_numpy().astype(np.int64) * self.width
        return (values + np.repeat(range_starts, np.diff(bounds)))[~is_duplicate]


def _build_replies(messages: pa.Table) -> pa.Table:
    """Flag cross-partition duplicates in the bitmaps of one owner's messages.

    Senders do not retain their fingerprints, so each reply includes the full message.
    """
    values, is_duplicate, bounds = _decode_messages(messages)
    _, inverse, n_senders = np.unique(values, return_inverse=True, return_counts=True)
    bitmaps = np.split(is_duplicate | (n_senders[inverse] > 1), bounds[1:-1])
    packed = pa.array([np.packbits(bitmap).tobytes() for bitmap in bitmaps])
    return messages.drop_columns("repeated").append_column("repeated", packed)


def _decode_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated fingerprints and duplicate flags, plus each message's bounds."""
    values = [
        golomb.decode(encoded) for encoded in messages["fingerprints"].to_pylist()
    ]
    sizes = [len(chunk) for chunk in values]
    bits = [
        np.unpackbits(np.frombuffer(bitmap, np.uint8), count=size)
        for bitmap, size in zip(messages["repeated"].to_pylist(), sizes, strict=True)
    ]
    return (
        np.concatenate(values),
        np.concatenate(bits).astype(bool),
        sizes_to_bounds(sizes),
    )
