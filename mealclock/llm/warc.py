"""Write and read WARC archives of web pages with deduplicated payloads.

Output is deterministic: the same pages and writer settings produce byte-identical files.

1. A single scan computes each page's sort key, digest and size. This metadata is used to derive
   the shard boundaries and a deduplication marker row for every page that shares its payload.
2. Pages and markers are range-partitioned and sorted together, so each marker directly precedes
   its page. Payloads are shuffled once and never joined.
3. Each task streams its shard into files that roll over by compressed size. A file is written
   under a temporary name and renamed on commit.
4. A manifest of all files and their digests is published last, and readers only use the files it
   lists. An accompanying index of record offsets supports fetching single pages without a scan.

Retries are idempotent: a failed task leaves at most a temporary file, and its retry writes the
same bytes.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealclock.llm.documents import (
    SLICE_BYTES,
    arrow_schema,
    resolve_file_system,
    slice_batches,
)
from mealclock.llm.warc_format import (
    NO_URL,
    RESPONSE,
    REVISIT,
    Capture,
    CorruptArchiveError,
    build_capture_member,
    iter_gzip_members,
    build_warcinfo_member,
    parse_member,
    sha256,
)
from mealclock.operators.lookup import Lookup
from mealclock.runtime import materialize, store_columns
from mealclock.sources.versions import Bundle, VersionedFolder

_MANIFEST_SCHEMA = (
    "file string, n_records long, n_bytes long, sha256 string, "
    "first_page_id long, last_page_id long"
)
_INDEX_SCHEMA = (
    "page_id long, url string, record_type string, payload_digest string, "
    "file string, offset long, n_bytes long"
)
_WRITE_RESULT_SCHEMA = (
    f"record struct<{_INDEX_SCHEMA}>, finished struct<{_MANIFEST_SCHEMA}>"
)
_PAGES_SCHEMA = "page_id long, url string, payload binary"
_RECORDS_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, url string, file string, offset long"
)

# Approximate size of a record's headers.
_HEADER_BYTES = 512
# Small inputs are still split into this many shards, provided each gets at least SLICE_BYTES.
_TYPICAL_SHARD_COUNT = 32
_KEYS_PER_SHARD = 32
_READ_BYTES = 32 * 1024
_ENTRIES_PER_BATCH = 4096


@dataclass(frozen=True)
class WarcWriter:
    """Writes pages to a sharded, deduplicated WARC archive.

    Each task handles about ``shard_bytes`` of records. A file's compressed size is limited to
    ``file_bytes``, unless it holds a single larger record. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    and the rest as revisits. Pages have no timestamp, so all records use ``captured_at``.
    """

    shard_bytes: int = 256 * 1024 * 1024
    file_bytes: int = 64 * 1024 * 1024
    min_revisit_bytes: int = 100
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)

    def write(self, pages_df: DataFrame, path: str) -> DataFrame:
        """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

        The archive supersedes any earlier version in ``path`` without deleting its files. Both
        Spark and PyArrow must be able to open ``path`` on every executor.

        A NULL ``html`` becomes an empty payload, and an empty ``url`` is read back as NULL.
        Payloads are never split, so a task needs a few times the largest payload's size in memory.
        Rows with a NULL id sort last, and ties are broken by a content hash. Duplicate rows each
        get a record and stream through the same task. Empty input produces an archive with no
        files. Other columns of ``pages_df`` are not read.
        """
        spark = pages_df.sparkSession
        schema = arrow_schema(_WRITE_RESULT_SCHEMA)
        part = VersionedFolder(spark, path).new_part("warc")
        file_bytes = self.file_bytes
        date = f"{self.captured_at.astimezone(UTC):%FT%TZ}"

        def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slices = slice_batches(batches, source="payload")
            rows = chain.from_iterable(batch.to_pylist() for batch in slices)
            for shard, shard_rows in groupby(rows, itemgetter("shard")):
                entries = _write_files(
                    shard_rows, f"{path}/{part}", shard, file_bytes, date
                )
                while entry_batch := list(islice(entries, _ENTRIES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(entry_batch, schema)

        result_df = self._range_sorted(pages_df).mapInArrow(
            write_shards, _WRITE_RESULT_SCHEMA
        )
        result_df = store_columns(result_df, "warc-entries")
        index_df, files_df = (
            result_df.dropna(subset=c).select(f"{c}.*") for c in schema.names
        )
        Bundle({"part": part}, {"files": files_df, "index": index_df}).save(spark, path)
        return Bundle.load(spark, path).table("files")

    def _range_sorted(self, pages_df: DataFrame) -> DataFrame:
        """Partition pages by ``shard`` and sort each partition by ``key``.

        A page with a shared payload is preceded by a marker row that identifies the original.
        """
        payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
        df = pages_df.select(F.col("page_id").cast("long"), "url", payload)
        df = df.withColumn("key", _sort_key())
        meta_cols = {
            "digest": F.sha2("payload", 256),
            "n_bytes": F.length("payload").cast("long"),
        }
        metadata_df = materialize(df.withColumns(meta_cols).drop("payload"))

        candidates_df = metadata_df.where(F.col("n_bytes") >= self.min_revisit_bytes)
        originals_df = (
            candidates_df.groupBy("digest")
            .agg(
                F.min(F.struct("key", "url", "page_id")).alias("first"),
                F.count("*").alias("n"),
            )
            .where("n > 1")
            .select("digest", "first.page_id", "first.url")
        )
        markers_df = Lookup(originals_df, ["digest"]).attach(
            candidates_df.select("key", "digest"), spread_by="key"
        )
        bounds = self._shard_bounds(metadata_df)

        @F.arrow_udf("int")
        def assign_shard(keys: pa.Array) -> pa.Array:
            return pa.array(
                bounds.searchsorted(np.array(keys, bytes), "right"), pa.int32()
            )

        return (
            df.unionByName(markers_df, allowMissingColumns=True)
            .withColumn("shard", assign_shard("key"))
            .repartitionById(len(bounds) + 1, "shard")
            .sortWithinPartitions("key", F.asc_nulls_first("payload"), "url")
        )

    def _shard_bounds(self, metadata_df: DataFrame) -> np.ndarray:
        """Return the lower-bound key of every shard except the first.

        Spark's range partitioner draws a different sample on every run. To stay deterministic,
        keys are sampled by hash, with probability proportional to record size.
        """
        size = F.col("n_bytes") + _HEADER_BYTES
        total = metadata_df.agg(F.sum(size)).first()[0] or 1
        n_shards = max(
            math.ceil(total / self.shard_bytes),
            min(_TYPICAL_SHARD_COUNT, total // SLICE_BYTES),
        )
        stride = math.ceil(total / n_shards / _KEYS_PER_SHARD)
        sample_df = metadata_df.where(F.pmod(F.xxhash64("key"), F.lit(stride)) < size)
        weight = F.greatest(size, F.lit(stride))
        # The unpartitioned window only processes a few sampled keys per shard, not all pages.
        offset = F.sum(weight).over(Window.orderBy("key")) - weight
        shards_df = sample_df.withColumn(
            "shard", F.floor(offset / (stride * _KEYS_PER_SHARD))
        )
        min_keys = (
            shards_df.groupBy("shard").agg(F.min("key").alias("key")).toArrow()["key"]
        )
        return np.sort(np.array(min_keys.to_pylist(), bytes))[1:]


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the latest archive in ``path``, returning one row per response or revisit record.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for a revisit, whose
    ``refers_to`` is the page id of the original response. ``file`` and ``offset`` locate the
    record. If ``payloads`` is true, responses include their ``payload``. Any file corruption
    raises an error.
    """
    archive = Bundle.load(spark, path)
    ddl = _RECORDS_SCHEMA + ", payload binary" * payloads
    folder = f"{path}/{archive.values['part']}"
    schema = arrow_schema(ddl)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        return _batch_records(
            chain.from_iterable(_read_file(folder, e) for e in entries), schema
        )

    files_df = archive.table("files")
    return files_df.repartition(max(1, files_df.count())).mapInArrow(read_files, ddl)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive's record index without scanning the WARC files.

    Each row has a record's ``page_id``, ``url``, ``record_type`` and ``payload_digest``, plus its
    location as ``file``, ``offset`` and ``n_bytes``. The index is sorted by page id, so filters on
    that column skip most of the data.
    """
    return Bundle.load(spark, path).table("index")


def fetch_pages(entries_df: DataFrame, path: str) -> DataFrame:
    """Fetch ``page_id``, ``url`` and ``html`` for the given index rows of the archive in ``path``.

    Only the responses holding the requested payloads are read, and no payload is shuffled. Entries
    are partitioned by their own file rather than their source's, so the revisits of a heavily
    duplicated response are spread across tasks, each of which reads it once. Duplicate entries
    return duplicate pages, empty input returns no pages, and other columns are not read. Reading
    a corrupt record raises an error.
    """
    archive = Bundle.load(entries_df.sparkSession, path)
    schema = arrow_schema(_PAGES_SCHEMA)
    folder = f"{path}/{archive.values['part']}"

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        return _batch_records(_load_payloads(folder, entries), schema)

    return (
        _resolve_payload_sources(entries_df, archive.table("index"))
        .repartition(max(1, archive.table("files").count()), "file")
        .sortWithinPartitions("source")
        .mapInArrow(fetch_partition, _PAGES_SCHEMA)
        .selectExpr("page_id", "url", "string(payload) AS html")
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for all pages, resolving revisits to their payload."""
    responses_df = read_records(spark, path).where(F.col("record_type") == RESPONSE)
    revisits_df = fetch_pages(
        read_index(spark, path).where(F.col("record_type") == REVISIT), path
    )
    return responses_df.selectExpr("page_id", "url", "string(payload) AS html").union(
        revisits_df
    )


class _OpenFile:
    """An in-progress WARC file, written to a temporary path unique to this task attempt."""

    def __init__(self, folder: str, name: str, date: str) -> None:
        self._files, folder = resolve_file_system(folder)
        self._files.create_dir(folder)
        self._final = f"{folder}/{name}"
        self._temporary = f"{self._final}.{uuid.uuid4().hex}.open"
        self._stream = self._files.open_output_stream(
            self._temporary, buffer_size=SLICE_BYTES
        )
        self._entry: dict[str, Any] = {"file": name, "n_records": 0}
        self._digest, self.n_bytes = hashlib.sha256(), 0
        self._write(build_warcinfo_member(name, date))

    def add(self, page_id: int | None, member: bytes) -> dict[str, Any]:
        """Append a record and return its location."""
        location = {
            "file": self._entry["file"],
            "offset": self.n_bytes,
            "n_bytes": len(member),
        }
        self._write(member)
        self._entry.setdefault("first_page_id", page_id)
        self._entry.update(last_page_id=page_id, n_records=self._entry["n_records"] + 1)
        return location

    def commit(self) -> dict[str, Any]:
        """Close the file, move it to its final path and return its manifest entry."""
        self._stream.close()
        self._files.move(self._temporary, self._final)
        return self._entry | {
            "n_bytes": self.n_bytes,
            "sha256": self._digest.hexdigest(),
        }

    def _write(self, member: bytes) -> None:
        self._stream.write(member)
        self._digest.update(member)
        self.n_bytes += len(member)


def _sort_key() -> Column:
    """Build a hex key that sorts by ``page_id`` (nulls last), then by content hash."""
    unsigned_id = F.coalesce("page_id", F.lit(0)).bitwiseXOR(-(2**63))
    content_hash = F.xxhash64("url", F.isnull("url"), "payload")
    hex_parts = (F.lpad(F.hex(value), 16, "0") for value in (unsigned_id, content_hash))
    return F.concat(F.isnull("page_id").cast("int").cast("string"), *hex_parts)


def _write_files(
    rows: Iterable[dict], folder: str, shard: int, max_file_bytes: int, date: str
) -> Iterator[dict]:
    """Write a shard, yielding index entries (``record``) and manifest entries (``finished``)."""
    file, n_files = None, 0
    for entry, member in _build_members(rows, date):
        if file and file.n_bytes + len(member) > max_file_bytes:
            yield {"finished": file.commit()}
            file = None
        if not file:
            file = _OpenFile(folder, f"pages-{shard:07d}-{n_files:05d}.warc.gz", date)
            n_files += 1
        yield {"record": entry | file.add(entry["page_id"], member)}
    yield {"finished": file.commit()}


def _build_members(rows: Iterable[dict], date: str) -> Iterator[tuple[dict, bytes]]:
    """Yield each page's index entry and compressed record, given sorted page and marker rows."""
    for _, group in groupby(rows, itemgetter("key")):
        originals, seen_counts = {}, Counter()
        for row in group:
            if row["payload"] is None:
                originals[row["digest"]] = Capture(
                    row["page_id"], row["url"], row["digest"]
                )
                continue
            page_key = (row["page_id"], row["url"], sha256(row["payload"]))
            capture = Capture(*page_key, seen_counts[page_key])
            seen_counts[page_key] += 1
            original = originals.get(capture.digest, capture)
            entry = {
                "page_id": capture.page_id,
                "url": None if capture.target == NO_URL else capture.target,
                "record_type": RESPONSE if capture == original else REVISIT,
                "payload_digest": capture.digest,
            }
            yield entry, build_capture_member(capture, row["payload"], original, date)


def _read_file(folder: str, entry: dict) -> Iterator[dict]:
    """Yield the captures in a manifest entry's file, then verify the file's checksum."""
    (fs, folder), digest = resolve_file_system(folder), hashlib.sha256()

    def read_chunks(stream: pa.NativeFile) -> Iterator[bytes]:
        while chunk := stream.read(_READ_BYTES):
            digest.update(chunk)
            yield chunk

    with fs.open_input_stream(f"{folder}/{entry['file']}", None, SLICE_BYTES) as stream:
        for offset, member in iter_gzip_members(read_chunks(stream)):
            if record := parse_member(member):
                yield record._asdict() | {"file": entry["file"], "offset": offset}
    if digest.hexdigest() != entry["sha256"]:
        raise CorruptArchiveError(f"{entry['file']} does not match the manifest")


def _resolve_payload_sources(entries_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Add a ``source`` column locating the response that holds each index entry's payload."""
    source = F.struct("file", "offset", "n_bytes").alias("source")
    is_response = F.col("record_type") == RESPONSE
    entries_df = entries_df.select(index_df.columns)
    revisits_df = entries_df.where(~is_response)
    digest_lookup = Lookup(
        revisits_df.select("payload_digest").distinct(), ["payload_digest"]
    )
    originals_df = digest_lookup.attach(index_df.where(is_response), spread_by="offset")
    source_lookup = Lookup(
        originals_df.select("payload_digest", source), ["payload_digest"]
    )
    resolved_df = source_lookup.attach(revisits_df, spread_by="offset")
    return entries_df.where(is_response).select("*", source).unionByName(resolved_df)


def _load_payloads(folder: str, entries: Iterable[dict]) -> Iterator[dict]:
    """Yield each entry with its ``payload`` loaded. Expects entries sorted by ``source``."""
    fs, folder = resolve_file_system(folder)
    for name, rows in groupby(entries, lambda entry: entry["source"]["file"]):
        with fs.open_input_file(f"{folder}/{name}") as file:
            for (source, digest), group in groupby(
                rows, itemgetter("source", "payload_digest")
            ):
                members = iter_gzip_members(
                    [file.read_at(source["n_bytes"], source["offset"])]
                )
                record = next((parse_member(member) for _, member in members), None)
                if not record or (record.record_type, record.payload_digest) != (
                    RESPONSE,
                    digest,
                ):
                    raise CorruptArchiveError(f"{name} does not match the index")
                yield from (entry | {"payload": record.payload} for entry in group)


def _batch_records(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches, flushing once the estimated size hits ``SLICE_BYTES``."""
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += _HEADER_BYTES + len(record["payload"] or b"")
        if n_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
