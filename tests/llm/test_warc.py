"""Tests for WARC archives using round trips and an independent parser. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
from datetime import UTC, datetime
from email.parser import BytesHeaderParser
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from mealclock.llm.warc import (
    WarcWriter,
    fetch_pages,
    read_index,
    read_pages,
    read_records,
)
from mealclock.llm.warc_format import (
    CorruptArchiveError,
    iter_gzip_members,
    parse_member,
)
from mealclock.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    collect_sorted,
    add_conflicting_columns,
)

SMALL_FILE_WRITER = WarcWriter(shard_bytes=40_000, file_bytes=6000)
DUPLICATE_HTML = f"<p>{random_text(0, 60)}</p>"
WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n" * 3
)
PAGES = [
    *(
        (
            n,
            f"http://a.example/{n}",
            DUPLICATE_HTML if n % 3 == 1 else random_text(n, 80),
        )
        for n in range(150)
    ),
    *(
        (200 + n, "http://b.example/é", text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ),
    *((300 + n, None, text) for n, text in enumerate(["é" * 50, "x" * 99] * 2)),
    (-(2**63), "http://c.example/low", WARC_LIKE_PAYLOAD),
    (2**63 - 1, "http://c.example/high", WARC_LIKE_PAYLOAD),
    (None, "http://c.example/none", DUPLICATE_HTML),
    *[(400, "http://c.example/twice", random_text(400, 50))] * 2,
    (500, "http://c.example/long", random_text(500, 2000) * 400),
]


def pages(spark, rows=PAGES):
    df = create_small_dataframe(spark, rows, "page_id long, url string, html string")
    return add_conflicting_columns(df.withColumn("payload", F.lit(1))).repartition(3)


def expected_records(rows):
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        if len(payload) >= 100:
            first_id_by_payload.setdefault(payload, page_id)
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), *type_and_reference


def list_warc_files(archive_dir):
    return {file.name: file for file in sorted(Path(archive_dir).glob("warc-*/*"))}


def parse_warc_with_stdlib(file):
    """Yield each record's headers and block per the WARC spec, using only the standard library."""
    with gzip.open(file) as stream:
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            headers = BytesHeaderParser().parsebytes(
                b"".join(iter(stream.readline, b"\r\n"))
            )
            yield headers, stream.read(int(headers["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    return archive_dir, sorted(
        SMALL_FILE_WRITER.write(pages(spark), archive_dir).collect()
    )


def test_first_payload_is_response_and_duplicates_are_revisits(spark, archive):
    records = read_records(spark, archive[0], payloads=False)
    assert collect_sorted(records, *records.columns[:5]) == sort_rows(
        expected_records(PAGES)
    )


def test_pages_round_trip(cramped, archive):
    expected = sort_rows((page_id, url, html or "") for page_id, url, html in PAGES)
    assert collect_sorted(read_pages(cramped, archive[0])) == expected


def test_index_matches_file_contents(spark, archive):
    index = read_index(spark, archive[0])
    records = read_records(spark, archive[0], payloads=False)
    common_columns = [name for name in index.columns if name != "n_bytes"]
    assert collect_sorted(index, *common_columns) == collect_sorted(
        records, *common_columns
    )


def test_fetches_pages_by_index_entry(spark, archive):
    index = add_conflicting_columns(read_index(spark, archive[0])).withColumn(
        "source", F.lit("mine")
    )
    entries = index.union(index.where("page_id = 4"))
    expected = sort_rows(
        (page_id, url, html or "") for page_id, url, html in [*PAGES, PAGES[4]]
    )
    assert collect_sorted(fetch_pages(entries, archive[0])) == expected


def test_fetch_reads_only_required_responses(spark, tmp_path):
    WarcWriter().write(pages(spark, PAGES[:6]), str(tmp_path))
    index, (file,) = (
        read_index(spark, str(tmp_path)),
        list_warc_files(tmp_path).values(),
    )
    offset, n_bytes = index.where("page_id = 1").select("offset", "n_bytes").first()
    # Deliberately erase everything except the response that page 4's revisit record refers to.
    file.write_bytes(bytes(offset) + file.read_bytes()[offset : offset + n_bytes])
    assert collect_sorted(fetch_pages(index.where("page_id = 4"), str(tmp_path))) == [
        PAGES[4]
    ]
    with pytest.raises(PythonException, match="does not match the index"):
        fetch_pages(index.where("page_id = 2"), str(tmp_path)).collect()


def test_files_conform_to_warc_spec(archive):
    payloads_by_record_id, page_ids = {}, []
    for name, file in list_warc_files(archive[0]).items():
        (warcinfo, _), *captures = parse_warc_with_stdlib(file)
        assert (warcinfo["WARC-Type"], warcinfo["WARC-Filename"]) == ("warcinfo", name)
        for headers, block in captures:
            assert (
                headers["WARC-Block-Digest"]
                == f"sha256:{hashlib.sha256(block).hexdigest()}"
            )
            assert headers["WARC-Record-ID"] not in payloads_by_record_id
            payload = payloads_by_record_id[headers["WARC-Record-ID"]] = (
                block.partition(b"\r\n\r\n")[2]
            )
            if headers["WARC-Type"] == "revisit":
                assert not payload
                payload = payloads_by_record_id[headers["WARC-Refers-To"]]
            assert headers["WARC-Payload-Digest"].endswith(
                hashlib.sha256(payload).hexdigest()
            )
            page_ids.append(headers["Page-ID"] and int(headers["Page-ID"]))
    assert page_ids == [page_id for page_id, *_ in expected_records(PAGES)]


def test_files_roll_over_by_size_and_match_manifest(spark, archive):
    archive_dir, manifest = archive
    files = list_warc_files(archive_dir)
    assert list(files) == [entry.file for entry in manifest]
    assert 3 < len({name.split("-")[1] for name in files}) < len(files) / 2
    for entry in manifest:
        data = files[entry.file].read_bytes()
        assert (len(data), hashlib.sha256(data).hexdigest()) == (
            entry.n_bytes,
            entry.sha256,
        )
        assert entry.n_bytes <= SMALL_FILE_WRITER.file_bytes or entry.n_records == 1
    record = read_records(spark, archive_dir).where("page_id = 77").first()
    _, member = next(
        iter_gzip_members([files[record.file].read_bytes()[record.offset :]])
    )
    assert parse_member(member).payload == random_text(77, 80).encode()


def test_output_bytes_are_independent_of_row_order_and_session(
    cramped, archive, tmp_path
):
    SMALL_FILE_WRITER.write(pages(cramped, PAGES[::-1]).repartition(7), str(tmp_path))
    original, rewritten = (
        {name: file.read_bytes() for name, file in list_warc_files(archive_dir).items()}
        for archive_dir in (archive[0], tmp_path)
    )
    assert original == rewritten


def test_rows_with_skewed_id_and_payload_are_spread_across_shards(cramped, tmp_path):
    rows = [(None, f"http://a.example/{n}", DUPLICATE_HTML) for n in range(400)]
    manifest = (
        WarcWriter(shard_bytes=40_000)
        .write(pages(cramped, rows), str(tmp_path))
        .collect()
    )
    assert max(entry.n_records for entry in manifest) < 80
    type_counts = read_records(cramped, str(tmp_path)).groupBy("record_type").count()
    assert collect_sorted(type_counts) == [("response", 1), ("revisit", 399)]


def test_escapes_urls_to_prevent_header_injection(spark, tmp_path):
    rows = [(1, "http://a.example/x y\r\nWARC-Type: revisit", "a"), (2, "", "b")]
    writer = WarcWriter(captured_at=datetime(2024, 3, 1, 18, 5, tzinfo=UTC))
    writer.write(pages(spark, rows), str(tmp_path))
    escaped_url = "http://a.example/x%20y%0D%0AWARC-Type:%20revisit"
    assert collect_sorted(read_pages(spark, str(tmp_path))) == [
        (1, escaped_url, "a"),
        (2, None, "b"),
    ]
    (file,) = list_warc_files(tmp_path).values()
    assert {headers["WARC-Date"] for headers, _ in parse_warc_with_stdlib(file)} == {
        "2024-03-01T18:05:00Z"
    }


def test_failed_write_preserves_previous_archive(spark, tmp_path, monkeypatch):
    archive_dir = str(tmp_path)
    assert SMALL_FILE_WRITER.write(pages(spark, []), archive_dir).isEmpty()
    assert read_pages(spark, archive_dir).isEmpty()
    SMALL_FILE_WRITER.write(pages(spark, PAGES[:2]), archive_dir)
    monkeypatch.setattr("mealclock.llm.warc._OpenFile.commit", lambda file: 1 / 0)
    with pytest.raises(Exception, match="ZeroDivisionError"):
        SMALL_FILE_WRITER.write(pages(spark, PAGES[:3]), archive_dir)
    assert sorted(Path(name).suffix for name in list_warc_files(archive_dir)) == [
        ".gz",
        ".open",
    ]
    assert collect_sorted(read_pages(spark, archive_dir)) == PAGES[:2]


def test_detects_corrupt_and_truncated_files(spark, tmp_path):
    WarcWriter().write(pages(spark, PAGES[:3]), str(tmp_path))
    (file,) = list_warc_files(tmp_path).values()
    data = file.read_bytes()
    *_, (last_offset, last_member) = iter_gzip_members(
        data[offset : offset + 7] for offset in range(0, len(data), 7)
    )
    # The bytes are corrupted on purpose.
    for corrupted in (data[:-1], data[:-20] + bytes(20)):
        with pytest.raises(CorruptArchiveError):
            list(iter_gzip_members([corrupted]))
    with pytest.raises(CorruptArchiveError):
        parse_member(last_member.replace(b"200 OK", b"404 OK"))
    file.write_bytes(data[:last_offset])
    with pytest.raises(PythonException, match="does not match the manifest"):
        read_records(spark, str(tmp_path)).collect()
