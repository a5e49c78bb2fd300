"""Serialization and parsing of WARC 1.1 records (ISO 28500).

Each record is a separate gzip member, so a reader can seek to any record's offset. Headers contain
no wall-clock time or random values, so the same captures always produce the same bytes.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

VERSION = "WARC/1.1"
RESPONSE = "response"
REVISIT = "revisit"
WARCINFO = "warcinfo"
# Standard profile for a revisit whose payload is identical to that of the referenced record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for a missing URL, since every capture requires a target URI.
NO_URL = "about:invalid"

_DIGEST_LABEL = "sha256:"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when an archive fails an integrity check."""


class Capture(NamedTuple):
    """A page and its payload digest. ``copy`` distinguishes otherwise identical rows."""

    page_id: int | None
    url: str | None
    digest: str
    copy: int = 0

    @property
    def target(self) -> str:
        """The URL with whitespace and control characters percent-encoded."""
        return re.sub(
            r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), self.url or NO_URL
        )


class Record(NamedTuple):
    """A parsed response or revisit record. ``payload`` is only set for responses."""

    page_id: int | None
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None
    url: str | None
    payload: bytes | None


def sha256(data: bytes) -> str:
    """Return the SHA-256 digest as a lowercase hex string."""
    return hashlib.sha256(data).hexdigest()


def build_warcinfo_member(file_name: str, date: str) -> bytes:
    """Build the compressed warcinfo record that starts a file."""
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: mealclock\r\nformat: WARC File Format 1.1\r\n"
    return _build_member(WARCINFO, _record_id(date, file_name), date, headers, block)


def build_capture_member(
    capture: Capture, payload: bytes, original: Capture, date: str
) -> bytes:
    """Build a compressed response if ``capture`` is the ``original``, otherwise a revisit of it."""
    headers = {
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": _DIGEST_LABEL + capture.digest,
        "Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    record_id = _record_id(date, *capture)
    block = _format_header("HTTP/1.1 200 OK", http_headers)
    if capture == original:
        return _build_member(RESPONSE, record_id, date, headers, block + payload)
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, *original),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
        "WARC-Truncated": "length",
    }
    return _build_member(REVISIT, record_id, date, headers, block)


def iter_gzip_members(chunks: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each gzip member in a stream of ``chunks``."""
    inflater = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    offset = 0
    n_read = 0
    for chunk in chunks:
        n_read += len(chunk)
        while chunk:
            try:
                parts.append(inflater.decompress(chunk))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"The record at byte {offset} is corrupt"
                ) from error
            chunk = inflater.unused_data
            if inflater.eof:
                yield offset, b"".join(parts)
                inflater = zlib.decompressobj(_GZIP_WBITS)
                parts = []
                offset = n_read - len(chunk)
    if parts:
        raise CorruptArchiveError(f"The record at byte {offset} is cut short")


def parse_member(member: bytes) -> Record | None:
    """Parse a decompressed member and verify its lengths and digests. Return None for warcinfo."""
    headers, body = _split_header(member)
    block = body.removesuffix(_BLANK_LINE)
    record_type = headers["WARC-Type"]
    _verify_digest(block, headers["Content-Length"], headers["WARC-Block-Digest"])
    if record_type == WARCINFO:
        return None
    http_headers, payload = _split_header(block)
    if record_type == RESPONSE:
        _verify_digest(
            payload, http_headers["Content-Length"], headers["WARC-Payload-Digest"]
        )
    page_id, refers_to = (
        headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return Record(
        page_id=page_id and int(page_id),
        payload_bytes=int(http_headers["Content-Length"]),
        payload_digest=headers["WARC-Payload-Digest"].removeprefix(_DIGEST_LABEL),
        record_type=record_type,
        refers_to=refers_to and int(refers_to),
        url=(
            None if headers["WARC-Target-URI"] == NO_URL else headers["WARC-Target-URI"]
        ),
        payload=payload if record_type == RESPONSE else None,
    )


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(parts)).urn}>"


def _build_member(
    kind: str, record_id: str, date: str, headers: Mapping, block: bytes
) -> bytes:
    leading = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date}
    trailing = {
        "WARC-Block-Digest": _DIGEST_LABEL + sha256(block),
        "Content-Length": len(block),
    }
    record = (
        _format_header(VERSION, {**leading, **headers, **trailing})
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, wbits=_GZIP_WBITS)


def _format_header(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _verify_digest(data: bytes, length: str, digest: str) -> None:
    if (len(data), _DIGEST_LABEL + sha256(data)) != (int(length), digest):
        raise CorruptArchiveError(
            f"The content of a record does not match its digest, {digest}"
        )
