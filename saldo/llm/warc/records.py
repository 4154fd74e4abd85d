"""Serialise and parse individual WARC 1.1 (ISO 28500) HTTP response and revisit records."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Mapping
from typing import Any

from saldo.llm.warc.zip_directory import CorruptArchiveError

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = 16 + zlib.MAX_WBITS

_HEADER_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(
    record_id: str,
    url: str,
    date: str,
    payload: bytes,
    digest: str,
    original: tuple[str, str] | None,
) -> bytes:
    """Serialise a response as one gzip member, or a revisit without payload if ``original`` (id, URL) is given."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _head("HTTP/1.1 200 OK", http_headers) + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original[0]}>",
            "WARC-Refers-To-Target-URI": original[1],
            "WARC-Refers-To-Date": date,
        }
    return zlib.compress(
        _head("WARC/1.1", headers) + block + _HEADER_TERMINATOR, 1, GZIP_WINDOW
    )


def parse_record(data: bytes) -> dict[str, Any]:
    """Parse a gzipped or uncompressed record. The payload is returned as transferred, without decoding.

    The size and digest are computed from the payload, and the digest is validated against the declared SHA-1, if any.
    Revisits have no payload, so the original's size and digest are taken from the revisit's headers.
    """
    if data.startswith(GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_WINDOW)
    if not data.startswith(b"WARC/"):
        raise CorruptArchiveError("no WARC record starts here")
    headers, body = _split_headers(data)
    size = _length(headers)
    if size is None or size > len(body):
        raise CorruptArchiveError("the record is cut short")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_headers(body[:size]) if is_http else (headers, body[:size])
    )
    declared_digest = re.fullmatch(
        "SHA1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "").upper()
    )

    if headers.get("warc-type") == "revisit":
        payload = None
        size = _length(http_headers) if is_http else None
        digest = declared_digest and declared_digest[1]
    else:
        size = len(payload)
        digest = payload_digest(payload)
        # WARC writers disagree on whether the digest includes chunked transfer framing.
        if (
            declared_digest
            and declared_digest[1] != digest
            and "transfer-encoding" not in http_headers
        ):
            raise CorruptArchiveError("the payload does not match its digest")
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id", "").strip("<>") or None,
        "url": headers.get("warc-target-uri", "").strip("<>") or None,
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
        "content_type": http_headers.get("content-type"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def parse_header(prefix: bytes) -> tuple[dict[str, str], int]:
    """Parse the leading bytes of an uncompressed record and return its headers and total size."""
    headers, body = _split_headers(prefix)
    size = _length(headers)
    if (
        not prefix.startswith(b"WARC/")
        or _HEADER_TERMINATOR not in prefix
        or size is None
    ):
        raise CorruptArchiveError("no WARC record starts here")
    return headers, len(prefix) - len(body) + size + len(_HEADER_TERMINATOR)


def _head(first_line: str, headers: Mapping[str, object]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _HEADER_TERMINATOR
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into headers (unfolded and keyed by lowercase name) and body, skipping the first line."""
    head, _, body = message.partition(_HEADER_TERMINATOR)
    lines = (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }, body


def _length(headers: Mapping[str, str]) -> int | None:
    value = headers.get("content-length", "")
    return int(value) if value.isdecimal() and len(value) < 19 else None
