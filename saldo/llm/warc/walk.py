"""Scan the records of an unindexed WARC archive in a single streaming pass.

Only a bounded prefix of each record is held in memory, regardless of payload size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import BinaryIO

from saldo.llm.warc.records import GZIP_MAGIC, GZIP_WINDOW, parse_header
from saldo.llm.warc.zip_directory import CorruptArchiveError

_MAX_HEADER_BYTES = 1 << 16


def scan_records(archive: BinaryIO) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Yield the offset, stored length and headers of each record.

    A corrupt record aborts the scan, because the next record boundary cannot be determined.
    """
    buffer = _StreamBuffer(archive)
    while lookahead := buffer.ahead():
        offset = buffer.offset
        headers = (
            _scan_gzipped_record(buffer)
            if lookahead.startswith(GZIP_MAGIC)
            else _scan_plain_record(buffer)
        )
        yield offset, buffer.offset - offset, headers


class _StreamBuffer:
    """A lookahead buffer that tracks the current offset in a stream."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._ahead = b""
        self.offset = 0

    def ahead(self) -> bytes:
        self._ahead += self._stream.read(_MAX_HEADER_BYTES - len(self._ahead))
        return self._ahead

    def advance(self, size: int) -> None:
        while size:
            if not (step := min(size, len(self.ahead()))):
                raise CorruptArchiveError("the archive ends inside a record")
            self._ahead, self.offset, size = (
                self._ahead[step:],
                self.offset + step,
                size - step,
            )


def _scan_plain_record(buffer: _StreamBuffer) -> dict[str, str]:
    headers, size = parse_header(buffer.ahead())
    buffer.advance(size)
    return headers


def _scan_gzipped_record(buffer: _StreamBuffer) -> dict[str, str]:
    inflater = zlib.decompressobj(GZIP_WINDOW)
    prefix = b""
    decompressed_size = 0
    while not inflater.eof:
        if not (compressed := buffer.ahead()):
            raise CorruptArchiveError("the archive ends inside a record")
        chunk = inflater.decompress(compressed, _MAX_HEADER_BYTES)
        buffer.advance(
            len(compressed)
            - len(inflater.unused_data if inflater.eof else inflater.unconsumed_tail)
        )
        prefix = prefix + chunk[: _MAX_HEADER_BYTES - len(prefix)]
        decompressed_size = decompressed_size + len(chunk)
    headers, size = parse_header(prefix)
    if decompressed_size > size:
        raise CorruptArchiveError(
            "several records are gzipped together, so no range holds just one"
        )
    return headers
