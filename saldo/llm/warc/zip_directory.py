"""Locate the members of a ZIP or ZIP64 file using a few range reads (PKWARE's APPNOTE, section 4.3)."""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa

STORED, DEFLATED = 0, 8

_MAX_COMMENT_BYTES = 0xFFFF
_SEE_ZIP64, _ZIP64_FIELD = 0xFFFFFFFF, 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_READ_AHEAD = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when archive data does not conform to the expected format."""


@dataclass(frozen=True)
class ZipMember:
    """A file in a ZIP archive, whose data occupies ``size`` bytes starting at ``offset``."""

    name: str
    method: int
    offset: int
    size: int


@dataclass(frozen=True)
class _RecordLayout:
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise CorruptArchiveError(f"expected the ZIP record {self.signature!r}")
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.parse(read_range(file, offset, self.size))


# Signature and struct layout of each record type. Unused fields are skipped.
_END = _RecordLayout(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _RecordLayout(b"PK\x06\x06", "<40xQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")


def read_members(file: pa.NativeFile) -> list[ZipMember]:
    """List the members in the central directory, resolving each data offset from its local header."""
    size, offset = _locate_central_directory(file)
    directory = read_range(file, offset, size)
    members, pos = [], 0
    while pos < size:
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _CENTRAL_HEADER.parse(directory, pos)
        pos += _CENTRAL_HEADER.size
        name = directory[pos : pos + name_size].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437", "replace"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            directory[pos + name_size : pos + name_size + extra_size],
            file_size,
            compressed_size,
            header_offset,
        )
        pos += name_size + extra_size + comment_size
        local_sizes = _LOCAL_HEADER.read(file, header_offset)
        members.append(
            ZipMember(
                name,
                method,
                header_offset + _LOCAL_HEADER.size + sum(local_sizes),
                compressed_size,
            )
        )
    return members


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    if min(offset, size) < 0 or offset + size > file.size():
        raise CorruptArchiveError(f"{size} bytes at {offset} lie outside the file")
    return file.read_at(size, offset)


def open_member(file: pa.NativeFile, member: ZipMember) -> BinaryIO:
    """Open a member's content as a buffered stream with bounded memory use."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} is compressed by the unknown method {member.method}"
        )
    return io.BufferedReader(_MemberStream(file, member), _READ_AHEAD)


class _MemberStream(io.RawIOBase):
    def __init__(self, file: pa.NativeFile, member: ZipMember) -> None:
        self._file = file
        self._at = member.offset
        self._end = member.offset + member.size
        self._inflater = (
            zlib.decompressobj(-zlib.MAX_WBITS) if member.method == DEFLATED else None
        )

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = (
            self._next(len(buffer))
            if self._inflater is None
            else self._inflated(len(buffer))
        )
        buffer[: len(data)] = data
        return len(data)

    def _next(self, size: int) -> bytes:
        data = read_range(self._file, self._at, min(size, self._end - self._at))
        self._at += len(data)
        return data

    def _inflated(self, size: int) -> bytes:
        while True:
            compressed = self._inflater.unconsumed_tail or self._next(size)
            if (data := self._inflater.decompress(compressed, size)) or not compressed:
                return data


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory, using the ZIP64 end record if present."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The signature can also appear in the archive comment. The real record is the one whose comment ends at EOF.
    pos = max(len(tail) - _END.size + 1, 0)
    while (pos := tail.rfind(_END.signature, 0, pos + len(_END.signature) - 1)) >= 0:
        size, offset, comment_size = _END.parse(tail, pos)
        if pos + _END.size + comment_size == len(tail):
            break
    else:
        raise CorruptArchiveError("no end of central directory")
    locator_pos = pos - _ZIP64_LOCATOR.size
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR.signature, locator_pos):
        size, offset = _ZIP64_END.read(file, *_ZIP64_LOCATOR.parse(tail, locator_pos))
    return size, offset


def _resolve_zip64_values(extra: bytes, *values: int) -> Iterator[int]:
    """Yield ``values``, replacing each 32-bit overflow sentinel with the next value in the ZIP64 extra field."""
    zip64_data = b""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        zip64_data = extra[4 : 4 + size] if header_id == _ZIP64_FIELD else zip64_data
        extra = extra[4 + size :]
    for value in values:
        if value == _SEE_ZIP64 and len(zip64_data) >= 8:
            value = int.from_bytes(zip64_data[:8], "little")
            zip64_data = zip64_data[8:]
        yield value
