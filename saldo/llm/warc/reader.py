"""Read records from WACZ packages without extracting them, in three steps that each return a DataFrame.

``list_packages`` lists the files. ``read_index`` parses each file's ZIP directory, streams its indexes and converts
their entries to byte ranges within the file. ``read_records`` fetches only the requested ranges, so filtering the
index reduces I/O and a large package can be read by many tasks in parallel.

Archives that no index references are scanned once to find their byte ranges, so their records are still included.
"""

from __future__ import annotations

import gzip
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from saldo.llm.groups import add_salt, aggregate_salted_groups, join_group_values
from saldo.llm.warc.records import GZIP_MAGIC, parse_record
from saldo.llm.warc.storage import MANIFEST, resolve_filesystem
from saldo.llm.warc.walk import scan_records
from saldo.llm.warc.zip_directory import (
    STORED,
    CorruptArchiveError,
    ZipMember,
    open_member,
    read_members,
)
from saldo.session import shuffle_partitions
from saldo.sources import files

_LOCATION_FIELDS = [
    ("path", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(
    [
        *_LOCATION_FIELDS,
        *(
            (name, pa.string())
            for name in ("url", "timestamp", "mime", "digest", "error")
        ),
    ]
)
_RECORD_SCHEMA = pa.schema(
    [
        *_LOCATION_FIELDS,
        *(
            (name, pa.string())
            for name in (
                "record_type",
                "record_id",
                "url",
                "date",
                "refers_to",
                "content_type",
            )
        ),
        *[
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("payload", pa.binary()),
        ],
        ("error", pa.string()),
    ]
)

# Errors caused by corrupt data. Storage errors are excluded so that they fail the task and Spark retries it.
_CORRUPTION_ERRORS = (CorruptArchiveError, zlib.error, gzip.BadGzipFile, EOFError)

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
_ARROW_BATCH_SIZE = 5000

# Gap and request size thresholds, in bytes, for coalescing nearby records into a single read.
_LARGEST_GAP, _LARGEST_REQUEST = 1 << 16, 1 << 21


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each package ``path`` in the folder's manifest, or list ``.wacz`` files recursively if it has none."""
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        return spark.read.schema("path string").parquet(f"{folder}/{MANIFEST}")
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    ).select("path")


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per record with its location (``path``, ``offset``, ``length``) and index metadata.

    An unreadable package, archive or index line produces a row with ``error`` set instead. Input paths are
    deduplicated, and null paths are skipped.
    """
    paths = (
        packages.select("path")
        .dropna()
        .repartition(shuffle_partitions(packages.sparkSession), "path")
        .distinct()
    )
    return paths.mapInArrow(_read_indexes, from_arrow_schema(_INDEX_SCHEMA))


def read_records(index: DataFrame, split_bytes: int = 1 << 22) -> DataFrame:
    """Read the record and ``payload`` for each ``read_index`` row, setting ``error`` for corrupt records.

    Files are divided into splits of ``split_bytes``; records that start in the same split are read by the same task.
    """
    locations = index.select("path", "offset", "length", "error")
    # Set the partition count explicitly: index rows are far smaller than records, so shuffle size understates the work.
    splits = locations.repartition(
        shuffle_partitions(index.sparkSession),
        "path",
        F.expr(f"offset DIV {split_bytes}"),
    )
    return splits.sortWithinPartitions("path", "offset").mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the ``payload`` of each revisit in ``read_records`` output from its original record, if present.

    ``records`` is evaluated several times, so persist it first.
    """
    is_revisit = F.expr("record_type <=> 'revisit'")
    revisits = add_salt(records.where(is_revisit).drop("payload"), "path, offset")
    payloads = records.where("payload IS NOT NULL").selectExpr(
        "record_id AS refers_to", "payload"
    )
    originals = payloads.join(
        aggregate_salted_groups(revisits, ["refers_to"]), "refers_to"
    ).dropDuplicates(["refers_to"])
    resolved = join_group_values(revisits, originals, ["refers_to"], narrow=False)
    return records.where(~is_revisit).unionByName(resolved.drop("salt"))


def _open(path: str) -> pa.NativeFile:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def _read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with _open(path) as file:
            for entries in batched(
                _catch_corruption(_iter_index_entries(file)), _ARROW_BATCH_SIZE
            ):
                yield pa.RecordBatch.from_pylist(
                    [entry | {"path": path} for entry in entries], _INDEX_SCHEMA
                )


def _iter_index_entries(file: pa.NativeFile) -> Iterator[dict[str, Any]]:
    members = {member.name: member for member in read_members(file)}
    indexes = [
        name
        for name in members
        if name.startswith("indexes/") and name.endswith(_INDEX_SUFFIXES)
    ]
    unindexed = {
        name
        for name in members
        if name.startswith("archive/") and name.endswith(_ARCHIVE_SUFFIXES)
    }
    if not indexes and not unindexed:
        raise CorruptArchiveError("the package has neither an index nor an archive")
    for name in indexes:
        for entry in _catch_corruption(
            _read_cdxj_entries(file, members[name], members)
        ):
            unindexed.discard(entry.get("archive"))
            yield entry
    for name in sorted(unindexed):
        yield from _catch_corruption(_scan_archive_entries(file, members[name]))


def _catch_corruption(entries: Iterator[dict[str, Any]]) -> Iterator[dict[str, Any]]:
    try:
        yield from entries
    except _CORRUPTION_ERRORS as exc:
        yield {"error": str(exc)}


def _read_cdxj_entries(
    file: pa.NativeFile, index: ZipMember, members: dict[str, ZipMember]
) -> Iterator[dict[str, Any]]:
    stream = open_member(file, index)
    lines = (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(GZIP_MAGIC)
        else stream
    )
    yield from (
        _parse_cdxj_line(line, members)
        for line in lines
        if line.strip() and not line.startswith(b"!meta ")
    )


def _parse_cdxj_line(line: bytes, members: dict[str, ZipMember]) -> dict[str, Any]:
    """Parse a CDXJ line, converting its archive-relative offset to an offset within the package."""
    try:
        _, timestamp, json_text = line.decode().split(" ", 2)
        fields = json.loads(json_text)
        archive = members[f"archive/{fields['filename']}"]
        offset = int(fields["offset"])
        length = int(fields["length"])
    except (ValueError, KeyError, TypeError) as exc:
        return {"error": f"unusable index line: {exc!r}"}
    entry = {
        name: str(fields[name]) for name in ("url", "mime", "digest") if name in fields
    }
    return (
        entry
        | {"timestamp": timestamp, "archive": archive.name}
        | _byte_range(archive, offset, length)
    )


def _scan_archive_entries(
    file: pa.NativeFile, archive: ZipMember
) -> Iterator[dict[str, Any]]:
    """Yield index entries built from WARC headers, which do not include the payload's MIME type."""
    for offset, length, headers in scan_records(open_member(file, archive)):
        yield _byte_range(archive, offset, length) | {
            "url": headers.get("warc-target-uri", "").strip("<>") or None,
            "timestamp": re.sub(
                "[^0-9]", "", headers.get("warc-date", "").partition(".")[0]
            )
            or None,
            "digest": headers.get("warc-payload-digest"),
        }


def _byte_range(archive: ZipMember, offset: int, length: int) -> dict[str, Any]:
    if archive.method != STORED:
        return {
            "error": f"{archive.name} is compressed as a whole, so no range of it can be read"
        }
    if min(offset, length) < 0 or offset + length > archive.size:
        return {"error": f"the record lies outside {archive.name}"}
    return {"offset": archive.offset + offset, "length": length}


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        locations = batch.to_pylist()
        if failed := [location for location in locations if location["error"]]:
            yield pa.RecordBatch.from_pylist(failed, _RECORD_SCHEMA)
        for path, file_locations in groupby(
            (location for location in locations if not location["error"]),
            itemgetter("path"),
        ):
            with _open(path) as file:
                for request in _coalesce_ranges(file_locations):
                    yield pa.RecordBatch.from_pylist(
                        list(_fetch_records(file, request)), _RECORD_SCHEMA
                    )


def _coalesce_ranges(
    locations: Iterable[dict[str, Any]],
) -> Iterator[list[dict[str, Any]]]:
    """Coalesce nearby byte ranges into read requests of bounded size. ``locations`` must be sorted by offset."""
    request, end = [], 0
    for location in locations:
        if request and (
            location["offset"] > end + _LARGEST_GAP
            or end - request[0]["offset"] > _LARGEST_REQUEST
        ):
            yield request
            request = []
        request.append(location)
        end = location["offset"] + location["length"]
    yield request


def _fetch_records(
    file: pa.NativeFile, request: list[dict[str, Any]]
) -> Iterator[dict[str, Any]]:
    start = request[0]["offset"]
    data = file.read_at(
        max(location["offset"] + location["length"] for location in request) - start,
        start,
    )
    for location in request:
        relative_offset = location["offset"] - start
        try:
            yield location | parse_record(
                data[relative_offset : relative_offset + location["length"]]
            )
        except _CORRUPTION_ERRORS as exc:
            yield location | {"error": str(exc)}
