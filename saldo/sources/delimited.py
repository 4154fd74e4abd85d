"""Read semicolon-delimited files as ordered raw lines, from the landing tables or a file system.

Loads need to distinguish too few fields from too many, preserve line order and report malformed lines.
Spark's CSV reader does none of these, so files are read as lines and parsed with column expressions.
"""

from __future__ import annotations

import codecs
import csv
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from saldo.functions.columns import is_in, any_of, named_columns, quoted
from saldo.functions.text import SEPARATOR, split_records
from saldo.schema import (
    EDITED_REPORT_LINES,
    LANDED_FILES,
    LANDED_LINES,
    REPORT,
    TableSpec,
)
from saldo.session import checkpoint
from saldo.sources import files
from saldo.sources.tables import local_table
from saldo.sources.warehouse import Warehouse

# Maximum number of files listed, validated and loaded per batch, regardless of backlog size.
FILES_AT_ONCE = 100

MISSING_FILE_ERROR = "the file is missing"


@dataclass(frozen=True, order=True)
class DeliveredFile:
    """Metadata for a source file and its target table. Instances sort in load order.

    ``headers`` is the expected number of header lines, and ``header_no`` is the header's line number, if known.
    ``fault`` holds the error message if the file could not be read.
    """

    delivery_no: int
    file_id: int
    table_name: str
    label: str
    header_line: str = ""
    headers: int = 0
    header_no: int = 0
    fault: str = ""

    @property
    def header(self) -> list[str]:
        """The column names, trimmed and lowercased."""
        names = next(
            csv.reader(self.header_line.splitlines(), delimiter=SEPARATOR), None
        ) or [""]
        return [name.strip().lower() for name in names]


class Inbox(Protocol):
    """A source of files pending ingestion."""

    spark: SparkSession

    def files(self, *specs: TableSpec) -> Iterator[DeliveredFile]:
        """Yield the files for the given tables (default: all) in load order."""

    def lines(self, source_files: Sequence[DeliveredFile]) -> DataFrame:
        """Return each line's ``file_id``, ``raw_line``, ``is_header``, and a ``line_no`` that sorts in file order."""

    def line_number(self, file: DeliveredFile, line_no: Any) -> int:
        """Convert a ``line_no`` sort key to a human-readable line number."""


class LandedInbox:
    """An inbox of files stored as one row per line. The columns of ``manifest`` are ``DeliveredFile`` fields."""

    def __init__(self, manifest: DataFrame, lines: DataFrame) -> None:
        self.spark = manifest.sparkSession
        self._listing = manifest
        self._lines = lines

    def files(self, *specs: TableSpec) -> Iterator[DeliveredFile]:
        matching_files = self._listing.filter(
            is_in("table_name", (quoted(spec.name) for spec in specs))
            if specs
            else "true"
        )
        cursor_filter = "true"
        while True:
            page = (
                matching_files.filter(cursor_filter)
                .orderBy("delivery_no", "file_id")
                .take(FILES_AT_ONCE)
            )
            yield from (DeliveredFile(**row.asDict()) for row in page)
            if len(page) < FILES_AT_ONCE:
                return
            cursor_filter = f"(delivery_no, file_id) > ({page[-1].delivery_no}, {page[-1].file_id}L)"

    def lines(self, source_files: Sequence[DeliveredFile]) -> DataFrame:
        header_conditions = (
            f"file_id = {file.file_id} AND line_no = {file.header_no}"
            for file in source_files
            if file.headers
        )
        file_lines = self._lines.filter(
            is_in("file_id", (file.file_id for file in source_files))
        )
        return file_lines.select(
            "*", *named_columns(is_header=any_of(header_conditions))
        )

    def line_number(self, file: DeliveredFile, line_no: int) -> int:
        return line_no


class FolderInbox:
    """An inbox that reads a single delivery directly from the file system, with one file per table.

    A path may also be a directory of part files that all start with the same header; they are treated as one file,
    ordered by name. The driver opens only the first part; tasks detect the header in the rest. ``multiline`` allows
    quoted line breaks in tables with string columns, at the cost of reading each part file whole in a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[TableSpec, str],
        multiline: bool = False,
    ) -> None:
        self.spark = spark
        self._files = []
        self._lines = {}
        for file_id, (spec, path) in enumerate(paths.items(), start=1):
            try:
                header, part_count = self._header_and_parts(str(path))
                self._lines[file_id] = self._scan(
                    str(path), header, multiline and "string" in spec.columns.values()
                )
                metadata = {
                    "header_line": header.decode(spec.encoding, errors="replace"),
                    "headers": part_count,
                }
            except Exception as error:
                metadata = {"fault": str(error)}
            self._files.append(
                DeliveredFile(1, file_id, spec.name, str(path), **metadata)
            )

    def files(self, *specs: TableSpec) -> Iterator[DeliveredFile]:
        return (
            file
            for file in self._files
            if not specs or file.table_name in (spec.name for spec in specs)
        )

    def lines(self, source_files: Sequence[DeliveredFile]) -> DataFrame:
        scans = [
            self._lines[file.file_id].selectExpr(f"{file.file_id}L AS file_id", "*")
            for file in source_files
        ]
        if not scans:
            return local_table(self.spark, [], f"{LANDED_LINES.ddl}, is_header boolean")
        return reduce(DataFrame.unionByName, scans)

    def line_number(self, file: DeliveredFile, line_no: tuple[str, int, int]) -> int:
        part_name, split_start, row_id = line_no
        return (
            self._lines[file.file_id]
            .filter(f"line_no <= ({quoted(part_name)}, {split_start}L, {row_id}L)")
            .count()
        )

    def _header_and_parts(self, path: str) -> tuple[bytes, int]:
        file_sizes = files.list_sizes(self.spark, path)
        part_files = sorted(
            part
            for part in file_sizes
            if not part.rpartition("/")[2].startswith(("_", "."))
        )
        if not part_files:
            raise FileNotFoundError(MISSING_FILE_ERROR)
        return files.read_first_line(self.spark, part_files[0]).removeprefix(
            codecs.BOM_UTF8
        ), len(part_files)

    def _scan(self, path: str, header: bytes, multiline: bool) -> DataFrame:
        """Read raw lines. Relies on the text reader leaving bytes undecoded and tasks reading their splits in order."""
        scan = self.spark.read.text(path, wholetext=multiline)
        raw_line_expr = "CAST(value AS binary)"
        if multiline:
            # Latin-1 maps every byte to a character, so records can be split before applying the actual encoding.
            records_expr = split_records(f"decode({raw_line_expr}, 'ISO-8859-1')")
            scan = scan.selectExpr("_metadata", f"explode({records_expr}) AS value")
            raw_line_expr = "encode(value, 'ISO-8859-1')"
        return scan.select(
            *named_columns(
                line_no="struct(_metadata.file_name, _metadata.file_block_start, monotonically_increasing_id())",
                raw_line=raw_line_expr,
                is_header=is_in(
                    raw_line_expr,
                    (f"X'{line.hex()}'" for line in (header, codecs.BOM_UTF8 + header)),
                ),
            )
        )


def landed_deliveries(warehouse: Warehouse) -> Inbox:
    """Return an inbox for the deliveries in the landing tables ``csv_files`` and ``csv_lines``."""
    label_expr = "concat('file ', file_id, ' of delivery ', delivery_no)"
    manifest = warehouse.read(LANDED_FILES).select(
        "*", *named_columns(label=label_expr)
    )
    return LandedInbox(manifest, warehouse.read(LANDED_LINES))


def landed_report_edits(warehouse: Warehouse) -> Inbox:
    """Return an inbox for the edited report revisions in the landing table. Each file's first line is its header."""
    lines = warehouse.read(EDITED_REPORT_LINES).selectExpr(
        "BIGINT(file_no) AS file_id", "line_no", "line_text"
    )
    headers = lines.groupBy("file_id").agg(
        *named_columns(
            header_no="min(line_no)", header_line="min_by(line_text, line_no)"
        )
    )
    manifest = headers.select(
        "*",
        *named_columns(
            delivery_no="INT(file_id)",
            table_name=quoted(REPORT.name),
            label="'revision ' || file_id",
            headers="1",
        ),
    )
    return LandedInbox(
        manifest,
        lines.selectExpr("file_id", "line_no", "CAST(line_text AS binary) AS raw_line"),
    )


def number_in_file_order(scan: DataFrame) -> DataFrame:
    """Add 1-based row numbers to a file scan: ``row_no`` across all files in name order, ``row_in_file`` per file.

    A task reads its split in order, so a row's number is its position in the split plus the row counts of
    the preceding splits. Only the list of splits is sorted; the rows are not shuffled.
    """
    split_keys = ["part", "split_start"]
    columns = [name for name in scan.columns if name != "_metadata"]
    # Split boundaries depend on the executors currently available, so checkpoint to assign row IDs only once.
    rows_with_ids = checkpoint(
        scan.selectExpr(
            *columns,
            "_metadata.file_path AS part",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS place",
        )
    )
    split_stats = (
        rows_with_ids.groupBy(*split_keys)
        .agg(*named_columns(first_place="min(place)", rows="count(*)"))
        .collect()
    )
    split_offsets = []
    rows_before = 0
    file_offsets = {}
    for path, split_start, first_row_id, row_count in sorted(split_stats):
        split_offsets.append(
            (
                path,
                split_start,
                rows_before + 1 - first_row_id,
                file_offsets.setdefault(path, rows_before),
            )
        )
        rows_before += row_count
    offset_lookup = local_table(
        scan.sparkSession,
        split_offsets,
        "part string, split_start bigint, shift bigint, part_start bigint",
    )
    return rows_with_ids.join(offset_lookup, split_keys, "left").selectExpr(
        "place + shift AS row_no", "place + shift - part_start AS row_in_file", *columns
    )
