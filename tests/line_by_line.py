"""A pure-Python reference loader that applies files line by line, used to verify the distributed loader."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from saldo import schema
from saldo.schema import TableSpec
from tests.helpers import read_table

_LIMITS = {
    "int": 2**31,
    "bigint": 2**63,
    "decimal(23,8)": 10**15,
    "decimal(14,8)": 10**6,
}
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


@dataclass
class ParsedFile:
    file_id: int
    delivery_no: int
    spec: TableSpec
    bad_header: bool
    rows: dict[int, dict] = field(default_factory=dict)
    rejects: list[tuple] = field(default_factory=list)

    @property
    def good(self) -> bool:
        return not self.bad_header and not self.rejects


def read_value(text: str, kind: str):
    if not text.strip():
        return None
    if kind == "string":
        return text
    if kind == "date":
        dotted_match = re.fullmatch(
            r"(?P<day>[0-9]{1,2})\.(?P<month>[0-9]{1,2})\.(?P<year>[0-9]{4})", text
        )
        match = dotted_match or re.fullmatch(
            r"(?P<year>[0-9]{4})-(?P<month>[0-9]{2})-(?P<day>[0-9]{2})", text
        )
        try:
            return match and date(
                **{part: int(digits) for part, digits in match.groupdict().items()}
            )
        except ValueError:
            return None
    is_decimal = kind.startswith("decimal")
    if not re.fullmatch(_DECIMAL if is_decimal else "[+-]?[0-9]+", text.strip(" ")):
        raise ValueError(text)
    return (
        _quantize_decimal(Decimal(text), kind)
        if is_decimal
        else int(_quantize_decimal(Decimal(text), kind))
    )


def read_edited_value(text: str, kind: str):
    normalized = "".join(text.split()).replace(",", ".")
    if not kind.startswith("decimal") or not normalized:
        return read_value(text, kind)
    try:
        if not re.fullmatch(_DECIMAL + "([Ee][+-]?[0-9]+)?", normalized):
            raise ValueError(text)
        return _quantize_decimal(Decimal(normalized), kind)
    except ValueError:
        if "e" in normalized.lower():
            return None
        raise


def _quantize_decimal(number: Decimal, kind: str) -> Decimal:
    if abs(number) >= _LIMITS[kind]:
        raise ValueError(number)
    return number.quantize(Decimal("1e-8"), ROUND_HALF_UP)


def split(line: str) -> list[str]:
    return next(csv.reader([line], delimiter=";"))


def read_file(
    file_id, delivery_no, spec, header_line, lines, parse_value=read_value
) -> ParsedFile:
    header = [name.strip().lower() for name in split(header_line)]
    file = ParsedFile(
        file_id,
        delivery_no,
        spec,
        len(set(header) & set(spec.file_columns)) < len(header),
    )
    for line_no, text in sorted(lines):
        if not text:
            continue
        fields, reason = split(text), None
        if file.bad_header:
            reason = "bad_header"
        elif len(fields) < len(header):
            reason = "short_line"
        else:
            try:
                row = {
                    name: parse_value(value, spec.columns[name])
                    for name, value in zip(header, fields)
                }
                file.rows[line_no] = row
                if any(row.get(key) is None for key in spec.keys):
                    reason = "null_key"
            except ValueError:
                reason = "bad_number"
        if reason:
            file.rejects.append((file_id, line_no, spec.name, reason, text))
    return file


def delivered_files(data_dir: str, spec: TableSpec) -> list[ParsedFile]:
    lines_by_file = defaultdict(list)
    for file_id, line_no, raw in read_table(data_dir, schema.LANDED_LINES):
        lines_by_file[file_id].append(
            (line_no, raw.decode(spec.encoding, errors="replace"))
        )
    landed_files = sorted(
        read_table(data_dir, schema.LANDED_FILES), key=lambda row: row[1]
    )
    return [
        read_file(file_id, delivery_no, spec, header, lines_by_file[file_id])
        for file_id, delivery_no, table_name, header in landed_files
        if table_name == spec.name
    ]


def valid_revisions(data_dir: str) -> list[ParsedFile]:
    lines_by_file = defaultdict(list)
    for file_no, line_no, text in sorted(
        read_table(data_dir, schema.EDITED_REPORT_LINES)
    ):
        lines_by_file[file_no].append((line_no, text))
    files = (
        read_file(
            file_no, file_no, schema.REPORT_COPY, header, data_lines, read_edited_value
        )
        for file_no, ((_, header), *data_lines) in lines_by_file.items()
    )
    return [file for file in files if file.good]


class Table:
    def __init__(self, spec: TableSpec, stored=()) -> None:
        self.spec, self.by_key = spec, {}
        self.apply(dict(zip(spec.file_columns, row)) for row in stored)

    def key_of(self, row: dict) -> tuple:
        return tuple(row[key] for key in self.spec.keys)

    def apply(self, rows) -> None:
        if not self.spec.keys:
            self.by_key = dict(enumerate(rows))
            return
        for row in rows:
            self.by_key.setdefault(self.key_of(row), {}).update(row)

    def load(self, files: list[ParsedFile]) -> Table:
        for file in files:
            if file.good:
                self.apply(file.rows.values())
        return self

    def rows(self, columns=None) -> list[tuple]:
        return [
            tuple(row.get(name) for name in columns or self.spec.file_columns)
            for row in self.by_key.values()
        ]


def run_deliveries(data_dir: str) -> tuple[list[tuple], list[Table]]:
    """Load all deliveries in order and return the result of each step and the final tables."""
    tables = [Table(spec, read_table(data_dir, spec)) for spec in schema.DETAIL_TABLES]
    parsed_files = (
        file for table in tables for file in delivered_files(data_dir, table.spec)
    )
    files = {(file.delivery_no, file.spec): file for file in parsed_files}
    steps = []
    for delivery_no in sorted(
        {row[1] for row in read_table(data_dir, schema.LANDED_FILES)}
    ):
        status = "loaded"
        for table in tables:
            file = files.get((delivery_no, table.spec))
            status = (
                "skipped"
                if status != "loaded"
                else "loaded" if file and file.good else "failed"
            )
            if status == "loaded":
                table.load([file])
            rows_read = len(file.rows) if status == "loaded" else 0
            steps.append(
                (delivery_no, table.spec.name, status, rows_read, len(table.by_key))
            )
    return steps, tables
