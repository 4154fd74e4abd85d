"""Parsing and validation of delivered files against a table's declared schema."""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from datetime import date
from functools import cache, partial
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame

from saldo.functions import text
from saldo.functions.columns import (
    is_in,
    any_of,
    first_matching_label,
    sql_list,
    named_columns,
)
from saldo.schema import TableSpec
from saldo.sources import delimited
from saldo.sources.delimited import DeliveredFile, Inbox
from saldo.sources.tables import local_table

FieldReader = Callable[[str, str], text.ParsedField]


@dataclass(frozen=True)
class FileValidationResult:
    """A file's count of non-empty data lines, its affected partitions and its validation error, if any."""

    rows: int = 0
    fault: str | None = None
    partitions: frozenset[date] = frozenset()


class FileSet:
    """A small batch of files for one table, in load order."""

    # Aggregate metrics over a file's ``marked_lines`` that determine its validation result.
    TALLY = {
        "lines": "count_if(NOT is_header)",
        "headers": "count_if(is_header)",
        "faulty": "count(fault)",
        "first_fault": "min(fault)",
    }

    def __init__(
        self,
        inbox: Inbox,
        spec: TableSpec,
        files: Iterable[DeliveredFile],
        read: FieldReader = text.read_plain,
    ) -> None:
        self.spec = spec
        self.files = sorted(files)
        self._inbox = inbox
        self._read = read
        self.batch_of = {file: batch for batch, file in enumerate(self.files)}
        errors = {file: file.fault or self._header_fault(file) for file in self.files}
        self._verdicts = {
            file: FileValidationResult(fault=error)
            for file, error in errors.items()
            if error
        }
        self._parsed = cache(
            partial(self._parse, [file for file in self.files if not file.fault])
        )

    def only(self, files: Iterable[DeliveredFile]) -> FileSet:
        """Return a subset limited to ``files`` that shares this set's cached parsing and validation results."""
        subset = copy(self)
        subset.files = sorted(files)
        return subset

    def lines(self, files: Sequence[DeliveredFile] | None = None) -> DataFrame:
        """Return one typed row per non-empty data line of ``files`` (default: all), in one scan even if headers differ.

        In addition to the table's columns, each row has ``file_id``, ``batch`` (the file's index in the set),
        ``supplied`` (its header), ``line_no``, ``line_text`` and ``reason``. The reason is null for a valid
        line, otherwise the first of ``bad_header``, ``short_line``, ``bad_number`` and ``null_key`` that applies.
        Extra fields are ignored, and columns missing from the header are null.
        """
        return self._lines_of(self.files if files is None else files).filter(
            "NOT is_header"
        )

    def marked_lines(self, files: Sequence[DeliveredFile]) -> DataFrame:
        """Return all typed rows, with ``is_header`` flagging headers and ``fault`` set on invalid data lines."""
        error_expr = "IF(is_header OR reason IS NULL, NULL, struct(line_no, reason))"
        return self._lines_of(files).select(
            "file_id",
            "is_header",
            *self.spec.file_columns,
            *named_columns(fault=error_expr),
        )

    def unjudged(self) -> list[DeliveredFile]:
        return [file for file in self.files if file not in self._verdicts]

    def judge(self) -> dict[DeliveredFile, FileValidationResult]:
        """Return each file's validation result. Files without a cached result are validated in a single job."""
        if unvalidated := self.unjudged():
            aggregates = named_columns(
                **self.TALLY, partitions=f"collect_set({self.spec.partition or 'NULL'})"
            )
            file_metrics = (
                self.marked_lines(unvalidated).groupBy("file_id").agg(*aggregates)
            )
            metrics_by_id = {
                row.file_id: row.asDict() for row in file_metrics.collect()
            }
            self._verdicts.update(
                {
                    file: self.verdict(file, metrics_by_id.get(file.file_id, {}))
                    for file in unvalidated
                }
            )
        return {file: self._verdicts[file] for file in self.files}

    def verdict(
        self, file: DeliveredFile, metrics: Mapping[str, Any]
    ) -> FileValidationResult:
        """Build a file's validation result from its ``TALLY`` metrics."""
        error = None
        if (header_count := metrics.get("headers", 0)) != file.headers:
            error = f"the header stands in {header_count} line(s), but there are {file.headers} part(s)"
        elif metrics.get("faulty"):
            line_no, reason = metrics["first_fault"]
            source_line_no = self._inbox.line_number(file, line_no)
            error = f"{reason} in line {source_line_no}, {metrics['faulty']} faulty line(s) in all"
        return FileValidationResult(
            metrics.get("lines", 0), error, frozenset(metrics.get("partitions", ()))
        )

    @property
    def good(self) -> list[DeliveredFile]:
        return [file for file, result in self.judge().items() if not result.fault]

    def _lines_of(self, files: Sequence[DeliveredFile]) -> DataFrame:
        return self._parsed().filter(
            is_in("file_id", (file.file_id for file in files if not file.fault))
        )

    def _parse(self, files: Sequence[DeliveredFile]) -> DataFrame:
        spec, columns = self.spec, self.spec.file_columns
        layouts = local_table(
            self._inbox.spark,
            [self._layout(file) for file in files],
            "file_id bigint, batch int, supplied array<string>, positions array<int>, bad_header boolean",
        )
        decoded = (
            self._inbox.lines(files)
            .filter("length(raw_line) > 0")
            .join(layouts, "file_id")
            .selectExpr("*", f"{text.decode('raw_line', spec.encoding)} AS line_text")
        )
        split_lines = _evaluate_once(decoded, fields=text.split_fields("line_text"))
        text_exprs = {
            f"{name}_text": text.unquote(f"get(fields, positions[{i}])")
            for i, name in enumerate(columns)
        }
        parsed_fields = {
            name: self._read(f"{name}_text", spec.columns[name]) for name in columns
        }
        value_exprs = {name: field.value for name, field in parsed_fields.items()}
        reason = first_matching_label(
            bad_header="bad_header",
            short_line="size(fields) < size(supplied)",
            bad_number=any_of(
                f"{name} IS NULL AND {field.unreadable}"
                for name, field in parsed_fields.items()
            ),
            null_key=any_of(f"{key} IS NULL" for key in spec.keys),
        )
        return _evaluate_once(
            _evaluate_once(split_lines, **text_exprs), **value_exprs
        ).selectExpr(
            "file_id",
            "batch",
            "supplied",
            "line_no",
            "is_header",
            "line_text",
            *columns,
            f"{reason} AS reason",
        )

    def _layout(self, file: DeliveredFile) -> tuple:
        header = file.header
        positions = [
            header.index(name) if name in header else None
            for name in self.spec.file_columns
        ]
        return (
            file.file_id,
            self.batch_of[file],
            header,
            positions,
            self._header_fault(file) is not None,
        )

    def _header_fault(self, file: DeliveredFile) -> str | None:
        for name, count in Counter(file.header).items():
            if name not in self.spec.file_columns:
                return f"unknown column {name!r}"
            if count > 1:
                return f"repeated column {name!r}"
        return None


def iter_file_sets(
    inbox: Inbox,
    spec: TableSpec,
    files: Iterable[DeliveredFile] | None = None,
    read: FieldReader = text.read_plain,
) -> Iterator[FileSet]:
    """Yield ``files`` in small ``FileSet`` batches. Defaults to all of the table's files in the inbox."""
    for batch in batched(
        inbox.files(spec) if files is None else files, delimited.FILES_AT_ONCE
    ):
        yield FileSet(inbox, spec, batch, read)


def get_latest_valid_files(
    file_sets: Iterable[FileSet], count: int
) -> list[DeliveredFile]:
    return list(
        deque((file for files in file_sets for file in files.good), maxlen=count)
    )


def _evaluate_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns through a single-row generator so that each expression is evaluated only once.

    The optimiser would inline plain aliases into every filter that uses them, parsing each line repeatedly.
    """
    fields = sql_list(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")
