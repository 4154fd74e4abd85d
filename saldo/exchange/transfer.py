"""Export the report table to delimited files, and import such files into a copy of the table."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from saldo.functions import text
from saldo.functions.columns import named_columns
from saldo.ingest.loader import load_files, load_or_raise
from saldo.ingest.parsing import FileSet, iter_file_sets
from saldo.schema import (
    DETAIL_TABLES,
    MARTS,
    REPORT,
    REPORT_COPY,
    REPORT_MEASURES,
    TableSpec,
)
from saldo.sources import files
from saldo.sources.delimited import FolderInbox, Inbox, number_in_file_order
from saldo.sources.warehouse import Warehouse

EXPORT_NAME = "f101_report"

_CSV_OPTIONS = {
    "sep": text.SEPARATOR,
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_ENTRY_PATTERN = re.compile(r"\.?(part-.*\.csv|_SUCCESS)(\.crc)?|_temporary")


def export_report(
    warehouse: Warehouse,
    folder: str,
    name: str = EXPORT_NAME,
    single_file: bool = False,
) -> str:
    """Write all periods of the report, sorted by its key, to ``<folder>/<name>`` and return that path.

    The export is a folder of UTF-8 part files, each with a header, named in sort order. It overwrites
    a previous export, but raises ``FileExistsError`` if the target contains anything else.
    """
    target = f"{folder}/{name}"
    with warehouse.log.step(REPORT, target, prefix="EXPORT_") as step:
        if not all(
            map(
                _EXPORT_ENTRY_PATTERN.fullmatch,
                files.list_names(warehouse.spark, target),
            )
        ):
            raise FileExistsError(f"{target} exists and is not an earlier export")
        report = warehouse.read(REPORT)
        # By default, the CSV writer uses scientific notation for small amounts, such as 0E-8.
        formatted_measures = {
            measure: f"format_number({measure}, '0.00000000')"
            for measure in REPORT_MEASURES
        }
        export_df = report.orderBy(*REPORT.keys).select(
            *named_columns(
                **{name: name for name in REPORT.columns} | formatted_measures
            )
        )
        (export_df.coalesce(1) if single_file else export_df).write.csv(
            target, mode="overwrite", **_CSV_OPTIONS
        )
        step.rows = report.count()
    return target


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export with the report schema and add ``row_no``, each row's position in the export."""
    export_df = spark.read.csv(
        path, REPORT.ddl, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    # The report's string columns are never null, so read empty fields as empty strings.
    columns = {
        name: f"coalesce({name}, '')" if data_type == "string" else name
        for name, data_type in REPORT.columns.items()
    }
    return number_in_file_order(export_df).select("row_no", *named_columns(**columns))


def import_report(
    warehouse: Warehouse, path: str, target: str = REPORT_COPY.name
) -> int:
    """Overwrite the table ``target`` with an export or an edited file, and return the number of rows read.

    The table is created with the report schema if it does not exist. Raises ``LoadError``, leaving the
    table unchanged, if the file is missing or invalid.
    """
    spec = build_report_copy_spec(target)
    inbox = FolderInbox(warehouse.spark, {spec: path}, multiline=True)
    return load_or_raise(warehouse, next(read_edited_files(inbox, spec)), "IMPORT_")


def import_revisions(
    warehouse: Warehouse, revisions: Inbox, target: str = REPORT_COPY.name
) -> None:
    """Import several edited files in order, leaving the table with the contents of the last valid one."""
    for file_set in read_edited_files(revisions, build_report_copy_spec(target)):
        load_files(warehouse, file_set, "IMPORT_")


def read_edited_files(inbox: Inbox, spec: TableSpec = REPORT_COPY) -> Iterator[FileSet]:
    """Read the inbox's files as spreadsheet-edited reports."""
    return iter_file_sets(inbox, spec, inbox.files(), text.read_spreadsheet)


def build_report_copy_spec(name: str) -> TableSpec:
    """Build the spec of the target table for edited reports. It cannot be the report, another mart or a detail table."""
    name = name.lower().removeprefix(f"{REPORT.layer}.")
    if not name.isidentifier() or name in (
        spec.name for spec in (*DETAIL_TABLES, *MARTS)
    ):
        raise ValueError(f"cannot import into {name!r}")
    return REPORT.clone(name)
