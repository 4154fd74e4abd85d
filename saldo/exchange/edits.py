"""Validation and comparison of manually edited trial balances."""

from __future__ import annotations

from pyspark.sql import DataFrame

from saldo.exchange.transfer import read_edited_files
from saldo.functions.accounts import balance_change
from saldo.functions.columns import (
    is_in,
    any_of,
    explode_matching_labels,
    sql_list,
    named_columns,
)
from saldo.functions.text import read_spreadsheet
from saldo.ingest.parsing import FileSet, get_latest_valid_files
from saldo.schema import REPORT, REPORT_COPY, REPORT_FIGURES, REPORT_MEASURES
from saldo.sources.delimited import Inbox


def get_latest_revisions(revisions: Inbox, count: int) -> DataFrame:
    """Return the parsed lines of the latest ``count`` valid files, with ``is_newest`` set for the most recent file."""
    latest_files = get_latest_valid_files(read_edited_files(revisions), count)
    is_newest = is_in("file_id", (file.file_id for file in latest_files[-1:]))
    lines = FileSet(revisions, REPORT_COPY, latest_files, read_spreadsheet).lines()
    return lines.selectExpr(
        "CAST(file_id AS int) AS file_no",
        "line_no",
        f"{is_newest} AS is_newest",
        *REPORT.columns,
    )


def diff_revisions(revisions: Inbox) -> DataFrame:
    """Return every measure that was added, removed or changed between the two latest valid files.

    If a file has duplicate report keys, the last line for each key is used.
    """
    measures_struct = f"struct({sql_list(REPORT_MEASURES)})"
    stack_args = sql_list(
        f"'{measure}', old_row.{measure}, new_row.{measure}"
        for measure in REPORT_MEASURES
    )
    change_type = "CASE WHEN old_row IS NULL THEN 'added' WHEN new_row IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        get_latest_revisions(revisions, 2)
        .groupBy(*REPORT.keys)
        .agg(
            *named_columns(
                new_row=f"max_by({measures_struct}, line_no) FILTER (WHERE is_newest)",
                old_row=f"max_by({measures_struct}, line_no) FILTER (WHERE NOT is_newest)",
            )
        )
        .selectExpr(
            *REPORT.keys,
            f"{change_type} AS change",
            f"stack({len(REPORT_MEASURES)}, {stack_args}) AS (measure, old_value, new_value)",
        )
        .filter("change <> 'changed' OR NOT old_value <=> new_value")
        .select(*REPORT.keys, "measure", "change", "old_value", "new_value")
    )


def find_line_issues(lines: DataFrame) -> DataFrame:
    """Find the lines of one edited file that have missing values, duplicate keys or inconsistent totals.

    An arithmetic check is skipped if any of its amounts is null.
    """
    keyed_lines = lines.selectExpr("*", f"struct({sql_list(REPORT.keys)}) AS row_key")
    duplicate_keys = (
        keyed_lines.groupBy("row_key")
        .agg(*named_columns(copies="count(*)"))
        .filter("copies > 1")
    )
    net_turnover = balance_change("characteristic", "turn_deb_total - turn_cre_total")
    issues = explode_matching_labels(
        missing_value=any_of(f"{name} IS NULL" for name in REPORT.columns),
        repeated_key="copies IS NOT NULL",
        split=any_of(
            f"{figure}_total <> {figure}_rub + {figure}_val"
            for figure in REPORT_FIGURES
        ),
        rollforward=f"balance_out_total <> balance_in_total + {net_turnover}",
    )
    return keyed_lines.join(duplicate_keys, "row_key", "left").select(
        "file_no", "line_no", *named_columns(issue=issues)
    )
