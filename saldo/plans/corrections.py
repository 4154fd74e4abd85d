"""Restate closed and published months with delivered corrections."""

from __future__ import annotations

from collections import deque
from functools import partial

from pyspark.sql import DataFrame

from saldo.functions.columns import sql_list, named_columns, quoted
from saldo.functions.money import MONEY
from saldo.ingest.loader import load_table
from saldo.periods import Period
from saldo.plans.closing import close_months
from saldo.schema import (
    ACCOUNTS,
    CHART,
    RATES,
    REPORT,
    REPORT_MEASURES,
    SNAPSHOTS,
    TableSpec,
)
from saldo.session import run_concurrently
from saldo.sources.delimited import Inbox
from saldo.sources.warehouse import Warehouse

CORRECTABLE = (SNAPSHOTS, ACCOUNTS, RATES, CHART)

# One partition per combination of period and latest correction file.
REPORT_CHANGES = TableSpec(
    "dm",
    "dm_f101_restatement_f",
    {
        **{key: REPORT.columns[key] for key in REPORT.keys},
        **{
            "measure": "string",
            "old_value": MONEY,
            "new_value": MONEY,
            "change": "string",
            "restatement": "string",
        },
    },
    partition="restatement",
)


def restate_corrections(
    warehouse: Warehouse,
    inbox: Inbox,
    period: Period,
    *,
    stored_sums: int | None = None,
) -> DataFrame:
    """Load the corrections, rerun the close for ``period``, then store and return the changed report figures.

    Only files for opening balances, accounts, rates and the chart of accounts are loaded, and an invalid file has no
    effect. The published reports are backed up first, once per set of files, so a rerun or a restart after an
    interruption returns the same changes.

    Corrections never affect the posting sums. If the postings are unchanged since ``period`` was closed, pass the
    result of ``close_months`` as ``stored_sums`` to redo only the currency conversion of the stored turnover.
    """
    file_suffix = "".join(
        f"_to_file_{file.file_id}"
        for file in deque(inbox.files(*CORRECTABLE), maxlen=1)
    )
    label = f"{period}{file_suffix}"
    month_starts = [month.first for month in period.months()]
    report_backup = warehouse.table(
        TableSpec("state", f"reports_before_restatement/{label}", REPORT.columns)
    )
    if report_backup.newest_version() is None:
        report_backup.replace(warehouse.mart(REPORT).read(month_starts))
    else:
        # A previous attempt may have failed while swapping turnover partitions, leaving some of them missing.
        stored_sums = None

    run_concurrently(
        warehouse.spark,
        *(partial(load_table, warehouse, inbox, spec) for spec in CORRECTABLE),
    )
    close_months(warehouse, period, from_snapshot=True, stored_sums=stored_sums)

    changes_mart = warehouse.mart(REPORT_CHANGES)
    with warehouse.log.step(REPORT_CHANGES, f"restatement {label}") as step:
        changes_df = changed_figures(
            report_backup.read(), warehouse.mart(REPORT).read(month_starts)
        )
        step.rows = changes_mart.replace(
            changes_df.select("*", *named_columns(restatement=quoted(label))), [label]
        )["rows"]
    return changes_mart.read([label]).drop("restatement")


def changed_figures(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return each ``measure`` that differs between two reports, or all twelve for an ``added`` or ``removed`` row."""
    old_df, new_df = (
        report.select(
            *REPORT.keys,
            *named_columns(**{alias: f"struct({sql_list(REPORT_MEASURES)})"}),
        )
        for alias, report in (("old_row", old_report), ("new_row", new_report))
    )
    stack_args = sql_list(
        f"'{measure}', old_row.{measure}, new_row.{measure}"
        for measure in REPORT_MEASURES
    )
    return (
        old_df.join(new_df, list(REPORT.keys), "full")
        .selectExpr(
            *REPORT.keys,
            f"stack({len(REPORT_MEASURES)}, {stack_args}) AS (measure, old_value, new_value)",
            "CASE WHEN old_row IS NULL THEN 'added' WHEN new_row IS NULL THEN 'removed' ELSE 'changed' END AS change",
        )
        .filter("change <> 'changed' OR NOT old_value <=> new_value")
    )
