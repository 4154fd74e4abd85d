"""Merge late-arriving postings into the stored marts of a closed period.

Affected days are recomputed from their postings rather than adjusted by deltas. Corrections are
therefore idempotent and can safely be rerun, or interrupted and restarted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame

from saldo.functions.columns import is_in, named_columns, quoted
from saldo.functions.dates import date_literal
from saldo.functions.money import MONEY
from saldo.marts.balances import explode_by_day
from saldo.marts.jobs import fill_balances, received_late, roll_forward_balances
from saldo.marts.legs import booking_days, legs
from saldo.marts.turnover import AccountMatch, convert_to_roubles, mart_sums
from saldo.periods import Period
from saldo.schema import BALANCES, TURNOVER, TableSpec
from saldo.session import checkpoint
from saldo.sources.warehouse import Warehouse

_VALUES = [
    f"{prefix}_{name}" for name in BALANCES.value_columns for prefix in ("old", "new")
]
_DIFFERS = "NOT (old_balance_out <=> new_balance_out AND old_balance_out_rub <=> new_balance_out_rub)"

# One partition per period and cut-off.
RESTATEMENTS = TableSpec(
    "dm",
    "dm_balance_restatement_f",
    {
        "on_date": "date",
        "account_rk": "bigint",
        **dict.fromkeys(_VALUES, MONEY),
        "restatement": "string",
    },
    partition="restatement",
)


class LateTurnover(NamedTuple):
    """The ``days`` with postings received at or after ``cut_off``, and the mart ``rows`` those postings affected."""

    cut_off: datetime
    days: Sequence[date]
    rows: DataFrame


def merge_late_turnover(
    warehouse: Warehouse,
    period: Period,
    cut_off: datetime,
    match: AccountMatch = AccountMatch.START_DATE,
) -> LateTurnover:
    """Update the turnover mart with the period's postings received at or after ``cut_off``.

    Days without late postings are neither read nor written. Each affected row includes its ``late_legs``
    count and its ``change`` type: ``inserted`` if it has no earlier legs, otherwise ``updated``.
    """
    with warehouse.log.step(TURNOVER, f"late postings {period} from {cut_off}") as step:
        postings = warehouse.postings
        is_late = received_late(cut_off)
        days = booking_days(postings.filter(period.covers("oper_date")).filter(is_late))
        affected_postings = postings.filter(is_in("oper_date", map(date_literal, days)))
        totals = mart_sums(
            legs(affected_postings, f"{is_late} AS late"),
            late_legs="count_if(late)",
            legs="count(*)",
        )
        recomputed = checkpoint(
            convert_to_roubles(totals, warehouse.accounts, warehouse.rates, days, match)
        )
        step.rows = warehouse.mart(TURNOVER).replace(recomputed, days)["rows"]
    affected_rows = recomputed.filter(
        "late_legs > 0 AND account_rk IS NOT NULL"
    ).selectExpr(
        *TURNOVER.columns,
        "late_legs",
        "IF(late_legs = legs, 'inserted', 'updated') AS change",
    )
    return LateTurnover(cut_off, days, affected_rows)


def restate_balances(
    warehouse: Warehouse, period: Period, late_turnover: LateTurnover
) -> DataFrame:
    """Restate the stored balances from the first day of ``late_turnover`` through the end of ``period``.

    Returns the changed account-days with their old and new values. These are written to ``RESTATEMENTS`` first,
    because overwriting the mart discards the old values. Rerunning with the same period and cut-off preserves
    the recorded changes and adds only those caused by additional postings.
    """
    restated_period = Period(min(late_turnover.days, default=period.last), period.last)
    spans = checkpoint(
        roll_forward_balances(warehouse, restated_period).select(
            "account_rk", "from_date", "to_date", *BALANCES.value_columns
        )
    )
    affected_accounts = late_turnover.rows.select("account_rk").distinct()

    def select_affected_balances(df: DataFrame, prefix: str) -> DataFrame:
        renames = {name: f"{prefix}_{name}" for name in BALANCES.value_columns}
        return df.join(affected_accounts, "account_rk", "left_semi").withColumnsRenamed(
            renames
        )

    changes = (
        select_affected_balances(
            warehouse.mart(BALANCES).read(restated_period.days()), "old"
        )
        .join(
            explode_by_day(select_affected_balances(spans, "new")).hint("merge"),
            list(BALANCES.keys),
        )
        .filter(_DIFFERS)
    )
    restatement_id = f"{period}_from_{late_turnover.cut_off.astimezone(timezone.utc):%Y%m%dT%H%M%S%fZ}"
    stored_changes = _add_to_restatement(warehouse, restatement_id, changes)
    if late_turnover.days:
        fill_balances(warehouse, restated_period, spans)
    return stored_changes


def _add_to_restatement(
    warehouse: Warehouse, restatement_id: str, changes: DataFrame
) -> DataFrame:
    """Upsert ``changes`` into the restatement, keeping the earliest old and latest new values per account-day."""
    table = warehouse.table(RESTATEMENTS)
    partition_filter = f"restatement = {quoted(restatement_id)}"
    columns = [*BALANCES.keys, *_VALUES]
    if table.newest_version():
        revisions = (
            table.read()
            .filter(partition_filter)
            .selectExpr(*columns, "0 AS turn")
            .union(changes.selectExpr(*columns, "1"))
        )
        agg_exprs = {
            name: f"{'min_by' if name.startswith('old') else 'max_by'}({name}, turn)"
            for name in _VALUES
        }
        changes = revisions.groupBy(*BALANCES.keys).agg(*named_columns(**agg_exprs))
    table.stage(
        changes.select(*columns, *named_columns(restatement=quoted(restatement_id))),
        whole=False,
    ).commit()
    return table.read().filter(partition_filter).filter(_DIFFERS).select(*columns)
