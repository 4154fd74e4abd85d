"""Seed balances for the start of a period. Every job, query and stream resolves them in the same order:

1. Use the balance mart's rows for the previous day, if any exist.
2. Otherwise, take the latest earlier day with stored balances or a snapshot and roll it forward through later postings.
3. Otherwise, log a WARNING and return no rows, so that all accounts start from 0.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from saldo.functions.dates import date_literal
from saldo.marts.balances import balance_spans, balances_on
from saldo.marts.opening import opening_balances
from saldo.marts.turnover import AccountMatch, daily_turnover
from saldo.periods import Period
from saldo.schema import BALANCES
from saldo.sources.tables import empty_table
from saldo.sources.warehouse import Warehouse


def closing_balances(
    warehouse: Warehouse, day: date, match: AccountMatch = AccountMatch.START_DATE
) -> DataFrame:
    """Return the balances at the end of ``day`` in the balance mart schema."""
    mart = warehouse.sharing_marts().mart(BALANCES)
    candidate_partitions = sorted(
        (name for name in mart.partition_names() if name <= str(day)), reverse=True
    )
    stored_day = next(
        (
            date.fromisoformat(name)
            for name in candidate_partitions
            if mart.filled([name])
        ),
        None,
    )
    snapshot_day = None if stored_day == day else latest_snapshot_day(warehouse, day)

    if snapshot_day and (not stored_day or stored_day < snapshot_day):
        seed_day = snapshot_day
        seed = opening_balances(
            warehouse.snapshots, warehouse.accounts, warehouse.rates, snapshot_day
        )
    elif stored_day:
        seed_day = stored_day
        seed = mart.read([stored_day])
    else:
        warehouse.log.record(
            BALANCES,
            "WARNING",
            details=f"no balances are known by {day}; accounts start from 0",
        )
        return empty_table(warehouse.spark, BALANCES)
    if seed_day == day:
        return seed
    gap = Period(seed_day + timedelta(days=1), day)
    turnover = daily_turnover(
        warehouse.postings, warehouse.accounts, warehouse.rates, gap, match
    )
    return balances_on(balance_spans(seed, turnover, warehouse.accounts, gap), [day])


def latest_snapshot_day(warehouse: Warehouse, as_of: date) -> date | None:
    return (
        warehouse.snapshots.filter(f"on_date <= {date_literal(as_of)}")
        .selectExpr("max(on_date)")
        .first()[0]
    )
