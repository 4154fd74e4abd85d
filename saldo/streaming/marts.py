"""Incremental updates to the turnover and balance marts from streamed postings, including late arrivals.

A single stream writes both marts, so each posting is counted once regardless of which entry point starts it. It
always updates turnover, and updates balances only for the requested periods.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from saldo.functions.columns import named_columns
from saldo.functions.money import sum_or_zero
from saldo.marts.balances import (
    balance_spans,
    daily_balances,
    estimate_roll_forward_rows,
)
from saldo.marts.jobs import fill_balances, received_late, seed_balances
from saldo.marts.turnover import (
    AccountMatch,
    account_day_sums,
    attributable_legs,
    convert_to_roubles,
)
from saldo.operators.portions import repartition_by_rows
from saldo.operators.skew import broadcast_if_small
from saldo.operators.versions import distinct_days
from saldo.periods import Period
from saldo.schema import BALANCES, POSTINGS, TURNOVER
from saldo.session import checkpoint_counted
from saldo.sources import files
from saldo.sources.warehouse import Warehouse
from saldo.streaming.batches import Batch, has_started, start

_STREAM = "turnover"
_AMOUNTS = ("credit_amount", "debet_amount")


def maintain_turnover(
    warehouse: Warehouse,
    postings: DataFrame,
    match: AccountMatch = AccountMatch.START_DATE,
    every: str | None = None,
    cut_off: datetime | None = None,
) -> StreamingQuery:
    """Add each incoming posting leg that has a date and an account to the turnover mart.

    To continue from a mart that a batch job loaded up to a ``cut_off``, pass the same value on every start; postings
    received before it are skipped. Logs a WARNING if the stream first starts on a non-empty mart without one.
    """
    if cut_off:
        postings = postings.filter(received_late(cut_off))
    elif not has_started(warehouse, _STREAM) and not warehouse.read(TURNOVER).isEmpty():
        warehouse.log.record(
            TURNOVER,
            "WARNING",
            details="no cut-off: the whole feed is added to the stored turnover",
        )

    def process_batch(batch: Batch) -> None:
        changes = batch.settle(
            TURNOVER, lambda: _new_turnover(warehouse, batch.rows, match)
        )
        warehouse.mart(TURNOVER).upsert(changes)
        if (period := _live_period(warehouse)) and not (
            period_changes := changes.filter(period.covers("on_date"))
        ).isEmpty():
            warehouse.mart(BALANCES).upsert(
                batch.settle(
                    BALANCES, lambda: _new_balances(warehouse, period_changes, period)
                )
            )

    dated_postings = postings.filter("oper_date IS NOT NULL").select(
        *POSTINGS.file_columns
    )
    return start(warehouse, _STREAM, dated_postings, process_batch, every)


def maintain_balances(
    warehouse: Warehouse,
    postings: DataFrame,
    period: Period,
    match: AccountMatch = AccountMatch.START_DATE,
    every: str | None = None,
    cut_off: datetime | None = None,
) -> StreamingQuery:
    """Maintain the turnover mart and register ``period`` for ongoing balance updates.

    The period is backfilled once from stored turnover, along with any gap between it and previously requested periods.
    Each batch then rolls forward only the accounts that it affects, each from its earliest changed date.
    """
    current_period = _live_period(warehouse)
    extended_period = (
        Period(
            min(period.first, current_period.first),
            max(period.last, current_period.last),
        )
        if current_period
        else period
    )
    if extended_period != current_period:
        seed_balances(warehouse, extended_period.day_before, match)
        fill_balances(warehouse, extended_period)
        files.create_text(
            warehouse.spark, _periods_folder(warehouse), str(extended_period), ""
        )
    return maintain_turnover(warehouse, postings, match, every, cut_off)


def _periods_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/streams/{_STREAM}/balance-periods"


def _live_period(warehouse: Warehouse) -> Period | None:
    """Return the period for which the stream maintains balances, if any."""
    names = [
        name
        for name in files.list_names(warehouse.spark, _periods_folder(warehouse))
        if not name.startswith("_")
    ]
    return max(map(Period.parse, names), key=lambda period: period.length, default=None)


def _new_turnover(
    warehouse: Warehouse, postings: DataFrame, match: AccountMatch
) -> DataFrame:
    """Return the updated turnover for each account and date affected by ``postings``.

    Rouble amounts are recomputed from the updated totals, so they are rounded once regardless of how legs are batched.
    """
    increments, row_count = checkpoint_counted(_partial_sums(postings))
    days = distinct_days(increments, "on_date")
    existing_df = warehouse.mart(TURNOVER).read(
        days, broadcast_if_small(increments.select(*TURNOVER.keys), row_count)
    )
    totals = (
        repartition_by_rows(
            increments.unionByName(existing_df.select(*increments.columns)),
            TURNOVER.keys,
            row_count,
        )
        .groupBy(*TURNOVER.keys)
        .agg(*named_columns(**{name: sum_or_zero(name) for name in _AMOUNTS}))
    )
    return convert_to_roubles(totals, warehouse.accounts, warehouse.rates, days, match)


def _partial_sums(postings: DataFrame) -> DataFrame:
    """Compute ``account_day_sums`` salted by input partition ID, to spread hot keys across tasks.

    Aggregation runs after the shuffle, as one input partition can have more account-days than a task should hold.
    """
    legs = attributable_legs(postings).selectExpr("*", "spark_partition_id() AS origin")
    repartitioned_legs = repartition_by_rows(
        legs, ["oper_date", "account_rk", "origin"], 2 * postings.count()
    )
    return account_day_sums(repartitioned_legs, "origin").drop("origin")


def _new_balances(
    warehouse: Warehouse, changed_turnover: DataFrame, period: Period
) -> DataFrame:
    """Recompute each affected account's balances from its earliest turnover change to the end of ``period``."""
    first_changes, account_count = checkpoint_counted(
        changed_turnover.groupBy("account_rk").agg(*named_columns(since="min(on_date)"))
    )
    restated_period = Period(
        first_changes.selectExpr("min(since)").first()[0], period.last
    )
    account_keys = broadcast_if_small(first_changes.select("account_rk"), account_count)
    spans = balance_spans(
        warehouse.mart(BALANCES).read([restated_period.day_before], account_keys),
        warehouse.mart(TURNOVER).read(restated_period.days(), account_keys),
        warehouse.accounts.join(account_keys, "account_rk", "left_semi"),
        restated_period,
        estimate_roll_forward_rows(account_count, restated_period),
    )
    # A day with turnover always starts a span, so filtering on from_date drops no affected days.
    return daily_balances(
        spans.join(
            broadcast_if_small(first_changes, account_count), "account_rk"
        ).filter("from_date >= since")
    )
