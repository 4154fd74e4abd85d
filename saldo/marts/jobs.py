"""Jobs that populate the stored marts.

Each job overwrites exactly the days or months it is given, so reruns are idempotent. A single day is treated
as a one-day period. Each job logs START followed by FINISH or ERROR, and returns the number of rows written.

Small daily marts are repartitioned into one file per day. Large ones are written directly by the tasks that
compute them, because repartitioning would shuffle more data than the computation itself.

Jobs count their input to size tasks, unless the caller supplies the count. The count never affects results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack
from datetime import date, datetime
from functools import cache, partial
from itertools import groupby

from pyspark.sql import DataFrame

from saldo.functions.columns import is_in
from saldo.functions.dates import date_literal, timestamp_literal
from saldo.marts import balances, opening, seed, trial_balance, turnover
from saldo.marts.legs import leg_account_dates, booking_days
from saldo.marts.turnover import AccountMatch
from saldo.operators.portions import task_count
from saldo.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys_with_aggregates
from saldo.operators.versions import ACCOUNT, EXCHANGE_RATE, overlapping, overlaps_in
from saldo.periods import Period
from saldo.schema import BALANCES, REPORT, TURNOVER, TableSpec
from saldo.session import in_background, shuffle_partitions, run_concurrently
from saldo.sources.warehouse import Warehouse


def fill_opening_balance(
    warehouse: Warehouse, day: date, has_snapshot: bool = False
) -> int:
    """Overwrite ``day`` in the balance mart from that day's snapshot.

    If the snapshot is missing, raise an error rather than clear a stored day. Pass ``has_snapshot`` to skip the
    check when the snapshot is already known to exist.
    """
    mart = warehouse.mart(BALANCES)
    with warehouse.log.step(BALANCES, f"opening balance {day}") as step:
        if (
            not has_snapshot
            and mart.filled([day])
            and seed.latest_snapshot_day(warehouse, day) != day
        ):
            raise ValueError(
                f"there is no snapshot of {day} to replace the stored balances with"
            )
        rows = opening.opening_balances(
            warehouse.snapshots, warehouse.accounts, warehouse.rates, day
        )
        step.rows = mart.replace(rows, [day])["rows"]
    return step.rows


def seed_balances(
    warehouse: Warehouse, day: date, match: AccountMatch = AccountMatch.START_DATE
) -> int:
    """Ensure the balance mart contains ``day``, using the rule in ``seed``. An existing day is never overwritten."""
    mart = warehouse.mart(BALANCES)
    with warehouse.log.step(BALANCES, f"opening balance {day}") as step:
        if mart.filled([day]):
            step.rows = mart.read([day]).count()
        else:
            step.rows = mart.replace(
                seed.closing_balances(warehouse, day, match), [day]
            )["rows"]
    return step.rows


def fill_turnover(
    warehouse: Warehouse,
    period: Period,
    match: AccountMatch = AccountMatch.START_DATE,
    cut_off: datetime | None = None,
    only: Sequence[date] | None = None,
    posting_count: int | None = None,
    stored_sums: int | None = None,
) -> int:
    """Populate the turnover mart for ``period``, using only postings received before ``cut_off`` if it is given.

    Pass ``only`` to overwrite specific days and leave the rest unchanged. If the mart already holds the aggregates
    of exactly these postings, pass their row count as ``stored_sums`` to revalue them without reading the postings.
    """
    spark = warehouse.spark
    mart = warehouse.mart(TURNOVER)
    with warehouse.log.step(TURNOVER, f"turnover {period}") as step:
        postings, rates = (
            warehouse.postings.filter(period.covers("oper_date")),
            warehouse.rates,
        )
        days = [day for day in period.days() if only is None or day in only]
        if cut_off:
            postings = postings.filter(f"NOT {received_late(cut_off)}")
        if len(days) < period.length:
            postings = postings.filter(is_in("oper_date", map(date_literal, days)))
        with _report_findings(
            warehouse,
            TURNOVER,
            "overlapping_rates",
            partial(overlaps_in, rates, EXCHANGE_RATE, period),
        ):
            if stored_sums is None:
                count = postings.count() if posting_count is None else posting_count
                size, hot_keys = _turnover_portions(postings, count)
                rows = turnover.daily_turnover(
                    postings, warehouse.accounts, rates, period, match, size, hot_keys
                )
            else:
                count = stored_sums
                size = (
                    count if task_count(spark, count) > shuffle_partitions(spark) else 0
                )
                rows = turnover.revalue_turnover(
                    mart.read(days), warehouse.accounts, rates, days, match, size
                )
            step.rows = mart.replace(rows, days, gather=task_count(spark, count) == 1)[
                "rows"
            ]
    return step.rows


def fill_missing_inputs(warehouse: Warehouse, period: Period) -> None:
    """Backfill missing inputs for the balances of ``period``: the previous day's balances and daily turnover."""

    def fill_missing_turnover() -> None:
        if missing_days := sorted(
            set(period.days()) - warehouse.mart(TURNOVER).filled(period.days())
        ):
            fill_turnover(warehouse, Period.around(missing_days), only=missing_days)

    run_concurrently(
        warehouse.spark,
        partial(seed_balances, warehouse, period.day_before),
        fill_missing_turnover,
    )


def fill_missing_days(warehouse: Warehouse, period: Period) -> None:
    """Backfill both daily marts for ``period``, plus the previous day's balances. Existing days are unchanged."""
    fill_missing_inputs(warehouse, period)
    stored_days = warehouse.mart(BALANCES).filled(period.days())
    for is_stored, days in groupby(period.days(), stored_days.__contains__):
        if not is_stored:
            fill_balances(warehouse, Period.around(list(days)))


def rebuild_converted_turnover(warehouse: Warehouse) -> int:
    """Rebuild the entire turnover mart, converting foreign-currency accounts on every day."""
    with warehouse.log.step(TURNOVER, "turnover of all days") as step:
        postings = warehouse.postings
        with _report_findings(
            warehouse,
            TURNOVER,
            "legs_left_out",
            partial(turnover.unattributable_legs, postings),
        ):
            days = booking_days(postings)
            rows = turnover.fully_converted_turnover(
                postings, warehouse.accounts, warehouse.rates, days
            )
            step.rows = warehouse.mart(TURNOVER).replace(rows)["rows"]
    return step.rows


def fill_balances(
    warehouse: Warehouse,
    period: Period,
    spans: DataFrame | None = None,
    turnover_count: int | None = None,
    count_accounts: Callable[[], int] | None = None,
) -> int:
    """Populate the balance mart for ``period`` from ``spans``, or from ``roll_forward_balances`` if omitted.

    Later days are not updated, so to correct history, run from the corrected day through the last stored day.
    """
    count_accounts = count_accounts or account_counter(warehouse, period)
    with warehouse.log.step(BALANCES, f"balances {period}") as step:
        find_overlaps = partial(overlaps_in, warehouse.accounts, ACCOUNT, period)
        with _report_findings(
            warehouse, BALANCES, "overlapping_accounts", find_overlaps
        ):
            size = (
                _roll_size(warehouse, period, turnover_count, count_accounts())
                if spans is None
                else 0
            )
            rows = balances.daily_balances(
                roll_forward_balances(warehouse, period, size)
                if spans is None
                else spans
            )
            is_small = task_count(warehouse.spark, size) == 1
            step.rows = warehouse.mart(BALANCES).replace(
                rows, period.days(), gather=is_small
            )["rows"]
    return step.rows


def roll_forward_balances(
    warehouse: Warehouse, period: Period, size: int = 0
) -> DataFrame:
    """Compute the balance spans for ``period`` from the previous day's stored balances and the stored turnover."""
    previous = warehouse.mart(BALANCES).read([period.day_before])
    turnover_df = warehouse.mart(TURNOVER).read(period.days())
    return balances.balance_spans(
        previous, turnover_df, warehouse.accounts, period, size
    )


def fill_trial_balance(warehouse: Warehouse, report_date: date) -> int:
    """Build the trial balance for the month before ``report_date`` from the stored marts."""
    return fill_trial_balances(warehouse, Period.month_before(report_date))


def fill_trial_balances(
    warehouse: Warehouse,
    period: Period,
    count_accounts: Callable[[], int] | None = None,
) -> int:
    """Build the trial balances for the full months of ``period`` in one pass. Each month is logged separately."""
    months = period.months()
    count_accounts = count_accounts or account_counter(warehouse, period)
    with ExitStack() as stack:
        steps = [
            stack.enter_context(warehouse.log.step(REPORT, f"trial balance {month}"))
            for month in months
        ]
        accounts = warehouse.accounts
        find_unnumbered = partial(trial_balance.unnumbered_accounts, accounts, period)
        stack.enter_context(
            _report_findings(warehouse, REPORT, "unnumbered_accounts", find_unnumbered)
        )

        month_end_balances = warehouse.mart(BALANCES).read(
            [period.day_before, *(month.last for month in months)]
        )
        turnover_df = warehouse.mart(TURNOVER).read(period.days())
        size = trial_balance.estimate_report_rows(count_accounts(), period)
        rows = trial_balance.trial_balances(
            accounts, warehouse.chart, month_end_balances, turnover_df, period, size
        )
        count_exprs = {
            str(month): f"count_if({month.covers('from_date')})" for month in months
        }
        write_metrics = warehouse.mart(REPORT).replace(
            rows, [month.first for month in months], **count_exprs
        )
        for step, month in zip(steps, months):
            step.rows = write_metrics[str(month)]
    return write_metrics["rows"]


def account_counter(warehouse: Warehouse, period: Period) -> Callable[[], int]:
    """Return a memoized function that counts the period's accounts, so jobs can share the result.

    The count is evaluated lazily, within the logged step of the first job that needs it.
    """
    return cache(partial(_account_count, warehouse, period))


def received_late(cut_off: datetime) -> str:
    """Return a SQL predicate for postings received at or after ``cut_off``. File-loaded postings are never late."""
    return f"(received_at IS NOT NULL AND received_at >= {timestamp_literal(cut_off)})"


def _turnover_portions(postings: DataFrame, count: int) -> tuple[int, HotKeys]:
    """Estimate the number of account-days in ``count`` postings and find their hot account keys.

    Returns 0 and no hot keys if the aggregates fit in the default shuffle partitions. Spark's own aggregation is
    preferred in that case, because it combines all legs map-side before the shuffle.
    """
    spark = postings.sparkSession
    if task_count(spark, 2 * count) > shuffle_partitions(spark):
        account_days = "approx_count_distinct(xxhash64(oper_date, account_rk))"
        hot_keys, stats = find_hot_keys_with_aggregates(
            leg_account_dates(postings), ["account_rk"], size=account_days
        )
        if task_count(spark, stats["size"]) > shuffle_partitions(spark):
            return stats["size"], hot_keys
    return 0, NO_HOT_KEYS


def _roll_size(
    warehouse: Warehouse, period: Period, turnover_count: int | None, account_count: int
) -> int:
    """Size a roll-forward by the larger of its turnover input and its daily output, since both are sorted."""
    if turnover_count is None:
        turnover_count = warehouse.mart(TURNOVER).read(period.days()).count()
    return max(
        turnover_count, balances.estimate_roll_forward_rows(account_count, period)
    )


def _account_count(warehouse: Warehouse, period: Period) -> int:
    return (
        overlapping(warehouse.accounts, ACCOUNT, period)
        .selectExpr("approx_count_distinct(account_rk)")
        .first()[0]
    )


def _report_findings(
    warehouse: Warehouse, mart: TableSpec, name: str, findings: Callable[[], DataFrame]
) -> AbstractContextManager:
    """Report data quality ``findings`` for a mart's input in the background while the ``with`` block populates it."""
    return in_background(
        warehouse.spark,
        partial(warehouse.report_findings, name, findings, affects=mart),
    )
