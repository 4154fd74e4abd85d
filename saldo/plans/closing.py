"""Month-end close pipeline: opening balances, turnover, daily balances and trial balances."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from saldo.functions.columns import named_columns
from saldo.functions.money import TOTAL, sum_or_zero
from saldo.marts import jobs
from saldo.marts.seed import latest_snapshot_day
from saldo.marts.turnover import AccountMatch
from saldo.periods import Period
from saldo.schema import BALANCES, REPORT, TURNOVER
from saldo.sources import files
from saldo.sources.tables import local_table
from saldo.sources.warehouse import Warehouse


class StageRunner:
    """Runs pipeline stages in order. If the run has a ``name``, completed stages are skipped on restart."""

    def __init__(self, warehouse: Warehouse, name: str | None) -> None:
        self._warehouse = warehouse
        self._folder = name and f"{warehouse.root}/runs/{name}"
        self._finished = files.list_names(warehouse.spark, self._folder) if name else []

    def run(
        self, job: Callable[..., int], *args: object, **kwargs: object
    ) -> int | None:
        """Run ``job`` and return the number of rows written, or None if it was skipped."""
        if job.__name__ in self._finished:
            return None
        row_count = job(self._warehouse, *args, **kwargs)
        if self._folder:
            files.create_text(
                self._warehouse.spark, self._folder, job.__name__, f"{row_count} rows\n"
            )
        return row_count


def close_months(
    warehouse: Warehouse,
    period: Period,
    *,
    from_snapshot: bool = False,
    match: AccountMatch = AccountMatch.START_DATE,
    run_id: str | None = None,
    stored_sums: int | None = None,
) -> int | None:
    """Populate the daily marts and build the monthly reports for ``period``, which must span whole months.

    Balances roll forward from the previous day, as resolved by ``marts.seed``. With ``from_snapshot``, that day's
    snapshot, if there is one, overwrites the stored balances. A failed stage aborts the run. Each stage overwrites its
    own partitions, so an interrupted close is safe to rerun; reusing the ``run_id`` skips the completed stages.

    Returns the number of turnover rows written, or None if that stage was skipped. As long as the postings are
    unchanged, pass it as ``stored_sums`` to a later close of the same period to avoid re-aggregating them.
    """
    months = period.months()
    if period != Period(months[0].first, months[-1].last):
        raise ValueError(f"{period} is not a range of whole months")

    runner = StageRunner(warehouse, run_id and f"{run_id}/{period}")
    if (
        from_snapshot
        and latest_snapshot_day(warehouse, period.day_before) == period.day_before
    ):
        runner.run(jobs.fill_opening_balance, period.day_before, has_snapshot=True)
    else:
        runner.run(jobs.seed_balances, period.day_before, match)
    turnover_count = runner.run(
        jobs.fill_turnover, period, match, stored_sums=stored_sums
    )
    count_accounts = jobs.account_counter(warehouse, period)
    runner.run(
        jobs.fill_balances,
        period,
        turnover_count=turnover_count,
        count_accounts=count_accounts,
    )
    runner.run(jobs.fill_trial_balances, period, count_accounts)
    return turnover_count


def control_totals(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return row counts and control sums per partition, even if empty, for ``period`` and its completed months."""
    partitions_by_mart = {
        BALANCES: ([period.day_before, *period.days()], "balance_out_rub"),
        TURNOVER: (period.days(), "debet_amount_rub"),
        REPORT: (
            [month.first for month in period.months() if month.last <= period.last],
            "balance_out_total",
        ),
    }
    expected_df = local_table(
        warehouse.spark,
        [
            (mart.name, day, False, None)
            for mart, (days, _) in partitions_by_mart.items()
            for day in days
        ],
        "table_name string, slice_date date, is_stored boolean, amount decimal(23,8)",
    )
    stored_dfs = (
        warehouse.mart(mart)
        .read(days)
        .selectExpr(f"'{mart.name}'", mart.partition, "true", amount_col)
        for mart, (days, amount_col) in partitions_by_mart.items()
    )
    return (
        reduce(DataFrame.union, stored_dfs, expected_df)
        .groupBy("table_name", "slice_date")
        .agg(
            *named_columns(
                row_count="count_if(is_stored)",
                control_sum=sum_or_zero("amount", TOTAL),
            )
        )
    )
