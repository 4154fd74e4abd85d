"""Incremental updates of a live warehouse.

Each run reads the postings received before 00:00 UTC on its run date. It adds the days since the last run, recomputes
open days affected by late-arriving postings, and builds the report for each completed month. A reported month is
*frozen*: its daily partitions and its report are immutable, and any postings that arrive for it later are quarantined.

Late-arriving postings are detected by arrival time. A full extract that replaces the posting table has no arrival
times and may omit previously loaded postings, so it triggers a recompute of all open days.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from saldo.functions.columns import named_columns
from saldo.functions.dates import date_literal
from saldo.marts import jobs
from saldo.marts.legs import booking_days
from saldo.periods import Period
from saldo.plans.closing import StageRunner
from saldo.schema import POSTINGS, REPORT, TableSpec
from saldo.session import checkpoint
from saldo.sources import files
from saldo.sources.warehouse import Warehouse

FROZEN_MONTH_POSTINGS = TableSpec(
    "quarantine",
    "postings_of_frozen_months",
    {**POSTINGS.columns, "run_date": "date"},
    partition="run_date",
)

_DAY = timedelta(days=1)


def update_marts(
    warehouse: Warehouse, run_date: date, opening_day: date | None = None
) -> None:
    """Update the marts from the end of the last run through the day before ``run_date``.

    The first run starts after the latest stored report or, if there is none, after ``opening_day``, a month end.
    A failed stage aborts the run, and a restart resumes from that stage. Repeating the latest run is a no-op.
    """
    # Each completed run writes a marker file named after the period processed so far, containing the extract ID.
    history_dir = f"{warehouse.root}/runs/updates/finished"
    extract_id = warehouse.table(POSTINGS).generation()
    markers = [
        name
        for name in files.list_names(warehouse.spark, history_dir)
        if not name.startswith("_")
    ]
    processed = max(map(Period.parse, markers), default=None)
    if processed and run_date <= processed.day_after:
        if run_date < processed.day_after:
            raise ValueError(f"the marts were already updated on {processed.day_after}")
        return

    report_mart = warehouse.mart(REPORT)
    report_dates = [
        Period.month_of(day).day_after
        for day in report_mart.filled(report_mart.partition_names())
    ]
    runner = StageRunner(
        warehouse, f"updates/{run_date}" + (f"_from_{extract_id}" if extract_id else "")
    )
    if processed:
        first, open_from = processed.first, max(
            [processed.day_after.replace(day=1), *report_dates]
        )
        runner.run(
            set_aside_frozen,
            run_date,
            _start_of_day(processed.day_after),
            first,
            open_from,
        )
        same_extract = (
            files.read_first_line(
                warehouse.spark, f"{history_dir}/{processed}"
            ).decode()
            == extract_id
        )
        stale_days, posting_count = (
            _late_days(warehouse, processed, run_date)
            if same_extract
            else (processed.days(), None)
        )
        days = stale_days + Period(processed.day_after, run_date - _DAY).days()
    else:
        if not report_dates and (opening_day is None or (opening_day + _DAY).day != 1):
            raise ValueError(
                "the first update needs a stored report, or the last day of a month to open on"
            )
        open_from = max(report_dates) if report_dates else opening_day + _DAY
        first = (
            Period.month_before(min(report_dates)).first if report_dates else open_from
        )
        runner.run(jobs.seed_balances, open_from - _DAY)
        days, posting_count = Period(first, run_date - _DAY).days(), None

    if days := [day for day in days if day >= open_from]:
        refresh_period = Period(days[0], run_date - _DAY)
        cut_off = _start_of_day(run_date)
        row_count = runner.run(
            jobs.fill_turnover,
            refresh_period,
            cut_off=cut_off,
            only=days,
            posting_count=posting_count,
        )
        runner.run(
            jobs.fill_balances,
            refresh_period,
            turnover_count=row_count if days == refresh_period.days() else None,
        )
    if open_from < run_date.replace(day=1):
        runner.run(
            jobs.fill_trial_balances, Period(open_from, run_date.replace(day=1) - _DAY)
        )
    files.create_text(
        warehouse.spark, history_dir, str(Period(first, run_date - _DAY)), extract_id
    )


def set_aside_frozen(
    warehouse: Warehouse, run_date: date, since: datetime, first: date, open_from: date
) -> int:
    """Quarantine postings received ``since`` the last run that belong to frozen days on or after ``first``."""
    if open_from <= first:
        return 0
    frozen_period = Period(first, open_from - _DAY)
    with warehouse.log.step(
        FROZEN_MONTH_POSTINGS, f"postings for {frozen_period}"
    ) as step:
        late_df = warehouse.postings.filter(frozen_period.covers("oper_date")).filter(
            _received_between(since, run_date)
        )
        quarantine_df = late_df.selectExpr("*", f"{date_literal(run_date)} AS run_date")
        step.rows = warehouse.mart(FROZEN_MONTH_POSTINGS).replace(
            quarantine_df, [run_date]
        )["rows"]
    return step.rows


def _late_days(
    warehouse: Warehouse, processed: Period, run_date: date
) -> tuple[list[date], int | None]:
    """Return the already processed days of the open month that have late-arriving postings, and a posting count.

    The same pass counts the postings visible to this run on those days and the new ones (None if no month was open).
    """
    if processed.day_after.day == 1:
        return [], None
    is_open = Period(processed.last.replace(day=1), run_date - _DAY).covers("oper_date")
    received_df = warehouse.postings.filter(is_open).filter(
        f"NOT {jobs.received_late(_start_of_day(run_date))}"
    )
    is_new = jobs.received_late(_start_of_day(processed.day_after))
    is_processed = processed.covers("oper_date")
    daily_df = received_df.groupBy("oper_date").agg(
        *named_columns(postings="count(*)", has_arrivals=f"bool_or({is_new})")
    )
    pending_df = checkpoint(daily_df.filter(f"has_arrivals OR NOT {is_processed}"))
    return booking_days(pending_df.filter(is_processed)), sum(
        row.postings for row in pending_df.collect()
    )


def _received_between(since: datetime, run_date: date) -> str:
    return f"{jobs.received_late(since)} AND NOT {jobs.received_late(_start_of_day(run_date))}"


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min, timezone.utc)
