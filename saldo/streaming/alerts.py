"""Streaming alerts for debit bursts and for job runs that started but never ended."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from saldo.functions.columns import named_columns
from saldo.functions.dates import MICROS_PER_MINUTE, time_slot, utc_date
from saldo.functions.money import MONEY, sum_or_zero
from saldo.monitoring.runs import JOB, START, job_events
from saldo.operators.intervals import merge_intervals
from saldo.operators.portions import repartition_by_rows
from saldo.operators.skew import find_hot_keys, salted_join
from saldo.operators.versions import distinct_days
from saldo.schema import TableSpec
from saldo.session import run_concurrently
from saldo.sources.warehouse import Warehouse
from saldo.streaming.batches import Batch, diff_rows, start, distinct_batch_keys

_RUN_COLUMNS = {
    "account_rk": "bigint",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "postings": "bigint",
    "debet_amount": MONEY,
}
# Debit runs are partitioned by end date. The few that span three or more days go in the null partition, so every
# run that a debit can affect is either there or in a partition within a day or two of the debit's date.
_END_DATE = f"IF(datediff({utc_date('ended_at')}, {utc_date('started_at')}) <= 1, {utc_date('ended_at')}, NULL)"
DEBIT_RUNS, DEBIT_BURSTS = (
    TableSpec(
        layer,
        name,
        {**_RUN_COLUMNS, "end_date": "date"},
        ("account_rk", "started_at"),
        "end_date",
    )
    for layer, name in (("state", "debit_runs"), ("alerts", "debit_bursts"))
)

_JOB_COLUMNS = dict.fromkeys(JOB, "string")
JOB_ENDINGS = TableSpec(
    "state",
    "job_endings",
    {
        **_JOB_COLUMNS,
        "slot": "bigint",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "event_date": "date",
    },
    keys=(*JOB, "slot", "event_date"),
    partition="event_date",
)
STALLED_RUNS = TableSpec(
    "alerts",
    "stalled_runs",
    {**_JOB_COLUMNS, "started_at": "timestamp", "event_date": "date"},
    keys=(*JOB, "started_at"),
    partition="event_date",
)


def read_alerts(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read the current ``DEBIT_BURSTS`` or ``STALLED_RUNS`` alerts."""
    return warehouse.mart(spec).read().drop(spec.partition)


def detect_debit_bursts(
    warehouse: Warehouse,
    postings: DataFrame,
    gap_minutes: int = 10,
    min_postings: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionise debits per account, alerting on runs of at least ``min_postings`` with gaps up to ``gap_minutes``.

    Shorter runs are kept as state, since a late posting can extend one or merge two. Debits in the same
    gap-sized time slot always belong to one run, so each batch is pre-aggregated by slot, which avoids
    skew from high-volume accounts during the merge. Only the runs that a batch changes are written.
    """
    runs_table = warehouse.mart(DEBIT_RUNS)
    bursts_table = warehouse.mart(DEBIT_BURSTS)
    gap = f"INTERVAL {gap_minutes} MINUTES"
    debit_sum = sum_or_zero("debet_amount")

    def compute_run_changes(debits: DataFrame) -> DataFrame:
        days, account_keys, debit_count = run_concurrently(
            warehouse.spark,
            lambda: _days_near(debits, "received_at", gap),
            lambda: distinct_batch_keys(debits, "account_rk"),
            debits.count,
        )
        with_slot = debits.select(
            "*",
            *named_columns(
                slot=time_slot("received_at", gap_minutes * MICROS_PER_MINUTE)
            ),
        )
        slot_totals = (
            repartition_by_rows(with_slot, ["account_rk", "slot"], debit_count)
            .groupBy("account_rk", "slot")
            .agg(
                *named_columns(
                    started_at="min(received_at)", ended_at="max(received_at)"
                ),
                *named_columns(postings="count(*)", debet_amount=debit_sum),
            )
        )
        existing_runs = runs_table.read(
            [None, *days, *(day + timedelta(days=1) for day in days)], account_keys
        )
        merged_runs = merge_intervals(
            repartition_by_rows(
                existing_runs.unionByName(slot_totals, allowMissingColumns=True),
                ["account_rk"],
                debit_count,
            ),
            ["account_rk"],
            "started_at",
            "ended_at",
            gap,
            postings="sum(postings)",
            debet_amount=debit_sum,
        )
        updated_runs = merged_runs.selectExpr("*", f"{_END_DATE} AS end_date")
        return diff_rows(
            repartition_by_rows(existing_runs, ["account_rk"], debit_count),
            updated_runs,
        )

    def process_batch(batch: Batch) -> None:
        changes = batch.settle(DEBIT_RUNS, lambda: compute_run_changes(batch.rows))
        alerts = changes.filter(f"postings >= {min_postings}")
        run_concurrently(
            warehouse.spark,
            lambda: runs_table.upsert(changes),
            lambda: bursts_table.upsert(alerts),
        )

    debits = postings.filter(
        "debet_account_rk IS NOT NULL AND received_at IS NOT NULL"
    ).selectExpr("debet_account_rk AS account_rk", "received_at", "debet_amount")
    return start(warehouse, "debit-bursts", debits, process_batch, every)


def detect_stalled_runs(
    warehouse: Warehouse,
    log: DataFrame,
    patience_minutes: int = 60,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of job starts with no finish or error event within the ``patience_minutes`` timeout.

    A start is listed immediately and retracted once it has a matching end event, regardless of arrival order.
    Time is bucketed into timeout-sized slots, so a start only needs checking against the last end event in its
    own slot and the first in the next. Only the first and last end times of each slot are therefore stored.
    """
    endings_table = warehouse.mart(JOB_ENDINGS)
    stalled_table = warehouse.mart(STALLED_RUNS)
    timeout = f"INTERVAL {patience_minutes} MINUTES"
    join_keys = [*JOB, "slot"]

    def build_slot_expr(timestamp_col: str) -> str:
        return (
            f"{time_slot(timestamp_col, patience_minutes * MICROS_PER_MINUTE)} AS slot"
        )

    def compute_ending_changes(
        events: DataFrame, existing_endings: DataFrame
    ) -> DataFrame:
        end_events = events.filter(f"phase <> {START}").selectExpr(
            "*", build_slot_expr("at"), "at AS first_at", "at AS last_at"
        )
        grouped = existing_endings.unionByName(
            end_events.select(*existing_endings.columns)
        ).groupBy(*JOB_ENDINGS.keys)
        return diff_rows(
            existing_endings,
            grouped.agg(
                *named_columns(first_at="min(first_at)", last_at="max(last_at)")
            ),
        )

    def compute_alert_changes(
        events: DataFrame, existing_alerts: DataFrame, endings: DataFrame
    ) -> DataFrame:
        start_events = events.filter(f"phase = {START}").selectExpr(
            *JOB, "at AS started_at", "event_date"
        )
        starts = existing_alerts.unionByName(start_events).selectExpr(
            "*", build_slot_expr("started_at")
        )
        end_times = (
            endings.selectExpr(
                *JOB,
                "stack(2, slot, last_at, NULL, slot - 1, NULL, first_at) AS (slot, own, following)",
            )
            .groupBy(*join_keys)
            .agg(*named_columns(own="max(own)", following="min(following)"))
        )
        ended_in_time = f"(own >= started_at OR following <= started_at + {timeout})"
        hot_keys = find_hot_keys(starts, join_keys)
        return diff_rows(
            existing_alerts,
            salted_join(
                starts,
                end_times,
                join_keys,
                hot_keys,
                "left_anti",
                condition=ended_in_time,
            ),
        )

    def process_batch(batch: Batch) -> None:
        events = batch.rows.selectExpr("*", f"{utc_date('at')} AS event_date")
        read_filters = run_concurrently(
            warehouse.spark,
            lambda: _days_near(events, "at", timeout),
            lambda: distinct_batch_keys(events, *JOB),
        )
        endings_table.upsert(
            batch.settle(
                JOB_ENDINGS,
                lambda: compute_ending_changes(
                    events, endings_table.read(*read_filters)
                ),
            )
        )
        stalled_table.upsert(
            batch.settle(
                STALLED_RUNS,
                lambda: compute_alert_changes(
                    events,
                    stalled_table.read(*read_filters),
                    endings_table.read(*read_filters),
                ),
            )
        )

    return start(warehouse, "stalled-runs", job_events(log), process_batch, every)


def _days_near(df: DataFrame, timestamp_col: str, interval: str) -> list[date]:
    """Return the distinct UTC dates within ``interval`` of any value in ``timestamp_col``."""
    first_day, last_day = (
        f"unix_date({utc_date(f'{timestamp_col} {sign} {interval}')})" for sign in "-+"
    )
    epoch_days = df.selectExpr(f"explode(sequence({first_day}, {last_day})) AS number")
    return distinct_days(
        epoch_days.selectExpr("date_from_unix_date(number) AS day"), "day"
    )
