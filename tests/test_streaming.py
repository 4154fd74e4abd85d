"""Test that streaming results match batch results despite out-of-order input, restarts and replayed micro-batches."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from saldo import Period, Warehouse
from saldo.defaults import MONTH
from saldo.marts.jobs import fill_turnover
from saldo.schema import ACCOUNTS, AUDIT_EVENTS, BALANCES, POSTINGS, TURNOVER
from saldo.streaming import alerts, batches, detail, marts
from tests import small_bank
from tests.helpers import (
    account,
    assert_same_rows,
    at,
    run_reference_query,
    read_audit_events,
    jan,
    posting,
    read_table,
    write_table,
)

STREAMS = {
    "stream_posting_ingest": (POSTINGS, detail.ingest_postings, detail.ingest_summary),
    "stream_daily_turnover": (
        POSTINGS,
        marts.maintain_turnover,
        lambda warehouse: warehouse.read(TURNOVER),
    ),
    "stream_daily_balances": (
        POSTINGS,
        lambda warehouse, postings_df: marts.maintain_balances(
            warehouse, postings_df, MONTH
        ),
        lambda warehouse: warehouse.mart(BALANCES).read(MONTH.days()),
    ),
    "stream_current_accounts": (
        ACCOUNTS,
        detail.maintain_current_accounts,
        lambda warehouse: warehouse.mart(detail.CURRENT_ACCOUNTS).read().drop("bucket"),
    ),
    "stream_debit_bursts": (
        POSTINGS,
        alerts.detect_debit_bursts,
        lambda warehouse: alerts.read_alerts(warehouse, alerts.DEBIT_BURSTS),
    ),
    "stream_stalled_runs": (
        AUDIT_EVENTS,
        alerts.detect_stalled_runs,
        lambda warehouse: alerts.read_alerts(warehouse, alerts.STALLED_RUNS),
    ),
}

# For each stream: one extra input row and the number of rows it is allowed to write to each table.
EXTRA_ROW_CASES = {
    "stream_posting_ingest": (posting(30, 3000, 3001, 5), {"ft_posting_f": 1}),
    "stream_daily_turnover": (posting(30, 3000, 3001, 5), {TURNOVER.name: 2}),
    "stream_daily_balances": (
        posting(30, 3000, 3001, 5),
        {TURNOVER.name: 2, BALANCES.name: 4},
    ),
    "stream_current_accounts": (account(3000, start=9), {"md_account_current_d": 1}),
    "stream_debit_bursts": (
        posting(16, 1, 2, 5, received=at(16, 5)),
        {"debit_runs": 2, "debit_bursts": 2},
    ),
    "stream_stalled_runs": (
        (at(1, 5), "START", "ds.new", None, None),
        {"stalled_runs": 1},
    ),
}


class StreamFeeder:
    """Write rows to a stream's source directory and run the query until all available input is processed."""

    def __init__(self, warehouse: Warehouse, folder: Path, name: str) -> None:
        self.warehouse = warehouse
        self.folder = folder
        self.deliveries = 0
        self.spec, self.start, self.read = STREAMS[name]

    def deliver(self, rows):
        self.deliveries += 1
        write_table(self.folder, self.spec, rows, parts=2, label=f"{self.deliveries}-")
        stream_df = batches.read_stream(
            self.warehouse.spark, self.spec, f"{self.folder}/{self.spec.name}.parquet"
        )
        self.start(self.warehouse, stream_df).awaitTermination()
        return self.read(self.warehouse)


def start_with_failure_after_writes(
    warehouse, name, stream_df, process_batch, trigger_interval
):
    def process_batch_and_fail(batch):
        process_batch(batch)
        raise RuntimeError("stopped before the batch was recorded as done")

    return batches.start(
        warehouse, name, stream_df, process_batch_and_fail, trigger_interval
    )


def test_mart_streams_sharing_a_source_count_each_posting_once(warehouse, tmp_path):
    small_bank.write_tables(warehouse.root)
    feeder = StreamFeeder(warehouse, tmp_path, "stream_daily_turnover")
    postings = small_bank.TABLES[POSTINGS]
    feeder.deliver(postings[2:])
    feeder.start = STREAMS["stream_daily_balances"][1]
    feeder.deliver(postings[1:2])
    feeder.start = marts.maintain_turnover
    assert_same_rows(feeder.deliver(postings[:1]), small_bank.EXPECTED_TURNOVER)
    assert_same_rows(warehouse.read(BALANCES), small_bank.EXPECTED_BALANCES)

    feeder.start = lambda warehouse, stream_df: marts.maintain_balances(
        warehouse, stream_df, Period.parse("2018-02")
    )
    feeder.deliver([])
    carried_forward_balances = [
        (jan(59), *row[1:]) for row in small_bank.EXPECTED_BALANCES if row[0] == jan(31)
    ]
    assert_same_rows(
        warehouse.mart(BALANCES).read([jan(0), *MONTH.days(), jan(59)]),
        small_bank.EXPECTED_BALANCES + carried_forward_balances,
    )


@pytest.mark.parametrize(
    ("cut_off", "debits"), [(at(11), 12), (None, 17)], ids=["cut-off", "no cut-off"]
)
def test_stream_resumes_from_batch_job_cut_off_or_logs_warning(
    warehouse, cut_off, debits
):
    write_table(
        warehouse.root,
        POSTINGS,
        [posting(10, 1, 3, 5), posting(10, 1, 3, 7, received=at(11))],
    )
    fill_turnover(warehouse, Period(jan(10), jan(10)), cut_off=at(11))
    stream_df = batches.read_stream(
        warehouse.spark, POSTINGS, f"{warehouse.root}/{POSTINGS.name}.parquet"
    )
    marts.maintain_turnover(warehouse, stream_df, cut_off=cut_off).awaitTermination()
    assert_same_rows(
        warehouse.read(TURNOVER).filter("account_rk = 1").select("debet_amount"),
        [(debits,)],
    )
    assert any(
        event_type == "WARNING" for event_type, *_ in read_audit_events(warehouse)
    ) == (cut_off is None)


def test_late_debit_merges_two_sessions_across_midnight(warehouse, tmp_path):
    def make_debits(*minutes):
        return [posting(1, 1, 2, 1, received=at(2, minute)) for minute in minutes]

    feeder = StreamFeeder(warehouse, tmp_path, "stream_debit_bursts")
    assert_same_rows(
        feeder.deliver(make_debits(*[-10] * 10, 10, 20.001)),
        [(1, at(2, -10), at(2, -10), 10, 10)],
    )
    assert_same_rows(
        feeder.deliver(make_debits(0)), [(1, at(2, -10), at(2, 10), 12, 12)]
    )


def test_stalled_run_alert_is_retracted_when_end_event_arrives(warehouse, tmp_path):
    def make_event(minute, event_type):
        return at(1, minute), event_type, "ds.t", None, None

    feeder = StreamFeeder(warehouse, tmp_path, "stream_stalled_runs")
    initial_alerts_df = feeder.deliver(
        [make_event(30, "START"), make_event(200, "START"), make_event(460, "ERROR")]
    )
    assert_same_rows(
        initial_alerts_df, [("DS.T", "load", at(1, 30)), ("DS.T", "load", at(1, 200))]
    )
    updated_alerts_df = feeder.deliver(
        [
            make_event(90, "FINISH"),
            make_event(260.001, "FINISH"),
            make_event(400, "START"),
        ]
    )
    assert_same_rows(updated_alerts_df, [("DS.T", "load", at(1, 200))])


def test_detects_stalled_runs_from_warehouse_audit_log(warehouse):
    with warehouse.log.step(TURNOVER, "ends in time"):
        warehouse.log.record(BALANCES, "START")
    audit_stream_df = batches.read_stream(
        warehouse.spark, AUDIT_EVENTS, warehouse.log.path, "json"
    )
    alerts.detect_stalled_runs(warehouse, audit_stream_df).awaitTermination()
    stalled_df = alerts.read_alerts(warehouse, alerts.STALLED_RUNS)
    assert_same_rows(stalled_df.drop("started_at"), [(BALANCES.log_name, "load")])


def assert_batches_are_distributed(spark, data_dir, folder, name, table):
    """Assert that two micro-batches produce the reference result and that the work is distributed.

    Each task must compute less than half of the second micro-batch's changes to ``table``.
    """
    feeder = StreamFeeder(Warehouse.scratch(spark, data_dir), folder, name)
    rows = read_table(data_dir, feeder.spec)
    feeder.deliver(rows[0::2])
    assert_same_rows(feeder.deliver(rows[1::2]), run_reference_query(data_dir, name))
    change_files = Path(feeder.warehouse.root.removeprefix("file:")).glob(
        f"streams/*/settled/{table.name}/*.parquet"
    )
    row_counts = [pq.read_metadata(path).num_rows for path in change_files]
    assert max(row_counts) < sum(row_counts) / 2
    return feeder.read(feeder.warehouse)


def test_large_debit_batch_merge_is_distributed_across_tasks(
    spark, messy_dir, tmp_path, small_tasks
):
    assert_batches_are_distributed(
        spark, messy_dir, tmp_path, "stream_debit_bursts", alerts.DEBIT_RUNS
    )
