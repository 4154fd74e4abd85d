"""Tests for ongoing warehouse operations: later month closes, other dates, incremental updates, corrections, audits."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from saldo import Period, Warehouse
from saldo.defaults import MONTH
from saldo.marts import jobs, queries
from saldo.plans import corrections, updates
from saldo.plans.closing import close_months
from saldo.plans.queries import correction_restatement, incremental_mart_update
from saldo.schema import (
    ACCOUNTS,
    BALANCES,
    LANDED_FILES,
    LANDED_LINES,
    POSTINGS,
    REPORT,
    REPORT_MEASURES,
    SNAPSHOTS,
    TURNOVER,
)
from saldo.sources.delimited import landed_deliveries
from tests import small_bank
from tests.helpers import (
    account,
    assert_same_rows,
    at,
    run_reference_query,
    read_audit_events,
    make_df,
    jan,
    posting,
    read_table,
    collect_rows,
    write_table,
)
from tests.line_by_line import Table

FEBRUARY = Period.parse("2018-02")


@pytest.fixture
def bank(warehouse):
    small_bank.write_tables(warehouse.root)
    return warehouse


@pytest.fixture(scope="module")
def small_sample(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def closed(spark, small_sample, tmp_path_factory):
    """A warehouse in which January and then February were closed with the default options."""
    root = tmp_path_factory.mktemp("closed")
    for table in Path(small_sample).glob("*.parquet"):
        (root / table.name).symlink_to(table)
    warehouse = Warehouse(spark, str(root))
    close_months(warehouse, MONTH)
    close_months(warehouse, FEBRUARY)
    return warehouse


def get_reference_rows(data_dir, query_name, *days):
    return [
        row
        for row in collect_rows(run_reference_query(data_dir, query_name))
        if row[0] in days
    ]


def failing(*_, **__):
    raise OSError("stopped")


def list_mart_files(warehouse):
    return set(Path(warehouse.root, "dm").rglob("*.parquet"))


def test_stored_balances_take_precedence_and_are_preserved_when_snapshot_is_missing(
    bank,
):
    bank.mart(BALANCES).replace(
        make_df(bank.spark, BALANCES, [(jan(9), 1, Decimal(7), Decimal(7))]), [jan(9)]
    )
    bank.mart(TURNOVER).replace(
        make_df(bank.spark, TURNOVER, [(jan(10), 1, *map(Decimal, (0, 0, 2, 3)))]),
        [jan(10)],
    )
    with pytest.raises(ValueError, match="no snapshot"):
        jobs.fill_opening_balance(bank, jan(9))
    balances_df = queries.daily_balance(bank.spark, bank.root, day=jan(10))
    assert_same_rows(balances_df.filter("balance_out <> 0"), [(jan(10), 1, 9, 10)])


def test_seeding_without_opening_balances_logs_warning(bank):
    assert jobs.seed_balances(bank, jan(-5)) == 0
    assert ("WARNING", BALANCES.log_name, 0) in read_audit_events(bank)


def test_opening_balance_failure_writes_no_turnover(bank, monkeypatch):
    monkeypatch.setattr("saldo.marts.seed.opening_balances", failing)
    with pytest.raises(OSError):
        close_months(bank, MONTH)
    assert read_audit_events(bank) == [
        ("START", BALANCES.log_name, 0),
        ("ERROR", BALANCES.log_name, 0),
    ]
    assert not list_mart_files(bank)


def test_update_rewrites_only_changed_partitions_and_skips_frozen_months(
    bank, monkeypatch
):
    late = posting(30, 1, 3, 5, received=at(31, 1))
    too_late = posting(20, 1, 3, 9, received=at(32))
    write_table(bank.root, POSTINGS, [late, too_late], label="late")
    updates.update_marts(bank, jan(31), opening_day=jan(0))
    initial_files = list_mart_files(bank)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("saldo.marts.trial_balance.trial_balances", failing)
        updates.update_marts(bank, jan(32))
    updates.update_marts(bank, jan(32))
    frozen_files = list_mart_files(bank)
    assert {path.parent.name for path in initial_files - frozen_files} == {
        "on_date=2018-01-30"
    }

    updates.update_marts(bank, jan(32))
    assert list_mart_files(bank) == frozen_files
    updates.update_marts(bank, jan(33))
    assert list_mart_files(bank) > frozen_files
    assert_same_rows(
        bank.mart(BALANCES).read([jan(32)]).filter("account_rk = 1"),
        [(jan(32), 1, 1055, 1055)],
    )
    assert_same_rows(
        bank.mart(updates.FROZEN_MONTH_POSTINGS).read(), [(*too_late, jan(33))]
    )
    with pytest.raises(ValueError, match="already"):
        updates.update_marts(bank, jan(32))


def test_update_after_full_refresh_recomputes_only_open_days(bank):
    def replace_postings(*postings: tuple) -> None:
        bank.table(POSTINGS).replace(
            make_df(bank.spark, POSTINGS, [(*row[:-1], None) for row in postings])
        )

    replace_postings(posting(30, 1, 3, 5), posting(32, 1, 3, 7), posting(33, 1, 3, 2))
    updates.update_marts(bank, jan(34), opening_day=jan(0))
    replace_postings(posting(30, 1, 3, 6), posting(32, 1, 3, 8))
    updates.update_marts(bank, jan(35))
    daily_debits_df = bank.read(TURNOVER).groupBy("on_date").sum("debet_amount")
    assert_same_rows(daily_debits_df, [(jan(30), 5), (jan(32), 8)])


def test_restatement_retry_reports_changes_after_failure(bank, monkeypatch):
    write_table(
        bank.root,
        LANDED_FILES,
        [(1, 1, SNAPSHOTS.name, "on_date;account_rk;balance_out")],
    )
    write_table(bank.root, LANDED_LINES, [(1, 2, b"31.12.2017;5;8")])
    close_months(bank, MONTH)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(corrections, "changed_figures", failing)
        corrections.restate_corrections(bank, landed_deliveries(bank), MONTH)
    changes_df = corrections.restate_corrections(bank, landed_deliveries(bank), MONTH)
    expected = [("balance_in_total", 577, 578), ("balance_out_total", 857, 858)]
    assert_same_rows(changes_df.select("measure", "old_value", "new_value"), expected)


def assert_marts_written_in_parallel(warehouse, day):
    for spec in (TURNOVER, BALANCES):
        assert len(warehouse.mart(spec).read([day]).inputFiles()) > 1


def test_large_update_writes_without_repartitioning_by_date(
    bank, as_if_huge, small_tasks
):
    keys = range(100, 300)
    write_table(bank.root, ACCOUNTS, [account(key) for key in keys], label="more")
    new_postings = [
        posting(2, key, None, 5, received=at(day)) for key in keys for day in (2, 3)
    ]
    write_table(bank.root, POSTINGS, new_postings, label="more")
    for run_date, balance in ((jan(3), 5), (jan(4), 10)):
        updates.update_marts(bank, run_date, opening_day=jan(0))
        assert_marts_written_in_parallel(bank, jan(2))
        balances_df = bank.mart(BALANCES).read([jan(2)]).filter("account_rk >= 100")
        assert_same_rows(balances_df, [(jan(2), key, balance, balance) for key in keys])
