"""Test mart job results, overwrite behaviour and audit logging against a manually calculated example."""

from decimal import Decimal

import pytest

from saldo import Period
from saldo.defaults import CUT_OFF, MONTH
from saldo.marts import jobs, late_postings
from saldo.plans import queries
from saldo.plans.closing import close_months
from saldo.reports.journal import fill_journal
from saldo.schema import ACCOUNTS, BALANCES, JOURNAL, POSTINGS, RATES, REPORT, TURNOVER
from tests import small_bank
from tests.helpers import (
    account,
    assert_same_rows,
    at,
    read_audit_events,
    make_df,
    jan,
    posting,
)

OVERFLOW_POSTINGS = [posting(2, 1, 3, 9 * 10**14)] * 2


@pytest.fixture
def bank(warehouse):
    small_bank.write_tables(warehouse.root)
    return warehouse


def overwrite_table(warehouse, spec, rows):
    warehouse.table(spec).replace(make_df(warehouse.spark, spec, rows))


def add_rows(warehouse, spec, rows):
    overwrite_table(warehouse, spec, small_bank.TABLES[spec] + rows)


def test_month_close_matches_expected_rows_and_is_idempotent(bank):
    for _ in range(2):
        close_months(bank, MONTH)
        assert_same_rows(bank.read(TURNOVER), small_bank.EXPECTED_TURNOVER)
        assert_same_rows(bank.read(BALANCES), small_bank.EXPECTED_BALANCES)
        assert_same_rows(bank.read(REPORT), small_bank.EXPECTED_REPORT)
    stage_row_counts = [(BALANCES, 6), (TURNOVER, 8), (BALANCES, 154), (REPORT, 2)] * 2
    expected = [("START", spec.log_name, 0) for spec, _ in stage_row_counts]
    expected += [
        ("FINISH", spec.log_name, row_count) for spec, row_count in stage_row_counts
    ]
    assert_same_rows(read_audit_events(bank), expected)


def test_point_in_time_currency_conversion_covers_every_day(bank):
    report_df = queries.trial_balance_valid_on(bank.spark, bank.root)
    foreign_currency_row = (
        *small_bank.EXPECTED_REPORT[0][:8],
        100,
        300,
        400,
        50,
        0,
        50,
        1050,
        1200,
        2250,
    )
    assert_same_rows(report_df, [foreign_currency_row, small_bank.EXPECTED_REPORT[1]])


def test_rerun_clears_partition_when_its_postings_are_deleted(bank):
    jobs.fill_turnover(bank, MONTH)
    overwrite_table(bank, POSTINGS, [])
    assert jobs.fill_turnover(bank, Period.day(jan(2))) == 0
    assert_same_rows(
        bank.read(TURNOVER),
        [row for row in small_bank.EXPECTED_TURNOVER if row[0] != jan(2)],
    )


def test_failure_preserves_mart_and_restart_resumes_from_failed_stage(bank):
    jobs.fill_turnover(bank, MONTH)
    add_rows(bank, POSTINGS, OVERFLOW_POSTINGS)
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        close_months(bank, MONTH, run_id="night-1")
    assert_same_rows(bank.read(TURNOVER), small_bank.EXPECTED_TURNOVER)
    assert list(bank.mart(BALANCES).partitions()) == [str(jan(0))]
    assert ("ERROR", TURNOVER.log_name, 0) in (prior_events := read_audit_events(bank))

    add_rows(bank, POSTINGS, [])
    close_months(bank, MONTH, run_id="night-1")
    started_tables = [
        table
        for event, table, _ in read_audit_events(bank)[len(prior_events) :]
        if event == "START"
    ]
    assert started_tables == [TURNOVER.log_name, BALANCES.log_name, REPORT.log_name]
    assert_same_rows(bank.read(REPORT), small_bank.EXPECTED_REPORT)


def test_invalid_dimension_versions_log_warnings_without_double_counting(bank):
    add_rows(bank, RATES, [(jan(1), jan(9), 2, Decimal(95))])
    add_rows(
        bank, ACCOUNTS, [account(1, start=10, code="643"), account(7, ledger="TMP-1")]
    )
    close_months(bank, MONTH)
    assert_same_rows(bank.read(REPORT), small_bank.EXPECTED_REPORT)
    warnings = [
        (table, row_count)
        for event, table, row_count in read_audit_events(bank)
        if event == "WARNING"
    ]
    assert warnings == [
        (TURNOVER.log_name, 2),
        (BALANCES.log_name, 1),
        (REPORT.log_name, 1),
    ]
    assert_same_rows(
        bank.published("overlapping_accounts", "dq"),
        [(1, jan(10), "overlap", jan(10), None)],
    )


def test_late_posting_merge_is_idempotent_and_rewrites_only_affected_partitions(bank):
    add_rows(bank, POSTINGS, [posting(30, 1, 3, 5, received=at(33))])
    jobs.fill_opening_balance(bank, jan(0))
    jobs.fill_turnover(bank, MONTH, cut_off=CUT_OFF)
    jobs.fill_balances(bank, MONTH)

    def list_unaffected_files():
        return [
            sorted(bank.mart(spec).read(MONTH.days()[:29]).inputFiles())
            for spec in (TURNOVER, BALANCES)
        ]

    def restate():
        return late_postings.restate_balances(
            bank, MONTH, late_postings.merge_late_turnover(bank, MONTH, CUT_OFF)
        )

    files_before = list_unaffected_files()
    changes = [
        (jan(day), key, old, old + 5, old, old + 5)
        for day in (30, 31)
        for key, old in ((1, 1050), (3, 750))
    ]
    assert_same_rows(restate(), changes)
    assert_same_rows(restate(), changes)
    assert_same_rows(bank.read(late_postings.RESTATEMENTS).drop("restatement"), changes)
    assert list_unaffected_files() == files_before
    assert_same_rows(
        bank.read(TURNOVER),
        [
            *small_bank.EXPECTED_TURNOVER,
            (jan(30), 1, 0, 0, 5, 5),
            (jan(30), 3, 5, 5, 0, 0),
        ],
    )


def test_journal_is_overwritten_by_date_partition(bank):
    assert fill_journal(bank) == 8
    overwrite_table(bank, POSTINGS, [posting(3, 2, 4, 7, credit_amount=700)])
    assert fill_journal(bank, Period(jan(2), jan(3))) == 2
    journal_df = bank.read(JOURNAL).select("oper_date", "account_rk", "amount_rub")
    assert_same_rows(
        journal_df,
        [(jan(1), 1, 100), (jan(1), 3, 100), (jan(3), 2, 700), (jan(3), 4, 700)],
    )


def test_month_close_rejects_partial_month(bank):
    with pytest.raises(ValueError):
        close_months(bank, Period(jan(1), jan(30)))
