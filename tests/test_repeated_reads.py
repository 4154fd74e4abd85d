"""Test that multi-stage runs reuse intermediate results without changing their output."""

from datetime import date
from decimal import Decimal

import pytest

from saldo import Period
from saldo.defaults import MONTH, QUARTER, RUN_DATES
from saldo.functions.accounts import LIABILITY
from saldo.marts import jobs, turnover
from saldo.plans import queries, updates
from saldo.plans.closing import close_months, control_totals
from saldo.plans.corrections import restate_corrections
from saldo.quality import marts as mart_checks
from saldo.quality.marts import audit_marts
from saldo.schema import (
    ACCOUNTS,
    BALANCES,
    LANDED_FILES,
    LANDED_LINES,
    POSTINGS,
    RATES,
    REPORT,
    SNAPSHOTS,
    TURNOVER,
)
from saldo.sources.delimited import landed_deliveries
from saldo.sources.tables import PartitionedTable, empty_table
from tests import small_bank
from tests.helpers import (
    account,
    assert_same_rows,
    at,
    make_df,
    jan,
    posting,
    collect_rows,
    write_table,
)


@pytest.fixture
def bank(warehouse):
    """Load ``small_bank`` plus synthetic bad records: duplicates and rows with a null account, amount or date."""
    small_bank.write_tables(warehouse.root)
    bad_postings = [
        posting(2, None, None, 4),
        posting(2, 2, 3, None),
        posting(None, 1, 3, 6),
        *[posting(2, 2, 9, 3)] * 2,
    ]
    write_table(warehouse.root, POSTINGS, bad_postings, label="odd")
    write_table(
        warehouse.root,
        SNAPSHOTS,
        [(jan(0), None, 1, Decimal(2)), (jan(0), 8, 1, None)],
        label="odd",
    )
    return warehouse


@pytest.fixture
def corrected_bank(bank):
    """Extend ``bank`` with two synthetic correction files pending ingestion.

    They set account 2's currency to null and assign account 3 a currency with a new exchange rate.
    """
    files = [
        (1, 1, ACCOUNTS.name, "data_actual_date;account_rk;currency_rk"),
        (2, 1, RATES.name, "data_actual_date;currency_rk;reduced_cource"),
    ]
    lines = [
        (1, 2, b"2018-01-02;2;"),
        (1, 3, b"2018-01-03;3;2"),
        (2, 2, b"2018-01-03;2;1.5"),
    ]
    write_table(bank.root, LANDED_FILES, files)
    write_table(bank.root, LANDED_LINES, lines)
    return bank


@pytest.fixture
def calls_of(monkeypatch):
    """Provide a helper that spies on a function and returns a list recording each call's positional arguments."""

    def spy_on(target, name):
        calls, original = [], getattr(target, name)

        def wrapper(*args, **kwargs):
            calls.append(args)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return calls

    return spy_on


def test_control_totals_are_not_recomputed_for_closed_months(bank, calls_of):
    totals_calls = calls_of(queries, "control_totals")
    totals_df = queries.incremental_mart_update(bank.spark, bank.root)
    assert [period.first for _, period in totals_calls] == [
        jan(1),
        jan(1),
        date(2018, 2, 1),
        date(2018, 2, 1),
    ]
    updated_warehouse, _ = totals_calls[-1]
    assert_same_rows(
        totals_df.filter(totals_df.run_date == RUN_DATES[-1]).drop("run_date"),
        control_totals(updated_warehouse, QUARTER),
    )


@pytest.mark.parametrize(
    ("booked_on", "postings", "counts"),
    [([], 0, 0), ([3, 4], 4, 0), ([1, 4], 3, 1)],
    ids=["no arrivals", "all rolled days refilled", "stored days in between"],
)
def test_incremental_update_reuses_row_counts_to_size_partitions(
    bank, calls_of, booked_on, postings, counts
):
    new_postings = [posting(day, 1, None, 5, received=at(4)) for day in booked_on]
    write_table(
        bank.root,
        POSTINGS,
        [*new_postings, posting(3, 1, 3, 7, received=at(5))],
        label="late",
    )
    updates.update_marts(bank, jan(4), opening_day=jan(0))

    count_calls = calls_of(type(bank.postings), "count")
    turnover_sizing_calls = calls_of(jobs, "_turnover_portions")
    balance_sizing_calls = calls_of(jobs, "_roll_size")
    updates.update_marts(bank, jan(5))
    assert len(count_calls) == counts
    assert [count for _, count in turnover_sizing_calls] == [postings]
    turnover_df = bank.mart(TURNOVER).read(
        Period(jan(min(booked_on, default=4)), jan(4)).days()
    )
    assert [call[2] for call in balance_sizing_calls] == [
        None if counts else turnover_df.count()
    ]
    balance = 1050 + 5 * len(booked_on)
    assert_same_rows(
        bank.mart(BALANCES).read([jan(4)]).filter("account_rk = 1"),
        [(jan(4), 1, balance, balance)],
    )


@pytest.mark.parametrize(
    "further_accounts", [0, 1200], ids=["small mart", "mart in portions"]
)
def test_restatement_aggregates_postings_once(
    corrected_bank, calls_of, as_if_huge, small_tasks, further_accounts
):
    extra_postings = [
        posting(2, 100 + key, 1, "0.00500001") for key in range(further_accounts)
    ]
    write_table(corrected_bank.root, POSTINGS, extra_postings, label="further")
    turnover_calls = calls_of(turnover, "daily_turnover")
    account_count_calls = calls_of(jobs, "_account_count")
    assert collect_rows(
        queries.correction_restatement(
            corrected_bank.spark, corrected_bank.root, period=MONTH
        )
    )
    assert (len(turnover_calls), len(account_count_calls)) == (1, 2)

    restated_warehouse, _ = account_count_calls[-1]
    rows_per_file_df = (
        restated_warehouse.read(TURNOVER)
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    assert max(count for _, count in rows_per_file_df.collect()) < 2 * small_tasks
    rows_by_mart = {
        spec: collect_rows(restated_warehouse.read(spec))
        for spec in (TURNOVER, BALANCES, REPORT)
    }
    assert {(jan(2), 2, 0, 0, 8, 8), (jan(3), 3, 0, 0, 50, 75)} < set(
        rows_by_mart[TURNOVER]
    )
    close_months(restated_warehouse, MONTH, from_snapshot=True)
    for spec, rows in rows_by_mart.items():
        assert_same_rows(rows, restated_warehouse.read(spec))


def test_restatement_rerun_rebuilds_missing_partition_from_postings(corrected_bank):
    stored_sums = close_months(corrected_bank, MONTH)
    deliveries = landed_deliveries(corrected_bank)
    mart = corrected_bank.mart(TURNOVER)
    changes = collect_rows(
        restate_corrections(corrected_bank, deliveries, MONTH, stored_sums=stored_sums)
    )
    expected_turnover = collect_rows(mart.read())
    mart.replace(empty_table(mart.spark, TURNOVER), [jan(2)])
    assert_same_rows(
        restate_corrections(corrected_bank, deliveries, MONTH, stored_sums=stored_sums),
        changes,
    )
    assert_same_rows(mart.read(), expected_turnover)


def test_audit_reads_mid_month_balances_once(bank, calls_of, as_if_huge, small_tasks):
    close_months(bank, MONTH)
    read_calls = calls_of(PartitionedTable, "read")
    assert not any(
        needs_rerun for *_, needs_rerun in collect_rows(audit_marts(bank, MONTH))
    )
    assert (
        sum(table.spec is BALANCES and jan(15) in days for table, days in read_calls)
        == 1
    )


def test_audit_of_unpopulated_month_uses_fixed_partition_count(
    bank, calls_of, as_if_huge, capsys
):
    compare_calls = calls_of(mart_checks, "_compare")
    audit_df = audit_marts(bank, MONTH).filter(
        f"table_name = '{BALANCES.name}' AND slice_date = '{jan(15)}'"
    )
    assert_same_rows(audit_df, [(BALANCES.name, jan(15), 0, 0, 5, True)])
    dict(compare_calls)[BALANCES].explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_audit_counts_duplicate_and_incomplete_rows(warehouse):
    def write_mart(spec, rows):
        typed_rows = [
            (jan(day), key, *(value and Decimal(value) for value in values))
            for day, key, *values in rows
        ]
        warehouse.mart(spec).replace(make_df(warehouse.spark, spec, typed_rows))

    # Synthetic bad records: duplicate keys and rows with a null account, type or amount.
    accounts = [
        account(1, end=3),
        account(2, end=2, kind=LIABILITY),
        account(3, end=1, kind=None),
        account(4, 9, 9),
    ]
    write_table(
        warehouse.root,
        ACCOUNTS,
        [*accounts, accounts[-1], (jan(2), jan(2), None, None, LIABILITY, 1, "810")],
    )
    first_day_balances = [
        (1, 1, 0, 0),
        (1, 1, 0, 0),
        (1, 1, 7, 7),
        (1, 2, None, 5),
        (1, 3, 0, 0),
        (1, None, 9, 9),
    ]
    write_mart(
        BALANCES,
        [
            *first_day_balances,
            (2, 1, 8, 9),
            (2, 2, 3, 9),
            (2, None, 0, 0),
            (31, 1, 1, 1),
        ],
    )
    second_day_turnover = [
        (2, 1, 0, 0, 1, 2),
        (2, 1, 0, 0, 4, 4),
        (2, 2, 3, 4, None, None),
        (2, None, 6, 6, 0, 0),
    ]
    write_mart(TURNOVER, [(1, 3, 0, 0, 5, 5), *second_day_turnover])

    audit_df = audit_marts(warehouse, MONTH).filter(
        f"table_name = '{BALANCES.name}' AND stored_rows + missing_rows > 0"
    )
    expected_counts = {
        1: (6, 4, 1),
        2: (3, 0, 5),
        3: (0, 0, 1),
        8: (0, 0, 1),
        9: (0, 0, 2),
        31: (1, 1, 0),
    }
    assert_same_rows(
        audit_df.drop("table_name", "needs_rerun"),
        [(jan(day), *counts) for day, counts in expected_counts.items()],
    )
