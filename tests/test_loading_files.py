"""Tests for loading files from disk. The malformed lines and bytes are synthetic test data."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from saldo.ingest.loader import LoadError, load_file, load_folder, run_deliveries
from saldo.monitoring.runs import run_history
from saldo.schema import (
    ACCOUNTS,
    CURRENCIES,
    DETAIL_TABLES,
    LANDED_FILES,
    LANDED_LINES,
    POSTINGS,
    SNAPSHOTS,
)
from saldo.session import shared_folder
from saldo.sources import files
from saldo.sources.delimited import landed_deliveries
from saldo.sources.tables import VersionedTable
from tests import small_bank
from tests.helpers import assert_same_rows, read_audit_events, jan, write_table

HEADER = "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n"


@pytest.fixture
def load(warehouse, tmp_path):
    def write_and_load(spec, content, **options):
        path = tmp_path / "delivered.csv"
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        return load_file(warehouse, str(path), spec, **options)

    return write_and_load


def test_delivery_populates_empty_warehouse_and_is_idempotent(warehouse, tmp_path):
    delivery_dir = small_bank.write_files(tmp_path / "delivery")
    expected = [
        (1, spec.name, "loaded", len(rows), len(rows))
        for spec, rows in small_bank.TABLES.items()
    ]
    assert (
        load_folder(warehouse, delivery_dir)
        == load_folder(warehouse, delivery_dir)
        == expected
    )
    for spec, rows in small_bank.TABLES.items():
        columns = spec.file_columns
        assert_same_rows(
            warehouse.read(spec).select(*columns), (row[: len(columns)] for row in rows)
        )


def test_missing_file_aborts_delivery(warehouse, tmp_path):
    (tmp_path / "ft_balance_f.csv").write_text(HEADER + "31.12.2017;1;1;5\n")
    (tmp_path / "md_currency_d.csv").write_text(
        "currency_rk;data_actual_date\n1;1.1.2018\n"
    )
    assert [step.status for step in load_folder(warehouse, str(tmp_path))] == [
        "loaded",
        "failed",
        *["skipped"] * 4,
    ]
    assert [warehouse.read(spec).count() for spec in DETAIL_TABLES] == [
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    balances = SNAPSHOTS.log_name
    postings = POSTINGS.log_name
    expected = [
        ("START", balances, 0),
        ("FINISH", balances, 1),
        ("START", postings, 0),
        ("ERROR", postings, 0),
    ]
    assert read_audit_events(warehouse) == expected


def test_write_failure_leaves_target_and_subsequent_tables_unchanged(
    warehouse, tmp_path, monkeypatch
):
    original_stage = VersionedTable.stage

    def stage_then_fail(table, *args, **kwargs):
        version = original_stage(table, *args, **kwargs)
        if table.spec is ACCOUNTS:
            raise OSError("disk full")
        return version

    monkeypatch.setattr(VersionedTable, "stage", stage_then_fail)
    steps = load_folder(warehouse, small_bank.write_files(tmp_path / "delivery"))
    assert [step.status for step in steps] == ["loaded"] * 3 + ["failed"] + [
        "skipped"
    ] * 2
    assert [warehouse.read(spec).count() for spec in DETAIL_TABLES] == [
        6,
        4,
        2,
        0,
        0,
        0,
    ]
    end_events = zip(DETAIL_TABLES, ["FINISH"] * 3 + ["ERROR"])
    expected = [
        (event, spec.log_name)
        for spec, end_event in end_events
        for event in ("START", end_event)
    ]
    assert [event[:2] for event in read_audit_events(warehouse)] == expected


def test_write_failure_aborts_only_its_delivery_and_all_runs_log_an_outcome(
    warehouse, monkeypatch
):
    table_headers = [
        (SNAPSHOTS.name, "on_date;account_rk"),
        (POSTINGS.name, "oper_date;debet_amount"),
    ]
    manifest = [
        (10 * n + index, n, *file)
        for n in (1, 2)
        for index, file in enumerate(table_headers)
    ]
    write_table(warehouse.root, LANDED_FILES, manifest)
    write_table(
        warehouse.root,
        LANDED_LINES,
        [(file_id, 2, b"1.1.2018;%d" % n) for file_id, n, *_ in manifest],
    )
    original_stage = VersionedTable.stage

    def fail_on_account_1(table, df, *args, **kwargs):
        predicate = (
            "assert_true(account_rk <> 1, 'disk full') IS NULL"
            if table.spec is SNAPSHOTS
            else "true"
        )
        return original_stage(table, df.filter(predicate), *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "stage", fail_on_account_1)
    (steps,) = run_deliveries(warehouse, landed_deliveries(warehouse))
    attempted = [
        (step.delivery_no, step.status) for step in steps if step.status != "skipped"
    ]
    assert attempted == [(1, "failed"), (2, "loaded"), (2, "loaded"), (2, "failed")]
    assert_same_rows(
        warehouse.snapshots.select("account_rk"),
        warehouse.postings.select("debet_amount"),
    )
    runs_df = (
        run_history(warehouse.log.read())
        .filter("seconds IS NOT NULL")
        .select("outcome")
    )
    assert_same_rows(runs_df, [("failed",), ("finished",)] * 2)


@pytest.mark.parametrize(
    "part", ["", "debet_amount;oper_date\n"], ids=["empty part", "other header"]
)
def test_invalid_part_file_fails_only_its_own_load(warehouse, tmp_path, part):
    (tmp_path / "ft_balance_f.csv").write_text(HEADER + "31.12.2017;1;1;5\n")
    (postings_dir := tmp_path / "ft_posting_f.csv").mkdir()
    (postings_dir / "part-0").write_text("oper_date;debet_amount\n5.1.2018;1\n")
    (postings_dir / "part-1").write_text(part)
    assert [step.status for step in load_folder(warehouse, str(tmp_path))] == [
        "loaded",
        "failed",
        *["skipped"] * 4,
    ]
    assert (warehouse.snapshots.count(), warehouse.postings.count()) == (1, 0)
    assert [event for event, _, _ in read_audit_events(warehouse)] == [
        "START",
        "FINISH",
        "START",
        "ERROR",
    ]


def test_extract_is_validated_on_write_without_scratch_copy(warehouse, load):
    scratch_dir = Path(shared_folder(warehouse.spark).removeprefix("file:"))
    initial_files = set(scratch_dir.glob("*/*"))
    assert load(POSTINGS, "oper_date;debet_amount\n5.1.2018;1\n") == 1
    with pytest.raises(LoadError, match="bad_number in line 4, 1 faulty"):
        load(POSTINGS, "oper_date;debet_amount\n5.1.2018;2\n\n5.1.2018;x\n")
    assert_same_rows(warehouse.postings.select("debet_amount"), [(1,)])
    assert set(scratch_dir.glob("*/*")) == initial_files


def test_upsert_overwrites_with_nulls_but_preserves_omitted_columns(warehouse, load):
    load(SNAPSHOTS, HEADER + "31.12.2017;1;7;1\n31.12.2017;2;7;2\n30.11.2017;1;7;3\n")
    november_files = [
        path for path in warehouse.snapshots.inputFiles() if "2017-11-30" in path
    ]
    corrections = " balance_out ;Account_Rk;on_date\n9;1;2017-12-31\n\n\t;1;31.12.2017;extra\n4;3;31.12.2017"
    assert load(SNAPSHOTS, corrections) == 3
    expected = [
        (jan(0), 1, 7, None),
        (jan(0), 2, 7, 2),
        (jan(0), 3, None, 4),
        (date(2017, 11, 30), 1, 7, 3),
    ]
    assert_same_rows(warehouse.snapshots, expected)
    assert set(november_files) < set(warehouse.snapshots.inputFiles())


@pytest.mark.parametrize(
    ("content", "fault"),
    [
        (HEADER + "1.1.2018;2;7;5\n1.1.2018;3;7\n", "short_line in line 3"),
        (HEADER + "1.1.2018;2;7;17,25\n", "bad_number in line 2"),
        (HEADER + "31.02.2018;2;7;5\n1.1.18;2;7;5\n", "null_key in line 2, 2 faulty"),
        ("on_date;balance_out\n1.1.2018;5\n", "null_key"),
        ("on_date;account_rk;note\n", "unknown column 'note'"),
        ("on_date;account_rk;ON_DATE\n", "repeated column 'on_date'"),
        ("", "unknown column ''"),
    ],
)
def test_invalid_file_leaves_table_unchanged(warehouse, load, content, fault):
    small_bank.write_tables(warehouse.root)
    with pytest.raises(LoadError, match=fault):
        load(SNAPSHOTS, content)
    assert_same_rows(warehouse.snapshots, small_bank.TABLES[SNAPSHOTS])


def test_deduplication_keeps_last_line_per_key_across_input_splits(warehouse, load):
    warehouse.spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        assert (
            load(
                SNAPSHOTS,
                HEADER + "".join(f"1.1.2018;{n % 3};;{n}\r\n" for n in range(3000)),
            )
            == 3000
        )
    finally:
        warehouse.spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        warehouse.snapshots, [(jan(1), key, None, 2997 + key) for key in range(3)]
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_windows_1251(warehouse, load, multiline):
    content = 'currency_rk;data_actual_date;currency_name\n1;1.1.2018;"Ёж ""№1""; ~ "\n'
    load(
        CURRENCIES, content.encode("cp1251").replace(b"~", b"\x98"), multiline=multiline
    )
    assert_same_rows(
        warehouse.currencies, [(1, jan(1), 'Ёж "№1"; \N{REPLACEMENT CHARACTER} ')]
    )


def test_multiline_option_preserves_quoted_line_breaks(warehouse, load):
    content = 'currency_name;currency_rk;data_actual_date\r\n"a\r\n\nb";1;1.1.2018\r\n5";2;1.1.2018'
    assert load(CURRENCIES, content, multiline=True) == 2
    assert_same_rows(warehouse.currencies, [(1, jan(1), "a\r\n\nb"), (2, jan(1), '5"')])


def test_extract_overwrites_postings_and_preserves_duplicates(warehouse, load):
    small_bank.write_tables(warehouse.root)
    load(POSTINGS, "oper_date;debet_amount\n5.1.2018;1.5\n5.1.2018;1.5\nsoon;\n")
    postings_df = warehouse.postings.select(
        "oper_date", "debet_amount", "credit_amount"
    )
    assert_same_rows(
        postings_df, [(jan(5), Decimal("1.5"), None)] * 2 + [(None, None, None)]
    )
    assert load(POSTINGS, "oper_date\n") == 0 == warehouse.postings.count()


def test_logging_failure_does_not_fail_load(warehouse, load):
    files.create_text(
        warehouse.spark,
        warehouse.root,
        "logs",
        "a file where the log's folder should be",
    )
    assert (
        load(SNAPSHOTS, HEADER + "1.1.2018;1;1;1\n") == 1 == warehouse.snapshots.count()
    )
