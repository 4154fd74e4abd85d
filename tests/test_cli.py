"""End-to-end CLI tests covering a month of warehouse processing."""

import pytest

from saldo import cli
from saldo.catalog import discover_queries
from saldo.schema import POSTINGS, REPORT_COPY, SNAPSHOTS, TURNOVER
from tests import small_bank
from tests.helpers import assert_same_rows


@pytest.fixture
def run(warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: warehouse.spark)
    return lambda *args: cli.main(["--warehouse", warehouse.root, *map(str, args)])


def test_end_to_end_from_file_load_to_report_import(run, warehouse, tmp_path):
    commands = [
        ("load", small_bank.write_files(tmp_path / "delivery")),
        ("opening", "2017-12-31"),
        ("turnover", "2018-01"),
        ("balances", "2018-01-01..2018-01-31"),
        ("restate", "2018-01", "2018-02-01T00:00Z"),
        ("report", "2018-02-01"),
        ("export", tmp_path, "--single-file"),
        ("import", tmp_path / "f101_report"),
        (
            "query",
            "accounts_as_of",
            "--day",
            "2018-01-02",
            "--output",
            tmp_path / "open",
        ),
        ("clear", "DS.FT_BALANCE_F"),
    ]
    assert [run(*command) for command in commands] == [0] * len(commands)
    assert_same_rows(warehouse.read(REPORT_COPY), small_bank.EXPECTED_REPORT)
    assert_same_rows(
        warehouse.spark.read.parquet(str(tmp_path / "open")).select("account_rk"),
        zip([1, 2, 3, 5]),
    )
    assert warehouse.read(SNAPSHOTS).isEmpty()


def test_close_prints_control_totals(run, warehouse, capsys):
    small_bank.write_tables(warehouse.root)
    assert run("close", "2018-01", "--match", "valid_on", "--run-id", "first") == 0
    lines = capsys.readouterr().out.splitlines()
    assert (len(lines), lines[-1]) == (
        64,
        "dm_f101_round_f\t2018-01-01\t2\t3107.00000000",
    )


def test_stream_writes_expected_turnover(run, warehouse):
    small_bank.write_tables(warehouse.root)
    assert run("stream", "turnover", f"{warehouse.root}/{POSTINGS.name}.parquet") == 0
    assert_same_rows(warehouse.read(TURNOVER), small_bank.EXPECTED_TURNOVER)


def test_missing_file_exits_with_status_1(run, tmp_path, capsys):
    assert (
        run("load", tmp_path)
        == run("load-table", "md_account_d", tmp_path / "none.csv")
        == 1
    )
    assert "the file is missing" in capsys.readouterr().err


def test_help_lists_every_query(run, capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert set(discover_queries()) < set(capsys.readouterr().out.split())
