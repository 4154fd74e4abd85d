"""Tests for report export and import. The edited files are synthetic test data."""

import csv
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from saldo.exchange import queries, transfer
from saldo.functions.accounts import ASSET, LIABILITY
from saldo.ingest.loader import LoadError
from saldo.schema import REPORT, REPORT_COPY, REPORT_FIGURES, REPORT_MEASURES
from tests.helpers import (
    assert_same_rows,
    read_audit_events,
    make_df,
    jan,
    collect_rows,
)
from tests.line_by_line import Table, valid_revisions

AMOUNTS = [
    Decimal(text)
    for text in ("0", "0.00000001", "-0.5", "-999999999999999.99999999", "1234.5", "10")
] * 2
REPORT_ROWS = sorted(
    (start_date, end_date, chapter, ledger_account, characteristic, *AMOUNTS)
    for start_date, end_date in ((jan(32), jan(59)), (jan(1), jan(31)))
    for chapter in (ASSET, "B", ' a;"b" ', "two\r\nlines", "back\\", "#")
    for ledger_account in ("40101", "00123")
    for characteristic in (LIABILITY, ASSET)
)


@pytest.fixture
def reported(warehouse):
    warehouse.mart(REPORT).replace(make_df(warehouse.spark, REPORT, REPORT_ROWS))
    return warehouse


def report_key(row):
    return tuple(row.get(name) for name in REPORT.keys)


def test_export_writes_sorted_standard_csv(reported, tmp_path, as_if_huge):
    path = transfer.export_report(reported, str(tmp_path / "not" / "there"))
    part_files = sorted(Path(path).glob("part-*"))
    csv_rows = []
    for part_file in part_files:
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file, delimiter=";")
        assert header == list(REPORT.columns)
        csv_rows += records
    assert len(part_files) > 1
    assert csv_rows == [
        [*map(str, row[:5]), *(f"{amount:.8f}" for amount in AMOUNTS)]
        for row in REPORT_ROWS
    ]
    assert_same_rows(
        transfer.read_export(reported.spark, path),
        [(n, *row) for n, row in enumerate(REPORT_ROWS, 1)],
    )
    assert read_audit_events(reported) == [
        ("EXPORT_START", REPORT.log_name, 0),
        ("EXPORT_FINISH", REPORT.log_name, 48),
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_export_import_round_trip_is_lossless(
    reported, tmp_path, as_if_huge, single_file
):
    transfer.export_report(reported, str(tmp_path))
    path = transfer.export_report(reported, str(tmp_path), single_file=single_file)
    assert (len(list(Path(path).glob("part-*"))) == 1) == single_file
    assert transfer.import_report(reported, path) == len(REPORT_ROWS)
    assert_same_rows(reported.read(REPORT_COPY), REPORT_ROWS)


def test_export_does_not_overwrite_unrelated_files(reported, tmp_path):
    notes_path = tmp_path / transfer.EXPORT_NAME / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep")
    with pytest.raises(FileExistsError):
        transfer.export_report(reported, str(tmp_path))
    assert notes_path.read_text() == "keep"
    assert read_audit_events(reported)[-1] == ("EXPORT_ERROR", REPORT.log_name, 0)


def test_failed_imports_leave_report_copy_unchanged(warehouse, tmp_path):
    csv_path = tmp_path / "edited.csv"
    csv_path.write_text(
        "\N{BYTE ORDER MARK}Turn_Deb_Rub\r\n0,00E+00\r\n-1,5e+03\r\n1 234,5\r\n#VALUE!\r\n",
        "utf-8",
    )
    assert transfer.import_report(warehouse, str(csv_path)) == 4
    csv_path.write_text("turn_deb_rub\n1\nabc\n")
    for path in (csv_path, tmp_path / "missing.csv"):
        with pytest.raises(LoadError):
            transfer.import_report(warehouse, str(path))
    copy_df = warehouse.read(REPORT_COPY)
    assert copy_df.dtypes == list(REPORT.columns.items())
    assert_same_rows(
        copy_df.select("turn_deb_rub"), [(0,), (-1500,), (Decimal("1234.5"),), (None,)]
    )
    assert [event for event, _, _ in read_audit_events(warehouse)][1::2] == [
        "IMPORT_FINISH",
        "IMPORT_ERROR",
        "IMPORT_ERROR",
    ]


@pytest.mark.parametrize("target", ["DM.DM_F101_ROUND_F", "../elsewhere"])
def test_import_rejects_targets_other_than_report_copy(warehouse, target):
    with pytest.raises(ValueError):
        transfer.import_report(warehouse, "any.csv", target)


def test_import_keeps_latest_valid_revision(spark, data_dir):
    expected = Table(REPORT_COPY).load(valid_revisions(data_dir))
    assert_same_rows(queries.report_import(spark, data_dir), expected.rows())


def test_edit_diff(spark, data_dir):
    old, new = (
        {report_key(row): row for row in file.rows.values()}
        for file in valid_revisions(data_dir)[-2:]
    )
    expected = []
    for key in old.keys() | new.keys():
        change_type = (
            "added" if key not in old else "removed" if key not in new else "changed"
        )
        for measure in REPORT_MEASURES:
            old_value = old.get(key, {}).get(measure)
            new_value = new.get(key, {}).get(measure)
            if change_type != "changed" or old_value != new_value:
                expected.append((*key, measure, change_type, old_value, new_value))
    assert_same_rows(queries.report_edit_diff(spark, data_dir), expected)


def test_edit_check(spark, data_dir):
    latest_revision = valid_revisions(data_dir)[-1]
    key_counts = Counter(map(report_key, latest_revision.rows.values()))

    def is_unbalanced(row, **weights):
        values = [row[name] for name in weights]
        return (
            None not in values
            and sum(weight * value for weight, value in zip(weights.values(), values))
            != 0
        )

    expected = []
    for line_no, row in latest_revision.rows.items():
        sign = {ASSET: 1, LIABILITY: -1}.get(row["characteristic"])
        issues = {
            "missing_value": None in row.values(),
            "repeated_key": key_counts[report_key(row)] > 1,
            "split": any(
                is_unbalanced(row, **{f"{f}_total": -1, f"{f}_rub": 1, f"{f}_val": 1})
                for f in REPORT_FIGURES
            ),
            "rollforward": sign
            and is_unbalanced(
                row,
                balance_out_total=-1,
                balance_in_total=1,
                turn_deb_total=sign,
                turn_cre_total=-sign,
            ),
        }
        expected += [
            (latest_revision.file_id, line_no, issue)
            for issue, applies in issues.items()
            if applies
        ]
    actual = collect_rows(queries.report_edit_check(spark, data_dir))
    assert len({issue for *_, issue in actual}) == 4
    assert_same_rows(actual, expected)
