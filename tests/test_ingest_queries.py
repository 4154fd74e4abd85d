"""Test the ingestion queries against the line-by-line reference implementation."""

from collections import Counter

import pytest

from saldo import schema
from saldo.ingest import queries
from saldo.plans.queries import files_to_report
from tests.helpers import assert_same_rows, read_table, collect_rows, write_table
from tests.line_by_line import Table, delivered_files, run_deliveries

LOAD_QUERIES = {
    schema.SNAPSHOTS: queries.load_balances,
    schema.POSTINGS: queries.load_postings,
    schema.CURRENCIES: queries.load_currencies,
    schema.ACCOUNTS: queries.load_accounts,
    schema.RATES: queries.load_exchange_rates,
    schema.CHART: queries.load_ledger_accounts,
}


@pytest.mark.parametrize("spec", LOAD_QUERIES, ids=lambda spec: spec.name)
def test_single_table_load(spark, data_dir, spec):
    expected = Table(spec, read_table(data_dir, spec)).load(
        delivered_files(data_dir, spec)
    )
    loaded_df = LOAD_QUERIES[spec](spark, data_dir)
    assert loaded_df.dtypes == [
        (name, spec.columns[name]) for name in spec.file_columns
    ]
    assert_same_rows(loaded_df, expected.rows())


def test_clear_and_reload_discards_existing_rows(spark, data_dir):
    expected = Table(schema.SNAPSHOTS).load(delivered_files(data_dir, schema.SNAPSHOTS))
    assert_same_rows(
        queries.clear_and_reload_balances(spark, data_dir), expected.rows()
    )


def test_deliveries_stop_at_their_first_failure(spark, data_dir):
    steps, _ = run_deliveries(data_dir)
    assert {status for _, _, status, _, _ in steps} == {"loaded", "failed", "skipped"}
    assert_same_rows(queries.load_detail_layer(spark, data_dir), steps)


def test_audit_log_appends_two_events_per_attempted_load(spark, data_dir):
    expected = []
    for _, table, status, rows_read, _ in run_deliveries(data_dir)[0]:
        if status != "skipped":
            log_name = f"DS.{table.upper()}"
            expected += [
                ("START", log_name, 0),
                ("FINISH" if status == "loaded" else "ERROR", log_name, rows_read),
            ]
    all_events = Counter(collect_rows(queries.audit_log(spark, data_dir)))
    existing_events = Counter(read_table(data_dir, schema.AUDIT_EVENTS))
    new_events = list((all_events - existing_events).elements())
    assert not existing_events - all_events
    assert all(timestamp and details for timestamp, *_, details in new_events)
    assert_same_rows((event[1:4] for event in new_events), expected)


def test_rejects_include_every_invalid_line(spark, data_dir):
    expected = [
        line
        for spec in LOAD_QUERIES
        for file in delivered_files(data_dir, spec)
        for line in file.rejects
    ]
    assert expected
    assert_same_rows(queries.load_rejects(spark, data_dir), expected)


def test_change_counts_reflect_previously_loaded_files(spark, data_dir):
    expected = []
    for spec in (spec for spec in LOAD_QUERIES if spec.keys):
        table = Table(spec, read_table(data_dir, spec))
        for file in (file for file in delivered_files(data_dir, spec) if file.good):
            latest = {table.key_of(row): row for row in file.rows.values()}
            matched = {key: row for key, row in latest.items() if key in table.by_key}
            num_unchanged = sum(
                all(table.by_key[key].get(name) == row[name] for name in row)
                for key, row in matched.items()
            )
            counts = (
                len(latest) - len(matched),
                len(matched) - num_unchanged,
                num_unchanged,
                len(file.rows) - len(latest),
            )
            expected.append((file.file_id, spec.name, *counts))
            table.load([file])
    assert_same_rows(queries.load_change_counts(spark, data_dir), expected)


def test_refresh_diff_counts_duplicate_postings(spark, data_dir):
    valid_files = [
        file for file in delivered_files(data_dir, schema.POSTINGS) if file.good
    ]
    old, new = (
        Counter(Table(schema.POSTINGS).load([file]).rows()) for file in valid_files[-2:]
    )
    added, removed, unchanged = (
        Counter(row[0] for row in rows.elements())
        for rows in (new - old, old - new, old & new)
    )
    expected = [
        (day, added[day], removed[day], unchanged[day], day in added + removed)
        for day in added + removed + unchanged
    ]
    assert_same_rows(queries.posting_refresh_diff(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "at_once"),
    [
        (queries.load_balances, 2),
        (queries.load_detail_layer, 18),
        (queries.load_rejects, 2),
        (queries.load_change_counts, 3),
        (queries.posting_refresh_diff, 1),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_results_are_independent_of_file_batch_size(
    spark, messy_dir, monkeypatch, query, at_once
):
    expected = collect_rows(query(spark, messy_dir))
    monkeypatch.setattr("saldo.sources.delimited.FILES_AT_ONCE", at_once)
    assert_same_rows(query(spark, messy_dir), expected)
