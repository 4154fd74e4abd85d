"""Dry-run previews of delivered files: rejects, change counts and diffs, without loading them."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from saldo.functions.columns import named_columns, quoted
from saldo.ingest.parsing import FileSet, iter_file_sets, get_latest_valid_files
from saldo.operators.upsert import upsert, upsert_effects
from saldo.schema import DETAIL_TABLES, POSTINGS, TableSpec
from saldo.session import checkpoint, gathered, run_concurrently
from saldo.sources.delimited import Inbox
from saldo.sources.tables import local_table
from saldo.sources.warehouse import Warehouse

_CHANGE_COUNTS = {
    "inserted_keys": "count_if(effect = 'inserted')",
    "updated_keys": "count_if(effect = 'updated')",
    "unchanged_keys": "count_if(effect = 'unchanged')",
    "superseded_lines": "sum(lines - 1)",
}


def rejected_lines(inbox: Inbox) -> DataFrame:
    """Return every line that fails its file, with the reason, so the sender can fix all errors at once."""
    reject_dfs = (
        file_set.lines()
        .filter("reason IS NOT NULL")
        .selectExpr("file_id", "line_no", quoted(spec.name), "reason", "line_text")
        for spec in DETAIL_TABLES
        for file_set in iter_file_sets(inbox, spec)
    )
    ddl = "file_id bigint, line_no bigint, table_name string, reason string, line_text string"
    return gathered(inbox.spark, reject_dfs, ddl)


def count_changes(warehouse: Warehouse, inbox: Inbox) -> DataFrame:
    """Preview the inserted, updated and unchanged keys and superseded lines per valid file of each keyed table."""
    spark = warehouse.spark
    ddl = "file_id bigint, table_name string" + "".join(
        f", {name} bigint" for name in _CHANGE_COUNTS
    )

    def iter_change_counts(spec: TableSpec) -> Iterator[DataFrame]:
        target_df, updates_df = warehouse.read(spec), None
        for file_set in iter_file_sets(inbox, spec):
            if updates_df is not None:
                target_df = checkpoint(
                    upsert(target_df, updates_df, spec.keys, spec.value_columns).select(
                        *spec.columns
                    )
                )
            updates_df = file_set.lines(file_set.good)
            effects_df = upsert_effects(
                target_df, updates_df, spec.keys, spec.value_columns
            )
            file_rows = [
                (file_set.batch_of[file], file.file_id, spec.name)
                for file in file_set.good
            ]
            files_df = local_table(
                spark, file_rows, "batch int, file_id bigint, table_name string"
            )
            counts_df = effects_df.groupBy("batch").agg(
                *named_columns(**_CHANGE_COUNTS)
            )
            yield files_df.join(counts_df, "batch", "left").drop("batch").fillna(0)

    table_tasks = (
        partial(gathered, spark, iter_change_counts(spec), ddl)
        for spec in DETAIL_TABLES
        if spec.keys
    )
    return reduce(DataFrame.union, run_concurrently(spark, *table_tasks))


def diff_latest_extracts(inbox: Inbox) -> DataFrame:
    """Compare the latest valid posting extract with the previous one, per booking date.

    Postings have no primary key, so the diff compares the counts of identical rows in each extract.
    """
    latest_two = get_latest_valid_files(iter_file_sets(inbox, POSTINGS), 2)
    is_new = f"file_id = {latest_two[-1].file_id}" if latest_two else "true"
    return (
        FileSet(inbox, POSTINGS, latest_two)
        .lines()
        .groupBy(*POSTINGS.file_columns)
        .agg(
            *named_columns(
                in_new=f"count_if({is_new})", in_old=f"count_if(NOT {is_new})"
            )
        )
        .groupBy("oper_date")
        .agg(
            *named_columns(
                added_rows="sum(greatest(in_new - in_old, 0))",
                removed_rows="sum(greatest(in_old - in_new, 0))",
                kept_rows="sum(least(in_new, in_old))",
                needs_rerun="bool_or(in_new <> in_old)",
            )
        )
    )
