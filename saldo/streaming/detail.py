"""Streaming ingestion of postings and account versions into the detail layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from saldo.functions.columns import (
    any_of,
    first_matching_label,
    sql_list,
    named_columns,
)
from saldo.functions.money import TOTAL, sum_or_zero
from saldo.marts.legs import LegLookup
from saldo.operators.versions import ACCOUNT
from saldo.schema import ACCOUNTS, POSTINGS, TableSpec
from saldo.sources.warehouse import Warehouse
from saldo.streaming.batches import Batch, start, distinct_batch_keys

QUARANTINED = TableSpec(
    "quarantine",
    "postings",
    {**POSTINGS.columns, "status": "string", "batch": "bigint"},
    partition="batch",
)
CURRENT_ACCOUNTS = TableSpec(
    "ds",
    "md_account_current_d",
    {**ACCOUNTS.columns, "versions": "bigint", "bucket": "int"},
    keys=("account_rk",),
    partition="bucket",
)


def with_status(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add a ``status`` column: ``incomplete``, ``invalid_account`` (not valid on the posting date) or ``accepted``."""
    lookup = LegLookup.prepare(postings)
    enriched_df = postings
    for side in ("debet", "credit"):
        enriched_df = lookup.with_account(
            enriched_df, accounts, f"{side}_account_rk", **{f"{side}_valid": "true"}
        )
    status_expr = first_matching_label(
        incomplete=any_of(f"{name} IS NULL" for name in POSTINGS.file_columns),
        invalid_account="debet_valid IS NULL OR credit_valid IS NULL",
        accepted="true",
    )
    return enriched_df.select(*postings.columns, *named_columns(status=status_expr))


def ingest_postings(
    warehouse: Warehouse, postings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append valid postings to the postings table and quarantine the rest with their status.

    Both writes are idempotent per batch, so a replay cannot create duplicates. Streamed and batch-loaded postings
    share one table: loading a later extract or clearing the table also removes the streamed rows.
    """

    def process_batch(batch: Batch) -> None:
        validated_df = with_status(batch.rows, warehouse.accounts).persist()
        try:
            warehouse.table(POSTINGS).append(
                validated_df.filter("status = 'accepted'"), batch.label
            )
            warehouse.mart(QUARANTINED).put(
                validated_df.filter("status <> 'accepted'"), batch.number
            )
        finally:
            validated_df.unpersist()

    return start(warehouse, "postings", postings, process_batch, every)


def ingest_summary(warehouse: Warehouse) -> DataFrame:
    """Return counts and totals of accepted and quarantined postings, by posting date and status."""
    accepted_df = (
        warehouse.table(POSTINGS).appended().selectExpr("*", "'accepted' AS status")
    )
    amount_sums = {
        name: sum_or_zero(name, TOTAL) for name in ("debet_amount", "credit_amount")
    }
    return (
        accepted_df.unionByName(warehouse.mart(QUARANTINED).read().drop("batch"))
        .groupBy("oper_date", "status")
        .agg(*named_columns(postings="count(*)", **amount_sums))
    )


def maintain_current_accounts(
    warehouse: Warehouse,
    versions: DataFrame,
    buckets: int = 16,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each account's latest version and its version count (``versions``), regardless of arrival order.

    Each batch upserts only the accounts that it contains. The table is read and compacted by hash bucket, so
    ``buckets`` must not change once the table exists.
    """
    table = warehouse.mart(CURRENT_ACCOUNTS)
    attribute_columns = [name for name in ACCOUNTS.columns if name != ACCOUNT.key]

    def process_batch(batch: Batch) -> None:
        incoming_df = batch.rows.selectExpr(
            "*", "1L AS versions", f"pmod(hash(account_rk), {buckets}) AS bucket"
        )
        affected_buckets = [
            bucket for (bucket,) in incoming_df.select("bucket").distinct().collect()
        ]

        def merge_versions() -> DataFrame:
            latest_expr = (
                f"max_by(struct({sql_list(attribute_columns)}), {ACCOUNT.start})"
            )
            return (
                table.read(
                    affected_buckets, distinct_batch_keys(incoming_df, "account_rk")
                )
                .unionByName(incoming_df)
                .groupBy("account_rk", "bucket")
                .agg(*named_columns(newest=latest_expr, versions="sum(versions)"))
                .select("*", "newest.*")
            )

        table.upsert(batch.settle(CURRENT_ACCOUNTS, merge_versions))

    return start(warehouse, "current-accounts", versions, process_batch, every)
