"""Helpers for reading a table as a stream and processing its micro-batches exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from saldo.functions.columns import named_columns
from saldo.operators.skew import broadcast_if_small
from saldo.schema import TableSpec
from saldo.session import COMPRESSION, checkpoint_counted
from saldo.sources import files
from saldo.sources.warehouse import Warehouse


def read_stream(
    spark: SparkSession,
    spec: TableSpec,
    path: str,
    file_format: str = "parquet",
    max_batch_bytes: int = 2**36,
) -> DataFrame:
    """Read the files at ``path`` as a stream, limiting each micro-batch to ``max_batch_bytes``."""
    if files.exists(spark, path) and not files.is_folder(spark, path):
        # The file source accepts a single file only if its path is a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(spec.ddl)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .load(path, file_format)
    )


@dataclass(frozen=True)
class Batch:
    """A micro-batch. On restart, Spark replays an uncommitted batch with the same number and rows."""

    rows: DataFrame
    number: int
    folder: str

    @property
    def label(self) -> str:
        """A batch identifier that is unique across streams, including those recreated in the same checkpoint folder."""
        query_id = json.loads(
            files.read_first_line(self.rows.sparkSession, f"{self.folder}/metadata")
        )["id"]
        return f"{query_id}-{self.number}"

    def settle(
        self, spec: TableSpec, compute_changes: Callable[[], DataFrame]
    ) -> DataFrame:
        """Stage and return this batch's changes to a table, reusing the staged result on replay.

        Changes that depend on existing rows are staged before the table is modified. A replayed batch then
        writes the same rows again instead of being double-counted.
        """
        spark = self.rows.sparkSession
        staging_folder = f"{self.folder}/settled/{spec.name}"
        marker = f"_batch-{self.number}"
        if not files.exists(spark, f"{staging_folder}/{marker}"):
            changes = compute_changes()
            removed_expr = (
                "removed" if "removed" in changes.columns else "false AS removed"
            )
            changes.selectExpr(*spec.columns, removed_expr).write.parquet(
                staging_folder, "overwrite", compression=COMPRESSION
            )
            files.create_text(spark, staging_folder, marker, "")
        return spark.read.schema(f"{spec.ddl}, removed boolean").parquet(staging_folder)


def distinct_batch_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return a batch's distinct ``keys``, broadcast if small so that filtering stored rows needs no shuffle."""
    return broadcast_if_small(*checkpoint_counted(df.select(*keys).distinct()))


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the symmetric difference, flagging rows found only in ``old_df`` as ``removed``."""
    combined_df = old_df.selectExpr("*", "true AS is_old").unionByName(
        new_df.selectExpr(*old_df.columns, "false AS is_old")
    )
    flagged_df = combined_df.groupBy(*old_df.columns).agg(
        *named_columns(removed="bool_and(is_old)", was_there="bool_or(is_old)")
    )
    return flagged_df.filter("removed OR NOT was_there").drop("was_there")


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Batch], None],
    every: str | None,
) -> StreamingQuery:
    """Start the stream called ``name``, or resume it from its checkpoint.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without it, the query processes available data and stops.
    """
    checkpoint_folder = _folder(warehouse, name)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(
                Batch(batch_df, batch_id, checkpoint_folder)
            )
        )
        .option("checkpointLocation", checkpoint_folder)
        .trigger(**trigger)
        .start()
    )


def has_started(warehouse: Warehouse, name: str) -> bool:
    """Return whether the stream called ``name`` has ever run in this warehouse."""
    return files.exists(warehouse.spark, f"{_folder(warehouse, name)}/metadata")


def _folder(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/streams/{name}"
