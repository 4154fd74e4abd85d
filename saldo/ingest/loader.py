"""Load jobs. Tables with a key are upserted; tables without one are overwritten.

Each file is loaded atomically and logs its own START event, followed by FINISH or ERROR. When several files
are pending for one table, the valid ones are batched into a single write: the result is the same as loading
them sequentially, but the table is rewritten only once. If the batch fails, the files are retried individually,
so that the error is attributed to the file that caused it. Loads are idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import batched, groupby
from typing import NamedTuple

from saldo.functions.columns import is_in
from saldo.functions.dates import date_literal
from saldo.ingest.parsing import FileSet, FileValidationResult, iter_file_sets
from saldo.operators.upsert import upsert
from saldo.schema import DETAIL_TABLES, TableSpec
from saldo.session import in_background
from saldo.sources import delimited
from saldo.sources.delimited import (
    MISSING_FILE_ERROR,
    DeliveredFile,
    FolderInbox,
    Inbox,
)
from saldo.sources.tables import empty_table
from saldo.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class LoadError(Exception):
    """Raised when a file is missing or invalid. The target table is left unchanged."""


class LoadOutcome(NamedTuple):
    """Result of loading one file: the ``rows`` read and ``new_keys`` inserted, or the ``error`` if it failed."""

    rows: int = 0
    new_keys: int = 0
    error: Exception | None = None


class LoadStep(NamedTuple):
    """Load status of one table in one delivery: ``loaded``, ``failed`` or ``skipped``."""

    delivery_no: int
    table_name: str
    status: str
    rows_read: int
    table_rows: int


LOAD_STEP_DDL = "delivery_no int, table_name string, status string, rows_read bigint, table_rows bigint"


class _StagedLoad(NamedTuple):
    """File validation results and the table's next version, which is written but not yet committed."""

    verdicts: Mapping[DeliveredFile, FileValidationResult]
    new_keys: Mapping[DeliveredFile, int]
    commit: Callable[[], None] = lambda: None


def load_table(warehouse: Warehouse, inbox: Inbox, spec: TableSpec) -> None:
    """Load all files for one table in order. An invalid file does not block later ones."""
    for files in iter_file_sets(inbox, spec):
        load_files(warehouse, files)


def load_files(
    warehouse: Warehouse, files: FileSet, event_prefix: str = ""
) -> list[LoadOutcome]:
    """Load ``files`` in order. Invalid files are skipped, but read and write errors are raised."""
    outcomes = []
    for _, outcome in _stage_and_commit(
        warehouse, files, partial(_stage, warehouse, files), event_prefix
    ):
        if outcome.error and not isinstance(outcome.error, LoadError):
            raise outcome.error
        outcomes.append(outcome)
    return outcomes


def load_file(
    warehouse: Warehouse, path: str, spec: TableSpec, multiline: bool = False
) -> int:
    """Load one file and return the number of rows read. Raises ``LoadError`` if it is missing or invalid."""
    inbox = FolderInbox(warehouse.spark, {spec: path}, multiline)
    return load_or_raise(warehouse, FileSet(inbox, spec, inbox.files()))


def load_or_raise(
    warehouse: Warehouse, file_set: FileSet, event_prefix: str = ""
) -> int:
    """Load a single-file ``FileSet`` and return the number of rows read."""
    (outcome,) = load_files(warehouse, file_set, event_prefix)
    if outcome.error:
        raise LoadError(f"{file_set.files[0].label}: {outcome.error}")
    return outcome.rows


def load_folder(
    warehouse: Warehouse, folder: str, multiline: bool = False
) -> list[LoadStep]:
    """Load one delivery from ``<folder>/<table name>.csv``."""
    paths = {spec: f"{folder}/{spec.name}.csv" for spec in DETAIL_TABLES}
    (steps,) = run_deliveries(warehouse, FolderInbox(warehouse.spark, paths, multiline))
    return steps


def load_deliveries(warehouse: Warehouse, inbox: Inbox) -> int:
    """Load all deliveries in the inbox and return the number that failed."""
    return sum(
        step.status == "failed"
        for steps in run_deliveries(warehouse, inbox)
        for step in steps
    )


def run_deliveries(warehouse: Warehouse, inbox: Inbox) -> Iterator[list[LoadStep]]:
    """Load deliveries in batches, in ascending order, and yield the load steps of each batch.

    A delivery loads the six detail tables in a fixed order and stops at the first file that is missing, invalid,
    or cannot be read or written. Tables already loaded are not rolled back, and the next delivery still runs.
    """
    table_names = {spec.name for spec in DETAIL_TABLES}
    by_delivery = groupby(inbox.files(), lambda file: file.delivery_no)
    deliveries = (
        (delivery_no, [file for file in files if file.table_name in table_names])
        for delivery_no, files in by_delivery
    )
    for batch in batched(
        deliveries, max(delimited.FILES_AT_ONCE // len(table_names), 1)
    ):
        yield _run_delivery_batch(warehouse, inbox, dict(batch))


def _run_delivery_batch(
    warehouse: Warehouse,
    inbox: Inbox,
    deliveries: Mapping[int, Sequence[DeliveredFile]],
) -> list[LoadStep]:
    """Validate and stage the tables concurrently, then commit and log them strictly in order."""
    file_sets = [
        FileSet(inbox, spec, _expected_files(deliveries, spec))
        for spec in DETAIL_TABLES
    ]
    planned_sets = _plan_file_sets(warehouse, file_sets, deliveries)
    jobs = [partial(_stage, warehouse, files) for files in planned_sets]
    jobs += [warehouse.read(spec).count for spec in DETAIL_TABLES]

    steps, active_deliveries = [], set(deliveries)
    with in_background(warehouse.spark, *jobs) as futures:
        for files, planned, stage_future, count_future in zip(
            file_sets, planned_sets, futures, futures[len(file_sets) :]
        ):
            attempted = files.only(
                file for file in files.files if file.delivery_no in active_deliveries
            )
            if attempted.files == planned.files:
                outcomes = dict(
                    _stage_and_commit(warehouse, planned, stage_future.result)
                )
            else:
                # A table allows only one writer at a time, so wait for the stale staging job to finish first.
                stage_future.exception()
                outcomes = dict(
                    _stage_and_commit(
                        warehouse, attempted, partial(_stage, warehouse, attempted)
                    )
                )
            active_deliveries -= {
                file.delivery_no for file, outcome in outcomes.items() if outcome.error
            }
            steps += _build_load_steps(
                files.spec, deliveries, outcomes, count_future.result()
            )
    return sorted(steps, key=lambda step: step.delivery_no)


def _expected_files(
    deliveries: Mapping[int, Sequence[DeliveredFile]], spec: TableSpec
) -> Iterator[DeliveredFile]:
    """Yield each delivery's file for a table, or a placeholder if it is missing."""
    for delivery_no, files in deliveries.items():
        placeholder = DeliveredFile(
            delivery_no,
            0,
            spec.name,
            f"{spec.name} of delivery {delivery_no}",
            fault=MISSING_FILE_ERROR,
        )
        yield from [file for file in files if file.table_name == spec.name] or [
            placeholder
        ]


def _plan_file_sets(
    warehouse: Warehouse, file_sets: Sequence[FileSet], deliveries: Collection[int]
) -> list[FileSet]:
    """Return the files that will be attempted for each table, assuming no write fails."""
    planned_sets, active_deliveries = [], set(deliveries)
    with in_background(
        warehouse.spark, *(files.judge for files in file_sets)
    ) as validation_futures:
        for files, future in zip(file_sets, validation_futures):
            planned_sets.append(
                files.only(
                    file
                    for file in files.files
                    if file.delivery_no in active_deliveries
                )
            )
            if future.exception():
                active_deliveries = set()
            else:
                active_deliveries -= {
                    file.delivery_no
                    for file, result in future.result().items()
                    if result.fault
                }
    return planned_sets


def _build_load_steps(
    spec: TableSpec,
    deliveries: Collection[int],
    outcomes: Mapping[DeliveredFile, LoadOutcome],
    table_rows: int,
) -> Iterator[LoadStep]:
    for delivery_no in deliveries:
        delivery_outcomes = [
            outcome
            for file, outcome in outcomes.items()
            if file.delivery_no == delivery_no
        ]
        loaded = [outcome for outcome in delivery_outcomes if not outcome.error]
        for outcome in loaded:
            table_rows = table_rows + outcome.new_keys if spec.keys else outcome.rows
        status = (
            "skipped"
            if not delivery_outcomes
            else "loaded" if len(loaded) == len(delivery_outcomes) else "failed"
        )
        yield LoadStep(
            delivery_no,
            spec.name,
            status,
            sum(outcome.rows for outcome in loaded),
            table_rows,
        )


def _stage_and_commit(
    warehouse: Warehouse,
    files: FileSet,
    stage_all: Callable[[], _StagedLoad],
    event_prefix: str = "",
) -> Iterator[tuple[DeliveredFile, LoadOutcome]]:
    """Stage and commit the files, logging start and end events and yielding an outcome for each."""

    def run_load(stage: Callable[[], _StagedLoad]) -> _StagedLoad:
        staged = stage()
        staged.commit()
        return staged

    @cache
    def try_batch_load() -> _StagedLoad | None:
        try:
            return run_load(stage_all)
        except Exception:
            if len(files.files) == 1:
                raise
            logger.exception(
                "could not load the files for %s together; loading them one by one",
                files.spec.name,
            )
            return None

    for file in files.files:
        try:
            with warehouse.log.step(files.spec, file.label, event_prefix) as step:
                committed = try_batch_load() or run_load(
                    partial(_stage, warehouse, files.only([file]))
                )
                if validation_error := committed.verdicts[file].fault:
                    raise LoadError(validation_error)
                step.rows = committed.verdicts[file].rows
            outcome = LoadOutcome(step.rows, committed.new_keys.get(file, 0))
        except Exception as error:
            outcome = LoadOutcome(error=error)
        yield file, outcome


def _stage(warehouse: Warehouse, files: FileSet) -> _StagedLoad:
    """Stage a new table version with the valid ``files`` applied."""
    return (
        _stage_upsert(warehouse, files)
        if files.spec.keys
        else _stage_replacement(warehouse, files)
    )


def _stage_replacement(warehouse: Warehouse, files: FileSet) -> _StagedLoad:
    """Stage a full overwrite from the last valid file, since each file would replace the previous one.

    If the set has just one file and it has not been validated yet, it is validated during the write.
    """
    single_unvalidated = len(files.files) == 1 and files.unjudged()
    results = {} if single_unvalidated else files.judge()
    if not (latest := single_unvalidated or files.good[-1:]):
        return _StagedLoad(results, {})
    rows = empty_table(warehouse.spark, files.spec).unionByName(
        files.marked_lines(latest), allowMissingColumns=True
    )
    version = warehouse.table(files.spec).stage(
        rows, keep="NOT is_header", **FileSet.TALLY
    )
    results |= {latest[0]: files.verdict(latest[0], version.metrics)}
    return (
        _StagedLoad(results, {})
        if results[latest[0]].fault
        else _StagedLoad(results, {}, version.commit)
    )


def _stage_upsert(warehouse: Warehouse, files: FileSet) -> _StagedLoad:
    spec = files.spec
    table = warehouse.table(files.spec)
    results = files.judge()
    valid_files = files.good
    if not valid_files:
        return _StagedLoad(results, {})
    existing = table.read()
    if spec.partition:
        affected_partitions = sorted(
            {day for file in valid_files for day in results[file].partitions}
        )
        existing = existing.filter(
            is_in(spec.partition, map(date_literal, affected_partitions))
        )
    insert_metrics = {
        f"inserts_{i}": f"count_if(inserted_by = {files.batch_of[file]})"
        for i, file in enumerate(valid_files)
    }
    merged = upsert(existing, files.lines(valid_files), spec.keys, spec.value_columns)
    version = table.stage(merged, whole=not spec.partition, **insert_metrics)
    return _StagedLoad(
        results,
        {
            file: version.metrics[name]
            for file, name in zip(valid_files, insert_metrics)
        },
        version.commit,
    )
