"""Partitioned and versioned Parquet tables. Both assume a single writer per table.

Marts can always be recomputed, so they are plain partitioned folders. Batch jobs overwrite their daily partitions,
and streams upsert individual rows.
Loaded tables hold data that exists nowhere else, so they are versioned and never overwritten.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import takewhile
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saldo.functions.columns import is_in, sql_list, named_columns, quoted
from saldo.operators.portions import task_count
from saldo.schema import TableSpec
from saldo.session import COMPRESSION
from saldo.sources import files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMMITTED = "_COMMITTED"
_CHANGED = "_changed-"

# Number of incremental writes after which the affected partitions are compacted.
COMPACT_AFTER = 32


def local_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, with exact size statistics for the optimiser."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    null_exprs = {
        name: f"CAST(NULL AS {data_type})" for name, data_type in spec.columns.items()
    }
    return spark.range(1).select(*named_columns(**null_exprs)).where("false")


def _partition_name(value: object) -> str:
    return _NULL_PARTITION if value is None else str(value)


def _partition_name_expr(spec: TableSpec) -> str:
    return f"coalesce(CAST({spec.partition} AS string), '{_NULL_PARTITION}')"


def _partition_folders(
    spark: SparkSession, spec: TableSpec, folder: str
) -> dict[str, str]:
    prefix = f"{spec.partition}="
    names = [
        name for name in files.list_names(spark, folder) if name.startswith(prefix)
    ]
    return {name.removeprefix(prefix): f"{folder}/{name}" for name in names}


def _read(
    spark: SparkSession, spec: TableSpec, base: str, folders: Sequence[str]
) -> DataFrame:
    if not folders:
        return empty_table(spark, spec)
    return (
        spark.read.schema(spec.ddl)
        .option("basePath", base)
        .parquet(*folders)
        .selectExpr(*spec.columns)
    )


def _repartition_for_write(
    rows: DataFrame, spec: TableSpec, row_count: int = 0
) -> DataFrame:
    """Repartition so that small partitions get one file and large ones are split, by bytes or a known ``row_count``."""
    if (num_tasks := task_count(rows.sparkSession, row_count)) > 1:
        return rows.repartitionByRange(
            num_tasks, *dict.fromkeys([spec.partition, *spec.keys])
        )
    return rows.hint("rebalance", spec.partition) if spec.partition else rows


def _write(
    rows: DataFrame,
    spec: TableSpec,
    folder: str,
    mode: str,
    keep: str = "true",
    **metrics: str,
) -> dict[str, Any]:
    """Write the rows matching ``keep``. Return the row count (``rows``) and ``metrics``, observed before filtering."""
    observation = Observation()
    output_df = (
        rows.observe(observation, *named_columns(rows="count(*)", **metrics))
        .where(keep)
        .selectExpr(*spec.columns)
    )
    output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        folder, mode, spec.partition, COMPRESSION
    )
    return observation.get


class PartitionedTable:
    """A partitioned Parquet table. Missing partitions fall back to the optional ``base`` table.

    Whole partitions are replaced with dynamic partition overwrite, which commits only when the job succeeds, so a
    failed run leaves the table unchanged. Upserts are merge-on-read: rows are appended with a higher ``revision``,
    and a marker file tells readers of the partition to keep only the latest revision of each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        base: PartitionedTable | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self.base = base

    def partitions(self, values: Iterable[object] | None = None) -> dict[str, str]:
        """Map the table's own partition names to their folders, optionally limited to the given ``values``."""
        folders = _partition_folders(self.spark, self.spec, self.path)
        if values is None:
            return folders
        return {
            name: folders[name]
            for name in map(_partition_name, values)
            if name in folders
        }

    def partition_names(self) -> set[str]:
        """Return the names of all readable partitions, including empty and inherited ones."""
        return self.partitions().keys() | (
            self.base.partition_names() if self.base else set()
        )

    def filled(self, partitions: Iterable[object]) -> set:
        """Return the values of the non-empty partitions among ``partitions``."""
        existing = self.partition_names() & set(map(_partition_name, partitions))
        value_rows = (
            self.read(existing).select(self.spec.partition).distinct().collect()
            if existing
            else ()
        )
        return {value for (value,) in value_rows}

    def read(
        self, partitions: Iterable[object] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all), optionally filtered by a semi join with ``keys``."""
        requested = (
            self.partition_names()
            if partitions is None
            else set(map(_partition_name, partitions))
        )
        folders = self.partitions(sorted(requested))
        revisions = self._revisions(folders)

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if keys is None
                else rows.join(keys, keys.columns, "left_semi").select(*rows.columns)
            )

        dfs = [
            filter_by_keys(
                _read(
                    self.spark,
                    self.spec,
                    self.path,
                    [folders[name] for name in folders if name not in revisions],
                )
            )
        ]
        if revisions:
            reader = self.spark.read.schema(
                f"{self.spec.ddl}, revision int, removed boolean"
            )
            dfs.append(
                self._latest(
                    filter_by_keys(
                        reader.option("basePath", self.path).parquet(
                            *map(folders.get, revisions)
                        )
                    )
                )
            )
        if self.base and (
            inherited := requested & self.base.partition_names() - folders.keys()
        ):
            dfs.append(self.base.read(inherited, keys))
        return reduce(DataFrame.unionByName, dfs)

    def replace(
        self,
        rows: DataFrame,
        partitions: Sequence[object] | None = None,
        *,
        gather: bool = True,
        **metrics: str,
    ) -> dict[str, Any]:
        """Overwrite the given partitions (default: the whole table) with ``rows``.

        Partitions that receive no rows are truncated explicitly, since dynamic overwrite would leave them
        unchanged. Returns the row count as ``rows``, along with the requested ``metrics``.

        With ``gather=False`` the shuffle is skipped, and each task writes a file for every partition that it holds.
        """
        existing = self.partition_names()
        if partitions is not None:
            existing &= set(map(_partition_name, partitions))
        if existing:
            metrics["filled"] = f"collect_set({_partition_name_expr(self.spec)})"
        output_df = (
            rows
            if not gather or (partitions and len(partitions) == 1)
            else _repartition_for_write(rows, self.spec)
        )
        write_metrics = _write(output_df, self.spec, self.path, "overwrite", **metrics)
        for name in existing - set(write_metrics.get("filled", ())):
            self.put(empty_table(self.spark, self.spec), name)
        return write_metrics

    def upsert(self, changes: DataFrame) -> None:
        """Upsert ``changes`` by key and delete the rows flagged ``removed``, writing only the changed rows.

        If a key is both upserted and deleted, the upsert takes precedence. The operation is idempotent.
        ``changes`` is evaluated several times, so it should be materialised.
        """
        partition_expr = _partition_name_expr(self.spec)
        row_counts = dict(
            changes.groupBy(*named_columns(name=partition_expr)).count().collect()
        )
        existing = self.partitions(row_counts)
        prior_revisions = self._revisions(existing)
        revision = 1 + max(map(max, prior_revisions.values()), default=0)
        for folder in existing.values():
            files.create_text(self.spark, folder, f"{_CHANGED}{revision}", "")

        partition_exists = is_in(partition_expr, map(quoted, existing))
        removed_expr = "removed" if "removed" in changes.columns else "false"
        revised_df = changes.where(f"{partition_exists} OR NOT {removed_expr}").select(
            *self.spec.columns,
            *named_columns(
                revision=f"IF({partition_exists}, {revision}, NULL)",
                removed=removed_expr,
            ),
        )
        output_df = _repartition_for_write(
            revised_df, self.spec, sum(row_counts.values())
        )
        output_df.write.parquet(self.path, "append", self.spec.partition, COMPRESSION)
        self.compact(
            name
            for name in existing
            if len(prior_revisions.get(name, ())) + 1 >= COMPACT_AFTER
        )

    def compact(self, partitions: Iterable[object] | None = None) -> None:
        """Rewrite partitions with unmerged revisions, so that any Parquet reader sees one row per key."""
        if changed_partitions := list(self._revisions(self.partitions(partitions))):
            self.replace(self.read(changed_partitions), changed_partitions)

    def put(self, rows: DataFrame, partition: object) -> None:
        """Overwrite a single partition without a shuffle. ``rows`` does not need the partition column."""
        columns = [name for name in self.spec.columns if name != self.spec.partition]
        folder = f"{self.path}/{self.spec.partition}={_partition_name(partition)}"
        rows.selectExpr(*columns).write.mode("overwrite").parquet(folder)

    def clear(self) -> None:
        self.replace(empty_table(self.spark, self.spec))

    def _revisions(self, names: Collection[str]) -> dict[str, list[int]]:
        """Return the unmerged revision numbers of the named partitions, omitting those that have none."""
        revisions = defaultdict(list)
        pattern = f"{self.path}/{self.spec.partition}={{{','.join(names)}}}/{_CHANGED}*"
        for marker in files.glob_paths(self.spark, pattern) if names else ():
            folder, _, revision = marker.rpartition(f"/{_CHANGED}")
            revisions[folder.rpartition("=")[2]].append(int(revision))
        return dict(revisions)

    def _latest(self, rows: DataFrame) -> DataFrame:
        key_columns = sql_list(dict.fromkeys([self.spec.partition, *self.spec.keys]))
        # Use a window min: filtering on a rank would make Spark also sort each input split before the shuffle.
        with_age = rows.selectExpr(
            "*", "struct(-coalesce(revision, 0) AS revision, removed) AS age"
        )
        with_least_age = with_age.selectExpr(
            "*", f"min(age) OVER (PARTITION BY {key_columns}) AS least_age"
        )
        return with_least_age.where("age = least_age AND removed IS NOT TRUE").select(
            *self.spec.columns
        )


def _version_kind(version: str) -> str:
    """Parse a version's kind from its path: ``whole`` table, ``partial``/``merged`` partitions or ``appended`` rows."""
    return version.rpartition("=")[2].split("-")[1]


class StagedVersion(NamedTuple):
    """A written version that becomes visible on ``commit()``, with the metrics observed during the write."""

    commit: Callable[[], None]
    metrics: dict[str, Any]


class VersionedTable:
    """A table that stores each write in a new numbered version folder.

    A version is visible only once its commit marker exists, so writes are atomic even if interrupted, and can
    read from the table they replace. Until a full version is written, ``initial`` supplies the base data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        initial: Callable[[], DataFrame],
    ) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._initial = initial

    def read(self) -> DataFrame:
        """Read the latest full version with all later partition overwrites and appends applied."""
        full_version, deltas = self._live_versions()
        overwritten, folders = set(), []
        for version in deltas:
            partitions = _partition_folders(self.spark, self.spec, version)
            folders += [
                folder for name, folder in partitions.items() if name not in overwritten
            ]
            if _version_kind(version) != "appended":
                overwritten |= partitions.keys()
        base_df = (
            _read(self.spark, self.spec, full_version, [full_version])
            if full_version
            else self._initial()
        )
        if overwritten:
            base_df = base_df.where(
                f"NOT {is_in(_partition_name_expr(self.spec), map(quoted, sorted(overwritten)))}"
            )
        return (
            base_df.unionByName(_read(self.spark, self.spec, self.path, folders))
            if folders
            else base_df
        )

    def stage(
        self, rows: DataFrame, whole: bool = True, keep: str = "true", **metrics: str
    ) -> StagedVersion:
        """Stage the rows matching ``keep`` as a version that replaces the ``whole`` table, or only their partitions."""
        return self._stage(rows, "whole" if whole else "partial", keep, **metrics)

    def append(self, rows: DataFrame, idempotency_key: str) -> None:
        """Append ``rows`` to a partitioned table, unless ``idempotency_key`` has already been committed."""
        suffix = f"appended-{idempotency_key}"
        if any(
            self._is_committed(folder)
            for folder in self._versions()
            if folder.endswith(suffix)
        ):
            return
        self._stage(rows, suffix).commit()
        uncompacted = [
            version
            for version in self._live_versions()[1]
            if _version_kind(version) == "appended"
        ]
        if len(uncompacted) >= COMPACT_AFTER:
            affected = {
                name
                for version in uncompacted
                for name in _partition_folders(self.spark, self.spec, version)
            }
            self._stage(
                self.read().where(
                    is_in(_partition_name_expr(self.spec), map(quoted, affected))
                ),
                "merged",
            ).commit()

    def appended(self) -> DataFrame:
        """Return the rows appended since the table was last replaced."""
        deltas = takewhile(
            lambda version: _version_kind(version) != "whole",
            self._committed_newest_first(),
        )
        return _read(
            self.spark,
            self.spec,
            self.path,
            [version for version in deltas if _version_kind(version) == "appended"],
        )

    def replace(self, rows: DataFrame) -> int:
        """Replace the whole table with ``rows`` and return the row count."""
        version = self.stage(rows)
        version.commit()
        return version.metrics["rows"]

    def clear(self) -> None:
        self.replace(empty_table(self.spark, self.spec))

    def newest_version(self) -> str | None:
        return next(self._committed_newest_first(), None)

    def generation(self) -> str:
        """Return an identifier that changes when the table is replaced or cleared, but not on incremental writes."""
        full_version, _ = self._live_versions()
        return full_version.rpartition("=")[2] if full_version else ""

    def _stage(
        self, rows: DataFrame, suffix: str, keep: str = "true", **metrics: str
    ) -> StagedVersion:
        folder = self._next_version(suffix)
        write_metrics = _write(
            _repartition_for_write(rows, self.spec),
            self.spec,
            folder,
            "errorifexists",
            keep,
            **metrics,
        )
        return StagedVersion(
            partial(files.create_text, self.spark, folder, _COMMITTED, ""),
            write_metrics,
        )

    def _live_versions(self) -> tuple[str | None, list[str]]:
        """Return the latest full version and the deltas after it, newest first, excluding compacted appends."""
        deltas, compacted = [], False
        for version in reversed(self._versions()):
            kind = _version_kind(version)
            if (compacted and kind == "appended") or not self._is_committed(version):
                continue
            if kind == "whole":
                return version, deltas
            deltas.append(version)
            compacted |= kind == "merged"
        return None, deltas

    def _is_committed(self, version: str) -> bool:
        return files.exists(self.spark, f"{version}/{_COMMITTED}")

    def _committed_newest_first(self) -> Iterator[str]:
        return filter(self._is_committed, reversed(self._versions()))

    def _versions(self) -> list[str]:
        names = files.list_names(self.spark, self.path)
        return [f"{self.path}/{name}" for name in names if name.startswith("version=")]

    def _next_version(self, suffix: str) -> str:
        version_numbers = [
            int(folder.rpartition("=")[2].partition("-")[0])
            for folder in self._versions()
        ]
        return f"{self.path}/version={max(version_numbers, default=0) + 1:08d}-{suffix}"
