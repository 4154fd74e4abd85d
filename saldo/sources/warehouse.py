"""Access to the warehouse tables and audit log stored under a root folder."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from saldo import schema
from saldo.schema import TableSpec
from saldo.session import scratch_folder
from saldo.sources import files
from saldo.sources.audit import AuditLog
from saldo.sources.tables import PartitionedTable, VersionedTable, empty_table

logger = logging.getLogger(__name__)


class Warehouse:
    """A collection of tables, each stored at ``<root>/<layer>/<name>``.

    A table that has not been written yet reads from ``<root>/<name>.parquet`` if that exists, so external
    exports are used in place. Otherwise it falls back to the read-only ``base`` warehouse, or is empty if
    there is none. Marts start empty unless ``shares_marts`` is set, in which case partitions that have not
    been written here are read from the base warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Warehouse | None = None,
        shares_marts: bool = False,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.base = base
        self.shares_marts = shares_marts
        audit_spec = schema.AUDIT_EVENTS
        self.log = AuditLog(
            spark, self.path(audit_spec), partial(self._initial, audit_spec)
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, data_dir: str, shares_marts: bool = False
    ) -> Warehouse:
        """Create a warehouse in the shared scratch folder, with the tables in ``data_dir`` as its base."""
        if not files.exists(spark, str(data_dir)):
            raise FileNotFoundError(data_dir)
        return cls(spark, scratch_folder(spark), cls(spark, data_dir), shares_marts)

    def sharing_marts(self) -> Warehouse:
        """Return a view of this warehouse that reads missing mart partitions from its base."""
        return Warehouse(self.spark, self.root, self.base, shares_marts=True)

    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.layer}/{spec.name}"

    def table(self, spec: TableSpec) -> VersionedTable:
        """Return a loaded table, whose writes are versioned and atomic."""
        return VersionedTable(
            self.spark, self.path(spec), spec, partial(self._initial, spec)
        )

    def mart(self, spec: TableSpec) -> PartitionedTable:
        """Return a derived table, which is overwritten by partition."""
        base = self.base.mart(spec) if self.base and self.shares_marts else None
        return PartitionedTable(self.spark, self.path(spec), spec, base)

    def read(self, spec: TableSpec) -> DataFrame:
        return (self.log if spec is schema.AUDIT_EVENTS else self._stored(spec)).read()

    def clear(self, table_name: str) -> None:
        """Truncate a table. It remains readable and keeps its schema."""
        spec = schema.spec_named(table_name)
        with self.log.step(spec, "clear", prefix="CLEAR_"):
            self._stored(spec).clear()

    def publish(self, name: str, df: DataFrame, layer: str = "dm") -> DataFrame:
        """Write a job's result to the table ``name`` and return the stored data."""
        table = self.table(TableSpec(layer, name, dict(df.dtypes)))
        table.replace(df)
        return table.read()

    def published(self, name: str, layer: str = "dm") -> DataFrame:
        """Read the latest result published as ``name``, such as findings in the ``dq`` layer."""
        folder = self.table(TableSpec(layer, name, {})).newest_version()
        if folder is None:
            raise FileNotFoundError(f"nothing is published as {layer}/{name}")
        return self.spark.read.parquet(folder)

    def report_findings(
        self, name: str, compute_findings: Callable[[], DataFrame], affects: TableSpec
    ) -> None:
        """Store data-quality findings as ``dq/<name>`` and, if there are any, log a WARNING.

        Findings are a side output, so errors in computing or storing them are logged without failing the job.
        """
        try:
            findings = compute_findings()
            finding_count = self.table(
                TableSpec("dq", name, dict(findings.dtypes))
            ).replace(findings)
        except Exception as error:
            logger.exception("could not store dq/%s", name)
            self.log.record(
                affects, "WARNING", details=f"could not store dq/{name}: {error}"
            )
            return
        if finding_count:
            self.log.record(affects, "WARNING", finding_count, f"see dq/{name}")

    @property
    def postings(self) -> DataFrame:
        """The latest loaded extract, plus any rows that the ingest stream has appended since."""
        return self.read(schema.POSTINGS)

    @property
    def snapshots(self) -> DataFrame:
        return self.read(schema.SNAPSHOTS)

    @property
    def accounts(self) -> DataFrame:
        return self.read(schema.ACCOUNTS)

    @property
    def currencies(self) -> DataFrame:
        return self.read(schema.CURRENCIES)

    @property
    def rates(self) -> DataFrame:
        return self.read(schema.RATES)

    @property
    def chart(self) -> DataFrame:
        return self.read(schema.CHART)

    def _stored(self, spec: TableSpec) -> PartitionedTable | VersionedTable:
        return self.mart(spec) if spec in schema.MARTS else self.table(spec)

    def _initial(self, spec: TableSpec) -> DataFrame:
        export_path = f"{self.root}/{spec.name}.parquet"
        if files.exists(self.spark, export_path):
            return (
                self.spark.read.schema(spec.ddl)
                .parquet(export_path)
                .selectExpr(*spec.columns)
            )
        return self.base.read(spec) if self.base else empty_table(self.spark, spec)
