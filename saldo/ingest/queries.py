"""Load jobs exposed as queries. Each loads the landed files in ``data_dir`` into a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo import schema
from saldo.ingest import loader, previews
from saldo.session import gathered
from saldo.sources.delimited import landed_deliveries
from saldo.sources.tables import local_table
from saldo.sources.warehouse import Warehouse


def load_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered balance files into the snapshot table, atomically per file."""
    return _read_loaded_table(Warehouse.scratch(spark, data_dir), schema.SNAPSHOTS)


def load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the postings with the latest valid extract, keeping the existing rows if there is none."""
    return _read_loaded_table(Warehouse.scratch(spark, data_dir), schema.POSTINGS)


def load_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered Windows-1251 currency files into the currency dimension."""
    return _read_loaded_table(Warehouse.scratch(spark, data_dir), schema.CURRENCIES)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered account versions. A new version never closes an older one."""
    return _read_loaded_table(Warehouse.scratch(spark, data_dir), schema.ACCOUNTS)


def load_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered exchange rate versions."""
    return _read_loaded_table(Warehouse.scratch(spark, data_dir), schema.RATES)


def load_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered versions of the chart of accounts."""
    return _read_loaded_table(Warehouse.scratch(spark, data_dir), schema.CHART)


def clear_and_reload_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the snapshot table and reload it from the delivered files."""
    warehouse = Warehouse.scratch(spark, data_dir)
    warehouse.clear(schema.SNAPSHOTS.name)
    return _read_loaded_table(warehouse, schema.SNAPSHOTS)


def load_detail_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery, stopping each at its first failure, and return the load status per table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    runs = loader.run_deliveries(warehouse, landed_deliveries(warehouse))
    return gathered(
        spark,
        (local_table(spark, steps, loader.LOAD_STEP_DDL) for steps in runs),
        loader.LOAD_STEP_DDL,
    )


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery and return the audit log, including the newly appended events."""
    warehouse = Warehouse.scratch(spark, data_dir)
    loader.load_deliveries(warehouse, landed_deliveries(warehouse))
    return warehouse.log.read()


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every delivered line that causes its file to fail, with the rejection reason."""
    warehouse = Warehouse.scratch(spark, data_dir)
    rejects_df = previews.rejected_lines(landed_deliveries(warehouse))
    return warehouse.publish("rejected_lines", rejects_df, layer="quarantine")


def load_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what each valid file would insert, update or leave unchanged in the keyed tables."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return previews.count_changes(warehouse, landed_deliveries(warehouse))


def posting_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two latest valid posting extracts to find the dates the marts must recompute."""
    return previews.diff_latest_extracts(
        landed_deliveries(Warehouse.scratch(spark, data_dir))
    )


def _read_loaded_table(warehouse: Warehouse, spec: schema.TableSpec) -> DataFrame:
    loader.load_table(warehouse, landed_deliveries(warehouse), spec)
    return warehouse.read(spec).select(*spec.file_columns)
