"""Journal entry audit tests, exposed as queries over the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.forensics import clearing, patterns, sampling
from saldo.schema import CLEARING_POSTINGS, SETTLEMENT_LEDGERS
from saldo.sources.warehouse import Warehouse


def turnover_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which an account's debit turnover is far above its trailing four-week average."""
    return patterns.find_debit_spikes(Warehouse.scratch(spark, data_dir).postings)


def reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match postings one-to-one with reversals posted within a week."""
    return patterns.find_reversals(Warehouse.scratch(spark, data_dir).postings)


def circular_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day, same-amount cycles through three accounts, which inflate turnover with no net transfer."""
    return patterns.find_three_party_cycles(Warehouse.scratch(spark, data_dir).postings)


def split_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the settlement accounts: match each debit with credits that sum to it within three days."""
    warehouse = Warehouse.scratch(spark, data_dir)
    # Safe to collect: ledger numbers have five digits, which bounds the list size.
    ledgers = [
        number
        for (number,) in warehouse.read(SETTLEMENT_LEDGERS)
        .select("ledger_account")
        .collect()
    ]
    return clearing.clear_open_items(
        warehouse.read(CLEARING_POSTINGS), warehouse.accounts, ledger_accounts=ledgers
    )


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic audit sample of postings, with probability proportional to rouble value."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return sampling.monetary_unit_sample(
        warehouse.postings, warehouse.accounts, warehouse.rates
    )
