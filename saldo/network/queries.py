"""Graph analysis queries over the postings in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.defaults import MONTH
from saldo.network import components, rank, tracing
from saldo.periods import Period
from saldo.sources.warehouse import Warehouse


def account_flow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components to find those that transact only with each other."""
    return components.find_account_components(
        Warehouse.scratch(spark, data_dir).postings
    )


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's centrality in the posting graph using PageRank."""
    return rank.flow_rank(Warehouse.scratch(spark, data_dir).postings)


def funds_trace(
    spark: SparkSession, data_dir: str, *, period: Period = MONTH
) -> DataFrame:
    """Find the accounts reachable from the period's largest transfer, with their earliest arrival dates."""
    postings = Warehouse.scratch(spark, data_dir).postings
    return tracing.trace_funds(postings, tracing.largest_transfer(postings, period))
