"""Queries for approximate statistics over the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from saldo.sources.warehouse import Warehouse
