"""A bank's ledger warehouse on Spark: file ingestion, daily marts, the monthly trial balance and data quality checks."""

import sys

from pyspark import cloudpickle

from saldo.periods import Period
from saldo.sources.warehouse import Warehouse

__all__ = ["Period", "Warehouse"]
__version__ = "0.2.0"

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
