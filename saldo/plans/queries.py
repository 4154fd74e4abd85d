"""Multi-stage pipelines exposed as queries, each run in a scratch warehouse over ``data_dir``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from saldo.defaults import MONTH, QUARTER, RUN_DATES, YEAR_END
from saldo.functions.dates import date_array, date_literal
from saldo.marts.turnover import AccountMatch
from saldo.periods import Period
from saldo.plans.closing import close_months, control_totals
from saldo.plans.corrections import restate_corrections
from saldo.plans.end_to_end import run_warehouse
from saldo.plans.updates import update_marts
from saldo.schema import REPORT
from saldo.session import checkpoint
from saldo.sources.delimited import landed_deliveries
from saldo.sources.warehouse import Warehouse


def month_close(
    spark: SparkSession, data_dir: str, *, period: Period = MONTH
) -> DataFrame:
    """Close a month and return control totals for each partition of the three marts."""
    warehouse = Warehouse.scratch(spark, data_dir)
    close_months(warehouse, period)
    return control_totals(warehouse, period)


def quarter_trial_balances(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Close consecutive months, carrying balances forward between them, and return all their reports."""
    warehouse = Warehouse.scratch(spark, data_dir)
    close_months(warehouse, period)
    return warehouse.read(REPORT)


def trial_balance_valid_on(
    spark: SparkSession, data_dir: str, *, period: Period = MONTH
) -> DataFrame:
    """Close a month with foreign-currency accounts converted daily, to show the correct report figures."""
    warehouse = Warehouse.scratch(spark, data_dir)
    close_months(warehouse, period, match=AccountMatch.VALID_ON)
    return warehouse.read(REPORT)


def files_to_report(
    spark: SparkSession, data_dir: str, *, period: Period = MONTH
) -> DataFrame:
    """Run the full pipeline, from the landed files to the exported and re-imported trial balance."""
    warehouse = Warehouse.scratch(spark, data_dir)
    run_warehouse(
        warehouse, landed_deliveries(warehouse), period, f"{warehouse.root}/exports"
    )
    return warehouse.read(REPORT)


def incremental_mart_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update one warehouse on each scheduled run date and return the control totals after each run.

    Frozen partitions are never rewritten, so the totals computed when they were frozen are reused for later runs.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    totals_dfs = []
    open_from = MONTH.first
    for i, run_date in enumerate(RUN_DATES):
        update_marts(warehouse, run_date, opening_day=YEAR_END)
        run_period = Period(open_from, Period.day(run_date).day_before)
        open_from = run_date.replace(day=1)
        run_totals_df = control_totals(warehouse, run_period)
        if totals_dfs:
            # The balances for the day before the period were already totalled when that partition was frozen.
            run_totals_df = run_totals_df.filter(run_period.covers("slice_date"))
        dates_expr = f"IF(slice_date < {date_literal(open_from)}, {date_array(RUN_DATES[i:])}, {date_array([run_date])})"
        totals_dfs.append(
            checkpoint(
                run_totals_df.selectExpr(f"explode({dates_expr}) AS run_date", "*")
            )
        )
    return reduce(DataFrame.union, totals_dfs)


def correction_restatement(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Close ``period``, apply the landed corrections and return every report figure that changed."""
    warehouse = Warehouse.scratch(spark, data_dir)
    stored_sums = close_months(warehouse, period)
    return restate_corrections(
        warehouse, landed_deliveries(warehouse), period, stored_sums=stored_sums
    )
