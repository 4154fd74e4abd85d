"""Validate the stored marts against their stored inputs and against the source system's balances."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from saldo.functions.accounts import balance_change
from saldo.functions.columns import is_in, first_matching_label, named_columns
from saldo.functions.dates import date_literal
from saldo.functions.money import coalesce_zero, total
from saldo.marts.balances import explode_by_day
from saldo.marts.jobs import account_counter
from saldo.marts.opening import opening_balances
from saldo.marts.trial_balance import trial_balances
from saldo.marts.turnover import daily_turnover
from saldo.operators.ordered import over
from saldo.operators.portions import task_count
from saldo.operators.versions import ACCOUNT, in_force_spans
from saldo.periods import Period
from saldo.schema import BALANCES, REPORT, TURNOVER, TableSpec
from saldo.session import shuffle_partitions, run_concurrently
from saldo.sources.tables import local_table
from saldo.sources.warehouse import Warehouse

_AUDIT_DDL = (
    "table_name string, slice_date date, stored_rows bigint, wrong_rows bigint, missing_rows bigint, "
    "needs_rerun boolean"
)

# The audit uses three rows per account and day: the stored balance, the turnover and the account version.
_ROWS_PER_ACCOUNT_DAY = 3


def audit_marts(warehouse: Warehouse, month: Period) -> DataFrame:
    """Compare each partition of a closed month with the result recomputed from its currently stored direct inputs.

    Rows are compared on all columns, and duplicates are counted. A partition is flagged ``needs_rerun`` if it has
    unexpected or missing rows, or if an upstream partition is flagged. The day before the month is compared with its
    snapshot, unless it closes an earlier month and is covered by that month's audit. The marts are not modified.
    """
    if month != Period.month_of(month.first):
        raise ValueError(f"{month} is not a month")
    accounts = warehouse.accounts
    rates = warehouse.rates
    days = month.days()
    balance_mart = warehouse.mart(BALANCES)
    turnover = warehouse.mart(TURNOVER).read(days)
    if balance_mart.filled([Period.day(month.day_before).day_before]):
        opening_df = balance_mart.read([month.day_before])
    else:
        opening_df = opening_balances(
            warehouse.snapshots, accounts, rates, month.day_before
        )
    balances = _union_stored_and_expected(
        BALANCES, balance_mart.read([month.day_before, *days]), opening_df
    )
    estimated_rows = (
        _ROWS_PER_ACCOUNT_DAY * account_counter(warehouse, month)() * month.length
    )
    # At the session's shuffle partition count, Spark would drop the shuffle for an empty month and merge all tasks.
    num_partitions = max(
        task_count(warehouse.spark, estimated_rows),
        shuffle_partitions(warehouse.spark) + 1,
    )
    report_df = trial_balances(
        accounts,
        warehouse.chart,
        balance_mart.read([month.day_before, month.last]),
        turnover,
        month,
    )

    comparison_dfs = {
        TURNOVER: _union_stored_and_expected(
            TURNOVER,
            turnover,
            daily_turnover(warehouse.postings, accounts, rates, month),
        ),
        BALANCES: _with_expected_balances(
            balances, turnover, accounts, month, num_partitions
        ),
        REPORT: _union_stored_and_expected(
            REPORT, warehouse.mart(REPORT).read([month.first]), report_df
        ),
    }
    jobs = (partial(_compare, spec, df) for spec, df in comparison_dfs.items())
    counts = dict(zip(comparison_dfs, run_concurrently(warehouse.spark, *jobs)))
    audit_rows = []

    def audit_partition(spec: TableSpec, day: date, *stale_inputs: bool) -> bool:
        stored, unexpected, missing = counts[spec][day]
        audit_rows.append(
            (
                spec.name,
                day,
                stored,
                unexpected,
                missing,
                any([unexpected, missing, *stale_inputs]),
            )
        )
        return audit_rows[-1][-1]

    is_stale = audit_partition(BALANCES, month.day_before)
    for day in days:
        is_stale = audit_partition(
            BALANCES, day, is_stale, audit_partition(TURNOVER, day)
        )
    # The report's other inputs are all upstream of the closing balances, so this flag covers them too.
    audit_partition(REPORT, month.first, is_stale)
    return local_table(warehouse.spark, audit_rows, _AUDIT_DDL)


def reconcile_month_ends(
    computed: DataFrame, reported: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Return each account's computed and reported balances at ``month_ends``, their difference and a ``status``.

    ``new_difference`` is the part of the difference that arose in that month: the full amount at the first month end,
    then the change since the previous month end, or null if the previous difference is unavailable.
    """
    is_month_end = is_in("on_date", map(date_literal, month_ends))
    computed_df, reported_df = (
        df.filter(is_month_end).selectExpr(
            *BALANCES.keys, f"balance_out AS {side}_balance", f"true AS is_{side}"
        )
        for side, df in (("computed", computed), ("reported", reported))
    )
    window = over(["account_rk"], ["on_date"])
    previous_difference = f"""CASE
        WHEN on_date = {date_literal(min(month_ends))} THEN 0
        WHEN lag(on_date) {window} = last_day(add_months(on_date, -1)) THEN lag(gap) {window} END"""
    status = first_matching_label(
        not_computed="is_computed IS NULL",
        not_reported="is_reported IS NULL",
        null_balance="reported_balance IS NULL",
        matched="gap = 0",
        different="true",
    )
    joined_df = computed_df.join(reported_df, list(BALANCES.keys), "full").selectExpr(
        "*", "computed_balance - reported_balance AS gap"
    )
    return joined_df.select(
        *BALANCES.keys,
        "computed_balance",
        "reported_balance",
        *named_columns(
            difference=total("gap"),
            new_difference=total(f"gap - {previous_difference}"),
            status=status,
        ),
    )


def _union_stored_and_expected(
    spec: TableSpec, stored: DataFrame, expected: DataFrame
) -> DataFrame:
    """Union a mart's stored and expected rows, with an ``is_stored`` flag to distinguish them."""
    return stored.selectExpr(*spec.columns, "true AS is_stored").union(
        expected.selectExpr(*spec.columns, "false")
    )


def _with_expected_balances(
    balances: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    period: Period,
    num_partitions: int,
) -> DataFrame:
    """Append the expected rows for each day of ``period`` to the flagged ``balances``.

    Each day is rolled forward from the previous day's stored balances, so an error shows only on the day it arose.
    Repartitioning by account lets the roll-forward and the later comparison share one scan and shuffle of the balances.
    """
    intervals_df = in_force_spans(accounts, ACCOUNT, period, {"char_type": "char_type"})
    versions_df = intervals_df.withColumnsRenamed(
        {"valid_from": "from_date", "valid_to": "to_date"}
    )
    next_day = "date_add(on_date, 1)"
    previous_df = balances.select(
        "*", *named_columns(from_date=next_day, to_date=next_day)
    ).drop("on_date")

    def build_net_debit(suffix: str) -> str:
        return f"{coalesce_zero(f'debet_amount{suffix}')} - {coalesce_zero(f'credit_amount{suffix}')} AS net_debit{suffix}"

    movement_expr = f"struct({build_net_debit('')}, {build_net_debit('_rub')})"
    movements_df = turnover.filter("account_rk IS NOT NULL").select(
        "account_rk",
        *named_columns(from_date="on_date", to_date="on_date", flow=movement_expr),
    )
    inputs_df = previous_df.unionByName(
        movements_df, allowMissingColumns=True
    ).selectExpr("*", "false AS is_rolled")
    combined_df = inputs_df.unionByName(
        versions_df.selectExpr("*", "true AS is_rolled"), allowMissingColumns=True
    )
    daily_df = explode_by_day(combined_df.repartition(num_partitions, "account_rk"))

    # A correct mart has at most one balance and one movement per account and valid day. Duplicates are cross-joined.
    window = over(
        BALANCES.keys,
        ["INT(is_rolled)"],
        "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    balance_expr = "IF(is_stored AND account_rk IS NOT NULL, struct(balance_out, balance_out_rub), NULL)"
    array_cols = named_columns(
        balances=f"collect_list({balance_expr}) {window}",
        flows=f"collect_list(flow) {window}",
    )
    paired_df = (
        daily_df.select("*", *array_cols)
        .filter("flow IS NULL")
        .selectExpr("*", "explode_outer(balances) AS previous")
        .selectExpr("*", "explode_outer(flows) AS moved")
    )

    def roll_forward(suffix: str) -> str:
        change = balance_change("char_type", f"coalesce(moved.net_debit{suffix}, 0)")
        expected = coalesce_zero(
            f"{coalesce_zero(f'previous.balance_out{suffix}')} + {change}"
        )
        return f"IF(is_rolled, {expected}, balance_out{suffix}) AS balance_out{suffix}"

    return paired_df.selectExpr(
        "IF(is_rolled, on_date, date_sub(on_date, 1)) AS on_date",
        "account_rk",
        roll_forward(""),
        roll_forward("_rub"),
        "is_stored IS TRUE AS is_stored",
    )


def _compare(spec: TableSpec, both: DataFrame) -> dict[date, Sequence[int]]:
    """Return the stored, unexpected and missing row counts for each partition of a mart."""
    row_counts_df = both.groupBy(*spec.columns).agg(
        *named_columns(found="count_if(is_stored)", wanted="count_if(NOT is_stored)")
    )
    diff_exprs = {
        "wrong": "sum(greatest(found - wanted, 0))",
        "missing": "sum(greatest(wanted - found, 0))",
    }
    partition_counts_df = row_counts_df.groupBy(spec.partition).agg(
        *named_columns(stored="sum(found)", **diff_exprs)
    )
    return defaultdict(
        lambda: (0, 0, 0),
        {day: counts for day, *counts in partition_counts_df.collect()},
    )
