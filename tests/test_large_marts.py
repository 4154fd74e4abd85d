"""Test task size, shuffle size and decimal precision for marts too large for the session's shuffle partitions."""

import random
from decimal import Decimal

import pytest
from saldo.defaults import MONTH
from saldo.functions.money import MONEY
from saldo.marts.balances import balance_spans, daily_balances
from saldo.marts.trial_balance import monthly_figures
from saldo.marts.turnover import daily_turnover
from saldo.operators.portions import repartition_packed_amounts
from saldo.plans.updates import update_marts
from saldo.schema import ACCOUNTS, BALANCES, POSTINGS, TURNOVER
from saldo.sources.tables import empty_table, local_table
from tests.helpers import account, assert_same_rows, jan, posting, write_table


def collect_with_shuffle_bytes(df):
    def sum_shuffle_bytes(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    return df.collect(), sum_shuffle_bytes(
        df._jdf.queryExecution().executedPlan().executedPlan()
    )


@pytest.fixture
def turnover(spark):
    """One day of turnover for 20,000 rouble accounts."""
    rng = random.Random(1)
    amounts = [Decimal(rng.randrange(10**6)) / 100 for _ in range(20_000)]
    rows = [
        (jan(2), key, Decimal(0), Decimal(0), amount, amount)
        for key, amount in enumerate(amounts)
    ]
    return local_table(spark, rows, TURNOVER.ddl).coalesce(1)


def test_update_task_count_scales_with_account_count(
    warehouse, as_if_huge, small_tasks
):
    keys = range(1, 2401)
    write_table(warehouse.root, ACCOUNTS, [account(key) for key in keys])
    write_table(warehouse.root, POSTINGS, [posting(1, key, 0, 5) for key in keys])
    update_marts(warehouse, jan(2), opening_day=jan(0))
    rows_per_file_df = (
        warehouse.read(TURNOVER)
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    assert max(count for _, count in rows_per_file_df.collect()) < 2 * small_tasks
    debits = [(jan(1), key, 0, 0, 5, 5) for key in keys]
    assert_same_rows(
        warehouse.read(TURNOVER), [(jan(1), 0, 12_000, 12_000, 0, 0), *debits]
    )
    assert_same_rows(warehouse.read(BALANCES), [(jan(1), key, 5, 5) for key in keys])


def test_packing_reduces_shuffle_bytes_for_large_rollforward(
    spark, turnover, small_tasks
):
    accounts_df = local_table(spark, [account(7)], ACCOUNTS.ddl)
    opening_df = empty_table(spark, BALANCES)
    (expected, unpacked_bytes), (actual, packed_bytes) = (
        collect_with_shuffle_bytes(
            daily_balances(
                balance_spans(opening_df, turnover, accounts_df, MONTH, size)
            )
        )
        for size in (0, 8 * small_tasks)
    )
    assert_same_rows(actual, expected)
    assert packed_bytes < 0.8 * unpacked_bytes


def test_packing_reduces_shuffle_bytes_for_large_report(spark, turnover, small_tasks):
    (expected, unpacked_bytes), (actual, packed_bytes) = (
        collect_with_shuffle_bytes(
            monthly_figures(empty_table(spark, BALANCES), turnover, MONTH, size)
        )
        for size in (0, 8 * small_tasks)
    )
    assert_same_rows(actual, expected)
    assert packed_bytes < 0.8 * unpacked_bytes


def test_repartition_packed_amounts_preserves_precision(spark, small_tasks):
    amount_strings = [
        "0",
        "0.00000001",
        "0.00499999",
        "0.005",
        "0.995",
        "12.34",
        "999999999999999.99999999",
    ]
    rows = list(
        enumerate(
            [
                None,
                *(sign * Decimal(text) for text in amount_strings for sign in (1, -1)),
            ]
        )
    )
    input_df = local_table(spark, rows, f"key bigint, amount {MONEY}")
    repartitioned_df = repartition_packed_amounts(
        input_df, ["key"], 2 * small_tasks, ["amount"]
    )
    assert repartitioned_df.dtypes == input_df.dtypes
    assert_same_rows(repartitioned_df, rows)
