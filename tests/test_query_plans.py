"""Test the physical plan properties that determine the cost of the core queries at scale."""

import re

import pytest

from saldo import Period, Warehouse
from saldo.catalog import discover_queries
from saldo.defaults import MONTH, QUARTER
from saldo.marts import jobs
from saldo.marts.computed import ComputedMarts
from saldo.marts.turnover import AccountMatch, daily_turnover
from saldo.reports import journal, queries
from tests import small_bank
from tests.helpers import jan

NON_SCALABLE_PLAN_PATTERN = "CartesianProduct|NestedLoop|SinglePartition|Python"


@pytest.fixture
def tables(spark, sample_dir):
    return Warehouse(spark, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def find_posting_scans(plan):
    return [
        node
        for node in plan.split("\n\n")
        if "ReadSchema" in node and "debet_account_rk" in node
    ]


@pytest.mark.parametrize("match", AccountMatch)
def test_turnover_scans_postings_once_with_predicate_pushdown_and_column_pruning(
    tables, plan_of, match
):
    plan = plan_of(
        daily_turnover(tables.postings, tables.accounts, tables.rates, MONTH, match)
    )
    (scan,) = find_posting_scans(plan)
    assert "LessThanOrEqual(oper_date,2018-01-31)" in scan
    assert "received_at" not in scan
    assert "partial_sum" in plan
    assert not re.search(NON_SCALABLE_PLAN_PATTERN, plan)


def test_shuffle_count_is_independent_of_period_length(tables, plan_of):
    month_plan, quarter_plan = (
        plan_of(ComputedMarts(tables, period).report) for period in (MONTH, QUARTER)
    )
    assert month_plan.count("Exchange") == quarter_plan.count("Exchange")
    assert not re.search(NON_SCALABLE_PLAN_PATTERN, quarter_plan)


def test_balance_roll_forward_prunes_mart_partitions(warehouse):
    small_bank.write_tables(warehouse.root)
    jobs.fill_turnover(warehouse, MONTH)
    jobs.fill_balances(warehouse, MONTH)
    input_files = " ".join(
        jobs.roll_forward_balances(warehouse, Period.day(jan(3))).inputFiles()
    )
    scanned_partitions = set(
        re.findall(r"dm_account_(\w+)_f/on_date=([\d-]+)", input_files)
    )
    assert scanned_partitions == {("balance", "2018-01-02"), ("turnover", "2018-01-03")}


def test_large_dimensions_use_salted_join_instead_of_broadcast(
    tables, plan_of, as_if_huge
):
    postings_df = tables.postings.filter(MONTH.covers("oper_date"))
    plan = plan_of(journal.journal(postings_df, tables.accounts, tables.rates))
    assert len(find_posting_scans(plan)) == 1
    assert "salt" in plan
    assert not re.search(f"Broadcast|{NON_SCALABLE_PLAN_PATTERN}", plan)


def test_top_accounts_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "10, Partial" in plan_of(queries.top_accounts_by_turnover(spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("account_turnover_sheet", 1),
        ("trial_balance_check", 1),
        ("top_accounts_by_turnover", 2),
        ("ledger_correspondence", 2),
        ("monetary_unit_sample", 2),
    ],
)
def test_postings_are_scanned_once_after_at_most_one_pass_for_dates_and_hot_keys(
    spark, sample_dir, name, scans
):
    list_executions = spark._jsparkSession.sharedState().statusStore().executionsList
    wait_for_listener_bus = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    spark.range(1).collect()
    wait_for_listener_bus()
    baseline_execution_id = list_executions().last().executionId()

    discover_queries()[name](spark, sample_dir).collect()
    wait_for_listener_bus()
    executions_desc = list_executions().reverseIterator()
    scan_count = 0
    while (execution := executions_desc.next()).executionId() > baseline_execution_id:
        plan = execution.physicalPlanDescription()
        scan_node_ids = [
            node.split()[0]
            for node in plan.split("\n\n")
            if re.search("Location: .*/ft_posting_f", node)
        ]
        executed_plan = plan.split("\n\n")[0].partition("== Initial Plan ==")[0]
        scan_count += sum(map(executed_plan.count, scan_node_ids))
    assert scan_count == scans
