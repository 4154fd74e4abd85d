"""Test the generic operators against brute-force results and check how they handle data skew."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest

from saldo import Period
from saldo.operators import ordered, skew, versions
from saldo.schema import ACCOUNTS
from saldo.sources.tables import local_table
from tests.helpers import account, assert_same_rows, make_df, jan, collect_rows


@pytest.fixture
def skewed(spark, as_if_huge):
    """Return a skewed DataFrame and its sorted values by key.

    Key 1 holds a third of the rows, all identical, and the null key holds another third.
    """
    rng = random.Random(4)
    rows = [(1, 5)] * 2000 + [(None, rng.randint(0, 500)) for _ in range(2000)]
    rows += [(rng.randint(2, 400), rng.randint(0, 9)) for _ in range(2000)]
    df = local_table(spark, rows, "key bigint, value bigint").repartition(8)
    groups = groupby(
        sorted(rows, key=lambda row: (row[0] or 0, row[1])), key=lambda row: row[0]
    )
    return df, {key: [value for _, value in group_rows] for key, group_rows in groups}


def get_max_key_count_per_partition(df):
    return max(
        Counter(collect_rows(df.selectExpr("spark_partition_id()", "key"))).values()
    )


def test_detects_hot_keys(skewed):
    df, _ = skewed
    hot_keys = skew.find_hot_keys(df, ["key"])
    assert_same_rows(
        df.filter(hot_keys.contains(["key"])).select("key").distinct(), [(1,), (None,)]
    )
    assert not skew.find_hot_keys(df.filter("key > 1"), ["key"])
    assert not skew.find_hot_keys(df.filter("key < 0"), ["key"])


def test_salted_join_distributes_duplicate_rows_and_preserves_results(spark, skewed):
    df, values_by_key = skewed
    lookup_df = local_table(
        spark,
        [(None, -1), *((key, key * 10) for key in range(300))],
        "key bigint, found bigint",
    )
    joined_df = skew.broadcast_or_salted_join(df, lookup_df, 301, ["key"], equal="<=>")
    lookup = {None: -1} | {key: key * 10 for key in range(300)}
    assert_same_rows(
        joined_df,
        [
            (key, value, lookup.get(key))
            for key, values in values_by_key.items()
            for value in values
        ],
    )
    assert get_max_key_count_per_partition(joined_df) <= 1000


def test_running_totals_span_partition_boundaries_for_hot_keys(skewed):
    df, values_by_key = skewed
    totals_df = ordered.running_totals(
        df, ["key"], ["value"], skew.find_hot_keys(df, ["key"]), n="1", total="value"
    )
    expected = [
        (key, value, n, total)
        for key, values in values_by_key.items()
        for n, (value, total) in enumerate(zip(values, accumulate(values)), start=1)
    ]
    assert_same_rows(totals_df, expected)
    assert get_max_key_count_per_partition(totals_df.filter("n > 0")) <= 1000


def test_lag_and_lead_span_partition_boundaries_for_hot_keys(skewed):
    df, values_by_key = skewed
    lag_lead_df = ordered.with_neighbours(
        df, ["key"], ["value"], skew.find_hot_keys(df, ["key"])
    )
    expected = [
        (key, *row)
        for key, values in values_by_key.items()
        for row in zip([None, *values], values, [*values[1:], None])
    ]
    assert_same_rows(
        lag_lead_df.selectExpr(
            "key", "previous.value AS before", "value", "next.value AS after"
        ),
        expected,
    )


@pytest.mark.parametrize("block_days", [1, 8, 256])
def test_point_in_time_join_selects_latest_valid_version(spark, block_days):
    rng = random.Random(block_days)
    history = [
        account(
            key,
            start,
            rng.choice([None, start - 1, start, start + 2, start + 9, start + 30]),
            currency=start,
        )
        for key in range(60)
        for start in rng.sample(range(-10, 45), rng.randint(1, 15))
    ]
    days = Period(jan(1), jan(40)).days()
    facts = [(key, day) for key in (*range(61), None) for day in (*days, None)]

    def get_effective_version_start(key, day):
        valid_starts = (
            row[5]
            for row in history
            if day and row[2] == key and row[0] <= day <= (row[1] or day)
        )
        return max(valid_starts, default=None)

    joined_df = versions.join_in_force(
        local_table(spark, facts, "account_rk bigint, day date"),
        make_df(spark, ACCOUNTS, history),
        versions.Dimension(
            "account_rk", "data_actual_date", "data_actual_end_date", block_days
        ),
        {"started": "currency_rk"},
        day="day",
        days=days,
    )
    assert_same_rows(
        joined_df,
        [(key, day, get_effective_version_start(key, day)) for key, day in facts],
    )
