"""Tests for open-item clearing and audit sampling. Multiple results can be valid, so the tests check invariants."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import chain, combinations, combinations_with_replacement

import pytest

from saldo.forensics import clearing, patterns, queries, sampling, sums
from saldo.schema import ACCOUNTS, POSTINGS, RATES
from saldo.sources.tables import local_table
from tests.helpers import (
    account,
    assert_same_rows,
    run_reference_query,
    make_df,
    jan,
    posting,
    collect_rows,
)


def get_clearing_items_for_account_1(
    spark, postings, account_versions=(account(1),), **options
):
    items_df = clearing.clear_open_items(
        make_df(spark, POSTINGS, postings),
        make_df(spark, ACCOUNTS, account_versions),
        **options,
    )
    return items_df.filter("account_rk = 1").selectExpr(
        "side", "CAST(amount AS int)", "rule"
    )


def test_each_clearing_rule_matches_its_payment_pattern(spark):
    postings = [
        *(posting(1, 1, 10, 500), posting(3, 11, 1, 500)),
        *(
            posting(10, 1, 10, 1000),
            posting(10, 12, 1, 300),
            posting(11, 13, 1, 77),
            posting(13, 12, 1, 700),
        ),
        *(
            posting(22, 1, 10, 90),
            posting(20, 14, 1, 20),
            posting(21, 15, 1, 30),
            posting(21, 16, 1, 40),
        ),
        *(posting(40, 1, 10, 65), posting(44, 11, 1, 65)),
    ]
    expected = [("debit", 500, "single"), ("credit", 500, "single")]
    expected += [
        ("debit", 1000, "payer"),
        ("credit", 300, "payer"),
        ("credit", 700, "payer"),
        ("credit", 77, None),
    ]
    expected += [
        ("debit", 90, "sweep"),
        *(("credit", amount, "sweep") for amount in (20, 30, 40)),
    ]
    expected += [("debit", 65, None), ("credit", 65, None)]
    assert_same_rows(get_clearing_items_for_account_1(spark, postings), expected)


def test_amounts_in_different_currencies_do_not_clear(spark):
    account_versions = [account(1, end=1), account(1, start=2, currency=2)]
    items_df = get_clearing_items_for_account_1(
        spark,
        [posting(1, 1, 10, 5), posting(2, 10, 1, 5)],
        account_versions,
        within_days=1,
    )
    assert_same_rows(items_df, [("debit", 5, None), ("credit", 5, None)])


def test_clearing_filters_by_ledger_account(spark):
    postings_df = make_df(spark, POSTINGS, [posting(1, 1, 2, 5), posting(1, 2, 1, 5)])
    accounts_df = make_df(spark, ACCOUNTS, [account(1, ledger="30110"), account(2)])
    items_df = clearing.clear_open_items(
        postings_df, accounts_df, within_days=0, ledger_accounts=[30110]
    )
    assert_same_rows(items_df.select("account_rk", "status"), [(1, "cleared")] * 2)


def test_sweep_matches_credits_remaining_after_single_match(spark):
    credits = [
        posting(5, payer, 1, amount)
        for payer, amount in enumerate((100, 200, 300, 400, 55), 20)
    ]
    items_df = get_clearing_items_for_account_1(
        spark, [posting(5, 1, 10, 1000), posting(5, 1, 10, 55), *credits]
    )
    assert_same_rows(items_df.select("rule"), [("single",)] * 2 + [("sweep",)] * 5)


def test_matches_split_payments_among_unrelated_credits_on_hot_account(
    spark, as_if_huge
):
    # Split amounts are multiples of 10. Noise amounts end in 1, so no pair or triple with noise can match a debit.
    rng, postings, expected = random.Random(1), [], []
    for amounts in [
        [rng.randrange(10, 10**9, 10) for _ in range(2 + n % 2)] for n in range(20)
    ] + [[70, 70, 10]] * 3:
        day, rule = rng.randint(8, 12), "pair" if len(amounts) == 2 else "triple"
        postings += [
            posting(day + rng.randint(-3, 3), rng.randrange(10, 10**9), 1, amount)
            for amount in amounts
        ]
        postings.append(posting(day, 1, 2, sum(amounts)))
        expected += [("debit", rule), *[("credit", rule)] * len(amounts)]
    postings[-12:] = [(jan(10), *row[1:]) for row in postings[-12:]]
    noise = [
        posting(
            rng.randint(5, 15), rng.randrange(10, 99), 1, rng.randrange(1, 10**9, 10)
        )
        for _ in range(300)
    ]
    input_dfs = make_df(spark, POSTINGS, postings + noise), make_df(
        spark, ACCOUNTS, [account(1, ledger="30110")]
    )
    items_df = clearing.clear_open_items(*input_dfs, ledger_accounts=[30110])
    assert_same_rows(
        items_df.select("side", "rule"), expected + [("credit", None)] * len(noise)
    )


def test_clearing_reprocesses_only_changed_accounts(spark, monkeypatch):
    searched_accounts = []
    original_runs = clearing.Runs

    def runs_spy(df, *args):
        searched_accounts.append(
            {key for (key,) in collect_rows(df.select("account_rk"))}
        )
        return original_runs(df, *args)

    monkeypatch.setattr(clearing, "Runs", runs_spy)
    single = [posting(1, 1, None, 5), posting(1, None, 1, 5), posting(1, None, 1, 6)]
    pair = [
        posting(1, 2, None, 7),
        *(posting(1, None, 2, amount) for amount in (3, 4, 20)),
    ]
    items_df = clearing.clear_open_items(
        make_df(spark, POSTINGS, single + pair), make_df(spark, ACCOUNTS, [])
    )
    assert_same_rows(
        items_df.select("rule"), [("single",)] * 2 + [("pair",)] * 3 + [(None,)] * 2
    )
    assert searched_accounts == [{1, 2}, {1}, {2}]


def test_matches_are_unchanged_when_account_exceeds_task_size(spark, request):
    postings = [
        posting(5, 2, None, 3),
        posting(5, None, 2, 3),
        *(posting(5, 1, None, amount) for amount in (9, 12, 12)),
    ]
    postings += [
        posting(5, None, 1, amount)
        for amount in (2, 3, 4, 4, 5, 6, 7, *range(1000, 1100))
    ]
    input_dfs = make_df(spark, POSTINGS, postings), make_df(spark, ACCOUNTS, [])
    expected = collect_rows(clearing.clear_open_items(*input_dfs))
    assert sum("cleared" in row for row in expected) >= 8
    request.getfixturevalue("small_tasks")
    assert_same_rows(clearing.clear_open_items(*input_dfs), expected)


def test_subset_sums_are_exact_across_tiles_and_beyond_64_bits(spark, monkeypatch):
    monkeypatch.setattr(sums, "TILE_PIECES", 4)
    monkeypatch.setattr(sums, "SUMS_AT_ONCE", 32)
    modulus = Decimal(2**64).scaleb(-8)
    targets = [*map(Decimal, (1, 7, 12, 30)), modulus + 9]
    candidates = [modulus + 2, *map(Decimal, range(1, 11))]
    ddl = "id int, dues array<struct<amount decimal(23,8)>>, pieces array<struct<amount decimal(23,8)>>"
    df = local_table(
        spark,
        [
            (
                1,
                *(
                    [{"amount": amount} for amount in amounts]
                    for amounts in (targets, candidates)
                ),
            )
        ],
        ddl,
    )
    actual = collect_rows(
        sums.find_subset_sums(df, ["id"]).selectExpr(
            "due.amount AS due", "pieces.amount"
        )
    )
    subsets = chain.from_iterable(
        combinations_with_replacement(sorted(candidates), size) for size in (2, 3)
    )
    expected = [(sum(subset), *subset) for subset in subsets if sum(subset) in targets]
    assert_same_rows([(target, *subset) for target, subset in actual], expected)


def test_matches_balance_and_no_clearable_items_remain(spark, data_dir):
    items = validate_matches(queries.split_payment_matching(spark, data_dir), data_dir)
    assert_nothing_left_to_clear([item for item in items if item["status"] == "open"])


def validate_matches(result_df, data_dir):
    table = result_df.toArrow()
    columns = ["account_rk", "oper_date", "side", "other_account_rk", "amount"]
    assert_same_rows(
        table.select(columns), run_reference_query(data_dir, "settlement_legs")
    )

    items = table.to_pylist()
    matches = defaultdict(list)
    for item in items:
        assert (item["status"] == "cleared") == (item["match_id"] is not None)
        if item["match_id"]:
            matches[item["match_id"]].append(item)
    assert any(len(match) > 2 for match in matches.values())
    for match in matches.values():
        (debit,), credits = (
            [item for item in match if item["side"] == side]
            for side in ("debit", "credit")
        )
        assert len(credits) == debit["credits"]
        assert sum(credit["amount"] for credit in credits) == debit["amount"]
        assert all(credit["account_rk"] == debit["account_rk"] for credit in credits)
        assert all(
            abs((credit["oper_date"] - debit["oper_date"]).days) <= 3
            for credit in credits
        )
    return items


def assert_nothing_left_to_clear(items):
    """Assert that no open debit equals the sum of a candidate bundle whose credits are all open."""
    grouped_items = defaultdict(list)
    for item in items:
        if item["oper_date"] and (item["amount"] or 0) > 0:
            grouped_items[
                item["side"], item["account_rk"], item["currency_rk"], item["oper_date"]
            ].append(item)
    for (side, *account_currency, day), debits in list(grouped_items.items()):
        if side == "debit":
            credits_by_day = [
                grouped_items["credit", *account_currency, day + timedelta(days=offset)]
                for offset in range(-3, 4)
            ]
            open_bundles = (
                bundle
                for bundle in enumerate_credit_bundles(credits_by_day)
                if all(credit["status"] == "open" for credit in bundle)
            )
            bundle_totals = {
                sum(credit["amount"] for credit in bundle) for bundle in open_bundles
            }
            assert not bundle_totals & {
                debit["amount"] for debit in debits if debit["status"] == "open"
            }


def enumerate_credit_bundles(credits_by_day):
    by_amount = defaultdict(list)
    for credit in chain.from_iterable(credits_by_day):
        by_amount[credit["amount"]].append(credit)
    for size in (2, 3):
        yield from combinations(
            [credit for group in by_amount.values() for credit in group[:size]], size
        )
    for start in range(len(credits_by_day)):
        window_credits, by_payer = [], defaultdict(list)
        for credits in credits_by_day[start:]:
            for credit in credits:
                window_credits.append(credit)
                by_payer[credit["other_account_rk"]].append(credit)
                yield [credit]
            yield from (
                payer_credits
                for payer, payer_credits in by_payer.items()
                if payer is not None
            )
            yield window_credits


def test_cycle_detection_avoids_quadratic_search_on_hub_with_equal_amounts(spark):
    spokes = range(1, 30_001)
    postings = [posting(1, key, 0, 5) for key in spokes] + [
        posting(1, 0, key, 5) for key in spokes
    ]
    cycles_df = patterns.find_three_party_cycles(
        make_df(spark, POSTINGS, [*postings, posting(1, 7, 9, 5)])
    )
    assert_same_rows(cycles_df, [(jan(1), 5, 0, 7, 9)])


def test_circular_flows_task_count_scales_with_transfer_count(
    spark, messy_dir, small_tasks
):
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup(), default=-1)
    assert_same_rows(
        queries.circular_flows(spark, messy_dir),
        run_reference_query(messy_dir, "circular_flows"),
    )
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in tracker.getJobIdsForGroup()
        if job_id > last_job_id
    ]
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) >= 1500 / small_tasks


def test_sample_matches_inclusion_probabilities(spark, data_dir):
    journal = run_reference_query(data_dir, "ledger_journal").to_pylist()
    population = Counter(
        (
            leg["oper_date"],
            leg["account_rk"],
            leg["other_account_rk"],
            leg["amount"],
            leg["amount_rub"],
        )
        for leg in journal
        if leg["side"] == "debit" and (leg["amount_rub"] or 0) > 0
    )
    total = sum(item[-1] for item in population.elements())
    probabilities = {item: min(float(500 * item[-1] / total), 1) for item in population}

    sample = collect_rows(queries.monetary_unit_sample(spark, data_dir))
    sample_counts = Counter(row[:-1] for row in sample)
    assert not sample_counts - population
    assert all(row[-1] == pytest.approx(probabilities[row[:-1]]) for row in sample)
    assert all(
        sample_counts[item] == count
        for item, count in population.items()
        if probabilities[item] == 1
    )

    expected, observed = Counter(), Counter()
    for item, count in population.items():
        for stratum in (
            ("all", item[0] and item[0].replace(day=1))
            if probabilities[item] < 1
            else ()
        ):
            expected[stratum] += count * probabilities[item]
            observed[stratum] += sample_counts[item]
    assert all(
        abs(observed[stratum] - mean) <= 5 * math.sqrt(mean) + 3
        for stratum, mean in expected.items()
    )


def test_sample_depends_on_the_seed_but_not_on_row_order(spark):
    rows = [posting(1 + key % 60, key, 0, 1 + key % 97) for key in range(2000)]
    empty_dfs = make_df(spark, ACCOUNTS, []), make_df(spark, RATES, [])

    def collect_sample(postings, num_partitions, seed):
        sample_df = sampling.monetary_unit_sample(
            make_df(spark, POSTINGS, postings, num_partitions), *empty_dfs, 50, seed
        )
        return sorted(collect_rows(sample_df))

    assert (
        collect_sample(rows, 2, seed=1)
        == collect_sample(rows[::-1], 5, seed=1)
        != collect_sample(rows, 2, seed=2)
    )
