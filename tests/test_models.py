"""Test the models for accuracy on held-out data, reproducibility and data leakage."""

import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np

from saldo import Period
from saldo.definitions import build_definition_sql
from saldo.functions.accounts import ASSET, LIABILITY
from saldo.models import account_type, anomalies, forecast, queries, segments
from saldo.schema import ACCOUNTS, POSTINGS, RATES
from saldo.sources.tables import local_table
from tests.helpers import (
    account,
    assert_same_rows,
    at,
    make_df,
    jan,
    posting,
    read_table,
    collect_rows,
    run_sql,
)


def build_daily_series(data_dir):
    daily_totals = run_sql(
        data_dir,
        f"""SELECT ledger_account, on_date, sum(debet_amount_rub)
            FROM ({build_definition_sql("turnover_valid_on")}) JOIN ({build_definition_sql("newest_accounts")}) USING (account_rk)
            WHERE ledger_account IS NOT NULL GROUP BY ALL""",
    )
    series = defaultdict(dict)
    for ledger, day, amount in collect_rows(daily_totals):
        series[ledger][day] = amount
    return {
        ledger: amounts
        for ledger, amounts in series.items()
        if any(jan(1) <= day <= jan(59) for day in amounts)
    }


def test_forecast_covers_every_trained_series_and_day(spark, data_dir):
    rows = collect_rows(queries.turnover_forecast(spark, data_dir))
    series = build_daily_series(data_dir)
    expected = [
        (ledger, jan(day), amounts.get(jan(day), 0))
        for ledger, amounts in series.items()
        for day in range(60, 91)
    ]
    assert_same_rows((row[:3] for row in rows), expected)
    assert all(0 <= predicted < math.inf for *_, predicted in rows)


def test_forecast_outperforms_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    series = build_daily_series(data_dir)
    means = {
        ledger: sum(amounts.get(jan(day), 0) for day in range(1, 60)) / 59
        for ledger, amounts in series.items()
    }
    rows = collect_rows(queries.turnover_forecast(spark, data_dir))
    model_error = sum(
        abs(float(actual) - predicted) for _, _, actual, predicted in rows
    )
    assert model_error < 0.9 * float(
        sum(abs(actual - means[ledger]) for ledger, _, actual, _ in rows)
    )


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    weekday_amounts = [100, 100, 100, 100, 200, 0, 0]
    history = [
        ("40101", jan(day), Decimal(weekday_amounts[jan(day).weekday()]))
        for day in range(1, 29)
    ]
    future_outlier = ("40101", jan(30), Decimal(10**9))
    series_df = local_table(
        spark,
        [*history, future_outlier],
        "ledger_account string, on_date date, actual_rub decimal(33,8)",
    )
    forecast_df = forecast.forecast(
        series_df, Period(jan(1), jan(28)), Period(jan(29), jan(35))
    )
    assert_same_rows(
        forecast_df.select("on_date", "forecast_rub"),
        [(jan(29 + n), float(weekday_amounts[n])) for n in range(7)],
    )


def test_segment_features_match_reference_sql(spark, data_dir):
    expected = run_sql(
        data_dir,
        f"""SELECT account_rk, count(*) FILTER (side = 'debit'), count(*) FILTER (side = 'credit'),
                   count(DISTINCT oper_date), avg(abs(amount))
            FROM ({build_definition_sql("posting_legs")})
            WHERE oper_date IS NOT NULL AND account_rk IS NOT NULL AND amount IS NOT NULL GROUP BY ALL""",
    )
    assert_same_rows(
        queries.account_segments(spark, data_dir).drop("segment"), expected
    )


def test_segments_have_low_inertia_and_are_independent_of_row_order(spark, sample_dir):
    rows = collect_rows(queries.account_segments(spark, sample_dir))
    features, labels = np.log1p([row[1:5] for row in rows]), np.array(
        [row[5] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(8))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(8)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), labels].sum()
        <= 0.25 * (features**2).sum()
    )

    reordered_df = make_df(
        spark, POSTINGS, read_table(sample_dir, POSTINGS)[::-1], partitions=7
    )
    reordered_result = segments.segment_accounts(reordered_df)
    assert_same_rows(reordered_result.accounts, rows)
    assert reordered_result.centres.count() == 8


def test_fewer_distinct_accounts_than_segments(spark):
    result = segments.segment_accounts(
        make_df(spark, POSTINGS, [posting(1, 1, 2, 5), posting(1, 3, 4, 5)])
    )
    assert_same_rows(
        result.accounts.select("account_rk", "segment"),
        [(1, 1), (2, 0), (3, 1), (4, 0)],
    )


def test_account_train_test_split_matches_reference_sql(spark, data_dir):
    expected = run_sql(
        data_dir,
        f"""SELECT account_rk, legs, CASE WHEN char_type IN ('{ASSET}', '{LIABILITY}') THEN char_type END AS known,
                   CASE WHEN known IS NULL THEN 'unknown' WHEN account_rk % 5 = 0 THEN 'test' ELSE 'train' END
            FROM (SELECT account_rk, count(*) AS legs FROM ({build_definition_sql("posting_legs")}) GROUP BY ALL)
            LEFT JOIN ({build_definition_sql("newest_accounts")}) USING (account_rk)
            WHERE account_rk IS NOT NULL AND legs >= 5""",
    )
    rows = collect_rows(queries.account_type_model(spark, data_dir))
    assert_same_rows((row[:4] for row in rows), expected)
    assert all(0 <= p_asset <= 1 for *_, p_asset in rows)


def test_account_type_model_outperforms_baseline_on_test_set(spark, data_root):
    predictions_df = queries.account_type_model(spark, str(data_root / "sf0.1"))
    rows = collect_rows(predictions_df)
    asset_prior = np.mean(
        [label == ASSET for _, _, label, split, _ in rows if split == "train"]
    )
    y_true, y_prob = np.array(
        [(label == ASSET, p) for _, _, label, split, p in rows if split == "test"]
    ).T
    brier_scores = float(((y_true - y_prob) ** 2).mean()), float(
        ((y_true - asset_prior) ** 2).mean()
    )
    assert brier_scores[0] <= 0.92 * brier_scores[1]
    assert_same_rows(
        account_type.evaluate_on_test_set(predictions_df),
        [(len(y_true), *brier_scores)],
    )


def test_held_out_labels_do_not_leak_into_account_type_model(spark, messy_dir):
    postings_df = make_df(spark, POSTINGS, read_table(messy_dir, POSTINGS))
    versions = read_table(messy_dir, ACCOUNTS)
    relabelled_versions = [
        (*row[:4], ASSET, *row[5:]) if row[2] % 5 == 0 else row for row in versions
    ]
    original_df, relabelled_df = (
        account_type.suggest_types(postings_df, make_df(spark, ACCOUNTS, rows)).select(
            "account_rk", "p_asset"
        )
        for rows in (versions, relabelled_versions)
    )
    assert_same_rows(original_df, relabelled_df)


def test_every_posting_gets_a_finite_score(spark, data_dir):
    scored_table = queries.posting_anomaly_scores(spark, data_dir).toArrow()
    assert_same_rows(
        scored_table.select(list(POSTINGS.columns)), read_table(data_dir, POSTINGS)
    )
    assert all(0 <= score < math.inf for score in scored_table["score"].to_pylist())


def test_injected_anomalies_score_highest(spark):
    rng = random.Random(5)
    normal_postings = [
        posting(
            day,
            key,
            key + 100,
            rng.randint(900, 1100) * key,
            received=at(day, rng.randint(500, 700)),
        )
        for key in range(1, 6)
        for day in range(1, 80)
    ]
    injected_anomalies = {
        "amount": posting(10, 1, 101, 5_000_000, received=at(10, 600)),
        "timing": posting(11, 2, 102, 2000, received=at(11, 90)),
        "counterparty": posting(12, 3, 104, 3500, received=at(12, 600)),
    }
    postings_df = make_df(
        spark, POSTINGS, [*normal_postings, *injected_anomalies.values()]
    )
    scored_df = anomalies.anomaly_scores(
        postings_df, make_df(spark, ACCOUNTS, [account(1)]), make_df(spark, RATES, [])
    )
    top_df = (
        scored_df.orderBy("score", ascending=False)
        .limit(3)
        .select("main_reason", *POSTINGS.columns)
    )
    assert_same_rows(
        top_df, [(reason, *row) for reason, row in injected_anomalies.items()]
    )


def test_profiles_are_not_shuffled_with_the_postings(spark, messy_dir, request, capsys):
    expected = collect_rows(queries.posting_anomaly_scores(spark, messy_dir))
    request.getfixturevalue("small_tasks")
    scored_df = queries.posting_anomaly_scores(spark, messy_dir)
    scored_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    assert_same_rows(scored_df, expected)
