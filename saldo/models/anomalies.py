"""Anomaly scores for postings, relative to the profiles of their debit and credit accounts.

Each account has one profile as payer and one as payee: the distribution of its log rouble amounts,
its posting arrival times, and its rate of one-off counterparties. The score component ("surprise") for
each is a negative log likelihood, so the three can be summed. Components use leave-one-out statistics,
so that an outlier cannot mask itself, and the profiles of low-activity accounts are smoothed towards
a bank-wide prior.

Profiles are wide, so they are never shuffled with the postings. Postings are partitioned by payer and then by payee;
each pass computes the profile over a window and keeps only the score components. Hot accounts are too large for a
window partition, so their profiles are joined from a small pre-aggregated table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row

from saldo.functions.columns import first_matching_label, sql_list, named_columns
from saldo.functions.dates import MICROS_PER_HOUR, time_slot, utc_date
from saldo.functions.money import roubles
from saldo.marts.legs import LegLookup
from saldo.models.training import double_literal
from saldo.operators.portions import repartition_by_rows
from saldo.operators.skew import HotKeys, broadcast_or_salted_join
from saldo.session import checkpoint, checkpoint_counted, run_concurrently

_SIDES = ("debet", "credit")
_PAIR = [f"{side}_account_rk" for side in _SIDES]
_AMOUNT_RUB = roubles("debet_amount", "debet_rate")

# Arrival time falls into one of six four-hour buckets of the booking day (UTC), or a seventh for any other day.
_TIMING_BUCKET_COUNT = 7
_TIME_OF_DAY_BUCKET = (
    f"CAST(pmod({time_slot('received_at', 4 * MICROS_PER_HOUR)}, 6) AS int)"
)
_TIMING_BUCKET = f"IF({utc_date('received_at')} = oper_date, {_TIME_OF_DAY_BUCKET}, 6)"

# The pseudo-count of bank-average postings used to smooth each profile, and the variance floor for log amounts.
_PRIOR_POSTINGS = 3
_MIN_VARIANCE = 0.01


def anomaly_scores(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return every posting with three score components, their sum as ``score``, and the largest as ``main_reason``.

    Each component is averaged over the two accounts. Unknown (null) accounts share one profile.
    """
    spark = postings.sparkSession
    pairs = postings.groupBy(*_PAIR).agg(*named_columns(one_off="count(*) = 1"))
    lookup, (one_offs, one_off_count) = run_concurrently(
        spark,
        lambda: LegLookup.prepare(postings),
        lambda: checkpoint_counted(pairs.filter("one_off")),
    )
    hot = lookup.hot_accounts
    enriched = lookup.with_account_and_rate(postings, accounts, rates, "debet_")
    enriched = checkpoint(enriched.select(*postings.columns, "debet_rate"))
    global_stats, hot_one_offs, *hot_profiles = run_concurrently(
        spark,
        _with_features(enriched).agg(*named_columns(**_profile_aggregates())).first,
        lambda: checkpoint_counted(one_offs.filter(_both_hot(hot))),
        *(
            partial(_hot_profiles, enriched, one_offs, account, hot)
            for account in _PAIR
        ),
    )
    scored = enriched
    component_exprs = _score_components("profile", global_stats, one_off_count)
    for side, (account, counterparty), hot_profile in zip(
        _SIDES, (_PAIR, _PAIR[::-1]), hot_profiles
    ):
        profiled = _with_profile(
            scored,
            global_stats.postings,
            account,
            counterparty,
            hot,
            hot_profile,
            hot_one_offs,
        )
        side_components = {
            f"{side}_{name}_surprise": expr for name, expr in component_exprs.items()
        }
        scored = profiled.select(*scored.columns, *named_columns(**side_components))

    components = {
        name: f"({' + '.join(f'{side}_{name}_surprise' for side in _SIDES)}) / 2"
        for name in component_exprs
    }
    max_component = f"greatest({sql_list(f'{name}_surprise' for name in components)})"
    # Round to four decimals to remove floating-point noise that depends on summation order.
    rounded_components = {
        f"{name}_surprise": f"rint({expr} * 1e4) / 1e4"
        for name, expr in components.items()
    }
    return scored.select(
        *postings.columns, *named_columns(amount_rub=_AMOUNT_RUB, **rounded_components)
    ).select(
        "*",
        *named_columns(
            score=" + ".join(f"{name}_surprise" for name in components),
            main_reason=first_matching_label(
                **{name: f"{name}_surprise = {max_component}" for name in components}
            ),
        ),
    )


def _with_features(postings: DataFrame) -> DataFrame:
    return postings.select(
        "*", *named_columns(size=f"log1p(abs({_AMOUNT_RUB}))", timing=_TIMING_BUCKET)
    )


def _profile_aggregates(window: str = "") -> dict[str, str]:
    """Return additive aggregates, so that one posting can be subtracted for leave-one-out statistics."""
    return {
        "postings": f"count(timing) {window}",
        "sized": f"count(size) {window}",
        "size_sum": f"coalesce(sum(size) {window}, 0)",
        "size_squares": f"coalesce(sum(size * size) {window}, 0)",
        "timings": f"array({sql_list(f'count_if(timing = {bucket}) {window}' for bucket in range(_TIMING_BUCKET_COUNT))})",
    }


def _profile_struct(window: str = "") -> str:
    aggregates = _profile_aggregates(window) | {
        "one_offs": f"count_if(one_off) {window}"
    }
    return (
        f"struct({sql_list(f'{expr} AS {name}' for name, expr in aggregates.items())})"
    )


def _both_hot(hot: HotKeys) -> str:
    return " AND ".join(hot.contains([account]) for account in _PAIR)


def _hot_profiles(
    postings: DataFrame, one_offs: DataFrame, account: str, hot: HotKeys
) -> tuple[DataFrame, int]:
    combined = _with_features(postings).unionByName(one_offs, allowMissingColumns=True)
    return checkpoint_counted(
        combined.filter(hot.contains([account]))
        .groupBy(account)
        .agg(*named_columns(hot_profile=_profile_struct()))
    )


def _with_profile(
    postings: DataFrame,
    row_count: int,
    account: str,
    counterparty: str,
    hot: HotKeys,
    hot_profiles: tuple[DataFrame, int],
    hot_one_offs: tuple[DataFrame, int],
) -> DataFrame:
    """Add the ``profile`` of each posting's ``account`` and flag whether it is the only posting with ``counterparty``.

    Hot accounts are salted by counterparty. A pair's postings span partitions only when both accounts are hot.
    """
    row_hash = f"hash(spark_partition_id(), {sql_list(postings.columns)})"
    salt = f"CASE WHEN {_both_hot(hot)} THEN {row_hash} WHEN {hot.contains([account])} THEN hash({counterparty}) END"
    partition_keys = [account, "piece"] if hot else [account]
    pair_window, account_window = (
        f"OVER (PARTITION BY {sql_list(keys)})"
        for keys in ([*partition_keys, counterparty], partition_keys)
    )
    partitioned = repartition_by_rows(
        postings.select("*", *named_columns(piece=salt)), partition_keys, row_count
    )
    flagged = broadcast_or_salted_join(
        partitioned.selectExpr("*", f"count(*) {pair_window} AS deals"),
        *hot_one_offs,
        _PAIR,
        equal="<=>",
    )
    flagged = flagged.selectExpr(
        *partitioned.columns, f"IF({_both_hot(hot)}, one_off, deals = 1) AS one_off"
    )
    profiled = _with_features(flagged).select(
        "*", *named_columns(own_profile=_profile_struct(account_window))
    )
    return broadcast_or_salted_join(
        profiled, *hot_profiles, [account], equal="<=>"
    ).selectExpr("*", "coalesce(hot_profile, own_profile) AS profile")


def _score_components(
    profile: str, global_stats: Row, one_off_count: int
) -> dict[str, str]:
    """Return SQL expressions for a posting's three score components under one account's ``profile``."""

    def smoothed_mean(leave_one_out_sum: str, count_field: str, prior_mean: str) -> str:
        smoothed_sum = (
            f"({profile}.{leave_one_out_sum} + {_PRIOR_POSTINGS} * {prior_mean})"
        )
        return f"({smoothed_sum} / ({profile}.{count_field} - 1 + {_PRIOR_POSTINGS}))"

    def mean_literal(total: float, count: int) -> str:
        return double_literal(total / max(count, 1))

    mean = smoothed_mean(
        "size_sum - size",
        "sized",
        mean_literal(global_stats.size_sum, global_stats.sized),
    )
    mean_square = smoothed_mean(
        "size_squares - size * size",
        "sized",
        mean_literal(global_stats.size_squares, global_stats.sized),
    )
    timing_prior = f"array({sql_list(mean_literal(count, global_stats.postings) for count in global_stats.timings)})[timing]"
    one_off_rate = smoothed_mean(
        "one_offs - 1", "postings", mean_literal(one_off_count, global_stats.postings)
    )
    return {
        "amount": f"coalesce(pow(size - {mean}, 2) / 2 / greatest({mean_square} - pow({mean}, 2), {_MIN_VARIANCE}), 0)",
        "timing": f"-ln({smoothed_mean('timings[timing] - 1', 'postings', timing_prior)})",
        "counterparty": f"IF(one_off, -ln({one_off_rate}), 0)",
    }
