"""Exact detection of suspicious patterns in postings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from saldo.functions.columns import named_columns
from saldo.functions.money import cast_money
from saldo.operators.ordered import over, running_totals
from saldo.operators.portions import repartition_by_rows
from saldo.operators.skew import (
    find_hot_keys,
    find_hot_keys_with_aggregates,
    salted_join,
)
from saldo.schema import POSTINGS
from saldo.session import checkpoint


def find_debit_spikes(
    postings: DataFrame, history_days: int = 28, min_days: int = 5, factor: int = 10
) -> DataFrame:
    """Find days on which an account's debits exceed ``factor`` times its trailing average per active day."""
    trailing_window = over(
        ["account_rk"],
        ["unix_date(on_date)"],
        f"RANGE BETWEEN {history_days} PRECEDING AND 1 PRECEDING",
    )
    return (
        postings.filter(
            "oper_date IS NOT NULL AND debet_account_rk IS NOT NULL AND debet_amount > 0"
        )
        .groupBy(*named_columns(account_rk="debet_account_rk", on_date="oper_date"))
        .agg(*named_columns(day_amount=cast_money("sum(debet_amount)")))
        .select(
            "*",
            *named_columns(
                prior_days=f"CAST(count(*) {trailing_window} AS int)",
                prior_amount=cast_money(f"sum(day_amount) {trailing_window}"),
            ),
        )
        .filter(
            f"prior_days >= {min_days} AND day_amount * prior_days > {factor} * prior_amount"
        )
    )


def find_reversals(postings: DataFrame, within_days: int = 7) -> DataFrame:
    """Match postings one-to-one with their reversals and return the earlier posting of each pair.

    The n-th posting with given debit and credit legs matches the n-th posting with those legs swapped.
    Numbering the rows in each direction avoids a many-to-many self-join.
    """
    low_is_debited = "debet_account_rk < credit_account_rk"
    key_exprs = {
        "low_account": "least(debet_account_rk, credit_account_rk)",
        "high_account": "greatest(debet_account_rk, credit_account_rk)",
        "low_amount": f"IF({low_is_debited}, debet_amount, credit_amount)",
        "high_amount": f"IF({low_is_debited}, credit_amount, debet_amount)",
    }
    keys = list(key_exprs)
    normalized = (
        postings.dropna(subset=POSTINGS.file_columns)
        .filter("debet_account_rk <> credit_account_rk")
        .select(
            *named_columns(**key_exprs, upward=low_is_debited),
            "oper_date",
            "received_at",
        )
    )
    numbered = running_totals(
        normalized,
        keys,
        ["oper_date", "received_at"],
        find_hot_keys(normalized, keys),
        upward_no="IF(upward, 1, 0)",
        downward_no="IF(upward, 0, 1)",
    )
    pairs = (
        numbered.groupBy(
            *keys, *named_columns(pair_no="IF(upward, upward_no, downward_no)")
        )
        .agg(
            *named_columns(
                up_date="max(oper_date) FILTER (WHERE upward)",
                up_at="max(received_at) FILTER (WHERE upward)",
                down_date="max(oper_date) FILTER (WHERE NOT upward)",
                down_at="max(received_at) FILTER (WHERE NOT upward)",
            )
        )
        .filter(f"abs(datediff(up_date, down_date)) <= {within_days}")
        .selectExpr(
            "*",
            "up_date < down_date OR up_date = down_date AND (up_at > down_at) IS NOT TRUE AS up_first",
        )
    )
    return pairs.select(
        *named_columns(
            oper_date="least(up_date, down_date)",
            credit_account_rk="IF(up_first, high_account, low_account)",
            debet_account_rk="IF(up_first, low_account, high_account)",
            credit_amount="IF(up_first, high_amount, low_amount)",
            debet_amount="IF(up_first, low_amount, high_amount)",
            reversal_date="greatest(up_date, down_date)",
        )
    )


def find_three_party_cycles(postings: DataFrame) -> DataFrame:
    """Find same-day cycles in which the same amount moves through three accounts (A -> B -> C -> A).

    Only accounts that both receive and pay the amount that day can be in a cycle, which prunes most
    transfers. Each cycle is then enumerated only from its lowest-degree account, so a hub's incoming transfers
    are never joined to its outgoing ones (the degree ordering of Suri and Vassilvitskii, 2011).
    """
    match_keys = ["oper_date", "amount"]
    transfers = postings.filter(
        "oper_date IS NOT NULL AND debet_account_rk <> credit_account_rk AND debet_amount > 0"
    ).selectExpr(
        "oper_date",
        "debet_amount AS amount",
        "debet_account_rk AS payer",
        "credit_account_rk AS payee",
    )
    endpoints = transfers.selectExpr(
        *match_keys, "stack(2, payer, true, payee, false) AS (account, pays)"
    )
    endpoint_keys = [*match_keys, "account"]
    hot_keys, stats = find_hot_keys_with_aggregates(endpoints, endpoint_keys)
    # Most endpoints occur once, so only hot keys benefit from partial aggregation before the shuffle.
    cold_degrees, hot_degrees = (
        subset.groupBy(*endpoint_keys).agg(
            *named_columns(degree="count(*)", payments="count_if(pays)")
        )
        for subset in (
            repartition_by_rows(
                endpoints.filter(f"NOT {hot_keys.contains(endpoint_keys)}"),
                endpoint_keys,
                stats["rows"],
            ),
            endpoints.filter(hot_keys.contains(endpoint_keys)),
        )
    )
    candidate_accounts = checkpoint(
        cold_degrees.union(hot_degrees).filter("payments BETWEEN 1 AND degree - 1")
    )
    for role in ("payer", "payee"):
        ranks = candidate_accounts.selectExpr(
            *match_keys, f"account AS {role}", f"struct(degree, account) AS {role}_rank"
        )
        transfers = salted_join(
            transfers,
            ranks,
            [*match_keys, role],
            hot_keys,
            "inner",
            fact_count=stats["rows"] // 2,
        )
    transfers = checkpoint(transfers.distinct())

    outgoing = transfers.filter("payer_rank < payee_rank").selectExpr(
        *match_keys, "payer AS a", "payee AS b"
    )
    incoming = transfers.filter("payee_rank < payer_rank").selectExpr(
        *match_keys, "payee AS a", "payer AS c"
    )
    closing_edges = transfers.selectExpr(*match_keys, "payer AS b", "payee AS c")
    return (
        outgoing.join(incoming, [*match_keys, "a"])
        .join(closing_edges, [*match_keys, "b", "c"], "left_semi")
        .selectExpr(
            *match_keys,
            "least(array(a, b, c), array(b, c, a), array(c, a, b)) AS cycle",
        )
        .select(
            *match_keys,
            *named_columns(
                account_a="cycle[0]", account_b="cycle[1]", account_c="cycle[2]"
            ),
        )
    )
