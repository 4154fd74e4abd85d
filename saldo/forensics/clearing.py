"""Open-item clearing: match each debit on a settlement account with the credits that settle it.

A *settlement account* is one whose ledger number is in a given list. Clearing is iterative. Each pass finds the bundles
of open credits that sum to an open debit (see ``bundles``) and assigns them so that no item is used twice.
The run search goes first and is repeated, since clearing one credit can leave the others forming a new run. Once it
finds no more matches, pairs and triples are searched. Clearing ends only when no open debit has a bundle of either kind.

Accounts are independent, so a search is repeated only on those that have changed since it last ran.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from saldo.forensics.bundles import (
    BOOK_KEYS,
    LOT_KEYS,
    MATCH_RULES,
    TIE_BREAK_COLUMNS,
    CombinationSearch,
    Runs,
    SkewedKeys,
    credit_item_id,
)
from saldo.forensics.claims import resolve_claims
from saldo.functions.accounts import ledger_number
from saldo.functions.columns import is_in, sql_list, named_columns
from saldo.functions.money import cast_money
from saldo.marts.legs import LegLookup, legs
from saldo.operators.ordered import running_totals
from saldo.operators.portions import TASK_ROWS
from saldo.operators.skew import broadcast_if_small, salted_join
from saldo.session import checkpoint, checkpoint_counted
from saldo.sources.tables import local_table

_LEDGER_NO = f"CAST({ledger_number('account_number')} AS int)"

# A task holds an account's items in memory but only streams through their claims, so the limit on claims is higher.
_CLAIMED_PER_ROW = 32


def clear_open_items(
    postings: DataFrame,
    accounts: DataFrame,
    within_days: int = 3,
    ledger_accounts: Sequence[int] | None = None,
) -> DataFrame:
    """Return every leg on the accounts of ``ledger_accounts`` (default: all), marked ``cleared`` or ``open``.

    A cleared debit and its credits share a ``match_id``. The ``credits`` sum exactly to the debit, each is booked
    at most ``within_days`` from it, and no leg is used twice. The ``rule`` indicates the strength of the match.

    An account that ever has a listed ledger number is included on all days except those on which it has an unlisted
    one. Legs without a date or a positive amount stay open.
    """
    lookup = LegLookup.prepare(postings)
    items = checkpoint(_items(postings, accounts, lookup, ledger_accounts))
    open_items = items.filter("day IS NOT NULL AND amount > 0").select(
        *LOT_KEYS, *TIE_BREAK_COLUMNS, "side", "item_id"
    )
    skew = SkewedKeys.of(open_items, bool(lookup.hot_accounts))

    cleared_dfs = [
        local_table(
            postings.sparkSession,
            [],
            "item_id bigint, match_id string, rule int, credits bigint",
        )
    ]
    deferred_dfs = []
    for pass_no in count(1):
        ranked_items = checkpoint(_rank_within_lots(open_items, skew))
        claims, claim_row_count = checkpoint_counted(
            _build_claims(Runs(ranked_items, within_days, skew), skew, pass_no)
        )
        has_runs = claim_row_count > 0
        if not has_runs:
            if deferred_dfs:
                ranked_items, deferred_dfs = (
                    checkpoint(
                        reduce(DataFrame.unionByName, deferred_dfs, ranked_items)
                    ),
                    [],
                )
            claims, claim_row_count = checkpoint_counted(
                _build_claims(
                    CombinationSearch(ranked_items, within_days), skew, pass_no
                )
            )
        if not claim_row_count:
            break

        active_accounts, oversized_accounts = _find_claimed_accounts(
            claims, ranked_items
        )
        active_items, inactive_items = (
            salted_join(
                ranked_items,
                active_accounts,
                ["account_rk"],
                lookup.hot_accounts,
                join_type,
            )
            for join_type in ("left_semi", "left_anti")
        )
        if has_runs:
            deferred_dfs.append(inactive_items)
        keyed_items = active_items.select(
            "*",
            *named_columns(
                seat=f"IF(side = 'debit', {_debit_item_id(pass_no)}, {credit_item_id()})"
            ),
        )
        match_results = checkpoint(
            keyed_items.join(
                resolve_claims(claims, claim_row_count, oversized_accounts),
                [*BOOK_KEYS, "seat"],
                "left",
            ).drop("seat")
        )
        match_id = f"concat_ws('/', {sql_list(BOOK_KEYS)}, debit)"
        cleared_dfs.append(
            match_results.filter("debit IS NOT NULL").selectExpr(
                "item_id", match_id, "rule", "credits"
            )
        )
        open_items = match_results.filter("debit IS NULL").select(*open_items.columns)

    result_columns = named_columns(
        status="IF(match_id IS NULL, 'open', 'cleared')",
        match_id="match_id",
        rule=f"elt(rule + 1, {sql_list(map(repr, MATCH_RULES))})",
        credits="credits",
    )
    return items.join(reduce(DataFrame.union, cleared_dfs), "item_id", "left").select(
        "account_rk",
        "currency_rk",
        "oper_date",
        "side",
        "other_account_rk",
        "amount",
        *result_columns,
    )


def _items(
    postings: DataFrame,
    accounts: DataFrame,
    lookup: LegLookup,
    ledger_accounts: Sequence[int] | None,
) -> DataFrame:
    account_legs = legs(postings, "received_at").filter("account_rk IS NOT NULL")
    is_listed = "true"
    if ledger_accounts is not None:
        is_listed = f"{is_in(_LEDGER_NO, map(int, ledger_accounts))} IS TRUE"
        settlement_accounts = accounts.filter(is_listed).select("account_rk").distinct()
        account_legs = salted_join(
            account_legs,
            settlement_accounts,
            ["account_rk"],
            lookup.hot_accounts,
            "left_semi",
        )
    enriched_legs = lookup.with_account(
        account_legs, accounts, currency_rk="currency_rk", is_listed=is_listed
    )
    return enriched_legs.filter("is_listed IS NOT FALSE").select(
        "*",
        *named_columns(
            currency="coalesce(currency_rk, -1)", day="unix_date(oper_date)"
        ),
        *named_columns(item_id="monotonically_increasing_id()"),
    )


def _rank_within_lots(items: DataFrame, skew: SkewedKeys) -> DataFrame:
    """Add ``turn``, each item's row number within its lot, earliest received first."""
    side_dfs = (items.filter(f"side = '{side}'") for side in ("debit", "credit"))
    ranked_dfs = (
        running_totals(
            side_df, LOT_KEYS, [*TIE_BREAK_COLUMNS, "item_id"], skew.lots, turn="1"
        )
        for side_df in side_dfs
    )
    return reduce(DataFrame.unionByName, ranked_dfs)


def _debit_item_id(pass_no: int) -> str:
    """Return SQL for a debit's id within its book, which also identifies its match in this pass."""
    return f"concat_ws('/', {cast_money('amount')}, date_from_unix_date(day), {pass_no}, turn)"


def _build_claims(
    search: Runs | CombinationSearch, skew: SkewedKeys, pass_no: int
) -> DataFrame:
    """Build claims by assigning each lot's candidate bundles to its debits round-robin, in rank order."""
    ranked_candidates = running_totals(
        search.offers(), LOT_KEYS, ["rule", "distance", "choice"], skew.lots, place="1"
    )
    assigned_candidates = ranked_candidates.selectExpr(
        "*", "1 + (place - 1) % debits AS turn"
    ).select("*", *named_columns(debit=_debit_item_id(pass_no)))
    # Break ties by hash. With a sequential order, a chain of conflicting claims would resolve only one per iteration.
    tie_breaker = f"xxhash64(concat_ws('/', {sql_list(BOOK_KEYS)}, debit), place)"
    return search.members(assigned_candidates).select(
        *BOOK_KEYS,
        "rule",
        "distance",
        *named_columns(draw=tie_breaker),
        "debit",
        "place",
        "credits",
        "seats",
    )


def _find_claimed_accounts(
    claims: DataFrame, ranked_items: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Return the accounts that have claims, and the keys of the few that are too large for a single task."""
    max_task_rows = int(claims.sparkSession.conf.get(*TASK_ROWS))
    claims_and_items = claims.selectExpr("account_rk", "size(seats) AS claimed").union(
        ranked_items.selectExpr("account_rk", "0")
    )
    account_sizes = claims_and_items.groupBy("account_rk").agg(
        *named_columns(claimed="sum(claimed)", items="count_if(claimed = 0)")
    )
    active_accounts, active_count = checkpoint_counted(
        account_sizes.filter("claimed > 0")
    )
    oversized_accounts = active_accounts.filter(
        f"items > {max_task_rows} OR claimed > {_CLAIMED_PER_ROW * max_task_rows}"
    ).select("account_rk")
    return broadcast_if_small(active_accounts.select("account_rk"), active_count), [
        account for (account,) in oversized_accounts.collect()
    ]
