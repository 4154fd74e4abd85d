"""Find candidate sets of credits that could settle a debit. Postings have no payment id, so matching is by amount.

A *bundle* is one of the following, in priority order:

- ``single``: one credit;
- ``payer``: all credits from one counterparty in a date range, such as instalments;
- ``sweep``: all credits to the account in a date range;
- ``pair`` and ``triple``: any two or three credits, regardless of other credits in the same date range.

Date-range bundles (*runs*) are built from daily totals, so their count is linear in the number of postings. Pairs and
triples are found by looking up the debit amount minus the largest credit; this is quadratic in an account's distinct
open amounts per week, and runs locally within each task (see ``sums``). Larger sets of unrelated credits are not
searched: on a high-volume account, some would sum to any amount by chance.

Both searches work on *lots*, groups of items with the same side, amount and day, so equal postings cause no fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from saldo.forensics.sums import find_subset_sums
from saldo.functions.columns import let, sql_list, named_columns
from saldo.functions.money import MONEY, SUBTOTAL, cast_money
from saldo.operators.ordered import THROUGH_CURRENT_ROW, over
from saldo.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, salted_join
from saldo.session import run_concurrently

MATCH_RULES = ("single", "payer", "sweep", "pair", "triple")
_SINGLE, _PAYER, _SWEEP, _PAIR, _TRIPLE = range(5)

# A book is an account and currency pair. Amounts are only comparable within a book.
BOOK_KEYS = ["account_rk", "currency"]
LOT_KEYS = [*BOOK_KEYS, "amount", "day"]
TIE_BREAK_COLUMNS = ["received_at", "other_account_rk"]

_BOOK_DAY_KEYS = [*BOOK_KEYS, "day"]
_AMOUNT_KEYS = [*BOOK_KEYS, "amount"]
# ``owner`` is the credit's id for a single, the counterparty for a payer bundle and 0 for a sweep.
_SCOPE_KEYS = [*BOOK_KEYS, "rule", "owner"]
_SCOPE_DAY_KEYS = [*_SCOPE_KEYS, "day"]


class SkewedKeys(NamedTuple):
    """Hot keys for the groupings that are prone to data skew."""

    amounts: HotKeys = NO_HOT_KEYS
    lots: HotKeys = NO_HOT_KEYS
    scope_days: HotKeys = NO_HOT_KEYS

    @classmethod
    def of(cls, items: DataFrame, has_hot_accounts: bool) -> SkewedKeys:
        if not has_hot_accounts:
            return cls()
        groupings = (
            (items, _AMOUNT_KEYS),
            (items, LOT_KEYS),
            (_credits_by_scope(items), _SCOPE_DAY_KEYS),
        )
        return cls(
            *run_concurrently(
                items.sparkSession,
                *(partial(find_hot_keys, *grouping) for grouping in groupings),
            )
        )


class Runs:
    """Find single, payer and sweep bundles in open ``items``, which need ``turn``, their row number within the lot."""

    def __init__(self, items: DataFrame, within_days: int, skew: SkewedKeys) -> None:
        self._items = items
        self._credits = _credits_by_scope(items)
        self._within = within_days
        self._skew = skew

    def offers(self) -> DataFrame:
        """Return one candidate match per bundle and lot of ``debits`` with the same amount, within the date tolerance."""
        singles = self._credits.filter(f"rule = {_SINGLE}").select(
            *_SCOPE_KEYS,
            "amount",
            *named_columns(
                first_day="day",
                last_day="day",
                credits="1L",
                choice="array(day, day, turn)",
            ),
        )
        bundles = singles.unionByName(
            self._runs().selectExpr("*", "array(first_day, last_day, owner) AS choice")
        )
        return _join_within_days(
            bundles,
            _count_items_by_lot(self._items, "debit", "debits"),
            _AMOUNT_KEYS,
            self._within,
            self._skew.amounts,
        )

    def members(self, candidates: DataFrame) -> DataFrame:
        """Add each candidate's credit ids as ``seats``. A run can be large, so each credit gets its own row."""
        candidate_days = candidates.drop("day").selectExpr(
            "*", "explode(sequence(first_day, last_day)) AS day"
        )
        credits = self._credits.select(
            *_SCOPE_DAY_KEYS, *named_columns(seats=f"array({credit_item_id()})")
        )
        return salted_join(
            credits, candidate_days, _SCOPE_DAY_KEYS, self._skew.scope_days, "inner"
        )

    def _runs(self) -> DataFrame:
        cumulative_window = over(_SCOPE_KEYS, ["day"], THROUGH_CURRENT_ROW)
        lookahead_window = over(
            _SCOPE_KEYS,
            ["day"],
            f"RANGE BETWEEN CURRENT ROW AND {2 * self._within} FOLLOWING",
        )
        cumulative_totals = f"struct(day, CAST(sum(amount) {cumulative_window} AS {SUBTOTAL}) AS amount, sum(credits) {cumulative_window} AS credits)"
        runs = (
            self._credits.filter(f"rule <> {_SINGLE}")
            .groupBy(*_SCOPE_DAY_KEYS)
            .agg(*named_columns(amount="sum(amount)", credits="count(*)"))
            .selectExpr("*", f"{cumulative_totals} AS reached")
            .selectExpr("*", f"collect_list(reached) {lookahead_window} AS run_ends")
            .selectExpr("*", "explode(run_ends) AS run_end")
            .select(
                *_SCOPE_KEYS,
                *named_columns(
                    first_day="day",
                    last_day="run_end.day",
                    credits="run_end.credits - reached.credits + credits",
                    amount=f"try_cast(run_end.amount - reached.amount + amount AS {MONEY})",
                ),
            )
        )
        return runs.filter("credits > 1")


class CombinationSearch:
    """Find pairs and triples in open ``items``. Each combination is generated once, with its credits in ascending order."""

    def __init__(self, items: DataFrame, within_days: int) -> None:
        self._items, self._within = items, within_days

    def offers(self) -> DataFrame:
        """Return each combination that matches a nearby lot of ``debits``, repeated as often as both sides' counts allow."""
        copy_count = f"least(due.debits, array_min(transform(pieces, own -> own.stock DIV {_count_same_lot_pieces('own')})))"
        return (
            find_subset_sums(self._days(), _BOOK_DAY_KEYS)
            .selectExpr(
                "*", f"posexplode(array_repeat(0, INT({copy_count}))) AS (copy, unused)"
            )
            .select(
                *_BOOK_DAY_KEYS,
                "due.debits",
                "pieces",
                "copy",
                *named_columns(
                    amount="due.amount",
                    rule=f"IF(size(pieces) = 2, {_PAIR}, {_TRIPLE})",
                    credits="BIGINT(size(pieces))",
                    distance="greatest(array_max(pieces.day) - day, day - array_min(pieces.day))",
                    choice="xxhash64(pieces, copy)",
                ),
            )
        )

    def members(self, candidates: DataFrame) -> DataFrame:
        """Add each candidate's credit ids as ``seats``, starting at a hashed offset in each lot to reduce conflicts."""
        lot_position = f"1 + pmod(start + BIGINT(copy) * {_count_same_lot_pieces('piece')} + number, piece.stock)"
        credit_ids = f"transform(pieces, (piece, number) -> {credit_item_id('piece.amount', 'piece.day', lot_position)})"
        return candidates.select(
            "*", *named_columns(seats=let(credit_ids, start="hash(pieces, day)"))
        )

    def _days(self) -> DataFrame:
        """For each book and day, collect debit lots as ``dues`` and credit lots within the date tolerance as ``pieces``."""
        amount = f"{cast_money('amount')} AS amount"
        debit_lots = _count_items_by_lot(self._items, "debit", "debits").groupBy(
            *_BOOK_DAY_KEYS
        )
        credit_lots = _count_items_by_lot(self._items, "credit", "stock").groupBy(
            *_BOOK_DAY_KEYS
        )
        credits_in_window = credit_lots.agg(
            *named_columns(pieces=f"collect_list(struct({amount}, day, stock))")
        ).selectExpr(
            *BOOK_KEYS,
            "pieces",
            f"explode(sequence(day - {self._within}, day + {self._within})) AS day",
        )
        return (
            debit_lots.agg(
                *named_columns(dues=f"collect_list(struct({amount}, debits))")
            )
            .join(credits_in_window.hint("merge"), _BOOK_DAY_KEYS)
            .groupBy(*_BOOK_DAY_KEYS)
            .agg(
                *named_columns(
                    dues="first(dues)", pieces="flatten(collect_list(pieces))"
                )
            )
        )


def credit_item_id(
    amount: str = "amount", day: str = "day", lot_position: str = "turn"
) -> str:
    """Return SQL for a credit's id within its book, which can be derived from a candidate without a lookup."""
    return f"concat_ws('/', {cast_money(amount)}, {day}, {lot_position})"


def _count_same_lot_pieces(piece: str) -> str:
    """Return SQL that counts the elements of ``pieces`` from the same lot as ``piece``."""
    return f"size(filter(pieces, other -> other = {piece}))"


def _count_items_by_lot(items: DataFrame, side: str, count_column: str) -> DataFrame:
    return (
        items.filter(f"side = '{side}'")
        .groupBy(*LOT_KEYS)
        .agg(*named_columns(**{count_column: "count(*)"}))
    )


def _credits_by_scope(items: DataFrame) -> DataFrame:
    """Return one row per credit and rule (single, payer, sweep), with ``owner`` as that rule's grouping key."""
    scopes = f"stack(3, {_SINGLE}, item_id, {_PAYER}, other_account_rk, {_SWEEP}, 0L) AS (rule, owner)"
    return (
        items.filter("side = 'credit'")
        .selectExpr("*", scopes)
        .filter("owner IS NOT NULL")
    )


def _join_within_days(
    bundles: DataFrame,
    debits: DataFrame,
    join_keys: Sequence[str],
    within_days: int,
    hot_keys: HotKeys,
) -> DataFrame:
    """Range join on ``join_keys`` and a date bucket, keeping bundles entirely ``within_days`` of the debit's ``day``."""
    bucket_width = 2 * within_days + 1
    distance = "greatest(last_day - day, day - first_day)"
    bucket_bounds = sql_list(
        f"floor((day {sign} {within_days}) / {bucket_width})" for sign in "-+"
    )
    joined = salted_join(
        bundles.selectExpr("*", f"floor(first_day / {bucket_width}) AS block"),
        debits.selectExpr("*", f"explode(sequence({bucket_bounds})) AS block"),
        join_keys,
        hot_keys,
        "inner",
        also_on=["block"],
        condition=f"{distance} <= {within_days}",
    )
    return joined.selectExpr("*", f"{distance} AS distance").drop("block")
