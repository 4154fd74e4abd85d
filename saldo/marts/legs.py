"""Split postings into debit and credit legs, and look up their effective account version and exchange rate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from saldo.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    find_hot_keys_with_aggregates,
)
from saldo.operators.versions import (
    ACCOUNT,
    EXCHANGE_RATE,
    distinct_days,
    join_in_force,
)


def legs(postings: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each posting into two rows of ``side``, ``account_rk``, ``other_account_rk`` and ``amount``.

    The postings are scanned only once.
    """
    return postings.selectExpr(
        "oper_date",
        *extra_columns,
        """stack(2,
            'debit', debet_account_rk, credit_account_rk, debet_amount,
            'credit', credit_account_rk, debet_account_rk, credit_amount
        ) AS (side, account_rk, other_account_rk, amount)""",
    )


def leg_account_dates(postings: DataFrame) -> DataFrame:
    """Return the ``oper_date`` and ``account_rk`` of every leg, without reading the amount columns."""
    return postings.selectExpr(
        "oper_date", "explode(array(debet_account_rk, credit_account_rk)) AS account_rk"
    )


def booking_days(postings: DataFrame) -> list[date]:
    """Return the distinct dates that have postings."""
    return distinct_days(postings, "oper_date")


def with_rate(
    facts: DataFrame,
    rates: DataFrame,
    date_col: str,
    days: Sequence[date],
    prefix: str = "",
) -> DataFrame:
    """Add the ``<prefix>rate`` effective on ``date_col`` for ``<prefix>currency_rk``, or null if there is none."""
    attributes = {f"{prefix}rate": "reduced_cource"}
    return join_in_force(
        facts,
        rates,
        EXCHANGE_RATE,
        attributes,
        key=f"{prefix}currency_rk",
        day=date_col,
        days=days,
    )


@dataclass(frozen=True)
class LegLookup:
    """Point-in-time joins of individual postings or legs to the dimension versions effective on ``oper_date``.

    Holds the dates that the postings cover and the hot account keys that have too many rows for one task.
    """

    days: Sequence[date]
    hot_accounts: HotKeys = NO_HOT_KEYS

    @classmethod
    def prepare(cls, postings: DataFrame) -> LegLookup:
        hot_keys, stats = find_hot_keys_with_aggregates(
            leg_account_dates(postings), ["account_rk"], days="collect_set(oper_date)"
        )
        return cls(sorted(stats["days"]), hot_keys)

    def with_account(
        self,
        facts: DataFrame,
        accounts: DataFrame,
        key: str = "account_rk",
        how: str = "left",
        **attributes: str,
    ) -> DataFrame:
        """Add ``attributes``, given as SQL expressions over the effective version of the account in column ``key``."""
        days, hot_keys = self.days, self.hot_accounts
        return join_in_force(
            facts,
            accounts,
            ACCOUNT,
            attributes,
            key=key,
            day="oper_date",
            days=days,
            hot=hot_keys,
            how=how,
        )

    def with_account_and_rate(
        self,
        facts: DataFrame,
        accounts: DataFrame,
        rates: DataFrame,
        prefix: str = "",
        **attributes: str,
    ) -> DataFrame:
        """Add ``attributes`` and ``<prefix>rate`` for the account in column ``<prefix>account_rk``."""
        attributes[f"{prefix}currency_rk"] = "currency_rk"
        enriched = self.with_account(
            facts, accounts, f"{prefix}account_rk", **attributes
        )
        return with_rate(enriched, rates, "oper_date", self.days, prefix)


def find_hot_accounts(postings: DataFrame) -> HotKeys:
    """Find the skewed debit or credit accounts whose postings must be distributed across multiple tasks."""
    return find_hot_keys(leg_account_dates(postings), ["account_rk"])
