"""Resolve conflicting claims greedily: in rank order, accept each claim whose items are all still unmatched.

A *claim* is a proposed match between one ``debit`` and a number of ``credits``. The ``seat`` column identifies an item
within its book. A claim's credit ids are listed in ``seats`` and may span several rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from saldo.forensics.bundles import BOOK_KEYS
from saldo.functions.columns import is_in, sql_list, named_columns
from saldo.operators.portions import task_count
from saldo.operators.skew import find_hot_keys, salted_join
from saldo.session import checkpoint_counted

_RANK_COLUMNS = ["rule", "distance", "draw", "debit", "place"]
_MATCH_COLUMNS = ["debit", "rule", "credits"]
_WINNER_SCHEMA = pa.schema(
    zip(
        [*BOOK_KEYS, "seat", *_MATCH_COLUMNS],
        ["int64", "int64", "string", "string", "int32", "int64"],
    )
)


def resolve_claims(
    claims: DataFrame, row_count: int, oversized_accounts: Sequence[int]
) -> DataFrame:
    """Return each matched item (``seat``) with its book and the accepted claim's ``debit``, ``rule`` and ``credits``.

    Each book's claims are resolved sequentially in one task. Claims on ``oversized_accounts`` are resolved with joins.
    """
    is_oversized = is_in("account_rk", oversized_accounts)
    regular_claims = claims.where(f"NOT {is_oversized}")
    num_partitions = task_count(claims.sparkSession, row_count)
    # Unlike hash partitioning, range partitioning avoids putting two high-volume accounts in the same task.
    partitioned = (
        regular_claims.repartitionByRange(num_partitions, *BOOK_KEYS)
        if num_partitions > 1
        else regular_claims.repartition(*BOOK_KEYS)
    )
    matched_items = partitioned.sortWithinPartitions(
        *BOOK_KEYS, *_RANK_COLUMNS
    ).mapInArrow(_resolve_sequentially, from_arrow_schema(_WINNER_SCHEMA))
    return reduce(
        DataFrame.unionByName,
        _resolve_with_joins(claims.where(is_oversized)) if oversized_accounts else (),
        matched_items,
    )


def _resolve_sequentially(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in batched(_iter_matched_items(batches), 10_000):
        yield pa.record_batch(list(zip(*rows)), schema=_WINNER_SCHEMA)


def _iter_matched_items(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for book_key, claims in groupby(_iter_claim_rows(batches), itemgetter(0)):
        matched_ids = set()
        for (debit_id, _, rule, credit_count), rows in groupby(claims, itemgetter(1)):
            if debit_id not in matched_ids and matched_ids.isdisjoint(
                claimed_ids := [
                    credit_id for *_, credit_ids in rows for credit_id in credit_ids
                ]
            ):
                matched_ids.update([debit_id], claimed_ids)
                yield from (
                    (*book_key, item_id, debit_id, rule, credit_count)
                    for item_id in (debit_id, *claimed_ids)
                )


def _iter_claim_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    def to_list(column: pa.Array) -> list:
        return column.to_numpy(zero_copy_only=False).tolist()

    for batch in batches:
        books = zip(*(to_list(batch[name]) for name in BOOK_KEYS))
        claims = zip(
            *(to_list(batch[name]) for name in ("debit", "place", "rule", "credits"))
        )
        credit_ids, bounds = to_list(batch["seats"].values), pairwise(
            to_list(batch["seats"].offsets)
        )
        yield from zip(
            books, claims, (credit_ids[start:stop] for start, stop in bounds)
        )


def _resolve_with_joins(claims: DataFrame) -> Iterator[DataFrame]:
    """Yield the items of the claims accepted in each iteration, until every claim is resolved.

    Each item is assigned to its highest-ranked claim, and a claim is accepted if it gets all of its items, so the top
    claim always succeeds. Claims that conflict with an accepted one are dropped, and the rest are retried.
    A claim can cover a whole week of a high-volume account, so both joins on the claim key are salted.
    """
    claims = claims.selectExpr(
        "*", "explode(array_append(seats, debit)) AS seat"
    ).select(
        *named_columns(
            claim=f"struct({sql_list([*_RANK_COLUMNS, *BOOK_KEYS])}, credits)",
            item=f"struct({sql_list(BOOK_KEYS)}, seat)",
        )
    )
    (claims, unresolved_count), join_keys = checkpoint_counted(claims.distinct()), [
        "claim"
    ]
    hot_keys = find_hot_keys(claims, join_keys)
    while unresolved_count:
        assignments = claims.groupBy("item").agg(*named_columns(claim="min(claim)"))
        accepted_claims = (
            assignments.groupBy("claim")
            .count()
            .where("count = claim.credits + 1")
            .select("claim")
        )
        matched_items = salted_join(
            assignments, accepted_claims, join_keys, hot_keys, "left_semi"
        ).selectExpr("item", "claim AS winner")
        resolved_claims = (
            claims.join(matched_items, "item")
            .groupBy("claim")
            .agg(*named_columns(won="bool_or(claim = winner)"))
        )
        remaining = salted_join(claims, resolved_claims, join_keys, hot_keys).where(
            "won IS NOT FALSE"
        )
        remaining, unresolved_count = checkpoint_counted(remaining, "won IS NULL")
        yield remaining.where("won").select(
            "item.*", *(f"claim.{name}" for name in _MATCH_COLUMNS)
        )
        claims = remaining.where("won IS NULL").drop("won")
