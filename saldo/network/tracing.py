"""Trace which accounts the funds of a suspicious posting could have reached, and the earliest arrival dates.

Funds propagate only through transfers dated on or after their arrival. Transfers from the posting's date onward are
checkpointed once, sorted by payer. Each iteration joins them with only the frontier: the accounts that the previous
iteration reached for the first time or at an earlier date.

This advances one hop per iteration, which suits most of a payment graph but is slow on long chains. So after
2, 4, 8, ... iterations, the transfers that can still improve an arrival date are range-partitioned by date, and each
task propagates arrivals locally until convergence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from saldo.functions.columns import named_columns
from saldo.operators.components import LINKS_AT_ONCE, rebatch
from saldo.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    broadcast_or_salted_join,
    salted_join,
)
from saldo.periods import Period
from saldo.session import checkpoint, checkpoint_counted

# Sentinel greater than any valid day number.
_UNREACHED_DAY = 2**31 - 1


def transfers(postings: DataFrame) -> DataFrame:
    """Return the dated postings that move a positive amount between two different accounts."""
    return postings.filter(
        "oper_date IS NOT NULL AND debet_account_rk <> credit_account_rk AND debet_amount > 0"
    )


def largest_transfer(postings: DataFrame, period: Period) -> DataFrame:
    """Return the payee (``account_rk``) and date (``reached_on``) of the period's largest transfer, if any."""
    return (
        transfers(postings.filter(period.covers("oper_date")))
        .orderBy(
            ["debet_amount", "oper_date", "credit_account_rk"],
            ascending=[False, True, True],
        )
        .limit(1)
        .selectExpr("credit_account_rk AS account_rk", "oper_date AS reached_on")
    )


def trace_funds(postings: DataFrame, origins: DataFrame) -> DataFrame:
    """Return every account reachable from ``origins``, with its earliest arrival date as ``reached_on``."""
    seeds = origins.groupBy("account_rk").agg(
        *named_columns(day="unix_date(min(reached_on))", is_new="true")
    )
    reached, frontier_size = checkpoint_counted(seeds)
    if frontier_size:
        (first_day,) = reached.selectExpr("min(day)").first()
        edges = transfers(
            postings.filter(f"oper_date >= date_from_unix_date({first_day})")
        ).selectExpr(
            "debet_account_rk AS payer",
            "credit_account_rk AS payee",
            "unix_date(oper_date) AS day",
        )
        edges = checkpoint(edges.distinct().orderBy("payer", "day", "payee"))
        hot_payers = find_hot_keys(edges, ["payer"])

    iterations = count(1)
    while frontier_size:
        iteration = next(iterations)
        if iteration > 2 and (iteration - 1).bit_count() == 1:
            arrivals = _propagate_arrivals(edges, reached)
        else:
            frontier = reached.filter("is_new").selectExpr(
                "account_rk AS payer", "day AS since"
            )
            frontier = broadcast_if_small(frontier, frontier_size)
            out_edges = salted_join(
                edges,
                frontier,
                ["payer"],
                hot_payers,
                "inner",
                condition="day >= since",
            )
            arrivals = out_edges.select("payee", "day")
        candidates = reached.selectExpr("account_rk", "day", "true AS known").union(
            arrivals.selectExpr("*", "false")
        )
        earliest_aggs = named_columns(
            day="min(day)",
            is_new="(min(day) FILTER (WHERE known) = min(day)) IS NOT TRUE",
        )
        reached, frontier_size = checkpoint_counted(
            candidates.groupBy("account_rk").agg(*earliest_aggs), "is_new"
        )
    return reached.selectExpr("account_rk", "date_from_unix_date(day) AS reached_on")


def _propagate_arrivals(edges: DataFrame, reached: DataFrame) -> DataFrame:
    """Range-partition the edges that can still improve an arrival date and propagate within each partition."""
    candidate_edges = edges
    reached_count = reached.count()
    for role in ("payee", "payer"):
        arrival_days = reached.selectExpr(
            f"account_rk AS {role}", f"day AS {role}_since"
        )
        candidate_edges = broadcast_or_salted_join(
            candidate_edges, arrival_days, reached_count, [role]
        ).filter("(payee_since <= day) IS NOT TRUE")
    candidate_edges = candidate_edges.selectExpr(
        "payer",
        "payee",
        "day",
        f"coalesce(payer_since, {_UNREACHED_DAY}) AS payer_since",
    )
    partitioned_edges = candidate_edges.repartitionByRange(
        candidate_edges.count() // LINKS_AT_ONCE + 1, "day", "payer", "payee"
    )
    return partitioned_edges.mapInArrow(
        _propagate_in_partition, "account_rk bigint, day int"
    )


def _propagate_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the earliest arrivals for each chunk of a partition, using only that chunk's edges."""
    for chunk in rebatch(batches, 2 * LINKS_AT_ONCE):
        payer, payee, day, payer_since = (
            column.to_numpy() for column in chunk.sort_by("payer").columns
        )
        accounts, payee_idx = np.unique(payee, return_inverse=True)
        out_offset = np.searchsorted(payer, accounts, "left")
        out_degree = np.searchsorted(payer, accounts, "right") - out_offset

        arrival = np.full(len(accounts), _UNREACHED_DAY, np.int32)
        active_edges = np.flatnonzero(payer_since <= day)
        while len(
            active_edges := active_edges[
                day[active_edges] < arrival[payee_idx[active_edges]]
            ]
        ):
            np.minimum.at(arrival, payee_idx[active_edges], day[active_edges])
            frontier = np.unique(payee_idx[active_edges])
            counts = out_degree[frontier]
            out_edges = np.repeat(
                out_offset[frontier] - (counts.cumsum() - counts), counts
            ) + np.arange(counts.sum())
            active_edges = out_edges[
                day[out_edges] >= np.repeat(arrival[frontier], counts)
            ]
        is_reached = arrival < _UNREACHED_DAY
        yield pa.record_batch(
            [accounts[is_reached], arrival[is_reached]], ["account_rk", "day"]
        )
