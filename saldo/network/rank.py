"""PageRank of accounts in the posting graph, with edges from the debited to the credited account."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from saldo.functions.columns import named_columns
from saldo.operators.skew import find_hot_keys, broadcast_or_salted_join
from saldo.session import checkpoint, checkpoint_counted, shuffle_partitions

_ITERATIONS_PER_CHECKPOINT = 5
_MIN_EDGES_PER_TASK = 30_000


def flow_rank(
    postings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each account's ``score`` after exactly ``iterations`` steps from uniform scores. Scores sum to 1.

    Dangling accounts (no outgoing edges) distribute their score over all accounts. They are lumped into one node
    with an edge to every account (Ipsen and Selee, 2007) and separated again in the last step. This avoids a
    global sum per step, so several steps run as one plan. Edges are shuffled once; only scores are reshuffled.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    edges, edge_count, scores = _build_transitions(postings, damping)
    hot_keys = find_hot_keys(edges, ["source"])
    join_keys = ["source", "salt"] if hot_keys else ["source"]
    num_partitions = min(
        shuffle_partitions(postings.sparkSession),
        math.ceil((edge_count + 1) / _MIN_EDGES_PER_TASK),
    )
    edges = (
        hot_keys.spread(edges, ["source"])
        .repartition(num_partitions, *join_keys)
        .persist()
    )

    def propagate_scores(scores: DataFrame, **group_by: str) -> DataFrame:
        return (
            edges.join(
                hot_keys.repeat(scores, ["source"]).hint("shuffle_hash"),
                join_keys,
                "left",
            )
            .groupBy(*named_columns(**group_by))
            .agg(*named_columns(score="sum(share * coalesce(score, 0) + teleport)"))
        )

    try:
        for iteration in range(1, iterations):
            scores = propagate_scores(scores, source="target")
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = checkpoint(scores)
        return checkpoint(propagate_scores(scores, account_rk="account_rk"))
    finally:
        edges.unpersist()


def _build_transitions(
    postings: DataFrame, damping: float
) -> tuple[DataFrame, int, DataFrame]:
    """Return the transition edges, the edge count and the initial scores.

    An edge passes a damped ``share`` of its ``source`` node's score to ``account_rk``, whose node is ``target``.
    The lumped dangling node reuses the key of one of its members. Its edges also carry the uniform ``teleport`` term.
    """
    flows = checkpoint(
        postings.filter("debet_account_rk <> credit_account_rk")
        .groupBy(
            *named_columns(source="debet_account_rk", account_rk="credit_account_rk")
        )
        .agg(*named_columns(weight="count(*)"))
    )
    accounts = checkpoint(
        flows.selectExpr(
            "stack(2, source, weight, account_rk, 0L) AS (account_rk, weight)"
        )
        .groupBy("account_rk")
        .agg(*named_columns(paid="sum(weight)"))
    )
    account_count, dangling_key = accounts.agg(
        *named_columns(size="count(*)", pool="min(account_rk) FILTER (WHERE paid = 0)")
    ).first()
    uniform_prob = f"{1 / max(account_count, 1)!r}D"
    dangling_node = (
        f"CAST({'NULL' if dangling_key is None else dangling_key} AS bigint)"
    )

    targets = accounts.selectExpr(
        "account_rk", f"IF(paid = 0, {dangling_node}, account_rk) AS target"
    )
    flows_with_totals = broadcast_or_salted_join(
        flows,
        accounts.withColumnRenamed("account_rk", "source"),
        account_count,
        ["source"],
    )
    flow_edges = broadcast_or_salted_join(
        flows_with_totals, targets, account_count, ["account_rk"]
    ).select(
        "account_rk",
        "target",
        "source",
        *named_columns(share=f"{damping}D * weight / paid", teleport="0D"),
    )
    dangling_edges = targets.select(
        "*",
        *named_columns(
            source=dangling_node,
            share=f"{damping}D * {uniform_prob}",
            teleport=f"(1 - {damping}) * {uniform_prob}",
        ),
    )
    scores = targets.groupBy(*named_columns(source="target")).agg(
        *named_columns(score=f"count(*) * {uniform_prob}")
    )
    return *checkpoint_counted(flow_edges.unionByName(dangling_edges)), scores
