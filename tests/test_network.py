"""Test the graph algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from saldo import Period
from saldo.network import components, queries, rank, tracing
from saldo.schema import POSTINGS
from tests.helpers import (
    assert_same_rows,
    make_df,
    jan,
    posting,
    read_table,
    collect_rows,
)


def compute_reference_components(postings):
    neighbours = defaultdict(set)
    for _, credit, debit, *_ in postings:
        for account in {credit, debit} - {None}:
            neighbours[account] |= {credit, debit} - {None}
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours[account] for account in frontier)) - component
            )
        unvisited -= component
        component_id = min(component)
        rows += [(account, component_id, len(component)) for account in component]
    return rows


def compute_reference_pagerank(postings, iterations=20):
    weights = Counter(
        (debit, credit)
        for _, credit, debit, *_ in postings
        if None not in (credit, debit)
    )
    weights = {edge: weight for edge, weight in weights.items() if edge[0] != edge[1]}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    nodes = {account for edge in weights for account in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return scores.items()


def test_connected_components_match_reference_bfs(spark, data_dir):
    assert_same_rows(
        queries.account_flow_components(spark, data_dir),
        compute_reference_components(read_table(data_dir, POSTINGS)),
    )


def test_long_sorted_chain_across_partitions_forms_one_component(spark):
    chain = [posting(1, key, key + 1, 5) for key in range(-100, 3000)]
    components_df = components.find_account_components(
        make_df(spark, POSTINGS, chain, partitions=16)
    )
    assert_same_rows(components_df, [(key, -100, 3101) for key in range(-100, 3001)])


def test_pagerank_matches_reference_power_iteration(spark, data_dir):
    scores = collect_rows(queries.account_flow_rank(spark, data_dir))
    assert sum(score for _, score in scores) == pytest.approx(1)
    assert_same_rows(scores, compute_reference_pagerank(read_table(data_dir, POSTINGS)))


@pytest.mark.parametrize(
    "edges",
    [
        [(0, 1), (1, 2), (2, 0), (0, 2)],
        [(0, 1), (0, 2), (0, 2)],
        [(1, 0), (2, 0), (1, 2)],
    ],
    ids=["everyone pays", "only one pays", "account 0 pays nobody"],
)
def test_pagerank_matches_reference_on_small_graphs(spark, edges):
    postings = [posting(1, debit, credit, None) for debit, credit in edges]
    assert_same_rows(
        rank.flow_rank(make_df(spark, POSTINGS, postings), iterations=3),
        compute_reference_pagerank(postings, 3),
    )


def test_tracing_follows_only_chronological_paths(spark):
    rows = [
        posting(10, 1, 2, 900),
        posting(9, 2, 3, 5),
        posting(20, 2, 4, 5),
        posting(10, 2, 5, 5),
        posting(11, 5, 4, 5),
        posting(12, 4, 6, 5),
        posting(15, 6, 7, 0),
        posting(None, 6, 8, 5),
        posting(40, 6, 1, 5000),
    ]
    postings_df = make_df(spark, POSTINGS, rows)
    reachable_df = tracing.trace_funds(
        postings_df, tracing.largest_transfer(postings_df, Period.parse("2018-01"))
    )
    assert_same_rows(
        reachable_df,
        [(2, jan(10)), (5, jan(10)), (4, jan(11)), (6, jan(12)), (1, jan(40))],
    )


def test_tracing_fully_traverses_long_same_day_chain(spark):
    chain = random.Random(3).sample(range(5000), 5000)
    rows = [
        posting(5, -1, chain[0], 99),
        *(posting(5, payer, payee, 1) for payer, payee in zip(chain, chain[1:])),
    ]
    postings_df = make_df(spark, POSTINGS, rows, partitions=8)
    reachable_df = tracing.trace_funds(
        postings_df, tracing.largest_transfer(postings_df, Period.parse("2018-01"))
    )
    assert_same_rows(reachable_df, [(key, jan(5)) for key in chain])


def test_tracing_traverses_chain_across_partitions_and_checkpoints_edges_once(
    spark, as_if_huge, monkeypatch
):
    checkpoint_row_counts = []
    original_checkpoint = tracing.checkpoint
    monkeypatch.setattr(
        tracing,
        "checkpoint",
        lambda df: checkpoint_row_counts.append(df.count()) or original_checkpoint(df),
    )
    monkeypatch.setattr(tracing, "LINKS_AT_ONCE", 2)
    chain = random.Random(4).sample(range(100), 14)
    rows = [
        posting(5, -1, chain[0], 99),
        *(posting(5, payer, payee, 1) for payer, payee in zip(chain, chain[1:])),
    ]
    postings_df = make_df(
        spark, POSTINGS, [*rows, *(posting(4, key, 500, 1) for key in chain)]
    )
    reachable_df = tracing.trace_funds(
        postings_df, tracing.largest_transfer(postings_df, Period.parse("2018-01"))
    )
    assert_same_rows(reachable_df, [(key, jan(5)) for key in chain])
    assert checkpoint_row_counts == [len(rows)]
