from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from saldo.llm.mixing import allocate_capped_targets, mix_sources, assign_cyclic_weights
from saldo.llm.queries import source_mix
from saldo.llm.splitting_tree import permute_indices, split_quotas
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    sample_texts,
    with_clashing_columns,
)


def assert_near_targets(report: list[dict], repeats: int = 1):
    by_source = defaultdict(list)
    for row in report:
        assert row["taken"] in [row["size"] * epochs for epochs in range(4)]
        by_source[row["source"]].append(row)
    for rows in by_source.values():
        assert {row["source_size"] for row in rows} == {
            sum(row["size"] for row in rows)
        }
        max_size = repeats * max(row["size"] for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"]) <= max_size / 2
        )


def test_sample_mix_meets_targets(spark, sample_dir):
    report = records(source_mix(spark, sample_dir))
    sizes = {
        doc_id: len(text.encode().split())
        for doc_id, text in sample_texts(sample_dir).items()
    }
    assert sorted((row["doc_id"], row["size"]) for row in report) == sorted(
        sizes.items()
    )
    assert sum(
        {row["source"]: row["target"] for row in report}.values()
    ) == pytest.approx(sum(sizes.values()))
    assert_near_targets(report)


def test_redistributes_excess_until_no_target_exceeds_cap():
    assert allocate_capped_targets([1, 2, 3], [1000, 1000, 1000], 600) == [
        100,
        200,
        300,
    ]
    assert allocate_capped_targets([1, 2, 3], [1000, 210, 30], 600) == [360, 210, 30]
    assert allocate_capped_targets([1, 0, 3], [10, 1000, 0], 600) == [10, 0, 0]


def test_split_quotas_is_exact_and_consistent_across_tasks():
    quotas = np.array([1000, 0, 37, 5000])
    shards = list(split_quotas(quotas, 13, range(13), seed=4))
    counts = np.array([quota for _, _, quota in shards])
    assert (counts.sum(axis=0) == quotas).all() and np.ptp(counts.sum(axis=1)) <= 1
    assert (
        np.array([offsets for _, offsets, _ in shards])
        == counts.cumsum(axis=0) - counts
    ).all()
    assert [
        quota.tolist() for _, _, quota in split_quotas(quotas, 13, range(5, 8), seed=4)
    ] == counts[5:8].tolist()


def test_shard_counts_follow_hypergeometric_distribution():
    samples = [
        next(split_quotas(np.array([30, 70]), 5, range(3, 4), seed))[2][0]
        for seed in range(3000)
    ]
    assert np.mean(samples) == pytest.approx(20 * 0.3, abs=0.15)
    assert np.var(samples) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.1)


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000])
def test_blocks_are_permuted(size):
    blocks = permute_indices(np.arange(size), size, key=7).tolist()
    assert sorted(blocks) == list(range(size))
    assert size < 64 or blocks != sorted(blocks)


def test_shards_match_report_regardless_of_partitioning(spark):
    rng = Random(0)
    sources = ["hot"] * 600 + ["Z"] * 200 + ["é"] * 10 + [None] * 150
    rows = [
        (n, "w " * rng.randint(1, 20), "en", source) for n, source in enumerate(sources)
    ]
    rows += [(1000 + n, text, None, "Z") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        rows[700],
        (None, "a b", "en", "é"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "epoch", "target")
    weights = assign_cyclic_weights(docs_df, (1, 2, 3))
    assert weights == {"Z": 1, "hot": 2, "é": 3, None: 1}

    mix = mix_sources(docs_df, weights, block_words=20, shard_words=2000)
    report = records(mix.report())
    assert len(report) == len(rows)
    assert_near_targets(report, repeats=2)
    assert all(
        row["taken"] == 3 * row["size"] for row in report if row["source"] == "é"
    )

    sampled_rows = records(mix.documents())
    expected = Counter(
        row["doc_id"]
        for row in report
        for _ in range(row["taken"] // max(row["size"], 1))
    )
    assert Counter(row["doc_id"] for row in sampled_rows) == expected
    assert {row["doc"] for row in sampled_rows} == {"mine"}
    for shard in {row["shard"] for row in sampled_rows}:
        shard_rows = [row for row in sampled_rows if row["shard"] == shard]
        assert [row["place"] for row in shard_rows] == sorted(
            row["place"] for row in shard_rows
        )
        assert {"hot", "Z", None} <= {row["source"] for row in shard_rows}

    repartitioned_mix = mix_sources(
        documents(spark, rows[::-1], 5), weights, block_words=20, shard_words=2000
    )
    assert_same_rows(
        *(
            result.documents().select("doc_id", "shard", "place")
            for result in (repartitioned_mix, mix)
        )
    )


def test_handles_long_texts_missing_weights_and_empty_input(spark):
    docs_df = documents(
        spark, [(1, "w " * 300_000, "en", "a"), (2, "w " * 300_000, "en", "b")]
    )
    assert_same_rows(
        mix_sources(docs_df, {"a": 1, "gone": 1}).report().select("doc_id", "taken"),
        [(1, 600_000), (2, 0)],
    )
    empty_mix = mix_sources(documents(spark, []), {})
    assert empty_mix.report().count() == empty_mix.documents().count() == 0
