import math

import numpy as np
import pytest

from saldo.llm.mtree import MTree
from saldo.llm.queries import nearest_vectors
from saldo.llm.search import VectorIndex, build_index, quantise_embeddings, top_k
from saldo.sources.tables import local_table
from tests.helpers import assert_same_rows, assert_same_table, run_reference_query
from tests.llm.corpus import physical_plan, with_clashing_columns


def embeddings(spark, rows):
    return local_table(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k):
    for query_id in query_ids:
        candidates = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], v)), i)
            for i, v in vectors.items()
            if i != query_id
        )
        yield from (
            (query_id, rank, neighbour_id, -negated_score)
            for rank, (negated_score, neighbour_id) in enumerate(candidates[:k], 1)
        )


def generate_clustered_vectors(rng, count, spread):
    centres = rng.integers(-200, 200, (20, 8))
    return centres[rng.integers(20, size=count)] + rng.integers(spread, size=(count, 8))


def test_nearest_vectors_match_reference_sql(spark, sample_dir):
    assert_same_table(
        nearest_vectors(spark, sample_dir),
        run_reference_query(sample_dir, "nearest_vectors"),
    )


@pytest.mark.parametrize("page_size", [2, 7, 64])
@pytest.mark.parametrize(
    ("spread", "scale"), [(1, 1), (3, 1), (300, 1), (2, 4_000_001)]
)
def test_mtree_search_is_exact_for_ties_duplicates_and_large_values(
    page_size, spread, scale
):
    rng = np.random.default_rng(page_size)
    vectors = generate_clustered_vectors(rng, 300, spread) * scale + rng.integers(
        2, size=(300, 8)
    )
    ids = rng.permutation(300)
    vectors[:100] = vectors[0]
    neighbour_ids, scores = MTree.bulk_load(ids, vectors, page_size).search(
        ids[::9], vectors[::9], 5, together=8
    )
    expected = brute_force_top_k(
        dict(zip(ids.tolist(), vectors.tolist())), ids[::9].tolist(), 5
    )
    assert list(zip(neighbour_ids.ravel().tolist(), scores.ravel().tolist())) == [
        row[2:] for row in expected
    ]


def test_mtree_prunes_most_distance_computations_on_clustered_vectors():
    vectors = generate_clustered_vectors(np.random.default_rng(0), 5000, 20)
    ids = np.arange(5000)
    tree = MTree.bulk_load(ids, vectors, 32)
    assert max(len(page.targets) for page in tree.pages.values()) <= 32
    tree.search(ids[:50], vectors[:50], 5, together=1)
    assert tree.distances_computed < 0.15 * 50 * 5000


def test_top_k_handles_edge_case_vectors_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    valid_vectors = dict(enumerate(rng.normal(size=(200, 4)).tolist()))
    valid_vectors |= {n: valid_vectors[0] for n in range(200, 300)} | {
        -1: [],
        -2: [0.0] * 4,
        -3: [1.0, -0.001],
        -4: [0.5] * 9,
    }
    invalid_rows = [
        (400, None),
        (401, [None, 1.0]),
        (402, [math.nan]),
        (403, [math.inf, 1.0]),
        (404, [1e30]),
        (None, [9.0]),
    ]
    embeddings_df = with_clashing_columns(
        embeddings(
            spark, [*valid_vectors.items(), *invalid_rows, (5, valid_vectors[5])]
        ),
        "vector",
        "scaled",
        "x",
    )
    vectors_df = quantise_embeddings(embeddings_df)
    index = build_index(vectors_df, page_size=4, shard_values=500)
    assert index.shards > 3
    quantised = {
        n: [math.floor(256 * x) for x in vector] for n, vector in valid_vectors.items()
    }
    assert_same_rows(
        top_k(index, vectors_df, 5, block_values=2000),
        brute_force_top_k(quantised, quantised, 5),
    )


def test_shards_are_distributed_evenly_across_tasks(spark):
    vectors_df = quantise_embeddings(
        embeddings(spark, [(n, [n / 7, 1.0]) for n in range(200)])
    )
    index = build_index(vectors_df, page_size=4, shard_values=100)
    assert (
        index.pages.selectExpr("count(DISTINCT _metadata.file_name)").first()[0]
        == index.shards
        == 8
    )
    assert "hashpartitioning(visit" not in physical_plan(top_k(index, vectors_df, 5))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_candidates_than_k(spark, count):
    vectors_df = quantise_embeddings(
        embeddings(spark, [(n, [1.0]) for n in range(count)])
    )
    quantised = {n: [256] for n in range(count)}
    assert_same_rows(
        top_k(build_index(vectors_df), vectors_df, 5),
        brute_force_top_k(quantised, quantised, 5),
    )


def test_appending_to_stored_index_adds_new_vectors_and_skips_existing_ids(
    spark, tmp_path
):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(60, 3)).tolist()))
    index_path = str(tmp_path / "index")
    index_options = {"page_size": 4, "shard_values": 60}
    build_index(
        quantise_embeddings(embeddings(spark, rows[:40])), **index_options
    ).pages.write.parquet(index_path)
    incoming_df = quantise_embeddings(
        embeddings(spark, [(0, [9.0, 9.0, 9.0]), *rows[30:]])
    )
    VectorIndex.from_pages(spark.read.parquet(index_path)).further_pages(
        incoming_df, **index_options
    ).write.parquet(index_path, "append")

    result_df = top_k(
        VectorIndex.from_pages(spark.read.parquet(index_path)),
        quantise_embeddings(embeddings(spark, rows)),
        5,
    )
    quantised = {n: [math.floor(256 * x) for x in vector] for n, vector in rows}
    assert_same_rows(result_df, brute_force_top_k(quantised, quantised, 5))
