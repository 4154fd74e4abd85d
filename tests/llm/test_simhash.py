import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from saldo.llm.popcount_grid import embed_fingerprints, find_spanning_edges
from saldo.llm.queries import near_duplicates
from saldo.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from saldo.sources.tables import local_table
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_texts,
    with_clashing_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_simhash_clusters(texts: dict[int, str | None]) -> list[tuple]:
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    similar_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_id)
        for doc_id, cluster_id in find_connected_components(
            fingerprints, similar_pairs
        ).items()
    ]


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_near_duplicates_match_brute_force(spark, sample_dir):
    assert_same_rows(
        near_duplicates(spark, sample_dir),
        brute_force_simhash_clusters(sample_texts(sample_dir)),
    )


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "Two WORDS", "É é\x1c a\x0bb\x85c d", "a b " * 100_000],
    ids=len,
)
def test_fingerprint_matches_reference_for_edge_case_texts(text):
    assert fingerprint(text.encode(), 3) == to_signed_int64(plain_fingerprint(text))


@pytest.mark.parametrize("segment_bits", [2, 8])
def test_popcount_manhattan_distance_is_lower_bound_on_hamming_distance(segment_bits):
    a, b = np.random.default_rng(0).integers(2**64, size=(2, 500), dtype=np.uint64)
    popcounts = [
        np.unpackbits(x.view(np.uint8)).reshape(500, -1, segment_bits).sum(2, dtype=int)
        for x in (a, b)
    ]
    manhattan = np.bitwise_count(
        embed_fingerprints(a, segment_bits) ^ embed_fingerprints(b, segment_bits)
    )
    assert (manhattan == np.abs(popcounts[0] - popcounts[1]).sum(axis=1)).all()
    assert (manhattan <= np.bitwise_count(a ^ b)).all()


@pytest.mark.parametrize(
    ("distance", "segment_bits", "tile_side"),
    [(3, 2, 512), (3, 2, 4), (1, 8, 4), (4, 4, 16)],
)
def test_spanning_edges_produce_same_components_as_brute_force(
    spark, as_if_huge, distance, segment_bits, tile_side
):
    rng = Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    for parent in [*fingerprints * 2, *[fingerprints[5]] * 200]:
        fingerprints.append(
            parent
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
        )
    fingerprints = set(fingerprints)
    fingerprints_df = local_table(
        spark, [(to_signed_int64(bits),) for bits in fingerprints], "fingerprint bigint"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in collect_rows(
            find_spanning_edges(fingerprints_df, distance, segment_bits, tile_side)
        )
    ]
    similar_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, similar_pairs
    )


def test_deduplication_keeps_one_row_per_cluster(spark, as_if_huge):
    rng = Random(0)
    original = generate_text(rng, 1500)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *[original] * 40,
                *(f"{original} {generate_text(rng, 6)}" for _ in range(60)),
            ]
        )
    )
    texts |= {200 + n: generate_text(rng, 40) for n in range(20)}
    rows = [
        *texts.items(),
        (200, texts[200]),
        (None, original),
        (None, "a text without an id"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "fingerprint")

    cluster_ids = {
        doc_id: cluster_id
        for doc_id, _, cluster_id in brute_force_simhash_clusters(texts)
    }
    assert len(set(map(plain_fingerprint, texts.values()))) > len(
        set(cluster_ids.values())
    )
    expected = [
        *cluster_ids.items(),
        (200, 200),
        (None, len(EDGE_CASE_TEXTS)),
        (None, None),
    ]
    assert_same_rows(find_near_duplicate_groups(docs_df).drop("fingerprint"), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "fingerprint"),
        [(doc_id, "mine") for doc_id in {*cluster_ids.values(), None}],
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
