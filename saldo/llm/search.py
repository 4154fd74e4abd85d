"""Exact top-k inner product search over a sharded M-tree index.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors cannot cause skew. Each shard
is indexed by one M-tree, stored as a table of pages. Queries are partitioned into blocks of bounded size; every
block is searched against every tree, and the per-shard results are merged into a global top-k for each query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from saldo.functions.columns import let, named_columns
from saldo.llm.mtree import NO_SCORE, ROOT, MTree, Page
from saldo.session import checkpoint, shuffle_partitions

_PAGE_DDL = (
    "shard int, page int, sphere bigint, leaf boolean, targets array<bigint>, objects array<bigint>, "
    "radii array<double>, parent_distances array<double>"
)
_RESULT_DDL = "query_id bigint, vec_id bigint, score bigint"
_MIN_SHARD_SIZE = 2000


@dataclass(frozen=True)
class VectorIndex:
    """An index with one M-tree per shard. ``pages`` is a regular DataFrame that can be persisted and reused."""

    pages: DataFrame
    shards: int

    @classmethod
    def from_pages(cls, pages: DataFrame) -> VectorIndex:
        return cls(pages, pages.selectExpr("coalesce(max(shard), 0) + 1").first()[0])

    def further_pages(self, vectors: DataFrame, **index_options: int) -> DataFrame:
        """Return the pages to append to add quantised ``vectors``. ``index_options`` are passed to ``build_index``.

        New vectors go into new shards, so existing pages are unchanged. Ids that are already indexed are skipped.
        """
        indexed_ids = self.pages.filter("leaf").selectExpr("explode(targets) AS vec_id")
        pages = build_index(
            checkpoint(vectors.join(indexed_ids, "vec_id", "left_anti")),
            **index_options,
        ).pages
        return pages.withColumn("shard", pages["shard"] + self.shards)


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantising each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Drops null ids, null vectors, vectors with a null or non-finite component, and vectors whose norm is large enough
    that scores could overflow 64 bits. Rows are deduplicated by id, keeping the smallest vector.
    """
    vector = let(
        "IF(aggregate(scaled, 0D, (total, x) -> total + x * x) < 9E18, transform(scaled, x -> floor(x)), NULL)",
        scaled=f"transform(embedding, x -> {scale} * DOUBLE(x))",
    )
    vectors = embeddings.filter("vec_id IS NOT NULL").select(
        *named_columns(vec_id="BIGINT(vec_id)", vector=vector)
    )
    return checkpoint(
        vectors.groupBy("vec_id")
        .agg(*named_columns(vector="min(vector)"))
        .filter("vector IS NOT NULL")
    )


def build_index(
    vectors: DataFrame, page_size: int = 128, shard_values: int = 1 << 22
) -> VectorIndex:
    """Index quantised ``vectors``. Each shard has about ``shard_values`` components, or fewer to avoid idle cores."""
    if page_size < 2:
        raise ValueError("a page holds at least two entries")
    count, dimension = _get_count_and_dimension(vectors)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(count * max(dimension, page_size) / shard_values),
        min(cores, count // _MIN_SHARD_SIZE),
        1,
    )
    sharded = vectors.selectExpr(
        "vec_id", "vector", f"INT(pmod(xxhash64(vec_id), {num_shards})) AS shard"
    )
    pages = _group_round_robin(sharded, "shard").applyInArrow(
        lambda shard: _build_tree(shard, page_size), _PAGE_DDL
    )
    return VectorIndex(checkpoint(pages), num_shards)


def top_k(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    block_values: int = 1 << 22,
) -> DataFrame:
    """Return the top ``k`` matches per quantised query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Ties are broken by ascending id. A query with fewer than ``k`` candidates returns all of them. ``skip_own``
    excludes the vector with the same id as the query. If dimensions differ, the shorter vector is zero-padded.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    count, dimension = _get_count_and_dimension(queries)
    num_blocks = max(math.ceil(count * (dimension + 2 * k) / block_values), 1)
    # The cogroup key ``visit`` identifies a (shard, query block) pair as ``shard * num_blocks + block``.
    block_expr = f"INT(pmod(xxhash64(vec_id), {num_blocks}))"
    replicated_queries = queries.selectExpr(
        "vec_id",
        "vector",
        f"explode(sequence({block_expr}, {index.shards * num_blocks - 1}, {num_blocks})) AS visit",
    )
    pages = index.pages.selectExpr(
        "*",
        f"explode(sequence(shard * {num_blocks}, (shard + 1) * {num_blocks} - 1)) AS visit",
    )
    candidates = (
        _group_round_robin(pages, "visit")
        .cogroup(_group_round_robin(replicated_queries, "visit"))
        .applyInArrow(
            lambda tree, block: _search_tree(tree, block, k, skip_own), _RESULT_DDL
        )
    )
    rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    return candidates.selectExpr(
        "query_id", f"{rank} AS rank", "vec_id", "score"
    ).filter(f"rank <= {k}")


def _get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    return tuple(
        vectors.selectExpr("count(*)", "coalesce(max(size(vector)), 0)").first()
    )


def _group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Group by an integer column, assigning groups round-robin to a fixed number of partitions.

    Groups are compute-heavy for their size, so hashing two into the same partition would double the stage's runtime.
    """
    return df.repartitionById(shuffle_partitions(df.sparkSession), group_col).groupBy(
        group_col
    )


def _to_matrix(vectors: pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``dimension``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(dimension, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimension]


def _build_tree(shard: pa.Table, page_size: int) -> pa.Table:
    dimension = max(pc.max(pc.list_value_length(shard["vector"])).as_py(), 1)
    tree = MTree.bulk_load(
        shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], dimension), page_size
    )
    pages = tree.pages.values()
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(pages)),
            "page": pa.array(list(tree.pages), pa.int32()),
            "sphere": pa.repeat(tree.sphere, len(pages)),
            "leaf": [page.leaf for page in pages],
            "targets": [page.targets for page in pages],
            "objects": [page.objects.ravel() for page in pages],
            "radii": [page.radii for page in pages],
            "parent_distances": [page.parent_distances for page in pages],
        }
    )


def _read_tree(table: pa.Table) -> MTree:
    pages = {}
    columns = table.select(["targets", "objects", "radii", "parent_distances"]).columns
    arrays = ([value.values.to_numpy() for value in column] for column in columns)
    for page_id, is_leaf, targets, objects, *distances in zip(
        table["page"].to_pylist(), table["leaf"].to_pylist(), *arrays
    ):
        pages[page_id] = Page(
            is_leaf, targets, objects.reshape(len(targets), -1), *distances
        )
    return MTree(pages, table["sphere"][0].as_py())


def _search_tree(
    pages: pa.Table, queries: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    if not len(pages) or not len(queries):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.zeros(0, np.int64))
        )
    tree = _read_tree(pages)
    query_ids = queries["vec_id"].to_numpy()
    ids, scores = tree.search(
        query_ids,
        _to_matrix(queries["vector"], tree.pages[ROOT].objects.shape[1]),
        k,
        skip_own,
    )
    found = scores != NO_SCORE
    return pa.table(
        {
            "query_id": np.repeat(query_ids, found.sum(axis=1)),
            "vec_id": ids[found],
            "score": scores[found],
        }
    )
