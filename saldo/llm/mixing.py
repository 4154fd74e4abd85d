"""Mix sources by target weight into shards that are each an unbiased sample of the mix.

1. Convert the weights to a target word count per source.
2. Concatenate each source's documents in a seeded random order, repeating until the target is reached. Split
   that stream into fixed-size blocks and assign each whole document to the block containing its midpoint.
   The number of blocks is the source's exact quota.
3. Split the quotas across shards with a tree of multivariate hypergeometric draws. Each shard gets a disjoint
   slice of a permutation of each source's blocks (see ``splitting_tree``).
4. Shuffle the documents within each shard.

Planning uses only ids and sizes. No step sorts a whole source in one task or sorts the corpus globally.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.columns import named_columns
from saldo.llm.documents import WORD_PATTERN, document_key
from saldo.llm.splitting_tree import MAX_BLOCKS, assign_blocks_to_shards
from saldo.operators.ordered import THROUGH_CURRENT_ROW, over
from saldo.operators.skew import broadcast_or_salted_join
from saldo.session import checkpoint, shuffle_partitions
from saldo.sources.tables import local_table

Weights = Mapping[str | None, float]

_DOCUMENT_KEY = document_key("text", "source IS NULL", "source")


@dataclass(frozen=True)
class Mix:
    """A sampling plan for ``docs``. ``placements`` has one row per sampled document and epoch."""

    docs: DataFrame
    sizes: DataFrame
    placements: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``source`` per input row."""
        sample_counts_df = self.placements.groupBy("doc").count()
        return self.sizes.join(sample_counts_df, "doc", "left").selectExpr(
            "doc.id AS doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(count, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with their ``epoch``, partitioned by ``shard`` and sorted by the random key ``place``."""
        keyed_df = self.docs.drop("epoch", "shard", "place").select(
            *named_columns(row="struct(*)", doc=_DOCUMENT_KEY)
        )
        sampled_df = keyed_df.join(self.placements.hint("shuffle_hash"), "doc").select(
            "row.*", "epoch", "shard", "place"
        )
        return sampled_df.repartition("shard").sortWithinPartitions("shard", "place")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 4096,
    shard_words: int = 1 << 20,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``share`` times the word count of ``docs``, split across ``source`` values by ``weights``.

    Each document is sampled at most ``max_epochs`` times, and each source is within half a document of its
    target. The mix is deterministic for the same documents and seed, regardless of partitioning.

    Null is a valid source and a valid id. Sources without a weight are excluded, as are texts that are null or
    have no words. Duplicate rows (same id, source and text) are all counted and are sampled together.
    """
    if (
        share < 0
        or min(max_epochs, block_words, shard_words) < 1
        or min(weights.values(), default=0) < 0
    ):
        raise ValueError(
            "share and weights cannot be negative; epochs, blocks and shards are at least 1"
        )
    spark = docs.sparkSession
    sizes_df = checkpoint(
        docs.select(
            *named_columns(
                doc=_DOCUMENT_KEY,
                source="source",
                size=f"BIGINT(regexp_count(coalesce(text, ''), {WORD_PATTERN}))",
            )
        )
    )
    # A stripe is a range of hashes (``ticket``) within a source, so even the largest source is summed across all tasks.
    stripe_expr = f"named_struct('source', source, 'no', shiftright(ticket, {62 - shuffle_partitions(spark).bit_length()}))"
    hashed_df = sizes_df.selectExpr("*", f"xxhash64({seed}, doc) AS ticket").selectExpr(
        "*", f"{stripe_expr} AS stripe"
    )
    stripes_df = checkpoint(_stripe_offsets(hashed_df))

    source_sizes, total_words = _count_source_words(stripes_df, list(weights))
    targets = allocate_capped_targets(
        list(weights.values()),
        [max_epochs * size for size in source_sizes],
        share * total_words,
    )
    block_words = max(block_words, math.ceil(2 * sum(targets) / MAX_BLOCKS))
    quotas = np.array([math.ceil(target / block_words) for target in targets], np.int64)
    block_shards_df = assign_blocks_to_shards(
        spark, quotas, max(math.ceil(sum(targets) / shard_words), 1), seed
    )

    stripes_df = _add_source_targets(stripes_df, list(weights), targets).drop("source")
    sampled_df = (
        _assign_document_positions(hashed_df, stripes_df)
        .selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .selectExpr("*", "epoch * source_size + middle AS position")
        .filter("position < target")
        .selectExpr(
            "doc", "epoch", "source_no", f"floor(position / {block_words}) AS block"
        )
    )
    placements_df = sampled_df.join(block_shards_df, ["source_no", "block"]).selectExpr(
        "doc", "epoch", "shard", f"xxhash64({seed}, shard, epoch, doc) AS place"
    )
    return Mix(docs, hashed_df.join(stripes_df, "stripe"), placements_df)


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float]
) -> dict[str | None, float]:
    """Assign weights by cycling through ``pattern``, with sources sorted by code point and null last."""
    sources = docs.select("source").distinct().toArrow()["source"].to_pylist()
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)), cycle(pattern)
        )
    )


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: float
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to sources with remaining capacity."""
    targets = [0.0] * len(weights)
    exact_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(total)
    remaining_weight = sum(exact_weights.values())
    for source in sorted(
        exact_weights, key=lambda source: caps[source] / exact_weights[source]
    ):
        target = min(
            remaining_words * exact_weights[source] / remaining_weight, caps[source]
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


def _stripe_offsets(hashed_df: DataFrame) -> DataFrame:
    """Return each ``stripe`` with its ``source``, ``words``, word offset in the source (``before``) and ``source_size``."""
    stripes_df = (
        hashed_df.groupBy("stripe")
        .agg(*named_columns(words="sum(size)"))
        .selectExpr("*", "stripe.source AS source")
    )
    return stripes_df.select(
        "*",
        *named_columns(
            before=f"sum(words) {over(['source'], ['stripe.no'], THROUGH_CURRENT_ROW)} - words",
            source_size="sum(words) OVER (PARTITION BY source)",
        ),
    )


def _add_source_targets(
    stripes_df: DataFrame, sources: Sequence[str | None], targets: Sequence[float]
) -> DataFrame:
    """Add each stripe's ``source_no`` (the index in ``sources``, or null if unlisted) and its source's ``target``."""
    target_rows = list(zip(sources, range(len(sources)), targets))
    targets_df = local_table(
        stripes_df.sparkSession,
        target_rows,
        "source string, source_no int, target double",
    )
    return broadcast_or_salted_join(
        stripes_df, targets_df, len(target_rows), ["source"], equal="<=>"
    ).fillna(0.0, ["target"])


def _count_source_words(
    stripes_df: DataFrame, sources: Sequence[str | None]
) -> tuple[list[int], int]:
    """Return the word counts of ``sources`` and the corpus total. Unlisted sources are collected as a single row."""
    indexed_df = _add_source_targets(stripes_df, sources, [0.0] * len(sources))
    word_counts = dict(indexed_df.groupBy("source_no").agg(F.sum("words")).collect())
    return [word_counts.get(source_no, 0) for source_no in range(len(sources))], sum(
        word_counts.values()
    )


def _assign_document_positions(
    hashed_df: DataFrame, stripes_df: DataFrame
) -> DataFrame:
    """Return each document that has words, with its midpoint offset (``middle``) within one epoch of its source."""
    lengths_df = (
        hashed_df.filter("size > 0")
        .groupBy("stripe", "ticket", "doc")
        .agg(*named_columns(length="sum(size)"))
    )
    midpoint_expr = f"before + sum(length) {over(['stripe'], ['ticket', 'doc'], THROUGH_CURRENT_ROW)} - length / 2"
    return lengths_df.join(stripes_df, "stripe").select(
        "doc",
        "source_no",
        "source_size",
        "target",
        *named_columns(middle=midpoint_expr),
    )
