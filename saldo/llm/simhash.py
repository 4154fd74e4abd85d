"""Near-duplicate document detection using 64-bit SimHash fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from saldo.functions.columns import named_columns
from saldo.llm.documents import document_key, with_arrow_columns_from_text
from saldo.llm.groups import add_salt, aggregate_salted_groups, join_group_values
from saldo.llm.popcount_grid import find_spanning_edges
from saldo.operators.components import connected_components
from saldo.session import checkpoint, checkpoint_counted

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    Null text and text without words have fingerprint 0 and are linked as usual. Duplicate rows are preserved.
    Rows with a null id are grouped too, but ``component_id`` is null only if every id in the group is null.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    return grouped.selectExpr(
        "doc.id AS doc_id", "fingerprint", "first.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group: the one with the smallest id, nulls last."""
    representatives = (
        _assign_groups(docs, shingle_words, max_distance)
        .filter("doc = first")
        .groupBy("doc")
        .count()
    )
    representatives, duplicate_key_count = checkpoint_counted(
        representatives, "count > 1"
    )
    rows = docs.select(*named_columns(row="struct(*)", doc=document_key("text")))
    deduped = rows.join(
        representatives.filter("count = 1").hint("shuffle_hash"), "doc", "left_semi"
    )
    if duplicate_key_count:
        # Only rows with duplicate keys need the sort that deduplication requires.
        deduped = deduped.unionByName(
            rows.join(
                representatives.filter("count > 1"), "doc", "left_semi"
            ).dropDuplicates(["doc"])
        )
    return deduped.select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of ``text``, setting each bit by strict majority of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's document key (``doc``), ``fingerprint`` and group representative's key (``first``)."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    members = with_arrow_columns_from_text(
        docs.select("text", *named_columns(doc=document_key("text"))),
        "fingerprint bigint",
        lambda texts: [[fingerprint(text, shingle_words) for text in texts]],
    )
    members = add_salt(checkpoint(members.drop("text")), "doc")

    # Deduplicate fingerprints so that each is searched only once, however many documents share it.
    nodes = checkpoint(
        aggregate_salted_groups(members, ["fingerprint"], own_first="min(doc)")
    )
    components, _ = connected_components(
        find_spanning_edges(nodes.select("fingerprint"), max_distance)
    )
    linked = nodes.drop("salts").join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    linked = add_salt(linked, "fingerprint")
    representatives = join_group_values(
        linked,
        aggregate_salted_groups(linked, ["leader"], first="min(own_first)"),
        ["leader"],
    )
    groups = nodes.join(
        representatives.select("fingerprint", "first"), "fingerprint", "left"
    ).selectExpr("fingerprint", "salts", "coalesce(first, own_first) AS first")
    return join_group_values(members, groups, ["fingerprint"]).drop("salt")
