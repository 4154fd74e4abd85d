"""Hot key detection and salted joins for skewed data.

A settlement account can appear in a third of all postings. Aggregations tolerate this skew because Spark
partially aggregates rows before the shuffle. Joins and windows over individual postings do not.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from saldo.functions.columns import is_in, sql_list, named_columns
from saldo.operators.portions import repartition_by_rows
from saldo.session import shuffle_partitions

# Session config keys and defaults: the minimum row count at which a key is worth splitting,
# and the maximum row count of a broadcast table, where a wide row counts as several.
HOT_KEY_ROWS = ("spark.saldo.hotKeyRows", "100000")
BROADCAST_ROWS = ("spark.saldo.broadcastRows", "1000000")

_NARROW_ROW_VALUES, _ARRAY_LENGTH = 4, 16


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({sql_list(keys)})"


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot key, indexed by key hash.

    The choice of hot keys affects only how work is distributed, never the result.
    """

    pieces_by_hash: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def contains(self, keys: Sequence[str]) -> str:
        """Return a SQL predicate that checks whether the row's key is hot."""
        return is_in(
            _key_hash(keys), (f"{key_hash}L" for key_hash in self.pieces_by_hash)
        )

    def _pieces(self, keys: Sequence[str]) -> str:
        """Return a SQL expression for the salt bucket count of the row's key, 1 if it is not hot."""
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, bucket_count in self.pieces_by_hash.items():
            hashes_by_bucket_count[bucket_count].append(f"{key_hash}L")
        cases = (
            f"WHEN {is_in(_key_hash(keys), hashes)} THEN {n}"
            for n, hashes in hashes_by_bucket_count.items()
        )
        return f"CASE {' '.join(cases)} ELSE 1 END"

    def spread(self, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a ``salt`` column that assigns each fact to one of its key's buckets. No-op without hot keys.

        The salt includes the input partition ID, so that even identical facts are distributed. It does not
        depend on row order, so a retried task salts its rows the same way.
        """
        if not self:
            return facts
        salt_expr = f"pmod(hash(spark_partition_id(), {sql_list(facts.columns)}), {self._pieces(keys)})"
        return facts.selectExpr(
            "*", f"IF({self.contains(keys)}, {salt_expr}, 0) AS salt"
        )

    def repeat(self, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each lookup row once per ``salt`` value of its key. No-op without hot keys."""
        return (
            lookup.selectExpr(
                "*", f"explode(sequence(0, {self._pieces(keys)} - 1)) AS salt"
            )
            if self
            else lookup
        )


NO_HOT_KEYS = HotKeys()


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: float = math.inf
) -> HotKeys:
    """Find the keys that would each fill more than half of an average shuffle partition.

    There can be at most twice as many hot keys as partitions. A frequent-items sketch finds them in one
    pass over the key columns, without shuffling the rows. For rows that are expensive to process,
    ``min_rows`` lowers the threshold for splitting a key.
    """
    return find_hot_keys_with_aggregates(rows, keys, min_rows)[0]


def find_hot_keys_with_aggregates(
    rows: DataFrame, keys: Sequence[str], min_rows: float = math.inf, **aggregates: str
) -> tuple[HotKeys, Row]:
    """Find hot keys like ``find_hot_keys`` and compute global ``aggregates`` in the same pass."""
    spark = rows.sparkSession
    max_hot_keys = 2 * shuffle_partitions(spark)
    max_items_tracked = min(max(8 * max_hot_keys, 1000), 1_000_000)
    sketch = f"approx_top_k({_key_hash(keys)}, {min(max_hot_keys, max_items_tracked)}, {max_items_tracked})"
    summary = rows.agg(
        *named_columns(rows="count(*)", frequent=sketch, **aggregates)
    ).first()
    half_partition_rows = summary["rows"] / max_hot_keys
    threshold = max(
        half_partition_rows, min(min_rows, int(spark.conf.get(*HOT_KEY_ROWS)))
    )
    bucket_counts = {
        key_hash: 2 ** math.ceil(math.log2(2 * count / half_partition_rows))
        for key_hash, count in summary["frequent"]
        if count > threshold
    }
    return HotKeys(bucket_counts), summary


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    how: str = "left",
    also_on: Sequence[str] = (),
    condition: str = "true",
    equal: str = "=",
    fact_count: int = 0,
) -> DataFrame:
    """Join on ``keys``, salting hot keys to distribute their facts across tasks.

    ``also_on`` lists additional equi-join columns, and ``condition`` is an extra join predicate. ``how`` is
    ``inner`` or a left join. Pass ``equal="<=>"`` for a null-safe join. Only the lookup rows of hot keys are
    replicated. If ``fact_count`` is given, partitions are sized by row count.
    """
    key_aliases = {
        key: f"lookup_{key}"
        for key in (*keys, *also_on, *(["salt"] if hot_keys else []))
    }
    join_condition = " AND ".join(
        [*(f"{key} {equal} {alias}" for key, alias in key_aliases.items()), condition]
    )
    salted_facts = repartition_by_rows(
        hot_keys.spread(facts, keys), list(key_aliases), fact_count
    )
    replicated_lookup = repartition_by_rows(
        hot_keys.repeat(lookup, keys), list(key_aliases), fact_count
    ).withColumnsRenamed(key_aliases)
    return salted_facts.join(replicated_lookup, F.expr(join_condition), how).drop(
        "salt", *key_aliases.values()
    )


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if ``rows`` is small enough given its ``row_count``, otherwise a sort-merge join."""
    return rows.hint("broadcast" if _can_broadcast(rows, row_count) else "merge")


def broadcast_or_salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    lookup_count: int,
    keys: Sequence[str],
    equal: str = "=",
) -> DataFrame:
    """Left join a lookup of known size, using a broadcast join if it is small and a salted join otherwise."""
    hot_keys = (
        NO_HOT_KEYS
        if _can_broadcast(lookup, lookup_count)
        else find_hot_keys(facts, keys)
    )
    return salted_join(
        facts, broadcast_if_small(lookup, lookup_count), keys, hot_keys, equal=equal
    )


def _can_broadcast(rows: DataFrame, row_count: int) -> bool:
    width_factor = max(_estimate_value_count(rows.schema) / _NARROW_ROW_VALUES, 1)
    return row_count * width_factor <= int(rows.sparkSession.conf.get(*BROADCAST_ROWS))


def _estimate_value_count(dtype: DataType) -> int:
    if isinstance(dtype, StructType):
        return sum(
            _estimate_value_count(struct_field.dataType) for struct_field in dtype
        )
    return (
        _ARRAY_LENGTH * _estimate_value_count(dtype.elementType)
        if isinstance(dtype, ArrayType)
        else 1
    )
