"""Deduplicate passages of three or more lines across the corpus, keeping the first occurrence.

Sliding windows of three consecutive lines are hashed to 128 bits and grouped across the corpus. Every
occurrence after the first is marked as a duplicate, and the lines it covers are merged into ranges and
removed. Only hashes are aggregated; the texts are shuffled once, for the join with their ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from saldo.functions.columns import let, sql_list, named_columns
from saldo.llm.documents import WORD_PATTERN, document_key
from saldo.llm.groups import add_salt, aggregate_salted_groups, join_group_values
from saldo.session import checkpoint

_LINES = r"split(text, '\n', -1)"
_WINDOW_HASH = ("high", "low")


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate line windows from ``text``, keeping the first occurrence of each.

    Adds ``removed_ranges`` (zero-based ``first`` and ``last`` line) and ``n_removed_lines``. Lines are split on
    ``\\n`` and compared exactly. Windows skip blank lines, which are removed only from inside a duplicate window.
    Occurrences are ordered by ``doc_id`` (nulls last), then by position, so repeats within a text are removed too.

    Texts that are null, empty or shorter than a window are unchanged. A text with all its lines removed becomes
    empty. Rows with the same id and text count as one document and get the same result; other rows that share
    an id are ordered by text hash.
    """
    if window < 1:
        raise ValueError("a window has at least one line")
    windows_df = add_salt(checkpoint(_hash_line_windows(docs, window)), "doc, first")
    window_stats_df = aggregate_salted_groups(
        windows_df,
        _WINDOW_HASH,
        earliest="min(struct(doc, first))",
        occurrences="count(*)",
    )
    duplicates_df = join_group_values(
        windows_df, window_stats_df.filter("occurrences > 1"), _WINDOW_HASH, "inner"
    ).filter("struct(doc, first) > earliest")
    ranges_df = duplicates_df.groupBy("doc").agg(
        *named_columns(ranges=_merged("sort_array(collect_set(struct(first, last)))"))
    )

    keyed_df = docs.drop("removed_ranges", "n_removed_lines").select(
        *named_columns(row="struct(*)", doc=document_key("text"))
    )
    joined_df = keyed_df.join(ranges_df.hint("shuffle_hash"), "doc", "left")
    (deduplicated_text,) = named_columns(
        text=f"IF(ranges IS NULL, row.text, {let(_remove_line_ranges('ranges'), text='row.text', lines=_LINES)})"
    )
    return joined_df.select(
        joined_df["row"].withField("text", deduplicated_text).alias("row"), "ranges"
    ).select(
        "row.*",
        *named_columns(
            removed_ranges="coalesce(ranges, array())",
            n_removed_lines="coalesce(aggregate(ranges, 0, (lines, cut) -> lines + cut.last - cut.first + 1), 0)",
        ),
    )


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per window, with its ``doc`` key, ``first`` and ``last`` line and both halves of its hash."""
    hashed_lines = f"transform({_LINES}, (line, i) -> IF(line RLIKE {WORD_PATTERN}, struct(i AS i, xxhash64(line) AS hash), NULL))"
    hashes = [f"lines[n + {offset}].hash" for offset in range(window)]
    window_struct = f"""named_struct(
        'first', line.i, 'last', lines[n + {window - 1}].i,
        'high', xxhash64({sql_list(hashes)}), 'low', xxhash64({window}, {sql_list(reversed(hashes))}))"""
    windows_expr = let(
        f"transform(slice(lines, 1, greatest(size(lines) - {window - 1}, 0)), (line, n) -> {window_struct})",
        lines=f"array_compact({hashed_lines})",
    )
    keyed_df = docs.filter("text IS NOT NULL").select(
        *named_columns(doc=document_key("text"), text="text")
    )
    return keyed_df.selectExpr("doc", f"inline({windows_expr})")


def _merged(windows_expr: str) -> str:
    """Return SQL that merges overlapping or adjacent sorted windows into line ranges.

    A window that starts later also ends later, so only neighbouring windows need to be compared.
    """
    range_starts = (
        "filter(covered, (w, i) -> i = 0 OR w.first > get(covered, i - 1).last + 1)"
    )
    range_ends = "filter(covered, (w, i) -> i = size(covered) - 1 OR get(covered, i + 1).first > w.last + 1)"
    return let(
        f"zip_with({range_starts}, {range_ends}, (a, b) -> named_struct('first', a.first, 'last', b.last))",
        covered=windows_expr,
    )


def _remove_line_ranges(ranges_expr: str) -> str:
    """Return SQL that rebuilds the text from the ``lines`` outside the given ranges, in linear time."""
    starts = f"concat(array(0), transform({ranges_expr}, cut -> cut.last + 1))"
    ends = f"concat(transform({ranges_expr}, cut -> cut.first), array(size(lines)))"
    retained_segments = f"zip_with({starts}, {ends}, (a, b) -> IF(a < b, transform(sequence(a, b - 1), i -> lines[i]), array()))"
    return rf"array_join(flatten({retained_segments}), '\n')"
