"""Document-level text statistics, computed per row with SQL functions in ``O(n log n)`` time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from saldo.functions.columns import let, sql_list, quoted
from saldo.llm.documents import WORD_PATTERN

_SYMBOL = quoted("[#*$%&|<>]")
_CAPITAL = quoted(r"\p{Lu}")
_NON_LETTER = quoted(r"[^\p{L}\p{M}]")
_WINDOW_WORDS = 3


def compute_text_statistics(
    docs: DataFrame, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``passthrough_cols`` and the following counts for ``text``, all 0 if it is null or empty:

    - ``n_words`` and ``word_chars``: words and the code points they contain;
    - ``n_symbols``, ``n_capitals`` and ``n_non_letters``: code points of each class within words;
    - ``n_lines`` and ``n_dup_lines``: lines containing a word, and those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    """
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(chars)",
        "n_symbols": f"regexp_count(chars, {_SYMBOL})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words(),
        "n_lines": "size(lines)",
        "n_capitals": f"regexp_count(chars, {_CAPITAL})",
        "n_non_letters": f"regexp_count(chars, {_NON_LETTER})",
    }
    stats_expr = let(
        f"array(struct({sql_list(f'BIGINT({count}) AS {name}' for name, count in counts.items())}))",
        words=f"regexp_extract_all(coalesce(text, ''), {WORD_PATTERN}, 0)",
        chars="concat_ws('', words)",
        lines=rf"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE {WORD_PATTERN})",
    )
    return docs.selectExpr(*passthrough_cols, f"inline({stats_expr})")


def _count_repeated_words() -> str:
    """Build SQL that counts the ``words`` covered by repeated n-grams.

    Sorting integers is cheap, so each n-gram is first packed into one: its hash in the upper 32 bits and its position
    in the lower 32. Only n-grams with duplicate hashes are then sorted by text, which makes the count exact.
    """
    ngram = sql_list(f"words[start + {offset}]" for offset in range(_WINDOW_WORDS))
    starts = f"sequence(0, size(words) - {_WINDOW_WORDS})"
    candidates = f"transform({_find_adjacent_duplicates('hashed', 'shiftright({}, 32)')}, packed -> INT(packed & {2**31 - 1}))"
    with_phrase = f"start -> struct(concat_ws(' ', {ngram}) AS phrase, start AS start)"
    to_positions = f"found -> array({sql_list(f'found.start + {offset}' for offset in range(_WINDOW_WORDS))})"
    count = let(
        f"size(array_distinct(flatten(transform({_find_adjacent_duplicates('spelled', '{}.phrase')}, {to_positions}))))",
        hashed=f"sort_array(transform({starts}, start -> shiftleft(xxhash64({ngram}), 32) | start))",
        spelled=f"sort_array(transform({candidates}, {with_phrase}))",
    )
    return f"IF(size(words) <= {_WINDOW_WORDS}, 0, {count})"


def _find_adjacent_duplicates(items: str, key_template: str) -> str:
    """Build SQL that keeps sorted ``items`` sharing a key with a neighbour. ``{}`` in ``key_template`` is the item."""
    key, prev_key, next_key = (
        key_template.format(item)
        for item in ("item", f"get({items}, i - 1)", f"get({items}, i + 1)")
    )
    return f"filter({items}, (item, i) -> {key} = {prev_key} OR {key} = {next_key})"
