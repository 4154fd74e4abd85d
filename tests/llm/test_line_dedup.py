from random import Random

import pytest

from saldo.llm.line_dedup import remove_repeated_lines
from saldo.llm.queries import deduplicated_lines
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    by_id,
    documents,
    sample_texts,
    with_clashing_columns,
)


def brute_force_line_dedup(texts: dict[int, str], window_size: int = 3):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), set()
        non_blank_indices = [n for n, line in enumerate(lines) if line.encode().split()]
        for indices in zip(
            *(non_blank_indices[offset:] for offset in range(window_size))
        ):
            if (window := tuple(lines[n] for n in indices)) in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), len(removed)


def test_sample_matches_brute_force(spark, sample_dir):
    result_df = deduplicated_lines(spark, sample_dir)
    assert_no_python_udfs(result_df)
    assert_same_rows(
        result_df.select("doc_id", "text", "n_removed_lines"),
        brute_force_line_dedup(sample_texts(sample_dir)),
    )


@pytest.mark.parametrize("size", [1, 3])
def test_handles_overlapping_windows_hot_keys_and_long_texts(spark, as_if_huge, size):
    rng = Random(size)
    texts = {
        n: "\n".join(rng.choices([*"abcdefg", "", " "], k=rng.randint(0, 14)))
        for n in range(200)
    }
    texts |= {n: f"own {n}\nall\nrights\nreserved" for n in range(200, 320)}
    texts[400] = "\n".join(str(rng.randrange(50)) for _ in range(100_000))
    result_df = remove_repeated_lines(documents(spark, texts.items()), size)
    assert_same_rows(
        result_df.select("doc_id", "text", "n_removed_lines"),
        brute_force_line_dedup(texts, size),
    )


def test_merges_removed_lines_into_ranges(spark):
    docs_df = documents(
        spark,
        [(1, "a\nb\nc\nd\ne"), (2, "x\na\nb\n\nc\nd\ny\nc\nd\ne"), (3, "a\nb\nx")],
    )
    rows = by_id(
        remove_repeated_lines(
            with_clashing_columns(docs_df, "ranges", "n_removed_lines")
        )
    )
    assert rows[2]["removed_ranges"] == [
        {"first": 1, "last": 5},
        {"first": 7, "last": 9},
    ]
    assert [rows[n]["text"] for n in (1, 2, 3)] == ["a\nb\nc\nd\ne", "x\ny", "a\nb\nx"]
    assert [
        rows[2][name] for name in ("ranges", "lines", "a.b", "n_removed_lines")
    ] == ["mine", "mine", "mine", 8]


def test_handles_edge_cases_and_duplicate_rows(spark):
    passage = "a\nb\nc"
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (50, passage),
        (50, passage),
        (51, passage),
        (51, passage),
        (None, passage),
    ]
    expected = [*rows[:-3], (51, ""), (51, ""), (None, "")]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows)).select("doc_id", "text"), expected
    )
    assert remove_repeated_lines(documents(spark, [])).count() == 0
