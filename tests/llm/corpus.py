"""Helpers for small test corpora. All texts in these tests, including personal data and secrets, are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.sources.tables import local_table

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "doc",
    "row",
    "salt",
    "count",
    "size",
    "words",
    "lines",
    "ticket",
    "cell",
    "blob",
    "first",
    "shard",
    "a.b",
)

EDGE_CASE_TEXTS = (None, "", " \t\n", "\n\n\n", "x", "12 34", "\x00", "😀 𠜎 é\r\n")


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (id, text) rows with optional language and source."""
    padded = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return local_table(
        spark, padded, "doc_id bigint, text string, lang string, source string"
    ).repartition(num_partitions)


def with_clashing_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    return rows.withColumns(
        {name: F.lit("mine") for name in (*CLASHING_COLUMNS, *extra_columns)}
    )


def generate_text(
    rng: Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate sentences of random words."""
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    return " ".join(
        f"{word.title()}" if n % 12 == 0 else word + "." * (n % 12 == 11)
        for n, word in enumerate(words)
    )


def sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def by_id(rows: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    return {row[key]: row for row in records(rows)}


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(rows: DataFrame) -> None:
    assert not any(
        keyword in physical_plan(rows) for keyword in ("Python", "Pandas", "Arrow")
    )
