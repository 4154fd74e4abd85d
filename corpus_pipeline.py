"""Pipeline that turns raw documents into a source-weighted, tokenised training set.

Each stage takes a session, the previous stage's output and the data folder. All stages but the last preserve the
input columns. Nulls, empty texts and duplicate rows are handled as documented by each stage's operator, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm import pieces
from saldo.llm.documents import WORD_PATTERN
from saldo.llm.language import identify_languages, learn_languages
from saldo.llm.line_dedup import remove_repeated_lines
from saldo.llm.mixing import mix_sources, assign_cyclic_weights
from saldo.llm.queries import SOURCE_WEIGHTS
from saldo.llm.simhash import drop_near_duplicates
from saldo.session import checkpoint


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no language learned from the labelled ones, and fill in missing labels."""
    predictions = identify_languages(
        _pack_document(docs, "text"), learn_languages(docs)
    )
    return _unpack_document(
        predictions.filter("accepted"), lang="coalesce(document.lang, lang_pred)"
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words as a result."""
    deduplicated = remove_repeated_lines(_pack_document(docs, "doc_id", "text")).filter(
        f"n_removed_lines = 0 OR text RLIKE {WORD_PATTERN}"
    )
    length_update = (
        {"n_chars": "IF(n_removed_lines = 0, document.n_chars, length(text))"}
        if "n_chars" in docs.columns
        else {}
    )
    return _unpack_document(deduplicated, text="text", **length_update)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the first document of each group with similar SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, and shuffle the documents into shards."""
    mix = mix_sources(
        _pack_document(docs, "doc_id", "text", "source"),
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
    )
    return _unpack_document(mix.documents())


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, and verify that they decode to the original."""
    return pieces.encode(docs, pieces.read_model(), verify=True).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet between stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _pack_document(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select an operator's inputs plus the full row as a ``document`` struct, so output columns cannot overwrite it."""
    return docs.select(*input_columns, F.struct("*").alias("document"))


def _unpack_document(rows: DataFrame, **field_updates: str) -> DataFrame:
    document = F.col("document")
    for name, expression in field_updates.items():
        document = document.withField(name, F.expr(expression))
    return rows.select(document.alias("document")).select("document.*")
