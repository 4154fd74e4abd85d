"""Queries that run each operator with its production parameters on a full table from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldo.functions.columns import is_in, named_columns, quoted
from saldo.llm import pieces, pii, warc
from saldo.llm.language import identify_languages, learn_languages
from saldo.llm.line_dedup import remove_repeated_lines
from saldo.llm.mixing import mix_sources, assign_cyclic_weights
from saldo.llm.quality import judge_quality
from saldo.llm.search import build_index, quantise_embeddings, top_k
from saldo.llm.secret_rules import BASE_RULES
from saldo.llm.secret_scan import BlobLedger, scan_history
from saldo.llm.simhash import find_near_duplicate_groups
from saldo.llm.spans import span_digest
from saldo.llm.warc.writer import page_id_of
from saldo.session import scratch_folder

# Assigned round-robin to the sources, in source order.
SOURCE_WEIGHTS = (1, 2, 3)

_HELD_OUT = "coalesce(crc32(CAST(STRING(doc_id) AS BINARY)) % 4 = 2, false)"


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by inner product for every 50th embedding, after quantizing to steps of 1/256."""
    vectors_df = quantise_embeddings(_read_table(spark, data_dir, "embeddings"))
    return top_k(build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix, capped at three epochs per source."""
    docs = _read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).report()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping first occurrences, and report the lines removed from each text."""
    return remove_repeated_lines(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = scratch_folder(spark)
    warc.write_packages(_read_table(spark, data_dir, "pages"), archive_dir)
    records_df = warc.read_records(
        warc.read_index(warc.list_packages(spark, archive_dir))
    )
    return records_df.selectExpr(
        f"IF(error IS NULL, {page_id_of('record_id')}, raise_error(concat(path, ': ', error))) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        f"{page_id_of('refers_to')} AS refers_to",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter for its language and source."""
    quality_df = judge_quality(_read_table(spark, data_dir, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return quality_df.select(*leading_cols, *quality_df.drop(*leading_cols).columns)


def encoded_documents(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they round-trip to the original text."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode(docs, pieces.read_model(model_file), verify=True).drop("text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with counts and a hash of the strict pattern matches."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    pii_df = pii.find_personal_data(docs, pii.fit_detector(pii.planted_examples(docs)))
    return pii_df.select(
        "doc_id",
        *span_digest("spans", "filter(spans, span -> span.base)", pii.BASE_KINDS),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and the smallest ID in its connected component.

    Two documents are linked if the Hamming distance between their fingerprints is at most 3.
    """
    groups_df = find_near_duplicate_groups(_read_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        *named_columns(fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"),
        "component_id",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", *named_columns(held_out=_HELD_OUT)
    )
    model = learn_languages(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).drop("text")


def leaked_secrets(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Locate secrets in each document. With a ledger from earlier runs, only new texts and rules are scanned."""
    ledger = BlobLedger(spark, ledger_dir or scratch_folder(spark))
    findings_df = scan_history(_read_table(spark, data_dir, "documents"), ledger)
    base_kinds = [rule.kind for rule in BASE_RULES]
    base_findings_expr = (
        f"filter(findings, span -> {is_in('span.kind', map(quoted, base_kinds))})"
    )
    return findings_df.select(
        "doc_id", *span_digest("findings", base_findings_expr, base_kinds)
    )


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
