"""Apply one text operator to a Parquet table, and write its result as a new one."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from saldo.llm import pieces, pii, warc
from saldo.llm.language import LanguageModel, count_contexts, identify_languages
from saldo.llm.line_dedup import remove_repeated_lines
from saldo.llm.mixing import mix_sources
from saldo.llm.quality import judge_quality
from saldo.llm.search import VectorIndex, build_index, quantise_embeddings, top_k
from saldo.llm.secret_scan import BlobLedger, redact_secrets, scan_history
from saldo.llm.simhash import drop_near_duplicates
from saldo.session import build_session, checkpoint
from saldo.sources import files


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    input_path, output_path, read, operator, write = map(
        options.pop, ("input", "output", "read", "operator", "write")
    )
    spark = spark or build_session("saldo-llm")
    # Fail fast: most operators run eagerly, so the writer would only detect this after the work is done.
    if files.exists(spark, output_path):
        parser.error(f"{output_path} already exists")
    write(operator(read(spark, input_path), **options), output_path)


def _run_language_id(docs: DataFrame, model: str | None) -> DataFrame:
    counts_df = _read_table(docs.sparkSession, model) if model else count_contexts(docs)
    return identify_languages(docs, LanguageModel.from_counts(counts_df))


def _fit_pii_detector(docs: DataFrame, labelled: bool = False) -> DataFrame:
    return pii.fit_detector(docs if labelled else pii.planted_examples(docs)).as_table(
        docs.sparkSession
    )


def _redact_pii(docs: DataFrame, model: str | None) -> DataFrame:
    detector = pii.Detector.from_table(
        _read_table(docs.sparkSession, model) if model else _fit_pii_detector(docs)
    )
    return (
        pii.find_personal_data(docs, detector)
        .drop("text")
        .withColumnRenamed("redacted", "text")
    )


def _run_secret_scan(
    versions: DataFrame, ledger: str, keys: Sequence[str]
) -> DataFrame:
    return scan_history(versions, BlobLedger(versions.sparkSession, ledger), keys)


def _run_secret_redaction(
    docs: DataFrame, ledger: str, keys: Sequence[str]
) -> DataFrame:
    return redact_secrets(docs, BlobLedger(docs.sparkSession, ledger), keys)


def _run_source_mix(
    docs: DataFrame, weights: Sequence[tuple[str, float]], **settings: float
) -> DataFrame:
    return mix_sources(docs, dict(weights), **settings).documents()


def _encode_documents(docs: DataFrame, model: str | None) -> DataFrame:
    return pieces.encode(docs, pieces.read_model(model)).drop("text")


def _decode_documents(rows: DataFrame, model: str | None) -> DataFrame:
    return pieces.decode(rows, pieces.read_model(model))


def _records(packages: DataFrame) -> DataFrame:
    return warc.resolve_revisits(
        checkpoint(warc.read_records(warc.read_index(packages)))
    )


def _index(embeddings: DataFrame, page_size: int) -> DataFrame:
    return build_index(quantise_embeddings(embeddings), page_size).pages


def _search_embeddings(embeddings: DataFrame, queries: str | None, k: int) -> DataFrame:
    vectors = quantise_embeddings(embeddings)
    query_vectors = (
        quantise_embeddings(_read_table(embeddings.sparkSession, queries))
        if queries
        else vectors
    )
    return top_k(build_index(vectors), query_vectors, k, skip_own=not queries)


def _search_index(queries: DataFrame, index: str, k: int) -> DataFrame:
    vector_index = VectorIndex.from_pages(_read_table(queries.sparkSession, index))
    return top_k(vector_index, quantise_embeddings(queries), k, skip_own=False)


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _write_table(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def _parse_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _number(default: float) -> dict:
    return {"type": type(default), "default": default, "help": f"default: {default}"}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m saldo.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        summary: str,
        operator: Callable,
        options: dict[str, dict],
        **io_overrides: Callable,
    ) -> None:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for argument, settings in (
            {"input": {}, "output": {"help": "a new folder"}} | options
        ).items():
            subparser.add_argument(argument, **settings)
        subparser.set_defaults(
            operator=operator,
            **{"read": _read_table, "write": _write_table} | io_overrides,
        )

    trained_model_args = {
        "--model": {
            "help": "the output of the matching learn command; default: learn from the input"
        }
    }
    ngram_args = {"--order": _number(4), "--docs-per-language": _number(1000)}
    pii_args = {
        "--labelled": {
            "action": "store_true",
            "help": "learn from the input's spans, not from made-up values",
        }
    }
    ledger_args = {
        "--ledger": {"required": True},
        "--keys": {"nargs": "+", "default": ["doc_id"]},
    }
    tokeniser_args = {"--model": {"help": "a SentencePiece model file"}}
    simhash_args = {"--shingle-words": _number(3), "--max-distance": _number(3)}
    mix_args = {
        "weights": {"nargs": "+", "type": _parse_weight, "metavar": "source=weight"},
        "--share": _number(1.0),
        "--max-epochs": _number(3),
        "--seed": _number(0),
    }
    search_args = {
        "--queries": {"help": "a table of embeddings; default: the input's own"},
        "-k": _number(5),
    }
    lookup_args = {
        "--index": {"required": True, "help": "the output of the index command"},
        "-k": _number(5),
    }

    add_command(
        "learn-languages",
        "Store a language model of the labelled texts.",
        count_contexts,
        ngram_args,
    )
    add_command(
        "language", "Add each text's language.", _run_language_id, trained_model_args
    )
    add_command(
        "quality",
        "Judge each text against its language and source.",
        judge_quality,
        {"--min-words": _number(50)},
    )
    add_command(
        "learn-pii", "Store a detector of personal data.", _fit_pii_detector, pii_args
    )
    add_command(
        "redact-pii",
        "Replace personal data by its kind.",
        _redact_pii,
        trained_model_args,
    )
    add_command(
        "secrets",
        "List the secrets of each text, scanning only what the ledger lacks.",
        _run_secret_scan,
        ledger_args,
    )
    add_command(
        "redact-secrets",
        "Replace secrets by a mark.",
        _run_secret_redaction,
        ledger_args,
    )
    add_command(
        "dedup-lines",
        "Cut passages that occurred earlier.",
        remove_repeated_lines,
        {"--window": _number(3)},
    )
    add_command(
        "dedup-near",
        "Keep one document of each group of near duplicates.",
        drop_near_duplicates,
        simhash_args,
    )
    add_command(
        "mix",
        "Mix sources to weights, into shuffled shards.",
        _run_source_mix,
        mix_args,
    )
    add_command(
        "encode", "Replace texts by token ids.", _encode_documents, tokeniser_args
    )
    add_command(
        "decode",
        "Add the text that token ids stand for.",
        _decode_documents,
        tokeniser_args,
    )
    add_command(
        "pack",
        "Write pages as web archive packages.",
        lambda pages: pages,
        {},
        write=warc.write_packages,
    )
    add_command(
        "unpack",
        "Read the records of a folder of web archive packages.",
        _records,
        {},
        read=warc.list_packages,
    )
    add_command(
        "search",
        "Find the embeddings with the highest inner product.",
        _search_embeddings,
        search_args,
    )
    add_command(
        "index",
        "Store the search trees of a table of embeddings.",
        _index,
        {"--page-size": _number(128)},
    )
    add_command(
        "look-up", "Search stored trees for each embedding.", _search_index, lookup_args
    )
    return parser
