"""Tests for the CLI. The email address and credential used here are synthetic."""

from random import Random

import pytest

from saldo.llm.cli import main
from saldo.sources.tables import local_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, generate_text


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, source, *options):
        main(
            [
                command,
                str(tmp_path / source),
                str(tmp_path / command),
                *map(str, options),
            ],
            spark,
        )
        return (
            None if command == "pack" else spark.read.parquet(str(tmp_path / command))
        )

    return run_command


def test_commands_chain_from_raw_text_through_encode_and_decode(spark, tmp_path, run):
    rng = Random(0)
    first = generate_text(rng, 80)
    second = generate_text(rng, 80)
    footer = "\nall\nrights\nreserved"
    rows = [
        (1, first + footer),
        (2, f"{second} ann@example.org token=madeupmadeup{footer}"),
    ]
    rows.append((3, (first + footer).upper()))
    documents(spark, rows).write.parquet(str(tmp_path / "raw"))
    ledger_args = ("--ledger", tmp_path / "ledger")

    assert_same_rows(run("language", "raw").select("lang_pred"), [("en",)] * 3)
    assert_same_rows(
        run("secrets", "raw", *ledger_args)
        .filter("size(findings) > 0")
        .select("doc_id"),
        [(2,)],
    )
    run("redact-secrets", "raw", *ledger_args)
    run("redact-pii", "redact-secrets")
    run("dedup-lines", "redact-pii")
    run("dedup-near", "dedup-lines")
    run("mix", "dedup-near", "web=1", "--share", 2)
    assert "text" not in run("encode", "mix").columns
    expected = [(1, first + footer), (2, f"{second} <EMAIL> <SECRET>")]
    assert_same_rows(run("decode", "encode").select("doc_id", "text"), expected * 2)


def test_pack_and_unpack_round_trip(spark, tmp_path, run):
    pages_df = local_table(
        spark,
        [(1, "a", "<p>"), (2, "b", "<p>")],
        "page_id bigint, url string, html string",
    )
    pages_df.write.parquet(str(tmp_path / "pages"))
    run("pack", "pages")
    assert_same_rows(
        run("unpack", "pack").select("url", "payload"), [("a", b"<p>"), ("b", b"<p>")]
    )


def test_search_with_query_table_allows_same_id_matches(spark, tmp_path, run):
    vectors_df = local_table(
        spark,
        [(1, [2.0, 0.0]), (2, [1.0, 2.0])],
        "vec_id bigint, embedding array<double>",
    )
    vectors_df.write.parquet(str(tmp_path / "vectors"))
    matches_df = run("search", "vectors", "--queries", tmp_path / "vectors", "-k", 1)
    assert_same_rows(matches_df.select("query_id", "vec_id"), [(1, 1), (2, 2)])


def test_saved_models_apply_to_new_corpus(spark, tmp_path, run):
    rng = Random(1)
    alphabets = {"first": "abcdefgh", "second": "stuvwxyz"}
    train_rows = [
        (n, generate_text(rng, 80, alphabets[lang]), lang)
        for n, lang in enumerate([*alphabets] * 3)
    ]
    documents(spark, train_rows).write.parquet(str(tmp_path / "labelled"))
    new_rows = [
        (1, generate_text(rng, 30, alphabets["first"]), None),
        (2, "xyz zyx tuv wxy zzt sut@vwx.yz", None),
    ]
    documents(spark, new_rows).write.parquet(str(tmp_path / "later"))

    run("learn-languages", "labelled", "--order", 2)
    predictions_df = run("language", "later", "--model", tmp_path / "learn-languages")
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred"), [(1, "first"), (2, "second")]
    )
    run("learn-pii", "labelled")
    redacted_df = run("redact-pii", "later", "--model", tmp_path / "learn-pii")
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [new_rows[0][:2], (2, "xyz zyx tuv wxy zzt <EMAIL>")],
    )


def test_look_up_searches_saved_index(spark, tmp_path, run):
    vectors_df = local_table(
        spark,
        [(1, [2.0, 0.0]), (2, [1.0, 0.5])],
        "vec_id bigint, embedding array<double>",
    )
    vectors_df.write.parquet(str(tmp_path / "vectors"))
    run("index", "vectors")
    matches_df = run("look-up", "vectors", "--index", tmp_path / "index", "-k", 1)
    assert_same_rows(matches_df.select("query_id", "vec_id"), [(1, 1), (2, 1)])


def test_fails_fast_when_output_exists(tmp_path, run, capsys):
    (tmp_path / "quality").mkdir()
    with pytest.raises(SystemExit):
        run("quality", "missing")
    assert "already exists" in capsys.readouterr().err
