import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from saldo.llm.language import identify_languages, learn_languages
from saldo.llm.ppm import Coder, ContextTree, count_ngrams
from saldo.llm.queries import predicted_languages
from tests.llm.corpus import (
    by_id,
    documents,
    physical_plan,
    generate_text,
    records,
    with_clashing_columns,
)


def reference_code_length(train_texts: list[bytes], text: bytes, order: int) -> float:
    context_counts = defaultdict(Counter)
    for padded in (b"\xff" * order + sample for sample in train_texts):
        for pos in range(order, len(padded)):
            for depth in range(order + 1):
                context_counts[padded[pos - depth : pos]][padded[pos]] += 1
    bits, padded = 0.0, b"\xff" * order + text
    for pos in range(order, len(padded)):
        excluded = set()
        for depth in range(order, -1, -1):
            counts = {
                byte: n
                for byte, n in context_counts[padded[pos - depth : pos]].items()
                if byte not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(padded[pos], len(counts))
                    / (sum(counts.values()) + len(counts))
                )
            if padded[pos] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def build_context_tree(train_texts: list[bytes], order: int) -> ContextTree:
    return ContextTree(
        *map(np.concatenate, zip(*count_ngrams(train_texts, order))), order
    )


@pytest.mark.parametrize("order", [0, 2, 4, 6])
def test_code_lengths_match_reference_coder(monkeypatch, order):
    monkeypatch.setattr("saldo.llm.ppm._VALUES_AT_ONCE", 97)
    rng = Random(order)
    train_texts = [generate_text(rng, 60, "abcé").encode() for _ in range(5)]
    texts = [
        b"",
        b"a",
        "я😀\x00".encode(),
        train_texts[0],
        b"",
        generate_text(rng, 80, "abcdé").encode(),
    ]
    lengths = Coder([build_context_tree(train_texts, order)]).code_lengths(texts)[:, 0]
    assert lengths == pytest.approx(
        [reference_code_length(train_texts, text, order) for text in texts]
    )


@pytest.mark.parametrize("context", [b"abr", b"zab", b"zzz"])
def test_next_byte_probabilities_sum_to_one(context):
    ngrams = np.array([int.from_bytes(context + bytes([byte])) for byte in range(256)])
    assert np.exp2(
        -build_context_tree([b"abracadabra abbey"], 3).bits(ngrams)
    ).sum() == pytest.approx(1)


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    rows = records(predicted_languages(spark, sample_dir))
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.95
    )


def test_scores_full_text_and_handles_edge_cases_and_unknown_scripts(spark):
    rng = Random(0)
    alphabets = {"aa": "abcdefg", "bb": "efghijk", None: "xyz"}
    train_rows = [
        (n, generate_text(rng, 50, alphabets[lang]), lang)
        for n, lang in enumerate([*alphabets] * 20)
    ]
    train_df = with_clashing_columns(
        documents(spark, [*train_rows, (None, None, "cc")])
    )
    model = learn_languages(train_df, docs_per_language=10)
    assert model.languages == ["aa", "bb"]

    mostly_bb = (
        generate_text(rng, 2000, alphabets["aa"])
        + generate_text(rng, 200, alphabets["bb"]) * 2500
    )
    texts = [
        None,
        "",
        "12 + 34 😀",
        "это совсем другой язык",
        mostly_bb,
        generate_text(rng, 20, alphabets["aa"]),
    ]
    result_df = identify_languages(
        with_clashing_columns(documents(spark, [*enumerate(texts)] * 2), "score"), model
    )
    assert result_df.count() == 2 * len(texts)
    assert physical_plan(result_df.filter("accepted")).count("ArrowEvalPython") == 1
    rows = by_id(result_df.drop("text"))
    assert [(rows[n]["lang_pred"], rows[n]["score"]) for n in (0, 1, 2)] == [
        ("und", 0)
    ] * 3
    assert [rows[n]["lang_pred"] for n in (4, 5)] == ["bb", "aa"]
    assert [rows[n]["accepted"] for n in range(6)] == [False] * 4 + [True] * 2


def test_handles_ties_and_empty_training_data(spark):
    tied_df = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert {
        row["lang_pred"]
        for row in records(identify_languages(tied_df, learn_languages(tied_df)))
    } == {"a"}
    untrained_model = learn_languages(documents(spark, []))
    assert {
        row["lang_pred"]
        for row in records(identify_languages(tied_df, untrained_model))
    } == {"und"}
