import os
import struct
from pathlib import Path
from random import Random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from saldo.llm.pieces import decode, encode, read_model
from saldo.llm.pieces.codec import Codec
from saldo.llm.pieces.model import DEFAULT_FILE, parse_model
from saldo.llm.pieces.viterbi import Automaton
from saldo.llm.queries import encoded_documents
from saldo.sources.tables import local_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    sample_texts,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )


@pytest.fixture(scope="module")
def codec():
    return Codec(read_model())


def build_model_file(
    scores: dict[str, float],
    kind: int,
    squeeze: bool = False,
    role: int = 1,
    rule: str = "",
    own: tuple[str, ...] = (),
) -> bytes:
    """Serialize a SentencePiece model with a synthetic vocabulary, user-defined pieces ``own`` and no byte pieces."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 0x80
            else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
        )

    def encode_field(number: int, payload: bytes) -> bytes:
        return encode_varint(number << 3 | 2) + encode_varint(len(payload)) + payload

    pieces = [
        ("<unk>", 0.0, 2),
        *((text, score, role) for text, score in scores.items() if text not in own),
    ]
    pieces += [(text, 0.0, 4) for text in own]
    piece_fields = (
        encode_field(
            1, encode_field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, r)
        )
        for text, score, r in pieces
    )
    normalizer_spec = (
        sentencepiece.SentencePieceNormalizer(
            rule_name=rule
        ).serialized_normalizer_spec()
        if rule
        else b""
    )
    return (
        b"".join(piece_fields)
        + encode_field(2, bytes([24, kind]))
        + encode_field(3, normalizer_spec + bytes([24, 1, 32, squeeze, 40, 1]))
    )


def test_output_links_list_all_pieces_ending_at_position():
    pieces = ["he", "she", "his", "hers", "e", "s"]
    text = "ushershishe"
    state = 0
    automaton = Automaton(pieces)
    for end, char in enumerate(text, 1):
        matched_pieces, match = [], automaton.longest_match(
            state := automaton.step(state, char)
        )
        while match:
            matched_pieces.append(automaton.piece[match])
            match = automaton.output[match]
        assert matched_pieces == sorted(
            filter(text[:end].endswith, pieces), key=len, reverse=True
        )


def test_sample_token_ids_match_sentencepiece_and_round_trip(
    spark, sample_dir, library
):
    rows = by_id(encoded_documents(spark, sample_dir))
    texts = sample_texts(sample_dir)
    assert {key: row["ids"] for key, row in rows.items()} == {
        key: library.encode(text) for key, text in texts.items()
    }
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"])
        for row in rows.values()
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.one_of(st.text(), st.text(" \n▁-=.aeinrst", max_size=60)),
        min_size=1,
        max_size=8,
    )
)
def test_token_ids_match_sentencepiece_for_arbitrary_text(codec, library, texts):
    ids = codec.encode([text.encode() for text in texts])
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids) == [text.replace("▁", " ").encode() for text in texts]


def test_encodes_long_texts_without_word_boundaries(codec, library):
    rng = Random(0)
    texts = [
        " " * 1001,
        "a" * 20_000,
        "=" * 777,
        "".join(rng.choices("acgt", k=20_000)),
        "𠜎" * 300,
    ]
    assert codec.encode(
        [text.encode() for text in texts]
    ).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("kind", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("seed", range(8))
def test_random_vocabularies_with_ties_and_unknown_characters(kind, seed):
    rng = Random(seed)
    pieces = [
        *"ab▁",
        *("".join(rng.choices("abc▁", k=rng.randint(2, 4))) for _ in range(50)),
    ]
    model_proto = build_model_file(
        {piece: -rng.randint(1, 12) for piece in pieces}, kind, squeeze=seed % 2 == 0
    )
    texts = [
        "".join(rng.choices("aaabbbcc  xé", k=rng.randint(0, 40))) for _ in range(200)
    ]
    texts.append("".join(rng.choices("ab", k=600)))
    expected = sentencepiece.SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )
    assert (
        Codec(parse_model(model_proto))
        .encode([text.encode() for text in texts])
        .to_pylist()
        == expected
    )


@pytest.mark.parametrize("kind", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("rule", ["", "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("seed", range(4))
def test_normalization_rules_and_user_defined_pieces(kind, rule, seed):
    rng = Random(seed)
    user_pieces = ("<m>", "<m>>", "Ａb", "▁▁", "\n", "bca")
    pieces = [
        *"ab▁é",
        *("".join(rng.choices("abc▁<m>", k=rng.randint(2, 4))) for _ in range(80)),
    ]
    model_proto = build_model_file(
        {piece: -rng.randint(1, 12) for piece in pieces},
        kind,
        seed % 2 == 0,
        rule=rule,
        own=user_pieces,
    )
    parts = [*"aabbc  <>mAＡａﬁ①¨▁\t\x01\u00a0\u200b", "e\u0301", *user_pieces]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(500)]
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    actual = (
        Codec(parse_model(model_proto))
        .encode([text.encode() for text in texts])
        .to_pylist()
    )
    for ids, expected in zip(actual, processor.encode(texts), strict=True):
        # Permutations of the same pieces have equal unigram scores, so floating-point rounding breaks the tie.
        is_tie = (
            kind == 1
            and sorted(ids) == sorted(expected)
            and processor.decode(ids) == processor.decode(expected)
        )
        assert ids == expected or is_tie


def test_normalization_is_applied_on_executors(spark):
    model = parse_model(
        build_model_file(
            dict.fromkeys("▁fia", -1),
            kind=2,
            squeeze=True,
            rule="nfkc_cf",
            own=("<M>",),
        )
    )
    encoded_df = encode(
        documents(spark, [(1, " ﬁ  Ａ<M> "), (2, "fia"), (3, None)]), model, verify=True
    )
    expected = [("fi a<M>", False), ("fia", True), (None, True)]
    assert_same_rows(decode(encoded_df, model).select("text", "round_trip"), expected)


def test_rejects_unsupported_models():
    for model_proto in (
        build_model_file({"a": 0}, kind=3),
        build_model_file({"a": 0}, kind=1, role=5),
    ):
        with pytest.raises(ValueError, match="supported"):
            parse_model(model_proto)


def test_edge_case_rows_round_trip_through_dataframe(spark):
    model = read_model()
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a long text " * 300_000]),
        (4, "x"),
        (None, "no id"),
    ]
    encoded_df = encode(with_clashing_columns(documents(spark, rows), "ids"), model)
    assert_same_rows(
        decode(encoded_df.drop("text"), model).select("doc_id", "text"), rows
    )


def test_handles_invalid_token_ids_and_empty_input(spark):
    model = parse_model(build_model_file({"▁": -1, "a": -1}, kind=1))
    ids_df = local_table(
        spark, [([1, 2, 2],), ([2, None, 99, -5],), ([],), (None,)], "ids array<int>"
    )
    assert_same_rows(
        decode(ids_df, model).select("text"),
        [("aa",), ("a" + " ⁇ " * 3,), ("",), (None,)],
    )
    assert decode(encode(documents(spark, []), model), model).collect() == []
