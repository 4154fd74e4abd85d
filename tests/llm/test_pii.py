"""Tests for PII detection and redaction. All addresses and numbers used here are synthetic."""

import hashlib
import re
import time
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saldo.llm.pii import Detector, find_personal_data, fit_detector, planted_examples
from saldo.llm.pii.boosting import (
    BoostedTrees,
    find_precision_threshold,
    fit_platt_scaling,
    sigmoid,
)
from saldo.llm.pii.candidates import find_base_spans
from saldo.llm.queries import personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    records,
    sample_texts,
    with_clashing_columns,
)


def digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def passes_luhn_check(text: str) -> bool:
    return (
        sum(
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(reversed(digits(text)))
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 16 <= len(digits(text)) <= 19 and passes_luhn_check(text),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}


def find_reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def contexts(spark):
    return documents(spark, [(n, generate_text(Random(n), 60)) for n in range(200)])


@pytest.fixture(scope="module")
def detector(contexts):
    return fit_detector(planted_examples(contexts))


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- (é0", "b.c", "1.2", "256", "007", "4111 1111 ", "11111111"]
        ),
        max_size=25,
    )
)
def test_base_spans_match_reference_patterns(parts):
    assert list(find_base_spans("".join(parts))) == find_reference_spans("".join(parts))


def test_sample_includes_base_spans_without_flagging_clean_documents(spark, sample_dir):
    rows = by_id(personal_data(spark, sample_dir))
    for doc_id, text in sample_texts(sample_dir).items():
        spans = find_reference_spans(text)
        serialized = [":".join(map(str, span)) for span in spans]
        assert (
            rows[doc_id]["base_sha256"]
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [rows[doc_id][f"n_{kind}"] for kind in REFERENCE_PII_RULES] == [
            sum(s[0] == kind for s in spans) for kind in REFERENCE_PII_RULES
        ]
        assert (
            set(serialized) <= set(rows[doc_id]["spans"].split(","))
            if spans
            else rows[doc_id]["spans"] == ""
        )


def test_trees_learn_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    x = rng.integers(8, size=(6000, 4), dtype=np.uint8)
    true_probability = np.where((x[:, 0] > 2) ^ (x[:, 1] > 5), 0.9, 0.1)
    y = rng.random(6000) < true_probability
    margin = BoostedTrees.fit(x[:4000], y[:4000], trees=20, depth=3).margin(x[4000:])
    slope, intercept = fit_platt_scaling(3 * margin + 1, y[4000:])
    assert (
        np.abs(
            sigmoid(slope * (3 * margin + 1) + intercept) - true_probability[4000:]
        ).mean()
        < 0.04
    )


def test_selects_lowest_threshold_meeting_target_precision():
    probability = np.array([0.4, 0.6, 0.7, 0.8, 0.9])
    y = np.array([True, False, False, True, True])
    assert [
        find_precision_threshold(probability, y, precision)
        for precision in (0.5, 0.6, 0.9)
    ] == [0.5, 0.7, 0.8]
    assert find_precision_threshold(probability, ~y, 0.9) == np.inf


def test_precision_and_recall_on_unseen_examples(contexts, detector):
    examples_df = planted_examples(contexts, examples=3000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = records(find_personal_data(examples_df, detector))
    true_spans = {
        (n, *span.values()) for n, row in enumerate(rows) for span in row["truth"]
    }
    is_base = {
        (n, s["kind"], s["start"], s["end"]): s["base"]
        for n, row in enumerate(rows)
        for s in row["spans"]
    }
    # Base spans are always kept, even false positives like version 1.2.3.4, so measure precision on model spans only.
    model_spans = {span for span, base in is_base.items() if not base}
    assert len(true_spans & model_spans) > 0.95 * len(model_spans) and len(
        true_spans & is_base.keys()
    ) > 0.95 * len(true_spans)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("Call me on (212) 555-0147 tonight.", "Call me on <PHONE> tonight."),
        (
            "write to jane.doe [at] example [dot] org, please",
            "write to <EMAIL>, please",
        ),
        ("é😀 from 2001:db8::8a2e and 192.0.2.7", "é😀 from <IP> and <IP>"),
        ("amex 3782 822463 10005 was used", "amex <CARD> was used"),
        ("IBAN: DE89 3704 0044 0532 0130 00", "IBAN: <IBAN>"),
        ("my phone: 2125550147", "my phone: <PHONE>"),
        ("my order: 2125550147", None),
        ("from 2019-03-12 to 14.05.2021, about 1 250 000 people", None),
        ("ISBN 978-3-161-48410-0, build 10.0.1.1904, see you at noon @home", None),
    ],
)
def test_redaction_depends_on_format_and_context(detector, text, redacted):
    assert detector.detect([text.encode()])[1] == [redacted]


def test_adversarial_inputs_run_in_linear_time(detector):
    start_time = time.process_time()
    detector.detect(
        [(unit * 100_000 + "@").encode() for unit in ("a", "1", "a@", "+1", " ", "::")]
    )
    assert time.process_time() - start_time < 30


def test_handles_edge_cases_and_overlapping_base_spans(spark, detector):
    texts = [*EDGE_CASE_TEXTS, "word " * 500_000 + "root@10.0.0.1"]
    docs_df = with_clashing_columns(
        documents(spark, [*enumerate(texts), (None, "a@b.c"), (None, "a@b.c")]), "spans"
    )
    result_df = find_personal_data(docs_df, detector)
    rows = by_id(result_df)
    assert result_df.count() == len(texts) + 2 and rows[None]["redacted"] == "<EMAIL>"
    assert [
        (rows[n]["spans"], rows[n]["redacted"]) for n in range(len(EDGE_CASE_TEXTS))
    ] == [([], t) for t in EDGE_CASE_TEXTS]
    assert [span["kind"] for span in rows[len(EDGE_CASE_TEXTS)]["spans"]] == [
        "email",
        "ip",
    ]
    assert rows[len(EDGE_CASE_TEXTS)]["redacted"].endswith("word <EMAIL>")


@pytest.mark.parametrize("fitted", [True, False])
def test_reloaded_detector_matches_original(
    spark, contexts, detector, tmp_path, fitted
):
    original = detector if fitted else Detector()
    original.as_table(spark).write.parquet(str(tmp_path / "detector"))
    reloaded = Detector.from_table(spark.read.parquet(str(tmp_path / "detector")))
    texts = [
        row["text"].encode() for row in records(planted_examples(contexts).limit(200))
    ]
    detected_spans, redacted = original.detect(texts)
    assert any(not span["base"] for spans in detected_spans for span in spans) == fitted
    assert reloaded.detect(texts) == (detected_spans, redacted)


def test_untrained_detector_finds_only_base_spans(spark):
    empty_df = documents(spark, [])
    untrained_detector = fit_detector(planted_examples(empty_df))
    assert find_personal_data(empty_df, untrained_detector).collect() == []
    assert untrained_detector.detect([b"a@b.c or 212-555-0147"])[1] == [
        "<EMAIL> or 212-555-0147"
    ]
