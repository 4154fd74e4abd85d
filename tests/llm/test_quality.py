import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from saldo.llm import mcd
from saldo.llm.quality import judge_quality
from saldo.llm.queries import quality_verdicts
from saldo.llm.text_statistics import compute_text_statistics
from saldo.sources.tables import local_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    by_id,
    documents,
    generate_text,
    sample_texts,
    with_clashing_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fit_reference_mcd(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the reweighted MCD mean and covariance, using exact concentration steps from multiple random starts."""

    def estimate_moments(subset, support_fraction):
        return subset.mean(axis=0), np.cov(
            subset.T, bias=True
        ) * mcd._consistency_factor(support_fraction, 2) + np.eye(2)

    def squared_mahalanobis(mean, covariance):
        return np.einsum(
            "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
        )

    candidates, rng = [], np.random.default_rng(0)
    for _ in range(20):
        estimate = estimate_moments(rng.choice(points, 3), 0.75)
        for _ in range(30):
            estimate = estimate_moments(
                points[
                    np.argsort(squared_mahalanobis(*estimate))[: len(points) * 3 // 4]
                ],
                0.75,
            )
        candidates.append(estimate)
    best = min(candidates, key=lambda candidate: np.linalg.det(candidate[1]))
    return estimate_moments(
        points[squared_mahalanobis(*best) <= mcd.chi_square_quantile(0.975, 2)], 0.975
    )


def test_chi_square_quantiles_match_reference_values():
    assert mcd.chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert mcd.chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def test_text_statistics_match_reference_for_edge_case_and_long_texts(spark):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "<b> & c\n<b> & c\n \n \n<b> & c\r",
        "0 1 2 3 4 5 6 7 8 9" * 20_000,
    ]
    texts += [
        "".join(rng.choices("ab#  \n\t", k=rng.randint(0, 60))) for _ in range(200)
    ]
    result_df = compute_text_statistics(
        with_clashing_columns(documents(spark, enumerate(texts)), "n_words", "start")
    )
    assert_no_python_udfs(result_df)
    assert_same_rows(
        result_df.select("doc_id", *COUNT_COLUMNS),
        [(n, *compute_reference_counts(text)) for n, text in enumerate(texts)],
    )


def test_mcd_is_robust_to_20_percent_outliers_and_matches_reference(spark, as_if_huge):
    rng = np.random.default_rng(0)
    strata = {}
    for stratum, centre in enumerate([(0, 0), (100, -50)]):
        inliers = rng.multivariate_normal(centre, [[100, 80], [80, 100]], 800)
        strata[stratum] = np.vstack(
            [inliers, rng.normal(np.add(centre, (40, -40)), 3, (200, 2))]
        ).round(1)
    rows = [
        (stratum, *point)
        for stratum, points in strata.items()
        for point in points.tolist()
    ]
    estimates_df, stratum_count = mcd.fit(
        local_table(spark, rows, "stratum bigint, x0 double, x1 double").repartition(3),
        2,
    )
    assert stratum_count == 2
    for stratum, row in by_id(estimates_df, "stratum").items():
        mean, covariance = fit_reference_mcd(strata[stratum])
        assert [row["m0"], row["m1"]] == pytest.approx(mean, abs=0.2)
        precision_matrix = [[row["p0_0"], row["p0_1"]], [row["p0_1"], row["p1_1"]]]
        assert np.linalg.inv(precision_matrix) == pytest.approx(covariance, rel=0.03)
        assert covariance == pytest.approx(np.array([[100, 80], [80, 100]]), rel=0.25)


def test_keeps_high_quality_and_rejects_low_quality_sample_documents(spark, sample_dir):
    rows = by_id(quality_verdicts(spark, sample_dir))
    expected = {
        doc_id: compute_reference_counts(text)
        for doc_id, text in sample_texts(sample_dir).items()
    }
    assert {
        doc_id: tuple(row[name] for name in COUNT_COLUMNS)
        for doc_id, row in rows.items()
    } == expected
    assert all(
        rows[doc_id]["base_failed"] == (counts[0] < 50 or 2 * counts[4] > counts[0])
        for doc_id, counts in expected.items()
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows.values())

    labelled_rows = [
        (label, rows[label["doc_id"]])
        for label in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    ]
    kept_by_quality = [
        [
            row["kept"]
            for label, row in labelled_rows
            if label["quality"] == q and not row["base_failed"]
        ]
        for q in (0, 1)
    ]
    assert np.mean(kept_by_quality[0]) < 0.1 and np.mean(kept_by_quality[1]) > 0.98


def test_detects_outliers_per_stratum_with_fallback_for_small_strata(spark):
    rng = Random(0)

    def generate_rows(
        start_id: int, count: int, lang, source, uppercase: bool
    ) -> list[tuple]:
        texts = (generate_text(rng, rng.randint(60, 300)) for _ in range(count))
        return [
            (start_id + n, text.upper() if uppercase else text, lang, source)
            for n, text in enumerate(texts)
        ]

    inliers = (
        generate_rows(0, 300, "en", None, False)
        + generate_rows(300, 45, "en", "telegrams", True)
        + generate_rows(400, 3, None, "x", False)
    )
    outliers = generate_rows(500, 9, "en", None, True) + generate_rows(
        510, 2, "en", "telegrams", False
    )
    outliers += generate_rows(520, 2, "en", "rare", True) + generate_rows(
        530, 2, "de", "rare", True
    )
    edge_cases = [(600 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    inliers += [inliers[0], (None, *inliers[1][1:])]
    result_df = judge_quality(
        with_clashing_columns(
            documents(spark, inliers + outliers + edge_cases), "kept", "language", "x0"
        )
    )
    assert_no_python_udfs(result_df)
    expected = [(row[0], True) for row in inliers] + [
        (row[0], False) for row in outliers + edge_cases
    ]
    assert_same_rows(result_df.select("doc_id", "kept"), expected)


@pytest.mark.parametrize("count", [0, 2, 50])
def test_empty_tiny_and_uniform_corpora(spark, count):
    result_df = judge_quality(
        documents(spark, [(n, generate_text(Random(0), 80)) for n in range(count)])
    )
    assert_same_rows(
        result_df.select("kept", "distance"),
        [(True, 0.0 if count == 50 else None)] * count,
    )
