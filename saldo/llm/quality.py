"""Reject documents whose text statistics are outliers for their language and source.

Fixed per-statistic thresholds do not transfer between languages and miss multivariate outliers. Instead, each
document becomes a feature vector, each language and source gets a robust estimate of location and covariance (see
``mcd``), and a document is rejected if its Mahalanobis distance is too large. Texts are scanned once; all later
steps use only a few numeric columns.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from saldo.functions.columns import named_columns
from saldo.llm import mcd
from saldo.llm.text_statistics import compute_text_statistics
from saldo.operators.skew import broadcast_or_salted_join
from saldo.session import checkpoint, checkpoint_counted

# Each feature pairs a variance-stabilized statistic with its scale, the smallest meaningful difference. Length has
# a coarse scale because it is a covariate for the other features, not a quality signal in itself.
_COORDINATES = (
    ("ln(n_words)", 2.0),
    ("ln(word_chars / n_words)", 0.08),
    ("sqrt(n_symbols / word_chars)", 0.03),
    ("sqrt(n_capitals / word_chars)", 0.06),
    ("sqrt(n_non_letters / word_chars)", 0.06),
    ("sqrt(n_dup_lines / n_lines)", 0.15),
    ("sqrt(n_repeat_words / n_words)", 0.12),
)

# Quantizing to this grid keeps sums of products exact in floating point, so estimates do not depend on row order.
_STEPS_PER_UNIT = 32

# Keys of the strata a document can be scored against, from narrowest to broadest.
_SOURCE_STRATUM = "xxhash64('source', to_json(array(lang, source)))"
_LANGUAGE_STRATUM = "xxhash64('language', to_json(array(lang)))"
_CORPUS_STRATUM = "0L"


def judge_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    confidence: float = 0.999,
    support: float = 0.75,
    min_stratum: int = 40,
) -> DataFrame:
    """Return each row's ``doc_id``, ``compute_text_statistics`` columns, ``base_failed``, ``kept`` and ``distance``.

    A text fails the base checks if it has fewer than ``min_words`` words (including null and empty texts), or if more
    than ``max_repeat_percent`` percent of its words are in repeated windows. All other texts are used for fitting,
    and are kept if their squared distance is within the ``confidence`` quantile of the chi-square distribution. The
    fit tolerates an outlier fraction of up to ``1 - support`` per stratum.

    A (language, source) group with fewer than ``min_stratum`` eligible documents falls back to its language, and a
    language that small falls back to the corpus. If the corpus is also too small, distances are null and only the
    base checks apply. Null is treated as an ordinary language or source value. Duplicate rows all count towards the
    fit and get the same result.
    """
    keyed_df = docs.select(
        "doc_id",
        "text",
        *named_columns(cell=_SOURCE_STRATUM, language=_LANGUAGE_STRATUM),
    )
    stats_df = checkpoint(
        compute_text_statistics(keyed_df, ["doc_id", "cell", "language"])
    )
    base_failed_expr = f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    feature_exprs = {
        f"x{axis}": f"IF({base_failed_expr}, NULL, rint({stat_expr} * {_STEPS_PER_UNIT / scale}D) / {_STEPS_PER_UNIT})"
        for axis, (stat_expr, scale) in enumerate(_COORDINATES)
    }
    features_df = stats_df.select(
        "*", *named_columns(base_failed=base_failed_expr, **feature_exprs)
    )
    features_df = broadcast_or_salted_join(
        features_df,
        *checkpoint_counted(
            _assign_strata(features_df.filter("NOT base_failed"), min_stratum)
        ),
        ["cell"],
    )

    training_df = features_df.filter("NOT base_failed").selectExpr(
        "explode(feeds) AS stratum", *feature_exprs
    )
    with_estimates_df = broadcast_or_salted_join(
        features_df, *mcd.fit(training_df, len(feature_exprs), support), ["stratum"]
    )
    cutoff = math.sqrt(mcd.chi_square_quantile(confidence, len(feature_exprs)))
    return with_estimates_df.selectExpr(
        "*", f"sqrt({mcd.squared_distance(len(feature_exprs))}) AS distance"
    ).selectExpr(
        *stats_df.drop("cell", "language").columns,
        "base_failed",
        f"NOT base_failed AND coalesce(distance <= {cutoff}D, true) AS kept",
        "distance",
    )


def _assign_strata(eligible_df: DataFrame, min_stratum: int) -> DataFrame:
    """Map each (language, source) ``cell`` to its scoring ``stratum`` and the strata fitted on it (``feeds``).

    A broader stratum is fitted only if some cell falls back to it, in which case all of its documents are used.
    """
    language_window = "OVER (PARTITION BY language)"
    cell_counts_df = eligible_df.groupBy("language", "cell").count()
    cell_counts_df, num_small_language_cells = checkpoint_counted(
        cell_counts_df.select(
            "*",
            *named_columns(
                in_language=f"sum(count) {language_window}",
                smallest=f"min(count) {language_window}",
            ),
        ),
        f"in_language < {min_stratum}",
    )
    use_corpus_fallback = (
        num_small_language_cells > 0 and eligible_df.count() >= min_stratum
    )
    strata_expr = f"""array_compact(array(
        IF(count >= {min_stratum}, cell, NULL),
        IF(in_language >= {min_stratum} AND smallest < {min_stratum}, language, NULL),
        IF({use_corpus_fallback}, {_CORPUS_STRATUM}, NULL)))"""
    return cell_counts_df.select(
        "cell", *named_columns(feeds=strata_expr, stratum=f"get({strata_expr}, 0)")
    )
