"""Train the PII detector on labelled text and apply it to a corpus as a single narrow transformation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.documents import limit_arrow_batches, with_arrow_columns_from_text
from saldo.llm.pii.boosting import (
    BoostedTrees,
    find_precision_threshold,
    fit_platt_scaling,
    sigmoid,
)
from saldo.llm.pii.candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
)
from saldo.llm.pii.features import features
from saldo.sources.tables import local_table

_CANDIDATE_BATCH_SIZE = 10_000
_HOLDOUT_MODULUS = 4
_MODEL_DDL = (
    "feature array<array<int>>, threshold array<array<int>>, leaves array<array<double>>, "
    "slope double, intercept double, thresholds map<string, double>"
)


@dataclass(frozen=True)
class Detector:
    """Boosted trees with Platt scaling and per-kind thresholds. Without trees, only base spans are detected."""

    trees: BoostedTrees | None = None
    calibration: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def from_table(cls, model_df: DataFrame) -> Detector:
        """Load a detector from a DataFrame produced by ``as_table``."""
        row = model_df.first()
        trees = (
            BoostedTrees(*map(np.array, (row.feature, row.threshold, row.leaves)))
            if row.leaves
            else None
        )
        return cls(trees, (row.slope, row.intercept), row.thresholds)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the detector to a single-row DataFrame. Save it to redact other corpora with the same model."""
        tree_arrays = (
            [array.tolist() for array in astuple(self.trees)]
            if self.trees
            else [[]] * 3
        )
        return local_table(
            spark, [(*tree_arrays, *self.calibration, self.thresholds)], _MODEL_DDL
        )

    def probability(self, x: np.ndarray) -> np.ndarray:
        slope, intercept = self.calibration
        return sigmoid(slope * self.trees.margin(x) + intercept)

    def detect(
        self, encoded_texts: Sequence[bytes]
    ) -> tuple[list[list[dict]], list[str | None]]:
        """Return the PII spans and redacted form of each text. The redacted form is None if there are no spans."""
        prefilter_mask = pc.match_substring_regex(
            pa.array(encoded_texts, pa.large_binary()), PREFILTER_PATTERN
        )
        texts = {
            row_idx: encoded_texts[row_idx].decode(errors="replace")
            for row_idx in pc.indices_nonzero(prefilter_mask).to_pylist()
        }
        accepted = self._accepted(texts)
        spans = [[] for _ in encoded_texts]
        redacted = [None] * len(encoded_texts)
        for row_idx, text in texts.items():
            spans[row_idx] = _select_spans(
                len(text), list(find_base_spans(text)), accepted[row_idx]
            )
            redacted[row_idx] = (
                _redact_spans(text, spans[row_idx]) if spans[row_idx] else None
            )
        return spans, redacted

    def _accepted(self, texts: dict[int, str]) -> dict[int, list[tuple[float, Span]]]:
        """Return ``(probability, span)`` for each candidate that meets its kind's threshold, keyed by row index."""
        accepted = defaultdict(list)
        candidates = (
            (
                (row_idx, span)
                for row_idx, text in texts.items()
                for span in find_candidate_spans(text)
            )
            if self.trees
            else ()
        )
        for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
            x = _to_feature_matrix(
                [features(texts[row_idx], span) for row_idx, span in batch]
            )
            for (row_idx, span), probability in zip(
                batch, self.probability(x).tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    accepted[row_idx].append((probability, span))
        return accepted


def fit_detector(
    labelled_df: DataFrame, precision: float = 0.95, max_candidates: int = 50_000
) -> Detector:
    """Train a detector to predict which candidates in ``text`` exactly match the ground-truth ``spans``.

    Up to ``max_candidates`` candidates are sampled by hash. Candidates from a quarter of the texts are held out to
    calibrate probabilities and pick the lowest threshold per kind that meets ``precision``. Null texts are skipped
    and null spans are treated as empty. No trees are fitted unless the training and holdout sets both contain
    positive and negative examples.
    """
    limit_arrow_batches(labelled_df.sparkSession)
    sample = (
        labelled_df.filter("text IS NOT NULL")
        .selectExpr("text", "spans", "xxhash64(text) AS ticket")
        .mapInArrow(
            _extract_training_features,
            "ticket bigint, number bigint, kind string, x binary, y boolean",
        )
        .orderBy(F.xxhash64("ticket", "number"))
        .limit(max_candidates)
        .toArrow()
    )
    y, kinds = sample["y"].to_numpy(), sample["kind"].to_numpy()
    is_holdout = sample["ticket"].to_numpy() % _HOLDOUT_MODULUS == 0
    if len(set(zip(y.tolist(), is_holdout.tolist()))) < 4:
        return Detector()
    x = _to_feature_matrix(sample["x"].to_pylist())
    trees = BoostedTrees.fit(x[~is_holdout], y[~is_holdout])
    x, y, kinds = x[is_holdout], y[is_holdout], kinds[is_holdout]
    calibration = fit_platt_scaling(trees.margin(x), y)
    probabilities = Detector(trees, calibration).probability(x)
    thresholds = {
        kind: find_precision_threshold(
            probabilities[kinds == kind], y[kinds == kind], precision
        )
        for kind in KINDS
    }
    return Detector(trees, calibration, thresholds)


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Scan the full ``text`` of each document for PII and add ``spans`` and ``redacted`` columns.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``probability``. Spans are
    sorted by kind, then start. Spans flagged ``base`` match a strict pattern and are always kept, even if they
    overlap. The rest are added in descending order of probability, skipping any that overlap a selected span.
    Redaction replaces each span with a placeholder for its kind, such as ``<EMAIL>``.

    Null and empty texts have no spans and are unchanged. Rows are processed independently, so duplicate rows get
    the same result.
    """
    output_ddl = "spans array<struct<kind string, start int, end int, base boolean, probability double>>, redacted string"
    return with_arrow_columns_from_text(docs, output_ddl, detector.detect).withColumn(
        "redacted", F.coalesce("redacted", "text")
    )


def _to_feature_matrix(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)


def _extract_training_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the features ``x`` and label ``y`` of every candidate span in the labelled texts."""

    def iter_training_rows() -> Iterator[dict]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            true_spans = {
                (span["kind"], span["start"], span["end"])
                for span in row["spans"] or ()
                if span
            }
            for span_idx, span in enumerate(find_candidate_spans(row["text"])):
                example = {
                    "kind": span.kind,
                    "x": features(row["text"], span),
                    "y": span in true_spans,
                }
                yield {"ticket": row["ticket"], "number": span_idx} | example

    for rows in batched(iter_training_rows(), _CANDIDATE_BATCH_SIZE):
        yield pa.RecordBatch.from_pylist(list(rows))


def _select_spans(
    text_length: int, base_spans: list[Span], accepted: list[tuple[float, Span]]
) -> list[dict]:
    covered, spans = bytearray(text_length), []
    ranked_candidates = sorted(
        accepted, key=lambda candidate: (-candidate[0], candidate[1])
    )
    for probability, span in [
        *((None, span) for span in base_spans),
        *ranked_candidates,
    ]:
        if probability is None or not any(covered[span.start : span.end]):
            covered[span.start : span.end] = b"\x01" * (span.end - span.start)
            spans.append(
                span._asdict()
                | {"base": probability is None, "probability": probability or 1.0}
            )
    return sorted(spans, key=lambda span: (KINDS.index(span["kind"]), span["start"]))


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
