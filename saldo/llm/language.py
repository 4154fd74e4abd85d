"""Language identification: predict the language whose context tree compresses the text best."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.columns import named_columns
from saldo.llm.documents import limit_arrow_batches, with_arrow_columns_from_text
from saldo.llm.ppm import MAX_ORDER, Coder, ContextTree, count_ngrams
from saldo.operators.ordered import THROUGH_CURRENT_ROW, over
from saldo.operators.skew import broadcast_or_salted_join
from saldo.session import checkpoint_counted

UNDETERMINED = "und"

# Cap the effective text length used for scoring, because adjacent bytes are strongly correlated.
_EVIDENCE_BYTES = 100
_BANDS_PER_DOUBLING = 16
_MAX_GRAMS = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    languages: Sequence[str]
    coder: Coder

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, max_grams: int = _MAX_GRAMS
    ) -> LanguageModel:
        """Build a model from the ``max_grams`` most frequent n-grams in the output of ``count_contexts``.

        The limit bounds the size of the model sent to each task.
        """
        counts = (
            counts_df.orderBy(F.desc("count"), "lang", "gram")
            .limit(max_grams)
            .toArrow()
        )
        trees = {}
        for lang in sorted(counts["lang"].unique().to_pylist()):
            lang_counts = counts.filter(pc.equal(counts["lang"], lang))
            trees[lang] = ContextTree(
                lang_counts["gram"].to_numpy(),
                lang_counts["count"].to_numpy(),
                lang_counts["order"][0].as_py(),
            )
        return cls(list(trees), Coder(list(trees.values())))

    def predict(self, texts: Sequence[bytes]) -> tuple[Sequence, Sequence, Sequence]:
        """Return the language with the shortest code length, its probability and its bits per byte for each text.

        Uncompressed bytes act as an extra baseline class, so text in an unknown script scores near 0.
        """
        if not self.languages:
            return ([None] * len(texts),) * 3
        sizes = np.array([max(len(text), 1) for text in texts])[:, None]
        bits_per_byte = self.coder.code_lengths(texts) / sizes
        costs = np.column_stack([bits_per_byte, np.full(len(texts), 8.0)]) * np.minimum(
            sizes, _EVIDENCE_BYTES
        )
        odds = np.exp2(costs.min(axis=1, keepdims=True) - costs)
        scores = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        return (
            [self.languages[i] for i in bits_per_byte.argmin(axis=1)],
            scores.round(6),
            bits_per_byte.min(axis=1).round(6),
        )


def learn_languages(
    docs: DataFrame,
    order: int = 4,
    docs_per_language: int = 1000,
    max_grams: int = _MAX_GRAMS,
) -> LanguageModel:
    """Train a model on the ``max_grams`` most frequent n-grams that ``count_contexts`` finds in ``docs``."""
    return LanguageModel.from_counts(
        count_contexts(docs, order, docs_per_language), max_grams
    )


def count_contexts(
    docs: DataFrame, order: int = 4, docs_per_language: int = 1000
) -> DataFrame:
    """Count byte contexts of up to ``order`` bytes in the full ``text`` of documents labelled with a ``lang``.

    For each language, sample up to ``docs_per_language`` documents with the lowest id hashes and deduplicate
    their texts. Rows with a null ``lang`` or a null or empty ``text`` are ignored. Save the result to score
    other corpora with the same model.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order is between 0 and {MAX_ORDER}")
    limit_arrow_batches(docs.sparkSession)
    sample_hash = (
        "shiftrightunsigned(IF(doc_id IS NULL, xxhash64(text), xxhash64(doc_id)), 1)"
    )
    labelled_df = docs.filter("lang IS NOT NULL AND text <> ''").select(
        *named_columns(
            lang="lang",
            band=f"floor({_BANDS_PER_DOUBLING} * log2(1D + {sample_hash}))",
            text="CAST(text AS BINARY)",
        )
    )
    sample_df = broadcast_or_salted_join(
        labelled_df, *_find_sample_cutoffs(labelled_df, docs_per_language), ["lang"]
    ).filter("band <= last_band")
    return (
        sample_df.select("lang", "text")
        .distinct()
        .coalesce(docs.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(
            partial(_count_ngrams_by_language, order),
            "lang string, gram bigint, count bigint",
        )
        .groupBy("lang", "gram")
        .agg(*named_columns(count="sum(count)", order=f"{order}Y"))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``bits_per_byte`` and ``accepted`` to ``docs``.

    Predictions depend only on a row's full ``text``, so duplicate rows get the same result. Texts that are null
    or contain no letters get ``und`` with score 0, as do all texts if the model is empty. Ties are broken by
    language name. A text is accepted if its predicted language scores at least ``min_score``.
    """
    predictions_df = with_arrow_columns_from_text(
        docs, "lang_pred string, score double, bits_per_byte double", model.predict
    )
    has_language = F.col("text").rlike(r"\p{L}") & F.col("lang_pred").isNotNull()
    return predictions_df.withColumns(
        {
            "lang_pred": F.when(has_language, F.col("lang_pred")).otherwise(
                UNDETERMINED
            ),
            "score": F.when(has_language, F.col("score")).otherwise(0.0),
            "bits_per_byte": F.when(has_language, F.col("bits_per_byte")),
            "accepted": F.when(has_language, F.col("score") >= min_score).otherwise(
                False
            ),
        }
    )


def _find_sample_cutoffs(
    labelled_df: DataFrame, sample_size: int
) -> tuple[DataFrame, int]:
    """Find the last hash band per language that keeps its sample within ``sample_size``. Only counts are shuffled."""
    running_count = f"sum(count) {over(['lang'], ['band'], THROUGH_CURRENT_ROW)}"
    bands_df = (
        labelled_df.groupBy("lang", "band")
        .count()
        .select("*", *named_columns(so_far=running_count))
    )
    sampled_bands_df = bands_df.filter(f"so_far <= {sample_size} OR so_far = count")
    return checkpoint_counted(
        sampled_bands_df.groupBy("lang").agg(*named_columns(last_band="max(band)"))
    )


def _count_ngrams_by_language(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts_by_lang = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_lang[lang].append(text)
        for lang, texts in texts_by_lang.items():
            for ngrams, counts in count_ngrams(texts, order):
                yield pa.record_batch(
                    [pa.repeat(lang, len(ngrams)), ngrams, counts],
                    ["lang", "gram", "count"],
                )
