from collections import Counter
from random import Random

import corpus_pipeline
from saldo.llm import pieces
from saldo.session import checkpoint
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    records,
    with_clashing_columns,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(0)
    passage = "\n".join(generate_text(rng, 20) for _ in range(3))
    long_text = generate_text(rng, 5000)
    clean_rows = [
        (n, generate_text(rng, 60), "en", "big" if n < 80 else None) for n in range(100)
    ]
    duplicate_rows = [
        (200, passage),
        (201, f"{clean_rows[0][1][::-1]}\n{passage}"),
        (202, passage),
    ]
    duplicate_rows += [(300, long_text), (301, f"{long_text} abc")]
    rows = [
        *clean_rows,
        clean_rows[1],
        (None, generate_text(rng, 60), None, "big"),
        *((*row, "en", "big") for row in duplicate_rows),
    ]
    rows += [(400 + n, text, "en", "big") for n, text in enumerate(EDGE_CASE_TEXTS[:4])]
    docs_df = with_clashing_columns(
        documents(spark, rows), "document", "score", "accepted", "epoch"
    )
    docs_df = docs_df.selectExpr("*", "BIGINT(length(text)) AS n_chars")

    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(checkpoint(stage(spark, outputs[-1], str(tmp_path))))
    assert all(output.dtypes == docs_df.dtypes for output in outputs[:-1])
    filtered, trimmed, deduplicated = map(by_id, outputs[1:4])

    assert (
        filtered.keys() == {*range(100), None, 200, 201, 202, 300, 301}
        and filtered[None]["lang"] == "en"
    )
    assert trimmed.keys() == filtered.keys() - {202} and trimmed[200] == filtered[200]
    assert (trimmed[201]["text"], trimmed[201]["n_chars"]) == (
        clean_rows[0][1][::-1],
        len(clean_rows[0][1]),
    )
    assert deduplicated == {
        doc_id: row for doc_id, row in trimmed.items() if doc_id != 301
    } and outputs[3].count() == len(deduplicated)

    mixed_rows = records(outputs[4])
    copy_counts = Counter(row["doc_id"] for row in mixed_rows)
    assert all(
        row == deduplicated[row["doc_id"]] and row["score"] == "mine"
        for row in mixed_rows
    )
    assert {copy_counts[n] for n in range(80, 100)} == {3} and {
        copy_counts[n] for n in range(80)
    } == {0, 1}
    assert outputs[5].filter("NOT round_trip").count() == 0
    decoded_df = pieces.decode(outputs[5], pieces.read_model())
    assert_same_rows(
        decoded_df.select("doc_id", "text"), outputs[4].select("doc_id", "text")
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
