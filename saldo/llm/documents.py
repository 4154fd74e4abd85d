"""Shared word pattern, document key and Arrow UDF helpers for the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from saldo.functions.columns import sql_list, quoted

# Word regex as a SQL literal: one or more characters other than ASCII whitespace.
WORD_PATTERN = quoted(r"[^\x20\x09-\x0D]+")

# Spark's default batch limit uses too much memory with two Python workers alongside each executor's heap.
_ARROW_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
_SLICE_SIZE = 2 << 20


def document_key(*content_exprs: str, id_column: str = "doc_id") -> str:
    """Return a SQL struct that identifies documents and sorts them by id (nulls last), then by content hash.

    Rows with the same id and content are treated as the same document.
    """
    return f"named_struct('no_id', {id_column} IS NULL, 'id', {id_column}, 'content', xxhash64({sql_list(content_exprs)}))"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures it."""
    if spark.conf.get(_ARROW_BATCH_BYTES[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_BYTES)


def with_arrow_columns(
    docs: DataFrame,
    input_expr: str,
    output_ddl: str,
    kernel: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``kernel`` to the binary or array expression ``input_expr``.

    The kernel receives a few megabytes of complete values per call and returns one sequence per output column.
    """
    limit_arrow_batches(docs.sparkSession)
    schema = DataType.fromDDL(output_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in _slice_batch(batch):
                results = zip(kernel(values), arrow_fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(a, field.type) for a, field in results],
                    fields=arrow_fields,
                )

    # Wrap the UDF in a single-row generator so that filtering on an output column does not evaluate it twice.
    return docs.drop(*schema.names).select(
        "*", F.inline(F.array(F.arrow_udf(apply_kernel, schema)(F.expr(input_expr))))
    )


def with_arrow_columns_from_text(
    docs: DataFrame, output_ddl: str, kernel: Callable[[list[bytes]], Sequence]
) -> DataFrame:
    """Like ``with_arrow_columns``, but pass ``text`` to the kernel as UTF-8 bytes, with nulls as empty bytes."""
    return with_arrow_columns(
        docs,
        "CAST(coalesce(text, '') AS BINARY)",
        output_ddl,
        lambda texts: kernel(texts.to_pylist()),
    )


def _slice_batch(batch: pa.Array) -> Iterator[pa.Array]:
    sizes = (
        pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
    )(batch)
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy()) // _SLICE_SIZE
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
    ):
        if start < end:
            yield batch[start:end]
