"""SQL helpers for arrays of spans: structs with ``kind``, ``start`` and ``end`` (code points, end exclusive)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column

from saldo.functions.columns import let, named_columns, quoted


def span_digest(spans: str, base_spans: str, base_kinds: Sequence[str]) -> list[Column]:
    """Return columns for base span counts by kind, the SHA-256 of the serialised base spans, and serialised ``spans``."""
    counts = {
        f"n_{kind}": f"BIGINT(size(filter({base_spans}, span -> span.kind = '{kind}')))"
        for kind in base_kinds
    }
    return named_columns(
        **counts,
        base_sha256=f"sha2({_serialise_spans(base_spans)}, 256)",
        spans=_serialise_spans(spans),
    )


def mask_spans(text: str, spans: str, placeholder: str) -> str:
    """Build SQL that replaces each run of overlapping ``spans`` with ``placeholder``, in time linear in text length.

    With starts and ends sorted independently, the unmasked ranges are exactly those where ``end <= next start``.
    """
    ends = f"concat(array(0), sort_array({spans}.end))"
    starts = f"concat(sort_array({spans}.start), array(size(chars)))"
    gap = "CASE WHEN a < b THEN concat_ws('', transform(sequence(a, b - 1), i -> chars[i])) WHEN a = b THEN '' END"
    return let(
        f"array_join(zip_with({ends}, {starts}, (a, b) -> {gap}), {quoted(placeholder)})",
        chars=f"split({text}, '')",
    )


def _serialise_spans(spans: str) -> str:
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
