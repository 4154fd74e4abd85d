"""Point-in-time lookups in versioned (SCD Type 2) dimensions.

A version is *valid* from its start to its end, both inclusive; a null end is open-ended. Source versions may
have gaps and overlaps. When several are valid, the one with the latest start is *in force*.

An entity has at most one version per start date, so the number of calendar days bounds every per-entity window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from saldo.functions.columns import explode_between, sql_list, named_columns
from saldo.functions.dates import EPOCH, OPEN_END, date_literal
from saldo.operators.ordered import BEFORE_CURRENT_ROW, over
from saldo.operators.skew import NO_HOT_KEYS, HotKeys, broadcast_if_small, salted_join
from saldo.periods import Period

# Spark estimates broadcast size from the table's files, ignoring that spans are replicated per block.
# Above this many blocks the estimate is too inaccurate, so the replicated spans are counted instead.
_DEFAULT_BLOCK_COUNT = 16


@dataclass(frozen=True)
class Dimension:
    """The key and validity columns of a versioned dimension.

    ``block_days`` is the width of the calendar blocks (range join bins) used to match facts to versions: narrow
    for a dimension that changes daily, wide for a large one that rarely changes.
    """

    key: str
    start: str
    end: str
    block_days: int = 256

    @property
    def last_day(self) -> str:
        """SQL expression for the end date, with null replaced by a sentinel later than any date."""
        return f"coalesce({self.end}, {OPEN_END})"

    @property
    def is_inverted(self) -> str:
        """SQL predicate for a version that ends before it starts and is therefore never valid."""
        return f"({self.last_day} < {self.start})"

    def in_order(self, frame: str = "") -> str:
        """Build a SQL window clause partitioned by entity and ordered by start date."""
        return over([self.key], [self.start], frame)


ACCOUNT = Dimension("account_rk", "data_actual_date", "data_actual_end_date")
EXCHANGE_RATE = Dimension(
    "currency_rk", "data_actual_date", "data_actual_end_date", block_days=8
)
CURRENCY = Dimension("currency_rk", "data_actual_date", "CAST(NULL AS date)")
LEDGER_ACCOUNT = Dimension("ledger_account", "start_date", "end_date")


def distinct_days(facts: DataFrame, day: str) -> list[date]:
    """Collect a column's distinct non-null dates, sorted. The result is bounded by the date range, not row count."""
    return sorted(
        fact_date
        for (fact_date,) in facts.filter(f"{day} IS NOT NULL")
        .select(day)
        .distinct()
        .collect()
    )


def started_by(versions: DataFrame, dimension: Dimension, day: date) -> DataFrame:
    """Return the versions that start on or before ``day``, regardless of end date."""
    return versions.filter(f"{dimension.start} <= {date_literal(day)}")


def overlapping(versions: DataFrame, dimension: Dimension, period: Period) -> DataFrame:
    """Return the versions that start on or before the period's last day and do not end before its first."""
    not_expired = (
        f"{dimension.end} IS NULL OR {dimension.end} >= {date_literal(period.first)}"
    )
    return started_by(versions, dimension, period.last).filter(not_expired)


def latest(versions: DataFrame, dimension: Dimension, *columns: str) -> DataFrame:
    """Return one row per entity with the ``columns`` of its latest version by start date, including nulls."""
    latest_values = {
        column: f"max_by({column}, {dimension.start})" for column in columns
    }
    return versions.groupBy(dimension.key).agg(*named_columns(**latest_values))


def in_force_on(
    versions: DataFrame, dimension: Dimension, day: date, *columns: str
) -> DataFrame:
    """Return the ``columns`` of the version in force on ``day`` for each entity that has one."""
    return latest(
        overlapping(versions, dimension, Period.day(day)), dimension, *columns
    )


def in_force_spans(
    versions: DataFrame,
    dimension: Dimension,
    period: Period,
    attributes: Mapping[str, str],
) -> DataFrame:
    """Resolve each entity's versions into non-overlapping ``valid_from``..``valid_to`` spans within ``period``.

    A version is in force from its start until it ends or the next one starts. If it ends first, the entity
    falls back to earlier versions that are still valid, latest first. Only a version that ends after its
    immediate successor can be a fallback, so only those few are collected in the window.

    ``attributes`` maps output column names to expressions over the version.
    """
    clipped = (
        overlapping(versions, dimension, period)
        .filter(f"NOT {dimension.is_inverted}")
        .selectExpr(
            dimension.key,
            dimension.start,
            f"""named_struct(
                'valid_from', {dimension.start},
                'valid_to', least({dimension.last_day}, {date_literal(period.last)}),
                'held', struct({sql_list(f"{expr} AS {name}" for name, expr in attributes.items())})
            ) AS version""",
        )
    )
    with_successor = clipped.selectExpr(
        "*",
        f"date_sub(lead({dimension.start}, 1, {OPEN_END}) {dimension.in_order()}, 1) AS handover",
        f"version.valid_to > lead(version.valid_to) {dimension.in_order()} AS may_return",
    )
    with_fallbacks = with_successor.selectExpr(
        "*",
        f"collect_list(IF(may_return, version, NULL)) {dimension.in_order(BEFORE_CURRENT_ROW)} AS waiting",
    )

    def build_span(start: str, version: str) -> str:
        return f"named_struct('valid_from', {start}, 'valid_to', least({version}.valid_to, handover), 'held', {version}.held)"

    last_span_end = "element_at(spans, -1).valid_to"
    spans_expr = f"""aggregate(
        reverse(waiting),
        array({build_span("version.valid_from", "version")}),
        (spans, earlier) -> IF(
            least(earlier.valid_to, handover) > {last_span_end},
            array_append(spans, {build_span(f"date_add({last_span_end}, 1)", "earlier")}),
            spans))"""
    first_day = date_literal(period.first)
    return (
        with_fallbacks.selectExpr(dimension.key, f"inline({spans_expr})")
        .filter(f"valid_to >= {first_day}")
        .selectExpr(
            dimension.key,
            f"greatest(valid_from, {first_day}) AS valid_from",
            "valid_to",
            "held.*",
        )
    )


def join_in_force(
    facts: DataFrame,
    versions: DataFrame,
    dimension: Dimension,
    attributes: Mapping[str, str],
    *,
    day: str,
    days: Sequence[date],
    key: str | None = None,
    hot: HotKeys = NO_HOT_KEYS,
    how: str = "left",
) -> DataFrame:
    """Join each fact to the ``attributes`` of the version in force for its ``key`` on its ``day``.

    Overlapping versions never duplicate a fact. ``days`` must list every date present in the facts.
    The join keys are entity and calendar block, so a fact is compared only with spans near its own date,
    not with the entity's full history.
    """
    key = key or dimension.key
    block_days = dimension.block_days
    blocks = sorted(
        {
            (fact_date - EPOCH).days // block_days * block_days
            for fact_date in days or [EPOCH]
        }
    )
    span_blocks = explode_between(
        f"array({sql_list(blocks)})",
        f"unix_date(valid_from) - {block_days - 1}",
        "unix_date(valid_to)",
    )
    spans = (
        in_force_spans(versions, dimension, Period.around(days), attributes)
        .withColumnRenamed(dimension.key, key)
        .selectExpr("*", f"{span_blocks} AS block")
    )
    if len(blocks) > _DEFAULT_BLOCK_COUNT:
        spans = broadcast_if_small(spans, spans.count())
    facts_with_block = facts.selectExpr(
        "*", f"unix_date({day}) - pmod(unix_date({day}), {block_days}) AS block"
    )
    in_span = f"{day} >= valid_from AND {day} <= valid_to"
    joined = salted_join(
        facts_with_block, spans, [key], hot, how, also_on=["block"], condition=in_span
    )
    return joined.drop("block", "valid_from", "valid_to")


def find_conflicts(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Find versions that are ``inverted``, ``overlap`` earlier ones or follow a ``gap``, with the affected dates."""
    start, end = dimension.start, dimension.last_day
    max_prior_end = f"max(IF({dimension.is_inverted}, NULL, {end})) {dimension.in_order(BEFORE_CURRENT_ROW)}"

    def build_finding(issue: str, from_date: str, to_date: str) -> str:
        return f"named_struct('issue', '{issue}', 'from_date', {from_date}, 'to_date', {to_date})"

    return (
        versions.selectExpr("*", f"{max_prior_end} AS reach")
        .selectExpr(
            f"CAST({dimension.key} AS bigint) AS entity_id",
            f"{start} AS version_start",
            f"""CASE
                WHEN {dimension.is_inverted} THEN {build_finding("inverted", start, end)}
                WHEN {start} <= reach
                    THEN {build_finding("overlap", start, f"nullif(least(reach, {end}), {OPEN_END})")}
                WHEN {start} > date_add(reach, 1)
                    THEN {build_finding("gap", "date_add(reach, 1)", f"date_sub({start}, 1)")}
            END AS finding""",
        )
        .filter("finding IS NOT NULL")
        .selectExpr("entity_id", "version_start", "finding.*")
    )


def overlaps_in(versions: DataFrame, dimension: Dimension, period: Period) -> DataFrame:
    """Return the overlaps within ``period``, where a mart has to choose between versions."""
    return find_conflicts(overlapping(versions, dimension, period), dimension).filter(
        "issue = 'overlap'"
    )
