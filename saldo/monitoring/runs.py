"""Job run history and health metrics, reconstructed from an audit log that has no run IDs.

A *job* is identified by an upper-cased table name and a ``kind``: ``load``, ``export`` or ``import``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from saldo.functions.columns import is_in, first_matching_label, named_columns
from saldo.operators.ordered import running_totals, with_neighbours
from saldo.operators.skew import HotKeys, find_hot_keys, salted_join
from saldo.session import checkpoint, run_concurrently

JOB = ["table_name", "kind"]

# Event phases. Their order breaks ties between a job's events with the same timestamp.
START, FINISH, ERROR = range(3)

_PHASES = {"START": START, "FINISH": FINISH, "ERROR": ERROR}
_KINDS = {"": "load", "EXPORT_": "export", "IMPORT_": "import"}


def job_events(log: DataFrame) -> DataFrame:
    """Extract timestamped start, finish and error events with the job key, ``at``, ``phase`` and ``rows_processed``."""

    def event_type_predicate(prefixes, phases) -> str:
        return is_in(
            "event_type",
            (f"'{prefix}{phase}'" for prefix in prefixes for phase in phases),
        )

    phase_cases = " ".join(
        f"WHEN {event_type_predicate(_KINDS, [name])} THEN {code}"
        for name, code in _PHASES.items()
    )
    return log.filter(
        f"event_timestamp IS NOT NULL AND {event_type_predicate(_KINDS, _PHASES)}"
    ).select(
        *named_columns(
            table_name="upper(table_name)",
            kind=first_matching_label(
                **{
                    kind: event_type_predicate([prefix], _PHASES)
                    for prefix, kind in _KINDS.items()
                }
            ),
            at="event_timestamp",
            phase=f"CASE {phase_cases} END",
        ),
        "rows_processed",
    )


def run_history(log: DataFrame) -> DataFrame:
    """Return one row per run: a pair of consecutive start and end events, an unmatched start or an unmatched end."""
    events = with_neighbours(
        job_events(log.distinct()),
        JOB,
        ["at", "phase", "rows_processed"],
        _find_hot_jobs(log),
    )
    return (
        events.filter(f"phase <> {START} OR (next.phase <> {START}) IS NOT TRUE")
        .select(
            *JOB,
            *named_columns(
                started_at=f"CASE WHEN phase = {START} THEN at WHEN previous.phase = {START} THEN previous.at END",
                ended_at=f"IF(phase = {START}, NULL, at)",
                outcome=first_matching_label(
                    finished=f"phase = {FINISH}",
                    failed=f"phase = {ERROR}",
                    unfinished="true",
                ),
                rows_processed=f"IF(phase = {START}, NULL, rows_processed)",
            ),
        )
        .selectExpr(
            "*", "(unix_micros(ended_at) - unix_micros(started_at)) / 1e6 AS seconds"
        )
    )


def table_health(log: DataFrame) -> DataFrame:
    """Summarise each job: finish and error counts, latest finish, errors since then and median rows processed.

    The median is exact. It is derived from the cumulative frequency of each job's distinct row counts,
    which avoids collecting all of a job's values in one task.
    """
    events, hot_jobs = run_concurrently(
        log.sparkSession,
        lambda: checkpoint(job_events(log.distinct())),
        lambda: _find_hot_jobs(log),
    )
    summary = events.groupBy(*JOB).agg(
        *named_columns(
            finishes=f"count_if(phase = {FINISH})",
            errors=f"count_if(phase = {ERROR})",
            latest=f"max(struct(at, rows_processed)) FILTER (WHERE phase = {FINISH})",
            measured=f"count(rows_processed) FILTER (WHERE phase = {FINISH})",
        )
    )
    volume_histogram = (
        events.filter(f"phase = {FINISH} AND rows_processed IS NOT NULL")
        .groupBy(*JOB, "rows_processed")
        .agg(*named_columns(times="count(*)"))
    )
    volumes_and_errors = running_totals(
        volume_histogram, JOB, ["rows_processed"], hot_jobs, so_far="times"
    ).unionByName(
        events.filter(f"phase = {ERROR}").selectExpr(*JOB, "at AS error_at"),
        allowMissingColumns=True,
    )
    is_median_row = "2 * so_far >= measured AND 2 * (so_far - times) <= measured"
    health_metrics = (
        salted_join(volumes_and_errors, summary, JOB, hot_jobs)
        .groupBy(*JOB)
        .agg(
            *named_columns(
                median_rows=f"avg(rows_processed) FILTER (WHERE {is_median_row})",
                errors_since="count(error_at) FILTER (WHERE latest IS NULL OR error_at > latest.at)",
            )
        )
    )
    return summary.join(health_metrics, JOB, "left").select(
        *JOB,
        "finishes",
        "errors",
        *named_columns(
            last_finish_at="latest.at",
            last_rows="latest.rows_processed",
            median_rows="median_rows",
            errors_since="coalesce(errors_since, 0)",
        ),
    )


def _find_hot_jobs(log: DataFrame) -> HotKeys:
    return find_hot_keys(job_events(log), JOB)
