"""The append-only audit log."""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from saldo.schema import AUDIT_EVENTS, TableSpec
from saldo.sources import files

logger = logging.getLogger(__name__)


@dataclass
class Step:
    """State of a running step. The job sets ``rows`` to the row count to report in the FINISH event."""

    rows: int = 0


class AuditLog:
    """An audit log with one JSON file per event. Reads also include the earlier events from ``read_history``.

    Writing an event does not require a Spark job, so errors are recorded even when no executors are
    available. Concurrent jobs never write to the same file.
    """

    def __init__(
        self, spark: SparkSession, path: str, read_history: Callable[[], DataFrame]
    ) -> None:
        self.spark = spark
        self.path = path
        self._earlier = read_history

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return self._earlier()
        return self._earlier().unionByName(
            self.spark.read.schema(AUDIT_EVENTS.ddl).json(self.path)
        )

    def record(
        self,
        table: TableSpec,
        event_type: str,
        row_count: int = 0,
        details: str | None = None,
    ) -> None:
        """Append one event. Write failures are logged but never fail the calling job."""
        now = datetime.now(timezone.utc)
        event = dict(
            zip(
                AUDIT_EVENTS.columns,
                (now.isoformat(), event_type, table.log_name, row_count, details),
            )
        )
        logger.info(
            "%s %s rows=%d %s", event_type, table.log_name, row_count, details or ""
        )
        try:
            file_name = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}.json"
            files.create_text(
                self.spark, self.path, file_name, json.dumps(event) + "\n"
            )
        except Exception:
            logger.exception("could not write the audit event %s", event)

    @contextmanager
    def step(
        self, table: TableSpec, description: str, prefix: str = ""
    ) -> Iterator[Step]:
        """Log START, run the block, then log FINISH with its row count or ERROR with its exception."""
        step, start_time = Step(), time.monotonic()
        self.record(table, f"{prefix}START", details=description)
        try:
            yield step
        except BaseException as error:
            self.record(
                table,
                f"{prefix}ERROR",
                details=f"{description}: {type(error).__name__}: {error}",
            )
            raise
        self.record(
            table,
            f"{prefix}FINISH",
            step.rows,
            f"{description}: {time.monotonic() - start_time:.2f} s",
        )
