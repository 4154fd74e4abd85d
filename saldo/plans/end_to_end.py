"""End-to-end warehouse pipeline."""

from __future__ import annotations

from saldo.exchange.transfer import export_report, import_report
from saldo.ingest.loader import load_deliveries
from saldo.periods import Period
from saldo.plans.closing import close_months
from saldo.sources.delimited import Inbox
from saldo.sources.warehouse import Warehouse


def run_warehouse(
    warehouse: Warehouse, inbox: Inbox, period: Period, export_dir: str
) -> int:
    """Load the deliveries, close ``period``, export the report and import it into the editable copy.

    An invalid file fails only its own delivery. Returns the number of failed deliveries. Every stage is
    idempotent, so rerunning after an interruption produces the same tables.
    """
    failed_count = load_deliveries(warehouse, inbox)
    close_months(warehouse, period, from_snapshot=True)
    import_report(warehouse, export_report(warehouse, export_dir))
    return failed_count
