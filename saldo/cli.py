"""Run warehouse jobs from the command line. Exits with status 1 if a file fails to load."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime
from itertools import chain

from saldo import schema
from saldo.catalog import discover_queries
from saldo.exchange import transfer
from saldo.ingest import loader
from saldo.marts import jobs, late_postings
from saldo.marts.turnover import AccountMatch
from saldo.periods import Period
from saldo.plans import closing, corrections, updates
from saldo.quality.marts import audit_marts
from saldo.reports.journal import fill_journal
from saldo.session import build_session
from saldo.sources.delimited import landed_deliveries
from saldo.sources.warehouse import Warehouse
from saldo.streaming import alerts, batches, detail, marts

_PERIOD_ARG = {
    "type": Period.parse,
    "help": "a month (2018-01), a day (2018-01-16) or a range (2018-01..2018-03)",
}
_DAY_ARG = {"type": date.fromisoformat, "help": "a day, such as 2018-02-01"}
_CUT_OFF_ARG = {
    "type": datetime.fromisoformat,
    "help": "an instant with its zone, such as 2018-02-01T00:00Z",
}
_MATCH_ARG = {
    "type": AccountMatch,
    "choices": list(AccountMatch),
    "default": AccountMatch.START_DATE,
    "help": "which account version tells a leg's currency (default: %(default)s)",
}
_QUERY_OPTIONS = {
    "day": _DAY_ARG,
    "report_date": _DAY_ARG,
    "period": _PERIOD_ARG,
    "cut_off": _CUT_OFF_ARG,
}

_STREAM_ARGUMENTS = {
    "source": {"help": "the folder in which files arrive"},
    "--format": {
        "dest": "file_format",
        "choices": ["parquet", "json"],
        "default": "parquet",
    },
    "--every": {
        "help": "poll at this interval, such as '1 minute'; default: catch up once"
    },
}
_STREAM_OPTIONS = {
    "period": _PERIOD_ARG,
    "--match": _MATCH_ARG,
    "--cut-off": _CUT_OFF_ARG,
}
_STREAMS = {
    "postings": (schema.POSTINGS, detail.ingest_postings),
    "turnover": (schema.POSTINGS, marts.maintain_turnover),
    "balances": (schema.POSTINGS, marts.maintain_balances),
    "debit-bursts": (schema.POSTINGS, alerts.detect_debit_bursts),
    "current-accounts": (schema.ACCOUNTS, detail.maintain_current_accounts),
    "stalled-runs": (schema.AUDIT_EVENTS, alerts.detect_stalled_runs),
}


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("saldo").setLevel(logging.INFO)
    job = options.pop("job")
    warehouse = Warehouse(build_session(), options.pop("warehouse"))
    try:
        job(warehouse, **options)
    except loader.LoadError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _load(warehouse: Warehouse, folder: str | None, multiline: bool) -> None:
    """Load the six detail tables from <folder>/<table>.csv or, without a folder, from the landing tables."""
    if folder:
        runs = [loader.load_folder(warehouse, folder, multiline)]
    else:
        runs = loader.run_deliveries(warehouse, landed_deliveries(warehouse))
    failed_count = 0
    for step in chain.from_iterable(runs):
        print(*step, sep="\t")
        failed_count += step.status == "failed"
    if failed_count:
        raise loader.LoadError(
            f"{failed_count} file(s) not loaded; the audit log says why"
        )


def _close(warehouse: Warehouse, period: Period, **options: object) -> None:
    """Run the month-end close (opening balance, turnover, balances and reports) and print control totals."""
    closing.close_months(warehouse, period, **options)
    for table_name, day, row_count, control_sum in sorted(
        closing.control_totals(warehouse, period).collect()
    ):
        print(table_name, day, row_count, f"{control_sum:f}", sep="\t")


def _restate(
    warehouse: Warehouse, period: Period, cut_off: datetime, match: AccountMatch
) -> None:
    """Merge late postings received since a cut-off into the stored turnover and balances of a period."""
    late_turnover = late_postings.merge_late_turnover(warehouse, period, cut_off, match)
    late_postings.restate_balances(warehouse, period, late_turnover)


def _correct(warehouse: Warehouse, period: Period) -> None:
    """Load the landed corrections, restate the closed months of a period and show the figures that changed."""
    corrections.restate_corrections(
        warehouse, landed_deliveries(warehouse), period
    ).show(truncate=False)


def _audit(warehouse: Warehouse, period: Period) -> None:
    """Reconcile a month's stored marts with their stored inputs, and print the slices that need a rerun."""
    for row in sorted(
        audit_marts(warehouse, period)
        .filter("needs_rerun")
        .drop("needs_rerun")
        .collect()
    ):
        print(*row, sep="\t")


def _compact(warehouse: Warehouse) -> None:
    """Compact the daily marts by merging streaming updates into their partitions."""
    for spec in (schema.TURNOVER, schema.BALANCES):
        warehouse.mart(spec).compact()


def _stream(
    warehouse: Warehouse,
    spec: schema.TableSpec,
    start: Callable,
    source: str,
    file_format: str,
    **options: object,
) -> None:
    """Run a streaming query that updates tables as files arrive in a folder."""
    start(
        warehouse,
        batches.read_stream(warehouse.spark, spec, source, file_format),
        **options,
    ).awaitTermination()


def _run_query(
    warehouse: Warehouse, query: Callable, output: str | None, **options: object
) -> None:
    """Run a report, check or model without changing the warehouse."""
    result = query(warehouse.spark, warehouse.root, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="saldo", description=__doc__)
    parser.add_argument("--warehouse", required=True, help="the warehouse folder")
    command_parsers = parser.add_subparsers(required=True, metavar="command")

    def add_subparser(
        subparsers,
        name: str,
        help_source: Callable,
        arguments: dict[str, dict],
        **defaults: object,
    ) -> ArgumentParser:
        summary = (
            inspect.getdoc(help_source)
            .splitlines()[0]
            .replace("``", "")
            .replace("%", "%%")
        )
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for argument, settings in arguments.items():
            subparser.add_argument(argument, **settings)
        subparser.set_defaults(**defaults)
        return subparser

    def add_command(
        name: str, job: Callable, arguments: dict[str, dict]
    ) -> ArgumentParser:
        return add_subparser(command_parsers, name, job, arguments, job=job)

    multiline_option = {
        "--multiline": {
            "action": "store_true",
            "help": "allow line breaks inside quoted fields",
        }
    }
    add_command("load", _load, {"folder": {"nargs": "?"}, **multiline_option})
    table_arg = {"type": schema.spec_named, "metavar": "table"}
    add_command(
        "load-table",
        loader.load_file,
        {"spec": table_arg, "path": {}, **multiline_option},
    )
    add_command("clear", Warehouse.clear, {"table_name": {}})
    add_command("opening", jobs.fill_opening_balance, {"day": _DAY_ARG})
    add_command(
        "turnover",
        jobs.fill_turnover,
        {"period": _PERIOD_ARG, "--match": _MATCH_ARG, "--cut-off": _CUT_OFF_ARG},
    )
    add_command("balances", jobs.fill_balances, {"period": _PERIOD_ARG})
    add_command("report", jobs.fill_trial_balance, {"report_date": _DAY_ARG})
    add_command(
        "close",
        _close,
        {
            "period": _PERIOD_ARG,
            "--match": _MATCH_ARG,
            "--run-id": {
                "help": "skip the stages that an earlier attempt with this id finished"
            },
            "--from-snapshot": {
                "action": "store_true",
                "help": "prefer the day before's snapshot to stored balances",
            },
        },
    )
    add_command(
        "restate",
        _restate,
        {"period": _PERIOD_ARG, "cut_off": _CUT_OFF_ARG, "--match": _MATCH_ARG},
    )
    add_command(
        "update",
        updates.update_marts,
        {"run_date": _DAY_ARG, "--opening-day": _DAY_ARG},
    )
    add_command("correct", _correct, {"period": _PERIOD_ARG})
    add_command("audit", _audit, {"period": _PERIOD_ARG})
    add_command("compact", _compact, {})
    add_command("journal", fill_journal, {"period": {**_PERIOD_ARG, "nargs": "?"}})
    add_command(
        "export",
        transfer.export_report,
        {"folder": {}, "--single-file": {"action": "store_true"}},
    )
    add_command(
        "import",
        transfer.import_report,
        {"path": {}, "--target": {"default": schema.REPORT_COPY.name}},
    )

    stream_parsers = add_command("stream", _stream, {}).add_subparsers(
        required=True, metavar="stream"
    )
    for name, (spec, start) in _STREAMS.items():
        parameters = inspect.signature(start).parameters
        supported_options = {
            flag: settings
            for flag, settings in _STREAM_OPTIONS.items()
            if flag.strip("-").replace("-", "_") in parameters
        }
        add_subparser(
            stream_parsers,
            name,
            start,
            _STREAM_ARGUMENTS | supported_options,
            spec=spec,
            start=start,
        )

    query_parsers = add_command("query", _run_query, {}).add_subparsers(
        required=True, metavar="query"
    )
    for name, query in discover_queries().items():
        arguments = {
            "--output": {
                "help": "a new folder for the result, as Parquet; default: show its first rows"
            }
        }
        for option, default in (query.__kwdefaults__ or {}).items():
            arguments[f"--{option.replace('_', '-')}"] = {
                **_QUERY_OPTIONS[option],
                "default": default,
            }
        add_subparser(query_parsers, name, query, arguments, query=query)
    return parser
