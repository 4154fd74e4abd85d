"""Explicit schemas for all warehouse tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from saldo.functions.money import MONEY, RATE


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, columns (name to SQL type), keys, partitioning and source file settings."""

    layer: str
    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    partition: str | None = None
    encoding: str = "utf-8"
    not_delivered: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def log_name(self) -> str:
        """The table's name in the audit log, such as ``DS.FT_POSTING_F``."""
        return f"{self.layer}.{self.name}".upper()

    @property
    def file_columns(self) -> list[str]:
        """The columns allowed in a source file's header."""
        return [name for name in self.columns if name not in self.not_delivered]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.file_columns if name not in self.keys]

    def clone(self, name: str) -> TableSpec:
        """Return a copy of this spec with the given name and no keys or partitioning."""
        return replace(self, name=name, keys=(), partition=None)


SNAPSHOTS = TableSpec(
    "ds",
    "ft_balance_f",
    {
        "on_date": "date",
        "account_rk": "bigint",
        "currency_rk": "bigint",
        "balance_out": MONEY,
    },
    keys=("on_date", "account_rk"),
    partition="on_date",
)
POSTINGS = TableSpec(
    "ds",
    "ft_posting_f",
    {
        "oper_date": "date",
        "credit_account_rk": "bigint",
        "debet_account_rk": "bigint",
        "credit_amount": MONEY,
        "debet_amount": MONEY,
        "received_at": "timestamp",
    },
    partition="oper_date",
    not_delivered=("received_at",),
)
CURRENCIES = TableSpec(
    "ds",
    "md_currency_d",
    {"currency_rk": "bigint", "data_actual_date": "date", "currency_name": "string"},
    keys=("currency_rk", "data_actual_date"),
    encoding="windows-1251",
)
ACCOUNTS = TableSpec(
    "ds",
    "md_account_d",
    {
        "data_actual_date": "date",
        "data_actual_end_date": "date",
        "account_rk": "bigint",
        "account_number": "string",
        "char_type": "string",
        "currency_rk": "bigint",
        "currency_code": "string",
    },
    keys=("data_actual_date", "account_rk"),
)
RATES = TableSpec(
    "ds",
    "md_exchange_rate_d",
    {
        "data_actual_date": "date",
        "data_actual_end_date": "date",
        "currency_rk": "bigint",
        "reduced_cource": RATE,
    },
    keys=("data_actual_date", "currency_rk"),
)
CHART = TableSpec(
    "ds",
    "md_ledger_account_s",
    {
        "chapter": "string",
        "chapter_name": "string",
        "section_number": "int",
        "section_name": "string",
        "subsection_name": "string",
        "ledger1_account": "int",
        "ledger1_account_name": "string",
        "ledger_account": "int",
        "ledger_account_name": "string",
        "characteristic": "string",
        "start_date": "date",
        "end_date": "date",
    },
    keys=("ledger_account", "start_date"),
)

# Listed in load order for a delivery.
DETAIL_TABLES = (SNAPSHOTS, POSTINGS, CURRENCIES, ACCOUNTS, RATES, CHART)

# Auxiliary tables that do not feed any mart: the source system's own month-end balances, the journal of
# payments through settlement accounts, and the ledger accounts whose accounts use open-item clearing.
REPORTED_BALANCES = replace(SNAPSHOTS, name="ft_reported_balance_f")
CLEARING_POSTINGS = replace(POSTINGS, name="ft_clearing_posting_f")
SETTLEMENT_LEDGERS = TableSpec(
    "ds",
    "md_settlement_ledger_s",
    {"ledger_account": "int", "clearing_name": "string"},
    keys=("ledger_account",),
)

TURNOVER = TableSpec(
    "dm",
    "dm_account_turnover_f",
    {
        "on_date": "date",
        "account_rk": "bigint",
        "credit_amount": MONEY,
        "credit_amount_rub": MONEY,
        "debet_amount": MONEY,
        "debet_amount_rub": MONEY,
    },
    keys=("on_date", "account_rk"),
    partition="on_date",
)
BALANCES = TableSpec(
    "dm",
    "dm_account_balance_f",
    {
        "on_date": "date",
        "account_rk": "bigint",
        "balance_out": MONEY,
        "balance_out_rub": MONEY,
    },
    keys=("on_date", "account_rk"),
    partition="on_date",
)

# Every report measure is in roubles. The suffix indicates which accounts it covers: rouble accounts (rub),
# foreign-currency accounts (val), or all accounts (total).
REPORT_FIGURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
REPORT_MEASURES = tuple(
    f"{figure}_{suffix}"
    for figure in REPORT_FIGURES
    for suffix in ("rub", "val", "total")
)
REPORT = TableSpec(
    "dm",
    "dm_f101_round_f",
    {
        "from_date": "date",
        "to_date": "date",
        "chapter": "string",
        "ledger_account": "string",
        "characteristic": "string",
        **dict.fromkeys(REPORT_MEASURES, MONEY),
    },
    keys=("from_date", "chapter", "ledger_account", "characteristic"),
    partition="from_date",
)
REPORT_COPY = REPORT.clone("dm_f101_round_f_v2")

JOURNAL = TableSpec(
    "dm",
    "dm_ledger_journal_f",
    {
        "oper_date": "date",
        "side": "string",
        "account_rk": "bigint",
        "other_account_rk": "bigint",
        "ledger_account": "string",
        "currency_code": "string",
        "amount": MONEY,
        "rate": RATE,
        "amount_rub": MONEY,
    },
    partition="oper_date",
)

MARTS = (TURNOVER, BALANCES, REPORT, JOURNAL)

AUDIT_EVENTS = TableSpec(
    "logs",
    "etl_logs",
    {
        "event_timestamp": "timestamp",
        "event_type": "string",
        "table_name": "string",
        "rows_processed": "bigint",
        "details": "string",
    },
)

# Landing layer: source files and manually edited reports, stored as one row per line.
LANDED_FILES = TableSpec(
    "landing",
    "csv_files",
    {
        "file_id": "bigint",
        "delivery_no": "int",
        "table_name": "string",
        "header_line": "string",
    },
)
LANDED_LINES = TableSpec(
    "landing",
    "csv_lines",
    {"file_id": "bigint", "line_no": "bigint", "raw_line": "binary"},
)
EDITED_REPORT_LINES = TableSpec(
    "landing",
    "f101_edit_lines",
    {"file_no": "int", "line_no": "bigint", "line_text": "string"},
)


def spec_named(name: str) -> TableSpec:
    """Look up a table spec by its unqualified or layer-qualified name (case-insensitive)."""
    for spec in (
        *DETAIL_TABLES,
        REPORTED_BALANCES,
        CLEARING_POSTINGS,
        SETTLEMENT_LEDGERS,
        *MARTS,
        REPORT_COPY,
    ):
        if name.upper() in (spec.name.upper(), spec.log_name):
            return spec
    raise ValueError(f"unknown table {name!r}")
