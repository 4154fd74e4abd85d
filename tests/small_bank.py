"""Test dataset of six accounts and four postings, with hand-calculated expected data marts and report."""

from decimal import Decimal

from saldo import schema
from saldo.functions.accounts import ASSET, LIABILITY
from tests.helpers import account, jan, posting, write_table

TABLES = {
    schema.SNAPSHOTS: [
        (jan(0), key, 1, Decimal(amount))
        for key, amount in enumerate((1000, 10, 500, 70, 7, 3), 1)
    ],
    schema.POSTINGS: [
        posting(1, debit=1, credit=3, amount=100),
        posting(2, debit=2, credit=3, amount=2, credit_amount=200),
        posting(3, debit=2, credit=4, amount=1, credit_amount=100),
        posting(3, debit=3, credit=1, amount=50),
    ],
    schema.CURRENCIES: [
        (1, jan(-30), "Российский рубль"),
        (2, jan(-30), 'Доллар "США"; наличный '),
    ],
    # Account 2 is in a foreign currency and gets a new version on 2 January; account 4 has no valid version
    # that day; account 5 has no currency code; account 6 has a balance but no account record.
    schema.ACCOUNTS: [
        account(1, code="643"),
        account(2, end=1, currency=2, code="840"),
        account(2, start=2, currency=2, code="840"),
        account(3, kind=LIABILITY, ledger="40202"),
        account(4, end=1, kind=LIABILITY, ledger="40202"),
        account(4, start=3, kind=LIABILITY, ledger="40202"),
        account(5, kind=LIABILITY, ledger="40202", currency=9, code=None),
    ],
    schema.RATES: [(jan(-30), jan(1), 2, Decimal(90)), (jan(2), None, 2, Decimal(100))],
    schema.CHART: [
        (ASSET, *[None] * 6, ledger, None, None, jan(-900), None)
        for ledger in (40101, 40202)
    ],
}

# Columns: date, account, credit, credit in roubles, debit, debit in roubles.
EXPECTED_TURNOVER = [
    (jan(1), 1, 0, 0, 100, 100),
    (jan(1), 3, 100, 100, 0, 0),
    (jan(2), 2, 0, 0, 2, 200),
    (jan(2), 3, 200, 200, 0, 0),
    (jan(3), 1, 50, 50, 0, 0),
    (jan(3), 2, 0, 0, 1, 1),
    (jan(3), 3, 0, 0, 50, 50),
    (jan(3), 4, 100, 100, 0, 0),
]

# Each account's (balance, balance in roubles) on 31 December, 1 January, 2 January, and from 3 January onwards.
_BALANCES_BY_ACCOUNT = {
    1: [(1000, 1000), (1100, 1100), (1100, 1100), (1050, 1050)],
    2: [(10, 900), (10, 900), (12, 1100), (13, 1101)],
    3: [(500, 500), (600, 600), (800, 800), (750, 750)],
    4: [(70, 70), (70, 70), None, (100, 100)],
    5: [(7, 7)] * 4,
    6: [(3, 3), None, None, None],
}
EXPECTED_BALANCES = [
    (jan(day), key, *balances[min(day, 3)])
    for key, balances in _BALANCES_BY_ACCOUNT.items()
    for day in range(32)
    if balances[min(day, 3)]
]

EXPECTED_REPORT = [
    (
        jan(1),
        jan(31),
        ASSET,
        "40101",
        ASSET,
        1000,
        900,
        1900,
        100,
        201,
        301,
        50,
        0,
        50,
        1050,
        1101,
        2151,
    ),
    (
        jan(1),
        jan(31),
        ASSET,
        "40202",
        LIABILITY,
        570,
        0,
        577,
        50,
        0,
        50,
        400,
        0,
        400,
        850,
        0,
        857,
    ),
]


def write_tables(output_dir):
    for spec, rows in TABLES.items():
        write_table(output_dir, spec, rows)


def write_files(output_dir):
    """Write the tables as a single delivery of semicolon-delimited CSV files."""

    def format_csv_field(value):
        return (
            ""
            if value is None
            else (
                '"' + value.replace('"', '""') + '"'
                if isinstance(value, str)
                else str(value)
            )
        )

    output_dir.mkdir(exist_ok=True)
    for spec, rows in TABLES.items():
        lines = [";".join(spec.file_columns).upper()]
        lines += [
            ";".join(map(format_csv_field, row[: len(spec.file_columns)]))
            for row in rows
        ]
        (output_dir / f"{spec.name}.csv").write_text(
            "\n".join(lines) + "\n", spec.encoding
        )
    return str(output_dir)
