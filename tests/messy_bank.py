"""Generate a small synthetic banking dataset with frequent data quality issues for the tests.

Low-cardinality values make ties, duplicates, overlaps and cycles common. The data is also skewed: one
account, one posting and one job each make up a large share of their table.
"""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

from saldo import schema
from saldo.functions.accounts import ASSET, LIABILITY
from tests.helpers import at, jan, write_table

ACCOUNT_KEYS = [0, -5, 2**40, *range(1, 38)]
LEDGER_ACCOUNTS = ["40101", "40202", "00123", "30110", "99999"]
ACCOUNT_TYPES = (
    [ASSET] * 8 + [LIABILITY] * 8 + ["A", f"{LIABILITY} ", "", 'q";\nz', None]
)
AMOUNTS = [
    "100",
    "100",
    "250.5",
    "40",
    "60",
    "0",
    "-75.25",
    "0.00000005",
    "123456789.12345678",
    "99999",
    None,
]
EXCHANGE_RATES = ["0.5", "57.60020000", "0.10000001", "703.63833790", "0", None]


def write(output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    tables = {
        schema.ACCOUNTS: _generate_accounts(rng),
        schema.RATES: [
            (start, end, currency, _to_decimal(rng.choice(EXCHANGE_RATES)))
            for currency in (2, 3, 4)
            for start, end in _generate_validity_periods(rng, 25)
        ],
        schema.CHART: _generate_chart_of_accounts(rng),
        schema.CURRENCIES: [
            (currency, jan(day), rng.choice(["Рубль", " Доллар ", None]))
            for currency in (1, 2, 3)
            for day in rng.sample(range(-20, 40), 3)
        ],
        schema.SNAPSHOTS: [
            (day, key, rng.choice([1, 2, 3, None]), _to_decimal(rng.choice(AMOUNTS)))
            for day in (jan(-31), jan(0), jan(20), jan(120))
            for key in rng.sample([*ACCOUNT_KEYS, 900], 33)
        ],
        schema.POSTINGS: (postings := _generate_postings(rng)),
        schema.AUDIT_EVENTS: _generate_events(rng),
        schema.EDITED_REPORT_LINES: _generate_report_revisions(rng),
    }
    tables[schema.LANDED_FILES], tables[schema.LANDED_LINES] = _generate_deliveries(
        rng, tables
    )
    for spec, rows in tables.items():
        write_table(output_dir, spec, rng.sample(rows, len(rows)), parts=3)

    reported_balances = [
        (jan(day), key, None, _to_decimal(rng.choice(["0", *AMOUNTS])))
        for day in (31, 45, 59, 90)
        for key in rng.sample([*ACCOUNT_KEYS, 900], 30)
    ]
    write_table(output_dir, schema.REPORTED_BALANCES, reported_balances)
    # The clearing journal reuses the dirty postings, with the hot account key remapped to a settlement account.
    settlement_key = next(
        key
        for _, _, key, account_number, *_ in tables[schema.ACCOUNTS]
        if (account_number or "")[:5] in LEDGER_ACCOUNTS[1:]
    )
    clearing_postings = [
        (row[0], *({1: settlement_key}.get(key, key) for key in row[1:3]), *row[3:])
        for row in postings
    ]
    write_table(output_dir, schema.CLEARING_POSTINGS, clearing_postings, parts=3)
    write_table(
        output_dir,
        schema.SETTLEMENT_LEDGERS,
        [(int(ledger), None) for ledger in LEDGER_ACCOUNTS[1:]],
    )
    return str(output_dir)


def _to_decimal(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def _generate_validity_periods(rng: random.Random, max_count: int) -> list[tuple]:
    """Return periods with distinct start dates that may nest, overlap, leave gaps, be open-ended or end before they start."""
    start_days = {
        rng.choice([-400, -20, 0, 1, 16, 32, *(rng.randint(-10, 95) for _ in range(8))])
        for _ in range(max_count)
    }
    return [
        (
            jan(start),
            rng.choice(
                [
                    None,
                    date(9999, 12, 31),
                    *(jan(start + days) for days in (-2, 0, 3, 14, 15, 45)),
                ]
            ),
        )
        for start in sorted(start_days)
    ]


def _generate_accounts(rng: random.Random) -> list[tuple]:
    def generate_attributes(key: int) -> tuple:
        account_number = f"{rng.choice(LEDGER_ACCOUNTS)}{rng.choice(['810', '643', '840'])}{abs(key) % 1000:012d}"
        account_number = rng.choice(
            [account_number] * 12
            + [
                None,
                "123",
                f"x{account_number}",
                f"{account_number}\n",
                "٤٠١٠١" + account_number[5:],
            ]
        )
        currency_code = rng.choice(["810", "643", "840", "840", "810 ", None])
        return (
            account_number,
            rng.choice(ACCOUNT_TYPES),
            rng.choice([1, 2, 2, 3, 4, 5, None]),
            currency_code,
        )

    rows = [
        (jan(-5), None, key, *generate_attributes(key)) for key in range(3000, 3004)
    ]
    for key in ACCOUNT_KEYS:
        base_attributes = generate_attributes(key)
        for period in _generate_validity_periods(rng, rng.choice([1, 3, 6, 14])):
            rows.append(
                (
                    *period,
                    key,
                    *(
                        base_attributes
                        if rng.random() < 0.7
                        else generate_attributes(key)
                    ),
                )
            )
    return rows


def _generate_chart_of_accounts(rng: random.Random) -> list[tuple]:
    return [
        (
            rng.choice([ASSET, ASSET, "Б", " б;", None]),
            "Счета",
            rng.choice([3, 4, None]),
            "Раздел",
            None,
            rng.choice([int(ledger) // 100, None]),
            'Счёт "первый"; общий ',
            int(ledger),
            f"Счёт {start}",
            rng.choice([ASSET, LIABILITY, None]),
            start,
            end,
        )
        for ledger in LEDGER_ACCOUNTS[:-1]
        for start, end in _generate_validity_periods(rng, 7)
    ]


def _generate_postings(rng: random.Random) -> list[tuple]:
    def sample_account_key() -> int | None:
        return 1 if rng.random() < 0.25 else rng.choice([*ACCOUNT_KEYS[:-3], 900, None])

    rows = []
    for _ in range(1200):
        day = rng.choice(
            [1, 16, 16, 31, -300, 92, *(rng.randint(0, 90) for _ in range(14))]
        )
        received_at = at(
            day + rng.choice([0] * 8 + [-1, 1, 16, 40]),
            rng.choice([0, 5, 10, 20, 30.001, 1439.9]),
        )
        amount = _to_decimal(rng.choice(AMOUNTS))
        other_amount = (
            amount if rng.random() < 0.8 else _to_decimal(rng.choice(AMOUNTS))
        )
        booking_date = jan(day) if rng.random() < 0.98 else None
        rows.append(
            (
                booking_date,
                sample_account_key(),
                sample_account_key(),
                other_amount,
                amount,
                received_at,
            )
        )
    for (
        booking_date,
        credit_key,
        debit_key,
        credit_amount,
        debit_amount,
        received_at,
    ) in rows[:80]:
        rows.append(
            (
                rng.choice([booking_date, jan(20)]),
                debit_key,
                credit_key,
                debit_amount,
                credit_amount,
                received_at,
            )
        )
    fixed_amount = Decimal(100)
    rows += [
        (
            jan(16),
            rng.randint(1, 7),
            rng.randint(1, 7),
            fixed_amount,
            fixed_amount,
            at(16, n),
        )
        for n in range(60)
    ]
    rows += [(jan(16), 2, 1, fixed_amount, fixed_amount, at(16, 5))] * 500
    rows += [
        (jan(16 + n % 12), 1, 2, fixed_amount, fixed_amount, at(16, n % 9))
        for n in range(120)
    ]
    rows += [
        (jan(day), 1, key, None, None, at(day))
        for key, day in ((3000, 30), (3001, 31), (3002, 91))
    ]
    payment_chain = rng.sample(range(1000, 1030), 30)
    rows += [
        (jan(50), payee, payer, fixed_amount, fixed_amount, at(50))
        for payer, payee in zip(payment_chain, payment_chain[1:])
    ]
    return [
        *rows,
        (jan(3), 2000, 2000, None, None, at(3)),
        (None, None, 2001, None, None, at(3)),
    ]


def _generate_events(rng: random.Random) -> list[tuple]:
    event_types = (
        ["START"] * 5
        + ["FINISH"] * 4
        + ["ERROR", "start", "WARNING", "EXPORT_START", "EXPORT_FINISH"]
    )
    event_types += ["IMPORT_START", "IMPORT_ERROR"]
    minutes = [0, 30, 60, 90, 120.0001, 600, 1420]
    table_names = ["DS.FT_POSTING_F"] * 3 + [
        "ds.ft_posting_f",
        "DS.FT_POSTING_F ",
        "dm.отчёт",
        "DM.OTHER",
    ]
    rows = [
        (
            (
                at(rng.randint(1, 12), rng.choice(minutes))
                if rng.random() < 0.97
                else None
            ),
            rng.choice(event_types),
            rng.choice(table_names),
            rng.choice([None, 0, 7, 7, rng.randint(1, 500)]),
            rng.choice([None, "", "text"]),
        )
        for _ in range(500)
    ]
    return rows + rows[:50]


def _format_csv_field(rng: random.Random, value: object) -> str:
    if value is None:
        return rng.choice(["", " ", "\t", '""'])
    if isinstance(value, date):
        text = rng.choice(
            [
                value.isoformat(),
                f"{value:%d.%m.%Y}",
                f"{value.day}.{value.month}.{value.year}",
            ]
        )
    elif isinstance(value, str):
        text = value.replace("\n", "")
    else:
        text = rng.choice(["{:f}", " {:f} ", "{:+f}"]).format(Decimal(value))
    return (
        '"' + text.replace('"', '""') + '"'
        if ";" in text or '"' in text or rng.random() < 0.1
        else text
    )


def _generate_deliveries(
    rng: random.Random, tables: dict
) -> tuple[list[tuple], list[tuple]]:
    """Generate five deliveries by recombining existing rows. The first delivery is always valid."""
    files = [(1, 9, "other_table", "a;b")]
    lines = [(1, 1, b"1;2"), (999, 1, b"of no file")]
    faults = ["missing", "unknown", "repeated", "short", "number", "key", "empty"]
    for delivery_no in range(1, 6):
        for spec in schema.DETAIL_TABLES:
            fault = (
                rng.choice(faults) if delivery_no > 1 and rng.random() < 0.35 else None
            )
            if fault == "missing":
                continue
            header = [
                name
                for name in spec.file_columns
                if name in spec.keys or rng.random() < 0.85
            ]
            rng.shuffle(header)
            column_names = header + {"unknown": ["note"], "repeated": header[:1]}.get(
                fault, []
            )
            file_id = 500 - len(files)
            formatted_names = (
                rng.choice([name, name.upper(), f" {name.title()} "])
                for name in column_names
            )
            files.append((file_id, delivery_no, spec.name, ";".join(formatted_names)))
            if fault != "empty":
                data_lines = _generate_data_lines(
                    rng, spec, header, tables[spec], fault
                )
                encoded_lines = (
                    line.encode(spec.encoding, "replace").replace(b"~", b"\x98")
                    for line in data_lines
                )
                lines += [
                    (file_id, 3 * line_no, raw_line)
                    for line_no, raw_line in enumerate(encoded_lines, start=1)
                ]
    return files, lines


def _generate_data_lines(
    rng: random.Random,
    spec,
    header: list[str],
    source_rows: list[tuple],
    fault: str | None,
) -> list[str]:
    lines = [""]
    for row_index in range(40 if spec.keys else 150):
        key_row, value_row = (
            dict(zip(spec.columns, rng.choice(source_rows[:60]))) for _ in range(2)
        )
        row = (
            key_row
            if rng.random() < 0.5
            else value_row | {key: key_row[key] for key in spec.keys[:1]}
        )
        fields = {name: _format_csv_field(rng, row[name]) for name in header}
        for name in header:
            if name not in spec.keys and rng.random() < 0.05:
                edge_cases_by_type = {
                    "date": ["31.02.2018", "1.1.18", " 1.1.2018", "2018-1-1"],
                    "string": ["a~b", 'x"y', "\xa0"],
                }
                fields[name] = rng.choice(
                    edge_cases_by_type.get(spec.columns[name], ["007", "-0"])
                )
        if row_index % 15 == 7:
            numeric_columns = [
                name for name in header if spec.columns[name] not in ("date", "string")
            ]
            if fault == "number":
                fields[rng.choice(numeric_columns)] = rng.choice(
                    ["17,25", "n/a", "1e3", "9" * 20, "1 0", "١", "+", "."]
                )
            elif fault == "key" and spec.keys:
                fields[rng.choice(spec.keys)] = " "
            elif fault == "short":
                fields.popitem()
        lines.append(
            ";".join(fields.values())
            + (rng.choice([";", ";x;y"]) if row_index % 15 == 3 else "")
        )
    return lines


def _generate_report_revisions(rng: random.Random) -> list[tuple]:
    """Generate three importable report revisions and a final one with an unparseable amount."""
    amounts = ["0"] * 25 + [
        "0,00E+00",
        "0E-8",
        "1 234,50",
        "1234.5",
        "-1,5e+03",
        "\xa01\xa0000",
        "",
        "None",
        "#VALUE!",
    ]
    rows = []
    for file_no in (1, 2, 4, 7):
        header = rng.sample(list(schema.REPORT.columns), len(schema.REPORT.columns))
        rows += [
            (file_no, file_no, ";".join(f"{name.upper()} " for name in header)),
            (file_no, 9, ""),
        ]
        for line_no in range(10, 50):
            fields = {
                measure: rng.choice(amounts) for measure in schema.REPORT_MEASURES
            }
            fields |= {
                "from_date": rng.choice(
                    ["1.5.2017", "2017-05-01", "01.06.2017", "31.06.2017"]
                ),
                "to_date": "30.06.2017",
                "chapter": rng.choice([ASSET, ASSET, '"Б;"']),
                "ledger_account": rng.choice(LEDGER_ACCOUNTS),
                "characteristic": rng.choice([ASSET, LIABILITY, LIABILITY, "A", ""]),
            }
            if (file_no, line_no) == (7, 20):
                fields["turn_deb_val"] = "ask audit"
            rows.append(
                (
                    file_no,
                    line_no,
                    ";".join(fields[name] for name in header)
                    + rng.choice(["", ";note"]),
                )
            )
    return rows
