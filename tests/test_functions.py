"""Test scalar expressions against Python's parsers and decimal arithmetic. The edge-case strings are synthetic."""

import csv
import io
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from saldo import Period
from saldo.functions import money, text
from saldo.functions.columns import sql_list
from saldo.functions.dates import utc_date
from saldo.sources.tables import local_table
from tests import line_by_line
from tests.helpers import at, collect_rows

FIELDS = [
    "",
    " ",
    "\t\xa0",
    "x ",
    "31.12.2017",
    "1.2.2018",
    "2018-01-01",
    "31.02.2018",
    "29.2.2020",
    "1.1.18",
]
FIELDS += [
    "2018-1-1",
    " 1.1.2018",
    "1.1.2018\n",
    "01.01.0000",
    "2018/01/20",
    "+7",
    "-0",
    " 007 ",
    "7.",
    ".5",
    ".",
]
FIELDS += [
    "2147483648",
    "9223372036854775807",
    "9223372036854775808",
    "999999.99999999",
    "1000000",
    "0.000000005",
]
FIELDS += [
    "1000000000000000",
    "17,25",
    "1 234,50",
    "0,00E+00",
    "0E-8",
    "-1,5e+03",
    "1e20",
    "None",
    "#VALUE!",
    "n/a",
]
FIELDS += ["NaN", "Infinity", "1d", "0x10", "1_000", "١٢", "--1", "1,2,3"]


def evaluate_expression(spark, expression, ddl, rows):
    indexed_df = local_table(
        spark, [(index, *row) for index, row in enumerate(rows)], f"place int, {ddl}"
    )
    return [
        value
        for _, value in sorted(
            collect_rows(indexed_df.repartition(2).selectExpr("place", expression))
        )
    ]


def generate_random_texts(alphabet, max_length):
    rng = random.Random(max_length)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(2000)
    ]


def test_split_fields_matches_csv_module(spark):
    lines = [
        *generate_random_texts(';;""aя \\', 10),
        '"' + 'long ""text""; ' * 5000 + '";b',
    ]
    fields_expr = (
        f"transform({text.split_fields('line')}, field -> {text.unquote('field')})"
    )
    actual = evaluate_expression(spark, fields_expr, "line string", zip(lines))
    assert actual == [line_by_line.split(line) for line in lines]


def test_split_records_matches_csv_module(spark):
    contents = generate_random_texts(';""a\n\r', 12)
    actual = evaluate_expression(
        spark, text.split_records("content"), "content string", zip(contents)
    )
    for content, records in zip(contents, actual):
        expected = [
            row
            for row in csv.reader(io.StringIO(content, newline=""), delimiter=";")
            if row
        ]
        assert [line_by_line.split(record) for record in records if record] == expected


@pytest.mark.parametrize("encoding", ["utf-8", "windows-1251", "koi8-r"])
def test_decode_matches_python_codecs(spark, encoding):
    rng = random.Random(1)
    byte_strings = [
        bytes(range(256)),
        "Счёт №1".encode(),
        *(rng.randbytes(6) for _ in range(1000)),
    ]
    actual = evaluate_expression(
        spark, text.decode("raw", encoding), "raw binary", zip(byte_strings)
    )
    assert actual == [raw.decode(encoding, errors="replace") for raw in byte_strings]


def test_decode_rejects_multibyte_code_pages():
    with pytest.raises(ValueError):
        text.decode("raw", "utf-16")


@pytest.mark.parametrize(
    "kind", ["string", "date", "int", "bigint", money.MONEY, money.RATE]
)
@pytest.mark.parametrize(
    ("read", "plainly"),
    [
        (text.read_plain, line_by_line.read_value),
        (text.read_spreadsheet, line_by_line.read_edited_value),
    ],
)
def test_field_parsing_matches_reference_parser(spark, kind, read, plainly):
    def get_expected(field):
        try:
            return {"value": plainly(field, kind), "refused": False}
        except ValueError:
            return {"value": None, "refused": True}

    value_expr, invalid_expr = read("field", kind)
    result_expr = f"struct({value_expr} AS value, {value_expr} IS NULL AND {invalid_expr} AS refused)"
    assert dict(
        zip(
            FIELDS, evaluate_expression(spark, result_expr, "field string", zip(FIELDS))
        )
    ) == {f: get_expected(f) for f in FIELDS}


@pytest.mark.parametrize(
    ("convert", "kind", "digits"),
    [(money.roubles, money.MONEY, 19), (money.total_roubles, money.SUBTOTAL, 29)],
)
def test_currency_conversion_rounds_once_half_away_from_zero(
    spark, convert, kind, digits
):
    rng = random.Random(digits)
    quantum = Decimal("1e-8")
    with localcontext(prec=60):
        pairs = [
            (
                rng.randint(-(10**digits), 10**digits) * quantum,
                rng.randint(0, 10**11) * quantum,
            )
            for _ in range(500)
        ]
        pairs += [
            (sign * quantum, Decimal(rate))
            for sign in (1, -1)
            for rate in ("0.5", "0.49999999", "1.5")
        ]
        expected = [
            (amount * rate).quantize(quantum, ROUND_HALF_UP) for amount, rate in pairs
        ]
    ddl = sql_list([f"amount {kind}", f"rate {money.RATE}"])
    actual = evaluate_expression(
        spark,
        convert("amount", "rate"),
        ddl,
        [*pairs, (quantum, None), (None, quantum)],
    )
    assert actual == [*expected, quantum, None]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [at(1), at(1, -0.001), at(1, 1439.99), at(-20000, 1)]
    assert evaluate_expression(
        spark, utc_date("instant"), "instant timestamp", zip(timestamps)
    ) == [ts.date() for ts in timestamps]


def test_periods():
    assert Period.month_before(date(2020, 3, 31)) == Period(
        date(2020, 2, 1), date(2020, 2, 29)
    )
    assert Period.month_before(date(2018, 1, 1)) == Period.parse("2017-12")
    assert Period.parse("2017-12-30..2018-01").months() == [
        Period.parse("2017-12"),
        Period.parse("2018-01"),
    ]
    assert Period.parse("2018-01-16").days() == [date(2018, 1, 16)]
    with pytest.raises(ValueError):
        Period.parse("2018-02..2018-01")
