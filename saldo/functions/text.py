"""SQL expressions for parsing delimited text: decode bytes, split lines into fields and cast them to typed values."""

from __future__ import annotations

import codecs
from typing import NamedTuple

SEPARATOR = ";"

_QUOTED_BODY = '[^"]*+(?:""[^"]*+)*+'
_INTEGER = "[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)"
_YEAR = "(?!0000)[0-9]{4}"


class ParsedField(NamedTuple):
    """SQL expressions for a field's parsed ``value`` and for whether a null is a parse failure (``unreadable``)."""

    value: str
    unreadable: str = "false"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches the regular expression."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def decode(raw: str, encoding: str) -> str:
    """Decode the bytes in ``raw`` from UTF-8 or an ASCII-based single-byte encoding.

    Undecodable bytes become U+FFFD. Spark's built-in ``decode`` supports code pages only under a legacy
    session setting, so bytes 128-255 are translated from Latin-1 instead.
    """
    if codecs.lookup(encoding).name == "utf-8":
        return f"make_valid_utf8(CAST({raw} AS string))"
    all_bytes = bytes(range(256))
    latin1_chars = all_bytes.decode("latin-1")
    target_chars = all_bytes.decode(encoding, errors="replace")
    if len(target_chars) != 256 or target_chars[:128] != latin1_chars[:128]:
        raise ValueError(
            f"{encoding} is neither UTF-8 nor an ASCII-based single-byte encoding"
        )
    return f"translate(decode({raw}, 'ISO-8859-1'), '{latin1_chars[128:]}', '{target_chars[128:]}')"


def split_records(content: str) -> str:
    """Split a file's content into an array of records. A line break inside quotes does not end a record."""
    field_pattern = rf'(?:"{_QUOTED_BODY}"?)?+[^{SEPARATOR}\r\n]*+'
    return rf"regexp_extract_all({content}, r'({field_pattern}(?:{SEPARATOR}{field_pattern})*+)(?:\r\n|\r|\n|\z)', 1)"


def split_fields(line: str) -> str:
    """Split a line into an array of fields, preserving quotes. Most lines have no quotes and take a fast path."""
    field_pattern = f'{SEPARATOR}((?:"{_QUOTED_BODY}"?)?+[^{SEPARATOR}]*+)'
    quote_aware_split = (
        f"regexp_extract_all('{SEPARATOR}' || {line}, r'{field_pattern}', 1)"
    )
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, '{SEPARATOR}'))"""


def unquote(field: str) -> str:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    pattern = f"""r'(?s)^"({_QUOTED_BODY})"?(.*)'"""
    unescaped = f"""replace(regexp_extract({field}, {pattern}, 1), r'""', '"')"""
    return f"""IF(startswith({field}, '"'), {unescaped} || regexp_extract({field}, {pattern}, 2), {field})"""


def is_blank(text: str) -> str:
    return matches(text, r"(?U)\s*")


def parse_date(text: str) -> str:
    """Parse a ``d.M.yyyy`` or ``yyyy-MM-dd`` date. Other formats and invalid dates yield null."""
    is_dotted = matches(text, rf"[0-9]{{1,2}}\.[0-9]{{1,2}}\.{_YEAR}")
    is_iso = matches(text, f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}")
    year_first = f"array_join(reverse(split({text}, r'\\.')), '-')"
    return f"try_cast(CASE WHEN {is_dotted} THEN {year_first} WHEN {is_iso} THEN {text} END AS date)"


def read_plain(text: str, kind: str) -> ParsedField:
    """Parse a machine-generated field. Blanks become null, strings are not trimmed and numbers are parsed strictly."""
    if kind == "string":
        return ParsedField(f"IF({is_blank(text)}, NULL, {text})")
    if kind == "date":
        return ParsedField(parse_date(text))
    is_number = matches(
        text, f" *{_DECIMAL if kind.startswith('decimal') else _INTEGER} *"
    )
    return ParsedField(
        f"IF({is_number}, try_cast({text} AS {kind}), NULL)", f"NOT {is_blank(text)}"
    )


def read_spreadsheet(text: str, kind: str) -> ParsedField:
    """Parse a field exported from a spreadsheet, where amounts look like ``1 234,50`` or ``0,00E+00``.

    Amounts are cast directly from string to decimal, never through a float. Error markers such as ``#VALUE!``
    and ``None``, detected by the letter E, become null; other malformed values are flagged as unreadable.
    """
    if not kind.startswith("decimal"):
        return read_plain(text, kind)
    normalized = rf"replace(regexp_replace({text}, r'(?U)\s', ''), ',', '.')"
    is_number = matches(normalized, f"{_DECIMAL}(?:[Ee][+-]?[0-9]+)?")
    return ParsedField(
        f"IF({is_number}, try_cast({normalized} AS {kind}), NULL)",
        f"NOT ({is_blank(text)} OR {text} RLIKE '[Ee]')",
    )
