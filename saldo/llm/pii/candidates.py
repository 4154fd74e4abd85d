"""Find definite and candidate PII spans with regular expressions. All patterns run in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


# RE2 pattern applied to bytes. Text that does not match cannot contain a span of any kind.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[(]at[\])]| dot |::"

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Loose patterns. Email patterns start at the "at" separator; the mailbox is then matched in the preceding text.
_SPELLED_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_LOOSE_MAILBOX = re.compile(r"[\w.%+-]{1,64} ?\Z")
_LOOSE_HOSTS = [
    re.compile(r"@ ?[\w-]{1,63}(?:\.[\w-]{1,63}){0,5}"),
    re.compile(
        rf"(?i)[\[(]at[\])] ?[\w-]{{1,63}}(?:(?:{_SPELLED_DOT}|\.)[\w-]{{1,63}}){{1,5}}"
    ),
    re.compile(rf"(?i)(?<= )at [\w-]{{1,63}}(?:{_SPELLED_DOT}[\w-]{{1,63}}){{1,5}}"),
]
_CANDIDATE_PATTERNS = [
    ("ip", re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,4}){3}(?![0-9])")),
    (
        "ip",
        re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    ),
    ("card", re.compile(r"(?<![0-9])[0-9](?:[ .-]?[0-9]){12,18}(?![0-9])")),
    (
        "card",
        re.compile(
            r"(?<![0-9])[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])"
        ),
    ),
    (
        "phone",
        re.compile(r"(?<![0-9])[+(]{0,2}[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"),
    ),
    (
        "phone",
        re.compile(
            r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
        ),
    ),
    ("ssn", re.compile(r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])")),
    (
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ),
]


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each strict pattern that pass validation."""
    cursor = 0
    for host in _EMAIL_HOST.finditer(text):
        start = cursor + len(text[cursor : host.start()].rstrip(_MAILBOX_CHARS))
        cursor = host.start()
        if start < host.start():
            yield Span("email", start, cursor := host.end())
    for match in _IP.finditer(text):
        if all(
            len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
            for octet in match[0].split(".")
        ):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if (
            16 <= len(digits := extract_digits(match[0])) <= 19
            and luhn_remainder(digits) == 0
        ):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 8 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(text: str) -> list[Span]:
    """Return all spans that match a loose PII pattern. Spans may overlap, within a kind and across kinds."""
    spans = {
        Span(kind, *match.span())
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text)
    }
    for pattern in _LOOSE_HOSTS:
        for host in pattern.finditer(text):
            if mailbox := _LOOSE_MAILBOX.search(
                text, max(host.start() - 65, 0), host.start()
            ):
                spans.add(Span("email", mailbox.start(), host.end()))
    return sorted(spans)


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    return (
        sum(map(int, digits[::-2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    ) % 10


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
