"""Extract format and context features from a candidate span, encoded as small integers for the boosted trees."""

from __future__ import annotations

import ipaddress
import re

from saldo.llm.pii.boosting import LEVELS
from saldo.llm.pii.candidates import KINDS, Span, iban_remainder, luhn_remainder

_CONTEXT_CHARS = 40

# Context cues: English, German, French and Spanish word prefixes that indicate a PII kind or a non-PII number.
CUES = {
    "email": (
        "email",
        "e-mail",
        "mail",
        "contact",
        "write to",
        "kontakt",
        "courriel",
        "correo",
    ),
    "ip": ("ip", "host", "server", "client", "gateway", "serveur", "servidor"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "handy",
        "tél",
        "appelez",
        "llame",
        "móvil",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
}
OTHER_CUES = (
    *(
        "order",
        "invoice",
        "serial",
        "isbn",
        "version",
        "release",
        "build",
        "section",
        "ticket",
        "tracking",
        "total",
    ),
    *(
        "timestamp",
        "bestellung",
        "rechnung",
        "commande",
        "facture",
        "pedido",
        "factura",
    ),
)
UNITS = ("km", "kg", "ms", "bytes", "EUR", "USD", "€", "%", "people")

_CUE_GROUPS = [
    f"(?P<{kind}>{'|'.join(cues)})"
    for kind, cues in (CUES | {"other": OTHER_CUES}).items()
]
_CUE = re.compile(rf"(?i)\b(?:{'|'.join(_CUE_GROUPS)})")
_UNIT = re.compile(rf" ?(?:{'|'.join(UNITS)})(?!\w)")
_DATE = re.compile(
    r"(?:19|20)\d\d([./-])[01]?\d\1[0-3]?\d(?!\d)|[0-3]?\d([./-])[0-3]?\d\2(?:19|20)\d\d(?!\d)"
)
_YEARS = re.compile(r"(?:1[5-9]|20)\d\d(?:[ /-]+(?:1[5-9]|20)\d\d)+")
_THOUSANDS = re.compile(r"[1-9]\d{0,2}([ .])\d{3}(?:\1\d{3})*")
_TOP_DOMAIN = re.compile(
    r"(?i)(?:\.|dot\W+)(?:(com|org|net|edu|gov|info)|([a-z]{2})|([a-z]+))\Z"
)


def features(text: str, span: Span) -> bytes:
    """Return the feature vector for ``span``, encoded as one byte per feature."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    feature_values = [
        *_format_features(span.kind, value),
        *_context_features(span.kind, before, after),
    ]
    return bytes(min(feature, LEVELS - 1) for feature in feature_values)


def _format_features(kind: str, value: str) -> list[int]:
    digit_groups = re.findall("[0-9]+", value) or [""]
    digits = "".join(digit_groups)
    group_lengths = [len(group) for group in digit_groups]
    tld_match = _TOP_DOMAIN.search(value)
    return [
        *(kind == known_kind for known_kind in KINDS),
        _passes_check(kind, value, digits),
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[:1] or 10),
        sum(map(str.isalpha, value)),
        *(
            len(group_lengths),
            group_lengths[0],
            group_lengths[-1],
            min(group_lengths),
            max(group_lengths),
        ),
        *map(value.count, " .-/:(+"),
        bool(_DATE.match(value) or _YEARS.fullmatch(value)),
        bool(_THOUSANDS.fullmatch(value)),
        tld_match.lastindex if tld_match else 4,
    ]


def _context_features(kind: str, before: str, after: str) -> list[int]:
    cue_kinds = [match.lastgroup for match in _CUE.finditer(before)]
    return [
        cue_kinds[-1:] == [kind],
        cue_kinds[-1:] == ["other"],
        bool(_UNIT.match(after)),
        before[-1:].isalnum() or after[:1].isalnum(),
        before.endswith(("#", "$", "€", "=", "_", "/")),
        bool(re.search(r"\w[.,:-]\Z", before[-2:]) or re.match(r"[.,:-]\w", after)),
        bool(re.search(r"\d \Z", before[-2:]) or re.match(r" \d", after)),
    ]


def _passes_check(kind: str, value: str, digits: str) -> bool:
    """Return whether the value satisfies the checksum or numbering rules for its kind."""
    if kind == "ip":
        try:
            return bool(ipaddress.ip_address(value.replace("[.]", ".")))
        except ValueError:
            return False
    if kind == "ssn":
        return (
            "000" < digits[:3] < "900"
            and digits[:3] != "666"
            and digits[3:5] != "00"
            and digits[5:] != "0000"
        )
    return (
        kind == "card"
        and luhn_remainder(digits) == 0
        or kind == "iban"
        and iban_remainder(value) == 1
    )
