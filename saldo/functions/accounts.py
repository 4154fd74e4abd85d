"""SQL expressions for interpreting account types, currency codes and account numbers."""

from saldo.functions.columns import is_in

# Account type codes. Both are Cyrillic letters, although the first looks like a Latin A.
ASSET = "\N{CYRILLIC CAPITAL LETTER A}"
LIABILITY = "\N{CYRILLIC CAPITAL LETTER PE}"

# The legacy and current numeric currency codes for the rouble.
ROUBLE_CODES = ("810", "643")

LEDGER_DIGITS = 5


def is_asset(account_type: str) -> str:
    return f"({account_type} <=> '{ASSET}')"


def is_liability(account_type: str) -> str:
    return f"({account_type} <=> '{LIABILITY}')"


def has_known_type(account_type: str) -> str:
    return f"({is_asset(account_type)} OR {is_liability(account_type)})"


def balance_change(account_type: str, net_debit: str) -> str:
    """Return the signed balance change for debit minus credit, or null if the account type is unknown."""
    return f"CASE {account_type} WHEN '{ASSET}' THEN {net_debit} WHEN '{LIABILITY}' THEN -({net_debit}) END"


def is_rouble(currency_code: str) -> str:
    """Check for a rouble currency code. A null code is neither rouble nor foreign and yields null."""
    return is_in(currency_code, (f"'{code}'" for code in ROUBLE_CODES))


def is_foreign(currency_code: str) -> str:
    return f"(NOT {is_rouble(currency_code)})"


def ledger_number(account_number: str) -> str:
    """Extract the five-digit prefix of an account number, or null if it does not start with five digits."""
    return f"IF({account_number} RLIKE '^[0-9]{{{LEDGER_DIGITS}}}', left({account_number}, {LEDGER_DIGITS}), NULL)"
