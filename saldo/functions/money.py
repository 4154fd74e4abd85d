"""Exact decimal arithmetic for amounts and exchange rates.

Spark silently reduces the scale when a result type needs a precision above 38. The types here
are chosen to prevent this: a product keeps all 16 decimal places and is rounded exactly once,
half away from zero, when it is cast back to scale 8.
"""

MONEY = "decimal(23,8)"
RATE = "decimal(14,8)"
# Sums over many accounts are published as TOTAL. Intermediate sums that will be added or subtracted
# further use SUBTOTAL, which leaves room for the extra precision Spark reserves for a carry.
TOTAL = "decimal(38,8)"
SUBTOTAL = "decimal(34,8)"
PRODUCT = "decimal(37,16)"
# An amount rounded to two decimal places, and its rounding remainder. Spark stores each as a long.
KOPECKS = "decimal(18,2)"
REMAINDER = "decimal(8,8)"


def cast_money(amount: str) -> str:
    return f"CAST({amount} AS {MONEY})"


def total(amount: str) -> str:
    return f"CAST({amount} AS {TOTAL})"


def coalesce_zero(amount: str, decimal_type: str = MONEY) -> str:
    """Cast ``amount`` to ``decimal_type``, replacing null with 0."""
    return f"coalesce(CAST({amount} AS {decimal_type}), CAST(0 AS {decimal_type}))"


def sum_or_zero(
    amount: str, decimal_type: str = MONEY, where: str | None = None
) -> str:
    """Sum ``amount`` over the rows that satisfy ``where``, returning 0 for an empty sum."""
    return coalesce_zero(
        f"sum({amount})" + (f" FILTER (WHERE {where})" if where else ""), decimal_type
    )


def rate_or_one(rate: str) -> str:
    """Default a null exchange rate to 1, which leaves the amount unconverted."""
    return f"coalesce({rate}, CAST(1 AS {RATE}))"


def to_roubles_unrounded(amount: str, rate: str) -> str:
    """Multiply a MONEY ``amount`` by ``rate`` without rounding."""
    return f"CAST({amount} * {rate} AS {PRODUCT})"


def roubles(amount: str, rate: str) -> str:
    """Multiply a MONEY ``amount`` by ``rate`` and round to MONEY. A null rate leaves the amount unchanged."""
    return f"IF({rate} IS NULL, {amount}, {cast_money(f'{amount} * {rate}')})"


def total_roubles(subtotal: str, rate: str) -> str:
    """Convert a SUBTOTAL like ``roubles``, multiplying its integer and fractional parts separately.

    A SUBTOTAL is too wide to multiply directly. The integer part times the rate already has scale 8,
    so only the fractional part's product is rounded.
    """
    fractional_part = f"CAST({subtotal} % 1 AS decimal(9,8))"
    integer_part = f"CAST({subtotal} - {fractional_part} AS decimal(22,0))"
    factor = rate_or_one(rate)
    return total(
        f"{integer_part} * {factor} + {cast_money(f'{fractional_part} * {factor}')}"
    )
