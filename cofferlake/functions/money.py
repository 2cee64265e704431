"""Exact decimal arithmetic.

Spark reduces the scale of high-precision decimal products and quotients, which causes double
rounding: ``round(1 / 20000.00000001, 4)`` gives 0.0001 instead of 0. These expressions use scaled
integers instead and round once, half away from zero.
"""

MONEY = "DECIMAL(18, 4)"
TOTAL = "DECIMAL(38, 4)"
RATE = "DECIMAL(18, 8)"

# Twice this amount in units of 1e-12, plus any rate in units of 1e-8, still fits a BIGINT.
_FAST_PATH_AMOUNT_LIMIT = 4_000_000


def total(amount: str) -> str:
    """Sum the amounts and round to four decimal places, returning 0 for empty or all-null input."""
    return f"CAST(coalesce(sum({amount}), 0) AS {TOTAL})"


def to_scaled_integer(value: str, scale: int) -> str:
    """Convert a decimal with at most ``scale`` decimal places to an integer by multiplying by ``10**scale``."""
    return f"CAST({value} * {10**scale}BD AS DECIMAL(38, 0))"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Divide two integer-valued decimals and round to the nearest integer. The denominator must be positive."""
    adjusted_numerator = (
        f"(({numerator}) * 2 + IF({numerator} < 0, -1, 1) * {denominator})"
    )
    divisor = f"({denominator} * 2)"
    return f"CAST(({adjusted_numerator} - {adjusted_numerator} % {divisor}) / {divisor} AS DECIMAL(32, 0))"


def rounded_amount(numerator: str, denominator: int) -> str:
    """Divide an integer-valued decimal by a constant multiple of 10,000, rounding to four decimal places."""
    return f"CAST({rounded_ratio(numerator, f'{denominator // 10_000}BD')} * 0.0001 AS {TOTAL})"


def divide_by_rate(amount: str, rate: str, result_type: str = MONEY) -> str:
    """Compute ``amount / rate`` to four decimal places, using a BIGINT fast path for typical amounts."""
    numerator = f"bigint({amount} * 10000) * 200000000"
    denominator = f"bigint({rate} * 100000000)"
    bigint_quotient = f"({numerator} + IF({amount} < 0, -1, 1) * {denominator}) div ({denominator} * 2)"
    decimal_quotient = rounded_ratio(
        to_scaled_integer(amount, 12), to_scaled_integer(rate, 8)
    )
    return f"CAST(IF(abs({amount}) < {_FAST_PATH_AMOUNT_LIMIT}, {bigint_quotient}, {decimal_quotient}) * 0.0001 AS {result_type})"
