"""Numeric expressions that neither raise errors nor propagate NaN, regardless of the session's ANSI mode."""

from __future__ import annotations

# Decimal or scientific notation, or infinity. Spark's cast alone would also accept "1d", "0x1p3" and "NaN".
_NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9.]++(?:[eE][+-]?[0-9]++)?|(?i:inf(?:inity)?)) *+\z"


def double_literal(value: float) -> str:
    """Format a finite double as a SQL literal without losing precision."""
    return f"({float(value)!r}D)"


def try_parse_double(text: str) -> str:
    """Parse a string as a double, or return null if it is not numeric."""
    return f"IF({text} RLIKE r'{_NUMBER_PATTERN}', try_cast({text} AS DOUBLE), NULL)"


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return f"abs({value}) < double('inf')"


def zero_if_missing(value: str) -> str:
    """Return the value as a double, replacing null and NaN with 0."""
    return f"coalesce(nanvl({value}, 0D), 0D)"


def safe_divide(dividend: str, divisor: str) -> str:
    """Divide, returning 0 if the quotient is undefined or infinite. Adding 0 normalises -0.0 to 0.0."""
    quotient = f"try_divide({dividend}, {divisor})"
    return f"IF({is_finite(quotient)}, {quotient} + 0D, 0D)"


def split_for_stable_sum(value: str) -> dict[str, str]:
    """Split a double into a multiple of 2^40, an integer remainder and a fractional part.

    A plain sum loses low-order bits at each step, so it depends on the order of its terms. These components leave
    spare precision: thousands of terms of at least 1e4, with a total below 1e27, sum exactly and therefore
    independently of order. Outside that range they are no less accurate than a plain sum.
    """
    step = double_literal(2**40)
    high = f"rint({value} / {step}) * {step}"
    return {
        "high": high,
        "units": f"nanvl(rint({value}) - {high}, 0D)",
        "fraction": f"nanvl({value} - rint({value}), 0D)",
    }


def unit_hash(values: str) -> str:
    """Hash the values to a uniform number in [0, 1). The result is deterministic across task retries."""
    return f"(shiftrightunsigned(xxhash64({values}), 11) / {double_literal(2**53)})"
