"""Lenient and strict parsing of manually entered numbers into exact decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, lit, regexp_replace, replace, when

from millwright.functions.text import trim_whitespace
from millwright.model import AMOUNT_TYPE

# Two amounts match if they differ by at most half a cent.
TOLERANCE = Decimal("0.005")

_AMOUNT_SCALE = 6
_NUMBER = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def to_decimal(text: Column, decimal_type: str) -> Column:
    """Parse plain or scientific notation, rounding half away from zero. Return null on invalid input or overflow."""
    # Casting a value like 1e-999999999 would compute that power of ten, so replace near-zero values with 0 first.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-30
    return when(text.rlike(_NUMBER), when(is_near_zero, "0").otherwise(text)).try_cast(
        decimal_type
    )


def amount(text: Column | str) -> Column:
    """Parse leniently to six decimal places, trimming whitespace and allowing a decimal comma. `1.234,56` is null."""
    normalized = replace(trim_whitespace(text), lit(","), lit("."))
    return _cast_if_plain_number(text, _AMOUNT_SCALE).otherwise(
        to_decimal(normalized, AMOUNT_TYPE)
    )


def to_exact_decimal(text: Column | str, scale: int) -> Column:
    """Parse strictly, returning null if the value contains a comma or can't be represented exactly at `scale`."""
    trimmed = trim_whitespace(text)
    value = to_decimal(trimmed, f"decimal(18,{scale})")
    is_exact = _significant_digits(trimmed) == _significant_digits(value.cast("string"))
    return _cast_if_plain_number(text, scale).when(is_exact, value)


def _cast_if_plain_number(text: Column | str, scale: int) -> Column:
    """Cast plain numbers that fit `scale` directly. This fast path for both parsers covers nearly all cells."""
    column = col(text) if isinstance(text, str) else text
    return when(
        column.rlike(rf"^[0-9]++(\.[0-9]{{0,{scale}}})?\z"),
        column.try_cast(f"decimal(18,{scale})"),
    )


def _significant_digits(number: Column) -> Column:
    """Extract the digits without leading or trailing zeros. Any rounding changes the result."""
    return btrim(regexp_replace(number, r"[eE].*|[^0-9]", ""), lit("0"))


def exceeds_tolerance(left: Column, right: Column) -> Column:
    """Return whether two decimals differ by more than half a cent, or null if either is null."""
    return F.abs(left - right) > lit(TOLERANCE)
