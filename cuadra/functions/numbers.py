"""Exact arithmetic for monetary amounts, with no floating-point conversions."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadra.functions.columns import ColumnOrName, as_column

Number = int | Decimal

_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def widen_to_decimal(value: ColumnOrName) -> Column:
    """Cast an integer to decimal to avoid 64-bit overflow in sums and differences."""
    return as_column(value).cast("decimal(20,0)")


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate function: sum the non-null values, returning zero if there are none."""
    return zero_if_null(F.sum(value))


def multiply_exact(amount: ColumnOrName, rate: Number) -> Column:
    """Return the exact product. Float rates are rejected because 50 * 1.15 is below 57.5 in floating point."""
    if isinstance(rate, float):
        raise TypeError(f"give the rate {rate} as a Decimal")
    return as_column(amount) * F.lit(Decimal(rate))


def multiply_rounded(amount: ColumnOrName, rate: Number) -> Column:
    """Return the exact product rounded to an integer, half away from zero."""
    return F.round(multiply_exact(amount, rate))


def divide_rounded(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return `total / count` rounded once, half away from zero, or null if `count` is zero.

    Uses integer division to avoid double rounding. Decimal division first rounds to its result
    scale, which can turn 0.4999999996 into 0.5.
    """
    total, count = as_column(total), as_column(count)
    rounding_offset = F.when(total < 0, -count).otherwise(count)
    return _divide_truncated(total * 2 + rounding_offset, count * 2)


def divide_ceiling(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the ceiling of `total / count` for an integer total, or null if `count` is zero."""
    total, count = as_column(total), as_column(count)
    return _divide_truncated(
        F.when(total > 0, total + count - 1).otherwise(total), count
    )


def rounded_mean(value: ColumnOrName) -> Column:
    """Aggregate function: return the mean of the non-null integers, rounded once, half away from zero."""
    return divide_rounded(F.sum(widen_to_decimal(value)), F.count(value))


def parse_number(text: ColumnOrName, precision: int, scale: int = 0) -> Column:
    """Parse a plain decimal string, rounding to `scale`. Returns null if it is invalid or exceeds `precision`."""
    text = as_column(text)
    return F.when(
        text.rlike(_PLAIN_NUMBER_PATTERN),
        text.try_cast(f"decimal({precision},{scale})"),
    )


def _divide_truncated(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, F.nullif(divisor, F.lit(0)))
