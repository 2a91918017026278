"""Format masks for amounts, national IDs and dates.

Number masks round half away from zero and right-align the result in a fixed width that reserves
one character for the sign. On overflow, the field is filled with `#`. Nulls are preserved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadra.functions.columns import ColumnOrName, as_column
from cuadra.functions.dates import calendar_date

# Spanish month names.
MONTH_NAMES = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)

# Numeric date formats used in reports.
DASHED_DATE = "dd-MM-yyyy"
SLASHED_DATE = "dd/MM/yyyy"
SLASHED_SHORT_DATE = "dd/MM/yy"


def grouped(value: ColumnOrName, digits: int) -> Column:
    """Format as an integer of up to `digits` digits with dots as thousands separators: `1.234.567`."""
    rounded = F.round(value)
    return _fit_to_width(
        rounded, _group_digits(rounded, digits), digits, _grouped_length(digits)
    )


def zero_filled(value: ColumnOrName, digits: int) -> Column:
    """Format like `grouped`, zero-padded to `digits` digits: `07.654.321`."""
    rounded = F.round(value)
    return _fit_to_width(
        rounded,
        _group_digits(rounded, digits, fill="0"),
        digits,
        _grouped_length(digits),
    )


def money(value: ColumnOrName, digits: int, separator: str = ".") -> Column:
    """Format as whole pesos of up to `digits` digits, with `$` before the first digit: `-$4.321`."""
    rounded = F.round(value)
    unsigned_text = F.concat(F.lit("$"), _group_digits(rounded, digits, separator))
    return _fit_to_width(rounded, unsigned_text, digits, _grouped_length(digits) + 1)


def format_decimal_comma(value: ColumnOrName, digits: int, scale: int = 2) -> Column:
    """Format with up to `digits` ungrouped integer digits, a decimal comma and `scale` decimals: `0,50`."""
    rounded = F.round(value, scale)
    unsigned_text = (
        F.abs(rounded).cast(f"decimal({digits + scale},{scale})").cast("string")
    )
    return _fit_to_width(
        rounded,
        F.replace(unsigned_text, F.lit("."), F.lit(",")),
        digits,
        digits + 1 + scale,
    )


def format_national_id(number: ColumnOrName, check_digit: ColumnOrName) -> Column:
    """Join a raw or formatted ID number and its stored check digit with a dash. The digit is never computed."""
    return F.concat_ws("", number, F.lit("-"), check_digit)


def right_align(text: ColumnOrName, width: int, fill: str = " ") -> Column:
    """Cast the value to a string and left-pad it to `width`, or truncate it to its first `width` characters."""
    return F.lpad(as_column(text).cast("string"), width, fill)


def format_numeric_date(moment: ColumnOrName, pattern: str = DASHED_DATE) -> Column:
    """Format a date with a numeric pattern: `03-05-2021` by default."""
    return F.date_format(calendar_date(moment), pattern)


def long_date(moment: ColumnOrName) -> Column:
    """`03 DE MAYO       2021`: the month is padded to the longest month name."""
    width = max(map(len, MONTH_NAMES))
    return _format_date_with_month_name(
        moment, [f" DE {name.upper():<{width}} " for name in MONTH_NAMES]
    )


def short_date(moment: ColumnOrName) -> Column:
    """Format a date as `03.may.2021`."""
    return _format_date_with_month_name(
        moment, [f".{name[:3]}." for name in MONTH_NAMES]
    )


def _format_date_with_month_name(
    moment: ColumnOrName, month_labels: list[str]
) -> Column:
    month = F.element_at(F.lit(month_labels), F.month(moment))
    return F.concat(
        right_align(F.day(moment), 2, "0"), month, right_align(F.year(moment), 4, "0")
    )


def _grouped_length(digits: int) -> int:
    return digits + (digits - 1) // 3


def _group_digits(
    number: Column, digits: int, separator: str = ".", fill: str = " "
) -> Column:
    """Add thousands separators to the absolute value. Inserting at fixed positions is faster than `format_number`."""
    text = right_align(F.abs(number).cast("bigint"), digits, fill)
    for position in range(digits - 2, 1, -3):
        text = F.overlay(text, F.lit(separator), position, 0)
    return F.ltrim(text, F.lit(f" {separator}"))


def _fit_to_width(
    number: Column, unsigned_text: Column, digits: int, length: int
) -> Column:
    width = length + 1
    signed_text = F.concat(F.when(number < 0, "-").otherwise(""), unsigned_text)
    overflows = (number >= 10**digits) | (number <= -(10**digits))
    return F.when(overflows, "#" * width).otherwise(F.lpad(signed_text, width, " "))
