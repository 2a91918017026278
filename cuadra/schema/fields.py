"""Column definitions and expressions that coerce raw values to them.

A column definition is a regular `StructField` whose metadata holds the constraints that Spark's
types don't enforce.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
)

from cuadra.functions.columns import is_true
from cuadra.functions.dates import parse_date
from cuadra.functions.numbers import parse_number
from cuadra.functions.text import empty_as_null

_BIGINT_DIGITS = 19


def integer(name: str, digits: int | None = None) -> StructField:
    """Define a bigint column, optionally limited to `digits` digits. Fractional values are rounded."""
    return StructField(name, LongType(), metadata={"digits": digits} if digits else {})


def small_integer(name: str) -> StructField:
    """Define a 32-bit integer column, e.g. for a year or an age. Fractional values are rounded."""
    return StructField(name, IntegerType())


def amount(name: str, digits: int = 10, scale: int = 2) -> StructField:
    """Define a decimal column with precision `digits` and the given `scale`."""
    return StructField(name, DecimalType(digits, scale))


def text(name: str, length: int | None = None) -> StructField:
    """Define a string column, optionally limited to `length` characters."""
    return StructField(
        name, StringType(), metadata={"length": length} if length else {}
    )


def verbatim_text(name: str) -> StructField:
    """Define a string column that is stored as is, without converting empty strings to null."""
    return StructField(name, StringType(), metadata={"verbatim": True})


def fixed_text(name: str, length: int) -> StructField:
    """Define a fixed-length string column. Shorter values are right-padded with spaces."""
    return StructField(name, StringType(), metadata={"length": length, "padded": True})


def date_field(name: str, lenient: bool = False) -> StructField:
    """Define a date column. If `lenient`, unparseable strings become null without counting as errors."""
    return StructField(name, DateType(), metadata={"lenient": True} if lenient else {})


def coerce_columns(df: DataFrame, fields: Iterable[StructField]) -> list[Column]:
    """Return expressions that coerce `df` to `fields`. Missing, empty or invalid values become null."""
    source_types = {field.name: field.dataType for field in df.schema}
    return [
        _coerce_column(field, source_types.get(field.name)).alias(field.name)
        for field in fields
    ]


def coerce_columns_strict(
    df: DataFrame, fields: Iterable[StructField]
) -> list[Column | str]:
    """Like `coerce_columns`, but fail the job on invalid values and pass through columns that need no coercion."""

    def coerce_field(field: StructField) -> Column | str:
        source_type = (
            df.schema[field.name].dataType if field.name in df.columns else None
        )
        if not can_fail_coercion(df, field):
            return (
                field.name
                if source_type and _matches_declared_type(source_type, field)
                else _coerce_column(field, source_type).alias(field.name)
            )
        message = F.format_string(
            f"%s doesn't fit column {field.name}", F.col(field.name).cast("string")
        )
        raise_if_present = F.when(has_value(F.col(field.name)), F.raise_error(message))
        return F.coalesce(_coerce_column(field, source_type), raise_if_present).alias(
            field.name
        )

    return [coerce_field(field) for field in fields]


def can_fail_coercion(df: DataFrame, field: StructField) -> bool:
    """Return whether coercing `df` to `field` could produce an error. Lenient fields never do."""
    if field.name not in df.columns or field.metadata.get("lenient"):
        return False
    has_size_limit = "digits" in field.metadata or "length" in field.metadata
    return has_size_limit or not _matches_declared_type(
        df.schema[field.name].dataType, field
    )


def has_value(column: Column) -> Column:
    """Check that a raw value of any type is neither null nor an empty string."""
    return is_true(column.cast("string") != "")


def _matches_declared_type(source_type: DataType, field: StructField) -> bool:
    """Return whether `source_type` matches the field's type, ignoring nested nullability."""
    return source_type.simpleString() == field.dataType.simpleString()


def _coerce_column(field: StructField, source_type: DataType | None) -> Column:
    if source_type is None:
        return F.lit(None).cast(field.dataType)
    is_string = isinstance(source_type, StringType)
    value = empty_as_null(field.name) if is_string else F.col(field.name)
    match field.dataType:
        case StringType() if field.metadata.get("verbatim"):
            return F.col(field.name).cast("string")
        case StringType():
            return _coerce_text(
                value if is_string else value.cast("string"), field.metadata
            )
        case DateType() if is_string:
            return parse_date(value)
        case DecimalType(precision=digits, scale=scale) if is_string:
            return parse_number(value, digits, scale)
        case LongType() | IntegerType() if (
            source_type != field.dataType or "digits" in field.metadata
        ):
            digits = field.metadata.get("digits", _BIGINT_DIGITS)
            rounded = (
                parse_number(value, digits)
                if is_string
                else value.try_cast(f"decimal({digits},0)")
            )
            return rounded.try_cast(field.dataType)
        case target_type:
            return (
                value
                if _matches_declared_type(source_type, field)
                else value.try_cast(target_type)
            )


def _coerce_text(value: Column, metadata: dict) -> Column:
    if "length" not in metadata:
        return value
    length = metadata["length"]
    return F.when(
        F.length(value) <= length,
        F.rpad(value, length, " ") if metadata.get("padded") else value,
    )
