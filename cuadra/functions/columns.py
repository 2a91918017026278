"""Helpers shared by all column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def ascending(value: ColumnOrName) -> Column:
    """Return an ascending sort key with nulls last. By project convention, nulls sort highest."""
    return as_column(value).asc_nulls_last()


def desc_nulls_first(value: ColumnOrName) -> Column:
    """Return a descending sort key with nulls first. By project convention, nulls sort highest."""
    return as_column(value).desc_nulls_first()


def any_null(values: Iterable[ColumnOrName]) -> Column:
    """Check whether any of the values is null."""
    return reduce(or_, map(F.isnull, values))


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))
