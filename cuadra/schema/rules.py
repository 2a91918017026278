"""Named integrity constraints, defined as plain values so they can be serialized with their table.

As in SQL, a null passes every rule except `Required` and `PrimaryKey`.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadra.functions.columns import any_null


@dataclass(frozen=True)
class Rule:
    """Base class for a constraint on one or more columns."""

    name: str
    columns: str | Sequence[str]

    def __post_init__(self) -> None:
        self._freeze("columns")
        if "," in self.name or not self.name or not self.columns:
            raise ValueError(
                f"rule {self.name!r} needs a name without commas and at least one column"
            )

    def broken_by_row(self) -> Column | None:
        """Return the row-level violation condition, or None if the rule can only be checked across rows."""
        return None

    def to_dict(self) -> dict:
        """Serialize the rule to a JSON-compatible dict."""
        return {"kind": type(self).__name__, **asdict(self)}

    @staticmethod
    def from_dict(data: dict) -> "Rule":
        """Deserialize a rule from the output of `to_dict`."""
        return _RULE_TYPES[data["kind"]](
            **{key: value for key, value in data.items() if key != "kind"}
        )

    def _freeze(self, attribute: str) -> None:
        value = getattr(self, attribute)
        object.__setattr__(
            self, attribute, (value,) if isinstance(value, str) else tuple(value)
        )


@dataclass(frozen=True)
class Required(Rule):
    """NOT NULL constraint on each of the columns."""

    def broken_by_row(self) -> Column:
        return any_null(self.columns)


@dataclass(frozen=True)
class OneOf(Rule):
    """Accepted-values constraint: each column must exactly match one of `values`."""

    values: Sequence[str | int]

    def __post_init__(self) -> None:
        super().__post_init__()
        self._freeze("values")

    def broken_by_row(self) -> Column:
        return reduce(
            or_, (~F.col(column).isin(*self.values) for column in self.columns)
        )


@dataclass(frozen=True)
class InRange(Rule):
    """Range constraint: each column must satisfy every bound that is set."""

    at_least: int | None = None
    above: int | None = None
    at_most: int | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.at_least is None and self.above is None and self.at_most is None:
            raise ValueError(f"rule {self.name} needs a bound")

    def too_low(self, value: Column) -> Column:
        """Check whether the value violates a lower bound. Never true if none is set."""
        return (value < self.at_least) | (value <= self.above)

    def too_high(self, value: Column) -> Column:
        """Check whether the value exceeds the upper bound. Never true if none is set."""
        return value > self.at_most

    def broken_by_row(self) -> Column:
        return reduce(
            or_,
            (
                self.too_low(value) | self.too_high(value)
                for value in map(F.col, self.columns)
            ),
        )


@dataclass(frozen=True)
class Unique(Rule):
    """Unique constraint on the combination of columns. Rows with a null in any of them are exempt."""


@dataclass(frozen=True)
class PrimaryKey(Unique):
    """Primary key constraint: the columns must be non-null and unique in combination."""

    def broken_by_row(self) -> Column:
        return any_null(self.columns)


@dataclass(frozen=True)
class ForeignKey(Rule):
    """Foreign key constraint: the columns must match a parent table row unless any of them is null."""

    parent: str
    parent_columns: str | Sequence[str]

    def __post_init__(self) -> None:
        super().__post_init__()
        self._freeze("parent_columns")
        if len(self.columns) != len(self.parent_columns):
            raise ValueError(
                f"rule {self.name} must name as many parent columns as columns"
            )


_RULE_TYPES = {
    rule_type.__name__: rule_type
    for rule_type in (Required, OneOf, InRange, Unique, PrimaryKey, ForeignKey)
}
