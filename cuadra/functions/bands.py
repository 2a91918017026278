"""Business lookup tables as column expressions: map ranges to labels or rates, and codes to labels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadra.functions.columns import ColumnOrName, as_column
from cuadra.functions.numbers import Number, multiply_rounded

Outcome = str | Number | None


@dataclass(frozen=True)
class Band:
    """An inclusive range from `low` to `high` mapped to an outcome. A bound of None is unbounded."""

    low: Number | None
    high: Number | None
    outcome: Outcome

    def holds(self, value: Column) -> Column:
        """Check whether the value is within the range."""
        conditions = [] if self.low is None else [value >= self.low]
        conditions += [] if self.high is None else [value <= self.high]
        return reduce(and_, conditions) if conditions else value.isNotNull()


def lookup_band(
    value: ColumnOrName, bands: Sequence[Band], default: Outcome = None
) -> Column:
    """Return the outcome of the first matching band, or `default` for null and unmatched values."""
    value = as_column(value)
    return first_match([(band.holds(value), band.outcome) for band in bands], default)


def in_any_band(value: ColumnOrName, bands: Sequence[Band]) -> Column:
    """Check whether the value is in any band. The predicate can be pushed down to the Parquet scan."""
    value = as_column(value)
    return reduce(or_, (band.holds(value) for band in bands))


def apply_tier_rate(amount: ColumnOrName, tiers: Sequence[Band]) -> Column:
    """Multiply the amount by its tier's rate and round to whole pesos. Amounts outside all tiers are unchanged."""
    amount = as_column(amount)
    cases = [
        (tier.holds(amount), multiply_rounded(amount, tier.outcome)) for tier in tiers
    ]
    return first_match(cases, amount).cast("bigint")


def decoded(
    code: ColumnOrName, mapping: Mapping[str | int, Outcome], default: Outcome = None
) -> Column:
    """Map a code to its outcome, returning `default` for null and unmapped codes."""
    code = as_column(code)
    return first_match(
        [(code == key, outcome) for key, outcome in mapping.items()], default
    )


def first_match(
    cases: Sequence[tuple[Column, Column | Outcome]], default: Column | Outcome = None
) -> Column:
    """Build a CASE WHEN expression that returns the outcome of the first true condition, or `default`."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first)).otherwise(
        default
    )
