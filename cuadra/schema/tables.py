"""Table specifications and schema evolution helpers."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from cuadra.schema.rules import Rule

RuleKind = TypeVar("RuleKind", bound=Rule)

KEY_BLOCK_WIDTH = 2_000
NUM_KEY_BLOCKS = 4_096


class SchemaError(ValueError):
    """Raised when a definition, schema change or DataFrame conflicts with a table's columns or rules."""


def month_partition_expr(date_col: str) -> str:
    """Return a SQL expression that partitions by the year and month (yyyyMM) of a date column."""
    return f"(year({date_col}) * 100 + month({date_col}))"


def key_block_partition_expr(
    key: str, block_width: int = KEY_BLOCK_WIDTH, num_blocks: int = NUM_KEY_BLOCKS
) -> str:
    """Return a SQL expression that assigns ranges of `block_width` keys round-robin to `num_blocks` partitions.

    When keys increase over time, each load touches only a few partitions.
    """
    return f"pmod({key} div {block_width}, {num_blocks})"


@dataclass(frozen=True)
class IdentityColumn:
    """A key column that is generated for rows without a key. If `always`, explicit keys are rejected."""

    column: str
    start: int = 1
    step: int = 1
    always: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table's name, column definitions and rules.

    `partition_by` is a SQL expression that maps each row to an integer partition value, such as a year.
    Tables that set it are updated by overwriting the affected partitions instead of appending.
    `filed_by` is the equivalent for append-only tables: it partitions each load so that
    readers can prune partitions, but no partition is ever rewritten.
    """

    name: str
    fields: Sequence[StructField]
    rules: Sequence[Rule] = ()
    identity: IdentityColumn | None = None
    partition_by: str | None = None
    filed_by: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "fields", tuple(self.fields))
        object.__setattr__(self, "rules", tuple(self.rules))
        self._refuse_repeats("column", [column.lower() for column in self.columns])
        self._refuse_repeats("rule", [rule.name for rule in self.rules])
        self.require_columns(
            *(column for rule in self.rules for column in rule.columns)
        )
        if self.identity:
            self.require_columns(self.identity.column)

    @classmethod
    def like(
        cls,
        name: str,
        df: DataFrame,
        rules: Sequence[Rule] = (),
        filed_by: str | None = None,
    ) -> "TableSpec":
        """Create a spec with the column names and types of `df`."""
        fields = [StructField(field.name, field.dataType) for field in df.schema]
        return cls(name, fields, rules, filed_by=filed_by)

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    def require_columns(self, *names: str) -> None:
        """Raise `SchemaError` if any of the given columns is missing from the table."""
        if missing := sorted(set(names) - set(self.columns)):
            raise SchemaError(f"table {self.name} has no column {', '.join(missing)}")

    def has_rule(self, name: str) -> bool:
        """Return whether the table has a rule with the given name."""
        return any(rule.name == name for rule in self.rules)

    def rules_of(self, rule_type: type[RuleKind]) -> list[RuleKind]:
        """Return the rules of the given type, in declaration order."""
        return [rule for rule in self.rules if isinstance(rule, rule_type)]

    def with_columns(self, *fields: StructField) -> "TableSpec":
        """Return a copy with the given columns appended."""
        return replace(self, fields=(*self.fields, *fields))

    def without_columns(self, *names: str) -> "TableSpec":
        """Return a copy without the given columns or any rules and identity that reference them."""
        self.require_columns(*names)
        return replace(
            self,
            fields=[field for field in self.fields if field.name not in names],
            rules=[rule for rule in self.rules if set(rule.columns).isdisjoint(names)],
            identity=(
                None
                if self.identity and self.identity.column in names
                else self.identity
            ),
        )

    def with_rules(self, *rules: Rule) -> "TableSpec":
        """Return a copy with the given rules added."""
        return replace(self, rules=(*self.rules, *rules))

    def without_rules(self, *names: str) -> "TableSpec":
        """Return a copy without the named rules."""
        return replace(
            self, rules=[rule for rule in self.rules if rule.name not in names]
        )

    def to_dict(self) -> dict:
        """Serialize the spec to a JSON-compatible dict."""
        return {
            "name": self.name,
            "schema": self.schema.jsonValue(),
            "rules": [rule.to_dict() for rule in self.rules],
            "identity": self.identity and asdict(self.identity),
            "partition_by": self.partition_by,
            "filed_by": self.filed_by,
        }

    @classmethod
    def from_dict(cls, data: dict) -> "TableSpec":
        """Deserialize a spec from the output of `to_dict`."""
        return cls(
            data["name"],
            StructType.fromJson(data["schema"]).fields,
            [Rule.from_dict(rule) for rule in data["rules"]],
            data["identity"] and IdentityColumn(**data["identity"]),
            data["partition_by"],
            data.get("filed_by"),
        )

    def _refuse_repeats(self, object_type: str, names: list[str]) -> None:
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise SchemaError(
                f"table {self.name} already has a {object_type} {', '.join(duplicates)}"
            )
