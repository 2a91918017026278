"""Add and drop validation rules on populated tables from a list of changes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cuadra.operators.evolution import add_rule, drop_rule
from cuadra.policy import CHECK_DIGITS, MINIMUM_SALARY, ORDER_STATES
from cuadra.schema.rules import InRange, OneOf, Rule, Unique
from cuadra.schema.tables import TableSpec
from cuadra.session import run_concurrently
from cuadra.sources.extracts import Extracts
from cuadra.sources.literals import create_literal_df
from cuadra.sources.warehouse import Warehouse


@dataclass(frozen=True)
class AddRule:
    """Add a rule if all existing rows in the table satisfy it."""

    table: str
    rule: Rule

    def apply(self, warehouse: Warehouse) -> tuple[str, int, str]:
        """Apply the change and return the rule name, violation count and outcome."""
        violation_count = add_rule(warehouse, self.table, self.rule)
        return (
            self.rule.name,
            violation_count,
            "refused" if violation_count else "added",
        )


@dataclass(frozen=True)
class DropRule:
    """Drop a rule by name."""

    table: str
    name: str

    def apply(self, warehouse: Warehouse) -> tuple[str, None, str]:
        """Apply the change and return the rule name, None for the violation count, and the outcome."""
        return (
            self.name,
            None,
            "dropped" if drop_rule(warehouse, self.table, self.name) else "absent",
        )


PROPOSED_CHANGES = (
    AddRule("persona", Unique("email_unique", "email")),
    AddRule("persona", OneOf("check_digit", "dvrun", CHECK_DIGITS)),
    AddRule("empleado", InRange("minimum_salary", "sueldo", at_least=MINIMUM_SALARY)),
    AddRule("mantencion", OneOf("order_state", "estado", ORDER_STATES)),
    AddRule("pago", InRange("positive_payment", "monto", above=0)),
    AddRule("empleado", InRange("salary_not_negative", "sueldo", at_least=0)),
    DropRule("empleado", "minimum_salary"),
    DropRule("empleado", "salary_not_negative"),
)


def apply_rule_changes(
    warehouse: Warehouse, changes: Sequence[AddRule | DropRule]
) -> DataFrame:
    """Apply the changes in order and return one row per change. A rejected change doesn't block later ones."""
    outcomes = [
        (change_no, *change.apply(warehouse))
        for change_no, change in enumerate(changes, start=1)
    ]
    return create_literal_df(
        warehouse.spark,
        outcomes,
        "change_no int, rule_name string, violations bigint, outcome string",
    )


def run_rule_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the affected tables from their extracts and apply the proposed rule changes."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def create_table(table: str) -> None:
        warehouse.create(TableSpec.like(table, extracts[table]), extracts[table])

    run_concurrently(spark, create_table, {change.table for change in PROPOSED_CHANGES})
    return apply_rule_changes(warehouse, PROPOSED_CHANGES)
