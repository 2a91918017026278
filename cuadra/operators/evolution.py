"""Schema evolution for the columns, rules and keys of populated tables.

Migrations that rewrite data write the new files alongside the old ones and switch over as the last
step, so an interruption at any point leaves the table consistent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from cuadra.functions.numbers import zero_if_null
from cuadra.operators.checks import (
    find_key_violations,
    true_condition_names,
    find_violations,
    nullify_empty_strings,
)
from cuadra.operators.joins import lookup_join, with_match_flag
from cuadra.operators.lineage import observe_metric
from cuadra.operators.loading import append_to_quarantine
from cuadra.operators.validation import VIOLATIONS_COLUMN
from cuadra.schema.fields import coerce_columns
from cuadra.schema.rules import ForeignKey, PrimaryKey, Required, Rule, Unique
from cuadra.schema.tables import SchemaError, TableSpec
from cuadra.sources.literals import create_literal_df
from cuadra.sources.warehouse import Warehouse


def add_column(
    warehouse: Warehouse,
    table: str,
    field: StructField,
    required: bool = False,
    fill: object = None,
) -> None:
    """Add a column and backfill existing rows with `fill`. Without a fill value, no files are rewritten.

    Raises if the column already exists, or if it is required, has no fill value and the table is not empty.
    """
    spec = warehouse.spec(table).with_columns(field)
    if required:
        spec = spec.with_rules(Required(f"{field.name}_required", field.name))
    if fill is not None:
        fill_df = create_literal_df(warehouse.spark, [(fill,)], [field.name])
        if (
            coerced_fill := fill_df.select(coerce_columns(fill_df, [field])).first()[0]
        ) is None:
            raise SchemaError(
                f"the fill value {fill!r} doesn't fit column {field.name}"
            )
        warehouse.rewrite(
            spec, warehouse.read(table).withColumn(field.name, F.lit(coerced_fill))
        )
    elif required and not warehouse.read(table).isEmpty():
        raise SchemaError(
            f"table {table} has rows, so the required column {field.name} needs a fill value"
        )
    else:
        warehouse.alter(spec)


def drop_columns(warehouse: Warehouse, table: str, columns: Sequence[str]) -> None:
    """Rewrite a table without the given columns and their rules. Raises if a foreign key references any of them."""
    _raise_if_referenced(warehouse, table, columns)
    warehouse.rewrite(
        warehouse.spec(table).without_columns(*columns),
        warehouse.read(table).drop(*columns),
    )


def replace_column(
    warehouse: Warehouse,
    table: str,
    old_column: str,
    new_field: StructField,
    value: Column,
    rules: Sequence[Rule],
) -> None:
    """Replace a column with one derived from the existing rows, enforcing the given row-level rules.

    Rows that violate a new rule are quarantined with their old value. The migration is idempotent: a
    rerun completes it if it was interrupted and is a no-op otherwise.
    """
    spec = warehouse.spec(table)
    if old_column not in spec.columns and new_field.name in spec.columns:
        return
    if any(isinstance(rule, (Unique, ForeignKey)) for rule in rules):
        raise SchemaError(
            "add unique rules and foreign keys with add_rule once the column is there"
        )
    _raise_if_referenced(warehouse, table, [old_column])
    new_spec = (
        spec.with_columns(new_field).without_columns(old_column).with_rules(*rules)
    )
    violated_rules = true_condition_names(
        {rule.name: rule.broken_by_row() for rule in rules}
    )
    df = (
        warehouse.read(table)
        .withColumn(new_field.name, value.cast(new_field.dataType))
        .withColumn(VIOLATIONS_COLUMN, violated_rules)
    )
    append_to_quarantine(
        warehouse,
        table,
        df.filter(F.size(VIOLATIONS_COLUMN) > 0).drop(new_field.name),
        f"replace-{old_column}",
    )
    warehouse.rewrite(
        new_spec, df.filter(F.size(VIOLATIONS_COLUMN) == 0).select(new_spec.columns)
    )


def violations_table_name(table: str, rule_name: str) -> str:
    """Return the name of the table holding the violations from the last attempt to add a rule."""
    return f"{table}_blocking_{rule_name}"


def add_rule(warehouse: Warehouse, table: str, rule: Rule) -> int:
    """Add a rule if no existing row violates it, and return the number of violating rows.

    Violating rows are written to the table `violations_table_name(table, rule.name)`.
    """
    spec = warehouse.spec(table)
    new_spec = spec if rule in spec.rules else spec.with_rules(rule)
    parent_df = warehouse.read(rule.parent) if isinstance(rule, ForeignKey) else None
    violations_df, get_violation_count = observe_metric(
        find_violations(warehouse.read(table), rule, parent_df), F.count("*")
    )
    warehouse.replace(violations_table_name(table, rule.name), violations_df)
    if get_violation_count() == 0:
        warehouse.alter(new_spec)
    return get_violation_count()


def drop_rule(warehouse: Warehouse, table: str, rule_name: str) -> bool:
    """Drop a rule and return whether it existed."""
    spec = warehouse.spec(table)
    if spec.has_rule(rule_name):
        warehouse.alter(spec.without_rules(rule_name))
    return spec.has_rule(rule_name)


def rebuild_table(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> None:
    """Drop and recreate a table, removing the foreign keys that reference it. Child rows are preserved."""
    warehouse.drop_references_to(spec.name)
    warehouse.replace(spec, df)


def rekey_report_table_name(child_table: str) -> str:
    """Return the name of the table recording each child row's outcome in `extend_primary_key`."""
    return f"{child_table}_rekeyed"


def extend_primary_key(
    warehouse: Warehouse, child_table: str, fk_name: str, column: str
) -> None:
    """Add an existing parent column to the parent's primary key and propagate it to the child's foreign key.

    Child rows missing the new key column are backfilled where the parent value is unambiguous. No rows are
    rejected: parent key violations go to the primary key's `violations_table_name` table, and each child row's
    outcome to the `rekey_report_table_name` table. The child is switched last, so a rerun completes the migration.
    """
    spec = warehouse.spec(child_table)
    old_fk = next(
        (rule for rule in spec.rules_of(ForeignKey) if rule.name == fk_name), None
    )
    if old_fk is None:
        raise SchemaError(f"table {child_table} has no foreign key {fk_name}")
    if column in old_fk.columns:
        return
    parent_spec = warehouse.spec(old_fk.parent)
    parent_df = warehouse.read(old_fk.parent)
    pk_name = next(
        (rule.name for rule in parent_spec.rules_of(PrimaryKey)), f"{old_fk.parent}_key"
    )
    new_pk = PrimaryKey(pk_name, [*old_fk.parent_columns, column])
    new_parent_spec = parent_spec.without_rules(new_pk.name).with_rules(new_pk)
    violations_df = find_key_violations(
        nullify_empty_strings(parent_df, new_pk.columns), new_pk.columns
    )
    warehouse.replace(violations_table_name(old_fk.parent, new_pk.name), violations_df)
    warehouse.alter(new_parent_spec)

    if column not in spec.columns:
        spec = spec.with_columns(parent_spec.schema[column])
        warehouse.alter(spec)
    parent_keys_df = parent_df.select(*new_pk.columns).toDF(*old_fk.columns, column)
    warehouse.replace(
        rekey_report_table_name(child_table),
        backfill_from_parent(
            warehouse.read(child_table), parent_keys_df, old_fk.columns, column
        ),
    )
    new_fk = ForeignKey(
        fk_name, [*old_fk.columns, column], old_fk.parent, new_pk.columns
    )
    backfilled_df = warehouse.read(rekey_report_table_name(child_table)).select(
        spec.columns
    )
    warehouse.rewrite(spec.without_rules(fk_name).with_rules(new_fk), backfilled_df)


def backfill_from_parent(
    child_df: DataFrame, parent_df: DataFrame, key: Sequence[str], column: str
) -> DataFrame:
    """Backfill `column` in the child rows from the parent rows with the same `key`.

    `candidates` is the number of distinct values among those parents. `status` is `kept` or `mismatch`
    for rows that already have a value, and `filled`, `ambiguous` or `no_parent` for rows that do not.
    """
    parent_values_df = (
        nullify_empty_strings(parent_df, [column])
        .select(*key, column)
        .dropna()
        .distinct()
    )
    candidates_df = parent_values_df.groupBy(*key).agg(
        F.count("*").alias("candidates"), F.min(column).alias("_only")
    )
    flagged_df = with_match_flag(
        nullify_empty_strings(child_df, [column]),
        parent_values_df,
        [*key, column],
        "_matches",
    )
    candidate_count = zero_if_null("candidates")
    status = (
        F.when(F.col("_matches"), "kept")
        .when(F.isnotnull(column), "mismatch")
        .when(candidate_count == 1, "filled")
        .when(candidate_count > 1, "ambiguous")
        .otherwise("no_parent")
    )
    backfilled_value = F.coalesce(column, F.when(candidate_count == 1, F.col("_only")))
    column_updates = {
        column: backfilled_value,
        "candidates": candidate_count,
        "status": status,
    }
    return (
        lookup_join(flagged_df, candidates_df, key)
        .withColumns(column_updates)
        .drop("_matches", "_only")
    )


def _raise_if_referenced(
    warehouse: Warehouse, table: str, columns: Sequence[str]
) -> None:
    for child_table in warehouse.tables():
        for rule in warehouse.spec(child_table).rules_of(ForeignKey):
            if rule.parent == table and not set(rule.parent_columns).isdisjoint(
                columns
            ):
                raise SchemaError(
                    f"foreign key {rule.name} of table {child_table} needs {table}.{', '.join(columns)}"
                )
