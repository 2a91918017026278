"""Batch loading that enforces each table's declared schema and constraints.

Every input row ends up in exactly one of two places: the table, cast to its schema, or the table's
quarantine, with its original values and the violations reported by `operators.validation`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cuadra.functions.masks import format_numeric_date
from cuadra.operators.joins import union_by_name
from cuadra.operators.keys import KeySequence
from cuadra.operators.validation import (
    VIOLATIONS_COLUMN,
    CAUSE_COLUMN,
    Batch,
    find_rejected_rows,
    flag_invalid_rows,
)
from cuadra.schema.fields import coerce_columns, has_value
from cuadra.schema.rules import ForeignKey
from cuadra.schema.tables import TableSpec
from cuadra.session import run_concurrently
from cuadra.sources.warehouse import Warehouse

# Violation reported for a row that supplies a value for an always-generated identity column.
SUPPLIED_KEY = "supplied_key"

Parents = Mapping[str, DataFrame]


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds a table's rejected rows."""
    return f"{table}_quarantine"


def append_to_quarantine(
    warehouse: Warehouse, table: str, rejected_df: DataFrame, load_id: str
) -> None:
    """Append rows to a table's quarantine, evolving its schema to include any new columns.

    A column whose type differs between batches is widened to string, which can represent them all.
    """
    incoming_spec = TableSpec.like(quarantine_table_name(table), rejected_df)
    warehouse.create(incoming_spec)
    stored_spec = warehouse.spec(incoming_spec.name)
    common_cols = [
        name for name in incoming_spec.columns if name in stored_spec.columns
    ]
    mismatched_cols = [
        name
        for name in common_cols
        if stored_spec.schema[name].simpleString()
        != incoming_spec.schema[name].simpleString()
    ]
    if any(
        stored_spec.schema[name].dataType != StringType() for name in mismatched_cols
    ):
        existing_df = _cast_to_string(warehouse.read(stored_spec.name), mismatched_cols)
        warehouse.rewrite(
            stored_spec := TableSpec.like(stored_spec.name, existing_df), existing_df
        )
    if new_fields := [
        field for field in incoming_spec.fields if field.name not in common_cols
    ]:
        warehouse.alter(stored_spec.with_columns(*new_fields))
    warehouse.append(
        stored_spec.name, _cast_to_string(rejected_df, mismatched_cols), load_id
    )


def _cast_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows with these columns as text. Dates are written as loads read them, so they can be offered again."""
    dtypes = dict(df.dtypes)
    casts = (
        (
            format_numeric_date(name)
            if dtypes[name] == "date"
            else F.col(name).cast("string")
        )
        for name in columns
    )
    return df.withColumns(dict(zip(columns, casts)))


def read_stored_and_quarantined(
    warehouse: Warehouse, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table's accepted and quarantined rows, cast to its schema. `broken` is null for accepted rows."""
    fields = [
        field
        for field in warehouse.spec(table).fields
        if columns is None or field.name in columns
    ]
    accepted_df = warehouse.read(table).select([field.name for field in fields])
    if not warehouse.exists(quarantine_table_name(table)):
        return accepted_df.withColumn(
            VIOLATIONS_COLUMN, F.lit(None).cast("array<string>")
        )
    rejected_df = warehouse.read(quarantine_table_name(table))
    reason_cols = [
        name
        for name in (VIOLATIONS_COLUMN, CAUSE_COLUMN)
        if name in rejected_df.columns
    ]
    return union_by_name(
        [
            accepted_df,
            rejected_df.select(*coerce_columns(rejected_df, fields), *reason_cols),
        ]
    )


def load_batch(
    warehouse: Warehouse,
    table: str,
    batch: Batch,
    load_id: str,
    parents: Parents | None = None,
) -> None:
    """Append the batch's valid rows to the table and quarantine the rest.

    `parents` supplies referenced tables that aren't in the warehouse. The quarantine is written before
    the table, so a load interrupted between the two writes is completed by retrying it with the same
    `load_id`. A completed load is skipped, and reusing its ID for different rows is an error.
    """
    size = warehouse.claim_load(table, load_id, batch.rows)
    if warehouse.has_load(table, load_id):
        return
    spec = warehouse.spec(table)
    batch = with_identity(warehouse, spec, batch, load_id)
    if not warehouse.has_load(quarantine_table_name(table), load_id):
        append_to_quarantine(
            warehouse,
            table,
            preview_rejected_rows(warehouse, spec, batch, size, parents),
            load_id,
        )
    _append_valid_rows(
        warehouse,
        spec,
        batch,
        warehouse.read(quarantine_table_name(table), load_id),
        load_id,
    )


def load_batches(
    warehouse: Warehouse,
    batches: Mapping[str, Batch],
    load_id: str,
    parents: Parents | None = None,
) -> None:
    """Load one batch per table: parent tables before their children, and independent tables concurrently."""

    def load_table(table: str) -> None:
        load_batch(warehouse, table, batches[table], load_id, parents)

    dependencies = {
        table: _get_parent_columns(warehouse.spec(table)).keys() & batches.keys()
        for table in batches
    }
    sorter = TopologicalSorter(dependencies)
    sorter.prepare()
    while ready_tables := sorter.get_ready():
        run_concurrently(warehouse.spark, load_table, ready_tables)
        sorter.done(*ready_tables)


def reprocess_quarantine(
    warehouse: Warehouse,
    table: str,
    line_col: str,
    load_id: str,
    parents: Parents | None = None,
) -> None:
    """Move quarantined rows that now pass validation into the table, e.g. after a late-arriving parent is loaded.

    The rest stay quarantined with updated violations. `line_col` must be unique across all quarantined loads.
    """
    quarantine_table = quarantine_table_name(table)
    remainder_table = f"{quarantine_table_name(table)}_remainder"
    if warehouse.has_load(quarantine_table, load_id):
        return
    if not warehouse.has_load(table, load_id):
        spec = warehouse.spec(table)
        quarantined_df = warehouse.read(quarantine_table)
        batch = Batch(quarantined_df.drop(VIOLATIONS_COLUMN, CAUSE_COLUMN), line_col)
        warehouse.replace(
            remainder_table,
            preview_rejected_rows(
                warehouse, spec, batch, quarantined_df.count(), parents
            ),
        )
        _append_valid_rows(
            warehouse, spec, batch, warehouse.read(remainder_table), load_id
        )
    warehouse.rewrite(
        warehouse.spec(quarantine_table), warehouse.read(remainder_table), load_id
    )
    warehouse.drop(remainder_table)


def preview_rejected_rows(
    warehouse: Warehouse,
    spec: TableSpec,
    batch: Batch,
    size: int,
    parents: Parents | None = None,
) -> DataFrame:
    """Return the rows a stored table would currently reject, without modifying it. `size` is the batch's row count."""
    parents = dict(parents or {})
    for parent, columns in _get_parent_columns(spec).items():
        if parent not in parents:
            parents[parent] = read_stored_and_quarantined(warehouse, parent, columns)
    return find_rejected_rows(spec, batch, size, warehouse.read(spec.name), parents)


def with_identity(
    warehouse: Warehouse, spec: TableSpec, batch: Batch, load_id: str
) -> Batch:
    """Generate identity values for the rows that lack one. Rows that are later rejected still consume a value."""
    if spec.identity is None:
        return batch
    key, df = spec.identity.column, batch.rows
    sequence = KeySequence(warehouse, spec.name).create(
        spec.identity.start, spec.identity.step
    )
    if key not in df.columns:
        return replace(batch, rows=sequence.assign(df, key, [batch.line], load_id))
    supplied_df = df.filter(has_value(F.col(key)))
    generated_df = sequence.assign(
        df.filter(~has_value(F.col(key))), key, [batch.line], load_id
    )
    if dict(df.dtypes)[key] == "string":
        generated_df = generated_df.withColumn(key, F.col(key).cast("string"))
    if spec.identity.always:
        supplied_df = flag_invalid_rows(supplied_df, SUPPLIED_KEY, F.lit(True))
    return replace(batch, rows=union_by_name([generated_df, supplied_df]))


def _append_valid_rows(
    warehouse: Warehouse,
    spec: TableSpec,
    batch: Batch,
    rejected_df: DataFrame,
    load_id: str,
) -> None:
    valid_df = batch.rows.join(rejected_df, batch.line, "left_anti")
    warehouse.append(
        spec.name,
        valid_df.select(coerce_columns(valid_df, spec.fields)),
        load_id,
        validated=True,
    )


def _get_parent_columns(spec: TableSpec) -> dict[str, list[str]]:
    """Map each table referenced by a foreign key to its referenced columns, excluding self-references."""
    columns = {}
    for rule in spec.rules_of(ForeignKey):
        if rule.parent != spec.name:
            columns.setdefault(rule.parent, []).extend(rule.parent_columns)
    return columns
