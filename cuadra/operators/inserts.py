"""Inserts of literal rows into a stored table of any size."""

from collections.abc import Sequence

from pyspark.sql import functions as F

from cuadra.functions.numbers import zero_if_null
from cuadra.operators.loading import preview_rejected_rows, with_identity
from cuadra.operators.validation import VIOLATIONS_COLUMN, Batch
from cuadra.schema.fields import coerce_columns
from cuadra.schema.tables import SchemaError
from cuadra.sources.folders import generate_unique_name
from cuadra.sources.literals import create_literal_df
from cuadra.sources.warehouse import Warehouse

_POSITION = "_position"


def insert_values(
    warehouse: Warehouse,
    table: str,
    rows: Sequence[Sequence],
    columns: Sequence[str] | None = None,
    counter: str | None = None,
    load_id: str | None = None,
) -> None:
    """Atomically append literal rows, matching values to the table's columns by position or to `columns`.

    Dates and numbers may be given as strings. Omitted columns are null, except for two kinds of key:
    the table's identity column is generated, and the `counter` column increments from its maximum stored
    value. Raises `SchemaError` if a row doesn't match the columns or violates a constraint.
    """
    spec = warehouse.spec(table)
    columns = spec.columns if columns is None else list(columns)
    spec.require_columns(*columns)
    if len(set(columns)) < len(columns):
        raise SchemaError(f"a column of table {table} is named twice")
    if any(len(row) != len(columns) for row in rows):
        raise SchemaError(f"each row for table {table} needs {len(columns)} values")
    if not rows:
        return

    numbered_rows = [(position, *row) for position, row in enumerate(rows, start=1)]
    input_df = create_literal_df(warehouse.spark, numbered_rows, [_POSITION, *columns])
    if (
        load_id
        and warehouse.claim_load(table, load_id, input_df)
        and warehouse.has_load(table, load_id)
    ):
        return
    load_id = load_id or generate_unique_name("insert")
    if counter and counter not in columns:
        max_id = warehouse.read(table).agg(zero_if_null(F.max(counter))).first()[0]
        input_df = input_df.withColumn(
            counter, F.col(_POSITION).cast("bigint") + max_id
        )
    batch = with_identity(warehouse, spec, Batch(input_df, _POSITION), load_id)
    if rejected := preview_rejected_rows(warehouse, spec, batch, len(rows)).first():
        raise SchemaError(
            f"row {rejected[_POSITION]} for table {table} breaks {', '.join(rejected[VIOLATIONS_COLUMN])}"
        )
    warehouse.append(
        table,
        batch.rows.select(coerce_columns(batch.rows, spec.fields)),
        load_id,
        validated=True,
    )
