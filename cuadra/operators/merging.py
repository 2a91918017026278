"""Incremental merges into a stored table. Only the affected partitions are read and rewritten."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.operators.lineage import measured_snapshot
from cuadra.schema.tables import TableSpec
from cuadra.sources.warehouse import Warehouse


def append_deduplicated(
    warehouse: Warehouse,
    table: str,
    batch_df: DataFrame,
    key: str,
    load: str,
    filed_by: str | None = None,
) -> DataFrame:
    """Deduplicate the batch by key, append the rows not already in the table, and return them as stored.

    The table itself is the deduplication state. A streaming `dropDuplicates` would hold every key in executor state
    forever, and send all duplicates of a row to one task. Duplicates keep their original `fecha_carga`, so only
    stored rows with the batch's load dates, and in its partitions if the table has `filed_by`, are compared.
    """
    warehouse.create(TableSpec.like(table, batch_df, filed_by=filed_by))
    filed_by = warehouse.spec(table).filed_by
    load_dates, partitions = batch_df.agg(
        F.collect_set("fecha_carga"), F.collect_set(F.expr(filed_by or "0"))
    ).first()
    stored_df = warehouse.read(table, partitions=partitions if filed_by else None)
    # Build one SQL expression for all dates to avoid a JVM call per literal.
    same_dates_df = stored_df.filter(
        f"fecha_carga IN ({', '.join(f"DATE '{day}'" for day in load_dates) or 'NULL'})"
    )
    warehouse.append(
        table,
        batch_df.dropDuplicates([key]).join(same_dates_df, key, "left_anti"),
        load,
    )
    return warehouse.read(table, load)


def merge_partitions(
    warehouse: Warehouse,
    table: str,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    load: str | None = None,
) -> None:
    """Overwrite the affected partitions with the result of calling `merge_fn` on their stored rows and `changes_df`.

    Pass a load ID as `load` if the merge is not idempotent; a load that was already applied is then skipped.
    """
    if load and warehouse.has_load(table, load):
        return
    changes_df, partitions = measured_snapshot(
        changes_df, F.collect_set(F.expr(warehouse.spec(table).partition_by))
    )
    if partitions:
        merged_df = merge_fn(warehouse.read(table, partitions=partitions), changes_df)
        warehouse.replace_partitions(table, merged_df, partitions, load)


def merge_aggregates(
    warehouse: Warehouse,
    table: str,
    changes_df: DataFrame,
    key: Sequence[str],
    load: str,
    **aggregates: Column,
) -> None:
    """Merge rows with the table's schema into it, using one aggregate per non-key column.

    The aggregates must give the same result when reapplied to their partial results, as sum and max do.
    """

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )

    merge_partitions(
        warehouse,
        table,
        aggregate_by_key(changes_df),
        lambda stored, new: aggregate_by_key(stored.unionByName(new)),
        load,
    )


def upsert(
    warehouse: Warehouse,
    table: str,
    changes_df: DataFrame,
    key: Sequence[str],
    keep: Column | None = None,
) -> None:
    """Insert or replace rows by key. `changes_df` must have one row per key.

    A changed row that doesn't satisfy `keep` acts as a delete. A key must not move between partitions.
    """

    def apply_changes(stored_df: DataFrame, changed_df: DataFrame) -> DataFrame:
        upserts_df = changed_df if keep is None else changed_df.filter(keep)
        return stored_df.join(changed_df, list(key), "left_anti").unionByName(
            upserts_df.select(stored_df.columns)
        )

    merge_partitions(warehouse, table, changes_df, apply_changes)
