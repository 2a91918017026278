"""Streaming job that tracks the state of each workshop order."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.functions.bands import decoded
from cuadra.operators.merging import merge_partitions
from cuadra.operators.ordering import RANGE_ID, with_range_id
from cuadra.policy import ORDER_KEY
from cuadra.schema.fields import integer, text
from cuadra.schema.tables import (
    NUM_KEY_BLOCKS,
    KEY_BLOCK_WIDTH,
    TableSpec,
    key_block_partition_expr,
)
from cuadra.sources.warehouse import Warehouse
from cuadra.streaming.feeds import (
    MAX_BATCH_BYTES,
    process_available_batches,
    read_landing_stream,
)

# Rank of each state in the order lifecycle. A transition to a lower rank is a reversal.
STATE_RANKS = {"Reserva": 1, "Ingresado": 2, "Entregado": 3, "Anulado": 3}

ORDER_HISTORIES = TableSpec(
    "order_states",
    [
        integer("num_mantencion"),
        text("cod_sucursal"),
        text("first_estado"),
        text("estado"),
        integer("first_line"),
        integer("last_line"),
        integer("changes"),
        integer("reversals"),
    ],
    partition_by=key_block_partition_expr("num_mantencion"),
)


def build_order_histories(events: DataFrame) -> DataFrame:
    """Compute each order's first and last state and its counts of state changes and reversals.

    Events are pre-aggregated per sorted range so that skewed orders are spread across tasks.
    """
    is_valid = (
        F.isnotnull("num_mantencion")
        & (F.col("cod_sucursal") != "")
        & F.col("estado").isin(*STATE_RANKS)
    )
    event_histories = events.filter(is_valid).selectExpr(
        *(
            *ORDER_KEY,
            "estado AS first_estado",
            "estado",
            "nro_linea AS first_line",
            "nro_linea AS last_line",
        ),
        *("0L AS changes", "0L AS reversals"),
    )
    range_histories = _merge_partial_histories(
        with_range_id(event_histories, *ORDER_KEY, "last_line"), [*ORDER_KEY, RANGE_ID]
    )
    return _merge_partial_histories(range_histories, ORDER_KEY)


def _merge_partial_histories(
    histories: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive partial histories into one row per group, counting state changes at their boundaries.

    Overlapping line ranges can't be merged, so they fail the job rather than produce incorrect counts.
    """
    window = Window.partitionBy(*group_cols).orderBy("last_line")
    overlaps_previous = F.col("first_line") <= F.lag("last_line").over(window)
    first_line = F.when(
        overlaps_previous, F.raise_error("an order's lines came out of order")
    ).otherwise(F.col("first_line"))
    with_previous_state = histories.withColumns(
        {"before": F.lag("estado").over(window), "first_line": first_line}
    )
    is_reversal = decoded("first_estado", STATE_RANKS) < decoded("before", STATE_RANKS)
    return with_previous_state.groupBy(*group_cols).agg(
        F.min_by("first_estado", "last_line").alias("first_estado"),
        F.max_by("estado", "last_line").alias("estado"),
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
        (F.sum("changes") + F.count_if(F.col("first_estado") != F.col("before"))).alias(
            "changes"
        ),
        (F.sum("reversals") + F.count_if(is_reversal)).alias("reversals"),
    )


def stream_order_states(events: DataFrame, warehouse: Warehouse) -> None:
    """Merge new events into each order's stored history. Events must arrive in `nro_linea` order."""
    warehouse.create(ORDER_HISTORIES)

    def merge_histories(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return _merge_partial_histories(existing_df.unionByName(new_df), ORDER_KEY)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        merge_partitions(
            warehouse,
            ORDER_HISTORIES.name,
            build_order_histories(batch_df),
            merge_histories,
            load_id,
        )

    process_available_batches(
        events.select(*ORDER_KEY, "estado", "nro_linea"),
        warehouse,
        ORDER_HISTORIES.name,
        process_batch,
    )


def run_order_state_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    block_width: int = KEY_BLOCK_WIDTH,
    blocks: int = NUM_KEY_BLOCKS,
) -> DataFrame:
    """Process newly landed order events and return each order's current state and its change and reversal counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.create(
        replace(
            ORDER_HISTORIES,
            partition_by=key_block_partition_expr(
                "num_mantencion", block_width, blocks
            ),
        )
    )
    stream_order_states(
        read_landing_stream(spark, landing_dir or data_dir, "mantencion", batch_bytes),
        warehouse,
    )
    return warehouse.read(ORDER_HISTORIES.name).drop("first_estado", "first_line")
