"""Work order jobs: type casting, current-state upserts, vehicle normalization and primary key migration."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.text import ascii_upper, empty_as_null
from cuadra.operators.checks import true_condition_names, nullify_empty_strings
from cuadra.operators.evolution import rekey_report_table_name, extend_primary_key
from cuadra.operators.joins import salted_join
from cuadra.operators.keys import KeySequence
from cuadra.operators.loading import (
    load_batch,
    append_to_quarantine,
    quarantine_table_name,
    read_stored_and_quarantined,
)
from cuadra.operators.merging import merge_aggregates
from cuadra.operators.validation import VIOLATIONS_COLUMN, Batch, format_violations
from cuadra.policy import ORDER_KEY
from cuadra.schema.fields import date_field, fixed_text, integer, text
from cuadra.schema.rules import ForeignKey, PrimaryKey
from cuadra.schema.tables import (
    NUM_KEY_BLOCKS,
    KEY_BLOCK_WIDTH,
    TableSpec,
    key_block_partition_expr,
)
from cuadra.session import run_concurrently
from cuadra.sources.extracts import Extracts, read_extract
from cuadra.sources.warehouse import Warehouse

# Start value and increment of the vehicle key sequence.
FIRST_VEHICLE_KEY = 165
VEHICLE_KEY_STEP = 5

TYPED_LINES = TableSpec(
    "mantencion_tipada",
    [
        integer("nro_linea"),
        integer("num_mantencion"),
        fixed_text("cod_sucursal", 3),
        date_field("fecha_ingreso"),
        date_field("fecha_salida"),
        fixed_text("patente_auto", 8),
        integer("rut_mecanico"),
        integer("costo_total", 10),
        text("estado", 15),
    ],
)

_TRACKED_FIELDS = (
    text("estado"),
    text("fecha_salida"),
    text("patente_auto"),
    integer("rut_mecanico"),
)
_SOURCE_LINE_COLUMNS = {field.name: f"{field.name}_line" for field in _TRACKED_FIELDS}
CURRENT_ORDERS = TableSpec(
    "mantencion_actual",
    [
        integer("num_mantencion"),
        text("cod_sucursal"),
        *_TRACKED_FIELDS,
        integer("last_line"),
        *map(integer, _SOURCE_LINE_COLUMNS.values()),
    ],
    [PrimaryKey("key", ORDER_KEY)],
    partition_by=key_block_partition_expr("num_mantencion"),
)

VEHICLES = TableSpec(
    "vehiculo",
    [integer("vehicle_id"), text("plate")],
    [PrimaryKey("key", "vehicle_id")],
)
VEHICLE_LINES_TABLE = "mantencion_vehiculo"


def merge_order_lines(warehouse: Warehouse, lines: DataFrame, load_id: str) -> None:
    """Upsert a batch of order lines into the current orders table, quarantining lines with an incomplete key.

    Each value is stored with its source line number, so nulls never overwrite existing values, older
    lines never overwrite newer ones, and batches can arrive out of order.
    """
    table = CURRENT_ORDERS.name
    warehouse.create(CURRENT_ORDERS)
    is_key_missing = F.isnull("num_mantencion") | F.isnull(
        empty_as_null("cod_sucursal")
    )
    invalid_df = lines.filter(is_key_missing).withColumn(
        VIOLATIONS_COLUMN, true_condition_names({"key": is_key_missing})
    )
    if warehouse.exists(quarantine_table_name(table)):
        invalid_df = invalid_df.join(
            warehouse.read(quarantine_table_name(table)), "nro_linea", "left_anti"
        )
    append_to_quarantine(warehouse, table, invalid_df, load_id)

    line_no = F.col("nro_linea")
    source_line_exprs = {
        line_column: F.when(F.isnotnull(column), line_no)
        for column, line_column in _SOURCE_LINE_COLUMNS.items()
    }
    updates_df = nullify_empty_strings(
        lines.filter(~is_key_missing), lines.columns
    ).withColumns({"last_line": line_no, **source_line_exprs})
    latest_value_aggs = {
        column: F.max_by(column, line_column)
        for column, line_column in _SOURCE_LINE_COLUMNS.items()
    }
    max_line_aggs = {
        column: F.max(column)
        for column in ("last_line", *_SOURCE_LINE_COLUMNS.values())
    }
    merge_aggregates(
        warehouse,
        table,
        updates_df,
        ORDER_KEY,
        load_id,
        **latest_value_aggs,
        **max_line_aggs,
    )


def normalize_plate(column: str) -> Column:
    """Uppercase a license plate and remove spaces and dashes, returning null if the result is empty."""
    return empty_as_null(ascii_upper(F.translate(column, " -", "")))


def extract_vehicles(warehouse: Warehouse, lines: DataFrame, load: str) -> None:
    """Assign surrogate keys to new plates in first-seen order and write the lines with keys in place of plates."""
    normalized_df = lines.withColumn("plate", normalize_plate("patente_auto")).drop(
        "patente_auto"
    )
    warehouse.claim_load(VEHICLES.name, load, lines)
    warehouse.create(VEHICLES)
    if not warehouse.has_load(VEHICLES.name, load):
        first_seen_df = (
            normalized_df.dropna(subset=["plate"])
            .groupBy("plate")
            .agg(F.min("nro_linea").alias("first_line"))
        )
        new_plates_df = first_seen_df.join(
            warehouse.read(VEHICLES.name), "plate", "left_anti"
        )
        sequence = KeySequence(warehouse, VEHICLES.name).create(
            FIRST_VEHICLE_KEY, VEHICLE_KEY_STEP
        )
        vehicles = sequence.assign(new_plates_df, "vehicle_id", ["first_line"], load)
        warehouse.append(
            VEHICLES.name, vehicles.select(VEHICLES.columns), load, validated=True
        )
    keyed_df = salted_join(
        normalized_df, warehouse.read(VEHICLES.name), "plate", [], "left"
    ).drop("plate")
    foreign_key = ForeignKey("vehicle", "vehicle_id", VEHICLES.name, "vehicle_id")
    warehouse.create(TableSpec.like(VEHICLE_LINES_TABLE, keyed_df, [foreign_key]))
    warehouse.append(VEHICLE_LINES_TABLE, keyed_df, load, validated=True)


def run_typed_order_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: str = "initial",
) -> DataFrame:
    """Cast the order lines to the declared schema and return each line with the columns that failed to cast."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.create(TYPED_LINES)
    lines = read_extract(spark, data_dir, "mantencion")
    load_batch(warehouse, TYPED_LINES.name, Batch(lines, "nro_linea"), load)
    return (
        read_stored_and_quarantined(warehouse, TYPED_LINES.name)
        .withColumn("faults", format_violations())
        .drop(VIOLATIONS_COLUMN)
    )


def read_current_orders(warehouse: Warehouse) -> DataFrame:
    """Return the current state of each order."""
    return warehouse.read(CURRENT_ORDERS.name).drop(*_SOURCE_LINE_COLUMNS.values())


def run_current_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: int | None = None,
    block_width: int = KEY_BLOCK_WIDTH,
    blocks: int = NUM_KEY_BLOCKS,
) -> DataFrame:
    """Upsert new or replayed order lines into the current orders. Partitioning is set on the first run only."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines = read_extract(spark, data_dir, "mantencion")
    warehouse.create(
        replace(
            CURRENT_ORDERS,
            partition_by=key_block_partition_expr(
                "num_mantencion", block_width, blocks
            ),
        )
    )
    merge_order_lines(
        warehouse,
        lines,
        f"delivery-{warehouse.number_load(CURRENT_ORDERS.name, lines, load)}",
    )
    return read_current_orders(warehouse)


def run_vehicle_split(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: str = "initial",
) -> DataFrame:
    """Extract license plates from the order lines into a vehicle table and return each line's vehicle."""
    warehouse = Warehouse(spark, warehouse_dir)
    extract_vehicles(warehouse, read_extract(spark, data_dir, "mantencion"), load)
    lines = salted_join(
        warehouse.read(VEHICLE_LINES_TABLE),
        warehouse.read(VEHICLES.name),
        "vehicle_id",
        [],
        "left",
    )
    return lines.select("nro_linea", "plate", "vehicle_id")


def run_order_key_widening(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extend the order primary key to (order number, branch) and backfill the branch on the service lines."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    initial_key_rules = {
        "mantencion": PrimaryKey("key", "num_mantencion"),
        "detalle_servicio": ForeignKey(
            "order", "mantencion_num", "mantencion", "num_mantencion"
        ),
    }

    def create_table(table: str) -> None:
        warehouse.create(
            TableSpec.like(table, extracts[table], [initial_key_rules[table]]),
            extracts[table],
        )

    run_concurrently(spark, create_table, initial_key_rules)
    extend_primary_key(warehouse, "detalle_servicio", "order", "cod_sucursal")
    report_df = warehouse.read(
        rekey_report_table_name("detalle_servicio")
    ).withColumnRenamed("candidates", "branch_count")
    return report_df.select(
        "nro_linea",
        "mantencion_num",
        "cod_servicio",
        "cod_sucursal",
        "branch_count",
        "status",
    )
