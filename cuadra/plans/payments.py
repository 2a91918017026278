"""Validate and load the payment table, and migrate it from payment method names to codes."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.bands import decoded
from cuadra.functions.text import ascii_upper
from cuadra.operators.evolution import replace_column
from cuadra.operators.joins import anti_join
from cuadra.operators.loading import (
    Parents,
    load_batch,
    quarantine_table_name,
    reprocess_quarantine,
    read_stored_and_quarantined,
)
from cuadra.operators.validation import VIOLATIONS_COLUMN, Batch, format_violations
from cuadra.policy import PAYMENT_METHODS, PAYMENT_METHOD_CODES
from cuadra.schema.fields import amount, date_field, integer, small_integer, text
from cuadra.schema.rules import ForeignKey, InRange, OneOf, Required, Unique
from cuadra.schema.tables import TableSpec
from cuadra.sources.extracts import Extracts, get_catalog_entries, read_extract
from cuadra.sources.warehouse import Warehouse

PAYMENT_FIELDS = (
    integer("nro_linea"),
    integer("id_pago"),
    integer("id_bono"),
    date_field("fecha_pago"),
    amount("monto"),
    text("metodo_pago"),
    integer("id_banco"),
    date_field("fecha_carga"),
)
METHOD_RULE = OneOf("method", "metodo_pago", PAYMENT_METHODS)
PAYMENTS = TableSpec(
    "pago",
    PAYMENT_FIELDS,
    [
        Required("required", ("id_pago", "id_bono", "fecha_pago", "monto")),
        InRange("amount", "monto", above=0),
        METHOD_RULE,
        ForeignKey("voucher", "id_bono", "bono_consulta", "id_bono"),
        ForeignKey("bank", "id_banco", "banco", "codigo"),
        Unique("duplicate", "id_pago"),
    ],
)
BATCHED_PAYMENTS = PAYMENTS.with_columns(small_integer("batch"))


def load_payments(
    warehouse: Warehouse,
    payments: DataFrame,
    vouchers: DataFrame,
    catalog: DataFrame,
    batch_number: int,
) -> None:
    """Append a batch's valid rows to the payment table and quarantine the rest."""
    warehouse.create(BATCHED_PAYMENTS)
    batch = Batch(payments.withColumn("batch", F.lit(batch_number)), "nro_linea")
    load_batch(
        warehouse,
        PAYMENTS.name,
        batch,
        f"batch-{batch_number}",
        _get_parent_tables(vouchers, catalog),
    )


def _get_parent_tables(vouchers: DataFrame, catalog: DataFrame) -> Parents:
    return {"bono_consulta": vouchers, "banco": get_catalog_entries(catalog, "banco")}


def migrate_payment_methods(warehouse: Warehouse) -> None:
    """Replace the free-text payment method with a required code. Matching ignores only case and surrounding spaces."""
    method_code = decoded(ascii_upper(F.trim("metodo_pago")), PAYMENT_METHOD_CODES)
    rules = [
        Required("method_required", "id_metodo_pago"),
        OneOf("method", "id_metodo_pago", PAYMENT_METHOD_CODES.values()),
    ]
    replace_column(
        warehouse,
        PAYMENTS.name,
        "metodo_pago",
        integer("id_metodo_pago", 1),
        method_code,
        rules,
    )


def reprocess_quarantined_payments(
    warehouse: Warehouse, vouchers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Load and return the quarantined rows that now pass validation. An interrupted run is resumed."""
    quarantine_table = quarantine_table_name(PAYMENTS.name)
    load = next(
        load_id
        for run_number in count(1)
        if not warehouse.has_load(quarantine_table, load_id := f"recheck-{run_number}")
    )
    reprocess_quarantine(
        warehouse,
        PAYMENTS.name,
        "nro_linea",
        load,
        _get_parent_tables(vouchers, catalog),
    )
    return warehouse.read(PAYMENTS.name, load)


def get_payment_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return every accepted or quarantined payment row with its batch number and rule violations."""
    return read_stored_and_quarantined(warehouse, PAYMENTS.name).select(
        "nro_linea",
        "id_pago",
        "batch",
        F.isnull(VIOLATIONS_COLUMN).alias("accepted"),
        format_violations().alias("broken"),
    )


def run_payment_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: int | None = None,
) -> DataFrame:
    """Load the payment rows not seen in earlier batches as the next batch, and return every row's outcome."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    batch_number = warehouse.number_load(PAYMENTS.name, extracts["pago"], load)
    warehouse.create(BATCHED_PAYMENTS)
    new_payments = anti_join(
        extracts["pago"],
        get_payment_outcomes(warehouse).filter(F.col("batch") != batch_number),
        "nro_linea",
    )
    load_payments(
        warehouse,
        new_payments,
        extracts["bono_consulta"],
        extracts["catalogo"],
        batch_number,
    )
    return get_payment_outcomes(warehouse)


def run_payment_recheck(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> DataFrame:
    """Reprocess quarantined payments against late-arriving vouchers and banks, and return every row's outcome."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    reprocess_quarantined_payments(
        warehouse, extracts["bono_consulta"], extracts["catalogo"]
    )
    return get_payment_outcomes(warehouse)


def run_payment_method_migration(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the raw payments, migrate them to payment method codes, and return the migrated table."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.create(
        TableSpec(PAYMENTS.name, PAYMENT_FIELDS, [METHOD_RULE]),
        read_extract(spark, data_dir, "pago"),
    )
    migrate_payment_methods(warehouse)
    return warehouse.read(PAYMENTS.name)
