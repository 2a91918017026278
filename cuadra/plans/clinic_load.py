"""Load the clinic's patients, doctors, vouchers and payments while enforcing referential integrity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.joins import union_by_name
from cuadra.operators.loading import load_batches, quarantine_table_name
from cuadra.operators.validation import Batch, breaks, rejected_parent
from cuadra.plans.payments import PAYMENTS
from cuadra.policy import CHECK_DIGITS
from cuadra.schema.fields import date_field, integer, text
from cuadra.schema.rules import ForeignKey, OneOf, PrimaryKey, Required, Unique
from cuadra.schema.tables import TableSpec
from cuadra.sources.extracts import Extracts, get_catalog_entries, get_row_id_column
from cuadra.sources.warehouse import Warehouse

PATIENTS = TableSpec(
    "paciente",
    [
        integer("numrun"),
        text("dvrun"),
        text("pnombre"),
        text("snombre"),
        text("appaterno"),
        text("apmaterno"),
        date_field("fecha_nacimiento"),
        text("direccion"),
        integer("cod_comuna"),
        integer("sal_id"),
    ],
    [
        PrimaryKey("key", "numrun"),
        Required("required", ("dvrun", "pnombre", "appaterno", "cod_comuna")),
        OneOf("check_digit", "dvrun", CHECK_DIGITS),
        ForeignKey("district", "cod_comuna", "comuna", "codigo"),
    ],
)
DOCTORS = TableSpec(
    "medico",
    [
        integer("rut"),
        text("dv_run"),
        text("pnombre"),
        text("apaterno"),
        text("amaterno"),
        integer("sueldo"),
        integer("car_id"),
        integer("uni_id"),
    ],
    [
        PrimaryKey("key", "rut"),
        Required("required", ("dv_run", "pnombre", "apaterno")),
        OneOf("check_digit", "dv_run", CHECK_DIGITS),
    ],
)
VOUCHERS = TableSpec(
    "bono_consulta",
    [
        integer("id_bono"),
        integer("pac_run"),
        integer("rut_med"),
        integer("esp_id"),
        date_field("fecha_bono"),
        text("hr_consulta"),
        integer("costo"),
        date_field("fecha_carga"),
    ],
    [
        PrimaryKey("key", "id_bono"),
        Required("required", ("fecha_bono", "pac_run", "rut_med")),
        ForeignKey("patient", "pac_run", PATIENTS.name, "numrun"),
        ForeignKey("doctor", "rut_med", DOCTORS.name, "rut"),
    ],
)

# Target table for each source extract.
TARGETS = {
    "persona": PATIENTS,
    "empleado": DOCTORS,
    "bono_consulta": VOUCHERS,
    "pago": PAYMENTS.without_rules("method"),
}


def load_clinic(
    warehouse: Warehouse,
    source_dfs: Mapping[str, DataFrame],
    catalog_df: DataFrame,
    load: str,
) -> None:
    """Load the four extracts, keyed by name. Rejecting a patient, doctor or voucher cascades to its child rows."""
    source_dfs = {**source_dfs, "bono_consulta": source_dfs["bono_consulta"].distinct()}
    for spec in TARGETS.values():
        warehouse.create(spec)
    batches = {
        spec.name: Batch(source_dfs[source], get_row_id_column(source))
        for source, spec in TARGETS.items()
    }
    load_batches(
        warehouse,
        batches,
        load,
        {name: get_catalog_entries(catalog_df, name) for name in ("comuna", "banco")},
    )


def list_rejections(warehouse: Warehouse) -> DataFrame:
    """Return the source table, row ID and rejection reason of every quarantined row.

    The reason is the first that applies of `invalid`, `orphan`, `parent_rejected` and `duplicate`.
    """
    return union_by_name(
        warehouse.read(quarantine_table_name(spec.name)).select(
            F.lit(source).alias("source_table"),
            F.col(get_row_id_column(source)).alias("row_id"),
            _rejection_reason(spec).alias("reason"),
        )
        for source, spec in TARGETS.items()
    )


def _rejection_reason(spec: TableSpec) -> Column:
    row_rule_names = [
        rule.name for rule in spec.rules if not isinstance(rule, (ForeignKey, Unique))
    ]
    foreign_key_names = [rule.name for rule in spec.rules_of(ForeignKey)]
    return (
        F.when(breaks(*row_rule_names), "invalid")
        .when(breaks(*foreign_key_names), "orphan")
        .when(breaks(*map(rejected_parent, foreign_key_names)), "parent_rejected")
        .otherwise("duplicate")
    )


def run_clinic_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: str = "initial",
) -> DataFrame:
    """Load the clinic's four tables in dependency order, and list the rejected rows with their reasons."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_clinic(
        warehouse,
        {source: extracts[source] for source in TARGETS},
        extracts["catalogo"],
        load,
    )
    return list_rejections(warehouse)
