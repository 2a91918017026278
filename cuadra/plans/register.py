"""Person register jobs: delimited file ingestion and export, address search, and schema evolution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadra.functions.columns import ascending, desc_nulls_first, is_true
from cuadra.functions.numbers import widen_to_decimal
from cuadra.functions.text import empty_as_null
from cuadra.operators.checks import nullify_empty_strings
from cuadra.operators.evolution import add_column
from cuadra.operators.layout import estimate_partition_count, store_clustered
from cuadra.operators.loading import load_batch
from cuadra.operators.ordering import number_rows
from cuadra.operators.validation import Batch, flag_invalid_rows
from cuadra.schema.fields import date_field, integer, text, verbatim_text
from cuadra.schema.tables import TableSpec
from cuadra.sources.delimited import (
    CORRUPT_RECORD_COLUMN,
    read_delimited,
    write_delimited,
)
from cuadra.sources.extracts import SCHEMAS, Extracts, read_extract
from cuadra.sources.folders import make_scratch_path
from cuadra.sources.warehouse import Warehouse

REGISTER_TABLE = "persona"
RAW_REGISTER_TABLE = "persona_texto"
PEOPLE_BY_ADDRESS = "persona_por_direccion"

# The patient list had two columns before the schema change date. Existing patients are backfilled as active.
INITIAL_PATIENT_LIST = TableSpec(
    "lista_pacientes", [integer("numrun"), verbatim_text("appaterno")]
)
SCHEMA_CHANGE_DATE = date(2020, 1, 1)
ACTIVE_STATUS = "A"

# Header label for each column in the exported register.
COLUMN_HEADERS = {
    "line_no": "N° Línea",
    "numrun": "RUN",
    "dvrun": "Dígito Verificador",
    "pnombre": "Primer Nombre",
    "snombre": "Segundo Nombre",
    "appaterno": "Apellido Paterno",
    "apmaterno": "Apellido Materno",
    "fecha_nacimiento": "Fecha de Nacimiento",
    "fecha_inscripcion": "Fecha de Inscripción",
    "direccion": "Dirección",
    "cod_comuna": "Código de Comuna",
    "telefono": "Teléfono",
    "email": "Correo Electrónico",
    "cod_ocupacion": "Código de Ocupación",
    "cod_tipo_cliente": "Tipo de Cliente",
    "sal_id": "Plan de Salud",
    "estado": "Estado",
    "credito": "Crédito",
    "saldo": "Saldo",
}


def ingest_register_files(warehouse: Warehouse, input_dir: str, load_id: str) -> None:
    """Load the register from delimited files and cast it to the declared schema.

    Files with mismatched headers are rejected entirely. Invalid records are quarantined as raw text.
    """
    spec = TableSpec(REGISTER_TABLE, StructType.fromDDL(SCHEMAS[REGISTER_TABLE]).fields)
    warehouse.create(spec)
    raw_df = read_delimited(warehouse.spark, input_dir, spec.columns)
    warehouse.claim_load(RAW_REGISTER_TABLE, load_id, raw_df)
    # Stage the raw text first to avoid reparsing the files and to give each record a stable ID.
    numbered_df = raw_df.withColumn("record_no", F.monotonically_increasing_id())
    warehouse.create(TableSpec.like(RAW_REGISTER_TABLE, numbered_df))
    warehouse.append(RAW_REGISTER_TABLE, numbered_df, load_id)
    flagged_df = flag_invalid_rows(
        warehouse.read(RAW_REGISTER_TABLE, load_id),
        CORRUPT_RECORD_COLUMN,
        F.isnotnull(CORRUPT_RECORD_COLUMN),
    )
    load_batch(warehouse, spec.name, Batch(flagged_df, "record_no"), load_id)


def export_register(people: DataFrame, output_dir: str) -> DataFrame:
    """Write the register to delimited files with line numbers and return the exported rows.

    Rows are sorted by district, unused credit (descending), surname and ID, with nulls treated as
    the highest value. Reading the files in filename order preserves the sort order.
    """
    unused_credit = widen_to_decimal("credito") - F.col("saldo")
    sort_keys = [
        ascending("cod_comuna"),
        desc_nulls_first(unused_credit),
        ascending("appaterno"),
        "numrun",
    ]
    numbered_df = number_rows(
        nullify_empty_strings(people, people.columns), sort_keys, "line_no"
    ).select(*COLUMN_HEADERS)
    write_delimited(numbered_df, output_dir, COLUMN_HEADERS)
    return numbered_df


def run_register_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the register to a new directory as delimited files with headers and return each person's line number."""
    output_dir = export_dir or make_scratch_path(spark, "register")
    exported_df = export_register(read_extract(spark, data_dir, "persona"), output_dir)
    return exported_df.select("line_no", "numrun", "cod_comuna", "appaterno")


def run_address_search(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    prefix: str = "A",
) -> DataFrame:
    """Write a copy of the register clustered by uppercased address and return the rows matching `prefix`."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    keyed_df = extracts["persona"].withColumn(
        "search_key", F.upper(empty_as_null("direccion"))
    )
    store_clustered(
        warehouse,
        PEOPLE_BY_ADDRESS,
        keyed_df,
        "search_key",
        estimate_partition_count(spark, extracts.path("persona")),
    )
    matched_df = warehouse.read(PEOPLE_BY_ADDRESS).filter(
        F.col("search_key").startswith(prefix.upper())
    )
    return matched_df.select("numrun", "direccion", "search_key")


def run_patient_list_widening(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add birth date and required status columns to the populated patient list, then load the newer patients."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = INITIAL_PATIENT_LIST.name
    people = read_extract(spark, data_dir, "persona")
    is_new_patient = is_true(F.col("fecha_inscripcion") >= SCHEMA_CHANGE_DATE)
    warehouse.create(
        INITIAL_PATIENT_LIST,
        people.filter(~is_new_patient).select(INITIAL_PATIENT_LIST.columns),
    )
    existing_columns = warehouse.spec(table).columns
    if "fecha_nacimiento" not in existing_columns:
        add_column(warehouse, table, date_field("fecha_nacimiento"))
    if "estado" not in existing_columns:
        add_column(warehouse, table, text("estado"), required=True, fill=ACTIVE_STATUS)
    new_patients_df = people.filter(is_new_patient).select(
        warehouse.spec(table).columns
    )
    load_batch(warehouse, table, Batch(new_patients_df, "numrun"), "newcomers")
    return warehouse.read(table)
