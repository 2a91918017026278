"""Table definitions, schema migrations and loading for the fourteen-table prescription model.

Keys of tables that grow with the clinic have no digit limit. Districts and specialties get
surrogate keys and retain `codigo`, the natural key that the feeds use to reference them.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from cuadra.functions.bands import decoded
from cuadra.functions.text import ascii_upper
from cuadra.operators.evolution import add_column, add_rule, drop_columns, drop_rule
from cuadra.operators.joins import union_by_name
from cuadra.operators.loading import load_batches, quarantine_table_name
from cuadra.operators.validation import Batch
from cuadra.policy import (
    CHECK_DIGITS,
    MAXIMUM_PRICE,
    MINIMUM_PRICE,
    PAYMENT_METHODS,
    PAYMENT_METHOD_CODES,
)
from cuadra.schema.fields import amount, date_field, fixed_text, integer, text
from cuadra.schema.rules import (
    ForeignKey,
    InRange,
    OneOf,
    PrimaryKey,
    Required,
    Rule,
    Unique,
)
from cuadra.schema.tables import IdentityColumn, TableSpec
from cuadra.sources.extracts import Extracts, get_catalog_entries
from cuadra.sources.warehouse import Warehouse

# Codes for prescription types (simple, retained, cheque) and medicine types (generic, branded).
PRESCRIPTION_TYPES = (1, 2, 3)
MEDICINE_TYPES = (1, 2)

FIRST_DISTRICT_KEY = 1101

_ADDRESS_PATTERN = r"(?s)^(.*?) ([0-9]+)"


def _build_table_spec(
    name: str,
    key: list[StructField],
    required: list[StructField] | None = None,
    optional: list[StructField] | None = None,
    rules: list[Rule] | None = None,
    generated_from: int | None = None,
) -> TableSpec:
    required_rules = (
        [Required("required", [field.name for field in required])] if required else []
    )
    return TableSpec(
        name,
        [*key, *(required or []), *(optional or [])],
        [
            PrimaryKey("key", [field.name for field in key]),
            *required_rules,
            *(rules or []),
        ],
        (
            None
            if generated_from is None
            else IdentityColumn(key[0].name, generated_from, always=True)
        ),
    )


def _build_foreign_keys(**columns_by_parent: str) -> list[Rule]:
    """Build foreign key rules for columns that have the same name in the parent table."""
    return [
        ForeignKey(parent, column, parent, column)
        for parent, column in columns_by_parent.items()
    ]


LOOKUP_TABLES = (
    _build_table_spec("region", [integer("id_region", 2)], [text("nombre", 50)]),
    _build_table_spec("banco", [integer("id_banco", 3)], [text("nombre", 50)]),
    _build_table_spec(
        "diagnostico", [integer("id_diagnostico", 4)], [text("nombre", 100)]
    ),
    _build_table_spec(
        "especialidad",
        [integer("id_especialidad")],
        [integer("codigo"), text("nombre", 50)],
        rules=[Unique("code", "codigo")],
        generated_from=1,
    ),
    _build_table_spec(
        "tipo_receta",
        [integer("id_tipo_receta", 3)],
        [text("descripcion", 30)],
        rules=[OneOf("type", "id_tipo_receta", PRESCRIPTION_TYPES)],
    ),
    _build_table_spec(
        "ciudad",
        [integer("id_ciudad")],
        [text("nombre", 50), integer("id_region", 2)],
        rules=_build_foreign_keys(region="id_region"),
        generated_from=1,
    ),
    _build_table_spec(
        "comuna",
        [integer("id_comuna")],
        [integer("codigo"), text("nombre", 50), integer("id_region", 2)],
        rules=[Unique("code", "codigo"), *_build_foreign_keys(region="id_region")],
        generated_from=FIRST_DISTRICT_KEY,
    ),
)
RECORD_TABLES = (
    _build_table_spec(
        "digitador",
        key=[integer("rut_digitador")],
        required=[
            fixed_text("dv_digitador", 1),
            text("pnombre", 30),
            text("papellido", 30),
        ],
        optional=[integer("telefono", 11)],
        rules=[OneOf("check_digit", "dv_digitador", CHECK_DIGITS)],
    ),
    _build_table_spec(
        "medicamento",
        key=[integer("id_medicamento")],
        required=[text("nombre", 100), integer("stock", 6), integer("id_tipo_med", 1)],
        optional=[text("dosis_recomendada", 100)],
        rules=[OneOf("type", "id_tipo_med", MEDICINE_TYPES)],
    ),
    _build_table_spec(
        "paciente",
        key=[integer("rut_pac")],
        required=[
            fixed_text("dv_pac", 1),
            text("pnombre", 30),
            text("ap_paterno", 30),
            integer("id_comuna"),
        ],
        optional=[
            text("snombre", 30),
            text("ap_materno", 30),
            text("calle", 50),
            integer("numero", 5),
        ],
        rules=[
            OneOf("check_digit", "dv_pac", CHECK_DIGITS),
            *_build_foreign_keys(comuna="id_comuna"),
        ],
    ),
    _build_table_spec(
        "medico",
        key=[integer("rut_med")],
        required=[
            fixed_text("dv_med", 1),
            text("pnombre", 30),
            text("ap_paterno", 30),
            integer("telefono", 11),
            integer("id_especialidad"),
        ],
        rules=[
            OneOf("check_digit", "dv_med", CHECK_DIGITS),
            Unique("phone", "telefono"),
            *_build_foreign_keys(especialidad="id_especialidad"),
        ],
    ),
    _build_table_spec(
        "receta",
        key=[integer("id_receta")],
        required=[
            date_field("fecha_emision"),
            integer("rut_pac"),
            integer("rut_med"),
            integer("rut_digitador"),
            integer("id_diagnostico", 4),
            integer("id_tipo_receta", 3),
        ],
        optional=[date_field("fecha_vencimiento"), text("observaciones", 500)],
        rules=_build_foreign_keys(
            paciente="rut_pac",
            medico="rut_med",
            digitador="rut_digitador",
            diagnostico="id_diagnostico",
            tipo_receta="id_tipo_receta",
        ),
    ),
    _build_table_spec(
        "dosis",
        key=[integer("id_receta"), integer("id_medicamento")],
        optional=[text("descripcion", 200)],
        rules=_build_foreign_keys(receta="id_receta", medicamento="id_medicamento"),
    ),
    _build_table_spec(
        "pago",
        key=[integer("id_pago")],
        required=[integer("id_receta"), date_field("fecha_pago"), amount("monto")],
        optional=[text("metodo_pago", 20), integer("id_banco", 3)],
        rules=_build_foreign_keys(receta="id_receta", banco="id_banco"),
    ),
)
TABLES = (*LOOKUP_TABLES, *RECORD_TABLES)

# Schema migrations applied to the initial table definitions, oldest first.
MIGRATIONS = (
    partial(drop_columns, table="dosis", columns=["descripcion"]),
    partial(
        add_column,
        table="dosis",
        field=integer("unidades_medicamento", 4),
        required=True,
    ),
    partial(
        add_column, table="dosis", field=text("frecuencia_dosis", 25), required=True
    ),
    partial(
        add_column, table="dosis", field=integer("dias_tratamiento", 3), required=True
    ),
    partial(add_rule, table="pago", rule=InRange("amount", "monto", above=0)),
    partial(add_column, table="medicamento", field=amount("precio_unitario")),
    partial(
        add_rule,
        table="medicamento",
        rule=InRange(
            "price", "precio_unitario", at_least=MINIMUM_PRICE, at_most=MAXIMUM_PRICE
        ),
    ),
    partial(
        add_rule, table="pago", rule=OneOf("method", "metodo_pago", PAYMENT_METHODS)
    ),
    partial(drop_rule, table="pago", rule_name="method"),
    partial(drop_columns, table="pago", columns=["metodo_pago"]),
    partial(
        add_column, table="pago", field=integer("id_metodo_pago", 1), required=True
    ),
    partial(
        add_rule,
        table="pago",
        rule=OneOf("method", "id_metodo_pago", PAYMENT_METHOD_CODES.values()),
    ),
    partial(add_column, table="paciente", field=date_field("fecha_nacimiento")),
)

# Feeds that reference a parent by natural key, mapped to (feed column, parent table, surrogate key).
_PARENT_CODE_LOOKUPS = {
    "paciente": ("cod_comuna", "comuna", "id_comuna"),
    "medico": ("cod_especialidad", "especialidad", "id_especialidad"),
}


def create_model(warehouse: Warehouse) -> None:
    """Drop any existing model and quarantine tables, create empty model tables and apply all migrations."""
    warehouse.drop(
        *(
            name
            for spec in TABLES
            for name in (spec.name, quarantine_table_name(spec.name))
        )
    )
    for spec in TABLES:
        warehouse.create(spec)
    for migration in MIGRATIONS:
        migration(warehouse)


def load_model(warehouse: Warehouse, feeds: Mapping[str, Batch], load_id: str) -> None:
    """Load feeds keyed by table name, resolving `cod_comuna` and `cod_especialidad` to surrogate keys."""
    lookup_tables = {spec.name for spec in LOOKUP_TABLES}
    load_batches(
        warehouse,
        {table: feed for table, feed in feeds.items() if table in lookup_tables},
        load_id,
    )
    record_feeds = {
        table: feed for table, feed in feeds.items() if table not in lookup_tables
    }
    for table in record_feeds.keys() & _PARENT_CODE_LOOKUPS.keys():
        natural_key, parent_table, surrogate_key = _PARENT_CODE_LOOKUPS[table]
        key_lookup = warehouse.read(parent_table).select(
            F.col("codigo").alias(natural_key), surrogate_key
        )
        record_feeds[table] = Batch(
            record_feeds[table].rows.join(key_lookup, natural_key, "left"),
            record_feeds[table].line,
        )
    load_batches(warehouse, record_feeds, load_id)


def summarize_model(warehouse: Warehouse) -> DataFrame:
    """Return the number of columns, rules, stored rows and quarantined rows for each table."""
    count_dfs = []
    for spec in (warehouse.spec(spec.name) for spec in TABLES):
        metadata_columns = (
            F.lit(spec.name),
            F.lit(len(spec.columns)),
            F.lit(len(spec.rules)),
        )
        for table, count_column in (
            (spec.name, "stored_rows"),
            (quarantine_table_name(spec.name), "quarantined_rows"),
        ):
            if warehouse.exists(table):
                count_df = warehouse.read(table).agg(*metadata_columns, F.count("*"))
                count_dfs.append(
                    count_df.toDF(
                        "table_name", "column_count", "rule_count", count_column
                    )
                )
    return (
        union_by_name(count_dfs)
        .fillna(0)
        .groupBy("table_name", "column_count", "rule_count")
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.sum("quarantined_rows").alias("quarantined_rows"),
        )
    )


def build_model(warehouse: Warehouse, feeds: Mapping[str, Batch]) -> DataFrame:
    """Recreate the model, load the feeds, and return the model summary."""
    create_model(warehouse)
    load_model(warehouse, feeds, "initial")
    return summarize_model(warehouse)


def build_patient_feed(people: DataFrame) -> Batch:
    """Build the patient feed from the person register, splitting each address into street and number."""
    column_renames = {
        "numrun": "rut_pac",
        "dvrun": "dv_pac",
        "appaterno": "ap_paterno",
        "apmaterno": "ap_materno",
    }
    street, street_number = (
        F.regexp_extract("direccion", _ADDRESS_PATTERN, group) for group in (1, 2)
    )
    return Batch(
        people.withColumnsRenamed(column_renames).withColumns(
            {"calle": street, "numero": street_number}
        ),
        "rut_pac",
    )


def build_pharmacy_feeds(extracts: Extracts) -> dict[str, Batch]:
    """Build a feed for each of the fourteen tables from the pharmacy extracts and the person register."""

    def build_lookup_feed(list_name: str, *columns: str) -> Batch:
        return Batch(
            get_catalog_entries(extracts["catalogo_receta"], list_name).selectExpr(
                "nro_linea", *columns
            ),
            "nro_linea",
        )

    def build_record_feed(record_type: str, *columns: str) -> Batch:
        method_code = decoded(ascii_upper(F.trim("metodo_pago")), PAYMENT_METHOD_CODES)
        records = (
            extracts["carga_receta"]
            .filter(F.col("tipo") == record_type)
            .withColumn("id_metodo_pago", method_code)
        )
        return Batch(records.selectExpr("nro_linea", *columns), "nro_linea")

    doctor_columns = (
        "rut AS rut_med",
        "dv AS dv_med",
        "apellido AS ap_paterno",
        "id_especialidad AS cod_especialidad",
    )
    typist_columns = (
        "rut AS rut_digitador",
        "dv AS dv_digitador",
        "apellido AS papellido",
    )
    dose_columns = (
        "id_receta",
        "id_medicamento",
        "unidades_medicamento",
        "frecuencia_dosis",
        "dias_tratamiento",
    )
    payment_columns = (
        "id_pago",
        "id_receta",
        "fecha_pago",
        "monto",
        "metodo_pago",
        "id_metodo_pago",
        "id_banco",
    )
    return {
        "region": build_lookup_feed("region", "codigo AS id_region", "nombre"),
        "banco": build_lookup_feed("banco", "codigo AS id_banco", "nombre"),
        "diagnostico": build_lookup_feed(
            "diagnostico", "codigo AS id_diagnostico", "nombre"
        ),
        "especialidad": build_lookup_feed("especialidad", "codigo", "nombre"),
        "tipo_receta": build_lookup_feed(
            "tipo_receta", "codigo AS id_tipo_receta", "nombre AS descripcion"
        ),
        "ciudad": build_lookup_feed("ciudad", "nombre", "id_region"),
        "comuna": build_lookup_feed("comuna", "codigo", "nombre", "id_region"),
        "digitador": build_record_feed(
            "digitador", *typist_columns, "pnombre", "telefono"
        ),
        "medicamento": Batch(extracts["medicamento"], "id_medicamento"),
        "paciente": build_patient_feed(extracts["persona"]),
        "medico": build_record_feed("medico", *doctor_columns, "pnombre", "telefono"),
        "receta": Batch(extracts["receta"], "id_receta"),
        "dosis": build_record_feed("dosis", *dose_columns),
        "pago": build_record_feed("pago_receta", *payment_columns),
    }


def run_pharmacy_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the prescription model from the pharmacy extracts, and count each table's stored and quarantined rows."""
    return build_model(
        Warehouse(spark, warehouse_dir), build_pharmacy_feeds(Extracts(spark, data_dir))
    )
