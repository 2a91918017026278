"""Rebuild the eight workshop tables from the raw extracts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.joins import union_by_name
from cuadra.operators.loading import load_batches, quarantine_table_name
from cuadra.operators.validation import Batch
from cuadra.plans.staff import STAFF
from cuadra.policy import CHECK_DIGITS, ORDER_KEY, ORDER_STATES
from cuadra.schema.fields import date_field, integer, text
from cuadra.schema.rules import ForeignKey, OneOf, PrimaryKey, Required, Unique
from cuadra.schema.tables import IdentityColumn, TableSpec
from cuadra.sources.extracts import Extracts, get_catalog_entries, get_row_id_column
from cuadra.sources.warehouse import Warehouse

# Countries and cities have no source extract; they are maintained manually with `insert_values`.
COUNTRIES = TableSpec(
    "pais",
    [integer("id_pais", 3), text("nom_pais", 30)],
    [PrimaryKey("key", "id_pais"), Required("required", "nom_pais")],
    IdentityColumn("id_pais", start=9, step=3),
)
CITIES = TableSpec(
    "ciudad",
    [integer("id_ciudad", 3), text("nom_ciudad", 30), integer("cod_pais", 3)],
    [
        PrimaryKey("key", "id_ciudad"),
        Required("required", ("nom_ciudad", "cod_pais")),
        ForeignKey("country", "cod_pais", COUNTRIES.name, "id_pais"),
    ],
    IdentityColumn("id_ciudad", start=165, step=5),
)
BRANCHES = TableSpec(
    "sucursal",
    [
        text("sigla"),
        text("nombre"),
        text("calle", 20),
        integer("num_calle", 4),
        integer("cod_ciudad", 3),
    ],
    [
        PrimaryKey("key", "sigla"),
        ForeignKey("city", "cod_ciudad", CITIES.name, "id_ciudad"),
    ],
)
# Extracts reference services by code. The cost is null until a price list provides it.
SERVICES = TableSpec(
    "servicio",
    [integer("codigo"), integer("id_servicio"), text("nombre"), integer("costo", 7)],
    [PrimaryKey("key", "codigo")],
    IdentityColumn("id_servicio", start=400, step=2),
)
CLIENTS = TableSpec(
    "cliente",
    [
        integer("numrun"),
        text("dvrun"),
        text("pnombre"),
        text("snombre"),
        text("appaterno"),
        text("apmaterno"),
        integer("telefono"),
        text("email"),
        integer("cod_tipo_cliente"),
    ],
    [
        PrimaryKey("key", "numrun"),
        Required("required", ("dvrun", "pnombre", "appaterno")),
        OneOf("check_digit", "dvrun", CHECK_DIGITS),
        Unique("email_unique", "email"),
    ],
)
ORDERS = TableSpec(
    "mantencion",
    [
        integer("nro_linea"),
        integer("num_mantencion"),
        text("cod_sucursal"),
        date_field("fecha_ingreso", lenient=True),
        date_field("fecha_salida", lenient=True),
        text("patente_auto"),
        integer("rut_mecanico"),
        text("estado"),
    ],
    [
        PrimaryKey("key", ORDER_KEY),
        Required("required", "rut_mecanico"),
        OneOf("order_state", "estado", ORDER_STATES),
        ForeignKey("branch", "cod_sucursal", BRANCHES.name, "sigla"),
        ForeignKey("mechanic", "rut_mecanico", STAFF.name, "rut"),
    ],
)
SERVICE_LINES = TableSpec(
    "detalle_servicio",
    [
        integer("nro_linea"),
        integer("mantencion_num"),
        integer("cod_servicio"),
        integer("descripcion_serv"),
        integer("cantidad"),
        text("cod_sucursal"),
    ],
    [
        PrimaryKey("key", ("mantencion_num", "cod_servicio")),
        ForeignKey("service", "cod_servicio", SERVICES.name, "codigo"),
        ForeignKey("order", ("mantencion_num", "cod_sucursal"), ORDERS.name, ORDER_KEY),
    ],
)

MODEL = (COUNTRIES, CITIES, BRANCHES, SERVICES, CLIENTS, STAFF, ORDERS, SERVICE_LINES)

# Target table for each extract and each code lookup.
TARGETS = {
    "persona": CLIENTS,
    "empleado": STAFF,
    "mantencion": ORDERS,
    "detalle_servicio": SERVICE_LINES,
}
LOOKUP_TARGETS = {"taller": BRANCHES, "servicio": SERVICES}


def create_workshop(warehouse: Warehouse) -> None:
    """Drop any existing workshop tables and their quarantine tables, then create empty workshop tables."""
    warehouse.drop(
        *(
            name
            for spec in MODEL
            for name in (spec.name, quarantine_table_name(spec.name))
        )
    )
    for spec in MODEL:
        warehouse.create(spec)


def rebuild_workshop(
    warehouse: Warehouse, sources: Mapping[str, DataFrame], catalog: DataFrame
) -> None:
    """Recreate the tables and load the four extracts, keyed by name, quarantining rows that violate a rule."""
    create_workshop(warehouse)
    lookup_batches = {
        spec.name: Batch(get_catalog_entries(catalog, name), "codigo")
        for name, spec in LOOKUP_TARGETS.items()
    }
    extract_batches = {
        spec.name: Batch(sources[source], get_row_id_column(source))
        for source, spec in TARGETS.items()
    }
    load_batches(warehouse, lookup_batches | extract_batches, "rebuild")


def run_workshop_rebuild(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the workshop tables and return whether each source row was accepted."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    rebuild_workshop(
        warehouse,
        {source: extracts[source] for source in TARGETS},
        extracts["catalogo"],
    )
    return union_by_name(
        warehouse.read(table)
        .select(F.lit(source), get_row_id_column(source), F.lit(table == spec.name))
        .toDF("source_table", "row_id", "accepted")
        for source, spec in TARGETS.items()
        for table in (spec.name, quarantine_table_name(spec.name))
    )
