"""Listings published as named tables, views and aliases for other teams to query."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.dates import days_between
from cuadra.listings import cards, clinic, people
from cuadra.policy import get_run_date
from cuadra.schema.fields import date_field, integer, text
from cuadra.schema.tables import TableSpec
from cuadra.sources.extracts import Extracts, read_extract
from cuadra.sources.views import create_extract_alias, publish_view, column_to_sql
from cuadra.sources.warehouse import Warehouse

CLOSURE_REVIEW = TableSpec(
    "revision_cierres",
    [
        date_field("listed_on"),
        integer("nro_tarjeta"),
        integer("numrun"),
        text("decision"),
    ],
)
COLLECTION_LIST = TableSpec(
    "cobranza",
    [integer("numrun"), integer("saldo"), integer("credito"), text("collector")],
)


def run_published_properties(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the properties table, register it in the Spark catalog, and read it back by its qualified name."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace("propiedad", read_extract(spark, data_dir, "propiedad"))
    return spark.table(warehouse.register("propiedad"))


def run_workload_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the doctor workload to a table whose schema comes from the query, and read it back."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace("carga_medicos", clinic.run_doctor_workload(spark, data_dir))
    return warehouse.read("carga_medicos")


def run_closure_review(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Append unused cards to the closure review table with a null decision. Idempotent per `as_of` date."""
    as_of = as_of or get_run_date()
    warehouse = Warehouse(spark, warehouse_dir)
    unused_df = cards.run_unused_cards(spark, data_dir).select(
        "nro_tarjeta", "numrun", F.lit(as_of).alias("listed_on")
    )
    warehouse.create(CLOSURE_REVIEW)
    warehouse.claim_load(CLOSURE_REVIEW.name, as_of.isoformat(), unused_df)
    warehouse.append(CLOSURE_REVIEW.name, unused_df, as_of.isoformat())
    return warehouse.read(CLOSURE_REVIEW.name)


def run_collection_list(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Truncate and reload the debt collection table with the overdrawn clients, preserving its schema."""
    warehouse = Warehouse(spark, warehouse_dir)
    overdrawn_df = people.run_overdrawn_clients(
        spark, data_dir, as_of or get_run_date()
    )
    warehouse.create(COLLECTION_LIST)
    warehouse.refresh(
        COLLECTION_LIST.name, overdrawn_df.select("numrun", "credito", "saldo")
    )
    return warehouse.read(COLLECTION_LIST.name)


def run_vacancy_view(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Create or replace the vacant properties view and return it sorted by days vacant, descending."""
    days_sql = column_to_sql(
        days_between("fecter_arriendo", F.lit(as_of or get_run_date()))
    )

    def build_vacancy_query(table_name: str) -> str:
        return f"SELECT nro_propiedad, CAST({days_sql} AS decimal(12,2)) AS vacant_days FROM {table_name} WHERE {days_sql} > 0"

    view_df = publish_view(
        Extracts(spark, data_dir),
        "vw_propiedades_vacantes",
        build_vacancy_query,
        "propiedad",
    )
    return view_df.orderBy(F.desc("vacant_days"), "nro_propiedad")


def run_service_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a SQL alias for the workshop's service lines and query it for totals per service."""
    alias = create_extract_alias(Extracts(spark, data_dir), "detalle_servicio")
    return spark.sql(f"""
        SELECT cod_servicio, count(*) AS line_count, sum(cantidad) AS quantity
        FROM {alias}
        GROUP BY cod_servicio
    """)
