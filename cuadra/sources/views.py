"""Catalog aliases for extracts and warehouse tables, and SQL helpers for defining views over them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cuadra.sources.catalog import (
    catalog_lock,
    define_view,
    register_path_view,
    quote_identifier,
)
from cuadra.sources.extracts import SCHEMAS, Extracts
from cuadra.sources.folders import FileSystem
from cuadra.sources.warehouse import Warehouse

# Maps each table to the alias used in view definitions.
ALIASES = {
    "bono_consulta": "syn_bc",
    "catalogo": "syn_codigos",
    "cuota": "syn_cuotas",
    "detalle_servicio": "syn_servicios",
    "empleado": "syn_empleados",
    "persona": "syn_personas",
    "propiedad": "syn_propiedades",
    "tarjeta": "syn_tarjetas",
    "transaccion": "syn_compras",
}


def column_to_sql(column: Column) -> str:
    """Render a column expression as SQL, so that views can share formatting and arithmetic with DataFrame code."""
    return SparkSession.active()._jsparkSession.expression(column._jc).sql()


def build_select_list(**columns: Column) -> str:
    """Render named column expressions as a SQL `SELECT` list."""
    return ", ".join(
        f"{column_to_sql(column)} AS {quote_identifier(name)}"
        for name, column in columns.items()
    )


def create_extract_alias(
    extracts: Extracts, table: str, database: str | None = None
) -> str:
    """Create an extract's alias in `database` (default: the current database) and return its qualified name."""
    spark, path = extracts.spark, extracts.path(table)
    database = database or spark.catalog.currentDatabase()
    schema = StructType.fromDDL(SCHEMAS[table])
    return register_path_view(
        spark, database, ALIASES[table], FileSystem(spark, path).absolute(path), schema
    )


def create_table_alias(warehouse: Warehouse, alias: str, table: str) -> str:
    """Create an alias that reflects all changes to a warehouse table and return its qualified name."""
    return define_view(
        warehouse.spark,
        warehouse.database(),
        alias,
        f"SELECT * FROM {warehouse.register(table)}",
    )


def publish_view(
    extracts: Extracts, name: str, build_query: Callable[..., str], *tables: str
) -> DataFrame:
    """Create aliases for `tables` and define `build_query(*aliases)` as a view in the current database.

    The view is visible to all sessions that share the catalog. Returns a DataFrame that reads it by name.
    """
    spark = extracts.spark
    database = extracts.spark.catalog.currentDatabase()
    with catalog_lock:
        aliases = [create_extract_alias(extracts, table, database) for table in tables]
        return spark.table(define_view(spark, database, name, build_query(*aliases)))
