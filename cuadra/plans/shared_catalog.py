"""Maintain shared tables, their aliases and report views for readers in other Spark sessions."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cuadra.policy import get_run_date
from cuadra.reports import clinic, debtors
from cuadra.schema.tables import TableSpec
from cuadra.session import run_concurrently
from cuadra.sources.catalog import define_view
from cuadra.sources.extracts import Extracts
from cuadra.sources.literals import create_literal_df
from cuadra.sources.views import ALIASES, create_table_alias
from cuadra.sources.warehouse import Warehouse

SHARED_TABLES = ("persona", "empleado", "tarjeta", "cuota", "bono_consulta", "catalogo")
BUDGET_ALIAS = "syn_cbpa"


def append_deliveries(
    warehouse: Warehouse, batches: Mapping[str, DataFrame], load_id: str, as_of: date
) -> None:
    """Append batches, keyed by table name, to the shared tables, then refresh the budget table from them."""

    def append_batch(table: str) -> None:
        warehouse.create(TableSpec.like(table, batches[table]))
        warehouse.append(table, batches[table], load_id, claim=True)

    run_concurrently(warehouse.spark, append_batch, batches)
    budget_df = clinic.patient_usage(
        *map(warehouse.read, ("persona", "bono_consulta", "catalogo")), as_of
    )
    warehouse.create(clinic.PATIENT_USAGE)
    warehouse.refresh(clinic.PATIENT_USAGE.name, budget_df)


def publish_catalog(warehouse: Warehouse, as_of: date) -> dict[str, str]:
    """Create the table aliases, define the three report views over them, and return all qualified names."""
    alias_names = {table: ALIASES[table] for table in SHARED_TABLES} | {
        clinic.PATIENT_USAGE.name: BUDGET_ALIAS
    }
    qualified_aliases = {
        table: create_table_alias(warehouse, alias, table)
        for table, alias in alias_names.items()
    }
    queries = {
        clinic.AFTER_HOURS_VIEW: clinic.after_hours_costs(
            *map(qualified_aliases.get, clinic.AFTER_HOURS_SOURCES), as_of
        ),
        clinic.DOCTOR_RAISE_VIEW: clinic.doctor_raise(
            *map(qualified_aliases.get, clinic.DOCTOR_RAISE_SOURCES)
        ),
        debtors.DEBTOR_VIEW: debtors.debtor_analysis(
            *map(qualified_aliases.get, debtors.DEBTOR_SOURCES), as_of
        ),
    }
    views = {
        name: define_view(warehouse.spark, warehouse.database(), name, query)
        for name, query in queries.items()
    }
    return {
        alias_names[table]: alias for table, alias in qualified_aliases.items()
    } | views


def run_catalog_release(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Append the daily batch of six extracts, publish the aliases and views, and return their qualified names."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    as_of = as_of or get_run_date()
    append_deliveries(
        warehouse,
        {table: extracts[table] for table in SHARED_TABLES},
        as_of.isoformat(),
        as_of,
    )
    return create_literal_df(
        spark,
        list(publish_catalog(warehouse, as_of).items()),
        ["object_name", "qualified_name"],
    )
