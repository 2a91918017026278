"""Publish the card analysis in a single job, and update it incrementally as purchases arrive."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import ascending
from cuadra.operators.joins import union_by_name
from cuadra.operators.keys import assign_next_ids
from cuadra.plans.card_tables import bucket_card_tables
from cuadra.plans.periods import compute_control_total
from cuadra.policy import get_run_date
from cuadra.reports.cards import (
    CARD_ANALYSIS,
    reprice_purchases,
    append_card_transactions,
)
from cuadra.reports.debtors import DEBTOR_VIEW, debtor_analysis
from cuadra.schema.fields import integer, small_integer
from cuadra.schema.tables import TableSpec
from cuadra.sources.catalog import define_view
from cuadra.sources.extracts import Extracts
from cuadra.sources.views import ALIASES, create_extract_alias
from cuadra.sources.warehouse import Warehouse

INCREMENTAL_ANALYSIS = TableSpec(
    "t_analisis_tarjetas_continuo",
    [
        integer("nro_transaccion"),
        integer("num_analisis"),
        small_integer("run_no"),
        integer("nro_tarjeta"),
        integer("monto_reajustado"),
    ],
)


def release_card_analysis(extracts: Extracts, warehouse: Warehouse, as_of: date) -> str:
    """Bucket and alias the sources, append the purchases once per date, and return the debtor view's name."""
    database = warehouse.database()
    create_view = partial(define_view, warehouse.spark, database)
    cards, instalments = bucket_card_tables(extracts, warehouse)
    people_view, catalog_view = (
        create_extract_alias(extracts, table, database)
        for table in ("persona", "catalogo")
    )
    instalment_views = [
        create_view(f"{ALIASES['cuota']}_{n}", query)
        for n, query in enumerate(instalments.part_queries, start=1)
    ]
    # Define the alias as a union of the parts so that a skewed card's rows don't all go to a single task.
    create_view(
        ALIASES["cuota"],
        " UNION ALL ".join(f"SELECT * FROM {view}" for view in instalment_views),
    )
    cards_view = create_view(ALIASES["tarjeta"], " UNION ALL ".join(cards.part_queries))
    append_card_transactions(extracts, warehouse, f"release-{as_of}")
    return create_view(
        DEBTOR_VIEW,
        debtor_analysis(people_view, cards_view, instalment_views, catalog_view, as_of),
    )


def append_new_purchases(
    warehouse: Warehouse,
    purchases_df: DataFrame,
    catalog_df: DataFrame,
    run_number: int,
) -> None:
    """Reprice and append the purchases that aren't stored yet, continuing the existing ID sequence."""
    table = INCREMENTAL_ANALYSIS.name
    load = f"run-{run_number}"
    warehouse.create(INCREMENTAL_ANALYSIS)
    if warehouse.has_load(table, load):
        return
    stored_df = warehouse.read(table)
    sort_columns = ["nro_tarjeta", "monto_total_transaccion", "nro_transaccion"]
    repriced_df = reprice_purchases(purchases_df, catalog_df).select(
        *sort_columns, "monto_reajustado"
    )
    new_df = repriced_df.dropDuplicates(["nro_transaccion"]).join(
        stored_df, "nro_transaccion", "left_anti"
    )
    numbered_df = assign_next_ids(
        new_df,
        stored_df,
        "num_analisis",
        [ascending(column) for column in sort_columns],
    )
    warehouse.append(
        table,
        numbered_df.withColumn("run_no", F.lit(run_number)).select(
            INCREMENTAL_ANALYSIS.columns
        ),
        load,
    )


def run_card_analysis_release(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish the debtor view and the purchase analysis, then read them back by name and return control totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    debtor_view = release_card_analysis(
        Extracts(spark, data_dir), warehouse, as_of or get_run_date()
    )
    return union_by_name(
        [
            compute_control_total("debtors", spark.table(debtor_view), "mean_value"),
            compute_control_total(
                "transactions", warehouse.read(CARD_ANALYSIS.name), "monto_reajustado"
            ),
        ]
    )


def run_card_analysis_increment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: int | None = None,
) -> DataFrame:
    """Append unprocessed purchases as the next run, and return the full analysis table."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    purchases_df = extracts["transaccion"]
    run_number = warehouse.number_load(INCREMENTAL_ANALYSIS.name, purchases_df, load)
    append_new_purchases(warehouse, purchases_df, extracts["catalogo"], run_number)
    return warehouse.read(INCREMENTAL_ANALYSIS.name)
