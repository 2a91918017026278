"""Run the clinic's year-end close, and update yearly totals for late-arriving vouchers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.dates import in_years
from cuadra.functions.numbers import sum_or_zero
from cuadra.operators.joins import union_by_name
from cuadra.operators.merging import append_deduplicated, merge_aggregates
from cuadra.plans.periods import compute_control_total, split_into_yearly_loads
from cuadra.policy import get_run_date
from cuadra.reports.clinic import (
    get_billing_doctors,
    rebuild_doctor_revenue,
    refresh_patient_usage,
    unpaid_by_specialty,
)
from cuadra.schema.fields import date_field, integer, small_integer
from cuadra.schema.tables import TableSpec
from cuadra.session import run_concurrently
from cuadra.sources.extracts import Extracts, read_extract
from cuadra.sources.warehouse import Warehouse

LOSSES_TABLE = "perdidas_por_especialidad"
COUNTED_VOUCHERS_TABLE = "counted_vouchers"
REVENUE_HISTORY = TableSpec(
    "doctor_revenue_by_year",
    [
        small_integer("visit_year"),
        integer("rut_med"),
        integer("revenue"),
        integer("previous_revenue"),
    ],
    partition_by="visit_year",
)
PATIENT_TOTALS = TableSpec(
    "patient_totals",
    [
        integer("pac_run"),
        small_integer("visit_year"),
        integer("vouchers"),
        integer("amount"),
        date_field("last_visit"),
    ],
    partition_by="visit_year",
)


def store_losses(extracts: Extracts, warehouse: Warehouse, as_of: date) -> DataFrame:
    """Overwrite the table of losses per specialty, and return its stored contents."""
    losses_df = unpaid_by_specialty(
        extracts["bono_consulta"], extracts["pago"], extracts["catalogo"], as_of
    )
    warehouse.replace(LOSSES_TABLE, losses_df)
    return warehouse.read(LOSSES_TABLE)


def compute_yearly_revenue(vouchers_df: DataFrame, staff_df: DataFrame) -> DataFrame:
    """Aggregate revenue by billing doctor and year."""
    return (
        vouchers_df.dropna(subset=["fecha_bono"])
        .groupBy(F.year("fecha_bono").alias("visit_year"), "rut_med")
        .agg(sum_or_zero("costo").alias("revenue"))
        .join(get_billing_doctors(staff_df), "rut_med", "left_semi")
    )


def restate_revenue(
    warehouse: Warehouse,
    vouchers_df: DataFrame,
    new_vouchers_df: DataFrame,
    staff_df: DataFrame,
) -> None:
    """Recompute only the year partitions affected by `new_vouchers_df`.

    `vouchers_df` must contain all vouchers, including the new ones. `previous_revenue` keeps the
    originally stored value, so restating is idempotent.
    """
    table = REVENUE_HISTORY.name
    if years := sorted(
        compute_yearly_revenue(new_vouchers_df, staff_df)
        .agg(F.collect_set("visit_year"))
        .first()[0]
    ):
        in_affected_year = in_years("fecha_bono", years[0], years[-1]) & F.year(
            "fecha_bono"
        ).isin(years)
        original_df = warehouse.read(table, partitions=years).drop("revenue")
        restated_df = compute_yearly_revenue(
            vouchers_df.filter(in_affected_year), staff_df
        )
        warehouse.replace_partitions(
            table,
            restated_df.join(original_df, ["visit_year", "rut_med"], "left"),
            years,
        )


def merge_patient_totals(
    warehouse: Warehouse, vouchers_df: DataFrame, load: str
) -> None:
    """Merge one load of vouchers into the stored yearly totals, without reading earlier loads.

    All duplicates of a voucher must be in the same load, as they are when loading by `fecha_carga`.
    """
    visits_df = vouchers_df.select("id_bono", "pac_run", "fecha_bono", "costo").dropna(
        subset=["pac_run", "fecha_bono"]
    )
    updates_df = visits_df.distinct().selectExpr(
        "pac_run",
        "year(fecha_bono) AS visit_year",
        "1L AS vouchers",
        "costo AS amount",
        "fecha_bono AS last_visit",
    )
    aggregations = {
        "vouchers": F.sum("vouchers"),
        "amount": sum_or_zero("amount"),
        "last_visit": F.max("last_visit"),
    }
    warehouse.create(PATIENT_TOTALS)
    merge_aggregates(
        warehouse,
        PATIENT_TOTALS.name,
        updates_df,
        ["pac_run", "visit_year"],
        load,
        **aggregations,
    )


def run_year_close(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write the revenue, loss and budget tables, and return control totals for the stored data."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    steps = (rebuild_doctor_revenue, store_losses, refresh_patient_usage)
    revenue_df, losses_df, usage_df = run_concurrently(
        spark, lambda step: step(extracts, warehouse, as_of or get_run_date()), steps
    )
    return union_by_name(
        [
            compute_control_total("revenue", revenue_df, "total"),
            compute_control_total("losses", losses_df, "loss"),
            compute_control_total("usage", usage_df, "monto_total_bonos"),
        ]
    )


def run_revenue_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write doctor revenue as of the last close, then restate the years affected by vouchers that arrived later."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    vouchers_df = extracts["bono_consulta"]
    staff_df = extracts["empleado"]
    closed_df, new_vouchers_df = split_into_yearly_loads(
        vouchers_df, as_of or get_run_date(), 2
    )
    warehouse.create(
        REVENUE_HISTORY,
        compute_yearly_revenue(closed_df, staff_df).withColumn(
            "previous_revenue", F.col("revenue")
        ),
    )
    restate_revenue(warehouse, vouchers_df, new_vouchers_df, staff_df)
    restatement_status = (
        F.when(F.isnull("previous_revenue"), "new")
        .when(F.col("revenue") != F.col("previous_revenue"), "changed")
        .otherwise("same")
    )
    return warehouse.read(REVENUE_HISTORY.name).withColumn(
        "restatement", restatement_status
    )


def run_patient_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: int | None = None,
) -> DataFrame:
    """Merge unprocessed vouchers into the totals per patient and year."""
    warehouse = Warehouse(spark, warehouse_dir)
    vouchers_df = read_extract(spark, data_dir, "bono_consulta")
    load_names = [
        f"load-{n}"
        for n in range(
            warehouse.number_load(COUNTED_VOUCHERS_TABLE, vouchers_df, load) + 1
        )
    ]
    append_deduplicated(
        warehouse, COUNTED_VOUCHERS_TABLE, vouchers_df, "id_bono", load_names[-1]
    )
    # An earlier run may have failed after staging its vouchers but before merging them.
    for load_name in load_names:
        if warehouse.has_load(
            COUNTED_VOUCHERS_TABLE, load_name
        ) and not warehouse.has_load(PATIENT_TOTALS.name, load_name):
            merge_patient_totals(
                warehouse, warehouse.read(COUNTED_VOUCHERS_TABLE, load_name), load_name
            )
    return warehouse.read(PATIENT_TOTALS.name)
