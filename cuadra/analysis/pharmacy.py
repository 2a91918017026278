"""Pharmacy analyses: stock cover for prescription demand, and treatment episodes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.functions.numbers import zero_if_null, widen_to_decimal
from cuadra.operators.joins import lookup_join
from cuadra.operators.lineage import snapshot
from cuadra.operators.ordering import keep_first_per_key, with_running_total
from cuadra.policy import get_run_date
from cuadra.sources.extracts import Extracts

_DOSE_KEY = ["id_receta", "id_medicamento"]
_TREATMENT_KEY = ["rut_pac", "id_medicamento"]


def doses(feed: DataFrame, *value_cols: str) -> DataFrame:
    """Return `value_cols` from the first dose line in the pharmacy feed for each prescription and medicine."""
    dose_lines = (
        feed.filter(F.col("tipo") == "dosis")
        .select(*_DOSE_KEY, "nro_linea", *value_cols)
        .dropna(subset=_DOSE_KEY)
    )
    return keep_first_per_key(dose_lines, _DOSE_KEY)


def compute_stock_cover(
    medicines: DataFrame, prescriptions: DataFrame, feed: DataFrame, as_of: date
) -> DataFrame:
    """Allocate each medicine's stock to valid prescriptions, oldest first, and compute the cover and shortfall.

    Null or negative stock is treated as zero. The running total is range-partitioned, so a medicine
    that appears on most prescriptions is split across tasks.
    """
    is_unexpired = F.isnull("fecha_vencimiento") | (F.col("fecha_vencimiento") >= as_of)
    valid_prescriptions = prescriptions.filter(
        (F.col("fecha_emision") <= as_of) & is_unexpired
    ).select("id_receta", "fecha_emision")
    demand = (
        doses(feed, "unidades_medicamento")
        .filter("unidades_medicamento > 0")
        .join(valid_prescriptions, "id_receta")
    )
    order_cols = ["fecha_emision", "id_receta"]
    cumulative_demand = with_running_total(
        demand, ["id_medicamento"], order_cols, "unidades_medicamento", "needed"
    )
    stock_levels = medicines.select("id_medicamento", "stock")
    available = F.greatest("stock", F.lit(0))
    allocations = (
        lookup_join(cumulative_demand, stock_levels, "id_medicamento", "inner")
        .groupBy("id_medicamento")
        .agg(
            F.count("*").alias("prescriptions"),
            F.sum("unidades_medicamento").alias("units"),
            F.count_if(F.col("needed") <= available).alias("covered"),
            F.min_by(
                "id_receta", F.when(F.col("needed") > available, F.col("needed"))
            ).alias("first_uncovered"),
        )
    )
    stock_cover = stock_levels.join(allocations, "id_medicamento", "left").fillna(
        0, ["prescriptions", "units", "covered"]
    )
    return stock_cover.withColumn(
        "shortfall", F.greatest(F.col("units") - available, F.lit(0))
    )


def build_treatment_episodes(prescriptions: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent treatments into episodes per patient and medicine, and count overlapping days.

    This is a gaps-and-islands computation. Treatments are pre-aggregated by start date before the window
    is applied, so each window partition has at most one row per calendar day.
    """
    issued_prescriptions = prescriptions.select(
        "id_receta", "rut_pac", "rut_med", F.col("fecha_emision").alias("start")
    )
    treatments = (
        doses(feed, "dias_tratamiento")
        .filter("dias_tratamiento > 0")
        .join(issued_prescriptions, "id_receta")
    )
    doctor_totals = snapshot(
        treatments.dropna(subset=["rut_pac", "start"])
        .groupBy(*_TREATMENT_KEY, "start", "rut_med")
        .agg(
            F.max("dias_tratamiento").alias("longest"),
            F.sum(widen_to_decimal("dias_tratamiento")),
            F.count("*"),
        )
        .toDF(*_TREATMENT_KEY, "start", "rut_med", "longest", "days", "treatments")
    )
    start_day = F.unix_date("start")
    end_day_exclusive = F.max(widen_to_decimal("longest") + start_day)
    treatment_window = Window.partitionBy(*_TREATMENT_KEY).orderBy("start")
    prev_max_end_day = F.max("day_after").over(
        treatment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    episodes = (
        doctor_totals.groupBy(*_TREATMENT_KEY, "start")
        .agg(end_day_exclusive.alias("day_after"))
        .withColumn(
            "follows_gap", zero_if_null((start_day > prev_max_end_day).cast("int"))
        )
        .select(
            *_TREATMENT_KEY,
            "start",
            F.sum("follows_gap").over(treatment_window).alias("episode")
        )
    )
    covered_days = end_day_exclusive - F.min(start_day)
    return (
        lookup_join(doctor_totals, episodes, [*_TREATMENT_KEY, "start"], "inner")
        .groupBy(*_TREATMENT_KEY, "episode")
        .agg(
            F.min("start").alias("started"),
            covered_days.cast("bigint").alias("covered_days"),
            F.sum("treatments").alias("treatments"),
            F.count_distinct("rut_med").alias("doctors"),
            (F.sum("days") - covered_days).cast("bigint").alias("excess_days"),
        )
        .drop("episode")
    )


def run_stock_cover(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare each medicine's stock with its valid prescriptions, and find the first one it cannot cover."""
    extracts = Extracts(spark, data_dir)
    return compute_stock_cover(
        extracts["medicamento"],
        extracts["receta"],
        extracts["carga_receta"],
        as_of or get_run_date(),
    )


def run_treatment_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's prescriptions of a medicine into continuous treatment episodes."""
    extracts = Extracts(spark, data_dir)
    return build_treatment_episodes(extracts["receta"], extracts["carga_receta"])
