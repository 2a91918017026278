"""Clinic analyses: voucher settlement, receivables ageing and patient activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.bands import Band, lookup_band
from cuadra.functions.dates import in_years
from cuadra.functions.numbers import sum_or_zero
from cuadra.functions.text import text_or_default
from cuadra.operators.joins import set_difference, union_by_name
from cuadra.operators.sketches import distinct_sketch
from cuadra.policy import NO_HEALTH_SYSTEM, NO_PHONE, get_run_date
from cuadra.reports.clinic import get_unpaid_vouchers
from cuadra.sources.extracts import Extracts, get_health_systems, read_extract
from cuadra.sources.warehouse import Warehouse

MONEY_TYPE = "decimal(24,2)"
AGE_BANDS = (
    Band(None, 30, "0-30"),
    Band(31, 90, "31-90"),
    Band(91, 365, "91-365"),
    Band(366, None, "over 365"),
)
PATIENT_SKETCH_TABLE = "patient_sketches"


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Return distinct payments that have a voucher id and an amount. Resends under a new line number count once."""
    valid_payments = payments.dropna(subset=["id_bono", "monto"])
    return valid_payments.select("id_pago", "id_bono", "fecha_pago", "monto").distinct()


def compute_voucher_settlement(vouchers: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile vouchers with payments and assign a status: `unpriced`, `settled`, `overpaid`, `unpaid` or `short`."""
    charges = vouchers.select("id_bono", "costo", F.lit(True).alias("is_voucher"))
    entries = union_by_name([charges, deduplicate_payments(payments)])
    total_paid = sum_or_zero(F.col("monto").cast(MONEY_TYPE))
    status = (
        F.when(F.isnull("costo"), "unpriced")
        .when(F.col("balance") == 0, "settled")
        .when(F.col("balance") < 0, "overpaid")
        .when(F.col("payments") == 0, "unpaid")
        .otherwise("short")
    )
    balances = entries.groupBy("id_bono").agg(
        F.bool_or("is_voucher").alias("is_voucher"),
        F.max("costo").alias("costo"),
        F.count("monto").alias("payments"),
        total_paid.cast(MONEY_TYPE).alias("paid"),
        (F.max("costo") - total_paid).cast(MONEY_TYPE).alias("balance"),
        F.max("fecha_pago").alias("last_paid"),
    )
    return balances.filter("is_voucher").drop("is_voucher").withColumn("status", status)


def compute_unpaid_voucher_ageing(
    vouchers: DataFrame,
    payments: DataFrame,
    patients: DataFrame,
    catalog: DataFrame,
    as_of: date,
) -> DataFrame:
    """Aggregate vouchers with no matching payment by the patient's health system and the voucher's age in days.

    Vouchers are pre-aggregated per patient and age band. Each patient has one health system, so counting
    those rows gives the distinct patient count.
    """
    age_band = lookup_band(F.datediff(F.lit(as_of), "fecha_bono"), AGE_BANDS, "undated")
    return (
        get_unpaid_vouchers(vouchers, payments)
        .groupBy("pac_run", age_band.alias("age_band"))
        .agg(F.count("*").alias("vouchers"), F.sum("costo").alias("amount"))
        .join(
            patients.select(F.col("numrun").alias("pac_run"), "sal_id"),
            "pac_run",
            "left",
        )
        .join(get_health_systems(catalog), "sal_id", "left")
        .groupBy(
            text_or_default(F.upper("nombre"), NO_HEALTH_SYSTEM).alias("health_system"),
            "age_band",
        )
        .agg(
            F.sum("vouchers").alias("vouchers"),
            F.count("pac_run").alias("patients"),
            sum_or_zero("amount").alias("amount"),
        )
    )


def lapsed_patients(vouchers: DataFrame, patients: DataFrame, as_of: date) -> DataFrame:
    """Return patient-specialty pairs with a visit two years ago but none last year, with the patient's phone."""

    def get_visits_in_year(year: int) -> DataFrame:
        return vouchers.filter(in_years("fecha_bono", year)).select("pac_run", "esp_id")

    return (
        set_difference(
            get_visits_in_year(as_of.year - 2), get_visits_in_year(as_of.year - 1)
        )
        .join(patients.withColumnRenamed("numrun", "pac_run"), "pac_run", "left")
        .select(
            "pac_run", "esp_id", text_or_default("telefono", NO_PHONE).alias("phone")
        )
    )


def patient_sketches(vouchers: DataFrame) -> DataFrame:
    """Build a bounded-size HyperLogLog sketch of distinct patients per specialty and year."""
    return (
        vouchers.dropna(subset=["esp_id", "pac_run", "fecha_bono"])
        .groupBy("esp_id", F.year("fecha_bono").alias("visit_year"))
        .agg(
            F.count("*").alias("voucher_rows"),
            distinct_sketch("pac_run").alias("sketch"),
        )
    )


def estimate_patients_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per specialty, by year and overall (`all`), using only the sketches."""
    periods = F.explode(F.array(F.col("visit_year").cast("string"), F.lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("esp_id", "period")
        .agg(
            F.sum("voucher_rows").alias("voucher_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients"),
        )
    )


def run_voucher_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each clinic voucher with its payments."""
    extracts = Extracts(spark, data_dir)
    return compute_voucher_settlement(extracts["bono_consulta"], extracts["pago"])


def run_unpaid_voucher_ageing(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Summarize unpaid vouchers by health system and age band."""
    extracts = Extracts(spark, data_dir)
    tables = (
        extracts[table] for table in ("bono_consulta", "pago", "persona", "catalogo")
    )
    return compute_unpaid_voucher_ageing(*tables, as_of or get_run_date())


def run_lapsed_patients(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find patients who used a specialty two years ago but not last year."""
    extracts = Extracts(spark, data_dir)
    return lapsed_patients(
        extracts["bono_consulta"], extracts["persona"], as_of or get_run_date()
    )


def run_patients_by_specialty(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store patient sketches per specialty and year, and estimate distinct patient counts from them."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace(
        PATIENT_SKETCH_TABLE,
        patient_sketches(read_extract(spark, data_dir, "bono_consulta")),
    )
    return estimate_patients_by_period(warehouse.read(PATIENT_SKETCH_TABLE))
