"""Listings of the clinic's vouchers and payments. Duplicate source rows are not removed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.analysis.clinic import MONEY_TYPE
from cuadra.functions.dates import in_years, is_after, year_start
from cuadra.functions.masks import format_decimal_comma
from cuadra.functions.text import empty_as_null
from cuadra.operators.joins import set_difference, union_by_name
from cuadra.policy import get_run_date
from cuadra.reports.clinic import CLOSING_TIME
from cuadra.sources.extracts import read_extract


def _read_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "bono_consulta")


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "pago")


def run_after_hours_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits after closing time across all years, excluding unparseable times."""
    after_hours_df = _read_vouchers(spark, data_dir).filter(
        is_after("hr_consulta", CLOSING_TIME)
    )
    return after_hours_df.select("id_bono", "rut_med", "fecha_bono", "hr_consulta")


def run_doctor_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vouchers by doctor, specialty and year. Null grouping keys form their own groups."""
    grouped_vouchers = _read_vouchers(spark, data_dir).groupBy(
        "rut_med", "esp_id", F.year("fecha_bono").alias("visit_year")
    )
    return grouped_vouchers.agg(F.count("*").alias("vouchers"))


def run_voucher_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the voucher count per specialty, and how many have each of patient, time and cost populated."""
    return (
        _read_vouchers(spark, data_dir)
        .groupBy("esp_id")
        .agg(
            F.count("*").alias("vouchers"),
            F.count("pac_run").alias("with_patient"),
            F.count(empty_as_null("hr_consulta")).alias("with_time"),
            F.count("costo").alias("with_cost"),
        )
    )


def run_patients_per_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct patient count and the voucher count per doctor."""
    by_doctor = _read_vouchers(spark, data_dir).groupBy("rut_med")
    return by_doctor.agg(
        F.count_distinct("pac_run").alias("patients"), F.count("*").alias("vouchers")
    )


def run_frequent_patients(
    spark: SparkSession, data_dir: str, min_visits: int = 10
) -> DataFrame:
    """Return the patients with at least `min_visits` vouchers."""
    by_patient = (
        _read_vouchers(spark, data_dir).dropna(subset=["pac_run"]).groupBy("pac_run")
    )
    return by_patient.agg(F.count("*").alias("vouchers")).filter(
        F.col("vouchers") >= min_visits
    )


def run_doctor_activity(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return each doctor's last visit date and status: active if it is in or after the `as_of` year."""
    as_of = as_of or get_run_date()
    last_visit = F.max("fecha_bono")
    status = F.when(F.year(last_visit) >= as_of.year, "active").otherwise("inactive")
    return (
        _read_vouchers(spark, data_dir)
        .groupBy("rut_med")
        .agg(last_visit.alias("last_visit"), status.alias("status"))
    )


def run_new_patients(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the patients whose first visit was in the `as_of` year."""
    as_of = as_of or get_run_date()
    vouchers_df = _read_vouchers(spark, data_dir)
    current_year_df = vouchers_df.filter(in_years("fecha_bono", as_of.year))
    prior_years_df = vouchers_df.filter(F.col("fecha_bono") < date(as_of.year, 1, 1))
    return set_difference(
        current_year_df.select("pac_run"), prior_years_df.select("pac_run")
    )


def run_cash_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union charges and payments into one journal, labelling negative payments as reversals."""
    vouchers_df = _read_vouchers(spark, data_dir)
    payments_df = _read_payments(spark, data_dir)
    amount = F.col("monto")
    entry_type = F.when(amount < 0, "reversal").otherwise("payment")
    source_dfs = (
        vouchers_df.select(
            F.lit("charge"), "id_bono", "fecha_bono", F.col("costo").cast(MONEY_TYPE)
        ),
        payments_df.select(
            entry_type, "id_bono", "fecha_pago", F.abs(amount).cast(MONEY_TYPE)
        ),
    )
    return union_by_name(
        df.toDF("kind", "id_bono", "booked", "amount") for df in source_dfs
    )


def run_takings_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments by bank, with cash payments in their own group."""
    return (
        _read_payments(spark, data_dir)
        .groupBy("id_banco")
        .agg(F.sum("monto").cast(MONEY_TYPE).alias("takings"))
    )


def run_takings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments by year, keyed by the first day of the year."""
    by_year = _read_payments(spark, data_dir).groupBy(
        year_start("fecha_pago").alias("year_start")
    )
    return by_year.agg(F.sum("monto").cast(MONEY_TYPE).alias("takings"))


def run_receipt_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment's amount with a decimal comma, aligned for its receipt."""
    return _read_payments(spark, data_dir).select(
        "nro_linea", format_decimal_comma("monto", 8).alias("amount_text")
    )
