"""Listings of employees and workshop orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import ascending, desc_nulls_first
from cuadra.functions.dates import parse_date
from cuadra.functions.masks import grouped, format_national_id, right_align
from cuadra.functions.numbers import (
    zero_if_null,
    multiply_rounded,
    multiply_exact,
    widen_to_decimal,
)
from cuadra.functions.text import empty_as_null, spaced, text_or_default
from cuadra.operators.ordering import number_rows
from cuadra.policy import MINIMUM_SALARY, RAISE_RATE
from cuadra.reports.clinic import get_billing_doctors
from cuadra.sources.extracts import Extracts, get_code_lookup, read_extract


def _read_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "empleado")


def run_payslips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's gross pay (including bonus), tax and net pay."""
    gross_pay = widen_to_decimal("sueldo") + zero_if_null("bono_jefatura")
    return _read_staff(spark, data_dir).select(
        F.col("rut").alias("employee"),
        spaced("pnombre", "apaterno").alias("name"),
        widen_to_decimal(gross_pay).alias("gross_pay"),
        zero_if_null("monto_impuestos").alias("tax"),
        widen_to_decimal(gross_pay - zero_if_null("monto_impuestos")).alias("net_pay"),
    )


def run_pay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees who earn below the minimum salary, or who have a supervisor and a bonus above their salary."""
    has_excessive_bonus = (F.col("bono_jefatura") > F.col("sueldo")) & F.isnotnull(
        "rut_supervisor"
    )
    anomalies_df = _read_staff(spark, data_dir).filter(
        (F.col("sueldo") < MINIMUM_SALARY) | has_excessive_bonus
    )
    return anomalies_df.select("rut", "sueldo", "bono_jefatura", "rut_supervisor")


def run_tax_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's annual net salary and their tax as a percentage of salary."""
    tax_percentage = F.try_divide(
        multiply_exact("monto_impuestos", 100), widen_to_decimal("sueldo")
    )
    return _read_staff(spark, data_dir).select(
        "rut",
        multiply_exact(widen_to_decimal("sueldo") - F.col("monto_impuestos"), 12)
        .cast("decimal(24,0)")
        .alias("yearly_net"),
        tax_percentage.cast("decimal(24,2)").alias("tax_percentage"),
    )


def run_rounded_raises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each employee's salary after the general raise, rounded to whole pesos."""
    raised_salary = widen_to_decimal(multiply_rounded("sueldo", 1 + RAISE_RATE))
    return _read_staff(spark, data_dir).select(
        "rut", "sueldo", raised_salary.alias("raised_salary")
    )


def run_printed_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each employee's salary, bonus and tax with dots as thousands separators, right-aligned for printing."""
    formatted_amounts = (
        grouped(column, 8).alias(column)
        for column in ("sueldo", "bono_jefatura", "monto_impuestos")
    )
    return _read_staff(spark, data_dir).select("rut", *formatted_amounts)


def run_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fixed-width fields for each employee's badge."""
    return _read_staff(spark, data_dir).select(
        "rut",
        right_align(format_national_id("rut", "dv_run"), 12, "*").alias("id_field"),
        right_align("cod_mecanico", 6, "0").alias("number_field"),
        right_align(empty_as_null("apaterno"), 10).alias("surname_field"),
    )


def run_billing_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees in positions whose vouchers count as revenue, excluding null positions."""
    return get_billing_doctors(_read_staff(spark, data_dir)).select("rut_med", "car_id")


def run_staff_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee with their unit name, or a placeholder if it is missing."""
    extracts = Extracts(spark, data_dir)
    staff_units_df = extracts["empleado"].join(
        get_code_lookup(extracts["catalogo"], "unidad", "uni_id"), "uni_id", "left"
    )
    return staff_units_df.select(
        "rut", "uni_id", text_or_default("nombre", "Sin Unidad").alias("unit")
    )


def run_salary_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all employees, ordered by position and then by salary descending."""
    salaries_df = _read_staff(spark, data_dir).select("car_id", "sueldo", "rut")
    return number_rows(
        salaries_df, [ascending("car_id"), desc_nulls_first("sueldo"), "rut"], "place"
    )


def run_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the entry and exit dates of each order line, returning null for invalid dates."""
    parsed_dates = (
        parse_date(column).alias(column) for column in ("fecha_ingreso", "fecha_salida")
    )
    return read_extract(spark, data_dir, "mantencion").select(
        "nro_linea", *parsed_dates
    )
