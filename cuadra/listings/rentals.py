"""Listings of the rental agency's properties and leases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.bands import decoded
from cuadra.functions.columns import ascending, desc_nulls_first
from cuadra.functions.dates import calendar_date, days_between
from cuadra.functions.masks import long_date, short_date
from cuadra.functions.numbers import rounded_mean
from cuadra.operators.ordering import number_rows
from cuadra.policy import get_run_date
from cuadra.reports.rentals import (
    FEE_DISTRICTS,
    DEFAULT_PROPERTY_TYPE,
    PROPERTY_TYPES,
    lease_end_timestamp,
)
from cuadra.sources.extracts import read_extract


def _read_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "propiedad")


def _read_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_properties(spark, data_dir).dropna(subset=["fecini_arriendo"])


def run_fee_district_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the properties and their latest tenants in districts subject to the common fee increase."""
    affected_df = _read_properties(spark, data_dir).filter(
        F.col("id_comuna").isin(*FEE_DISTRICTS)
    )
    return affected_df.select("nro_propiedad", "id_comuna", "numrut_cli")


def run_property_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each property's type code to its label."""
    label = decoded("id_tipo_propiedad", PROPERTY_TYPES, DEFAULT_PROPERTY_TYPE)
    return _read_properties(spark, data_dir).select(
        "nro_propiedad", label.alias("label")
    )


def run_rent_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rent and common fee per district, ignoring nulls and rounding to whole pesos."""
    return (
        _read_properties(spark, data_dir)
        .groupBy("id_comuna")
        .agg(
            rounded_mean("valor_arriendo").alias("mean_rent"),
            rounded_mean("valor_gasto_comun").alias("mean_fee"),
        )
    )


def run_fee_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank properties by common fee ascending (nulls last), then by rent descending (nulls first)."""
    prices_df = _read_properties(spark, data_dir).select(
        "valor_gasto_comun", "valor_arriendo", "nro_propiedad"
    )
    return number_rows(
        prices_df,
        [
            ascending("valor_gasto_comun"),
            desc_nulls_first("valor_arriendo"),
            "nro_propiedad",
        ],
        "place",
    )


def run_leases_in_force(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the leases active on `as_of`, treating start and end dates as inclusive."""
    as_of = as_of or get_run_date()
    is_active = F.lit(as_of).between(
        calendar_date("fecini_arriendo"), calendar_date(lease_end_timestamp(as_of))
    )
    return (
        _read_leases(spark, data_dir)
        .filter(is_active)
        .select("nro_propiedad", "numrut_cli", F.lit(as_of).alias("as_of"))
    )


def run_vacancies(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the properties whose lease has ended, with the number of days vacant."""
    vacant_days = days_between("fecter_arriendo", F.lit(as_of or get_run_date()))
    vacant_df = _read_properties(spark, data_dir).filter(vacant_days > 0)
    return vacant_df.select(
        "nro_propiedad", vacant_days.cast("decimal(12,2)").alias("vacant_days")
    )


def run_billable_months(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return each lease's duration in months, prorating partial months on a 31-day basis."""
    months = F.months_between(
        calendar_date(lease_end_timestamp(as_of or get_run_date())),
        calendar_date("fecini_arriendo"),
    )
    return _read_leases(spark, data_dir).select(
        "nro_propiedad", months.cast("decimal(12,4)").alias("billable_months")
    )


def run_printed_lease_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each lease's start date in long form for letters and short form for listings."""
    start_date = F.col("fecini_arriendo")
    return _read_leases(spark, data_dir).select(
        "nro_propiedad",
        long_date(start_date).alias("in_letter"),
        short_date(start_date).alias("in_listing"),
    )
