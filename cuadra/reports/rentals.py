"""Rental agency reports."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.bands import Band, lookup_band, decoded
from cuadra.functions.columns import ascending, desc_nulls_first
from cuadra.functions.dates import completed_years, days_between
from cuadra.functions.masks import grouped, money, right_align, short_date
from cuadra.functions.numbers import (
    Number,
    rounded_mean,
    multiply_exact,
    widen_to_decimal,
)
from cuadra.functions.text import concat_text, empty_as_null, text_or_default
from cuadra.policy import get_run_date
from cuadra.sources.extracts import read_extract

# Districts subject to the common fee increase, and the multiplier applied.
FEE_DISTRICTS = (82, 84, 87)
FEE_FACTOR = Decimal("1.1")

# Loyalty categories by completed lease years.
LOYALTY_BANDS = (Band(10, None, "COMPROMISO DE VENTA"), Band(5, 9, "CLIENTE ANTIGUO"))
DEFAULT_LOYALTY_LABEL = "CLIENTE NUEVO"

# Property types by code.
PROPERTY_TYPES = {
    "A": "Casa",
    "B": "Departamento",
    "C": "Local",
    "D": "Parcela sin casa",
    "E": "Parcela con casa",
}
DEFAULT_PROPERTY_TYPE = "Otro"


def property_fees(
    properties: DataFrame, max_rent: Number, districts: Sequence[int] = FEE_DISTRICTS
) -> DataFrame:
    """Compute adjusted fees for properties in `districts` with rent below `max_rent` and a non-null bedroom count."""

    def format_amount(amount: Column | str) -> Column:
        return right_align(money(amount, 8), 15)

    return (
        properties.filter(
            F.col("id_comuna").isin(*districts) & (F.col("valor_arriendo") < max_rent)
        )
        .filter(F.isnotnull("nro_dormitorios"))
        .orderBy(
            ascending("valor_gasto_comun"),
            desc_nulls_first("valor_arriendo"),
            "nro_propiedad",
        )
        .select(
            "nro_propiedad",
            F.upper(empty_as_null("direccion_propiedad")).alias("address"),
            format_amount("valor_arriendo").alias("rent"),
            format_amount("valor_gasto_comun").alias("fee"),
            format_amount(multiply_exact("valor_gasto_comun", FEE_FACTOR)).alias(
                "adjusted_fee"
            ),
            concat_text(F.lit("Propiedad ubicada en comuna "), "id_comuna").alias(
                "location_text"
            ),
        )
    )


def lease_end_timestamp(as_of: date) -> Column:
    """Return the lease end timestamp, defaulting to the start of `as_of` for open leases."""
    return F.coalesce("fecter_arriendo", F.lit(as_of.isoformat()).cast("timestamp_ntz"))


def lease_tenure(properties: DataFrame, as_of: date, min_days: Number) -> DataFrame:
    """Return leases longer than `min_days`, with their duration in days and years and the tenant's loyalty category."""
    duration_columns = {
        "days": days_between("fecini_arriendo", lease_end_timestamp(as_of)),
        "full_years": completed_years("fecini_arriendo", lease_end_timestamp(as_of)),
    }
    return (
        properties.withColumns(duration_columns)
        .filter(F.col("days") > min_days)
        .withColumn("days_text", right_align(grouped("days", 4), 15))
        .orderBy(desc_nulls_first("days_text"), "nro_propiedad")
        .select(
            "nro_propiedad",
            "numrut_cli",
            right_align(short_date("fecini_arriendo"), 25).alias("started"),
            text_or_default(
                short_date("fecter_arriendo"), "PROPIEDAD ACTUALMENTE ARRENDADA"
            ).alias("ended"),
            "days_text",
            "full_years",
            right_align(
                lookup_band("full_years", LOYALTY_BANDS, DEFAULT_LOYALTY_LABEL), 25
            ).alias("category"),
        )
    )


def rent_by_type(properties: DataFrame, min_mean_rent: Number) -> DataFrame:
    """Return the mean rent and fee of each property type whose unrounded mean rent is at least `min_mean_rent`."""
    type_code = empty_as_null("id_tipo_propiedad")
    reaches_minimum = F.sum(widen_to_decimal("valor_arriendo")) >= multiply_exact(
        F.count("valor_arriendo"), min_mean_rent
    )
    return (
        properties.withColumn("id_tipo_propiedad", type_code)
        .groupBy("id_tipo_propiedad")
        .agg(
            rounded_mean("valor_gasto_comun").alias("fee"),
            F.count("id_tipo_propiedad").alias("property_count"),
            rounded_mean("valor_arriendo").alias("rent"),
            reaches_minimum.alias("reaches_minimum"),
        )
        .filter("reaches_minimum")
        .orderBy(ascending("id_tipo_propiedad"))
        .select(
            "id_tipo_propiedad",
            right_align("id_tipo_propiedad", 15).alias("type_text"),
            decoded("id_tipo_propiedad", PROPERTY_TYPES, DEFAULT_PROPERTY_TYPE).alias(
                "label"
            ),
            right_align(money("fee", 6), 20).alias("mean_fee"),
            "property_count",
            right_align(money("rent", 8), 25).alias("mean_rent"),
        )
    )


def run_property_fees(
    spark: SparkSession, data_dir: str, max_rent: Decimal = Decimal(600_000)
) -> DataFrame:
    """Report the 10% common fee increase for properties in three districts with rent below a maximum."""
    return property_fees(read_extract(spark, data_dir, "propiedad"), max_rent)


def run_lease_tenure(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    min_days: Decimal = Decimal(365),
) -> DataFrame:
    """Report the duration and tenant loyalty category of each long-term lease."""
    return lease_tenure(
        read_extract(spark, data_dir, "propiedad"), as_of or get_run_date(), min_days
    )


def run_rent_by_type(
    spark: SparkSession, data_dir: str, min_mean_rent: Decimal = Decimal(400_000)
) -> DataFrame:
    """Report the mean rent and fee of property types whose mean rent meets a minimum."""
    return rent_by_type(read_extract(spark, data_dir, "propiedad"), min_mean_rent)
