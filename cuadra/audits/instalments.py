"""Reconcile card instalments with their purchases. Exact duplicates count once in both tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.dates import calendar_date, shift_months
from cuadra.functions.numbers import sum_or_zero
from cuadra.operators.joins import salted_join, union_by_name
from cuadra.operators.sketches import find_frequent_values
from cuadra.sources.extracts import Extracts

MAX_PLAN_MONTHS = 999


def find_unreconciled_purchases(
    purchases: DataFrame, instalments: DataFrame
) -> DataFrame:
    """Return purchase numbers with orphaned instalments or a mismatched instalment count or total.

    Uses a union and a single aggregation instead of a join, so duplicate purchases and purchases
    with many instalments don't cause task skew. A null expected value is never a mismatch.
    """
    purchase_rows = purchases.withColumn("is_purchase", F.lit(True))
    instalment_rows = (
        instalments.dropna(subset=["nro_transaccion"])
        .distinct()
        .withColumn("is_purchase", F.lit(False))
    )
    totals = (
        union_by_name([purchase_rows, instalment_rows])
        .groupBy("nro_transaccion")
        .agg(
            F.bool_or("is_purchase").alias("has_purchase"),
            F.max("total_cuotas_transaccion").alias("expected_count"),
            F.count_if(~F.col("is_purchase")).alias("found_count"),
            F.max("monto_total_transaccion").alias("expected_amount"),
            sum_or_zero("valor_cuota").alias("found_amount"),
        )
    )
    problem = (
        F.when(~F.col("has_purchase"), "no_purchase")
        .when(F.col("expected_count") != F.col("found_count"), "count")
        .when(
            (F.col("found_count") > 0)
            & (F.col("expected_amount") != F.col("found_amount")),
            "amount",
        )
    )
    return (
        totals.withColumn("problem", problem)
        .dropna(subset=["problem"])
        .drop("has_purchase")
    )


def find_misdated_instalments(
    purchases: DataFrame, instalments: DataFrame
) -> DataFrame:
    """Return instalments whose due date isn't the purchase date plus `nro_cuota` months."""
    purchase_dates = (
        purchases.select(
            "nro_transaccion", calendar_date("fecha_transaccion").alias("bought")
        )
        .dropna()
        .distinct()
    )
    valid_instalments = instalments.filter(
        F.col("nro_cuota").between(1, MAX_PLAN_MONTHS)
    ).distinct()
    misdated = (
        salted_join(
            valid_instalments,
            purchase_dates,
            "nro_transaccion",
            find_frequent_values(instalments, "nro_transaccion"),
        )
        .withColumn(
            "expected_due", shift_months("bought", F.col("nro_cuota").try_cast("int"))
        )
        .filter(~F.equal_null("fecha_venc_cuota", "expected_due"))
    )
    return misdated.select(
        "nro_tarjeta",
        "nro_transaccion",
        "nro_cuota",
        "fecha_venc_cuota",
        "expected_due",
        F.datediff("fecha_venc_cuota", "expected_due").alias("days_off"),
    )


def run_unreconciled_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card purchases that don't reconcile with their instalments by count or total."""
    extracts = Extracts(spark, data_dir)
    return find_unreconciled_purchases(extracts["transaccion"], extracts["cuota"])


def run_misdated_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instalments whose due date doesn't match the monthly schedule from the purchase date."""
    extracts = Extracts(spark, data_dir)
    return find_misdated_instalments(extracts["transaccion"], extracts["cuota"])
