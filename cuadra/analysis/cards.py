"""Credit card analyses: cardholder exposure and purchase amount quantiles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.policy import get_run_date
from cuadra.sources.extracts import Extracts, read_extract

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of `percentile_approx` is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def debtor_exposure(
    people: DataFrame, cards: DataFrame, instalments: DataFrame, as_of: date
) -> DataFrame:
    """Return each person's card count, available credit and instalments due on or after `as_of`.

    Instalments are pre-aggregated to one row per card before the join, so each limit is counted once
    and a card with many instalments does not become a hot key.
    """
    pending = (
        instalments.filter(F.col("fecha_venc_cuota") >= as_of)
        .distinct()
        .groupBy("nro_tarjeta")
        .agg(
            F.count("*").alias("count"),
            F.sum("valor_cuota").alias("amount"),
            F.min("fecha_venc_cuota").alias("due"),
        )
    )
    holder_totals = (
        cards.join(pending, "nro_tarjeta", "left")
        .groupBy("numrun")
        .agg(
            F.count("*").alias("cards"),
            F.sum("cupo_disp_compra").alias("available"),
            F.sum("count").alias("pending_count"),
            F.sum("amount").alias("pending_amount"),
            F.min("due").alias("next_due"),
        )
    )
    return (
        people.select("numrun")
        .join(holder_totals, "numrun", "left")
        .fillna(0, ["cards", "available", "pending_count", "pending_amount"])
        .withColumn("over_limit", F.col("pending_amount") > F.col("available"))
    )


def compute_amount_quantiles(purchases: DataFrame) -> DataFrame:
    """Estimate quantiles of positive amounts per branch. Only mergeable sketches are shuffled by branch."""
    amounts = (
        purchases.filter(F.col("monto_total_transaccion") > 0)
        .select("nro_transaccion", "id_sucursal", "monto_total_transaccion")
        .distinct()
    )
    estimates = F.percentile_approx(
        "monto_total_transaccion", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return amounts.groupBy("id_sucursal").agg(
        F.count("*").alias("purchases"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def run_debtor_exposure(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report each person's card count, available credit and pending instalments."""
    extracts = Extracts(spark, data_dir)
    return debtor_exposure(
        extracts["persona"],
        extracts["tarjeta"],
        extracts["cuota"],
        as_of or get_run_date(),
    )


def run_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of purchase amounts per branch, for reviewing the tiers."""
    return compute_amount_quantiles(read_extract(spark, data_dir, "transaccion"))
