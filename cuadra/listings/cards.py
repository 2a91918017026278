"""Listings of cards, purchases and instalments. Duplicate source rows are not removed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.bands import lookup_band
from cuadra.functions.columns import ascending
from cuadra.functions.dates import in_last_year, in_years, shift_months
from cuadra.functions.masks import (
    DASHED_DATE,
    SLASHED_DATE,
    SLASHED_SHORT_DATE,
    money,
    format_numeric_date,
)
from cuadra.functions.numbers import rounded_mean, sum_or_zero
from cuadra.operators.joins import anti_join, semi_join, with_totals
from cuadra.operators.ordering import number_rows
from cuadra.policy import PURCHASE_TIERS, get_run_date
from cuadra.sources.extracts import Extracts, get_code_lookup, read_extract

_AMOUNT_COLUMN = "monto_total_transaccion"


def run_cards_requested_last_year(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the cards requested in the previous calendar year."""
    return read_extract(spark, data_dir, "tarjeta").filter(
        in_last_year("fecha_solic_tarjeta", as_of or get_run_date())
    )


def run_cards_by_limit(
    spark: SparkSession, data_dir: str, low: int = 0, high: int = 500_000
) -> DataFrame:
    """Return the cards whose available limit is between `low` and `high`, inclusive."""
    return read_extract(spark, data_dir, "tarjeta").filter(
        F.col("cupo_disp_compra").between(low, high)
    )


def run_cards_above_mean_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards whose available limit is above the rounded mean across all cards."""
    cards_df = read_extract(spark, data_dir, "tarjeta")
    return cards_df.filter(
        F.col("cupo_disp_compra")
        > cards_df.agg(rounded_mean("cupo_disp_compra")).scalar()
    )


def run_unused_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards with no purchases."""
    extracts = Extracts(spark, data_dir)
    return anti_join(extracts["tarjeta"], extracts["transaccion"], "nro_tarjeta")


def run_cards_with_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards with at least one refund. Multiple refunds do not duplicate a card."""
    extracts = Extracts(spark, data_dir)
    return semi_join(
        extracts["tarjeta"],
        extracts["transaccion"].filter(F.col(_AMOUNT_COLUMN) < 0),
        "nro_tarjeta",
    )


def run_printed_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each card's available limit for domestic and international statements."""
    available_limit = F.col("cupo_disp_compra")
    cards_df = read_extract(spark, data_dir, "tarjeta")
    return cards_df.select(
        "nro_tarjeta",
        money(available_limit, 8).alias("at_home"),
        money(available_limit, 8, ",").alias("abroad"),
    )


def run_holders_by_card_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cardholders by the number of cards they hold."""
    cards_df = read_extract(spark, data_dir, "tarjeta").dropna(subset=["numrun"])
    card_counts_df = cards_df.groupBy("numrun").agg(F.count("*").alias("cards"))
    return card_counts_df.groupBy("cards").agg(F.count("*").alias("holders"))


def run_card_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count and total amount per card, with zeros for unused cards."""
    extracts = Extracts(spark, data_dir)
    cards_df = extracts["tarjeta"].select("nro_tarjeta")
    return with_totals(
        cards_df,
        extracts["transaccion"],
        "nro_tarjeta",
        purchases=F.count("*"),
        spent=F.sum(_AMOUNT_COLUMN),
    )


def run_card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last purchase dates and the largest amount for each card with purchases."""
    return (
        read_extract(spark, data_dir, "transaccion")
        .groupBy("nro_tarjeta")
        .agg(
            F.min("fecha_transaccion").alias("first_purchase"),
            F.max("fecha_transaccion").alias("last_purchase"),
            F.max(_AMOUNT_COLUMN).alias("largest_amount"),
        )
    )


def run_purchases_with_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join purchases to their branch address, dropping those with no matching branch."""
    extracts = Extracts(spark, data_dir)
    branches_df = get_code_lookup(
        extracts["catalogo"], "sucursal", "id_sucursal", "address"
    )
    return (
        extracts["transaccion"]
        .join(branches_df, "id_sucursal")
        .select("nro_transaccion", _AMOUNT_COLUMN, "address")
    )


def run_purchases_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count and total amount per repricing rate. Purchases outside every tier have a null rate."""
    rate = lookup_band(_AMOUNT_COLUMN, PURCHASE_TIERS).cast("decimal(3,2)")
    by_rate = read_extract(spark, data_dir, "transaccion").groupBy(rate.alias("rate"))
    return by_rate.agg(
        F.count("*").alias("purchases"), sum_or_zero(_AMOUNT_COLUMN).alias("amount")
    )


def run_branches_above_mean_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branches whose rounded mean purchase amount is above the overall rounded mean."""
    purchases_df = read_extract(spark, data_dir, "transaccion")
    mean_amount = rounded_mean(_AMOUNT_COLUMN).alias("mean_amount")
    return (
        purchases_df.groupBy("id_sucursal")
        .agg(mean_amount)
        .filter(F.col("mean_amount") > purchases_df.agg(mean_amount).scalar())
    )


def run_printed_purchase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each purchase date for letters, statements and receipts."""
    patterns = {
        "in_letter": DASHED_DATE,
        "on_statement": SLASHED_DATE,
        "on_receipt": SLASHED_SHORT_DATE,
    }
    formatted_dates = (
        format_numeric_date("fecha_transaccion", pattern).alias(name)
        for name, pattern in patterns.items()
    )
    return read_extract(spark, data_dir, "transaccion").select(
        "nro_transaccion", *formatted_dates
    )


def run_payoff_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's final instalment due date, or null if it has no instalments or would exceed `date.max`."""
    purchase_date = F.col("fecha_transaccion")
    term_months = F.col("total_cuotas_transaccion")
    max_months = (
        (date.max.year - F.year(purchase_date)) * 12
        + date.max.month
        - F.month(purchase_date)
    )
    payoff_date = shift_months(
        purchase_date,
        F.when(term_months.between(1, max_months), term_months).cast("int"),
    )
    return read_extract(spark, data_dir, "transaccion").select(
        "nro_transaccion", payoff_date.alias("paid_off")
    )


def run_portfolio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the count, sum, mean and due date range of all instalments."""
    return read_extract(spark, data_dir, "cuota").agg(
        F.count("*").alias("instalments"),
        F.sum("valor_cuota").alias("amount"),
        rounded_mean("valor_cuota").alias("mean_value"),
        F.min("fecha_venc_cuota").alias("first_due"),
        F.max("fecha_venc_cuota").alias("last_due"),
    )


def run_typical_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the mean instalment count per card and the highest per-card mean instalment amount."""
    card_stats_df = (
        read_extract(spark, data_dir, "cuota")
        .groupBy("nro_tarjeta")
        .agg(
            F.count("*").alias("instalments"),
            rounded_mean("valor_cuota").alias("mean_value"),
        )
    )
    return card_stats_df.agg(
        rounded_mean("instalments").alias("mean_instalments"),
        F.max("mean_value").alias("top_mean"),
    )


def run_dues_by_occupation(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Aggregate the instalments due in the `as_of` year by cardholder occupation."""
    as_of = as_of or get_run_date()
    extracts = Extracts(spark, data_dir)
    return (
        extracts["cuota"]
        .filter(in_years("fecha_venc_cuota", as_of.year))
        .groupBy("nro_tarjeta")
        .agg(F.count("*").alias("instalments"), F.sum("valor_cuota").alias("amount"))
        .join(extracts["tarjeta"], "nro_tarjeta")
        .join(extracts["persona"], "numrun")
        .join(
            get_code_lookup(
                extracts["catalogo"], "ocupacion", "cod_ocupacion", "occupation"
            ),
            "cod_ocupacion",
        )
        .groupBy("cod_ocupacion", "occupation")
        .agg(
            F.sum("instalments").alias("instalments"),
            sum_or_zero("amount").alias("amount"),
        )
    )


def run_collection_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all instalments in collection order: by due date, then by card."""
    sort_keys = [
        "fecha_venc_cuota",
        "nro_tarjeta",
        "nro_transaccion",
        "nro_cuota",
        "valor_cuota",
    ]
    instalments_df = read_extract(spark, data_dir, "cuota")
    return number_rows(
        instalments_df,
        [ascending(column) for column in sort_keys],
        "place",
        has_copies=True,
    )
