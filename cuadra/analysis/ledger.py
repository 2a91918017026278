"""Monthly ledger per person, combining card issuer and clinic data."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.analysis.clinic import MONEY_TYPE, deduplicate_payments
from cuadra.functions.dates import month_start
from cuadra.functions.numbers import sum_or_zero
from cuadra.operators.joins import repartitioned_join, union_by_name
from cuadra.operators.sketches import compute_key_stats
from cuadra.operators.spreading import (
    repartition_if_large,
    required_partition_count,
    total_rows,
)
from cuadra.sources.extracts import Extracts

# A card, voucher or person with more rows than this is a hot key, and its rows are split across tasks.
BUSY_ROWS = 20_000
# Approximate maximum instalments per salt bucket of a hot card, small enough to balance load across tasks.
PIECE_ROWS = 2_000


def monthly_ledger(
    instalments: DataFrame, cards: DataFrame, vouchers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute charges, payments and the running balance per person and month. Duplicates count once.

    Each table is shuffled once, by card or voucher, and the entries once more, by person. Hot keys are detected
    up front and split to avoid skew. The partition count of each step scales with its row count, so the
    data per task stays bounded as the tables grow.
    """
    instalment_stats = compute_key_stats(instalments, "nro_tarjeta", BUSY_ROWS)
    card_row_count = instalment_stats.rows + total_rows(cards)
    clinic_row_count = total_rows(vouchers, payments)
    card_entries = _build_card_entries(
        instalments, cards, card_row_count, instalment_stats.busy
    )
    entries = union_by_name(
        [card_entries, _build_clinic_entries(vouchers, payments, clinic_row_count)]
    )
    monthly_totals = (
        repartition_if_large(entries, card_row_count + clinic_row_count, "numrun")
        .groupBy("numrun", "month_start")
        .agg(
            sum_or_zero("valor_cuota").alias("instalments"),
            sum_or_zero("costo").alias("vouchers"),
            sum_or_zero("monto").cast(MONEY_TYPE).alias("payments"),
        )
    )
    net_change = F.col("instalments") - F.col("payments") + F.col("vouchers")
    running_window = Window.partitionBy("numrun").orderBy("month_start")
    return monthly_totals.withColumn(
        "balance", F.sum(net_change).over(running_window).cast(MONEY_TYPE)
    )


def _build_card_entries(
    instalments: DataFrame,
    cards: DataFrame,
    size: int,
    hot_key_counts: Mapping[int, int],
) -> DataFrame:
    """Return monthly subtotals of each card's distinct instalments, keyed by cardholder.

    Deduplication, aggregation and the join share one shuffle. Cards in `hot_key_counts` are salted by row
    hash, so duplicates land in the same bucket, and their rows in `cards` are replicated for each bucket.
    """
    max_key_count = max(hot_key_counts.values(), default=1)
    num_buckets = F.when(
        F.col("nro_tarjeta").isin(list(hot_key_counts)),
        math.ceil(max_key_count / PIECE_ROWS),
    ).otherwise(1)
    salted_key = ("nro_tarjeta", "_salt")
    salted = instalments.withColumn(
        "_salt", F.pmod(F.hash(*instalments.columns), num_buckets)
    )
    replicated_cards = cards.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    deduped = _with_month_start(
        repartition_if_large(salted, size, *salted_key).distinct(),
        "fecha_venc_cuota",
        "valor_cuota",
    )
    subtotals = deduped.groupBy(*salted_key, "month_start").agg(
        F.sum("valor_cuota").alias("valor_cuota")
    )
    entries = repartitioned_join(subtotals, replicated_cards, salted_key, size).dropna(
        subset=["numrun"]
    )
    return (
        _sum_by_month(entries, size, "numrun", "valor_cuota")
        if _has_hot_keys(replicated_cards, size, "numrun")
        else entries
    )


def _build_clinic_entries(
    vouchers: DataFrame, payments: DataFrame, size: int
) -> DataFrame:
    """Return each voucher's charge and payments by month, keyed by patient. Vouchers are shuffled once for both."""
    voucher_aggs = (
        F.max(name).alias(name) for name in ("pac_run", "fecha_bono", "costo")
    )
    deduped_vouchers = (
        repartition_if_large(vouchers, size, "id_bono")
        .groupBy("id_bono")
        .agg(*voucher_aggs)
    )
    credit = F.struct("month_start", F.lit(None).cast("bigint").alias("costo"), "monto")
    voucher_credits = (
        repartition_if_large(
            _aggregate_monthly_payments(payments, size), size, "id_bono"
        )
        .groupBy("id_bono")
        .agg(F.collect_list(credit))
    )
    joined = deduped_vouchers.join(
        voucher_credits.toDF("id_bono", "credits"), "id_bono", "left"
    )
    charge = F.array(
        F.struct(
            month_start("fecha_bono").alias("month_start"),
            "costo",
            F.lit(None).alias("monto"),
        )
    )
    exploded = joined.select(
        F.col("pac_run").alias("numrun"),
        F.inline(F.nvl(F.concat(charge, "credits"), charge)),
    )
    entries = exploded.dropna(subset=["numrun", "month_start"]).dropna(
        "all", subset=["costo", "monto"]
    )
    return (
        _sum_by_month(entries, size, "numrun", "costo", "monto")
        if _has_hot_keys(vouchers, size, "pac_run")
        else entries
    )


def _aggregate_monthly_payments(payments: DataFrame, size: int) -> DataFrame:
    """Return distinct payments by voucher and month. If any voucher is hot, partition on a finer key and pre-aggregate."""
    is_skewed = _has_hot_keys(payments, size, "id_bono")
    partition_keys = (
        ("id_pago", "id_bono", "fecha_pago", "monto") if is_skewed else ("id_bono",)
    )
    deduped = deduplicate_payments(
        repartition_if_large(payments, size, *partition_keys)
    )
    credits = _with_month_start(deduped, "fecha_pago", "monto").withColumn(
        "monto", F.col("monto").cast(MONEY_TYPE)
    )
    return _sum_by_month(credits, size, "id_bono", "monto") if is_skewed else credits


def _has_hot_keys(rows: DataFrame, size: int, key: str) -> bool:
    """Return whether `key` has any hot values. The scan is skipped if the input fits in one partition."""
    return required_partition_count(size) > 1 and bool(
        compute_key_stats(rows, key, BUSY_ROWS).busy
    )


def _sum_by_month(rows: DataFrame, size: int, key: str, *amounts: str) -> DataFrame:
    """Sum `amounts` per key and month. This costs an extra shuffle but reduces hot keys to one row per month."""
    sums = (F.sum(amount).alias(amount) for amount in amounts)
    return (
        repartition_if_large(rows, size, key, "month_start")
        .groupBy(key, "month_start")
        .agg(*sums)
    )


def _with_month_start(rows: DataFrame, date_col: str, amount: str) -> DataFrame:
    return rows.dropna(subset=[date_col, amount]).withColumn(
        "month_start", month_start(date_col)
    )


def run_monthly_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each person's card instalments, clinic vouchers, payments and balance by month."""
    extracts = Extracts(spark, data_dir)
    return monthly_ledger(
        extracts["cuota"],
        extracts["tarjeta"],
        extracts["bono_consulta"],
        extracts["pago"],
    )
