"""Maintain the card issuer's tables: bucketing, clustering and rebuilding the parent cards table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.audits.integrity import CARD_FOREIGN_KEYS
from cuadra.functions.numbers import sum_or_zero
from cuadra.operators.checks import find_missing_parents
from cuadra.operators.evolution import rebuild_table
from cuadra.operators.joins import union_by_name, with_totals
from cuadra.operators.layout import (
    BucketedTable,
    estimate_partition_count,
    open_bucketed_table,
    store_bucketed,
    store_clustered,
)
from cuadra.reports.debtors import EXCLUDED_OCCUPATIONS
from cuadra.schema.rules import ForeignKey
from cuadra.schema.tables import TableSpec
from cuadra.session import run_concurrently
from cuadra.sources.extracts import Extracts
from cuadra.sources.warehouse import Warehouse

PURCHASES_BY_AMOUNT = "transaccion_por_monto"
PEOPLE_BY_HOLDER = "persona_por_titular"
CARDS_BY_HOLDER = "tarjeta_por_titular"

_AMOUNT = "monto_total_transaccion"


def bucket_card_tables(extracts: Extracts, warehouse: Warehouse) -> list[BucketedTable]:
    """Write cards and instalments bucketed by card number, with the same number of buckets."""
    num_buckets = estimate_partition_count(extracts.spark, extracts.path("cuota"))

    def write_table(table: str) -> BucketedTable:
        return store_bucketed(
            warehouse,
            table,
            extracts[table],
            "nro_tarjeta",
            num_buckets,
            unique=table == "tarjeta",
        )

    return run_concurrently(extracts.spark, write_table, ["tarjeta", "cuota"])


def compute_card_totals(cards: BucketedTable, instalments: BucketedTable) -> DataFrame:
    """Return each card's instalment count, total and last due date. Only skewed cards' subtotals are shuffled."""
    aggregations = [
        F.count("*").alias("instalments"),
        F.sum("valor_cuota").alias("amount"),
        F.max("fecha_venc_cuota").alias("last_due"),
    ]
    holders_df = cards.read().select("nro_tarjeta", "numrun")
    subtotal_dfs = (
        part_df.groupBy("nro_tarjeta").agg(*aggregations)
        for part_df in instalments.parts()
    )
    return union_by_name(
        holders_df.join(subtotal_df, "nro_tarjeta") for subtotal_df in subtotal_dfs
    )


def bucket_holder_tables(extracts: Extracts, warehouse: Warehouse) -> None:
    """Co-bucket people (sorted by occupation) and cards by cardholder, and cluster purchases by amount."""
    num_buckets, num_files = (
        estimate_partition_count(extracts.spark, extracts.path(table))
        for table in ("persona", "transaccion")
    )
    bucket_by_holder = partial(
        store_bucketed, warehouse, key="numrun", buckets=num_buckets
    )
    steps = (
        partial(
            bucket_by_holder,
            PEOPLE_BY_HOLDER,
            extracts["persona"],
            unique=True,
            sort_by="cod_ocupacion",
        ),
        partial(bucket_by_holder, CARDS_BY_HOLDER, extracts["tarjeta"]),
        partial(
            store_clustered,
            warehouse,
            PURCHASES_BY_AMOUNT,
            extracts["transaccion"],
            _AMOUNT,
            num_files,
        ),
    )
    run_concurrently(extracts.spark, lambda step: step(), steps)


def summarize_holders(warehouse: Warehouse, large_from: int) -> DataFrame:
    """Return each eligible cardholder's card count, highest limit and large-purchase totals.

    Reads the tables written by `bucket_holder_tables`.
    """
    people_df = (
        open_bucketed_table(warehouse, PEOPLE_BY_HOLDER)
        .read()
        .select("numrun", "cod_ocupacion")
    )
    eligible_df = people_df.filter(~F.col("cod_ocupacion").isin(*EXCLUDED_OCCUPATIONS))
    card_parts = open_bucketed_table(warehouse, CARDS_BY_HOLDER).parts()
    holder_aggregations = (
        F.count("*").alias("cards"),
        F.max("cupo_disp_compra").alias("top_limit"),
    )
    purchase_totals_df = (
        warehouse.read(PURCHASES_BY_AMOUNT)
        .filter(F.col(_AMOUNT) >= large_from)
        .groupBy("nro_tarjeta")
        .agg(F.count("*").alias("purchases"), F.sum(_AMOUNT).alias("amount"))
    )
    return union_by_name(
        with_totals(
            eligible_df.join(
                cards_df.groupBy("numrun").agg(*holder_aggregations), "numrun"
            ),
            purchase_totals_df.join(cards_df, "nro_tarjeta"),
            "numrun",
            large_purchases=F.sum("purchases"),
            large_amount=F.sum("amount"),
        )
        for cards_df in card_parts
    )


def rebuild_cards(warehouse: Warehouse) -> DataFrame:
    """Rebuild the cards table from cards with a known holder, and report the status of each foreign key.

    Foreign keys that reference the cards table are dropped with it. Child rows are kept, and become
    orphans if their card was removed.
    """

    def count_orphans(
        child_table: str, rule: ForeignKey, count_column: str
    ) -> DataFrame:
        missing_df = find_missing_parents(
            warehouse.read(child_table), rule, warehouse.read(rule.parent)
        )
        return missing_df.select(
            F.lit(rule.name).alias("child_column"),
            F.col("row_count").alias(count_column),
        )

    # A DataFrame keeps pointing at the files it was read from, even after the table is replaced.
    metric_dfs = [
        count_orphans(child_table, rule, "orphans_before")
        for child_table, rule in CARD_FOREIGN_KEYS
    ]
    valid_cards_df = warehouse.read("tarjeta").join(
        warehouse.read("persona"), "numrun", "left_semi"
    )
    rebuild_table(warehouse, warehouse.spec("tarjeta"), valid_cards_df)
    for child_table, rule in CARD_FOREIGN_KEYS:
        status_columns = (
            F.lit(rule.name),
            F.lit(warehouse.spec(child_table).has_rule(rule.name)),
            F.count("*"),
        )
        metric_dfs.append(
            warehouse.read(child_table)
            .agg(*status_columns)
            .toDF("child_column", "in_force", "child_rows")
        )
        metric_dfs.append(count_orphans(child_table, rule, "orphans_after"))
    counts = (
        sum_or_zero(name).alias(name)
        for name in ("child_rows", "orphans_before", "orphans_after")
    )
    return (
        union_by_name(metric_dfs)
        .groupBy("child_column")
        .agg(F.bool_or("in_force").alias("in_force"), *counts)
    )


def run_bucketed_card_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Co-bucket cards and instalments, and aggregate each card's instalments from the bucketed tables."""
    return compute_card_totals(
        *bucket_card_tables(Extracts(spark, data_dir), Warehouse(spark, warehouse_dir))
    )


def run_clustered_amount_search(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    low: int = 200_000,
    high: int = 300_000,
) -> DataFrame:
    """Write the purchases clustered by amount, and query the clustered table for a range of amounts."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    num_files = estimate_partition_count(spark, extracts.path("transaccion"))
    store_clustered(
        warehouse, PURCHASES_BY_AMOUNT, extracts["transaccion"], _AMOUNT, num_files
    )
    matches_df = warehouse.read(PURCHASES_BY_AMOUNT).filter(
        F.col(_AMOUNT).between(low, high)
    )
    return matches_df.select("nro_transaccion", "nro_tarjeta", _AMOUNT, "id_sucursal")


def run_holder_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    large_from: int = 200_000,
) -> DataFrame:
    """Write people, cards and purchases optimized for cardholder queries, and summarize each holder from them."""
    warehouse = Warehouse(spark, warehouse_dir)
    bucket_holder_tables(Extracts(spark, data_dir), warehouse)
    return summarize_holders(warehouse, large_from)


def run_card_rebuild(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the card tables with their foreign keys, rebuild the cards table, and count orphans before and after."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def write_table(table: str) -> None:
        rules = [
            rule for child_table, rule in CARD_FOREIGN_KEYS if child_table == table
        ]
        warehouse.replace(
            TableSpec.like(table, extracts[table], rules), extracts[table]
        )

    run_concurrently(spark, write_table, ["persona", "tarjeta", "transaccion", "cuota"])
    return rebuild_cards(warehouse)
